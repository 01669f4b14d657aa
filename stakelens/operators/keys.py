"""Unique-key checks run before a table is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (without NULLs) held by more than one row, with their row counts."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def distinct_row_violations(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys with more than one *distinct* row.

    Exact repeats alone are not violations. The first aggregation collapses
    repeats map-side, so a heavily repeated row costs no shuffle volume.
    """
    per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("total_rows"))
        .where("distinct_rows > 1")
    )


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` holds at least one row (reads at most one)."""
    return len(df.take(1)) > 0
