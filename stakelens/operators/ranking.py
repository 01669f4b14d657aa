"""Rows at a group's extreme (latest or earliest per key), ties kept.

A filter on the rank within the key. Spark keeps only the top rows of each
task before the shuffle, so one scan is enough and a proposer with a third of
all blocks sends a few rows from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _non_null(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    cond = F.col(order).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def rows_at_extreme(df: DataFrame, keys: list[str], order: str, largest: bool = True) -> DataFrame:
    """Every row whose ``order`` equals the max (or min) of its key group.

    Rows with a NULL key or a NULL ``order`` are dropped, like a correlated
    ``order IN (SELECT max(order) ... same key)`` subquery.
    """
    rows = _non_null(df, keys, order)
    ends = Window.partitionBy(*keys).orderBy(F.desc(order) if largest else F.asc(order))
    return rows.withColumn("_rank", F.rank().over(ends)).where("_rank = 1").drop("_rank")


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    return rows_at_extreme(df, keys, order, largest=True)


def earliest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    return rows_at_extreme(df, keys, order, largest=False)


def first_and_last_value(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per key, ``value`` at the smallest and at the greatest ``order``.

    One aggregation with ``min_by``/``max_by``; meant for inputs unique on
    ``(key, order)``, where the rows at either end are single rows.
    """
    rows = _non_null(df, [key], order)
    return rows.groupBy(key).agg(
        F.min_by(value, order).alias("first_value"),
        F.max_by(value, order).alias("last_value"),
    )
