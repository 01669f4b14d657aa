"""Load cursors and index worklists of the incremental loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakelens.functions.chain import col_


def high_water_mark(df: DataFrame, column: str | Column, seed) -> object:
    """``max(column)`` of a table, or ``seed`` when it has no non-NULL value.

    Resolved eagerly: a cursor is fixed before the load writes, so a write to
    the same table cannot move it. The aggregate reads one column and returns
    one row.
    """
    value = df.agg(F.max(col_(column)).alias("cursor")).first()["cursor"]
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        # Collected timestamps are naive local time; make the instant explicit.
        value = value.astimezone(_dt.timezone.utc)
    return seed if value is None else value


def beyond(df: DataFrame, column: str, cursor) -> DataFrame:
    """Rows strictly above a resolved cursor (pushed down to the scan)."""
    return df.where(F.col(column) > F.lit(cursor))


def index_batches(
    spark: SparkSession, start: int, batches: int = 40, batch_size: int = 100
) -> DataFrame:
    """Request worklist: ``batches`` runs of ``batch_size`` indexes from ``start``.

    ``index_list`` is the comma-joined run, URL-encoded as the feed expects.
    """
    return (
        spark.range(0, batches, 1, numPartitions=1)
        .select(F.col("id").cast("int").alias("batch_no"))
        .withColumn("first_index", F.lit(start).cast("long") + F.col("batch_no").cast("long") * batch_size)
        .withColumn("last_index", F.col("first_index") + (batch_size - 1))
        .withColumn(
            "index_list",
            F.url_encode(F.array_join(F.sequence("first_index", "last_index").cast("array<string>"), ",")),
        )
    )


def missing_runs(present: DataFrame, column: str, bucket_bits: int = 16) -> DataFrame:
    """Maximal runs of integers absent between the smallest and largest present value.

    Values are grouped into buckets of ``2**bucket_bits`` consecutive
    integers. Gaps inside a bucket come from ``lag`` over a window partitioned
    by bucket, so no task holds more than one bucket. Gaps that cross buckets
    come from a second ``lag`` over one summary row (min, max) per bucket.
    """
    values = (
        present.where(F.col(column).isNotNull())
        .select(F.col(column).cast("long").alias("v"))
        .distinct()
        .withColumn("bucket", F.shiftright("v", bucket_bits))
    )
    inner = (
        values.withColumn("prev", F.lag("v").over(Window.partitionBy("bucket").orderBy("v")))
        .where(F.col("v") - F.col("prev") > 1)
        .select("prev", "v")
    )
    summary = values.groupBy("bucket").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    across = (
        summary.withColumn("prev", F.lag("hi").over(Window.orderBy("bucket")))
        .where(F.col("lo") - F.col("prev") > 1)
        .select("prev", F.col("lo").alias("v"))
    )
    return inner.unionByName(across).select(
        (F.col("prev") + 1).alias("first_missing"),
        (F.col("v") - 1).alias("last_missing"),
        (F.col("v") - F.col("prev") - 1).alias("missing"),
    )
