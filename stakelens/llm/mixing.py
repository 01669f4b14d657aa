"""Mix the documents of several sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakelens.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"

# Running sums go over this many slices of the order, each summed by its own
# task; only the slices' totals are put in one row of sums.
SLICES = 1024


def running_sum(rows: DataFrame, keys: list[str], slice_column: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with this row and its ties, for each of ``keys``.

    ``slice_column`` must rise with ``order``. Every slice is summed on its
    own, so a key with most of the rows is still spread over many tasks.
    """
    totals = rows.groupBy(*keys, slice_column).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy(slice_column).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, slice_column, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, slice_column).orderBy(order)
    return (
        rows.withColumn("_inside", F.sum(value).over(inside))
        .join(offsets, [*keys, slice_column])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_offset", "_inside")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """The number of words to take from each source, as ``queue, source_size, target``.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``budget`` times all words. A source gets at most ``most`` times its own
    words; what is over goes to the others by weight until none is above.

    In the order of (limit / weight) the sources that reach their limit come
    first, so the common level of the others is found in one pass over the
    sources (one row each).
    """
    sources = sizes.groupBy("queue").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "queue")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level if exactly the sources before this one reached their limits.
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(below, ignorenulls=True).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).select("queue", "source_size", "target")


def queue_place(seed: int = 7) -> Column:
    """Where a document stands in the shuffled queue of its source: by its doc_id, or by its text if it has none."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.lit(seed), "doc_id")).otherwise(F.xxhash64(F.lit(seed), "source", "text"))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """Mix all documents so that each source comes near its target number of words.

    The documents of a source queue in a shuffled order, ``most`` times over.
    A copy finishes at the virtual time (words of its source's queue up to
    and with it) / (the source's target). Copies are taken in the order of
    that time, over all sources, until the total budget is used; every source
    then stops within about a document of its target.

    Returns one row per row of ``documents``: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``copies``, ``taken`` words,
    ``finish``, the time of the first copy, and ``place``, its ``queue_place``. Null texts and texts without words
    have size 0 and are taken no times. Rows without a source form a source of
    their own; rows that repeat a doc_id are taken alike. Other columns are
    ignored, and an empty table gives an empty result. The same rows and seed
    give the same mix.
    """
    source = F.col("source").cast("string")
    sizes = saved(
        documents.select(
            "doc_id",
            source.alias("source"),
            F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("queue"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            queue_place(seed).alias("place"),
        )
    )
    shuffled = sizes.withColumn("slice", F.shiftright("place", 54))
    queued = running_sum(shuffled, ["queue"], "slice", "place", "size", "words")
    queued = saved(queued.join(source_targets(sizes, weights, budget, most), "queue").drop("slice", "source"))

    finish = [(F.col("words") + F.col("source_size") * k) / F.nullif("target", F.lit(0.0)) for k in range(most)]
    times = queued.where("size > 0").select("size", F.explode(F.array(*finish)).alias("time"))
    sliced = times.withColumn("slice", F.floor(F.col("time") / (F.col("time") + 1) * SLICES))
    total = queued.agg((F.sum("size") * F.lit(float(budget))).alias("total"))
    last = (
        running_sum(sliced, [], "slice", "time", "size", "used")
        .join(F.broadcast(total), F.col("used") <= F.col("total"))
        .agg(F.max("time").alias("last"))
    )
    copies = sum((F.when((F.col("size") > 0) & (time <= F.col("last")), 1).otherwise(0) for time in finish), F.lit(0))
    return (
        queued.crossJoin(F.broadcast(last))  # one row
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumn("finish", finish[0])
        .select("doc_id", "size", "source_size", "target", "copies", "taken", "finish", "place")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "copies")
