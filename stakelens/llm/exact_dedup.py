"""Exact duplicates of whole texts, combined in stages that no large group can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(documents: DataFrame, salts: int = 32) -> DataFrame:
    """Find documents whose texts are equal once each run of white space is one space.

    Equal texts are first combined inside each task, then over the tasks of
    one salt, then over all salts. Digest and full text are the key each
    time, so a shared digest alone never joins two texts, and a group of any
    size reaches a task as at most one row for each task and salt before it.

    Returns one row per row of ``documents``: ``doc_id``, ``keep_id`` (the
    smallest doc_id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. A null text counts as empty. A
    row without a doc_id is never kept in place of one that has it; a group
    of such rows alone has a null keep_id and all are kept. Rows that repeat
    a doc_id and its text each count and get the same verdict. Other columns
    are ignored; an empty table gives an empty result.
    """
    texts = documents.select(
        F.col("doc_id"),
        F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, " ").alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    merged = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows"))
    )
    groups = (
        merged.groupBy("text_sha256", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("rows").alias("group_size"))
        .select("text_sha256", F.length("content").alias("length"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", "text_sha256", F.length("content").alias("length"))
        .join(groups, ["text_sha256", "length"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
