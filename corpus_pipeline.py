"""Prepare a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, source_dir) and works on all that the stage
before kept; its result is written as Parquet and read again as the next
stage's documents. All but the last return the columns of ``documents``.

Null texts count as empty, and an empty table gives an empty result. Columns
may have any names. Verdicts belong to a doc_id, so the filters keep rows without
one; of rows with equal doc_id and text, the exact stage keeps one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.exact_dedup import exact_duplicates
from stakelens.llm.mixing import mix_sources, queue_place
from stakelens.llm.near_dedup import near_duplicates
from stakelens.llm.quality_rules import quality_verdicts
from stakelens.llm.sentencepiece_lattice import Pieces, encode_documents
from stakelens.llm.tables import shared_folder


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of documents that were kept; a row without a doc_id can't be judged by it and stays."""
    kept = verdicts.where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").union(docs.where("doc_id is null"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _keep(docs, quality_verdicts(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one of rows that repeat it."""
    return _keep(docs, exact_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _keep(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights, in the order of the mix.

    The rows are sorted by the time at which each copy leaves its source's
    queue, so every stretch of them has the sources in their target shares.
    Documents without a doc_id are mixed like all others.
    """
    mixed = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("id"), "place", "copies", "finish", (F.col("source_size") / F.col("target")).alias("round")
    ).dropDuplicates(["id", "place"])
    placed = docs.select(F.struct("*").alias("document"), queue_place().alias("place"))
    taken = placed.join(mixed, "place").where(F.col("document.doc_id").eqNullSafe(F.col("id")))
    copies = F.explode(F.sequence(F.lit(1), "copies"))
    time = F.col("finish") + (F.col("copy") - 1) * F.col("round")
    return taken.withColumn("copy", copies).orderBy(time, "place").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the corpus with the 32k SentencePiece model in ``$TOKENIZER_DIR``.

    ``position`` keeps the order in which the rows lie in the files of the
    stage before: sort by it to train in the order of the mix.
    """
    part = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).try_cast("long")
    position = F.shiftleft(F.coalesce(part, F.lit(0)), 40) + F.col("_metadata.row_index")
    return encode_documents(docs, Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), position)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
