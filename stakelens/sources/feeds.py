"""Decoders for landed HTTP responses: block-feed and validator-feed pages.

Pages are rows of ``feed_pages`` (``page_id, feed, start_key, fetched_at,
http_status, body``). Bodies are decoded with ``from_json`` against declared
schemas, so decoding is vectorised JVM work and a bad page yields no rows
instead of failing the load. ``bad_pages`` names the pages that cannot load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from stakelens.schemas import BLOCK_PREDICTION, VALIDATOR_RECORDS, VALIDATOR_RETURNS

BLOCKS_FEED = "blocks"
VALIDATOR_INFO_FEED = "validator_info"
VALIDATOR_PERFORMANCE_FEED = "validator_performance"

FEED_RECORDS = {
    VALIDATOR_INFO_FEED: VALIDATOR_RECORDS,
    VALIDATOR_PERFORMANCE_FEED: VALIDATOR_RETURNS,
}


def _elements(body: Column) -> Column:
    """Top-level array elements as raw JSON text; NULL unless the body is an array."""
    return F.from_json(body, ArrayType(StringType()))


def is_object_array(body: Column) -> Column:
    """The body is a JSON array whose elements are all objects."""
    elements = _elements(body)
    return F.coalesce(
        elements.isNotNull() & F.forall(elements, lambda e: F.ltrim(e).startswith("{")), F.lit(False)
    )


def _data_text(body: Column) -> Column:
    """Raw JSON text of ``data`` when the body is a JSON object, else NULL."""
    is_object = F.json_object_keys(body).isNotNull()
    return F.when(is_object, F.from_json(body, "struct<data:string>")["data"])


def has_record_data(body: Column) -> Column:
    """The body is an object whose ``data`` is an array or an object."""
    data = F.ltrim(_data_text(body))
    return F.coalesce(data.startswith("[") | data.startswith("{"), F.lit(False))


def page_problem(feed: Column, status: Column, body: Column) -> Column:
    """'status' for a non-200 response, 'malformed' for a body of the wrong shape, else NULL."""
    shape_ok = F.when(feed == BLOCKS_FEED, is_object_array(body)).otherwise(has_record_data(body))
    return F.when(status != 200, F.lit("status")).when(~shape_ok, F.lit("malformed"))


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be loaded: ``page_id, feed, http_status, reason``."""
    return (
        pages.select(
            "page_id", "feed", "http_status", page_problem(F.col("feed"), F.col("http_status"), F.col("body")).alias("reason")
        )
        .where(F.col("reason").isNotNull())
    )


def decode_block_feed(pages: DataFrame) -> DataFrame:
    """One row per block prediction of every loadable block-feed page."""
    ok = pages.where(
        (F.col("feed") == BLOCKS_FEED) & (F.col("http_status") == 200) & is_object_array(F.col("body"))
    )
    decoded = ok.select(
        "page_id", "fetched_at", F.explode(F.from_json("body", ArrayType(BLOCK_PREDICTION))).alias("e")
    )
    return decoded.select(
        "page_id",
        "fetched_at",
        F.col("e.proposer_index").alias("proposer_index"),
        F.col("e.slot").alias("slot"),
        F.col("e.best_guess_single").alias("best_guess_single"),
        F.col("e.best_guess_multi").alias("best_guess_multi"),
        F.try_element_at(F.col("e.probability_map"), F.col("e.best_guess_single")).alias("best_probability"),
    )


def validator_feed_elements(pages: DataFrame, feed: str, *kept: str) -> DataFrame:
    """Records of every loadable page of a validator feed: ``page_id, fetched_at, place, r`` and the ``kept`` columns.

    ``data`` may be an array of records or a single record object. Epochs
    decode into ``decimal(20,0)``, so the "never" epoch 2**64-1 is exact.
    """
    schema: StructType = FEED_RECORDS[feed]
    ok = pages.where((F.col("feed") == feed) & (F.col("http_status") == 200)).select(
        "page_id", "fetched_at", *kept, F.ltrim(_data_text(F.col("body"))).alias("data")
    )
    records = (
        F.when(F.col("data").startswith("["), F.from_json("data", ArrayType(schema)))
        .when(F.col("data").startswith("{"), F.array(F.from_json("data", schema)))
    )
    return ok.select("page_id", "fetched_at", *kept, F.posexplode(records).alias("place", "r"))


def decode_validator_feed(pages: DataFrame, feed: str) -> DataFrame:
    """Typed records of every loadable page of a validator feed."""
    return validator_feed_elements(pages, feed).select("page_id", "fetched_at", "r.*")
