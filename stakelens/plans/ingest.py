"""Ingestion loads: landed payloads -> new or replaced rows of the stored tables.

Each function is a pure plan over DataFrames plus an already resolved
cursor; the job layer resolves cursors before it writes, so a write can never
move the cursor of the load that produced it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from stakelens.functions import chain
from stakelens.schemas import BLOCK_MONTHS, KEYLESS_BLOCKS, QUARANTINED_PAGES, VALIDATOR_RECORDS, VALIDATOR_RETURNS
from stakelens.sources import feeds, pages as page_src, peers as peer_src, remote
from stakelens.sources.store import LOAD, TableStore

# Cursor seeds: what an empty target table reports as its cursor.
EMPTY_SLOT_CURSOR = -1
EMPTY_INDEX_CURSOR = -1
EMPTY_BLOCK_NUMBER_CURSOR = 11052984
EMPTY_PEER_CURSOR = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


# Peers -------------------------------------------------------------------------


def peer_candidates(docs: DataFrame, cursor: _dt.datetime | None, as_of: _dt.datetime) -> DataFrame:
    """Newest connectable document per node, updated strictly after ``cursor``."""
    rows = peer_src.flatten(peer_src.connectable(docs), as_of)
    if cursor is not None:
        rows = rows.where(F.col("nw_last_updated") > F.lit(cursor).cast("timestamp"))
    return peer_src.newest_per_node(rows)


def merge_peers(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert by node_id: a candidate replaces the stored row; others stay as they are."""
    kept = stored.join(candidates.select("node_id"), "node_id", "left_anti")
    return kept.unionByName(candidates.drop("_doc_updated"))


def merge_newest(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert where the newer ``nw_last_updated`` wins, whatever the arrival order."""
    both = current.withColumn("_rank", F.lit(1)).unionByName(
        candidates.drop("_doc_updated").withColumn("_rank", F.lit(0))
    )
    payload = [c for c in current.columns if c != "node_id"]
    return (
        both.groupBy("node_id")
        .agg(F.max_by(F.struct(*payload), F.struct("nw_last_updated", "_rank")).alias("r"))
        .select("node_id", *[F.col(f"r.{c}").alias(c) for c in payload])
        .select(*current.columns)
    )


# Blocks ------------------------------------------------------------------------


def block_elements(pages: DataFrame) -> DataFrame:
    return feeds.decode_block_feed(pages)


def elements_without_keys(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("proposer_index").isNull() | F.col("slot").isNull())


def new_blocks(elements: DataFrame, cursor: int, as_of: _dt.datetime) -> DataFrame:
    """One row per new (proposer, slot) above the cursor, client from the first page holding it."""
    keyed = elements.where(
        F.col("proposer_index").isNotNull() & F.col("slot").isNotNull() & (F.col("slot") > F.lit(cursor))
    )
    return keyed.groupBy("proposer_index", "slot").agg(
        F.min_by("best_guess_single", "page_id").alias("predicted_client"),
    ).withColumn("last_updated", F.lit(as_of).cast("timestamp"))


# What can't load ------------------------------------------------------------------


def _add_new_pages(store: TableStore, table: str, schema: StructType, rows: DataFrame, load_id: str | None) -> None:
    """Add the rows of pages that no other load has put into ``table``."""
    known = store.with_loads(table, schema).where(~F.col(LOAD).eqNullSafe(F.lit(load_id))).select("page_id").distinct()
    store.append(table, rows.join(known, "page_id", "left_anti").select(*schema.fieldNames()), load_id)


def quarantine_pages(store: TableStore, pages: DataFrame, as_of: _dt.datetime, load_id: str | None = None) -> None:
    """Add pages that cannot load to ``quarantine_feed_pages``, each page once over all batch and stream loads."""
    bad = feeds.bad_pages(pages).withColumn("quarantined_at", F.lit(as_of).cast("timestamp"))
    _add_new_pages(store, "quarantine_feed_pages", QUARANTINED_PAGES, bad, load_id)


def quarantine_elements(store: TableStore, elements: DataFrame, load_id: str | None = None) -> None:
    """Add block predictions without a key to ``quarantine_block_elements``, those of each page once."""
    _add_new_pages(store, "quarantine_block_elements", KEYLESS_BLOCKS, elements_without_keys(elements), load_id)


# Monthly counts, kept for each load of the block table -----------------------------


def count_block_months(store: TableStore, loads: list[str]) -> None:
    """Count the blocks of some loads anew, per month and client; the counts of all others stay."""
    blocks = store.with_loads("block_guesses").withColumn(LOAD, F.coalesce(LOAD, F.lit("stored")))
    counted = blocks.where(F.col(LOAD).isin(loads)).groupBy(
        LOAD, chain.month_start(chain.slot_to_date("slot")).alias("proposal_month"), "predicted_client"
    )
    store.replace_loads("block_months", counted.agg(F.count(F.lit(1)).alias("blocks")))


def block_months(store: TableStore) -> DataFrame:
    """Blocks per month and client of each load in the block table.

    Only loads that have no counts yet are read.
    """
    loads = store.with_loads("block_guesses").select(F.coalesce(LOAD, F.lit("stored")).alias(LOAD)).distinct()
    counts = store.with_loads("block_months", BLOCK_MONTHS)
    new = [r[0] for r in loads.join(counts, LOAD, "left_anti").collect()]
    if new:
        count_block_months(store, new)
    return store.with_loads("block_months", BLOCK_MONTHS).join(loads, LOAD, "left_semi")


# Validator feeds ----------------------------------------------------------------


def new_validator_rows(records: DataFrame, feed: str, cursor: int) -> DataFrame:
    """One record per validatorindex above the cursor, from the first landed page holding it."""
    schema = VALIDATOR_RECORDS if feed == feeds.VALIDATOR_INFO_FEED else VALIDATOR_RETURNS
    fields = schema.fieldNames()
    payload = [f for f in fields if f != "validatorindex"]
    above = records.where(F.col("validatorindex") > F.lit(cursor))
    return (
        above.groupBy("validatorindex")
        .agg(F.min_by(F.struct(*payload), F.col("page_id")).alias("r"))
        .select(*[F.col("validatorindex") if f == "validatorindex" else F.col(f"r.{f}").alias(f) for f in fields])
    )


def refreshed_validators(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Each validator's newest landed record, whole; without one, its stored record.

    Later pages win, and later records within a page. Of stored records that
    differ, the one with the greatest balance stays. Landed and stored records
    meet in one aggregation, which keeps one record per validator and task
    before the shuffle.
    """
    fields = VALIDATOR_RECORDS.fieldNames()
    landed = feeds.validator_feed_elements(pages, feeds.VALIDATOR_INFO_FEED).select(
        "r", F.struct(F.lit(True).alias("landed"), "fetched_at", "page_id", "place", F.lit(None).cast("long").alias("balance")).alias("age")
    )
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("fetched_at", "timestamp"), ("page_id", "long"), ("place", "int"))]
    kept = stored.select(F.struct(*fields).alias("r"), F.struct(F.lit(False).alias("landed"), *none, "balance").alias("age"))
    records = landed.union(kept).where("r.validatorindex is not null")
    return records.groupBy(F.col("r.validatorindex").alias("index")).agg(F.max_by("r", "age").alias("r")).select("r.*")


# Deposits ----------------------------------------------------------------------


def new_legacy_deposits(results: DataFrame, cursor: int) -> DataFrame:
    """Distinct legacy deposit records of completed executions above the block cursor."""
    return remote.legacy_deposit_records(results).where(F.col("block_number") > F.lit(cursor)).distinct()


def new_deposits(results: DataFrame, cursor: int) -> DataFrame:
    """Distinct deposit records of completed executions above the block cursor."""
    return remote.new_deposit_records(results).where(F.col("block_number") > F.lit(cursor)).distinct()


# Execution clients ---------------------------------------------------------------


def unmapped_ips(peers: DataFrame, ip_clients: DataFrame) -> DataFrame:
    """Distinct peer IPs never looked up; a NULL looked-up IP excludes nothing."""
    seen = ip_clients.select("ip").where(F.col("ip").isNotNull())
    return peers.select("ip").where(F.col("ip").isNotNull()).distinct().join(seen, "ip", "left_anti")


def lookup_batch(worklist: DataFrame, size: int = 150) -> DataFrame:
    """The first ``size`` worklist IPs in byte order of their UTF-8 text, numbered from 1.

    A top-k: each task keeps its own first ``size`` rows, then one task merges
    them, so the sort never gathers the whole worklist.
    """
    ordered = worklist.select("ip", F.encode("ip", "UTF-8").alias("_bytes")).orderBy("_bytes").limit(size)
    return ordered.select(
        "ip", F.row_number().over(Window.orderBy("_bytes")).cast("int").alias("batch_pos")
    )


def resolve_clients(worklist: DataFrame, pages: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Client id and name for each worklist IP from its latest page; '' when missing."""
    latest = page_src.latest_page_per_ip(pages.join(worklist.select("ip"), "ip", "left_semi"))
    fields = page_src.page_fields(latest)
    joined = worklist.select("ip").join(fields, "ip", "left")
    return joined.select(
        "ip",
        F.coalesce("client_id", F.lit("")).alias("client_id"),
        F.coalesce("client_name", F.lit("")).alias("client_name"),
        F.lit(as_of).cast("timestamp").alias("last_updated"),
    )
