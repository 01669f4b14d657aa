"""The incremental loads as checkpointed Structured Streaming jobs.

Landed files are read with the file source, so the checkpoint records which
files were consumed. Where several landed rows hold one key, the first in page
order counts, however the files were split or timed: the stream keeps the
first row of each key as its state, and a batch passes on only the keys whose
first row came with it. These are merged into the stretches of the table that
hold their keys; no other rows of earlier runs are read or written. A batch
that runs again writes the same rows to the same places.

Rows that other jobs stored are never changed. Cursors are fixed at the first
start and kept in the store, so restarts and any split into micro-batches give
the rows of one batch load over all files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakelens import schemas
from stakelens.operators.incremental import high_water_mark
from stakelens.operators.keys import has_rows
from stakelens.plans import dashboards as dash
from stakelens.plans import ingest
from stakelens.sources import feeds, pages as page_src, remote
from stakelens.sources.store import LOAD, TableStore

Merge = Callable[[DataFrame, int], None]


def read_landed(
    spark: SparkSession,
    landing_dir: str,
    pattern: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``landing_dir`` whose names match ``pattern``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_to_end(store: TableStore, streams: dict[str, tuple[DataFrame, str, Merge]]) -> None:
    """Process everything landed so far, then stop (``availableNow``); the streams run side by side.

    Each stream has a name, its rows, the output mode and what to do with a batch.
    """
    queries = {
        name: rows.writeStream.queryName(f"{name}_{store.root.rsplit('/', 1)[-1].replace('-', '_')}")
        .option("checkpointLocation", store.stream_checkpoint(name))
        .outputMode(mode)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
        for name, (rows, mode, merge) in streams.items()
    }
    for query in queries.values():
        query.awaitTermination()
    for name, query in queries.items():
        if query.exception() is not None:
            raise RuntimeError(f"stream {name} failed: {query.exception()}")


def fixed_value(store: TableStore, stream: str, key: str, compute: Callable[[], object]) -> str | None:
    """A value fixed at a stream's first start (its cursor), kept in the store."""
    table, schema = f"_stream_{stream}_state", "key string, value string"
    row = store.table(table, StructType.fromDDL(schema)).where(F.col("key") == key).first()
    if row is None:
        value = compute()
        row = {"value": None if value is None else str(value)}
        store.append(table, store.spark.createDataFrame([(key, row["value"])], schema))
    return row["value"]


# First row per key, whatever the batches ------------------------------------------


def changed_first_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key the row that comes first in ``order``, given out by the batch that brought it.

    The first rows are the state of the stream. In update mode a batch gives
    out every key it has rows of; those whose first row came earlier are left
    out here.
    """
    rest = [c for c in rows.columns if c not in keys]
    timed = rows.withColumn("_arrived", F.current_timestamp())
    first = timed.groupBy(*keys).agg(
        F.min_by(F.struct(*rest, "_arrived"), F.struct(*order)).alias("r"), F.max("_arrived").alias("_latest")
    )
    return first.where("r._arrived = _latest").select(*keys, *[f"r.{c}" for c in rest])


def merge_first_rows(store: TableStore, stream: str, target: str, keys: list[str], stretch: Column, rows: DataFrame) -> list[str]:
    """Put the changed first rows of a batch into ``target``; returns the loads that were rewritten.

    The stream's rows lie in one load for each value of ``stretch``. Keys that
    other jobs have stored are left to them.
    """
    rows = rows.withColumn(LOAD, F.concat(F.lit(f"{stream}-"), stretch.cast("string"))).persist()
    touched = [r[0] for r in rows.select(LOAD).distinct().collect()]
    if touched:
        low, high = rows.agg(F.min(keys[-1]), F.max(keys[-1])).first()
        stored = store.with_loads(target)
        own = F.coalesce(F.col(LOAD).startswith(f"{stream}-"), F.lit(False))
        others = stored.where(~own & F.col(keys[-1]).between(low, high)).select(*keys)
        fresh = rows.join(others, keys, "left_anti").select(*stored.columns)
        kept = stored.where(F.col(LOAD).isin(touched)).join(fresh.select(*keys), keys, "left_anti")
        store.replace_loads(target, kept.select(*stored.columns).unionByName(fresh))
    rows.unpersist()
    return touched


# Numbered keys are kept in stretches of 65,536; addresses in 64 parts.
def _numbered(key: str) -> Column:
    return F.shiftright(key, 16)


def _addressed(key: str) -> Column:
    return F.crc32(F.col(key).cast("binary")) % 64


# Block predictions ------------------------------------------------------------

BLOCK_KEYS = ["proposer_index", "slot"]


def stream_blocks(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    pattern: str,
    as_of: _dt.datetime,
    max_files_per_trigger: int | None = None,
    keep_dashboard: bool = False,
    name: str = "blocks",
) -> None:
    """Append new block predictions from arriving pages; optionally keep the monthly counts up to date."""
    cursor = int(
        fixed_value(store, name, "slot_cursor", lambda: high_water_mark(store.table("block_guesses"), "slot", -1))
    )
    pages = read_landed(spark, landing_dir, pattern, schemas.FEED_PAGES, max_files_per_trigger)
    pages = pages.where(F.col("feed") == feeds.BLOCKS_FEED)
    keyed = ingest.block_elements(pages).where(F.col("proposer_index").isNotNull() & (F.col("slot") > F.lit(cursor)))
    rows = keyed.select(*BLOCK_KEYS, "page_id", F.col("best_guess_single").alias("predicted_client"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("last_updated", F.lit(as_of).cast("timestamp"))
        touched = merge_first_rows(store, name, "block_guesses", BLOCK_KEYS, _numbered("slot"), stamped)
        if keep_dashboard and touched:
            ingest.count_block_months(store, touched)

    def report(batch: DataFrame, batch_id: int) -> None:
        ingest.quarantine_pages(store, batch, as_of, f"{name}-{batch_id}")
        ingest.quarantine_elements(store, ingest.block_elements(batch), f"{name}-{batch_id}")

    run_to_end(store, {
        name: (changed_first_rows(rows, BLOCK_KEYS, ["page_id"]), "update", merge),
        f"{name}_quarantine": (pages, "append", report),
    })
    if keep_dashboard:
        store.overwrite("ui_proposals_by_client", dash.counted_proposals_by_month(ingest.block_months(store), as_of))


# Validator feeds ----------------------------------------------------------------


def stream_validator_feed(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    pattern: str,
    feed: str,
    target: str,
    as_of: _dt.datetime,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append records of arriving validator-feed pages above the index cursor, each index once."""
    name, keys = f"{target}_feed", ["validatorindex"]
    cursor = int(
        fixed_value(store, name, "index_cursor", lambda: high_water_mark(store.table(target), "validatorindex", -1))
    )
    pages = read_landed(spark, landing_dir, pattern, schemas.FEED_PAGES, max_files_per_trigger).where(F.col("feed") == feed)
    above = feeds.decode_validator_feed(pages, feed).where(F.col("validatorindex") > F.lit(cursor))
    rows = above.select(*schemas.STORED[target].fieldNames(), "page_id")
    run_to_end(store, {
        name: (
            changed_first_rows(rows, keys, ["page_id"]), "update",
            lambda batch, _: merge_first_rows(store, name, target, keys, _numbered("validatorindex"), batch),
        ),
        f"{name}_quarantine": (
            pages, "append", lambda batch, batch_id: ingest.quarantine_pages(store, batch, as_of, f"{name}-{batch_id}"),
        ),
    })


# Deposits ----------------------------------------------------------------------


def stream_new_deposits(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    pattern: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each new deposit record of arriving completed executions once."""
    name = "new_deposits"
    cursor = int(
        fixed_value(
            store,
            name,
            "block_cursor",
            lambda: high_water_mark(store.table("dn_validators"), "block_number", ingest.EMPTY_BLOCK_NUMBER_CURSOR),
        )
    )
    landed = read_landed(spark, landing_dir, pattern, schemas.REMOTE_RESULTS, max_files_per_trigger)
    # The records seen are the stream's state; NULL fields are equal too.
    records = remote.new_deposit_records(landed).where(F.col("block_number") > F.lit(cursor)).dropDuplicates()

    def merge(batch: DataFrame, batch_id: int) -> None:
        load = f"{name}-{batch_id}"
        batch = batch.persist()
        low, high = batch.agg(F.min("block_number"), F.max("block_number")).first()
        if low is not None:
            near = store.with_loads("dn_validators").where(F.col("block_number").between(low, high))
            others = near.where(~F.col(LOAD).eqNullSafe(load)).select(*batch.columns)
            store.append("dn_validators", batch.subtract(others), load)
        batch.unpersist()

    run_to_end(store, {name: (records, "append", merge)})


# Peers -------------------------------------------------------------------------


def stream_peer_docs(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    pattern: str,
    as_of: _dt.datetime,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert arriving documents into ``peers``: the newest document per node wins.

    Batches collect the nodes that changed; the table is merged once, when
    the run has read everything.
    """
    name = "peer_docs"
    stored_cursor = fixed_value(
        store, name, "peer_cursor", lambda: high_water_mark(store.table("peers"), "nw_last_updated", None)
    )
    cursor = _dt.datetime.fromisoformat(stored_cursor) if stored_cursor else ingest.EMPTY_PEER_CURSOR
    if cursor.tzinfo is None:
        cursor = cursor.replace(tzinfo=_dt.timezone.utc)
    landed = read_landed(spark, landing_dir, pattern, schemas.PEER_DOC, max_files_per_trigger)
    newest = ingest.peer_candidates(landed, cursor, as_of).select(*schemas.PEERS.fieldNames())
    changes, merged = f"_stream_{name}_changes", f"_stream_{name}_merged"
    run_to_end(store, {name: (newest, "update", lambda batch, batch_id: store.append(changes, batch, f"batch-{batch_id}"))})

    loads = StructType.fromDDL("load string")
    done = store.table(merged, loads)
    waiting = store.with_loads(changes, schemas.PEERS).join(done, F.col(LOAD) == F.col("load"), "left_anti")
    if has_rows(waiting):
        store.overwrite("peers", ingest.merge_newest(store.table("peers").select(*schemas.PEERS.fieldNames()), waiting.drop(LOAD)))
        store.append(merged, waiting.select(F.col(LOAD).alias("load")).distinct())


# Node pages ----------------------------------------------------------------------


def stream_node_pages(
    spark: SparkSession,
    store: TableStore,
    landing_dir: str,
    pattern: str,
    as_of: _dt.datetime,
    max_files_per_trigger: int | None = None,
) -> None:
    """Resolve each worklist IP from its first fetched page, once."""
    name, worklist_table = "node_pages", "_stream_node_pages_worklist"
    if not store.written(worklist_table):
        store.overwrite(worklist_table, ingest.unmapped_ips(store.table("peers"), store.table("ip_clients")))
    landed = read_landed(spark, landing_dir, pattern, schemas.NODE_PAGES, max_files_per_trigger)
    wanted = landed.join(store.table(worklist_table), "ip", "left_semi")
    rows = page_src.page_fields(wanted, "html").select(
        "ip",
        F.coalesce("client_id", F.lit("")).alias("client_id"),
        F.coalesce("client_name", F.lit("")).alias("client_name"),
        "fetched_at",
        "html",
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("last_updated", F.lit(as_of).cast("timestamp"))
        merge_first_rows(store, name, "ip_clients", ["ip"], _addressed("ip"), stamped)

    run_to_end(store, {name: (changed_first_rows(rows, ["ip"], ["fetched_at", "html"]), "update", merge)})
