"""Job entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the stored tables as ``<name>.parquet``. Every job opens
a table store for its run (under ``stakelens.store.dir``, or the SQL
warehouse), seeded from that folder, reads its inputs from it, writes the
tables it maintains, and returns its result as a DataFrame. Pass ``store=`` to
run against a long-lived store instead, as a scheduled deployment would.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakelens import schemas
from stakelens.operators.joins import network_prefixes
from stakelens.operators.incremental import high_water_mark, index_batches
from stakelens.operators.keys import has_rows
from stakelens.operators.staking import distinct_validators
from stakelens.plans import analytics, client_corrections, client_estimates, ingest, network
from stakelens.plans import validators as validator_views
from stakelens.plans import dashboards as dash
from stakelens.session import job_as_of, use_utc
from stakelens.sources import feeds, remote
from stakelens.sources import pages as page_src
from stakelens.sources import peers as peer_src
from stakelens.sources.store import TableStore
from stakelens.streaming import loads as streams


class JobRun:
    """Inputs, clock and store of one job run."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None):
        use_utc(spark)
        self.spark = spark
        self.store = store or TableStore.for_run(spark, source_dir)
        self.as_of = job_as_of(spark)

    def table(self, name: str) -> DataFrame:
        return self.store.table(name)

    def latest_client(self) -> DataFrame:
        return dash.validator_latest_client(self.table("block_guesses"))


# Derived and dashboard tables ------------------------------------------------


def normalize_deposits(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild ``dn_validators`` from the legacy deposit rows with '0x' hex keys."""
    run = JobRun(spark, source_dir, store)
    return run.store.overwrite("dn_validators", dash.normalize_deposits(run.table("deposits")))


def dedup_validator_info(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct validator records; ``bc_validator_info`` is replaced only if every index is unique."""
    run = JobRun(spark, source_dir, store)
    records = run.table("validator_records")
    violations = run.store.overwrite("validator_key_violations", dash.validator_key_violations(records))
    distinct = dash.dedup_validator_info(records)
    if has_rows(violations):
        run.store.report("dedup_validator_info", {"key_violations": violations.count(), "written": False})
        return distinct
    return run.store.overwrite("bc_validator_info", distinct)


def validator_key_violations(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validator indexes with more than one distinct stored record."""
    run = JobRun(spark, source_dir, store)
    return dash.validator_key_violations(run.table("validator_records"))


def latest_block_client(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Client of each proposer's latest block, written as ``blockprint_client``."""
    run = JobRun(spark, source_dir, store)
    return run.store.overwrite("blockprint_client", dash.latest_block_client(run.table("block_guesses")))


def validator_latest_client(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Latest client per validator, written as ``bp_client`` only when the index is unique."""
    run = JobRun(spark, source_dir, store)
    return _latest_clients(run)[0]


def client_pair_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Peers per consensus and execution client, written as ``ui_client_info``."""
    run = JobRun(spark, source_dir, store)
    result = dash.client_pair_counts(run.table("peers"), run.table("ip_clients"))
    return run.store.overwrite("ui_client_info", result)


def first_proposals_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validators by month and client of their first block, as ``ui_validator_first_proposals``."""
    run = JobRun(spark, source_dir, store)
    result = dash.first_proposals_by_month(run.table("block_guesses"), run.as_of)
    return run.store.overwrite("ui_validator_first_proposals", result)


def proposals_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Blocks per month and client over the trailing window, as ``ui_proposals_by_client``."""
    run = JobRun(spark, source_dir, store)
    result = dash.proposals_by_month(run.table("block_guesses"), run.as_of)
    return run.store.overwrite("ui_proposals_by_client", result)


def validator_client_returns(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Return of each validator with its latest client, as ``ui_client_performance``."""
    run = JobRun(spark, source_dir, store)
    result = dash.validator_client_returns(run.latest_client(), run.table("validator_returns"), run.as_of)
    return run.store.overwrite("ui_client_performance", result)


def depositor_staking(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """ETH deposited per depositor label, as ``ui_depositor_staking``."""
    run = JobRun(spark, source_dir, store)
    totals = remote.depositor_totals(run.table("remote_results"))
    result = dash.depositor_staking(totals, run.table("depositor_labels"))
    return run.store.overwrite("ui_depositor_staking", result)


def depositor_returns(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Return of each labelled deposit's validator, as ``ui_depositor_performance``."""
    run = JobRun(spark, source_dir, store)
    result = dash.depositor_returns(
        run.table("deposits"),
        run.table("depositor_labels"),
        distinct_validators(run.table("validator_records")),
        run.table("validator_returns"),
        run.as_of,
    )
    return run.store.overwrite("ui_depositor_performance", result)


def staking_overview(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row of staking totals and growth, as ``ui_staking_overview``."""
    run = JobRun(spark, source_dir, store)
    results = run.table("remote_results")
    result = dash.staking_overview(
        remote.weekly_validator_signups(results),
        remote.weekly_depositor_signups(results),
        remote.staking_totals(results),
        run.as_of,
    )
    return run.store.overwrite("ui_staking_overview", result)


def staking_client_distribution(
    spark: SparkSession, source_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Deposits per staking entity and latest client, as ``ui_staking_client_distribution``."""
    run = JobRun(spark, source_dir, store)
    result = dash.staking_client_distribution(
        run.table("deposits"),
        run.table("depositor_labels"),
        distinct_validators(run.table("validator_records")),
        run.latest_client(),
        run.as_of,
    )
    written = run.store.overwrite("ui_staking_client_distribution", result)
    return written.orderBy(F.lower("staking_entity"), "staking_entity", "client")


# Remote datasets --------------------------------------------------------------


def weekly_validator_signups(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``dn_validators_signup_weekly`` with the latest completed result."""
    run = JobRun(spark, source_dir, store)
    rows = remote.weekly_validator_signups(run.table("remote_results"))
    return run.store.overwrite("dn_validators_signup_weekly", rows)


def weekly_depositor_signups(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``dn_depositors_signup_weekly`` with the latest completed result."""
    run = JobRun(spark, source_dir, store)
    rows = remote.weekly_depositor_signups(run.table("remote_results"))
    return run.store.overwrite("dn_depositors_signup_weekly", rows)


def depositor_totals(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``dn_depositor_info`` with the latest completed result."""
    run = JobRun(spark, source_dir, store)
    return run.store.overwrite("dn_depositor_info", remote.depositor_totals(run.table("remote_results")))


def staking_totals(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the two one-row totals with the latest completed results."""
    run = JobRun(spark, source_dir, store)
    totals = run.store.overwrite("staking_totals", remote.staking_totals(run.table("remote_results")))
    run.store.overwrite("dn_total_validators", totals.select("num_validators"))
    run.store.overwrite("dn_total_depositors", totals.select("total_depositors"))
    return totals


# Ingestion loads ------------------------------------------------------------------


def _peer_cursor(run: JobRun):
    return high_water_mark(run.table("peers"), "nw_last_updated", None) or ingest.EMPTY_PEER_CURSOR


def _report_counts(run: JobRun, job: str, observation: Observation, extra: dict | None = None) -> None:
    metrics = dict(observation.get) if observation is not None else {}
    metrics.update(extra or {})
    run.store.report(job, metrics)


def ingest_peers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert newly crawled documents into ``peers`` (newest per node wins), as a new version."""
    run = JobRun(spark, source_dir, store)
    cursor = _peer_cursor(run)
    docs = run.table("peer_docs")
    read = Observation("peer_docs_read")
    candidates = ingest.peer_candidates(docs.observe(read, F.count(F.lit(1)).alias("rows_read")), cursor, run.as_of)
    candidates = run.store.overwrite("peer_candidates", candidates)
    merged = run.store.overwrite("peers", ingest.merge_peers(run.table("peers"), candidates))
    _report_counts(run, "ingest_peers", read, {"rows_changed": run.store.rows_written("peer_candidates"), "cursor": cursor})
    return merged


def ingest_peers_delta(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``peers`` with only the nodes changed since the cursor."""
    run = JobRun(spark, source_dir, store)
    cursor = _peer_cursor(run)
    candidates = ingest.peer_candidates(run.table("peer_docs"), cursor, run.as_of).drop("_doc_updated")
    return run.store.overwrite("peers", candidates.select(*schemas.PEERS.fieldNames()))


def ingest_peers_snapshot(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild ``peers`` from the newest connectable document of every node."""
    run = JobRun(spark, source_dir, store)
    candidates = ingest.peer_candidates(run.table("peer_docs"), None, run.as_of).drop("_doc_updated")
    return run.store.overwrite("peers", candidates.select(*schemas.PEERS.fieldNames()))


def decode_peer_documents(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Connectable crawler documents as peer rows, no cursor, no merge."""
    run = JobRun(spark, source_dir, store)
    return peer_src.decode_documents(run.table("peer_docs"), run.as_of)


def ingest_blocks(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append new block predictions above the stored slot cursor; quarantine bad pages and keyless elements."""
    run = JobRun(spark, source_dir, store)
    cursor = high_water_mark(run.table("block_guesses"), "slot", ingest.EMPTY_SLOT_CURSOR)
    pages = run.table("feed_pages").where(F.col("feed") == feeds.BLOCKS_FEED)
    ingest.quarantine_pages(run.store, pages, run.as_of)
    elements = ingest.block_elements(pages)
    ingest.quarantine_elements(run.store, elements)
    return run.store.append("block_guesses", ingest.new_blocks(elements, cursor, run.as_of))


def backfill_validator_gaps(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append the landed records of indexes missing between the stored ones; report ranges still missing.

    The regular load only asks for indexes above its cursor, so what a failed
    page left out stays missing until this job finds it in a later page.
    """
    run = JobRun(spark, source_dir, store)
    again = run.table("refetched_pages").withColumn("feed", F.lit(feeds.VALIDATOR_INFO_FEED)).withColumn("again", F.lit(True))
    regular = run.table("feed_pages").where(F.col("feed") == feeds.VALIDATOR_INFO_FEED).withColumn("again", F.lit(False))
    pages = regular.unionByName(again)
    ingest.quarantine_pages(run.store, pages, run.as_of)
    added = run.store.append("validator_records", validator_views.gap_records(run.table("validator_records"), pages))
    run.store.overwrite("validator_index_gaps", analytics.validator_index_gaps(run.table("validator_records"), "validator_records"))
    return added


def _ingest_validator_feed(run: JobRun, feed: str, target: str) -> DataFrame:
    cursor = high_water_mark(run.table(target), "validatorindex", ingest.EMPTY_INDEX_CURSOR)
    pages = run.table("feed_pages").where(F.col("feed") == feed)
    ingest.quarantine_pages(run.store, pages, run.as_of)
    records = feeds.decode_validator_feed(pages, feed)
    return run.store.append(target, ingest.new_validator_rows(records, feed, cursor))


def ingest_validator_info(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append validator records above the stored index cursor."""
    run = JobRun(spark, source_dir, store)
    return _ingest_validator_feed(run, feeds.VALIDATOR_INFO_FEED, "validator_records")


def ingest_validator_performance(
    spark: SparkSession, source_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Append validator performance records above the stored index cursor."""
    run = JobRun(spark, source_dir, store)
    return _ingest_validator_feed(run, feeds.VALIDATOR_PERFORMANCE_FEED, "validator_returns")


def validator_balance_refresh(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``validator_records`` with the newest landed record of every validator."""
    run = JobRun(spark, source_dir, store)
    again = run.table("refetched_pages").withColumn("feed", F.lit(feeds.VALIDATOR_INFO_FEED))
    pages = run.table("feed_pages").where(F.col("feed") == feeds.VALIDATOR_INFO_FEED).unionByName(again)
    ingest.quarantine_pages(run.store, pages, run.as_of)
    return run.store.overwrite("validator_records", ingest.refreshed_validators(run.table("validator_records"), pages))


def _deposit_table(run: JobRun) -> DataFrame:
    """The normalized deposit table, backfilled from the legacy rows on first use."""
    if not run.store.written("dn_validators"):
        run.store.overwrite("dn_validators", dash.normalize_deposits(run.table("deposits")))
    return run.table("dn_validators")


def _rebuilt_deposits(run: JobRun) -> DataFrame:
    """Rebuild the normalized deposit table from all legacy rows and the records appended to it since."""
    rows = dash.normalize_deposits(run.table("deposits"))
    if run.store.written("dn_validators"):
        rows = rows.unionByName(run.table("dn_validators").subtract(rows))
    return run.store.overwrite("dn_validators", rows)


def _landed_results(run: JobRun) -> DataFrame:
    """Landed executions of all remote datasets."""
    return run.table("remote_results").unionByName(run.table("large_results"))


def ingest_new_deposits(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append completed deposit-query records above the stored block cursor to ``dn_validators``."""
    run = JobRun(spark, source_dir, store)
    return _append_deposits(run, run.table("remote_results"))


def _append_deposits(run: JobRun, results: DataFrame) -> DataFrame:
    cursor = high_water_mark(_deposit_table(run), "block_number", ingest.EMPTY_BLOCK_NUMBER_CURSOR)
    return run.store.append("dn_validators", ingest.new_deposits(results, cursor))


def _append_legacy_deposits(run: JobRun, results: DataFrame) -> DataFrame:
    cursor = high_water_mark(run.table("deposits"), "block_number", ingest.EMPTY_BLOCK_NUMBER_CURSOR)
    return run.store.append("deposits", ingest.new_legacy_deposits(results, cursor))


def _replace_labels(run: JobRun, results: DataFrame) -> DataFrame:
    """Without a completed execution the stored labels stay, and no rows are returned."""
    rows = remote.depositor_labels(results)
    if remote.completed(results, remote.LABELS).isEmpty():
        return rows
    return run.store.overwrite("depositor_labels", rows)


def ingest_legacy_deposits(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append completed legacy-deposit records above the stored block cursor to ``deposits``."""
    run = JobRun(spark, source_dir, store)
    return _append_legacy_deposits(run, run.table("large_results"))


def ingest_depositor_labels(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``depositor_labels`` with the latest completed result."""
    run = JobRun(spark, source_dir, store)
    return _replace_labels(run, run.table("large_results"))


def ingest_deposit_datasets(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Route every remote dataset to its table: deposits append, the rest replace.

    Returns one row per dataset: ``query_id, target, mode, rows_written``. A
    dataset that was never completed writes nothing to its table.
    """
    run = JobRun(spark, source_dir, store)
    results = _landed_results(run)
    builders = {
        remote.WEEKLY_VALIDATOR_SIGNUPS: remote.weekly_validator_signups,
        remote.WEEKLY_DEPOSITOR_SIGNUPS: remote.weekly_depositor_signups,
        remote.DEPOSITOR_TOTALS: remote.depositor_totals,
        remote.TOTAL_VALIDATORS: lambda r: remote.staking_totals_part(r, remote.TOTAL_VALIDATORS),
        remote.TOTAL_DEPOSITORS: lambda r: remote.staking_totals_part(r, remote.TOTAL_DEPOSITORS),
    }
    loads = {remote.NEW_DEPOSITS: _append_deposits, remote.LEGACY_DEPOSITS: _append_legacy_deposits, remote.LABELS: _replace_labels}
    finished = {r[0] for r in remote.completed(results).select("query_id").distinct().collect()}
    summary = []
    for query_id, target, mode in remote.DATASETS:
        if query_id not in finished:
            summary.append((query_id, target, mode, 0))
            continue
        if query_id in loads:
            loads[query_id](run, results)
        else:
            run.store.overwrite(target, builders[query_id](results))
        summary.append((query_id, target, mode, run.store.rows_written(target)))
    return spark.createDataFrame(summary, "query_id bigint, target string, mode string, rows_written bigint")


def unmapped_ips(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Peer IPs never looked up for an execution client."""
    run = JobRun(spark, source_dir, store)
    return ingest.unmapped_ips(run.table("peers"), run.table("ip_clients"))


def lookup_batch(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The next 150 unmapped IPs in byte order."""
    run = JobRun(spark, source_dir, store)
    return ingest.lookup_batch(ingest.unmapped_ips(run.table("peers"), run.table("ip_clients")))


def map_execution_clients(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Resolve every unmapped IP from its latest landed page and append to ``ip_clients``."""
    run = JobRun(spark, source_dir, store)
    worklist = run.store.overwrite("lookup_worklist", ingest.unmapped_ips(run.table("peers"), run.table("ip_clients")))
    resolved = ingest.resolve_clients(worklist, run.table("node_pages"), run.as_of)
    appended = run.store.append("ip_clients", resolved)
    stats = appended.agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("client_name") != "", F.lit(1))).alias("hits")
    ).first()
    run.store.report("map_execution_clients", stats.asDict())
    return appended


def page_client_fields(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Client id and name fields of every landed node page."""
    run = JobRun(spark, source_dir, store)
    return page_src.page_fields(run.table("node_pages"))


# Hosting enrichment -------------------------------------------------------------


def _prefixes(run: JobRun) -> DataFrame:
    """Parsed networks, written once per run and reused by every lookup."""
    return run.store.overwrite("asn_prefixes", network_prefixes(run.table("asn_ranges")))


def _ip_asn(run: JobRun) -> DataFrame:
    return network.enrich_asn(run.table("peers"), _prefixes(run))


def enrich_asn(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace ``nodewatch_geo_info`` with one ASN row per distinct peer IP."""
    run = JobRun(spark, source_dir, store)
    written = run.store.overwrite("nodewatch_geo_info", _ip_asn(run))
    run.store.report("enrich_asn", {"rows_written": run.store.rows_written("nodewatch_geo_info")})
    return written


def consensus_hosting_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Peers per consensus client and hosting provider, as ``ui_consensus_hosting_info``."""
    run = JobRun(spark, source_dir, store)
    ip_asn = run.store.overwrite("nodewatch_geo_info", _ip_asn(run))
    result = dash.consensus_hosting_counts(run.table("peers"), ip_asn)
    return run.store.overwrite("ui_consensus_hosting_info", result)


def provider_share(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Share of peers per hosting provider."""
    run = JobRun(spark, source_dir, store)
    return network.provider_share(run.table("peers"), _ip_asn(run))


def peer_network_match(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Most specific network of each stored peer."""
    run = JobRun(spark, source_dir, store)
    return network.peer_network_match(run.table("peers"), _prefixes(run))


def parse_asn_ranges(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Networks parsed into family, prefix length and address bounds."""
    run = JobRun(spark, source_dir, store)
    return network.parse_asn_ranges(run.table("asn_ranges"))


def hosting_provider_names(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Provider label of every organization in the network table."""
    run = JobRun(spark, source_dir, store)
    return network.hosting_provider_names(run.table("asn_ranges"))


# Feeds and cursors ---------------------------------------------------------------


def decode_block_feed(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per block prediction of every loadable block-feed page, repeats across pages kept."""
    run = JobRun(spark, source_dir, store)
    return feeds.decode_block_feed(run.table("feed_pages"))


def decode_validator_info_feed(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed validator records of every loadable validator-info page; epochs exact."""
    run = JobRun(spark, source_dir, store)
    return feeds.decode_validator_feed(run.table("feed_pages"), feeds.VALIDATOR_INFO_FEED)


def decode_validator_performance_feed(
    spark: SparkSession, source_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Typed performance records of every loadable validator-performance page."""
    run = JobRun(spark, source_dir, store)
    return feeds.decode_validator_feed(run.table("feed_pages"), feeds.VALIDATOR_PERFORMANCE_FEED)


def decode_query_results(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Completed remote executions unpacked into (row position, field, JSON value text)."""
    run = JobRun(spark, source_dir, store)
    return remote.result_fields(run.table("remote_results"))


def validator_client_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Periods of equal predicted client of every proposer."""
    run = JobRun(spark, source_dir, store)
    return analytics.validator_client_history(run.table("block_guesses"))


def validator_profile(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Record, deposits, staking entity, return and client of every stored validator."""
    run = JobRun(spark, source_dir, store)
    tables = ("validator_records", "deposits", "depositor_labels", "validator_returns", "block_guesses")
    return analytics.validator_profile(*[run.table(name) for name in tables])


def entity_concentration(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The fewest entities that hold more than a third, half and two thirds of all validators."""
    run = JobRun(spark, source_dir, store)
    return analytics.entity_concentration(run.table("deposits"), run.table("depositor_labels"))


def bad_feed_pages(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Landed feed pages that cannot load; those not in ``quarantine_feed_pages`` yet are added."""
    run = JobRun(spark, source_dir, store)
    pages = run.table("feed_pages")
    ingest.quarantine_pages(run.store, pages, run.as_of)
    return feeds.bad_pages(pages)


def block_key_violations(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Block keys that appending the landed pages as-is would repeat, with how many clients disagree."""
    run = JobRun(spark, source_dir, store)
    return analytics.block_key_violations(run.table("block_guesses"), feeds.decode_block_feed(run.table("feed_pages")))


def feed_cursors(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The load cursor of each incrementally loaded table, in one scan per table."""
    run = JobRun(spark, source_dir, store)

    def cursor(table: str, value, seed: int) -> DataFrame:
        return run.table(table).agg(
            F.lit(table).alias("target"), F.coalesce(F.max(value).cast("long"), F.lit(seed).cast("long")).alias("cursor_value")
        )

    parts = [
        cursor("block_guesses", F.col("slot"), ingest.EMPTY_SLOT_CURSOR),
        cursor("validator_records", F.col("validatorindex"), ingest.EMPTY_INDEX_CURSOR),
        cursor("validator_returns", F.col("validatorindex"), ingest.EMPTY_INDEX_CURSOR),
        cursor("deposits", F.col("block_number"), ingest.EMPTY_BLOCK_NUMBER_CURSOR),
        cursor("peers", F.unix_seconds("nw_last_updated"), 0),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def validator_index_batches(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Next 40 request batches of 100 indexes for both validator feeds."""
    run = JobRun(spark, source_dir, store)
    parts = []
    for target in ("validator_records", "validator_returns"):
        start = high_water_mark(run.table(target), "validatorindex", ingest.EMPTY_INDEX_CURSOR) + 1
        parts.append(index_batches(spark, start).select(F.lit(target).alias("target"), "*"))
    return parts[0].unionByName(parts[1])


def validator_index_gaps(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Runs of validator indexes missing below each table's cursor (failed pages never reloaded)."""
    run = JobRun(spark, source_dir, store)
    return analytics.validator_index_gaps(run.table("validator_records"), "validator_records").unionByName(
        analytics.validator_index_gaps(run.table("validator_returns"), "validator_returns")
    )


# Analytics ------------------------------------------------------------------------


def daily_proposals_by_client(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Blocks per UTC day and predicted client over all stored blocks."""
    run = JobRun(spark, source_dir, store)
    return dash.daily_proposals_by_client(run.table("block_guesses"))


def lookup_hit_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Attempts, hits and distinct IPs of each stored execution-client lookup run."""
    run = JobRun(spark, source_dir, store)
    return analytics.lookup_hit_counts(run.table("ip_clients"))


def current_ip_clients(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The latest stored lookup per IP; a hit wins a tie."""
    run = JobRun(spark, source_dir, store)
    return analytics.current_ip_clients(run.table("ip_clients"))


def entity_deposit_flow(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """ETH deposited per staking entity in the last calendar month versus before it."""
    run = JobRun(spark, source_dir, store)
    cut = dash.one_month_before(run.as_of)
    return analytics.entity_deposit_flow(run.table("deposits"), run.table("depositor_labels"), cut)


def depositor_totals_from_deposits(
    spark: SparkSession, source_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Per-depositor ETH, all time and last 30 days, recomputed from the stored deposits."""
    run = JobRun(spark, source_dir, store)
    return analytics.depositor_totals_from_deposits(run.table("deposits"), run.as_of)


def weekly_signups_from_deposits(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """New validators and new depositors per week of their first deposit."""
    run = JobRun(spark, source_dir, store)
    return analytics.weekly_signups_from_deposits(run.table("deposits"))


def staking_totals_from_deposits(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validator, depositor and ETH totals recomputed from the stored deposits."""
    run = JobRun(spark, source_dir, store)
    return analytics.staking_totals_from_deposits(run.table("deposits"))


def client_migrations(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validators per pair of first and latest predicted client (client switches)."""
    run = JobRun(spark, source_dir, store)
    return analytics.client_migrations(run.table("block_guesses"))


def client_return_summary(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Average, lowest and highest annualized return per latest predicted client."""
    run = JobRun(spark, source_dir, store)
    returns = dash.validator_client_returns(run.latest_client(), run.table("validator_returns"), run.as_of)
    return analytics.client_return_summary(returns)


def entity_return_summary(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Average, lowest and highest annualized return per depositor label."""
    run = JobRun(spark, source_dir, store)
    returns = dash.depositor_returns(
        run.table("deposits"),
        run.table("depositor_labels"),
        distinct_validators(run.table("validator_records")),
        run.table("validator_returns"),
        run.as_of,
    )
    return analytics.entity_return_summary(returns)


def entity_validator_status(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validators per staking entity and status, with slashed counts."""
    run = JobRun(spark, source_dir, store)
    return analytics.entity_validator_status(
        run.table("deposits"), run.table("depositor_labels"), run.table("validator_records")
    )


def entity_balances(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validators and their summed current balance per staking entity."""
    run = JobRun(spark, source_dir, store)
    return analytics.entity_balances(run.table("deposits"), run.table("depositor_labels"), run.table("validator_records"))


def entity_proposals_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Blocks per month and staking entity of the proposer."""
    run = JobRun(spark, source_dir, store)
    return analytics.entity_proposals_by_month(
        run.table("block_guesses"), run.table("validator_records"), run.table("deposits"), run.table("depositor_labels")
    )


def peer_client_versions(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Peers per client name and version, with each version's share of its client."""
    run = JobRun(spark, source_dir, store)
    return analytics.peer_client_versions(run.table("peers"))


def peer_country_counts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Peers per country and consensus client."""
    run = JobRun(spark, source_dir, store)
    return analytics.peer_country_counts(run.table("peers"))


def shared_ip_peers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """IP addresses held by several peers, with how many clients run behind them."""
    run = JobRun(spark, source_dir, store)
    return analytics.shared_ip_peers(run.table("peers"))


def departed_peers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stored peers that no connectable crawl document reports any more."""
    run = JobRun(spark, source_dir, store)
    return analytics.departed_peers(run.table("peers"), run.table("peer_docs"))


def top_depositors(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The 20 depositors funding the most distinct validators, ties at the cut kept."""
    run = JobRun(spark, source_dir, store)
    return analytics.top_depositors(run.table("deposits"))


def approx_proposers_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct proposers per month and client (HyperLogLog++)."""
    run = JobRun(spark, source_dir, store)
    return analytics.approx_proposers_by_month(run.table("block_guesses"))


def approx_depositor_validators(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct validators funded per depositor (HyperLogLog++)."""
    run = JobRun(spark, source_dir, store)
    return analytics.approx_depositor_validators(run.table("deposits"))


def label_conflicts(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Depositor addresses carrying more than one distinct label or type."""
    run = JobRun(spark, source_dir, store)
    return analytics.label_conflicts(run.table("depositor_labels"))


def deposits_without_validator(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Deposited validator keys without any stored validator record."""
    run = JobRun(spark, source_dir, store)
    return analytics.deposits_without_validator(run.table("deposits"), run.table("validator_records"))


def activation_delay_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Mean days from first deposit to activation, by month of first deposit."""
    run = JobRun(spark, source_dir, store)
    return analytics.activation_delay_by_month(run.table("deposits"), run.table("validator_records"))


# Streams ------------------------------------------------------------------------
#
# Each stream job reads the landed table files of ``source_dir`` with the file
# source (pass ``landing_dir`` and ``pattern`` to watch another folder), runs
# until everything landed so far is merged, and returns what it added.


def _landing(source_dir: str, landing_dir: str | None, pattern: str | None, table: str) -> tuple[str, str]:
    return (landing_dir or source_dir, pattern or f"{table}.parquet")


def stream_blocks(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append block predictions from arriving feed pages, exactly once across restarts."""
    run = JobRun(spark, source_dir, store)
    folder, glob = _landing(source_dir, landing_dir, pattern, "feed_pages")
    streams.stream_blocks(spark, run.store, folder, glob, run.as_of, max_files_per_trigger)
    return run.store.loaded("block_guesses", "blocks-", schemas.BLOCKS)


def stream_proposals_by_month(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``ui_proposals_by_client`` current while block-feed pages arrive."""
    run = JobRun(spark, source_dir, store)
    folder, glob = _landing(source_dir, landing_dir, pattern, "feed_pages")
    streams.stream_blocks(
        spark, run.store, folder, glob, run.as_of, max_files_per_trigger, keep_dashboard=True, name="blocks_dashboard"
    )
    return run.table("ui_proposals_by_client")


def _stream_validators(run: JobRun, source_dir, landing_dir, pattern, max_files, feed, target, schema) -> DataFrame:
    folder, glob = _landing(source_dir, landing_dir, pattern, "feed_pages")
    streams.stream_validator_feed(run.spark, run.store, folder, glob, feed, target, run.as_of, max_files)
    return run.store.loaded(target, f"{target}_feed-", schema)


def stream_validator_info(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append validator records from arriving pages, exactly once across restarts."""
    run = JobRun(spark, source_dir, store)
    return _stream_validators(
        run, source_dir, landing_dir, pattern, max_files_per_trigger,
        feeds.VALIDATOR_INFO_FEED, "validator_records", schemas.VALIDATOR_RECORDS,
    )


def stream_validator_performance(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append performance records from arriving pages, exactly once across restarts."""
    run = JobRun(spark, source_dir, store)
    return _stream_validators(
        run, source_dir, landing_dir, pattern, max_files_per_trigger,
        feeds.VALIDATOR_PERFORMANCE_FEED, "validator_returns", schemas.VALIDATOR_RETURNS,
    )


def stream_new_deposits(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append deposit records of arriving completed executions, each once."""
    run = JobRun(spark, source_dir, store)
    _deposit_table(run)
    folder, glob = _landing(source_dir, landing_dir, pattern, "remote_results")
    streams.stream_new_deposits(spark, run.store, folder, glob, max_files_per_trigger)
    return run.store.loaded("dn_validators", "new_deposits-", schemas.NORMALIZED_DEPOSITS)


def stream_peer_docs(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert arriving crawler documents into ``peers``; returns the peer table."""
    run = JobRun(spark, source_dir, store)
    folder, glob = _landing(source_dir, landing_dir, pattern, "peer_docs")
    streams.stream_peer_docs(spark, run.store, folder, glob, run.as_of, max_files_per_trigger)
    return run.table("peers").select(*schemas.PEERS.fieldNames())


def stream_node_pages(
    spark: SparkSession, source_dir: str, store: TableStore | None = None,
    landing_dir: str | None = None, pattern: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Resolve execution clients from arriving node pages, one lookup per worklist IP."""
    run = JobRun(spark, source_dir, store)
    folder, glob = _landing(source_dir, landing_dir, pattern, "node_pages")
    streams.stream_node_pages(spark, run.store, folder, glob, run.as_of, max_files_per_trigger)
    return run.store.loaded("ip_clients", "node_pages-", schemas.IP_CLIENTS)


# Whole refreshes -------------------------------------------------------------------


def _dataset(run: JobRun, table: str, build) -> DataFrame:
    """A remote dataset's stored table, or its decode from the landed results."""
    if run.store.written(table):
        return run.table(table)
    return run.store.overwrite(table, build(run.table("remote_results")))


def _summary(run: JobRun, written: dict[str, str]) -> DataFrame:
    """Rows written per table, from the counts observed during the writes."""
    rows = [(label, run.store.rows_written(table)) for label, table in written.items()]
    return run.spark.createDataFrame(rows, "table_name string, rows_written bigint")


def _in_parallel(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent writes as concurrent Spark jobs and wait for all of them."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def _totals_row(run: JobRun) -> DataFrame:
    num_validators = _dataset(run, "dn_total_validators", lambda r: remote.staking_totals_part(r, remote.TOTAL_VALIDATORS))
    num_depositors = _dataset(run, "dn_total_depositors", lambda r: remote.staking_totals_part(r, remote.TOTAL_DEPOSITORS))
    # Both totals tables hold at most one row (the first record of their result).
    return num_validators.crossJoin(num_depositors)


def _distinct_validators(run: JobRun) -> tuple[str, DataFrame]:
    records = run.table("validator_records")
    violations = run.store.overwrite("validator_key_violations", dash.validator_key_violations(records))
    name = "validators_distinct" if has_rows(violations) else "bc_validator_info"
    return name, run.store.overwrite(name, dash.dedup_validator_info(records))


def _latest_clients(run: JobRun) -> tuple[DataFrame, bool]:
    """The latest client per validator, and whether ``bp_client`` was replaced by it.

    The keys are checked on the written rows, so the clients are found once.
    """
    repeated = []

    def unique(rows: DataFrame) -> bool:
        repeated.extend(dash.latest_client_violations(rows).take(1))
        return not repeated

    latest = run.store.overwrite("bp_client", run.latest_client(), unique)
    if repeated:
        violations = run.store.overwrite("bp_client_violations", dash.latest_client_violations(latest))
        run.store.report("validator_latest_client", {"key_violations": violations.count(), "written": False})
    return latest, not repeated


def refresh_all(run: JobRun) -> dict[str, str]:
    """Rebuild the thirteen derived tables in dependency order on ``run.store``.

    First the shared inputs are written (normalized deposits, deduplicated
    validators, latest client per validator, IP to ASN, the remote datasets),
    each once, concurrently; then every dashboard is built from them,
    concurrently. Returns the written table names.
    """
    store, as_of = run.store, run.as_of
    shared = _in_parallel({
        "deposits": lambda: _rebuilt_deposits(run),
        "validators": lambda: _distinct_validators(run),
        "latest": lambda: _latest_clients(run),
        "ip_asn": lambda: store.overwrite("nodewatch_geo_info", _ip_asn(run)),
        "totals": lambda: _dataset(run, "dn_depositor_info", remote.depositor_totals),
        "weekly_validators": lambda: _dataset(run, "dn_validators_signup_weekly", remote.weekly_validator_signups),
        "weekly_depositors": lambda: _dataset(run, "dn_depositors_signup_weekly", remote.weekly_depositor_signups),
        "totals_row": lambda: _totals_row(run),
    })
    validators_table, validators = shared["validators"]
    latest, latest_written = shared["latest"]
    deposits, ip_asn = shared["deposits"], shared["ip_asn"]
    blocks, peers = run.table("block_guesses"), run.table("peers")
    labels, returns = run.table("depositor_labels"), run.table("validator_returns")
    dashboards = {
        "blockprint_client": lambda: latest.withColumnsRenamed({"validator_index": "proposer_index", "client": "predicted_client"}),
        "ui_client_info": lambda: dash.client_pair_counts(peers, run.table("ip_clients")),
        "ui_consensus_hosting_info": lambda: dash.consensus_hosting_counts(peers, ip_asn),
        "ui_validator_first_proposals": lambda: dash.first_proposals_by_month(blocks, as_of),
        "ui_proposals_by_client": lambda: dash.proposals_by_month(blocks, as_of),
        "ui_client_performance": lambda: dash.validator_client_returns(latest, returns, as_of),
        "ui_depositor_staking": lambda: dash.depositor_staking(shared["totals"], labels),
        "ui_depositor_performance": lambda: dash.depositor_returns(deposits, labels, validators, returns, as_of),
        "ui_staking_overview": lambda: dash.staking_overview(
            shared["weekly_validators"], shared["weekly_depositors"], shared["totals_row"], as_of
        ),
        "ui_staking_client_distribution": lambda: dash.staking_client_distribution(
            deposits, labels, validators, latest, as_of
        ),
    }
    _in_parallel({name: (lambda n=name, build=build: store.overwrite(n, build())) for name, build in dashboards.items()})
    written = ["dn_validators"] + ["bc_validator_info"] * (validators_table == "bc_validator_info") + ["bp_client"] * latest_written
    written += ["nodewatch_geo_info", *dashboards]
    return {name: name for name in written}


def refresh_dashboards(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild every derived and dashboard table; returns rows written per table."""
    run = JobRun(spark, source_dir, store)
    return _summary(run, refresh_all(run))


def payloads_to_dashboards(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run every ingestion load over the landed payloads, then refresh all dashboards."""
    run = JobRun(spark, source_dir, store)
    ingest_peers(spark, source_dir, run.store)
    map_execution_clients(spark, source_dir, run.store)
    ingest_blocks(spark, source_dir, run.store)
    ingest_validator_info(spark, source_dir, run.store)
    ingest_validator_performance(spark, source_dir, run.store)
    datasets = ingest_deposit_datasets(spark, source_dir, run.store)
    loads = {
        "peers": "peers",
        "ip_clients (appended)": "ip_clients",
        "block_guesses (appended)": "block_guesses",
        "validator_records (appended)": "validator_records",
        "validator_returns (appended)": "validator_returns",
    }
    summary = _summary(run, {**loads, **refresh_all(run)})
    return summary.unionByName(
        datasets.select(F.concat(F.col("target"), F.lit(" ("), F.col("mode"), F.lit(")")).alias("table_name"), "rows_written")
    )


def deposits_to_dashboards(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load all landed deposits and depositor labels, then rebuild the dashboards of staking entities.

    Both cursors are read before either load writes, so neither hides rows
    from the other. Returns the distribution of clients over entities.
    """
    run = JobRun(spark, source_dir, store)
    recent = ingest.new_deposits(run.table("remote_results"), high_water_mark(_deposit_table(run), "block_number", ingest.EMPTY_BLOCK_NUMBER_CURSOR))
    _append_legacy_deposits(run, run.table("large_results"))
    run.store.append("dn_validators", recent)
    _replace_labels(run, run.table("large_results"))
    deposits, labels = _rebuilt_deposits(run), run.table("depositor_labels")
    validators = distinct_validators(run.table("validator_records"))
    dashboards = {
        "ui_depositor_staking": lambda: dash.depositor_staking(remote.depositor_totals(run.table("remote_results")), labels),
        "ui_depositor_performance": lambda: dash.depositor_returns(deposits, labels, validators, run.table("validator_returns"), run.as_of),
        "ui_staking_client_distribution": lambda: dash.staking_client_distribution(deposits, labels, validators, run.latest_client(), run.as_of),
    }
    return _in_parallel({name: (lambda n=name, build=build: run.store.overwrite(n, build())) for name, build in dashboards.items()})["ui_staking_client_distribution"]


# The validator set over time ---------------------------------------------------------


def active_validators_by_day(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Activations, exits and active validators on every day since genesis."""
    run = JobRun(spark, source_dir, store)
    return validator_views.active_validators_by_day(run.table("validator_records"), run.as_of)


def withdrawal_schedule(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """First payout of each validator if withdrawals open now, and what is released before it."""
    run = JobRun(spark, source_dir, store)
    return validator_views.withdrawal_schedule(run.table("validator_records"), run.as_of)


def depositor_clusters(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Depositors linked by shared withdrawal credentials, with the entity that most of them are labelled with."""
    run = JobRun(spark, source_dir, store)
    return validator_views.depositor_clusters(run.table("deposits"), run.table("depositor_labels"))


def _entity_tables(run: JobRun) -> list[DataFrame]:
    return [run.table(name) for name in ("block_guesses", "validator_records", "deposits", "depositor_labels")]


def entity_clients_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validators of each staking entity per month and client."""
    return validator_views.entity_clients_by_month(*_entity_tables(JobRun(spark, source_dir, store)))


def entity_block_luck(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Blocks that each staking entity proposed against those expected by chance."""
    return validator_views.entity_block_luck(*_entity_tables(JobRun(spark, source_dir, store)))


def infer_unseen_clients(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Estimated client of validators without a block, and of held-out ones to judge the estimate by."""
    blocks, *others = _entity_tables(JobRun(spark, source_dir, store))
    return client_estimates.infer_unseen_clients(others[0], blocks, *others[1:])


def corrected_block_clients(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every stored block with its guessed client and the one corrected by the validator's other blocks."""
    run = JobRun(spark, source_dir, store)
    return client_corrections.corrected_block_clients(run.table("block_guesses"))


# Further client-diversity views ----------------------------------------------------


def client_share_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Blocks and block share per month and predicted client, over all stored blocks."""
    run = JobRun(spark, source_dir, store)
    return analytics.client_share_by_month(run.table("block_guesses"))


def client_hosting_share(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Share of each consensus client's peers per hosting provider."""
    run = JobRun(spark, source_dir, store)
    return analytics.client_hosting_share(run.table("peers"), _ip_asn(run))


def validator_status_changes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stored validators whose newest landed record differs in status, slashed or balance."""
    run = JobRun(spark, source_dir, store)
    landed = feeds.decode_validator_feed(run.table("feed_pages"), feeds.VALIDATOR_INFO_FEED)
    return analytics.validator_status_changes(run.table("validator_records"), landed)


def client_concentration_by_month(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Client-diversity concentration per month: leading client, its share and the HHI."""
    run = JobRun(spark, source_dir, store)
    return analytics.client_concentration_by_month(run.table("block_guesses"))


def hosting_concentration(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Hosting concentration of the stored peers: leading provider, its share and the HHI."""
    run = JobRun(spark, source_dir, store)
    return analytics.hosting_concentration(run.table("peers"), _ip_asn(run))
