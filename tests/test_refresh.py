"""The full refresh writes the same tables as the single jobs, and the payload run adds the loads."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from stakelens import jobs
from stakelens.sources.store import TableStore
from tests.conftest import data_dir

TABLES = {
    "dn_validators": "normalize_deposits",
    "blockprint_client": "latest_block_client",
    "bp_client": "validator_latest_client",
    "ui_client_info": "client_pair_counts",
    "ui_consensus_hosting_info": "consensus_hosting_counts",
    "ui_validator_first_proposals": "first_proposals_by_month",
    "ui_proposals_by_client": "proposals_by_month",
    "ui_client_performance": "validator_client_returns",
    "ui_depositor_staking": "depositor_staking",
    "ui_depositor_performance": "depositor_returns",
    "ui_staking_overview": "staking_overview",
    "ui_staking_client_distribution": "staking_client_distribution",
}


@pytest.fixture(scope="module")
def refreshed(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="stakelens-refresh-"), data_dir("sf0.01"))
    summary = {r.table_name: r.rows_written for r in jobs.refresh_dashboards(spark, data_dir("sf0.01"), store).collect()}
    return store, summary


@pytest.mark.parametrize("table,job", sorted(TABLES.items()))
def test_refresh_matches_single_job(spark, refreshed, table, job):
    store, summary = refreshed
    single = Counter(tuple(r) for r in getattr(jobs, job)(spark, data_dir("sf0.01")).collect())
    written = Counter(tuple(r) for r in store.table(table).collect())
    assert written == single
    assert summary[table] == sum(single.values())


def test_payloads_then_refresh(spark):
    folder = data_dir("odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="stakelens-payloads-"), folder)
    summary = {r.table_name: r.rows_written for r in jobs.payloads_to_dashboards(spark, folder, store).collect()}
    new_blocks = jobs.ingest_blocks(spark, folder).count()
    assert summary["block_guesses (appended)"] == new_blocks
    stored = spark.read.parquet(f"{folder}/block_guesses.parquet").count()
    assert store.table("block_guesses").count() == stored + new_blocks
    assert summary["ui_proposals_by_client"] == store.table("ui_proposals_by_client").count()
