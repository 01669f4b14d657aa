"""Incremental loads: reruns add nothing, split loads equal one load, streams equal batches."""

from __future__ import annotations

import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stakelens import jobs
from stakelens.sources.store import TableStore
from tests.conftest import data_dir
from tests.test_pages import reference_fields


def _store(spark, folder):
    return TableStore(spark, tempfile.mkdtemp(prefix="stakelens-store-"), folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,table", [
    ("ingest_blocks", "block_guesses"),
    ("ingest_validator_info", "validator_records"),
    ("ingest_validator_performance", "validator_returns"),
    ("ingest_new_deposits", "dn_validators"),
    ("map_execution_clients", "ip_clients"),
])
def test_rerun_adds_nothing(spark, job, table):
    store = _store(spark, data_dir("odd"))
    first = getattr(jobs, job)(spark, data_dir("odd"), store)
    assert first.count() > 0
    again = getattr(jobs, job)(spark, data_dir("odd"), store)
    assert again.count() == 0


def test_ingest_peers_is_repeatable(spark):
    store = _store(spark, data_dir("odd"))
    once = _rows(jobs.ingest_peers(spark, data_dir("odd"), store).drop("last_updated"))
    twice = _rows(jobs.ingest_peers(spark, data_dir("odd"), store).drop("last_updated"))
    assert once == twice
    merged = jobs.ingest_peers(spark, data_dir("odd"))
    assert merged.select("node_id").distinct().count() == merged.count()


def test_peer_modes(spark):
    folder = data_dir("odd")
    merged = {r.node_id for r in jobs.ingest_peers(spark, folder).collect()}
    delta = {r.node_id for r in jobs.ingest_peers_delta(spark, folder).collect()}
    snapshot = {r.node_id for r in jobs.ingest_peers_snapshot(spark, folder).collect()}
    stored = {r.node_id for r in spark.read.parquet(f"{folder}/peers.parquet").collect()}
    assert merged == stored | delta
    assert delta <= snapshot


def _land(spark, folder, table, order, parts):
    """Copy a landed table as ``parts`` Parquet files into a new landing folder, sorted by ``order``."""
    landing = tempfile.mkdtemp(prefix="stakelens-landing-")
    data = pq.read_table(f"{folder}/{table}.parquet").sort_by(order)
    size = max(1, -(-data.num_rows // parts))
    files = []
    for i in range(0, data.num_rows, size):
        path = f"{landing}/{table}-{i // size:03d}.parquet"
        pq.write_table(data.slice(i, size), path)
        files.append(path)
    return landing, files


@pytest.mark.parametrize("stream_job,batch_job,table,order", [
    ("stream_blocks", "ingest_blocks", "feed_pages", [("page_id", "ascending")]),
    ("stream_validator_info", "ingest_validator_info", "feed_pages", [("page_id", "ascending")]),
    ("stream_validator_performance", "ingest_validator_performance", "feed_pages", [("page_id", "ascending")]),
    ("stream_new_deposits", "ingest_new_deposits", "remote_results", [("submitted_at", "ascending")]),
])
def test_stream_equals_batch_across_restart(spark, stream_job, batch_job, table, order):
    folder = data_dir("odd")
    expected = _rows(getattr(jobs, batch_job)(spark, folder))
    landing, _ = _land(spark, folder, table, order, 4)
    store = _store(spark, folder)
    run = getattr(jobs, stream_job)
    first = run(spark, folder, store, landing_dir=landing, pattern=f"{table}-*", max_files_per_trigger=1)
    assert first.count() == sum(expected.values())
    # A restart over the same landing folder resumes from the checkpoint: nothing new, nothing lost.
    again = run(spark, folder, store, landing_dir=landing, pattern=f"{table}-*", max_files_per_trigger=1)
    assert _rows(again) == expected


def test_stream_peer_docs_equals_batch(spark):
    folder = data_dir("odd")
    expected = _rows(jobs.ingest_peers(spark, folder).drop("last_updated", "nw_last_updated"))
    landing, _ = _land(spark, folder, "peer_docs", [("last_updated", "descending")], 3)
    store = _store(spark, folder)
    got = jobs.stream_peer_docs(spark, folder, store, landing_dir=landing, pattern="peer_docs-*", max_files_per_trigger=1)
    assert got.count() == sum(expected.values())
    assert {r.node_id for r in got.collect()} == {r[0] for r in expected}


def test_stream_node_pages_one_row_per_ip(spark):
    folder = data_dir("odd")
    landing, _ = _land(spark, folder, "node_pages", [("fetched_at", "ascending"), ("html", "ascending")], 3)
    store = _store(spark, folder)
    got = jobs.stream_node_pages(spark, folder, store, landing_dir=landing, pattern="node_pages-*", max_files_per_trigger=1)
    rows = got.collect()
    ips = [r.ip for r in rows]
    assert len(ips) == len(set(ips))
    worklist = {r.ip for r in jobs.unmapped_ips(spark, folder).collect()}
    first = {}
    for page in sorted(spark.read.parquet(f"{folder}/node_pages.parquet").collect(), key=lambda p: (p.fetched_at, p.html)):
        if page.ip in worklist and page.ip not in first:
            first[page.ip] = page.html
    expected = {}
    for ip, html in first.items():
        _, client_id, client_name = reference_fields(html)
        expected[ip] = (client_id or "", client_name or "")
    assert {r.ip: (r.client_id, r.client_name) for r in rows} == expected


def test_stream_dashboard_equals_batch(spark):
    folder = data_dir("odd")
    store = _store(spark, folder)
    jobs.ingest_blocks(spark, folder, store)
    expected = _rows(jobs.proposals_by_month(spark, folder, store))
    landing, _ = _land(spark, folder, "feed_pages", [("page_id", "ascending")], 3)
    got = jobs.stream_proposals_by_month(spark, folder, landing_dir=landing, pattern="feed_pages-*", max_files_per_trigger=1)
    assert _rows(got) == expected
