"""Streams, refreshes and loads that work on the same tables; all pages and executions are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stakelens import jobs, schemas
from stakelens.sources import remote
from tests.conftest import data_dir
from tests.test_dataset_loads import _deposit, _execution, _store_with
from tests.test_loads import _rows, _store
from tests.test_validator_views import key

FOLDER = "sf0.001"


class Landing:
    """A folder in which pages arrive one file at a time."""

    def __init__(self, feed: str):
        self.folder, self.feed, self.files = tempfile.mkdtemp(prefix="stakelens-landing-"), feed, 0

    def add(self, page_id: int, body) -> None:
        columns = {"page_id": [page_id], "feed": [self.feed], "start_key": [0], "fetched_at": [dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)]}
        table = pa.table({**columns, "http_status": pa.array([200], pa.int32()), "body": [body if isinstance(body, str) else json.dumps(body)]})
        pq.write_table(table, f"{self.folder}/feed_pages-{self.files:03}.parquet")
        self.files += 1

    def run(self, spark, job, store):
        return job(spark, data_dir(FOLDER), store, landing_dir=self.folder, pattern="feed_pages-*")


def block(proposer, slot, client):
    return {"proposer_index": proposer, "slot": slot, "best_guess_single": client}


def test_a_stream_leaves_refreshed_records_alone(spark):
    store = _store_with(spark, validator_records=[], feed_pages=[])
    landing = Landing("validator_info")
    landing.add(1, {"data": [{"validatorindex": 1, "balance": 1}]})
    assert landing.run(spark, jobs.stream_validator_info, store).count() == 1
    newer = (9, 0, dt.datetime(2023, 1, 5), 200, json.dumps({"data": [{"validatorindex": 1, "balance": 9}]}))
    store.overwrite("refetched_pages", spark.createDataFrame([newer], schemas.REFETCHED_PAGES))
    jobs.validator_balance_refresh(spark, data_dir(FOLDER), store)
    landing.add(2, {"data": [{"validatorindex": 2, "balance": 2}, {"validatorindex": 1, "balance": 3}]})
    landing.run(spark, jobs.stream_validator_info, store)
    assert {(r.validatorindex, r.balance) for r in store.table("validator_records").collect()} == {(1, 9), (2, 2)}


def test_a_late_page_counts_and_other_stretches_are_not_written(spark):
    store = _store_with(spark, block_guesses=[])
    landing = Landing("blocks")
    landing.add(5, [block(1, 10, "Late"), block(2, 11, "Teku"), block(3, 10**6, "Far")])
    landing.run(spark, jobs.stream_blocks, store)
    files = {path.parent.name: path.name for path in Path(store.root).glob("block_guesses/*/load_id=blocks-*/*.parquet")}
    landing.add(2, [block(1, 10, "Early"), block(None, 12, "x")])
    landing.add(7, [block(1, 10, "Later"), block(4, 12, "New")])
    landing.add(8, "not a page")
    rows = landing.run(spark, jobs.stream_blocks, store).collect()
    assert {(r.proposer_index, r.slot, r.predicted_client) for r in rows} == {(1, 10, "Early"), (2, 11, "Teku"), (3, 10**6, "Far"), (4, 12, "New")}
    again = {path.parent.name: path.name for path in Path(store.root).glob("block_guesses/*/load_id=blocks-*/*.parquet")}
    assert [name for name in files if files[name] == again[name]] == [f"load_id=blocks-{10**6 >> 16}"]
    assert [r.page_id for r in store.table("quarantine_feed_pages").collect()] == [8]
    assert [r.page_id for r in store.table("quarantine_block_elements").collect()] == [2]


def test_monthly_counts_follow_streams_and_other_loads(spark):
    store = _store(spark, data_dir(FOLDER))
    top = store.table("block_guesses").agg({"slot": "max"}).first()[0]
    landing = Landing("blocks")

    def check():
        counted = _rows(landing.run(spark, jobs.stream_proposals_by_month, store))
        assert counted == _rows(jobs.proposals_by_month(spark, data_dir(FOLDER), store))

    landing.add(5, [block(1, top + 1, "Late"), block(2, top + 2, "Teku")])
    check()
    landing.add(3, [block(1, top + 1, "Early"), block(3, top + 300_000, "Teku")])
    store.append("block_guesses", spark.createDataFrame([(7, top + 9, "Other", dt.datetime(2023, 1, 1))], schemas.BLOCKS))
    check()
    check()


def test_legacy_deposits_stay_through_refreshes(spark):
    old = (100, dt.datetime(2022, 1, 1), "\\x01", "\\x02", "\\x03", 32)
    results = [_execution("a", remote.LEGACY_DEPOSITS, [_deposit(101), _deposit(102)])]
    store = _store_with(spark, deposits=[old], large_results=results, remote_results=[_execution("b", remote.NEW_DEPOSITS, [_deposit(103)])])
    jobs.refresh_dashboards(spark, data_dir(FOLDER), store)
    jobs.ingest_new_deposits(spark, data_dir(FOLDER), store)
    jobs.ingest_legacy_deposits(spark, data_dir(FOLDER), store)
    for _ in range(2):
        jobs.refresh_dashboards(spark, data_dir(FOLDER), store)
        assert sorted(r.block_number for r in store.table("dn_validators").collect()) == [100, 101, 102, 103]


def test_a_dataset_without_a_result_keeps_its_table(spark):
    failed = _execution("a", remote.DEPOSITOR_TOTALS, [], state="QUERY_STATE_FAILED")
    store = _store_with(spark, remote_results=[failed], large_results=[])
    store.overwrite("dn_depositor_info", spark.createDataFrame([("0x1", 1.0, 0.0)], schemas.DEPOSITOR_TOTALS))
    written = jobs.ingest_deposit_datasets(spark, data_dir(FOLDER), store).collect()
    assert {r.rows_written for r in written} == {0} and store.table("dn_depositor_info").count() == 1


def test_deposits_to_dashboards(spark):
    folder = data_dir("odd")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()

    def records(table, query_id):
        return [r for e in read(table) if e.query_id == query_id and e.state == remote.COMPLETED for r in (json.loads(e.body)["result"]["rows"] or [])]

    def deposit(r):
        time = r["block_time"]
        time = time if isinstance(time, dt.datetime) else dt.datetime.fromisoformat(time.removesuffix(" UTC"))
        return r["block_number"], time, key(r["depositor"]), key(r["validator"]), key(r["withdrawal_credential"])

    stored = read("deposits")
    top = max(r.block_number for r in stored)
    above = lambda rows: [r for r in rows if r["block_number"] is not None and r["block_number"] > top]
    legacy = {(*deposit(r), r["depositor"], r["validator"], r.get("amount_gwei")): deposit(r) for r in above(records("large_results", remote.LEGACY_DEPOSITS))}
    deposits = [deposit(r.asDict()) for r in stored] + list(legacy.values())
    deposits += {deposit(r) for r in above(records("remote_results", remote.NEW_DEPOSITS))} - set(deposits)
    latest = max((e for e in read("large_results") if e.query_id == remote.LABELS and e.state == remote.COMPLETED), key=lambda e: (e.submitted_at, e.execution_id))
    names = Counter()
    for r in json.loads(latest.body)["result"]["rows"]:
        names[r["depositor"].lower(), r["label"]] += 1
    by_depositor = {}
    for (depositor, label), n in names.items():
        by_depositor.setdefault(depositor, []).extend([label] * n)
    clients = {r.proposer_index: r.predicted_client for r in sorted(read("block_guesses"), key=lambda r: r.slot)}
    indexes = {}
    for r in set(read("validator_records")):
        indexes.setdefault(r.pubkey.lower(), []).append(r.validatorindex)
    want = Counter()
    for _, _, depositor, validator, _ in deposits:
        for index in indexes.get(validator, ()):
            if index in clients:
                want.update((label or "Unknown", clients[index]) for label in by_depositor.get(depositor, [None]))
    store = _store(spark, folder)
    for _ in range(2):
        rows = jobs.deposits_to_dashboards(spark, folder, store).collect()
        assert {(r.staking_entity, r.client): r.tot_validators for r in rows} == want
    assert store.table("deposits").count() == len(stored) + len(legacy) and legacy
    assert store.table("dn_validators").count() == len(deposits)
