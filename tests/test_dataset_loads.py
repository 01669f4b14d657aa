"""Loads of landed query results and refetched pages; all records are made up for the tests."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from stakelens import jobs, schemas
from stakelens.plans import ingest
from stakelens.sources import remote
from tests.conftest import data_dir
from tests.test_loads import _rows, _store


def _execution(name, query_id, rows, day=1, state=remote.COMPLETED):
    return (name, query_id, state, datetime.datetime(2023, 1, day), None, json.dumps({"result": {"rows": rows}}))


def _deposit(block, depositor="\\xAB", amount=32):
    time = "2023-01-14 16:53:10.000 UTC"
    return {"block_number": block, "block_time": time, "depositor": depositor, "validator": "\\xCd", "withdrawal_credential": None, "amount_gwei": amount}


def _store_with(spark, **tables):
    store = _store(spark, data_dir("sf0.001"))
    for name, rows in tables.items():
        store.overwrite(name, spark.createDataFrame(rows, schemas.STORED[name]))
    return store


def test_legacy_deposits_are_appended_once_as_given(spark):
    old = (100, datetime.datetime(2022, 1, 1), "\\x01", "\\x02", "\\x03", 32)
    results = [
        _execution("a", remote.LEGACY_DEPOSITS, [_deposit(100), _deposit(101), _deposit(101), _deposit(None)]),
        _execution("b", remote.LEGACY_DEPOSITS, [_deposit(101), _deposit(102)], day=2),
        _execution("c", remote.LEGACY_DEPOSITS, [_deposit(103)], day=3, state="QUERY_STATE_FAILED"),
    ]
    store = _store_with(spark, deposits=[old], large_results=results)
    added = jobs.ingest_legacy_deposits(spark, data_dir("sf0.001"), store).collect()
    assert sorted((r.block_number, r.depositor, r.withdrawal_credential, r.amount_gwei) for r in added) == [
        (101, "\\xAB", None, 32),
        (102, "\\xAB", None, 32),
    ]
    assert jobs.ingest_legacy_deposits(spark, data_dir("sf0.001"), store).count() == 0
    assert store.table("deposits").count() == 3


def test_labels_are_replaced_by_the_latest_completed_result(spark):
    results = [
        _execution("a", remote.LABELS, [{"depositor": "0x1", "label": "Old"}]),
        _execution("b", remote.LABELS, [{"depositor": "0xA", "label": " New "}] * 2, day=2),
        _execution("c", remote.LABELS, [], day=3, state="QUERY_STATE_FAILED"),
    ]
    store = _store_with(spark, depositor_labels=[("0x9", "Stored", None)], large_results=results)
    jobs.ingest_depositor_labels(spark, data_dir("sf0.001"), store)
    assert [tuple(r) for r in store.table("depositor_labels").collect()] == [("0xA", " New ", None)] * 2


def test_labels_stay_without_a_completed_result(spark):
    store = _store_with(spark, depositor_labels=[("0x9", "Stored", None)], large_results=[])
    assert jobs.ingest_depositor_labels(spark, data_dir("sf0.001"), store).count() == 0
    assert store.table("depositor_labels").count() == 1


def test_every_dataset_lands_in_its_table(spark):
    results = [
        _execution("a", remote.NEW_DEPOSITS, [_deposit(101)]),
        _execution("b", remote.LEGACY_DEPOSITS, [_deposit(102), _deposit(103)]),
        _execution("c", remote.LABELS, [{"depositor": "0xA", "label": "A"}]),
        _execution("d", remote.TOTAL_VALIDATORS, [{"num_validators": 5}]),
    ]
    old = (100, datetime.datetime(2022, 1, 1), "\\x01", "\\x02", "\\x03", 32)
    store = _store_with(spark, deposits=[old], depositor_labels=[], remote_results=results, large_results=[])
    first = {r.target: r.rows_written for r in jobs.ingest_deposit_datasets(spark, data_dir("sf0.001"), store).collect()}
    again = {r.target: r.rows_written for r in jobs.ingest_deposit_datasets(spark, data_dir("sf0.001"), store).collect()}
    assert (first["dn_validators"], first["deposits"], first["depositor_labels"], first["dn_total_validators"]) == (1, 2, 1, 1)
    assert (again["dn_validators"], again["deposits"], again["depositor_labels"]) == (0, 0, 1)
    assert (store.table("dn_validators").count(), store.table("deposits").count()) == (2, 3)


def test_newest_landed_record_replaces_the_stored_one(spark):
    def record(index, balance, status):
        return {"validatorindex": index, "balance": balance, "status": status, "exitepoch": 18446744073709551615}

    def page(number, day, *records):
        return (number, "validator_info", 0, datetime.datetime(2023, 1, day), 200, json.dumps({"data": list(records)}))

    pages = spark.createDataFrame(
        [page(1, 2, record(1, 5, "new"), record(1, 4, "newest")), page(2, 1, record(1, 9, "older"), record(3, 1, "first"), record(None, 1, "x"))],
        schemas.FEED_PAGES,
    )
    stored = spark.createDataFrame(
        [{"validatorindex": 1, "balance": 99}, {"validatorindex": 2, "balance": 7}, {"validatorindex": 2, "balance": 8}], schemas.VALIDATOR_RECORDS
    )
    refreshed = ingest.refreshed_validators(stored, pages)
    assert {(r.validatorindex, r.balance, r.status) for r in refreshed.collect()} == {(1, 4, "newest"), (2, 8, None), (3, 1, "first")}
    assert refreshed.where("exitepoch = 18446744073709551615").count() == 2
    assert _rows(ingest.refreshed_validators(refreshed, pages)) == _rows(refreshed)


def test_a_bad_page_is_quarantined_once(spark):
    store = _store(spark, data_dir("odd"))
    for job in (jobs.ingest_blocks, jobs.ingest_blocks, jobs.bad_feed_pages, jobs.bad_feed_pages):
        job(spark, data_dir("odd"), store)
    pages = store.table("quarantine_feed_pages", schemas.QUARANTINED_PAGES)
    assert pages.groupBy("page_id").count().where(F.col("count") > 1).count() == 0
