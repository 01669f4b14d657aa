"""The table store: rewrite-in-place, appends, repeated loads, failed writes, reopening."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stakelens.sources.store import TableStore
from tests.conftest import data_dir


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stakelens-store-"), data_dir("odd"))


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_seed_then_rewrite_from_itself(spark, store):
    seeded = store.table("block_guesses")
    n = seeded.count()
    store.overwrite("block_guesses", seeded.where("slot % 2 = 0"))
    # The plan below reads the table it replaces.
    current = store.table("block_guesses")
    store.overwrite("block_guesses", current.withColumn("slot", F.col("slot") + 1))
    assert store.table("block_guesses").count() == current.count() <= n


def test_appends_add_to_the_seed(spark, store):
    base = store.table("depositor_labels").count()
    extra = spark.createDataFrame([("0xabc", "Made Up", None)], "depositor string, label string, depositor_type string")
    store.append("depositor_labels", extra)
    store.append("depositor_labels", extra)
    assert store.table("depositor_labels").count() == base + 2
    store.overwrite("depositor_labels", store.table("depositor_labels"))
    assert store.table("depositor_labels").count() == base + 2
    assert store.rows_written("depositor_labels") == base + 2


def test_a_repeated_load_replaces_its_rows(spark, store):
    for value in (1, 2):
        store.append("probe", spark.createDataFrame([(value,)], "x int"), "batch-0")
    store.append("probe", spark.createDataFrame([(3,)], "x int"), "batch-1")
    assert _ids(store.table("probe")) == [2, 3]
    # The new rows of a load may come from its old ones; other loads stay.
    store.replace_loads("probe", store.with_loads("probe").where("load_id = 'batch-0'").withColumn("x", F.col("x") * 10))
    assert _ids(store.table("probe")) == [3, 20]
    assert _ids(store.loaded("probe", "batch-1", store.table("probe").schema)) == [3]


def test_failed_write_keeps_previous_version(spark, store):
    before = store.table("deposits").count()
    bad = store.table("deposits").withColumn("amount_gwei", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        store.overwrite("deposits", bad)
    assert store.table("deposits").count() == before


def test_reopened_store_sees_commits(spark, store):
    store.append("load_reports_probe", spark.createDataFrame([(1,)], "x int"))
    again = TableStore(spark, store.root, store.seed_dir)
    assert again.written("load_reports_probe") and not again.written("other_probe")
    assert _ids(again.table("load_reports_probe")) == [1]
    again.overwrite("load_reports_probe", spark.createDataFrame([(2,)], "x int"))
    again.append("load_reports_probe", spark.createDataFrame([(3,)], "x int"))
    assert _ids(TableStore(spark, store.root, store.seed_dir).table("load_reports_probe")) == [2, 3]


def test_many_appends_are_one_scan(spark, store):
    row = spark.createDataFrame([(1,)], "x int")
    for _ in range(12):
        store.append("probe", row)
        assert store.rows_written("probe") == 1
    table = store.table("probe")
    assert table.count() == 12
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
