"""Hand-computed results for inputs at the edge of what the jobs accept."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from stakelens import jobs
from stakelens.functions import html
from stakelens.operators.ranking import latest_per_key
from stakelens.plans import analytics, dashboards
from stakelens.sources import remote
from tests.conftest import data_dir
from tests.test_loads import _land, _rows, _store


def test_growth_is_zero_without_new_signups(spark):
    old = datetime.datetime(2022, 1, 3)
    weeks = spark.createDataFrame([(old, 10)], "week timestamp, depositor_count long")
    validators = spark.createDataFrame([(old, 20)], "first_deposit_week timestamp, validator_count long")
    totals = spark.createDataFrame([(20, 10)], "num_validators long, total_depositors long")
    row = dashboards.staking_overview(validators, weeks, totals, datetime.datetime(2023, 1, 15)).first()
    assert (row.depositor_change, row.validator_change) == (0.0, 0.0)


def test_numbers_stay_as_written(spark):
    body = '{"result": {"rows": [{"a": 1e3, "b": 12345678901234567890.5, "c": 1.50, "d": "x -1.0", "e": {"f": [1.0]}, "g": null}]}}'
    row = ("e", 1, "QUERY_STATE_COMPLETED", datetime.datetime(2023, 1, 1), None, body)
    results = spark.createDataFrame([row], "execution_id string, query_id long, state string, submitted_at timestamp, params string, body string")
    values = {r.field: r.value for r in remote.result_fields(results).collect()}
    assert values == {"a": "1e3", "b": "12345678901234567890.5", "c": "1.50", "d": "x -1.0", "e": '{"f":[1.0]}', "g": None}


@pytest.mark.parametrize("text,expected", [
    ("caf&eacute; &ndash; x&hellip;", "café – x…"),
    ("&#38;lt;", "&lt;"),
    ("&amp;amp; &unknown; & &#233;&#xE9;", "&amp; &unknown; & éé"),
])
def test_references_are_decoded_once(spark, text, expected):
    assert spark.range(1).select(html.decode_entities(F.lit(text))).first()[0] == expected


def test_small_distinct_counts_are_close(spark):
    deposits = spark.range(20_000).select(
        F.concat(F.lit("\\x"), F.lpad((F.col("id") / 4).cast("long").cast("string"), 40, "0")).alias("depositor"),
        F.concat(F.lit("\\x"), F.lpad(F.col("id").cast("string"), 96, "0")).alias("validator"),
        F.lit("\\x00").alias("withdrawal_credential"), F.lit(1).cast("long").alias("block_number"),
        F.current_timestamp().alias("block_time"), F.lit(32).cast("long").alias("amount_gwei"),
    )
    counts = analytics.approx_depositor_validators(deposits)
    assert counts.where("approx_validators <> 4").count() == 0


def test_latest_rows_keep_ties_in_one_scan(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d"), (None, 9, "e")], "k int, o int, v string")
    rows.write.parquet(str(tmp_path / "rows"))
    latest = latest_per_key(spark.read.parquet(str(tmp_path / "rows")), ["k"], "o")
    assert {r.v for r in latest.collect()} == {"a", "b"}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert len([line for line in plan.split("\n") if "FileScan" in line]) <= 2  # the running plan and its first form


@pytest.mark.parametrize("times", ["equal", "reversed"])
@pytest.mark.parametrize("stream_job,batch_job", [
    ("stream_blocks", "ingest_blocks"),
    ("stream_validator_info", "ingest_validator_info"),
])
def test_streams_do_not_depend_on_file_times(spark, stream_job, batch_job, times):
    folder = data_dir("odd")
    expected = _rows(getattr(jobs, batch_job)(spark, folder))
    landing, files = _land(spark, folder, "feed_pages", [("page_id", "ascending")], 3)
    for place, path in enumerate(files):
        stamp = 1_700_000_000 - (60 * place if times == "reversed" else 0)
        os.utime(path, (stamp, stamp))
    got = getattr(jobs, stream_job)(spark, folder, _store(spark, folder), landing_dir=landing, pattern="feed_pages-*", max_files_per_trigger=1)
    assert _rows(got) == expected


def test_restarted_stream_returns_only_its_rows(spark):
    folder = data_dir("odd")
    store = _store(spark, folder)
    jobs.ingest_blocks(spark, folder, store)
    landing, _ = _land(spark, folder, "feed_pages", [("page_id", "ascending")], 2)
    for _ in range(2):
        assert jobs.stream_blocks(spark, folder, store, landing_dir=landing, pattern="feed_pages-*").count() == 0
