"""Payload decoders against plain-Python decodes of the same landed rows."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest

from stakelens import jobs
from stakelens.schemas import VALIDATOR_RECORDS, VALIDATOR_RETURNS
from tests.conftest import data_dir


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(f"{data_dir('odd')}/feed_pages.parquet").toPandas()


def _expected_blocks(pages):
    out = []
    for p in pages.itertuples():
        body = _loads(p.body)
        if p.feed != "blocks" or p.http_status != 200 or not isinstance(body, list):
            continue
        if not all(isinstance(e, dict) for e in body):
            continue
        for e in body:
            probs = e.get("probability_map") or {}
            out.append((p.page_id, e.get("proposer_index"), e.get("slot"), e.get("best_guess_single"),
                        e.get("best_guess_multi"), probs.get(e.get("best_guess_single"))))
    return Counter(out)


def test_block_feed(spark, pages):
    got = jobs.decode_block_feed(spark, data_dir("odd")).collect()
    rows = Counter((r.page_id, r.proposer_index, r.slot, r.best_guess_single, r.best_guess_multi,
                    r.best_probability) for r in got)
    assert rows == _expected_blocks(pages)


@pytest.mark.parametrize("feed,schema,job", [
    ("validator_info", VALIDATOR_RECORDS, "decode_validator_info_feed"),
    ("validator_performance", VALIDATOR_RETURNS, "decode_validator_performance_feed"),
])
def test_validator_feeds(spark, pages, feed, schema, job):
    fields = schema.fieldNames()
    want = Counter()
    for p in pages.itertuples():
        body = _loads(p.body)
        if p.feed != feed or p.http_status != 200 or not isinstance(body, dict):
            continue
        data = body.get("data")
        records = data if isinstance(data, list) else [data] if isinstance(data, dict) else []
        for rec in records:
            want[(p.page_id,) + tuple(rec.get(f) for f in fields)] += 1
    got = Counter()
    for r in getattr(jobs, job)(spark, data_dir("odd")).collect():
        values = tuple(int(v) if isinstance(v, Decimal) else v for v in (r[f] for f in fields))
        got[(r.page_id,) + values] += 1
    assert got == want


def test_bad_feed_pages(spark, pages):
    want = {}
    for p in pages.itertuples():
        body = _loads(p.body)
        if p.http_status != 200:
            want[p.page_id] = "status"
        elif p.feed == "blocks":
            if not (isinstance(body, list) and all(isinstance(e, dict) for e in body)):
                want[p.page_id] = "malformed"
        elif not (isinstance(body, dict) and isinstance(body.get("data"), (list, dict))):
            want[p.page_id] = "malformed"
    got = {r.page_id: r.reason for r in jobs.bad_feed_pages(spark, data_dir("odd")).collect()}
    assert got == want


def _latest_completed(results, query_id):
    done = results[(results.query_id == query_id) & (results.state == "QUERY_STATE_COMPLETED")]
    if done.empty:
        return None
    return done.sort_values(["submitted_at", "execution_id"]).iloc[-1]


def test_remote_datasets(spark):
    results = spark.read.parquet(f"{data_dir('odd')}/remote_results.parquet").toPandas()
    latest = _latest_completed(results, 4100742)
    rows = (_loads(latest.body) or {}).get("result", {}).get("rows", [])
    want = Counter((r.get("depositor"), r.get("eth_deposited"), r.get("eth_deposited_last_30days")) for r in rows)
    got = Counter(tuple(r) for r in jobs.depositor_totals(spark, data_dir("odd")).collect())
    assert got == want
    weekly = jobs.weekly_validator_signups(spark, data_dir("odd")).collect()
    latest = _latest_completed(results, 4100213)
    assert len(weekly) == len(_loads(latest.body)["result"]["rows"])
    totals = jobs.staking_totals(spark, data_dir("odd")).collect()
    assert len(totals) <= 1


def test_query_result_fields(spark):
    results = spark.read.parquet(f"{data_dir('odd')}/remote_results.parquet").toPandas()
    want = Counter()
    for r in results.itertuples():
        body = _loads(r.body)
        if r.state != "QUERY_STATE_COMPLETED" or not isinstance(body, dict):
            continue
        for pos, rec in enumerate((body.get("result") or {}).get("rows") or []):
            for key, value in rec.items():
                if value is None:
                    text = None
                elif isinstance(value, str):
                    text = value
                elif isinstance(value, (dict, list)):
                    text = json.dumps(value, separators=(",", ":"))
                else:
                    text = json.dumps(value)
                want[(r.execution_id, pos, key, text)] += 1
    got = Counter((x.execution_id, x.row_pos, x.field, x.value)
                  for x in jobs.decode_query_results(spark, data_dir("odd")).collect())
    assert got == want


def test_peer_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/peer_docs.parquet").toPandas()
    got = jobs.decode_peer_documents(spark, data_dir("odd")).collect()
    connectable = docs[docs.is_connectable.fillna(False).astype(bool)]
    assert len(got) == len(connectable)
    assert all(r.is_connectable == "Y" for r in got)
    assert not any("�" in (r.user_agent_raw or "") for r in got)
    by_status = Counter(r.sync_status for r in got)
    expected_y = sum(1 for s in connectable["sync"] if s is not None and s["status"] is True)
    assert by_status["Y"] == expected_y


def test_peer_document_mapping_matches_pandas(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/peer_docs.parquet").toPandas()
    import datetime as dt

    def text(v):
        return None if v is None else v.replace("�", "")

    def get(struct, *path):
        for p in path:
            if struct is None:
                return None
            struct = struct[p]
        return struct

    def ts(v):
        return None if v is None else dt.datetime.fromtimestamp(int(v), dt.timezone.utc).replace(tzinfo=None)

    want = Counter()
    for d in docs.itertuples():
        if d.is_connectable is not True:
            continue
        want[(
            text(d.node_id), text(d.pubkey), text(d.ip), d.tcp_port if d.tcp_port == d.tcp_port else None,
            text(d.user_agent_raw), ts(d.last_connected), ts(d.last_updated),
            text(get(d.user_agent, "name")), text(get(d.user_agent, "version")), text(get(d.geo_location, "asn", "name")),
            text(get(d.geo_location, "city")), get(d.geo_location, "latitude"),
            "Y" if get(d.sync, "status") is True else "N",
        )] += 1
    got = Counter()
    for r in jobs.decode_peer_documents(spark, data_dir("odd")).collect():
        got[(r.node_id, r.pubkey, r.ip, r.tcp_port, r.user_agent_raw, r.nw_last_connected, r.nw_last_updated,
             r.user_agent_name, r.user_agent_version, r.geo_location_name, r.geo_location_city,
             r.geo_location_latitude, r.sync_status)] += 1
    assert got == want
