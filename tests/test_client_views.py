"""Client-diversity views: shares add up and staleness matches a pandas recomputation."""

from __future__ import annotations

import json

from stakelens import jobs
from tests.conftest import data_dir


def test_hosting_shares_sum_to_one_per_client(spark):
    rows = jobs.client_hosting_share(spark, data_dir("odd")).collect()
    totals = {}
    for r in rows:
        totals[r.consensus_client] = totals.get(r.consensus_client, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())


def test_validator_status_changes_match_pandas(spark):
    folder = data_dir("odd")
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").toPandas()
    newest = {}
    for p in pages.sort_values("page_id").itertuples():
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if p.feed != "validator_info" or p.http_status != 200 or not isinstance(body, dict):
            continue
        data = body.get("data")
        for rec in data if isinstance(data, list) else [data] if isinstance(data, dict) else []:
            if rec.get("validatorindex") is not None:
                newest[rec["validatorindex"]] = rec
    records = spark.read.parquet(f"{folder}/validator_records.parquet").toPandas()
    stored = records.sort_values("balance").groupby("validatorindex").tail(1).set_index("validatorindex")
    want = set()
    for index, rec in newest.items():
        if index not in stored.index:
            continue
        s = stored.loc[index]
        if (s.status, bool(s.slashed), int(s.balance)) != (rec.get("status"), rec.get("slashed"), rec.get("balance")):
            want.add(index)
    got = {r.validatorindex for r in jobs.validator_status_changes(spark, folder).collect()}
    assert got == want


def test_hosting_concentration_matches_shares(spark):
    folder = data_dir("odd")
    shares = [r.share for r in jobs.provider_share(spark, folder).collect()]
    row = jobs.hosting_concentration(spark, folder).first()
    assert row.providers == len(shares)
    assert abs(row.hhi - sum(s * s for s in shares)) < 1e-12
    assert abs(row.top_share - max(shares)) < 1e-12
    assert 1.0 / len(shares) - 1e-12 <= row.hhi <= 1.0
