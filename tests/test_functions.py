"""Column functions and small operators on hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stakelens.functions import chain
from stakelens.operators.incremental import index_batches, missing_runs
from stakelens.operators.ranking import latest_per_key
from stakelens.plans import analytics, dashboards, ingest

AS_OF = dt.datetime(2023, 1, 15, 12, tzinfo=dt.timezone.utc)


def test_hex_prefix_and_key(spark):
    df = spark.createDataFrame([("\\xab12",), ("a",), (None,), ("\\xAB",)], "x string")
    rows = df.select(chain.hex_prefix("x").alias("p"), chain.hex_key("x").alias("k")).collect()
    assert [r.p for r in rows] == ["0xab12", "0x", None, "0xAB"]
    assert [r.k for r in rows] == ["0xab12", "0x", None, "0xab"]


def test_slot_dates(spark):
    df = spark.createDataFrame([(0,), (3598,), (3599,)], "slot long")
    got = [r.d for r in df.select(chain.slot_to_date("slot").alias("d")).collect()]
    assert got == [dt.date(2020, 12, 1), dt.date(2020, 12, 1), dt.date(2020, 12, 2)]


def test_month_arithmetic():
    assert dashboards.one_month_before(dt.datetime(2023, 3, 31, 10, tzinfo=dt.timezone.utc)) == dt.datetime(
        2023, 2, 28, 10, tzinfo=dt.timezone.utc
    )
    assert dashboards.trailing_window_start(AS_OF) == dt.date(2022, 7, 1)
    assert chain.first_slot_on_or_after(dt.date(2020, 12, 2)) == 3599


def test_annualized_return(spark):
    df = spark.createDataFrame([(100_000_000,), (-400_000,), (None,)], "p long")
    got = [r.a for r in df.select(chain.annualized_return("p").alias("a")).collect()]
    assert got[0] == 0.0375 and abs(got[1] + 0.00015) < 1e-15 and got[2] is None


def test_trailing_window_and_first_proposals(spark):
    # Proposer 1 first proposes in 2021 and again in December 2022; proposer 2 first in July 2022.
    def slot(day):
        return (int(dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc).timestamp()) - 1606824023) // 12

    blocks = spark.createDataFrame(
        [(1, slot(dt.date(2021, 5, 1)), "Teku"), (1, slot(dt.date(2022, 12, 5)), "Teku"),
         (2, slot(dt.date(2022, 7, 1)), "Prysm"), (3, slot(dt.date(2022, 6, 30)), "Nimbus")],
        "proposer_index long, slot long, predicted_client string",
    ).withColumn("last_updated", F.lit(AS_OF))
    firsts = dashboards.first_proposals_by_month(blocks, AS_OF).collect()
    assert [(r.first_proposal_month, r.predicted_client, r.total_validators) for r in firsts] == [
        (dt.date(2022, 7, 1), "Prysm", 1)
    ]
    months = {(r.proposal_month, r.predicted_client): r.total_proposals
              for r in dashboards.proposals_by_month(blocks, AS_OF).collect()}
    assert months == {(dt.date(2022, 7, 1), "Prysm"): 1, (dt.date(2022, 12, 1), "Teku"): 1}


def test_latest_per_key_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, 20, "b"), (1, 20, "c"), (None, 30, "d"), (2, None, "e")], "k long, o long, v string"
    )
    got = sorted(r.v for r in latest_per_key(df, ["k"], "o").collect())
    assert got == ["b", "c"]


def test_unmapped_ips_ignores_null_seen(spark):
    peers = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("",)], "ip string")
    seen = spark.createDataFrame([("a",), (None,)], "ip string")
    assert sorted(r.ip for r in ingest.unmapped_ips(peers, seen).collect()) == ["", "b"]


def test_index_batches_and_gaps(spark):
    rows = index_batches(spark, 250).orderBy("batch_no").collect()
    assert len(rows) == 40 and rows[0].first_index == 250 and rows[0].last_index == 349
    assert rows[0].index_list.startswith("250%2C251%2C") and rows[0].index_list.endswith("%2C349")
    present = spark.createDataFrame([(v,) for v in [5, 6, 9, 70000, 70001, 70005]], "validatorindex long")
    gaps = sorted(tuple(r) for r in missing_runs(present, "validatorindex", bucket_bits=4).collect())
    assert gaps == [(7, 8, 2), (10, 69999, 69990), (70002, 70004, 3)]


def test_depositor_staking_keeps_two_others_rows(spark):
    totals = spark.createDataFrame(
        [("0xAA", 32.0, None), ("0xbb", 64.0, 32.0)], "depositor string, eth_deposited double, eth_deposited_last_30days double"
    )
    labels = spark.createDataFrame([("0xaa", "Others", None)], "depositor string, label string, depositor_type string")
    rows = sorted((r.depositor_label, r.total_eth_deposited) for r in dashboards.depositor_staking(totals, labels).collect())
    assert rows == [("Others", 32.0), ("Others", 64.0)]


def test_staking_overview_ratios(spark):
    weeks = spark.createDataFrame(
        [(dt.datetime(2022, 12, 19, tzinfo=dt.timezone.utc), 10), (dt.datetime(2022, 12, 12, tzinfo=dt.timezone.utc), 40)],
        "week timestamp, depositor_count long",
    )
    vals = spark.createDataFrame([(dt.datetime(2022, 12, 19, tzinfo=dt.timezone.utc), 5)], "first_deposit_week timestamp, validator_count long")
    totals = spark.createDataFrame([(100, 7)], "num_validators long, total_depositors long")
    row = dashboards.staking_overview(vals, weeks, totals, AS_OF).first()
    assert row.depositor_change == 0.25 and row.validator_change is None and row.eth_deposited == 3200
    empty = spark.createDataFrame([], "num_validators long, total_depositors long")
    assert dashboards.staking_overview(vals, weeks, empty, AS_OF).count() == 0


def test_top_depositors_keeps_ties(spark):
    rows = [(1, None, f"\\x{d:02x}", f"\\x{d:02x}{v:04x}", "\\x00", 32) for d in range(25) for v in range(1 + (d % 3))]
    deposits = spark.createDataFrame(
        rows, "block_number long, block_time timestamp, depositor string, validator string, withdrawal_credential string, amount_gwei long"
    )
    out = analytics.top_depositors(deposits, 5).collect()
    counts = sorted((r.validators, r.depositor_rank) for r in out)
    assert all(rank <= 5 for _, rank in counts)
    # Eight depositors tie for first place, so all of them stay and nobody ranks 2..5.
    assert counts == [(3, 1)] * 8
    top10 = sorted((r.validators, r.depositor_rank) for r in analytics.top_depositors(deposits, 10).collect())
    assert top10 == [(2, 9)] * 8 + [(3, 1)] * 8
