"""Views of the validator set against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from stakelens import jobs, schemas
from tests.conftest import data_dir
from tests.test_graph import plain_components
from tests.test_loads import _store

UTC = dt.timezone.utc
AS_OF = dt.datetime(2023, 1, 15, 12, tzinfo=UTC)
NEVER = 18446744073709551615
GENESIS = 1606824023
FOLDERS = ["odd", "sf0.01"]


def key(text):
    return None if text is None else "0x" + text[2:].lower()


@pytest.fixture(params=FOLDERS)
def tables(spark, request):
    folder = data_dir(request.param)
    names = ("validator_records", "block_guesses", "deposits", "depositor_labels")
    return folder, *[spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in names]


def lifetimes(records) -> dict:
    lives = {}
    for r in records:
        if r.validatorindex is not None:
            start, end = lives.get(r.validatorindex, (NEVER, NEVER))
            epochs = [NEVER if epoch is None else int(epoch) for epoch in (r.activationepoch, r.exitepoch)]
            lives[r.validatorindex] = min(start, epochs[0]), min(end, epochs[1])
    return lives


def labels_of(labels) -> dict[str, set]:
    found = defaultdict(set)
    for r in labels:
        if r.depositor is not None and r.label is not None:
            found[r.depositor.lower()].add(r.label)
    return found


def test_active_validators_by_day(spark, tables):
    folder, records, *_ = tables

    def day(epoch):
        moment = dt.datetime.fromtimestamp(GENESIS + 384 * epoch, UTC) if epoch < NEVER else None
        return moment.date() if moment and moment <= AS_OF else None

    days = [(day(start), day(end)) for start, end in lifetimes(records).values()]
    started, ended = Counter(a for a, _ in days), Counter(b for a, b in days if a)
    want, active = [], 0
    for k in range((AS_OF.date() - dt.date(2020, 12, 1)).days + 1):
        date = dt.date(2020, 12, 1) + dt.timedelta(k)
        active += started[date] - ended[date]
        want.append((date, started[date], ended[date], active))
    rows = jobs.active_validators_by_day(spark, folder).collect()
    assert sorted(tuple(r) for r in rows) == want and active > 0


def test_withdrawal_schedule(spark, tables):
    folder, records, *_ = tables
    best = {}
    for r in records:
        if r.validatorindex is not None:
            rank = (r.balance, r.withdrawableepoch, r.effectivebalance, r.withdrawalcredentials)
            best[r.validatorindex] = max(best.get(r.validatorindex, rank), rank)
    want, released = [], 0
    for index, (balance, until, effective, credentials) in sorted(best.items()):
        full = until <= 174374 and balance > 0
        if credentials.startswith("0x01") and (full or (effective == 32 * 10**9 and balance > effective)):
            amount = balance if full else balance - 32 * 10**9
            time = AS_OF + dt.timedelta(seconds=12 * (len(want) // 16))
            want.append((index, "full" if full else "partial", amount, time.timestamp(), released))
            released += amount
    rows = jobs.withdrawal_schedule(spark, folder).selectExpr("validator_index", "kind", "amount_gwei", "cast(pay_time as double)", "released_before_gwei").collect()
    assert sorted(tuple(r) for r in rows) == want and want


def test_depositor_clusters(spark, tables):
    folder, _, _, deposits, labels = tables
    made = {(key(r.depositor), key(r.withdrawal_credential), key(r.validator)) for r in deposits if r.depositor is not None}
    cluster = plain_components([("a" + d, "c" + c) for d, c, _ in made if c is not None])
    members, validators, names = defaultdict(set), defaultdict(set), labels_of(labels)
    for depositor, _, validator in made:
        group = cluster.get("a" + depositor, "a" + depositor)[1:]
        members[group].add(depositor)
        validators[group] |= {validator} - {None}
    want = set()
    for group, depositors in members.items():
        votes = Counter(label for d in depositors for label in names.get(d, ()))
        entity = min(votes, key=lambda label: (-votes[label], label)) if votes else None
        want |= {(d, group, len(depositors), len(validators[group]), entity) for d in depositors}
    rows = jobs.depositor_clusters(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def entities_by_index(records, deposits, labels) -> dict[int, set]:
    """The labels of each validator's depositors; None stands for one without a label."""
    names, funded, found = labels_of(labels), defaultdict(set), defaultdict(set)
    for r in deposits:
        funded[key(r.validator)] |= names.get(key(r.depositor)) or {None}
    for r in records:
        found[r.validatorindex] |= funded.get(key(r.pubkey), set())
    return found


def month(slot):
    return dt.datetime.fromtimestamp(GENESIS + 12 * slot, UTC).date().replace(day=1)


def test_entity_clients_by_month(spark, tables):
    folder, records, blocks, deposits, labels = tables
    entities = entities_by_index(records, deposits, labels)
    months = sorted({month(r.slot) for r in blocks})
    latest, counts = {}, Counter()
    waiting = sorted(blocks, key=lambda r: r.slot)
    for current in [m for k in range(40) if months[0] <= (m := dt.date(2022 + k // 12, k % 12 + 1, 1)) <= months[-1]]:
        while waiting and month(waiting[0].slot) <= current:
            block = waiting.pop(0)
            latest[block.proposer_index] = block.predicted_client
        for index, client in latest.items():
            for entity in entities.get(index, ()):
                counts[current, entity or "Unknown", client] += 1
    totals = Counter()
    for (current, entity, _), n in counts.items():
        totals[current, entity] += n
    rows = jobs.entity_clients_by_month(spark, folder).collect()
    assert {tuple(r)[:4] for r in rows} == {(*group, n) for group, n in counts.items()} and len(rows) == len(counts)
    assert all(r.share == pytest.approx(r.validators / totals[r.month, r.staking_entity]) for r in rows)


def test_entity_block_luck(spark):
    folder = data_dir("odd")
    records, blocks, deposits, labels = [spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("validator_records", "block_guesses", "deposits", "depositor_labels")]
    lives = lifetimes(records)
    active = Counter()
    for r in blocks:
        if r.slot // 32 not in active:
            active[r.slot // 32] = sum(start <= r.slot // 32 < end for start, end in lives.values())
    counted = [r for r in blocks if (life := lives.get(r.proposer_index)) and life[0] <= r.slot // 32 < life[1]]
    parts = Counter()
    for r in counted:
        parts[r.slot // 32] += 1 / active[r.slot // 32]
    entities = {i: min(named - {None}, default="Unknown") for i, named in entities_by_index(records, deposits, labels).items() if i is not None}
    size, won, due = Counter(entities.values()), Counter(entities[r.proposer_index] for r in counted), Counter()
    for index, entity in entities.items():
        start, end = lives[index]
        due[entity] += sum(part for epoch, part in parts.items() if start <= epoch < end)
    rows = jobs.entity_block_luck(spark, folder).collect()
    assert {(r.staking_entity, r.validators, r.blocks) for r in rows} == {(e, n, won[e]) for e, n in size.items()}
    assert all(r.expected_blocks == pytest.approx(due[r.staking_entity]) for r in rows)
    assert sum(r.expected_blocks for r in rows) == pytest.approx(len(counted)) and counted


def test_unseen_clients(spark):
    folder = data_dir("sf0.1")
    rows = jobs.infer_unseen_clients(spark, folder).collect()
    latest = {}
    for r in spark.read.parquet(f"{folder}/block_guesses.parquet").orderBy("slot").collect():
        latest[r.proposer_index] = r.predicted_client
    indexes = {r[0] for r in spark.read.parquet(f"{folder}/validator_records.parquet").select("validatorindex").collect()}
    assert {(r.validator_index, r.held_out) for r in rows} == {(i, i in latest) for i in indexes if i not in latest or i % 5 == 0} and len(rows) == len({r[0] for r in rows})
    known = Counter(client for index, client in latest.items() if index in indexes and index % 5)
    held = [(r.client == latest[r.validator_index], latest[r.validator_index] == known.most_common(1)[0][0], r.probability) for r in rows if r.held_out]
    right, commonest, sure = [sum(column) / len(held) for column in zip(*held)]
    assert right >= commonest - 0.02 and abs(sure - right) < 0.05 and len(held) > 1000
    assert {r.client for r in rows} <= set(known) and all(0 <= r.probability <= 1 for r in rows)


def test_nothing_to_learn_clients_from(spark):
    store = _store(spark, data_dir("sf0.001"))
    store.overwrite("block_guesses", spark.createDataFrame([(5, 1, "Prysm", AS_OF)], schemas.BLOCKS))
    rows = jobs.infer_unseen_clients(spark, data_dir("sf0.001"), store)
    assert rows.where("client is not null or probability is not null").count() == 0 and rows.count() > 0


def page(number, day, *records, status=200):
    return number, 0, dt.datetime(2023, 1, day), status, json.dumps({"data": list(records)})


def test_gaps_are_filled_once_from_the_newest_page(spark):
    """The pages are made up."""
    store = _store(spark, data_dir("sf0.001"))
    store.overwrite("validator_records", spark.createDataFrame([{"validatorindex": i} for i in (2, 3, 7, 9)], schemas.VALIDATOR_RECORDS))
    record = lambda index, balance: {"validatorindex": index, "balance": balance, "exitepoch": NEVER}
    again = [page(1, 3, record(4, 1), record(4, 2)), page(2, 2, record(4, 9), record(5, 5), record(3, 9)), page(3, 9, record(6, 1), status=500), page(4, 1, record(1, 1), record(12, 1), record(None, 3))]
    store.overwrite("refetched_pages", spark.createDataFrame(again, schemas.REFETCHED_PAGES))
    store.overwrite("feed_pages", spark.createDataFrame([(5, "validator_info", 0, dt.datetime(2023, 1, 1), 200, json.dumps({"data": record(8, 4)}))], schemas.FEED_PAGES))
    added = jobs.backfill_validator_gaps(spark, data_dir("sf0.001"), store)
    assert {(r.validatorindex, r.balance, r.exitepoch) for r in added.collect()} == {(4, 2, NEVER), (5, 5, NEVER), (8, 4, NEVER)}
    gaps = store.table("validator_index_gaps").select("first_missing", "last_missing").collect()
    assert [tuple(r) for r in gaps] == [(6, 6)]
    assert jobs.backfill_validator_gaps(spark, data_dir("sf0.001"), store).count() == 0
    assert store.table("validator_records").count() == 7
