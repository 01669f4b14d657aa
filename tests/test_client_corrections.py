"""Corrected client guesses cost as little as the best of all possible choices."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from stakelens import jobs
from stakelens.plans.client_corrections import cheapest_clients, corrected_block_clients
from tests.conftest import data_dir

BLOCKS = "proposer_index long, slot long, predicted_client string"


def cost(guesses, clients):
    changes = sum(a != b for a, b in zip(clients, clients[1:]))
    return 2 * sum(a != b for a, b in zip(guesses, clients)) + 3 * changes


def least_cost(guesses):
    """The plain recurrence over all clients, block by block."""
    best = {client: 0 for client in guesses}
    for place, guess in enumerate(guesses):
        best = {c: min(best[b] + 3 * (place > 0 and b != c) for b in best) + 2 * (c != guess) for c in best}
    return min(best.values())


def histories(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.slot, str(r.predicted_client))):
        found[r.validator_index].append((r.predicted_client, r.client))
    return {index: tuple(zip(*pairs)) for index, pairs in found.items()}


def test_least_cost_is_that_of_all_choices():
    for guesses in itertools.product("ABC", repeat=5):
        every = min(cost(guesses, choice) for choice in itertools.product("ABC", repeat=5))
        assert least_cost(guesses) == every == cost(guesses, cheapest_clients([], list(guesses), []))


@pytest.mark.parametrize("step", [1, 9_000, 50_000, 200_000])
def test_histories_over_any_number_of_stretches(spark, step):
    rng = random.Random(step)
    rows = []
    for index in range(150):
        names = ["A", "B", None] if index % 3 else ["A", "A", "A", "B", "C"]
        rows += [(index, place * step, rng.choice(names)) for place in range(rng.randint(1, 40))]
    result = histories(corrected_block_clients(spark.createDataFrame(rows, BLOCKS)).collect())
    assert sum(len(guesses) for guesses, _ in result.values()) == len(rows)
    for guesses, clients in result.values():
        assert cost(guesses, clients) == least_cost(guesses)


def test_single_wrong_guesses(spark):
    cases = ["AAB", "ABA", "AABB", "AAAA", "B"]
    rows = [(index, slot, client) for index, guesses in enumerate(cases) for slot, client in enumerate(guesses)]
    result = histories(corrected_block_clients(spark.createDataFrame(rows, BLOCKS)).collect())
    assert ["".join(result[index][1]) for index in range(len(cases))] == ["AAA", "AAA", "AABB", "AAAA", "B"]


def test_rows_without_a_place_and_repeated_rows_stay(spark):
    rows = [(None, 1, "A"), (None, 2, "B"), (1, None, "B"), (1, 5, "A"), (1, 5, "A"), (1, 5, "A"), (1, 6, "B"), (1, 7, "A")]
    result = corrected_block_clients(spark.createDataFrame(rows, BLOCKS)).collect()
    assert Counter((r.validator_index, r.slot, r.predicted_client) for r in result) == Counter(rows)
    assert {r.client for r in result if r.validator_index and r.slot} == {"A"}
    assert all(r.client == r.predicted_client for r in result if r.validator_index is None or r.slot is None)
    assert corrected_block_clients(spark.createDataFrame([], BLOCKS)).count() == 0


def test_stored_blocks(spark):
    folder = data_dir("sf0.01")
    result = jobs.corrected_block_clients(spark, folder).collect()
    assert len(result) == spark.read.parquet(f"{folder}/block_guesses.parquet").count()
    assert any(r.client != r.predicted_client for r in result)
    for guesses, clients in histories(result).values():
        assert cost(guesses, clients) == least_cost(guesses)
