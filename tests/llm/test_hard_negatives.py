"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stakelens.llm import hard_negatives as module
from stakelens.llm.hard_negatives import hard_negatives, spanning_tree

SCHEMA = "id long, label long, vector array<double>, rank string"


def plain(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 10) -> set[tuple]:
    usable = {}
    for i, label, vector, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))

    def score(a: int, b: int) -> int:
        return int(sum(x * y for x, y in zip(usable[a][1], usable[b][1])))

    found = set()
    for anchor in anchors & set(usable):
        order = sorted((i for i in usable if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in order if usable[i][0] == usable[anchor][0]][:positives]:
            top = score(anchor, positive)
            near = [i for i in order if usable[i][0] != usable[anchor][0] and 30 * top <= 100 * score(anchor, i) <= 90 * top]
            found |= {(anchor, positive, k, i, top, score(anchor, i)) for k, i in enumerate(near[:negatives], 1)}
    return found


def items(seed: int, count: int) -> list[tuple]:
    """Vectors around a few centres, with equal and broken ones among them."""
    draw = random.Random(seed)
    centres = [[draw.randint(-9, 20) for _ in range(4)] for _ in range(5)]
    rows = [(i, draw.randint(0, 3), [float(x + draw.randint(-2, 2)) for x in draw.choice(centres)], "x") for i in range(count)]
    rows += [(count + k, 1, rows[0][2], "x") for k in range(20)]
    nan, inf = float("nan"), float("inf")
    rows += [(900, None, [1.0] * 4, "x"), (901, 1, None, "x"), (902, 1, [1.0, None, 1.0, 1.0], "x"), (903, 1, [nan] * 4, "x"), (904, 2, [-inf] * 4, "x")]
    return rows + [(None, 1, [9.0] * 4, "x"), (905, 1, [30.0], "x"), (906, 2, [], "x"), rows[3], (4, 9, [0.0] * 4, "x")]


@pytest.mark.parametrize("blocks", [(8192, 512), (50, 7)])
def test_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ITEMS", blocks[0])
    monkeypatch.setattr(module, "ANCHORS", blocks[1])
    rows = items(1, 200)
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, table.where("id % 9 = 0 or id >= 900")).collect()
    want = plain(rows, {r[0] for r in rows if r[0] is not None and (r[0] % 9 == 0 or r[0] >= 900)})
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_items_or_anchors(spark):
    table = spark.createDataFrame(items(2, 20), SCHEMA)
    assert hard_negatives(table, table.limit(0)).collect() == []
    assert hard_negatives(table.limit(0), table).collect() == []


def test_the_tree_has_the_least_length():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    edges = list(spanning_tree(points))
    assert [row for row, _, _ in edges] == [0, 2, 4, 1, 3] and [length for _, _, length in edges][1:] == [1, 2, 7, 1]
