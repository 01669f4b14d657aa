"""Connected components against a plain search."""

from __future__ import annotations

import random

from stakelens.operators.graph import connected_components


def plain_components(links: list[tuple]) -> dict:
    """The smallest node that each linked node reaches."""
    near: dict = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict = {}
    for start in sorted(near):
        open_nodes = [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


def result(spark, links, kind="string") -> dict:
    rows = connected_components(spark.createDataFrame(links, f"u {kind}, v {kind}")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graphs_with_repeats_and_nulls(spark):
    draw = random.Random(5)
    for nodes, links in ((60, 40), (40, 90)):
        rows = [(f"n{draw.randint(0, nodes):02}", f"n{draw.randint(0, nodes):02}") for _ in range(links)]
        rows += rows[:5] + [(None, "n00"), ("n01", None), ("alone", "alone")]
        assert result(spark, rows) == plain_components(rows)


def test_a_long_chain_and_a_star(spark):
    order = list(range(300))
    random.Random(6).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(1000, k) for k in range(2000, 2500)]
    assert result(spark, chain + star, "long") == plain_components(chain + star)


def test_no_links(spark):
    assert result(spark, []) == {}
