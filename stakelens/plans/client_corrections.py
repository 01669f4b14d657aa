"""Correct single wrong client guesses by the validator's other blocks.

A guess that stands alone among others is more likely wrong than a validator
that changed its client for one block. Each validator gets the clients with
the least total cost: WRONG for every block that departs from its guess, CHANGE
for every change from one block to the next.

Three equal guesses in a row are never worth correcting, since both changes
around them cost no more than three wrong guesses. They part the history of a
validator into short gaps, and only these need a search.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType
from pyspark.sql.window import Window

WRONG, CHANGE = 2, 3

# Blocks of a validator are sorted within stretches of so many slots (nine days).
STRETCH = 65_536

KEYS = ["validator_index", "stretch"]


def cheapest_clients(before: list, guesses: list, after: list) -> list:
    """Clients of successive blocks for the least cost.

    ``before`` and ``after`` hold the known client of the block next to them,
    or nothing where the history begins or ends.
    """
    clients = list(dict.fromkeys([*before, *guesses, *after]))
    cost = {client: CHANGE * (client not in (before or clients)) for client in clients}
    came = []
    for guess in guesses:
        best = min(clients, key=cost.get)
        came.append({client: client if cost[client] <= cost[best] + CHANGE else best for client in clients})
        cost = {client: min(cost[client], cost[best] + CHANGE) + WRONG * (client != guess) for client in clients}
    path = [min(clients, key=lambda client: cost[client] + CHANGE * (client not in (after or clients)))]
    for earlier in came[:0:-1]:
        path.append(earlier[path[-1]])
    return path[::-1]


@F.pandas_udf(ArrayType(StringType()))
def _search(before: pd.Series, guesses: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([cheapest_clients(*map(list, gap)) for gap in zip(before, guesses, after)], dtype=object)


def _marked(blocks: DataFrame) -> DataFrame:
    """Add ``sure``: the guess is the first of three equal ones, or can't be placed in a history."""
    rows = blocks.select(
        F.col("proposer_index").alias("validator_index"), "slot", "predicted_client", F.floor(F.col("slot") / STRETCH).alias("stretch")
    )
    guess = F.struct("predicted_client")
    order = Window.partitionBy(*KEYS).orderBy("slot", "predicted_client")
    repeated = guess.eqNullSafe(F.lead(guess, 1).over(order)) & guess.eqNullSafe(F.lead(guess, 2).over(order))
    return rows.withColumn("sure", repeated | F.col("validator_index").isNull() | F.col("slot").isNull())


def corrected_block_clients(blocks: DataFrame) -> DataFrame:
    """Every block with its guessed client and the corrected one: ``validator_index, slot, predicted_client, client``.

    Repeated rows count as blocks of their own. A missing guess counts as a
    client. Blocks without a validator or slot keep their guess. A gap is
    searched in one piece, so its length is bounded by how long a validator's
    guesses go on without three equal ones in a row.
    """
    marked = _marked(blocks)
    block = F.struct("slot", "predicted_client")
    sure = F.when(F.col("sure"), block)
    # Of equal rows, the sure ones come first.
    so_far = Window.partitionBy(*KEYS).orderBy("slot", "predicted_client", F.desc("sure"))
    to_come = Window.partitionBy(*KEYS).orderBy(F.desc("slot"), F.desc("predicted_client"), "sure")
    unsure = marked.withColumns({"near_before": F.last(sure, True).over(so_far), "near_after": F.last(sure, True).over(to_come)}).where("not sure")

    # Sure blocks of other stretches, from one row for each stretch.
    ends = marked.where("validator_index is not null and slot is not null").groupBy(*KEYS).agg(F.min(sure).alias("first"), F.max(sure).alias("last"))
    validator = Window.partitionBy("validator_index")
    earlier = validator.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    later = validator.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select(*KEYS, F.last("last", True).over(earlier).alias("far_before"), F.last("first", True).over(later).alias("far_after"))

    gaps = (
        unsure.join(around, KEYS)
        .groupBy("validator_index", F.coalesce("near_before", "far_before").alias("before"))
        .agg(F.max(F.coalesce("near_after", "far_after")).alias("after"), F.sort_array(F.collect_list(block)).alias("blocks"))
    )

    def known(end: str) -> Column:
        return F.when(F.col(end).isNull(), F.array().cast("array<string>")).otherwise(F.array(F.col(end)["predicted_client"]))

    found = gaps.withColumn("clients", _search(known("before"), F.col("blocks.predicted_client"), known("after")))
    searched = found.select("validator_index", F.explode(F.arrays_zip("blocks", "clients")).alias("b")).select(
        "validator_index", "b.blocks.slot", "b.blocks.predicted_client", F.col("b.clients").alias("client")
    )
    return marked.where("sure").select("validator_index", "slot", "predicted_client", F.col("predicted_client").alias("client")).union(searched)
