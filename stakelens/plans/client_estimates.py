"""Estimate the client of validators whose blocks don't tell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions import chain
from stakelens.operators import staking

# How many validators of its own outweigh what is known of the group above.
WEIGHT = 50
# Estimates are checked in this many steps of probability.
STEPS = 20


def _with_depositor(records: DataFrame, deposits: DataFrame) -> DataFrame:
    """One row per validator index with the first of its depositors; '' without a deposit."""
    keys = records.where("validatorindex is not null").select(F.col("validatorindex").alias("validator_index"), chain.hex_key("pubkey").alias("validator"))
    first = staking.depositor_validators(deposits).groupBy("validator").agg(F.min("depositor").alias("depositor"))
    return keys.distinct().join(first, "validator", "left").groupBy("validator_index").agg(F.coalesce(F.min("depositor"), F.lit("")).alias("depositor"))


def _client_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """How many validators run each client, as a map named after the last key."""
    counts = rows.groupBy(*keys, "client").agg(F.sum("validators").alias("n"))
    name = f"{keys[-1]}_clients" if keys else "all_clients"
    return counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("client", "n"))).alias(name))


def _best(without: Column | None = None) -> Column:
    """The likeliest client of a depositor's validator as ``p, client``; ``without`` leaves out one that runs that client.

    Shares of all validators are refined by those of the entity, and these by
    those of the depositor, the more the larger the group.
    """
    left = F.lit(0) if without is None else F.lit(1)

    def share(client: Column) -> Column:
        own = F.lit(0) if without is None else (client == without).cast("int")
        p: Column | None = None
        for name in ("all_clients", "entity_clients", "depositor_clients"):
            counts = F.coalesce(F.col(name), F.create_map().cast("map<string,bigint>"))
            total = F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda a, b: a + b) - left
            n = F.coalesce(F.try_element_at(counts, client), F.lit(0)) - own
            p = F.try_divide(n, total) if p is None else (n + WEIGHT * p) / (total + WEIGHT)
        return F.struct(p.alias("p"), client.alias("client"))

    return F.array_max(F.transform(F.map_keys("all_clients"), share))


def infer_unseen_clients(records: DataFrame, blocks: DataFrame, deposits: DataFrame, labels: DataFrame, held_out_every: int = 5) -> DataFrame:
    """Client and its probability for validators without a block, and for held-out ones to judge the estimate by.

    Operators run the same client on many validators, so the estimate comes
    from the validators of the same depositor and entity. Its probability is
    how often such estimates are right for validators with a known client,
    each left out of its own estimate.
    """
    latest = blocks.where("slot is not null").groupBy(F.col("proposer_index").alias("validator_index")).agg(F.max_by("predicted_client", "slot").alias("client"))
    rows = _with_depositor(records, deposits).join(latest, "validator_index", "left").withColumn(
        "held_out", F.col("client").isNotNull() & (F.col("validator_index") % held_out_every == 0)
    )
    named = staking.label_keys(labels).groupBy(F.col("_depositor_key").alias("depositor")).agg(F.min("label").alias("label"))
    groups = rows.select("depositor").distinct().join(named, "depositor", "left").select("depositor", F.coalesce("label", F.lit("")).alias("entity"))
    # From here on there is a row for each depositor and client, not for each validator.
    known = rows.where("client is not null and not held_out").groupBy("depositor", "client").agg(F.count(F.lit(1)).alias("validators")).join(groups, "depositor")
    counted = (
        groups.join(_client_counts(known, "depositor"), "depositor", "left")
        .join(_client_counts(known, "entity"), "entity", "left")
        .crossJoin(_client_counts(known))  # one row
    )
    step = F.floor(F.col("best.p") * STEPS).alias("step")
    tried = known.select("depositor", "client", "validators").join(counted, "depositor").withColumn("best", _best(F.col("client")))
    right = F.when(F.col("best.client") == F.col("client"), F.col("validators")).otherwise(0)
    judged = tried.groupBy(step).agg(F.sum("validators").alias("tried"), F.sum(right).alias("right"))
    overall = judged.agg((F.sum("right") / F.sum("tried")).alias("overall"))
    estimates = counted.withColumn("best", _best()).select("depositor", "best", step).join(judged, "step", "left").crossJoin(overall)  # one row
    few = F.lit(STEPS)
    probability = (F.coalesce("right", F.lit(0)) + few * F.col("overall")) / (F.coalesce("tried", F.lit(0)) + few)
    found = estimates.select("depositor", F.col("best.client").alias("estimate"), probability.alias("probability"))
    return rows.where("client is null or held_out").join(found, "depositor", "left").select(
        "validator_index", "held_out", F.col("estimate").alias("client"), "probability"
    )
