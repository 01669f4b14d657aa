"""Analytics over the stored tables beyond the dashboard set.

Deposit-based views work on distinct normalized deposits (exact repeats
count once); entity views label deposits by depositor, ignoring case, with
'Unknown' for unlabelled ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakelens.functions import chain
from stakelens.functions.hosting import hosting_provider
from stakelens.operators import staking
from stakelens.operators.incremental import missing_runs
from stakelens.operators.ranking import first_and_last_value
from stakelens.plans.network import provider_share

# Relative error target of the approximate distinct counts (HyperLogLog++).
SKETCH_BITS = 12


# Blocks ------------------------------------------------------------------------


def client_migrations(blocks: DataFrame) -> DataFrame:
    """Proposers per (first client, latest client)."""
    ends = first_and_last_value(blocks, "proposer_index", "slot", "predicted_client")
    return ends.groupBy(
        F.col("first_value").alias("first_client"), F.col("last_value").alias("latest_client")
    ).agg(F.count(F.lit(1)).alias("validators"))


def approx_proposers_by_month(blocks: DataFrame) -> DataFrame:
    rows = blocks.where(F.col("proposer_index").isNotNull() & F.col("slot").isNotNull())
    return rows.groupBy(chain.month_start(chain.slot_to_date("slot")).alias("month"), "predicted_client").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("proposer_index", F.lit(SKETCH_BITS))).alias("approx_proposers")
    )


def block_key_violations(blocks: DataFrame, elements: DataFrame) -> DataFrame:
    """Keys a naive append of stored rows and decoded elements would repeat."""
    stored = blocks.select("proposer_index", "slot", F.col("predicted_client").alias("client"))
    landed = elements.select("proposer_index", "slot", F.col("best_guess_single").alias("client"))
    both = stored.unionByName(landed).where(F.col("proposer_index").isNotNull() & F.col("slot").isNotNull())
    return (
        both.groupBy("proposer_index", "slot")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("client").alias("clients"))
        .where("occurrences > 1")
    )


def entity_proposals_by_month(
    blocks: DataFrame, records: DataFrame, deposits: DataFrame, labels: DataFrame
) -> DataFrame:
    """Blocks per month and staking entity of the proposer (each entity of a proposer once)."""
    entity = staking.with_entity(staking.depositor_validators(deposits), labels)
    index_entities = (
        staking.join_validators(entity.select("validator", "staking_entity"), records.select("pubkey", "validatorindex"))
        .select("validatorindex", "staking_entity")
        .distinct()
    )
    month = chain.month_start(chain.slot_to_date("slot")).alias("month")
    counts = blocks.groupBy(F.col("proposer_index").alias("validatorindex"), month).agg(F.count(F.lit(1)).alias("blocks"))
    return counts.join(index_entities, "validatorindex").groupBy("month", "staking_entity").agg(F.sum("blocks").alias("proposals"))


def _client_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows of equal client that follow each other within ``keys``; ``slot`` becomes the first of the run."""
    place = Window.partitionBy(*keys).orderBy("slot", "client")
    changes = (F.row_number().over(place) == 1) | ~F.col("client").eqNullSafe(F.lag("client").over(place))
    return (
        rows.withColumn("changes", changes.cast("int"))
        .withColumn("run", F.sum("changes").over(place))
        .groupBy(*keys, "run", "client")
        .agg(F.min("slot").alias("slot"), F.sum("blocks").alias("blocks"))
        .drop("run")
    )


def validator_client_history(blocks: DataFrame) -> DataFrame:
    """Periods in which a proposer's blocks had the same predicted client.

    Runs are found within stretches of 65,536 slots first and joined over the
    stretches after, so a proposer with most of the blocks is spread over many
    tasks and only its runs meet in one.
    """
    rows = blocks.where("proposer_index is not null and slot is not null").select(
        F.col("proposer_index").alias("validator_index"),
        F.shiftright("slot", 16).alias("stretch"),
        F.col("predicted_client").alias("client"),
        "slot",
        F.lit(1).alias("blocks"),
    )
    runs = _client_runs(_client_runs(rows, ["validator_index", "stretch"]).drop("stretch"), ["validator_index"])
    following = F.lead("slot").over(Window.partitionBy("validator_index").orderBy("slot", "client"))
    return runs.select("validator_index", "client", F.col("slot").alias("from_slot"), following.alias("until_slot"), "blocks")


def entity_concentration(deposits: DataFrame, labels: DataFrame) -> DataFrame:
    """How few entities hold more than a third, half and two thirds of all validators.

    Entities are counted by their number of validators first. There are few
    different numbers, so the running totals go over a short table however
    many depositors there are.
    """
    pairs = staking.depositor_validators(deposits).where("depositor is not null and validator is not null")
    known = labels.where("label is not null").distinct()
    entity = F.struct("label", F.when(F.col("label").isNull(), F.col("depositor")).alias("depositor"))
    held = staking.with_labels(pairs, known).select(entity.alias("entity"), "validator").distinct().groupBy("entity").count()
    sizes = held.groupBy(F.col("count").alias("size")).agg(F.count(F.lit(1)).alias("entities"))
    larger = Window.orderBy(F.desc("size"))
    before, everything = larger.rowsBetween(Window.unboundedPreceding, -1), larger.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.col("size") * F.col("entities")
    summed = sizes.select(
        "size",
        own.alias("own"),
        F.coalesce(F.sum("entities").over(before), F.lit(0)).alias("entities_before"),
        F.coalesce(F.sum(own).over(before), F.lit(0)).alias("held_before"),
        F.sum(own).over(everything).alias("total"),
    )
    shares = F.array(*[F.struct(F.lit(a).alias("part"), F.lit(b).alias("of")) for a, b in ((1, 3), (1, 2), (2, 3))])
    goal, of = F.col("share.part") * F.col("total"), F.col("share.of")
    reached = summed.select("*", F.explode(shares).alias("share")).where(
        (of * F.col("held_before") <= goal) & (of * (F.col("held_before") + F.col("own")) > goal)
    )
    # Whole entities of this size until the sum is above the goal.
    more = F.expr("(share.part * total - share.of * held_before) div (share.of * size) + 1")
    return reached.select(
        F.concat_ws("/", "share.part", "share.of").alias("threshold"),
        (F.col("entities_before") + more).alias("entities"),
        ((F.col("held_before") + more * F.col("size")) / F.col("total")).alias("share"),
    )


# Validators --------------------------------------------------------------------


def validator_profile(
    records: DataFrame, deposits: DataFrame, labels: DataFrame, returns: DataFrame, blocks: DataFrame
) -> DataFrame:
    """One row per stored validator with its record, deposits, entity, return and client.

    Every table is reduced to one row per validator before it is joined.
    """
    best = F.struct(F.col("balance").isNull(), -F.col("balance"), F.col("pubkey").isNull(), "pubkey", "status")
    validators = (
        records.where("validatorindex is not null")
        .groupBy(F.col("validatorindex").alias("validator_index"))
        .agg(F.min_by(F.struct("pubkey", "status", "balance"), best).alias("r"))
        .select("validator_index", "r.*", chain.hex_key("pubkey").alias("validator"))
    )
    made = (
        deposits.distinct()
        .groupBy(chain.hex_key("validator").alias("validator"))
        .agg(
            F.min("block_time").alias("first_deposit"),
            chain.gwei_to_eth(F.sum("amount_gwei")).alias("deposited_eth"),
            F.min_by(chain.hex_key("depositor"), F.struct("block_number", chain.hex_key("depositor"))).alias("depositor"),
        )
    )
    entities = labels.groupBy(F.lower("depositor").alias("depositor")).agg(F.min("label").alias("label"))
    returned = returns.groupBy(F.col("validatorindex").alias("validator_index")).agg(F.max("performance31d").alias("month"))
    proposed = blocks.groupBy(F.col("proposer_index").alias("validator_index")).agg(
        F.max_by("predicted_client", "slot").alias("client"), F.count(F.lit(1)).alias("blocks")
    )
    joined = (
        validators.join(made, "validator", "left")
        .join(entities, "depositor", "left")
        .join(returned, "validator_index", "left")
        .join(proposed, "validator_index", "left")
    )
    return joined.select(
        "validator_index",
        "pubkey",
        "status",
        (F.col("balance") / 1e9).alias("balance_eth"),
        "first_deposit",
        F.col("deposited_eth").cast("double").alias("deposited_eth"),
        "depositor",
        F.coalesce("label", F.lit("Unknown")).alias("staking_entity"),
        (F.col("month") * 12 / F.lit(32_000_000_000)).alias("apr"),
        "client",
        F.coalesce("blocks", F.lit(0)).alias("blocks"),
    )


def validator_index_gaps(records: DataFrame, target: str) -> DataFrame:
    return missing_runs(records.select("validatorindex"), "validatorindex").select(
        F.lit(target).alias("target"), "first_missing", "last_missing", "missing"
    )


def client_return_summary(client_returns: DataFrame) -> DataFrame:
    rows = client_returns.select("client", "validator", "apr", "last_updated").distinct()
    return rows.groupBy("client").agg(
        F.count_distinct("validator").alias("validators"),
        F.avg("apr").alias("avg_apr"),
        F.min("apr").alias("min_apr"),
        F.max("apr").alias("max_apr"),
    )


def entity_return_summary(depositor_returns: DataFrame) -> DataFrame:
    return depositor_returns.groupBy("depositor_label").agg(
        F.count(F.lit(1)).alias("deposits"),
        F.avg("apr").alias("avg_apr"),
        F.min("apr").alias("min_apr"),
        F.max("apr").alias("max_apr"),
    )


def entity_validator_status(deposits: DataFrame, labels: DataFrame, records: DataFrame) -> DataFrame:
    entity = staking.with_entity(staking.depositor_validators(deposits), labels)
    joined = staking.join_validators(
        entity.select("validator", "staking_entity"),
        staking.distinct_validators(records).select("pubkey", "validatorindex", "status", "slashed"),
    )
    return joined.groupBy("staking_entity", "status").agg(
        F.count_distinct("validatorindex").alias("validators"),
        F.count_distinct(F.when(F.col("slashed"), F.col("validatorindex"))).alias("slashed"),
    )


def entity_balances(deposits: DataFrame, labels: DataFrame, records: DataFrame) -> DataFrame:
    """Validators per entity and the sum of their greatest balances, each validator once per entity."""
    entity = staking.with_entity(staking.depositor_validators(deposits), labels)
    reached = (
        staking.join_validators(entity.select("validator", "staking_entity"), records.select("pubkey", "validatorindex"))
        .select("staking_entity", "validatorindex")
        .distinct()
    )
    per_index = records.groupBy("validatorindex").agg(F.max("balance").alias("balance"))
    return reached.join(per_index, "validatorindex").groupBy("staking_entity").agg(
        F.count(F.lit(1)).alias("validators"),
        chain.gwei_to_eth(F.sum(F.col("balance").cast("decimal(38,0)"))).alias("balance_eth"),
    )


def activation_delay_by_month(deposits: DataFrame, records: DataFrame) -> DataFrame:
    """Mean days from a key's first deposit to its activation, by month of first deposit."""
    first = (
        staking.distinct_deposits(deposits)
        .groupBy("validator")
        .agg(F.min("block_time").alias("first_deposit"))
    )
    never = chain.never_epoch()
    activations = (
        staking.validator_keys(staking.distinct_validators(records))
        .where(F.col("activationepoch") != never)
        .groupBy("_pubkey_key")
        .agg(F.min("activationepoch").alias("activationepoch"))
    )
    joined = first.join(activations, first["validator"] == activations["_pubkey_key"])
    activation_seconds = F.lit(chain.GENESIS_TIME) + F.lit(chain.SECONDS_PER_EPOCH) * F.col("activationepoch").cast("long")
    delay_days = (activation_seconds - F.unix_seconds("first_deposit")).cast("double") / F.lit(86400.0)
    return joined.groupBy(chain.month_start("first_deposit").alias("deposit_month")).agg(
        F.count(F.lit(1)).alias("validators"), F.avg(delay_days).alias("avg_delay_days")
    )


def deposits_without_validator(deposits: DataFrame, records: DataFrame) -> DataFrame:
    keys = staking.validator_keys(records).select("_pubkey_key").distinct()
    unmatched = staking.distinct_deposits(deposits).join(
        keys, F.col("validator") == keys["_pubkey_key"], "left_anti"
    )
    return unmatched.groupBy("validator").agg(
        F.count(F.lit(1)).alias("deposits"),
        chain.gwei_to_eth(F.sum("amount_gwei")).alias("eth"),
        F.min("block_time").alias("first_block_time"),
    )


# Deposits ----------------------------------------------------------------------


def depositor_totals_from_deposits(deposits: DataFrame, as_of: _dt.datetime) -> DataFrame:
    since = F.lit(as_of - _dt.timedelta(days=30)).cast("timestamp")
    rows = staking.distinct_deposits(deposits)
    return rows.groupBy("depositor").agg(
        chain.gwei_to_eth(F.sum("amount_gwei")).alias("eth_deposited"),
        chain.gwei_to_eth(F.coalesce(F.sum(F.when(F.col("block_time") >= since, F.col("amount_gwei"))), F.lit(0))).alias(
            "eth_deposited_last_30days"
        ),
        F.count(F.lit(1)).alias("deposits"),
    )


def weekly_signups_from_deposits(deposits: DataFrame) -> DataFrame:
    rows = staking.distinct_deposits(deposits)
    validators = rows.groupBy("validator").agg(F.min("block_time").alias("t")).groupBy(
        chain.monday_of_week("t").alias("week")
    ).agg(F.count(F.lit(1)).alias("new_validators"))
    depositors = rows.groupBy("depositor").agg(F.min("block_time").alias("t")).groupBy(
        chain.monday_of_week("t").alias("week")
    ).agg(F.count(F.lit(1)).alias("new_depositors"))
    return validators.join(depositors, "week", "full").select(
        "week",
        F.coalesce("new_validators", F.lit(0)).alias("new_validators"),
        F.coalesce("new_depositors", F.lit(0)).alias("new_depositors"),
    )


def staking_totals_from_deposits(deposits: DataFrame) -> DataFrame:
    rows = staking.distinct_deposits(deposits)
    return rows.agg(
        F.count_distinct("validator").alias("num_validators"),
        F.count_distinct("depositor").alias("total_depositors"),
        F.sum("amount_gwei").alias("_gwei"),
    ).select(
        "num_validators",
        "total_depositors",
        chain.staked_eth("num_validators").alias("eth_deposited"),
        chain.gwei_to_eth("_gwei").alias("eth_amount"),
    )


def entity_deposit_flow(deposits: DataFrame, labels: DataFrame, cut: _dt.datetime) -> DataFrame:
    entity = staking.with_entity(staking.distinct_deposits(deposits), labels)
    recent = F.col("block_time") >= F.lit(cut).cast("timestamp")
    prior = F.col("block_time") < F.lit(cut).cast("timestamp")
    return entity.groupBy("staking_entity").agg(
        chain.gwei_to_eth(F.coalesce(F.sum(F.when(recent, F.col("amount_gwei"))), F.lit(0))).alias("eth_recent"),
        chain.gwei_to_eth(F.coalesce(F.sum(F.when(prior, F.col("amount_gwei"))), F.lit(0))).alias("eth_prior"),
        F.count(F.when(recent, F.lit(1))).alias("deposits_recent"),
        F.count(F.when(prior, F.lit(1))).alias("deposits_prior"),
    )


def depositor_validator_counts(deposits: DataFrame) -> DataFrame:
    return staking.distinct_deposits(deposits).groupBy("depositor").agg(
        F.count_distinct("validator").alias("validators")
    )


def top_depositors(deposits: DataFrame, k: int = 20) -> DataFrame:
    """Depositors ranked by distinct validators funded; ties at the cut are kept.

    The k-th largest count comes from a distributed top-k. Ranks come from the
    (at most k) distinct counts at or above it: rank = 1 + depositors with a
    greater count. No step orders all depositors in one task.
    """
    counts = depositor_validator_counts(deposits)
    cut = counts.select("validators").orderBy(F.desc("validators")).limit(k).agg(F.min("validators").alias("_cut"))
    # ``cut`` is a one-row aggregate.
    kept = counts.crossJoin(cut).where(F.col("validators") >= F.col("_cut")).drop("_cut")
    levels = kept.groupBy("validators").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("validators")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "validators", (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("depositor_rank")
    )
    return kept.join(F.broadcast(ranks), "validators").where(F.col("depositor_rank") <= k).select(
        "depositor", "validators", "depositor_rank"
    )


def approx_depositor_validators(deposits: DataFrame) -> DataFrame:
    rows = staking.normalized_deposits(deposits)
    return rows.groupBy("depositor").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("validator", F.lit(SKETCH_BITS))).alias("approx_validators")
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    keyed = labels.select(F.lower("depositor").alias("depositor"), "label", "depositor_type")
    return (
        keyed.groupBy("depositor")
        .agg(
            F.count_distinct(F.struct("label", "depositor_type")).alias("_pairs"),
            F.count_distinct("label").alias("labels"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where("_pairs > 1")
        .drop("_pairs")
    )


# Peers and lookups ----------------------------------------------------------------


def peer_client_versions(peers: DataFrame) -> DataFrame:
    """Peers per (client, version) and the version's share of its client.

    The share's window runs over the aggregated counts, one row per version,
    so a dominant client adds only its version count to one task.
    """
    counts = peers.groupBy("user_agent_name", "user_agent_version").agg(F.count(F.lit(1)).alias("nodes"))
    per_client = F.sum("nodes").over(Window.partitionBy("user_agent_name"))
    return counts.select(
        "user_agent_name", "user_agent_version", "nodes", (F.col("nodes") / per_client).cast("double").alias("share_of_client")
    )


def peer_country_counts(peers: DataFrame) -> DataFrame:
    return peers.groupBy("geo_location_country", "user_agent_name").agg(F.count(F.lit(1)).alias("nodes"))


def shared_ip_peers(peers: DataFrame) -> DataFrame:
    return (
        peers.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("peers"), F.count_distinct("user_agent_name").alias("consensus_clients"))
        .where("peers > 1")
    )


def departed_peers(peers: DataFrame, docs: DataFrame) -> DataFrame:
    live = docs.where(F.col("is_connectable")).select("node_id").distinct()
    return peers.join(live, "node_id", "left_anti").select("node_id", "ip", "user_agent_name", "nw_last_updated")


def lookup_hit_counts(ip_clients: DataFrame) -> DataFrame:
    hit = (F.col("client_name") != "") & F.col("client_name").isNotNull()
    return ip_clients.groupBy("last_updated").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(hit, F.lit(1))).alias("hits"),
        F.count_distinct("ip").alias("distinct_ips"),
    )


def current_ip_clients(ip_clients: DataFrame) -> DataFrame:
    """Latest lookup per ip; among equal times a hit wins, then greater id and name."""
    order = F.struct(
        "last_updated", (F.col("client_name") != "").alias("_hit"), "client_id", "client_name"
    )
    return (
        ip_clients.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.max_by(F.struct("client_id", "client_name", "last_updated"), order).alias("r"))
        .select("ip", "r.client_id", "r.client_name", "r.last_updated")
    )


# Client-diversity headline series -------------------------------------------------


def client_share_by_month(blocks: DataFrame) -> DataFrame:
    """Blocks per month and client with the client's share of the month's blocks.

    The share's window runs over the aggregated counts (one row per client
    and month), never over the block rows.
    """
    counts = blocks.groupBy(chain.month_start(chain.slot_to_date("slot")).alias("month"), "predicted_client").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    month_total = F.sum("blocks").over(Window.partitionBy("month"))
    return counts.select("month", "predicted_client", "blocks", (F.col("blocks") / month_total).cast("double").alias("share"))


def client_hosting_share(peers: DataFrame, ip_asn: DataFrame) -> DataFrame:
    """For each consensus client, the share of its peers on each hosting provider."""
    with_provider = peers.select("ip", "user_agent_name").join(ip_asn.select("ip", "asn_name"), "ip", "left")
    counts = with_provider.groupBy(
        F.col("user_agent_name").alias("consensus_client"),
        hosting_provider("asn_name").alias("hosting_provider_name"),
    ).agg(F.count(F.lit(1)).alias("nodes"))
    client_total = F.sum("nodes").over(Window.partitionBy("consensus_client"))
    return counts.select(
        "consensus_client", "hosting_provider_name", "nodes", (F.col("nodes") / client_total).cast("double").alias("share")
    )


def validator_status_changes(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Indexes whose newest landed record differs from the stored one in status, slashed or balance.

    ``landed`` is the decoded validator-info feed (``page_id`` per record); the
    newest record per index is the one from the greatest page_id. Stored
    indexes are never re-fetched by the cursor load, so this shows how stale
    the stored records are.
    """
    newest = landed.where(F.col("validatorindex").isNotNull()).groupBy("validatorindex").agg(
        F.max_by(F.struct("status", "slashed", "balance"), "page_id").alias("n")
    )
    stored = records.groupBy("validatorindex").agg(
        F.max_by(F.struct("status", "slashed", "balance"), "balance").alias("s")
    )
    joined = stored.join(newest, "validatorindex")
    changed = (
        ~F.col("s.status").eqNullSafe(F.col("n.status"))
        | ~F.col("s.slashed").eqNullSafe(F.col("n.slashed"))
        | ~F.col("s.balance").eqNullSafe(F.col("n.balance"))
    )
    return joined.where(changed).select(
        "validatorindex",
        F.col("s.status").alias("stored_status"),
        F.col("n.status").alias("landed_status"),
        F.col("s.slashed").alias("stored_slashed"),
        F.col("n.slashed").alias("landed_slashed"),
        (F.col("n.balance") - F.col("s.balance")).alias("balance_change_gwei"),
    )


def client_concentration_by_month(blocks: DataFrame) -> DataFrame:
    """Per month: clients seen, the leading client and its share, and the
    Herfindahl-Hirschman index (sum of squared block shares; 1 means a single
    client, 1/n an even split over n clients)."""
    shares = client_share_by_month(blocks)
    return shares.groupBy("month").agg(
        F.count(F.lit(1)).alias("clients"),
        F.max_by("predicted_client", F.struct("share", "predicted_client")).alias("top_client"),
        F.max("share").alias("top_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    )


def hosting_concentration(peers: DataFrame, ip_asn: DataFrame) -> DataFrame:
    """One row: providers seen, the leading provider and its share of peers,
    and the Herfindahl-Hirschman index of the provider shares."""
    shares = provider_share(peers, ip_asn)
    return shares.agg(
        F.count(F.lit(1)).alias("providers"),
        F.max_by("hosting_provider_name", F.struct("share", "hosting_provider_name")).alias("top_provider"),
        F.max("share").alias("top_share"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    )
