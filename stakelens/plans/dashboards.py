"""The derived and dashboard tables, as functions from DataFrames to a DataFrame.

Each function is one lazy plan; the caller decides where it is written.
Anything that depends on the clock takes ``as_of`` (an aware datetime).
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions import chain
from stakelens.functions.hosting import hosting_provider
from stakelens.operators import staking
from stakelens.operators.keys import distinct_row_violations, key_violations
from stakelens.operators.ranking import earliest_per_key, latest_per_key


def _months_back(day: _dt.date, months: int) -> _dt.date:
    index = day.year * 12 + (day.month - 1) - months
    return _dt.date(index // 12, index % 12 + 1, 1)


def trailing_window_start(as_of: _dt.datetime, months: int = 6) -> _dt.date:
    """First day of ``as_of``'s UTC month, ``months`` months back."""
    day = as_of.astimezone(_dt.timezone.utc).date()
    return _months_back(day, months)


def one_month_before(as_of: _dt.datetime) -> _dt.datetime:
    """Calendar month subtraction that keeps the time and clamps at month end."""
    utc = as_of.astimezone(_dt.timezone.utc)
    first = _months_back(utc.date(), 1)
    last_day = calendar.monthrange(first.year, first.month)[1]
    return utc.replace(year=first.year, month=first.month, day=min(utc.day, last_day))


def _as_of(as_of: _dt.datetime):
    return F.lit(as_of).cast("timestamp")


# Normalized deposit table -------------------------------------------------


def normalize_deposits(deposits: DataFrame) -> DataFrame:
    """Legacy deposit rows with '0x' + lower-case hex; repeats kept."""
    return staking.normalized_deposits(deposits)


# Validator table ------------------------------------------------------------


def dedup_validator_info(records: DataFrame) -> DataFrame:
    """Distinct validator records."""
    return staking.distinct_validators(records)


def validator_key_violations(records: DataFrame) -> DataFrame:
    """Indexes whose stored records disagree: ``validatorindex, distinct_rows, total_rows``."""
    return distinct_row_violations(records, "validatorindex")


# Block clients ----------------------------------------------------------------


def latest_block_client(blocks: DataFrame) -> DataFrame:
    """Predicted client of each proposer's latest block (ties kept)."""
    return latest_per_key(blocks, ["proposer_index"], "slot").select("proposer_index", "predicted_client")


def validator_latest_client(blocks: DataFrame) -> DataFrame:
    """``validator_index, client``: the latest block's client per validator."""
    return latest_block_client(blocks).select(
        F.col("proposer_index").alias("validator_index"), F.col("predicted_client").alias("client")
    )


def latest_client_violations(latest: DataFrame) -> DataFrame:
    return key_violations(latest, ["validator_index"])


def proposals_by_month(blocks: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Blocks per month and client, from six months before ``as_of``'s month on.

    The window on the computed date is also stated as a slot bound, so the
    Parquet scan skips row groups of older slots.
    """
    start = trailing_window_start(as_of)
    dated = (
        blocks.where(F.col("slot") >= F.lit(chain.first_slot_on_or_after(start)))
        .withColumn("slot_date", chain.slot_to_date("slot"))
        .where(F.col("slot_date") >= F.lit(start))
    )
    return (
        dated.groupBy(chain.month_start("slot_date").alias("proposal_month"), "predicted_client")
        .agg(F.count(F.lit(1)).alias("total_proposals"))
        .withColumn("last_updated", _as_of(as_of))
    )


def counted_proposals_by_month(counts: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """``proposals_by_month`` from counts of parts of the blocks: ``proposal_month, predicted_client, blocks``."""
    recent = counts.where(F.col("proposal_month") >= F.lit(trailing_window_start(as_of)))
    summed = recent.groupBy("proposal_month", "predicted_client").agg(F.sum("blocks").alias("total_proposals"))
    return summed.withColumn("last_updated", _as_of(as_of))


def first_proposals_by_month(blocks: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Validators by month and client of their first block, first blocks in the window only.

    The date filter follows the per-proposer minimum, so it cannot be pushed
    below it: validators first seen before the window never count.
    """
    start = trailing_window_start(as_of)
    first = earliest_per_key(blocks, ["proposer_index"], "slot").withColumn(
        "slot_date", chain.slot_to_date("slot")
    )
    return (
        first.where(F.col("slot_date") >= F.lit(start))
        .groupBy(chain.month_start("slot_date").alias("first_proposal_month"), "predicted_client")
        .agg(F.count_distinct("proposer_index").alias("total_validators"))
        .withColumn("last_updated", _as_of(as_of))
    )


def daily_proposals_by_client(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(chain.slot_to_date("slot").alias("slot_date"), "predicted_client").agg(
        F.count(F.lit(1)).alias("total_proposals")
    )


# Peers -------------------------------------------------------------------------


def client_pair_counts(peers: DataFrame, ip_clients: DataFrame) -> DataFrame:
    """Peers per (consensus client, execution client); unpaired peers get NULL.

    Every peer row pairs with every lookup row of its ip. Both sides are
    first counted per (ip, name), and the pair count is the product of the
    two counts, so an ip shared by many peers and looked up many times never
    expands into all its pairs.
    """
    per_peer = peers.groupBy("ip", "user_agent_name").agg(
        F.count(F.lit(1)).alias("_peers"), F.max("last_updated").alias("_last_updated")
    )
    per_lookup = (
        ip_clients.where(F.col("ip").isNotNull())
        .groupBy("ip", "client_name")
        .agg(F.count(F.lit(1)).alias("_lookups"))
    )
    paired = per_peer.join(per_lookup, "ip", "left")
    return paired.groupBy(
        F.col("user_agent_name").alias("consensus_client"), F.col("client_name").alias("execution_client")
    ).agg(
        F.sum(F.col("_peers") * F.coalesce(F.col("_lookups"), F.lit(1))).alias("total_nodes"),
        F.max("_last_updated").alias("last_updated"),
    )


def consensus_hosting_counts(peers: DataFrame, ip_asn: DataFrame) -> DataFrame:
    """Peers per (consensus client, hosting provider); ``ip_asn`` has one row per ip."""
    with_asn = peers.select("ip", "user_agent_name", "last_updated").join(
        ip_asn.select("ip", "asn_name"), "ip", "left"
    )
    return with_asn.groupBy(
        F.col("user_agent_name").alias("consensus_client"),
        hosting_provider("asn_name").alias("hosting_provider_name"),
    ).agg(F.count(F.lit(1)).alias("total_nodes"), F.max("last_updated").alias("last_updated"))


# Returns -----------------------------------------------------------------------


def validator_client_returns(latest: DataFrame, returns: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Annualized return of each validator with its latest client; not aggregated."""
    joined = latest.join(
        returns.select("validatorindex", "performance31d"),
        latest["validator_index"] == returns["validatorindex"],
    )
    return joined.select(
        F.col("client"),
        F.col("validator_index").alias("validator"),
        chain.annualized_return("performance31d").alias("apr"),
        _as_of(as_of).alias("last_updated"),
    )


def depositor_returns(
    deposits: DataFrame, labels: DataFrame, validators: DataFrame, returns: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Return of each labelled deposit's validator, one row per joined deposit."""
    labelled = staking.with_labels(staking.normalized_deposits(deposits), labels, "inner")
    with_index = staking.join_validators(
        labelled.select("validator", "label"), validators.select("pubkey", "validatorindex")
    )
    joined = with_index.join(returns.select("validatorindex", "performance31d"), "validatorindex")
    return joined.select(
        F.col("label").alias("depositor_label"),
        chain.annualized_return("performance31d").alias("apr"),
        _as_of(as_of).alias("last_updated"),
    )


# Depositors --------------------------------------------------------------------


def depositor_staking(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """ETH per raw label; the NULL label shows as 'Others' beside a real 'Others'."""
    keyed = staking.label_keys(labels)
    joined = totals.join(keyed, F.lower(totals["depositor"]) == keyed["_depositor_key"], "left")
    grouped = joined.groupBy("label").agg(
        F.min("depositor_type").alias("depositor_type"),
        F.sum("eth_deposited").alias("total_eth_deposited"),
        F.sum("eth_deposited_last_30days").alias("eth_deposited_last_30days"),
    )
    return grouped.select(
        F.coalesce(F.col("label"), F.lit("Others")).alias("depositor_label"),
        "depositor_type",
        "total_eth_deposited",
        "eth_deposited_last_30days",
    )


def staking_overview(
    weekly_validators: DataFrame,
    weekly_depositors: DataFrame,
    totals: DataFrame,
    as_of: _dt.datetime,
) -> DataFrame:
    """One row of totals and one-month growth ratios; none without totals."""
    cut = F.lit(one_month_before(as_of)).cast("timestamp")

    def split_sum(df: DataFrame, time_col: str, count_col: str, prefix: str) -> DataFrame:
        t, n = F.col(time_col), F.col(count_col)
        return df.agg(
            F.sum(F.when(t >= cut, n).otherwise(0)).alias(f"new_{prefix}"),
            F.sum(F.when(t < cut, n).otherwise(0)).alias(f"prev_{prefix}"),
        )

    deps = split_sum(weekly_depositors, "week", "depositor_count", "depositors")
    vals = split_sum(weekly_validators, "first_deposit_week", "validator_count", "validators")
    # Each side is a one-row aggregate, so these cross joins pair single rows.
    row = totals.crossJoin(deps).crossJoin(vals)
    return row.select(
        F.col("num_validators").cast("long").alias("num_validators"),
        F.col("total_depositors").cast("long").alias("total_depositors"),
        chain.staked_eth(F.col("num_validators").cast("long")).alias("eth_deposited"),
        chain.growth_ratio("new_depositors", "prev_depositors").alias("depositor_change"),
        chain.growth_ratio("new_validators", "prev_validators").alias("validator_change"),
        _as_of(as_of).alias("last_updated"),
    )


def staking_client_distribution(
    deposits: DataFrame, labels: DataFrame, validators: DataFrame, latest: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Joined deposits per staking entity and latest client, sorted by entity.

    Deposits are first counted per (depositor, validator key), so the joins
    carry one row per funded key instead of one per deposit, and the result
    sums those counts.
    """
    per_key = staking.normalized_deposits(deposits).groupBy("depositor", "validator").agg(
        F.count(F.lit(1)).alias("_deposits")
    )
    entity = staking.with_entity(per_key, labels, "Unknown")
    with_index = staking.join_validators(
        entity.select("validator", "staking_entity", "_deposits"), validators.select("pubkey", "validatorindex")
    )
    joined = with_index.join(latest, with_index["validatorindex"] == latest["validator_index"])
    return (
        joined.groupBy("staking_entity", "client")
        .agg(F.sum("_deposits").alias("tot_validators"))
        .withColumn("last_updated", _as_of(as_of))
        .orderBy(F.lower("staking_entity"), "staking_entity", "client")
    )
