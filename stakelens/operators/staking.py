"""Deposit, label and validator building blocks shared by the staking tables.

Hex identifiers arrive with different prefixes and cases; every join key
here is '0x' + lower-case hex, so joins are plain equi-joins.

Skew: a few depositors make most deposits. Spark broadcasts the labels as long
as they are small, so deposits then aren't shuffled on ``depositor``; beyond
that, adaptive execution splits the hot partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.chain import hex_key

DEPOSIT_COLUMNS = ["block_number", "block_time", "depositor", "validator", "withdrawal_credential"]


def normalized_deposits(deposits: DataFrame, keep_amount: bool = False) -> DataFrame:
    """Deposits with '0x' + lower-case hex keys; one row per input row."""
    cols = [
        F.col("block_number"),
        F.col("block_time"),
        hex_key("depositor").alias("depositor"),
        hex_key("validator").alias("validator"),
        hex_key("withdrawal_credential").alias("withdrawal_credential"),
    ]
    if keep_amount:
        cols.append(F.col("amount_gwei"))
    return deposits.select(*cols)


def distinct_deposits(deposits: DataFrame) -> DataFrame:
    """Normalized deposits with the amount, exact repeats counted once."""
    return normalized_deposits(deposits, keep_amount=True).distinct()


def depositor_validators(deposits: DataFrame) -> DataFrame:
    """Distinct pairs of depositor and validator key, for views that ignore the deposits between them."""
    return deposits.select(hex_key("depositor").alias("depositor"), hex_key("validator").alias("validator")).distinct()


def label_keys(labels: DataFrame) -> DataFrame:
    """Labels keyed by lower-case depositor address."""
    return labels.select(
        F.lower("depositor").alias("_depositor_key"), F.col("label"), F.col("depositor_type")
    )


def with_labels(deposits: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Each deposit with every label of its depositor (ignoring case).

    ``how='left'`` keeps unlabelled deposits with a NULL label.
    """
    keyed = label_keys(labels)
    return deposits.join(keyed, deposits["depositor"] == keyed["_depositor_key"], how).drop("_depositor_key")


def with_entity(deposits: DataFrame, labels: DataFrame, default: str = "Unknown") -> DataFrame:
    """Deposits with ``staking_entity`` = label, or ``default`` without one."""
    return with_labels(deposits, labels, "left").withColumn(
        "staking_entity", F.coalesce(F.col("label"), F.lit(default))
    )


def distinct_validators(records: DataFrame) -> DataFrame:
    """Distinct validator records (all columns equal, NULLs equal)."""
    return records.distinct()


def validator_keys(records: DataFrame) -> DataFrame:
    """Validator records with ``_pubkey_key`` = lower-case public key."""
    return records.withColumn("_pubkey_key", F.lower("pubkey"))


def join_validators(deposits: DataFrame, validators: DataFrame, how: str = "inner") -> DataFrame:
    """Deposits joined to validator records on public key, ignoring case."""
    keyed = validator_keys(validators).drop("pubkey")
    return deposits.join(keyed, deposits["validator"] == keyed["_pubkey_key"], how).drop("_pubkey_key")
