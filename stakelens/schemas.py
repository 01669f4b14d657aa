"""Declared schemas of the stored tables and of the landed payloads."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EPOCH = DecimalType(20, 0)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PEERS = _struct(
    ("node_id", StringType()),
    ("pubkey", StringType()),
    ("ip", StringType()),
    ("tcp_port", LongType()),
    ("udp_port", LongType()),
    ("user_agent_raw", StringType()),
    ("score", LongType()),
    ("is_connectable", StringType()),
    ("nw_last_connected", TimestampType()),
    ("nw_last_updated", TimestampType()),
    ("user_agent_name", StringType()),
    ("user_agent_version", StringType()),
    ("user_agent_os", StringType()),
    ("geo_location_name", StringType()),
    ("geo_location_domain", StringType()),
    ("geo_location_type", StringType()),
    ("geo_location_country", StringType()),
    ("geo_location_state", StringType()),
    ("geo_location_city", StringType()),
    ("geo_location_latitude", DoubleType()),
    ("geo_location_longitude", DoubleType()),
    ("sync_status", StringType()),
    ("last_updated", TimestampType()),
)

PEER_DOC = _struct(
    ("node_id", StringType()),
    ("pubkey", StringType()),
    ("ip", StringType()),
    ("tcp_port", LongType()),
    ("udp_port", LongType()),
    ("user_agent_raw", StringType()),
    ("score", LongType()),
    ("is_connectable", BooleanType()),
    ("last_connected", LongType()),
    ("last_updated", LongType()),
    ("user_agent", _struct(("name", StringType()), ("version", StringType()), ("os", StringType()))),
    (
        "geo_location",
        _struct(
            ("asn", _struct(("name", StringType()), ("domain", StringType()), ("type", StringType()))),
            ("country", StringType()),
            ("state", StringType()),
            ("city", StringType()),
            ("latitude", DoubleType()),
            ("longitude", DoubleType()),
        ),
    ),
    ("sync", _struct(("status", BooleanType()))),
)

IP_CLIENTS = _struct(
    ("ip", StringType()),
    ("client_id", StringType()),
    ("client_name", StringType()),
    ("last_updated", TimestampType()),
)

NODE_PAGES = _struct(("ip", StringType()), ("fetched_at", TimestampType()), ("html", StringType()))

ASN_RANGES = _struct(("network", StringType()), ("asn", LongType()), ("organization", StringType()))

IP_ASN = _struct(("ip", StringType()), ("asn", LongType()), ("asn_name", StringType()))

BLOCKS = _struct(
    ("proposer_index", LongType()),
    ("slot", LongType()),
    ("predicted_client", StringType()),
    ("last_updated", TimestampType()),
)

FEED_PAGES = _struct(
    ("page_id", LongType()),
    ("feed", StringType()),
    ("start_key", LongType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# Validator-info pages fetched again for validators already stored.
REFETCHED_PAGES = _struct(*[(f.name, f.dataType) for f in FEED_PAGES.fields if f.name != "feed"])

# Pages that could not be loaded.
QUARANTINED_PAGES = _struct(
    ("page_id", LongType()),
    ("feed", StringType()),
    ("http_status", IntegerType()),
    ("reason", StringType()),
    ("quarantined_at", TimestampType()),
)

# Block predictions without a key, as their page had them.
KEYLESS_BLOCKS = _struct(
    ("page_id", LongType()),
    ("fetched_at", TimestampType()),
    ("proposer_index", LongType()),
    ("slot", LongType()),
    ("best_guess_single", StringType()),
    ("best_guess_multi", StringType()),
    ("best_probability", DoubleType()),
)

# Blocks per month and client, counted for each load of the block table.
BLOCK_MONTHS = _struct(("proposal_month", DateType()), ("predicted_client", StringType()), ("blocks", LongType()))

# One element of a block-feed page.
BLOCK_PREDICTION = _struct(
    ("proposer_index", LongType()),
    ("slot", LongType()),
    ("best_guess_single", StringType()),
    ("best_guess_multi", StringType()),
    ("probability_map", MapType(StringType(), DoubleType())),
)

VALIDATOR_RECORDS = _struct(
    ("activationeligibilityepoch", EPOCH),
    ("activationepoch", EPOCH),
    ("balance", LongType()),
    ("effectivebalance", LongType()),
    ("exitepoch", EPOCH),
    ("lastattestationslot", LongType()),
    ("name", StringType()),
    ("pubkey", StringType()),
    ("slashed", BooleanType()),
    ("status", StringType()),
    ("validatorindex", LongType()),
    ("withdrawableepoch", EPOCH),
    ("withdrawalcredentials", StringType()),
)

VALIDATOR_RETURNS = _struct(
    ("balance", LongType()),
    ("performance1d", LongType()),
    ("performance31d", LongType()),
    ("performance365d", LongType()),
    ("performance7d", LongType()),
    ("rank7d", LongType()),
    ("validatorindex", LongType()),
)

DEPOSITS = _struct(
    ("block_number", LongType()),
    ("block_time", TimestampType()),
    ("depositor", StringType()),
    ("validator", StringType()),
    ("withdrawal_credential", StringType()),
    ("amount_gwei", LongType()),
)

NORMALIZED_DEPOSITS = _struct(
    ("block_number", LongType()),
    ("block_time", TimestampType()),
    ("depositor", StringType()),
    ("validator", StringType()),
    ("withdrawal_credential", StringType()),
)

DEPOSITOR_LABELS = _struct(("depositor", StringType()), ("label", StringType()), ("depositor_type", StringType()))

REMOTE_RESULTS = _struct(
    ("execution_id", StringType()),
    ("query_id", LongType()),
    ("state", StringType()),
    ("submitted_at", TimestampType()),
    ("params", StringType()),
    ("body", StringType()),
)

# Records of the remote datasets, as they appear in ``result.rows``.
WEEKLY_VALIDATOR_ROW = _struct(("first_deposit_week", StringType()), ("validator_count", LongType()))
WEEKLY_DEPOSITOR_ROW = _struct(("week", StringType()), ("depositor_count", LongType()))
DEPOSITOR_TOTALS_ROW = _struct(
    ("depositor", StringType()), ("eth_deposited", DoubleType()), ("eth_deposited_last_30days", DoubleType())
)
TOTAL_VALIDATORS_ROW = _struct(("num_validators", LongType()))
TOTAL_DEPOSITORS_ROW = _struct(("total_depositors", LongType()))
NEW_DEPOSIT_ROW = _struct(
    ("block_number", LongType()),
    ("block_time", StringType()),
    ("depositor", StringType()),
    ("validator", StringType()),
    ("withdrawal_credential", StringType()),
)

LEGACY_DEPOSIT_ROW = _struct(*[(f.name, f.dataType) for f in NEW_DEPOSIT_ROW.fields], ("amount_gwei", LongType()))

WEEKLY_VALIDATORS = _struct(("first_deposit_week", TimestampType()), ("validator_count", LongType()))
WEEKLY_DEPOSITORS = _struct(("week", TimestampType()), ("depositor_count", LongType()))
DEPOSITOR_TOTALS = _struct(
    ("depositor", StringType()), ("eth_deposited", DoubleType()), ("eth_deposited_last_30days", DoubleType())
)
STAKING_TOTALS = _struct(("num_validators", LongType()), ("total_depositors", LongType()))

# Stored tables as the jobs read them from a source folder.
STORED = {
    "peers": PEERS,
    "peer_docs": PEER_DOC,
    "ip_clients": IP_CLIENTS,
    "node_pages": NODE_PAGES,
    "asn_ranges": ASN_RANGES,
    "block_guesses": BLOCKS,
    "feed_pages": FEED_PAGES,
    "validator_records": VALIDATOR_RECORDS,
    "validator_returns": VALIDATOR_RETURNS,
    "deposits": DEPOSITS,
    "depositor_labels": DEPOSITOR_LABELS,
    "remote_results": REMOTE_RESULTS,
    "large_results": REMOTE_RESULTS,
    "refetched_pages": REFETCHED_PAGES,
}
