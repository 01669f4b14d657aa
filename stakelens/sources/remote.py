"""Decoders for landed remote query executions (``remote_results``).

Each execution row carries its state and the JSON body of its result
(``{"result": {"rows": [...]}}``). A dataset's current content is the rows
of its latest *completed* execution; newer failed, running or cancelled
executions are ignored. The deposit dataset instead appends the records of
every completed execution beyond the stored cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from stakelens.functions.chain import hex_key, utc_text_to_timestamp
from stakelens.schemas import (
    DEPOSITOR_LABELS,
    DEPOSITOR_TOTALS_ROW,
    LEGACY_DEPOSIT_ROW,
    NEW_DEPOSIT_ROW,
    TOTAL_DEPOSITORS_ROW,
    TOTAL_VALIDATORS_ROW,
    WEEKLY_DEPOSITOR_ROW,
    WEEKLY_VALIDATOR_ROW,
)

COMPLETED = "QUERY_STATE_COMPLETED"

# Remote dataset ids and how each lands: (query id, target table, load mode).
WEEKLY_VALIDATOR_SIGNUPS = 4100213
WEEKLY_DEPOSITOR_SIGNUPS = 4100913
DEPOSITOR_TOTALS = 4100742
TOTAL_VALIDATORS = 4101106
TOTAL_DEPOSITORS = 4101131
NEW_DEPOSITS = 4100587
LEGACY_DEPOSITS = 4100978
LABELS = 4101184

DATASETS = [
    (WEEKLY_VALIDATOR_SIGNUPS, "dn_validators_signup_weekly", "replace"),
    (WEEKLY_DEPOSITOR_SIGNUPS, "dn_depositors_signup_weekly", "replace"),
    (DEPOSITOR_TOTALS, "dn_depositor_info", "replace"),
    (TOTAL_VALIDATORS, "dn_total_validators", "replace"),
    (TOTAL_DEPOSITORS, "dn_total_depositors", "replace"),
    (LABELS, "depositor_labels", "replace"),
    (NEW_DEPOSITS, "dn_validators", "append"),
    (LEGACY_DEPOSITS, "deposits", "append"),
]

ROW_SCHEMAS = {
    WEEKLY_VALIDATOR_SIGNUPS: WEEKLY_VALIDATOR_ROW,
    WEEKLY_DEPOSITOR_SIGNUPS: WEEKLY_DEPOSITOR_ROW,
    DEPOSITOR_TOTALS: DEPOSITOR_TOTALS_ROW,
    TOTAL_VALIDATORS: TOTAL_VALIDATORS_ROW,
    TOTAL_DEPOSITORS: TOTAL_DEPOSITORS_ROW,
    NEW_DEPOSITS: NEW_DEPOSIT_ROW,
    LEGACY_DEPOSITS: LEGACY_DEPOSIT_ROW,
    LABELS: DEPOSITOR_LABELS,
}


def _rows_of(body, row_schema: StructType):
    schema = StructType().add("result", StructType().add("rows", ArrayType(row_schema)))
    return F.from_json(body, schema)["result"]["rows"]


def completed(results: DataFrame, query_id: int | None = None) -> DataFrame:
    done = results.where(F.col("state") == COMPLETED)
    return done if query_id is None else done.where(F.col("query_id") == query_id)


def latest_completed(results: DataFrame, query_id: int) -> DataFrame:
    """The latest completed execution of ``query_id`` (greatest submitted_at, then execution_id).

    The latest id is found on the small columns first and the body is then
    fetched with a semi-join, so result bodies never pass through an
    aggregation.
    """
    done = completed(results, query_id)
    latest_id = done.groupBy("query_id").agg(
        F.max_by("execution_id", F.struct("submitted_at", "execution_id")).alias("execution_id")
    )
    return done.join(latest_id, ["query_id", "execution_id"], "left_semi").select(
        "query_id", "execution_id", "submitted_at", "body"
    )


def latest_rows(results: DataFrame, query_id: int) -> DataFrame:
    """Records of the latest completed execution of ``query_id``, repeats kept."""
    row_schema = ROW_SCHEMAS[query_id]
    latest = latest_completed(results, query_id)
    return latest.select(F.posexplode(_rows_of(F.col("body"), row_schema)).alias("row_pos", "r")).select(
        "row_pos", "r.*"
    )


def weekly_validator_signups(results: DataFrame) -> DataFrame:
    rows = latest_rows(results, WEEKLY_VALIDATOR_SIGNUPS)
    return rows.select(
        utc_text_to_timestamp("first_deposit_week").alias("first_deposit_week"),
        F.col("validator_count").cast("long").alias("validator_count"),
    )


def weekly_depositor_signups(results: DataFrame) -> DataFrame:
    rows = latest_rows(results, WEEKLY_DEPOSITOR_SIGNUPS)
    return rows.select(
        utc_text_to_timestamp("week").alias("week"),
        F.col("depositor_count").cast("long").alias("depositor_count"),
    )


def depositor_totals(results: DataFrame) -> DataFrame:
    rows = latest_rows(results, DEPOSITOR_TOTALS)
    return rows.select("depositor", "eth_deposited", "eth_deposited_last_30days")


def staking_totals_part(results: DataFrame, query_id: int) -> DataFrame:
    """The first record of a one-row totals dataset (at most one row)."""
    column = ROW_SCHEMAS[query_id].fieldNames()[0]
    return latest_rows(results, query_id).where("row_pos = 0").select(column)


def staking_totals(results: DataFrame) -> DataFrame:
    """One row from the first record of each totals dataset; none if either is missing."""
    validators = staking_totals_part(results, TOTAL_VALIDATORS)
    depositors = staking_totals_part(results, TOTAL_DEPOSITORS)
    # Both sides hold at most one row, so this cross join pairs single rows.
    return validators.crossJoin(depositors)


def new_deposit_records(results: DataFrame) -> DataFrame:
    """Normalized deposit records of every completed deposit-query execution."""
    done = completed(results, NEW_DEPOSITS)
    rows = done.select(F.explode(_rows_of(F.col("body"), NEW_DEPOSIT_ROW)).alias("r")).select("r.*")
    return rows.where(F.col("block_number").isNotNull()).select(
        "block_number",
        utc_text_to_timestamp("block_time").alias("block_time"),
        hex_key("depositor").alias("depositor"),
        hex_key("validator").alias("validator"),
        hex_key("withdrawal_credential").alias("withdrawal_credential"),
    )


def legacy_deposit_records(results: DataFrame) -> DataFrame:
    """Deposit records of every completed legacy execution, hex as given."""
    done = completed(results, LEGACY_DEPOSITS)
    rows = done.select(F.explode(_rows_of(F.col("body"), LEGACY_DEPOSIT_ROW)).alias("r")).select("r.*")
    return rows.where(F.col("block_number").isNotNull()).withColumn("block_time", utc_text_to_timestamp("block_time"))


def depositor_labels(results: DataFrame) -> DataFrame:
    """Depositor labels of the latest completed execution, repeats kept."""
    return latest_rows(results, LABELS).drop("row_pos")


# A number outside strings, found from the end of the one before.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def result_fields(results: DataFrame) -> DataFrame:
    """Completed executions' records as (execution_id, query_id, submitted_at, row_pos, field, value).

    Values are the JSON text of each field: numbers as written, strings
    unquoted, nested values as compact JSON, JSON null as NULL.
    """
    done = completed(results)
    record = MapType(StringType(), StringType())
    # A reader prints numbers anew and may lose digits, so they are read as text;
    # nested values come from the body as it is, where their numbers have no quotes.
    quoted = _rows_of(F.regexp_replace("body", _BARE_NUMBER, '$1"$2"'), record)
    rows = F.zip_with(
        quoted,
        _rows_of(F.col("body"), record),
        lambda text, plain: F.map_zip_with(text, plain, lambda _, a, b: F.when(b.rlike(r"^[\[{]"), b).otherwise(a)),
    )
    per_row = done.select(
        "execution_id", "query_id", "submitted_at", F.posexplode(rows).alias("row_pos", "record")
    )
    return per_row.select(
        "execution_id",
        "query_id",
        "submitted_at",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.explode("record").alias("field", "value"),
    )
