"""Column expressions for chain time, keys and amounts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beacon chain constants: genesis Unix time of slot 0, seconds per slot,
# seconds per epoch (32 slots), the "never" epoch, and the stake of one
# validator in gwei and in ETH.
GENESIS_TIME = 1606824023
SECONDS_PER_SLOT = 12
SECONDS_PER_EPOCH = 384
FAR_FUTURE_EPOCH = 18446744073709551615
STAKE_GWEI = 32_000_000_000
STAKE_ETH = 32
GWEI_PER_ETH = 1_000_000_000

_MAX_LEN = 1 << 30


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_prefix(c: str | Column) -> Column:
    """'0x' followed by the text after the first two characters; NULL stays NULL."""
    return F.concat(F.lit("0x"), F.substring(col_(c), 3, _MAX_LEN))


def hex_key(c: str | Column) -> Column:
    """Join key for hex text: '0x' + lower case of the text after two characters."""
    return F.concat(F.lit("0x"), F.lower(F.substring(col_(c), 3, _MAX_LEN)))


def slot_seconds(slot: str | Column) -> Column:
    """Unix seconds of a slot's start."""
    return F.lit(GENESIS_TIME) + F.lit(SECONDS_PER_SLOT) * col_(slot).cast("long")


def slot_to_date(slot: str | Column) -> Column:
    """UTC calendar day of a slot; independent of the session time zone."""
    return F.date_from_unix_date(F.floor(slot_seconds(slot) / F.lit(86400)).cast("int"))


def first_slot_on_or_after(day: _dt.date) -> int:
    """Smallest slot whose UTC day is ``day`` or later (for scan pruning)."""
    seconds = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
    return max(0, -((GENESIS_TIME - seconds) // SECONDS_PER_SLOT))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col_(d), "MM")


def never_epoch() -> Column:
    """The "never" epoch as a ``decimal(20,0)`` literal."""
    return F.lit(Decimal(FAR_FUTURE_EPOCH)).cast("decimal(20,0)")


def annualized_return(performance31d: str | Column) -> Column:
    """31-day reward in gwei as a yearly fraction of a 32 ETH stake (a double)."""
    return (col_(performance31d) * F.lit(12)).cast("double") / F.lit(float(STAKE_GWEI))


def gwei_to_eth(c: str | Column) -> Column:
    return col_(c).cast("double") / F.lit(float(GWEI_PER_ETH))


def staked_eth(validators: str | Column) -> Column:
    return col_(validators) * F.lit(STAKE_ETH)


def growth_ratio(new: str | Column, prev: str | Column) -> Column:
    """``new / prev`` as a double; NULL when ``prev`` is 0 or NULL."""
    return F.try_divide(col_(new).cast("double"), col_(prev).cast("double"))


def yes_no(flag: str | Column) -> Column:
    """'Y' for true, 'N' for false or NULL."""
    return F.when(col_(flag), F.lit("Y")).otherwise(F.lit("N"))


def utc_text_to_timestamp(c: str | Column) -> Column:
    """Parse remote result times such as '2022-12-19 00:00:00.000 UTC'."""
    text = F.regexp_replace(F.trim(col_(c)), r"\s*UTC$", "")
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    )


def monday_of_week(ts: str | Column) -> Column:
    """Monday 00:00:00 of the week containing a timestamp."""
    return F.date_trunc("week", col_(ts))


def strip_replacement_char(c: str | Column) -> Column:
    """Remove U+FFFD, the mark that invalid UTF-8 leaves behind."""
    return F.regexp_replace(col_(c), "�", "")
