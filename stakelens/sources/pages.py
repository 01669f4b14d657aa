"""Node pages: execution-client fields parsed from landed HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions import html

CLIENT_ID_KEY = "Client id"
CLIENT_KEY = "Client"


def page_fields(pages: DataFrame, *kept: str) -> DataFrame:
    """Per page: ``ip, fetched_at, table_ok, client_id, client_name`` and the ``kept`` columns.

    The client fields are NULL when their key is absent or the table is not
    usable.
    """
    parsed = pages.select("ip", "fetched_at", *kept, html.first_table_rows("html").alias("_rows"))
    ok = html.table_ok(F.col("_rows"))
    entries = html.key_values(F.col("_rows"))
    return parsed.select(
        "ip",
        "fetched_at",
        ok.alias("table_ok"),
        F.when(ok, html.field(entries, CLIENT_ID_KEY)).alias("client_id"),
        F.when(ok, html.field(entries, CLIENT_KEY)).alias("client_name"),
        *kept,
    )


def latest_page_per_ip(pages: DataFrame) -> DataFrame:
    """Each ip's page with the greatest ``fetched_at`` (ties: greatest html)."""
    return (
        pages.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.max_by(F.struct("fetched_at", "html"), F.struct("fetched_at", "html")).alias("p"))
        .select("ip", "p.fetched_at", "p.html")
    )
