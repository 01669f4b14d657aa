"""Session helpers: UTC, the job clock, and where jobs keep their tables."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# Conf keys read by the jobs. All are optional.
STORE_DIR_CONF = "stakelens.store.dir"
AS_OF_CONF = "stakelens.as_of"

# Gives the clock where the session doesn't, for processes that replay old data.
AS_OF_VARIABLE = "STAKELENS_AS_OF"


def local_session(app: str = "stakelens", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Every date and time in the jobs is UTC, whatever the cluster's zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def job_as_of(spark: SparkSession) -> _dt.datetime:
    """The clock of a job run: ``stakelens.as_of`` or the environment's ``STAKELENS_AS_OF``, else now."""
    text = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    if text:
        parsed = _dt.datetime.fromisoformat(text)
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def store_root(spark: SparkSession) -> str:
    """Shared folder that holds written tables.

    ``stakelens.store.dir`` wins; otherwise a folder under the cluster's SQL
    warehouse, which is shared storage on a real cluster.
    """
    root = spark.conf.get(STORE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/stakelens"


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables that all executors share: ``spark.checkpoint.dir``, else the store's."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return folder.rstrip("/") + "/stakelens" if folder else store_root(spark) + "/steps"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
