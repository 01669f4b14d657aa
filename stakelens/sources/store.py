"""The tables of a deployment: plain Parquet folders, partitioned by the load that wrote the rows.

An append writes one partition, ``load_id=<id>``. A load that runs again under
the same id replaces its own partition, so a repeated stream batch adds
nothing twice. Replacing a table writes a new folder beside the old one, since
the new rows may come from the old; which folder counts is a single row that
is written last. So a job that dies half way leaves the table as it was.

A store may be seeded from a folder of stored tables (``<name>.parquet``):
until a table is replaced, that file is part of it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stakelens.schemas import STORED
from stakelens.session import new_run_id, store_root

LOAD = "load_id"

# Tables written sorted within each file by their load cursor, so Parquet
# row-group statistics let cursor and range filters skip most of the data.
CLUSTER_COLUMNS = {
    "block_guesses": "slot",
    "validator_records": "validatorindex",
    "validator_returns": "validatorindex",
    "dn_validators": "block_number",
    "peers": "nw_last_updated",
}

# The folder of a table that was only appended to; its seed counts too.
FIRST = "first"

_REPLACEMENT = "folder string, made_at timestamp"


def _with_load(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(LOAD, StringType())])


class TableStore:
    """Tables of one deployment, optionally seeded from stored tables."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None, kept: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        # A store has one writer at a time, so what it knows of its tables stays
        # current. Without ``kept`` no later run opens the store again.
        self._kept = kept
        self._folders: dict[str, str] = {}
        self._schemas: dict[str, StructType] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, seed_dir: str) -> "TableStore":
        """A fresh store for one run, seeded from ``seed_dir``.

        Each run writes into its own folder under the shared store root, so
        reruns of a job over the same inputs start from the same tables.
        """
        return cls(spark, f"{store_root(spark)}/runs/{new_run_id()}", seed_dir, kept=False)

    def _folder(self, name: str) -> str:
        """The folder that holds the current loads of ``name``."""
        if name not in self._folders:
            latest = None
            if self._kept:
                try:
                    made = self.spark.read.schema(_REPLACEMENT).parquet(f"{self.root}/{name}/_replaced")
                    latest = made.agg(F.max_by("folder", "made_at")).first()[0]
                except AnalysisException:
                    pass
            self._folders[name] = latest or FIRST
        return f"{self.root}/{name}/{self._folders[name]}"

    def _loads(self, name: str, schema: StructType | None) -> DataFrame | None:
        """All rows that this store has written to ``name``, with their load; None if there are none."""
        folder = self._folder(name)
        schema = self._schemas.get(name) or schema
        try:
            reader = self.spark.read
            return (reader.schema(_with_load(schema)) if schema else reader).parquet(folder)
        except AnalysisException:
            return None

    def _seed(self, name: str, schema: StructType | None) -> DataFrame | None:
        if self.seed_dir is None:
            return None
        try:
            reader = self.spark.read
            return (reader.schema(schema) if schema else reader).parquet(f"{self.seed_dir}/{name}.parquet")
        except AnalysisException:
            return None

    def written(self, name: str) -> bool:
        """Whether this store has written rows of ``name``, now or in an earlier run."""
        return self._loads(name, STORED.get(name)) is not None

    def with_loads(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current rows of ``name`` with the load that wrote each; NULL for those of the seed."""
        schema = schema or STORED.get(name)
        loads = self._loads(name, schema)
        replaced = self._folders[name] != FIRST
        seed = None if replaced else self._seed(name, schema)
        if seed is not None:
            seed = seed.withColumn(LOAD, F.lit(None).cast("string"))
            return seed if loads is None else seed.unionByName(loads, allowMissingColumns=True)
        if loads is not None:
            return loads
        if schema is None:
            raise ValueError(f"table {name} does not exist and has no declared schema")
        return self.spark.createDataFrame([], _with_load(schema))

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current rows of ``name``."""
        return self.with_loads(name, schema).drop(LOAD)

    def loaded(self, name: str, prefix: str, schema: StructType) -> DataFrame:
        """Rows of ``name`` from loads whose id starts with ``prefix``; only their partitions are read."""
        loads = self._loads(name, schema)
        if loads is None:
            return self.spark.createDataFrame([], schema)
        return loads.where(F.col(LOAD).startswith(prefix)).select(*schema.fieldNames())

    def rows_written(self, name: str) -> int | None:
        """Rows of this run's latest write to ``name``, as counted while it was written."""
        return self._rows.get(name)

    def _write(self, name: str, df: DataFrame, folder: str) -> DataFrame:
        # The row count is observed while writing, so reports cost no extra pass.
        observed = Observation()
        if CLUSTER_COLUMNS.get(name) in df.columns:
            df = df.sortWithinPartitions(CLUSTER_COLUMNS[name])
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(folder)
        self._rows[name] = observed.get.get("rows")
        return self.spark.read.schema(df.schema).parquet(folder)

    def overwrite(self, name: str, df: DataFrame, accept: Callable[[DataFrame], bool] | None = None) -> DataFrame:
        """Replace ``name`` with ``df``, which may read it; returns the rows as written.

        If ``accept`` turns the written rows down, the table stays as it was.
        """
        made = _dt.datetime.now(_dt.timezone.utc)
        folder = f"{made:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        rows = self._write(name, df, f"{self.root}/{name}/{folder}/{LOAD}=all-{folder}")
        if accept is not None and not accept(rows):
            return rows
        if self._kept:
            row = self.spark.createDataFrame([(folder, made)], _REPLACEMENT).coalesce(1)
            row.write.mode("append").parquet(f"{self.root}/{name}/_replaced")
        self._folders[name], self._schemas[name] = folder, df.schema
        return rows

    def append(self, name: str, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Add the rows of ``df`` to ``name`` as one load; returns them as written.

        Without ``load_id`` the load is a new one; with it, its former rows are replaced.
        """
        return self._write(name, df, f"{self._folder(name)}/{LOAD}={load_id or 'load-' + uuid.uuid4().hex}")

    def replace_loads(self, name: str, df: DataFrame) -> None:
        """Replace the loads named in the column ``load_id`` of ``df``, which may read them; others stay."""
        if CLUSTER_COLUMNS.get(name) in df.columns:
            df = df.sortWithinPartitions(LOAD, CLUSTER_COLUMNS[name])
        writer = df.write.partitionBy(LOAD).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder(name))

    def stream_checkpoint(self, stream: str) -> str:
        """Checkpoint folder of a stream writing into this store.

        Under the cluster's ``spark.checkpoint.dir`` when it is set, else
        beside the tables.
        """
        shared = self.spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if shared:
            return f"{shared.rstrip('/')}/stakelens/{self.root.rsplit('/', 1)[-1]}/{stream}"
        return f"{self.root}/_streams/{stream}"

    def report(self, job: str, metrics: dict[str, object]) -> None:
        """Record load metrics of a job run in the ``load_reports`` table."""
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(job, key, None if value is None else str(value), now) for key, value in metrics.items()]
        schema = "job string, metric string, value string, reported_at timestamp"
        self.append("load_reports", self.spark.createDataFrame(rows, schema).coalesce(1))
