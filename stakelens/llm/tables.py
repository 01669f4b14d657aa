"""Tables between the steps of an operator, and texts mapped in Arrow tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakelens.llm.words import text_slices


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, else one in the SQL warehouse."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


def saved(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Later steps start from the written files, so a lost executor costs only
    its running tasks. Each call has a folder of its own under
    ``<shared folder>/corpus``; these may be cleared when no job is running.
    """
    folder = f"{shared_folder(rows.sparkSession)}/corpus/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def map_texts(rows: DataFrame, function: Callable[[pa.Array], dict], made: str) -> DataFrame:
    """Replace the column ``text`` of ``rows`` by columns computed from it.

    ``function`` gets a slice of whole texts of bounded size and returns an
    array for each column of the DDL string ``made``. The other columns of
    ``rows`` stay.
    """
    others = [name for name in rows.columns if name != "text"]
    new = StructType.fromDDL(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(batch.schema.get_field_index("text"))):
                part = batch.slice(start, len(texts))
                columns = [part.column(part.schema.get_field_index(name)) for name in others]
                result = function(texts)
                columns += [pa.array(result[name]) for name in new.fieldNames()]
                yield pa.RecordBatch.from_arrays(columns, names=others + new.fieldNames())

    return rows.mapInArrow(run, StructType(rows.select(*others).schema.fields + new.fields))
