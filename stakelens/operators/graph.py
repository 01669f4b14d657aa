"""Connected components of a table of links, for graphs of any size and nodes with any number of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.session import shared_dir


def _written(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new folder that all executors share and read them back, so lineage stays short."""
    folder = f"{shared_dir(rows.sparkSession)}/graph/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _large_star(links: DataFrame) -> DataFrame:
    """Hang the greater neighbours of each node on the smallest node next to it."""
    both = links.union(links.select("parent", "node"))
    least = both.groupBy("node").agg(F.min("parent").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = links.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.union(least.select("node", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    The two columns of ``links`` name the ends of each link, in any order and
    any number of times. Links with a NULL end or from a node to itself
    connect nothing, and a node with no other link isn't in the result.

    Nodes are hung on ever smaller ones until every component is a star
    around its smallest node. That takes a number of rounds that grows with
    the logarithm of the graph, each with no more links than before. A node's
    links are only ever reduced to their minimum, never gathered.
    """
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    stars, seen = _written(ends.where("node > parent").distinct()), None
    while True:
        # Count and sum of hashes change whenever a link does.
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        stars = _written(_small_star(_large_star(stars)))
    centres = stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return stars.withColumnRenamed("parent", "component").union(centres)
