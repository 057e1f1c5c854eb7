"""Readers and small helpers that the text operations share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.session import materialize
from modelcycle.sources.tables import table_path

#: Documents that Spark hands to Python at once: texts can be long.
BATCH = 1_000
#: The input columns of a table of documents.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of ``data_dir``.  From then on the session hands ``BATCH`` rows at most to Python at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
    return spark.read.parquet(table_path(data_dir, name))


def utf8(column: str):
    """The UTF-8 bytes of a text column; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph is connected to.

    ``edges`` has two long columns, ``a`` and ``b``.  Returns ``node`` and ``root``, one row for each
    node that has an edge to another one.  Each step points the larger neighbours of every node to the
    smallest one, then does the same for the smaller neighbours, until all nodes point straight at
    their root.  The steps only group and join, so no component ever has to fit into one task, and
    the number of steps grows with the logarithm of the longest chain.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.union(least.where("root < a")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = materialize(small.union(least).distinct())
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def sample_of(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the distinct ``key`` values with their rows, or all if there are fewer.

    A hash of the key decides, so that the same rows are picked each time.
    """
    share = most / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
