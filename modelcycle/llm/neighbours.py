"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree is a sorted array of long hash strings, one bit for each random plane.  A query finds the entries with its
longest prefixes by bisection.  All trees then shorten the prefix at the same time until there are enough
candidates, and the distances to these are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read
from modelcycle.session import materialize

TREES, BITS = 32, 60
#: Vectors of a shard, about; each has its own forest.
SHARD = 1 << 16
#: Entries of all trees of a shard that a query compares, at least.
ENTRIES = 1 << 16
#: Queries that are sent to the shards at once.
BLOCK = 1 << 15


class Forest:
    """Sorted hash strings of some vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * BITS))
        some = vectors[:2000] @ self.planes
        self.middle = np.median(some, axis=0)  # half of the vectors lie on each side of a plane
        strings = np.concatenate([self.strings(vectors[i:i + 4096]) for i in range(0, len(vectors), 4096)])
        self.order = np.argsort(strings, axis=0)
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > self.middle).reshape(len(vectors), TREES, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, strings: np.ndarray, entries: int) -> np.ndarray:
        """Places of the vectors that share the longest prefixes with a query, from all trees at one length."""
        ends = np.arange(BITS + 1, dtype=np.int64)  # bits that the prefix leaves out
        low = strings[:, None] >> ends << ends
        spans = np.array([np.searchsorted(mine, (a, a + (1 << ends))) for mine, a in zip(self.sorted.T, low, strict=True)])
        enough = np.flatnonzero((spans[:, 1] - spans[:, 0]).sum(axis=0) >= entries)
        level = enough[0] if len(enough) else BITS
        found = np.zeros(len(self.vectors), bool)
        for tree, (a, b) in enumerate(spans[:, :, level]):
            found[self.order[a:b, tree]] = True
        return np.flatnonzero(found)


def _usable(vector: str) -> Column:
    """Not null, not zero, and without components that are null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, *, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each row that meets ``queries``, a condition on ``vec_id``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go to
    the smaller id.  Rows take no part if their id is null or if their vector is null, empty, zero, not finite or of
    another length than most.  Rows that share an id count once, with the least of their vectors.  Every usable vector
    is in the index, but of equal vectors only the ``k + 1`` with the smallest ids can be among the nearest, so the
    others are left out of it.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & _usable("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    rows = materialize(rows)
    schema = "query_id long, vec_id long, score double"
    found = vectors.sparkSession.createDataFrame([], schema)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual:
        rows = rows.where(F.size("vector") == usual["n"])
        copies = Window.partitionBy("vector").orderBy("vec_id")
        index = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
        index = index.repartition(ceil(usual["count"] / SHARD), "vec_id")
        asked = rows.where(queries)
        blocks = ceil(asked.count() / BLOCK)
        for block in range(blocks):
            some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()  # about BLOCK rows
            if len(some):
                shared = vectors.sparkSession.sparkContext.broadcast((some["vec_id"].to_numpy(), np.stack(some["vector"])))
                found = found.union(index.mapInArrow(_search(shared, k), schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(shared, k: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b["vec_id"].to_numpy(), b["vector"].flatten().to_numpy()) for b in batches if b.num_rows]
        if not table:
            return
        ids = np.concatenate([x for x, _ in table])
        forest = Forest(np.concatenate([x for _, x in table]).reshape(len(ids), -1))
        asked, points = shared.value
        out = []
        for query, point, strings in zip(asked, points, forest.strings(points), strict=True):
            near = forest.candidates(strings, ENTRIES)
            near = near[ids[near] != query]
            score = np.sqrt(((forest.vectors[near] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k] if len(near) <= k else _least(score, ids[near], k)
            out.append((np.full(len(best), query), ids[near][best], score[best]))
        query, found, score = (np.concatenate(x) for x in zip(*out, strict=True))
        yield pa.record_batch({"query_id": pa.array(query), "vec_id": pa.array(found), "score": pa.array(score)})

    return of


def _least(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` least scores, ties by id."""
    some = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
    return some[np.lexsort((ids[some], score[some]))][:k]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all others."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
