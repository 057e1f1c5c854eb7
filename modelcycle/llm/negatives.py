"""Hard negatives: rows that look much like an anchor but carry another label.

Vectors of whole numbers are cut into tiles of rows, sorted by label.  Anchor tiles meet candidate tiles in Strassen's
multiplication, which gives exact scores with fewer products than row by row.  Each pair of tiles leaves the few best rows for an
anchor, and such short lists merge into the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelcycle.session import materialize

#: Rows of an anchor tile and of a candidate tile.
ANCHORS, CANDIDATES = 128, 2048
#: Candidates, about, that one task compares with all anchors.
GROUP = 1 << 17
#: Matrices with a side up to this are multiplied row by row.
LEAF = 16

_TILE = {"slot": pa.int64(), "first": pa.int64(), "last": pa.int64()} | dict.fromkeys(
    ("vector", "id", "label", "at", "wanted", "scores"), pa.binary())


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by Strassen's method, for 64-bit whole numbers.

    Sums may wrap around on the way; the result is exact if it fits into 64 bits.
    """
    rows, columns = len(a), b.shape[1]
    halvings = max((max(min(rows, len(b), columns), 1) - 1) // LEAF, 0).bit_length()
    pad = lambda x: np.pad(x, [(0, -n % (1 << halvings)) for n in x.shape])
    return _halved(pad(a), pad(b), halvings)[:rows, :columns]


def _halved(a: np.ndarray, b: np.ndarray, halvings: int) -> np.ndarray:
    if not halvings:
        return a @ b
    m, k, n = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a1, a2, a3, a4 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b1, b2, b3, b4 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    of = lambda x, y: _halved(x, y, halvings - 1)
    p1, p2, p3, p4 = of(a1 + a4, b1 + b4), of(a3 + a4, b1), of(a1, b2 - b4), of(a4, b3 - b1)
    p5, p6, p7 = of(a1 + a2, b4), of(a3 - a1, b1 + b2), of(a2 - a4, b3 + b4)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out


def best(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each owner, ties by the smaller id.

    Lists that are joined end to end merge the same way, so the best of parts give the best of all.
    """
    order = np.lexsort((ids, -score, owner))
    owner = owner[order]
    return order[np.arange(len(owner)) - np.searchsorted(owner, owner) < k]


def _best_cells(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` best cells that fit, in each row."""
    if scores.shape[1] > k:
        held = np.where(fits, scores, np.iinfo(np.int64).min)
        fits = fits & (scores >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(fits)
    some = best(row, scores[row, column], ids[column], k)
    return row[some], column[some]


def _tiles(rows: DataFrame, size: int, groups: int) -> DataFrame:
    """Rows of ``id``, ``label``, ``vector``, ``wanted`` and ``scores``, ``size`` to a tile, with few labels in each."""
    narrow = lambda x: x.astype(next(t for t in ("<i2", "<i4", "<i8") if (x.astype(t) == x).all())).tobytes()

    def tile(rows: pa.RecordBatch) -> list:
        labels = rows["label"].to_numpy()
        at = np.repeat(np.arange(len(labels)), rows["wanted"].value_lengths().to_numpy())
        lists = [rows[name].flatten().to_numpy() for name in ("wanted", "scores")]
        return [TaskContext.get().partitionId(), int(labels[0]), int(labels[-1]), narrow(rows["vector"].flatten().to_numpy()),
                *(x.tobytes() for x in (rows["id"].to_numpy(), labels, at, *lists))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = zip(*_TILE.items(), strict=True)
        held: list[pa.RecordBatch] = []
        for batch in (*batches, None):
            held += [] if batch is None else [batch]
            while sum(map(len, held)) >= (size if batch is not None else 1):
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(tile(rows[:size]), types, strict=True)], names)
                held = [rows[size:]]

    schema = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in _TILE.items())
    return rows.repartitionByRange(groups, "label", "id").sortWithinPartitions("label", "id").mapInArrow(cut, schema)


def _meet(anchors: DataFrame, tiles: DataFrame, groups: int, condition: str) -> DataFrame:
    """Anchor tiles beside candidate tiles, where ``condition`` holds.  A task has one group of candidates, and all anchors pass by."""
    passing = anchors.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).repartition(groups, "slot")
    both = passing.alias("a").hint("merge").join(tiles.repartition(groups, "slot").alias("c"), F.expr(f"a.slot = c.slot and {condition}"))
    return both.select(*(F.col(f"a.{x}").alias(f"anchor_{x}") for x in ("id", "label", "vector")), "a.at", "a.wanted", "a.scores",
                       "c.id", "c.label", "c.vector")


def _scored(batch: pa.RecordBatch, size: int) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """The columns of each pair of tiles as arrays, and the scores of its anchors with its candidates."""
    for row in batch.to_pylist():
        sides = []
        for name, ids in (("anchor_vector", "anchor_id"), ("vector", "id")):
            count, data = len(row[ids]) // 8, row.pop(name)
            sides.append(np.frombuffer(data, f"<i{len(data) // (count * size)}").astype(np.int64).reshape(count, size))
        yield {name: np.frombuffer(value, np.int64) for name, value in row.items()}, product(sides[0], sides[1].T)


def _merged(parts: list[tuple], k: int, keys: int, names: list[str]) -> pa.RecordBatch:
    """The ``k`` best of lists of keys, score and id, for each of the keys' values."""
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * len(names)
    owner = np.unique(np.stack(columns[:keys], axis=1), axis=0, return_inverse=True)[1].reshape(-1)
    some = best(owner, columns[-2], columns[-1], k)
    return pa.record_batch([pa.array(x[some]) for x in columns], names)


def _ranked(rows: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The best rows of another label for each anchor and positive, but none that scores too near to the positive.

    ``vector_col`` holds whole numbers, and a score is the inner product with the anchor; a hundred times a score has to fit into
    64 bits.  Anchors are rows that meet ``anchors``, a condition on ``id``.  An anchor's positives are the first ``positives``
    other rows of its label.  Negatives score ``low`` to ``high`` percent of the positive, so a positive below zero has none.
    Higher scores come first, ties by the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.  Rows
    take no part if their id or label is null, or if their vector is null, empty, holds a null or has another length than most.
    Rows that share an id count once, with the least label and vector.  Other columns are ignored.
    """
    spark = rows.sparkSession
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<long>").alias("vector"))
              .where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
              .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    usable = materialize(usable)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not usual:
        return spark.createDataFrame([], result)
    size, nothing = usual["size"], F.array().cast("array<long>")
    usable = usable.where(F.size("vector") == size).withColumns({"wanted": nothing, "scores": nothing})
    groups = max(ceil(usual["count"] / GROUP), spark.sparkContext.defaultParallelism)
    tiles, asked = materialize(_tiles(usable, CANDIDATES, groups)), usable.where(anchors)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for pair, scores in _scored(batch, size):
                same = (pair["anchor_label"][:, None] == pair["label"]) & (pair["anchor_id"][:, None] != pair["id"])
                row, column = _best_cells(scores, same, pair["id"], positives)
                parts.append((pair["anchor_id"][row], scores[row, column], pair["id"][column]))
            yield _merged(parts, positives, 1, ["anchor_id", "score", "id"])

    shared_label = "a.first <= c.last and c.first <= a.last"
    found = _meet(_tiles(asked, ANCHORS, groups), tiles, groups, shared_label).mapInArrow(near, "anchor_id long, score long, id long")
    found = (_ranked(found, ["anchor_id"], "score", "id", positives).groupBy("anchor_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
             .select("anchor_id", F.col("found.id").alias("wanted"), F.col("found.score").alias("scores")))
    asked = materialize(asked.drop("wanted", "scores").join(found, F.col("id") == F.col("anchor_id")).drop("anchor_id"))

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for pair, scores in _scored(batch, size):
                other = pair["anchor_label"][:, None] != pair["label"]
                nth = np.arange(len(pair["at"])) - np.searchsorted(pair["at"], pair["at"])
                for n in range(positives):  # one positive of every anchor at a time
                    at, positive, wanted = (pair[name][nth == n] for name in ("at", "scores", "wanted"))
                    fits = other[at] & (100 * scores[at] >= low * positive[:, None]) & (100 * scores[at] <= high * positive[:, None])
                    row, column = _best_cells(scores[at], fits, pair["id"], negatives)
                    parts.append((pair["anchor_id"][at[row]], wanted[row], positive[row], scores[at[row], column], pair["id"][column]))
            yield _merged(parts, negatives, 3, names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_score", "negative_id"]
    other_label = "not (a.first = a.last and c.first = c.last and a.first = c.first)"
    found = _meet(_tiles(asked, ANCHORS, groups), tiles, groups, other_label).mapInArrow(far, ", ".join(f"{name} long" for name in names))
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def vector_negatives(rows: DataFrame, *, steps: int = 256) -> DataFrame:
    """:func:`hard_negatives` of every hundredth row of ``vec_id``, ``label`` and ``embedding``.

    Components are rounded down to steps of ``1 / steps``; rows with a null or infinite component or one that is no number take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return hard_negatives(rows.where(finite).select("vec_id", "label", whole.alias("embedding")), F.col("id") % 100 == 0)
