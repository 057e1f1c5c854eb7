"""Passages of a benchmark in documents, with small changes.

Two texts within ``k`` edits of each other share many q-grams, all of them on neighbouring diagonals.  Shared
q-grams are counted in overlapping bands of diagonals; only bands with enough of them are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read

#: Characters of a q-gram; short items have shorter ones.
Q = 8
#: Characters of benchmark text that are looked for in one pass over the documents.
BLOCK = 1 << 22
#: Characters of a document that are searched at once.
PIECE = 1 << 20
#: Pairs of equal q-grams that are listed for each character of a text, at most; the most frequent q-grams are left out.
PAIRS = 16
_TABLE_BITS = 22
_EDIT, _NEVER = 1 << 40, 1 << 60


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


def grams(text: np.ndarray, q: int) -> np.ndarray:
    """A number for the ``q`` characters from each place on; equal ones have equal numbers."""
    if len(text) < q:
        return np.empty(0, np.uint64)
    if q == 1:
        return text.astype(np.uint64)
    half, factor = grams(text, q // 2), np.uint64(0x9E3779B97F4A7C15)
    both = half[:len(half) - q // 2] * factor + half[q // 2:]
    return both[:len(both) - 1] * factor + text[q - 1:].astype(np.uint64) if q % 2 else both


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> list[tuple[int, int, int]]:
    """Places of a whole item in ``text`` with up to ``budget`` edits, one for each end: edits, start and end.

    Only diagonals from ``low`` up to, not with, ``high`` are filled.  A cell holds its edits in the upper
    bits and its start in the lower ones, so that the least cell has both.
    """
    steps = np.arange(high - low) * _EDIT
    padded = np.full(high - low + len(item), -1)
    a, b = max(low, 0), min(high + len(item), len(text))
    padded[a - low:b - low] = text[a:b]
    at = np.arange(low, high)
    cells = np.where((at >= 0) & (at <= len(text)), at, _NEVER)
    for i, character in enumerate(item):
        across = cells + (padded[i:i + len(cells)] != character) * _EDIT
        down = np.append(cells[1:], _NEVER) + _EDIT
        cells = np.minimum(across, down)
        cells = np.minimum.accumulate(cells - steps) + steps
    # Cells past the end of the text only have edits that count too much.
    good = np.flatnonzero((cells < (budget + 1) * _EDIT) & (at + len(item) <= len(text)))
    edits, start = np.divmod(cells[good], _EDIT)
    return list(zip(edits.tolist(), start.tolist(), (good + low + len(item)).tolist(), strict=True))


class Passages:
    """Benchmark items, indexed by their q-grams of one length."""

    def __init__(self, items: list[tuple[int, np.ndarray]], rate: float, q: int):
        self.q = q
        self.ids, self.items = [i for i, _ in items], [x for _, x in items]
        sizes = np.array([len(x) for x in self.items])
        # An edit spoils q q-grams at most; q is such that one is left at least.
        self.budgets = (sizes * rate).astype(int)
        self.needed = sizes - q + 1 - self.budgets * q
        found = [grams(x, q) for x in self.items]
        owner = np.repeat(np.arange(len(items)), [len(x) for x in found])
        place = np.concatenate([np.arange(len(x)) for x in found])
        codes = np.concatenate(found)
        order = np.argsort(codes, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[_cell(codes)] = True
        self.reach = int((sizes + 2 * self.budgets).max()) + 2

    def _listed(self, code: np.ndarray) -> np.ndarray:
        """The places in items of each of the q-grams ``code``, one after the other."""
        times = self.first[code + 1] - self.first[code]
        return np.repeat(self.first[code] - (np.cumsum(times) - times), times) + np.arange(times.sum())

    def _bands(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """Items and ranges of diagonals that share enough q-grams with ``text``."""
        codes = grams(text, self.q)
        at = np.flatnonzero(self.table[_cell(codes)])
        code = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[code] == codes[at]
        at, code = at[same], code[same]
        if not len(at):
            return []
        # The most frequent q-grams count as shared everywhere, so that the pairs of a repetitive text fit into memory.
        seen, times = np.unique(code, return_counts=True)
        pairs = times * (self.first[seen + 1] - self.first[seen])
        order = np.argsort(pairs, kind="stable")
        common = np.sort(seen[order[np.cumsum(pairs[order]) > PAIRS * len(text) + (1 << 16)]])
        needed, wide = self.needed, []
        if len(common):
            needed = needed - np.bincount(self.owner[self._listed(common)], minlength=len(self.items))
            wide = [(i, -int(self.budgets[i]), len(text) + 1) for i in np.flatnonzero(needed <= 0).tolist()]
            rare = ~np.isin(code, common)
            at, code = at[rare], code[rare]
        hits = self._listed(code)
        at = np.repeat(at, self.first[code + 1] - self.first[code])
        # Most items have too few q-grams in all of the text.
        often = (np.bincount(self.owner[hits], minlength=len(self.items)) >= needed) & (needed > 0)
        at, hits = at[often[self.owner[hits]]], hits[often[self.owner[hits]]]
        if not len(hits):
            return wide
        owner, place = self.owner[hits], self.place[hits]
        width = self.budgets + 1
        band = (at - place + self.reach) // width[owner]  # not below zero
        # An item's q-gram counts once in a band, however often the text repeats it.
        band, owner, place = (np.concatenate(x) for x in ([band, np.maximum(band - 1, 0)], [owner, owner], [place, place]))
        order = np.lexsort((place, band, owner))
        band, owner, place = band[order], owner[order], place[order]
        new = np.append(True, (np.diff(band) != 0) | (np.diff(owner) != 0))
        starts = np.flatnonzero(new)
        counts = np.add.reduceat((new | np.append(True, np.diff(place) != 0)).astype(int), starts)
        enough = starts[counts >= needed[owner[starts]]]
        if not len(enough):
            return wide
        # Bands overlap by half; neighbours are aligned together.
        owner, band = owner[enough], band[enough]
        opens = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(band) > 2)))
        last = np.append(opens[1:], len(owner)) - 1
        low = band[opens] * width[owner[opens]] - self.reach
        high = (band[last] + 2) * width[owner[opens]] - self.reach
        return wide + list(zip(owner[opens].tolist(), low.tolist(), high.tolist(), strict=True))

    def find(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The places of items in ``text``: the item's id, start, end and edits.

        Of places of an item that overlap, the one with the fewest edits counts, then the first.
        """
        found = []
        for first in range(0, max(1, len(text)), PIECE):
            piece = text[first:first + PIECE + self.reach]
            for owner, low, high in self._bands(piece):
                found += [(self.ids[owner], edits, first + start, first + end)
                          for edits, start, end in align(self.items[owner], piece, low, high, int(self.budgets[owner]))]
        best, last, taken = [], None, bytearray()
        for item, edits, start, end in sorted(set(found)):
            if item != last:
                last, taken = item, bytearray(len(text))
            if 1 not in taken[start:end]:
                taken[start:end] = b"\1" * (end - start)
                best.append((item, start, end, edits))
        return best


def indexed(items: list[tuple[int, str]], rate: float) -> list[Passages]:
    """Indexes of all items, one for each length of q-grams that they need."""
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in items:
        found = characters(text)
        by_length.setdefault(min(Q, len(found) // (int(len(found) * rate) + 1)), []).append((item, found))
    return [Passages(some, rate, q) for q, some in sorted(by_length.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, *, rate: float = 0.1, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every benchmark item that stands in a document with edits to at most ``rate`` of its characters.

    Returns ``doc_id``, ``item_id``, ``start``, ``end`` (characters of the lower-cased text, end exclusive) and ``edits``, one row
    for each place; places of one item don't overlap.  Upper and lower case count as the same.  Items of any length are
    found, but empty and missing ones are in no document.  A benchmark of any size is looked for in blocks, one pass over the
    documents for each.  Repeated documents are reported each time, repeated items once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _folded(text_col).alias("text"))
    types = {"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()}
    schema = "doc_id long, item_id long, start long, end long, edits int"
    out = docs.sparkSession.createDataFrame([], schema)
    for shared in _blocks(benchmark, item_col, item_text_col):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = indexed(shared.value, rate)
            for batch in batches:
                texts = map(characters, batch["text"].to_pylist())
                found = [(i, hit) for i, text in enumerate(texts) for some in passages for hit in some.find(text)]
                hits = list(zip(*(hit for _, hit in found), strict=True)) or [()] * 4
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array([i for i, _ in found], pa.int64())),
                                       **{k: pa.array(x, t) for (k, t), x in zip(types.items(), hits, strict=True)}})

        out = out.union(rows.mapInArrow(search, schema))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, *, rate: float = 0.1, text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which :func:`find_passages` finds nothing, with all their columns."""
    for shared in _blocks(benchmark, item_col, item_text_col):
        docs = docs.where(_clean(shared, rate)(_folded(text_col)))
    return docs


def _clean(items: Broadcast, rate: float):
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = indexed(items.value, rate)
        for texts in batches:
            yield texts.map(lambda text: not any(some.find(found) for found in [characters(text)] for some in passages)).astype(bool)

    return clean


def _folded(text: str) -> Column:
    return F.coalesce(F.lower(text), F.lit(""))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast]:
    """The distinct items in blocks of about ``BLOCK`` characters."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), _folded(text_col).alias("text")).where("text <> ''").distinct()
    blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK)
    for block in range(blocks):
        if some := items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect():
            yield benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in some])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or with a tenth of their characters changed."""
    return find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
