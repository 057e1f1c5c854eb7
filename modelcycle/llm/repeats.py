"""Removal of passages that an earlier document has already.

A passage repeats if a window of consecutive words starts in a document with a smaller id as well.  A
first pass over the texts counts windows in a count-min sketch.  It may count too much, never too
little, so the second pass has to group only the windows that the sketch has seen in two documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read, utf8

#: Rows of the sketch, each with its own hash function.
ROWS = 2
#: Cells of a row as a power of two, at least and at most.  The second pass reads a bit for each cell: 128 MB a row at most.
LEAST_WIDTH, GREATEST_WIDTH = 20, 30
#: A row is merged in so many slices.
SLICES = 16
#: Windows that a task gathers before it settles the repeats among them.
SETTLED = 300_000
#: Bytes of text that are hashed at once.
PIECE = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(13).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD, PIECE), _powers(pow(_ODD, -1, 1 << 64), PIECE)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of a text, split at ASCII white space, as positions in ``joined``."""

    def __init__(self, text: bytes):
        self.joined = b" ".join(text.split())
        data = np.frombuffer(self.joined, np.uint8)
        gaps = np.flatnonzero(data == 32)
        self.starts = np.concatenate([[0], gaps + 1]) if len(data) else gaps
        self.ends = np.append(gaps, len(data)) if len(data) else gaps

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A hash of each word, from differences of a running polynomial over the bytes."""
        out = []
        first = 0
        while first < len(self):
            at = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, at + PIECE, "right")))
            if self.ends[last - 1] - at > PIECE:  # one word that is longer than a piece
                out.append(np.array([xxhash.xxh64_intdigest(self.joined[at:self.ends[first]])], np.uint64))
            else:
                data = _TABLE[np.frombuffer(self.joined, np.uint8, self.ends[last - 1] - at, at)]
                total = np.append(np.uint64(0), np.cumsum(data * _UP[:len(data)], dtype=np.uint64))
                s, e = self.starts[first:last] - at, self.ends[first:last] - at
                out.append((total[e] - total[s]) * _DOWN[s])
            first = last
        return _mixed(np.concatenate(out)) if out else np.empty(0, np.uint64)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for k in range(size):
            out = out * np.uint64(_ODD) + hashes[k:k + n]
    return _mixed(out)


def anchors(words: Words, window: int) -> np.ndarray:
    """For each window the least hash of the shorter runs in it.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs, so that the sketch
    holds a few anchors in place of many windows.  An anchor's count is at least that of its windows.
    """
    short = max(1, window - 5)
    runs = _runs(words.hashes(), short)
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return np.minimum.reduce([runs[k:k + n] for k in range(window - short + 1)])


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (_mixed(keys + np.uint64(row)) >> np.uint64(64 - width)).astype(np.int64)


def sketch(texts: DataFrame, window: int, width: int) -> list[bytes]:
    """For each row of the sketch, a bit for each cell: was it counted in two documents or more?

    Every task counts its documents up to two and sends the cells that it has met; merging adds the
    counts.  All cells of a slice are held at once, and no more, however many documents there are.
    """
    part = width - int(log2(SLICES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(anchors(Words(text.as_py()), window)) for text in batch["text"]]
            keys = np.concatenate([np.empty(0, np.uint64), *keys])
            out = []
            for row in range(ROWS):
                cells, n = np.unique(_cells(keys, row, width), return_counts=True)
                ends = np.searchsorted(cells, np.arange(SLICES + 1) << part)
                for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                    if a < b:
                        steps = np.diff(cells[a:b], prepend=i << part).astype("<u4")
                        out.append((row * SLICES + i, zlib.compress(steps.tobytes(), 1), np.packbits(n[a:b] > 1).tobytes()))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()), strict=True)]
                                  if out else [pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary())],
                                  ["slice", "steps", "twice"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, steps, twice in batch.itertuples(index=False):
                mine = counts.setdefault(i, np.zeros(1 << part, np.uint8))
                cells = np.cumsum(np.frombuffer(zlib.decompress(steps), "<u4"), dtype=np.int64)
                twice = np.unpackbits(np.frombuffer(twice, np.uint8), count=len(cells))
                mine[cells] = np.minimum(mine[cells] + 1 + twice, 2)
        for i, mine in counts.items():
            yield pd.DataFrame({"slice": [i], "bits": [np.packbits(mine > 1).tobytes()]})

    parts = texts.select("text").mapInArrow(count, "slice int, steps binary, twice binary")
    # At most ROWS * SLICES rows come back, of 2 ** GREATEST_WIDTH / 8 bytes for each row of the sketch.
    found = dict(parts.repartition(ROWS * SLICES, "slice").mapInPandas(merge, "slice int, bits binary").collect())
    empty = bytes((1 << part) // 8)
    return [b"".join(bytes(found.get(row * SLICES + i, empty)) for i in range(SLICES)) for row in range(ROWS)]


_SUSPECTS = "high long, low int, doc_id long, text_key long, start int, more int"


def _suspects(texts: DataFrame, window: int, width: int, rows: list[bytes]) -> DataFrame:
    """Windows that the sketch may have seen in two documents, by the place of their first word.

    A task settles what it can: a window that an earlier document of the same group has is a repeat, and such
    windows leave as runs: ``more`` is their number.  Only the earliest document's windows are open (``more`` is zero), one in
    a row, with 96 bits of their words' hash.  So no window leaves a group more often than one document has it, however common it is.
    """
    shared = texts.sparkSession.sparkContext.broadcast(rows)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(x, np.uint8) for x in shared.value]
        ids, keys, digests, starts = [], [], [], []
        for batch in batches:
            for doc_id, key, text, copy in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["copy"], strict=True):
                if copy.is_valid or not doc_id.is_valid:
                    continue
                words = Words(text.as_py())
                places = anchors(words, window)
                seen = np.ones(len(places), bool)
                for row, mine in enumerate(bits):
                    cells = _cells(places, row, width)
                    seen &= (mine[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(seen)
                spans = zip(words.starts[at].tolist(), words.ends[at + window - 1].tolist(), strict=True)
                digests.append(b"".join([xxhash.xxh3_128_digest(words.joined[a:b]) for a, b in spans]))
                starts.append(at.astype(np.int32))
                ids.append(doc_id.as_py())
                keys.append(key.as_py())
            if sum(map(len, starts)) >= SETTLED:
                yield _settled(ids, keys, b"".join(digests), starts)
                ids, keys, digests, starts = [], [], [], []
        if any(map(len, starts)):
            yield _settled(ids, keys, b"".join(digests), starts)

    return texts.select("doc_id", "text_key", "text", "copy").mapInArrow(of, _SUSPECTS)


def _settled(ids: list[int], keys: list[int], digests: bytes, starts: list[np.ndarray]) -> pa.RecordBatch:
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in starts])
    digests, starts, ids = np.frombuffer(digests, "<i8").reshape(-1, 2), np.concatenate(starts), np.array(ids)[owner]
    high, low = digests[:, 0], digests[:, 1].astype(np.int32)
    order = np.lexsort((ids, low, high))
    new = np.append(True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1]))
    repeat = np.empty(len(order), bool)
    repeat[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
    known, still = np.flatnonzero(repeat), np.flatnonzero(~repeat)  # both in order of documents and places
    cut = np.flatnonzero((np.diff(starts[known]) != 1) | (np.diff(owner[known]) != 0)) + 1
    first, last = known[np.append(0, cut)[:len(known)]], known[np.append(cut, len(known))[:len(known)] - 1]
    rows = np.concatenate([still, first])
    return pa.record_batch({
        "high": pa.array(high[rows]), "low": pa.array(low[rows]), "doc_id": pa.array(ids[rows]), "text_key": pa.array(np.array(keys)[owner[rows]]),
        "start": pa.array(starts[rows].astype(np.int32)),
        "more": pa.array(np.concatenate([np.zeros(len(still)), starts[last] - starts[first] + 1]).astype(np.int32))})


def drop_repeats(docs: DataFrame, *, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a window which a document with a smaller id has too.

    Returns one row for each row of ``docs``: ``doc_id``, ``text`` (the words that are left, joined by one
    space), ``n_words`` and ``n_removed``.  Windows are compared as the texts came in, not as they are
    left.  Missing texts count as empty, texts of fewer words than a window keep all of them, rows that
    share an id do not count as earlier than each other, and a row without an id is left as it is and
    removes nothing from others.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 1
    width = min(GREATEST_WIDTH, max(LEAST_WIDTH, ceil(log2(size)) - 1))
    # A copy of a whole text loses all its windows to the first one; only that one takes part below.
    same = ["text_key", F.crc32("text").alias("crc"), F.length("text").alias("size")]
    keys = rows.where("doc_id is not null").select("doc_id", *same)
    first = keys.groupBy("text_key", "crc", "size").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = (keys.join(first.where("first_id < last_id").drop("last_id"), ["text_key", "crc", "size"])
              .where("doc_id > first_id").select("doc_id", "text_key", F.lit(True).alias("copy")).distinct())
    marked = rows.join(copies, ["doc_id", "text_key"], "left")
    suspects = _suspects(marked, window, width, sketch(rows, window, width))
    # A group has a document's windows from each group at most.
    earliest = F.min("doc_id").over(Window.partitionBy("high", "low"))
    found = (suspects.withColumn("first_id", earliest).where("more > 0 or doc_id > first_id")
             .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", F.greatest("more", F.lit(1)).alias("n"))).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, runs in zip(batch["text"], batch["copy"], batch["runs"], strict=True):
                words = text.as_py().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if copy.as_py() and len(words) >= window:
                    gone[0] = 1
                elif runs.is_valid:
                    starts, n = (x.to_numpy() for x in runs.values.flatten())
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + n + window - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                kept = words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)]
                out.append((b" ".join(kept), len(words), int(gone.sum())))
            text, n_words, n_removed = zip(*out, strict=True) if out else ((), (), ())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(text, pa.binary()),
                                   "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    left = marked.join(found, ["doc_id", "text_key"], "left").select("doc_id", "text", "copy", "runs")
    return left.mapInArrow(cut, "doc_id long, text binary, n_words long, n_removed long").withColumn(
        "text", F.col("text").cast("string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 13 words that repeat an earlier document are gone."""
    left = drop_repeats(read(spark, data_dir, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
