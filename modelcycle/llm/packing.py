"""Packing of documents into training sequences, related documents side by side.

Documents are encoded once.  Then every shard of them gets an inverted index with BM25 weights; the
document that opens a sequence asks it for neighbours that are unused so far, and these fill the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read
from modelcycle.llm.tokens import Encoder, tokenizer_spec
from modelcycle.session import run_dir

#: Tokens that share one index; a shard is closed once it has as many.
SHARD_TOKENS = 4_000_000
#: BM25's usual weights for repeated terms and for long documents.
K1, B = 1.2, 0.75
#: So many of the best neighbours are sorted first; all others only if these don't fill the sequence.
FIRST = 32


def encoded(docs: DataFrame, spec: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``ids`` (as little-endian integers of ``width`` bytes) and ``width`` of each row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(spec)
        kind = "<u2" if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            ids = [np.append(encoder.encode(text.as_py()), end_id).astype(kind).tobytes() for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary()),
                                   "width": pa.array(np.full(len(ids), int(kind[-1]), np.int32))})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(of, "doc_id long, ids binary, width int")


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), f"<u{w.as_py()}") for x, w in zip(batch["ids"], batch["width"], strict=True)]


def document_frequencies(rows: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The number of all documents, and in how many each token occurs; ``size`` tokens at most."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in _arrays(batch):
                counts[np.unique(ids)] += 1
        found = np.flatnonzero(counts)
        yield pa.record_batch({"token": pa.array(found), "n": pa.array(counts[found])})

    counts = np.zeros(size, np.int64)
    for token, n in rows.mapInArrow(of, "token long, n long").groupBy("token").sum("n").collect():
        counts[token] = n
    return rows.count(), counts


class Index:
    """An inverted index over some documents, with the whole corpus's document frequencies."""

    def __init__(self, docs: list[np.ndarray], total: int, frequencies: np.ndarray):
        lengths = np.array([len(x) for x in docs])
        size = len(frequencies)
        owner = np.repeat(np.arange(len(docs)), lengths)
        cells, times = np.unique(owner * size + np.concatenate(docs), return_counts=True)
        owner, terms = np.divmod(cells, size)
        idf = np.log1p((total - frequencies + 0.5) / (frequencies + 0.5))
        weights = idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[owner] / lengths.mean()))
        self.of_doc = np.searchsorted(owner, np.arange(len(docs) + 1))
        self.terms, self.lengths = terms, lengths
        order = np.argsort(terms, kind="stable")
        terms, owner, weights = terms[order], owner[order], weights[order]
        # Terms of every fourth document or more have a full row of weights, which takes less work than their postings.
        common = np.flatnonzero(np.bincount(terms, minlength=size) * 4 >= len(docs))
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        dense = self.row[terms] >= 0
        self.table = np.zeros((len(common), len(docs)), np.float32)
        self.table[self.row[terms[dense]], owner[dense]] = weights[dense]
        self.columns = np.arange(len(docs))  # the document of each column of the table
        self.owner, self.weights = owner[~dense], weights[~dense]
        self.of_term = np.searchsorted(terms[~dense], np.arange(size + 1))
        self.unused = np.ones(len(docs), bool)
        self.held = len(docs)

    def neighbours(self, doc: int, room: int) -> np.ndarray:
        """Unused documents by their BM25 score for all terms of ``doc``, the highest first.

        They have ``room`` tokens at least, or are all that there are.
        """
        unused = np.flatnonzero(self.unused)
        if len(unused) < 0.8 * self.held:  # used documents need no scores
            keep = self.unused[self.owner]
            self.of_term = np.append(0, np.cumsum(keep))[self.of_term]
            self.owner, self.weights, self.held = self.owner[keep], self.weights[keep], len(unused)
            keep = self.unused[self.columns]
            self.table, self.columns = np.ascontiguousarray(self.table[:, keep]), self.columns[keep]
        terms = self.terms[self.of_doc[doc]:self.of_doc[doc + 1]]
        rows = self.row[terms]
        common, terms = rows[rows >= 0], terms[rows < 0]
        spans = [slice(a, b) for a, b in zip(self.of_term[terms].tolist(), self.of_term[terms + 1].tolist(), strict=True)]
        scores = np.zeros(len(self.unused))
        if spans:
            scores += np.bincount(np.concatenate([self.owner[s] for s in spans]),
                                  np.concatenate([self.weights[s] for s in spans]), len(self.unused))
        scores[self.columns] += self.table[common].sum(axis=0)
        scores = scores[unused]
        if len(unused) > FIRST:
            best = scores >= np.partition(scores, -FIRST)[-FIRST]
            if self.lengths[unused[best]].sum() >= room:
                unused, scores = unused[best], scores[best]
        return unused[np.argsort(-scores, kind="stable")]


def fill(docs: list[np.ndarray], index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    A document that doesn't fit is cut, and its rest opens the next sequence.  The tokens that are left at
    the end go to shorter sequences whose lengths are powers of two, so that nothing is padded.
    """
    left = sum(map(len, docs))
    sequence, offset, room = 0, 0, window
    queue: list[int] = []

    def capacity() -> int:
        return window if left >= window else 1 << max(left, 1).bit_length() - 1

    room = capacity()
    while left:
        if not queue:
            queue = [int(np.argmax(index.unused))]
        doc, start = queue.pop(0), 0
        if not index.unused[doc]:
            continue
        index.unused[doc] = False
        while start < len(docs[doc]):
            length = min(room, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            opens = offset == 0
            start, offset, room, left = start + length, offset + length, room - length, left - length
            if not room:
                sequence, offset, room, queue = sequence + 1, 0, capacity(), []
            elif opens:
                queue = index.neighbours(doc, room)[:room].tolist()  # each has a token at least


def pack(docs: DataFrame, spec: str, *, end_id: int, window: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cut and pack all documents into sequences of ``window`` tokens.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (the tokens as little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end
    token), ``sequence_id`` and ``offset`` in the sequence.  Each document ends with ``end_id``; a missing text
    has that token only.  The last sequences of a shard are shorter: their lengths are powers of two.
    Repeated rows are packed each time, and a missing id stays missing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "packing")
    encoded(docs, spec, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema("doc_id long, ids binary, width int").parquet(path)
    size = max(Encoder.of(spec).vocabulary, end_id + 1)
    total, frequencies = document_frequencies(rows, size)
    shared = spark.sparkContext.broadcast((total, frequencies))  # one number for each token of the vocabulary

    def packed(ids: list, docs: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = np.array(list(fill(docs, Index(docs, *shared.value), window))).reshape(-1, 5)
        doc, start, length, sequence, offset = pieces.T
        tokens = [docs[d][s:s + n].astype("<u4").tobytes() for d, s, n in pieces[:, :3]]
        return pa.record_batch({
            "doc_id": pa.array([ids[d] for d in doc], pa.int64()), "start": pa.array(start), "length": pa.array(length),
            "ids": pa.array(tokens, pa.binary()), "doc_tokens": pa.array([len(docs[d]) for d in doc], pa.int64()),
            "sequence_id": pa.array(sequence + first), "offset": pa.array(offset)}), first + int(sequence[-1]) + 1

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        ids, docs, tokens = [], [], 0
        for batch in batches:
            for doc_id, doc in zip(batch["doc_id"], _arrays(batch), strict=True):
                ids.append(doc_id.as_py())
                docs.append(doc)
                tokens += len(doc)
                if tokens >= SHARD_TOKENS:
                    out, first = packed(ids, docs, first)
                    yield out
                    ids, docs, tokens = [], [], 0
        if docs:
            yield packed(ids, docs, first)[0]

    return rows.mapInArrow(of, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                               "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with a checksum of its tokens."""
    pieces = pack(read(spark, data_dir, "documents"), tokenizer_spec("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
