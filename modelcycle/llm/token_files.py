"""Binary files of token ids, with the documents' boundaries in a few bits each.

A file holds the ids of many documents in one array, then two non-decreasing sequences in Elias-Fano
form, the ends of the documents in that array and their ids, then a footer::

    ids | ends | document ids | tokens, place of ends, place of document ids, first id, rows without id, width, magic

Elias-Fano form keeps the low bits of each number as they are and the high bits as gaps in unary, about two
bits for a number beside its low bits.  The places of every 256th number make it a random access.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read
from modelcycle.llm.tokens import Encoder, tokenizer_spec
from modelcycle.session import run_dir

#: Bytes of text for each task that writes, about.
TASK_BYTES = 1 << 25
#: Tokens after which a task begins another file.
FILE_TOKENS = 1 << 27
#: Documents that are read at once.
TOGETHER = 2048

_MAGIC = b"TOKENS01"
_FOOTER = struct.Struct("<QQQqQI8s")


class EliasFano:
    """A non-decreasing sequence of numbers that aren't negative, encoded in ``data``."""

    STEP = 256
    _HEAD = struct.Struct("<QIQ")

    def __init__(self, data: bytes):
        self.size, self.low_bits, high = self._HEAD.unpack_from(data)
        places = -(-self.size // self.STEP)
        at = self._HEAD.size
        self._places = np.frombuffer(data, "<u4", places, at)
        self._high = np.frombuffer(data, np.uint8, high, at + 4 * places)
        self._low = np.frombuffer(data, np.uint8, offset=at + 4 * places + high)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        n = len(values)
        values = np.asarray(values, np.int64)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        packed = np.packbits(high, bitorder="little")
        return (cls._HEAD.pack(n, low_bits, len(packed)) + ones[::cls.STEP].astype("<u4").tobytes()
                + packed.tobytes() + np.packbits(low, bitorder="little").tobytes())

    def select(self, first: int, last: int) -> np.ndarray:
        """The numbers from place ``first`` up to, not with, ``last``; reads only the bits around them."""
        last = min(last, self.size)
        if first >= last:
            return np.empty(0, np.int64)
        block = first // self.STEP
        after = -(-last // self.STEP)
        start = int(self._places[block]) // 8
        stop = int(self._places[after]) // 8 + 1 if after < len(self._places) else len(self._high)
        ones = np.flatnonzero(np.unpackbits(self._high[start:stop], bitorder="little")) + 8 * start
        skip = int(np.searchsorted(ones, self._places[block])) + first - block * self.STEP
        high = ones[skip:skip + last - first] - np.arange(first, last)
        bit = first * self.low_bits
        low = np.unpackbits(self._low[bit // 8:-(-last * self.low_bits // 8)], bitorder="little")[bit % 8:]
        low = low[:(last - first) * self.low_bits].reshape(last - first, self.low_bits).astype(np.int64)
        return (high << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)


def _files(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


class _Writer:
    """One file; ids go out as they come, and only lengths and document ids are held."""

    def __init__(self, folder: str, width: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.tokens"  # an attempt that fails leaves a file that no table names
        files, path = _files(self.path)
        files.create_dir(path.rpartition("/")[0])
        self.out, self.width = files.open_output_stream(path), width
        self.lengths: list[int] = []
        self.ids: list[int | None] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self.lengths.append(len(ids))
        self.ids.append(doc_id)
        self.tokens += len(ids)

    def close(self) -> None:
        known = np.array([x for x in self.ids if x is not None], np.int64)
        first = int(known[0]) if len(known) else 0
        ends, ids = EliasFano.encode(np.cumsum(self.lengths)), EliasFano.encode(known - first)
        at = self.tokens * self.width
        self.out.write(ends + ids + _FOOTER.pack(self.tokens, at, at + len(ends), first, len(self.ids) - len(known), self.width, _MAGIC))
        self.out.close()


def write_tokens(docs: DataFrame, path: str, spec: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents in ascending order of their ids and write them below ``path``.

    ``path`` must be a folder that all executors share.  Each document ends with ``end_id``.  Missing texts have that
    token only; rows without an id come first, and rows that share an id follow each other by their text.
    ``path/files`` lists the files in order; it is written last, so that a job that failed leaves no list.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (rows.withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(ceil(size / TASK_BYTES) or 1, "doc_id", "tie")
               .sortWithinPartitions("doc_id", "tie").select("doc_id", "text", F.spark_partition_id().alias("part")))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(spec)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        part, n, out = 0, 0, None

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.record_batch({"part": pa.array([part], pa.int32()), "n": pa.array([n], pa.int32()), "file": [out.path],
                                    "tokens": [out.tokens], "documents": [len(out.lengths)]})

        for batch in batches:
            for doc_id, text, at in zip(batch["doc_id"], batch["text"], batch["part"], strict=True):
                part, out = at.as_py(), out or _Writer(f"{path}/data", width)
                out.add(doc_id.as_py(), np.append(encoder.encode(text.as_py()), end_id))
                if out.tokens >= FILE_TOKENS:
                    yield listed()
                    n, out = n + 1, None
        if out:
            yield listed()

    ordered.mapInArrow(of, "part int, n int, file string, tokens long, documents long").write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of :func:`write_tokens`: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.schema("part int, n int, file string, tokens long, documents long").parquet(f"{path}/files")
    before = Window.orderBy("part", "n").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(batch["file"].to_pylist(), batch["first"].to_pylist(), strict=True):
                yield from documents(file, first)

    return files.repartition(max(1, files.count())).mapInArrow(of, "doc_id long, start long, n_tokens long, ids binary")


def documents(file: str, first: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file; ``first`` tokens lie in the files before it."""
    files, path = _files(file)
    with files.open_input_file(path) as data:
        size = data.size()
        data.seek(size - _FOOTER.size)
        _, ends_at, ids_at, first_id, nameless, width, magic = _FOOTER.unpack(data.read(_FOOTER.size))
        if magic != _MAGIC:
            raise ValueError(f"{file} is not a file of token ids")
        data.seek(ends_at)
        ends, ids = EliasFano(data.read(ids_at - ends_at)), EliasFano(data.read(size - _FOOTER.size - ids_at))
        start = 0
        for i in range(0, ends.size, TOGETHER):
            stops = ends.select(i, i + TOGETHER)
            starts = np.append(start, stops[:-1])
            data.seek(start * width)
            tokens = np.frombuffer(data.read(int(stops[-1] - start) * width), f"<u{width}").astype("<u4")
            named = ids.select(max(0, i - nameless), max(0, i + len(stops) - nameless)) + first_id
            yield pa.record_batch({
                "doc_id": pa.array([None] * (len(stops) - len(named)) + named.tolist(), pa.int64()), "start": pa.array(starts + first),
                "n_tokens": pa.array(stops - starts),
                "ids": pa.array([tokens[a - start:b - start].tobytes() for a, b in zip(starts, stops, strict=True)], pa.binary())})
            start = int(stops[-1])


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back, each with a checksum of its ids."""
    path = run_dir(spark, "token-files")
    write_tokens(read(spark, data_dir, "documents"), path, tokenizer_spec("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
