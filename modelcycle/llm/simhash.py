"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints are linked if they differ in a few bits.  All linked pairs share a key: the bits are
dealt into parts, each part gets a number of bits that may differ, and the numbers are such that
no pair within the maximum distance can exceed them in every part.  Bits that vary together lie in one
part, and the numbers are the ones with the fewest estimated candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from modelcycle.llm.corpus import connected_components, read, utf8
from modelcycle.session import materialize

BITS = 64
#: Fingerprints of one key that a task compares at once; larger groups are compared in pairs of blocks.
BLOCK = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 values.

    A-Z are lower-cased, words are split at ASCII white space, and repeated shingles count each time.
    A text with fewer words than a shingle has is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):  # very long texts in pieces
        some = range(start, min(n, start + (1 << 16)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int, columns: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and the given columns of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints, pa.int64()), **{c: batch[c] for c in columns}})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *columns, utf8(text_col).alias("text"))
    return rows.mapInArrow(of, StructType([rows.schema["doc_id"], StructField("fingerprint", LongType()), *(rows.schema[c] for c in columns)]))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many of them each two bits are both set."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float32)
            total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "n": total[i, j].astype(np.int64)})

    counts = np.zeros((BITS, BITS))
    for i, j, n in prints.select("fingerprint").mapInPandas(of, "i int, j int, n long").groupBy("i", "j").sum("n").collect():
        counts[i, j] = n
    return prints.count(), counts


def group_bits(total: int, counts: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal size, correlated ones together."""
    p = np.diag(counts) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    together = np.abs(counts / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [min(left, key=lambda b: (abs(p[b] - 0.5), b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (together[b, group].mean(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allot(total: int, p: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The number of bits that may differ in each part (-1: the part isn't used), and its estimated cost.

    A pair within ``distance`` meets the number of some part if the numbers, each plus one, add up to
    ``distance + 1``.  Dynamic programming over the parts picks the numbers with the lowest sum of keys
    to write and candidates to compare.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = [1.0]  # chance that two fingerprints differ in 0, 1, ... bits of the part
        for bit in group:
            d = 2 * p[bit] * (1 - p[bit])
            differ = [a * (1 - d) + b * d for a, b in zip([*differ, 0.0], [0.0, *differ], strict=True)]
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, numbers) in best.items():
            for number in range(-1, min(distance - spent, len(group) - 1) + 1):
                keys = comb(len(group), number) if number >= 0 else 0
                more = total * keys + total * total / 2 * sum(differ[:number + 1]) / 20
                option = (cost + more, [*numbers, number])
                if option < reached.get(spent + number + 1, (float("inf"), [])):
                    reached[spent + number + 1] = option
        best = reached
    return best[distance + 1]


def key_masks(total: int, counts: np.ndarray, distance: int) -> list[int]:
    """Masks of the bits that a key holds; two fingerprints within ``distance`` agree under one of them."""
    p = np.diag(counts) / max(total, 1)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(total, counts, parts)
        plans.append((*allot(total, p, groups, distance), groups))
    _, numbers, groups = min(plans)
    masks = []
    for group, number in zip(groups, numbers, strict=True):
        for free in combinations(group, number) if number >= 0 else ():
            mask = sum(1 << b for b in group if b not in free)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _distances(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """The number of differing bits, the sign included: NumPy counts the bits of a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _linked(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``prints`` that are connected, with one link for each but the first."""
    left = np.sort(prints)
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = _distances(left, queue.pop()) <= distance
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                yield from ((x, root) for x in found)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same distinct fingerprints as all pairs within ``distance`` do."""
    total, counts = bit_counts(prints)
    masks = F.array(*(F.struct(F.lit(i).alias("slot"), F.lit(m).alias("mask"))
                      for i, m in enumerate(key_masks(total, counts, distance))))
    keyed = prints.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("m.slot").alias("slot"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key"), "fingerprint")
    sizes = keyed.groupBy("slot", "key").agg(F.count("*").alias("size")).where("size > 1")
    # Groups of over BLOCK fingerprints go to several tasks, each with two blocks of them.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (keyed.join(sizes, ["slot", "key"]).withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
             .select("*", other)
             .select("slot", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))
    group = ["slot", "key", "i", "j"]

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[group].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            rest = batch.iloc[starts[-1]:]
            yield found(batch["fingerprint"].to_numpy()[:starts[-1]], starts)
        if rest is not None:
            yield found(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]))

    def found(prints: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        two = two[_distances(prints[two], prints[two + 1]) <= distance]
        more = [x for s, n in zip(starts[:-1], sizes, strict=True) if n > 2 for x in _linked(prints[s:s + n], distance)]
        pairs = np.concatenate([np.stack([prints[two], prints[two + 1]], axis=1), np.array(more, np.int64).reshape(-1, 2)])
        return pd.DataFrame(pairs, columns=["a", "b"])

    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(of, "a long, b long"))


def near_duplicates(docs: DataFrame, *, shingle: int, max_distance: int, id_col: str = "doc_id",
                    text_col: str = "text", columns: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``,
    the smallest document id that the row is connected to, its own included.  Missing and blank texts
    have the fingerprint zero and are linked like any other.  A row without an id is linked too, but
    names no component; a component without any id has a null ``component_id``.  ``columns`` of ``docs``
    come along under their names; others are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle, columns))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(links(distinct, max_distance))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(first, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", *columns)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
