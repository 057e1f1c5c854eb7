"""Stretches of a text that repeat the same few words over and over.

Texts become sequences of word numbers.  Recompression turns these into a grammar, level by level: equal neighbours
become one symbol, then chosen pairs do.  Equal stretches get equal symbols wherever they stand, so that the grammar tells in few
steps how far two places agree.  For each period, places on a grid are compared with those one period further on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words, about, of the texts that share one grammar.
BLOCK_WORDS = 1 << 18
#: Places that are compared at once.
PLACES = 1 << 20


class Level(NamedTuple):
    """One level of a grammar, and how its symbols are grouped into those of the next."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray  #: the first symbol of each parent, and the number of all symbols
    blocks: bool  #: whether parents are blocks of one symbol; else they are pairs and single ones

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.first) - 2 - self.parent[::-1], len(self.symbols) - self.first[::-1], self.blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of a grammar for a sequence, up to the one where all symbols differ."""
    chance = np.random.default_rng(1)
    levels = []
    while True:
        kinds, symbols = np.unique(symbols, return_inverse=True)
        if len(kinds) == len(symbols):
            return levels
        changes = symbols[1:] != symbols[:-1]
        blocks = not changes.all()
        if blocks:
            opens = np.append(True, changes)
        else:
            left = chance.integers(0, 2, len(kinds)).astype(bool)[symbols]
            pairs = max((left[:-1] & ~left[1:], ~left[:-1] & left[1:]), key=np.count_nonzero)
            opens = np.append(True, ~pairs)
        first = np.append(np.flatnonzero(opens), len(symbols))
        levels.append(Level(symbols, np.cumsum(opens) - 1, first, blocks))
        size = np.diff(first)
        # A block is known by its symbol and size, a pair by both symbols.
        other = size if blocks else np.where(size == 2, symbols[first[1:] - 1] + 1, 0)
        symbols = symbols[first[:-1]] * (len(symbols) + 1) + other


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from the places ``a`` and ``b`` on, for each pair of different places.

    The last symbol of the sequence has to occur nowhere else.  Places climb while whole symbols agree, then go
    down into the first ones that don't; on each level they take one step at most.
    """
    x, y, stop = a.copy(), b.copy(), np.full(len(a), len(levels))
    going = np.arange(len(a))
    for height, level in enumerate(levels):
        at, other = x[going], y[going]
        same = level.symbols[at] == level.symbols[other]
        stop[going[~same]] = height
        going, at, other = going[same], at[same], other[same]
        if not len(going):
            break
        p, q = level.parent[at], level.parent[other]
        inside = (level.first[p] < at) | (level.first[q] < other)
        step = np.minimum(level.first[p + 1] - at, level.first[q + 1] - other) if level.blocks else 1
        at, other = at + inside * step, other + inside * step
        p, q = level.parent[at], level.parent[other]
        rises = (level.first[p] == at) & (level.first[q] == other)
        x[going], y[going] = np.where(rises, p, at), np.where(rises, q, other)
        stop[going[~rises]] = height
        going = going[rises]
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        going = np.flatnonzero(stop > height)
        p, q = x[going], y[going]
        at, other = level.first[p], level.first[q]
        step = np.minimum(level.first[p + 1] - at, level.first[q + 1] - other) if level.blocks else 1
        step = step * (level.symbols[at] == level.symbols[other])
        x[going], y[going] = at + step, other + step
    return x - a


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequence, place and period of all places to look at: every second multiple of each period.

    A run of four periods or more holds such a place and the next two multiples.
    """
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    owner = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = (sizes[owner] - 1) // (2 * period)
    ends = np.cumsum(places)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, places.sum(), PLACES)))
    for low, high in zip(cuts, np.append(cuts, len(ends))[1:], strict=True):
        some = slice(low, high)
        which = np.repeat(np.arange(low, high), places[some])
        nth = np.arange(len(which)) - np.repeat(ends[some] - places[some] - (ends[low] - places[low]), places[some])
        yield owner[which], starts[owner[which]] + 2 * period[which] * nth, period[which]


def find_runs(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, start, length and smallest period of every run, in that order."""
    sizes = np.array([len(x) for x in sequences], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    # A number of its own stands before, between and after the sequences.
    fences = np.arange(-len(sequences) - 1, 0)
    symbols = np.concatenate([part for i, x in enumerate(sequences) for part in (fences[i:i + 1], x)] + [fences[-1:]])
    levels, found = recompress(symbols), []
    mirrored, last = [level.mirrored() for level in levels], len(symbols) - 1
    for owner, place, period in _grid(starts, sizes):
        for step in (0, 1):
            same = np.flatnonzero(symbols[place + step * period] == symbols[np.minimum(place + (step + 1) * period, last)])
            owner, place, period = owner[same], place[same], period[same]
        start = place - agreement(mirrored, last - place + 1, last - place - period + 1)
        end = place + period + agreement(levels, place, place + period)
        runs = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([owner, start, end, period])[:, runs])
    owner, start, end, period = np.concatenate([np.empty((4, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, end, start))
    owner, start, end, period = (x[order] for x in (owner, start, end, period))
    # The same stretch also repeats at multiples of its smallest period.
    new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    return owner[new], (start - starts[owner])[new], (end - start)[new], period[new]


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each text repeats itself word by word, and what is left if every run keeps one period only.

    Words are what stands between white space.  A run is a stretch of words in which words one period apart are equal, with the
    smallest such period, ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods at least, and as long as it can be.

    Returns ``doc_id``, ``runs`` (structs of ``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``, the words that no run repeats, with single spaces between them.  A missing or empty text has no runs and
    an empty ``collapsed``.  Repeated rows are reported each time; other columns are ignored.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= BLOCK_WORDS:
                    yield block(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield block(ids, texts)

    def block(ids: list[pa.Scalar], texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = defaultdict(count().__next__)
        owner, *runs = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
        places = np.searchsorted(owner, np.arange(len(texts) + 1))
        for doc in np.unique(owner).tolist():
            start, length, period = (x[places[doc]:places[doc + 1]] for x in runs)
            inside = np.zeros(len(texts[doc]) + 1, np.int64)
            np.add.at(inside, start + period, 1)
            np.add.at(inside, start + length, -1)
            texts[doc] = [texts[doc][i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0).tolist()]
        rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs], fields=list(run))
        return pa.record_batch({
            "doc_id": pa.array([x.as_py() for x in ids], ids[0].type), "runs": pa.ListArray.from_arrays(pa.array(places, pa.int32()), rows),
            "collapsed": pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest run, how many runs it has, and digests to compare versions by.

    Of equally long runs the first counts, then the one with the smallest period; without any, its columns are null.
    ``exponent_milli`` is a thousand times its length in periods.  ``runs_sha256`` covers all runs, ``collapsed_sha256`` the text
    in which every run keeps one period.
    """
    order = lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    longest = F.array_max(F.transform("runs", order))
    return periodic_runs(docs).withColumn("run", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("run.start")).alias("start"), "run.length",
        (-F.col("run.period")).alias("period"), F.expr("1000 * run.length div -run.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
