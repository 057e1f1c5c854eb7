"""Document quality, periodic runs and hard negatives against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelcycle.llm import negatives, periodic, quality

WORDS = "the quick brown fox jumps over lazy dogs while seven ships sail north past old stone walls at dawn".split()


def made_up_texts() -> list[str | None]:
    """Prose, prose with symbols in every word, texts that repeat themselves, and odd rows."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))
    texts = [prose(rng.randrange(60, 400)) for _ in range(60)]
    texts += [re.sub(r"(\w) ", r"\1### ", prose(150)) for _ in range(6)] + [prose(120).upper() + "!!" * 90 for _ in range(3)]
    texts += [prose(20) + " " + "buy it now " * 40, "a\n\na\n a\nb\n" * 20, "spam " * 300, prose(30) + " x y" * 9 + " end"]
    return [*texts, None, "", " \n\t ", "one", "two words", "é" * 9000, prose(20000), "café x \x0b\U0001f642 <|> a a a a a a"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"clash {i}", 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None)], "doc_id long, text string, runs string, n_words int").repartition(4)


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    times = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {j for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter((r[0], tuple(r[1:])) for r in quality.measures(docs).select("doc_id", *names).collect())
    assert got == Counter((r.doc_id, plain_measures(r.text or "")) for r in docs.collect())


def test_rules_that_agree_outvote_one_odd_property(docs):
    good = {r.doc_id: r.good for r in quality.judged(docs).collect()}
    assert min(good[i] for i in range(60)) > 0.5
    assert max(good[i] for i in range(60, 69)) < 0.5


def test_trust_in_rules_matches_how_votes_were_drawn(spark):
    rng = np.random.default_rng(2)
    truth = rng.random(20000) < 0.8
    right = {"a": (0.97, 0.7), "b": (0.95, 0.6), "c": (0.9, 0.8), "d": (0.99, 0.5)}
    votes = {k: np.where(rng.random(20000) < np.where(truth, *v), 1, -1) * np.where(truth, 1, -1) * (rng.random(20000) < 0.9)
             for k, v in right.items()}
    rows = spark.createDataFrame([tuple(int(x) for x in row) for row in np.stack(list(votes.values()), axis=1)], "a int, b int, c int, d int")
    share, trust = quality.learn_trust(rows, dict.fromkeys(right, ("", "")))
    assert share == pytest.approx(0.8, abs=0.03)
    for name, (good, bad) in right.items():
        assert (trust[name].good, trust[name].bad) == pytest.approx((good, bad), abs=0.06)


def test_quality_of_an_empty_table(docs):
    assert quality.judged(docs.limit(0)).count() == 0


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_of_random_sequences():
    rng = random.Random(7)
    for _ in range(300):
        sequences = []
        for _ in range(rng.randrange(6)):
            kinds = rng.randrange(1, 5)
            part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 9))]
            words = [rng.randrange(kinds) for _ in range(rng.randrange(50))] + (part * 9)[:rng.randrange(60)]
            sequences.append(np.array(words, np.int64))
        found = np.stack(periodic.find_runs(sequences), axis=1).tolist()
        assert found == [[i, *run] for i, words in enumerate(sequences) for run in plain_runs(words.tolist())]


def test_periodic_runs(docs):
    want = []
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "") if len(row.text or "") < 50_000 else []
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((row.doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    key = lambda row: (row[0] is None, row[0], row[2])
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(docs).where("length(collapsed) < 50000").collect()]
    long = {r.doc_id for r in docs.collect() if len(r.text or "") >= 50_000}
    assert sorted(got, key=key) == sorted((w for w in want if w[0] not in long), key=key)
    assert any(runs for _, runs, _ in got)
    assert periodic.longest_runs(docs.limit(0)).count() == 0


def test_product_of_whole_numbers():
    rng = np.random.default_rng(3)
    for sides in ((1, 1, 1), (5, 3, 7), (128, 64, 300), (33, 65, 100), (40, 17, 40)):
        a, b = rng.integers(-2**25, 2**25, sides[:2]), rng.integers(-2**25, 2**25, sides[1:])
        assert (negatives.product(a, b) == a @ b).all()


def plain_negatives(rows: dict[int, tuple[int, list[int]]], every: int) -> set[tuple]:
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, vector, strict=True)) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label and i != anchor][:5]:
            near = [i for i in order if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out |= {(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 32)  # many small tiles
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    rng = np.random.default_rng(4)
    labels = np.where(rng.random(400) < 0.4, 7, rng.integers(0, 30, 400))  # one label has many rows, others have one
    vectors = rng.integers(-3, 6, (400, 5))  # few values, so that scores tie
    rows = {i: (int(label), vector.tolist()) for i, (label, vector) in enumerate(zip(labels, vectors, strict=True))}
    odd = [(1000, None, [1] * 5), (1010, 7, None), (1020, 7, [1, None, 1, 1, 1]), (1030, 7, [1, 2]), (1040, 7, []), (None, 7, [1] * 5)]
    table = [(i, *row, "clash") for i, row in [*rows.items(), (5, rows[5])]] + [(*row, None) for row in odd]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<int>, wanted string").repartition(3)
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 10)
    assert negatives.hard_negatives(df.limit(0), F.col("id") % 10 == 0).collect() == []
    assert negatives.hard_negatives(df, F.col("id") < 0).collect() == []


def test_vectors_are_rounded_down(spark):
    rows = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.001]), (2, 2, [0.5, -0.001]), (3, 2, [0.5, float("nan")])],
                                 "vec_id long, label int, embedding array<float>")
    assert [tuple(r) for r in negatives.vector_negatives(rows).collect()] == [(0, 1, 1, 2, 65536, 32768)]
