"""Severity of toxic language by cumulative-link ordinal regression.

One weight for each word serves all grades: the grades differ only in the threshold that a document's sum
has to pass.  The expected severity is the sum of the chances to pass each threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read, sample_of

#: Labelled documents that a model is fitted on, if there are more.
SAMPLE = 5_000
#: Words need so many of these documents to get a weight.
LEAST_DOCUMENTS = 5
#: Bytes of the beginnings of words.
BEGINNINGS = (4, 5)
#: Passes over the sample, and the pull of the weights towards zero.
STEPS, PULL = 150, 1e-4

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> set[bytes]:
    """The distinct words of a text in lower case, and the beginnings of longer ones for their inflected forms."""
    whole = set(text.lower().encode().translate(_LETTERS).split())
    return whole.union(*({w[:n] + b"-" for w in whole if len(w) > n} for n in BEGINNINGS))


@dataclass(frozen=True)
class Severity:
    """A fitted model: the weight of each word and the rising thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def expected(self, text: str) -> float:
        """The expected grade of a text, from 0 to the number of thresholds."""
        score = sum(self.weights[w] for w in self.weights.keys() & words(text))
        return float((1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))).sum())


def fit(texts: list[bytes], grades: np.ndarray) -> Severity:
    """The model for documents with grades from 0 upwards, each given as its distinct words joined by spaces."""
    top = int(grades.max(initial=0))
    if not top:
        return Severity({}, np.full(1, 50.0))
    documents = Counter(chain.from_iterable(text.split() for text in texts))
    place = {w: i for i, w in enumerate(sorted(w for w, n in documents.items() if n >= LEAST_DOCUMENTS))}
    del documents
    rows = [np.array([place[w] for w in text.split() if w in place], np.int64) for text in texts]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    columns = np.concatenate(rows)
    n = len(place)
    # Words that are as common in clean documents learn slowly: each counts by the ratio of its shares in the two.
    toxic = grades > 0
    inside, outside = (np.bincount(columns, x[owner], n) + 1 for x in (toxic, ~toxic))
    value = np.abs(np.log(inside / (toxic.sum() + 2)) - np.log(outside / ((~toxic).sum() + 2)))
    # Parameters: a weight for each word, the first threshold, and the logarithms of the gaps to the next ones.
    share = np.array([np.mean(grades >= k) for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    theta = np.log((1 - share) / share)
    x = np.concatenate([np.zeros(len(place)), theta[:1], np.log(np.maximum(np.diff(theta), 1e-2))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        gaps = np.exp(x[n + 1:])
        theta = x[n] + np.append(0, np.cumsum(gaps))
        score = np.bincount(owner, (value * x[:n])[columns], len(rows))
        # below[k]: the chance of a grade under k; the grade's own chance is below[grade + 1] - below[grade].
        below = np.vstack([np.zeros(len(rows)), 1 / (1 + np.exp(np.clip(score - theta[:, None], -50, 50))), np.ones(len(rows))])
        slope, each = below * (1 - below), np.arange(len(rows))
        chance = np.maximum(below[grades + 1, each] - below[grades, each], 1e-12)
        upper, lower = slope[grades + 1, each] / chance, slope[grades, each] / chance
        by_theta = np.array([lower[grades == k].sum() - upper[grades == k - 1].sum() for k in range(1, top + 1)]) / len(rows)
        later = np.cumsum(by_theta[::-1])[::-1]
        gradient = np.concatenate([value * np.bincount(columns, (upper - lower)[owner], n) / len(rows) + PULL * x[:n], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    theta = x[n] + np.append(0, np.cumsum(np.exp(x[n + 1:])))
    return Severity({w: float(value[i] * x[i]) for w, i in place.items()}, theta)


def fit_severity(docs: DataFrame, labels: DataFrame, *, grade_col: str, id_col: str = "doc_id", text_col: str = "text",
                 sample: int = SAMPLE) -> Severity:
    """Fit a model on about ``sample`` labelled documents, picked by a hash of their ids.

    Grades are whole numbers from 0; a document with several labels has the highest.  Labels without an id or a
    grade, and those of unknown documents, don't count.  Without any positive grade nothing is toxic.
    """
    graded = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(grade_col).cast("int").alias("grade"))
              .where("doc_id is not null and grade >= 0").groupBy("doc_id").agg(F.max("grade").alias("grade")))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"words": pa.array([b" ".join(words(x.as_py())) for x in batch["text"]], pa.binary()), "grade": batch["grade"]})

    # The broadcast side has about ``sample`` rows of two numbers.
    found = rows.join(F.broadcast(sample_of(graded, "doc_id", sample)), "doc_id").select("text", "grade").mapInArrow(of, "words binary, grade int").collect()
    return fit([bytes(x) for x, _ in found], np.array([grade for _, grade in found], np.int64))


def severity(docs: DataFrame, model: Severity, *, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` and the column ``severity``, the expected grade.

    Missing and blank texts have no words and get the grade that such texts have.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts):
        return texts.map(shared.value.expected)

    return docs.withColumn("severity", of(F.coalesce(F.col(text_col), F.lit(""))))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document, and whether it is toxic: nearer to the first grade than to none."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read(spark, data_dir, "labels"), grade_col="toxic")
    return severity(docs, model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
