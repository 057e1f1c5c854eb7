"""Large training sets for trees, summed up in groups of like rows.

A tree can only cut a number at a limited count of places, so rows between the same cuts and with the same indicators look alike
to it.  A group of them says as much as its rows: their count and mean label give every split the same gain.  Groups are divided
at random into parts, as many as fit, because the bags of a forest draw whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPPED, WEIGHT, SPREAD = "stepped", "weight", "spread"
#: Values that a number keeps; MLlib's trees tell as many apart.
STEPS = 32
PARTS = (64, 32, 16, 8, 4, 2, 1)


@dataclass(frozen=True)
class LikeRows:
    """Groups of rows with a weight and their labels' mean and variance, and the stages that give any row the groups' features."""

    rows: DataFrame
    stages: list

    def where(self, condition) -> LikeRows:
        return replace(self, rows=self.rows.where(condition))


def steps(rows: DataFrame, column: str, most: int = STEPS) -> list[float]:
    """All values of a number if they are few, else its quantiles."""
    values = [float(r[0]) for r in rows.select(column).dropna().distinct().limit(most + 1).collect()]
    if len(values) > most:
        values = rows.approxQuantile(column, [i / most for i in range(1, most + 1)], 0.1 / most)
    return sorted(set(values))


def stepping_stages(rows: DataFrame, numbers: Sequence[str], features: str, size: int) -> list:
    """Stages that write ``stepped``: the vector ``features``, whose first entries are ``numbers``, with these rounded up to steps."""
    columns = []
    for name in numbers:
        known = steps(rows, name)
        cases = " ".join(f"WHEN {name} <= {step!r}D THEN {step!r}D" for step in known[:-1])
        last = f"{known[-1]!r}D"
        columns.append(f"{f'CASE {cases} ELSE {last} END' if cases else last} AS _step_{name}")
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")]
    inputs = [f"_step_{name}" for name in numbers]
    if size > len(numbers):
        stages.append(VectorSlicer(inputCol=features, outputCol="_indicators", indices=list(range(len(numbers), size))))
        inputs.append("_indicators")
    return [*stages, VectorAssembler(inputCols=inputs, outputCol=STEPPED, handleInvalid="keep")]


def like_rows(rows: DataFrame, numbers: Sequence[str], features: str, size: int, label: str, fold: str, most: int) -> LikeRows:
    """Sum up the rows of each fold in about ``most`` groups, or in one for each kind of row if there are more kinds."""
    stages = stepping_stages(rows, numbers, features, size)
    stepped = PipelineModel(stages=stages).transform(rows)
    kinds = stepped.groupBy(STEPPED, fold).count()
    totals = kinds.agg(*(F.sum(F.least("count", F.lit(parts))) for parts in PARTS)).first()
    parts = next((parts for parts, total in zip(PARTS, totals, strict=True) if total <= most), 1)
    part = F.pmod(F.xxhash64(*(c for c in rows.columns if c != features)), F.lit(parts))
    groups = stepped.groupBy(STEPPED, fold, part.alias("part")).agg(
        F.avg(label).alias(label), F.var_pop(label).alias(SPREAD), F.count("*").cast("double").alias(WEIGHT)).drop("part")
    return LikeRows(groups.repartition(rows.sparkSession.sparkContext.defaultParallelism).cache(), stages)
