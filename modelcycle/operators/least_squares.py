"""Linear models from sums of products, gathered in one pass over the rows.

The rows have a few numbers, one category and a label.  Sums per category hold all that a least-squares fit needs, and the
sums of several folds add up.  Every penalty and every choice of held-out folds is then solved from the same small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Coordinate descent stops when no prediction moves by more than this share of the label's deviation.
TOLERANCE = 1e-12
SWEEPS = 100_000


@dataclass(frozen=True)
class Moments:
    """Rows, and sums of products of ``[features..., label]`` with themselves, about ``origin``."""

    rows: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.rows + other.rows, self.sums + other.sums, self.products + other.products)

    @property
    def means(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)

    def centred(self) -> np.ndarray:
        """Mean products of deviations from the means."""
        mean = self.means
        return self.products / max(self.rows, 1) - np.outer(mean, mean)


def category_moments(rows: DataFrame, numbers: Sequence[str], category: Column, categories: Sequence[str], label: str,
                     by: str) -> dict[int, Moments]:
    """The moments of the rows for each value of ``by``, in one pass.

    Features are ``numbers``, then an indicator for each of ``categories``; any other category has none.  Each task adds up its
    rows per category first, so what moves is one row for each category and task.
    """
    columns = [*numbers, label]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    value = lambda i: F.col(columns[i]).cast("double")
    table = rows.groupBy(F.col(by).alias("by"), category.alias("category")).agg(
        F.count("*").alias("rows"), F.array(*(F.sum(value(i)) for i in range(len(columns)))).alias("sums"),
        F.array(*(F.sum(value(i) * value(j)) for i, j in pairs)).alias("products"))
    size, place = len(columns) + len(categories), {name: len(numbers) + i for i, name in enumerate(categories)}
    own = [*range(len(numbers)), size - 1]  # where the numbers and the label stand
    out: dict[int, Moments] = {}
    for row in table.collect():
        found = out.setdefault(row["by"], Moments(0, np.zeros(size), np.zeros((size, size))))
        found.sums[own] += row["sums"]
        for (i, j), product in zip(pairs, row["products"], strict=True):
            found.products[own[i], own[j]] += product
            found.products[own[j], own[i]] += product * (i != j)
        if (at := place.get(row["category"])) is not None:
            found.sums[at] += row["rows"]
            found.products[at, own] += row["sums"]
            found.products[own, at] += row["sums"]
            found.products[at, at] += row["rows"]
        out[row["by"]] = Moments(found.rows + row["rows"], found.sums, found.products)
    return out


def solve(moments: Moments, *, lasso: float = 0.0, ridge: float = 0.0, standardize: bool = False) -> tuple[float, np.ndarray]:
    """Intercept and coefficients that minimise ``SSE / 2n + lasso |b| + ridge b² / 2``.

    Where several solutions are equally good, the one with the least norm is taken.  With ``standardize``, the coefficients
    belong to features with mean 0 and deviation 1; a constant feature then counts as zero.
    """
    about, mean = moments.centred(), moments.means
    spread = np.sqrt(np.maximum(np.diag(about)[:-1], 0))
    spread[spread <= 1e-12 * np.sqrt(np.diag(moments.products)[:-1] / max(moments.rows, 1))] = 0  # nothing but rounding
    scale = np.where(spread > 0, spread, 1)
    # Features of equal spread keep rare categories apart from rounding errors of large numbers.
    products = np.where(np.outer(spread, spread) > 0, about[:-1, :-1] / np.outer(scale, scale), 0)
    target = np.where(spread > 0, about[:-1, -1] / scale, 0)
    weight = np.ones_like(scale) if standardize else 1 / scale  # of a penalty on the original coefficient
    if lasso:
        found = _descend(products, target, lasso * weight, ridge * weight**2, float(np.sqrt(max(about[-1, -1], 0))))
    elif ridge:
        found = np.linalg.solve(products + np.diag(ridge * weight**2), target)
    else:
        found = _least_norm(products, target, weight)
    coefficients = np.where(spread > 0, found * weight, 0)
    return float(mean[-1] - (0 if standardize else mean[:-1] @ coefficients)), coefficients


def _least_norm(products: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    values, vectors = np.linalg.eigh(products)
    free = values <= 1e-11 * max(values.max(initial=0), 1e-300)
    found = vectors[:, ~free] @ ((vectors[:, ~free].T @ target) / values[~free])
    if free.any():  # directions that change no prediction; leave out what they add to the norm
        moves = vectors[:, free] * weight[:, None]
        found = found - vectors[:, free] @ np.linalg.lstsq(moves, found * weight, rcond=None)[0]
    return found


def _descend(products: np.ndarray, target: np.ndarray, lasso: np.ndarray, ridge: np.ndarray, deviation: float) -> np.ndarray:
    found, rest = np.zeros(len(target)), target.copy()
    own = np.diag(products)
    every = np.flatnonzero(own > 0).tolist()
    some = every
    for _ in range(SWEEPS):
        moved = 0.0
        for j in some:
            pull = rest[j] + own[j] * found[j]
            new = np.sign(pull) * max(abs(pull) - lasso[j], 0.0) / (own[j] + ridge[j])
            if new != found[j]:
                rest -= products[j] * (new - found[j])
                moved, found[j] = max(moved, abs(new - found[j])), new
        if moved <= TOLERANCE * deviation:
            if some is every:
                break
            some = every
        else:  # most coefficients stay zero; look at them again at the end
            some = np.flatnonzero(found).tolist()
    return found


def mean_squared_error(moments: Moments, intercept: float, coefficients: np.ndarray) -> float:
    """The error of a model on the rows behind ``moments``; none of them is read again."""
    weights = np.append(-coefficients, 1.0)
    return float(weights @ moments.centred() @ weights + (moments.means @ weights - intercept) ** 2)
