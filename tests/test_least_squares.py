"""Linear fits from sums of products against NumPy solutions on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelcycle.operators import least_squares as ls
from modelcycle.operators import training as tr


def made_up_rows(n: int, seed: int = 0, copies: int = 1):
    rng = np.random.default_rng(seed)
    area, rooms, place = rng.normal(1500, 700, n), rng.integers(1, 6, n), rng.choice(["a", "b", "c", "rare"], n, p=[.5, .3, .19, .01])
    price = 0.05 * area + 3 * rooms + np.where(place == "b", 20, 0) + rng.normal(0, 5, n)
    rows = [(float(a), int(r), str(c), float(y), i % 3) for i, (a, r, c, y) in enumerate(zip(area, rooms, place, price, strict=True))]
    return rows * copies


def matrix(rows, places):
    return (np.array([[a, r, *(float(c == p) for p in places)] for a, r, c, *_ in rows]), np.array([r[3] for r in rows]), np.array([r[4] for r in rows]))


def moments(spark, rows, places):
    df = spark.createDataFrame(rows, "area double, rooms int, place string, price double, fold int").repartition(5)
    return ls.category_moments(df, ["area", "rooms"], F.col("place"), places, "price", "fold")


def test_cross_validation_equals_fits_on_the_rows(spark):
    rows, places = made_up_rows(600), ["b", "c", "rare"]
    x, y, fold = matrix(rows, places)
    settings = [tr.Setting("ridge", (("alpha", a),)) for a in (0.1, 10.0)]
    for setting, got in tr.cross_validate_linear(settings, moments(spark, rows, places)):
        errors = []
        for k in range(3):
            a, b = x[fold != k], y[fold != k]
            about = a - a.mean(0)
            w = np.linalg.solve(about.T @ about + setting.as_dict()["alpha"] * np.eye(5), about.T @ (b - b.mean()))
            errors.append(np.mean((y[fold == k] - b.mean() - (x[fold == k] - a.mean(0)) @ w) ** 2))
        assert got == pytest.approx(np.mean(errors), rel=1e-9)


@pytest.mark.parametrize("copies", [1, 100_000])
def test_collinear_columns_get_the_least_norm(copies):
    # Every place has an indicator, so they add up to the intercept, and one column is another one doubled.
    x, y, _ = matrix(made_up_rows(500), ["a", "b", "c", "rare"])
    x = np.column_stack([x, 2 * x[:, 1], np.ones(len(x))])
    both = np.column_stack([x, y])
    found = ls.solve(ls.Moments(len(x) * copies, both.sum(0) * copies, both.T @ both * copies))
    want = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    assert found[1] == pytest.approx(want, rel=1e-6, abs=1e-7)
    assert found[0] == pytest.approx(y.mean() - x.mean(0) @ want, rel=1e-6)


@pytest.mark.parametrize("lasso, ridge", [(0.5, 0.0), (2.0, 0.3)])
def test_lasso_meets_its_optimality_conditions(lasso, ridge):
    x, y, _ = matrix(made_up_rows(400), ["b", "c", "rare"])
    both = np.column_stack([x, y])
    intercept, b = ls.solve(ls.Moments(len(x), both.sum(0), both.T @ both), lasso=lasso, ridge=ridge)
    slope = x.T @ (y - intercept - x @ b) / len(x) - ridge * b
    assert slope[b != 0] == pytest.approx(lasso * np.sign(b[b != 0]), abs=1e-6)
    assert (np.abs(slope[b == 0]) <= lasso + 1e-6).all() and (b == 0).any()


def test_no_rows(spark):
    assert moments(spark, [], ["b"]) == {}
