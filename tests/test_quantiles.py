"""Exact quantiles by selection equal NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from modelcycle.operators.quantiles import exact_quantiles, value_bucket


def test_bucket_key_is_monotone(spark):
    xs = sorted([-1e9, -3.5, -1.0, -0.2, -1e-300, 0.0, 1e-300, 0.2, 1.0, 1.0000001, 3.5, 1e9])
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    keys = [r.k for r in df.select(value_bucket(df.v).alias("k")).collect()]
    assert keys == sorted(keys)


def test_matches_numpy_with_ties_nulls_and_signs(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 3000)):
        vals = np.round(rng.lognormal(0, 2, n) * rng.choice([-1, 1, 1, 1], n), 2)
        vals[: n // 10] = 0.0                       # ties at zero
        rows += [(g, float(x)) for x in vals]
    rows += [("d", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = (0.0, 0.5, 0.95, 0.99, 1.0)
    got = {(r.g, r.q): r.v for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    assert {g for g, _ in got} == {"a", "b", "c", "d"}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for q in qs:
            assert got[(g, q)] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-12)
