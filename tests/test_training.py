"""Training jobs: check SQL, least-squares solutions in NumPy, and laws of the search."""

from __future__ import annotations

import numpy as np
import pytest

from modelcycle.operators import profiling
from modelcycle.plans import training as jobs

from .oracle import assert_same


@pytest.mark.parametrize("job, sql, key", [
    (jobs.one_hot_encode, jobs.ONE_HOT_ENCODE_SQL, None),
    (jobs.location_names, jobs.LOCATION_NAMES_SQL, ["position"]),
    (jobs.train_test_split, jobs.TRAIN_TEST_SPLIT_SQL, ["listing_id"]),
    (jobs.standard_scale, jobs.STANDARD_SCALE_SQL, None),
    (jobs.dataset_profile, jobs.DATASET_PROFILE_SQL, ["position"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)


def _train_xy(spark, data_dir, col="features"):
    p = jobs.prepare(spark, data_dir)
    rows = p.train().select(col, "price").collect()
    x = np.array([r[0].toArray() for r in rows])
    y = np.array([r.price for r in rows])
    return p, x, y


def _coefs(df, alpha=None):
    rows = df.collect() if alpha is None else df.where(f"alpha = {alpha}").collect()
    d = {r.feature: r.coefficient for r in rows}
    return d.pop("intercept"), d


def _cd(x, y, l1, l2, iters=20000):
    """Coordinate descent for (1/2n)|y - c - xb|² + l1|b|₁ + (l2/2)|b|² (test oracle)."""
    n, d = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    b = np.zeros(d)
    norms = (xc ** 2).sum(0) / n
    r = yc.copy()
    for _ in range(iters):
        delta = 0.0
        for j in range(d):
            if norms[j] == 0:
                continue
            old = b[j]
            rho = xc[:, j] @ r / n + norms[j] * old
            b[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (norms[j] + l2)
            if b[j] != old:
                r -= xc[:, j] * (b[j] - old)
                delta = max(delta, abs(b[j] - old))
        if delta < 1e-13:
            break
    return ym - xm @ b, b


def test_linear_is_least_squares(spark, sf001):
    p, x, y = _train_xy(spark, sf001)
    a = np.hstack([np.ones((len(x), 1)), x])
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    c, b = _coefs(jobs.fit_linear(spark, sf001))
    assert c == pytest.approx(sol[0], rel=1e-6, abs=1e-6)
    assert [b[n] for n in p.feature_names()] == pytest.approx(list(sol[1:]), rel=1e-6, abs=1e-6)


def test_ridge_closed_form(spark, sf001):
    p, x, y = _train_xy(spark, sf001)
    xm, ym = x.mean(0), y.mean()
    df = jobs.fit_ridge(spark, sf001)
    for a in (0.1, 1.0, 10.0):
        b = np.linalg.solve((x - xm).T @ (x - xm) + a * np.eye(x.shape[1]), (x - xm).T @ (y - ym))
        c, got = _coefs(df, a)
        assert [got[n] for n in p.feature_names()] == pytest.approx(list(b), rel=1e-5, abs=1e-6)
        assert c == pytest.approx(ym - xm @ b, rel=1e-5, abs=1e-5)


def test_lasso_matches_coordinate_descent(spark, sf001):
    p, x, y = _train_xy(spark, sf001)
    df = jobs.fit_lasso(spark, sf001)
    for a in (0.1, 1.0, 10.0):
        c0, b0 = _cd(x, y, a, 0.0)
        c, got = _coefs(df, a)
        assert [got[n] for n in p.feature_names()] == pytest.approx(list(b0), rel=1e-3, abs=1e-3)
        assert c == pytest.approx(c0, rel=1e-3, abs=1e-2)


def test_elastic_net_on_standardized_features(spark, sf001):
    p = jobs.prepare(spark, sf001)
    _, scaled = jobs.scaled_training(p)
    rows = scaled.where("split = 'train'").select("scaled", "price").collect()
    x = np.array([r.scaled.toArray() for r in rows])
    y = np.array([r.price for r in rows])
    raw = np.array([r.features.toArray() for r in p.train().select("features").collect()])
    sd = raw.std(0)
    expect = np.where(sd > 0, (raw - raw.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(x, expect, atol=1e-9)
    c0, b0 = _cd(x, y, 0.1 * 0.5, 0.1 * 0.5)
    c, got = _coefs(jobs.fit_elastic_net(spark, sf001))
    assert [got[n] for n in p.feature_names()] == pytest.approx(list(b0), rel=1e-3, abs=1e-3)
    assert c == pytest.approx(c0, rel=1e-4, abs=1e-3)


def test_grid_search_chooses_minimum(spark, sf001):
    rows = jobs.grid_search_cv(spark, sf001).collect()
    for fam in ("lasso", "ridge"):
        mine = [r for r in rows if r.family == fam]
        assert sum(r.chosen for r in mine) == 1
        best = min(mine, key=lambda r: (r.cv_mse, r.alpha))
        assert best.chosen


def test_search_laws_and_round_trip(spark, sf001):
    board = jobs.train_best_model(spark, sf001).collect()
    assert sum(r.is_best for r in board) == 1
    assert [r.family for r in board] == ["linear", "lasso", "ridge", "decision_tree", "random_forest"]
    for r in board:
        assert r.test_rmse == pytest.approx(r.test_mse ** 0.5)
    ranks = sorted(board, key=lambda r: r.rank)
    assert all(a.test_r2 >= b.test_r2 for a, b in zip(ranks, ranks[1:]))
    trip = jobs.model_round_trip(spark, sf001).first()
    assert trip.rows > 0 and trip.differing == 0 and trip.max_abs_diff == 0.0
    runs_df = jobs.experiment_run_log(spark, sf001)
    runs = runs_df.collect()
    assert {r.family for r in runs if r.best_by_r2} == {r.family for r in board if r.is_best}
    from modelcycle.operators.training import compare_runs
    best = compare_runs(runs_df, "test_r2").first()
    assert best.family == next(r.family for r in board if r.is_best)
    lowest_mse = compare_runs(runs_df, "test_mse", higher_is_better=False).first()
    assert lowest_mse.value == min(r.test_mse for r in board)


def test_candidate_rotation(spark, sf001):
    assert jobs.candidate_type("2026-12-01")[1] == "elastic_net"     # ISO week 49
    assert jobs.candidate_type("2026-11-24")[1] == "ridge_tuned"     # week 48
    row = jobs.train_rotating_candidate(spark, sf001).first()
    assert row.model_type == "elastic_net" and row.candidate_version == 7 and row.dataset_version == 7


def test_fingerprint_properties(spark):
    rows = [(1, "a", None), (2, "", 1.5), (3, "c", 2.0)]
    df = spark.createDataFrame(rows, "k int, s string, v double")
    fp = profiling.fingerprint(df).first().fingerprint
    assert len(fp) == 32
    assert profiling.fingerprint(df.repartition(3).orderBy("k", ascending=False)).first().fingerprint == fp
    assert profiling.fingerprint(df.union(df.limit(1))).first().fingerprint != fp
    changed = spark.createDataFrame([(1, "a", None), (2, None, 1.5), (3, "c", 2.0)], "k int, s string, v double")
    assert profiling.fingerprint(changed).first().fingerprint != fp
    a = spark.createDataFrame([(1, None)], "x int, y int")
    b = spark.createDataFrame([(None, 1)], "x int, y int")
    assert profiling.fingerprint(a).first().fingerprint != profiling.fingerprint(b).first().fingerprint


def test_linear_row_equals_least_squares_on_test_split(spark, sf001):
    p, x, y = _train_xy(spark, sf001)
    sol = np.linalg.lstsq(np.hstack([np.ones((len(x), 1)), x]), y, rcond=None)[0]
    rows = p.test().select("features", "price").collect()
    xt = np.array([r.features.toArray() for r in rows])
    yt = np.array([r.price for r in rows])
    err = yt - (sol[0] + xt @ sol[1:])
    mse = float(np.mean(err ** 2))
    linear = next(r for r in jobs.train_best_model(spark, sf001).collect() if r.family == "linear")
    assert linear.test_mse == pytest.approx(mse, rel=1e-6)
    assert linear.test_mae == pytest.approx(float(np.mean(np.abs(err))), rel=1e-6)
    assert linear.test_r2 == pytest.approx(1 - mse / float(np.var(yt)), rel=1e-6)


def test_trees_and_candidate_beat_the_mean_on_held_out_rows(spark, sf001):
    forests = jobs.fit_random_forest(spark, sf001, trees=(50,), depths=(5,)).collect()
    assert forests[0].test_r2 > 0 and forests[0].trees == 50
    trees = {r.max_depth: r for r in jobs.fit_decision_tree(spark, sf001).collect()}
    assert set(trees) == {5, 10, 15} and all(trees[d].depth <= d for d in trees)
    cand = jobs.train_rotating_candidate(spark, sf001).first()
    assert cand.test_r2 > 0 and cand.train_r2 >= cand.test_r2


def test_saved_artifacts(spark, sf001):
    import os
    res = jobs.search(spark, sf001)
    assert os.path.isdir(os.path.join(res.model_path, "model"))
    report = spark.read.json(os.path.join(res.model_path, "validation", "test_split")).first()
    best = next(r for r in res.leaderboard if r["is_best"])
    assert report.mse == pytest.approx(best["test_mse"])
    manifest = spark.read.text(os.path.join(res.model_path, "columns.json")).first().value
    assert '"data_columns"' in manifest and '"total_sqft"' in manifest
    jobs._CANDIDATES.clear()
    jobs.train_rotating_candidate(spark, sf001)
    jobs._CANDIDATES.clear()
    jobs.train_rotating_candidate(spark, sf001)
    runs = spark.read.parquet(os.path.join(jobs.registry_root(spark, sf001), "candidate_runs"))
    assert runs.where("week = 49").count() == 1


def test_validation_scores_each_listing_once(spark, sf001, tmp_path, monkeypatch):
    scored = []
    residuals = jobs.residuals
    monkeypatch.setattr(jobs, "residuals", lambda rows: scored.append(rows) or residuals(rows))
    report = jobs.validate_model(spark, sf001, report_dir=str(tmp_path)).first()
    assert scored[0].columns == ["price", "prediction"]  # written out; the model is not needed again
    assert spark.read.json(str(tmp_path / "residuals")).count() == report.rows
