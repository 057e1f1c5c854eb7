"""A/B experiment jobs against their check SQL, plus rule boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from modelcycle.operators import experiments as ex
from modelcycle.plans import experiments as jobs

from .oracle import assert_same


@pytest.mark.parametrize("job, sql, key", [
    (jobs.variant_traffic, jobs.VARIANT_TRAFFIC_SQL, ["variant"]),
    (jobs.feedback_scores, jobs.FEEDBACK_SCORES_SQL, ["feedback_id"]),
    (jobs.variant_feedback_metrics, jobs.VARIANT_FEEDBACK_METRICS_SQL, ["variant"]),
    (jobs.experiment_age, jobs.EXPERIMENT_AGE_SQL, ["variant"]),
    (jobs.ab_promotion_decision, jobs.AB_PROMOTION_DECISION_SQL, None),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)


def _decide(spark, **kw):
    base = dict(c_requests=200, p_has=True, c_has=True, p_rating=4.0, c_rating=4.0,
                p_mae=10.0, c_mae=10.0, age_days=1)
    base.update(kw)
    df = spark.createDataFrame([tuple(base.values())],
                               "c_requests bigint, p_has boolean, c_has boolean, p_rating double, "
                               "c_rating double, p_mae double, c_mae double, age_days int")
    decision, rule = ex.decision_rules(*[F.col(c) for c in base])
    row = df.select(decision.alias("d"), rule.alias("r")).first()
    return row.d, row.r


@pytest.mark.parametrize("kw, expected", [
    (dict(c_requests=49), ("skip", 1)),
    (dict(c_requests=50, c_has=False), ("skip", 3)),
    (dict(c_requests=99, p_has=None), ("skip", 3)),
    (dict(c_requests=100, c_has=False), ("promote", 2)),
    (dict(c_rating=3.2), ("skip", 8)),            # exactly 0.8 times is not below
    (dict(c_rating=3.19), ("rollback", 4)),
    (dict(c_rating=4.4), ("skip", 8)),            # 1.1 times is not above (4.4 > 4.4 false)
    (dict(c_rating=4.41), ("promote", 5)),
    (dict(c_mae=9.0), ("skip", 8)),               # exactly 0.9 times
    (dict(c_mae=8.99), ("promote", 6)),
    (dict(c_mae=0.0), ("skip", 8)),               # a zero MAE disables rule 6
    (dict(age_days=7), ("skip", 8)),
    (dict(age_days=8), ("rollback", 7)),
])
def test_rule_boundaries(spark, kw, expected):
    assert _decide(spark, **kw) == expected


def test_age_is_whole_days(spark):
    as_of = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(1, as_of - dt.timedelta(days=7, hours=23), "v7"), (2, as_of - dt.timedelta(days=8), "v8"),
            (3, as_of + dt.timedelta(seconds=1), "late")]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp, variant string")
    got = {r.variant: r.age_days for r in ex.experiment_age(df, as_of).collect()}
    assert got == {"v7": 7, "v8": 8}


def test_decision_recorded_once(spark, tmp_path):
    decision = spark.createDataFrame([("p", "c", "skip", 1)], "production string, candidate string, decision string, rule int")
    path = str(tmp_path / "decisions")
    jobs.record_decision(decision, "2026-12-01", path)
    jobs.record_decision(decision, "2026-12-01", path)
    jobs.record_decision(decision, "2026-12-02", path)
    assert spark.read.parquet(path).count() == 2
