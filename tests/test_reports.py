"""Serving reports against their check SQL and documented examples."""

from __future__ import annotations

import pytest

from modelcycle.operators import experiments as ex
from modelcycle.plans import reports as jobs

from .oracle import assert_same, duck_frame


@pytest.mark.parametrize("job, sql, key", [
    (jobs.latency_summary, jobs.LATENCY_SUMMARY_SQL, ["variant"]),
    (jobs.feedback_summary, jobs.FEEDBACK_SUMMARY_SQL, ["variant"]),
    (jobs.serving_metrics, jobs.SERVING_METRICS_SQL, ["variant"]),
    (jobs.composite_score_decision, jobs.COMPOSITE_SCORE_DECISION_SQL, ["role"]),
    (jobs.traffic_and_feedback_share, jobs.TRAFFIC_AND_FEEDBACK_SHARE_SQL, ["variant"]),
    (jobs.daily_variant_report, jobs.DAILY_VARIANT_REPORT_SQL, ["day", "variant"]),
    (jobs.regression_metrics, jobs.REGRESSION_METRICS_SQL, ["variant"]),
    (jobs.residual_diagnostics, jobs.RESIDUAL_DIAGNOSTICS_SQL, ["feedback_id"]),
    (jobs.location_error_report, jobs.LOCATION_ERROR_REPORT_SQL, ["variant", "place"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)


def test_composite_documented_example(spark):
    latency = spark.createDataFrame([("p", 250.0), ("c", 200.0)], "variant string, avg_ms double")
    rating = spark.createDataFrame([("p", 4.0), ("c", 4.2)], "variant string, avg_rating double")
    rows = {r.role: r for r in ex.composite_scores(latency, rating, "p", "c").collect()}
    assert rows["production"].score == pytest.approx(0.845)
    assert rows["candidate"].score == pytest.approx(0.876)
    assert rows["candidate"].decision == "continue"
    additive = {r.role: r for r in ex.composite_scores(latency, rating, "p", "c", additive=True, margin=0.03).collect()}
    assert additive["candidate"].decision == "promote"


def _exact_quantiles(data_dir):
    return duck_frame(data_dir, """
        WITH p AS (SELECT DISTINCT id, ts, variant, prediction_time_ms AS ms FROM prediction_logs
                   WHERE prediction_time_ms IS NOT NULL)
        SELECT CAST(timezone('UTC', ts) AS DATE) AS day, variant, count(*) AS n,
               list(ms ORDER BY ms) AS v FROM p GROUP BY 1, 2""")


def test_approx_percentiles_within_one_percent_rank(spark, sf001):
    import math
    got = {(r.day, r.variant): r for r in jobs.approx_latency_percentiles(spark, sf001).collect()}
    exact = _exact_quantiles(sf001)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[(rec.day.date() if hasattr(rec.day, "date") else rec.day, rec.variant)]
        vals = list(rec.v)
        n = len(vals)
        assert row.rows == n
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            lo = vals[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, max(0, math.ceil((q + 0.01) * n) - 1))]
            assert lo <= value <= hi


def test_approx_distinct_users_within_tolerance(spark, sf001):
    got = {(r.day, r.variant): r for r in jobs.approx_distinct_users(spark, sf001).collect()}
    exact = duck_frame(sf001, """
        WITH p AS (SELECT DISTINCT id, ts, variant, user_ip, session_id FROM prediction_logs)
        SELECT CAST(timezone('UTC', ts) AS DATE) AS day, variant, count(*) AS requests,
               count(DISTINCT user_ip) AS users, count(DISTINCT session_id) AS sessions
        FROM p GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[(rec.day.date() if hasattr(rec.day, "date") else rec.day, rec.variant)]
        assert row.requests == rec.requests
        for est, true in ((row.users, rec.users), (row.sessions, rec.sessions)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_location_daily_traffic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.location_daily_traffic(spark, data_dir), data_dir, jobs.LOCATION_DAILY_TRAFFIC_SQL,
                ["day", "place"])
