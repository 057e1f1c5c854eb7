"""Drift jobs: check SQL, documented example and literal boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest

from modelcycle.operators import drift as dr
from modelcycle.plans import drift as jobs

from .oracle import assert_same

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql, key", [
    (jobs.extract_features, jobs.EXTRACT_FEATURES_SQL, ["id"]),
    (jobs.drift_baseline, jobs.DRIFT_BASELINE_SQL, None),
    (jobs.drift_check, jobs.DRIFT_CHECK_SQL, ["feature"]),
    (jobs.drift_action_history, jobs.DRIFT_ACTION_HISTORY_SQL, ["as_of"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)


def _features(spark, rows):
    """Feature rows (id, ts, total_sqft, bhk, bath, prediction); made up for the test."""
    return spark.createDataFrame(rows, "id bigint, ts timestamp, total_sqft double, bhk int, "
                                       "bath int, prediction double")


def test_documented_example_with_fallback(spark):
    # No old rows: the fallback sample (means 1500, 2.8, 2.4, 63) is the baseline.
    cur = [(i, AS_OF - dt.timedelta(days=1), 1500.0, b, 2, p)
           for i, (b, p) in enumerate([(2, 89.8)] * 9 + [(3, 89.8)], start=1)]
    rows = {r.feature: r for r in dr.drift_check(_features(spark, cur), AS_OF).collect()}
    assert rows["total_sqft"].drift_pct == pytest.approx(0.0)
    assert rows["bhk"].drift_pct == pytest.approx(25.0)
    assert rows["prediction"].drift_pct == pytest.approx(42.5396825)
    assert rows["bhk"].action == "trigger_retraining"
    assert rows["bhk"].reference_rows == 5


def test_boundaries(spark):
    week = AS_OF - dt.timedelta(days=7)
    old = [(i, week - dt.timedelta(hours=i), 100.0, 1, 1, 10.0) for i in range(1, 102)]
    edge = [(500, week, 999.0, 9, 9, 99.0)]              # exactly 7 days old: in neither window
    cur = [(600, AS_OF, 120.0, 1, 1, -5.0)]              # +20% exactly is not drift
    rows = {r.feature: r for r in dr.drift_check(_features(spark, old + edge + cur), AS_OF).collect()}
    assert rows["total_sqft"].reference_rows == 100 and rows["total_sqft"].current_rows == 1
    assert rows["total_sqft"].drift_pct == pytest.approx(20.0)
    assert rows["total_sqft"].drifted is False
    assert rows["prediction"].drifted is True
    assert rows["prediction"].action == "alert_only"


def test_negative_and_zero_baseline(spark):
    old = [(1, AS_OF - dt.timedelta(days=8), 0.0, 1, 1, -10.0)]
    cur = [(2, AS_OF - dt.timedelta(days=1), 50.0, 1, 1, 100.0)]
    rows = {r.feature: r for r in dr.drift_check(_features(spark, old + cur), AS_OF).collect()}
    assert rows["total_sqft"].drift_pct == 0.0 and not rows["total_sqft"].drifted
    assert rows["prediction"].drift_pct < 0 and not rows["prediction"].drifted
    assert rows["prediction"].action == "none"


def test_no_current_rows(spark):
    old = [(1, AS_OF - dt.timedelta(days=9), 10.0, 1, 1, 1.0)]
    rows = dr.drift_check(_features(spark, old), AS_OF).collect()
    assert {r.status for r in rows} == {"no_current_data"}
    assert {r.action for r in rows} == {"none"}
    assert all(r.current_mean is None for r in rows)


def test_history_equals_daily_checks(spark):
    rows = []
    for i in range(400):
        ts = AS_OF - dt.timedelta(hours=7 * i + 3)
        rows.append((i, ts, 1000.0 + (i % 7) * 400, 1 + i % 3, 1 + i % 2, 50.0 + i))
    feats = _features(spark, rows)
    hist = {r.as_of.replace(tzinfo=dt.timezone.utc) if r.as_of.tzinfo is None else r.as_of: r
            for r in dr.drift_history(feats, AS_OF - dt.timedelta(days=20), AS_OF).collect()}
    for back in (0, 3, 11, 20):
        day = AS_OF - dt.timedelta(days=back)
        check = dr.drift_check(feats, day).collect()
        h = hist[day]
        assert h.reference_rows == check[0].reference_rows
        assert h.current_rows == check[0].current_rows
        assert h.action == check[0].action
        assert h.drifted == sorted(r.feature for r in check if r.drifted)


def test_baseline_counts_copies_once(spark):
    week = AS_OF - dt.timedelta(days=7)
    rows = [(i, week - dt.timedelta(minutes=i), 100.0, 1, 1, 10.0) for i in range(1, 151)]
    copies = [r for r in rows[:120] for _ in range(3)]        # the newest rows appear four times
    base = dr.drift_baseline(_features(spark, rows + copies), AS_OF).collect()
    assert sorted(r.id for r in base) == list(range(1, 101))
