"""Serving-log jobs: check SQL, idempotent writes and attribution cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from modelcycle.operators import logs as lg
from modelcycle.plans import logs as jobs

from .oracle import assert_same


@pytest.mark.parametrize("job, sql, key", [
    (jobs.read_log_mirror, jobs.READ_LOG_MIRROR_SQL, ["file", "line_no"]),
    (jobs.recent_logs, jobs.RECENT_LOGS_SQL, None),
    (jobs.dedupe_prediction_logs, jobs.DEDUPE_PREDICTION_LOGS_SQL, ["id"]),
    (jobs.backfill_predictions_from_mirror, jobs.BACKFILL_PREDICTIONS_FROM_MIRROR_SQL, ["id"]),
    (jobs.attribute_feedback, jobs.ATTRIBUTE_FEEDBACK_SQL, ["id"]),
    (jobs.ingest_feedback, jobs.INGEST_FEEDBACK_SQL, ["id"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, key)


def test_landing_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "log")
    first = jobs.dedupe_prediction_logs(spark, sf0001, table_path=path).count()
    jobs.dedupe_prediction_logs(spark, sf0001, table_path=path)
    assert spark.read.parquet(path).count() == first
    assert spark.read.parquet(path).select("id").distinct().count() == first


def test_backfill_twice_changes_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    merged = jobs.backfill_predictions_from_mirror(spark, sf001, table_path=path)
    n = merged.count()
    assert merged.where("backfilled").count() > 0
    jobs.backfill_predictions_from_mirror(spark, sf001, table_path=path)
    assert spark.read.parquet(path).count() == n


def test_recent_logs_zero_and_order(spark, sf001):
    assert jobs.recent_logs(spark, sf001, n=0).count() == 0
    rows = jobs.recent_logs(spark, sf001, kind="feedback", n=5).collect()
    assert len(rows) == 5
    assert [(r.ts, r.file, r.line_no) for r in rows] == sorted((r.ts, r.file, r.line_no) for r in rows)


def _ts(minutes):
    return dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_numbering_is_consecutive_across_buckets(spark):
    rows = [(_ts(m),) for m in (5, 3000, 1, 9000, 2)]
    out = lg.numbered(spark.createDataFrame(rows, "ts timestamp"), ["ts"], 100, 3600)
    got = [r.id for r in out.orderBy("ts").collect()]
    assert got == [101, 102, 103, 104, 105]


def test_reconcile_problems(spark):
    preds = spark.createDataFrame([
        (1, _ts(0), "v", "A", 100.0, 2, 1, 10.0), (2, _ts(0), "v", "B", 100.0, 2, 1, 10.0),
        (3, _ts(0), "v", "C", 100.0, 2, 1, 10.0), (4, _ts(0), "v", "D", 100.0, 2, 1, 10.0)],
        "id bigint, ts timestamp, variant string, location string, sqft double, bhk int, bath int, "
        "prediction double").withColumn("prediction_time_ms", F.lit(1.0)) \
        .withColumn("session_id", F.lit("s")).withColumn("user_ip", F.lit("ip"))
    docs = spark.createDataFrame([
        (10, 1, '{"sqft": 100.0, "bhk": "2", "bath": 1, "location": "A", "prediction": 10.0}'),
        (11, 2, '{"total_sqft": NaN, "bhk": 2, "bath": 1, "location": "B", "prediction": 10.0}'),
        (12, 3, '{"total_sqft": 100.0, "bhk": 2, "ba'),
        (13, 9, '{"total_sqft": 100.0}'),
        (14, 1, '{"total_sqft": 100.0, "bhk": 2, "bath": 1, "location": "A", "prediction": 10.0}')],
        "id bigint, prediction_id bigint, features string").withColumn("ts", F.lit(_ts(0)))
    got = sorted(tuple(r) for r in lg.reconcile(preds, docs).collect())
    assert got == [(1, 10, "multiple"), (1, 14, "multiple"), (2, 11, "mismatch"), (3, 12, "unparsable"),
                   (4, None, "missing_features"), (9, 13, "orphan_features")]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reconcile_matches_check_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.feature_log_reconcile(spark, data_dir), data_dir, jobs.FEATURE_LOG_RECONCILE_SQL,
                ["prediction_id", "feature_id", "problem"])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feedback_counts_match_check_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.feedback_counts(spark, data_dir), data_dir, jobs.FEEDBACK_COUNTS_SQL,
                ["variant", "label"])
