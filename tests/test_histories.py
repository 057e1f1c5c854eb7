"""Session summaries and retraining requests on small made-up logs."""

from __future__ import annotations

import datetime as dt

from modelcycle.operators.registry import retraining_history
from modelcycle.operators.reports import session_summary

DAY = dt.datetime(2026, 11, 1)
HOUR = dt.timedelta(hours=1)


def test_session_summary(spark):
    preds = spark.createDataFrame(
        [(1, DAY, "m_BO1", "s"), (1, DAY, "m_BO1", "s"), (2, DAY + HOUR, "m_CO2", "s"), (3, DAY, "m_BO1", "t"), (4, DAY, "m_BO1", None)],
        "id long, ts timestamp, variant string, session_id string")
    feedback = spark.createDataFrame(
        [(1, 1, "rating", 4.0), (1, 1, "rating", 4.0), (2, 2, "rating", 1.0), (3, 2, "accurate", None), (4, 1, "rating", float("nan")),
         (5, 9, "rating", 5.0), (6, None, "rating", 5.0)],
        "id long, prediction_id long, feedback_type string, feedback_value double")
    rows = {r.session_id: tuple(r)[1:] for r in session_summary(preds, feedback).collect()}
    assert rows == {"s": (2, DAY, DAY + HOUR, ["m_BO1", "m_CO2"], True, 4, 2.5), "t": (1, DAY, DAY, ["m_BO1"], False, 0, None)}


def test_retraining_history(spark):
    checks = spark.createDataFrame([(DAY, ["bhk", "bath"], "trigger_retraining"), (DAY + 24 * HOUR, ["bhk"], "alert_only")],
                                   "as_of timestamp, drifted array<string>, action string")
    decisions = spark.createDataFrame([(DAY + HOUR, "c", "promote", 2), (DAY, "c", "promote", 2), (DAY, "c", "skip", 1)],
                                      "as_of timestamp, candidate string, decision string, rule int")
    day = DAY.date()
    assert {tuple(r) for r in retraining_history(checks, decisions).collect()} == {
        (day, "drift", "significant_drift_in_2_features", None, "bath,bhk", 1, DAY), (day, "ab_test", "promote", 2, "c", 2, DAY)}
