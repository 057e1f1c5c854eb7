"""The model registry as an append-only event table.

The starting state comes from the storage key listing: model folders
``models/price_check_BO{n}/`` (production) and ``models/price_check_CO{n}/``
(candidates).  Promotions and rollbacks are events; the current state is
derived from the listing plus the events, and version numbers are never
reused.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecol import utc_date
from ..session import to_utc
from ..sources.sink import append_new, read_if_exists
from .versions import folder_versions

EVENT_SCHEMA = ("action string, role string, version int, source_version int, as_of timestamp, "
                "retrain_requested boolean")
RETRAIN_SCHEMA = "as_of timestamp, reason string, detail string, requested_at timestamp"


def empty_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EVENT_SCHEMA)


def current_state(keys: DataFrame, events: DataFrame) -> DataFrame:
    """Active versions per role: ``role, version`` (``BO`` or ``CO``).

    Listed folders, plus promoted production versions, minus retired
    candidates.
    """
    listed = (folder_versions(keys, "BO").select(F.lit("BO").alias("role"), "version")
              .unionByName(folder_versions(keys, "CO").select(F.lit("CO").alias("role"), "version")))
    added = events.where(F.col("action") == "promote").select("role", "version")
    retired = events.where(F.col("action") == "rollback").select("role", "version")
    return listed.unionByName(added).distinct().join(retired, ["role", "version"], "left_anti")


def decide_event(spark: SparkSession, decision: str | None, state: DataFrame, as_of) -> DataFrame:
    """The event (zero or one row) a decision implies for the current state.

    The registry state is a handful of version numbers, read as one row.
    """
    top = state.groupBy().agg(
        F.max(F.when(F.col("role") == "BO", F.col("version"))).alias("bo"),
        F.max(F.when(F.col("role") == "CO", F.col("version"))).alias("co")).first()
    rows = []
    if decision in ("promote", "rollback") and top.co is not None:
        ts = to_utc(as_of)
        if decision == "promote":
            rows.append(("promote", "BO", (top.bo or 0) + 1, top.co, ts, True))
        else:
            rows.append(("rollback", "CO", top.co, None, ts, True))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def apply_decision(spark: SparkSession, keys: DataFrame, decision: str | None, as_of,
                   events_path: str | None = None) -> DataFrame:
    """The decision's registry event, appended once per (action, as_of).

    Events recorded for other instants define the state the decision acts
    on; an event already recorded for this instant is returned as is.
    """
    events = read_if_exists(spark, events_path) if events_path else None
    events = events if events is not None else empty_events(spark)
    ts = F.lit(to_utc(as_of))
    done = events.where(F.col("as_of") == ts)
    if not done.isEmpty():
        return done
    event = decide_event(spark, decision, current_state(keys, events.where(F.col("as_of") != ts)), as_of)
    if events_path:
        append_new(event, events_path, ["action", "as_of"])
    return event


def request_retraining(spark: SparkSession, path: str, as_of, reason: str, detail: str = "") -> None:
    """Record a retraining request once per (as_of, reason)."""
    row = spark.createDataFrame(
        [(to_utc(as_of), reason, detail, _dt.datetime.now(_dt.timezone.utc))], RETRAIN_SCHEMA)
    append_new(row, path, ["as_of", "reason"])


def state_rows(state: DataFrame) -> DataFrame:
    """``role, version, label, serving`` for a registry state (``role, version``)."""
    top = state.groupBy("role").agg(F.max("version").alias("_top"))
    return state.join(top, "role").select(
        "role", "version",
        F.concat(F.lit("models/price_check_"), F.col("role"), F.col("version").cast("string"),
                 F.lit("/")).alias("label"),
        (F.col("version") == F.col("_top")).alias("serving"))


def retraining_history(drift_days: DataFrame, decisions: DataFrame) -> DataFrame:
    """Retraining requests per UTC day, source and reason.

    ``drift_days`` holds drift checks and ``decisions`` promotion decisions,
    each with its ``as_of``.  A condition that lasts asks again at every check.
    """
    drift = drift_days.where(F.col("action") == "trigger_retraining").select(
        "as_of", F.lit("drift").alias("source"),
        F.format_string("significant_drift_in_%d_features", F.size("drifted")).alias("reason"),
        F.lit(None).cast("int").alias("rule"), F.array_join(F.array_sort("drifted"), ",").alias("subject"))
    tests = decisions.where(F.col("decision").isin("promote", "rollback")).select(
        "as_of", F.lit("ab_test").alias("source"), F.col("decision").alias("reason"),
        F.col("rule").cast("int").alias("rule"), F.col("candidate").alias("subject"))
    return drift.union(tests).groupBy(utc_date("as_of").alias("day"), "source", "reason", "rule", "subject").agg(
        F.count(F.lit(1)).alias("requests"), F.min("as_of").alias("first_at"))
