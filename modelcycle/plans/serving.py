"""Serving jobs: batch scoring and logging, registry decisions and the decision replay."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_away
from ..operators import drift as dr
from ..operators import experiments as ex
from ..operators import monitoring as mon
from ..operators import registry as rg
from ..operators import scoring as sc
from ..session import DEFAULT_AS_OF, data_work_dir, materialize, spread
from ..sources.sink import append_new
from ..sources.tables import Tables
from . import training


def serving_models(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   production: str = sc.PRODUCTION, candidate: str = sc.CANDIDATE) -> dict:
    """The production model (best of the search) and this week's candidate, by label."""
    best = training.search(spark, data_dir)
    cand, _ = training.candidate(spark, data_dir, as_of)
    prod_model = training.load_model(best.model_path) if best.model_path else best.best_model
    return {production: prod_model, candidate: cand}


def batch_score_requests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         production: str = sc.PRODUCTION, candidate: str = sc.CANDIDATE,
                         candidate_percent: int = 20, log_path: str | None = None) -> DataFrame:
    """Validate, route, score and log every scoring request.

    Logging appends the valid rows to the date-partitioned prediction log at
    ``log_path`` (by default in the shared work folder), their feature
    documents to ``log_path + '_features'`` and the failed-request counts to
    ``log_path + '_errors'``; all appends are keyed, so a rerun adds nothing.
    """
    models = serving_models(spark, data_dir, as_of, production, candidate)
    routed = sc.route(spread(Tables(spark, data_dir).score_requests()), candidate_percent=candidate_percent,
                      production=production, candidate=candidate)
    scored = materialize(sc.score_routed(routed, models))
    write_log(scored, log_path or data_work_dir(spark, data_dir, "scored_requests"))
    return sc.prediction_rows(scored)


def write_log(scored: DataFrame, log_path: str) -> None:
    log = sc.log_rows(scored)
    append_new(log, log_path, ["id"], partition_by=["date"])
    append_new(sc.feature_documents(log), log_path + "_features", ["id"], partition_by=["date"])
    errors = mon.request_counters(scored.select("variant", "error_type")).where(F.col("counter") == "errors")
    errors.write.mode("overwrite").parquet(log_path + "_errors")


def apply_promotion(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    events_path: str | None = None) -> DataFrame:
    """Apply the promotion decision at ``as_of`` to the model registry, once.

    The registry's events live under the shared work folder unless
    ``events_path`` is given.
    """
    t = Tables(spark, data_dir)
    row = ex.promotion_decision(t.predictions(), t.feedback(), as_of).first()
    decision = row.decision if row else None
    path = events_path or os.path.join(training.registry_root(spark, data_dir), "events")
    return rg.apply_decision(spark, t.object_keys(), decision, as_of, path)


def promotion_decision_replay(spark: SparkSession, data_dir: str, first_hour="2026-09-02 00:00:00",
                              last_hour=DEFAULT_AS_OF, price_in_rating: bool = True) -> DataFrame:
    """The hourly promotion decision replayed over a period (nothing applied between hours)."""
    t = Tables(spark, data_dir)
    return ex.decision_replay(t.predictions(), t.feedback(), first_hour, last_hour,
                              price_in_rating=price_in_rating)


def shadow_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every valid request scored by both the production and the candidate model.

    One row per valid request: both predictions (2 places) and
    ``difference = candidate - production``, to compare the models on the
    same traffic before routing any of it to the candidate.
    """
    models = serving_models(spark, data_dir, as_of)
    routed = sc.route(spread(Tables(spark, data_dir).score_requests()))
    valid = routed.where(F.col("error_type").isNull())
    rows = valid.select("request_id", "location", F.col("_sqft").alias("total_sqft"),
                        F.col("_bath").cast("double").alias("bath"), F.col("_bhk").cast("double").alias("bhk"))
    for label, model in models.items():  # both models read the same row
        rows = model.transform(rows).select(*rows.columns, round_half_away("prediction").alias(f"{label}_prediction"))
    return rows.drop("location", "total_sqft", "bath", "bhk").withColumn(
        "difference", F.col(f"{sc.CANDIDATE}_prediction") - F.col(f"{sc.PRODUCTION}_prediction"))


def registry_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active model versions per role once the decision at ``as_of`` is applied to the key listing.

    One row per active (role, version), with its label and whether it is the
    role's serving (highest) version.  Computed from the tables alone, so
    the same inputs give the same state.
    """
    t = Tables(spark, data_dir)
    keys = t.object_keys()
    row = ex.promotion_decision(t.predictions(), t.feedback(), as_of).first()
    event = rg.decide_event(spark, row.decision if row else None, rg.current_state(keys, rg.empty_events(spark)),
                            as_of)
    return rg.state_rows(rg.current_state(keys, event))


def retraining_requests(spark: SparkSession, data_dir: str, first_day="2026-09-02", last_day=DEFAULT_AS_OF) -> DataFrame:
    """When and why drift checks and promotion decisions asked for retraining, per day."""
    t = Tables(spark, data_dir)
    drift_days = dr.drift_history(dr.parsed_features(t.feature_docs()), first_day, last_day)
    return rg.retraining_history(drift_days, ex.decision_replay(t.predictions(), t.feedback(), first_day, last_day))
