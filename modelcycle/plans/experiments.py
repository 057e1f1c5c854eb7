"""A/B experiment jobs: traffic, feedback, age and the promotion decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import experiments as ex
from ..session import DEFAULT_AS_OF, data_work_dir, materialize, to_utc
from ..sources.sink import append_new
from ..sources.tables import Tables


def variant_traffic(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, variants=None) -> DataFrame:
    """Requests per variant label in the last day; every label in the log is listed."""
    return ex.variant_traffic(Tables(spark, data_dir).predictions(), as_of, variants)


def feedback_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Last week's predictions joined to their feedback, each with a score."""
    t = Tables(spark, data_dir)
    return ex.feedback_scores(t.predictions(), t.feedback(), as_of, days)


def variant_feedback_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             price_in_rating: bool = True) -> DataFrame:
    """Per-variant rating and price error, gated on enough feedback."""
    t = Tables(spark, data_dir)
    scores = ex.feedback_scores(t.predictions(), t.feedback(), as_of)
    return ex.variant_feedback_metrics(scores, price_in_rating=price_in_rating)


def experiment_age(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole days each variant has served, from its first logged prediction."""
    return ex.experiment_age(Tables(spark, data_dir).predictions(), as_of)


def ab_promotion_decision(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          production: str | None = None, candidate: str | None = None,
                          price_in_rating: bool = True, decisions_path: str | None = None) -> DataFrame:
    """Promote, roll back or keep testing the candidate at ``as_of``.

    The decision is also appended to the table at ``decisions_path``, by
    default in the shared work folder, once per (candidate, as_of).
    """
    t = Tables(spark, data_dir)
    row = materialize(ex.promotion_decision(t.predictions(), t.feedback(), as_of, production, candidate,
                                            price_in_rating))
    record_decision(row, as_of, decisions_path or data_work_dir(spark, data_dir, "decisions"))
    return row


def record_decision(decision: DataFrame, as_of, path: str) -> None:
    """Append a decision row keyed by (candidate, as_of) unless it is recorded."""
    keyed = decision.withColumn("as_of", F.lit(to_utc(as_of)))
    append_new(keyed, path, ["candidate", "as_of"])


# Check SQL (DuckDB, over the tables as views) for the jobs above at the
# default as_of.  Tests compare each job with its statement.
AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

VARIANT_TRAFFIC_SQL = f"""
WITH p AS (SELECT DISTINCT id, variant FROM prediction_logs
           WHERE ts > {AS_OF_SQL} - INTERVAL 1 DAY AND ts <= {AS_OF_SQL}),
     v AS (SELECT DISTINCT variant FROM prediction_logs)
SELECT v.variant, count(p.id) AS requests FROM v LEFT JOIN p USING (variant) GROUP BY v.variant
"""

FEEDBACK_SCORES_SQL = f"""
WITH p AS (SELECT DISTINCT id, variant, prediction FROM prediction_logs
           WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY AND ts <= {AS_OF_SQL}),
     f AS (SELECT DISTINCT id, prediction_id, feedback_type, feedback_value FROM user_feedback
           WHERE feedback_ts <= {AS_OF_SQL})
SELECT f.id AS feedback_id, f.prediction_id, p.variant, f.feedback_type, f.feedback_value,
       p.prediction,
       CASE WHEN f.feedback_type IN ('rating', 'actual_price') THEN f.feedback_value
            WHEN f.feedback_type = 'accurate' THEN 5.0
            WHEN f.feedback_type IN ('too_high', 'too_low') THEN 2.0 END AS score
FROM f JOIN p ON f.prediction_id = p.id
"""

VARIANT_FEEDBACK_METRICS_SQL = f"""
WITH s AS ({FEEDBACK_SCORES_SQL}),
a AS (SELECT variant, count(*) AS rows,
             count(*) FILTER (WHERE feedback_type = 'actual_price') AS price_rows,
             avg(score) AS r,
             avg(abs(prediction - feedback_value)) FILTER (
                 WHERE feedback_type = 'actual_price' AND feedback_value IS NOT NULL
                   AND prediction IS NOT NULL) AS m,
             count(*) FILTER (
                 WHERE feedback_type = 'actual_price' AND feedback_value IS NOT NULL
                   AND prediction IS NOT NULL) AS mr
      FROM s GROUP BY variant)
SELECT variant, rows, price_rows, rows >= 10 AS has_result,
       CASE WHEN rows >= 10 THEN coalesce(r, 0) END AS rating,
       CASE WHEN rows >= 10 AND mr >= 5 THEN m END AS mae
FROM a
"""

EXPERIMENT_AGE_SQL = f"""
SELECT variant, min(ts) AS first_ts,
       CAST(floor((epoch({AS_OF_SQL}) - epoch(min(ts))) / 86400) AS INTEGER) AS age_days
FROM prediction_logs WHERE ts <= {AS_OF_SQL} GROUP BY variant
"""

AB_PROMOTION_DECISION_SQL = f"""
WITH t AS (SELECT variant, count(DISTINCT id) AS requests FROM prediction_logs
           WHERE ts > {AS_OF_SQL} - INTERVAL 1 DAY AND ts <= {AS_OF_SQL} GROUP BY variant),
l AS (SELECT max_by(variant, (requests, variant)) FILTER (WHERE variant LIKE '%\\_BO%' ESCAPE '\\') AS production,
             max_by(variant, (requests, variant)) FILTER (WHERE variant LIKE '%\\_CO%' ESCAPE '\\') AS candidate
      FROM t),
m AS ({VARIANT_FEEDBACK_METRICS_SQL}),
g AS ({EXPERIMENT_AGE_SQL}),
r AS (SELECT l.production, l.candidate, coalesce(tp.requests, 0) AS p_requests,
             coalesce(tc.requests, 0) AS c_requests, mp.rating AS p_rating, mc.rating AS c_rating,
             mp.mae AS p_mae, mc.mae AS c_mae, g.age_days,
             coalesce(mp.has_result AND mc.has_result, false) AS both_have
      FROM l LEFT JOIN t tp ON tp.variant = l.production LEFT JOIN t tc ON tc.variant = l.candidate
      LEFT JOIN m mp ON mp.variant = l.production LEFT JOIN m mc ON mc.variant = l.candidate
      LEFT JOIN g ON g.variant = l.candidate
      WHERE l.production IS NOT NULL AND l.candidate IS NOT NULL)
SELECT production, candidate, p_requests, c_requests, p_rating, c_rating, p_mae, c_mae, age_days,
       CASE WHEN c_requests < 50 THEN 'skip'
            WHEN NOT both_have AND c_requests >= 100 THEN 'promote'
            WHEN NOT both_have THEN 'skip'
            WHEN c_rating < 0.8 * p_rating THEN 'rollback'
            WHEN c_rating > 1.1 * p_rating THEN 'promote'
            WHEN p_mae IS NOT NULL AND c_mae IS NOT NULL AND p_mae <> 0 AND c_mae <> 0
                 AND c_mae < 0.9 * p_mae THEN 'promote'
            WHEN age_days > 7 THEN 'rollback' ELSE 'skip' END AS decision,
       CASE WHEN c_requests < 50 THEN 1
            WHEN NOT both_have AND c_requests >= 100 THEN 2
            WHEN NOT both_have THEN 3
            WHEN c_rating < 0.8 * p_rating THEN 4
            WHEN c_rating > 1.1 * p_rating THEN 5
            WHEN p_mae IS NOT NULL AND c_mae IS NOT NULL AND p_mae <> 0 AND c_mae <> 0
                 AND c_mae < 0.9 * p_mae THEN 6
            WHEN age_days > 7 THEN 7 ELSE 8 END AS rule
FROM r
"""
