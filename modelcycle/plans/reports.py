"""Serving-report jobs: latency, feedback, shares, daily and error reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import experiments as ex
from ..operators import reports as rp
from ..session import DEFAULT_AS_OF
from ..sources.tables import Tables


def latency_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24,
                    variants=None) -> DataFrame:
    """Latency count, mean, p95, p99, min and max per variant in the last hours."""
    return rp.latency_summary(Tables(spark, data_dir).predictions(), as_of, hours, variants)


def feedback_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24,
                     variants=None) -> DataFrame:
    """Feedback received per variant in the last hours."""
    t = Tables(spark, data_dir)
    return rp.feedback_summary(t.predictions(), t.feedback(), as_of, hours, variants)


def serving_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """The metrics endpoint's figures for every variant label, zeros when silent."""
    t = Tables(spark, data_dir)
    return rp.serving_metrics(t.predictions(), t.feedback(), as_of, hours)


def composite_score_decision(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             production: str | None = None, candidate: str | None = None,
                             hours: float = 24, additive: bool = False) -> DataFrame:
    """Composite rating-and-latency score per role and the call it implies.

    Labels default to the most frequent production and candidate variants
    of the last day (the promotion decision's defaults).
    """
    t = Tables(spark, data_dir)
    preds, fb = t.predictions(), t.feedback()
    if production is None or candidate is None:
        traffic = ex.variant_traffic(preds, as_of)
        labels = ex.default_labels(traffic).first()
        production = production or labels.production
        candidate = candidate or labels.candidate
    latency = rp.latency_stats(preds, as_of, hours)
    feedback = rp.feedback_stats(preds, fb, as_of, hours)
    return ex.composite_scores(latency, feedback, production, candidate, additive)


def traffic_and_feedback_share(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               days: float = 7, candidate_percent: float = 20) -> DataFrame:
    """Observed against expected traffic share and the share of users who rated."""
    t = Tables(spark, data_dir)
    return rp.traffic_and_feedback_share(t.predictions(), t.feedback(), as_of, days, candidate_percent)


def daily_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, latency, feedback volume and mean rating per day and variant."""
    t = Tables(spark, data_dir)
    return rp.daily_variant_report(t.predictions(), t.feedback())


def location_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each variant errs, per normalised location."""
    t = Tables(spark, data_dir)
    return rp.location_error_report(t.predictions(), t.feedback())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant's error against the actual prices users reported."""
    t = Tables(spark, data_dir)
    return rp.regression_metrics(t.predictions(), t.feedback())


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual per reported price."""
    t = Tables(spark, data_dir)
    return rp.residual_diagnostics(t.predictions(), t.feedback())


def residual_plot_bins(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Price errors in bins of equal count along the predicted price, per variant."""
    t = Tables(spark, data_dir)
    return rp.residual_plot_bins(t.predictions(), t.feedback(), bins)


def feedback_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a prediction to its feedback, per variant and feedback type."""
    t = Tables(spark, data_dir)
    return rp.feedback_latency(t.predictions(), t.feedback())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user session: predictions, time span, models and feedback."""
    t = Tables(spark, data_dir)
    return rp.session_summary(t.predictions(), t.feedback())


def approx_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily p50, p95 and p99 latency per variant."""
    return rp.approx_latency_percentiles(Tables(spark, data_dir).predictions(), accuracy)


def approx_distinct_users(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate daily distinct users and sessions per variant."""
    return rp.approx_distinct_users(Tables(spark, data_dir).predictions(), lg_config_k)


AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

LATENCY_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT id, variant, prediction_time_ms AS ms FROM prediction_logs
           WHERE ts > {AS_OF_SQL} - INTERVAL 24 HOUR AND ts <= {AS_OF_SQL}),
     v AS (SELECT DISTINCT variant FROM prediction_logs),
     a AS (SELECT variant, count(*) AS requests, avg(ms) AS avg_ms,
                  quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms,
                  min(ms) AS min_ms, max(ms) AS max_ms FROM p GROUP BY variant)
SELECT v.variant, coalesce(a.requests, 0) AS requests,
       round(coalesce(avg_ms, 0), 2) AS avg_ms, round(coalesce(p95_ms, 0), 2) AS p95_ms,
       round(coalesce(p99_ms, 0), 2) AS p99_ms, round(coalesce(min_ms, 0), 2) AS min_ms,
       round(coalesce(max_ms, 0), 2) AS max_ms
FROM v LEFT JOIN a USING (variant)
"""

FEEDBACK_SUMMARY_SQL = f"""
WITH f AS (SELECT DISTINCT id, prediction_id, feedback_type, feedback_value FROM user_feedback
           WHERE feedback_ts > {AS_OF_SQL} - INTERVAL 24 HOUR AND feedback_ts <= {AS_OF_SQL}),
     p AS (SELECT DISTINCT id, variant FROM prediction_logs),
     v AS (SELECT DISTINCT variant FROM prediction_logs),
     a AS (SELECT p.variant, count(*) AS rows,
                  avg(f.feedback_value) FILTER (WHERE f.feedback_type = 'rating') AS avg_rating,
                  count(*) FILTER (WHERE f.feedback_type = 'accurate') AS accurate,
                  count(*) FILTER (WHERE f.feedback_type = 'too_high') AS too_high,
                  count(*) FILTER (WHERE f.feedback_type = 'too_low') AS too_low
           FROM f JOIN p ON f.prediction_id = p.id GROUP BY p.variant)
SELECT v.variant, coalesce(rows, 0) AS rows, round(coalesce(avg_rating, 0), 2) AS avg_rating,
       coalesce(accurate, 0) AS accurate, coalesce(too_high, 0) AS too_high,
       coalesce(too_low, 0) AS too_low
FROM v LEFT JOIN a USING (variant)
"""

SERVING_METRICS_SQL = f"""
WITH l AS ({LATENCY_SUMMARY_SQL}), f AS ({FEEDBACK_SUMMARY_SQL})
SELECT l.variant, l.requests, l.avg_ms AS avg_latency_ms, l.p95_ms AS p95_latency_ms,
       l.p99_ms AS p99_latency_ms, l.min_ms AS min_latency_ms, l.max_ms AS max_latency_ms,
       f.rows AS feedback_rows, f.avg_rating, f.accurate AS accurate_count,
       f.too_high AS too_high_count, f.too_low AS too_low_count
FROM l JOIN f USING (variant)
"""

COMPOSITE_SCORE_DECISION_SQL = f"""
WITH t AS (SELECT variant, count(DISTINCT id) AS requests FROM prediction_logs
           WHERE ts > {AS_OF_SQL} - INTERVAL 1 DAY AND ts <= {AS_OF_SQL} GROUP BY variant),
lab AS (SELECT max_by(variant, (requests, variant)) FILTER (WHERE variant LIKE '%\\_BO%' ESCAPE '\\') AS production,
               max_by(variant, (requests, variant)) FILTER (WHERE variant LIKE '%\\_CO%' ESCAPE '\\') AS candidate
        FROM t WHERE requests > 0),
p AS (SELECT DISTINCT id, variant, prediction_time_ms AS ms FROM prediction_logs
      WHERE ts > {AS_OF_SQL} - INTERVAL 24 HOUR AND ts <= {AS_OF_SQL}),
lat AS (SELECT variant, avg(ms) AS avg_ms FROM p GROUP BY variant),
f AS (SELECT DISTINCT id, prediction_id, feedback_type, feedback_value FROM user_feedback
      WHERE feedback_ts > {AS_OF_SQL} - INTERVAL 24 HOUR AND feedback_ts <= {AS_OF_SQL}),
pa AS (SELECT DISTINCT id, variant FROM prediction_logs),
fb AS (SELECT pa.variant, avg(f.feedback_value) FILTER (WHERE f.feedback_type = 'rating') AS rating
       FROM f JOIN pa ON f.prediction_id = pa.id GROUP BY pa.variant),
roles AS (SELECT 'production' AS role, production AS variant FROM lab
          UNION ALL SELECT 'candidate', candidate FROM lab),
s AS (SELECT r.role, r.variant, coalesce(fb.rating, 0) AS rating, coalesce(lat.avg_ms, 0) AS avg_ms
      FROM roles r LEFT JOIN lat ON lat.variant = r.variant LEFT JOIN fb ON fb.variant = r.variant),
sc AS (SELECT *, 0.7 * rating / 5 + 0.3 * greatest(0, (5000 - avg_ms) / 5000) AS score FROM s)
SELECT c.role, c.variant, c.rating, c.avg_ms, c.score,
       CASE WHEN c.role = 'candidate' THEN
            CASE WHEN c.score > 1.05 * p.score THEN 'promote'
                 WHEN c.score < 0.8 * p.score THEN 'rollback' ELSE 'continue' END END AS decision
FROM sc c, (SELECT score FROM sc WHERE role = 'production') p
"""

TRAFFIC_AND_FEEDBACK_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT id, variant, user_ip FROM prediction_logs
           WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY AND ts <= {AS_OF_SQL}),
r AS (SELECT DISTINCT prediction_id FROM user_feedback
      WHERE feedback_type = 'rating' AND feedback_ts <= {AS_OF_SQL} AND prediction_id IS NOT NULL),
a AS (SELECT p.variant, count(*) AS requests, count(DISTINCT p.user_ip) AS users,
             count(DISTINCT CASE WHEN r.prediction_id IS NOT NULL THEN p.user_ip END) AS raters
      FROM p LEFT JOIN r ON r.prediction_id = p.id GROUP BY p.variant)
SELECT variant, requests, requests / sum(requests) OVER () AS observed_share,
       CASE WHEN variant LIKE '%\\_CO%' ESCAPE '\\' THEN 0.2
            WHEN variant LIKE '%\\_BO%' ESCAPE '\\' THEN 0.8 END AS expected_share,
       users, raters, CASE WHEN users > 0 THEN raters / users END AS rater_share
FROM a
"""

DAILY_VARIANT_REPORT_SQL = """
WITH p AS (SELECT DISTINCT id, ts, variant, prediction_time_ms AS ms FROM prediction_logs),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, variant, count(*) AS requests,
             avg(ms) AS avg_ms, quantile_cont(ms, 0.95) AS p95_ms
      FROM p GROUP BY 1, 2),
f AS (SELECT DISTINCT id, prediction_id, feedback_type, feedback_value FROM user_feedback),
fd AS (SELECT CAST(timezone('UTC', p.ts) AS DATE) AS day, p.variant, count(*) AS feedback_rows,
              avg(f.feedback_value) FILTER (WHERE f.feedback_type = 'rating') AS avg_rating
       FROM f JOIN p ON f.prediction_id = p.id GROUP BY 1, 2)
SELECT d.day, d.variant, d.requests, d.avg_ms, d.p95_ms,
       coalesce(fd.feedback_rows, 0) AS feedback_rows, fd.avg_rating
FROM d LEFT JOIN fd USING (day, variant)
"""

_PRICE_PAIRS_SQL = """
SELECT f.id AS feedback_id, p.variant, f.feedback_value AS actual, p.prediction AS predicted
FROM (SELECT DISTINCT id, prediction_id, feedback_value FROM user_feedback
      WHERE feedback_type = 'actual_price' AND feedback_value IS NOT NULL) f
JOIN (SELECT DISTINCT id, variant, prediction FROM prediction_logs) p ON f.prediction_id = p.id
WHERE p.prediction IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
WITH q AS ({_PRICE_PAIRS_SQL}),
a AS (SELECT variant, count(*) AS rows, avg((actual - predicted) * (actual - predicted)) AS mse,
             avg(abs(actual - predicted)) AS mae, var_pop(actual) AS v FROM q GROUP BY variant)
SELECT variant, rows, mse, sqrt(mse) AS rmse, mae, CASE WHEN v <> 0 THEN 1 - mse / v END AS r2 FROM a
"""

RESIDUAL_DIAGNOSTICS_SQL = f"""
WITH q AS ({_PRICE_PAIRS_SQL})
SELECT feedback_id, variant, actual, predicted, actual - predicted AS residual,
       min(actual) OVER (PARTITION BY variant) AS actual_min,
       max(actual) OVER (PARTITION BY variant) AS actual_max
FROM q
"""

LOCATION_ERROR_REPORT_SQL = """
WITH f AS (SELECT DISTINCT id, prediction_id, feedback_type, feedback_value FROM user_feedback),
p AS (SELECT DISTINCT id, variant, location, prediction FROM prediction_logs),
j AS (SELECT p.variant, coalesce(lower(regexp_replace(p.location, '^\\s+|\\s+$', '', 'g')), '') AS place,
             f.feedback_type AS t,
             CASE WHEN f.feedback_type = 'actual_price' AND f.feedback_value IS NOT NULL
                       AND p.prediction IS NOT NULL THEN p.prediction - f.feedback_value END AS diff
      FROM f JOIN p ON f.prediction_id = p.id)
SELECT variant, place, count(diff) AS price_rows, avg(abs(diff)) AS mae, avg(diff) AS bias,
       count(*) FILTER (WHERE t = 'too_high') AS too_high,
       count(*) FILTER (WHERE t = 'too_low') AS too_low
FROM j GROUP BY variant, place
"""


def location_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per normalised location and UTC day, with the day's share, to watch hot keys."""
    return rp.location_daily_traffic(Tables(spark, data_dir).predictions())


LOCATION_DAILY_TRAFFIC_SQL = """
WITH p AS (SELECT DISTINCT id, ts, location FROM prediction_logs),
a AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
             coalesce(lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')), '') AS place,
             count(*) AS requests FROM p GROUP BY 1, 2)
SELECT day, place, requests, requests / sum(requests) OVER (PARTITION BY day) AS day_share FROM a
"""


FEEDBACK_LATENCY_SQL = """
WITH p AS (SELECT DISTINCT id, variant, ts FROM prediction_logs),
f AS (SELECT DISTINCT id, prediction_id, feedback_type, feedback_ts FROM user_feedback),
d AS (SELECT p.variant, f.feedback_type, epoch_us(f.feedback_ts) / 1e6 - epoch_us(p.ts) / 1e6 AS s
      FROM f JOIN p ON p.id = f.prediction_id)
SELECT variant, feedback_type, count(*) AS rows, min(s) AS min_s, quantile_cont(s, 0.5) AS median_s,
       quantile_cont(s, 0.95) AS p95_s, quantile_cont(s, 0.99) AS p99_s, max(s) AS max_s,
       avg(CASE WHEN s <= 86400 THEN 1.0 ELSE 0.0 END) AS within_1d,
       avg(CASE WHEN s <= 604800 THEN 1.0 ELSE 0.0 END) AS within_7d
FROM d GROUP BY ALL
"""

RESIDUAL_PLOT_BINS_SQL = """
WITH p AS (SELECT DISTINCT id, variant, prediction FROM prediction_logs),
f AS (SELECT DISTINCT id, prediction_id, feedback_value FROM user_feedback WHERE feedback_type = 'actual_price'),
d AS (SELECT p.variant, f.id, p.prediction AS x, f.feedback_value AS y FROM f JOIN p ON p.id = f.prediction_id
      WHERE f.feedback_value IS NOT NULL AND p.prediction IS NOT NULL
            AND NOT isnan(f.feedback_value) AND NOT isnan(p.prediction)),
r AS (SELECT *, CAST((row_number() OVER (PARTITION BY variant ORDER BY x, id) - 1) * 50
                     // count(*) OVER (PARTITION BY variant) AS INTEGER) AS bin FROM d)
SELECT variant, bin, count(*) AS rows, min(x) AS min_predicted, max(x) AS max_predicted, avg(x) AS mean_predicted,
       avg(y) AS mean_actual, avg(y - x) AS mean_residual, min(y - x) AS min_residual, max(y - x) AS max_residual
FROM r GROUP BY variant, bin
"""
