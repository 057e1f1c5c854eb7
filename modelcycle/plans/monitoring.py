"""Monitoring jobs: counters, histograms, quantiles, rates, gauges and host load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feedback as fb
from ..operators import monitoring as mon
from ..operators import scoring as sc
from ..sources.tables import Tables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request type-checked and marked valid or failed."""
    v = sc.validate(Tables(spark, data_dir).score_requests())
    return v.select("request_id", v["_sqft"].alias("sqft"), "location", v["_bhk"].alias("bhk"),
                    v["_bath"].alias("bath"), "error_type")


def assign_variant(spark: SparkSession, data_dir: str, key: str = "request_id",
                   candidate_percent: int = 20) -> DataFrame:
    """Each request routed to production or candidate by a stable hash of ``key``."""
    routed = sc.assign_variant(Tables(spark, data_dir).score_requests(), key, candidate_percent)
    return routed.select("request_id", "bucket", "variant")


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram per variant."""
    return mon.latency_histogram(Tables(spark, data_dir).predictions())


def histogram_quantile(spark: SparkSession, data_dir: str, qs=mon.QUANTILES) -> DataFrame:
    """Latency quantiles per variant estimated from the histogram."""
    return mon.histogram_quantile(mon.latency_histogram(Tables(spark, data_dir).predictions()), qs)


def windowed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and errors per second per variant over sliding five-minute windows."""
    return mon.windowed_rate(sc.route(Tables(spark, data_dir).score_requests()))


def gauge_last_value(spark: SparkSession, data_dir: str, step_seconds: int = 300) -> DataFrame:
    """Latest CPU and memory reading per variant and time step."""
    return mon.gauge_last_value(Tables(spark, data_dir).host_samples(), step_seconds)


def host_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and peak load per serving host and variant."""
    return mon.host_load_summary(Tables(spark, data_dir).host_samples())


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request, error and feedback counters per variant."""
    t = Tables(spark, data_dir)
    routed = sc.route(t.score_requests())
    counts = fb.feedback_counts(fb.ingest(t.feedback(), t.predictions()), t.predictions())
    return mon.event_counters(routed, counts)


_FLOAT = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_INT = "'[+-]?[0-9]+'"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_VALID_SQL = f"""
SELECT *, CASE WHEN regexp_full_match({_strip('total_sqft')}, {_FLOAT})
               THEN TRY_CAST({_strip('total_sqft')} AS DOUBLE) END AS sqft_v,
          CASE WHEN regexp_full_match({_strip('bhk')}, {_INT}) THEN TRY_CAST({_strip('bhk')} AS INTEGER) END AS bhk_v,
          CASE WHEN regexp_full_match({_strip('bath')}, {_INT}) THEN TRY_CAST({_strip('bath')} AS INTEGER) END AS bath_v
FROM score_requests
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, sqft_v AS sqft, location, bhk_v AS bhk, bath_v AS bath,
       CASE WHEN sqft_v IS NULL OR location IS NULL OR bhk_v IS NULL OR bath_v IS NULL
            THEN 'prediction_failed' END AS error_type
FROM ({_VALID_SQL})
"""

ASSIGN_VARIANT_SQL = """
SELECT request_id,
       CAST(('0x' || substr(md5(CAST(request_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
       CASE WHEN ('0x' || substr(md5(CAST(request_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 20
            THEN 'candidate' ELSE 'production' END AS variant
FROM score_requests
"""

_ROUTED_SQL = f"""
SELECT v.request_id, r.ts, a.variant, v.error_type
FROM ({VALIDATE_REQUESTS_SQL}) v JOIN ({ASSIGN_VARIANT_SQL}) a USING (request_id)
JOIN score_requests r USING (request_id)
"""

_BOUNDS = "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]"

LATENCY_HISTOGRAM_SQL = f"""
WITH p AS (SELECT DISTINCT id, variant, prediction_time_ms / 1000.0 AS s FROM prediction_logs
           WHERE prediction_time_ms IS NOT NULL),
b AS (SELECT unnest({_BOUNDS}) AS le),
t AS (SELECT variant, sum(s) AS sum_seconds, count(*) AS count FROM p GROUP BY variant)
SELECT t.variant, b.le, (SELECT count(*) FROM p WHERE p.variant = t.variant AND p.s <= b.le) AS bucket_count,
       t.sum_seconds, t.count, t.sum_seconds / t.count AS mean_seconds
FROM t, b
"""

HISTOGRAM_QUANTILE_SQL = f"""
WITH h AS ({LATENCY_HISTOGRAM_SQL}),
q AS (SELECT unnest([0.5, 0.95, 0.99]) AS q),
x AS (SELECT h.*, q.q, coalesce(lag(le) OVER w, 0) AS lower, coalesce(lag(bucket_count) OVER w, 0) AS prev,
             q.q * h.count AS rank
      FROM h, q WINDOW w AS (PARTITION BY h.variant, q.q ORDER BY h.le)),
f AS (SELECT variant, q, arg_min((le, lower, prev, bucket_count, rank), le) AS b FROM x
      WHERE bucket_count >= rank AND count > 0 GROUP BY variant, q)
SELECT variant, q,
       CASE WHEN b[1] = 'inf'::DOUBLE THEN 10.0
            ELSE b[2] + (b[1] - b[2]) * (b[5] - b[3]) / (b[4] - b[3]) END AS value_seconds
FROM f
"""

WINDOWED_RATE_SQL = f"""
WITH r AS ({_ROUTED_SQL}),
w AS (SELECT r.*, time_bucket(INTERVAL 1 MINUTE, ts) - INTERVAL 1 MINUTE * k AS window_start
      FROM r, (SELECT unnest(range(0, 5)) AS k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, variant,
       count(*) / 300.0 AS request_rate, count(error_type) / 300.0 AS error_rate
FROM w GROUP BY window_start, variant
"""

GAUGE_LAST_VALUE_SQL = """
SELECT to_timestamp(floor(epoch(sample_ts) / 300) * 300) AS step_start, variant, metric,
       arg_max(value, (sample_ts, value)) AS value
FROM host_samples WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

HOST_LOAD_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT sample_ts, host, variant, metric, value FROM host_samples)
SELECT CAST(timezone('UTC', sample_ts) AS DATE) AS day, host, variant, metric, count(value) AS samples,
       count(*) FILTER (WHERE value IS NULL) AS missing, avg(value) AS mean_value, max(value) AS max_value
FROM d GROUP BY 1, 2, 3, 4
"""


def _event_counters_sql() -> str:
    from .logs import INGEST_FEEDBACK_SQL
    return f"""
WITH r AS ({_ROUTED_SQL}), i AS ({INGEST_FEEDBACK_SQL}),
p AS (SELECT DISTINCT id, variant FROM prediction_logs),
c AS (SELECT 'requests' AS counter, variant, 'predict' AS label, count(*) AS value FROM r GROUP BY variant
      UNION ALL
      SELECT 'errors', variant, error_type, count(*) FROM r WHERE error_type IS NOT NULL
      GROUP BY variant, error_type
      UNION ALL
      SELECT 'feedback', p.variant, i.feedback_type, count(*) FROM i JOIN p ON p.id = i.prediction_id
      WHERE i.reject_reason IS NULL GROUP BY p.variant, i.feedback_type)
SELECT * FROM c WHERE value > 0
"""


EVENT_COUNTERS_SQL = _event_counters_sql()
