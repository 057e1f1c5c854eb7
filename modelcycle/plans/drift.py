"""Drift jobs over the feature log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift as dr
from ..operators.registry import request_retraining
from ..session import DEFAULT_AS_OF, data_work_dir, materialize
from ..sources.tables import Tables


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature columns from each logged feature document."""
    return dr.extract_features(Tables(spark, data_dir).feature_docs())


def drift_baseline(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newest hundred feature rows older than a week, or the fixed fallback sample."""
    feats = dr.parsed_features(Tables(spark, data_dir).feature_docs())
    return dr.drift_baseline(feats, as_of)


def drift_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                report_path: str | None = None, events_path: str | None = None) -> DataFrame:
    """Per-feature drift at ``as_of`` and the action it calls for.

    The report is written to ``report_path`` as JSON, and a retraining request
    to ``events_path`` when the action asks for one; both are in the shared
    work folder by default.
    """
    feats = dr.parsed_features(Tables(spark, data_dir).feature_docs())
    report = materialize(dr.drift_check(feats, as_of))
    report.coalesce(1).write.mode("overwrite").json(report_path or data_work_dir(spark, data_dir, "drift_report"))
    rows = report.select("feature", "drifted", "action").collect()  # one for each feature
    if rows and rows[0].action == "trigger_retraining":
        request_retraining(spark, events_path or data_work_dir(spark, data_dir, "retraining_requests"), as_of,
                           "drift", json.dumps(sorted(r.feature for r in rows if r.drifted)))
    return report


def drift_action_history(spark: SparkSession, data_dir: str, first_day="2026-09-02",
                         last_day=DEFAULT_AS_OF) -> DataFrame:
    """The daily drift check replayed over a date range."""
    feats = dr.parsed_features(Tables(spark, data_dir).feature_docs())
    return dr.drift_history(feats, first_day, last_day)


AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _num_sql(key: str) -> str:
    v = f"regexp_replace(json_extract_string(doc, '$.{key}'), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN ok AND regexp_full_match({v}, {_NUM}) THEN CAST({v} AS DOUBLE) END"


def _int_sql(key: str) -> str:
    x = _num_sql(key)
    return f"CASE WHEN ({x}) = floor({x}) THEN CAST({x} AS INTEGER) END"


EXTRACT_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT id, prediction_id, ts, features FROM feature_logs),
j AS (SELECT *, regexp_replace(features, ':\\s*-?NaN', ': null', 'g') AS doc FROM d),
v AS (SELECT *, coalesce(json_valid(doc) AND starts_with(trim(doc), '{{')
                         AND ends_with(trim(doc), '}}'), false) AS ok FROM j)
SELECT id, prediction_id, ts, {_num_sql('total_sqft')} AS total_sqft, {_int_sql('bhk')} AS bhk,
       {_int_sql('bath')} AS bath,
       CASE WHEN ok THEN json_extract_string(doc, '$.location') END AS location,
       {_num_sql('prediction')} AS prediction, ok AS parsed
FROM v
"""

_FALLBACK_SQL = """SELECT * FROM (VALUES (1000.0, 2, 2, 45.0), (1500.0, 3, 2, 65.0),
    (2000.0, 4, 3, 85.0), (1200.0, 2, 2, 50.0), (1800.0, 3, 3, 70.0))
    t(total_sqft, bhk, bath, prediction)"""

DRIFT_BASELINE_SQL = f"""
WITH f AS ({EXTRACT_FEATURES_SQL}),
b AS (SELECT id, ts, total_sqft, bhk, bath, prediction, false AS fallback FROM f
      WHERE ts < {AS_OF_SQL} - INTERVAL 7 DAY ORDER BY ts DESC, id DESC LIMIT 100)
SELECT * FROM b
UNION ALL
SELECT NULL::BIGINT, NULL::TIMESTAMPTZ, total_sqft, bhk, bath, prediction, true FROM ({_FALLBACK_SQL})
WHERE NOT EXISTS (SELECT 1 FROM b)
"""

DRIFT_CHECK_SQL = f"""
WITH f AS (SELECT * FROM ({EXTRACT_FEATURES_SQL}) WHERE ts <= {AS_OF_SQL}),
b AS ({DRIFT_BASELINE_SQL.replace(EXTRACT_FEATURES_SQL, "SELECT * FROM f")}),
c AS (SELECT * FROM f WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY),
r AS (SELECT count(*) AS n, avg(total_sqft) AS total_sqft, avg(bhk) AS bhk, avg(bath) AS bath,
             avg(prediction) AS prediction FROM b),
k AS (SELECT count(*) AS n, avg(total_sqft) AS total_sqft, avg(bhk) AS bhk, avg(bath) AS bath,
             avg(prediction) AS prediction FROM c),
u AS (SELECT 'total_sqft' AS feature, r.total_sqft AS rm, k.total_sqft AS cm, r.n AS rn, k.n AS cn FROM r, k
      UNION ALL SELECT 'bhk', r.bhk, k.bhk, r.n, k.n FROM r, k
      UNION ALL SELECT 'bath', r.bath, k.bath, r.n, k.n FROM r, k
      UNION ALL SELECT 'prediction', r.prediction, k.prediction, r.n, k.n FROM r, k),
p AS (SELECT *, CASE WHEN cn = 0 THEN NULL WHEN rm = 0 THEN 0.0 ELSE abs(cm - rm) / rm * 100 END AS pct
      FROM u),
q AS (SELECT *, coalesce(pct > 20, false) AS drifted FROM p)
SELECT feature, rm AS reference_mean, CASE WHEN cn > 0 THEN cm END AS current_mean, pct AS drift_pct,
       drifted, rn AS reference_rows, cn AS current_rows,
       CASE WHEN cn > 0 THEN 'success' ELSE 'no_current_data' END AS status,
       CASE WHEN cn = 0 THEN 'none'
            WHEN sum(drifted::INT) OVER () >= 2 THEN 'trigger_retraining'
            WHEN sum(drifted::INT) OVER () = 1 THEN 'alert_only' ELSE 'none' END AS action
FROM q
"""

DRIFT_ACTION_HISTORY_SQL = f"""
WITH f AS ({EXTRACT_FEATURES_SQL}),
days AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-09-02 00:00:00+00', {AS_OF_SQL},
                                       INTERVAL 1 DAY)) AS as_of),
base AS (SELECT d.as_of, x.* FROM days d, LATERAL (
            SELECT total_sqft, bhk, bath, prediction FROM f
            WHERE f.ts < d.as_of - INTERVAL 7 DAY ORDER BY ts DESC, id DESC LIMIT 100) x),
ref AS (SELECT d.as_of, count(b.as_of) AS n, avg(b.total_sqft) AS s, avg(b.bhk) AS k,
               avg(b.bath) AS t, avg(b.prediction) AS p
        FROM days d LEFT JOIN base b USING (as_of) GROUP BY d.as_of),
fb AS (SELECT avg(total_sqft) AS s, avg(bhk) AS k, avg(bath) AS t, avg(prediction) AS p
       FROM ({_FALLBACK_SQL})),
ref2 AS (SELECT ref.as_of, CASE WHEN ref.n = 0 THEN 5 ELSE ref.n END AS n,
                CASE WHEN ref.n = 0 THEN fb.s ELSE ref.s END AS s,
                CASE WHEN ref.n = 0 THEN fb.k ELSE ref.k END AS k,
                CASE WHEN ref.n = 0 THEN fb.t ELSE ref.t END AS t,
                CASE WHEN ref.n = 0 THEN fb.p ELSE ref.p END AS p FROM ref, fb),
cur AS (SELECT d.as_of, count(f.id) AS n, avg(f.total_sqft) AS s, avg(f.bhk) AS k,
               avg(f.bath) AS t, avg(f.prediction) AS p
        FROM days d LEFT JOIN f ON f.ts > d.as_of - INTERVAL 7 DAY AND f.ts <= d.as_of
        GROUP BY d.as_of),
flags AS (SELECT r.as_of, c.n AS current_rows, r.n AS reference_rows,
                 list_filter([
                   CASE WHEN coalesce(CASE WHEN r.s = 0 THEN 0 ELSE abs(c.s - r.s) / r.s * 100 END > 20, false) THEN 'total_sqft' END,
                   CASE WHEN coalesce(CASE WHEN r.k = 0 THEN 0 ELSE abs(c.k - r.k) / r.k * 100 END > 20, false) THEN 'bhk' END,
                   CASE WHEN coalesce(CASE WHEN r.t = 0 THEN 0 ELSE abs(c.t - r.t) / r.t * 100 END > 20, false) THEN 'bath' END,
                   CASE WHEN coalesce(CASE WHEN r.p = 0 THEN 0 ELSE abs(c.p - r.p) / r.p * 100 END > 20, false) THEN 'prediction' END
                 ], lambda x: x IS NOT NULL) AS names
          FROM ref2 r JOIN cur c USING (as_of))
SELECT as_of, current_rows, reference_rows,
       CASE WHEN current_rows > 0 THEN list_sort(names) ELSE []::VARCHAR[] END AS drifted,
       CASE WHEN current_rows = 0 THEN 'none' WHEN len(names) >= 2 THEN 'trigger_retraining'
            WHEN len(names) = 1 THEN 'alert_only' ELSE 'none' END AS action,
       CASE WHEN current_rows > 0 THEN 'success' ELSE 'no_current_data' END AS status
FROM flags
"""
