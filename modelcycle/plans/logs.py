"""Serving-log jobs: mirror parsing, landing, backfill, tails, reconciliation, feedback."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feedback as fb
from ..operators import logs as lg
from ..session import data_work_dir, materialize
from ..sources.mirror import numbered_lines, prediction_records
from ..sources.sink import append_new, in_values, read_if_exists
from ..sources.tables import Tables

PREDICTION_LOG = "prediction_log"


def read_log_mirror(spark: SparkSession, data_dir: str, malformed_path: str | None = None) -> DataFrame:
    """Typed prediction rows from the JSON-line mirror.

    The lines that are not complete JSON objects are written to
    ``malformed_path`` with their file and line number, by default in the
    shared work folder.
    """
    records, malformed = prediction_records(Tables(spark, data_dir).log_lines())
    malformed.write.mode("overwrite").parquet(malformed_path or data_work_dir(spark, data_dir, "malformed_log_lines"))
    return records


def recent_logs(spark: SparkSession, data_dir: str, kind: str = "predictions", n: int = 100) -> DataFrame:
    """The last ``n`` valid prediction or feedback records of the mirror, oldest first."""
    return lg.recent_records(Tables(spark, data_dir).log_lines(), kind, n)


def tail_log_files(spark: SparkSession, root: str, kind: str = "predictions", n: int = 10) -> DataFrame:
    """The last ``n`` valid records of every ``{kind}.jsonl`` file below ``root``, read from the files in place."""
    return lg.last_of_each_file(numbered_lines(spark, root, f"{kind}.jsonl"), kind, n)


def dedupe_prediction_logs(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The exported prediction log with one row per id and its UTC date.

    The rows are landed in the date-partitioned table at ``table_path``, by
    default the log in the shared work folder; ids already landed are
    skipped, so a rerun adds nothing.
    """
    landed = materialize(lg.landed_predictions(Tables(spark, data_dir).predictions()))
    land(landed, table_path or data_work_dir(spark, data_dir, PREDICTION_LOG))
    return landed


#: What tells two predictions apart, whatever their ids.
_SAME = ["ts", "session_id", "variant"]


def _same(rows: DataFrame, others: DataFrame) -> Column:
    return reduce(and_, [rows[c].eqNullSafe(others[f"_{c}"]) for c in _SAME])


def _marked(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"_{c}") for c in (*_SAME, *more)])


def land(landed: DataFrame, table_path: str) -> None:
    """Append prediction rows to the date-partitioned log, skipping known ones.

    A backfilled row may hold an id that a later export gives to another
    prediction.  The backfilled row then moves to a new id above all others.
    """
    existing = read_if_exists(landed.sparkSession, table_path)
    if existing is not None:
        others = _marked(landed, "id")
        clashing = materialize(existing.join(others, (existing["id"] == others["_id"]) & ~_same(existing, others), "left_semi"))
        days = [r.date for r in clashing.select("date").distinct().collect()]
        if days:
            top = existing.select("id").union(landed.select("id")).agg(F.max("id")).first()[0]
            moved = lg.numbered(clashing.drop("id"), [*_SAME, "location", "prediction"], top)
            old = _marked(clashing, "id")
            whole = existing.where(in_values("date", days))
            whole = whole.join(old, (whole["id"] == old["_id"]) & _same(whole, old), "left_anti").unionByName(moved)
            (materialize(whole).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(table_path))
    append_new(landed, table_path, ["id", *_SAME], partition_by=["date"])


def land_backfilled(lost: DataFrame, table_path: str) -> None:
    """Append predictions that only the mirror had, unless they landed before; their ids follow the highest one."""
    top, existing = 0, read_if_exists(lost.sparkSession, table_path)
    if existing is not None:
        lost = lost.join(others := _marked(existing), _same(lost, others), "left_anti")
        top = existing.agg(F.max("id")).first()[0] or 0
    new = lg.numbered(lost.drop("id"), [*_SAME, "location", "sqft", "bhk", "bath", "prediction"], top)
    append_new(materialize(new), table_path, ["id", *_SAME], partition_by=["date"])


def backfill_predictions_from_mirror(spark: SparkSession, data_dir: str,
                                     table_path: str | None = None) -> DataFrame:
    """The prediction log merged with records that reached only the mirror.

    The merged rows are upserted into the date-partitioned log at
    ``table_path``, by default the one in the shared work folder.  Mirror
    records that are in it already are not added again, and new ids follow its
    highest one, so a second run changes nothing there.  The returned rows
    depend on the tables alone.
    """
    t = Tables(spark, data_dir)
    path = table_path or data_work_dir(spark, data_dir, PREDICTION_LOG)
    merged = materialize(lg.backfill_from_mirror(t.predictions(), t.log_lines()))
    dated = merged.withColumn("date", lg.utc_date("ts"))
    land(dated.where(~F.col("backfilled")).drop("backfilled"), path)
    land_backfilled(dated.where("backfilled").drop("backfilled"), path)
    return merged


def feature_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and feature documents that disagree, with the problem found."""
    t = Tables(spark, data_dir)
    return lg.reconcile(t.predictions(), t.feature_docs())


def attribute_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback sent without a prediction id, given its session's latest earlier prediction."""
    t = Tables(spark, data_dir)
    att = fb.attribute(t.feedback(), t.predictions())
    return att.select("id", "session_id", "original_prediction_id", "prediction_id", "attributed")


def ingest_feedback(spark: SparkSession, data_dir: str, accepted_path: str | None = None,
                    quarantine_path: str | None = None, counts_path: str | None = None) -> DataFrame:
    """Attributed feedback, accepted or quarantined with a reason.

    Accepted rows are appended to the feedback table and rejected ones to the
    quarantine table, both keyed by id and by default in the shared work folder.
    The accepted rows counted by variant and type are written next to them.
    """
    t = Tables(spark, data_dir)
    out = materialize(fb.ingest(t.feedback(), t.predictions()))
    append_new(out.where(F.col("reject_reason").isNull()).drop("reject_reason"),
               accepted_path or data_work_dir(spark, data_dir, "feedback"), ["id"])
    append_new(out.where(F.col("reject_reason").isNotNull()),
               quarantine_path or data_work_dir(spark, data_dir, "feedback_quarantine"), ["id"])
    fb.feedback_counts(out, t.predictions()).write.mode("overwrite").parquet(
        counts_path or data_work_dir(spark, data_dir, "feedback_counts"))
    return out


def feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feedback counted by variant and type."""
    t = Tables(spark, data_dir)
    return fb.feedback_counts(fb.ingest(t.feedback(), t.predictions()), t.predictions())


_JSON_OK = ("coalesce(json_valid(line) AND starts_with(trim(line), '{') "
            "AND ends_with(trim(line), '}'), false)")

READ_LOG_MIRROR_SQL = f"""
WITH l AS (SELECT * FROM log_lines WHERE ends_with(file, 'predictions.jsonl') AND {_JSON_OK})
SELECT file, line_no,
       CAST(json_extract_string(line, '$.ts') || '+00' AS TIMESTAMPTZ) AS ts,
       json_extract_string(line, '$.variant') AS variant,
       json_extract_string(line, '$.location') AS location,
       TRY_CAST(json_extract_string(line, '$.sqft') AS DOUBLE) AS sqft,
       TRY_CAST(json_extract_string(line, '$.bhk') AS INTEGER) AS bhk,
       TRY_CAST(json_extract_string(line, '$.bath') AS INTEGER) AS bath,
       TRY_CAST(json_extract_string(line, '$.prediction') AS DOUBLE) AS prediction,
       TRY_CAST(json_extract_string(line, '$.prediction_time_ms') AS DOUBLE) AS prediction_time_ms,
       json_extract_string(line, '$.session_id') AS session_id,
       json_extract_string(line, '$.user_ip') AS user_ip,
       TRY_CAST(json_extract_string(line, '$.prediction_id') AS BIGINT) AS prediction_id,
       json_extract_string(line, '$.db_error') AS db_error
FROM l
"""

RECENT_LOGS_SQL = f"""
WITH l AS (SELECT file, line_no,
                  CAST(json_extract_string(line, '$.ts') || '+00' AS TIMESTAMPTZ) AS ts,
                  TRY_CAST(json_extract_string(line, '$.prediction_id') AS BIGINT) AS prediction_id,
                  json_extract_string(line, '$.db_error') AS db_error, line AS record
           FROM log_lines WHERE ends_with(file, 'predictions.jsonl') AND {_JSON_OK}),
t AS (SELECT * FROM l ORDER BY ts DESC NULLS LAST, file DESC, line_no DESC LIMIT 100)
SELECT * FROM t ORDER BY ts, file, line_no
"""

DEDUPE_PREDICTION_LOGS_SQL = """
SELECT DISTINCT id, ts, variant, location, sqft, bhk, bath, prediction, prediction_time_ms,
       session_id, user_ip, CAST(timezone('UTC', ts) AS DATE) AS date
FROM prediction_logs
"""

BACKFILL_PREDICTIONS_FROM_MIRROR_SQL = f"""
WITH log AS (SELECT DISTINCT id, ts, variant, location, sqft, bhk, bath, prediction,
                    prediction_time_ms, session_id, user_ip FROM prediction_logs),
m AS (SELECT DISTINCT ts, variant, location, sqft, bhk, bath, prediction, prediction_time_ms,
             session_id, user_ip, prediction_id, db_error
      FROM ({READ_LOG_MIRROR_SQL}) WHERE db_error IS NOT NULL),
u AS (SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM log WHERE log.ts IS NOT DISTINCT FROM m.ts
          AND log.session_id IS NOT DISTINCT FROM m.session_id
          AND log.variant IS NOT DISTINCT FROM m.variant)),
n AS (SELECT (SELECT coalesce(max(id), 0) FROM log)
             + row_number() OVER (ORDER BY ts, session_id, variant, location, sqft, bhk, bath,
                                  prediction, prediction_time_ms, user_ip, db_error,
                                  prediction_id) AS id, * FROM u)
SELECT *, false AS backfilled FROM log
UNION ALL
SELECT id, ts, variant, location, sqft, bhk, bath, prediction, prediction_time_ms, session_id,
       user_ip, true FROM n
"""

ATTRIBUTE_FEEDBACK_SQL = """
WITH f AS (SELECT DISTINCT id, prediction_id, feedback_ts, session_id FROM user_feedback),
p AS (SELECT DISTINCT id, ts, session_id FROM prediction_logs WHERE session_id IS NOT NULL),
a AS (SELECT f.id, max_by(p.id, (p.ts, p.id)) AS found
      FROM f JOIN p ON p.session_id = f.session_id AND p.ts <= f.feedback_ts
      WHERE f.prediction_id IS NULL OR f.prediction_id = 0 GROUP BY f.id)
SELECT f.id, f.session_id, f.prediction_id AS original_prediction_id,
       CASE WHEN f.prediction_id IS NULL OR f.prediction_id = 0 THEN a.found
            ELSE f.prediction_id END AS prediction_id,
       (f.prediction_id IS NULL OR f.prediction_id = 0) AND a.found IS NOT NULL AS attributed
FROM f LEFT JOIN a USING (id)
"""

INGEST_FEEDBACK_SQL = f"""
WITH att AS ({ATTRIBUTE_FEEDBACK_SQL}),
f AS (SELECT DISTINCT id, feedback_type, feedback_value, feedback_text, feedback_ts, user_ip
      FROM user_feedback),
k AS (SELECT DISTINCT id FROM prediction_logs)
SELECT f.id, att.prediction_id, f.feedback_type, f.feedback_value,
       coalesce(f.feedback_text, '') AS feedback_text, f.feedback_ts, f.user_ip,
       CASE WHEN att.prediction_id IS NULL THEN 'missing_prediction_id'
            WHEN f.feedback_type IS NULL OR f.feedback_type = '' THEN 'missing_feedback_type'
            WHEN k.id IS NULL THEN 'unknown_prediction' END AS reject_reason
FROM f JOIN att USING (id) LEFT JOIN k ON k.id = att.prediction_id
"""


def _reconcile_sql() -> str:
    num = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"

    def differs(text: str, log: str) -> str:
        t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
        parsed = f"CASE WHEN regexp_full_match({t}, {num}) THEN CAST({t} AS DOUBLE) END"
        nan = f"coalesce({text} = '__nan__', false)"
        return f"(NOT coalesce({parsed} IS NOT DISTINCT FROM CAST({log} AS DOUBLE), false) OR {nan})"

    def field(key: str) -> str:
        return f"json_extract_string(doc, '$.{key}')"

    sqft = f"coalesce({field('total_sqft')}, {field('sqft')})"
    mismatch = " OR ".join([
        differs(sqft, "p.sqft"), differs(field("bhk"), "p.bhk"), differs(field("bath"), "p.bath"),
        f"NOT coalesce({field('location')} IS NOT DISTINCT FROM p.location, false)",
        differs(field("prediction"), "p.prediction")])
    return f"""
WITH p AS (SELECT DISTINCT id, sqft, bhk, bath, location, prediction FROM prediction_logs),
d AS (SELECT DISTINCT id AS feature_id, prediction_id, features FROM feature_logs),
v AS (SELECT *, regexp_replace(features, '(:\\s*)-?NaN', '\\1"__nan__"', 'g') AS doc FROM d),
w AS (SELECT *, coalesce(json_valid(doc) AND starts_with(trim(doc), '{{')
                         AND ends_with(trim(doc), '}}'), false) AS ok FROM v),
n AS (SELECT prediction_id, count(*) AS docs FROM d WHERE prediction_id IS NOT NULL GROUP BY 1),
j AS (SELECT w.*, p.id AS pid, p.sqft, p.bhk, p.bath, p.location, p.prediction, n.docs
      FROM w LEFT JOIN p ON p.id = w.prediction_id LEFT JOIN n ON n.prediction_id = w.prediction_id)
SELECT p.id AS prediction_id, NULL::BIGINT AS feature_id, 'missing_features' AS problem FROM p
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.prediction_id = p.id)
UNION ALL SELECT prediction_id, feature_id, 'orphan_features' FROM j WHERE pid IS NULL
UNION ALL SELECT prediction_id, feature_id, 'unparsable' FROM j WHERE NOT ok
UNION ALL SELECT prediction_id, feature_id, 'mismatch' FROM j p WHERE pid IS NOT NULL AND ok AND ({mismatch})
UNION ALL SELECT prediction_id, feature_id, 'multiple' FROM j WHERE pid IS NOT NULL AND docs > 1
"""


FEATURE_LOG_RECONCILE_SQL = _reconcile_sql()


FEEDBACK_COUNTS_SQL = f"""
WITH i AS ({INGEST_FEEDBACK_SQL}), p AS (SELECT DISTINCT id, variant FROM prediction_logs)
SELECT p.variant, i.feedback_type AS label, count(*) AS value
FROM i JOIN p ON p.id = i.prediction_id WHERE i.reject_reason IS NULL
GROUP BY p.variant, i.feedback_type
"""
