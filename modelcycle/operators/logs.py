"""Serving-log maintenance: landing, mirror backfill, tails and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import FLOAT_TEXT, strip_ws
from ..functions.timecol import floor_to, utc_date
from ..sources.mirror import parse_json_line, prediction_records, valid_records
from ..sources.tables import once_per_id

LOG_COLUMNS = ("id", "ts", "variant", "location", "sqft", "bhk", "bath", "prediction",
               "prediction_time_ms", "session_id", "user_ip")
HOUR = 3_600


def landed_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction id with its UTC ``date`` for date partitioning."""
    return once_per_id(predictions).select(*LOG_COLUMNS, utc_date("ts").alias("date"))


def recent_records(lines: DataFrame, kind: str = "predictions", n: int = 100) -> DataFrame:
    """The last ``n`` valid mirror records by (ts, file, line_no), oldest first."""
    if n <= 0:
        return valid_records(lines, kind).where(F.lit(False))
    recs = valid_records(lines, kind)
    top = recs.orderBy(F.col("ts").desc(), F.col("file").desc(), F.col("line_no").desc()).limit(n)
    return top.orderBy("ts", "file", "line_no")


def last_of_each_file(lines: DataFrame, kind: str = "predictions", n: int = 10) -> DataFrame:
    """The last ``n`` valid records of every log file by their place in it: ``file, line_no, ts, record``."""
    latest = Window.partitionBy("file").orderBy(F.desc("line_no"))
    last = valid_records(lines, kind).withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= n)
    return last.select("file", "line_no", "ts", "record")


def numbered(df: DataFrame, order: list[str], start: Column | int, bucket_seconds: int = HOUR) -> DataFrame:
    """Add ``id``: consecutive numbers from ``start + 1`` in ``order`` (first column a timestamp).

    Rows are numbered within epoch-aligned time buckets (a window partitioned
    by bucket) and each bucket is offset by the rows of earlier buckets,
    taken from a per-bucket count table.  No task sees more than one
    bucket's rows.
    """
    ts = order[0]
    # Rows without a time come last, in a bucket of their own.
    b = df.withColumn("_bucket", F.coalesce(floor_to(ts, bucket_seconds), F.lit("9999-12-31").cast("timestamp")))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_bucket", (F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (b.join(before, "_bucket")
            .withColumn("id", (start_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_offset"))


def backfill_from_mirror(predictions: DataFrame, lines: DataFrame) -> DataFrame:
    """The prediction log plus records that reached only the mirror.

    Mirror records written with a database error that match no logged row
    on (ts, session_id, variant) (NULL-safe) are added once each, with ids
    above every existing id in (ts, session_id) order.
    """
    log = once_per_id(predictions).select(*LOG_COLUMNS)
    records, _ = prediction_records(lines)
    failed = records.where(F.col("db_error").isNotNull()).drop("file", "line_no").distinct()
    logged = log.select("id", "ts", "session_id", "variant")
    keys = logged.select(F.col("ts").alias("_ts"), F.col("session_id").alias("_sid"),
                      F.col("variant").alias("_v"))
    cond = (failed["ts"].eqNullSafe(keys["_ts"]) & failed["session_id"].eqNullSafe(keys["_sid"])
            & failed["variant"].eqNullSafe(keys["_v"]))
    missing = failed.join(keys, cond, "left_anti")
    # The highest logged id is one number, read once.
    top = logged.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first().m
    order = ["ts", "session_id", "variant", "location", "sqft", "bhk", "bath", "prediction",
             "prediction_time_ms", "user_ip", "db_error", "prediction_id"]
    new = numbered(missing, order, int(top))
    return (log.withColumn("backfilled", F.lit(False))
            .unionByName(new.select(*LOG_COLUMNS, F.lit(True).alias("backfilled"))))


def _num_text(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))


def _is_nan_text(c: Column) -> Column:
    return F.coalesce(c.rlike(r'(?i)^"?[+-]?nan"?$'), F.lit(False))


def _differs(doc_text: Column, log_value: Column) -> Column:
    """A JSON value differs from the log value (numbers compare as numbers, NaN differs)."""
    num = _num_text(doc_text)
    same = num.eqNullSafe(log_value.cast("double")) & ~_is_nan_text(doc_text)
    return ~F.coalesce(same, F.lit(False)) | _is_nan_text(doc_text)


RECONCILE_FIELDS = ("total_sqft STRING, sqft STRING, bhk STRING, bath STRING, location STRING, "
                    "prediction STRING")


def reconcile(predictions: DataFrame, feature_logs: DataFrame) -> DataFrame:
    """Problems between the prediction log and the feature documents.

    One row per ``(prediction_id, feature_id, problem)`` for
    ``missing_features``, ``orphan_features``, ``unparsable``, ``mismatch``
    and ``multiple``; nothing for a prediction whose one document agrees.
    """
    preds = once_per_id(predictions).select(*LOG_COLUMNS)
    docs = once_per_id(feature_logs).select(F.col("id").alias("feature_id"), "prediction_id", "features")
    j, ok = parse_json_line(F.col("features"), RECONCILE_FIELDS)
    docs = docs.select("feature_id", "prediction_id", j.alias("j"), ok.alias("ok"))

    joined = docs.join(preds, docs["prediction_id"] == preds["id"], "full_outer")
    has_doc = F.col("feature_id").isNotNull()
    has_pred = F.col("id").isNotNull()
    pid = F.coalesce(F.col("prediction_id"), F.col("id"))
    doc_sqft = F.when(F.col("j.total_sqft").isNotNull(), F.col("j.total_sqft")).otherwise(F.col("j.sqft"))
    mismatch = (_differs(doc_sqft, F.col("sqft")) | _differs(F.col("j.bhk"), F.col("bhk"))
                | _differs(F.col("j.bath"), F.col("bath"))
                | ~F.coalesce(F.col("j.location").eqNullSafe(F.col("location")), F.lit(False))
                | _differs(F.col("j.prediction"), F.col("prediction")))
    flagged = joined.select(
        pid.alias("prediction_id"), "feature_id",
        F.array(
            F.when(~has_doc, F.lit("missing_features")),
            F.when(has_doc & ~has_pred, F.lit("orphan_features")),
            F.when(has_doc & ~F.col("ok"), F.lit("unparsable")),
            F.when(has_doc & has_pred & F.col("ok") & mismatch, F.lit("mismatch")),
        ).alias("_p"), has_doc.alias("_has_doc"), has_pred.alias("_has_pred"))
    multiple = (docs.where(F.col("prediction_id").isNotNull())
                .groupBy("prediction_id").agg(F.count(F.lit(1)).alias("_docs")))
    flagged = flagged.join(multiple, "prediction_id", "left")
    problems = F.array_compact(F.concat(
        F.col("_p"), F.array(F.when(F.col("_has_doc") & F.col("_has_pred") & (F.col("_docs") > 1),
                                    F.lit("multiple")))))
    return flagged.select("prediction_id", "feature_id", F.explode(problems).alias("problem"))
