"""Feature drift between a recent window and an older baseline sample.

The baseline for an instant ``as_of`` is the newest 100 logged feature rows
older than a week (ties: higher id first); the current window is the last
week.  A feature drifts when its mean moved by more than 20% of the
baseline mean (the signed baseline mean is the denominator, so a negative
baseline never flags).

:func:`drift_history` replays the daily check for many days in one plan:
daily sums give the sliding current window, and the 100-row baselines are
read from per-day top-100 lists through global positions, so no row is
compared with rows outside its own day and nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import FLOAT_TEXT, strip_ws
from ..functions.timecol import ceil_to, floor_to, instant, shifted
from ..session import materialize, to_utc
from ..sources.mirror import parse_json_line
from ..sources.tables import once_per_id

FEATURES = ("total_sqft", "bhk", "bath", "prediction")
BASELINE_ROWS = 100
WINDOW_DAYS = 7
DRIFT_THRESHOLD_PCT = 20.0
# Baseline used when no feature row is older than the window:
# (total_sqft, bhk, bath, prediction).
FALLBACK_SAMPLE = ((1000.0, 2, 2, 45.0), (1500.0, 3, 2, 65.0), (2000.0, 4, 3, 85.0),
                   (1200.0, 2, 2, 50.0), (1800.0, 3, 3, 70.0))
DAY = 86_400

_DOC_FIELDS = "total_sqft STRING, bhk STRING, bath STRING, location STRING, prediction STRING"


def _number(text: Column) -> Column:
    t = strip_ws(text)
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))


def _integer(text: Column) -> Column:
    x = _number(text)
    return F.when(x == F.floor(x), x.try_cast("int"))


def parse_feature_doc(doc: Column) -> list[Column]:
    """Typed feature columns and a ``parsed`` flag from a JSON feature document.

    Numbers written as strings count; a missing key, JSON null, NaN or a
    value that does not convert is NULL.  A document that is not one
    complete JSON object gives NULLs and ``parsed = false``.
    """
    j, ok = parse_json_line(doc, _DOC_FIELDS)

    def field(name: str) -> Column:
        return F.when(ok, j[name])

    return [_number(field("total_sqft")).alias("total_sqft"), _integer(field("bhk")).alias("bhk"),
            _integer(field("bath")).alias("bath"), field("location").alias("location"),
            _number(field("prediction")).alias("prediction"), ok.alias("parsed")]


def parsed_features(feature_logs: DataFrame) -> DataFrame:
    """Typed feature columns for every logged document, repeated copies included.

    Callers filter by time first and de-duplicate after, so that the
    de-duplication shuffle sees only the rows a window needs.
    """
    return feature_logs.select("id", "prediction_id", "ts", *parse_feature_doc(F.col("features")))


def extract_features(feature_logs: DataFrame) -> DataFrame:
    """One row per distinct document id with typed feature columns."""
    return parsed_features(once_per_id(feature_logs))


def fallback_frame(spark: SparkSession, sample=FALLBACK_SAMPLE) -> DataFrame:
    return spark.createDataFrame(
        [(None, None, float(a), int(b), int(c), float(d), True) for a, b, c, d in sample],
        "id bigint, ts timestamp, total_sqft double, bhk int, bath int, prediction double, "
        "fallback boolean")


def newest_rows(df: DataFrame, n: int, order=("ts", "id")) -> DataFrame:
    """The ``n`` rows with the greatest ``order`` values, as a top-k.

    ``TakeOrderedAndProject`` keeps at most ``n`` rows per partition before
    merging, so the sort never sees the whole input.
    """
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def newest_distinct(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` distinct ids with the greatest ``(ts, id)`` of a log whose copies are identical.

    A top-k over the raw rows is taken with room for copies (``2n``, then
    doubling) until it holds ``n`` distinct ids or the whole input, so the
    log is never de-duplicated as a whole.
    """
    k = 2 * n
    while True:
        top = newest_rows(df, k).cache()
        rows = top.count()
        distinct = top.select("id").distinct().count()
        if distinct >= n or rows < k:
            return newest_rows(once_per_id(top), n)
        top.unpersist()
        k *= 2


def drift_baseline(features: DataFrame, as_of, sample=FALLBACK_SAMPLE) -> DataFrame:
    """The newest 100 rows with ``ts < as_of - 7 days``, or the fallback sample.

    ``features`` is :func:`parsed_features` (or :func:`extract_features`)
    output; repeated copies of a document count once.
    """
    cutoff = shifted(as_of, days=-WINDOW_DAYS)
    base = newest_distinct(features.where(F.col("ts") < cutoff), BASELINE_ROWS).select(
        "id", "ts", *FEATURES, F.lit(False).alias("fallback")).cache()
    if base.count() == 0:
        base.unpersist()
        return fallback_frame(features.sparkSession, sample)
    return base


def _sums(df: DataFrame, prefix: str) -> list[Column]:
    cols = [F.count(F.lit(1)).alias(f"{prefix}_rows")]
    for f in FEATURES:
        cols += [F.sum(F.col(f).cast("double")).alias(f"{prefix}_sum_{f}"),
                 F.count(f).alias(f"{prefix}_n_{f}")]
    return cols


def _drift_columns(ref_mean: Column, cur_mean: Column):
    pct = F.when(ref_mean == 0, F.lit(0.0)).otherwise(F.abs(cur_mean - ref_mean) / ref_mean * 100)
    return pct, F.coalesce(pct > DRIFT_THRESHOLD_PCT, F.lit(False))


def _mean(prefix: str, f: str) -> Column:
    return F.when(F.col(f"{prefix}_n_{f}") > 0, F.col(f"{prefix}_sum_{f}") / F.col(f"{prefix}_n_{f}"))


def _action(n_drifted: Column, has_current: Column) -> Column:
    return (F.when(~has_current, F.lit("none"))
            .when(n_drifted >= 2, F.lit("trigger_retraining"))
            .when(n_drifted == 1, F.lit("alert_only")).otherwise(F.lit("none")))


def drift_report(stats: DataFrame) -> DataFrame:
    """Per-feature rows from one row of baseline and current sums."""
    per_feature = []
    for f in FEATURES:
        ref, cur = _mean("ref", f), _mean("cur", f)
        pct, drifted = _drift_columns(ref, cur)
        per_feature.append(F.struct(F.lit(f).alias("feature"), ref.alias("reference_mean"),
                                    cur.alias("current_mean"), pct.alias("drift_pct"),
                                    drifted.alias("drifted")))
    has_current = F.col("cur_rows") > 0
    n = sum(F.col("_r").getItem(i)["drifted"].cast("int") for i in range(len(FEATURES)))
    out = stats.select(F.array(*per_feature).alias("_r"), "ref_rows", "cur_rows")
    out = out.select(F.explode("_r").alias("f"), "ref_rows", "cur_rows", "_r")
    return out.select(
        "f.feature", "f.reference_mean",
        F.when(has_current, F.col("f.current_mean")).alias("current_mean"),
        F.when(has_current, F.col("f.drift_pct")).alias("drift_pct"),
        (has_current & F.col("f.drifted")).alias("drifted"),
        F.col("ref_rows").alias("reference_rows"), F.col("cur_rows").alias("current_rows"),
        F.when(has_current, F.lit("success")).otherwise(F.lit("no_current_data")).alias("status"),
        _action(n, has_current).alias("action"))


def drift_check(features: DataFrame, as_of, sample=FALLBACK_SAMPLE) -> DataFrame:
    """The drift report at ``as_of``: one row per feature, job columns repeated.

    ``features`` is :func:`parsed_features` output; copies count once.
    """
    features = features.where(F.col("ts") <= instant(as_of))
    base = drift_baseline(features, as_of, sample)
    current = once_per_id(features.where(F.col("ts") > shifted(as_of, days=-WINDOW_DAYS)))
    tagged = (base.select(F.lit("ref").alias("_side"), *FEATURES)
              .unionByName(current.select(F.lit("cur").alias("_side"), *FEATURES)))
    aggs = []
    for side in ("ref", "cur"):
        mine = F.col("_side") == side
        aggs.append(F.count_if(mine).alias(f"{side}_rows"))
        for f in FEATURES:
            aggs += [F.sum(F.when(mine, F.col(f).cast("double"))).alias(f"{side}_sum_{f}"),
                     F.count(F.when(mine, F.col(f))).alias(f"{side}_n_{f}")]
    return drift_report(tagged.agg(*aggs))


def _calendar(spark: SparkSession, first: _dt.datetime, last: _dt.datetime) -> DataFrame:
    """One row per midnight from ``first`` to ``last``."""
    days = (last - first).days
    return spark.range(0, days + 1).select(
        F.timestamp_seconds(F.lit(int(first.timestamp())) + F.col("id") * DAY).alias("day"))


def _running(order_col: str, value: str, alias: str) -> Column:
    """Running sum over a table with one row per day (a calendar-sized table)."""
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w).alias(alias)


def _fallback_sums(sample) -> list[Column]:
    cols = [F.lit(len(sample)).cast("bigint").alias("ref_rows")]
    for i, f in enumerate(FEATURES):
        cols += [F.lit(float(sum(r[i] for r in sample))).alias(f"ref_sum_{f}"),
                 F.lit(len(sample)).cast("bigint").alias(f"ref_n_{f}")]
    return cols


def drift_history(features: DataFrame, first_day, last_day, sample=FALLBACK_SAMPLE) -> DataFrame:
    """The daily drift check for every midnight from ``first_day`` to ``last_day``.

    One row per day: ``as_of, current_rows, reference_rows, drifted, action,
    status``.  ``features`` is :func:`parsed_features` output; copies count once.

    * Current window: each row counts for the as_of days in
      ``[ceil_day(ts), ceil_day(ts) + 6 days]``, so daily sums and a 7-day
      sliding sum over the calendar give every window.
    * Baseline: the newest 100 rows before a cutoff are among the per-day
      top-100 lists.  Each listed row gets its global position in (ts, id)
      order from per-day counts; the baseline of cutoff ``c`` is positions
      ``[P(c) - 100, P(c))`` where ``P(c)`` counts listed rows before ``c``,
      fetched by an equi-join on blocks of 100 positions.
    """
    spark = features.sparkSession
    first, last = to_utc(first_day), to_utc(last_day)
    # Parsed once and written once: both the window sums and the day lists read this copy.
    rows = materialize(once_per_id(features.where(F.col("ts") <= instant(last))
                                   .select("id", "ts", *FEATURES)))
    sum_cols = [c for f in FEATURES for c in (f"cur_sum_{f}", f"cur_n_{f}")] + ["cur_rows"]

    # Current-window sums for every as_of day.
    daily = rows.groupBy(ceil_to("ts", DAY).alias("day")).agg(*_sums(rows, "cur"))
    cal = _calendar(spark, first - _dt.timedelta(days=WINDOW_DAYS), last)
    slide = Window.orderBy(F.unix_seconds("day")).rangeBetween(-(WINDOW_DAYS - 1) * DAY, 0)
    current = (cal.join(daily, "day", "left").na.fill(0, sum_cols)
               .select(F.col("day").alias("as_of"),
                       *[F.sum(c).over(slide).alias(c) for c in sum_cols]))

    # Per-day top-100 lists (a window with a rank filter: Spark keeps at most
    # 100 rows per day in each task before the shuffle).
    newest_first = Window.partitionBy("bucket").orderBy(F.col("ts").desc(), F.col("id").desc())
    top = (rows.withColumn("bucket", floor_to("ts", DAY))
           .withColumn("_rank", F.row_number().over(newest_first))
           .where(F.col("_rank") <= BASELINE_ROWS))
    counts = top.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))

    # Listed rows before each bucket and before each cutoff (tables of one row per day).
    cutoffs = _calendar(spark, first, last).select(
        (F.col("day") - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")).alias("day"))
    marks = (counts.select(F.col("bucket").alias("day"), "n", F.lit(1).alias("_kind"))
             .unionByName(cutoffs.select("day", F.lit(0).cast("bigint").alias("n"),
                                         F.lit(0).alias("_kind"))))
    w = Window.orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    marks = marks.withColumn("_before", F.sum("n").over(w) - F.col("n"))
    bucket_start = marks.where("_kind = 1").select(F.col("day").alias("bucket"),
                                                   F.col("_before").alias("_start"))
    cut_pos = marks.where("_kind = 0").select(F.col("day").alias("cutoff"),
                                              F.col("_before").alias("P"))

    listed = (top.join(bucket_start, "bucket").join(counts, "bucket")
              .withColumn("pos", F.col("_start") + F.col("n") - F.col("_rank"))
              .withColumn("block", F.floor(F.col("pos") / BASELINE_ROWS)))
    lo_pos = F.greatest(F.col("P") - BASELINE_ROWS, F.lit(0))
    wanted = cut_pos.where(F.col("P") > 0).select(
        "cutoff", "P", F.explode(F.array_distinct(F.array(
            F.floor(lo_pos / BASELINE_ROWS), F.floor((F.col("P") - 1) / BASELINE_ROWS)))).alias("block"))
    base_rows = (wanted.join(listed, "block")
                 .where((F.col("pos") >= F.col("P") - BASELINE_ROWS) & (F.col("pos") < F.col("P"))))
    ref = base_rows.groupBy("cutoff").agg(*_sums(base_rows, "ref"))
    fallback = cut_pos.where(F.col("P") == 0).select("cutoff", *_fallback_sums(sample))
    ref = ref.unionByName(fallback)

    stats = (current.where(F.col("as_of") >= instant(first))
             .join(ref.withColumn("as_of", F.col("cutoff") + F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")),
                   "as_of"))
    drifted_names = []
    for f in FEATURES:
        _, flag = _drift_columns(_mean("ref", f), _mean("cur", f))
        drifted_names.append(F.when(flag, F.lit(f)))
    has_current = F.col("cur_rows") > 0
    names = F.when(has_current, F.array_sort(F.filter(F.array(*drifted_names), lambda x: x.isNotNull()))) \
        .otherwise(F.array().cast("array<string>"))
    return stats.select(
        "as_of", F.col("cur_rows").cast("bigint").alias("current_rows"),
        F.col("ref_rows").cast("bigint").alias("reference_rows"), names.alias("drifted")) \
        .select("as_of", "current_rows", "reference_rows", "drifted",
                _action(F.size("drifted"), F.col("current_rows") > 0).alias("action"),
                F.when(F.col("current_rows") > 0, F.lit("success"))
                .otherwise(F.lit("no_current_data")).alias("status"))
