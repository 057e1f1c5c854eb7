"""Per-variant serving reports over the prediction and feedback logs.

Exact percentiles come from :mod:`~modelcycle.operators.quantiles` (a
two-pass selection that never buffers a whole group); the approximate
report uses ``percentile_approx``, a fixed-size sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numeric import round_half_away
from ..functions.text import strip_ws
from ..functions.timecol import seconds_between, utc_date
from ..session import materialize
from ..sources.tables import once_per_id
from .joins import join_stats
from .logjoin import all_labels, in_window, join_feedback, label_frame, not_after
from .quantiles import quantile_columns
from .ranking import totals_before

LATENCY = "prediction_time_ms"


def _listed(predictions: DataFrame, variants) -> DataFrame:
    return (all_labels(predictions) if variants is None
            else label_frame(predictions.sparkSession, variants))


def latency_stats(predictions: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Unrounded latency figures per variant with rows in the window."""
    recent = materialize(once_per_id(predictions.where(in_window("ts", as_of, hours=hours))
                                     .select("id", "variant", LATENCY)))
    stats = recent.groupBy("variant").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(LATENCY).alias("avg_ms"),
        F.min(LATENCY).alias("min_ms"), F.max(LATENCY).alias("max_ms"))
    pct = quantile_columns(recent, ["variant"], LATENCY, (0.95, 0.99), ("p95_ms", "p99_ms"))
    return stats.join(pct, "variant", "left").select(
        "variant", "requests", "avg_ms", "p95_ms", "p99_ms", "min_ms", "max_ms")


def latency_summary(predictions: DataFrame, as_of, hours: float = 24, variants=None) -> DataFrame:
    """Count, mean, p95, p99, min and max latency per listed variant; 2 places, NULL as 0."""
    stats = latency_stats(predictions, as_of, hours)
    out = _listed(predictions, variants).join(stats, "variant", "left")
    rounded = [round_half_away(F.coalesce(F.col(c), F.lit(0.0))).alias(c)
               for c in ("avg_ms", "p95_ms", "p99_ms", "min_ms", "max_ms")]
    return out.select("variant", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      *rounded)


def feedback_stats(predictions: DataFrame, feedback: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Unrounded feedback figures per variant for feedback sent in the window.

    The window is on feedback time; the prediction may be of any age.
    """
    fb = feedback.where(in_window("feedback_ts", as_of, hours=hours)).select(
        "id", "prediction_id", "feedback_type", "feedback_value")
    joined = join_feedback(fb, predictions, ["variant"])
    t = F.col("feedback_type")
    return joined.groupBy("variant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(t == "rating", F.col("feedback_value"))).alias("avg_rating"),
        F.count_if(t == "accurate").alias("accurate"),
        F.count_if(t == "too_high").alias("too_high"),
        F.count_if(t == "too_low").alias("too_low"))


def feedback_summary(predictions: DataFrame, feedback: DataFrame, as_of, hours: float = 24,
                     variants=None) -> DataFrame:
    """Feedback count, mean rating (2 places) and verdict counts per listed variant."""
    stats = feedback_stats(predictions, feedback, as_of, hours)
    out = _listed(predictions, variants).join(stats, "variant", "left")
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("variant", zero("rows"),
                      round_half_away(F.coalesce("avg_rating", F.lit(0.0))).alias("avg_rating"),
                      zero("accurate"), zero("too_high"), zero("too_low"))


def serving_metrics(predictions: DataFrame, feedback: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """What the metrics endpoint reports, for every label ever logged."""
    lat = latency_summary(predictions, as_of, hours)
    fb = feedback_summary(predictions, feedback, as_of, hours)
    return lat.join(fb, "variant", "left").select(
        "variant", "requests",
        F.col("avg_ms").alias("avg_latency_ms"), F.col("p95_ms").alias("p95_latency_ms"),
        F.col("p99_ms").alias("p99_latency_ms"), F.col("min_ms").alias("min_latency_ms"),
        F.col("max_ms").alias("max_latency_ms"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("feedback_rows"),
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
        F.coalesce("accurate", F.lit(0)).cast("bigint").alias("accurate_count"),
        F.coalesce("too_high", F.lit(0)).cast("bigint").alias("too_high_count"),
        F.coalesce("too_low", F.lit(0)).cast("bigint").alias("too_low_count"))


def traffic_and_feedback_share(predictions: DataFrame, feedback: DataFrame, as_of, days: float = 7,
                               candidate_percent: float = 20) -> DataFrame:
    """Observed against expected traffic share, and the share of users who rated.

    A user is a distinct ``user_ip`` of the variant's predictions in the
    window; a rater is such a user with a ``rating`` feedback (sent by as_of)
    on one of those predictions.
    """
    preds = once_per_id(predictions.where(in_window("ts", as_of, days=days))
                        .select("id", "variant", "user_ip"))
    rated = (feedback.where((F.col("feedback_type") == "rating")
                            & not_after("feedback_ts", as_of))
             .select("prediction_id").where(F.col("prediction_id").isNotNull()).distinct())
    flagged = preds.join(rated, preds["id"] == rated["prediction_id"], "left").select(
        "variant", "user_ip", F.col("prediction_id").isNotNull().alias("_rated"))
    per = flagged.groupBy("variant").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_ip").alias("users"),
        F.count_distinct(F.when(F.col("_rated"), F.col("user_ip"))).alias("raters"))
    # One row per variant: an unpartitioned window over them is cheap.
    total = F.sum("requests").over(Window.partitionBy())
    v = F.col("variant")
    expected = (F.when(v.contains("_CO"), F.lit(candidate_percent / 100.0))
                .when(v.contains("_BO"), F.lit(1 - candidate_percent / 100.0)))
    return per.select(
        "variant", "requests", (F.col("requests") / total).alias("observed_share"),
        expected.alias("expected_share"), "users", "raters",
        F.when(F.col("users") > 0, F.col("raters") / F.col("users")).alias("rater_share"))


def daily_variant_report(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Requests, latency, feedback volume and mean rating per (UTC day, variant)."""
    preds = materialize(once_per_id(predictions.select("id", "ts", "variant", LATENCY))
                        .withColumn("day", utc_date("ts")))
    daily = preds.groupBy("day", "variant").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(LATENCY).alias("avg_ms"))
    daily = daily.join(quantile_columns(preds, ["day", "variant"], LATENCY, (0.95,), ("p95_ms",)),
                       ["day", "variant"], "left")
    fb = once_per_id(feedback.select("id", "prediction_id", "feedback_type", "feedback_value"))
    joined = fb.join(preds.select("id", "day", "variant").withColumnRenamed("id", "_pid"),
                     F.col("prediction_id") == F.col("_pid"))
    fb_daily = joined.groupBy("day", "variant").agg(
        F.count(F.lit(1)).alias("feedback_rows"),
        F.avg(F.when(F.col("feedback_type") == "rating", F.col("feedback_value"))).alias("avg_rating"))
    return daily.join(fb_daily, ["day", "variant"], "left").select(
        "day", "variant", "requests", "avg_ms", "p95_ms",
        F.coalesce("feedback_rows", F.lit(0)).cast("bigint").alias("feedback_rows"), "avg_rating")


def price_pairs(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Reported actual prices joined to the prediction they answer."""
    fb = feedback.where((F.col("feedback_type") == "actual_price")
                        & F.col("feedback_value").isNotNull()).select(
        "id", "prediction_id", "feedback_value")
    joined = join_feedback(fb, predictions, ["variant", "prediction"])
    return joined.where(F.col("prediction").isNotNull()).select(
        "feedback_id", "variant", F.col("feedback_value").alias("actual"),
        F.col("prediction").alias("predicted"))


def regression_metrics(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE and R² of each variant against reported actual prices."""
    pairs = price_pairs(predictions, feedback)
    err = F.col("actual") - F.col("predicted")
    agg = pairs.groupBy("variant").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"), F.var_pop("actual").alias("_var"))
    return agg.select("variant", "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_var") != 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


def residual_diagnostics(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Actual, predicted and residual per reported price, with each variant's range of actuals.

    The range is an aggregate joined back by variant (a handful of rows), not
    a window, so a busy variant is not sorted in one task.
    """
    pairs = price_pairs(predictions, feedback)
    ranges = pairs.groupBy("variant").agg(F.min("actual").alias("actual_min"),
                                          F.max("actual").alias("actual_max"))
    return join_stats(pairs, ranges, "variant", "inner").select(
        "feedback_id", "variant", "actual", "predicted",
        (F.col("actual") - F.col("predicted")).alias("residual"), "actual_min", "actual_max")


def residual_plot_bins(predictions: DataFrame, feedback: DataFrame, bins: int = 50) -> DataFrame:
    """Price errors in ``bins`` of equal count along the predicted price, for plots of bounded size.

    Each variant's pairs are numbered by (predicted, feedback id); bins of a
    variant differ by one pair at most.  A variant with fewer pairs has one
    bin for each.
    """
    pairs = price_pairs(predictions, feedback).where(~F.isnan("actual") & ~F.isnan("predicted"))
    pairs = pairs.withColumn("residual", F.col("actual") - F.col("predicted"))
    ranked = totals_before(pairs, ["variant"], ["predicted", "feedback_id"], name="place")
    counts = ranked.groupBy("variant").agg(F.count(F.lit(1)).alias("_pairs"))
    placed = join_stats(ranked, counts, "variant", "inner")
    return placed.groupBy("variant", F.expr(f"cast(place * {int(bins)} div _pairs as int)").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("predicted").alias("min_predicted"), F.max("predicted").alias("max_predicted"),
        F.avg("predicted").alias("mean_predicted"), F.avg("actual").alias("mean_actual"),
        F.avg("residual").alias("mean_residual"), F.min("residual").alias("min_residual"), F.max("residual").alias("max_residual"))


def feedback_latency(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """How long after its prediction feedback arrives, per variant and feedback type, in seconds.

    Feedback that names no logged prediction is left out; types count as
    they were sent, and a missing one is a type of its own.
    """
    rows = join_feedback(feedback.select("id", "prediction_id", "feedback_type", "feedback_ts"), predictions, ["variant", "ts"])
    # Groups are joined by key, which NULL never equals.
    kind = F.coalesce(F.concat(F.lit("="), "feedback_type"), F.lit(""))
    rows = materialize(rows.select("variant", kind.alias("kind"), seconds_between(F.col("feedback_ts"), F.col("ts")).alias("delay")))
    within = lambda days: F.avg(F.when(F.col("delay") <= days * 86400, 1.0).otherwise(0.0)).alias(f"within_{days}d")
    groups = rows.groupBy("variant", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.min("delay").alias("min_s"), F.max("delay").alias("max_s"), within(1), within(7))
    names = ["median_s", "p95_s", "p99_s"]
    found = quantile_columns(rows, ["variant", "kind"], "delay", (0.5, 0.95, 0.99), names)
    kind = F.when(F.col("kind") != "", F.substring("kind", 2, 1 << 30))
    return groups.join(found, ["variant", "kind"]).select(
        "variant", kind.alias("feedback_type"), "rows", "min_s", *names, "max_s", "within_1d", "within_7d")


def location_error_report(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per (variant, normalised place): price error and verdict counts."""
    fb = feedback.select("id", "prediction_id", "feedback_type", "feedback_value")
    joined = join_feedback(fb, predictions, ["variant", "location", "prediction"])
    place = F.coalesce(F.lower(strip_ws("location")), F.lit(""))
    t = F.col("feedback_type")
    priced = ((t == "actual_price") & F.col("feedback_value").isNotNull()
              & F.col("prediction").isNotNull())
    diff = F.when(priced, F.col("prediction") - F.col("feedback_value"))
    return joined.groupBy("variant", place.alias("place")).agg(
        F.count(diff).alias("price_rows"), F.avg(F.abs(diff)).alias("mae"),
        F.avg(diff).alias("bias"), F.count_if(t == "too_high").alias("too_high"),
        F.count_if(t == "too_low").alias("too_low"))


def approx_latency_percentiles(predictions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate p50, p95 and p99 latency per variant.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error
    is at most ``1 / accuracy`` of the group's rows.
    """
    preds = once_per_id(predictions.where(F.col(LATENCY).isNotNull())
                        .select("id", "ts", "variant", LATENCY))
    qs = F.percentile_approx(LATENCY, [0.5, 0.95, 0.99], accuracy)
    return (preds.groupBy(utc_date("ts").alias("day"), "variant")
            .agg(F.count(F.lit(1)).alias("rows"), qs.alias("_q"))
            .select("day", "variant", "rows", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def approx_distinct_users(predictions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily approximate distinct users and sessions per variant.

    HLL sketches (``hll_sketch_agg``) are mergeable and count small sets
    exactly; ``lg_config_k = 14`` gives about 0.8% relative standard error.
    Copies of a prediction go first, so that each day and variant needs one
    sketch and a plain count.
    """
    preds = once_per_id(predictions.select("id", "ts", "variant", "user_ip", "session_id"))
    return (preds.groupBy(utc_date("ts").alias("day"), "variant")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_ip", lg_config_k)).alias("users"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_config_k)).alias("sessions")))


def location_daily_traffic(predictions: DataFrame) -> DataFrame:
    """Requests per (UTC day, normalised place) and the place's share of the day.

    The day totals are an aggregate joined back (one row per day), not a
    window over the day's rows.
    """
    preds = once_per_id(predictions.select("id", "ts", "location"))
    place = F.coalesce(F.lower(strip_ws("location")), F.lit(""))
    per = preds.groupBy(utc_date("ts").alias("day"), place.alias("place")).agg(
        F.count(F.lit(1)).alias("requests"))
    days = per.groupBy("day").agg(F.sum("requests").alias("_total"))
    return join_stats(per, days, "day", "inner").select(
        "day", "place", "requests", (F.col("requests") / F.col("_total")).alias("day_share"))


def session_summary(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Each session's predictions, time span, models and the feedback on its predictions.

    Feedback is summed per prediction before the join.  ``mixed`` marks
    sessions that both a production and a candidate model served.
    """
    preds = once_per_id(predictions.where(F.col("session_id").isNotNull()).select("id", "ts", "variant", "session_id"))
    rating = F.when((F.col("feedback_type") == "rating") & ~F.isnan("feedback_value"), F.col("feedback_value"))
    given = (once_per_id(feedback.where(F.col("prediction_id").isNotNull())
                         .select("id", "prediction_id", "feedback_type", "feedback_value"))
             .groupBy(F.col("prediction_id").alias("_pid"))
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum(rating).alias("_sum"), F.count(rating).alias("_ratings")))
    per = preds.join(given, preds["id"] == given["_pid"], "left").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_set("variant")).alias("variants"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("feedback_rows"), F.sum("_sum").alias("_sum"),
        F.sum("_ratings").alias("_ratings"))
    served = lambda tag: F.exists("variants", lambda v: v.contains(tag))
    return per.select("session_id", "requests", "first_ts", "last_ts", "variants",
                      (served("_BO") & served("_CO")).alias("mixed"), "feedback_rows",
                      F.when(F.col("_ratings") > 0, F.col("_sum") / F.col("_ratings")).alias("avg_rating"))
