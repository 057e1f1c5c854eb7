"""A/B experiment analytics: traffic, feedback scores, age and the decision.

All variants are evaluated in one plan: filters reach the Parquet scan, the
log is de-duplicated by id once, and the per-variant results are tiny tables
that are joined by label at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from ..functions.timecol import ceil_to, instant, seconds_between
from ..session import materialize
from ..sources.tables import once_per_id
from .logjoin import (all_labels, feedback_score, in_window, join_feedback,
                      label_frame, not_after)

PROMOTE, ROLLBACK, SKIP = "promote", "rollback", "skip"


def variant_traffic(predictions: DataFrame, as_of, variants=None, days: float = 1) -> DataFrame:
    """Distinct requests per variant in ``(as_of - days, as_of]``; absent variants get 0."""
    counts = (predictions.where(in_window("ts", as_of, days=days))
              .groupBy("variant").agg(F.count_distinct("id").alias("requests")))
    base = (all_labels(predictions) if variants is None
            else label_frame(predictions.sparkSession, variants))
    return (base.join(counts, "variant", "left")
            .select("variant", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def feedback_scores(predictions: DataFrame, feedback: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Last week's predictions joined to their feedback, with a numeric score.

    The window is on prediction time; feedback sent after as_of is ignored.
    """
    preds = predictions.where(in_window("ts", as_of, days=days))
    fb = feedback.where(not_after("feedback_ts", as_of)).select(
        "id", "prediction_id", "feedback_type", "feedback_value")
    joined = join_feedback(fb, preds, ["variant", "prediction"])
    return joined.select(
        "feedback_id", "prediction_id", "variant", "feedback_type", "feedback_value",
        "prediction", feedback_score().alias("score"))


def variant_feedback_metrics(scores: DataFrame, price_in_rating: bool = True,
                             min_rows: int = 10, min_price_rows: int = 5) -> DataFrame:
    """Per variant the rating and price error the promotion rules compare.

    ``rows`` counts joined feedback including unscored rows.  Below
    ``min_rows`` there is no result.  ``mae`` needs ``min_price_rows``
    actual-price rows with both values.
    """
    is_price = F.col("feedback_type") == "actual_price"
    rated = F.col("score") if price_in_rating else F.when(~is_price, F.col("score"))
    priced = is_price & F.col("feedback_value").isNotNull() & F.col("prediction").isNotNull()
    abs_err = F.when(priced, F.abs(F.col("prediction") - F.col("feedback_value")))
    agg = scores.groupBy("variant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_price).alias("price_rows"),
        F.avg(rated).alias("_rating"),
        F.avg(abs_err).alias("_mae"),
        F.count(abs_err).alias("_mae_rows"))
    has = F.col("rows") >= min_rows
    return agg.select(
        "variant", "rows", "price_rows", has.alias("has_result"),
        F.when(has, F.coalesce("_rating", F.lit(0.0))).alias("rating"),
        F.when(has & (F.col("_mae_rows") >= min_price_rows), F.col("_mae")).alias("mae"))


def experiment_age(predictions: DataFrame, as_of) -> DataFrame:
    """Whole 24-hour periods since each variant's first prediction up to as_of.

    A minimum is unaffected by repeated rows, so no de-duplication is needed.
    """
    first = (predictions.where(not_after("ts", as_of))
             .groupBy("variant").agg(F.min("ts").alias("first_ts")))
    age = F.floor(seconds_between(instant(as_of), F.col("first_ts")) / 86400).cast("int")
    return first.select("variant", "first_ts", age.alias("age_days"))


def _most_frequent(tag: str):
    tagged = F.col("variant").contains(tag)
    return F.max_by(F.when(tagged, F.col("variant")),
                    F.when(tagged, F.struct("requests", "variant")))


def default_labels(traffic: DataFrame) -> DataFrame:
    """The most frequent production (``_BO``) and candidate (``_CO``) labels.

    ``traffic`` holds ``variant, requests`` for the last day.  Ties go to the
    greater label.  One row; a missing role gives NULL.
    """
    active = traffic.where(F.col("requests") > 0)
    return active.agg(_most_frequent("_BO").alias("production"),
                      _most_frequent("_CO").alias("candidate"))


def decision_rules(c_requests, p_has, c_has, p_rating, c_rating, p_mae, c_mae, age_days):
    """The ordered promotion rules; the first match wins.

    Returns ``(decision, rule)`` columns.
    """
    no_result = ~(F.coalesce(p_has, F.lit(False)) & F.coalesce(c_has, F.lit(False)))
    both_mae = p_mae.isNotNull() & c_mae.isNotNull() & (p_mae != 0) & (c_mae != 0)
    rules = [
        (c_requests < 50, SKIP),
        (no_result & (c_requests >= 100), PROMOTE),
        (no_result, SKIP),
        (c_rating < F.lit(0.8) * p_rating, ROLLBACK),
        (c_rating > F.lit(1.1) * p_rating, PROMOTE),
        (both_mae & (c_mae < F.lit(0.9) * p_mae), PROMOTE),
        (age_days > 7, ROLLBACK),
    ]
    decision = F.when(rules[0][0], F.lit(rules[0][1]))
    rule = F.when(rules[0][0], F.lit(1))
    for i, (cond, outcome) in enumerate(rules[1:], start=2):
        decision = decision.when(F.coalesce(cond, F.lit(False)), F.lit(outcome))
        rule = rule.when(F.coalesce(cond, F.lit(False)), F.lit(i))
    return decision.otherwise(F.lit(SKIP)), rule.otherwise(F.lit(8))


def promotion_decision(predictions: DataFrame, feedback: DataFrame, as_of,
                       production: str | None = None, candidate: str | None = None,
                       price_in_rating: bool = True) -> DataFrame:
    """Promote, roll back or keep testing the candidate, as one row.

    Labels default to the most frequent ``_BO`` and ``_CO`` variants of the
    last day; the row is absent when a role has no label.
    """
    spark = predictions.sparkSession
    traffic = (predictions.where(in_window("ts", as_of, days=1))
               .groupBy("variant").agg(F.count_distinct("id").alias("requests")))
    if production is None or candidate is None:
        labels = default_labels(traffic)
        if production is not None:
            labels = labels.withColumn("production", F.lit(production))
        if candidate is not None:
            labels = labels.withColumn("candidate", F.lit(candidate))
        labels = labels.where(F.col("production").isNotNull() & F.col("candidate").isNotNull())
    else:
        labels = spark.createDataFrame([(production, candidate)], "production string, candidate string")
    metrics = variant_feedback_metrics(feedback_scores(predictions, feedback, as_of),
                                       price_in_rating=price_in_rating)
    age = experiment_age(predictions, as_of)

    def side(df: DataFrame, prefix: str, cols):
        return df.select(F.col("variant").alias(f"{prefix}_variant"),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in cols])

    row = (labels
           .join(side(traffic, "p", ["requests"]), F.col("production") == F.col("p_variant"), "left")
           .drop("p_variant")
           .join(side(traffic, "c", ["requests"]), F.col("candidate") == F.col("c_variant"), "left")
           .drop("c_variant")
           .join(side(metrics, "pm", ["has_result", "rating", "mae"]),
                 F.col("production") == F.col("pm_variant"), "left").drop("pm_variant")
           .join(side(metrics, "cm", ["has_result", "rating", "mae"]),
                 F.col("candidate") == F.col("cm_variant"), "left").drop("cm_variant")
           .join(side(age, "ca", ["age_days"]), F.col("candidate") == F.col("ca_variant"), "left")
           .drop("ca_variant"))
    c_req = F.coalesce("c_requests", F.lit(0)).cast("bigint")
    decision, rule = decision_rules(
        c_req, F.col("pm_has_result"), F.col("cm_has_result"), F.col("pm_rating"),
        F.col("cm_rating"), F.col("pm_mae"), F.col("cm_mae"), F.col("ca_age_days"))
    return row.select(
        "production", "candidate",
        F.coalesce("p_requests", F.lit(0)).cast("bigint").alias("p_requests"),
        c_req.alias("c_requests"),
        F.col("pm_rating").alias("p_rating"), F.col("cm_rating").alias("c_rating"),
        F.col("pm_mae").alias("p_mae"), F.col("cm_mae").alias("c_mae"),
        F.col("ca_age_days").alias("age_days"),
        decision.alias("decision"), rule.alias("rule"))


def composite_scores(latency: DataFrame, feedback: DataFrame, production: str, candidate: str,
                     additive: bool = False, margin: float = 0.05) -> DataFrame:
    """The documented composite score per role and the call it implies.

    ``score = 0.7 * rating / 5 + 0.3 * max(0, (5000 - avg_ms) / 5000)``.  The
    candidate is promoted above 1.05 times the production score (or above
    production plus ``margin`` when ``additive``), rolled back below 0.8
    times, else testing continues; the call is on the candidate's row.
    ``latency`` has ``variant, avg_ms`` and ``feedback`` has
    ``variant, avg_rating``, both unrounded; a missing figure counts as 0.
    """
    spark = latency.sparkSession
    pair = spark.createDataFrame([(production, candidate)], "production string, candidate string")
    for role in ("production", "candidate"):
        lat = latency.select(F.col("variant").alias(f"{role}_v1"), F.col("avg_ms").alias(f"{role}_ms"))
        fb = feedback.select(F.col("variant").alias(f"{role}_v2"),
                             F.col("avg_rating").alias(f"{role}_rating"))
        pair = (pair.join(lat, F.col(role) == F.col(f"{role}_v1"), "left").drop(f"{role}_v1")
                .join(fb, F.col(role) == F.col(f"{role}_v2"), "left").drop(f"{role}_v2"))

    def score(role: str):
        rating = F.coalesce(F.col(f"{role}_rating"), F.lit(0.0))
        ms = F.coalesce(F.col(f"{role}_ms"), F.lit(0.0))
        return F.lit(0.7) * rating / 5 + F.lit(0.3) * F.greatest(F.lit(0.0), (F.lit(5000.0) - ms) / 5000)

    p_score, c_score = score("production"), score("candidate")
    promote = (c_score > p_score + F.lit(margin)) if additive else (c_score > F.lit(1.05) * p_score)
    call = (F.when(promote, F.lit("promote"))
            .when(c_score < F.lit(0.8) * p_score, F.lit("rollback"))
            .otherwise(F.lit("continue")))

    def role_row(role: str, decision):
        return F.struct(F.lit(role).alias("role"), F.col(role).alias("variant"),
                        F.coalesce(F.col(f"{role}_rating"), F.lit(0.0)).alias("rating"),
                        F.coalesce(F.col(f"{role}_ms"), F.lit(0.0)).alias("avg_ms"),
                        score(role).alias("score"), decision.alias("decision"))

    rows = F.array(role_row("production", F.lit(None).cast("string")), role_row("candidate", call))
    return pair.select(F.inline(rows))


# Running sums that are added to and taken from again leave nothing behind only in decimals.
EXACT = "decimal(38,12)"
# Figures from here on, infinite ones and NaN don't fit there; they are added up for each hour on its own.
EXACT_BELOW = 1e12


def decision_replay(predictions: DataFrame, feedback: DataFrame, first, last, step_hours: int = 1,
                    price_in_rating: bool = True, min_rows: int = 10, min_price_rows: int = 5) -> DataFrame:
    """The promotion decision at every whole hour from ``first`` to ``last``, in one plan.

    * Traffic: predictions are counted per hour bucket; each bucket counts
      for the 24 hours whose one-day window holds it.
    * Feedback metrics: a (prediction, feedback) pair counts for the hours
      ``h`` with ``h >= prediction ts``, ``h >= feedback ts`` and
      ``h < prediction ts + 7 days``, an interval of the hour grid.  Each
      pair adds its figures at the first hour and removes them after the
      last; running sums per variant give every hour's totals.  The few
      pairs with absurd prices are listed for each hour they count in.
    * Age: whole days since the variant's first prediction.

    Only tables with one row per (variant, hour) are sorted, so the work on
    the logs is one de-duplication, one join and a few aggregates.
    """
    step = step_hours * 3600
    t0, t1 = instant(first), instant(last)
    # Traffic, feedback pairs and first-seen times all read this one de-duplicated copy.
    preds = materialize(once_per_id(predictions.where(F.col("ts") <= t1)
                                    .select("id", "ts", "variant", "prediction")))

    def hour_of(c):
        return ceil_to(c, step)

    # Requests in (h - 1 day, h] for every hour h.
    per_hour = preds.groupBy("variant", hour_of("ts").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    spread = per_hour.select("variant", "n", F.explode(F.sequence(
        F.col("b"), F.col("b") + F.expr("INTERVAL 23 HOURS"), F.expr(f"INTERVAL {step_hours} HOURS")))
        .alias("h"))
    traffic = (spread.where((F.col("h") >= t0) & (F.col("h") <= t1))
               .groupBy("h", "variant").agg(F.sum("n").alias("requests")))
    labels = traffic.groupBy("h").agg(_most_frequent("_BO").alias("production"),
                                      _most_frequent("_CO").alias("candidate")) \
        .where(F.col("production").isNotNull() & F.col("candidate").isNotNull())

    # Feedback figures as step functions of h.
    fb = once_per_id(feedback.where(F.col("feedback_ts") <= t1).select(
        "id", "prediction_id", "feedback_type", "feedback_value", "feedback_ts"))
    pairs = fb.join(preds.withColumnRenamed("id", "_pid"), F.col("prediction_id") == F.col("_pid"))
    is_price = F.col("feedback_type") == "actual_price"
    score = feedback_score()
    rated = score if price_in_rating else F.when(~is_price, score)
    priced = is_price & F.col("feedback_value").isNotNull() & F.col("prediction").isNotNull()
    start = hour_of(F.greatest("ts", "feedback_ts"))
    stop = hour_of(F.col("ts") + F.expr("INTERVAL 7 DAYS"))      # first hour no longer counted
    figures = pairs.select(
        "variant", start.alias("h_on"), stop.alias("h_off"),
        F.lit(1).alias("rows"), F.when(rated.isNotNull(), 1).otherwise(0).alias("scored"),
        F.coalesce(rated, F.lit(0.0)).alias("score_sum"),
        F.when(priced, 1).otherwise(0).alias("priced"),
        F.coalesce(F.when(priced, F.abs(F.col("prediction") - F.col("feedback_value"))), F.lit(0.0)).alias("err_sum"))
    figures = figures.where(F.col("h_on") < F.col("h_off"))
    measures, sums = ["rows", "scored", "score_sum", "priced", "err_sum"], ["score_sum", "err_sum"]
    absurd = {m: F.abs(F.col(m)) >= EXACT_BELOW for m in sums}      # NaN is above every number
    end = F.least(F.col("h_off") - F.expr(f"INTERVAL {step_hours} HOURS"), t1)
    absurd_sums = (figures.where(absurd["score_sum"] | absurd["err_sum"]).withColumn("h_end", end)
                   .where(F.col("h_on") <= F.col("h_end"))
                   .withColumn("h", F.explode(F.sequence("h_on", "h_end", F.expr(f"INTERVAL {step_hours} HOURS"))))
                   .groupBy(F.col("variant").alias("_av"), F.col("h").alias("_ah"))
                   .agg(*[F.sum(F.when(absurd[m], F.col(m)).otherwise(0.0)).alias(f"absurd_{m}") for m in sums]))
    figures = figures.withColumns({m: F.when(absurd[m], 0.0).otherwise(F.col(m)).cast(EXACT) for m in sums})
    on = figures.select("variant", F.col("h_on").alias("h"), *measures)
    off = figures.select("variant", F.col("h_off").alias("h"), *[(-F.col(m)).alias(m) for m in measures])
    marks = traffic.select("variant", "h", *[F.lit(0).cast(on.schema[m].dataType).alias(m) for m in measures])
    deltas = on.unionByName(off).unionByName(marks).groupBy("variant", "h").agg(
        *[F.sum(m).alias(m) for m in measures])
    running = Window.partitionBy("variant").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    totals = deltas.select("variant", "h", *[F.sum(m).over(running).alias(m) for m in measures])
    totals = totals.join(absurd_sums, (F.col("variant") == F.col("_av")) & (F.col("h") == F.col("_ah")), "left")
    has = F.col("rows") >= min_rows
    whole = {m: F.col(m).cast("double") + F.coalesce(f"absurd_{m}", F.lit(0.0)) for m in sums}
    metrics = totals.select(
        "variant", "h", has.alias("has_result"),
        F.when(has, F.when(F.col("scored") > 0, whole["score_sum"] / F.col("scored")).otherwise(0.0)).alias("rating"),
        F.when(has & (F.col("priced") >= min_price_rows), whole["err_sum"] / F.col("priced")).alias("mae"))

    first_seen = preds.groupBy("variant").agg(F.min("ts").alias("first_ts"))

    # Attach each role's figures for the same hour (tables of one row per variant and hour).
    out = labels
    for df, prefix, cols, label in ((traffic, "pt", ["requests"], "production"),
                                    (traffic, "ct", ["requests"], "candidate"),
                                    (metrics, "pm", ["has_result", "rating", "mae"], "production"),
                                    (metrics, "cm", ["has_result", "rating", "mae"], "candidate")):
        part = df.select(F.col("variant").alias(f"{prefix}_v"), F.col("h").alias(f"{prefix}_h"),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in cols])
        cond = (F.col(label) == F.col(f"{prefix}_v")) & (F.col("h") == F.col(f"{prefix}_h"))
        out = out.join(part, cond, "left").drop(f"{prefix}_v", f"{prefix}_h")
    out = out.join(first_seen.select(F.col("variant").alias("_cv"), "first_ts"),
                   F.col("candidate") == F.col("_cv"), "left").drop("_cv")
    age = F.floor(seconds_between(F.col("h"), F.col("first_ts")) / 86400).cast("int")
    c_req = F.coalesce("ct_requests", F.lit(0)).cast("bigint")
    decision, rule = decision_rules(c_req, F.col("pm_has_result"), F.col("cm_has_result"),
                                    F.col("pm_rating"), F.col("cm_rating"), F.col("pm_mae"),
                                    F.col("cm_mae"), age)
    return out.select(F.col("h").alias("as_of"), "production", "candidate", c_req.alias("c_requests"),
                      F.col("cm_rating").alias("c_rating"), F.col("pm_rating").alias("p_rating"),
                      decision.alias("decision"), rule.alias("rule"))
