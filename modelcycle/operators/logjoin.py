"""Windows over the serving logs and the prediction-to-feedback join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecol import instant, shifted
from ..sources.tables import once_per_id

# Feedback types whose value is itself a score.
VALUE_SCORED_TYPES = ("rating", "actual_price")
# Scores given to the verdict-style feedback types.
VERDICT_SCORES = {"accurate": 5.0, "too_high": 2.0, "too_low": 2.0}


def in_window(ts_col: str, as_of, days: float = 0, hours: float = 0) -> Column:
    """``as_of - span < ts <= as_of``: a half-open window ending at as_of."""
    ts = F.col(ts_col)
    return (ts > shifted(as_of, days=-days, hours=-hours)) & (ts <= instant(as_of))


def not_after(ts_col: str, as_of) -> Column:
    return F.col(ts_col) <= instant(as_of)


def feedback_score(type_col: str = "feedback_type", value_col: str = "feedback_value") -> Column:
    """Numeric score of one feedback row; exact type names, else NULL."""
    t = F.col(type_col)
    expr = F.when(t.isin(*VALUE_SCORED_TYPES), F.col(value_col))
    for name, score in VERDICT_SCORES.items():
        expr = expr.when(t == name, F.lit(score))
    return expr


def predictions_for(predictions: DataFrame, feedback_ids: DataFrame, cols) -> DataFrame:
    """Distinct predictions (id plus ``cols``) whose id occurs in ``feedback_ids``.

    ``feedback_ids`` has one column ``prediction_id``.  The semi join runs
    before the de-duplication so that only referenced predictions are
    shuffled; AQE broadcasts the id list when it is small.
    """
    keys = feedback_ids.where(F.col("prediction_id").isNotNull()).distinct()
    hits = predictions.select("id", *cols).join(
        keys, F.col("id") == F.col("prediction_id"), "left_semi")
    return once_per_id(hits)


def join_feedback(feedback: DataFrame, predictions: DataFrame, pred_cols) -> DataFrame:
    """Inner join of (already filtered) feedback to its distinct predictions.

    ``feedback`` must carry ``id`` and ``prediction_id``; the result renames
    the feedback id to ``feedback_id`` and adds ``pred_cols``.
    """
    fb = once_per_id(feedback).withColumnRenamed("id", "feedback_id")
    preds = predictions_for(predictions, fb.select("prediction_id"), pred_cols)
    return fb.join(preds, fb["prediction_id"] == preds["id"], "inner").drop(preds["id"])


def label_frame(spark: SparkSession, labels) -> DataFrame:
    return spark.createDataFrame([(v,) for v in labels], "variant string")


def all_labels(predictions: DataFrame) -> DataFrame:
    """Every variant label in the log (a column-pruned distinct)."""
    return predictions.select("variant").distinct()
