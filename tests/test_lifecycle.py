"""The whole loop: train, score and log requests, collect feedback, decide, apply."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from modelcycle.operators import experiments as ex
from modelcycle.operators import registry as rg
from modelcycle.plans import serving
from modelcycle.sources.tables import Tables


@pytest.fixture(scope="module")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_loop_promotes_a_better_rated_candidate(spark, sf01, tmp_path):
    log = str(tmp_path / "prediction_log")
    scored = serving.batch_score_requests(spark, sf01, log_path=log)
    logged = spark.read.parquet(log)
    assert logged.count() == scored.where("error_type IS NULL").count()
    as_of = logged.agg(F.max("ts")).first()[0]

    # Made-up feedback on the logged predictions: the candidate is rated 5, production 3,
    # and every tenth prediction gets an actual price.
    recent = logged.where(F.col("ts") > F.lit(as_of) - F.expr("INTERVAL 7 DAYS"))
    rating = recent.select(
        F.col("id").alias("prediction_id"), F.lit("rating").alias("feedback_type"),
        F.when(F.col("variant") == "candidate", 5.0).otherwise(3.0).alias("feedback_value"),
        F.col("ts").alias("feedback_ts"), "user_ip", "session_id")
    price = recent.where(F.col("id") % 10 == 0).select(
        F.col("id").alias("prediction_id"), F.lit("actual_price").alias("feedback_type"),
        (F.col("prediction") * 1.05).alias("feedback_value"), F.col("ts").alias("feedback_ts"),
        "user_ip", "session_id")
    feedback = (rating.unionByName(price)
                .withColumn("id", F.monotonically_increasing_id())
                .withColumn("feedback_text", F.lit("")))
    feedback = spark.createDataFrame(feedback.collect(), feedback.schema)

    decision = ex.promotion_decision(logged, feedback, as_of, production="production",
                                     candidate="candidate", price_in_rating=False).first()
    assert decision.c_requests >= 50
    assert decision.c_rating == pytest.approx(5.0) and decision.p_rating == pytest.approx(3.0)
    assert (decision.decision, decision.rule) == ("promote", 5)

    events = str(tmp_path / "events")
    keys = Tables(spark, sf01).object_keys()
    first = rg.apply_decision(spark, keys, decision.decision, as_of, events).collect()
    again = rg.apply_decision(spark, keys, decision.decision, as_of, events).collect()
    assert len(first) == 1 and first[0].action == "promote" and first[0].retrain_requested
    assert [tuple(r) for r in again] == [tuple(r) for r in first]
    state = rg.current_state(keys, spark.read.parquet(events))
    assert state.where((F.col("role") == "BO") & (F.col("version") == first[0].version)).count() == 1
