"""Jobs in one session while the tables they read change, and values that are hard to tell apart or to add up."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from modelcycle.operators import experiments as ex
from modelcycle.operators.profiling import fingerprint
from modelcycle.plans import listings, training

from .oracle import assert_same


@pytest.fixture
def changing_dir(tmp_path, sf001):
    """A folder of tables, and a function that puts one of two halves of the listings there."""
    os.symlink(os.path.join(sf001, "object_keys.parquet"), tmp_path / "object_keys.parquet")
    source, target = os.path.join(sf001, "raw_listings.parquet"), tmp_path / "raw_listings.parquet"

    def put(half: int) -> None:
        duckdb.sql(f"copy (from '{source}' where listing_id % 4 <> {half}) to '{target}' (format parquet)")

    return str(tmp_path), put


def test_cleaning_follows_the_table(spark, changing_dir):
    data_dir, put = changing_dir
    for half in (0, 1, 0):
        put(half)
        assert_same(listings.clean_listings(spark, data_dir), data_dir, listings.CLEAN_LISTINGS_SQL)


def test_saved_model_follows_the_table(spark, changing_dir, monkeypatch):
    monkeypatch.setattr(training, "run_search", lambda p, search=training.run_search: search(p, training.tr.SEARCH_GRID[:2]))
    data_dir, put = changing_dir
    for half in (0, 1, 0):
        put(half)
        trip = training.model_round_trip(spark, data_dir).first()
        assert trip.rows > 0 and trip.differing == 0


def test_values_with_separators_change_the_fingerprint(spark):
    of = lambda *row: fingerprint(spark.createDataFrame([row], "a string, b string")).first().fingerprint
    rows = [("x\u001fvy", "z"), ("x", "y\u001fvz"), ("1:a", ""), ("", "1:a"), ("-", None), (None, "-"), (None, None), ("", "")]
    assert len({of(*row) for row in rows}) == len(rows)


@pytest.mark.parametrize("price", [float("nan"), float("inf"), 1e27, -1e300, 1e12, 42.0])
def test_replay_takes_any_reported_price(spark, price):
    day = dt.datetime(2026, 11, 10)
    at = lambda hours: day + dt.timedelta(hours=hours)
    preds = spark.createDataFrame([(i, at(i / 10), "m_CO2" if i % 2 else "m_BO1", 50.0) for i in range(240)],
                                  "id long, ts timestamp, variant string, prediction double")
    feedback = [(i, i, "rating", float(i % 5 + 1), at(i / 10 + 1)) for i in range(100)]
    feedback += [(100 + i, i, "actual_price", 40.0, at(i / 10 + 1)) for i in range(40)] + [(999, 3, "actual_price", price, at(8.5))]
    feedback = spark.createDataFrame(feedback, "id long, prediction_id long, feedback_type string, feedback_value double, feedback_ts timestamp")
    hours = [at(h) for h in (8, 12, 20, 24 * 7 + 1)]
    replay = {r.as_of: r for r in ex.decision_replay(preds, feedback, hours[0], hours[-1]).collect()}
    for hour in hours[:-1]:
        single = ex.promotion_decision(preds, feedback, hour).withColumn("as_of", F.lit(hour)).first()
        got = replay[hour]
        assert (got.decision, got.rule) == (single.decision, single.rule)
        assert got.c_rating == pytest.approx(single.c_rating, rel=1e-9, nan_ok=True)
