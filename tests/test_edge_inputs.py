"""Inputs at the edges of what the jobs accept, with expected values written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from modelcycle.functions.numeric import round_half_away
from modelcycle.operators.drift import parsed_features
from modelcycle.operators.features import as_array, fit_encoder
from modelcycle.operators.logs import backfill_from_mirror, recent_records
from modelcycle.operators.training import Setting, fit
from modelcycle.plans.logs import land, land_backfilled
from modelcycle.sources.mirror import prediction_records

# Made-up lines: only the first two are one JSON object each.
LINES = ['{"variant":"a"}', '{"variant":"b","sqft":NaN}', '{"variant":"c"}{"variant":"d"}', '{"variant":"e"} junk }',
         "{'variant':'f'}", '{"variant":"g"', '{"variant":"h"},{"variant":"i"}', "", None]


def test_only_single_json_objects_are_records(spark):
    lines = spark.createDataFrame([("m/predictions.jsonl", i, x) for i, x in enumerate(LINES)], "file string, line_no long, line string")
    records, malformed = prediction_records(lines)
    assert sorted(r.variant for r in records.collect()) == ["a", "b"]
    assert sorted(r.line_no for r in malformed.collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert sorted(r.line_no for r in recent_records(lines).collect()) == [0, 1]
    docs = lines.select(F.col("line_no").alias("id"), F.lit(1).alias("prediction_id"), F.current_timestamp().alias("ts"), F.col("line").alias("features"))
    assert sorted(r.id for r in parsed_features(docs).where("parsed").collect()) == [0, 1]


@pytest.mark.parametrize("value, rounded", [(1e20, 1e20), (-2.675, -2.68), (0.125, 0.13), (-0.125, -0.13), (1.7e308, 1.7e308), (0.0, 0.0)])
def test_rounding_takes_any_finite_number(spark, value, rounded):
    assert spark.createDataFrame([(value,)], "x double").select(round_half_away("x")).first()[0] == pytest.approx(rounded, rel=1e-15)


def test_listings_without_a_named_location_have_three_features(spark):
    rows = spark.createDataFrame([("other", 1000.0, 2.0, 3.0)], "location string, total_sqft double, bath double, bhk double")
    assert as_array(fit_encoder(rows).transform(rows)).first().features == [1000.0, 2.0, 3.0]


def test_two_exports_keep_every_prediction_and_add_a_mirror_record_once(spark, tmp_path):
    day = dt.datetime(2026, 11, 1)
    schema = ("id long, ts timestamp, variant string, location string, sqft double, bhk int, bath int, prediction double, "
              "prediction_time_ms double, session_id string, user_ip string")
    row = lambda i, session, ts=day: (i, ts, "v", "x", 1.0, 1, 1, 1.0, None, session, None)
    lines = spark.createDataFrame([("m/predictions.jsonl", 1, '{"ts":"2026-11-01 10:00:00","variant":"v","session_id":"lost","db_error":"down"}'),
                                   ("m/predictions.jsonl", 2, '{"variant":"v","session_id":"timeless","db_error":"down"}')],
                                  "file string, line_no long, line string")
    path, sizes = str(tmp_path / "log"), []
    exports = [row(1, "a"), row(2, None), row(9, "no time", None)]
    for export in (exports, [*exports, row(10, "late"), row(11, "later")]) * 2:  # the later rows take the ids of backfilled ones
        merged = backfill_from_mirror(spark.createDataFrame(export, schema), lines).withColumn("date", F.to_date("ts"))
        land(merged.where("not backfilled").drop("backfilled"), path)
        land_backfilled(merged.where("backfilled").drop("backfilled"), path)
        rows = spark.read.parquet(path).collect()
        assert len({r.id for r in rows}) == len(rows)
        sizes.append(len(rows))
    assert sizes == [5, 7, 7, 7]
    ids = {r.session_id: r.id for r in rows}
    assert set(ids) == {"a", None, "no time", "lost", "timeless", "late", "later"} and (ids["late"], ids["later"]) == (10, 11)


@pytest.mark.parametrize("unused", [0, 5_000])
def test_linear_fit_takes_the_least_coefficients_and_wide_inputs(spark, unused):
    # Every row has one of two places, so the indicators sum to 1 and many solutions fit equally well.
    rows = [(x, place, 3.0 * x + (10.0 if place else -10.0)) for x in (1.0, 2.0, 5.0) for place in (0, 1)]
    width = 3 + unused
    data = spark.createDataFrame([(Vectors.sparse(width, {0: x, 1 + place: 1.0}), y) for x, place, y in rows], ["features", "price"])
    model = fit(Setting("linear"), data)
    assert list(model.coefficients)[:3] == pytest.approx([3.0, -10.0, 10.0], abs=1e-4)
    assert model.intercept == pytest.approx(0.0, abs=1e-4) and not any(list(model.coefficients)[3:])
