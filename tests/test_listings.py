"""Listing parsing and cleaning: check SQL and literal boundary cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from modelcycle.operators import cleaning as cl
from modelcycle.operators import versions as vs
from modelcycle.plans import listings as jobs
from modelcycle.sources.tables import SCHEMAS

from .oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.parse_listing_fields, jobs.PARSE_LISTING_FIELDS_SQL),
    (jobs.location_price_outliers, jobs.LOCATION_PRICE_OUTLIERS_SQL),
    (jobs.bedroom_tier_outliers, jobs.BEDROOM_TIER_OUTLIERS_SQL),
    (jobs.rare_location_bucket, jobs.RARE_LOCATION_BUCKET_SQL),
    (jobs.clean_listings, jobs.CLEAN_LISTINGS_SQL),
    (jobs.latest_dataset_version, jobs.LATEST_DATASET_VERSION_SQL),
    (jobs.model_versions, jobs.MODEL_VERSIONS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_check_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_later_steps_do_not_read_the_listings_again(spark, sf001):
    raw = jobs.listing_version(spark, sf001)
    assert raw.inputFiles() and not cl.clean(raw).inputFiles()


@pytest.mark.parametrize("text, expected", [
    ("2100 - 2850", 2475.0), ("1200", 1200.0), ("34.46Sq. Meter", None), ("1-2-3", None),
    ("1-", None), ("1200d", None), ("nan", None), ("1e3", None), ("-5", -5.0), (None, None),
    ("1200 - 1400 - 1600", None), ("0.022Acres", None),
])
def test_area_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "total_sqft string")
    assert df.select(cl.range_midpoint("total_sqft").alias("a")).first().a == expected


@pytest.mark.parametrize("size, expected", [
    ("2 BHK", 2), ("3 Bedroom", 3), ("1 RK", 1), ("4BHK", None), ("Studio", None), (None, None),
])
def test_bedroom_parsing(spark, size, expected):
    df = spark.createDataFrame([(size,)], "size string")
    assert df.select(cl.leading_int("size").alias("b")).first().b == expected


def _raw(spark, rows):
    """Listing lines from (location, size, total_sqft, price) tuples; other columns filled."""
    full = [(i + 1, "Plot", "Ready", loc, size, "S", sqft, 2.0, 1.0, price, "data/raw/train_V1.csv")
            for i, (loc, size, sqft, price) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["raw_listings"])


def test_incomplete_row_dropped_even_for_unused_column(spark):
    df = _raw(spark, [("A", "2 BHK", "1000", 50.0)]).withColumn("society", F.lit(None).cast("string"))
    assert cl.complete_rows(df).count() == 0
    nan = _raw(spark, [("A", "2 BHK", "1000", 50.0)]).withColumn("balcony", F.lit(float("nan")))
    assert cl.complete_rows(nan).count() == 0


def test_sigma_filter_small_groups(spark):
    rows = [("one", "2 BHK", "1000", 50.0),
            ("same", "2 BHK", "1000", 50.0), ("same", "2 BHK", "1000", 50.0),
            ("pair", "2 BHK", "1000", 50.0), ("pair", "2 BHK", "1000", 70.0)]
    flags = cl.location_sigma_flags(cl.priced_rows(_raw(spark, rows)))
    got = sorted((r.location, r.ppsf, r.kept) for r in flags.collect())
    assert got == [("one", 5000.0, False), ("pair", 5000.0, False), ("pair", 7000.0, True),
                   ("same", 5000.0, False), ("same", 5000.0, False)]


def _tier_rows(n_lower, lower_price, upper_price):
    rows = [("L", "2 BHK", "1000", lower_price)] * n_lower
    return rows + [("L", "3 BHK", "1000", upper_price)]


@pytest.mark.parametrize("n_lower, upper, dropped", [
    (5, 10.0, False),    # a tier of 5 rows is no reference
    (6, 10.0, True),     # 6 rows: strictly below its mean is dropped
    (6, 50.0, False),    # equal to the lower mean is kept
])
def test_lower_tier_rule(spark, n_lower, upper, dropped):
    df = cl.priced_rows(_raw(spark, _tier_rows(n_lower, 50.0, upper)))
    flags = {r.bhk: r.dropped for r in cl.lower_tier_flags(df).collect()}
    assert flags[3] is dropped


def test_missing_middle_tier_drops_nothing(spark):
    rows = [("L", "2 BHK", "1000", 50.0)] * 6 + [("L", "4 BHK", "1000", 10.0)]
    flags = cl.lower_tier_flags(cl.priced_rows(_raw(spark, rows))).where("bhk = 4").first()
    assert flags.lower_mean is None and flags.dropped is False


def test_rare_locations_counted_after_stripping(spark):
    names = [" A"] * 5 + ["A\t"] * 5 + ["A"] + ["b"] * 10
    df = spark.createDataFrame([(n,) for n in names], "location string")
    got = {r.location: (r.rows, r.bucket) for r in cl.rare_location_buckets(df).collect()}
    assert got == {"A": (11, "A"), "b": (10, "other")}


def test_dataset_version_rules(spark):
    keys = spark.createDataFrame([(k,) for k in [
        "data/raw/train_V9.csv", "data/raw/train_V10.csv", "data/processed/train_V12.csv",
        "data/raw/train_V0.csv", "data/raw/train_v11.csv", "data/raw/train_Vx.csv"]], "key string")
    row = vs.latest_dataset_version(keys).first()
    assert (row.version, row.key, row.tier) == (10, "data/raw/train_V10.csv", "raw")
    proc = spark.createDataFrame([("data/processed/train_V5.csv",)], "key string")
    assert vs.latest_dataset_version(proc).first().version == 5
    empty = spark.createDataFrame([("models/x",)], "key string")
    assert tuple(vs.latest_dataset_version(empty).first()) == (1, "data/raw/train_V1.csv", "raw")


def test_model_versions_cases(spark):
    keys = spark.createDataFrame([(k,) for k in [
        "models/price_check_BO1/m", "models/price_check_BO3/m", "models/price_check_BO2/m",
        "models/price_check_BO0/m", "models/price_check_bo7/m"]], "key string")
    got = {r.role: r for r in vs.model_versions(keys).collect()}
    assert (got["BO"].latest_version, got["BO"].next_version, got["BO"].exists) == (3, 4, True)
    assert (got["CO"].latest_version, got["CO"].next_version, got["CO"].exists) == (1, 2, False)
    assert got["BO"].label == "models/price_check_BO3/"
