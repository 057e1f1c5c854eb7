"""Listing jobs: parsing, the outlier filters, rare locations and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as cl
from ..operators import versions as vs
from ..session import data_work_dir, materialize
from ..sources.csvio import read_listing_csv, write_csv
from ..sources.tables import Tables

RAW_KEY_PATTERN = r"^data/raw/train_V([0-9]+)\.csv$"


def latest_source_key(raw: DataFrame) -> str | None:
    """The ``data/raw/train_V{n}.csv`` key with the highest n among the listing lines.

    A one-row aggregate over the ``source_key`` column; the key is then used
    as a literal so the version filter reaches the Parquet scan.
    """
    n = vs.version_in("source_key", RAW_KEY_PATTERN)
    row = (raw.select("source_key", n.alias("n")).where(F.col("n").isNotNull())
           .agg(F.max_by("source_key", "n").alias("k")).first())
    return row.k if row else None


def version_number(source_key: str | None) -> int | None:
    import re
    m = re.search(r"train_V([0-9]+)\.csv", source_key or "")
    return int(m.group(1)) if m else None


def listing_version(spark: SparkSession, data_dir: str, source_key: str | None = None) -> DataFrame:
    """The raw listing lines of one version (default: the newest raw version)."""
    raw = Tables(spark, data_dir).raw_listings()
    key = source_key or latest_source_key(raw)
    return raw.where(F.col("source_key") == F.lit(key))


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedrooms and built-up area parsed from every raw listing line."""
    raw = Tables(spark, data_dir).raw_listings()
    return cl.parse_fields(raw).select("listing_id", "size", "total_sqft", "bhk", "area")


def location_price_outliers(spark: SparkSession, data_dir: str, source_key: str | None = None) -> DataFrame:
    """Each priced line with its location's mean and sd of unit price and whether it is kept."""
    rows = cl.priced_rows(listing_version(spark, data_dir, source_key))
    return cl.location_sigma_flags(rows).select(
        "listing_id", "location", "bhk", "ppsf", "loc_mean", "loc_sd", "z", "kept")


def bedroom_tier_outliers(spark: SparkSession, data_dir: str, source_key: str | None = None) -> DataFrame:
    """Each line kept by the location filter, flagged against the next-smaller bedroom tier."""
    rows = cl.kept_by_sigma(listing_version(spark, data_dir, source_key))
    return cl.lower_tier_flags(rows).select(
        "listing_id", "location", "bhk", "ppsf", "lower_mean", "lower_count", "dropped")


def rare_location_bucket(spark: SparkSession, data_dir: str, source_key: str | None = None) -> DataFrame:
    """Which stripped locations keep their name and which fold into 'other'."""
    rows = cl.kept_by_tier(listing_version(spark, data_dir, source_key))
    return cl.rare_location_buckets(rows)


def clean_listings(spark: SparkSession, data_dir: str, source_key: str | None = None,
                   output_path: str | None = None) -> DataFrame:
    """One version of the raw listings cleaned into the five model columns.

    The result also replaces the CSV at ``output_path``, by default one named
    like the raw file in the shared work folder.
    """
    key = source_key or latest_source_key(Tables(spark, data_dir).raw_listings())
    out = materialize(cl.clean(listing_version(spark, data_dir, key)).select(
        "location", "total_sqft", "bath", "price", "bhk"))
    name = (key or "listings.csv").rpartition("/")[2]
    write_csv(out, output_path or data_work_dir(spark, data_dir, "clean", name))
    return out


def preprocess_csv_files(spark: SparkSession, files: str | list[str], output_dir: str) -> DataFrame:
    """Raw listing files cleaned straight from CSV, each on its own, as a training run begins.

    ``files`` are the paths of one or more CSV files or folders of them.  Every
    file replaces the cleaned CSV of its name below ``output_dir``.  Returns the
    cleaned lines with the ``source_key`` of their file.
    """
    raw = read_listing_csv(spark, files)
    out = materialize(cl.clean(raw, by=["source_key"]))
    for row in raw.select("source_key").distinct().collect():  # a file without any clean line has an output, too
        name = row.source_key.rpartition("/")[2]
        write_csv(out.where(F.col("source_key") == row.source_key).drop("source_key"), f"{output_dir.rstrip('/')}/{name}")
    return out


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each cleaning step drops from every raw listing file."""
    return cl.step_report(Tables(spark, data_dir).raw_listings(), by="source_key")


def latest_dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest training file in the storage key listing."""
    return vs.latest_dataset_version(Tables(spark, data_dir).object_keys())


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and next version and serving label per model role."""
    return vs.model_versions(Tables(spark, data_dir).object_keys())


_BHK_SQL = ("CASE WHEN regexp_full_match(split_part(size, ' ', 1), '[+-]?[0-9]+') "
            "THEN TRY_CAST(split_part(size, ' ', 1) AS INTEGER) END")
_PLAIN = "'[+-]?[0-9]+([.][0-9]+)?'"
_AREA_SQL = f"""CASE
  WHEN len(string_split(total_sqft, '-')) = 2
       AND regexp_full_match(trim(string_split(total_sqft, '-')[1]), {_PLAIN})
       AND regexp_full_match(trim(string_split(total_sqft, '-')[2]), {_PLAIN})
  THEN (CAST(trim(string_split(total_sqft, '-')[1]) AS DOUBLE)
        + CAST(trim(string_split(total_sqft, '-')[2]) AS DOUBLE)) / 2
  WHEN regexp_full_match(trim(total_sqft), {_PLAIN}) THEN CAST(trim(total_sqft) AS DOUBLE) END"""

PARSE_LISTING_FIELDS_SQL = f"""
SELECT listing_id, size, total_sqft, {_BHK_SQL} AS bhk, {_AREA_SQL} AS area FROM raw_listings
"""

_VERSION_SQL = r"""(SELECT max_by(source_key, TRY_CAST(regexp_extract(source_key,
    '^data/raw/train_V([0-9]+)\.csv$', 1) AS INTEGER)) FROM raw_listings
    WHERE regexp_matches(source_key, '^data/raw/train_V([0-9]+)\.csv$'))"""

_PRICED_SQL = f"""
SELECT *, price * 100000.0 / area AS ppsf FROM (
  SELECT *, {_BHK_SQL} AS bhk, {_AREA_SQL} AS area FROM raw_listings
  WHERE source_key = {_VERSION_SQL}
    AND listing_id IS NOT NULL AND area_type IS NOT NULL AND availability IS NOT NULL
    AND location IS NOT NULL AND size IS NOT NULL AND society IS NOT NULL
    AND total_sqft IS NOT NULL AND bath IS NOT NULL AND NOT isnan(bath)
    AND balcony IS NOT NULL AND NOT isnan(balcony) AND price IS NOT NULL AND NOT isnan(price)
    AND source_key IS NOT NULL)
WHERE bhk IS NOT NULL AND area IS NOT NULL AND area <> 0 AND bhk >= 2
"""

LOCATION_PRICE_OUTLIERS_SQL = f"""
WITH pr AS ({_PRICED_SQL}),
ls AS (SELECT location, avg(ppsf) AS loc_mean, stddev_pop(ppsf) AS loc_sd FROM pr GROUP BY location),
lo AS (SELECT pr.listing_id, pr.location, pr.bhk, pr.ppsf, ls.loc_mean, ls.loc_sd,
              CASE WHEN ls.loc_sd <> 0 THEN (pr.ppsf - ls.loc_mean) / ls.loc_sd END AS z
       FROM pr JOIN ls USING (location))
SELECT *, coalesce(round(z, 9) > -1 AND round(z, 9) <= 1, false) AS kept FROM lo
"""

BEDROOM_TIER_OUTLIERS_SQL = f"""
WITH pr AS ({_PRICED_SQL}),
ls AS (SELECT location, avg(ppsf) AS m, stddev_pop(ppsf) AS sd FROM pr GROUP BY location),
k1 AS (SELECT pr.* FROM pr JOIN ls USING (location)
       WHERE ls.sd <> 0 AND round((pr.ppsf - ls.m) / ls.sd, 9) > -1
             AND round((pr.ppsf - ls.m) / ls.sd, 9) <= 1),
t AS (SELECT location, bhk, avg(ppsf) AS tm, count(*) AS tc FROM k1 GROUP BY location, bhk)
SELECT k1.listing_id, k1.location, k1.bhk, k1.ppsf,
       CASE WHEN t.tc > 5 THEN t.tm END AS lower_mean, t.tc AS lower_count,
       coalesce(k1.ppsf < CASE WHEN t.tc > 5 THEN t.tm END, false) AS dropped
FROM k1 LEFT JOIN t ON t.location = k1.location AND k1.bhk = t.bhk + 1
"""

_KEPT_BY_TIER_SQL = f"""
WITH pr AS ({_PRICED_SQL}),
ls AS (SELECT location, avg(ppsf) AS m, stddev_pop(ppsf) AS sd FROM pr GROUP BY location),
k1 AS (SELECT pr.* FROM pr JOIN ls USING (location)
       WHERE ls.sd <> 0 AND round((pr.ppsf - ls.m) / ls.sd, 9) > -1
             AND round((pr.ppsf - ls.m) / ls.sd, 9) <= 1),
t AS (SELECT location, bhk, avg(ppsf) AS tm, count(*) AS tc FROM k1 GROUP BY location, bhk)
SELECT k1.listing_id, regexp_replace(k1.location, '^\\s+|\\s+$', '', 'g') AS location,
       k1.area, k1.bath, k1.price, k1.bhk
FROM k1 LEFT JOIN t ON t.location = k1.location AND k1.bhk = t.bhk + 1
WHERE NOT coalesce(k1.ppsf < CASE WHEN t.tc > 5 THEN t.tm END, false)
"""

RARE_LOCATION_BUCKET_SQL = f"""
SELECT location, count(*) AS rows, CASE WHEN count(*) <= 10 THEN 'other' ELSE location END AS bucket
FROM ({_KEPT_BY_TIER_SQL}) GROUP BY location
"""

CLEAN_LISTINGS_SQL = f"""
WITH s AS ({_KEPT_BY_TIER_SQL}), c AS (SELECT location, count(*) AS n FROM s GROUP BY location)
SELECT CASE WHEN c.n <= 10 THEN 'other' ELSE s.location END AS location, s.area AS total_sqft,
       s.bath, s.price, s.bhk
FROM s JOIN c USING (location)
"""

LATEST_DATASET_VERSION_SQL = r"""
WITH c AS (SELECT key, TRY_CAST(regexp_extract(key, 'train_V([0-9]+)\.csv', 1) AS INTEGER) AS version,
                  CASE WHEN starts_with(key, 'data/raw/') THEN 'raw'
                       WHEN starts_with(key, 'data/processed/') THEN 'processed' END AS tier
           FROM object_keys),
b AS (SELECT version, key, tier FROM c WHERE tier IS NOT NULL AND version >= 1
      ORDER BY tier <> 'raw', version DESC, key LIMIT 1)
SELECT * FROM b
UNION ALL SELECT 1, 'data/raw/train_V1.csv', 'raw' WHERE NOT EXISTS (SELECT 1 FROM b)
"""

MODEL_VERSIONS_SQL = r"""
WITH r AS (SELECT * FROM (VALUES ('BO'), ('CO')) t(role)),
v AS (SELECT r.role, max(TRY_CAST(regexp_extract(k.key, 'price_check_' || r.role || '([0-9]+)', 1) AS INTEGER))
                 FILTER (WHERE TRY_CAST(regexp_extract(k.key, 'price_check_' || r.role || '([0-9]+)', 1) AS INTEGER) >= 1) AS n
      FROM r, object_keys k GROUP BY r.role)
SELECT r.role, coalesce(v.n, 1) AS latest_version, coalesce(v.n, 1) + 1 AS next_version,
       v.n IS NOT NULL AS "exists",
       'models/price_check_' || r.role || CAST(coalesce(v.n, 1) AS VARCHAR) || '/' AS label
FROM r LEFT JOIN v USING (role)
"""

CLEAN_WITH_ID_SQL = f"""
WITH s AS ({_KEPT_BY_TIER_SQL}), c AS (SELECT location, count(*) AS n FROM s GROUP BY location)
SELECT s.listing_id, CASE WHEN c.n <= 10 THEN 'other' ELSE s.location END AS location,
       s.area AS total_sqft, s.bath, s.price, s.bhk
FROM s JOIN c USING (location)
"""
