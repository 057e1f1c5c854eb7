"""Dataset and model versions read from a storage key listing.

Versions live in object names: ``data/raw/train_V7.csv`` is dataset version
7, ``models/price_check_BO4/`` production model 4 and
``models/price_check_CO6/`` candidate model 6.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATASET_PATTERN = r"train_V([0-9]+)\.csv"
ROLES = (("BO", "production"), ("CO", "candidate"))


def version_in(col, pattern: str):
    """The first captured number of ``pattern`` in the text as an int, NULL when absent."""
    text = F.regexp_extract(F.col(col) if isinstance(col, str) else col, pattern, 1)
    return F.when(text != "", text.try_cast("int"))


def latest_dataset_version(keys: DataFrame) -> DataFrame:
    """Newest training file: raw keys first, then processed keys, else version 1.

    Ties in version go to the raw tier, then the smallest key.  One global
    aggregate (``min_by`` on an ordering struct) picks the winner.
    """
    v = version_in("key", DATASET_PATTERN)
    tier = (F.when(F.col("key").startswith("data/raw/"), F.lit("raw"))
            .when(F.col("key").startswith("data/processed/"), F.lit("processed")))
    cand = (keys.select("key", v.alias("version"), tier.alias("tier"))
            .where(F.col("tier").isNotNull() & (F.col("version") >= 1)))
    order = F.struct((F.col("tier") != "raw").alias("not_raw"), (-F.col("version")).alias("neg_version"),
                     F.col("key"))
    best = cand.agg(F.min_by(F.struct("version", "key", "tier"), order).alias("b"))
    fallback = F.struct(F.lit(1).alias("version"), F.lit("data/raw/train_V1.csv").alias("key"),
                        F.lit("raw").alias("tier"))
    return best.select(F.coalesce("b", fallback).alias("p")).select("p.*")


def model_versions(keys: DataFrame) -> DataFrame:
    """Per role the latest and next version and the serving label.

    A key belongs to version n of a role when it contains
    ``price_check_<role><digits>``; an empty role reports latest 1
    (``exists = false``) and next 2.
    """
    spark = keys.sparkSession
    found = []
    for role, _ in ROLES:
        found.append(keys.select(F.lit(role).alias("role"),
                                 version_in("key", f"price_check_{role}([0-9]+)").alias("n")))
    versions = found[0].unionByName(found[1]).where(F.col("n") >= 1)
    latest = versions.groupBy("role").agg(F.max("n").alias("_latest"))
    roles = spark.createDataFrame([(r,) for r, _ in ROLES], "role string")
    out = roles.join(latest, "role", "left")
    lv = F.coalesce("_latest", F.lit(1))
    return out.select("role", lv.alias("latest_version"), (lv + 1).alias("next_version"),
                      F.col("_latest").isNotNull().alias("exists"),
                      F.concat(F.lit("models/price_check_"), F.col("role"), lv.cast("string"),
                               F.lit("/")).alias("label"))


def folder_versions(keys: DataFrame, role: str) -> DataFrame:
    """Versions n of ``models/price_check_<role><n>/`` folders (exact folder names)."""
    n = version_in("key", f"^models/price_check_{role}([0-9]+)/")
    return keys.select(n.alias("version")).where(F.col("version") >= 1).distinct()
