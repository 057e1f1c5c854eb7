"""Cleaning raw listings into the five model columns.

The steps run in a fixed order, and the order matters: the two outlier
filters group by the exact location text, before names are stripped.

Group statistics (per location, per location and bedroom tier) are computed
with ``groupBy`` (partial aggregation in every task) and joined back with
:func:`~modelcycle.operators.joins.join_stats`: a statistics table within a
checked row count is broadcast, so the listing rows are never shuffled.  A
window over the location would instead sort a busy location in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.numeric import round_half_away
from ..functions.text import leading_int, range_midpoint, strip_ws
from ..session import materialize
from .joins import join_stats

# A stripped location with this many rows or fewer folds into OTHER.
RARE_LOCATION_MAX_ROWS = 10
# The lower bedroom tier is a reference only with more rows than this.
TIER_MIN_ROWS = 5
OTHER = "other"


def parse_fields(raw: DataFrame) -> DataFrame:
    """Add ``bhk`` (bedrooms) and ``area`` (square feet) parsed from the text fields."""
    return raw.withColumn("bhk", leading_int("size")).withColumn("area", range_midpoint("total_sqft"))


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete_rows(raw: DataFrame) -> DataFrame:
    """Rows with a value (not NULL, not NaN) in every column, even unused ones."""
    any_missing = reduce(lambda a, b: a | b, [_missing(raw, c) for c in raw.columns])
    return raw.where(~any_missing)


def priced_rows(raw: DataFrame, min_bhk: int = 2) -> DataFrame:
    """Complete rows with a parsed bedroom count and area, a unit price and ``bhk >= min_bhk``.

    ``ppsf = price * 100000 / area`` (price is in lakhs); zero areas are dropped.
    """
    parsed = parse_fields(complete_rows(raw))
    ok = F.col("bhk").isNotNull() & F.col("area").isNotNull() & (F.col("area") != 0)
    return (parsed.where(ok)
            .withColumn("ppsf", F.col("price") * F.lit(100000.0) / F.col("area"))
            .where(F.col("bhk") >= min_bhk))


def _matches(rows: DataFrame, stats: DataFrame, **columns: str) -> Column:
    """Whether the statistics' columns (the names) equal the rows' columns (the values); NULL equals NULL."""
    return reduce(and_, [rows[theirs].eqNullSafe(stats[name]) for name, theirs in columns.items()])


def _group(by: Sequence[str]) -> tuple[list[Column], dict[str, str]]:
    """The columns that keep files apart in a statistics table, and how they match the rows' columns."""
    return [F.col(c).alias(f"_by_{c}") for c in by], {f"_by_{c}": c for c in by}


def location_sigma_flags(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag rows within one population standard deviation of their location's mean.

    Rows that differ in a column of ``by`` share no statistics.

    ``kept`` when ``-1 < round(z, 9) <= 1``; the rounding settles rows that
    sit on a bound up to floating-point noise (in a two-row group the lower
    row goes and the higher stays).  Single-row and constant groups have no
    z and keep nothing.
    """
    groups, same = _group(by)
    stats = rows.groupBy(F.col("location").alias("_loc"), *groups).agg(
        F.avg("ppsf").alias("loc_mean"), F.stddev_pop("ppsf").alias("loc_sd"))
    z = F.when(F.col("loc_sd") != 0, (F.col("ppsf") - F.col("loc_mean")) / F.col("loc_sd"))
    rz = round_half_away(F.col("z"), 9)
    return (join_stats(rows, stats, _matches(rows, stats, _loc="location", **same))
            .drop("_loc", *same)
            .withColumn("z", z)
            .withColumn("kept", F.coalesce((rz > -1) & (rz <= 1), F.lit(False))))


def lower_tier_flags(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag rows priced below the mean of the next-smaller bedroom tier of their location.

    Tier statistics are taken once, before any row is dropped.  The tier
    ``bhk - 1`` is a reference only with more than ``TIER_MIN_ROWS`` rows; a
    missing tier does not fall back to ``bhk - 2``.
    """
    groups, same = _group(by)
    tiers = rows.groupBy("location", "bhk", *groups).agg(F.avg("ppsf").alias("_tier_mean"),
                                                         F.count(F.lit(1)).alias("lower_count"))
    lower = tiers.select(F.col("location").alias("_loc"), (F.col("bhk") + 1).alias("_bhk"), *same,
                         F.when(F.col("lower_count") > TIER_MIN_ROWS, F.col("_tier_mean"))
                         .alias("lower_mean"), "lower_count")
    return (join_stats(rows, lower, _matches(rows, lower, _loc="location", _bhk="bhk", **same)).drop("_loc", "_bhk", *same)
            .withColumn("dropped", F.coalesce(F.col("ppsf") < F.col("lower_mean"), F.lit(False))))


def rare_location_buckets(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per stripped location: its row count and the name it keeps (or ``other``)."""
    counts = rows.groupBy(*by, strip_ws("location").alias("location")).agg(
        F.count(F.lit(1)).alias("rows"))
    bucket = F.when(F.col("rows") <= RARE_LOCATION_MAX_ROWS, F.lit(OTHER)).otherwise(F.col("location"))
    return counts.select(*by, "location", "rows", bucket.alias("bucket"))


def kept_by_sigma(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The priced rows that the location filter keeps, with the columns that later steps need.

    Their text is parsed once and written out, as every later step reads the rows again.
    """
    names = [c for c in ("listing_id", "location", "bath", "price") if c in raw.columns and c not in by]
    rows = materialize(priced_rows(raw).select(*by, *names, "bhk", "area", "ppsf"))
    return location_sigma_flags(rows, by).where("kept").drop("loc_mean", "loc_sd", "z", "kept")


def kept_by_tier(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return lower_tier_flags(kept_by_sigma(raw, by), by).where(~F.col("dropped")).drop(
        "lower_mean", "lower_count", "dropped")


def clean(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The cleaned listings: ``listing_id, location, total_sqft, bath, price, bhk``.

    ``raw`` should hold one version of the listings, or several that a column
    of ``by`` tells apart; each is then cleaned on its own, and the columns of
    ``by`` come first.  Repeated lines all count.  Lines without a
    ``listing_id`` column have none in the result.
    """
    rows = kept_by_tier(raw, by).withColumn("location", strip_ws("location"))
    groups, same = _group(by)
    buckets = rare_location_buckets(rows, by).select(F.col("location").alias("_loc"), "bucket", *groups)
    out = join_stats(rows, buckets, _matches(rows, buckets, _loc="location", **same))
    return out.select(*by, *[c for c in ("listing_id",) if c in raw.columns], F.col("bucket").alias("location"),
                      F.col("area").alias("total_sqft"), "bath", "price", "bhk")


# What each cleaning step looks at, in order.
STEPS = ("missing", "size", "area", "bedrooms", "location_outlier", "tier_outlier")


def step_report(raw: DataFrame, by: str, min_bhk: int = 2) -> DataFrame:
    """How many lines reach each cleaning step and how many it drops, for each value of ``by``.

    A line counts as dropped at the first step that drops it.  Every value of
    ``by`` has a row for each of ``STEPS``, dropped lines or not.
    """
    parsed = parse_fields(raw)
    missing = reduce(or_, [_missing(raw, c) for c in raw.columns])
    first = (F.when(missing, 1).when(F.col("bhk").isNull(), 2)
             .when(F.col("area").isNull() | (F.col("area") == 0), 3).when(F.col("bhk") < min_bhk, 4))
    sigma = location_sigma_flags(priced_rows(raw, min_bhk), [by])
    tier = lower_tier_flags(sigma.where("kept").drop("loc_mean", "loc_sd", "z", "kept"), [by])
    none = F.lit(None).cast("int")
    dropped = (parsed.select(by, first.alias("position"), F.lit(1).alias("line"))
               .union(sigma.select(by, F.when(~F.col("kept"), 5).otherwise(none), F.lit(0)))
               .union(tier.select(by, F.when(F.col("dropped"), 6).otherwise(none), F.lit(0))))
    counts = dropped.groupBy(by).agg(F.sum("line").alias("lines"), F.array(
        *[F.count_if(F.col("position") == i + 1) for i in range(len(STEPS))]).alias("drops"))
    before = lambda i: F.col("lines") - sum([F.col("drops")[j] for j in range(i)], F.lit(0))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(step).alias("step"), before(i).alias("lines_in"),
                              F.col("drops")[i].alias("dropped"), before(i + 1).alias("kept")) for i, step in enumerate(STEPS)])
    return counts.select(by, F.inline(rows))
