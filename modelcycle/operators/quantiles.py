"""Exact quantiles by selection, without holding a whole group in one buffer.

``percentile`` keeps every distinct value of a group in its aggregation
buffer.  Here an exact quantile (linear interpolation between the order
statistics at position ``q * (n - 1)``) is found in two passes:

1. Values are counted per monotone bucket (64 buckets per doubling of the
   magnitude, mirrored for negatives), a partial aggregate.  Cumulative
   bucket counts per group locate the bucket holding each wanted rank.
2. Only the rows of those buckets are read again, counted per distinct
   value, and the value at each rank is picked.

Every sort runs over bucket counts or over a range of a bucket's distinct
values, never over a group's rows, so a task stays small even where most
values of a busy group lie close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .joins import join_stats
from .ranking import totals_before

BUCKETS_PER_OCTAVE = 64
_OFFSET = 1_000_000


def value_bucket(v: Column) -> Column:
    """A monotone bucket key: equal keys hold values within a factor of 2^(1/64)."""
    mag = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_OCTAVE) + _OFFSET
    return (F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0))).cast("long")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs) -> DataFrame:
    """``keys..., q, value`` for each group and each q in ``qs``; NULL values are ignored.

    Groups without values have no rows.
    """
    v = F.col(value)
    base = df.where(v.isNotNull() & ~F.isnan(v)).select(*keys, v.cast("double").alias("_v"))
    base = base.withColumn("_b", value_bucket(F.col("_v")))

    counts = base.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_b")
    cum = counts.withColumn("_start", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))
                            - F.col("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"))

    targets = totals.select(*keys, "_total", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    pos = F.col("q") * (F.col("_total") - 1)
    targets = targets.select(*keys, "q", F.floor(pos).cast("long").alias("_lo"),
                             F.ceil(pos).cast("long").alias("_hi"),
                             (pos - F.floor(pos)).alias("_frac"))
    ranks = (targets.select(*keys, "q", F.col("_lo").alias("_r"), F.lit("lo").alias("_side"))
             .unionByName(targets.select(*keys, "q", F.col("_hi").alias("_r"), F.lit("hi").alias("_side"))))

    # Pass 1: the bucket holding each rank (the last bucket starting at or before it).
    marks = (cum.select(*keys, F.col("_start").alias("_at"), F.lit(0).alias("_kind"), "_b",
                        F.col("_start").alias("_bstart"), F.lit(None).cast("double").alias("q"),
                        F.lit(None).cast("long").alias("_r"), F.lit(None).cast("string").alias("_side"))
             .unionByName(ranks.select(*keys, F.col("_r").alias("_at"), F.lit(1).alias("_kind"),
                                       F.lit(None).cast("long").alias("_b"),
                                       F.lit(None).cast("long").alias("_bstart"), "q", "_r", "_side")))
    w2 = (Window.partitionBy(*keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    bucket = F.when(F.col("_kind") == 0, F.struct("_b", "_bstart"))
    located = (marks.withColumn("_hit", F.last(bucket, ignorenulls=True).over(w2))
               .where(F.col("_kind") == 1)
               .select(*keys, "q", "_side", F.col("_hit._b").alias("_b"),
                       (F.col("_r") - F.col("_hit._bstart")).alias("_rin")))

    # Pass 2: distinct values of the wanted buckets only.
    wanted = located.select(*keys, "_b").distinct()
    rows = base.join(wanted, [*keys, "_b"], "left_semi")
    vals = rows.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_n"))
    vals = totals_before(vals, [*keys, "_b"], ["_v"], "_n", "_start")
    places = located.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate([*keys, "_b"])], "q", "_side", "_rin")
    holds = (F.col("_start") <= F.col("_rin")) & (F.col("_rin") < F.col("_start") + F.col("_n"))
    for i, k in enumerate([*keys, "_b"]):
        holds = holds & (F.col(k) == F.col(f"_k{i}"))
    picked = join_stats(vals, places, holds, "inner").select(*keys, "q", "_side", F.col("_v").alias("_val"))
    sides = picked.groupBy(*keys, "q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_val"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_val"))).alias("_vhi"))
    out = sides.join(targets.select(*keys, "q", "_frac"), [*keys, "q"])
    return out.select(*keys, "q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
                      .alias(value))


def quantile_columns(df: DataFrame, keys: list[str], value: str, qs, names) -> DataFrame:
    """One row per group with a column per quantile (``names`` in the order of ``qs``)."""
    long = exact_quantiles(df, keys, value, qs)
    aggs = [F.max(F.when(F.col("q") == float(q), F.col(value))).alias(n) for q, n in zip(qs, names)]
    return long.groupBy(*keys).agg(*aggs)
