"""Running totals in a global order, without sorting a whole group in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .joins import join_stats


def totals_before(rows: DataFrame, keys: list[str], order: list[str], weight: str | None = None,
                  name: str = "before") -> DataFrame:
    """Add the sum of ``weight`` (or the number) of the rows that come earlier within the same ``keys``.

    Rows are dealt by ranges of ``(keys, order)``, so that a busy group is cut
    into many pieces; each piece is sorted on its own and then shifted by
    the total of the pieces before it.  ``order`` should tell all rows of a
    group apart.  NULL is a key like any other.
    """
    amount = F.lit(1) if weight is None else F.col(weight)
    placed = materialize(rows.repartitionByRange(*keys, *order).withColumn("_piece", F.spark_partition_id()))
    pieces = placed.groupBy(*keys, "_piece").agg(F.sum(amount).alias("_amount"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_piece").alias("_at"),
                           F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_piece") == F.col("_at"))
    return (join_stats(summed, shifts, same, "inner").withColumn(name, (F.col(name) + F.col("_shift")).cast("bigint"))
            .drop("_piece", "_at", "_shift", *[f"_{k}" for k in keys]))
