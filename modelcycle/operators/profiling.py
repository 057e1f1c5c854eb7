"""Dataset profile and content fingerprint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile(df: DataFrame) -> DataFrame:
    """Per column, in schema order: type, row count and missing values (NULL, or NaN for floats)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    agg = df.agg(*aggs)
    cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_m{i}").alias("missing"))
                     for i, f in enumerate(df.schema.fields)])
    return agg.select(F.inline(cols), F.col("_rows").alias("rows")).select(
        "position", "column_name", "data_type", "rows", "missing")


def row_encoding(df: DataFrame):
    """Text of a row that no other row has: each value follows its length, and NULL has none."""
    text = [F.col(f"`{c}`").cast("string") for c in df.columns]
    return F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def fingerprint(df: DataFrame) -> DataFrame:
    """``rows`` and a 32-hex fingerprint of the multiset of rows.

    Each row hashes (MD5 of its encoding) into two 60-bit numbers; their
    exact sums as ``decimal(38,0)`` do not depend on order or partitioning
    and change when a row is changed, added, removed or repeated.  The
    fingerprint is the MD5 of the count and both sums.
    """
    h = F.md5(row_encoding(df))
    hi = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(hi).alias("_a"), F.sum(lo).alias("_b"))
    text = F.concat_ws(":", F.col("rows").cast("string"), F.coalesce(F.col("_a").cast("string"), F.lit("0")),
                       F.coalesce(F.col("_b").cast("string"), F.lit("0")))
    return agg.select("rows", F.md5(text).alias("fingerprint"))
