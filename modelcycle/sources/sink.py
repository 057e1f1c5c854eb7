"""Idempotent writes to Parquet tables.

A rerun of a job with the same input must not duplicate rows, so appends are
keyed: rows whose key already exists in the target are left out.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def in_values(column: str, values: list) -> Column:
    """Whether a column has one of ``values``; a missing value is one like any other."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def gathered(df: DataFrame, partition_by) -> DataFrame:
    """The rows with those of a partition together, so that each partition is written as few files.

    Otherwise every task writes a file for every partition, and creating the
    files takes longer than all other work.  Spark divides large partitions.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_new(df: DataFrame, path: str, key_cols, partition_by=None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    ``df`` must have at most one row per key, and a key must always fall in
    the same partition (true when the partition is derived from the row, as
    a date from its timestamp).  Only the partitions ``df`` writes are read
    back for the check: their values are a short list (days, say) and
    filter the target by partition pruning.  Reading the target and
    appending to it in one job is safe: new files are committed only when
    the write job succeeds, so a failed attempt leaves nothing behind and a
    rerun adds exactly what is missing.
    """
    existing = read_if_exists(df.sparkSession, path)
    if existing is not None and partition_by:
        part = partition_by[0]
        values = [r[0] for r in df.select(part).distinct().collect()]
        existing = existing.where(in_values(part, values))
    new = df
    if existing is not None:  # a missing part of a key equals a missing one
        known = existing.select(*[F.col(c).alias(f"_known_{c}") for c in key_cols])
        same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in key_cols]
        new = df.join(known, reduce(and_, same), "left_anti")
    writer = gathered(new, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch so that replaying the same batch id replaces it.

    The batch id is a partition column and dynamic partition overwrite only
    replaces the partitions this batch writes, which makes a streaming
    ``foreachBatch`` sink exactly-once across restarts.
    """
    (gathered(df, partition_by).withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))
