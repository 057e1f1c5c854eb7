"""Joining per-group statistics back to the rows they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import materialize

# Statistics tables up to this many bytes are broadcast; larger ones are
# joined with a shuffle (AQE then splits skewed keys).
BROADCAST_MAX_BYTES = 64 << 20


def table_bytes(df: DataFrame) -> int:
    """About how much memory the rows take: their text, and 16 bytes for each value."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns))))).first()[0] or 0


def join_stats(rows: DataFrame, stats: DataFrame, on: Column | list, how: str = "left",
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a statistics table (one row per group) to ``rows``.

    The optimizer cannot estimate an aggregate's size before running it, so
    it would plan a shuffle of ``rows``.  Here the statistics are written
    out and measured first: within ``max_bytes`` they are broadcast and
    ``rows`` never moves; beyond it a shuffle join is used.  Each call writes
    its own copy, so statistics never outlive the table they describe.
    """
    stats = materialize(stats)
    side = F.broadcast(stats) if table_bytes(stats) <= max_bytes else stats
    return rows.join(side, on, how)
