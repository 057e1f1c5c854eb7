"""Portable hash buckets.

A bucket is the first 8 hex digits of the lower-case MD5 of a key's text,
read as an unsigned 32-bit integer, modulo a bucket count.  The same rule is
easy to state in any SQL engine, so a split or a route can be reproduced
outside Spark, and it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def md5_prefix_int(text) -> Column:
    """First 8 hex digits of ``md5(text)`` as a non-negative bigint."""
    return F.conv(F.substring(F.md5(col_of(text).cast("string")), 1, 8), 16, 10).cast("bigint")


def md5_bucket(text, buckets: int) -> Column:
    """``md5_prefix_int(text) mod buckets`` as an int; NULL text gives NULL."""
    return (md5_prefix_int(text) % F.lit(buckets)).cast("int")


def seeded_bucket(seed, key, buckets: int) -> Column:
    """Bucket of the text ``seed || ':' || key``."""
    return md5_bucket(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")), buckets)
