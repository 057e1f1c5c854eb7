"""Column functions: portable hash buckets, rounding and time-zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from modelcycle.functions.hashing import md5_bucket, seeded_bucket
from modelcycle.functions.numeric import round_half_away
from modelcycle.functions.timecol import ceil_to, floor_to, text_as_utc, utc_date


def _py_bucket(text: str, n: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % n


def test_md5_buckets_match_python(spark):
    keys = [0, 1, 7, 12345, 2 ** 40]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = df.select("k", md5_bucket(F.col("k").cast("string"), 100).alias("b"),
                    seeded_bucket(42, "k", 100).alias("s")).collect()
    for r in got:
        assert r.b == _py_bucket(str(r.k), 100)
        assert r.s == _py_bucket(f"42:{r.k}", 100)


@pytest.mark.parametrize("x, expected", [(1.015, 1.01), (0.125, 0.13), (-0.125, -0.13), (2.675, 2.68),
                                         (1.005, 1.0), (-1.5, -1.5), (0.0, 0.0)])
def test_rounding_is_half_away_on_the_double(spark, x, expected):
    got = spark.range(1).select(round_half_away(F.lit(x)).alias("r")).first().r
    assert got == expected


def test_time_functions_ignore_session_zone(spark):
    ts = dt.datetime(2026, 11, 30, 23, 30, tzinfo=dt.timezone.utc)
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(ts, "2026-11-30 23:30:00")], "ts timestamp, t string")
        row = df.select(utc_date("ts").alias("d"), F.unix_seconds(floor_to("ts", 3600)).alias("f"),
                        F.unix_seconds(ceil_to("ts", 86400)).alias("c"),
                        F.unix_seconds(text_as_utc("t")).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert row.d == dt.date(2026, 11, 30)
    assert row.f == int(dt.datetime(2026, 11, 30, 23, tzinfo=dt.timezone.utc).timestamp())
    assert row.c == int(dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc).timestamp())
    assert row.u == int(ts.timestamp())
