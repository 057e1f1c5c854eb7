"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def round_half_away(c, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero, on the scaled double.

    With ``v = |x| * 10^p``: ``sign(x) * (floor(v) + (v - floor(v) >= 0.5)) / 10^p``.
    The remainder ``v - floor(v)`` is exact and stays a double, however large ``x`` is, so no second rounding step can
    push a value like 267.49999999999997 up (``floor(v + 0.5)`` would).  One
    explicit formula keeps SQL checks exact (DuckDB's ``round`` rounds the
    scaled double the same way; Spark's ``round`` works on the decimal text
    and ``bround`` rounds halves to even).
    """
    c = col_of(c)
    scale = float(10 ** places)
    v = F.abs(c) * F.lit(scale)
    rest = v % F.lit(1.0)
    up = F.when(rest >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    # Doubles from 2^52 on have no fraction, so there is nothing to round.
    return F.when(v < F.lit(2.0 ** 52), F.signum(c) * (v - rest + up) / F.lit(scale)).otherwise(c)


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)
