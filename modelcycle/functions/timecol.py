"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..session import to_utc
from .text import col_of

MICROS_PER_DAY = 86_400_000_000


def instant(value) -> Column:
    """A timestamp literal for an instant given as text or datetime (UTC)."""
    return F.lit(to_utc(value))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def text_as_utc(text) -> Column:
    """Timestamp text without a zone (``'2026-11-20 10:11:12.123456'``) read as UTC."""
    return F.concat(col_of(text), F.lit("Z")).try_cast("timestamp")


def floor_to(ts, step_seconds: int) -> Column:
    """Start of the epoch-aligned step holding ``ts``."""
    step = step_seconds * 1_000_000
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ceil_to(ts, step_seconds: int) -> Column:
    """Smallest epoch-aligned step boundary at or after ``ts``."""
    step = step_seconds * 1_000_000
    micros = F.unix_micros(col_of(ts))
    rem = F.pmod(micros, F.lit(step))
    return F.timestamp_micros(F.when(rem == 0, micros).otherwise(micros - rem + step))


def seconds_between(later, earlier) -> Column:
    """Elapsed seconds as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def shifted(value, days: float = 0, hours: float = 0) -> Column:
    """The instant ``days`` and ``hours`` after an as_of value (negative: before)."""
    return F.lit(to_utc(value) + _dt.timedelta(days=days, hours=hours))
