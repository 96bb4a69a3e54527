"""Time helpers: epoch-aligned windows and text rendering in UTC."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def plus_ms(ts: Column, ms: int) -> Column:
    """``ts`` shifted by ``ms`` milliseconds (negative moves back)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(ms * 1000))


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts``."""
    size_us = size_ms * 1000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def format_utc(ts: Column, spark: SparkSession, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Render an instant as text in UTC whatever the session time zone is."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return F.date_format(F.to_utc_timestamp(ts, zone), pattern)
