"""Strict number parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"  # \z: no line terminator may follow


def strict_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null unless it is an optionally signed
    base-10 integer with no other characters (no spaces) that fits 64 bits."""
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null when outside the timestamp range."""
    limit = 9_223_372_036_854  # largest whole second that fits in microseconds
    return F.when(seconds.between(-limit, limit), F.timestamp_seconds(seconds))
