"""Distinct counts over any span of hours, from one stored sketch per hour.

A sketch of about 8 KB (2^14 registers) has a standard error under 1 % and can be united with
others, so what a log of any length says about distinct visitors fits a small table, to which
later arrivals are added and from which spans are counted without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGISTERS = 14  # as a power of two
SKETCHES = "hour bigint, sketch binary"


def hourly_sketches(rows: DataFrame, value: str, seconds: str) -> DataFrame:
    """(hour, sketch): the distinct ``value`` of every hour since the epoch that has a row."""
    hour = F.floor(F.col(seconds) / F.lit(3600)).cast("bigint")
    return rows.groupBy(hour.alias("hour")).agg(F.hll_sketch_agg(value, REGISTERS).alias("sketch"))


def united(sketches: DataFrame) -> DataFrame:
    """One sketch per hour from several."""
    return sketches.groupBy("hour").agg(F.hll_union_agg("sketch").alias("sketch"))


def count_spans(sketches: DataFrame, spans: dict[str, int]) -> DataFrame:
    """For every stored hour, the distinct values of the hours up to and including it:
    one column for each of ``spans``, given in hours.

    Hours are dealt into stretches as long as the longest span, and each sketch also goes to
    the next stretch, so every window is whole within one task and tasks stay small."""
    longest = max(spans.values())
    stretch = F.floor(F.col("hour") / F.lit(longest)).cast("bigint")
    dealt = sketches.withColumn("_at", F.explode(F.array(
        F.struct(stretch.alias("stretch"), F.lit(True).alias("own")), F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("own")))))
    upto = Window.partitionBy("_at.stretch").orderBy("hour")
    counts = {name: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto.rangeBetween(1 - hours, 0))) for name, hours in spans.items()}
    return dealt.withColumns(counts).where("_at.own").select("hour", *spans)
