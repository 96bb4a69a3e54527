"""Event-time windows: epoch-aligned, half-open, existing only where they hold a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import plus_ms


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each window holding ``ts``.

    With ``slide`` each row is repeated once per overlapping window (an ``Expand``,
    no shuffle). Rows with a null time are dropped.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.where(F.col(ts).isNotNull()).withColumn("_w", w)
            .withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")})
            .drop("_w"))


def window_counts(df: DataFrame, keys: list[str], ts: str, size: str, slide: str | None = None,
                  count: str = "n") -> DataFrame:
    """Rows per key and window; partial counts are combined before the shuffle."""
    return (with_window(df, ts, size, slide)
            .groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias(count)))


def sliding_counts(df: DataFrame, keys: list[str], seconds: Column, size: int = 3600, slide: int = 300,
                   seen: Column | None = None, count: str = "views") -> DataFrame:
    """Rows per key and sliding window of ``size`` seconds, for rows at epoch ``seconds``.

    Rows are counted per key and slide first, and only these counts are copied into the
    windows. With ``seen``, a time in seconds, a row counts only in windows that end after it.
    """
    start = seconds - F.pmod(seconds, F.lit(slide))
    most = F.lit(size // slide - 1).cast("bigint")
    last = most if seen is None else F.coalesce(F.least(most, F.floor((start + size - seen - 1) / slide)), most)
    sliced = df.select(*keys, start.alias("_start"), last.alias("_last")).where("_last >= 0").groupBy(
        *keys, "_start", "_last").agg(F.count(F.lit(1)).alias("_n"))
    spread = sliced.withColumn("_start", F.explode(F.sequence(F.col("_start") - F.col("_last") * slide, F.col("_start"), F.lit(slide))))
    return spread.groupBy(*keys, "_start").agg(F.sum("_n").alias(count)).select(
        *keys, F.timestamp_seconds("_start").alias("window_start"), F.timestamp_seconds(F.col("_start") + size).alias("window_end"), count)


def inclusive_end(window_end: Column) -> Column:
    """The last millisecond inside a window, as hand-built windows report it."""
    return plus_ms(window_end, -1)
