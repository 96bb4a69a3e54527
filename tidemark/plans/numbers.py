"""Jobs over the integer feed (``number_feed``): running aggregates per source.

Each source is one feed, so a few sources hold all rows; the running aggregates
use the bucketed two-pass scan and never put a whole source into one task. Sums
are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, prefix_aggregate
from tidemark.operators.timers import throttled_mean
from tidemark.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "number_feed")


def running(df: DataFrame, aggs: list[Agg]) -> DataFrame:
    """Running aggregates per source in arrival (``seq``) order, inclusive."""
    return prefix_aggregate(df, ["seq"], aggs, keys=["source"])


def _sum_count(spark: SparkSession, root: str) -> DataFrame:
    v = F.col("v").cast("bigint")
    return running(feed(spark, root).select("seq", "source", "v"),
                   [Agg("running_sum", "sum", v), Agg("running_count", "count", v)])


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative 64-bit sum per source at every row."""
    return _sum_count(spark, root).select("seq", "source", "v", "running_sum")


def running_sum_count(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative (sum, count of non-null values) per source at every row."""
    return _sum_count(spark, root).select("seq", "source", "running_sum", "running_count")


def running_int_mean(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean per source truncated toward zero."""
    mean = F.when(F.col("running_count") > 0, F.expr("running_sum div running_count"))
    return _sum_count(spark, root).select("seq", "source", mean.cast("bigint").alias("running_mean"))


def running_mean(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean per source as a double."""
    mean = F.when(F.col("running_count") > 0, F.col("running_sum").cast("double") / F.col("running_count"))
    return _sum_count(spark, root).select("seq", "source", mean.alias("running_mean"))


def running_extrema(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative maximum and minimum per source."""
    out = running(feed(spark, root).select("seq", "source", "v"),
                  [Agg("running_max", "max", F.col("v")), Agg("running_min", "min", F.col("v"))])
    return out.select("seq", "source", "running_max", "running_min")


def derive_squares(spark: SparkSession, root: str) -> DataFrame:
    """Each row's square (64-bit) and the (value, 1) pair counting reducers use."""
    v = F.col("v").cast("bigint")
    return feed(spark, root).select("seq", "v", (v * v).alias("v_squared"), F.lit(1).alias("one"))


def throttled_mean_report(spark: SparkSession, root: str, period_ms: int = 10_000) -> DataFrame:
    """Each source's all-time mean, reported at most once per 10 s of event time."""
    rows = feed(spark, root).where(F.col("v").isNotNull()).select("seq", "source", "v", "ts")
    return throttled_mean(rows, key="source", ts="ts", order="seq", value="v", period_ms=period_ms)


_RUN = """
  SELECT seq, source, v,
         sum(CAST(v AS BIGINT)) OVER w AS s, count(v) OVER w AS c, max(v) OVER w AS mx, min(v) OVER w AS mn
  FROM number_feed WINDOW w AS (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_SUM_SQL = f"SELECT seq, source, v, s AS running_sum FROM ({_RUN}) r"

RUNNING_SUM_COUNT_SQL = f"SELECT seq, source, s AS running_sum, c AS running_count FROM ({_RUN}) r"

RUNNING_INT_MEAN_SQL = f"""
SELECT seq, source, CASE WHEN c > 0 THEN CAST(trunc(s / c) AS BIGINT) END AS running_mean FROM ({_RUN}) r"""

RUNNING_MEAN_SQL = f"SELECT seq, source, CASE WHEN c > 0 THEN s / c END AS running_mean FROM ({_RUN}) r"

RUNNING_EXTREMA_SQL = f"SELECT seq, source, mx AS running_max, mn AS running_min FROM ({_RUN}) r"

DERIVE_SQUARES_SQL = "SELECT seq, v, CAST(v AS BIGINT) * v AS v_squared, 1 AS one FROM number_feed"
