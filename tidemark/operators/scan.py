"""Prefix aggregates over an arrival or time order, computed in two passes.

A running value such as "largest event time among rows that arrived earlier" or
"sum so far per feed" is a scan over an order. The direct form, a window
partitioned by the key (or by nothing, for a global order), puts every row of a
key into one task: a feed holding a third of all rows, or the global watermark of
a whole log, would run on a single core.

Instead the order is cut into buckets of contiguous order values:

1. partial aggregates per (key, bucket), with map-side combine, give a table with
   one row per non-empty bucket;
2. a window over that small table gives each bucket the aggregate of all earlier
   buckets of its key (the carry-in);
3. the rows are joined to their carry-in and a window partitioned by
   (key, bucket) finishes the scan inside each bucket.

Only step 3 shuffles the rows, and each task holds one bucket, so a hot key is
spread over as many tasks as it has buckets. Bucket widths come from the order
column's min, max and count (one small aggregate job; Parquet answers it from
footers when ``spark.sql.parquet.aggregatePushdown`` is on).

Keyed scans measure their largest key in the same job. When every key has at
most ``spark.tidemark.wholeKeyRows`` rows (default 2^20), one window per key is
already bounded per task, and the scan is a single window partitioned by the
keys: one shuffle instead of the bucket passes. Both plans give the same result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16
WHOLE_KEY_ROWS_CONF = "spark.tidemark.wholeKeyRows"


def whole_key_rows(spark) -> int:
    """Largest key (in rows) that keyed scans still process in one task."""
    return int(spark.conf.get(WHOLE_KEY_ROWS_CONF, str(ROWS_PER_BUCKET)))


@dataclass(frozen=True)
class Agg:
    """One prefix aggregate: output column ``name`` = ``kind`` of ``value``.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``; ``count`` counts non-null values.
    """

    name: str
    kind: str
    value: Column


@dataclass(frozen=True)
class BucketGrid:
    lo: int
    width: int
    buckets: int
    whole_keys: bool = False  # every key fits one task: keyed scans use one window per key

    def bucket(self, order_value: Column) -> Column:
        bucket = F.floor((order_value - F.lit(self.lo)) / F.lit(self.width)).cast("bigint")
        return F.greatest(F.lit(0), F.least(F.lit(self.buckets - 1), bucket))  # outliers go to the ends


def _as_long(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("bigint")


def plan_buckets(df: DataFrame, bucket_value: Column, rows_per_bucket: int = ROWS_PER_BUCKET,
                 min_buckets: int | None = None, keys: list[str] | None = None) -> BucketGrid:
    """Equal-width ranges of ``bucket_value`` holding about ``rows_per_bucket`` rows
    each, cut between its 0.1 and 99.9 percentiles, so that a few stray values don't
    stretch the ranges until all others share one. With ``keys``, the grid is marked ``whole_keys`` when no key has more
    rows than ``whole_key_rows``."""
    if keys:
        largest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).agg(F.max("rows")).first()[0]
        if largest is None or largest <= whole_key_rows(df.sparkSession):
            return BucketGrid(0, 1, 1, whole_keys=True)
    ends, n = df.agg(F.percentile_approx(bucket_value.cast("bigint"), [0.001, 0.999], 10_000), F.count(bucket_value)).first()
    if not ends:
        return BucketGrid(0, 1, 1)
    lo, hi = ends
    if min_buckets is None:
        # A few buckets per core keeps the hash placement of buckets balanced.
        min_buckets = 2 * df.sparkSession.sparkContext.defaultParallelism
    buckets = max(min_buckets, math.ceil(n / rows_per_bucket))
    buckets = max(1, min(buckets, MAX_BUCKETS, hi - lo + 1))
    width = (hi - lo) // buckets + 1
    return BucketGrid(lo, width, buckets)


_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def prefix_aggregate(df: DataFrame, order: list[str], aggs: list[Agg], keys: list[str] | None = None,
                     strict: bool = False, bucket_on: str | None = None,
                     rows_per_bucket: int = ROWS_PER_BUCKET, grid: BucketGrid | None = None,
                     dedup: bool = False) -> DataFrame:
    """Add one column per ``Agg`` holding the aggregate over the rows of the same
    ``keys`` that come before this row in ``order`` (and the row itself unless
    ``strict``).

    ``order`` is a list of column names. With one numeric column, rows with an equal
    order value are peers: a strict scan excludes them all and an inclusive one
    includes them all, so redelivered copies never see each other. With several
    columns, the order must be total (unique) within a key. ``bucket_on`` names the
    column the buckets are cut on (default the first order column); it must never
    decrease along the order.

    With ``dedup`` (single order column only), rows sharing an order value are
    redelivered copies and only one is returned. The copies meet in the same
    window partition, so this costs no extra shuffle.
    """
    keys = list(keys or [])
    bucket_col = bucket_on or order[0]
    bucket_value = _as_long(df, bucket_col)
    grid = grid or plan_buckets(df, bucket_value, rows_per_bucket, keys=keys)
    if keys and grid.whole_keys:
        return _per_key_window(df, order, aggs, keys, strict, bucket_col, dedup)

    inputs = {f"_pa{i}": a.value for i, a in enumerate(aggs)}
    data = df.withColumns({**inputs, "_pb": grid.bucket(bucket_value)})

    partial = data.groupBy(*keys, "_pb").agg(
        *[_LOCAL[a.kind](F.col(f"_pa{i}")).alias(f"_pt{i}") for i, a in enumerate(aggs)])
    earlier = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    carry = partial.select(
        *keys, "_pb",
        *[_CARRY[a.kind](F.col(f"_pt{i}")).over(earlier).alias(f"_pc{i}") for i, a in enumerate(aggs)])
    if not keys:
        # One row per bucket, at most MAX_BUCKETS rows: a bounded broadcast.
        joined = data.join(F.broadcast(carry), on="_pb", how="left")
    else:
        # One row per (key, bucket): not bounded, so it is a shuffled join on the
        # same columns the in-bucket window partitions by (AQE may still broadcast
        # it after measuring it).
        renamed = carry.withColumnsRenamed({k: f"_pk_{k}" for k in keys + ["_pb"]})
        cond = [data[k].eqNullSafe(renamed[f"_pk_{k}"]) for k in keys]
        joined = data.join(renamed, on=cond + [data["_pb"] == renamed["_pk__pb"]], how="left")
        joined = joined.drop(*[f"_pk_{k}" for k in keys + ["_pb"]])

    inner = Window.partitionBy(*keys, "_pb").orderBy(*order)
    if len(order) == 1 and bucket_col == order[0]:
        inner_key = _as_long(df, order[0])
        inner = Window.partitionBy(*keys, "_pb").orderBy(inner_key)
        frame = inner.rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    else:
        frame = inner.rowsBetween(Window.unboundedPreceding, -1 if strict else 0)

    local = joined.withColumns({
        f"_pl{i}": _LOCAL[a.kind](F.col(f"_pa{i}")).over(frame) for i, a in enumerate(aggs)})
    out = local.withColumns({
        a.name: _combine(a.kind, F.col(f"_pc{i}"), F.col(f"_pl{i}")) for i, a in enumerate(aggs)})
    if dedup:
        if len(order) != 1:
            raise ValueError("dedup needs a single order column")
        copies = Window.partitionBy(*keys, "_pb", order[0]).orderBy(order[0])
        out = out.withColumn("_pr", F.row_number().over(copies)).where(F.col("_pr") == 1).drop("_pr")
    return out.drop("_pb", *inputs.keys(), *[f"_pc{i}" for i in range(len(aggs))],
                    *[f"_pl{i}" for i in range(len(aggs))])


def _per_key_window(df: DataFrame, order: list[str], aggs: list[Agg], keys: list[str], strict: bool,
                    bucket_col: str, dedup: bool) -> DataFrame:
    """``prefix_aggregate`` as one window per key, for keys that each fit one task."""
    if len(order) == 1 and bucket_col == order[0]:
        frame = Window.partitionBy(*keys).orderBy(_as_long(df, order[0])).rangeBetween(
            Window.unboundedPreceding, -1 if strict else 0)
    else:
        frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1 if strict else 0)
    out = df.withColumns({a.name: _LOCAL[a.kind](a.value).over(frame) for a in aggs})
    out = out.withColumns({a.name: F.coalesce(F.col(a.name), F.lit(0)) for a in aggs if a.kind == "count"})
    if dedup:
        if len(order) != 1:
            raise ValueError("dedup needs a single order column")
        copies = Window.partitionBy(*keys, order[0]).orderBy(order[0])
        out = out.withColumn("_pr", F.row_number().over(copies)).where(F.col("_pr") == 1).drop("_pr")
    return out


def prior_max(df: DataFrame, value: str, order: str = "seq", name: str = "max_prior",
              keys: list[str] | None = None, **kwargs) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows with a smaller ``order`` value
    (null when there is none). This is the event-time high-water mark an arriving
    row meets, from which watermarks are derived."""
    return prefix_aggregate(df, [order], [Agg(name, "max", F.col(value))], keys=keys,
                            strict=True, **kwargs)
