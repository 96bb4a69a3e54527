"""Fixed-distance neighbours (``lead``, ``lag``, bounded frames) without one task per key.

A window ``partitionBy(key).orderBy(ts, seq)`` puts every row of a key into one
task; a key holding a third of all rows would run on one core. Patterns that only
look a few rows ahead or behind do not need the whole key at once:

1. rows are cut into buckets of event time (the grid of ``scan.plan_buckets``);
2. per (key, bucket) the first ``ahead`` and last ``behind`` rows are kept, a
   table of at most one small row per non-empty bucket;
3. a bounded window over that table gives each bucket the ``ahead`` rows that
   follow it and the ``behind`` rows before it, from at most that many
   neighbouring buckets (each non-empty bucket holds at least one row);
4. those halo rows are added to the bucket, so a window partitioned by
   (key, bucket) and ordered by (ts, seq) sees every neighbour it needs.

The caller evaluates its window functions over ``halo_window`` and then keeps
the rows with ``_halo = 0``. When every key fits one task (see ``scan``), the
bucket is the whole key and no halo is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import ROWS_PER_BUCKET, BucketGrid, plan_buckets

HALO_COLUMNS = ["_pb", "_halo"]


def with_halo(df: DataFrame, keys: list[str], ts: str, order: str, ahead: int = 0, behind: int = 0,
              grid: BucketGrid | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df`` plus ``_pb`` (time bucket) and ``_halo`` (0 for own rows, 1 for copies
    of neighbouring rows added to a bucket). ``(ts, order)`` must be unique per key."""
    tus = F.unix_micros(F.col(ts).cast("timestamp"))
    grid = grid or plan_buckets(df, tus, rows_per_bucket, keys=keys)
    if keys and grid.whole_keys:
        # Every key fits one task: one bucket per key, nothing to borrow.
        return df.withColumns({"_pb": F.lit(0).cast("bigint"), "_halo": F.lit(0)})
    others = [c for c in df.columns if c not in (*keys, ts, order)]
    payload = F.struct(tus.alias("_t"), F.col(order).alias("_o"), F.col(ts).alias("_ts"),
                       *[F.col(c) for c in others]).alias("_r")
    data = df.withColumns({"_pb": grid.bucket(tus), "_halo": F.lit(0)})
    if ahead == 0 and behind == 0:
        return data

    in_bucket = Window.partitionBy(*keys, "_pb").orderBy(tus, F.col(order))
    in_bucket_desc = Window.partitionBy(*keys, "_pb").orderBy(tus.desc(), F.col(order).desc())
    ranked = data.select(*keys, "_pb", payload,
                         F.row_number().over(in_bucket).alias("_first"),
                         F.row_number().over(in_bucket_desc).alias("_last"))
    edges = ranked.where((F.col("_first") <= ahead) | (F.col("_last") <= behind)).groupBy(*keys, "_pb").agg(
        F.sort_array(F.collect_list(F.when(F.col("_first") <= ahead, F.col("_r")))).alias("_head"),
        F.sort_array(F.collect_list(F.when(F.col("_last") <= behind, F.col("_r")))).alias("_tail"))

    by_bucket = Window.partitionBy(*keys).orderBy("_pb")
    parts: list[Column] = []
    if ahead:
        after = F.sort_array(F.flatten(F.collect_list("_head").over(by_bucket.rowsBetween(1, ahead))))
        parts.append(F.slice(after, 1, ahead))
    if behind:
        before = F.sort_array(F.flatten(F.collect_list("_tail").over(by_bucket.rowsBetween(-behind, -1))))
        parts.append(F.slice(before, F.greatest(F.size(before) - F.lit(behind - 1), F.lit(1)), behind))
    near = edges.select(*keys, "_pb", (F.concat(*parts) if len(parts) > 1 else parts[0]).alias("_near"))
    halo = (near.select(*keys, "_pb", F.explode("_near").alias("_r"))
            .select(*keys, "_pb", F.col("_r._ts").alias(ts), F.col("_r._o").alias(order),
                    *[F.col(f"_r.{c}").alias(c) for c in others], F.lit(1).alias("_halo")))
    return data.unionByName(halo.select(*data.columns))


def halo_window(keys: list[str], ts: str, order: str) -> Window:
    """The window to evaluate over ``with_halo`` output: per key and bucket, in
    (ts, order)."""
    return Window.partitionBy(*keys, "_pb").orderBy(ts, order)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies and the helper columns."""
    return df.where(F.col("_halo") == 0).drop(*HALO_COLUMNS)
