"""Event sequences per key: fixed-length contiguous patterns.

Every pattern here is contiguous and of fixed length, so no automaton is needed:
a window ordered by (time, seq) per key and ``lead`` (or a bounded frame) looks at
the next events directly. Events are not filtered first, so any other event
between two matching ones breaks the run. Matches overlap.

The windows run per key and time bucket over ``neighbours.with_halo`` (each
bucket carries the few events after it), so a key with most of the events is
still spread over many tasks. ``(ts, seq)`` must be unique per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.neighbours import halo_window, own_rows, with_halo
from tidemark.operators.scan import Agg, plan_buckets, prefix_aggregate


def match_steps(df: DataFrame, key: str, ts: str, order: str, steps: list[Column]) -> DataFrame:
    """Rows starting a match of ``steps``: step i holds on the i-th event from here.

    Adds ``_step{i}_ts`` and ``_step{i}_seq`` for every step.
    """
    w = halo_window([key], ts, order)
    ok = F.lit(True)
    cols = {}
    for i, pred in enumerate(steps):
        flag = F.coalesce(pred, F.lit(False))
        shifted_flag = flag if i == 0 else F.lead(flag, i).over(w)
        ok = ok & F.coalesce(shifted_flag, F.lit(False))
        cols[f"_step{i}_ts"] = F.col(ts) if i == 0 else F.lead(ts, i).over(w)
        cols[f"_step{i}_seq"] = F.col(order) if i == 0 else F.lead(order, i).over(w)
    rows = with_halo(df, [key], ts, order, ahead=len(steps) - 1)
    return own_rows(rows.withColumns({**cols, "_match": ok}).where(F.col("_match"))).drop("_match")


def consecutive(df: DataFrame, key: str, ts: str, order: str, pred: Column, n: int,
                collect: str) -> DataFrame:
    """Rows starting ``n`` consecutive events meeting ``pred``; ``collect`` holds the
    list of their times. Uses a bounded frame of ``n`` rows, so memory per row is fixed."""
    ahead = halo_window([key], ts, order).rowsBetween(0, n - 1)
    flag = F.coalesce(pred, F.lit(False))
    out = with_halo(df, [key], ts, order, ahead=n - 1).withColumns({
        "_hits": F.count_if(flag).over(ahead),
        "_rows": F.count(F.lit(1)).over(ahead),
        collect: F.collect_list(ts).over(ahead),
    })
    return own_rows(out.where((F.col("_hits") == n) & (F.col("_rows") == n))).drop("_hits", "_rows")


def followed_within(df: DataFrame, key: str, ts: str, order: str, kind: str, start: str,
                    end: str, limit_ms: int) -> DataFrame:
    """For each ``start`` event, the key's next event decides: none, or a gap of at
    least ``limit_ms``, is ``timeout``; an ``end`` event is ``matched``; anything
    else is ``broken``. Adds ``end_ts``, ``deadline`` and ``status``."""
    w = halo_window([key], ts, order)
    nxt = with_halo(df, [key], ts, order, ahead=1).withColumns(
        {"_next_kind": F.lead(kind).over(w), "_next_ts": F.lead(ts).over(w)})
    starts = own_rows(nxt.where(F.col(kind) == F.lit(start)))
    gap = F.unix_micros(F.col("_next_ts")) - F.unix_micros(F.col(ts))
    timed_out = F.col("_next_ts").isNull() | (gap >= F.lit(limit_ms * 1000))
    status = (F.when(timed_out, "timeout").when(F.col("_next_kind") == F.lit(end), "matched")
              .otherwise("broken"))
    deadline = F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(limit_ms * 1000))
    return starts.withColumns({
        "end_ts": F.when(timed_out, F.lit(None).cast("timestamp")).otherwise(F.col("_next_ts")),
        "deadline": deadline,
        "status": status,
    }).drop("_next_kind", "_next_ts")


def run_before(df: DataFrame, key: str, ts: str, order: str, pred: Column, length: str, next_ts: str) -> DataFrame:
    """For each row, how many rows of its key directly before it meet ``pred`` without a
    break (``length``, of any size), and the time of the key's next row (``next_ts``).

    A run is what lies between the row's position and that of the last earlier row that
    breaks it: two bucketed scans, so a long run or a busy key is never one task."""
    us = F.unix_micros(F.col(ts).cast("timestamp"))
    grid = plan_buckets(df, us, keys=[key])
    rows = own_rows(with_halo(df.withColumn("_pred", F.coalesce(pred, F.lit(False))), [key], ts, order, ahead=1, grid=grid)
                    .withColumns({next_ts: F.lead(ts).over(halo_window([key], ts, order)), "_us": us}))
    rows = prefix_aggregate(rows, ["_us", order], [Agg("_place", "count", F.lit(1))], keys=[key], bucket_on="_us", grid=grid)
    broken = F.when(~F.col("_pred"), F.col("_place"))
    rows = prefix_aggregate(rows, ["_us", order], [Agg("_break", "max", broken)], keys=[key], strict=True, bucket_on="_us", grid=grid)
    return rows.withColumn(length, F.col("_place") - 1 - F.coalesce("_break", F.lit(0))).drop("_pred", "_us", "_place", "_break")
