"""Joins: many-to-many equi-join, interval join, as-of semi-join and one-to-one
reconciliation of two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.neighbours import halo_window, own_rows, with_halo
from tidemark.operators.scan import Agg, plan_buckets, prefix_aggregate

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; above ``max_rows`` it is
    left to a shuffled join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def equi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on equal keys over all history: every pair of matching rows.
    AQE splits a hot key's partitions (skew join) instead of sending them to one task."""
    return left.join(right, on=keys, how="inner")


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys where ``left_ts + lower <= right_ts <= left_ts + upper``
    (both bounds inclusive). Planned as an equi-join with a range condition."""
    lo = F.unix_micros(left[left_ts]) + F.lit(lower_ms * 1000)
    hi = F.unix_micros(left[left_ts]) + F.lit(upper_ms * 1000)
    r = F.unix_micros(right[right_ts])
    cond = [left[k] == right[k] for k in keys] + [r >= lo, r <= hi]
    joined = left.join(right, on=cond, how="inner")
    return joined.drop(*[right[k] for k in keys])


def count_between(spans: DataFrame, events: DataFrame, key: str, span_id: str, start: str, stop: str, seconds: str,
                  count: str) -> DataFrame:
    """``spans`` with the number of ``events`` of the same key from ``start`` on and before
    ``stop`` (a null ``stop`` has no end). ``seconds`` is the events' time since the epoch.

    Both ends of every span join the events as marks; how many events lie before a mark is
    one bucketed scan, and a span's count is the difference of its two. No span meets its
    events one by one, so neither long spans nor a busy key multiply rows."""
    far = 1 << 60  # beyond all timestamps; keeps stray times clear of overflow
    first = lambda ts: F.ceil(F.unix_micros(F.col(ts)) / F.lit(1_000_000)).cast("bigint")  # whole second not before ts
    mark = lambda end, at: F.struct(F.lit(end).alias("end"), at.alias("at"))
    marks = spans.select(key, F.col(span_id).alias("_span"), F.explode(F.array(
        mark(-1, first(start)), mark(1, F.coalesce(first(stop), F.lit(far + 1))))).alias("_mark")).select(
        key, F.col("_mark.at").alias("_at"), "_span", F.col("_mark.end").alias("_end"))
    times = events.select(key, F.greatest(F.lit(-far), F.least(F.lit(far), F.col(seconds))).alias("_at"),
                          F.lit(None).cast(spans.schema[span_id].dataType).alias("_span"), F.lit(0).alias("_end"))
    # With one order column, rows of equal time are peers, and a strict scan excludes them all.
    seen = prefix_aggregate(times.unionByName(marks), ["_at"], [Agg("_before", "count", F.when(F.col("_end") == 0, 1))],
                            keys=[key], strict=True)
    counted = seen.where(F.col("_end") != 0).groupBy("_span").agg(F.sum(F.col("_before") * F.col("_end")).alias(count))
    return spans.join(counted, F.col(span_id) == F.col("_span")).drop("_span")


def validity_intervals(controls: DataFrame, ts: str = "ts", order: str = "seq") -> DataFrame:
    """Each control row holds from its ``ts`` until the next control's ``ts``
    (exclusive) in (ts, seq) order; the last one holds forever (``until`` null).

    The next time is a suffix minimum computed with the two-pass scan on the
    reversed order, so even a large control table is never one task.
    """
    rev = controls.withColumns({"_r1": -F.unix_micros(F.col(ts)), "_r2": -F.col(order)})
    nxt = prefix_aggregate(rev, ["_r1", "_r2"], [Agg("until", "min", F.col(ts))], strict=True,
                           bucket_on="_r1")
    return nxt.drop("_r1", "_r2")


def as_of_semi_join(events: DataFrame, controls: DataFrame, value_col: str, ts: str = "ts",
                    control_value: str = "value") -> DataFrame:
    """Keep events whose ``value_col`` equals the control value holding at their
    time; nothing passes before the first control. The match is an equi-join on the
    value plus a range test, so it needs no broadcast; the intervals are broadcast
    only when counted small."""
    intervals = validity_intervals(controls).select(
        F.col(control_value).alias("_v"), F.col(ts).alias("_from"), F.col("until").alias("_until"))
    intervals = broadcast_if_small(intervals)
    cond = ((events[value_col] == intervals["_v"]) & (events[ts] >= intervals["_from"])
            & (intervals["_until"].isNull() | (events[ts] < intervals["_until"])))
    return events.join(intervals, on=cond, how="left_semi")


def reconcile(rows: DataFrame, key: str, side: str, ts: str, order: str, left_value: str,
              right_value: str, tolerance_ms: int) -> DataFrame:
    """Pair left and right rows one-to-one per key within ``tolerance_ms``.

    Scanning a key's rows in (ts, order), at most one row waits at a time, and it is
    always the previous row. So a row matches exactly when it is linked to its
    predecessor (other side, gap within tolerance) and that predecessor did not
    itself match. Within a maximal run of linked rows the pairs are therefore
    (1, 2), (3, 4), ... A row left unpaired is ``superseded`` when the next row is
    of its own side within tolerance, otherwise it expires as ``missing_right``
    (left row waiting) or ``missing_left``.

    Output: key, left_ts, left_seq, right_ts, right_seq, first_side, status. Every
    input row appears in exactly one output row.

    Nothing runs one task per key: the previous and next rows come from time
    buckets with neighbour halos, and a row's place in its run (position minus the
    position of the run's first row) from two bucketed prefix scans.
    """
    tol = F.lit(tolerance_ms * 1000)
    data = rows.select(key, side, ts, order)
    grid = plan_buckets(data, F.unix_micros(F.col(ts)), keys=[key])
    w = halo_window([key], ts, order)
    us = F.unix_micros(F.col(ts))
    near = with_halo(data, [key], ts, order, ahead=1, behind=1, grid=grid).withColumns({
        "_us": us,
        "_prev_side": F.lag(side).over(w),
        "_prev_us": F.lag(us).over(w),
        "_prev_ts": F.lag(ts).over(w),
        "_prev_seq": F.lag(order).over(w),
        "_next_side": F.lead(side).over(w),
        "_next_us": F.lead(us).over(w),
    })
    near = near.withColumn("_link", F.coalesce(
        (F.col("_prev_side") != F.col(side)) & (F.col("_us") - F.col("_prev_us") <= tol), F.lit(False)))
    near = near.withColumn("_next_link", F.coalesce(
        (F.col("_next_side") != F.col(side)) & (F.col("_next_us") - F.col("_us") <= tol), F.lit(False)))
    df = own_rows(near)
    df = prefix_aggregate(df, ["_us", order], [Agg("_idx", "count", F.lit(1))], keys=[key],
                          bucket_on="_us", grid=grid)
    df = prefix_aggregate(df, ["_us", order], [Agg("_run", "max", F.when(~F.col("_link"), F.col("_idx")))],
                          keys=[key], bucket_on="_us", grid=grid)
    df = df.withColumn("_pos", F.col("_idx") - F.col("_run"))
    second = (F.col("_pos") % 2) == 1
    first_of_pair = ((F.col("_pos") % 2) == 0) & F.coalesce(F.col("_next_link"), F.lit(False))
    is_left = F.col(side) == F.lit(left_value)
    superseded = (F.col("_next_side") == F.col(side)) & (F.col("_next_us") - F.col("_us") <= tol)
    status = (F.when(second, "matched")
              .when(F.coalesce(superseded, F.lit(False)), "superseded")
              .when(is_left, "missing_right").otherwise("missing_left"))
    own_ts, own_seq = F.col(ts), F.col(order)
    prev_ts, prev_seq = F.col("_prev_ts"), F.col("_prev_seq")
    null_ts, null_seq = F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")
    left_ts = F.when(is_left, own_ts).when(second, prev_ts).otherwise(null_ts)
    left_seq = F.when(is_left, own_seq).when(second, prev_seq).otherwise(null_seq)
    right_ts = F.when(~is_left, own_ts).when(second, prev_ts).otherwise(null_ts)
    right_seq = F.when(~is_left, own_seq).when(second, prev_seq).otherwise(null_seq)
    first_side = F.when(second, F.col("_prev_side")).otherwise(F.col(side))
    return df.where(~first_of_pair).select(
        key, left_ts.alias("left_ts"), left_seq.alias("left_seq"), right_ts.alias("right_ts"),
        right_seq.alias("right_seq"), first_side.alias("first_side"), status.alias("status"))
