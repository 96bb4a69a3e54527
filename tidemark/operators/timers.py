"""Keyed timers in batch: follow-ups, throttled reports and rising-value alerts.

End of input fires every armed timer. A row exactly at a deadline is handled
before the timer.

Re-arming timers form a greedy chain: the next timer is armed by the first row
after the previous deadline, so no window frame expresses them. Each key's
timeline is first cut where the state is known to reset (a gap longer than the
period; a strict fall for the rising alert). The cut points come from bucketed
prefix scans, so a busy key is still spread over many tasks. A segment of
ordinary size is walked in order inside one task with Spark's ``aggregate`` array
function (JVM-side, no Python). A segment too large for one task (a busy key that
never pauses) is never gathered: its chain is found by pointer doubling over
joins, see ``greedy_chain``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.scan import Agg, BucketGrid, plan_buckets, prefix_aggregate
from tidemark.sinks.tables import materialize

# Segments with more rows than this are resolved by pointer doubling instead of
# one array in one task (64k micros are 512 KiB).
CHAIN_GROUP_ROWS = 1 << 16


def followups(df: DataFrame, keys: list[str], ts: str, delay_ms: int, name: str = "fire_ts") -> DataFrame:
    """One timer per distinct (keys, ts + delay): equal timers collapse."""
    fire = F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(delay_ms * 1000))
    return df.where(F.col(ts).isNotNull()).select(*keys, fire.alias(name)).distinct()


def _time_grid(df: DataFrame, key: str, ts: str) -> BucketGrid:
    """One bucket grid on event time, shared by the chained scans of a job."""
    return plan_buckets(df, F.unix_micros(F.col(ts)), keys=[key])


def _previous(df: DataFrame, key: str, ts: str, order: str, grid: BucketGrid,
              value: str | None = None) -> DataFrame:
    """Add ``_prev``: (ts micros, order, value) of the key's previous row in (ts, order)."""
    parts = [F.unix_micros(F.col(ts)).alias("t"), F.col(order).alias("s")]
    if value:
        parts.append(F.col(value).alias("v"))
    data = df.withColumn("_tus", F.unix_micros(F.col(ts)))
    return prefix_aggregate(data, ["_tus", order], [Agg("_prev", "max", F.struct(*parts))],
                            keys=[key], strict=True, bucket_on="_tus", grid=grid)


def _segments(df: DataFrame, key: str, order: str, cut: F.Column, grid: BucketGrid) -> DataFrame:
    """Add ``_seg``: the number of cut rows up to and including each row."""
    return prefix_aggregate(df, ["_tus", order], [Agg("_seg", "count", F.when(cut, F.lit(1)))],
                            keys=[key], bucket_on="_tus", grid=grid)


def _chain(times: F.Column, gap_us: int) -> F.Column:
    """Arm times of a greedy chain over sorted micros: the first time arms, and the
    next arm is the first time strictly after the previous arm + gap."""
    init = F.struct(F.lit(None).cast("bigint").alias("d"), F.array().cast("array<bigint>").alias("arms"))

    def step(acc, t):
        arm = acc["d"].isNull() | (t > acc["d"])
        return F.when(arm, F.struct((t + F.lit(gap_us)).alias("d"),
                                    F.concat(acc["arms"], F.array(t)).alias("arms"))).otherwise(acc)

    return F.aggregate(times, init, step)["arms"]


def _same(left: str, right: str, cols: list[str]) -> list[F.Column]:
    """Null-safe equality of ``cols`` between the frames aliased ``left`` and ``right``."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def greedy_chain(times: DataFrame, keys: list[str], t: str, gap_us: int,
                 max_group_rows: int = CHAIN_GROUP_ROWS) -> DataFrame:
    """Arm times of a greedy timer chain per group of ``keys``.

    ``t`` holds bigint micros. A group's first time arms; every next arm is the
    first time strictly after the previous arm + ``gap_us``. Returns
    (keys..., ``_arm``), one row per arm.

    Groups of at most ``max_group_rows`` rows are walked as one sorted array in one
    task. Larger groups go to ``_chain_by_doubling`` and are never gathered.
    """
    spark = times.sparkSession
    # Written once: the size check and the chain both read it, so the scans that
    # produced the times are not run twice.
    data = materialize(spark, times.select(*keys, F.col(t).alias("_t")), "chain_times")
    sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    big = sizes.where(F.col("_n") > F.lit(max_group_rows)).select(*keys)
    if big.isEmpty():
        small, large = data, None
    else:
        # At most (rows / max_group_rows) groups: counted before it is broadcast.
        big = broadcast_if_small(materialize(spark, big, "chain_large_groups")).alias("_big")
        on = _same("_d", "_big", keys)
        small = data.alias("_d").join(big, on, "left_anti").select(*keys, "_t")
        large = data.alias("_d").join(big, on, "left_semi").select(*keys, "_t")
    arms = (small.groupBy(*keys).agg(F.sort_array(F.collect_list("_t")).alias("_ts"))
            .select(*keys, F.explode(_chain(F.col("_ts"), gap_us)).alias("_arm")))
    if large is not None:
        arms = arms.unionByName(_chain_by_doubling(large, keys, gap_us))
    return arms


def _chain_by_doubling(data: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """``greedy_chain`` for large groups, in O(log(chain length)) join rounds.

    Every distinct time x gets its successor next(x), the first time strictly after
    x + gap: a suffix minimum from the bucketed scan run on the reversed order, with
    each probe at x + gap placed before the times equal to it. The chain is the
    orbit of the group's first time under next. Round k holds the first 2^k arms
    and the 2^k-th successor of every time; one join extends the arms to 2^(k+1)
    and a self-join doubles the successor table. Every round is written out, which
    bounds the lineage and lets a lost executor recompute one round only.
    """
    spark = data.sparkSession
    nodes = data.select(*keys, "_t").distinct()
    facts = nodes.select(*keys, F.col("_t").alias("_q"), (-F.col("_t")).alias("_neg"),
                         F.lit(1).alias("_kind"), F.col("_t").alias("_cand"))
    probes = nodes.select(*keys, F.col("_t").alias("_q"), (-(F.col("_t") + F.lit(gap_us))).alias("_neg"),
                          F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_cand"))
    scanned = prefix_aggregate(facts.unionByName(probes), ["_neg", "_kind", "_q"],
                               [Agg("_next", "min", F.col("_cand"))], keys=keys, strict=True, bucket_on="_neg")
    jump = materialize(spark, scanned.where((F.col("_kind") == 0) & F.col("_next").isNotNull())
                       .select(*keys, F.col("_q").alias("_node"), F.col("_next").alias("_to")), "chain_jumps")
    arms = materialize(spark, nodes.groupBy(*keys).agg(F.min("_t").alias("_node")), "chain_arms")
    while True:
        reached = (arms.alias("_a").join(jump.alias("_j"), _same("_a", "_j", keys + ["_node"]))
                   .select(*[F.col(f"_a.{k}") for k in keys], F.col("_j._to").alias("_node")))
        reached = materialize(spark, reached, "chain_reached")
        if reached.isEmpty():
            return arms.select(*keys, F.col("_node").alias("_arm"))
        arms = materialize(spark, arms.unionByName(reached), "chain_arms")
        doubled = (jump.alias("_x").join(jump.alias("_y"), _same("_x", "_y", keys)
                                         + [F.col("_x._to") == F.col("_y._node")])
                   .select(*[F.col(f"_x.{k}") for k in keys], F.col("_x._node").alias("_node"),
                           F.col("_y._to").alias("_to")))
        jump = materialize(spark, doubled, "chain_jumps")


def rising_alerts(readings: DataFrame, key: str, ts: str, order: str, value: str,
                  horizon_ms: int, max_group_rows: int = CHAIN_GROUP_ROWS) -> DataFrame:
    """Alert when a value rises and does not fall for ``horizon_ms``.

    Per key in (ts, order): the first reading arms nothing; a strict rise arms a
    timer at ts + horizon if none is armed; a strict fall cancels it; an equal value
    changes nothing. An uncancelled timer fires and disarms. Output: key, rise_ts,
    alert_ts. Null values must be removed by the caller.
    """
    gap = horizon_ms * 1000
    data = readings.select(key, ts, order, value)
    grid = _time_grid(data, key, ts)
    prev = _previous(data, key, ts, order, grid, value)
    prev = prev.withColumns({
        "_rise": F.col(value) > F.col("_prev.v"),
        "_fall": F.col(value) < F.col("_prev.v"),
    })
    seg = _segments(prev, key, order, F.col("_fall"), grid)
    # Each segment starts with a fall (or the key's first reading), then only rises
    # and equal values. It ends where the next segment starts.
    starts = seg.groupBy(key, "_seg").agg(F.min("_tus").alias("_start"))
    ends = starts.select(key, (F.col("_seg") - 1).alias("_seg"), F.col("_start").alias("_end")).alias("_e")
    rises = seg.where(F.col("_rise")).select(key, "_seg", "_tus")
    arms = greedy_chain(rises, [key, "_seg"], "_tus", gap, max_group_rows).alias("_a")
    joined = arms.join(ends, _same("_a", "_e", [key, "_seg"]), "left").select(
        F.col(f"_a.{key}").alias(key), "_arm", "_end")
    fired = joined.where(F.col("_end").isNull() | (F.col("_arm") + F.lit(gap) < F.col("_end")))
    return fired.select(key, F.timestamp_micros("_arm").alias("rise_ts"),
                        F.timestamp_micros(F.col("_arm") + F.lit(gap)).alias("alert_ts"))


def throttled_mean(rows: DataFrame, key: str, ts: str, order: str, value: str, period_ms: int,
                   max_group_rows: int = CHAIN_GROUP_ROWS) -> DataFrame:
    """Report the all-time mean of ``value`` per key at most once per period.

    A row arms a timer at ts + period if none is armed; the timer emits the mean over
    the key's rows with ts <= fire time and disarms. Output: key, fire_ts, mean.
    Rows with a null value must be removed by the caller.
    """
    gap = period_ms * 1000
    data = rows.select(key, ts, order, value)
    grid = _time_grid(data, key, ts)
    prev = _previous(data, key, ts, order, grid)
    cut = F.col("_prev").isNull() | (F.col("_tus") - F.col("_prev.t") > F.lit(gap))
    seg = _segments(prev, key, order, cut, grid)
    fires = greedy_chain(seg.select(key, "_seg", "_tus"), [key, "_seg"], "_tus", gap, max_group_rows).select(
        key, (F.col("_arm") + F.lit(gap)).alias("_tus"))
    # Mean at each fire time: a prefix sum and count over the key's rows in time
    # order, with the fire rows placed after rows of the same instant.
    probes = fires.select(key, "_tus", F.lit(1).alias("_probe"), F.lit(None).cast("bigint").alias("_o"),
                          F.lit(None).cast(data.schema[value].dataType).alias("_v"))
    facts = data.select(key, F.unix_micros(F.col(ts)).alias("_tus"), F.lit(0).alias("_probe"),
                        F.col(order).cast("bigint").alias("_o"), F.col(value).alias("_v"))
    both = facts.unionByName(probes)
    scanned = prefix_aggregate(both, ["_tus", "_probe", "_o"], [
        Agg("_sum", "sum", F.col("_v").cast("bigint")), Agg("_n", "count", F.col("_v"))],
        keys=[key], bucket_on="_tus", grid=grid)
    return scanned.where(F.col("_probe") == 1).select(
        key, F.timestamp_micros("_tus").alias("fire_ts"),
        (F.col("_sum").cast("double") / F.col("_n")).alias("mean"))
