"""Sequential queries checked against direct, row-by-row models of their rules.

The models below walk each key's rows in order exactly as the rules read; they are
slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same, duck, rows_of_spark
from tidemark.operators.timers import greedy_chain, rising_alerts, throttled_mean
from tidemark.plans import numbers, orders, sensors

US = dt.timedelta(microseconds=1)


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // US


def _ts(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + us * US


def reconcile_model(rows, tol_us=5_000_000):
    """rows: (order_id, feed, ts_us, seq), distinct. Returns outcome tuples."""
    out = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[3]))
        waiting = None

        def emit_unmatched(w):
            left = w[1] == "app"
            out.append((key, _ts(w[2]) if left else None, w[3] if left else None,
                        None if left else _ts(w[2]), None if left else w[3], w[1],
                        "missing_right" if left else "missing_left"))

        for r in rs:
            if waiting is not None and waiting[1] != r[1] and r[2] - waiting[2] <= tol_us:
                a, b = (waiting, r) if waiting[1] == "app" else (r, waiting)
                out.append((key, _ts(a[2]), a[3], _ts(b[2]), b[3], waiting[1], "matched"))
                waiting = None
                continue
            if waiting is not None:
                if waiting[1] == r[1] and r[2] <= waiting[2] + tol_us:
                    left = waiting[1] == "app"
                    out.append((key, _ts(waiting[2]) if left else None, waiting[3] if left else None,
                                None if left else _ts(waiting[2]), None if left else waiting[3],
                                waiting[1], "superseded"))
                else:
                    emit_unmatched(waiting)
            waiting = r
        if waiting is not None:
            emit_unmatched(waiting)
    return out


def rising_model(rows, horizon_us=1_000_000):
    """rows: (sensor, ts_us, seq, temp) distinct, non-null temp."""
    out = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        prev, armed = None, None
        for _, t, _, v in rs:
            if armed is not None and armed[1] < t:
                out.append((key, _ts(armed[0]), _ts(armed[1])))
                armed = None
            if prev is not None:
                if v > prev and armed is None:
                    armed = (t, t + horizon_us)
                elif v < prev:
                    armed = None
            prev = v
        if armed is not None:
            out.append((key, _ts(armed[0]), _ts(armed[1])))
    return out


def throttled_model(rows, period_us=10_000_000):
    """rows: (source, ts_us, seq, v) with non-null v."""
    out = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        total = n = 0
        deadline = None
        for _, t, _, v in rs:
            if deadline is not None and deadline < t:
                out.append((key, _ts(deadline), round(total / n, 6)))
                deadline = None
            total += v
            n += 1
            if deadline is None:
                deadline = t + period_us
        if deadline is not None:
            out.append((key, _ts(deadline), round(total / n, 6)))
    return out


def _norm_model(rows):
    return Counter(tuple(v.isoformat() if isinstance(v, dt.datetime) else v for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_matches_model(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = duck(root).execute(
        "SELECT DISTINCT order_id, feed, epoch_us(ts), seq FROM payment_feed WHERE feed IN ('app', 'wallet')"
    ).fetchall()
    got = rows_of_spark(orders.payment_reconciliation(spark, root))
    assert got == _norm_model(reconcile_model(rows))
    # Every distinct input row appears in exactly one outcome.
    assert sum(got.values()) == len(rows) - sum(n for r, n in got.items() if r[-1] == "matched")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rising_alert_matches_model(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = duck(root).execute(
        "SELECT DISTINCT sensor_id, epoch_us(ts), seq, temperature FROM sensor_readings "
        "WHERE temperature IS NOT NULL").fetchall()
    want = _norm_model(rising_model(rows))
    assert rows_of_spark(sensors.sensor_rising_alert(spark, root)) == want
    daily = Counter()
    for (key, _, alert), n in want.items():
        daily[(key, dt.date.fromisoformat(alert[:10]))] += n
    got_daily = {(r["sensor_id"], r["day"]): r["alerts"] for r in sensors.rising_alerts_daily(spark, root).collect()}
    assert got_daily == dict(daily)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_throttled_mean_matches_model(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = duck(root).execute(
        "SELECT source, epoch_us(ts), seq, v FROM number_feed WHERE v IS NOT NULL").fetchall()
    assert rows_of_spark(numbers.throttled_mean_report(spark, root)) == _norm_model(throttled_model(rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["running_sum", "running_sum_count", "running_int_mean", "running_extrema",
                                  "running_mean", "derive_squares"])
def test_running_aggregates(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    assert_same(getattr(numbers, name)(spark, root), duck(root), getattr(numbers, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sensor_window_stats(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same(sensors.sensor_window_stats(spark, root), duck(root), sensors.SENSOR_WINDOW_STATS_SQL)


def chain_model(times, gap_us):
    """Per group, the first time arms; each next arm is the first time > arm + gap."""
    out = []
    by_key = defaultdict(list)
    for k, t in times:
        by_key[k].append(t)
    for k, ts in by_key.items():
        deadline = None
        for t in sorted(set(ts)):
            if deadline is None or t > deadline:
                out.append((k, t))
                deadline = t + gap_us
    return Counter(out)


@pytest.mark.parametrize("max_group_rows", [0, 3, 1 << 16])
def test_greedy_chain_paths_agree_with_model(spark, max_group_rows):
    # Made-up times: a dense key, a sparse one, repeated times and a null key.
    rows = [("a", t) for t in range(0, 400, 7)] + [("a", 21), ("a", 21), ("b", 5), ("b", 100), ("b", 111),
                                                   (None, 3), (None, 50), ("c", 9)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = Counter((r["k"], r["_arm"]) for r in greedy_chain(df, ["k"], "t", 20, max_group_rows).collect())
    assert got == chain_model(rows, 20)


@pytest.mark.parametrize("max_group_rows", [0, 40])
def test_timers_by_pointer_doubling(spark, data_root, max_group_rows):
    """Large segments (forced by a small limit) give the same alerts and reports."""
    root = f"{data_root}/odd"
    readings = sensors.readings(spark, root).where("temperature IS NOT NULL")
    got = rows_of_spark(rising_alerts(readings, "sensor_id", "ts", "seq", "temperature", 1000, max_group_rows))
    rows = duck(root).execute(
        "SELECT DISTINCT sensor_id, epoch_us(ts), seq, temperature FROM sensor_readings "
        "WHERE temperature IS NOT NULL").fetchall()
    assert got == _norm_model(rising_model(rows))
    feed = numbers.feed(spark, root).where("v IS NOT NULL")
    got = rows_of_spark(throttled_mean(feed, "source", "ts", "seq", "v", 10_000, max_group_rows))
    rows = duck(root).execute("SELECT source, epoch_us(ts), seq, v FROM number_feed WHERE v IS NOT NULL").fetchall()
    assert got == _norm_model(throttled_model(rows))


def _bloom_model(rows, capacity, fpp):
    """Offer each group's values in (ts, seq) order to a real bit array and count
    the offers that found at least one bit unset."""
    import xxhash

    from tidemark.operators.distinct import bloom_parameters

    bits, k = bloom_parameters(capacity, fpp)

    def spark_xxhash64(s: str) -> int:
        h = xxhash.xxh64_intdigest(s.encode("utf-8"), seed=42)
        return h - (1 << 64) if h >= 1 << 63 else h

    counts = {}
    for g in sorted({r[0] for r in rows}):
        seen, n = set(), 0
        for _, value, _, _ in sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[3])):
            if value is None:
                continue
            h1 = spark_xxhash64(value) % bits
            h2 = spark_xxhash64(value + "#2") % bits
            positions = {(h1 + i * h2) % bits for i in range(k)}
            if not positions <= seen:
                n += 1
            seen |= positions
        counts[g] = n
    return counts


def test_bloom_distinct_matches_a_sequential_filter(spark):
    from tidemark.operators.distinct import bloom_distinct

    # Made-up (group, value, ts, seq) rows: a tiny filter so false positives occur,
    # repeated values, a null value, a group holding only a null, and equal times.
    rows = [("a", f"u{i % 37}", i // 3, i) for i in range(120)]
    rows += [("b", f"v{i}", 5, i) for i in range(60)]
    rows += [("b", None, 1, 500), ("c", None, 2, 501), ("a", "u1", -4, 502)]
    df = spark.createDataFrame(rows, "g string, value string, ts bigint, seq bigint")
    got = {r["g"]: r["uv"] for r in bloom_distinct(df, ["g"], "value", order=["ts", "seq"],
                                                   capacity=20, fpp=0.2).collect()}
    want = _bloom_model(rows, capacity=20, fpp=0.2)
    assert got == want
    assert want["c"] == 0 and want["a"] < 37 and want["b"] < 60


def test_bloom_distinct_takes_more_tasks_for_more_values(spark):
    from tidemark.operators.distinct import bloom_distinct

    # Made-up visitors, dealt ten to a task.
    rows = [("ab"[i % 2], f"u{i}", i // 3, i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, value string, ts bigint, seq bigint")
    counted = bloom_distinct(df, ["g"], "value", order=["ts", "seq"], capacity=200, fpp=0.2, task_values=10)
    assert "_bit, 40)" in re.sub(r"#\d+L?", "", counted._jdf.queryExecution().executedPlan().toString())
    assert {r["g"]: r["uv"] for r in counted.collect()} == _bloom_model(rows, capacity=200, fpp=0.2)
