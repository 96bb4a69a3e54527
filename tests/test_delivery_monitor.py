"""The live order monitor: whichever feed is ahead, over restarts, and while it runs."""

import tempfile
import time

import pytest

from tests.compare import assert_same, duck, rows_of_spark
from tidemark.plans import live
from tidemark.sources.tables import stream_table
from tidemark.streaming.deliveries import monitor_deliveries
from tidemark.streaming.runner import StreamPaths, keep_running

FEEDS = ("order_events", "payment_feed", "shipments")
OVERDUE_SQL = f"""WITH s AS ({live.ORDER_DELIVERY_MONITOR_SQL}), slowest AS (SELECT least(
    (SELECT max(ts) FROM order_events WHERE event_type IN ('create', 'pay')),
    (SELECT max(ts) FROM payment_feed WHERE feed IN ('app', 'wallet')), (SELECT max(ts) FROM shipments)) AS t)
SELECT order_id, paid_ts, paid_ts + INTERVAL 1 DAY AS deadline FROM s, slowest WHERE status = 'overdue' AND paid_ts + INTERVAL 1 DAY < t"""


def _halves(spark, root, name):
    rows = spark.read.parquet(f"{root}/{name}.parquet")
    cut = rows.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    return rows.where(rows.seq <= cut), rows.where(rows.seq > cut - 20)  # some rows come again


@pytest.mark.parametrize("first", FEEDS)
def test_one_feed_ahead_and_restarts(spark, data_root, first):
    root = f"{data_root}/odd"
    folders = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in FEEDS}
    halves = {name: _halves(spark, root, name) for name in FEEDS}
    for name in FEEDS:
        halves[name][0].limit(0).write.mode("append").parquet(folders[name])
    paths = StreamPaths(tempfile.mkdtemp(prefix="monitor-"))
    arrivals = [[(first, 0), (first, 1)], [(n, 0) for n in FEEDS if n != first], [(n, 1) for n in FEEDS if n != first]]
    for arriving in arrivals:
        for name, half in arriving:
            halves[name][half].write.mode("append").parquet(folders[name])
        job = monitor_deliveries(spark, *[stream_table(spark, folders[n]) for n in FEEDS], paths)
    assert_same(job.results(), duck(root), live.ORDER_DELIVERY_MONITOR_SQL)
    assert_same(job.overdue(), duck(root), OVERDUE_SQL)


def test_takes_in_rows_while_it_runs(spark):
    """All orders here are made up: b is shipped too late for its first deadline's verdict."""
    def arrive(folder, schema, *rows):
        spark.createDataFrame(rows, schema).selectExpr("seq", "order_id", *([kind[folder]] if kind[folder] else []), "timestamp(t) AS ts").coalesce(
            1).write.mode("append").parquet(folder)

    events, pays, ships = (tempfile.mkdtemp(prefix="feed-") for _ in FEEDS)
    kind = {events: "event_type", pays: "feed", ships: None}
    arrive(events, "seq long, order_id string, event_type string, t string", (1, "a", "create", "2025-01-01"), (2, "a", "pay", "2025-01-01 01:00:00"),
           (3, "b", "create", "2025-01-01"), (4, "b", "pay", "2025-01-01 02:00:00"), (5, "c", "create", "2025-01-05"))
    arrive(pays, "seq long, order_id string, feed string, t string", (1, "a", "app", "2025-01-05"))
    arrive(ships, "seq long, order_id string, t string", (1, "a", "2025-01-02 01:00:00"), (2, "z", "2025-01-05"))
    paths = StreamPaths(tempfile.mkdtemp(prefix="monitor-"))

    def start():
        return monitor_deliveries(spark, *[stream_table(spark, f) for f in (events, pays, ships)], paths,
                                  start=lambda writer: keep_running(writer, every="1 second"))

    def wait(job, wanted):
        status = lambda: {r.order_id: r.status for r in job.results().collect()}
        end = time.time() + 120
        while status() != wanted and time.time() < end:
            time.sleep(1)
        assert status() == wanted and job.query.isActive

    job = start()
    wait(job, {"a": "shipped", "b": "overdue", "c": "unpaid"})
    job.query.processAllAvailable()
    assert [r.order_id for r in job.overdue().collect()] == ["b"] and job.progress()["batchId"] >= 0
    arrive(ships, "seq long, order_id string, t string", (3, "b", "2025-01-01 12:00:00"))
    wait(job, {"a": "shipped", "b": "shipped", "c": "unpaid"})
    job.query.processAllAvailable()
    assert job.overdue().collect() == []
    job.stop()
    arrive(events, "seq long, order_id string, event_type string, t string", (6, "d", "create", "2025-01-05"))
    job = start()
    wait(job, {"a": "shipped", "b": "shipped", "c": "unpaid", "d": "unpaid"})
    job.stop()
    assert rows_of_spark(job.results().selectExpr("confirmations")) == {(1,): 1, (0,): 3}
