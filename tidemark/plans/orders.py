"""Jobs over the order lifecycle (``order_events``) and the two payment feeds
(``payment_feed``, feeds ``app`` and ``wallet``).

Redelivered copies share ``seq``; order ids and event types are compared exactly,
so ``PAY`` or `` pay`` are other events and ``ord1 `` is another order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import plus_ms
from tidemark.operators import joins, sequences
from tidemark.operators.scan import Agg, prefix_aggregate
from tidemark.sinks.tables import write_routes
from tidemark.sources.tables import distinct_rows, read_table

LEFT_FEED, RIGHT_FEED = "app", "wallet"


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "order_events"))


def payments(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "payment_feed"))


def reconcile_payments(pay: DataFrame, tolerance_ms: int = 5000) -> DataFrame:
    """One-to-one reconciliation of the app (left) and wallet (right) feeds."""
    rows = pay.where(F.col("feed").isin(LEFT_FEED, RIGHT_FEED))
    return joins.reconcile(rows, key="order_id", side="feed", ts="ts", order="seq",
                           left_value=LEFT_FEED, right_value=RIGHT_FEED, tolerance_ms=tolerance_ms)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Matches go to the main output, unmatched and superseded rows to a side
    output; both are written and returned together."""
    result = reconcile_payments(payments(spark, root))
    routed = result.withColumn("output", F.when(F.col("status") == "matched", "main").otherwise("side"))
    _, written = write_routes(spark, routed, "output", "payment_reconciliation")
    return written.drop("output")


def order_timeouts(events: DataFrame, limit_ms: int = 5000) -> DataFrame:
    out = sequences.followed_within(events, key="order_id", ts="ts", order="seq", kind="event_type",
                                    start="create", end="pay", limit_ms=limit_ms)
    return out.select("order_id", F.col("seq").alias("start_seq"), F.col("ts").alias("start_ts"),
                      "end_ts", "deadline", "status")


def order_timeout_detection(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid within 5 s of creation (main output); timed-out and broken
    attempts go to their own outputs."""
    result = order_timeouts(order_events(spark, root))
    routed = result.withColumn("output", F.when(F.col("status") == "matched", "main")
                               .when(F.col("status") == "timeout", "timeout").otherwise("broken"))
    _, written = write_routes(spark, routed, "output", "order_timeout_detection")
    return written.drop("output")


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Order events and payment confirmations as one (order_id, type, ts) stream,
    every row kept."""
    ev = read_table(spark, root, "order_events").select(
        F.lit("order_events").alias("source"), "seq", "order_id", F.col("event_type").alias("type"), "ts")
    pay = read_table(spark, root, "payment_feed").select(
        F.lit("payment_feed").alias("source"), "seq", "order_id", F.col("feed").alias("type"), "ts")
    return ev.unionByName(pay)


def union_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """The merged watermark of the app and wallet feeds each row sees: the smaller
    of the two feeds' (max ts so far - 1 ms) over earlier rows, null until both
    feeds have had a row."""
    rows = read_table(spark, root, "payment_feed").where(F.col("feed").isin(LEFT_FEED, RIGHT_FEED))
    rows = rows.select("seq", "feed", "order_id", "ts")
    seen = prefix_aggregate(rows, ["seq"], [
        Agg("_left", "max", F.when(F.col("feed") == LEFT_FEED, F.col("ts"))),
        Agg("_right", "max", F.when(F.col("feed") == RIGHT_FEED, F.col("ts"))),
    ], strict=True, dedup=True)
    wm = F.when(F.col("_left").isNotNull() & F.col("_right").isNotNull(),
                plus_ms(F.least("_left", "_right"), -1))
    return seen.select("seq", "feed", "order_id", "ts", wm.alias("wm"))


def order_payment_equi_join(spark: SparkSession, root: str) -> DataFrame:
    """Every order event with every payment of the same order, over all history."""
    ev = order_events(spark, root).select(
        "order_id", F.col("seq").alias("event_seq"), "event_type", F.col("ts").alias("event_ts"))
    pay = payments(spark, root).select(
        "order_id", F.col("seq").alias("pay_seq"), "feed", F.col("ts").alias("pay_ts"))
    return joins.equi_join(ev, pay, ["order_id"]).select(
        "order_id", "event_seq", "event_type", "event_ts", "pay_seq", "feed", "pay_ts")


def shipment_interval_join(spark: SparkSession, root: str, upper_ms: int = 86_400_000) -> DataFrame:
    """Each payment with the shipments of its order 0 to 1 day later (inclusive)."""
    ev = order_events(spark, root)
    pay = ev.where(F.col("event_type") == "pay").select(
        "order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    ship = ev.where(F.col("event_type") == "ship").select(
        "order_id", F.col("seq").alias("ship_seq"), F.col("ts").alias("ship_ts"))
    return joins.interval_join(pay, ship, ["order_id"], "pay_ts", "ship_ts", 0, upper_ms).select(
        "order_id", "pay_seq", "pay_ts", "ship_seq", "ship_ts")


# Reference SQL (DuckDB) for the queries above that SQL states directly.

ORDER_TIMEOUT_DETECTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_events),
n AS (SELECT *, lead(event_type) OVER w AS nk, lead(ts) OVER w AS nt FROM d
      WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
s AS (SELECT *, nt IS NULL OR epoch_us(nt) - epoch_us(ts) >= 5000000 AS timed_out FROM n WHERE event_type = 'create')
SELECT order_id, seq AS start_seq, ts AS start_ts, CASE WHEN timed_out THEN NULL ELSE nt END AS end_ts,
       ts + INTERVAL 5 SECOND AS deadline,
       CASE WHEN timed_out THEN 'timeout' WHEN nk = 'pay' THEN 'matched' ELSE 'broken' END AS status
FROM s"""

UNION_FEEDS_SQL = """
SELECT 'order_events' AS source, seq, order_id, event_type AS type, ts FROM order_events
UNION ALL
SELECT 'payment_feed', seq, order_id, feed, ts FROM payment_feed"""

UNION_WATERMARKED_SQL = """
WITH d AS (SELECT DISTINCT seq, feed, order_id, ts FROM payment_feed WHERE feed IN ('app', 'wallet')),
m AS (SELECT *, max(CASE WHEN feed = 'app' THEN ts END) OVER w AS a,
             max(CASE WHEN feed = 'wallet' THEN ts END) OVER w AS b
      FROM d WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, feed, order_id, ts,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) - INTERVAL 1 MILLISECOND END AS wm
FROM m"""

ORDER_PAYMENT_EQUI_JOIN_SQL = """
WITH e AS (SELECT DISTINCT seq, order_id, event_type, ts FROM order_events),
p AS (SELECT DISTINCT seq, order_id, feed, ts FROM payment_feed)
SELECT e.order_id, e.seq AS event_seq, e.event_type, e.ts AS event_ts, p.seq AS pay_seq, p.feed, p.ts AS pay_ts
FROM e JOIN p ON e.order_id = p.order_id"""

SHIPMENT_INTERVAL_JOIN_SQL = """
WITH d AS (SELECT DISTINCT seq, order_id, event_type, ts FROM order_events)
SELECT p.order_id, p.seq AS pay_seq, p.ts AS pay_ts, s.seq AS ship_seq, s.ts AS ship_ts
FROM d p JOIN d s ON p.order_id = s.order_id
WHERE p.event_type = 'pay' AND s.event_type = 'ship' AND s.ts >= p.ts AND s.ts <= p.ts + INTERVAL 1 DAY"""
