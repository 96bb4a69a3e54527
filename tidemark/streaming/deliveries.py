"""Live status of orders from creation to shipment, over three feeds that run apart.

What decides an order is kept as facts (order, kind, time) in a table split by order. Facts are
sets and minima, so it doesn't matter which feed is ahead, how late a row comes, whether it
comes twice, or where a batch ends. Each batch adds its facts to the parts that its orders fall
into and settles those orders again.

A paid order that is not shipped waits until the slowest feed has passed its deadline; then it
goes to the side output of overdue orders, and leaves it again should its parcel turn up late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import plus_ms
from tidemark.operators.scan import Agg, prefix_aggregate
from tidemark.sinks.snapshot import VersionedTable
from tidemark.streaming.runner import LiveJob, StreamPaths, run_available

CREATED, PAID, SHIPPED = "create", "pay", "ship"
CONFIRMING = ("app", "wallet")
DAY_MS = 86_400_000
_FACTS = "order_id string, kind string, ts timestamp"
_WAITING = "order_id string, paid_ts timestamp, deadline timestamp"


def order_facts(events: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """The rows of the three feeds that decide an order: its creation and payments, which
    feeds confirm it, and its parcels; with the ``feed`` that each comes from."""
    row = lambda table, feed, kind: table.select(F.lit(feed).alias("feed"), "order_id", kind.alias("kind"), "ts")
    return (row(events.where(F.col("event_type").isin(CREATED, PAID)), "orders", F.col("event_type"))
            .unionByName(row(payments.where(F.col("feed").isin(*CONFIRMING)), "payments", F.col("feed")))
            .unionByName(row(shipments, "shipments", F.lit(SHIPPED))))


def settle(facts: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """One row per order that was created: its first creation, the first payment from then on,
    how many feeds confirm it, and the first parcel within ``within_ms`` of that payment.

    Times are found by minima and joins on the order, never by gathering an order's rows."""
    times = lambda kind, name: facts.where(F.col("kind") == kind).select("order_id", F.col("ts").alias(name))
    orders = times(CREATED, "_t").groupBy("order_id").agg(F.min("_t").alias("created_ts"))
    paid = orders.join(times(PAID, "_t"), "order_id").where("_t >= created_ts").groupBy("order_id").agg(F.min("_t").alias("paid_ts"))
    deadline = plus_ms(F.col("paid_ts"), within_ms)
    shipped = paid.join(times(SHIPPED, "_t"), "order_id").where((F.col("_t") >= F.col("paid_ts")) & (F.col("_t") <= deadline)).groupBy(
        "order_id").agg(F.min("_t").alias("shipped_ts"))
    confirmed = facts.where(F.col("kind").isin(*CONFIRMING)).select("order_id", "kind").distinct().groupBy("order_id").agg(
        F.count("kind").alias("confirmations"))
    return (orders.join(paid, "order_id", "left").join(confirmed, "order_id", "left").join(shipped, "order_id", "left")
            .select("order_id", "created_ts", "paid_ts", F.coalesce("confirmations", F.lit(0)).alias("confirmations"), "shipped_ts"))


def with_status(settled: DataFrame) -> DataFrame:
    """The status of each order once every deadline has passed."""
    return settled.withColumn("status", F.when(F.col("paid_ts").isNull(), "unpaid").when(F.col("shipped_ts").isNull(), "overdue")
                              .otherwise("shipped"))


@dataclass(frozen=True)
class DeliveryMonitor(LiveJob):
    """``results`` gives the status of every order as if all deadlines had passed;
    ``overdue`` those whose deadline the slowest feed has passed."""

    side: VersionedTable

    def overdue(self) -> DataFrame:
        return self.side.read()


@dataclass(frozen=True)
class ParcelAudit(LiveJob):
    """``results`` gives every parcel with its verdict; ``unpaid`` those without a payment."""

    side: VersionedTable

    def unpaid(self) -> DataFrame:
        return self.side.read()


def monitor_deliveries(spark: SparkSession, events: DataFrame, payments: DataFrame, shipments: DataFrame, paths: StreamPaths,
                       within_ms: int = DAY_MS, start=run_available) -> DeliveryMonitor:
    """Watch the orders of three streams. ``start`` may be ``keep_running``.

    Each table is committed once per batch, and what a batch moves from the waiting to the
    overdue orders is committed there first, so a batch that is replayed after a stop finishes
    what was left undone."""
    facts = VersionedTable(spark, paths.output("facts"), _FACTS, ["order_id"])
    clocks = VersionedTable(spark, paths.output("clocks"), "feed string, ts timestamp")
    waiting = VersionedTable(spark, paths.output("waiting"), _WAITING, ["order_id"])
    overdue = VersionedTable(spark, paths.output("overdue"), _WAITING, ["order_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch = batch.persist()
        new = batch.select("order_id", "kind", F.when(~F.col("kind").isin(*CONFIRMING), F.col("ts")).alias("ts"))
        facts.update(version, lambda known: known.unionByName(new).distinct(), new)
        clocks.update(version, lambda known: known.unionByName(batch.select("feed", "ts")).groupBy("feed").agg(F.max("ts").alias("ts")))
        slowest, feeds = clocks.read().agg(F.min("ts"), F.count("feed")).first()
        passed = F.lit(slowest if feeds == 3 else None).cast("timestamp")
        due = F.coalesce(F.col("deadline") < passed, F.lit(False))

        orders = batch.select("order_id").distinct()
        own = facts.read(parts=facts.touched(orders)).join(orders, "order_id", "left_semi")
        open_now = settle(own, within_ms).where("paid_ts IS NOT NULL AND shipped_ts IS NULL").select(
            "order_id", "paid_ts", plus_ms(F.col("paid_ts"), within_ms).alias("deadline"))
        still = waiting.read().join(orders, "order_id", "left_anti").unionByName(open_now).persist()
        late = still.where(due)
        overdue.update(version, lambda known: known.join(orders, "order_id", "left_anti").join(
            late.select("order_id"), "order_id", "left_anti").unionByName(late), orders.unionByName(late.select("order_id")))
        waiting.update(version, lambda known: still.where(~due))
        still.unpersist()
        batch.unpersist()

    rows = order_facts(events, payments, shipments)
    query = start(rows.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    return DeliveryMonitor(query, lambda: with_status(settle(facts.read(), within_ms)), overdue)


_TRACKS = "order_id string, ts timestamp, parcel_seq bigint"  # a payment has no parcel


def judge_parcels(tracks: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Every parcel of ``tracks`` with the latest payment of its order up to its scan.

    That is a running maximum over the order's payments and parcels in time, so one order
    with many of both neither pairs them up nor is one task."""
    seen = prefix_aggregate(tracks.withColumn("_us", F.unix_micros("ts")), ["_us"], [
        Agg("paid_ts", "max", F.when(F.col("parcel_seq").isNull(), F.col("ts")))], keys=["order_id"])
    status = F.when(F.col("paid_ts").isNull(), "unpaid").when(F.col("ts") <= plus_ms(F.col("paid_ts"), within_ms), "in_time").otherwise("late")
    return seen.where("parcel_seq IS NOT NULL").select("parcel_seq", "order_id", F.col("ts").alias("scan_ts"), "paid_ts", status.alias("status"))


def audit_parcels(spark: SparkSession, events: DataFrame, shipments: DataFrame, paths: StreamPaths, within_ms: int = DAY_MS,
                  start=run_available) -> ParcelAudit:
    """Judge the parcels of one stream by the payments of another. Either may be ahead of the
    other by any time: a payment that comes late changes the verdict on its order's parcels."""
    tracks = VersionedTable(spark, paths.output("tracks"), _TRACKS, ["order_id"])
    unpaid = VersionedTable(spark, paths.output("unpaid"), "parcel_seq bigint, order_id string, scan_ts timestamp", ["order_id"])
    paid = events.where(F.col("event_type") == PAID).select("order_id", "ts", F.lit(None).cast("bigint").alias("parcel_seq"))
    rows = paid.unionByName(shipments.select("order_id", "ts", F.col("seq").alias("parcel_seq")))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tracks.update(batch_id + 1, lambda known: known.unionByName(batch).distinct(), batch)
        orders = batch.select("order_id").distinct()
        own = tracks.read(parts=tracks.touched(orders)).join(orders, "order_id", "left_semi")
        open_now = judge_parcels(own, within_ms).where("status = 'unpaid'").select("parcel_seq", "order_id", "scan_ts")
        unpaid.update(batch_id + 1, lambda known: known.join(orders, "order_id", "left_anti").unionByName(open_now), orders)
        batch.unpersist()

    query = start(rows.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    return ParcelAudit(query, lambda: judge_parcels(tracks.read(), within_ms), unpaid)
