"""Streaming jobs built from the batch operators.

Each function takes a streaming DataFrame and the folders of one job, and returns
the started-and-finished query (``run_available``) or the writer to start. The
results land in Parquet folders written through the file sink (exactly-once via
its metadata log) or through ``foreachBatch`` into versioned tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.numbers import seconds_to_timestamp
from tidemark.functions.text import tokens
from tidemark.functions.time import plus_ms
from tidemark.operators import sketches
from tidemark.sinks import kv
from tidemark.sinks.snapshot import VersionedTable
from tidemark.sources import topic as topics
from tidemark.streaming import keyed
from tidemark.streaming.runner import LiveJob, StreamPaths, run_available


def word_count(lines: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Running word count. Each batch's updated totals are merged into ``table``
    (one committed version per batch), whose other parts stay as they are; the state store
    keeps the totals, the checkpoint the progress, so a restart counts no line twice."""
    counts = (lines.select(F.explode(tokens(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id + 1, lambda current: current.join(batch, "word", "left_anti").unionByName(batch), batch)

    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(merge))


def consume_topic(messages: DataFrame, topic: str, out: str, checkpoint: str) -> None:
    """Copy one topic's messages (partition, offset, broker time, value) to a table.
    Committed offsets live in the checkpoint; a restart continues after them."""
    selected = topics.topic_frame(messages, topic)
    run_available(selected.writeStream.format("parquet").option("checkpointLocation", checkpoint), out)


def load_behavior(messages: DataFrame, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Incrementally load behaviour messages: valid rows and quarantined messages
    in one file-sink query partitioned by ``output`` (``rows`` or ``quarantine``),
    so the topic is read once. The sink's log makes every message land exactly once
    however often the job is stopped and restarted; readers go through the table's
    root, where that log is applied. Returns (rows, quarantine) as read back."""
    parsed = topics.parse_behavior(topics.topic_frame(messages, "user-behavior"))
    columns = ["kpartition", "koffset", *topics.BEHAVIOR_FIELDS, "ts"]
    ok = F.col("_ok")
    routed = parsed.select(*columns, F.when(~ok, F.col("value")).alias("value"),
                           F.when(ok, F.lit("rows")).otherwise(F.lit("quarantine")).alias("output"))
    table = paths.output("load")
    run_available(routed.writeStream.format("parquet").partitionBy("output")
                  .option("checkpointLocation", paths.checkpoint), table)
    loaded = messages.sparkSession.read.parquet(table)
    return (loaded.where(F.col("output") == "rows").select(*columns),
            loaded.where(F.col("output") == "quarantine").select("kpartition", "koffset", "value"))


def url_views(clicks: DataFrame, out: str, checkpoint: str, delay: str = "1 minute") -> None:
    """Views per URL in 5-second windows of arrival time, each window written once
    when the watermark (arrival time - ``delay``) passes its end."""
    counted = (clicks.withWatermark("ingest_ts", delay).where(F.col("url").isNotNull())
               .groupBy(F.window("ingest_ts", "5 seconds").alias("w"), "url")
               .agg(F.count(F.lit(1)).alias("views"))
               .select("url", "views", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")))
    run_available(counted.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint), out)


def unique_visitors(log: DataFrame, out: str, checkpoint: str) -> None:
    """Hourly unique visitors with a zero-delay watermark: distinct (window, user)
    first, then a count per window chained on the window's time, both stateful
    aggregations closing with the same watermark (append mode)."""
    views = (log.where(F.col("behavior") == "pv")
             .withColumn("ts", seconds_to_timestamp(F.col("ts_sec")))
             .where(F.col("ts").isNotNull()).withWatermark("ts", "0 seconds"))
    per_user = views.groupBy(F.window("ts", "1 hour").alias("window"), "user_id").agg(
        F.count(F.lit(1)).alias("views"))
    per_window = (per_user.groupBy(F.window(F.window_time("window"), "1 hour").alias("w"))
                  .agg(F.count("user_id").alias("uv"), F.sum("views").alias("pv"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv", "pv"))
    run_available(per_window.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint), out)


def visitor_sketches(log: DataFrame, table: VersionedTable, checkpoint: str, start=run_available) -> LiveJob:
    """Keep one sketch of the page views' users per hour in ``table`` (see ``operators.sketches``).
    Views that arrive later are added to their hour's sketch, however late they are."""
    years = F.col("ts_sec").between(-62_135_596_800, 253_402_300_799)  # 1 to 9999
    views = log.where((F.col("behavior") == "pv") & F.col("user_id").isNotNull() & years).select("user_id", "ts_sec")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = sketches.hourly_sketches(batch, "user_id", "ts_sec").persist()
        table.update(batch_id + 1, lambda stored: sketches.united(stored.unionByName(new)), new)
        new.unpersist()

    query = start(views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))
    return LiveJob(query, table.read)


def latest_url_upsert(clicks: DataFrame, table: VersionedTable, checkpoint: str,
                      skip_null_urls: bool = False) -> None:
    """Keep one row per user with the URL of their newest click (largest ``seq``).

    Each batch is reduced to its newest click per user, then merged into the table
    in one committed version: an existing user is updated only by a larger seq, a
    new user is inserted. Replayed batches find their version committed and change
    nothing; comparing seq also keeps an older click from overwriting a newer one.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if skip_null_urls:
            batch = batch.where(F.col("url").isNotNull())
        newest = (batch.groupBy("user_name").agg(F.max(F.struct("seq", "url")).alias("_c"))
                  .select("user_name", F.col("_c.url").alias("_url"), F.col("_c.seq").alias("_seq")))
        table.update(batch_id + 1, lambda current: merge_latest(current, newest), batch)

    run_available(clicks.select("user_name", "url", "seq").writeStream
                  .option("checkpointLocation", checkpoint).foreachBatch(merge))


def latest_url_to_store(clicks: DataFrame, connect: Callable[[], kv.KeyValueClient], checkpoint: str,
                        start=run_available) -> StreamingQuery:
    """Keep each user's latest URL in an external key-value store (see ``sinks.kv``). A batch
    that is replayed writes the same versions again, which the store ignores."""
    return start(clicks.select("user_name", "url", "seq").writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, _: kv.write_latest(batch, connect)))


def merge_latest(current: DataFrame, newest: DataFrame) -> DataFrame:
    """Upsert ``newest`` (user_name, _url, _seq) into ``current`` (user_name, url, seq)."""
    joined = current.join(newest, "user_name", "full_outer")
    take = F.col("_seq").isNotNull() & (F.col("seq").isNull() | (F.col("_seq") > F.col("seq")))
    return joined.select("user_name", F.when(take, F.col("_url")).otherwise(F.col("url")).alias("url"),
                         F.when(take, F.col("_seq")).otherwise(F.col("seq")).alias("seq"))


def latest_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> VersionedTable:
    """The versioned (user_name, url, seq) table, seeded with ``initial`` as version 0."""
    table = VersionedTable(spark, path, "user_name string, url string, seq bigint", ["user_name"])
    if initial is not None and table.latest() is None:
        table.commit(initial.select("user_name", "url", "seq"), 0)
    return table


def keyed_stream(stream: DataFrame, job, out: str, checkpoint: str, delay: str,
                 route: F.Column | None = None) -> None:
    """Run a per-key state machine (``streaming.keyed``) over ``stream`` and append
    its final outcomes to ``out``; with ``route``, each outcome goes to the folder of
    its output (``output=main`` or a side output)."""
    result = job.apply(stream, delay)
    writer = result.withColumn("output", route) if route is not None else result
    writer = writer.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if route is not None:
        writer = writer.partitionBy("output")
    run_available(writer, out)


def order_payment_join(events: DataFrame, payments: DataFrame, out: str, checkpoint: str) -> None:
    """Every order event with every payment of the same order, as both feeds arrive.

    Copies are collapsed by ``seq`` on each side, then a stream-stream inner join
    pairs each new row with everything already seen on the other side. The rule
    covers all history, so neither side's state may expire: state grows with the
    number of distinct rows and is spread over the shuffle partitions by order.
    """
    ev = events.dropDuplicates(["seq"]).select(
        "order_id", F.col("seq").alias("event_seq"), "event_type", F.col("ts").alias("event_ts"))
    pay = payments.dropDuplicates(["seq"]).select(
        F.col("order_id").alias("_pay_order"), F.col("seq").alias("pay_seq"), "feed", F.col("ts").alias("pay_ts"))
    pairs = ev.join(pay, ev["order_id"] == pay["_pay_order"], "inner").select(
        "order_id", "event_seq", "event_type", "event_ts", "pay_seq", "feed", "pay_ts")
    run_available(pairs.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint), out)


def shipment_interval_join(pays: DataFrame, ships: DataFrame, out: str, checkpoint: str,
                           delay: str = "1 hour", upper: str = "1 day") -> None:
    """Each payment with the shipments of its order made 0 to ``upper`` later (both
    bounds inclusive), as the order-event feed arrives.

    ``pays`` and ``ships`` are two reads of the order-event stream. Both sides are
    watermarked with ``delay``, so Spark drops a payment from state once no
    shipment within ``upper`` can still arrive, and a shipment once no payment can;
    rows later than ``delay`` behind the stream are dropped. Copies (same ``seq``
    and time) are collapsed within the watermark, so that state is bounded too.
    """
    p = (pays.where(F.col("event_type") == "pay").withWatermark("ts", delay)
         .dropDuplicates(["seq", "ts"])
         .select(F.col("order_id").alias("order_id"), F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts")))
    s = (ships.where(F.col("event_type") == "ship").withWatermark("ts", delay)
         .dropDuplicates(["seq", "ts"])
         .select(F.col("order_id").alias("_ship_order"), F.col("seq").alias("ship_seq"),
                 F.col("ts").alias("ship_ts")))
    cond = ((p["order_id"] == s["_ship_order"]) & (s["ship_ts"] >= p["pay_ts"])
            & (s["ship_ts"] <= p["pay_ts"] + F.expr(f"INTERVAL {upper}")))
    pairs = p.join(s, cond, "inner").select("order_id", "pay_seq", "pay_ts", "ship_seq", "ship_ts")
    run_available(pairs.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint), out)


def early_window_counts(clicks: DataFrame, url: str, out: str, checkpoint: str, delay: str,
                        size_s: int = 10) -> None:
    """Live running count of one URL's views at every whole second inside each
    ``size_s`` window, plus a final count at the window's last millisecond. Each
    (URL, window) is its own key in ``keyed.EARLY_WINDOW``, so state is per window
    and is removed once the window's final count is out."""
    size_us = size_s * 1_000_000
    window_us = F.floor(F.unix_micros("ts") / F.lit(size_us)).cast("bigint") * F.lit(size_us)
    rows = (clicks.where(F.col("url") == F.lit(url))
            .withColumn("window_us", window_us)
            .withColumn("window_key", F.concat_ws("|", F.col("url"), F.col("window_us").cast("string"))))
    keyed_stream(rows, keyed.EARLY_WINDOW, out, checkpoint, delay)


def followups(messages: DataFrame, topic: str, delay_ms: int, out: str, checkpoint: str) -> None:
    """One follow-up per key and time, ``delay_ms`` after each valid keyed message. A
    message may come again at any time, so the follow-ups given are remembered for good:
    state grows with their number and is spread over the shuffle partitions."""
    ticks = topics.valid(topics.parse_keyed_line(topics.topic_frame(messages, topic)), ["key", "ts"])
    due = ticks.where(F.col("ts").isNotNull()).select("key", plus_ms(F.col("ts"), delay_ms).alias("fire_ts")).dropDuplicates()
    run_available(due.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint), out)
