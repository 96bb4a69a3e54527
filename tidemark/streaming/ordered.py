"""Streaming jobs whose rules depend on arrival order across the whole stream.

These run as ``foreachBatch`` jobs over batch operators. Each keeps its state in
one versioned table (``sinks.snapshot``): batch ``b`` computes state version
``b + 1`` from version ``b`` and writes its outputs into folders named after the
batch, overwriting them on a replay, so a restarted job neither loses nor repeats
anything. What more input could still change is kept apart, in a folder that each
run overwrites, and joins the result when a run ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import ranking
from tidemark.operators.joins import as_of_semi_join
from tidemark.operators.lateness import beyond_lateness
from tidemark.operators.scan import Agg, prefix_aggregate
from tidemark.operators.windows import with_window
from tidemark.sinks.snapshot import VersionedTable
from tidemark.sinks.tables import materialize, read_written
from tidemark.sources import topic as topics
from tidemark.streaming.runner import LiveJob, StreamPaths, run_available

_HOT_STATE = "kind string, window_start timestamp, window_end timestamp, item_id string, views bigint, hw bigint"


def _high_water(state: DataFrame) -> int | None:
    row = state.where(F.col("kind") == "hw").select("hw").first()
    return None if row is None else row[0]


def _publish(df: DataFrame, out: str, part: str) -> None:
    df.write.mode("overwrite").parquet(f"{out}/part={part}")


def hot_items_topic(spark: SparkSession, messages: DataFrame, paths: StreamPaths, n: int = 3) -> DataFrame:
    """Top ``n`` items per sliding hour from the behaviour topic.

    Valid page views count in a window only if its end is after every event time
    of earlier-arriving valid views, arrival being (broker time, partition,
    offset). Within a batch that maximum is a bucketed prefix scan; across batches
    it is carried in the state. A window is published once its end is at or below
    the high-water mark, since no later view can count in it. Invalid messages are
    set aside in a quarantine folder.
    """
    state = VersionedTable(spark, paths.output("state"), _HOT_STATE)
    out, quarantine = paths.output("windows"), paths.output("quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest = state.latest()
        if latest is not None and latest >= version:
            return
        current = state.read(latest)
        parsed = topics.parse_behavior(topics.topic_frame(batch, "user-behavior"))
        _publish(topics.quarantined(parsed), quarantine, str(batch_id))
        views = (topics.valid(parsed, ["kpartition", "koffset", "ktimestamp", "item_id", "behavior", "ts"])
                 .where((F.col("behavior") == "pv") & F.col("ts").isNotNull())
                 .withColumns({"_kt": F.unix_micros("ktimestamp"), "_tus": F.unix_micros("ts")}))
        # The steps below read the views several times; parsing the text costs more than all of them.
        views = materialize(spark, views.drop("ktimestamp", "behavior"), "page_views")
        carried = _high_water(current)
        seen = prefix_aggregate(views, ["_kt", "kpartition", "koffset"], [Agg("_m", "max", F.col("_tus"))],
                                strict=True, bucket_on="_kt")
        m = F.greatest(F.col("_m"), F.lit(carried).cast("bigint"))
        counted = with_window(seen, "ts", "1 hour", "5 minutes").where(
            m.isNull() | (F.unix_micros("window_end") > m))
        fresh = counted.groupBy("window_start", "window_end", "item_id").agg(F.count(F.lit(1)).alias("views"))
        merged = (current.where(F.col("kind") == "count").select("window_start", "window_end", "item_id", "views")
                  .unionByName(fresh).groupBy("window_start", "window_end", "item_id")
                  .agg(F.sum("views").alias("views")))
        batch_max = views.agg(F.max("_tus")).first()[0]
        hw = max(v for v in (carried, batch_max) if v is not None) if (carried or batch_max) else None
        closed = F.lit(hw is not None) & (F.unix_micros("window_end") <= F.lit(hw).cast("bigint"))
        _publish(_top(merged.where(closed), n), out, str(batch_id))
        remaining = merged.where(~closed).select(F.lit("count").alias("kind"), "*", F.lit(None).cast("bigint").alias("hw"))
        marker = spark.createDataFrame([("hw", None, None, None, None, hw)], _HOT_STATE)
        state.commit(remaining.unionByName(marker), version)

    run_available(messages.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    # Windows still open are as they stand; the next run counts on and publishes them once.
    still_open = _provisional(spark, _top(state.read().where(F.col("kind") == "count"), n), paths)
    return _published(spark, out, still_open.schema).unionByName(still_open)


def _provisional(spark: SparkSession, df: DataFrame, paths: StreamPaths) -> DataFrame:
    """``df`` written over what the last run left open."""
    df.write.mode("overwrite").parquet(paths.output("open"))
    return spark.read.schema(df.schema).parquet(paths.output("open"))


def _published(spark: SparkSession, out: str, schema) -> DataFrame:
    """What all batches have published so far."""
    return read_written(spark, out, schema).drop("part")


def _top(counts: DataFrame, n: int) -> DataFrame:
    ranked = ranking.top_n(counts, ["window_start", "window_end"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "item_id", F.col("views").cast("bigint"))


_CLICKS = "seq bigint, user_name string, url string, ts timestamp"


def control_filter(spark: SparkSession, clicks: DataFrame, controls: DataFrame, paths: StreamPaths,
                   delay_ms: int | None = None, start=run_available) -> LiveJob:
    """Clicks whose URL equals the control value holding at their time, with both feeds read
    as streams. ``start`` may be ``keep_running``.

    A control may come at any time, so the results judge all clicks by the controls known when
    they are read. The clicks are a log that each batch adds to and none rewrites.

    Where no row comes more than ``delay_ms`` behind the newest of both feeds, naming that lets
    a click be decided for good, and leave the state, once the feeds are that far past it. The
    index of controls then keeps those that still hold for a later click, so the state has the
    size of what arrives within the delay.
    """
    tagged = clicks.select(F.lit(False).alias("control"), "seq", "user_name", "url", "ts").unionByName(
        controls.select(F.lit(True).alias("control"), "seq", F.lit(None).cast("string").alias("user_name"), F.col("value").alias("url"), "ts"))
    index = VersionedTable(spark, paths.output("controls"), "seq bigint, value string, ts timestamp")
    waiting = VersionedTable(spark, paths.output("waiting"), _CLICKS)
    log, passed = paths.output("clicks"), paths.output("passed")

    def decide(some: DataFrame) -> DataFrame:
        return as_of_semi_join(some, index.read(), value_col="url")

    def settled(*tables: DataFrame) -> Column:
        """No row older than this can come any more."""
        newest = reduce(DataFrame.unionAll, [t.select("ts") for t in tables]).agg(F.max("ts")).first()[0]
        return F.timestamp_micros(F.unix_micros(F.lit(newest).cast("timestamp")) - F.lit((delay_ms or 0) * 1000))

    def in_force(known: DataFrame, since: Column) -> DataFrame:
        last = known.where(F.col("ts") < since).agg(F.max(F.struct("ts", "seq"))).first()[0]
        if last is None:
            return known
        return known.where((F.col("ts") > F.lit(last["ts"])) | ((F.col("ts") == F.lit(last["ts"])) & (F.col("seq") >= last["seq"])))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.where("control").select("seq", F.col("url").alias("value"), "ts")
        own = batch.where("NOT control AND url IS NOT NULL").drop("control")
        add = lambda known: known.unionByName(new).dropDuplicates(["seq"])
        if delay_ms is None:
            index.update(batch_id + 1, add)
            _publish(own, log, str(batch_id))
        else:
            since = settled(index.read(), waiting.read())
            index.update(batch_id + 1, lambda known: in_force(add(known), since))
            since = settled(index.read(), waiting.read(), batch)
            held = waiting.read().unionByName(own).dropDuplicates(["seq"])
            ready = F.coalesce(F.col("ts") < since, F.lit(False))
            _publish(decide(held.where(ready)), passed, str(batch_id))
            waiting.update(batch_id + 1, lambda _: held.where(~ready))
        batch.unpersist()

    def results() -> DataFrame:
        still = _published(spark, log, _CLICKS) if delay_ms is None else waiting.read()
        return _published(spark, passed, _CLICKS).unionByName(decide(still.dropDuplicates(["seq"]))).dropDuplicates(["seq"])

    query = start(tagged.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    return LiveJob(query, results)


_LATE_STATE = "kind string, url string, window_start timestamp, window_end timestamp, n bigint, high bigint, seq bigint"


def lateness_router(spark: SparkSession, clicks: DataFrame, paths: StreamPaths, delay_ms: int,
                    lateness_ms: int | None) -> tuple[DataFrame, DataFrame]:
    """Divert late clicks and count the others in 5-second windows, as clicks arrive.

    The watermark that a click meets is the largest event time of the clicks before it in
    arrival order (``seq``), minus ``delay_ms`` and 1 ms. Without ``lateness_ms``, clicks
    behind it are diverted; with it, those whose window closed more than ``lateness_ms``
    ago. Within a batch that maximum is a bucketed prefix scan; across batches the state
    carries it and the last ``seq``, so copies that come again later are dropped, and how
    clicks are split into batches changes no decision. A window leaves the state once no
    click can count in it any more.

    Returns the counts and the diverted clicks. Without ``lateness_ms`` there is one count
    per window; with it, one per window and batch that changed it.
    """
    state = VersionedTable(spark, paths.output("state"), _LATE_STATE)
    side, out = paths.output("late"), paths.output("counts")
    key = ["url", "window_start", "window_end"]

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest = state.latest()
        if latest is not None and latest >= version:
            return
        current = state.read(latest)
        high, last_seq = current.where("kind = 'high'").select("high", "seq").first() or (None, None)
        rows = batch.where(F.col("url").isNotNull()).select("seq", "url", "ts")
        if last_seq is not None:
            rows = rows.where(F.col("seq") > last_seq)
        seen = prefix_aggregate(rows, ["seq"], [Agg("_m", "max", F.unix_micros("ts"))], strict=True, dedup=True)
        met = F.greatest(F.col("_m"), F.lit(high).cast("bigint"))
        seen = with_window(seen.withColumn("wm", F.timestamp_micros(met - (delay_ms + 1) * 1000)), "ts", "5 seconds")
        late = (F.col("ts") < F.col("wm")) if lateness_ms is None else beyond_lateness(F.col("window_end"), F.col("wm"), lateness_ms)
        judged = materialize(spark, seen.select(*key, "seq", "ts", "wm", F.coalesce(late, F.lit(False)).alias("_late")), "judged_clicks")
        _publish(judged.where("_late").select("seq", "url", "ts", "wm", "window_start"), side, str(batch_id))
        fresh = judged.where("NOT _late").groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.lit(True).alias("_new"))
        counts = current.where("kind = 'count'").select(*key, "n", F.lit(False).alias("_new"))
        merged = counts.unionByName(fresh).groupBy(*key).agg(F.sum("n").alias("n"), F.max("_new").alias("_new"))
        newest, newest_seq = rows.agg(F.max(F.unix_micros("ts")), F.max("seq")).first()
        high = max((v for v in (high, newest) if v is not None), default=None)
        wm = F.timestamp_micros(F.lit(high).cast("bigint") - (delay_ms + 1) * 1000)
        closed = F.coalesce(beyond_lateness(F.col("window_end"), wm, lateness_ms or 0), F.lit(False))
        _publish(merged.where(closed if lateness_ms is None else F.col("_new")).select(*key, F.lit(batch_id).alias("batch"), "n"),
                 out, str(batch_id))
        marker = spark.createDataFrame([("high", None, None, None, None, high, newest_seq if newest_seq is not None else last_seq)],
                                       _LATE_STATE)
        state.commit(merged.where(~closed).select(F.lit("count").alias("kind"), *key, "n", F.lit(None).cast("bigint").alias("high"),
                                                  F.lit(None).cast("bigint").alias("seq")).unionByName(marker), version)

    run_available(clicks.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    counted = _published(spark, out, "url string, window_start timestamp, window_end timestamp, batch int, n bigint")
    if lateness_ms is None:
        still_open = _provisional(spark, state.read().where("kind = 'count'").select(*key, "n"), paths)
        counted = counted.select(*key, "n").unionByName(still_open)
    return counted, _published(spark, side, "seq bigint, url string, ts timestamp, wm timestamp, window_start timestamp")


_WM_STATE = "left_max bigint, right_max bigint, last_seq bigint"


def merged_watermark(spark: SparkSession, rows: DataFrame, paths: StreamPaths, left: str = "app",
                     right: str = "wallet") -> DataFrame:
    """The merged watermark of two feeds each row sees, as the rows arrive.

    Each feed's watermark is its largest event time so far minus 1 ms; the merged
    one is the smaller of the two, null until both feeds have had a row. Arrival
    order is ``seq``. Within a batch the per-feed maxima over earlier rows come from
    a bucketed prefix scan; across batches the state carries both maxima and the
    last ``seq`` processed, so a redelivered copy (same ``seq``) arriving in a later
    batch is recognised and dropped.
    """
    state = VersionedTable(spark, paths.output("state"), _WM_STATE)
    out = paths.output("rows")

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest = state.latest()
        if latest is not None and latest >= version:
            return
        carried = state.read(latest).first()
        left_max, right_max, last_seq = (carried if carried is not None else (None, None, None))
        feed_rows = batch.where(F.col("feed").isin(left, right)).select("seq", "feed", "order_id", "ts")
        if last_seq is not None:
            feed_rows = feed_rows.where(F.col("seq") > F.lit(last_seq))
        us = F.unix_micros("ts")
        seen = prefix_aggregate(feed_rows, ["seq"], [
            Agg("_left", "max", F.when(F.col("feed") == left, us)),
            Agg("_right", "max", F.when(F.col("feed") == right, us)),
        ], strict=True, dedup=True)
        lm = F.greatest(F.col("_left"), F.lit(left_max).cast("bigint"))
        rm = F.greatest(F.col("_right"), F.lit(right_max).cast("bigint"))
        wm = F.when(lm.isNotNull() & rm.isNotNull(), F.timestamp_micros(F.least(lm, rm) - F.lit(1000)))
        _publish(seen.select("seq", "feed", "order_id", "ts", wm.alias("wm")), out, str(batch_id))
        stats = feed_rows.agg(F.max(F.when(F.col("feed") == left, us)), F.max(F.when(F.col("feed") == right, us)),
                              F.max("seq")).first()

        def newest(a, b):
            return max(v for v in (a, b) if v is not None) if (a is not None or b is not None) else None

        record = (newest(left_max, stats[0]), newest(right_max, stats[1]), newest(last_seq, stats[2]))
        state.commit(spark.createDataFrame([record], _WM_STATE), version)

    run_available(rows.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    return spark.read.parquet(out).select("seq", "feed", "order_id", "ts", "wm")


_TOTAL_STATE = "source string, last_seq bigint, total bigint, n bigint, most int, least int"
_TOTAL_ROWS = "seq bigint, source string, v int, total bigint, n bigint, most int, least int"


def _totals(rows: DataFrame) -> DataFrame:
    """``rows`` (seq, source, v), one per ``seq``, with the totals of their source up to each."""
    return prefix_aggregate(rows.dropDuplicates(["seq"]), ["seq"], [
        Agg("total", "sum", F.col("v").cast("bigint")), Agg("n", "count", F.col("v")), Agg("most", "max", F.col("v")),
        Agg("least", "min", F.col("v"))], keys=["source"])


def running_totals(spark: SparkSession, rows: DataFrame, paths: StreamPaths, start=run_available) -> LiveJob:
    """Running sum, truncated mean, maximum and minimum per source, one row per input row.

    Rows count in ``seq`` order. Within a batch the totals come from a bucketed prefix scan;
    across batches the state carries each source's, so a stopped job resumes with what it
    had reached. A row that comes again is dropped. One that comes after rows of a higher
    ``seq`` is kept apart, and as long as there are such rows, the totals are computed from
    all rows when the results are read. ``start`` may be ``keep_running``.
    """
    state = VersionedTable(spark, paths.output("state"), _TOTAL_STATE, ["source"])
    out, late = paths.output("rows"), paths.output("late")

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = state.latest()
        if latest is not None and latest > batch_id:
            return
        before = state.read(latest)
        both = batch.select("seq", "source", "v").join(before, batch["source"].eqNullSafe(before["source"]), "left").select(
            "seq", batch["source"], "v", F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False)).alias("_old"))
        both = materialize(spark, both, "running_totals")
        _publish(both.where("_old").drop("_old"), late, str(batch_id))
        seen = _totals(both.where("NOT _old").drop("_old"))
        held = before.select(F.col("source").alias("_source"), F.col("total").alias("_total"), F.col("n").alias("_n"),
                             F.col("most").alias("_most"), F.col("least").alias("_least"))
        total = F.when(F.col("_total").isNull() & F.col("total").isNull(), None).otherwise(
            F.coalesce("_total", F.lit(0)) + F.coalesce("total", F.lit(0)))
        now = seen.join(held, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "seq", "source", "v", total.cast("bigint").alias("total"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            F.greatest("most", "_most").alias("most"), F.least("least", "_least").alias("least"))
        _publish(now, out, str(batch_id))
        last = spark.read.schema(_TOTAL_ROWS).parquet(f"{out}/part={batch_id}").groupBy("source").agg(
            F.max(F.struct(F.col("seq").alias("last_seq"), "total", "n", "most", "least")).alias("_s")).select("source", "_s.*")
        state.update(batch_id + 1, lambda current: current.join(
            last, current["source"].eqNullSafe(last["source"]), "left_anti").unionByName(last), last)

    def results() -> DataFrame:
        done, after = _published(spark, out, _TOTAL_ROWS), _published(spark, late, "seq bigint, source string, v int")
        # Copies of rows that were counted in time are no late rows.
        after = after.join(done.select("seq"), "seq", "left_anti")
        if not after.isEmpty():
            done = _totals(done.select("seq", "source", "v").unionByName(after))
        mean = F.when(F.col("n") > 0, F.expr("total div n"))
        return done.select("seq", "source", F.col("total").alias("running_sum"), mean.alias("running_mean"),
                           F.col("most").alias("running_max"), F.col("least").alias("running_min"))

    query = start(rows.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process))
    return LiveJob(query, results)
