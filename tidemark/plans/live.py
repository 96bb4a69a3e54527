"""Live jobs over the shop's tables, run as streaming queries to the end of what is
available. Each returns the job's output table once the run has finished."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sketches import SKETCHES, count_spans
from tidemark.plans import clicks as _clicks
from tidemark.plans import feeds as _feeds
from tidemark.plans import logins as _logins
from tidemark.plans import orders as _orders
from tidemark.plans import text as _text
from tidemark.session import run_dir
from tidemark.sinks import kv
from tidemark.sinks.snapshot import VersionedTable
from tidemark.sources.tables import read_table, stream_source
from tidemark.streaming import deliveries, jobs, keyed, ordered
from tidemark.streaming.runner import StreamPaths


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the text lines read as a stream, kept in a versioned table."""
    paths = StreamPaths.fresh(spark, "word_count_stream")
    table = VersionedTable(spark, paths.output("counts"), "word string, count bigint", ["word"])
    jobs.word_count(stream_source(spark, root, "text_lines"), table, paths.checkpoint)
    return table.read()


def topic_consume(spark: SparkSession, root: str, topic: str = "user-behavior") -> DataFrame:
    """The behaviour topic's messages from the earliest offset."""
    paths = StreamPaths.fresh(spark, "topic_consume")
    jobs.consume_topic(stream_source(spark, root, "feed_messages"), topic, paths.output(), paths.checkpoint)
    return spark.read.parquet(paths.output()).select("kpartition", "koffset", "ktimestamp", "value")


def resumable_behavior_load(spark: SparkSession, root: str) -> DataFrame:
    """The behaviour topic loaded incrementally into a table (invalid messages to a
    quarantine table)."""
    paths = StreamPaths.fresh(spark, "resumable_behavior_load")
    rows, _ = jobs.load_behavior(stream_source(spark, root, "feed_messages"), paths)
    return rows


def latest_url_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The latest-URL table after merging the click feed into the stored snapshot."""
    paths = StreamPaths.fresh(spark, "latest_url_table_upsert")
    table = jobs.latest_table(spark, paths.output("table"), read_table(spark, root, "url_snapshot"))
    jobs.latest_url_upsert(stream_source(spark, root, "url_visits"), table, paths.checkpoint)
    return table.read()


def latest_url_kv_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest non-null URL as written to a key-value store; the store
    here is a versioned table, and ``jobs.latest_url_to_store`` writes to external ones."""
    paths = StreamPaths.fresh(spark, "latest_url_kv_upsert")
    table = jobs.latest_table(spark, paths.output("store"))
    jobs.latest_url_upsert(stream_source(spark, root, "url_visits"), table, paths.checkpoint,
                           skip_null_urls=True)
    return kv.store_rows(table.read())


def order_payment_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """Order events joined with payments of the same order over all history, with
    both feeds read as streams."""
    paths = StreamPaths.fresh(spark, "order_payment_join_stream")
    jobs.order_payment_join(stream_source(spark, root, "order_events"), stream_source(spark, root, "payment_feed"),
                            paths.output(), paths.checkpoint)
    return spark.read.parquet(paths.output()).select(
        "order_id", "event_seq", "event_type", "event_ts", "pay_seq", "feed", "pay_ts")


def shipment_interval_join_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payments paired with their order's shipments 0 to 1 day later, as the
    order-event feed arrives, with state bounded by a one-hour watermark."""
    paths = StreamPaths.fresh(spark, "shipment_interval_join_stream")
    jobs.shipment_interval_join(stream_source(spark, root, "order_events"), stream_source(spark, root, "order_events"),
                                paths.output(), paths.checkpoint)
    return spark.read.parquet(paths.output()).select("order_id", "pay_seq", "pay_ts", "ship_seq", "ship_ts")


def union_watermarked_stream(spark: SparkSession, root: str) -> DataFrame:
    """The merged watermark of the app and wallet payment feeds each row sees, as
    the payment feed arrives."""
    paths = StreamPaths.fresh(spark, "union_watermarked_stream")
    return ordered.merged_watermark(spark, stream_source(spark, root, "payment_feed"), paths)


def hot_items_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live trending-items job over the behaviour topic: top three items per
    sliding hour, each window published once it can no longer change."""
    paths = StreamPaths.fresh(spark, "hot_items_stream")
    return ordered.hot_items_topic(spark, stream_source(spark, root, "feed_messages"), paths)


def control_filter_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clicks filtered by the control value holding at their time, with clicks and
    controls both read as streams."""
    paths = StreamPaths.fresh(spark, "control_filter_stream")
    return ordered.control_filter(spark, stream_source(spark, root, "url_visits"),
                                  stream_source(spark, root, "url_controls"), paths).results()


def late_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clicks behind the watermark that they meet go to a side output, the rest are
    counted per 5-second window. Returns the window counts."""
    paths = StreamPaths.fresh(spark, "late_rows_stream")
    return ordered.lateness_router(spark, stream_source(spark, root, "url_visits"), paths,
                                   delay_ms=0, lateness_ms=None)[0]


def allowed_lateness_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live window counts with 5 s disorder and 5 s allowed lateness: every batch
    publishes corrected counts for the windows it touched; clicks later than the
    allowance go to a side output. Returns the published counts."""
    paths = StreamPaths.fresh(spark, "allowed_lateness_stream")
    return ordered.lateness_router(spark, stream_source(spark, root, "url_visits"), paths,
                                   delay_ms=5000, lateness_ms=5000)[0]


END = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
LATENESS = "12 hours"  # how far behind the newest event a row may arrive


def _to_the_end(spark: SparkSession, root: str, table: str, end_row: dict, start) -> None:
    """Run ``start(stream)`` over ``table``, then again, from the same checkpoint, over one
    more row far in the future. That row moves the watermark past every window and
    deadline, as new data would on a live feed; it has a key of its own and its own window
    never closes, so no output holds it."""
    rows = read_table(spark, root, table)
    closing = run_dir(spark, f"end_of_{table}")
    rows.limit(0).write.parquet(closing)
    for last in (False, True):
        if last:
            row = dict.fromkeys(rows.columns) | {"seq": (1 << 63) - 1} | end_row
            spark.createDataFrame([tuple(row.values())], rows.schema).write.mode("append").parquet(closing)
        start(stream_source(spark, root, table).unionByName(spark.readStream.schema(rows.schema).parquet(closing)))


def url_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL in 5-second windows of arrival time, each written once it closes."""
    paths = StreamPaths.fresh(spark, "url_views_stream")
    _to_the_end(spark, root, "url_visits", {"user_name": "", "url": "", "ts": END, "ingest_ts": END},
                lambda s: jobs.url_views(s, paths.output(), paths.checkpoint, delay="1 hour"))
    return spark.read.parquet(paths.output())


def unique_visitors_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly unique visitors, with hours closed by a watermark without delay."""
    paths = StreamPaths.fresh(spark, "unique_visitors_stream")
    _to_the_end(spark, root, "user_behavior", {"behavior": "pv", "ts_sec": int(END.timestamp())},
                lambda s: jobs.unique_visitors(s, paths.output(), paths.checkpoint))
    return spark.read.parquet(paths.output()).select("window_start", "window_end", "uv")


def _keyed(spark: SparkSession, root: str, table: str, end_row: dict, job: keyed.KeyedJob, name: str,
           route: F.Column | None = None) -> DataFrame:
    paths = StreamPaths.fresh(spark, name)
    _to_the_end(spark, root, table, end_row,
                lambda s: jobs.keyed_stream(s, job, paths.output(), paths.checkpoint, LATENESS, route))
    return spark.read.parquet(paths.output()).select(*job.output_schema_names())


def reconciliation_stream(spark: SparkSession, root: str) -> DataFrame:
    """App and wallet payments paired as they arrive; what stays unpaired goes to a side output."""
    route = F.when(F.col("status") == "matched", "main").otherwise("side")
    return _keyed(spark, root, "payment_feed", {"order_id": "", "feed": "app", "ts": END}, keyed.RECONCILE,
                  "reconciliation_stream", route)


def order_timeout_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid within 5 seconds of creation; timeouts and broken attempts go to their own outputs."""
    route = F.when(F.col("status") == "timeout", "timeout").when(F.col("status") == "matched", "main").otherwise("broken")
    return _keyed(spark, root, "order_events", {"order_id": "", "event_type": "end", "ts": END, "ingest_ts": END},
                  keyed.ORDER_TIMEOUT, "order_timeout_stream", route)


def rising_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for sensors whose temperature rises and then does not fall for a second."""
    return _keyed(spark, root, "sensor_readings", {"sensor_id": "", "ts": END, "ingest_ts": END, "temperature": 0.0},
                  keyed.RISING_ALERT, "rising_alert_stream")


def login_failure_stream(spark: SparkSession, root: str) -> DataFrame:
    """Three failed logins of one user in a row."""
    return _keyed(spark, root, "login_events", {"user_id": -1, "outcome": "end", "ts": END}, keyed.FAILED_LOGINS,
                  "login_failure_stream")


def login_failure_runs_stream(spark: SparkSession, root: str) -> DataFrame:
    """Three failed logins of one user in a row, with their times as a list."""
    return login_failure_stream(spark, root).select(
        "user_id", "first_seq", F.array("first_ts", "second_ts", "third_ts").alias("fail_times"))


def running_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running sum, mean, maximum and minimum of each source's numbers as they arrive."""
    paths = StreamPaths.fresh(spark, "running_totals_stream")
    return ordered.running_totals(spark, stream_source(spark, root, "number_feed"), paths).results()


def active_visitors_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of the last day and the last week at every hour with page views,
    estimated from stored hourly sketches that the log is loaded into as it arrives."""
    paths = StreamPaths.fresh(spark, "active_visitors_report")
    table = VersionedTable(spark, paths.output("sketches"), SKETCHES, ["hour"])
    stored = jobs.visitor_sketches(stream_source(spark, root, "user_behavior"), table, paths.checkpoint).results()
    counts = count_spans(stored, {"day_visitors": 24, "week_visitors": 168})
    return counts.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "day_visitors", "week_visitors")


def parcel_payment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each scanned parcel's order was paid within the day before, longer ago or not at
    all; parcels of unpaid orders also go to a side output."""
    feeds = [stream_source(spark, root, name) for name in ("order_events", "shipments")]
    return deliveries.audit_parcels(spark, *feeds, StreamPaths.fresh(spark, "parcel_payment_audit")).results()


def order_delivery_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Every order from creation through payment and its confirmation to shipment; paid orders
    that no carrier picked up within a day also go to a side output."""
    feeds = [stream_source(spark, root, name) for name in ("order_events", "payment_feed", "shipments")]
    return deliveries.monitor_deliveries(spark, *feeds, StreamPaths.fresh(spark, "order_delivery_monitor")).results()


def event_time_followup_stream(spark: SparkSession, root: str) -> DataFrame:
    """One follow-up per key and time, 9,999 ms after each valid tick, as ticks arrive."""
    paths = StreamPaths.fresh(spark, "event_time_followup_stream")
    jobs.followups(stream_source(spark, root, "feed_messages"), _feeds.TICKS_TOPIC, 9_999, paths.output(), paths.checkpoint)
    return spark.read.parquet(paths.output()).select("key", "fire_ts")


def throttled_mean_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each source's all-time mean, at most once per 10 seconds of event time."""
    return _keyed(spark, root, "number_feed", {"source": "", "v": 0, "ts": END}, keyed.THROTTLED_MEAN,
                  "throttled_mean_stream")


def early_window_stream(spark: SparkSession, root: str, url: str = "/index") -> DataFrame:
    """The running count of one URL's views at every whole second of each 10-second window."""
    paths = StreamPaths.fresh(spark, "early_window_stream")
    _to_the_end(spark, root, "url_visits", {"user_name": "", "url": url, "ts": END, "ingest_ts": END},
                lambda s: jobs.early_window_counts(s, url, paths.output(), paths.checkpoint, LATENESS))
    return spark.read.parquet(paths.output()).select(*keyed.EARLY_WINDOW.output_schema_names())


# Reference SQL (DuckDB): once a run has consumed everything, each live job's
# output equals the batch query's.

WORD_COUNT_STREAM_SQL = _text.WORD_COUNT_FILE_SQL

TOPIC_CONSUME_SQL = "SELECT kpartition, koffset, ktimestamp, value FROM feed_messages WHERE topic = 'user-behavior'"

RESUMABLE_BEHAVIOR_LOAD_SQL = _feeds.BEHAVIOR_CSV_INGEST_SQL

ORDER_PAYMENT_JOIN_STREAM_SQL = _orders.ORDER_PAYMENT_EQUI_JOIN_SQL

SHIPMENT_INTERVAL_JOIN_STREAM_SQL = _orders.SHIPMENT_INTERVAL_JOIN_SQL

UNION_WATERMARKED_STREAM_SQL = _orders.UNION_WATERMARKED_SQL

CONTROL_FILTER_STREAM_SQL = _clicks.CONTROL_FILTER_VISITS_SQL

LATEST_URL_TABLE_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT user_name, url, seq FROM url_visits
           QUALIFY seq = max(seq) OVER (PARTITION BY user_name)),
j AS (SELECT coalesce(c.user_name, s.user_name) AS user_name, s.url AS s_url, s.seq AS s_seq,
             c.url AS c_url, c.seq AS c_seq
      FROM url_snapshot s FULL OUTER JOIN c ON s.user_name = c.user_name)
SELECT user_name, CASE WHEN c_seq IS NOT NULL AND (s_seq IS NULL OR c_seq > s_seq) THEN c_url ELSE s_url END AS url,
       CASE WHEN c_seq IS NOT NULL AND (s_seq IS NULL OR c_seq > s_seq) THEN c_seq ELSE s_seq END AS seq
FROM j"""

LATEST_URL_KV_UPSERT_SQL = """
SELECT DISTINCT user_name, url FROM url_visits WHERE url IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_name)"""

HOT_ITEMS_STREAM_SQL = """
WITH p AS (SELECT kpartition, koffset, ktimestamp, string_split(regexp_replace(value, ',+$', ''), ',') AS f,
                  regexp_replace(value, ',+$', '') AS stripped
           FROM feed_messages WHERE topic = 'user-behavior'),
v AS (SELECT kpartition, koffset, ktimestamp, f[2] AS item_id, CAST(f[5] AS BIGINT) AS sec FROM p
      WHERE stripped <> '' AND len(f) = 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
        AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AND f[4] = 'pv'),
m AS (SELECT *, max(sec) OVER (ORDER BY ktimestamp, kpartition, koffset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM v),
w AS (SELECT item_id, m, CAST(floor(sec / 300.0) AS BIGINT) * 300 - k * 300 AS ws FROM m, range(12) t(k)),
c AS (SELECT ws, item_id, count(*) AS views FROM w WHERE m IS NULL OR ws + 3600 > m GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rank FROM c)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, CAST(rank AS INTEGER) AS rank,
       item_id, views
FROM r WHERE rank <= 3"""

LOGIN_FAILURE_RUNS_STREAM_SQL = _logins.LOGIN_FAILURE_RUNS_SQL

EVENT_TIME_FOLLOWUP_STREAM_SQL = _feeds.EVENT_TIME_FOLLOWUP_SQL

RUNNING_TOTALS_STREAM_SQL = """
SELECT seq, source, CAST(sum(v) OVER w AS BIGINT) AS running_sum, CAST(sum(v) OVER w // count(v) OVER w AS BIGINT) AS running_mean,
       max(v) OVER w AS running_max, min(v) OVER w AS running_min
FROM number_feed WINDOW w AS (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ORDER_DELIVERY_MONITOR_SQL = """
WITH c AS (SELECT order_id, min(ts) AS created_ts FROM order_events WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT c.order_id, min(e.ts) AS paid_ts FROM c JOIN order_events e ON e.order_id = c.order_id AND e.event_type = 'pay'
      AND e.ts >= created_ts GROUP BY c.order_id),
f AS (SELECT order_id, count(DISTINCT feed) AS confirmations FROM payment_feed WHERE feed IN ('app', 'wallet') GROUP BY order_id),
s AS (SELECT p.order_id, min(ts) AS shipped_ts FROM p JOIN shipments s ON s.order_id = p.order_id
      AND ts BETWEEN paid_ts AND paid_ts + INTERVAL 1 DAY GROUP BY p.order_id)
SELECT order_id, created_ts, paid_ts, coalesce(confirmations, 0) AS confirmations, shipped_ts,
       CASE WHEN paid_ts IS NULL THEN 'unpaid' WHEN shipped_ts IS NULL THEN 'overdue' ELSE 'shipped' END AS status
FROM c LEFT JOIN p USING (order_id) LEFT JOIN f USING (order_id) LEFT JOIN s USING (order_id)"""

PARCEL_PAYMENT_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT seq, order_id, ts FROM shipments),
p AS (SELECT s.seq, max(e.ts) AS paid_ts FROM s JOIN order_events e ON e.order_id = s.order_id AND e.event_type = 'pay'
      AND e.ts <= s.ts GROUP BY s.seq)
SELECT s.seq AS parcel_seq, order_id, ts AS scan_ts, paid_ts,
       CASE WHEN paid_ts IS NULL THEN 'unpaid' WHEN ts <= paid_ts + INTERVAL 1 DAY THEN 'in_time' ELSE 'late' END AS status
FROM s LEFT JOIN p USING (seq)"""
