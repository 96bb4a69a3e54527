"""Jobs over the click feed (``url_visits``) and its control stream.

A click has ``seq`` (arrival position), ``user_name``, ``url``, ``ts`` (event
time) and ``ingest_ts`` (arrival time). Redelivered copies share ``seq`` and are
identical, so most jobs count a ``seq`` once; user names and URLs are compared
exactly as stored.

The lateness jobs run one clock for all keys: the watermark a click meets is the
largest event time among clicks that arrived before it (smaller ``seq``), minus
the tolerated delay and 1 ms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import format_utc, plus_ms
from tidemark.operators import ranking
from tidemark.operators.joins import as_of_semi_join
from tidemark.operators.lateness import beyond_lateness, window_closed
from tidemark.operators.scan import Agg, prefix_aggregate, prior_max
from tidemark.operators.windows import inclusive_end, sliding_counts, window_counts, with_window
from tidemark.sinks.tables import materialize, write_routes, write_table
from tidemark.session import run_dir
from tidemark.sources.tables import distinct_rows, read_table


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "url_visits")


def distinct_clicks(spark: SparkSession, root: str, with_url: bool = True) -> DataFrame:
    """Each click once; with ``with_url``, clicks with a null URL are dropped first."""
    df = clicks(spark, root)
    if with_url:
        df = df.where(F.col("url").isNotNull())
    return distinct_rows(df)


def project_user(spark: SparkSession, root: str) -> DataFrame:
    """The user of every click, copies included."""
    return clicks(spark, root).select("seq", "user_name")


def filter_user_prefix(spark: SparkSession, root: str, prefix: str = "ka") -> DataFrame:
    """Clicks of users whose name starts with ``prefix`` (case-sensitive)."""
    return clicks(spark, root).where(F.col("user_name").startswith(prefix))


def unpivot_visit(spark: SparkSession, root: str) -> DataFrame:
    """Three text rows per click: arrival time (UTC), user and URL."""
    df = distinct_clicks(spark, root, with_url=False).select(
        "seq", format_utc(F.col("ingest_ts"), spark).alias("arrival"),
        F.col("user_name").alias("user"), "url")
    return df.unpivot(["seq"], ["arrival", "user", "url"], "field", "value")


def url_views_arrival_window(spark: SparkSession, root: str) -> DataFrame:
    """Views per URL in 5-second windows of arrival time; every delivery counts."""
    df = clicks(spark, root).where(F.col("url").isNotNull()).select("url", "ingest_ts")
    return (window_counts(df, ["url"], "ingest_ts", "5 seconds", count="views")
            .select("url", "views", "window_start", "window_end"))


def tumbling_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per URL in 5-second event-time windows."""
    df = distinct_clicks(spark, root).select("url", "ts")
    return window_counts(df, ["url"], "ts", "5 seconds").select("url", "window_start", "window_end", "n")


def tumbling_count_closed_end(spark: SparkSession, root: str) -> DataFrame:
    """As ``tumbling_key_count``, reporting the last millisecond inside the window."""
    counts = tumbling_key_count(spark, root)
    return counts.select("url", "window_start", inclusive_end(F.col("window_end")).alias("window_end_inclusive"), "n")


def hot_pages(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked URLs of every hour sliding by five minutes."""
    counts = sliding_counts(distinct_clicks(spark, root), ["url"], F.unix_seconds("ts"))
    ranked = ranking.top_n(counts, ["window_start", "window_end"], [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "url", "views")


def early_window_count(spark: SparkSession, root: str, url: str = "/index", size_s: int = 10) -> DataFrame:
    """Running count of a URL's views at every whole second inside each window,
    starting with the first whole second after the window's first row, plus a
    final firing at the window's last millisecond.

    Per window the rows are reduced to counts per whole second (at most
    ``size_s + 1`` entries, a bounded array); the ticks are generated and summed
    from that array, all as built-in expressions.
    """
    df = distinct_clicks(spark, root).where(F.col("url") == F.lit(url)).select("url", "ts")
    df = with_window(df, "ts", f"{size_s} seconds")
    # A row counts at tick t when ts <= t, i.e. from the whole second ceil(ts) on.
    per_second = df.groupBy("url", "window_start", "window_end",
                            F.timestamp_seconds(F.ceil(F.unix_micros("ts") / F.lit(1_000_000))).alias("sec")
                            ).agg(F.count(F.lit(1)).alias("c"), F.min("ts").alias("first_ts"))
    per_window = per_second.groupBy("url", "window_start", "window_end").agg(
        F.collect_list(F.struct("sec", "c")).alias("counts"), F.min("first_ts").alias("first_ts"),
        F.sum("c").alias("total"))
    first_tick = F.timestamp_seconds(F.floor(F.unix_micros("first_ts") / F.lit(1_000_000)) + F.lit(1))
    last_tick = F.timestamp_seconds(F.unix_seconds(F.col("window_end")) - F.lit(1))
    ticks = F.when(first_tick <= last_tick,
                   F.sequence(first_tick, last_tick, F.expr("INTERVAL 1 SECOND"))).otherwise(
        F.array().cast("array<timestamp>"))
    fired = per_window.select(
        "url", "window_start", "window_end", "total",
        F.explode_outer(F.transform(ticks, lambda t: F.struct(
            t.alias("fire_ts"),
            F.aggregate(F.filter("counts", lambda x: x["sec"] <= t), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + x["c"]).alias("n")))).alias("tick"))
    early = fired.where(F.col("tick").isNotNull()).select(
        "url", "window_start", "window_end", F.col("tick.fire_ts").alias("fire_ts"),
        F.col("tick.n").alias("n"), F.lit(False).alias("is_final"))
    final = per_window.select("url", "window_start", "window_end",
                              plus_ms(F.col("window_end"), -1).alias("fire_ts"),
                              F.col("total").cast("bigint").alias("n"), F.lit(True).alias("is_final"))
    return early.unionByName(final)


def _watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clicks with a URL and ``_m``, the largest event time among clicks
    that arrived earlier (copies collapsed inside the scan)."""
    df = clicks(spark, root).where(F.col("url").isNotNull()).select("seq", "url", "ts")
    return prior_max(df, "ts", order="seq", name="_m", dedup=True)


def _disorder_count(spark: SparkSession, root: str, delay_ms: int) -> DataFrame:
    seen = with_window(_watermarked(spark, root), "ts", "5 seconds")
    late = F.col("_m").isNotNull() & (F.col("window_end") <= plus_ms(F.col("_m"), -delay_ms))
    return (seen.where(~late).groupBy("url", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


def bounded_disorder_count(spark: SparkSession, root: str) -> DataFrame:
    """5-second window counts tolerating 5 s of disorder; rows for windows already
    closed at arrival are dropped."""
    return _disorder_count(spark, root, 5000)


def ordered_input_count(spark: SparkSession, root: str) -> DataFrame:
    """5-second window counts with no disorder tolerated."""
    return _disorder_count(spark, root, 0)


def split_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Divert rows whose event time is below the watermark (no delay) to a side
    output; both outputs are written, the union is returned."""
    seen = _watermarked(spark, root).withColumn("wm", plus_ms(F.col("_m"), -1))
    classified = seen.select("seq", "url", "ts", "wm",
                             (F.col("wm").isNotNull() & (F.col("ts") < F.col("wm"))).alias("is_late"))
    routed = classified.withColumn("output", F.when(F.col("is_late"), "side").otherwise("main"))
    _, written = write_routes(spark, routed, "output", "split_late_rows")
    return written.drop("output")


def late_window_rows(spark: SparkSession, root: str) -> DataFrame:
    """Count on-time rows per 5-second window (main output) and divert rows whose
    window had closed at arrival (side output, returned)."""
    seen = with_window(_watermarked(spark, root), "ts", "5 seconds").withColumn("wm", plus_ms(F.col("_m"), -1))
    classified = seen.withColumn("output", F.when(window_closed(F.col("window_end"), F.col("wm")), "side")
                                 .otherwise("main")).drop("_m")
    _, written = write_routes(spark, classified, "output", "late_window_rows")
    counts = (written.where(F.col("output") == "main").groupBy("url", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias("n")))
    write_table(counts, run_dir(spark, "late_window_counts"))
    return written.where(F.col("output") == "side").select("seq", "url", "ts", "wm", "window_start")


def allowed_lateness_count(spark: SparkSession, root: str, delay_ms: int = 5000,
                           lateness_ms: int = 5000) -> DataFrame:
    """Window counts with disorder ``delay_ms`` and allowed lateness ``lateness_ms``.

    Each window fires once with its on-time rows; every allowed-late row fires
    again with the corrected count; later rows go to the side output.
    """
    seen = with_window(_watermarked(spark, root), "ts", "5 seconds").withColumn(
        "wm", plus_ms(F.col("_m"), -(delay_ms + 1)))
    end, wm = F.col("window_end"), F.col("wm")
    cls = (F.when(~window_closed(end, wm), "on_time")
           .when(~beyond_lateness(end, wm, lateness_ms), "allowed").otherwise("too_late"))
    path, written = write_routes(spark, seen.withColumn("class", cls).drop("_m"), "class",
                                 "allowed_lateness_count")
    key = ["url", "window_start", "window_end"]
    on_time = (written.where(F.col("class") == "on_time").groupBy(*key)
               .agg(F.count(F.lit(1)).alias("n")))
    # Late rows counted so far per window in arrival order: a bucketed scan, so a
    # busy window's late rows are not one task.
    allowed = written.where(F.col("class") == "allowed")
    late = (prefix_aggregate(allowed, ["seq"], [Agg("k", "count", F.lit(1))], keys=key)
            .join(on_time.withColumnRenamed("n", "n0"), on=key, how="left")
            .select(*key, F.col("seq").alias("fire_seq"),
                    (F.coalesce(F.col("n0"), F.lit(0)) + F.col("k")).alias("n")))
    return on_time.select(*key, F.lit(None).cast("bigint").alias("fire_seq"), "n").unionByName(late)


def arrival_followup(spark: SparkSession, root: str, delay_ms: int = 20_000) -> DataFrame:
    """An acknowledgement per click at arrival and one follow-up per distinct
    (user, arrival + 20 s) timer."""
    df = distinct_clicks(spark, root, with_url=False).select("user_name", "ingest_ts", "seq")
    acks = df.select("user_name", F.lit("ack").alias("kind"), F.col("ingest_ts").alias("at_ts"), "seq")
    followups = (df.select("user_name", plus_ms(F.col("ingest_ts"), delay_ms).alias("at_ts")).distinct()
                 .select("user_name", F.lit("followup").alias("kind"), "at_ts",
                         F.lit(None).cast("bigint").alias("seq")))
    return acks.unionByName(followups)


def latest_per_user(df: DataFrame, key: str = "user_name") -> DataFrame:
    """The value of the row with the largest ``seq`` per key (copies share ``seq``)."""
    best = F.max(F.struct("seq", "url")).alias("_best")
    return df.groupBy(key).agg(best).select(key, F.col("_best.url").alias("url"), F.col("_best.seq").alias("seq"))


def latest_url_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The last URL each user clicked, by arrival order (null URLs included)."""
    return latest_per_user(clicks(spark, root).select("user_name", "url", "seq"))


def control_filter_visits(spark: SparkSession, root: str) -> DataFrame:
    """Clicks whose URL equals the value the control stream had set at their time."""
    controls = read_table(spark, root, "url_controls").select("seq", "value", "ts")
    visits = distinct_clicks(spark, root).select("seq", "user_name", "url", "ts")
    return as_of_semi_join(visits, controls, value_col="url")


# Reference SQL (DuckDB) stating what the queries above return. Copies are identical
# rows, so DISTINCT collapses them; times are handled in epoch microseconds.

PROJECT_USER_SQL = "SELECT seq, user_name FROM url_visits"

FILTER_USER_PREFIX_SQL = "SELECT * FROM url_visits WHERE prefix(user_name, 'ka')"

UNPIVOT_VISIT_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, url, ingest_ts FROM url_visits)
SELECT seq, 'arrival' AS field, strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS value FROM d
UNION ALL SELECT seq, 'user', user_name FROM d
UNION ALL SELECT seq, 'url', url FROM d"""

URL_VIEWS_ARRIVAL_WINDOW_SQL = """
WITH w AS (SELECT url, epoch_us(ingest_ts) // 5000000 * 5000000 AS ws FROM url_visits WHERE url IS NOT NULL)
SELECT url, count(*) AS views, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end
FROM w GROUP BY url, ws"""

_DISTINCT_CLICKS = "SELECT DISTINCT seq, url, ts FROM url_visits WHERE url IS NOT NULL"

TUMBLING_KEY_COUNT_SQL = f"""
WITH w AS (SELECT url, epoch_us(ts) // 5000000 * 5000000 AS ws FROM ({_DISTINCT_CLICKS}) d)
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS n
FROM w GROUP BY url, ws"""

TUMBLING_COUNT_CLOSED_END_SQL = f"""
WITH w AS (SELECT url, epoch_us(ts) // 5000000 * 5000000 AS ws FROM ({_DISTINCT_CLICKS}) d)
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000 - 1000) AS window_end_inclusive,
       count(*) AS n
FROM w GROUP BY url, ws"""

HOT_PAGES_SQL = f"""
WITH w AS (SELECT url, epoch_us(ts) // 300000000 * 300000000 - k * 300000000 AS ws
           FROM ({_DISTINCT_CLICKS}) d, range(12) t(k)),
c AS (SELECT ws, url, count(*) AS views FROM w GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rank FROM c)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, url, views
FROM r WHERE rank <= 3"""

EARLY_WINDOW_COUNT_SQL = """
WITH w AS (SELECT DISTINCT seq, epoch_us(ts) AS us, epoch_us(ts) // 10000000 * 10000000 AS ws
           FROM url_visits WHERE url = '/index'),
f AS (SELECT ws, min(us) AS f, count(*) AS total FROM w GROUP BY ws),
t AS (SELECT ws, unnest(range((f // 1000000 + 1) * 1000000, ws + 10000000, 1000000)) AS tick FROM f)
SELECT '/index' AS url, make_timestamp(t.ws) AS window_start, make_timestamp(t.ws + 10000000) AS window_end,
       make_timestamp(tick) AS fire_ts, (SELECT count(*) FROM w WHERE w.ws = t.ws AND w.us <= t.tick) AS n,
       false AS is_final
FROM t
UNION ALL
SELECT '/index', make_timestamp(ws), make_timestamp(ws + 10000000), make_timestamp(ws + 10000000 - 1000),
       total, true
FROM f"""

_CLICKS_SEEN = f"""
  SELECT seq, url, ts, epoch_us(ts) AS us, epoch_us(ts) // 5000000 * 5000000 AS ws,
         max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ({_DISTINCT_CLICKS}) d"""


def _disorder_sql(delay_us: int) -> str:
    return f"""
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS n
FROM ({_CLICKS_SEEN}) s WHERE m IS NULL OR ws + 5000000 > m - {delay_us} GROUP BY url, ws"""


BOUNDED_DISORDER_COUNT_SQL = _disorder_sql(5_000_000)

ORDERED_INPUT_COUNT_SQL = _disorder_sql(0)

SPLIT_LATE_ROWS_SQL = f"""
SELECT seq, url, ts, make_timestamp(m - 1000) AS wm, coalesce(us < m - 1000, false) AS is_late
FROM ({_CLICKS_SEEN}) s"""

LATE_WINDOW_ROWS_SQL = f"""
SELECT seq, url, ts, make_timestamp(m - 1000) AS wm, make_timestamp(ws) AS window_start
FROM ({_CLICKS_SEEN}) s WHERE m IS NOT NULL AND ws + 5000000 - 1000 <= m - 1000"""

ALLOWED_LATENESS_COUNT_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN m IS NULL OR m - 5001000 < ws + 4999000 THEN 'on'
                 WHEN m - 5001000 < ws + 4999000 + 5000000 THEN 'allowed' ELSE 'late' END AS cls
  FROM ({_CLICKS_SEEN}) s),
o AS (SELECT url, ws, count(*) AS n0 FROM c WHERE cls = 'on' GROUP BY url, ws)
SELECT url, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(NULL AS BIGINT) AS fire_seq, n0 AS n FROM o
UNION ALL
SELECT c.url, make_timestamp(c.ws), make_timestamp(c.ws + 5000000), c.seq,
       coalesce(o.n0, 0) + count(*) OVER (PARTITION BY c.url, c.ws ORDER BY c.seq)
FROM c LEFT JOIN o ON c.url = o.url AND c.ws = o.ws WHERE c.cls = 'allowed'"""

ARRIVAL_FOLLOWUP_SQL = """
WITH d AS (SELECT DISTINCT seq, user_name, ingest_ts FROM url_visits)
SELECT user_name, 'ack' AS kind, ingest_ts AS at_ts, seq FROM d
UNION ALL
SELECT DISTINCT user_name, 'followup', ingest_ts + INTERVAL 20 SECOND, CAST(NULL AS BIGINT) FROM d"""

LATEST_URL_PER_USER_SQL = """
SELECT DISTINCT user_name, url, seq FROM url_visits
QUALIFY seq = max(seq) OVER (PARTITION BY user_name)"""

CONTROL_FILTER_VISITS_SQL = """
WITH c AS (SELECT value, ts, lead(ts) OVER (ORDER BY ts, seq) AS until FROM url_controls),
d AS (SELECT DISTINCT seq, user_name, url, ts FROM url_visits WHERE url IS NOT NULL)
SELECT d.* FROM d
WHERE EXISTS (SELECT 1 FROM c WHERE c.value = d.url AND d.ts >= c.ts AND (c.until IS NULL OR d.ts < c.until))"""
