"""Jobs over the shop's behaviour log (``user_behavior``).

The log has one row per user action: ``seq`` (arrival position), ``user_id``,
``item_id``, ``category_id``, ``behavior`` and ``ts_sec`` (event time in epoch
seconds). Page views are rows whose behaviour is exactly ``pv``.

Windowed jobs follow the live job's lateness rule in batch: a view counts in a
window only if that window had not yet closed when the view arrived, i.e. its end
is after the largest event time among page views that arrived earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import seconds_to_timestamp
from tidemark.functions.time import plus_ms
from tidemark.functions.time import window_start as tumbling_start
from tidemark.operators import distinct, ranking
from tidemark.operators.scan import prior_max
from tidemark.operators.windows import sliding_counts, with_window
from tidemark.sinks.tables import materialize, write_routes
from tidemark.sources.tables import read_table

FUNNEL = ["viewers", "carters", "buyers"]
BEHAVIORS = ["pv", "cart", "fav", "buy"]  # the known behaviour types, compared exactly


def page_views(log: DataFrame, require: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose behaviour is exactly ``pv`` with a known event time that a timestamp
    can hold (and non-null ``require`` columns), plus ``ts`` as a UTC timestamp. Filtering happens before
    any time logic, so other actions never advance the clock."""
    cond = (F.col("behavior") == F.lit("pv")) & F.col("ts_sec").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return log.where(cond).withColumn("ts", seconds_to_timestamp(F.col("ts_sec"))).where(F.col("ts").isNotNull())


def counted_in_window(views: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Each view once per window it lies in, kept only where the window was still
    open at its arrival (``window_end`` after every earlier view's event time)."""
    seen = prior_max(views, "ts_sec", order="seq", name="_m")
    windowed = with_window(seen, "ts", size, slide)
    open_at_arrival = F.col("_m").isNull() | (F.unix_seconds(F.col("window_end")) > F.col("_m"))
    return windowed.where(open_at_arrival).drop("_m")


def ranked_items(counts: DataFrame, n: int, descending: bool = True) -> DataFrame:
    """Top ``n`` items per window by ``views`` (ties by item ascending)."""
    order = [F.col("views").desc() if descending else F.col("views").asc(), F.col("item_id").asc()]
    ranked = ranking.top_n(counts, ["window_start", "window_end"], order, n)
    return ranked.select("window_start", "window_end", "rank", "item_id", "views")


def hot_items(log: DataFrame, n: int = 5, size: int = 3600, slide: int = 300, descending: bool = True) -> DataFrame:
    """The ``n`` most (or least) viewed items of every window of ``size`` seconds. A view
    counts where the window was still open at its arrival."""
    views = page_views(log, require=("item_id",)).select("seq", "item_id", "ts_sec")
    seen = prior_max(views, "ts_sec", order="seq", name="_m")
    return ranked_items(sliding_counts(seen, ["item_id"], F.col("ts_sec"), size, slide, F.col("_m")), n, descending)


def hot_items_report(spark: SparkSession, root: str) -> DataFrame:
    """Trending items: the five most viewed items of every hour sliding by five
    minutes, written as a ranked table."""
    ranked = hot_items(read_table(spark, root, "user_behavior"), n=5)
    return materialize(spark, ranked, "hot_items_report")


def cold_items_report(spark: SparkSession, root: str) -> DataFrame:
    """The three least viewed items of every sliding hour (ascending order)."""
    return hot_items(read_table(spark, root, "user_behavior"), n=3, descending=False)


def hot_items_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Top five items per sliding hour after collapsing actions logged twice.

    Rows equal in every field but ``seq`` are one action. No lateness rule applies.
    """
    fields = ["user_id", "item_id", "category_id", "behavior", "ts_sec"]
    views = page_views(read_table(spark, root, "user_behavior"), require=("item_id",))
    actions = views.select(*fields).distinct()
    return ranked_items(sliding_counts(actions, ["item_id"], F.col("ts_sec")), 5)


def item_views_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Page views per item in one-hour windows sliding every five minutes."""
    views = page_views(read_table(spark, root, "user_behavior"), require=("item_id",))
    return sliding_counts(views, ["item_id"], F.col("ts_sec")).select("item_id", "views", "window_start", "window_end")


def category_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Users who viewed each category, of those who then put something from it into the
    cart, and of those who then bought from it. A step counts from the same second on."""
    log = read_table(spark, root, "user_behavior").select("user_id", "category_id", "behavior", "ts_sec").dropna()
    key = ["user_id", "category_id"]

    def first(behavior: str, after: DataFrame | None = None) -> DataFrame:
        rows = log.where(F.col("behavior") == behavior)
        if after is not None:
            rows = rows.join(after.withColumnRenamed("at", "_from"), key).where(F.col("ts_sec") >= F.col("_from"))
        return rows.groupBy(*key).agg(F.min("ts_sec").alias("at"))

    views = first("pv")
    carts = first("cart", views)
    steps = [frame.select("category_id", *[F.lit(int(i == k)).alias(name) for i, name in enumerate(FUNNEL)])
             for k, frame in enumerate((views, carts, first("buy", carts)))]
    return steps[0].unionAll(steps[1]).unionAll(steps[2]).groupBy("category_id").agg(*[F.sum(c).alias(c) for c in FUNNEL])


def _hourly_views(spark: SparkSession, root: str) -> DataFrame:
    views = page_views(read_table(spark, root, "user_behavior")).select("seq", "user_id", "ts_sec", "ts")
    return counted_in_window(views, "1 hour")


def unique_visitors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users with a page view per hour."""
    return (distinct.exact_distinct(_hourly_views(spark, root), ["window_start", "window_end"], "user_id")
            .select("window_start", "window_end", "uv"))


def unique_visitors_hll(spark: SparkSession, root: str) -> DataFrame:
    """Hourly unique visitors from a HyperLogLog++ sketch."""
    return (distinct.hll_distinct(_hourly_views(spark, root), ["window_start", "window_end"], "user_id")
            .select("window_start", "window_end", "uv"))


def unique_visitors_bloom(spark: SparkSession, root: str) -> DataFrame:
    """Hourly unique visitors a Bloom filter (100,000 users, 1% false positives) has
    not seen, offering users in event-time order."""
    return (distinct.bloom_distinct(_hourly_views(spark, root), ["window_start", "window_end"], "user_id",
                                    order=["ts", "seq"])
            .select("window_start", "window_end", "uv"))


def page_views_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique visitors of the whole shop per hour."""
    return (_hourly_views(spark, root).groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")))


def _lag(spark: SparkSession, root: str) -> DataFrame:
    rows = (read_table(spark, root, "user_behavior").where(F.col("ts_sec").isNotNull())
            .select("seq", "ts_sec", seconds_to_timestamp(F.col("ts_sec")).alias("ts")))
    seen = prior_max(rows, "ts_sec", order="seq", name="max_prior_sec")
    return seen.withColumn("lag_ms", (F.col("max_prior_sec") - F.col("ts_sec")) * F.lit(1000))


def lateness_audit(spark: SparkSession, root: str) -> DataFrame:
    """The watermark each row met (no delay) and how far behind it arrived."""
    seen = _lag(spark, root)
    max_prior = seconds_to_timestamp(F.col("max_prior_sec"))
    return seen.select(
        "seq", "ts", max_prior.alias("max_prior_ts"), plus_ms(max_prior, -1).alias("wm"), "lag_ms")


def lateness_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How much of the log arrives behind the watermark, per hour of event time."""
    seen = _lag(spark, root).withColumn("window_start", tumbling_start(F.col("ts"), 3_600_000))
    lag = F.col("lag_ms")
    return seen.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lag > 0).alias("n_behind"),
        F.count_if(lag > 60_000).alias("n_behind_1min"),
        F.max(lag).alias("max_lag_ms"))


def filter_behavior(spark: SparkSession, root: str, behavior: str = "pv") -> DataFrame:
    """Rows of one behaviour type, compared exactly (case and spaces matter)."""
    return read_table(spark, root, "user_behavior").where(F.col("behavior") == F.lit(behavior))


def route_of(behavior: F.Column) -> F.Column:
    """The output a behaviour row goes to: its type if known, else ``invalid``."""
    return F.when(behavior.isin(*BEHAVIORS), behavior).otherwise(F.lit("invalid"))


def route_by_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Write each row, all columns, to the folder of its route; return (seq, route)."""
    routed = read_table(spark, root, "user_behavior").withColumn("route", route_of(F.col("behavior")))
    _, written = write_routes(spark, routed, "route", "route_by_behavior")
    return written.select("seq", "route")


# Reference SQL (DuckDB) stating what the queries above return, over views named
# after the tables. Sliding windows are enumerated as the 12 five-minute starts
# within an hour before each view.

_PV_PRIOR = """
  SELECT *, max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE behavior = 'pv' AND ts_sec IS NOT NULL"""


def _ranked_items_sql(source: str, n: int, direction: str) -> str:
    return f"""
WITH w AS (
  SELECT item_id, m, CAST(floor(ts_sec / 300.0) AS BIGINT) * 300 - k * 300 AS ws
  FROM ({source}) v, range(12) t(k)),
c AS (SELECT ws, item_id, count(*) AS views FROM w WHERE m IS NULL OR ws + 3600 > m GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views {direction}, item_id) AS rank FROM c)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, views
FROM r WHERE rank <= {n}"""


HOT_ITEMS_REPORT_SQL = _ranked_items_sql(_PV_PRIOR + " AND item_id IS NOT NULL", 5, "DESC")

COLD_ITEMS_REPORT_SQL = _ranked_items_sql(_PV_PRIOR + " AND item_id IS NOT NULL", 3, "ASC")

HOT_ITEMS_DEDUP_SQL = _ranked_items_sql(
    "SELECT DISTINCT user_id, item_id, category_id, behavior, ts_sec, CAST(NULL AS BIGINT) AS m "
    "FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_sec IS NOT NULL", 5, "DESC")

ITEM_VIEWS_SLIDING_SQL = """
WITH w AS (
  SELECT item_id, CAST(floor(ts_sec / 300.0) AS BIGINT) * 300 - k * 300 AS ws
  FROM user_behavior, range(12) t(k)
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_sec IS NOT NULL)
SELECT item_id, count(*) AS views, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end
FROM w GROUP BY item_id, ws"""

_HOURLY = f"""
WITH h AS (SELECT user_id, CAST(floor(ts_sec / 3600.0) AS BIGINT) * 3600 AS ws, m FROM ({_PV_PRIOR}) v)
"""

UNIQUE_VISITORS_HOURLY_SQL = _HOURLY + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, count(DISTINCT user_id) AS uv
FROM h WHERE m IS NULL OR ws + 3600 > m GROUP BY ws"""

PAGE_VIEWS_HOURLY_SQL = _HOURLY + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM h WHERE m IS NULL OR ws + 3600 > m GROUP BY ws"""

_LAG = """
  SELECT seq, ts_sec,
         max(ts_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE ts_sec IS NOT NULL"""

LATENESS_AUDIT_SQL = f"""
SELECT seq, to_timestamp(ts_sec) AS ts, to_timestamp(m) AS max_prior_ts,
       to_timestamp(m) - INTERVAL 1 MILLISECOND AS wm, (m - ts_sec) * 1000 AS lag_ms
FROM ({_LAG}) l"""

LATENESS_BY_HOUR_SQL = f"""
SELECT to_timestamp(CAST(floor(ts_sec / 3600.0) AS BIGINT) * 3600) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE (m - ts_sec) * 1000 > 0) AS n_behind,
       count(*) FILTER (WHERE (m - ts_sec) * 1000 > 60000) AS n_behind_1min,
       max((m - ts_sec) * 1000) AS max_lag_ms
FROM ({_LAG}) l GROUP BY 1"""

FILTER_BEHAVIOR_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"

ROUTE_BY_BEHAVIOR_SQL = """
SELECT seq, CASE WHEN behavior IN ('pv', 'cart', 'fav', 'buy') THEN behavior ELSE 'invalid' END AS route
FROM user_behavior"""

CATEGORY_FUNNEL_REPORT_SQL = """
WITH b AS (SELECT * FROM user_behavior WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND ts_sec IS NOT NULL),
v AS (SELECT user_id, category_id, min(ts_sec) AS t FROM b WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT b.user_id, b.category_id, min(ts_sec) AS t FROM b JOIN v USING (user_id, category_id)
      WHERE behavior = 'cart' AND ts_sec >= t GROUP BY ALL),
p AS (SELECT DISTINCT b.user_id, b.category_id FROM b JOIN c USING (user_id, category_id)
      WHERE behavior = 'buy' AND ts_sec >= t)
SELECT category_id, count(*) AS viewers, count(c.user_id) AS carters, count(p.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, category_id) LEFT JOIN p USING (user_id, category_id) GROUP BY category_id"""
