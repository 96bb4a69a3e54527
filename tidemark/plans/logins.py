"""Jobs over login attempts (``login_events``): runs of failed logins per user.

Only an outcome of exactly ``fail`` is a failure; anything else, including null
and variants such as ``FAIL``, breaks a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sequences
from tidemark.operators.joins import broadcast_if_small, count_between
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

FAIL, SUCCESS = "fail", "success"


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events").select("seq", "user_id", "outcome", "ts")


def failed_logins(attempts: DataFrame, n: int = 3) -> DataFrame:
    fail = F.col("outcome") == F.lit(FAIL)
    out = sequences.match_steps(attempts, "user_id", "ts", "seq", [fail] * n)
    return out


def login_failure_detection(spark: SparkSession, root: str) -> DataFrame:
    """Three adjacent failed attempts of one user, as three named steps."""
    m = failed_logins(_attempts(spark, root), 3)
    return m.select("user_id", F.col("seq").alias("first_seq"), F.col("_step0_ts").alias("first_ts"),
                    F.col("_step1_ts").alias("second_ts"), F.col("_step2_ts").alias("third_ts"))


def login_failure_runs(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Every start of ``n`` consecutive failures, with the attempts' times as a list."""
    out = sequences.consecutive(_attempts(spark, root), "user_id", "ts", "seq",
                                F.col("outcome") == F.lit(FAIL), n, "fail_times")
    return out.select("user_id", F.col("seq").alias("first_seq"), "fail_times")


def takeovers(attempts: DataFrame, least: int = 3) -> DataFrame:
    """Successful attempts straight after ``least`` or more failures of the same user:
    user_id, login_seq, login_ts, fails (the whole run) and next_ts, the time of the user's
    next attempt (null if there is none)."""
    fail = F.coalesce(F.col("outcome") == F.lit(FAIL), F.lit(False))
    runs = sequences.run_before(attempts, "user_id", "ts", "seq", fail, "fails", "next_ts")
    return runs.where((F.col("outcome") == F.lit(SUCCESS)) & (F.col("fails") >= least)).select(
        "user_id", F.col("seq").alias("login_seq"), F.col("ts").alias("login_ts"), "fails", "next_ts")


def account_takeover_report(spark: SparkSession, root: str) -> DataFrame:
    """Logins that succeeded straight after three or more failures, and how many purchases
    the account made before its next login attempt. A purchase logged twice counts once."""
    logins = materialize(spark, takeovers(_attempts(spark, root)), "takeovers")
    suspects = broadcast_if_small(logins.select("user_id").distinct())
    bought = read_table(spark, root, "user_behavior").where((F.col("behavior") == "buy") & F.col("ts_sec").isNotNull())
    # Copies differ in seq alone.
    bought = bought.select("user_id", "item_id", "category_id", "ts_sec").join(suspects, "user_id", "left_semi").distinct()
    return count_between(logins, bought, "user_id", "login_seq", "login_ts", "next_ts", "ts_sec", "buys").select(
        "user_id", "login_seq", "login_ts", "fails", "buys")


# Reference SQL (DuckDB) for the queries above.

_NEXT_TWO = """
  SELECT *, lead(outcome, 1) OVER w AS o1, lead(outcome, 2) OVER w AS o2,
         lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)"""

LOGIN_FAILURE_DETECTION_SQL = f"""
SELECT user_id, seq AS first_seq, ts AS first_ts, t1 AS second_ts, t2 AS third_ts
FROM ({_NEXT_TWO}) n WHERE outcome = 'fail' AND o1 = 'fail' AND o2 = 'fail'"""

LOGIN_FAILURE_RUNS_SQL = f"""
SELECT user_id, seq AS first_seq, [ts, t1, t2] AS fail_times
FROM ({_NEXT_TWO}) n WHERE outcome = 'fail' AND o1 = 'fail' AND o2 = 'fail'"""

ACCOUNT_TAKEOVER_REPORT_SQL = """
WITH a AS (SELECT *, outcome IS NOT DISTINCT FROM 'fail' AS fail, row_number() OVER w AS n, lead(ts) OVER w AS next_ts
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
r AS (SELECT *, n - 1 - coalesce(max(CASE WHEN NOT fail THEN n END) OVER (
        PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fails FROM a),
b AS (SELECT DISTINCT user_id, item_id, category_id, ts_sec FROM user_behavior WHERE behavior = 'buy' AND ts_sec IS NOT NULL)
SELECT r.user_id, r.seq AS login_seq, r.ts AS login_ts, r.fails, count(b.ts_sec) AS buys
FROM r LEFT JOIN b ON b.user_id = r.user_id AND b.ts_sec >= epoch_us(r.ts) / 1e6
  AND (r.next_ts IS NULL OR b.ts_sec < epoch_us(r.next_ts) / 1e6)
WHERE r.outcome = 'success' AND r.fails >= 3 GROUP BY ALL"""
