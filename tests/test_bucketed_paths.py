"""Keyed scans planned as time buckets give the same results as one window per key.

At test scale every key fits one task, so keyed scans normally take the
one-window-per-key plan. Setting the whole-key limit to zero forces the bucketed
plan (partial aggregates, carry-in, halos) for every key, and the checks of the
jobs built on keyed scans are run again.
"""

import pytest
from pyspark.sql import functions as F

from tests import test_brute_force as models
from tests.compare import assert_same, duck
from tidemark.operators.scan import WHOLE_KEY_ROWS_CONF, Agg, plan_buckets, prefix_aggregate
from tidemark.plans import clicks, logins, numbers, orders


@pytest.fixture
def bucketed(spark):
    spark.conf.set(WHOLE_KEY_ROWS_CONF, "0")
    yield spark
    spark.conf.unset(WHOLE_KEY_ROWS_CONF)


SQL_CASES = {
    "allowed_lateness_count": (clicks, clicks.ALLOWED_LATENESS_COUNT_SQL),
    "order_timeout_detection": (orders, orders.ORDER_TIMEOUT_DETECTION_SQL),
    "login_failure_detection": (logins, logins.LOGIN_FAILURE_DETECTION_SQL),
    "account_takeover_report": (logins, logins.ACCOUNT_TAKEOVER_REPORT_SQL),
    "login_failure_runs": (logins, logins.LOGIN_FAILURE_RUNS_SQL),
    "running_sum_count": (numbers, numbers.RUNNING_SUM_COUNT_SQL),
    "running_extrema": (numbers, numbers.RUNNING_EXTREMA_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_bucketed_matches_reference_sql(bucketed, data_root, scale, name):
    module, sql = SQL_CASES[name]
    root = f"{data_root}/{scale}"
    assert_same(getattr(module, name)(bucketed, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_reconciliation(bucketed, data_root, scale):
    models.test_reconciliation_matches_model(bucketed, data_root, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_timers(bucketed, data_root, scale):
    models.test_rising_alert_matches_model(bucketed, data_root, scale)
    models.test_throttled_mean_matches_model(bucketed, data_root, scale)


@pytest.mark.parametrize("limit,whole", [("1000", True), ("50", False)])
def test_plan_follows_the_largest_key(spark, limit, whole):
    # Made-up rows: one hot key with 100 rows, ten keys with one row each.
    rows = [("hot", i) for i in range(100)] + [(f"k{i}", i) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    spark.conf.set(WHOLE_KEY_ROWS_CONF, limit)
    try:
        grid = plan_buckets(df, F.col("t"), keys=["k"])
        assert grid.whole_keys is whole
        got = {(r["k"], r["t"]): r["n"] for r in
               prefix_aggregate(df, ["t"], [Agg("n", "count", F.lit(1))], keys=["k"]).collect()}
    finally:
        spark.conf.unset(WHOLE_KEY_ROWS_CONF)
    assert got == {("hot", i): i + 1 for i in range(100)} | {(f"k{i}", i): 1 for i in range(10)}


def test_a_stray_value_does_not_crowd_the_others(spark):
    """Ten thousand rows within a second and one half a century before: no bucket holds most rows."""
    df = spark.range(10_000).selectExpr("id + 1700000000000000 AS v").union(spark.createDataFrame([(0,)], "v long"))
    grid = plan_buckets(df, F.col("v"), rows_per_bucket=1000)
    sizes = [r["count"] for r in df.groupBy(grid.bucket(F.col("v"))).count().collect()]
    assert len(sizes) >= 8 and max(sizes) < 2_500
