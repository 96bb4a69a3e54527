"""Bucketed neighbours give the same lead and lag as one window per key."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.neighbours import halo_window, own_rows, with_halo
from tidemark.operators.scan import BucketGrid


def _key(row):
    return tuple("" if x is None else str(x) for x in row)


@pytest.mark.parametrize("width_s", [1, 7, 1000])
def test_lead_and_lag_match_one_window_per_key(spark, width_s):
    # Made-up rows: a dense key, a key with long gaps (empty buckets), a single-row
    # key, a null key and equal times broken by seq.
    base = dt.datetime(2025, 1, 1)
    rows = [("a", base + dt.timedelta(seconds=s), i) for i, s in enumerate(range(0, 60, 2))]
    rows += [("b", base + dt.timedelta(seconds=s), 100 + i) for i, s in enumerate([0, 30, 31, 59])]
    rows += [("c", base + dt.timedelta(seconds=5), 200), (None, base, 300), (None, base, 301)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq bigint").withColumn("v", F.col("seq") * 10)
    lo = int(base.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    grid = BucketGrid(lo, width_s * 1_000_000, 60 // width_s + 1)

    w = halo_window(["k"], "ts", "seq")
    got = own_rows(with_halo(df, ["k"], "ts", "seq", ahead=2, behind=1, grid=grid).select(
        "*", F.lead("v", 1).over(w).alias("n1"), F.lead("v", 2).over(w).alias("n2"),
        F.lag("v", 1).over(w).alias("p1")))
    plain = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select("*", F.lead("v", 1).over(plain).alias("n1"), F.lead("v", 2).over(plain).alias("n2"),
                     F.lag("v", 1).over(plain).alias("p1"))
    assert sorted(got.select(*want.columns).collect(), key=_key) == sorted(want.collect(), key=_key)
