"""Visitors of any span of hours from stored sketches, loaded in parts, against exact counts."""

import tempfile

from tests.compare import duck
from tidemark.operators.sketches import SKETCHES, count_spans
from tidemark.plans import live
from tidemark.sinks.snapshot import VersionedTable
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs
from tidemark.streaming.runner import StreamPaths

EXACT = """
WITH v AS (SELECT DISTINCT ts_sec // 3600 - (ts_sec % 3600 < 0)::INT AS h, user_id FROM user_behavior
           WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts_sec BETWEEN -62135596800 AND 253402300799),
h AS (SELECT DISTINCT h FROM v)
SELECT h.h, count(DISTINCT CASE WHEN v.h > h.h - 24 THEN user_id END), count(DISTINCT user_id)
FROM h JOIN v ON v.h BETWEEN h.h - 167 AND h.h GROUP BY h.h"""


def assert_near(got, want):
    assert {r[0] for r in got} == {w[0] for w in want} and len(got) == len(want)
    exact = {w[0]: w[1:] for w in want}
    for hour, *counts in got:
        assert all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip(counts, exact[hour])), (hour, counts, exact[hour])


def test_report_is_near_the_exact_counts(spark, data_root):
    for scale in ("odd", "sf0.01"):
        root = f"{data_root}/{scale}"
        got = live.active_visitors_report(spark, root).selectExpr("unix_seconds(hour_start) div 3600", "day_visitors", "week_visitors")
        assert_near([tuple(r) for r in got.collect()], duck(root).execute(EXACT).fetchall())


def test_later_arrivals_join_their_hour(spark, data_root):
    root = f"{data_root}/odd"
    log = spark.read.parquet(f"{root}/user_behavior.parquet")
    source, paths = tempfile.mkdtemp(prefix="log-"), StreamPaths(tempfile.mkdtemp(prefix="sketches-"))
    table = VersionedTable(spark, paths.output("sketches"), SKETCHES, ["hour"])
    for part in log.randomSplit([1.0, 1.0, 1.0], seed=1):
        part.write.mode("append").parquet(source)
        job = jobs.visitor_sketches(stream_table(spark, source), table, paths.checkpoint)
    counts = count_spans(job.results(), {"day": 24, "week": 168})
    assert_near([tuple(r) for r in counts.collect()], duck(root).execute(EXACT).fetchall())
    assert job.results().count() == counts.count()
