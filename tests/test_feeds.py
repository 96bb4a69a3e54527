import tempfile

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import feeds
from tidemark.sources import topic

CASES = ["behavior_csv_ingest", "keyed_lines_ingest", "event_time_followup", "topic_publish_lines"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, scale, name):
    root = f"{data_root}/{scale}"
    assert_same(getattr(feeds, name)(spark, root), duck(root), getattr(feeds, f"{name.upper()}_SQL"))


def test_behavior_values(spark):
    # Made-up messages covering the malformed shapes a producer emits.
    values = ["1,2,3,pv,100", "1,2,3,pv,100,", "1,2,3,pv,100,x", "1,2,3,pv", "", " ", "﻿1,2,3,pv,5",
              '"1",2,3,pv,5', "1,2,3,pv,5\r", "1,2,3,pv,+7", "1,2,3,pv,-7", "1,2,3,pv, 7",
              "1,2,3,pv,99999999999999999999", ",,,pv,1", "1,2,3,pv,1,,,"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kpartition int, koffset long, value string")
    parsed = topic.parse_behavior(df)
    ok = {r["koffset"]: r for r in topic.valid(parsed, ["koffset", "user_id", "behavior", "ts"]).collect()}
    assert sorted(ok) == [0, 1, 6, 7, 9, 10, 13, 14]
    assert ok[6]["user_id"] == "﻿1" and ok[7]["user_id"] == '"1"' and ok[13]["user_id"] == ""
    assert topic.quarantined(parsed).count() == len(values) - len(ok)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_accounts_for_every_message(spark, data_root, scale):
    """One pass writes valid rows and quarantined messages; together they hold
    every message of the topic once, and the quarantine keeps the raw value."""
    root = f"{data_root}/{scale}"
    path = tempfile.mkdtemp(prefix="ingest-") + "/t"
    msgs = feeds.messages(spark, root, feeds.BEHAVIOR_TOPIC)
    feeds.ingest_to(topic.parse_behavior(msgs), feeds.BEHAVIOR_COLUMNS, path)
    rows = spark.read.parquet(f"{path}/output=rows")
    bad = feeds.quarantine_of(spark, path)
    assert rows.count() + bad.count() == msgs.count()
    keys = ["kpartition", "koffset"]
    assert rows.select(*keys).union(bad.select(*keys)).distinct().count() == msgs.select(*keys).distinct().count()
    assert bad.join(msgs, keys + ["value"], "left_anti").count() == 0


@pytest.mark.parametrize("values,valid", [([], 0), (["x", ""], 0), (["1,2,3,pv,5"], 1),
                                          ([f"1,2,3,pv,{v}" for v in (-2**63, 2**63 - 1)], 2), ([f"1,2,3,pv,{2**63}"], 0)])
def test_ingest_survives_any_message(spark, values, valid):
    """Made-up feeds: empty, only bad messages, only good ones, and both 64-bit limits."""
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kpartition int, koffset long, value string")
    parsed = topic.parse_behavior(df)
    assert feeds.ingest(spark, parsed, feeds.BEHAVIOR_COLUMNS, "any_message").count() == valid
    path = tempfile.mkdtemp(prefix="ingest-") + "/t"
    feeds.ingest_to(parsed, feeds.BEHAVIOR_COLUMNS, path)
    assert feeds.quarantine_of(spark, path).count() == len(values) - valid if values else True


def test_kafka_records_feed_topic_jobs(spark):
    records = spark.createDataFrame([(None, bytearray(b"1,2,3,pv,5"), "user-behavior", 3, 7), (None, bytearray(b"x"), "other", 0, 1)],
                                    "key binary, value binary, topic string, partition int, offset long").selectExpr("*", "timestamp('2025-01-01') AS timestamp")
    row = topic.topic_frame(topic.from_kafka(records), "user-behavior").first()
    assert (row.kpartition, row.koffset, row.value) == (3, 7, "1,2,3,pv,5")
