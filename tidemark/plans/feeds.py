"""Jobs over the raw message log (``feed_messages``): ingest with quarantine,
keyed follow-up timers, consuming and publishing topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.timers import followups
from tidemark.session import run_dir
from tidemark.sinks.tables import write_table
from tidemark.sinks.topic import publish_folder, records
from tidemark.sources import topic as topics
from tidemark.sources.tables import read_table

BEHAVIOR_TOPIC = "user-behavior"
TICKS_TOPIC = "keyed-ticks"
BEHAVIOR_COLUMNS = ["kpartition", "koffset", *topics.BEHAVIOR_FIELDS, "ts"]
TICK_COLUMNS = ["kpartition", "koffset", "key", "ts"]


def messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return topics.topic_frame(read_table(spark, root, "feed_messages"), topic)


def ingest(spark: SparkSession, parsed: DataFrame, columns: list[str], job: str) -> DataFrame:
    """Write valid rows and quarantined messages in one pass over the input, to the
    folders ``output=rows`` and ``output=quarantine`` of one table; return the
    valid rows. A quarantined row keeps its partition, offset and raw ``value``;
    a valid row keeps the parsed fields."""
    path = run_dir(spark, job)
    ingest_to(parsed, columns, path)
    return spark.read.schema(_routed(parsed, columns).schema).parquet(path).where("output = 'rows'").select(*columns)


def ingest_to(parsed: DataFrame, columns: list[str], path: str) -> None:
    """The write of ``ingest``: both outputs of ``parsed`` below ``path``."""
    write_table(_routed(parsed, columns), path, ["output"])


def _routed(parsed: DataFrame, columns: list[str]) -> DataFrame:
    ok = F.col("_ok")
    return parsed.select(*columns, F.when(~ok, F.col("value")).alias("value"),
                         F.when(ok, F.lit("rows")).otherwise(F.lit("quarantine")).alias("output"))


def quarantine_of(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined messages of an ingest run: (kpartition, koffset, value)."""
    schema = "kpartition int, koffset long, value string, output string"
    return spark.read.schema(schema).parquet(path).where("output = 'quarantine'").drop("output")


def behavior_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed behaviour rows from the behaviour topic; bad messages are quarantined."""
    parsed = topics.parse_behavior(messages(spark, root, BEHAVIOR_TOPIC))
    return ingest(spark, parsed, BEHAVIOR_COLUMNS, "behavior_csv_ingest")


def keyed_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keyed timed rows from the ticks topic; lines that do not parse are quarantined."""
    parsed = topics.parse_keyed_line(messages(spark, root, TICKS_TOPIC))
    return ingest(spark, parsed, TICK_COLUMNS, "keyed_lines_ingest")


def event_time_followup(spark: SparkSession, root: str, delay_ms: int = 9_999) -> DataFrame:
    """A follow-up 9,999 ms after each valid tick; equal (key, time) timers collapse."""
    ticks = topics.valid(topics.parse_keyed_line(messages(spark, root, TICKS_TOPIC)), ["key", "ts"])
    return followups(ticks, ["key"], "ts", delay_ms)


def topic_publish_lines(spark: SparkSession, root: str) -> DataFrame:
    """Publish every text line unchanged and unkeyed to a folder-backed topic and
    return the records it holds (with the line id carried for checking)."""
    path = run_dir(spark, "topic_publish_lines")
    publish_folder(records(read_table(spark, root, "text_lines"), carry=["line_id"]), path)
    return spark.read.parquet(path).select("line_id", "key", "value")


_BEHAVIOR_PARSE = """
  SELECT kpartition, koffset, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f,
         regexp_replace(value, ',+$', '') AS stripped
  FROM feed_messages WHERE topic = 'user-behavior'"""

BEHAVIOR_CSV_INGEST_SQL = f"""
SELECT kpartition, koffset, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
       to_timestamp(CAST(f[5] AS BIGINT)) AS ts
FROM ({_BEHAVIOR_PARSE}) p
WHERE stripped <> '' AND len(f) = 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
  AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL"""

_TICK_PARSE = """
  SELECT kpartition, koffset, string_split(rtrim(value, ' '), ' ') AS f, rtrim(value, ' ') AS stripped
  FROM feed_messages WHERE topic = 'keyed-ticks'"""

KEYED_LINES_INGEST_SQL = f"""
SELECT kpartition, koffset, f[1] AS key, to_timestamp(CAST(f[2] AS BIGINT)) AS ts
FROM ({_TICK_PARSE}) p
WHERE stripped <> '' AND len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL"""

EVENT_TIME_FOLLOWUP_SQL = f"""
SELECT DISTINCT key, ts + INTERVAL 9999 MILLISECOND AS fire_ts FROM ({KEYED_LINES_INGEST_SQL}) k"""

TOPIC_PUBLISH_LINES_SQL = "SELECT line_id, CAST(NULL AS VARCHAR) AS key, value FROM text_lines"
