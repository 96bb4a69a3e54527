"""Topic-shaped feeds: message values as text, parsed with fixed schemas.

A topic frame has the columns of a message log: ``topic``, ``kpartition``,
``koffset``, ``ktimestamp``, ``key`` and ``value`` (text). ``topic_frame`` takes
one topic from such a log; ``kafka_topic`` reads the same shape from a broker.
Parsing never infers anything: a value either matches the fixed shape or goes to
the quarantine with its partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import seconds_to_timestamp, strict_long
from tidemark.functions.text import split_fields

MESSAGE_COLUMNS = ["kpartition", "koffset", "ktimestamp", "value"]
BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior"]


def topic_frame(log: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic from a message log, as (kpartition, koffset, ktimestamp, value)."""
    return log.where(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)


def kafka_topic(spark: SparkSession, servers: str, topic: str, group: str | None = None,
                starting: str = "earliest", streaming: bool = True) -> DataFrame:
    """A Kafka topic as a topic frame. Progress is kept in the streaming query's
    checkpoint, so a restarted query continues after the last committed offset;
    ``group`` names the consumer group. Needs the Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if group:
        reader = reader.option("kafka.group.id", group)
    return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """The connector's records as a message log, as every topic job reads it."""
    return records.select(
        "topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
        F.col("timestamp").alias("ktimestamp"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def _parse(messages: DataFrame, sep: str, n_fields: int, names: list[str]) -> DataFrame:
    fields = split_fields(F.col("value"), sep)
    number = strict_long(F.element_at(fields, n_fields))
    ok = (F.size(fields) == n_fields) & number.isNotNull()
    cols: dict[str, Column] = {name: F.element_at(fields, i + 1) for i, name in enumerate(names)}
    cols["ts"] = seconds_to_timestamp(number)
    parsed = messages.withColumns({"_ok": F.coalesce(ok, F.lit(False))})
    return parsed.withColumns({k: F.when(F.col("_ok"), v) for k, v in cols.items()})


def parse_behavior(messages: DataFrame) -> DataFrame:
    """Parse headerless CSV ``user,item,category,behavior,epoch_seconds`` (no quoting,
    nothing trimmed, trailing empty fields dropped). Adds the four text fields,
    ``ts`` and ``_ok`` (false for values to quarantine)."""
    return _parse(messages, ",", 5, BEHAVIOR_FIELDS)


def parse_keyed_line(messages: DataFrame) -> DataFrame:
    """Parse ``key epoch_seconds`` lines split on single spaces. Adds ``key``, ``ts``
    and ``_ok``."""
    return _parse(messages.drop("key") if "key" in messages.columns else messages, " ", 2, ["key"])


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("_ok")).select(*columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_ok")).select("kpartition", "koffset", "value")
