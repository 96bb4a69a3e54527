"""Publishing records to a topic: unkeyed values, unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records(df: DataFrame, value: str = "value", key: str | None = None,
            carry: list[str] | None = None) -> DataFrame:
    """The (key, value) records to publish; the key is null when none is given.
    ``carry`` columns ride along for folder-backed topics (Kafka ignores them)."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(*(carry or []), k.alias("key"), F.col(value).cast("string").alias("value"))


def publish_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Write (key, value) records to a Kafka topic (needs the Kafka connector)."""
    (df.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_folder(df: DataFrame, path: str) -> None:
    """Append records to a folder-backed topic (Parquet files of key and value)."""
    df.write.mode("append").parquet(path)
