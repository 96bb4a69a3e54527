"""Loading the shop's tables.

Each feed is one Parquet dataset named after the table below a root folder. The
readers only name columns; Catalyst prunes the scan to the columns a job uses and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet dataset, with the schema taken from its files.

    A folder is watched for new files. A table stored as one file is streamed by
    watching its folder for that file name only.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("/")[-1]) and \
            files[0].rstrip("/").endswith(target.removeprefix("file:")):
        folder, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_source(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` below ``root`` as a stream."""
    return stream_table(spark, table_path(root, name), max_files_per_trigger)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies, which are equal in every column, by hashing."""
    return df.distinct()
