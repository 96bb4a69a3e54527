"""Writing job outputs as Parquet tables under the shared folder.

Writing a result and reading it back also cuts the lineage: a lost executor after
the write recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table of this run of ``job`` and return the table."""
    path = run_dir(spark, job)
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_routes(spark: SparkSession, df: DataFrame, route: str, job: str) -> tuple[str, DataFrame]:
    """Send each row to the output named by its ``route`` column.

    All outputs are written by one job, one folder per route value
    (``<run>/<route>=<value>``); the returned frame reads all of them back.
    """
    path = run_dir(spark, job)
    write_table(df, path, [route])
    return path, spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, which is empty as long as nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
