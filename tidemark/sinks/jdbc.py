"""Keeping each key's latest value in a relational table over JDBC.

Per streaming batch (``foreachBatch``) the newest value per key is written by
Spark's JDBC writer into a staging table, in parallel from the executors, and one
statement then merges the staging table into the target inside one transaction.
The merge only replaces a stored row whose version (the click's ``seq``) is
older, so a replayed batch or a batch arriving late changes nothing it should
not; rows are never updated one at a time from the driver.

The merge statement runs through a DB-API connection the caller opens (the
database's own Python driver), since Spark's JDBC source only reads and appends.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.kv import newest_per_key


def merge_statement(target: str, staging: str, key: str = "user_name", value: str = "url",
                    version: str = "seq", dialect: str = "standard") -> str:
    """The statement that folds ``staging`` into ``target``, newest version wins.

    ``standard`` is SQL:2003 ``MERGE`` (PostgreSQL 15+, SQL Server, Oracle, DB2,
    H2); ``mysql`` uses ``INSERT ... ON DUPLICATE KEY UPDATE`` and needs a unique
    index on ``key``.
    """
    if dialect == "mysql":
        newer = f"VALUES({version}) > {version}"
        return (f"INSERT INTO {target} ({key}, {value}, {version}) "
                f"SELECT {key}, {value}, {version} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {value} = IF({newer}, VALUES({value}), {value}), "
                f"{version} = IF({newer}, VALUES({version}), {version})")
    if dialect != "standard":
        raise ValueError(f"unknown dialect {dialect!r}")
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED AND s.{version} > t.{version} THEN UPDATE SET {value} = s.{value}, {version} = s.{version} "
            f"WHEN NOT MATCHED THEN INSERT ({key}, {value}, {version}) VALUES (s.{key}, s.{value}, s.{version})")


def upsert_latest(batch: DataFrame, url: str, target: str, connect: Callable[[], Any],
                  properties: dict[str, str] | None = None, key: str = "user_name", value: str = "url",
                  version: str = "seq", dialect: str = "standard", skip_null_values: bool = False) -> None:
    """Merge the newest row per key of ``batch`` into ``target``.

    ``url`` and ``properties`` are Spark's JDBC options for the staging write;
    ``connect`` returns a DB-API connection to the same database for the merge.
    The staging table is ``<target>_staging`` and is replaced by every batch.
    """
    rows = batch.where(batch[value].isNotNull()) if skip_null_values else batch
    newest = (newest_per_key(rows, key, value, version) if skip_null_values
              else _newest_any(rows, key, value, version))
    staging = f"{target}_staging"
    newest.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    conn = connect()
    try:
        cur = conn.cursor()
        cur.execute(merge_statement(target, staging, key, value, version, dialect))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _newest_any(df: DataFrame, key: str, value: str, version: str) -> DataFrame:
    """The newest row per key, its value null or not (a null URL is stored too)."""
    best = F.max(F.struct(F.col(version).alias("v"), F.col(value).alias("x")))
    return (df.groupBy(key).agg(best.alias("_b"))
            .select(key, F.col("_b.x").alias(value), F.col("_b.v").alias(version)))
