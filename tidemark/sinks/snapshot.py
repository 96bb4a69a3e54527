"""Keyed tables updated in versions, one per streaming batch.

A table is split into parts by the hash of its key. A batch reads and rewrites only the parts
that its keys fall into, into a folder of its own, and then writes one small commit record that
names, for every part, the version whose files hold it. Readers follow the highest record, so a
job stopped in the middle of a write leaves the previous version in force; when the stream
replays that batch (same batch id, same rows) the version is simply written again. A batch
whose version is already committed is skipped, so a replay never applies twice.

Files that the latest ``KEEP`` versions no longer name are deleted by the run that wrote them;
readers of those versions are not disturbed. What an earlier run wrote stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.sinks.tables import read_written

KEEP = 3
PARTS = 32


class VersionedTable:
    """``key`` names the columns that decide a row's part; without it the table is one part."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: list[str] | None = None, parts: int = PARTS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
        self.key, self.parts = key, parts if key else 1
        self._written: set[tuple[int, int]] = set()  # (version, part) of this object's own files
        self._records: dict[int, dict[int, int]] = {}  # its own commit records that still stand

    def part_of(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int") if self.key else F.lit(0)

    def _commits(self) -> DataFrame:
        return read_written(self.spark, f"{self.path}/_commits", "table_part int, at long, version long")

    def latest(self) -> int | None:
        return self._commits().agg(F.max("version")).first()[0]

    def places(self, version: int) -> dict[int, int]:
        """For every part, the version whose files hold it."""
        return {r["table_part"]: r["at"] for r in self._commits().where(F.col("version") == version).collect()}

    def read(self, version: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The table, or only some of its parts, as of ``version`` (by default the latest)."""
        version = self.latest() if version is None else version
        places = {} if version is None else self.places(version)
        by_version: dict[int, list[int]] = {}
        for part, at in places.items():
            if parts is None or part in parts:
                by_version.setdefault(at, []).append(part)
        if not by_version:
            return self.spark.createDataFrame([], self.schema)
        wanted = F.lit(False)
        for at, own in by_version.items():
            wanted = wanted | ((F.col("table_version") == at) & F.col("table_part").isin(own))
        files = StructType([*self.schema, StructField("table_version", LongType()), StructField("table_part", IntegerType())])
        return self.spark.read.schema(files).parquet(f"{self.path}/data").where(wanted).select(*self.schema.fieldNames())

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` fall into: at most as many as the table has."""
        return sorted(r[0] for r in rows.select(self.part_of()).distinct().collect())

    def commit(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as the whole table at ``version``; False if it was already committed."""
        latest = self.latest()
        if latest is not None and version <= latest:
            return False
        self._commit(df, version, {}, list(range(self.parts)))
        return True

    def update(self, version: int, change: Callable[[DataFrame], DataFrame], rows: DataFrame | None = None) -> bool:
        """Commit ``change(current table)`` as ``version`` unless already committed.

        With ``rows``, only the parts that their keys fall into are given to ``change`` and
        rewritten; it must not change other keys. The new version is computed from the
        previous one; ``version`` must grow with each batch (use the streaming batch id + 1).
        """
        latest = self.latest()
        if latest is not None and version <= latest:
            return False
        parts = list(range(self.parts)) if rows is None or not self.key else self.touched(rows)
        places = {} if latest is None else self.places(latest)
        self._commit(change(self.read(latest, parts)) if parts else None, version, places, parts)
        return True

    def _commit(self, df: DataFrame | None, version: int, places: dict[int, int], parts: list[int]) -> None:
        if df is not None:
            rows = df.select(*self.schema.fieldNames()).withColumn("table_part", self.part_of())
            if len(parts) > 1:
                rows = rows.repartition(len(parts), "table_part")
            rows.write.mode("overwrite").partitionBy("table_part").parquet(f"{self.path}/data/table_version={version}")
            self._written |= {(version, p) for p in parts}
        places = places | dict.fromkeys(parts, version)
        record = self.spark.createDataFrame(sorted(places.items()), "table_part int, at long").coalesce(1)
        record.write.mode("overwrite").parquet(f"{self.path}/_commits/version={version}")
        self._records[version] = places
        self._clean()

    def _clean(self) -> None:
        """Delete this object's own files that no standing record names."""
        for old in sorted(self._records)[:-KEEP]:
            del self._records[old]
            self._delete(f"_commits/version={old}")
        if len(self._records) < KEEP:
            return  # a reader may still follow a record of an earlier run
        named = {(at, part) for places in self._records.values() for part, at in places.items()}
        for version, part in self._written - named:
            self._delete(f"data/table_version={version}/table_part={part}")
        self._written &= named

    def _delete(self, name: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        hadoop.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(hadoop, True)
