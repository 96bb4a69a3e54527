"""Starting streaming queries over what is available, and their folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import run_dir


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint, outputs and state tables."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def output(self, name: str = "out") -> str:
        return f"{self.base}/{name}"

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "StreamPaths":
        return StreamPaths(run_dir(spark, job))


@dataclass(frozen=True)
class LiveJob:
    """A started job: its query, and its results so far, which can be read while it runs."""

    query: StreamingQuery
    results: Callable[[], DataFrame]

    def progress(self) -> dict | None:
        """Rows, rates and times of the last finished batch."""
        return self.query.lastProgress

    def stop(self) -> None:
        """Stop taking in rows. A later start from the same folders goes on from here."""
        self.query.stop()
        self.query.awaitTermination()


def keep_running(writer: DataStreamWriter, path: str | None = None, every: str = "10 seconds") -> StreamingQuery:
    """Start a query that takes in new rows until it is stopped."""
    writer = writer.trigger(processingTime=every)
    return writer.start(path) if path else writer.start()


def run_available(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Run a query over everything available now, then stop."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query
