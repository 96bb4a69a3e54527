"""Reading raw text and CSV files: lines with their file and line number.

``spark.read.text`` gives one row per line and splits large files into several
tasks by byte range, but keeps no line number. A line's place in its file is
recovered without reading any file whole: within a split, lines come in file
order (``monotonically_increasing_id`` numbers them within the task), and splits
of one file are ordered by their start offset. The line number is then a count
over (file, split start, position) computed by the bucketed prefix scan, so a
very large file is still numbered by many tasks.

Behaviour CSV files are parsed by the same strict rules as the behaviour topic
(``sources.topic.parse_behavior``), so bad lines go to the same quarantine shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, prefix_aggregate
from tidemark.sources import topic as topics

_IN_TASK = (1 << 33) - 1  # low bits of monotonically_increasing_id: position within the task


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path``: ``file_name``, ``line_no`` (1-based, per
    file) and ``value`` (the line without its line break)."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_split"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_TASK))).alias("_pos"), "value")
    numbered = prefix_aggregate(raw, ["_split", "_pos"], [Agg("line_no", "count", F.lit(1))],
                                keys=["file_name"], bucket_on="_split")
    return numbered.select("file_name", "line_no", "value")


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless behaviour CSV lines (``user,item,category,behavior,epoch_seconds``)
    parsed with the topic's rules. Adds the four text fields, ``ts`` and ``_ok``;
    ``topics.valid`` and ``quarantined_lines`` split the result."""
    return topics.parse_behavior(read_lines(spark, path))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse: (file_name, line_no, value)."""
    return parsed.where(~F.col("_ok")).select("file_name", "line_no", "value")
