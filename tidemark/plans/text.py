"""Jobs over lines of text files (``text_lines``): tokens and word counts.

Tokens are the fields of a line split on single spaces: trailing empty tokens are
dropped, leading and inner ones kept, an empty line has one empty token and a
line of only spaces has none. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.operators.scan import Agg, prefix_aggregate
from tidemark.sources.tables import read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokenize(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return df.select(*keep, F.posexplode(tokens(F.col(value))).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def word_count(df: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each distinct token over all lines (partial counts are
    combined before the shuffle, so frequent words cost no skew)."""
    return (df.select(F.explode(tokens(F.col(value))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token: line_id, pos, word."""
    return tokenize(lines(spark, root))


def word_count_file(spark: SparkSession, root: str) -> DataFrame:
    """Classic word count over all lines."""
    return word_count(lines(spark, root))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """For every token occurrence, in (line_id, pos) order, how often its word has
    occurred so far. A frequent word is scanned in buckets of lines, not in one task."""
    toks = tokenize(lines(spark, root))
    out = prefix_aggregate(toks, ["line_id", "pos"], [Agg("count", "count", F.lit(1))], keys=["word"],
                           bucket_on="line_id")
    return out.select("line_id", "pos", "word", "count")


COPIES = {"white": 1, "black": 1}  # copies emitted per word; any other word gives none


def expand_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Each token repeated by a value-dependent count: 'white' once, 'black' once,
    any other token not at all."""
    toks = tokenize(lines(spark, root))
    n = F.lit(0)
    for word, copies in COPIES.items():
        n = F.when(F.col("word") == F.lit(word), F.lit(copies)).otherwise(n)
    return toks.where(n > 0).select("line_id", "pos", F.explode(F.array_repeat(F.col("word"), n)).alias("word"))


# Reference SQL (DuckDB). Trailing spaces are stripped before splitting, which drops
# exactly the trailing empty tokens; a line of only spaces has none.
_TOKENS = """
  SELECT line_id, CAST(t.pos AS INTEGER) AS pos, t.word
  FROM text_lines,
       LATERAL (SELECT unnest(generate_series(1, len(parts))) AS pos, unnest(parts) AS word
                FROM (SELECT string_split(rtrim(value, ' '), ' ') AS parts)) t
  WHERE NOT (value <> '' AND rtrim(value, ' ') = '')"""

TOKENIZE_LINES_SQL = _TOKENS

WORD_COUNT_FILE_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS}) t GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_TOKENS}) t"""

EXPAND_BY_RULE_SQL = f"SELECT line_id, pos, word FROM ({_TOKENS}) t WHERE word IN ('white', 'black')"
