"""Raw documents to training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept and
``sf_dir`` holds the tables ``labels`` and ``benchmark``, and returns a DataFrame that is
written as Parquet and read again for the next. All stages but the last return the columns
that they were given, whatever their names. Documents are expected to have ids of their own;
rows that share one share its fate.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.ngram_join import similar_documents
from tidemark.llm.packing import pack_documents
from tidemark.llm.pseudonyms import pseudonymize
from tidemark.llm.toxicity import classify
from tidemark.operators.joins import broadcast_if_small
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table


BATCH_BYTES = 2 << 20  # of rows that are handed to Python at once
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """``stage`` with a bound on the bytes, not only the rows, of a batch for Python. Both the
    JVM and the Python worker of every task hold whole batches, and texts can be long. It
    stays set in the session, as what a stage returns is computed later."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_KEY, str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run


def _without(spark: SparkSession, docs: DataFrame, unwanted: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose id ``unwanted`` has; only a counted few are broadcast."""
    return docs.join(broadcast_if_small(materialize(spark, unwanted.select("doc_id").distinct(), name)), "doc_id",
                     "left_anti").select(*docs.columns)


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return classify(rows, read_table(spark, sf_dir, "labels")).where("predicted = 0").select("_row.*")


@_in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the least id, of each group that shares 80 % of its 5-word n-grams."""
    return _without(spark, docs, similar_documents(spark, docs).where("doc_id != component_id"), "near_copies")


@_in_small_batches
def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(spark, docs, find_leaks(spark, docs, read_table(spark, sf_dir, "benchmark")), "leaks")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms that are linked within this run."""
    rows = pseudonymize(docs.select("text", F.struct(*docs.columns).alias("_row")), secrets.token_hex(32))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 2,048 tokens."""
    return pack_documents(spark, docs, 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
