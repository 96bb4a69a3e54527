"""Labelled rows for fitting a classifier, without those held out for judging it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from fitting: its id's checksum falls on ``fold``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``docs`` with their ``label`` (0 or 1), none held out,
    chosen by a hash of their id; ids labelled more than once take the larger label."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out("doc_id", folds, fold)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(known), "doc_id")
