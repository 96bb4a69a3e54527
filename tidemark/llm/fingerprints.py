"""Document fingerprints by winnowing.

Every run of ``k`` code points is hashed; of each ``window`` neighbouring hashes the
least one is kept, the rightmost of equal ones, with its position. Two texts that
share a passage of at least ``k + window - 1`` code points therefore share a kept
hash, whatever surrounds the passage. A text shorter than ``k`` is hashed whole.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

K = 8
WINDOW = 16
_BASE = 0x9E3779B97F4A7C15 | 1


def gram_hashes(points: np.ndarray, k: int) -> np.ndarray:
    """A 32-bit hash of every run of ``k`` values: polynomial hashes of runs of 1, 2,
    4, ... values, joined to length ``k``."""
    run, size = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1
    total, done = None, 0
    n = len(points) - k + 1
    while True:
        if k & size:
            part = run[done:done + n]
            total = part if total is None else total * np.uint64(pow(_BASE, size, 1 << 64)) + part
            done += size
        if done == k:
            break
        run = run[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + run[size:]
        size *= 2
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total >> np.uint64(32)


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) kept for ``text``, both uint32 and in order of position."""
    if not text:
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    hashes = gram_hashes(points, min(k, len(points)))
    # Hash above, reversed position below: the least value is the rightmost least hash.
    least = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    size, window = 1, min(window, len(least))
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two texts' distinct hashes; two empty texts are alike."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as base64 of little-endian (hash, position) pairs."""
    return base64.b64encode(np.stack([hashes, positions], 1).astype("<u4").tobytes()).decode()


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    part = len(text) // 3
    return text[:len(text) - part] + following[:part]


def with_following(docs: DataFrame, runs: int) -> DataFrame:
    """``docs`` (doc_id, text) dealt into about ``runs`` runs of descending ids. Each run
    lies whole and in order in one partition, and ends with a ``copy`` of the row that
    comes after it; after the very last row comes the first. Runs are planned from the
    ids alone, so the texts are shuffled once."""
    ids = docs.select("doc_id")
    cuts = sorted({int(c) for c in ids.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 1 / (4 * runs))})

    @F.pandas_udf("int")
    def run_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, doc_id.to_numpy(), "left"), dtype="int32")

    around = Window.orderBy("run")  # one row per run
    heads = ids.groupBy(run_of("doc_id").alias("run")).agg(F.max("doc_id").alias("doc_id")).select(
        "doc_id", F.coalesce(F.lag("run").over(around), F.max("run").over(Window.partitionBy())).alias("before"))
    own = F.struct(run_of("doc_id").alias("run"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("before").alias("run"), F.lit(True).alias("copy"))
    both = docs.join(F.broadcast(heads), "doc_id", "left").select(
        "doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("_at"))
    return both.select("doc_id", "text", "_at.run", "_at.copy").repartition("run").sortWithinPartitions(
        "run", "copy", F.desc("doc_id"), F.crc32("text"))


def compare_edited(docs: DataFrame, k: int = K, window: int = WINDOW, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The fingerprint of every text and of its ``edited_text`` with the next document
    in descending id order, and how alike they are.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. A null text is empty; a null id sorts last. Rows that share
    an id follow each other in the order of their texts' checksums.
    """
    spark = docs.sparkSession
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))

    def pair(one, two):
        doc, own, (hashes, positions) = one
        _, following, (other, _) = two
        changed = edited_text(own, following)
        new, new_positions = winnow(changed, k, window)
        return (doc, len(own), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                as_text(hashes, positions), as_text(new, new_positions), likeness(hashes, new), likeness(hashes, other))

    def run(batches):
        waiting, at = None, None  # the row that still needs its next one, and its run
        for batch in batches:
            out = []
            for doc, own, number, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if copy and waiting is None:
                    continue  # a further copy: several rows share the head's id
                row = (doc, own, winnow(own, k, window))
                if waiting is not None:
                    assert number == at
                    out.append(pair(waiting, row))
                waiting, at = (None if copy else row), number
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [f.split()[0] for f in schema.split(", ")]
    return with_following(rows, runs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Winnowing fingerprints of all documents and of their edited texts."""
    return compare_edited(read_table(spark, root, "documents"))
