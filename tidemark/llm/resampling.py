"""Importance resampling of documents towards a target corpus.

Every run of up to ``max_words`` consecutive words is a feature, and its CRC-32 picks one of
a fixed number of buckets. A bucket weighs as much as the target prefers it; documents are
drawn without replacement by the mean weight of their features plus Gumbel noise.

A text is scanned once: the running CRC of its words, joined by one space, is kept at each
word's end. Since a CRC is linear over GF(2), the CRC of any run follows from the values at
its two ends: that at its start, moved on by the run's length, cancels what lies before.
"""

from __future__ import annotations

import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import slices
from tidemark.llm.words import row_of, word_codes
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-cased texts: words are letters, digits and all beyond ASCII
_ONES = np.uint32(0xFFFFFFFF)
_BYTE = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)  # after one byte, from 0


def _one_byte(crc: np.ndarray, byte: int) -> np.ndarray:
    """Running CRCs after one more byte."""
    crc = crc ^ _ONES
    return _BYTE[(crc ^ np.uint32(byte)) & np.uint32(0xFF)] ^ (crc >> np.uint32(8)) ^ _ONES


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given as its values for each byte of the argument."""
    return (tables[0][crc & np.uint32(0xFF)] ^ tables[1][(crc >> np.uint32(8)) & np.uint32(0xFF)]
            ^ tables[2][(crc >> np.uint32(16)) & np.uint32(0xFF)] ^ tables[3][crc >> np.uint32(24)])


def _zero_bytes(powers: int = 40) -> list[np.ndarray]:
    """Maps that move a CRC on by 1, 2, 4, ... zero bytes."""
    value = np.arange(256, dtype=np.uint32)
    places = np.stack([value << np.uint32(8 * i) for i in range(4)])
    maps = [_BYTE[places & np.uint32(0xFF)] ^ (places >> np.uint32(8))]
    while len(maps) < powers:
        maps.append(_apply(maps[-1], maps[-1]))
    return maps


_ZEROS = _zero_bytes()


def moved_on(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC of some bytes adds to the CRC of those and ``lengths`` more bytes."""
    out, left, power = crc.copy(), lengths.copy(), 0
    while left.any():
        some = np.flatnonzero(left & 1)
        out[some] = _apply(_ZEROS[power], out[some])
        left >>= 1
        power += 1
    return out


def feature_crcs(texts: pa.Array, max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``max_words`` words of the texts, the text that each
    belongs to, and how many words each text has."""
    codes, starts, distinct = word_codes(texts, BETWEEN, ascii_case=True)
    words = np.empty(len(distinct), object)
    words[:] = [w.encode() for w in distinct.to_numpy(zero_copy_only=False).tolist()]
    size = np.array([len(w) for w in words], np.int64)[codes]
    with_space = np.empty(len(words), object)
    with_space[:] = [b" " + w for w in words]
    pieces = with_space[codes]
    first = starts[:-1][np.diff(starts) > 0]
    pieces[first] = words[codes[first]]
    pieces = pieces.tolist()
    end = np.fromiter((c for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())
                       for c in accumulate(pieces[a:b], lambda crc, word: zlib.crc32(word, crc), initial=0)), np.uint32)
    row = row_of(starts)
    before = np.arange(len(codes)) + row  # each text's values start with that of no bytes
    start = _one_byte(end[before], 0x20)
    start[first] = 0
    end = end[before + 1]
    crcs, rows, reach = [], [], np.cumsum(size + 1)
    for n in range(1, max_words + 1):
        run = np.flatnonzero(row[n - 1:] == row[:max(len(row) - n + 1, 0)])
        last = run + n - 1
        crcs.append(end[last] ^ moved_on(start[run], reach[last] - reach[run] + size[run]))
        rows.append(row[run])
    return np.concatenate(crcs), np.concatenate(rows), np.diff(starts)


def _features(docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """(row, doc_id, n_words, buckets): the bucket of every feature of every document."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                crcs, rows, n_words = feature_crcs(part.column("text"), max_words)
                order = np.argsort(rows, kind="stable")
                own = (crcs[order] % np.uint32(buckets)).astype(kind)
                cuts = np.searchsorted(rows[order], np.arange(len(n_words) + 1)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(n_words), pa.array(
                        [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["row", "doc_id", "n_words", "buckets"])

    return docs.mapInArrow(run, "row long, doc_id long, n_words long, buckets binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a table fall into each bucket; every task passes on one row per
    bucket at most."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                counts += np.bincount(np.frombuffer(raw.as_buffer(), kind), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which the target prefers each bucket, floored; every
    bucket counts as seen once more on both sides."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = np.min_scalar_type(len(gains) - 1)

    def run(batches):
        for batch in batches:
            own = [np.frombuffer(raw.as_buffer(), kind) for raw in batch.column("buckets")]
            weight = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("n_words"), pa.array([len(b) for b in own], pa.int64()),
                 pa.array(weight, pa.int64())], names=["row", "doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "row long, doc_id long, n_words long, n_features long, weight long")


def _ranked(spark: SparkSession, rows: DataFrame, order: list, limit: int) -> DataFrame:
    """``rows`` with their ``rank`` in ``order`` up to ``limit``, null beyond. Rows are dealt by
    ranges of the whole order, numbered within each, and moved on by what the ranges before hold."""
    dealt = materialize(spark, rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = dealt.groupBy("_range").count().select(  # one row per range
        "_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return dealt.join(F.broadcast(before), "_range").withColumn("rank", place).withColumn(
        "rank", F.when(F.col("rank") <= limit, F.col("rank"))).drop("_range", "_before")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_words: int = 2,
             buckets: int = 10_000, seed: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the ``docs`` of ``min_words`` or more, towards the texts of ``target``.

    Returns every row's doc_id, n_features, weight, score and rank, which is null unless the
    row is drawn. A null or empty text has no features and weight 0. Noise depends on the id
    and the seed alone, so rows that share an id share it; ties go to the smaller id, and
    rows without an id come first.
    """
    both = [materialize(spark, _features(table.select(F.monotonically_increasing_id().alias("row"), key.alias("doc_id"),
                                                      F.col(text).alias("text")), max_words, buckets), name)
            for table, key, name in ((docs, F.col(doc_id).cast("long"), "source_features"), (target, F.lit(0).cast("long"), "target_features"))]
    gains = bucket_gains(*[bucket_counts(t, buckets) for t in both])
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(spark, _weights(both[0], gains).withColumn("score", F.col("weight") + gumbel), "resampling_scores")
    enough = F.col("n_words") >= min_words
    drawn = _ranked(spark, scored.where(enough), [F.desc("score"), F.asc("doc_id"), F.asc("row")],
                    percent * scored.where(enough).count() // 100)
    out = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(out).unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")).select(out))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn towards the benchmark's texts."""
    return resample(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
