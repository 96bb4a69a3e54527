"""Best-fit-decreasing packing of documents into token sequences of one length.

Documents are encoded where they are read; only document ids and lengths are
shuffled. Pieces are dealt into groups of bounded size, and each group is packed on
its own: longest first, each piece into the open sequence that it fills best. Open
sequences are kept by remaining capacity under a segment tree, so the tightest one
is found in logarithmic time. A group leaves about one sequence part-filled, so the
total stays within a fraction of a percent of the least possible.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import encode_texts, read_tokenizer, slices
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

GROUP_PIECES = 16_384
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Open bins by remaining capacity. The tree's node says whether any bin below
    it is open; leaf c holds the bins with exactly c tokens left."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, left: int, change: int) -> None:
        node = left + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, left: int, number: int) -> None:
        self.bins[left].append(number)
        self._add(left, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity left, bin) of the tightest bin with room for
        ``need``, or None."""
        node = need + self.size
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not self.open[node]:
                node += 1
        left = node - self.size
        self._add(left, -1)
        return left, self.bins[left].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item; ``lengths`` lie between 1 and ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    bins, used = OpenBins(capacity), 0
    for item, need in zip(order.tolist(), lengths[order].tolist()):
        found = bins.take(need)
        if found is None:
            found, used = (capacity, used), used + 1
        left, b = found
        number[item], offset[item] = b, capacity - left
        if left > need:
            bins.put(left - need, b)
    return number, offset


def cut_pieces(docs: DataFrame, spec: str, capacity: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens: (doc_id, piece, start,
    length, ids_crc32). Only documents longer than that are cut; their first piece
    takes the remainder and all others are full."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                ids, lengths = encode_texts(part.column("text"), spec)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = lengths - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at = (np.cumsum(lengths) - lengths)[row] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, _PIECE)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``)
    plus the sequence each was put in and its offset there, gapless from 0.

    Pieces are dealt at random, so that a document id held by many rows is spread.
    An empty input gives no rows."""
    table = materialize(spark, pieces.withColumn("_deal", F.xxhash64(*pieces.columns)), "packing")
    groups = max(1, -(-table.count() // group_pieces))

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks().sort_by(
            [("_group", "ascending"), ("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        group = rows["_group"].to_numpy()
        for g in np.unique(group):
            a, b = np.searchsorted(group, [g, g + 1])
            own = rows.slice(a, b - a)
            number, offset = best_fit(own["length"].to_numpy(), capacity)
            own = own.drop_columns(["_group"]).append_column("sequence_id", pa.array(number + (int(g) << 32)))
            yield from own.append_column("offset", pa.array(offset)).combine_chunks().to_batches()

    dealt = table.withColumn("_group", F.pmod(F.col("_deal"), F.lit(groups))).drop("_deal").repartition(groups, "_group")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of at most ``capacity`` tokens, one row per
    piece. A null text is empty and still takes its end token; rows with equal or
    null ids are packed like any others. Other columns are ignored."""
    return pack(spark, cut_pieces(docs, read_tokenizer(tokenizer), capacity), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"))
