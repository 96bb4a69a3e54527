"""A token store compressed by a Re-Pair grammar, with random access.

Documents are ordered by id, encoded and cut into shards of whole documents. In each
shard, frequent pairs of neighbouring ids are replaced by new symbols, again and
again, so a frequent phrase ends as one symbol. The shard keeps the rules, how many
ids each rule stands for, and where each document starts among the symbols; any
range of ids is decoded without expanding what lies before it.

One row of the written Parquet table is one shard (see ``SHARD``); its arrays are
little-endian binary columns. Rule ``i`` is symbol ``first_rule + i`` and joins the
two symbols ``rules[i]``, each an id or an earlier rule.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import END_ID, encode_texts, read_tokenizer, slices, take_ragged
from tidemark.session import run_dir
from tidemark.sources.tables import read_table

SHARD = ("part int, shard int, start long, n_tokens long, first_rule long, doc_ids binary, doc_tokens binary, "
         "doc_symbols binary, rules binary, rule_tokens binary, symbols binary")
SYMBOLS = 1 << 16  # ids and rules together, so a symbol takes two bytes; a larger vocabulary's take four
ROUNDS = 8
ROUND_RULES = 2_048
MIN_COUNT = 16  # occurrences that pay for a rule
_SLOT_BITS = 20  # of the first, hashed count of pairs


def _frequent_pairs(symbols: np.ndarray, limit: int, min_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``limit`` frequent pairs, best first, where they stand in ``symbols``, and
    the pair at each such place. Pairs are counted in hashed slots first; a slot that
    reaches ``min_count`` stands for its first pair, whose own places are then counted."""
    left, right = symbols[:-1], symbols[1:]
    kind = np.uint32 if symbols.dtype == np.uint16 else np.uint64
    code = (left.astype(kind) << kind(8 * symbols.itemsize)) | right
    slot = (code * kind(0x9E3779B97F4A7C15 >> (64 - 8 * code.itemsize) | 1)) >> kind(8 * code.itemsize - _SLOT_BITS)
    ends = np.flatnonzero(symbols == END_ID)
    slot = slot.astype(np.intp)  # converted once, for all that it indexes
    slot[ends[ends < len(slot)]] = 0
    slot[ends[ends > 0] - 1] = 0
    count = np.bincount(slot, minlength=1 << _SLOT_BITS)
    count[0] = 0
    best = np.flatnonzero(count >= min_count)
    if len(best) > limit:
        best = best[np.argpartition(count[best], len(best) - limit)[len(best) - limit:]]
    index = np.full(1 << _SLOT_BITS, -1, np.int32)
    index[best] = np.arange(len(best))
    pair = index.take(slot)
    at = np.flatnonzero(pair >= 0)
    pair, code = pair[at].astype(np.intp), code[at]
    pairs = np.zeros(len(best), kind)
    pairs[pair[::-1]] = code[::-1]
    own = code == pairs[pair]
    at, pair = at[own], pair[own]
    exact = np.bincount(pair, minlength=len(best))
    order = np.argsort(-exact, kind="stable")
    order = order[exact[order] >= min_count]
    rank = np.full(len(best), -1, np.int32)
    rank[order] = np.arange(len(order))
    pair = rank[pair]
    return pairs[order], at[pair >= 0], pair[pair >= 0]


def _replace(symbols: np.ndarray, at: np.ndarray, rank: np.ndarray, first: int) -> np.ndarray:
    """Replace the pairs that start ``at`` by symbols from ``first`` on. Of overlapping
    ones the more frequent pair (lower ``rank``) wins; in a run of one pair, every second."""
    none = np.iinfo(np.int64).max
    before = np.where(np.diff(at, prepend=-2) == 1, np.concatenate([[none], rank[:-1]]), none)
    after = np.where(np.diff(at, append=at[-1] + 2) == 1, np.concatenate([rank[1:], [none]]), none)
    same = before == rank
    run = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
    even = (np.arange(len(at)) - run) % 2 == 0
    wins = (before[run] > rank) & (after >= rank) & even
    at, rank = at[wins], rank[wins]
    out = symbols.copy()
    out[at] = first + rank
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    return out[keep]


def symbol_type(first_rule: int) -> np.dtype:
    """How symbols are stored where rules are numbered from ``first_rule`` on."""
    return np.dtype("<u2" if first_rule < SYMBOLS else "<u4")


def compress(ids: np.ndarray, first_rule: int, rounds: int = ROUNDS, min_count: int = MIN_COUNT,
             symbols: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, ids that each rule stands for). No rule crosses an END_ID."""
    kind = symbol_type(first_rule)
    symbols = symbols or (SYMBOLS if kind.itemsize == 2 else first_rule + SYMBOLS)
    seq, rules, spans = ids.astype(kind), [], np.empty(0, np.int64)
    for _ in range(rounds):
        room = min(ROUND_RULES, symbols - first_rule - len(spans))
        if room <= 0 or len(seq) < 2:
            break
        pairs, at, rank = _frequent_pairs(seq, room, min_count)
        if not len(pairs):
            break
        seq = _replace(seq, at, rank, first_rule + len(spans))
        width = pairs.dtype.type(8 * kind.itemsize)
        new = np.stack([pairs >> width, pairs.astype(kind)], 1).astype(np.uint32)
        rules.append(new)
        spans = np.concatenate([spans, symbol_spans(new, first_rule, spans).sum(1)])
    return seq, (np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)), spans


def symbol_spans(symbols: np.ndarray, first_rule: int, spans: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    rule = symbols.astype(np.int64) - first_rule
    return np.where(rule < 0, 1, np.concatenate([spans, [1]])[np.where(rule < 0, len(spans), rule)])


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int, spans: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    starts = np.cumsum(spans) - spans
    table = np.empty(int(spans.sum()), np.uint32)
    for i, (a, b) in enumerate(rules.tolist()):
        at = int(starts[i])
        for s in (a, b):
            if s < first_rule:
                table[at] = s
                at += 1
            else:
                k = s - first_rule
                table[at:at + spans[k]] = table[starts[k]:starts[k] + spans[k]]
                at += int(spans[k])
    rule = symbols.astype(np.int64) - first_rule
    plain = np.flatnonzero(rule < 0)
    source = np.concatenate([table, symbols[plain].astype(np.uint32)])
    begin = np.empty(len(symbols), np.int64)
    begin[plain] = len(table) + np.arange(len(plain))
    begin[rule >= 0] = starts[rule[rule >= 0]]
    return take_ragged(source, begin, symbol_spans(symbols, first_rule, spans))


class Shard:
    """One shard row, decoded on demand."""

    def __init__(self, row: dict) -> None:
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.first_rule = row["first_rule"]
        self.doc_ids, self.doc_tokens = read("doc_ids", "<i8"), read("doc_tokens", "<i8")
        self.doc_symbols = read("doc_symbols", "<i8")
        self.rules, self.spans = read("rules", "<u4").reshape(-1, 2), read("rule_tokens", "<i8")
        self.symbols = read("symbols", symbol_type(self.first_rule))

    def tokens(self) -> np.ndarray:
        return expand(self.symbols, self.rules, self.first_rule, self.spans)

    def document(self, k: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard's ``k``-th document; only the symbols
        that cover them are expanded."""
        a = int(self.doc_symbols[k])
        b = int(self.doc_symbols[k + 1]) if k + 1 < len(self.doc_symbols) else len(self.symbols)
        stop = int(self.doc_tokens[k]) if stop is None else min(stop, int(self.doc_tokens[k]))
        if start >= stop:
            return np.empty(0, np.uint32)
        ends = np.cumsum(symbol_spans(self.symbols[a:b], self.first_rule, self.spans))
        lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skip = int(ends[lo - 1]) if lo else 0
        ids = expand(self.symbols[a + lo:a + hi], self.rules, self.first_rule, self.spans)
        return ids[start - skip:stop - skip]


def _shard_row(part: int, shard: int, start: int, doc_ids: np.ndarray, ids: np.ndarray, doc_tokens: np.ndarray,
               first_rule: int) -> dict:
    symbols, rules, spans = compress(ids, first_rule)
    ends = np.flatnonzero(symbols == END_ID)  # may also be a document's own ids
    if len(ends) != len(doc_tokens):
        ends = np.searchsorted(np.cumsum(symbol_spans(symbols, first_rule, spans)), np.cumsum(doc_tokens))
    return {"part": part, "shard": shard, "start": start, "n_tokens": len(ids), "first_rule": first_rule,
            "doc_ids": doc_ids.astype("<i8").tobytes(), "doc_tokens": doc_tokens.astype("<i8").tobytes(),
            "doc_symbols": np.concatenate([[0], ends[:-1] + 1]).astype("<i8").tobytes(),
            "rules": rules.astype("<u4").tobytes(), "rule_tokens": spans.astype("<i8").tobytes(),
            "symbols": symbols.astype(symbol_type(first_rule)).tobytes()}


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None, doc_id: str = "doc_id",
                text: str = "text") -> None:
    """Write ``docs`` in ascending id order as a token store at ``path``.

    ``part`` numbers the id ranges in order, ``shard`` the shards within one, and
    ``start`` counts the ids before a shard within its part. A null text is empty; a
    null id comes first and is stored as the smallest 64-bit integer.
    """
    spec = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]):
        from tidemark.llm.encoding import load_tokenizer

        first_rule, part = load_tokenizer(spec).get_vocab_size(), TaskContext.get().partitionId()
        start = shard = 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, counts = encode_texts(rows.column("text"), spec)
                row = _shard_row(part, shard, start, rows.column("doc_id").to_numpy(), ids, counts, first_rule)
                yield pa.RecordBatch.from_pylist([row], schema=to_arrow)
                start, shard = start + len(ids), shard + 1

    binary = ["doc_ids", "doc_tokens", "doc_symbols", "rules", "rule_tokens", "symbols"]
    to_arrow = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                          ("first_rule", pa.int64()), *((name, pa.binary()) for name in binary)])
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.col(text).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
     .mapInArrow(run, SHARD).write.parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the store at ``path``: doc_id, start (ids of all documents
    before it), n_tokens and the crc32 of its decoded ids."""
    shards = spark.read.schema(SHARD).parquet(path)
    # The running total is over one row per part, a small task however large the store.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                raw = memoryview(shard.tokens().astype("<u4").tobytes())
                ends = np.cumsum(shard.doc_tokens)
                starts = ends - shard.doc_tokens
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(shard.doc_ids), pa.array(starts + row["start"]),
                     pa.array(shard.doc_tokens), pa.array(crc, pa.int64())],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    docs = shards.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                                            "ids_crc32")


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to a compressed token store and read back from it."""
    path = run_dir(spark, "token_store")
    write_store(read_table(spark, root, "documents"), path)
    return read_index(spark, path)
