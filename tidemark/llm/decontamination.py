"""Finding benchmark passages, also reworded ones, by latent semantic retrieval.

Documents are read once and kept as numbers of the benchmark's words. From these come
the words' document frequencies, a randomised singular value decomposition of the TF-IDF
matrix of all passages, and the search: a passage whose latent vector points the same way
as a benchmark item's is a candidate, and so is one that shares a run of words with an
item, however common these words are. A candidate counts if the longest common subsequence
of words covers enough of the item and the words that answer it, its rarest, are there.

The benchmark is taken in blocks of ``ITEMS`` items, so what tasks are sent has a bound.
Each is searched in smaller blocks of no more passages than there are latent dimensions,
since more would not keep apart. A long item is several passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import slices
from tidemark.llm.fingerprints import gram_hashes
from tidemark.llm.words import look_up, row_of, word_codes
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

ITEMS = 5_000  # benchmark items that documents are read for at a time
STEP, STEPS = 16, 3  # words in a step, and steps in a passage
RANK = 256  # latent dimensions, and the most item passages searched at a time
COMMON = 0.05  # a word in more than this share of documents has no weight, but for an item's rarest
LEAST = 0.1  # weight of an item's rarest words, even if every document has them
TOGETHER = 64  # passages multiplied at once, as one small dense matrix
WORK_BYTES = 1 << 18  # of encoded documents that are worked on at once
SUMMED = 1024  # steps whose words' vectors are gathered at once, however long a document is
RUN = 5  # words in a row that make a candidate
COSINE = 0.4
COVERED = 0.6  # of an item's words, in order
ANSWER, ANSWERED = 5, 0.6  # rarest words looked for, and the share that must be there


@dataclass
class Benchmark:
    """One block of items as word numbers from 1 on; 0 is any other word."""

    ids: list
    items: list[np.ndarray]
    words: pa.Array
    places: list[int] | None = None  # by item: its place among the items that documents were read for
    numbers: np.ndarray | None = None  # by word number in encoded documents: the number here
    answers: list[np.ndarray] | None = None  # by item: its rarest words
    weight: np.ndarray | None = None  # by word number
    vectors: np.ndarray | None = None  # by word number: its latent vector times its weight
    latent: np.ndarray | None = None  # by passage of an item, of length 1
    owner: np.ndarray | None = None  # by passage: its item


def read_items(ids: list, texts: list[str | None]) -> Benchmark:
    codes, starts, words = word_codes(pa.array(texts, pa.string()))
    items = [codes[a:b].astype(np.int64) + 1 for a, b in zip(starts[:-1], starts[1:])]
    return Benchmark(ids, items, words)


def item_passages(item: np.ndarray) -> list[np.ndarray]:
    """An item in as few even pieces of at most two passages' length as cover it."""
    size = 2 * STEP * STEPS
    return [item[a:a + size] for a in np.linspace(0, max(0, len(item) - size), -(-len(item) // size)).astype(int)]


def blocks_of(bench: Benchmark) -> Iterator[Benchmark]:
    """``bench`` in blocks of at most ``RANK`` passages, or one item, with their own word numbers."""
    blocks, room = [], 0
    for k, item in enumerate(bench.items):
        size = len(item_passages(item))
        if not blocks or size > room:
            blocks.append([])
            room = RANK
        blocks[-1].append(k)
        room -= size
    for places in blocks:
        known = np.unique(np.concatenate([bench.items[k] for k in places]))
        numbers = np.zeros(len(bench.words) + 1, np.int64)
        numbers[known] = np.arange(1, len(known) + 1)
        yield Benchmark([bench.ids[k] for k in places], [numbers[bench.items[k]] for k in places],
                        bench.words.take(pa.array(known - 1)), places, numbers)


def encode(docs: DataFrame, words: pa.Array) -> DataFrame:
    """(doc_id, codes): each text as little-endian 32-bit word numbers, where it has any."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, distinct = word_codes(part.column("text"))
                own = (look_up(distinct, words) + 1).astype("<u4")[codes]
                raw, row = memoryview(own.tobytes()), np.flatnonzero(np.bincount(row_of(starts), own > 0, len(starts) - 1))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array(
                    [raw[4 * starts[r]:4 * starts[r + 1]] for r in row.tolist()], pa.binary())], names=["doc_id", "codes"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, codes binary")


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of a batch of encoded documents end to end, and their starts."""
    texts = [np.frombuffer(c, "<u4") for c in batch.column("codes").to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return (np.concatenate(texts) if texts else np.empty(0, np.uint32)).astype(np.int64), starts


def _summed(frame: DataFrame, columns: str) -> np.ndarray:
    """Sum up one vector of floats that each row of ``frame`` holds for its ``part``, then
    join the parts. Parts and their lengths are fixed, so the result has a bound."""
    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(v, "<f4").astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [v.tobytes() for v in total.values()], pa.binary())], names=["part", "values"])

    rows = frame.repartition(16, "part").mapInArrow(add, columns).collect()
    return np.concatenate([np.frombuffer(v, float) for _, v in sorted(rows)]) if rows else np.empty(0)


def _parts(values: np.ndarray, n: int = 64) -> pa.RecordBatch:
    split = np.array_split(values.ravel().astype("<f4"), n)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32)), pa.array([v.tobytes() for v in split], pa.binary())],
                                      names=["part", "values"])


def passages(codes: np.ndarray, starts: np.ndarray, weight: np.ndarray, vectors: np.ndarray):
    """Latent sums of every passage that starts with a weighted word in its first step:
    (document, first word, vector)."""
    at = np.flatnonzero(weight[codes] > 0)
    if not len(at):
        return at, at, np.empty((0, vectors.shape[1]), np.float32)
    row = np.searchsorted(starts, at, "right") - 1
    step = (at - starts[row]) // STEP
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (step[1:] != step[:-1])))
    total, ends = np.empty((len(first), vectors.shape[1]), vectors.dtype), np.append(first[1:], len(at))
    for i in range(0, len(first), SUMMED):
        some = first[i:i + SUMMED]
        words = codes[at[some[0]:ends[i + len(some) - 1]]]
        np.add.reduceat(vectors[words], some - some[0], axis=0, out=total[i:i + SUMMED])
    row, step = row[first], step[first]
    whole = total.copy()
    for j in range(1, STEPS):
        near = np.flatnonzero((row[j:] == row[:-j]) & (step[j:] - step[:-j] < STEPS))
        whole[near] += total[near + j]
    return row, starts[row] + step * STEP, whole


def document_frequencies(encoded: DataFrame, size: int) -> np.ndarray:
    """By word number below ``size``: how many documents have the word."""
    def count(batches):
        seen, rows = np.zeros(size), max(1, (1 << 24) // size)
        for part in (part for batch in batches for part in slices(batch, "codes", WORK_BYTES)):
            for i in range(0, part.num_rows, rows):
                codes, starts = _read(part.slice(i, rows))
                has = np.zeros((len(starts) - 1) * size, bool)
                has[row_of(starts) * size + codes] = True
                seen += has.reshape(-1, size).sum(0)
        yield _parts(seen)

    held = _summed(encoded.select("doc_id", "codes").mapInArrow(count, "part int, values binary"), "part int, values binary")
    return held if len(held) else np.zeros(size)


def decompose(encoded: DataFrame, bench: Benchmark, held: np.ndarray, n_docs: int, rank: int = RANK) -> Benchmark:
    """``bench`` with word weights and latent vectors; ``held`` has the document frequencies
    of all encoded words.

    The right singular vectors of the passages' TF-IDF matrix A are found from A'A times a
    random matrix, summed over all tasks. A has the passages of all documents. The items are
    passages too, and weigh as much as the whole corpus, so that an item found nowhere yet has
    a direction of its own."""
    size = len(bench.words) + 1
    held = np.concatenate([[0], held[np.flatnonzero(bench.numbers)]])
    answers = [np.array(sorted(set(i.tolist()), key=lambda w: (held[w], w))[:ANSWER]) for i in bench.items]
    full = np.log((n_docs + 1) / (held + 1)).astype(np.float32)
    weight = np.where(held > max(COMMON * n_docs, 10), 0, full)
    # An item that many documents hold has only common words.
    for rarest in answers:
        weight[rarest] = np.maximum(full[rarest], LEAST)
    weight[0] = 0
    start = np.random.default_rng(7).standard_normal((size, min(rank, size))).astype(np.float32)
    weighted = (weight[:, None] * start).astype(np.float32)

    def sketch(codes, starts, total):
        """Add A'A times ``start``, with passages cut at every step's start, but for the
        weight of each row's word."""
        at = np.flatnonzero(weight[codes] > 0)
        if not len(at):
            return
        row = np.searchsorted(starts, at, "right") - 1
        key = row * (1 << 32) + (at - starts[row]) // (STEP * STEPS)
        passage = np.cumsum(np.append(0, key[1:] != key[:-1]))
        for p in range(0, passage[-1] + 1, TOGETHER):
            lo, hi = np.searchsorted(passage, [p, p + TOGETHER])
            used, word = np.unique(codes[at[lo:hi]], return_inverse=True)
            times = np.bincount((passage[lo:hi] - p) * len(used) + word, minlength=TOGETHER * len(used))
            times = times.reshape(TOGETHER, -1).astype(np.float32)
            total[used] += times.T @ (times @ weighted[used])

    def multiply(batches):
        total = np.zeros(start.shape, np.float32)
        for batch in batches:
            for part in slices(batch, "codes", WORK_BYTES):
                codes, starts = _read(part)
                sketch(bench.numbers[codes], starts, total)
        yield _parts(total)

    corpus = _summed(encoded.select("doc_id", "codes").mapInArrow(multiply, "part int, values binary"), "part int, values binary")
    corpus = weight[:, None] * (corpus.reshape(start.shape) if len(corpus) else np.zeros(start.shape))
    own = np.zeros(start.shape, np.float32)
    pieces = [item_passages(i) for i in bench.items]
    sketch(np.concatenate(bench.items), np.concatenate([[0], np.cumsum([len(i) for i in bench.items])]).astype(np.int64), own)
    own *= weight[:, None]
    scale = np.linalg.norm(corpus) / max(np.linalg.norm(own), 1e-9) or 1.0
    basis = np.linalg.qr(corpus + max(scale, 1.0) * own)[0].astype(np.float32)
    vectors = weight[:, None] * basis
    latent = np.stack([vectors[p].sum(0) for parts in pieces for p in parts])
    latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return replace(bench, answers=answers, weight=weight, vectors=vectors, latent=latent.astype(np.float32),
                   owner=np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]))


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, all of an item's words at a time in the
    bits of one integer. Word 0 matches nothing."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words.tolist():
        hit = places.get(w, 0) if w else 0
        if hit:
            both = row & hit
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


def item_runs(items: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every run of ``RUN`` words of the items, or the whole of a shorter item, by length:
    hashes in order, the item of each, and its place there."""
    found: dict[int, list] = {}
    for k, item in enumerate(items):
        hashes = gram_hashes(item, n := min(RUN, len(item)))
        found.setdefault(n, []).append((hashes, np.full(len(hashes), k), np.arange(len(hashes))))
    joined = {n: [np.concatenate(column) for column in zip(*parts)] for n, parts in found.items()}
    return {n: tuple(column[np.argsort(columns[0], kind="stable")] for column in columns) for n, columns in joined.items()}


def shared_runs(codes: np.ndarray, starts: np.ndarray, runs: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, word, item) wherever a document has a run of an item's words; the word is
    the one where the item would start. Equal hashes of unlike runs may add a few."""
    found = [np.empty((3, 0), np.int64)]
    others = np.concatenate([[0], np.cumsum(codes == 0)])
    for n, (hashes, item, place) in runs.items():
        if len(codes) < n:
            continue
        at = np.flatnonzero(others[n:] == others[:-n])
        own = gram_hashes(codes, n)[at]
        first = np.searchsorted(hashes, own)
        hit = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == own)
        at, first = at[hit], first[hit]
        times = np.searchsorted(hashes, own[hit], "right") - first
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        row = np.searchsorted(starts, at, "right") - 1
        found.append(np.stack([row, np.maximum(at - place[entry], starts[row]), item[entry]]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


class Answers:
    """Where the items' rarest words stand in a batch of documents."""

    def __init__(self, codes: np.ndarray, answers: list[np.ndarray], size: int) -> None:
        self.words = np.zeros((len(answers), ANSWER), np.int64)
        for k, words in enumerate(answers):
            self.words[k, :len(words)] = words
        wanted = np.zeros(size, bool)
        wanted[self.words] = True
        wanted[0] = False
        at = np.flatnonzero(wanted[codes])
        self.n = len(codes) + 1
        self.places = np.sort(codes[at] * self.n + at)

    def share(self, item: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """The share of each item's rarest words found from word ``lo`` up to ``hi``."""
        there = np.zeros(len(item))
        for words in self.words[item].T:
            there += np.searchsorted(self.places, words * self.n + lo) < np.searchsorted(self.places, words * self.n + hi)
        return there / np.count_nonzero(self.words, axis=1)[item]


def search(encoded: DataFrame, bench: Benchmark) -> DataFrame:
    """(doc_id, item, covered): documents and the items they hold, by ``bench.places``."""
    runs, lengths = item_runs(bench.items), np.array([len(i) for i in bench.items], np.int64)

    def candidates(codes, starts):
        yield shared_runs(codes, starts, runs)
        row, first, vector = passages(codes, starts, bench.weight, bench.vectors)
        for i in range(0, len(row), 4096):
            some = vector[i:i + 4096]
            p, k = np.nonzero(some @ bench.latent.T >= COSINE * np.maximum(np.linalg.norm(some, axis=1, keepdims=True), 1e-9))
            yield row[i + p], first[i + p], bench.owner[k]

    def run(batches):
        for batch in batches:
            for part in slices(batch, "codes", WORK_BYTES):
                codes, starts = _read(part)
                codes = bench.numbers[codes]
                answers = Answers(codes, bench.answers, len(bench.weight))
                best: dict[tuple[int, int], float] = {}
                for row, at, k in candidates(codes, starts):
                    left = np.maximum(starts[row], at - lengths[k])
                    right = np.minimum(starts[row + 1], at + STEP * STEPS + lengths[k])
                    for i in np.flatnonzero(answers.share(k, left, right) >= ANSWERED).tolist():
                        pair, item = (int(row[i]), int(k[i])), bench.items[k[i]]
                        if best.get(pair, 0) < 1:
                            covered = common_subsequence(item, codes[left[i]:right[i]]) / len(item)
                            if covered >= COVERED:
                                best[pair] = max(covered, best.get(pair, 0))
                rows = pa.array([r for r, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), pa.array([bench.places[k] for _, k in best], pa.int32()),
                                                  pa.array(list(best.values()), pa.float64())], names=["doc_id", "item", "covered"])

    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, item int, covered double")


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered) for every document that holds a benchmark item: ``covered``
    is the share of the item's words found in order. Null and empty texts hold nothing and
    are found nowhere; rows that repeat are found each for itself."""
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("length(trim(text)) > 0")
    blocks, n_docs = max(1, -(-items.count() // ITEMS)), docs.count()
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        bench = read_items([r[0] for r in rows], [r[1] for r in rows])
        keep = [i for i, words in enumerate(bench.items) if len(words)]
        bench = replace(bench, ids=[bench.ids[i] for i in keep], items=[bench.items[i] for i in keep])
        encoded = materialize(spark, encode(docs, bench.words), "leak_words")
        held = document_frequencies(encoded, len(bench.words) + 1)
        names = spark.createDataFrame(list(enumerate(bench.ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        own = [search(encoded, decompose(encoded, block, held, n_docs)) for block in blocks_of(bench)]
        own = reduce(DataFrame.unionByName, own or [encoded.selectExpr("doc_id", "0 AS item", "0D AS covered").limit(0)])
        own = own.join(F.broadcast(names), "item").select("doc_id", "item_id", "covered")
        found = own if found is None else found.unionByName(own)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
