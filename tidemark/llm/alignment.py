"""Alignment of two tokenizers over the same texts.

The tokens of both tokenizers are byte ranges of one text. Sorted by start, a token that
starts where all earlier ones have ended begins a new group, so a group is the least
stretch that both tokenizers cut out as a whole; its tokens of the one are linked with
those of the other. How many documents hold a pair of linked ids is counted over the whole
table, and every document is then told how usual its own links are.

Groups never cross the start of a space-led word, so each distinct word of a batch is
aligned once. The counts of the most widespread pairs, as many as fit a table of fixed
size, are sent to the documents; all other pairs meet their counts by a shuffle, where none
of them is frequent enough to be a hot key.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import _known, byte_letters, cut_texts, load_tokenizer, read_tokenizer, slices, take_ragged
from tidemark.llm.words import row_of
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
WIDESPREAD = 1 << 20  # pairs whose counts are sent to every task
_SPACE, _NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
_MARKS = pa.array([",", "|", ";"], pa.large_string())
_GROUP = 20_000  # pieces encoded in one call
_MERGE = 1 << 21  # pairs that a task counts before it passes them on
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs binary, times binary")


def read_piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model, read once on the driver; the default is the 32k vocabulary
    in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


class Vocabulary:
    """The bytes of every token id, end to end."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.digits = pa.array([str(i) for i in range(len(tokens))], pa.large_string())

    def __len__(self) -> int:
        return len(self.lengths)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return take_ragged(self.bytes, self.starts[ids], self.lengths[ids])


@lru_cache(maxsize=2)
def byte_vocabulary(spec: str) -> Vocabulary:
    tokenizer, values = load_tokenizer(spec), {letter: b for b, letter in byte_letters().items()}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return Vocabulary([bytes(values[c] for c in name) if all(c in values for c in name) else b"" for name in names])


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pieces, Vocabulary([bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
                               for i, n in enumerate(names)])


def piece_ids(texts: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each of ``texts`` as it is within a longer text, end to end, and their numbers.

    Encoded one per line, since no token holds a line break and the space that the model
    adds in front then stands alone before the first break."""
    pieces, _ = piece_vocabulary(model)
    line_break = pieces.encode("\n")[-1]
    own = pc.match_substring(texts, "\n").to_numpy(zero_copy_only=False)
    lines, rest = np.flatnonzero(~own), np.flatnonzero(own)
    ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    words = texts.take(pa.array(lines)).to_numpy(zero_copy_only=False).tolist()
    for i in range(0, len(words), _GROUP):
        coded = np.array(pieces.encode("\n" + "\n".join(words[i:i + _GROUP])), np.int32)[1:]
        between = np.flatnonzero(coded == line_break)
        ids.append(np.delete(coded, between))
        counts.append(np.diff(np.append(between, len(coded))) - 1)
    for text in texts.take(pa.array(rest)).to_pylist():
        coded = np.array(pieces.encode("\n" + text), np.int32)[2:]
        ids.append(coded)
        counts.append(np.array([len(coded)]))
    ids, counts, place = np.concatenate(ids), np.concatenate(counts), np.argsort(np.concatenate([lines, rest]))
    return take_ragged(ids, (np.cumsum(counts) - counts)[place], counts[place]), counts[place]


def coalesce(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, from 0. Both lie end to end over the same bytes."""
    ends = np.concatenate([np.cumsum(lengths_a), np.cumsum(lengths_b)])
    starts = ends - np.concatenate([lengths_a, lengths_b])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reach[:-1])])[:len(order)]
    return group[:len(lengths_a)], group[len(lengths_a):]


def _spelt_right(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, pieces: pa.Array) -> np.ndarray:
    """Whether the tokens of each piece spell exactly that piece."""
    size = pc.binary_length(pieces).to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    good = np.bincount(owner, vocabulary.lengths[ids], len(size)) == size
    some = np.flatnonzero(good)
    starts = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces)]
    want = take_ragged(np.frombuffer(pieces.buffers()[2] or b"", np.uint8), starts[some], size[some])
    wrong = np.flatnonzero(vocabulary.spell(ids[good[owner]]) != want)
    good[some[np.searchsorted(np.cumsum(size[some]), wrong, "right")]] = False
    return good


def _expand(left: np.ndarray, right: np.ndarray, of_left: np.ndarray, of_right: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a left and a right item of the same group, and the left item's place.
    Items come in order of their groups."""
    size = np.bincount(of_right, minlength=groups)
    first = np.cumsum(size) - size
    return (np.repeat(left, size[of_left]), take_ragged(right, first[of_left], size[of_left]))


def align_texts(texts: pa.Array, spec: str, model: bytes) -> dict[str, pa.Array]:
    """The columns n_a to ``times`` of ALIGNED for each of ``texts``."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    rows = len(texts)
    codes, bounds, pieces = cut_texts(pc.binary_join_element_wise(_SPACE, texts, _NOTHING))
    vocabulary_a, (_, vocabulary_b) = byte_vocabulary(spec), piece_vocabulary(model)
    known, starts, n_a = _known(spec).encode(pieces, spec)
    ids_a = take_ragged(known, starts, n_a).astype(np.int64)
    ids_b, n_b = piece_ids(pieces, model)
    good = _spelt_right(vocabulary_a, ids_a, n_a, pieces) & _spelt_right(vocabulary_b, ids_b, n_b, pieces)
    ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)].astype(np.int64)
    n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
    group_a, group_b = coalesce(vocabulary_a.lengths[ids_a], vocabulary_b.lengths[ids_b])
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    piece_a = np.repeat(np.arange(len(pieces)), n_a)
    piece_of_group = np.empty(groups, np.int64)
    piece_of_group[group_a] = piece_a
    n_groups = np.bincount(piece_of_group, minlength=len(pieces))

    # Each piece's groups as text: the ids in order, each followed by what comes next.
    order = np.lexsort((np.repeat([0, 1], [len(ids_a), len(ids_b)]), np.concatenate([group_a, group_b])))
    side = order >= len(ids_a)
    group = np.concatenate([group_a, group_b])[order]
    mark = np.full(len(order), 2)
    mark[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    digits = pa.concat_arrays([vocabulary_a.digits.take(pa.array(ids_a)), vocabulary_b.digits.take(pa.array(ids_b))])
    parts = pc.binary_join_element_wise(digits.take(pa.array(order)), _MARKS.take(pa.array(mark)), _NOTHING)
    written = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)]).astype(np.int32)), parts.cast(pa.string())), "").cast(pa.large_string())

    # Links of each piece, then of each text, where equal ones are counted.
    a, b = _expand(ids_a, ids_b, group_a, group_b, groups)
    pair = a * len(vocabulary_b) + b
    n_links = np.bincount(piece_of_group, np.bincount(group_a, minlength=groups) * np.bincount(group_b, minlength=groups),
                          len(pieces)).astype(np.int64)
    row = row_of(bounds)
    right = np.bincount(row[~good[codes]], minlength=rows) == 0
    right &= pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    codes, row = codes[right[row]], row[right[row]]
    total = lambda n: np.bincount(row, n[codes], rows).astype(np.int64)
    link_counts = n_links[codes]
    links = take_ragged(pair, (np.cumsum(n_links) - n_links)[codes], link_counts)
    space = len(vocabulary_a) * len(vocabulary_b)
    both, times = np.unique(np.repeat(row, link_counts) * space + links, return_counts=True)
    links, cuts = both % space, np.searchsorted(both // space, np.arange(rows + 1)).tolist()
    links, times = links.astype(np.min_scalar_type(space - 1)), times.astype("<u4")
    sizes = np.bincount(row, minlength=rows)
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                                   written.take(pa.array(codes)).cast(pa.string())), "")
    digests = [hashlib.sha256(memoryview(t.as_buffer())[:-1]).hexdigest() if ok else ""
               for t, ok in zip(text, right.tolist(), strict=True)]
    binary = lambda values: pa.array([values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
    return {"n_a": pa.array(total(n_a)), "n_b": pa.array(total(n_b)), "n_groups": pa.array(total(n_groups)),
            "n_links": pa.array(total(n_links)), "groups_sha256": pa.array(digests), "pairs": binary(links), "times": binary(times)}


def _pair_counts(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """(pair, n): how many documents hold each pair of linked ids."""
    def run(batches):
        pairs, counts = np.empty(0, kind), np.empty(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            every, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.ones(len(new))]), len(every)).astype(np.int64)
            pairs = every
            if len(pairs) >= _MERGE:
                yield rows()
                pairs, counts = pairs[:0], counts[:0]
        yield rows()

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _least_widespread(counts: DataFrame, limit: int) -> int:
    """The least power of two that at most ``limit`` pairs' counts reach; 1 if all pairs fit."""
    classes = sorted(((int(r[0]), r[1]) for r in counts.groupBy(F.floor(F.log2("n"))).count().collect()), reverse=True)
    total, least = 0, 1 << (classes[0][0] + 1 if classes else 0)
    for power, n in classes:
        total += n
        if total > limit:
            return least
        least = 1 << power
    return 1


def align_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, piece_model: str | None = None,
                    doc_id: str = "doc_id", text: str = "text", widespread: int = WIDESPREAD) -> DataFrame:
    """How the tokens of two tokenizers align in every row of ``docs``.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (linked token occurrences), n_best
    (links whose id pair is held by as many documents as any pair of its A id), count_sum
    (documents that hold the pair, summed over links) and groups_sha256, a digest of the ids
    of all groups. A null or empty text, or one that a tokenizer changes, has no tokens.
    Rows that share an id, or have none, each count as a document.
    """
    spec, model = read_tokenizer(tokenizer), read_piece_model(piece_model)
    size_b = len(piece_vocabulary(model)[1])
    kind = np.min_scalar_type(len(byte_vocabulary(spec)) * size_b - 1)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), "doc_id": part.column("doc_id"),
                                                  **align_texts(part.column("text"), spec, model)})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    aligned = materialize(spark, rows.mapInArrow(run, ALIGNED), "aligned_documents")
    counts = materialize(spark, _pair_counts(aligned, kind), "aligned_pairs")
    id_a = F.floor(F.col("pair") / size_b)
    # One row for each id of A at most.
    best = counts.groupBy(id_a.alias("a")).agg(F.max("n").alias("most"))
    counts = counts.join(F.broadcast(best), id_a == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    least = _least_widespread(counts, widespread)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    known, known_n, known_best = table["pair"].to_numpy().astype(kind), table["n"].to_numpy(), table["best"].to_numpy()

    def look_up(batches):
        for batch in batches:
            raw = batch.column("pairs").to_pylist()
            pairs, times = np.frombuffer(b"".join(raw), kind), np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum([len(r) // kind.itemsize for r in raw])]).astype(np.int64)
            at = np.searchsorted(known, pairs).clip(max=max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            row = row_of(bounds)[found]
            total = lambda n: pa.array(np.bincount(row, n, len(raw)).astype(np.int64))
            rest = np.flatnonzero(~found)
            offsets = pa.array(np.searchsorted(rest, bounds).astype(np.int32))
            listed = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values[rest].astype(np.int64)))
            yield pa.RecordBatch.from_pydict(
                {**{c: batch.column(c) for c in shown}, "n_best": total(times[found] * known_best[at[found]]),
                 "count_sum": total(times[found] * known_n[at[found]]), "rest": listed(pairs), "rest_times": listed(times)})

    shown = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    scored = aligned.mapInArrow(look_up, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                "n_best long, count_sum long, rest array<long>, rest_times array<long>")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if least == 1:
        return scored.select(columns)
    scored = materialize(spark, scored, "aligned_scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rest", "rest_times")).alias("link")).select(
        "row", F.col("link.rest").alias("pair"), F.col("link.rest_times").alias("times"))
    more = rare.join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    added = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return scored.join(more, "row", "left").withColumns(added).select(columns)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of both tokenizers over all documents."""
    return align_documents(spark, read_table(spark, root, "documents"))
