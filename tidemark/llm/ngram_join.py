"""Exact similarity join of documents on their sets of word n-grams.

Two sets link when they share at least ``percent`` of their union. N-grams are ordered
from rare to common, so two such sets must meet in a short prefix. A prefix that is half as
long again must hold several n-grams of the other set, so a set that shares fewer with all
others together is done with before any pairs are made. Only n-grams met in prefixes are
joined. Length, positional and suffix filters drop pairs that can't reach the bound, and
each pair left is verified once on its whole sets.

What is wanted of a group of many near copies is that it is one component, not all its
pairs. So the sets that share a prefix n-gram are first compared with one of them, for a few
passes, the likeliest original first. Only pairs that are still in different components are then compared one by one,
which loses no link between components. Equal sets are one node throughout.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.encoding import slices
from tidemark.llm.words import SPACES, row_of, word_codes
from tidemark.operators.joins import broadcast_if_small
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

SLOTS, BLOCK = 1 << 20, 1 << 14  # of the n-gram counts: hashed slots, and slots in one row
FILTER_BITS = (24, 28)  # least and most, as powers of two, of the filters that pick rows before a shuffle
SLICE = 3 << 20  # bytes of text whose n-grams are worked on at once
PARTS = 8  # ranges that the suffix filter counts
HUB_PASSES = 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as sorted 64-bit hashes, and where each
    text's start. A text of fewer words is one n-gram as a whole; without words: none."""
    codes, starts, distinct = word_codes(texts, SPACES, ascii_case=True)
    if not len(codes):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    word = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[codes]
    row, size = row_of(starts), np.diff(starts)
    total, same = word.copy(), np.ones(len(word), bool)
    for i in range(1, n):
        total[:-i] = total[:-i] * _ODD + word[i:]
        same[len(same) - i:] = False
        same[:-i] &= row[:-i] == row[i:]
    grams, row_of_gram = _mix(total[same]), row[same]
    short = np.flatnonzero((size > 0) & (size < n))
    whole = []
    for r in short.tolist():
        h = np.uint64(size[r])
        for w in word[starts[r]:starts[r + 1]]:
            h = np.uint64((int(h) * int(_ODD) + int(w)) & 0xFFFFFFFFFFFFFFFF)
        whole.append(h)
    if whole:
        grams = np.concatenate([grams, _mix(np.array(whole, np.uint64))])
        row_of_gram = np.concatenate([row_of_gram, short])
    order = np.lexsort((grams, row_of_gram))
    grams, row_of_gram = grams[order], row_of_gram[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (row_of_gram[1:] != row_of_gram[:-1])
    grams, row_of_gram = grams[first], row_of_gram[first]
    return grams, np.searchsorted(row_of_gram, np.arange(len(starts)))


def _set_ids(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit id that equal sets share."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(_mix(grams * _ODD + np.uint64(1)))])
    size = np.diff(starts).astype(np.uint64)
    return _mix(total[starts[1:]] - total[starts[:-1]] + size * _ODD).view(np.int64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)


def summarize(docs: DataFrame, n: int) -> DataFrame:
    """One pass over the texts: (doc_id, n_grams, set_id) per document, and rows with a
    ``block`` of each task's counts of n-grams by slot."""
    def run(batches):
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                grams, starts = gram_sets(part.column("text"), n)
                counts += np.bincount(_slot(grams), minlength=SLOTS).astype(np.uint32)
                ids = _set_ids(grams, starts)
                empty = pa.nulls(len(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(starts)), pa.array(ids),
                                                  empty.cast(pa.int32()), empty.cast(pa.binary())], names=names)
        blocks = [b for b in range(SLOTS // BLOCK) if counts[b * BLOCK:(b + 1) * BLOCK].any()]
        empty = pa.nulls(len(blocks), pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, empty, pa.array(blocks, pa.int32()), pa.array(
            [counts[b * BLOCK:(b + 1) * BLOCK].tobytes() for b in blocks], pa.binary())], names=names)

    names = ["doc_id", "n_grams", "set_id", "block", "counts"]
    return docs.mapInArrow(run, "doc_id long, n_grams long, set_id long, block int, counts binary")


def frequency_classes(blocks: DataFrame) -> np.ndarray:
    """How common the n-grams of each slot are, in half powers of two: a table of fixed
    size, summed by block on the way to the driver."""
    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for b, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[b] = total.get(b, 0) + np.frombuffer(c, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [np.minimum(np.log2(np.maximum(c, 1)) * 2, 255).astype(np.uint8).tobytes() for c in total.values()],
            pa.binary())], names=["block", "classes"])

    out = np.zeros(SLOTS, np.uint8)
    for b, c in blocks.repartition(8, "block").mapInArrow(add, "block int, classes binary").toArrow().to_pandas().to_numpy():
        out[b * BLOCK:(b + 1) * BLOCK] = np.frombuffer(c, np.uint8)
    return out


def _spare(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams a set may have that a set linked with it has not."""
    return size * (100 - percent) // 100


def _in_common(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams two linked sets, the smaller one of ``size``, share in their prefixes."""
    return _spare(size, percent) // 2 + 1


def _prefixes(docs: DataFrame, n: int, percent: int, classes: np.ndarray) -> DataFrame:
    """The rarest n-grams of every set, from rare to common. If two sets link, the first that
    they share have all others that they share behind them, so they lie in both prefixes."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                grams, starts = gram_sets(part.column("text"), n)
                ids, size, row = _set_ids(grams, starts), np.diff(starts), row_of(starts)
                # Equally common ones by their low bits: filters go by the top bits, which must stay mixed.
                order = np.lexsort((grams.astype(np.uint32), classes[_slot(grams)], row))
                length = np.minimum(size, _spare(size, percent) + _in_common(size, percent))
                keep = np.arange(len(grams)) - starts[:-1][row] < length[row]
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(size.astype(np.int32)), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(grams[order][keep].view(np.int64)))], names=["set_id", "size", "grams"])

    return docs.select("text").mapInArrow(run, "set_id long, size int, grams array<long>")


def _met_prefixes(prefixes: DataFrame, percent: int, shared: np.ndarray) -> DataFrame:
    """(set_id, size, least, gram, place) of the n-grams that ``shared`` has, once for every set
    with at least ``least`` of them. All other sets link with none."""
    def run(batches):
        for batch in batches:
            size, grams = batch.column("size").to_numpy(), batch.column("grams")
            starts, values = grams.offsets.to_numpy() - grams.offsets[0].as_py(), grams.flatten().to_numpy()
            met = in_filter(shared, values)
            n = np.diff(np.concatenate([[0], np.cumsum(met)])[starts])
            least = _in_common(-(-size.astype(np.int64) * percent // 100), percent)  # of the smallest set that may link
            enough = (n >= least) & (size > 0)
            row = row_of(starts)
            keep = met & enough[row]
            place = (np.arange(len(values)) - starts[:-1][row])[keep]
            found = pa.StructArray.from_arrays([pa.array(values[keep]), pa.array(place.astype(np.int32))], ["gram", "place"])
            ends = np.concatenate([[0], np.cumsum(n[enough])]).astype(np.int32)
            rows = pa.array(np.flatnonzero(enough))
            yield pa.RecordBatch.from_arrays([batch.column("set_id").take(rows), batch.column("size").take(rows), pa.array(
                least[enough].astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), found)], names=["set_id", "size", "least", "met"])

    rows = prefixes.mapInArrow(run, "set_id long, size int, least int, met array<struct<gram: long, place: int>>")
    return rows.groupBy("set_id").agg(*[F.any_value(c).alias(c) for c in ("size", "least", "met")]).select(
        "set_id", "size", "least", F.inline("met"))


def hashed_filter(keys: DataFrame, bits: int = FILTER_BITS[0]) -> np.ndarray:
    """A table of 2 ** ``bits`` bits with one for every key; other keys may share it. Keys
    are 64-bit integers whose top bits are well mixed."""
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    table = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, found in rows:
        table[4096 * (bucket - 1):4096 * bucket] = np.frombuffer(bytes(found), np.uint8)
    return table


def in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys.view(np.uint64) >> np.uint64(65 - (len(table) * 8).bit_length())).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _whole_sets(docs: DataFrame, n: int, wanted: np.ndarray) -> DataFrame:
    """(set_id, grams) for every text whose set ``wanted`` has; 32 bits of each n-gram."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                grams, starts = gram_sets(part.column("text"), n)
                ids = _set_ids(grams, starts)
                keep = np.flatnonzero(in_filter(wanted, ids) & (np.diff(starts) > 0))
                short = (grams >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(
                    [short[starts[k]:starts[k + 1]].tobytes() for k in keep.tolist()], pa.binary())], names=["set_id", "grams"])

    return docs.select("text").mapInArrow(run, "set_id long, grams binary")


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union. Counts by range
    of values bound what they share, which settles most unlike pairs."""
    least = -(-percent * (len(a) + len(b)) // (100 + percent))
    edges = (np.arange(1, PARTS) << 32 >> 3).astype(np.uint32)
    counts = [np.diff(np.searchsorted(s, edges), prepend=0, append=len(s)) for s in (a, b)]
    if np.minimum(*counts).sum() < least:
        return False
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum()) >= least


def _may_link(percent: int, a: str, b: str) -> F.Column:
    """Length and positional filters for rows ``a`` and ``b`` that share a prefix n-gram.
    If it is the first that the two sets share, all they share lies from there on; of a
    pair that links, at least that row passes."""
    size = F.col(f"{a}.size"), F.col(f"{b}.size")
    shared = F.least(*[F.col(f"{x}.size") - F.col(f"{x}.place") for x in (a, b)])
    return (F.least(*size) * 100 >= F.greatest(*size) * percent) & (shared * (100 + percent) >= (size[0] + size[1]) * percent)


def _pairs(rows: DataFrame) -> DataFrame:
    ids = (F.col("x.set_id"), F.col("y.set_id"))
    return rows.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def _verify(spark: SparkSession, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that link. Only sets that a pair names are shuffled, each once."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.join(broadcast_if_small(named), "set_id", "left_semi").groupBy("set_id").agg(F.any_value("grams").alias("grams"))

    def run(batches):
        for batch in batches:
            a, b = batch.column("_a").to_pylist(), batch.column("_b").to_pylist()
            good = [alike(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), percent) for x, y in zip(a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    one = sets.join(broadcast_if_small(pairs), F.col("set_id") == F.col("a")).select("a", "b", F.col("grams").alias("_a"))
    both = one.join(sets, F.col("b") == F.col("set_id")).select("a", "b", "_a", F.col("grams").alias("_b"))
    return materialize(spark, both.mapInArrow(run, "a long, b long"), "ngram_links")


def similar_documents(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(doc_id, n_grams, component_id) for every row of ``docs``.

    ``component_id`` is the least document id that links reach, itself included. A null
    or empty text has no n-grams and links with nothing. Repeated ids are allowed; rows
    without an id take part and get the component of the others.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    summary = materialize(spark, summarize(rows, n), "ngram_summary")
    classes = frequency_classes(summary.where("block IS NOT NULL").select("block", "counts"))
    prefixes = materialize(spark, _prefixes(rows, n, percent, classes), "ngram_prefixes")
    met = prefixes.select("set_id", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.min("set_id").alias("_low"), F.max("set_id").alias("_high")).where("_low < _high")
    # The filter grows with the n-grams, so that few are picked by chance.
    total = summary.agg(F.sum("n_grams")).first()[0] or 0
    bits = min(max(int(total).bit_length() - 3, FILTER_BITS[0]), FILTER_BITS[1])
    picked = materialize(spark, _met_prefixes(prefixes, percent, hashed_filter(met.select("gram"), bits)), "ngram_picked")
    # What shares a bit of the filter by chance goes here, before any set is read for it,
    # and so do n-grams that only two sets share, too unlike in size to link.
    size = F.col("size")
    met = picked.groupBy("gram").agg(F.count("size").alias("_n"), F.sum(size).alias("_sum"), F.min(size).alias("_least")).where(
        "_n > 1").where((F.col("_n") > 2) | (F.col("_least") * 100 >= (F.col("_sum") - F.col("_least")) * percent))
    candidates = picked.join(met, "gram", "left_semi")
    # One shared n-gram is enough to make a pair, so the longer prefix has done its work.
    short = F.col("place") * 100 <= size * (100 - percent)
    # An original shares its whole prefix with its edited copies; a copy has n-grams of its own.
    own = candidates.groupBy("set_id").agg(F.count("gram").alias("_n"), F.first("least").alias("_least"), (
        F.count_if(short) * 16 / (F.floor(F.first(size) * (100 - percent) / 100) + 1)).cast("int").alias("central")).where(
        "_n >= _least").select("set_id", "central")
    candidates = materialize(spark, candidates.where(short).drop("least").join(own, "set_id"), "ngram_candidates")
    sets = materialize(spark, _whole_sets(rows, n, hashed_filter(candidates.select("set_id"))), "ngram_sets")
    labelled, links, checked, found = candidates.withColumn("component", F.col("set_id")), None, None, None
    for turn in range(HUB_PASSES + 1):
        x, y = labelled.alias("x"), labelled.alias("y")
        open_grams = labelled.groupBy("gram").agg(
            F.min("component").alias("_low"), F.max("component").alias("_high"),
            F.min(F.struct((-F.col("central")).alias("_order"), F.xxhash64("set_id", F.lit(turn)), "set_id", "size", "place", "component")).alias(
                "y")).where("_low < _high")
        if turn < HUB_PASSES:
            near = x.join(open_grams, "gram").where(F.col("x.component") != F.col("y.component"))
        else:
            x = x.join(open_grams.select("gram"), "gram", "left_semi").alias("x")
            near = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component")))
        pairs = _pairs(near.where(_may_link(percent, "x", "y")))
        pairs = materialize(spark, pairs if checked is None else pairs.join(checked, ["a", "b"], "left_anti"), "ngram_pairs")
        if pairs.isEmpty():
            continue
        checked = pairs if checked is None else checked.unionByName(pairs)
        new = _verify(spark, pairs, sets, percent)
        links = new if links is None else links.unionByName(new)
        found = connected_components(spark, links).toDF("set_id", "_found")
        if turn < HUB_PASSES:
            labelled = materialize(spark, candidates.join(broadcast_if_small(found), "set_id", "left").withColumn(
                "component", F.coalesce("_found", "set_id")).drop("_found"), "ngram_labelled")
    members = summary.where("block IS NULL").select("doc_id", "n_grams", "set_id")
    least = members.where("n_grams > 0").groupBy("set_id").agg(F.min("doc_id").alias("_doc"))
    if found is None:
        least = least.withColumnRenamed("_doc", "_least")
    else:
        least = materialize(spark, least.join(found, "set_id", "left").withColumn("_found", F.coalesce("_found", "set_id")), "ngram_least")
        least = least.join(least.groupBy("_found").agg(F.min("_doc").alias("_least")), "_found").select("set_id", "_least")
    return members.join(least, "set_id", "left").select(
        "doc_id", "n_grams", F.when(F.col("n_grams") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the component of those that share 85 % of their 4-word n-grams."""
    return similar_documents(spark, read_table(spark, root, "documents"), n=4, percent=85).withColumnRenamed(
        "n_grams", "n_shingles")
