"""Toxicity from class-conditional language models of words, letter by letter.

Two models, of toxic and of ordinary text, give the likelihood of a word from its start
on: letter after letter up to ``STEM`` letters, then the rest. They are fitted on labelled
rows. What a model has seldom or never seen, it shares out as the whole corpus does; so a
rare word is judged by its stem, and a word whose stem neither model knows says nothing.

The log-likelihoods of the two models are compared over passages and normalised by
passage length, so a document is judged by its most toxic passage, however long it is. A
logistic curve, fitted on labelled rows that the models have not seen, turns this into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import slices
from tidemark.llm.labelled import held_out, training_rows
from tidemark.llm.words import look_up, row_of, word_codes
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

TRAINING_ROWS = 12_000  # labelled rows that models and curve are fitted on, at most
LEAST_ROWS = 5  # labelled documents that must hold a stem for the models to know it
STEM = 7  # letters told one by one
PASSAGES = (2, 12)  # words that are judged together
DISCOUNT = 0.75
_END = "$"  # closes a word; words have letters and digits only


def _stems(words: pa.Array):
    """For each place in the words that a model tells apart: the words' starts up to
    there, and which words reach it. The last are the whole words."""
    whole = pc.binary_join_element_wise(words, pa.scalar(_END, words.type), pa.scalar("", words.type))
    length = pc.utf8_length(whole).to_numpy(zero_copy_only=False)
    for k in range(1, STEM + 1):
        at = np.flatnonzero(length > k)
        yield pc.utf8_slice_codeunits(whole.take(pa.array(at)), 0, k), at
    yield whole, np.arange(len(words))


def _count_stems(batch: pa.RecordBatch) -> pa.Table:
    """How many labelled documents of each class hold each stem."""
    codes, starts, distinct = word_codes(batch.column("text"))
    label, out = batch.column("_label").to_numpy(), []
    held = np.unique(row_of(starts) * (len(distinct) + 1) + codes)
    row, code = held // (len(distinct) + 1), held % (len(distinct) + 1)
    for stems, at in _stems(distinct):
        coded = stems.dictionary_encode()
        n, of_word = len(coded.dictionary), np.full(len(distinct), -1)
        of_word[at] = coded.indices.to_numpy()
        stem = of_word[code]
        pairs = np.unique((row * (n + 1) + stem)[stem >= 0])
        toxic, stem = label[pairs // (n + 1)] == 1, pairs % (n + 1)
        out.append(pa.table({"stem": coded.dictionary.cast(pa.string()), "ordinary": np.bincount(stem[~toxic], minlength=n),
                             "toxic": np.bincount(stem[toxic], minlength=n)}))
    return pa.concat_tables(out)


@dataclass
class Evidence:
    """``ratio`` is what each known stem adds to a word's log-likelihood ratio."""

    stems: pa.Array
    ratio: np.ndarray

    def of_words(self, words: pa.Array) -> np.ndarray:
        total = np.zeros(len(words))
        if len(self.stems):
            for stems, at in _stems(words):
                place = look_up(stems, self.stems)
                total[at] += np.where(place >= 0, self.ratio[place], 0.0)
        return total

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """For each text and each length in ``PASSAGES``, the highest mean ratio of so many
        neighbouring words. A shorter text is one passage, filled up with words that say
        nothing; a text without words has 0."""
        codes, starts, distinct = word_codes(texts)
        best = np.zeros((len(starts) - 1, len(PASSAGES)))
        if len(codes):
            total = np.concatenate([[0.0], np.cumsum(self.of_words(distinct)[codes])])
            last, filled = starts[1:][row_of(starts)], np.flatnonzero(np.diff(starts))
            for j, words in enumerate(PASSAGES):
                means = (total[np.minimum(np.arange(len(codes)) + words, last)] - total[:-1]) / words
                best[filled, j] = np.maximum.reduceat(means, starts[:-1][filled])
        return best


def evidence(stems: pa.Array, ordinary: np.ndarray, toxic: np.ndarray, corpus: np.ndarray) -> Evidence:
    """The ratios of known ``stems`` from the labelled documents of each class that hold
    them and from their occurrences in the corpus."""
    if not len(stems):
        return Evidence(stems, np.empty(0))
    length = pc.utf8_length(stems).to_numpy(zero_copy_only=False)
    cut = np.where(length > STEM + 1, STEM, length - 1)
    before = np.full(len(stems), -1)
    for k in range(1, STEM + 1):
        at = np.flatnonzero(cut == k)
        before[at] = look_up(pc.utf8_slice_codeunits(stems.take(pa.array(at)), 0, k), stems)
    first = before < 0
    within = lambda n: np.where(first, n[first].sum(), n[before])
    shared = (corpus + 1) / (within(corpus) + 1)
    logs = []
    for n in (toxic.astype(float), ordinary.astype(float)):
        kept = np.maximum(n - DISCOUNT, 0)
        told = np.bincount(before + 1, kept, len(stems) + 1)[before + 1]
        # What the known stems leave of the class's mass is shared out as in the corpus.
        logs.append(np.log((kept + (np.maximum(within(n) - told, 0) + 1) * shared) / (within(n) + 1)))
    return Evidence(stems, logs[0] - logs[1])


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, the offset last, by Newton's method with a slight pull
    to 0. Without both labels the curve is flat at one half."""
    w = np.zeros(x.shape[1] + 1)
    if len(np.unique(y)) < 2:
        return w
    inputs = np.column_stack([x, np.ones(len(x))])
    pull = np.diag([0.05] * x.shape[1] + [1e-6])
    for _ in range(60):
        p = curve(x, w)
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + pull, inputs.T @ (y - p) - pull @ w)
        w += np.clip(step, -2, 2)
    return w


def curve(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
        training: int = TRAINING_ROWS) -> tuple[Evidence, np.ndarray]:
    """The models' evidence and the curve. A quarter of the labelled rows fits the curve."""
    sample = materialize(docs.sparkSession, training_rows(docs.select("doc_id", "text"), labels, label, folds, fold,
                                                          training), "toxicity_sample")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(4)) == 0

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield from _count_stems(part).to_batches()

    kept = sample.where(~for_curve).select("text", "_label").mapInArrow(
        count, "stem string, ordinary long, toxic long").groupBy("stem").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).where(
        F.col("ordinary") + F.col("toxic") >= LEAST_ROWS).toArrow().combine_chunks()
    stems = pa.concat_arrays(kept["stem"].chunks) if len(kept) else pa.array([], pa.string())

    def occurrences(batches):
        total = np.zeros(len(stems))
        for batch in batches:
            for part in slices(batch, "text"):
                codes, _, distinct = word_codes(part.column("text"))
                n = np.bincount(codes, minlength=len(distinct))
                for own, at in _stems(distinct):
                    place = look_up(own, stems)
                    total += np.bincount(place[place >= 0], n[at][place >= 0], len(stems))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen].astype(np.int64))], names=["stem", "n"])

    corpus = np.zeros(len(stems))
    counted = docs.select("text").mapInArrow(occurrences, "stem long, n long").groupBy("stem").agg(
        F.sum("n").alias("n")).toArrow()
    corpus[counted["stem"].to_numpy()] = counted["n"].to_numpy()
    found = evidence(stems, kept["ordinary"].to_numpy(), kept["toxic"].to_numpy(), corpus)

    def judge(batches):
        for batch in batches:
            x = found.of_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch.column("_label")],
                                             names=["x", "y"])

    judged = sample.where(for_curve).select("text", "_label").mapInArrow(judge, "x array<double>, y int").toPandas()
    x = np.array(judged["x"].tolist(), float).reshape(-1, len(PASSAGES))
    return found, fit_curve(x, judged["y"].to_numpy(float))


def classify(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 3, fold: int = 1,
             threshold: float = 0.7) -> DataFrame:
    """``docs`` plus held_out, score and predicted.

    ``score`` is the probability of label 1 and ``predicted`` is 1 from ``threshold`` on.
    Only the text is looked at; labels of held-out ids are never read. Null and empty
    texts get the score of a text without evidence; without labels all scores are one
    half. Other columns pass through; those named like a result are replaced.
    """
    found, weights = fit(docs, labels, label, folds, fold)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([text], names=["text"]), "text")
        return pa.array(np.concatenate([curve(found.of_texts(part.column("text")), weights) for part in parts] or [np.empty(0)]))

    return docs.withColumns({"held_out": held_out("doc_id", folds, fold), "score": score("text")}).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return classify(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select(
        "doc_id", "held_out", "score", "predicted")
