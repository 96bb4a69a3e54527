"""A quality classifier: histogram gradient-boosted trees over document statistics.

The statistics of every text are taken in one pass and written as a small table. The
trees are fitted on a bounded sample of labelled rows, then flattened into arrays, so
a batch of documents walks down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import held_out, training_rows
from tidemark.sinks.tables import materialize
from tidemark.sources.tables import read_table

TRAINING_ROWS = 20_000  # labelled rows the trees are fitted on, at most
STATISTICS = ["chars", "words", "lines", "word_length", "longest_word", "distinct_words", "top_word", "repeated_next",
              "distinct_lines", "upper", "lower", "digit", "space", "beyond_ascii", "sentence_marks", "other_marks",
              "marked_words", "capital_words"]
_BYTES = np.arange(256)
_CLASSES = np.stack([np.isin(_BYTES, np.frombuffer(c, np.uint8)) for c in (
    bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b" \t\r\n", bytes(range(128, 256)), b".,;:?'\"-()")]
) .astype(float)


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of one text; shares lie between 0 and 1. A null text is empty."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    if not words:
        return [np.log1p(len(text)), 0.0, np.log1p(len(lines))] + [0.0] * (len(STATISTICS) - 3)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    shares = _CLASSES @ raw / raw.sum()
    n, counts = len(words), Counter(words)
    return [np.log1p(len(text)), np.log1p(n), np.log1p(len(lines)), sum(map(len, words)) / n,
            np.log1p(max(map(len, counts))), len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), *shares, 1 - shares.sum(),
            sum(c for w, c in counts.items() if not w[-1].isalnum()) / n,
            sum(c for w, c in counts.items() if w.isupper()) / n]


def with_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, stats) for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float32()))],
                                             names=["doc_id", "stats"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, stats array<float>")


@dataclass
class Trees:
    """Complete binary trees of one depth: ``feature`` and ``cut`` by tree and inner
    node, ``value`` by tree and leaf. A row goes right where its feature exceeds the cut."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
        total = self.base + self.value[tree, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64,
        ridge: float = 5.0) -> Trees:
    """Boosted trees for 0/1 labels ``y``, grown level by level on binned features:
    each split takes the best gain over the gradient histograms of its node. Without
    rows every score is one half."""
    inner, leaves = (1 << depth) - 1, 1 << depth
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    value = np.zeros((trees, leaves))
    if not len(y):
        return Trees(0.0, feature, cut, value)
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)  # (bins - 1, width)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j], "left") for j in range(width)], 1)
    rate_of_one = np.clip(y.mean(), 0.001, 0.999)
    base = float(np.log(rate_of_one / (1 - rate_of_one)))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            slot = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            g, h = (np.bincount(slot.ravel(), np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins)
                    for v in (grad, hess))
            left_g, left_h = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            all_g, all_h = g.sum(2)[:, :, None], h.sum(2)[:, :, None]
            gain = left_g**2 / (left_h + ridge) + (all_g - left_g)**2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(nodes, -1).argmax(1)
            j, b = best // (bins - 1), best % (bins - 1)
            good = gain.reshape(nodes, -1).max(1) > 1e-6
            feature[t, first:first + nodes] = j
            cut[t, first:first + nodes] = np.where(good, edges[b, j], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(n), j[own]] > cut[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, grad, leaves), np.bincount(leaf, hess, leaves)
        value[t] = rate * g / (h + ridge)
        total += value[t, leaf]
    return Trees(base, feature, cut, value)


def classify(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 4,
             fold: int = 2, threshold: float = 0.7, training: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``score`` is the probability of label 1 and ``predicted`` is 1 from ``threshold`` on.
    Only the text is looked at; labels of held-out ids are never read. Null ids and null
    or empty texts are scored like others; without any label all scores are one half.
    """
    stats = materialize(spark, with_statistics(docs), "quality_statistics")
    sample = training_rows(stats, labels, label, folds, fold, training).toPandas()
    x = np.array(sample["stats"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    trees = fit(x, sample["_label"].to_numpy(float))

    def run(batches):
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = np.concatenate([trees.score(x[i:i + 4096]) for i in range(0, max(1, len(x)), 4096)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                 pa.array((score >= threshold).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "stats").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return classify(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))
