"""Importance resampling against a plain version of its rule, on texts made up here."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, most=2):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    drawn = [" ".join(f"w{i}" for i in rng.integers(0, 60, n)) for n in (*range(15, 40), 3000)]
    return [None, "", "--", "É é ÀB c_d 1,2", "x" * 5000, *drawn, drawn[9], drawn[9]]


def test_crcs_from_prefixes_equal_those_of_the_runs(texts):
    crcs, rows, n_words = resampling.feature_crcs(pa.array(texts), 3)
    for i, text in enumerate(texts):
        n, want = features(text, 3)
        assert n_words[i] == n and sorted(crcs[rows == i].tolist()) == sorted(zlib.crc32(f.encode()) for f in want)


def test_draw_equals_plain_version(spark, texts):
    buckets, seed = 100, 7
    target = ["w1 w2 w3 w4", None, "w5 w6 " * 30]
    count = lambda ts: Counter(zlib.crc32(f.encode()) % buckets for t in ts for f in features(t)[1])
    source, wanted = count(texts), count(target)
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)}
    rows = []
    for i, text in enumerate(texts):
        n, own = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((n, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    enough = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    rank = {r[1]: k for k, r in enumerate(enough[:len(enough) * 25 // 100], 1)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(spark, docs, aims, buckets=buckets, seed=seed).collect()
    assert sorted(map(tuple, got)) == [(*r[1:], rank.get(r[1])) for r in rows] and rank


def test_shared_and_missing_ids_and_no_rows(spark, texts):
    long = texts[-1]
    docs = spark.createDataFrame([(None, long)] * 6 + [(1, long)] * 6, "doc_id long, text string")
    empty = docs.limit(0)
    ranks = [r["rank"] for r in resampling.resample(spark, docs, empty, percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5, 6] and len(ranks) == 12
    assert resampling.resample(spark, empty, empty).collect() == []
