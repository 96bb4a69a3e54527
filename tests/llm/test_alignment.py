"""Tokenizer alignment against a plain version of its rule, on texts made up here."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import alignment, encoding

TEXTS = [None, "", " ", "a ", "  b", "\n", "one two", "one two", "One two, three.\nFour's 55!", "x▁y", "<s> <|endoftext|>",
         "a\0b", "ﬁ é  z\n\n", "日本語 テキスト😀", " ".join(f"word{i % 97}" for i in range(4000)), "antidisestablishmentarianism"]


def plain(text, spec, model):
    """(number of A and B tokens, [(A ids, B ids) of each group])."""
    if not text:
        return 0, 0, []
    pieces, vocabulary_b = alignment.piece_vocabulary(model)
    sides = [(encoding.load_tokenizer(spec).encode(f" {text}", add_special_tokens=False).ids, alignment.byte_vocabulary(spec)),
             (pieces.encode(text), vocabulary_b)]
    if any(v.spell(np.array(ids)).tobytes() != f" {text}".encode() for ids, v in sides):
        return 0, 0, []
    ends = [np.cumsum(v.lengths[np.array(ids)]).tolist() for ids, v in sides]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side, (ids, _) in enumerate(sides):
        for token, end in zip(ids, ends[side]):
            groups[np.searchsorted(cuts, end)][side].append(token)
    return len(sides[0][0]), len(sides[1][0]), groups


@pytest.mark.parametrize("widespread", [1 << 20, 20])
def test_equals_plain_alignment(spark, widespread):
    spec, model = encoding.read_tokenizer(), alignment.read_piece_model()
    found = [plain(t, spec, model) for t in TEXTS]
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for _, _, groups in found]
    held = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    text = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    want = [(i, a, b, len(groups), own.total(), sum(n for p, n in own.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in own.items()), hashlib.sha256(text(groups).encode()).hexdigest() if groups else "")
            for i, ((a, b, groups), own) in enumerate(zip(found, links))]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n int, best string")
    assert sorted(map(tuple, alignment.align_documents(spark, docs, widespread=widespread).collect())) == want


def test_rows_that_share_an_id_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], schema)
    rows = [tuple(r) for r in alignment.align_documents(spark, docs).collect()]
    assert sorted(r[6] for r in rows) == [0, 4, 4] and len(rows) == 3
    assert alignment.align_documents(spark, spark.createDataFrame([], schema)).collect() == []


def test_groups_break_where_all_earlier_tokens_have_ended():
    a, b = alignment.coalesce(np.array([2, 3, 1, 4]), np.array([5, 2, 2, 1]))
    assert a.tolist() == [0, 0, 1, 1] and b.tolist() == [0, 1, 1, 1]
