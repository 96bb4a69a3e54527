"""Texts as arrays of word numbers, a column batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.encoding import take_ragged

LETTERS = r"[^\p{L}\p{N}]+"  # what lies between words of letters and digits
SPACES = r"[\x09-\x0D\x20]+"


def word_codes(texts: pa.Array, between: str = LETTERS, ascii_case: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of ``texts`` end to end as numbers, where each text starts (one more
    entry than texts), and the distinct lower-case words those numbers stand for.

    Words are what ``between`` leaves; ``ascii_case`` folds only A to Z. A null text has
    no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.int32), np.zeros(1, np.int64), pa.array([], pa.large_string())
    # Cut at spaces first: most pieces come often, and only distinct ones are looked into.
    cut = pc.split_pattern(texts, " ")
    coded = cut.flatten().dictionary_encode()
    pieces = (pc.ascii_lower if ascii_case else pc.utf8_lower)(coded.dictionary)
    split = pc.split_pattern(pc.replace_substring_regex(pieces, between, " "), " ")
    words = split.flatten().dictionary_encode()
    real = (pc.binary_length(words.dictionary).to_numpy() > 0)[words.indices.to_numpy()]
    bounds = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()]
    piece = coded.indices.to_numpy()
    sizes = np.diff(bounds)[piece]
    codes = take_ragged(words.indices.to_numpy()[real], bounds[:-1][piece], sizes)
    return codes, np.concatenate([[0], np.cumsum(sizes)])[cut.offsets.to_numpy()], words.dictionary


def look_up(distinct: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of each word in ``known``, or -1."""
    return pc.fill_null(pc.index_in(distinct, value_set=known.cast(distinct.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def row_of(starts: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
