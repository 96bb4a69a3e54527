"""Encoding whole texts with a byte-level tokenizer, a column batch at a time.

A byte-level tokenizer never merges across the start of a space-led word or around
a single line break, so a batch's texts are cut there, each distinct piece is
encoded once, and the ids are gathered back per text. The result equals encoding
every text on its own. Texts where white space characters stand side by side, which
could be grouped differently, are one piece each.
"""

from __future__ import annotations

import ctypes
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
_WHITE = r"[\s\v\x{85}\p{Z}\x{1c}-\x{1f}]"
# Pieces of scripts whose letters all Unicode versions agree on are cut into words here,
# by the same pattern as in the tokenizer; all others are left to it whole.
_PLAIN = (r"^ ?[!-~\x{A1}-\x{52F}\x{2010}-\x{2027}\x{2030}-\x{205E}\x{3001}-\x{3003}\x{3041}-\x{3096}\x{30A1}-\x{30FA}"
          r"\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}\x{FF01}-\x{FF5E}]+$")
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"
_WORD = r"^ ?\p{L}+$"
_GROUP = 20_000  # words encoded in one call


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, read once on the driver and shipped with the tasks, so
    executors need no copy of the file. The default is the 50k byte-level vocabulary
    in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself where it is
    printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _word_encoder(spec: str):
    """The same vocabulary for words that are already cut and written in byte letters, and
    the number of bytes of each id."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(spec)
    letters = byte_letters()
    # Where every byte has an entry, the bytes of the ids tell words apart, and line breaks can go.
    whole = all(tokenizer.token_to_id(letter) is not None for letter in letters.values())
    tokenizer.pre_tokenizer = pre_tokenizers.Split(letters[10], "removed" if whole else "isolated")
    tokenizer.encode_special_tokens = True
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)
    return tokenizer, sizes if whole else None


def _ragged(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(v) for v in values], np.int64)
    return (np.concatenate(values) if values else np.empty(0, np.uint32)), lengths


def take_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[s:s+n]`` one after the other."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    ends = np.cumsum(lengths)
    at = np.repeat((starts - ends + lengths), lengths)
    at += np.arange(total)
    return values[at]


def _lines(pieces: pa.Array) -> str:
    """All ``pieces`` with a line break between them."""
    return "\n".join(pieces.to_numpy(zero_copy_only=False).tolist())


def _encode_words(spec: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``words`` end to end, and the number of ids of each."""
    (tokenizer, sizes), letters = _word_encoder(spec), byte_letters()
    line_break = tokenizer.token_to_id(letters[10])
    ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for i in range(0, len(words), _GROUP):
        text = _lines(words[i:i + _GROUP]).encode().decode("latin-1").translate(letters)
        coded = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        if sizes is not None:
            ends = np.cumsum(pc.binary_length(words[i:i + _GROUP]).to_numpy())
            counts.append(np.diff(np.searchsorted(np.cumsum(sizes[coded]), ends) + 1, prepend=0))
            ids.append(coded)
            continue
        between = np.flatnonzero(coded == line_break)
        counts.append(np.diff(np.concatenate([[-1], between, [len(coded)]])) - 1)
        ids.append(np.delete(coded, between))
    return np.concatenate(ids), np.concatenate(counts)


def _encode_plain(spec: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``_encode_words`` for pieces of one or more words."""
    import regex

    if not len(pieces):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    # Most pieces are one word of letters; only the others are cut.
    alone = pc.match_substring_regex(pieces, _WORD).to_numpy(zero_copy_only=False)
    single, several = np.flatnonzero(alone), np.flatnonzero(~alone)
    cut = pa.array(regex.findall(_WORDS, _lines(pieces.take(pa.array(several)))), pa.large_string())
    coded = pa.concat_arrays([pieces.take(pa.array(single)), cut]).dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    real = codes != pc.index(words, pa.scalar("\n", words.type)).as_py()
    own = real[len(single):]
    piece = np.concatenate([single, several[np.cumsum(~own)[own]]])
    codes = codes[real][np.argsort(piece, kind="stable")]
    # The separator has a place among the words, but no piece refers to it.
    ids, counts = _encode_words(spec, pc.if_else(pc.equal(words, "\n"), "a", words))
    return (take_ragged(ids, (np.cumsum(counts) - counts)[codes], counts[codes]),
            np.bincount(np.sort(piece, kind="stable"), counts[codes], len(pieces)).astype(np.int64))


def encode_pieces(pieces: pa.Array, spec: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every distinct piece, end to end, and the number of ids of each."""
    plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False)
    index, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
    ids, counts = _encode_plain(spec, pieces.take(pa.array(index)))
    if not len(rest):
        return ids, counts
    odd = load_tokenizer(spec).encode_batch_fast(pieces.take(pa.array(rest)).to_pylist(), add_special_tokens=False)
    odd_ids, odd_counts = _ragged([np.array(e.ids, np.uint32) for e in odd])
    place = np.argsort(np.concatenate([index, rest]))
    every = np.concatenate([counts, odd_counts])
    return take_ragged(np.concatenate([ids, odd_ids]), (np.cumsum(every) - every)[place], every[place]), every[place]


class _Known:
    """Short pieces that this worker has encoded before. They are found by their hashes, kept in
    order, as Arrow's look-up would hash them all again for every batch. At ``LIMIT`` of
    them, of ``LONGEST`` bytes at most, the arrays take some 50 MB."""

    LIMIT, LONGEST = 500_000, 40

    def __init__(self) -> None:
        self.pieces = pa.array([""], pa.large_string())  # without ids
        self.ids, self.counts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.hashes, self.order = np.array([hash("")]), np.zeros(1, np.int64)

    def encode(self, pieces: pa.Array, spec: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each of the distinct ``pieces`` starts and how
        many ids it has."""
        hashes = np.fromiter(map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64, len(pieces))
        place = self.order[np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)]
        place[~pc.equal(pieces, self.pieces.take(pa.array(place))).to_numpy(zero_copy_only=False)] = -1
        new = np.flatnonzero(place < 0)
        fresh = pieces.take(pa.array(new))
        ids, counts = encode_pieces(fresh, spec)
        place[new] = len(self.counts) + np.arange(len(new))
        all_ids, all_counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        starts = np.cumsum(all_counts) - all_counts
        room = self.LIMIT - len(self.counts)
        if room > 0 and len(new):
            short = np.flatnonzero(pc.binary_length(fresh).to_numpy() <= self.LONGEST)[:room]
            own = len(self.counts) + short
            self.pieces = pa.concat_arrays([self.pieces, fresh.take(pa.array(short))])
            every = np.append(self.hashes, hashes[new[short]])
            order = np.append(self.order, len(self.counts) + np.arange(len(short)))
            by_hash = np.argsort(every, kind="stable")
            self.hashes, self.order = every[by_hash], order[by_hash]
            self.ids = np.concatenate([self.ids, take_ragged(all_ids, starts[own], all_counts[own])])
            self.counts = np.concatenate([self.counts, all_counts[own]])
        return all_ids, starts[place], all_counts[place]


@lru_cache(maxsize=1)
def _known(spec: str) -> _Known:
    return _Known()


def cut_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``texts`` as pieces that can be encoded on their own: the number of each piece in
    order, where each text's pieces start (one more entry than texts), and the distinct
    pieces that those numbers stand for. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.int64), np.zeros(1, np.int64), texts
    odd = pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False).copy()
    marked = pc.replace_substring(pc.replace_substring(texts, "\n", "\0\n\0"), " ", "\0 ")
    split = pc.split_pattern(marked, "\0")
    coded = split.flatten().dictionary_encode()
    codes, pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    real = (pc.binary_length(pieces).to_numpy() > 0)[codes]
    bounds = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()]
    codes = codes[real]
    first, last = (pc.match_substring_regex(pieces, p).to_numpy(zero_copy_only=False) for p in ("^" + _WHITE, _WHITE + "$"))
    met = np.flatnonzero(last[codes[:-1]] & first[codes[1:]])
    owner = np.searchsorted(bounds, met, "right") - 1
    odd[owner[met + 1 < bounds[owner + 1]]] = True
    whole = np.flatnonzero(odd)
    if not len(whole):
        return codes, bounds, pieces
    lengths, starts = np.diff(bounds), bounds[:-1].copy()
    starts[whole], lengths[whole] = len(codes) + np.arange(len(whole)), 1
    codes = take_ragged(np.concatenate([codes, len(pieces) + np.arange(len(whole))]), starts, lengths)
    return codes, np.concatenate([[0], np.cumsum(lengths)]), pa.concat_arrays([pieces, texts.take(pa.array(whole))])


def encode_texts(texts: pa.Array, spec: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts`` end to end, END_ID after each, and each text's
    number of ids with that end. A null text counts as empty."""
    codes, bounds, pieces = cut_texts(texts)
    ids, starts, counts = _known(spec).encode(pieces, spec)
    # A further piece, the end token, closes every text.
    at = bounds[1:] + np.arange(len(bounds) - 1)
    every = np.full(len(codes) + len(bounds) - 1, len(pieces))
    every[np.delete(np.arange(len(every)), at)] = codes
    starts, counts = np.append(starts, len(ids)), np.append(counts, 1)
    lengths = counts[every]
    flat = take_ragged(np.append(ids, np.uint32(END_ID)), starts[every], lengths)
    return flat, np.diff(np.concatenate([[0], np.cumsum(lengths)[at]]))


def release_memory() -> None:
    """Give freed memory back to the system. Python workers live on between tasks and share
    an executor's memory with the JVM."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 4 << 20):
    """``batch`` in runs of whole rows of about ``max_bytes`` of text, so the work
    arrays stay bounded however long the texts are."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(size.astype(np.int64)) - 1).clip(0) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            # Copied, as Arrow's ascii_lower misreads arrays that start inside a buffer.
            yield batch.take(pa.array(np.arange(a, b)))
    release_memory()
