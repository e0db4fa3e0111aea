"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Spark hands tasks Arrow batches, whose text column is one buffer of UTF-8 bytes. Words are runs
of bytes between separators, so they are found and hashed for a whole slice of documents with a
few array operations and without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once, besides the document that crosses the mark.
SLICE_BYTES = 1 << 20

#: A random number for each byte, so that words of the same letters in another order differ.
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 2**64)


def _classes(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Words between ASCII white space.
SPACED = _classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words of ASCII digits, ASCII letters and any other character from U+0080 on.
LETTERS = _classes(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Slice(NamedTuple):
    """Words of consecutive documents; document i has words first[i] to first[i + 1]."""

    rows: range
    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits; one to one."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out[:n]


class Powers:
    """Powers of the hash factor and its inverse, kept for slices of the usual size."""

    up = _powers(_FACTOR, SLICE_BYTES * 2)
    down = _powers(_INVERSE, SLICE_BYTES * 2)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        return (cls.up, cls.down) if n <= len(cls.up) else (_powers(_FACTOR, n), _powers(_INVERSE, n))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Iterator[Slice]:
    """The words of a text column, about SLICE_BYTES at a time."""
    if not len(texts):
        return
    data, bounds = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        part = data[bounds[row] : bounds[end]]
        own = bounds[row : end + 1] - bounds[row]
        yield Slice(range(row, end), *_words(LOWER[part] if lower else part, own, word_bytes))
        row = end


def _words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    inside = word_bytes[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    starts_here[begins] = inside[begins]
    starts = np.flatnonzero(starts_here)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), data, bounds
    up, down = Powers.upto(len(data))
    terms = np.where(inside, _BYTE[data], np.uint64(0)) * up[: len(data)]
    hashes = mix(np.add.reduceat(terms, starts) * down[starts])
    return hashes, np.searchsorted(starts, bounds), data, bounds


class Held(NamedTuple):
    """Which distinct words the documents of a slice have: by document, then by the word's hash."""

    words: np.ndarray
    doc: np.ndarray
    #: Place in ``words``.
    word: np.ndarray
    times: np.ndarray


def held_words(part: Slice) -> Held:
    words, place = np.unique(part.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(part.rows)), np.diff(part.first))
    pairs, times = np.unique(owner * max(len(words), 1) + place, return_counts=True)
    doc, word = np.divmod(pairs, max(len(words), 1))
    return Held(words, doc, word, times)


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words, none across documents, and where each document's begin.

    A document with fewer words, but at least one, has its whole sequence as one shingle.
    """
    counts = np.diff(first)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(first[:-1] - begin[:-1], made) + np.arange(begin[-1])
    size = np.repeat(np.minimum(counts, n), made)
    out = np.zeros(begin[-1], np.uint64)
    for k in range(n):
        has = size > k
        out[has] = mix(out[has] * np.uint64(_FACTOR) + hashes[at[has] + k] + np.uint64(k + 1))
    return out, begin
