"""Periodic runs: stretches of words that repeat with a period, such as a phrase said over and over.

A run with period q reads the same from words i and i + q on, as far as the run goes, and no further on
either side: its two starts are a maximal pair. So the suffixes of a text are sorted and their tree of
common beginnings is walked from the leaves up. Where branches meet, their suffixes share exactly that
many words; pairs with different words before them that lie close enough together are the runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.suffixes import suffix_order
from cohortlens.llm.words import mix, shingles, slices


def common_words(words: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """How many words each suffix shares with the one before it in order; fewer than ``least`` count as none."""
    n = len(words)
    padded = np.concatenate([words, np.full(least, -1)])
    alike = np.ones(n, bool)
    alike[0] = False
    for k in range(least):
        alike[1:] &= padded[order[1:] + k] == padded[order[:-1] + k]
    before = np.full(n, -1)
    before[order[1:]] = np.where(alike[1:], order[:-1], -1)
    shared, text, size, last = np.zeros(n, np.int64), [*words.tolist(), -1], 0, -2
    # Dropping a suffix's first word loses one shared word at most.
    for i in np.flatnonzero(before >= 0).tolist():
        size = max(size - 1, least) if i == last + 1 else least
        j = int(before[i])
        while text[i + size] == text[j + size]:
            size += 1
        shared[i], last = size, i
    return shared[order]


def maximal_pairs(order: np.ndarray, shared: np.ndarray, left: list[int], exponent: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of places (i, j) with the number of words that they share, at least (exponent - 1) * (j - i).

    ``left`` names the word before each place. Places that share so much within so short a distance are
    evenly spaced, and all but the first have the same word before them. So a place need only be held
    against the next one, and against the first within reach.
    """
    part, levels = [], []

    def joined(a: list[int], b: list[int], size: int) -> Iterator[tuple[int, int, int]]:
        few, many = sorted((a, b), key=len)
        reach = size // (exponent - 1)
        for x in few:
            k = bisect_right(many, x)
            if k < len(many) and many[k] - x <= reach and left[many[k]] != left[x]:
                yield x, many[k], size
            k = bisect_left(many, x - reach)
            if k < len(many) and many[k] < x and left[many[k]] != left[x]:
                yield many[k], x, size
        if 8 * len(few) > len(many):
            many.extend(few)
            many.sort()
        else:
            for x in few:
                insort(many, x)
        part[-1:] = [many]

    for place, size in zip(order.tolist(), shared.tolist(), strict=True):
        while levels and levels[-1] >= size:
            yield from joined(part.pop(), part[-1], levels.pop())
        if size:
            levels.append(size)
        else:
            part.clear()
        part.append([place])
    while levels:
        yield from joined(part.pop(), part[-1], levels.pop())


def _runs_of(words: np.ndarray, first: np.ndarray, least: int, exponent: int) -> dict[int, list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each text that has any, by the text's number."""
    # A run of this length and exponent has some words in a row twice; few texts do.
    window = min(q * (exponent - 1) if q * exponent >= least else least - q for q in range(1, least + 1))
    hashes, begin = shingles(words, first, window)
    text = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    _, number, count = np.unique(mix(hashes + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    likely = np.unique(text[count[number] > 1])
    sizes = np.diff(first)[likely]
    if not len(likely):
        return {}
    starts = np.cumsum(sizes) - sizes
    at = np.repeat(first[likely] - starts, sizes) + np.arange(sizes.sum())
    # Words of different texts are different, so nothing is shared across texts.
    ids = np.unique(mix(words[at] ^ mix(np.repeat(likely, sizes).astype(np.uint64) + np.uint64(1))), return_inverse=True)[1]
    order = suffix_order(ids, np.repeat(starts + sizes, sizes))
    shared = common_words(ids, order, window)
    left = np.concatenate([[-1], ids[:-1]])
    left[starts] = -1

    # Twice the period is a period, too; the smallest counts.
    period: dict[tuple[int, int], int] = {}
    for i, j, size in maximal_pairs(order, shared, left.tolist(), exponent):
        if j - i + size >= least:
            period[i, j + size] = min(j - i, period.get((i, j + size), j - i))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for (a, b), q in sorted(period.items()):
        k = int(np.searchsorted(starts, a, "right")) - 1
        found.setdefault(int(likely[k]), []).append((a - int(starts[k]), b - a, q))
    return {k: sorted(runs, key=lambda r: (r[0], r[2])) for k, runs in found.items()}


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(w for w, k in zip(words, kept, strict=True) if k)


def periodic_runs(docs: DataFrame, least: int = 6, exponent: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words stand between ASCII white space. A run is a stretch of at least ``least`` words and
    ``exponent`` (3 or more) times its smallest period that can't be extended with that period.

    Null, empty and blank texts have no words and no runs. Rows don't affect each other, so null and
    repeated ids stay as they are; an empty table gives an empty result.

    Columns: the id, n_words, runs (start, length and period in words, by start, then period),
    collapsed (the words that are left, with single spaces between them).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for part in slices(batch.column(1), lower=False):
                found = _runs_of(part.hashes, part.first, least, exponent)
                data = part.data.tobytes()
                runs, texts = [], []
                for k, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True)):
                    own = found.get(k, [])
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
                    texts.append(_collapsed(data[a:b].split(), own) if own else b" ".join(data[a:b].split()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.rows.start, len(part.rows)), pa.array(np.diff(part.first)), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "runs", "collapsed"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = texts.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
