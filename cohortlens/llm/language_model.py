"""Scores texts with a hierarchical Pitman-Yor model that is learned from a part of them.

A text's next word comes from the words seen so far or is spelled anew, byte by byte, each from the
four bytes before it. Every context is a restaurant: its customers are the bytes seen after it, and
each of its tables sends a customer to the restaurant of the context without its first byte. How
many tables serve a byte is sampled by Gibbs sweeps, and probabilities come from the average
seating of the later sweeps. The restaurant of whole words has spelling as its parent.

Nothing of the corpus is gathered in one place. Documents are dealt into chunks of bounded size.
A chunk lists its distinct words and runs of bytes, which meet by key and are counted over the whole
corpus. The distinct runs then meet by the two bytes before the last, at most 2 ** 24 to a pair, and
their restaurants are seated. Each chunk gets back what it needs to know about its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import saved, small
from cohortlens.llm.words import SPACED, Slice, slices

#: Text that is scored together, unless one document is longer.
CHUNK_BYTES = 24 << 20
#: Spelling is learned in at most this many tasks, as many as there are pairs of bytes.
SPELLING_TASKS = 1 << 16
#: Up to this many runs of bytes (16 bytes each) are sent to every executor with their probabilities.
BROADCAST_RUNS = 1_000_000

#: By length of the context, 2 to 4 bytes: how much of a table is kept for new bytes, and the
#: weight of the shorter context.
DISCOUNTS, STRENGTHS = (0.3, 0.5, 0.6), (1.0, 1.0, 1.0)
#: The same for the restaurant of words, where each word has one table. Its strength, a share of the
#: training tokens, is high, since spelling knows the words before and so the language.
WORD_DISCOUNT, WORD_STRENGTH = 0.6, 1.0
SWEEPS, BURN_IN = 12, 4

#: Keys from here on are words, those below are five bytes. The end of a text is a word, too.
_WORDS = 1 << 62
_END = _WORDS
_BYTES = 5


def word_keys(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(2)) | np.uint64(_WORDS) | np.uint64(1)).astype(np.int64)


def byte_keys(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte of the documents' tokens with the four before it.

    A word is spelled with a space after it, the end of a text as a line feed, which also stands
    for all that comes before the text. The other arrays tell where documents and tokens begin.
    """
    inside = SPACED[part.data]
    upto = np.concatenate([[0], np.cumsum(inside)])
    new_text = np.zeros(len(inside) + 1, bool)
    new_text[part.bounds] = True
    word_ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | new_text[1:])) + 1
    tokens = np.diff(part.first) + 1
    ends = np.cumsum(tokens) - 1
    at, marks = np.empty(int(tokens.sum()), np.int64), np.full(int(tokens.sum()), 0x20, np.uint8)
    is_word = np.ones(len(at), bool)
    is_word[ends] = False
    at[is_word], at[ends], marks[ends] = upto[word_ends], upto[part.bounds[1:]], 0x0A
    stream = np.insert(part.data[inside], at, marks).astype(np.int64)
    token = np.concatenate([[0], at + np.arange(1, len(at) + 1)])
    begin = token[np.concatenate([[0], ends + 1])]
    offset = np.arange(len(stream)) - np.repeat(begin[:-1], np.diff(begin))
    keys = stream.copy()
    for back in range(1, _BYTES):
        before = np.full(len(stream), 0x0A, np.int64)
        before[back:] = np.where(offset[back:] >= back, stream[:-back], 0x0A)
        keys |= before << 8 * back
    return keys, begin, token


def _gather(chunk: tuple, table: pa.Table) -> pa.Table:
    """The distinct keys of a chunk with how often its training documents have them."""
    keys, times = [], []
    texts, train = table.column("text").combine_chunks(), table.column("train").to_numpy()
    for part in slices(texts):
        own = train[part.rows.start : part.rows.stop]
        runs, begin, _ = byte_keys(part)
        for found, first in ((word_keys(part.hashes), part.first), (runs, begin)):
            known, counts = np.unique(found[np.repeat(own, np.diff(first))], return_counts=True)
            distinct = np.unique(found)
            learned = np.zeros(len(distinct), np.int64)
            learned[np.searchsorted(distinct, known)] = counts
            keys.append(distinct)
            times.append(learned)
    keys.append(np.array([_END]))
    times.append(np.array([int(train.sum())]))
    distinct, total = _summed(np.concatenate(keys), np.concatenate(times))
    return pa.table({"chunk": np.full(len(distinct), chunk[0].as_py()), "key": distinct, "times": total})


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Level(NamedTuple):
    """Restaurants of one context length; a row is a byte in a restaurant."""

    discount: float
    strength: float
    restaurant: np.ndarray
    restaurants: int
    #: Each row's place in the level of the next shorter context.
    parent: np.ndarray
    parents: int

    def totals(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.restaurant, rows, self.restaurants)[self.restaurant]

    def predict(self, customers: np.ndarray, tables: np.ndarray, base: np.ndarray) -> np.ndarray:
        shared = self.strength + self.discount * self.totals(tables)
        return (customers - self.discount * tables + shared * base) / (self.strength + self.totals(customers))

    def seat(self, customers: np.ndarray, tables: np.ndarray, base: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """New tables for every byte's customers, given those of the other bytes.

        Customers come in groups that double; those of a group see the same seating.
        """
        others = self.strength + self.discount * (self.totals(tables) - tables)
        seated = np.minimum(customers, 1)
        opened = seated.copy()
        while (left := customers - seated).any():
            new = (others + self.discount * opened) * base
            coming = np.minimum(left, np.maximum(seated, 0))
            opened = opened + random.binomial(coming, new / (new + np.maximum(seated - self.discount * opened, 1e-9)))
            seated = seated + coming
        return opened


def probabilities(keys: np.ndarray, times: np.ndarray, seed: int) -> np.ndarray:
    """The probability of each key's last byte after the four before it.

    All keys, which are distinct, share the two bytes before the last; ``times`` may be 0.
    """
    random = np.random.default_rng(seed)
    levels, now = [], keys
    for length in (4, 3, 2):
        restaurant = np.unique(now >> 8, return_inverse=True)[1]
        shorter, parent = np.unique(now & ((1 << 8 * length) - 1), return_inverse=True)
        levels.append(Level(DISCOUNTS[length - 2], STRENGTHS[length - 2], restaurant, int(restaurant.max()) + 1, parent, len(shorter)))
        now = shorter
    uniform = np.full(len(levels[-1].restaurant), 1 / 256)
    tables = [np.zeros(len(level.restaurant), np.int64) for level in levels]
    sums = [np.zeros(len(level.restaurant)) for level in levels]

    def bases(seating: list[np.ndarray], customers: list[np.ndarray]) -> list[np.ndarray]:
        """What each level's rows get from the level above them."""
        found = [uniform]
        for k in (2, 1):
            found.append(levels[k].predict(customers[k], seating[k], found[-1])[levels[k - 1].parent])
        return found[::-1]

    def customers_of(seating: list[np.ndarray]) -> list[np.ndarray]:
        return [times, *(np.bincount(levels[k].parent, seating[k], levels[k].parents) for k in (0, 1))]

    tables[0] = np.minimum(times, 1)
    tables[1] = np.minimum(customers_of(tables)[1], 1).astype(np.int64)
    tables[2] = np.minimum(customers_of(tables)[2], 1).astype(np.int64)
    for sweep in range(SWEEPS):
        base = bases(tables, customers_of(tables))
        for k, level in enumerate(levels):
            tables[k] = level.seat(customers_of(tables)[k].astype(np.int64), tables[k], base[k], random)
        if sweep >= BURN_IN:
            sums = [s + t for s, t in zip(sums, tables, strict=True)]
    mean = [s / (SWEEPS - BURN_IN) for s in sums]
    customers = customers_of(mean)
    return levels[0].predict(times, mean[0], bases(mean, customers)[0])


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    read = [[column.to_numpy() for column in batch.columns] for batch in batches]
    return [np.concatenate(x) for x in zip(*read, strict=True)]


def _batches(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(columns[0]), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(x[a : a + (1 << 16)]) for x in columns], names)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells each chunk how often the whole corpus has its keys.

    Chunk -1 gets the number of training tokens, and of distinct ones, among the keys of a task.
    """
    if not (read := _columns(batches)):
        return
    chunks, keys, times = read
    distinct, total = _summed(keys, times)
    words = total[np.searchsorted(distinct, _WORDS) :]
    names = ["chunk", "key", "times"]
    yield from _batches(names, np.array([-1, -1]), np.array([0, 1]), np.array([words.sum(), (words > 0).sum()]))
    yield from _batches(names, chunks, keys, total[np.searchsorted(distinct, keys)])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log probability of every run's last byte, from distinct runs and how often the corpus has them."""
    if not (read := _columns(batches)):
        return
    keys, times = read
    order = np.lexsort((keys, keys >> 8 & 0xFFFF))
    keys, times = keys[order], times[order]
    pairs = keys >> 8 & 0xFFFF
    for own in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(pairs)) + 1):
        yield from _batches(["key", "value"], keys[own], np.log10(probabilities(keys[own], times[own], int(pairs[own[0]]))))


def _score(tokens: float, distinct: float):
    """Scores a chunk's documents; ``tokens`` and ``distinct`` count the training tokens."""
    strength = WORD_STRENGTH * tokens + 1
    total = tokens + strength
    new = np.log10((strength + WORD_DISCOUNT * distinct) / total)

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        if not len(texts):
            return _SCORES.empty_table()
        keys, values = known.column("key").to_numpy(), known.column("value").to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        words = int(np.searchsorted(keys, _WORDS))
        out: list[list[np.ndarray]] = [[] for _ in range(5)]
        for part in slices(texts.column("text").combine_chunks()):
            times = values[words:][np.searchsorted(keys[words:], word_keys(part.hashes))]
            times = np.insert(times, part.first[1:], values[words])
            runs, _, token = byte_keys(part)
            spelled = np.add.reduceat(values[np.searchsorted(keys[:words], runs)], token[:-1])
            seen = np.maximum(times - WORD_DISCOUNT, 0) / total
            spelled = new + spelled
            known_word = np.log10(np.maximum(seen, 1e-300) + 10 ** np.maximum(spelled, -300))
            counts = np.diff(part.first) + 1
            owner = np.repeat(np.arange(len(counts)), counts)
            out[0].append(counts)
            out[1].append(np.bincount(owner, times > 0, len(counts)).astype(np.int64))
            out[2].append(np.bincount(owner, np.log10((times + 1) / (tokens + distinct + 1)), len(counts)))
            out[3].append(np.bincount(owner, np.where(times > 0, known_word, spelled), len(counts)))
            out[4].append(np.bincount(owner, np.where(times > 0, known_word, 0), len(counts)))
        return pa.table([texts.column("id"), texts.column("train"), *(np.concatenate(x) for x in out)], schema=_SCORES)

    return run


_SCORES = pa.schema([("id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("known_score", pa.float64())])


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its text.

    ``train`` is a condition on ``docs``: the model learns from the rows where it holds. Tokens are
    words between ASCII white space, A to Z in lower case, and one end. n_known counts those that
    training texts have, train_tokens all training tokens. base_score is the log probability
    under smoothed word counts, where all words that no training text has are one kind of token.
    score is that under the model, which spells such words letter by letter; known_score is the
    part of it that is due to the n_known other tokens. 10 ** (-score / n_tokens) is the perplexity.

    A null or empty text is an end alone. Rows with equal or null ids are scored each for itself.
    Without training texts every token is spelled, all bytes being equally likely. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chunks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(chunks)))
    pieces = dealt.groupBy("chunk").applyInArrow(_gather, "chunk long, key long, times long")
    known = saved(pieces.repartition(max(chunks, 8), "key").mapInArrow(_count, "chunk long, key long, times long"), "known")
    tokens, distinct = (float(known.where(f"chunk = -1 and key = {k}").agg(F.sum("times")).first()[0] or 0) for k in (0, 1))
    known = known.where("chunk >= 0")
    # Restaurants are seated once each run of bytes is a single row, so none grows with the number of chunks.
    runs = known.where(F.col("key") < _WORDS)
    pair = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    spelled = runs.select("key", "times").distinct().repartition(min(max(chunks, 8), SPELLING_TASKS), pair).mapInArrow(_spell, "key long, value double")
    values = known.where(F.col("key") >= _WORDS).select("chunk", "key", F.col("times").cast("double").alias("value"))
    values = values.unionByName(runs.select("chunk", "key").join(small(saved(spelled, "spelled"), BROADCAST_RUNS), "key"))
    scored = (
        dealt.groupBy("chunk")
        .cogroup(values.groupBy("chunk"))
        .applyInArrow(_score(tokens, distinct), "id long, train boolean, n_tokens long, n_known long, base_score double, score double, known_score double")
    )
    return scored.select(
        F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score", "known_score"
    )
