"""Brings documents on related topics together over a whole corpus.

The words that tell most about a document (frequent in it, rare elsewhere) make its key, the most
telling one first. Documents are then dealt by ranges of keys, so those with the same topic stand
side by side. A topic too large for one part goes on in the next ones, ordered by its documents'
other words, so that only a group of equal texts that is itself too large is ever divided.

How rare a word is in the corpus goes with each document that has it, so that whoever compares
documents of a part needn't count words in that part alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import saved
from cohortlens.llm.words import held_words, slices

#: Words whose rarity is sent to every task at once (16 bytes each). Where several documents hold more
#: words than that, the documents are read once for each such table of words.
TABLE_WORDS = 4_000_000
#: Words in a document's key.
KEY_WORDS = 3

_KEY = [f"topic_{k}" for k in range(KEY_WORDS)]
_WEIGHT = [f"weight_{k}" for k in range(KEY_WORDS)]


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each word; word 0 counts the documents."""
    for batch in batches:
        for part in slices(batch.column(0)):
            held = held_words(part)
            counts = np.append(np.bincount(held.word, minlength=len(held.words)), len(part.rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(held.words.astype(np.int64), 0)), pa.array(counts)], ["word", "held_by"])


def _tables(texts: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All words that several documents hold, in order, and the log of how rare each is, in tables of bounded size."""
    counts = texts.select("text").mapInArrow(_held, "word long, held_by long").groupBy("word").agg(F.sum("held_by").alias("held_by"))
    counts = saved(counts.where("held_by > 1 or word = 0"), "words")
    documents = counts.where("word = 0").agg(F.sum("held_by")).first()[0] or 0
    tables = counts.count() // TABLE_WORDS + 1
    for k in range(tables):
        found = counts.where((F.col("word") != 0) & (F.pmod("word", F.lit(tables)) == k)).toArrow()
        words, held_by = found.column("word").to_numpy().astype(np.uint64), found.column("held_by").to_numpy()
        order = np.argsort(words)
        yield words[order], np.log((documents + 1) / (held_by[order] + 0.5)).astype(np.float32)


def topic_keys(texts: pa.Array, words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Each text's most telling words and how telling they are, one row per text; -1 and 0 where there are no more.

    Then how rare all distinct words of a text are, 0 for those that aren't among ``words``, and how many words it has.
    """
    keys, weights = np.full((len(texts), KEY_WORDS), -1, np.int64), np.zeros((len(texts), KEY_WORDS))
    rare, distinct, n_words = [np.empty(0, np.float16)], [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
    for part in slices(texts):
        held = held_words(part)
        known = np.zeros(len(held.words), np.float32)
        if len(words):
            place = np.minimum(np.searchsorted(words, held.words), len(words) - 1)
            known = np.where(words[place] == held.words, rarity[place], known)
        own = known[held.word]
        rare.append(own.astype(np.float16))
        distinct.append(np.bincount(held.doc, minlength=len(part.rows)))
        n_words.append(np.diff(part.first))
        if not len(own):
            continue
        left = own * held.times / (held.times + 1.2)
        first = np.flatnonzero(np.diff(held.doc, prepend=-1))
        size = np.diff(np.append(first, len(left)))
        for k in range(KEY_WORDS):
            best = np.maximum.reduceat(left, first)
            at = np.flatnonzero(left == np.repeat(best, size))
            at = at[np.diff(held.doc[at], prepend=-1) > 0][best > 0]
            row = part.rows.start + held.doc[at]
            keys[row, k], weights[row, k] = (held.words[held.word[at]] >> np.uint64(1)).astype(np.int64), left[at]
            left[at] = 0
    return keys, weights, _rarities(np.cumsum(np.concatenate(distinct)), np.concatenate(rare)), np.concatenate(n_words)


def _rarities(ends: np.ndarray, rare: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(rare)])


def word_rarities(column: pa.Array) -> np.ndarray:
    """The numbers of a rarity column, all documents in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16)


def _keyed(words: np.ndarray, rarity: np.ndarray):
    """Adds the most telling words of a table to those that the documents have from the tables before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            keys, weights, rare, n_words = topic_keys(batch.column("text"), words, rarity)
            if "row" in batch.schema.names:
                keys, weights = (np.hstack([np.column_stack([batch.column(c).to_numpy() for c in names]), new]) for names, new in ((_KEY, keys), (_WEIGHT, weights)))
                best = np.lexsort((keys, -weights))[:, :KEY_WORDS]
                keys, weights = np.take_along_axis(keys, best, 1), np.take_along_axis(weights, best, 1)
                rows = batch.column("row")
                # A word stands in one table only, and has 0 from the others.
                ends = np.frombuffer(rare.buffers()[1], np.int32) // 2
                rare = _rarities(ends, word_rarities(batch.column("rarity")) + word_rarities(rare))
            else:
                rows = pa.array(np.arange(row, row + len(keys)))
                row += len(keys)
            columns = [batch.column("doc_id"), batch.column("text"), rare, pa.array(n_words), *(pa.array(x) for x in (*keys.T, *weights.T)), rows]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "rarity", "n_words", *_KEY, *_WEIGHT, "row"])

    return run


def gathered(texts: DataFrame, part_chars: int) -> DataFrame:
    """The rows of ``texts`` (doc_id, text) in parts of about so many characters, by topic.

    rarity has two bytes (a half-precision number) for each distinct word of the text, in the order of
    ``held_words``, and 0 for words that no other document has. mean_words is the same in all rows.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    columns = ", ".join([*(f"{k} long" for k in _KEY), *(f"{w} double" for w in _WEIGHT)])
    by_topic = texts
    for words, rarity in _tables(texts):
        # Saved, since Spark reads the rows twice: to find the ranges, and to deal them out.
        found = by_topic.mapInArrow(_keyed(words, rarity), f"doc_id long, text string, rarity binary, n_words long, {columns}, row long")
        by_topic = saved(found.withColumn("digest", F.xxhash64("text")), "topics", compression="zstd")
    mean = by_topic.agg(F.avg("n_words")).first()[0] or 0.0
    order = [*_KEY, "digest", "row"]
    dealt = by_topic.select("doc_id", "text", "rarity", *order).repartitionByRange(chars // part_chars + 1, *order).sortWithinPartitions(*order)
    return dealt.select("doc_id", "text", "rarity", F.lit(mean).alias("mean_words"))
