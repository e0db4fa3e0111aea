"""Packs documents into training sequences so that neighbours in a sequence share their topic.

Documents on related topics are first brought together over the whole corpus. Each task splits
those it gets into shards and builds a BM25 index of every shard, with weights from the word counts of
the whole corpus. The document that
begins a window is its seed: the index returns the documents most like it that aren't used yet, and
they fill the window in that order. A document that doesn't fit is cut, and its rest begins the next
window, as that window's seed. So windows are full, and what is left at the end of a shard
becomes shorter sequences whose lengths are powers of two: no sequence has any padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokenizing import encoder, text_groups
from cohortlens.llm.topics import gathered, word_rarities
from cohortlens.llm.words import held_words, slices

#: Characters of text in a shard; a longer document makes a shard by itself or with others.
SHARD_CHARS = 8 << 20
#: Characters that a document counts at least, so that a shard has at most some 20,000 documents.
DOCUMENT_CHARS = 400
K1, B = 1.2, 0.75
#: Words that more than this share of a shard's documents hold have a row of weights for all of them.
MAX_LISTED_SHARE = 0.1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Bm25:
    """An index of a shard: the documents of each word, with their weights.

    Most words list their documents. Frequent ones have a weight for every document instead, which
    is faster to add up; without them, nothing would link the documents of a large group.
    """

    def __init__(self, texts: pa.Array, rarity: np.ndarray | None = None, mean_words: float | None = None):
        """``rarity`` tells how rare each word of each text is in the corpus, in the order of ``held_words``.

        Without it and the mean length of a document, the texts are the corpus.
        """
        n, parts = len(texts), [(part.rows.start, held_words(part)) for part in slices(texts)]
        words, place = np.unique(np.concatenate([held.words for _, held in parts]), return_inverse=True)
        before = np.cumsum([0, *(len(held.words) for _, held in parts)])
        word = place[np.concatenate([held.word + k for (_, held), k in zip(parts, before, strict=False)])]
        doc, times = np.concatenate([held.doc + start for start, held in parts]), np.concatenate([held.times for _, held in parts])
        held_by = np.bincount(word, minlength=len(words))
        if rarity is None:
            rarity = np.log((n + 1) / (held_by + 0.5))[word]
        lengths = np.bincount(doc, times, n)
        length = 1 - B + B * lengths / max(lengths.mean() if mean_words is None else mean_words, 1)
        weights = rarity * times * (K1 + 1) / (times + K1 * length[doc])
        frequent = held_by > max(2, MAX_LISTED_SHARE * n)
        # A word of one document links it to no other.
        listed, full = ~frequent[word] & (held_by[word] > 1), frequent[word]
        row = np.cumsum(frequent) - 1
        self.rows = np.zeros((int(frequent.sum()), n), np.float32)
        self.rows[row[word[full]], doc[full]] = weights[full]
        self.rows_of = self._by_document(row[word[full]], doc[full], n)
        word, doc, weights = word[listed], doc[listed], weights[listed]
        self.words_of = self._by_document(word, doc, n)
        order = np.argsort(word, kind="stable")
        self.n, self.docs, self.weights = n, doc[order], weights[order]
        self.begin = np.searchsorted(word[order], np.arange(len(words) + 1))

    @staticmethod
    def _by_document(words: np.ndarray, docs: np.ndarray, n: int) -> list[np.ndarray]:
        return np.split(words, np.searchsorted(docs, np.arange(1, n)))

    def scores(self, doc: int) -> np.ndarray:
        """How well each document of the shard matches the words of this one."""
        words = self.words_of[doc]
        begin, size = self.begin[words], self.begin[words + 1] - self.begin[words]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)
        return np.bincount(self.docs[at], self.weights[at], self.n) + self.rows[self.rows_of[doc]].sum(0)

    def nearest(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """The unused documents that share a word with this one, the best match first."""
        if len(self.words_of[doc]) + len(self.rows_of[doc]):
            scores = np.where(unused, self.scores(doc), 0)
            found, some = np.flatnonzero(scores > 0), 32
            # Most windows are full after a few documents, so the rest needn't be in order.
            while len(found):
                if len(found) > some:
                    part = np.argpartition(-scores[found], some)
                    best, found = found[part[:some]], found[part[some:]]
                else:
                    best, found = found, found[:0]
                yield from best[np.argsort(-scores[best], kind="stable")].tolist()
                some *= 8


def fill(index: Bm25, sizes: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each of the documents' ids once."""
    unused = np.ones(len(sizes), bool)
    sequence, room, seed, first_free = 0, window, None, 0
    near: Iterator[int] = iter(())
    open_window: list[tuple[int, int, int]] = []
    while True:
        if seed is not None and room < window:
            near, seed = index.nearest(seed, unused), None
        # The next neighbour of the window's seed, or the first document that is left.
        doc = next(near, -1) if room < window else -1
        if doc < 0:
            while first_free < len(sizes) and not unused[first_free]:
                first_free += 1
            if first_free == len(sizes):
                break
            doc = seed = first_free
        unused[doc] = False
        start = 0
        while start < sizes[doc]:
            length = min(room, int(sizes[doc]) - start)
            open_window.append((doc, start, length))
            start, room = start + length, room - length
            if not room:
                offset = 0
                for d, s, n in open_window:
                    yield d, s, n, sequence, offset
                    offset += n
                sequence, room, open_window, seed = sequence + 1, window, [], doc
    # The last, shorter window: cut so that every sequence's length is a power of two.
    left = window - room
    offset, size = 0, 1 << left.bit_length() >> 1
    for d, s, n in open_window:
        while n:
            part = min(n, size - offset)
            yield d, s, part, sequence, offset
            s, n, offset, left = s + part, n - part, offset + part, left - part
            if offset == size:
                sequence, offset, size = sequence + 1, 0, 1 << left.bit_length() >> 1


def _shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are large enough for a shard, where there are so many."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(1).nbytes
        if size >= SHARD_CHARS:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``window`` ids.

    A document's ids are those of its text under ``tokenizer`` (the JSON definition of a tokenizers
    model), then ``end_id``; null and empty texts have only that. start counts the document's ids
    before the piece, doc_tokens all its ids, offset the sequence's ids before the piece. ids, if
    asked for, holds the piece's ids as little-endian unsigned 32-bit numbers, and ids_crc32 their
    checksum. Sequences have ``window`` ids, but for a few in each shard that are shorter powers
    of two (for a window that is one itself).

    Rows with equal or null ids are packed each for itself. An empty table gives an empty result.
    Sequence ids depend on how Spark deals out the documents, but not on which executor runs a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        base = TaskContext.get().partitionId() << 33
        for batch in _shard_batches(batches):
            doc_ids, texts = (column.to_pylist() for column in batch.columns[:2])
            for begin, end in text_groups(texts, SHARD_CHARS, DOCUMENT_CHARS):
                ids, sizes = [], []
                for a, b in text_groups(texts[begin:end]):
                    some, counts = tokens.encode(texts[begin + a : begin + b])
                    ids.append(np.insert(some, np.cumsum(counts), end_id))
                    sizes.append(counts + 1)
                ids, sizes = np.concatenate(ids).astype("<u4"), np.concatenate(sizes)
                before = np.cumsum(sizes) - sizes
                shard = batch.slice(begin, end - begin)
                index = Bm25(shard.column(1), word_rarities(shard.column(2)).astype(np.float32), shard.column(3)[0].as_py())
                doc, start, length, sequence, offset = np.array(list(fill(index, sizes, window))).T
                at = before[doc] + start
                pieces = [ids[a:b] for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                columns = [
                    pa.array([doc_ids[begin + d] for d in doc.tolist()], pa.int64()),
                    start, length, pa.array(map(zlib.crc32, pieces), pa.int64()), sizes[doc], base + sequence, offset,
                ]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                if with_ids:
                    columns.append(pa.array([x.tobytes() for x in pieces], pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)
                base += int(sequence.max()) + 1

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Ranges of keys differ in size, so most parts are to be a little smaller than a shard.
    return gathered(texts, SHARD_CHARS * 3 // 4).mapInArrow(run, PIECES + ", ids binary" * with_ids)
