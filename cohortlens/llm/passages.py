"""Repeated passages: takes out every byte of a string of some length that the corpus has twice.

Each string of that length is known by the smallest hash among its shorter parts, its anchor. Equal
strings have equal anchors, so only strings whose anchor occurs again can be repeated. Consecutive
strings of a text with one anchor form an excerpt, and excerpts are what gets counted and compared:

* Excerpts that are equal as a whole are repeated as a whole, however many there are.
* Where excerpts with one anchor differ, or a single one holds its anchor twice and so may repeat
  itself, one of each kind goes to an index: a Burrows-Wheeler transform,
  kept as runs of equal symbols with a sample at each run's ends. A match grows by one byte with every
  step to the left inside a run, so the samples give the longest match of every place in one pass.

An anchor with too many kinds of excerpts for one index is dealt over several; their strings are then
counted over all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.suffixes import suffix_order
from cohortlens.llm.tables import saved
from cohortlens.llm.words import _BYTE, SLICE_BYTES, Powers, mix, text_buffer

#: Bytes of an anchor's part: longer ones are more telling, shorter ones make fewer excerpts.
PART = 64
#: Strings that one excerpt begins at most, where a text repeats itself and so its anchor.
STRINGS = 1024
#: Bytes of excerpts in one index, which takes some hundred times as much memory.
INDEX_BYTES = 2 << 20
#: The filter of anchors has at most so many blocks of 4,096 bytes, 64 MB. A fuller one lets more
#: excerpts pass that occur once, which counting them settles.
MAX_BLOCKS, BLOCK_BITS, BITS_PER_ANCHOR = 16_384, 32_768, 16


class Hashes:
    """64-bit hashes of any part of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = Powers.upto(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)])])

    def every(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    rows = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _anchored_twice(parts: np.ndarray, anchors: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether the strings from ``start`` to before ``stop``, which have one anchor, hold it at two places.

    If one of them is repeated by another, some string begins with the anchor, and some string ends with
    it at a later place.
    """
    width = len(parts) - len(anchors)
    begins = np.append(np.flatnonzero(parts[: len(anchors)] == anchors), len(parts))
    ends = np.insert(np.flatnonzero(parts[width:] == anchors), 0, -1)
    first, last = begins[np.searchsorted(begins, start)], ends[np.searchsorted(ends, stop) - 1]
    return (first < stop) & (last >= start) & (first < last + width)


def _excerpts(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, hash, row, start and stop of the excerpts of a text column, and whether they hold their anchor twice.

    They come some megabytes at a time.
    """
    part = min(PART, length)
    data, bounds = text_buffer(texts)
    for begin in range(0, len(data) - length + 1, SLICE_BYTES):
        own = data[begin : begin + SLICE_BYTES + length - 1]
        hashes = Hashes(own)
        parts = hashes.every(part)
        anchors = _smallest(parts, length - part + 1)
        # No string crosses the end of a text.
        ends = bounds[np.searchsorted(bounds, begin, "right") : np.searchsorted(bounds, begin + len(own), "left")] - begin
        crossing = np.zeros(len(anchors) + 1, np.int32)
        np.add.at(crossing, np.clip(ends - length + 1, 0, len(anchors)), 1)
        np.add.at(crossing, np.clip(ends, 0, len(anchors)), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]), [True]])
        start, stop = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:]) + 1
        start, stop = start[inside[start]], stop[inside[start]]
        pieces = -(-(stop - start) // STRINGS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, stop = np.repeat(start, pieces) + nth * STRINGS, np.repeat(stop, pieces)
        stop = np.minimum(stop, start + STRINGS)
        twice = _anchored_twice(parts, anchors, start, stop)
        stop += length - 1
        row = np.searchsorted(bounds, start + begin, "right") - 1
        yield anchors[start], hashes.of(start, stop), row, start + begin - bounds[row], stop + begin - bounds[row], twice


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, *_, twice in _excerpts(batch.column(0), length):
                values, counts = np.unique(np.concatenate([anchors, anchors[twice]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    return run


def _likely(length: int, bits):
    """Excerpts whose anchor is in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for anchors, hashes, row, start, stop, twice in _excerpts(batch.column(2), length):
                bit = (anchors >> np.uint64(1)) % np.uint64(8 * len(known))
                kept = np.flatnonzero(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                rows = pa.array(row[kept])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[kept].view(np.int64)), pa.array(hashes[kept].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start[kept]), pa.array(stop[kept]), pa.array(twice[kept])],
                    ["anchor", "hash", "id", "digest", "start", "stop", "twice"],
                )

    return run


def _filter(anchors: DataFrame) -> bytes:
    """A bit for each of these anchors; :func:`_likely` reads them."""
    blocks = min(MAX_BLOCKS, anchors.count() * BITS_PER_ANCHOR // BLOCK_BITS + 1)
    bit = F.pmod(F.shiftrightunsigned("anchor", 1), F.lit(blocks * BLOCK_BITS))
    rows = anchors.select(F.floor(bit / BLOCK_BITS).alias("block"), (bit % BLOCK_BITS).alias("bit")).groupBy("block").agg(F.bitmap_construct_agg("bit"))
    found = dict(rows.collect())
    return b"".join(bytes(found.get(k, bytes(BLOCK_BITS // 8))) for k in range(blocks))


def longest_matches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the bytes from each place on occur at the places sorted just before and just after it.

    ``data`` holds texts one after the other, ``ends`` where the text of each byte ends. Both results
    are places, too: the match from p on ends there.
    """
    n = len(data)
    place = np.arange(n)
    symbols = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)])
    keys = np.zeros(n + 1, np.uint64)
    for k in range(8):
        keys[:n] |= np.where(place + k < ends, symbols[k : n + k], np.uint64(0)) << np.uint64(56 - 8 * k)
    order = suffix_order(keys[:n], ends, 8)

    # The transform: the symbol before each suffix. A text's first place has one of its own.
    before = np.concatenate([[0], data[:-1]]).astype(np.int64)
    first = np.concatenate([[True], ends[1:] != ends[:-1]])
    before[first] = -1 - place[first]
    transform = before[order]
    run = np.flatnonzero(transform[1:] != transform[:-1])

    # Samples: what the suffixes on both sides of a run's end have in common.
    a, b = order[run], order[run + 1]
    most = np.minimum(ends[a] - a, ends[b] - b)
    same, live = np.zeros(len(run), np.int64), np.arange(len(run))
    while len(live):
        live = live[(same[live] + 8 <= most[live]) & (keys[a[live] + same[live]] == keys[b[live] + same[live]])]
        same[live] += 8
    left = np.ones(len(run), bool)
    for _ in range(7):
        left &= (same < most) & (symbols[a + same] == symbols[b + same])
        same += left

    above, below = np.zeros(n, np.int64), np.zeros(n, np.int64)
    above[b], below[a] = b + same, a + same
    return np.maximum.accumulate(above), np.maximum.accumulate(below)


def _compared(length: int, index_bytes: int):
    """Repeated spans of excerpts, and the strings of those whose anchor is dealt over several indexes."""

    def matched(rows: pa.Table) -> pa.RecordBatch:
        excerpts = rows["excerpt"].to_pylist()
        data, sizes = np.frombuffer(b"".join(excerpts), np.uint8), np.array([len(x) for x in excerpts])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.repeat(bounds[1:], sizes)
        place = np.arange(len(data))
        above, below = longest_matches(data, ends)
        reach = np.maximum(above, below)
        hits = place[reach - place >= length]
        covered = np.zeros(len(data) + 1, np.int64)
        np.add.at(covered, hits, 1)
        np.add.at(covered, reach[hits], -1)
        covered = np.cumsum(covered[:-1]) > 0
        new = np.concatenate([[True], covered[1:] != covered[:-1], [True]])
        new[bounds] = True
        start, stop = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:]) + 1
        row = np.searchsorted(bounds, start, "right") - 1
        wanted = covered[start] & rows["single"].to_numpy()[row]
        start, stop, row = start[wanted], stop[wanted], row[wanted]

        # One string of each kind; those found twice needn't be found again.
        dealt = np.repeat(rows["dealt"].to_numpy(), sizes)
        strings = place[dealt & (place + length <= ends) & (above - place < length)]
        hashes = Hashes(data).of(strings, strings + length).view(np.int64)
        open_row = np.searchsorted(bounds, strings, "right") - 1
        lone = below[strings] - strings < length

        every = np.concatenate([row, open_row])
        offset = rows["start"].to_numpy()[every] - bounds[every]
        begin, end = np.concatenate([start, strings]) + offset, np.concatenate([stop, strings + length]) + offset
        none = np.concatenate([np.ones(len(row), bool), np.zeros(len(strings), bool)])
        known = np.concatenate([np.zeros(len(row), bool), ~lone])
        taken = rows.select(["id", "digest", "anchor"]).take(pa.array(every)).combine_chunks()
        hashes = pa.array(np.concatenate([np.zeros(len(row), np.int64), hashes]), mask=none)
        return pa.table([*taken.columns[:2], pa.array(begin), pa.array(end), taken.column(2), hashes, pa.array(known)], ["id", "digest", "start", "stop", "anchor", "string", "known"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(last: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            group = np.stack([rows["anchor"].to_numpy(), rows["salt"].to_numpy()])
            # The last group may go on in the next batch.
            edges = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1).tolist(), *([len(rows)] if last else [])]
            held[:] = rows[edges[-1] :].to_batches()
            upto = np.concatenate([[0], np.cumsum(pc.binary_length(rows["excerpt"]).to_numpy())])
            # A batch may hold many times what an index is to have.
            begin = 0
            for end, after in zip(edges[1:], [*edges[2:], None], strict=True):
                if after is None or upto[after] - upto[begin] > index_bytes:
                    yield from matched(rows[begin:end])
                    begin = end

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > index_bytes:
                yield from done(False)
        if sum(map(len, held)):
            yield from done(True)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted excerpt of a text."""
    for batch in batches:
        ids, digests, texts, wanted = batch.columns
        rows = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
        spans = wanted.flatten()
        data, bounds = text_buffer(texts)
        data = data.tobytes()
        excerpts = [data[bounds[r] + a : bounds[r] + b] for r, a, b in zip(rows.tolist(), *(spans.field(k).to_pylist() for k in ("start", "stop")), strict=True)]
        names = ["anchor", "salt", "dealt", "single", "start"]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), digests.take(pa.array(rows)), *(spans.field(k) for k in names), pa.array(excerpts, pa.binary())], ["id", "digest", *names, "excerpt"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the spans, which may overlap."""
    for batch in batches:
        data, bounds = text_buffer(batch.column(1))
        data = data.tobytes()
        spans, kept = [], []
        for a, b, found in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column(2).to_pylist(), strict=True):
            merged: list[list[int]] = []
            for span in sorted(found or (), key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["stop"])
                else:
                    merged.append([span["start"], span["stop"]])
            edges = [0, *(x for span in merged for x in span), b - a]
            kept.append(b"".join(data[a + x : a + y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": x, "stop": y} for x, y in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), pa.array(spans, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])


def _same_row(other: DataFrame, docs: DataFrame) -> Column:
    return docs["id"].eqNullSafe(other["own_id"]) & (docs["digest"] == other["own_digest"])


def remove_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes found again elsewhere.

    Texts count as UTF-8 bytes, and a string lies within one text. It is repeated if it starts at another
    place, too, of the same text or any other, overlapping or not. So no copy of a passage stays. What is
    left may begin or end inside a character.

    Null counts as empty. Rows that repeat an id, or have none, are texts of their own; repeated rows lose
    all that such a string covers. An empty table gives an empty result.

    Columns: the id, n_bytes, removed (spans of bytes, in order, apart from each other), kept (bytes).
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    row = f"id {docs.schema[id_col].dataType.simpleString()}"
    place = f"{row}, digest long, start long, stop long"

    anchors = texts.select("text").mapInArrow(_anchors(length), "anchor long, n long")
    repeated = saved(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "anchors")
    bits = docs.sparkSession.sparkContext.broadcast(_filter(repeated))
    excerpts = saved(texts.mapInArrow(_likely(length, bits), f"anchor long, hash long, {place}, twice boolean"), "excerpts")

    first = F.min(F.struct("id", "digest", "start", "stop")).alias("first")
    kinds = saved(excerpts.groupBy("anchor", "hash").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), first), "kinds")
    groups = kinds.groupBy(F.col("anchor").alias("shared")).agg(
        F.count("*").alias("kinds"), F.max(F.col("twice") & (F.col("n") == 1)).alias("twice"), F.sum(F.col("first.stop") - F.col("first.start")).alias("bytes")
    )
    groups = saved(groups.where("kinds > 1 or twice"), "groups")
    copied = saved(kinds.where("n > 1").select(F.col("anchor").alias("copied"), F.col("hash").alias("copied_hash")), "copied")
    spans = excerpts.join(copied, (F.col("anchor") == F.col("copied")) & (F.col("hash") == F.col("copied_hash")), "left_semi")
    spans = spans.select("id", "digest", "start", "stop")

    indexes = F.ceil(F.col("bytes") / index_bytes)
    unlike = kinds.join(groups, F.col("anchor") == F.col("shared")).select(
        "first.*", "anchor", F.pmod("hash", indexes).alias("salt"), (indexes > 1).alias("dealt"), (F.col("n") == 1).alias("single")
    )
    wanted = unlike.groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest")).agg(
        F.collect_list(F.struct("anchor", "salt", "dealt", "single", "start", "stop")).alias("wanted")
    )
    wanted = saved(wanted, "wanted")
    # Of rows with one id and text, one is enough.
    cut = texts.join(wanted, _same_row(wanted, texts)).select("id", "digest", "text", "wanted")
    cut = cut.mapInArrow(_cut, f"{row}, digest long, anchor long, salt long, dealt boolean, single boolean, start long, excerpt binary")
    dealt = cut.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
    found = saved(dealt.mapInArrow(_compared(length, index_bytes), f"{place}, anchor long, string long, known boolean"), "matches")

    again = found.where("string is not null").groupBy("anchor", "string").agg(
        F.count("*").alias("n"), F.collect_list(F.when(~F.col("known"), F.struct("id", "digest", "start", "stop"))).alias("places")
    )
    spans = spans.union(found.where("string is null").select("id", "digest", "start", "stop")).union(again.where("n > 1").select(F.inline("places")))
    spans = spans.groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = saved(spans, "spans")
    marked = texts.join(spans, _same_row(spans, texts), "left").select("id", "text", "spans")
    return marked.mapInArrow(_without, f"{row}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary").withColumnRenamed("id", id_col)
