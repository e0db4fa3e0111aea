"""Compresses token ids with an adaptive range coder that mixes predictions of three orders.

A block of ids is coded from an empty model and begins with its length and checksum, so each block
can be read and checked by itself. The model
predicts the next id from the last two ids, from the last id, and from how often each id has
occurred in the block. The first two name one id each, and get a share of the probability that
grows with their record of being right; the rest goes to the frequencies, with an escape to
ids that are new in the block.

Python steps through the ids once for a whole group of blocks: numpy holds one block per lane.
The ids of a group are numbered anew, without gaps, which keeps the tables of the lanes small.
"""

from __future__ import annotations

import zlib

import numpy as np

#: What a block begins with: the number of its ids and their checksum.
_HEADER = np.dtype([("n", "<u4"), ("crc32", "<u4")])

#: Blocks coded side by side, and the most ids in each.
LANES = 1_024
BLOCK = 4_096
#: Fewer ids than this aren't worth a block of their own.
SMALL_BLOCK = 512

#: Probabilities are shares of 2**_TOTAL, frequencies shares of 2**_SLOTS.
_TOTAL, _SLOTS = 20, 13
_HASH = 12
_LOW32 = (1 << 32) - 1
#: How often a prediction holds that was right so many times in a row, out of 1.
_TRUST = np.array([0, 0.12, 0.35, 0.55, 0.68, 0.78, 0.85, 0.9])


def _shares() -> tuple[np.ndarray, np.ndarray]:
    """Shares of the order-2 and order-1 predictions, by both records."""
    second = np.repeat(_TRUST, 8)
    first = np.tile(_TRUST, 8) * (1 - second) * np.where(second > 0, 0.6, 1)
    return (second * 2**_TOTAL).astype(np.int64), (first * 2**_TOTAL).astype(np.int64)


class _Model:
    second, first = _shares()

    def __init__(self, lanes: int, vocabulary: int, reading: bool):
        self.lanes, self.width = lanes, vocabulary + 1
        lane = np.arange(lanes, dtype=np.int64)
        self.by_id, self.by_slot, self.by_hash = lane * self.width, lane << _SLOTS, lane << _HASH
        self.counts = np.zeros(lanes * self.width, np.uint16)
        #: Of each id in each lane: begin << 16 | size of its slots; 0 if it is new.
        self.table = np.zeros(lanes * self.width, np.uint32)
        self.table[self.by_id + vocabulary] = 1 << _SLOTS
        #: The other way round, which only reading needs: the id of each slot.
        self.slots = np.full(lanes << _SLOTS, vocabulary, np.uint32) if reading else None
        self.order1 = np.zeros(lanes << _HASH, np.int64)
        self.order2 = np.zeros(lanes << _HASH, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)

    def look(self) -> None:
        """Takes the predictions for the next ids."""
        self.at1 = self.by_hash + ((self.last * 40503) & ((1 << _HASH) - 1))
        self.at2 = self.by_hash + (((self.last * 2654435761 + self.before * 40503) >> 7) & ((1 << _HASH) - 1))
        self.told1, self.told2 = self.order1[self.at1], self.order2[self.at2]
        self.id1, self.id2 = (self.told1 >> 3) - 1, (self.told2 >> 3) - 1
        records = (self.told2 & 7) << 3 | self.told1 & 7
        self.share2 = self.second[records]
        self.named = self.share2 + self.first[records]
        self.rest = (1 << _TOTAL) - self.named

    def interval(self, ids: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' shares begin, and their sizes."""
        low = (self.rest * (entry >> 16)) >> _SLOTS
        size = ((self.rest * ((entry >> 16) + (entry & 0xFFFF))) >> _SLOTS) - low
        low += self.named
        low = np.where(self.right1, self.share2, low)
        size = np.where(self.right1, self.named - self.share2, size)
        return np.where(self.right2, 0, low), np.where(self.right2, self.share2, size)

    def learn(self, ids: np.ndarray) -> None:
        fresh = (ids + 1) << 3 | 1
        for order, at, told, named in ((self.order1, self.at1, self.told1, self.id1), (self.order2, self.at2, self.told2, self.id2)):
            record = told & 7
            order[at] = np.where(named == ids, told + (record < 7), np.where(record > 1, told - ((record + 1) >> 1), fresh))
        self.before, self.last = self.last, ids

    def recount(self, ids: np.ndarray, seen: int) -> None:
        """Adds ids (one row a step) to the frequencies and shares out the slots anew."""
        places, more = np.unique((ids + self.by_id).ravel(), return_counts=True)
        self.counts[places] += more.astype(np.uint16)
        used = np.flatnonzero(self.counts)
        lane = used // self.width
        distinct = np.bincount(lane, minlength=self.lanes)
        escape = np.minimum(distinct * 4 + 8, 1 << (_SLOTS - 2))
        sizes = 1 + self.counts[used].astype(np.int64) * ((1 << _SLOTS) - escape - distinct)[lane] // seen
        total = np.bincount(lane, sizes, self.lanes).astype(np.int64)
        ends = np.cumsum(sizes)
        before = np.cumsum(total) - total
        self.table[used] = (ends - sizes - before[lane]) << 16 | sizes
        self.table[self.by_id + self.width - 1] = total << 16 | ((1 << _SLOTS) - total)
        if self.slots is None:
            return
        # The escape has the slots left over at the end of a lane.
        owners = np.concatenate([used - self.by_id[lane], np.full(self.lanes, self.width - 1)])
        order = np.argsort(np.concatenate([lane, np.arange(self.lanes)]), kind="stable")
        self.slots = np.repeat(owners[order].astype(np.uint32), np.concatenate([sizes, (1 << _SLOTS) - total])[order])


def _recount_at(steps: int) -> set[int]:
    return {s for s in (16, 64, 256, 1024, *range(2048, steps, 2048)) if s < steps}


def block_size(n: int) -> int:
    """Ids in each block, so that n ids fill the lanes of one group as far as it makes sense."""
    return min(BLOCK, max(SMALL_BLOCK, -(-n // LANES)))


def compress(ids: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The distinct ones of at most LANES * BLOCK ids, and blocks of block_size(n) ids each."""
    steps = block_size(len(ids))
    lanes = -(-len(ids) // steps)
    if not lanes:
        return np.empty(0, np.uint32), []
    distinct = np.flatnonzero(np.bincount(ids))
    vocabulary, number = len(distinct), np.zeros(distinct[-1] + 1, np.int64)
    number[distinct] = np.arange(vocabulary)
    rows = np.zeros(lanes * steps, np.int64)
    rows[: len(ids)] = number[ids]
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model, counted, recount = _Model(lanes, vocabulary, reading=False), 0, _recount_at(steps)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)
    words, sent = [], []
    each = (1 << _TOTAL) // vocabulary

    def put(begin, size, at=None):
        nonlocal low, span
        part = span >> _TOTAL
        if at is None:
            low, span = low + part * begin, part * size
        else:
            low, span = np.where(at, low + part * begin, low), np.where(at, part * size, span)
        while (short := span < 1 << 32).any():
            words.append((low >> 32).astype(np.uint32))
            sent.append(short)
            low = np.where(short, (low & _LOW32) << 16, low)
            span = np.where(short, span << 16, span)

    for step in range(steps):
        if step in recount:
            model.recount(rows[counted:step], step)
            counted = step
        x = rows[step]
        model.look()
        model.right2 = model.id2 == x
        model.right1 = (model.id1 == x) & ~model.right2
        entry = model.table[model.by_id + x].astype(np.int64)
        new = (entry == 0) & ~model.right1 & ~model.right2
        if any_new := new.any():
            entry = np.where(new, model.table[model.by_id + vocabulary], entry)
        put(*model.interval(x, entry))
        if any_new:
            put(x * each, each, new)
        model.learn(x)
    for shift in (32, 16, 0):
        words.append((low >> shift if shift == 32 else (low >> shift) & 0xFFFF).astype(np.uint32))
        sent.append(np.ones(lanes, bool))
    chosen = np.array(sent).T
    flat = np.array(words).T[chosen]
    while (carry := flat >> 16).any():  # a sum that ran over adds to the word before it
        flat &= 0xFFFF
        flat[:-1] += carry[1:]
    parts = np.split(ids, range(steps, len(ids), steps))
    coded = np.split(flat.astype("<u2"), np.cumsum(chosen.sum(1))[:-1])
    heads = (np.array((len(x), zlib.crc32(x.astype("<u4"))), _HEADER) for x in parts)
    return distinct.astype(np.uint32), [head.tobytes() + words.tobytes() for head, words in zip(heads, coded, strict=True)]


def restore(distinct: np.ndarray, blocks: list[bytes]) -> np.ndarray:
    """The ids of any of the blocks that one call of compress() made; an error if one is damaged."""
    if not blocks:
        return np.empty(0, np.uint32)
    heads = np.frombuffer(b"".join(b[: _HEADER.itemsize] for b in blocks), _HEADER)
    steps, lanes, vocabulary = int(heads["n"].max()), len(blocks), len(distinct)
    if steps > BLOCK:
        raise ValueError("damaged length of a block")
    words = np.frombuffer(b"".join(b[_HEADER.itemsize :] for b in blocks) + b"\0" * 8, "<u2").astype(np.int64)
    at = np.cumsum([0, *((len(b) - _HEADER.itemsize) // 2 for b in blocks[:-1])])
    code = words[at] << 32 | words[at + 1] << 16 | words[at + 2]
    at = at + 3
    last_word = len(words) - 1
    model, counted, recount = _Model(lanes, vocabulary, reading=True), 0, _recount_at(steps)
    span = np.full(lanes, 1 << 48, np.int64)
    rows = np.empty((steps, lanes), np.int64)
    each = (1 << _TOTAL) // vocabulary

    def take(part, begin, size, at_lanes=None):
        nonlocal code, span, at
        if at_lanes is None:
            code, span = code - part * begin, part * size
        else:
            code, span = np.where(at_lanes, code - part * begin, code), np.where(at_lanes, part * size, span)
        while (short := span < 1 << 32).any():
            code = np.where(short, code << 16 | words[np.minimum(at, last_word)], code)
            span = np.where(short, span << 16, span)
            at = at + short

    for step in range(steps):
        if step in recount:
            model.recount(rows[counted:step], step)
            counted = step
        model.look()
        part = span >> _TOTAL
        value = np.minimum(code // part, (1 << _TOTAL) - 1)
        model.right2 = value < model.share2
        model.right1 = (value < model.named) & ~model.right2
        slot = (((value - model.named + 1) << _SLOTS) - 1) // model.rest
        x = model.slots[model.by_slot + np.maximum(slot, 0)].astype(np.int64)
        x = np.where(model.right2, model.id2, np.where(model.right1, model.id1, x))
        take(part, *model.interval(x, model.table[model.by_id + x].astype(np.int64)))
        if (new := x == vocabulary).any():
            part = span >> _TOTAL
            raw = np.minimum(code // part // each, vocabulary - 1)
            x = np.where(new, raw, x)
            take(part, raw * each, each, new)
        model.learn(x)
        rows[step] = x
    found = [lane[:n] for lane, n in zip(np.ascontiguousarray(distinct.astype("<u4")[rows.T]), heads["n"], strict=True)]
    damaged = [k for k, ids in enumerate(found) if zlib.crc32(ids) != heads["crc32"][k]]
    if damaged:
        raise ValueError(f"damaged ids in blocks {damaged}")
    return np.concatenate(found)
