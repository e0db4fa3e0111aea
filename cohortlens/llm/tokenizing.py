"""Token ids of whole texts, with the tokenizers library called once for each distinct word.

A text is cut before single spaces and line feeds that stand between other characters. Public
BPE tokenizers never build a token across such a place, so the ids of a text are those of its
pieces in a row. Pieces repeat a lot: a task keeps their ids, up to a bound, and asks the
library for new ones in batches. Where the bound is met, pieces that were needed once are forgotten.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np

#: Pieces whose ids a Python worker keeps unless told otherwise, some 200 bytes each.
KEPT_PIECES = 600_000
#: Pieces whose ids the library is asked for at once; each takes it about a kilobyte.
ASKED_AT_ONCE = 1 << 14

#: Places where a text can be cut: the space stays with the word after it.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer from ``folder``, by default the one in TOKENIZER_DIR.

    It is read where the job starts and travels with the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(definition: str, kept: int = KEPT_PIECES) -> "Encoder":
    """The worker's encoder for this tokenizer; tasks that follow one another share it."""
    return Encoder(definition, kept)


class Pieces(dict):
    """Maps a piece of text to its number; ``fresh`` lists the pieces not learned yet.

    Keys are pieces without their leading space. A piece that really begins without one (at the
    start of a text) has a NUL before it, so texts that hold NUL aren't cut.
    """

    def __init__(self):
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self._irregular: set[int] = set()

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        if piece[:1] == "\0":
            self.fresh.append(piece[1:])
        elif piece[:1] == "\n":
            self.fresh.append(piece)
        else:
            self.fresh.append(" " + piece)
        word = piece.removeprefix("\n")
        if piece[:1] != "\0" and (not word or word[0].isspace() or word[-1].isspace()):
            self._irregular.add(number)
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        """The numbers of a text's pieces; null counts as empty."""
        if not text:
            return np.empty(0, np.int64)
        if "\0" in text:
            return np.array([self["\0" + text]])
        pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = "\0" + pieces[0]
        numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self._irregular and not self._irregular.isdisjoint(numbers.tolist()):
            # White space beside white space: cut only where a single one stands.
            pieces = ["\0" + x for x in _CUT.split(text)]
            numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        return numbers


class Encoder(Pieces):
    """Token ids of texts; ``begin`` and ``size`` say where a piece's ids stand in ``ids``."""

    def __init__(self, definition: str, kept: int = KEPT_PIECES):
        self.kept = kept
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        super().__init__()

    def reset(self) -> None:
        super().reset()
        self.ids = np.empty(0, np.uint32)
        self.begin = self.size = self.needed = np.empty(0, np.int64)

    def _learn(self) -> None:
        every, counts = [self.ids], [self.size]
        for a in range(0, len(self.fresh), ASKED_AT_ONCE):
            found = [x.ids for x in self.library.encode_batch_fast(self.fresh[a : a + ASKED_AT_ONCE], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            every.append(np.fromiter(chain.from_iterable(found), np.uint32, int(counts[-1].sum())))
        self.ids, self.size = np.concatenate(every), np.concatenate(counts)
        self.begin = np.cumsum(self.size) - self.size
        self.needed = np.append(self.needed, np.zeros(len(self.fresh), np.int64))
        self.fresh = []

    def _forget(self) -> None:
        """Keeps the pieces that were needed most, fewer than half of the bound and none that was needed once."""
        rank = len(self) - self.kept // 2 - 1
        stays = self.needed > max(1, np.partition(self.needed, rank)[rank])
        self.ids = self._ids_of(np.flatnonzero(stays))
        self.size, self.needed = self.size[stays], self.needed[stays] // 2
        self.begin = np.cumsum(self.size) - self.size
        number = np.cumsum(stays) - 1
        self._irregular = {int(number[x]) for x in self._irregular if stays[x]}
        pieces = list(compress(self, stays.tolist()))
        self.clear()
        self.update(zip(pieces, range(len(pieces)), strict=True))

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        """The ids of these pieces in a row."""
        sizes = self.size[pieces]
        at = np.arange(int(sizes.sum())) + np.repeat(self.begin[pieces] - np.cumsum(sizes) + sizes, sizes)
        return self.ids[at]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self) > self.kept:
            self._forget()
        numbers = [self.numbers(text) for text in texts]
        if self.fresh:
            self._learn()
        every = np.concatenate([*numbers, np.empty(0, np.int64)])
        self.needed += np.bincount(every, minlength=len(self))
        pieces = np.cumsum([0, *map(len, numbers)])
        return self._ids_of(every), np.diff(np.append(0, np.cumsum(self.size[every]))[pieces])


def text_groups(texts: list[str | None], chars: int = 1 << 20, least: int = 0):
    """Ranges of rows with about so many characters each, to keep the arrays of a step small.

    A text counts ``least`` characters at least.
    """
    start = total = 0
    for i, text in enumerate(texts):
        total += max(len(text or ""), least)
        if total >= chars:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
