"""Token counts by a transducer compiled from a BPE tokenizer, without building any tokens.

The transducer reads a piece of text character by character, and each move carries how the number
of tokens changes. It rests on two facts about byte pair encoding: a row of tokens is an encoding
if each two neighbours are one, and the encoding of a beginning of a text ends in one certain
token. A state so needs only the characters that a token still may need, with the last token and
the count at each of them. States are compiled when a text first reaches them.

Texts are cut where tokens can't reach across, so every piece is read from the start state, and
the maps of the pieces compose by adding their counts: a cumulative sum gives all documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokenizing import KEPT_PIECES, Pieces, text_groups

#: How byte-level tokenizers split text before they merge bytes.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Moves kept before a worker begins anew.
MAX_MOVES = 2_000_000
#: Stands for no change in a move's last ten bits.
_ZERO = 512


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else the next one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Transducer:
    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
        self.tokens = set(model["vocab"])
        self.open = {t[:k] for t in self.tokens for k in range(len(t))}
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.special_split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.letters = _byte_letters()
        self.reset()

    def reset(self) -> None:
        #: What a token may still need, and the last token and the count at each place of it,
        #: counted from the count at its end.
        self.states: list[tuple[str, tuple[str, ...], tuple[int, ...]]] = [("", ("",), (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, int] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> list[str]:
        """Plain byte pair encoding: the pair that was learned first is merged first."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: str, right: str) -> bool:
        known = self.neighbours.get((left, right))
        if known is None:
            known = self.neighbours[left, right] = self.encode(left + right) == [x for x in (left, right) if x]
        return known

    def _compile(self, state: int, letter: str) -> int:
        text, last, counts = self.states[state]
        text += letter
        k = next(k for k in range(len(text)) if text[k:] in self.tokens and self._fit(last[k], text[k:]))
        token, count = text[k:], counts[k] + 1
        k = next(k for k in range(len(text) + 1) if text[k:] in self.open)
        new = (text[k:], (*last[k:], token), (*(c - count for c in counts[k:]), 0))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        move = self.moves[state << 9 | ord(letter)] = number << 10 | count + _ZERO
        return move

    def _word(self, text: str) -> int:
        state = total = 0
        moves = self.moves
        for letter in text.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters):
            move = moves.get(state << 9 | ord(letter)) or self._compile(state, letter)
            state = move >> 10
            total += (move & 1023) - _ZERO
        return total

    def count(self, piece: str) -> int:
        """Tokens of a piece of text."""
        if self.special_split and any(x in piece for x in self.special):
            parts = self.special_split.split(piece)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self._word, _SPLIT.findall(piece)))


class Counter(Pieces):
    """Numbers of tokens of texts; ``size`` holds those of each piece."""

    def __init__(self, definition: str):
        self.transducer = Transducer(definition)
        super().__init__()

    def reset(self) -> None:
        super().reset()
        self.size = np.empty(0, np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        if len(self) > KEPT_PIECES:
            self.reset()
        if len(self.transducer.moves) > MAX_MOVES:
            self.transducer.reset()
        numbers = [self.numbers(text) for text in texts]
        self.size = np.concatenate([self.size, np.fromiter(map(self.transducer.count, self.fresh), np.int64, len(self.fresh))])
        self.fresh = []
        sums = np.cumsum(np.concatenate([[0], self.size[np.concatenate([*numbers, np.empty(0, np.int64)])]]))
        return np.diff(sums[np.cumsum([0, *map(len, numbers)])])


@lru_cache(maxsize=1)
def counter(definition: str) -> Counter:
    """The worker's counter; tasks that follow one another share what it has compiled."""
    return Counter(definition)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens, and whether they are over ``limit``.

    ``tokenizer`` is the JSON definition of a byte-level BPE model of the tokenizers library; its
    special tokens count as one where a text holds their names. Null and empty texts have no
    tokens. Rows with equal ids or texts are counted each for itself; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [tokens.count(texts[a:b]) for a, b in text_groups(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.concatenate([*counts, np.empty(0, np.int64)]))], ["id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
