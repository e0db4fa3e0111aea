"""Licence scans: a suffix automaton of licence wordings finds the parts of them that a text holds.

The automaton accepts every run of words that occurs in any wording. Reading a text, it tells at
each word how long a run that ends there is known (the matching statistics). Runs that can't be
continued are matches; matches in the order of a wording are chained, and the share of the
wording that a chain covers is its score. Licences share much of their text: where chains of
several wordings overlap, the one that explains the text best is found.

A match consists of runs of MIN_MATCH words that a wording has, so a task finds those with array
operations and lets the automaton read nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.license_texts import PHRASES, TEMPLATES
from cohortlens.llm.words import LETTERS, slices

#: Shorter runs of a wording's words say nothing.
MIN_MATCH = 4
#: Words that may stand between two matches of one chain.
MAX_GAP = 20
#: A wording is found if so much of it is covered.
MIN_COVERED = 0.75
#: The score of a licence that is only named by a phrase.
PHRASE_SCORE = 0.5


class SuffixAutomaton:
    """All runs of words in several sequences; ``places`` lists where a state's runs end."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, 1):
                last = self._add(last, word)
                self.places[last].add((number, end))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] |= self.places[state]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _add(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, {}, 0)
        state = last
        while new is not None and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.next[state][word]
        if self.length[target] != self.length[state] + 1:
            copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
            while state >= 0 and self.next[state].get(word) == target:
                self.next[state][word] = copy
                state = self.link[state]
            self.link[target] = copy
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each known run that the next word doesn't continue."""
        state = length = 0
        for at, word in enumerate(words):
            if word not in self.next[state]:
                if length:
                    yield at, length, state
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, state


@lru_cache(maxsize=1)
def _automaton(sequences: tuple[tuple[int, ...], ...]) -> SuffixAutomaton:
    """The worker's automaton for these wordings; tasks that follow one another share it."""
    return SuffixAutomaton(sequences)


class Found(NamedTuple):
    """A wording in a text, from word ``start`` to before word ``end``, with so many of its words."""

    number: int
    start: int
    end: int
    covered: int


def chained(matches: Sequence[tuple[int, int, int]], places: Sequence[set[tuple[int, int]]]) -> list[Found]:
    """The best chain from each start in the text, of matches (end in the text, length, state).

    A match extends a chain at one place of the wording, and no word of either counts twice.
    """
    best: dict[tuple[int, int], Found] = {}
    chains: dict[int, list[tuple[int, int, int, int]]] = {}
    for end, length, state in matches:
        longer: dict[int, list[tuple[int, int, int, int]]] = {}
        for number, place in sorted(places[state]):
            total, start = length, end - length
            for text_end, sequence_end, so_far, begin in chains.get(number, ()):
                new = min(length, place - sequence_end, end - text_end)
                if new > 0 and so_far + new > total and end - length - text_end <= MAX_GAP:
                    total, start = so_far + new, begin
            longer.setdefault(number, []).append((end, place, total, start))
            if (number, start) not in best or best[number, start].covered < total:
                best[number, start] = Found(number, start, end, total)
        for number, more in longer.items():
            chains[number] = [x for x in chains.get(number, ()) if end - length - x[0] <= MAX_GAP] + more
    return list(best.values())


def explained(found: Sequence[Found], sizes: Sequence[int]) -> list[Found]:
    """Wordings that are covered for the most part, none over another that has more words there and lacks fewer."""
    kept: list[Found] = []
    enough = (x for x in found if x.covered >= MIN_COVERED * sizes[x.number])
    for x in sorted(enough, key=lambda x: (sizes[x.number] - 2 * x.covered, x)):
        if all(x.end <= y.start or y.end <= x.start for y in kept):
            kept.append(x)
    return sorted(kept, key=lambda x: x.start)


_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))


def _hashes(texts: Sequence[str]) -> list[np.ndarray]:
    part = [(s.hashes, s.first) for s in slices(pa.array(texts), LETTERS)]
    return [hashes[a:b] for hashes, first in part for a, b in zip(first[:-1], first[1:], strict=True)]


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """One row per row of ``docs`` with the licences that its text states.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z in lower case.
    n_base counts the places where a phrase's words stand side by side, first_word and last_word
    are the first and last of them (words are counted from 0; null without a place), base_labels
    their labels. wordings lists the wordings that the text covers for the most part: label, first
    and last word, and covered share. labels has their labels and all of base_labels.
    score is the largest covered share of a wording, or PHRASE_SCORE for a phrase alone.

    Null and empty texts have no words and a score of 0, and an empty table gives an empty result.
    Only the two named columns are read; rows
    with equal ids or texts are scanned each for itself.
    """
    known = np.unique(np.concatenate(_hashes([t for _, t in templates] + [p for p, _ in phrases])))
    numbered = [np.searchsorted(known, h).tolist() for h in _hashes([t for _, t in templates])]
    wanted = [np.searchsorted(known, h).tolist() for h in _hashes([p for p, _ in phrases])]
    sizes, names, phrase_names = [len(x) for x in numbered], [name for name, _ in templates], [name for _, name in phrases]

    sequences = tuple(map(tuple, numbered))

    def runs(words: np.ndarray) -> np.ndarray:
        """A number for every MIN_MATCH words in a row; others may share it, which costs only time."""
        out = np.zeros(max(len(words) - MIN_MATCH + 1, 0), np.uint64)
        for k in range(MIN_MATCH):
            out = out * np.uint64(len(known) + 1) + words[k : k + len(out)].astype(np.uint64)
        return out

    known_runs = np.unique(np.concatenate([runs(np.array(x)) for x in numbered]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(sequences)
        for batch in batches:
            for part in slices(batch.column(1), LETTERS):
                n, total = len(part.rows), len(part.hashes)
                place = np.minimum(np.searchsorted(known, part.hashes), len(known) - 1)
                words = np.where(known[place] == part.hashes, place, -1) if total else np.empty(0, np.int64)
                owner = np.repeat(np.arange(n), np.diff(part.first))

                count, low, high = np.zeros(n, np.int64), np.full(n, total), np.full(n, -1)
                base: list[set[str]] = [set() for _ in range(n)]
                for phrase, name in zip(wanted, phrase_names, strict=True):
                    at = np.flatnonzero(words[: max(total - len(phrase) + 1, 0)] == phrase[0])
                    for k, word in enumerate(phrase[1:], 1):
                        at = at[words[at + k] == word]
                    at = at[owner[at] == owner[at + len(phrase) - 1]]
                    count += np.bincount(owner[at], minlength=n)
                    np.minimum.at(low, owner[at], at)
                    np.maximum.at(high, owner[at], at)
                    for i in np.unique(owner[at]).tolist():
                        base[i].add(name)

                score = np.array([PHRASE_SCORE * bool(x) for x in base])
                at = np.flatnonzero(np.isin(runs(words), known_runs)) if total else np.empty(0, np.int64)
                at = at[(owner[at] == owner[at + MIN_MATCH - 1]) & (np.minimum.reduce([words[at + k] for k in range(MIN_MATCH)]) >= 0)]
                breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0)) + 1
                found: dict[int, list[tuple[int, int, int]]] = {}
                for run in np.split(at, breaks) if len(at) else []:
                    a, b = int(run[0]), int(run[-1]) + MIN_MATCH
                    for end, length, state in automaton.matches(words[a:b].tolist()):
                        if length >= MIN_MATCH:
                            found.setdefault(int(owner[a]), []).append((a + end, length, state))
                wordings: list[list[Found]] = [[] for _ in range(n)]
                for i, matches in found.items():
                    chains = chained(matches, automaton.places)
                    score[i] = max(score[i], *(x.covered / sizes[x.number] for x in chains))
                    wordings[i] = explained(chains, sizes)
                labels = [{names[x.number] for x in own} | base[i] for i, own in enumerate(wordings)]
                spans = [
                    [{"label": names[x.number], "first_word": x.start - first, "last_word": x.end - 1 - first, "covered": x.covered / sizes[x.number]} for x in own]
                    for own, first in zip(wordings, part.first.tolist(), strict=False)
                ]

                none = pa.array(count == 0)
                joined = [pa.array([",".join(sorted(x)) for x in y]) for y in (base, labels)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.rows.start, n),
                        pa.array(np.diff(part.first)),
                        pa.array(count),
                        pa.array(low - part.first[:-1], mask=none.to_numpy(False)),
                        pa.array(high - part.first[:-1], mask=none.to_numpy(False)),
                        *joined,
                        pa.array(score),
                        pa.array(spans, _SPANS),
                    ],
                    ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "wordings"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, wordings array<struct<label string, first_word long, last_word long, covered double>>"
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
