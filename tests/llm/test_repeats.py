"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random
import time

import pytest
import rows

from cohortlens.llm.repeats import periodic_runs


def plain(words: list[str], least: int, exponent: int) -> list[tuple[int, int, int]]:
    runs, seen = [], set()
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = (i, j + q)
            if j > i and j + q - i >= max(least, exponent * q) and stretch not in seen:
                seen.add(stretch)
                runs.append((i, j + q - i, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs) -> str:
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def texts() -> list[tuple[int, str | None]]:
    rnd = random.Random(4)
    docs = rows.invented(60)
    for _ in range(400):
        words: list[str] = []
        while len(words) < rnd.choice([8, 40, 120]):
            unit = rnd.choices("abc" if rnd.random() < 0.7 else "abcdefgh", k=rnd.randrange(1, 7))
            words += (unit * rnd.randrange(1, 9))[: rnd.randrange(1, 60)]
            if words and rnd.random() < 0.2:
                words += words[-12:] * 3
        docs.append((1000 + len(docs), " ".join(words)))
    return docs


@pytest.mark.parametrize(("least", "exponent"), [(6, 4), (6, 3), (12, 5)])
def test_runs(spark, least, exponent):
    docs = texts()
    found = {r.doc_id: r for r in periodic_runs(rows.documents(spark, docs), least, exponent).collect()}
    assert len(found) == len(docs)
    for i, text in docs:
        words = rows.words_of(text)
        runs = plain(words, least, exponent) if len(words) < 5000 else None
        got = [tuple(r) for r in found[i].runs]
        assert found[i].n_words == len(words)
        assert runs is None or got == runs, text
        assert found[i].collapsed == collapsed(words, got)


def test_long_repetitive_texts_take_little_time(spark):
    rnd = random.Random(2)
    phrase = " ".join(f"{rnd.choice('xyz')}{rnd.randrange(3)} all of it is said once more and then" for _ in range(40_000))
    docs = [(1, "a b " * 150_000), (2, phrase)]
    began = time.monotonic()
    found = {r.doc_id: r for r in periodic_runs(rows.documents(spark, docs)).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 300_000, 2)]
    assert found[1].collapsed == "a b"
    assert time.monotonic() - began < 60


def test_no_documents(spark):
    assert periodic_runs(rows.documents(spark, rows.invented(1)).limit(0)).count() == 0
