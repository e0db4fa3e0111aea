"""Small documents for the tests, all made up, among them odd ones, and words as the operators see them."""

from __future__ import annotations

import random
import re

SPACE = r"\x20\x09-\x0D"
#: A column of the same name as one that an operator uses inside mustn't disturb it.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, id string, size int, kept string, row int, words string"


def invented(n: int = 150, seed: int = 1) -> list[tuple[int, str | None]]:
    """Texts of invented words: copies, near copies, repeated lines, and empty or very long ones."""
    rnd = random.Random(seed)
    parts = ["an", "be", "cor", "dal", "en", "fi", "gor", "hé", "ix", "jo", "ka", "lum"]
    words = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 5))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One two.", "a  b\n\n c\r\n", "x" * 30_000, "ab cd " * 4_000, "été 😀 ß İ"]
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.15:
            texts.append(rnd.choice(texts))
        elif kind < 0.4 and texts[-1]:
            edited = texts[-1].split(" ")
            for _ in range(rnd.randrange(1, 4)):
                edited[rnd.randrange(len(edited))] = rnd.choice(words)
            texts.append(" ".join(edited))
        else:
            lines = [" ".join(rnd.choices(words, k=rnd.randrange(3, 25))).capitalize() + "." for _ in range(rnd.randrange(1, 6))]
            texts.append("\n".join(lines + lines[:1] * (rnd.random() < 0.2)))
    return list(enumerate(texts, 3))


def documents(spark, rows: list[tuple[int | None, str | None]]):
    """A documents table with extra columns; sources and languages follow from the place in the list."""
    full = [(i, t, ("en", "de", None)[k % 3], f"web-{k % 5}" if k % 7 else None, len(t or ""), "x", 1, "no", 2, "w") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS).repartition(4)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")
