"""Repeated passages against counts of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import rows

from cohortlens.llm import passages as operator
from cohortlens.llm.passages import longest_matches, remove_repeated_passages


def plain(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        edges = [k for k in range(len(d) + 1) if (k and gone[k - 1]) != (k < len(d) and gone[k])]
        out.append((len(d), list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def check(spark, docs, length, **options):
    found = remove_repeated_passages(rows.documents(spark, docs), length, **options).collect()
    got = sorted((str(r.doc_id), r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in found)
    expected = plain([text for _, text in docs], length)
    assert got == sorted((str(i), *e) for (i, _), e in zip(docs, expected, strict=True))
    return got


def passages(n: int, seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Texts around passages that some share, cut at odd places, one of them in most."""
    rnd = random.Random(seed)

    def letters(size):
        return "".join(rnd.choice("abcdefgh é") for _ in range(size))

    shared = [letters(rnd.randrange(150, 500)) for _ in range(8)]
    docs = []
    for i in range(n):
        passage = shared[0] if i % 3 else rnd.choice(shared)
        a = rnd.choice([0, 0, rnd.randrange(60)])
        docs.append((i, letters(rnd.randrange(120)) + passage[a : len(passage) - rnd.choice([0, rnd.randrange(60)])] + letters(rnd.randrange(200))))
    return docs


@pytest.mark.parametrize("length", [20, 200])
def test_repeated_passages(spark, length):
    assert any(r[2] for r in check(spark, rows.invented(120), length))


def test_texts_that_repeat_themselves(spark):
    docs = [(1, "a" * 5000), (2, "ab" * 1500 + "c" * 199), (3, "c" * 199), (4, "c" * 200), (5, "xyz" * 400 + "q" + "xyz" * 300)]
    found = check(spark, docs, 200)
    assert [r[2] for r in found] == [[(0, 5000)], [(0, 3000)], [], [], [(0, 1200), (1201, 2101)]]


def test_a_single_text_that_repeats_itself(spark):
    odd = "".join(random.Random(5).choices("abcdefgh", k=90))
    found = check(spark, [(1, "a" * 201), (2, "bc" * 150), (3, odd * 4), (4, "d" * 200), (5, odd[::-1] * 3), (6, "z" * 900 + odd)], 200)
    assert [r[2] for r in found] == [[(0, 201)], [(0, 300)], [(0, 360)], [], [], [(0, 900)]]


@pytest.mark.parametrize("index_bytes", [2_000, 20_000, 1 << 20])
def test_passages_of_many_texts_dealt_over_several_indexes(spark, index_bytes):
    check(spark, passages(200), 100, index_bytes=index_bytes)


def test_an_index_is_bounded_also_where_a_batch_is_large(monkeypatch):
    """Excerpts of many anchors that come in one batch go to several indexes."""
    sizes = []
    monkeypatch.setattr(operator, "longest_matches", lambda data, ends: sizes.append(len(data)) or longest_matches(data, ends))
    anchors = np.repeat(np.arange(100), 2)
    excerpts = [bytes([65 + a % 26, 97 + a // 26]) * 50 for a in anchors]
    flags = pa.array(np.ones(200, bool))
    columns = {"id": np.arange(200), "digest": anchors, "anchor": anchors, "salt": anchors * 0, "dealt": pa.array(np.zeros(200, bool)), "single": flags, "start": anchors * 0, "excerpt": pa.array(excerpts, pa.binary())}
    batches = pa.table(columns).to_batches()
    found = pa.Table.from_batches(operator._compared(100, 1000)(iter(batches)))
    assert sorted(found["id"].to_pylist()) == list(range(200))
    assert sum(sizes) == 20_000 and max(sizes) <= 1000


def test_null_and_repeated_ids(spark):
    a, b = ("".join(random.Random(k).choices("abcdef ", k=300)) for k in (1, 2))
    check(spark, [(None, a), (None, b), (7, a), (7, b + "x"), (7, b + "x"), (8, None), (9, "")], 200)


def test_longest_matches():
    rnd = random.Random(1)
    texts = [bytes(rnd.choices(b"ab", k=rnd.randrange(1, 30))) for _ in range(12)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
    suffixes = [b"".join(texts)[k:e] for k, e in enumerate(ends)]
    above, below = longest_matches(data, ends)

    def common(a, b):
        return next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))

    for k, s in enumerate(suffixes):
        assert max(above[k], below[k], k) - k == max(common(s, t) for j, t in enumerate(suffixes) if j != k)


def test_no_documents(spark):
    assert remove_repeated_passages(rows.documents(spark, rows.invented(1)).limit(0)).count() == 0
