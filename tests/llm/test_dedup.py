"""Exact and near duplicates against plain comparisons of all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
import rows
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.exact_dedup import exact_duplicates
from cohortlens.llm.near_dedup import fewest_matches, near_duplicates


def test_exact_duplicates(spark):
    docs = rows.invented()
    groups = defaultdict(list)
    for i, text in docs:
        groups[re.sub(f"[{rows.SPACE}]", "", text or "")].append((-len(text or ""), i))
    expected = {}
    for text, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            expected[i] = (keep, len(members), keep == i, hashlib.sha256(text.encode()).hexdigest())
    found = exact_duplicates(rows.documents(spark, docs))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    found = exact_duplicates(rows.documents(spark, [(None, "a b"), (5, "ab"), (5, "ab"), (None, "q")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("5", "None", 3, False), ("5", "None", 3, False), ("None", "None", 1, True), ("None", "None", 3, True),
    ]


def linked(docs, size: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs:
        words = rows.words_of(rows.lowered(text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, size):
    docs = rows.invented()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows.documents(spark, docs), words=size).collect()}
    assert found == linked(docs, size)


def test_near_duplicates_of_one_large_group(spark):
    base = rows.words_of(rows.invented(5, 7)[-1][1]) + [f"w{k}" for k in range(60)]
    docs = [(k, " ".join(base[: k % 9] + [f"new{k}"] + base[k % 9 + 1 + k % 4 :])) for k in range(150)]
    for members in (1 << 13, 40):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows.documents(spark, docs), words=2, members=members).collect()}
        assert found == linked(docs, 2)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    docs = [(None, "a b c"), (None, "a b c"), (9, "a b c"), (4, "A b c"), (9, "x y z"), (2, " "), (3, None)]
    found = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(rows.documents(spark, docs)).collect())
    assert found == [("2", "2", True), ("3", "3", True), ("4", "4", True), ("9", "4", False), ("9", "4", False), ("None", "None", True), ("None", "None", True)]


def test_fewest_matches_keep_pairs_that_reach_the_similarity():
    fewest = fewest_matches(0.8, miss=1e-9)
    assert list(fewest) == [32, 64, 96, 128]
    assert all(m / n < 0.8 for n, m in fewest.items())
    assert fewest[128] / 128 > fewest[32] / 32


def test_components_of_a_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(1, 20)]
    star = [(100, k) for k in range(101, 140)]
    found = components(spark.createDataFrame(path + star, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == {k: 1 for k in range(2, 21)} | {k: 100 for k in range(101, 140)}


def test_empty_tables(spark):
    none = rows.documents(spark, rows.invented(1)).where(F.lit(False))
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0
