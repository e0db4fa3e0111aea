"""School effects, growth percentiles and protected counts against plain computations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.effects import fit_variances, school_effects
from cohortlens.operators.percentiles import percentile_lines, quantile_line, with_growth_percentile
from cohortlens.operators.protection import protected_growth
from cohortlens.plans import queries as q


def log_likelihood(groups: list[np.ndarray], mean: float, between: float, within: float) -> float:
    out = 0.0
    for gains in groups:
        spread = between + within * np.eye(len(gains))
        rest = gains - mean
        out -= (np.linalg.slogdet(spread)[1] + rest @ np.linalg.solve(spread, rest)) / 2
    return out


def fitted(groups: list[np.ndarray]) -> tuple[float, float, float]:
    means = np.array([g.mean() for g in groups])
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    return fit_variances(np.array([len(g) for g in groups]), np.ones(len(groups)), means, means**2, within)


@pytest.mark.parametrize("between", [0.0, 0.5, 30.0])
def test_variances_are_the_most_likely_ones(between):
    rnd = np.random.default_rng(3)
    groups = [5 + rnd.normal(0, between**0.5) + rnd.normal(0, 4, size) for size in rnd.integers(1, 30, 40)]
    mean, t, s = fitted(groups)
    best = log_likelihood(groups, mean, t, s)
    for a in (-0.05, 0, 0.05):
        for b in (0.8, 1, 1.25):
            for c in (0.9, 1, 1.1):
                assert log_likelihood(groups, mean + a, t * b + 0.01 * (b > 1), s * c) <= best + 1e-6


def growth_table(spark, rows):
    """Growth rows of fifth graders, whose main season is fall to spring."""
    rows = [(subject, {"district": d, "school": s}, 5, "Fall-to-Spring", growth, goal) for subject, d, s, growth, goal in rows]
    return spark.createDataFrame(rows, "subject string, school struct<district: string, school: string>, grade int, growth_season string, growth int, typical_goal double")


def test_small_schools_are_drawn_to_the_mean(spark):
    rnd = random.Random(6)
    true = {f"s{k}": rnd.gauss(0, 3) for k in range(40)}
    sizes = {s: rnd.choice([3, 15, 20, 200]) for s in true}
    rows = [(None if k % 2 else "Reading", "d", s, round(8 + effect + rnd.gauss(0, 8)), 7.5) for s, effect in true.items() for k in range(2 * sizes[s])]
    found = school_effects(growth_table(spark, [*rows, ("Reading", "d", "s1", None, 7.5)])).collect()
    assert {(r.subject, r.school) for r in found} == {(u, s) for u in (None, "Reading") for s in true if sizes[s] >= 15}
    spread = np.mean([m.mean_gain for m in found])
    for r in found:
        assert abs(r.effect) <= abs(r.mean_gain - spread) + 0.5
        assert abs(r.effect - (true[r.school])) < 4.5 * r.effect_sd + 1
    assert max(r.effect_sd for r in found if r.n == 200) < min(r.effect_sd for r in found if r.n == 15)


def test_schools_that_differ_by_chance_only_have_no_effect(spark):
    rows = [("Science", "d", f"s{k % 5}", k // 5 % 7, 3.0) for k in range(5 * 35)]
    assert {(r.effect, r.effect_sd) for r in school_effects(growth_table(spark, rows)).collect()} == {(0.0, 0.0)}


def missed(start, end, n, share, intercept, slope):
    over = end - (intercept + slope * start)
    return float((n * np.where(over >= 0, share * over, (share - 1) * over)).sum())


def test_quantile_lines_miss_as_little_as_any_through_two_scores():
    rnd = np.random.default_rng(4)
    for size in (1, 2, 5, 30):
        start, end = rnd.integers(150, 250, size).astype(float), rnd.integers(150, 250, size).astype(float)
        n = rnd.integers(1, 5, size).astype(float)
        for share in (0.01, 0.3, 0.5, 0.97):
            intercept, slope, miss = quantile_line(start, end, n, share)
            lines = [(e, 0.0) for e in end]
            for i, j in combinations(range(size), 2):
                if start[i] != start[j]:
                    b = (end[j] - end[i]) / (start[j] - start[i])
                    lines.append((end[i] - b * start[i], b))
            assert miss == pytest.approx(missed(start, end, n, share, intercept, slope), abs=1e-6)
            assert miss <= min(missed(start, end, n, share, *line) for line in lines) * 1.0001 + 1e-4


def test_growth_percentiles(spark, small_dir):
    growth = q.student_growth(spark, small_dir).where("grade in (2, 5)").cache()
    lines = percentile_lines(growth).cache()
    ranked = with_growth_percentile(growth, lines).cache()
    assert ranked.count() == growth.count()
    known = ranked.where("start_rit is not null and end_rit is not null")
    assert known.where("growth_percentile is null").count() == 0
    assert ranked.where("end_rit is null and growth_percentile is not null").count() == 0
    # Students take the percentile of their pair of scores; lines aren't compared for each of them.
    assert "lambda" not in with_growth_percentile(growth, lines)._jdf.queryExecution().toString()
    by_cohort = lines.groupBy("subject", "grade", "growth_season").agg(F.count("*").alias("p"), F.min("n").alias("n")).collect()
    assert by_cohort and all(r.p == 99 for r in by_cohort)
    assert sum(r.n for r in by_cohort) == known.count()
    # About as many students rank in each quarter.
    shares = [r["count"] for r in known.groupBy(F.floor(F.col("growth_percentile") / 25)).count().collect()]
    assert max(shares) < 1.3 * min(shares)


def derivable(rows: dict, subject: str) -> set:
    """Keys of hidden rows whose count follows from the shown ones, by the rank of the equations."""
    own = {k[1:]: v for k, v in rows.items() if k[0] == subject}
    hidden = [k for k, v in own.items() if v is None]
    equations = defaultdict(dict)
    for school, grade in own:
        sign = -1 if grade is None else 1
        equations["school", school][school, grade] = sign
        equations["grade", grade][school, grade] = -1 if school is None else 1
    matrix = np.array([[e.get(k, 0) for k in hidden] for e in equations.values()], float)
    rank = np.linalg.matrix_rank(matrix) if hidden else 0
    return {k for i, k in enumerate(hidden) if np.linalg.matrix_rank(np.delete(matrix, i, 1)) < rank}


def test_hidden_counts_cannot_be_worked_out(spark):
    rnd = random.Random(8)
    cells = []
    for t in range(60):
        for s in range(rnd.choice([1, 2, 3, 6])):
            for g in range(rnd.choice([1, 2, 4])):
                n = rnd.choice([3, 14, 15, 16, 40, 90] if t % 3 else [15, 20, 30, 40, 50, 60, 3])
                if rnd.random() < 0.85:
                    cells.append((f"t{t}", f"s{s}", g, "Spring-to-Spring" if g in (3, 4) else "Fall-to-Spring", n, n // 3))
    table = spark.createDataFrame(cells, "subject string, school string, grade int, growth_season string, rows long, tiered_ones long")
    found = {(r.subject, r.school, r.grade): (r.n, r.met) for r in protected_growth(table).collect()}
    true: dict = defaultdict(int)
    for t, s, g, _, n, _ in cells:
        for key in ((t, s, g), (t, s, None), (t, None, g), (t, None, None)):
            true[key] += n
    assert set(found) == set(true)
    assert all(n is None or n == true[k] for k, (n, _) in found.items())
    assert all((n is None) == (met is None) for n, met in found.values())
    shown = {k: n for k, (n, _) in found.items()}
    assert all(n >= 15 for n in shown.values() if n is not None)
    for subject in {k[0] for k in true}:
        assert all(true[subject, *k] >= 15 for k in derivable(shown, subject))
        for key in [k for k, n in shown.items() if k[0] == subject and n is None and true[k] >= 15]:
            more = derivable(shown | {key: true[key]}, subject)
            assert any(true[subject, *k] < 15 for k in more), (subject, key)


def test_queries_on_the_district_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        effects = q.school_effects(spark, folder).collect()
        assert effects and len({(r.district, r.school, r.subject) for r in effects}) == len(effects)
        counts = q.protected_growth_report(spark, folder)
        assert counts.columns == ["subject", "school", "grade", "n", "met"]
        assert counts.where("n < 15").count() == 0 < counts.count()
