"""Properties that must hold whatever the data: partitioning does not matter, counts add up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import golden
import support
from cohortlens.operators import reports
from cohortlens.plans import queries as q
from cohortlens.plans.district import District


def test_results_ignore_partitioning_and_row_order(spark, small_dir):
    norms = q.load_norms(spark, small_dir)
    export = spark.read.parquet(os.path.join(small_dir, "assessment_export.parquet"))
    shuffled = export.repartition(5, F.rand(7)).sortWithinPartitions(F.rand(3))
    one = reports.attainment_by_quartile(District(export, norms).growth_cells)
    two = reports.attainment_by_quartile(District(shuffled, norms).growth_cells)
    assert support.normalise(tuple(r) for r in one.collect()) == support.normalise(tuple(r) for r in two.collect())


def test_transition_counts_add_up_to_cohort_size(spark, small_dir):
    district = q.load_district(spark, small_dir)
    keys = ["school", "subject", "grade", "growth_season"]
    transitions = reports.quartile_transitions(district.growth_cells).groupBy(*keys).agg(F.sum("total").alias("t"))
    by_grade = reports.attainment_by_grade(district.growth_cells).where(F.col("growth") == "Tiered")
    joined = by_grade.join(transitions, keys, "full")
    assert joined.where(F.col("t").isNull() | F.col("n").isNull() | (F.col("t") != F.col("n"))).count() == 0


def test_quartile_shares_sum_to_one_without_missing_percentiles(spark):
    district = golden.district(spark, golden.export_rows(golden.GOLDEN))
    for row in reports.quartile_shift(district.growth_cells).collect():
        assert abs(sum(abs(row[f"q{k}"] or 0.0) for k in (1, 2, 3, 4)) - 1.0) < 1e-12


def test_pairing_forms_agree_when_records_are_unique(spark):
    district = golden.district(spark, golden.export_rows(golden.GOLDEN))
    joined = support.normalise(tuple(r) for r in district.student_growth.collect())
    own = support.normalise(tuple(r) for r in district.student_growth_own_record.collect())
    assert joined == own


def test_growth_equals_observed_gain_for_unique_records(spark):
    rows = golden.export_rows(golden.GOLDEN)
    district = golden.district(spark, rows)
    gains = {r["StudentID"]: r["FallToSpringObservedGrowth"] for r in rows}
    for row in district.student_growth.where(F.col("growth_season") == "Fall-to-Spring").collect():
        assert row["growth"] == gains[row["student_id"]]


def _grade_rule(text):
    """The grade rule stated plainly: 'K' is 0; digits only after trimming white space is that number."""
    if text is None:
        return None
    if text == "K":
        return 0
    trimmed = text.strip(" \t\n\x0b\f\r")
    if trimmed and all(ch in "0123456789" for ch in trimmed):
        value = int(trimmed)
        return value if value < 2**31 else None
    return None


def test_grade_parsing_matches_the_rule_on_random_text(spark):
    import random

    from cohortlens.functions.columns import parse_grade

    rng = random.Random(11)
    alphabet = ["0", "1", "3", "8", "9", "K", "k", " ", "\t", ".", "-", "+", "P", "G", "٣"]
    texts = [None, "", "K", "99999999999"] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5))) for _ in range(600)
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, g string")
    got = dict(df.select("i", parse_grade(F.col("g")).alias("p")).collect())
    assert got == {i: _grade_rule(t) for i, t in enumerate(texts)}


def test_half_even_percent_matches_exact_rounding(spark):
    import random
    from fractions import Fraction

    from cohortlens.functions.columns import half_even_percent

    rng = random.Random(5)
    pairs = [(k, n) for n in range(1, 200) for k in (0, n, rng.randint(0, n), rng.randint(0, n))]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = {(r["k"], r["n"]): r["p"] for r in df.select("k", "n", half_even_percent(F.col("k"), F.col("n")).alias("p")).collect()}
    assert got == {(k, n): round(Fraction(100 * k, n)) for k, n in pairs}


def test_views_for_one_slice_equal_the_all_school_view_filtered(spark, small_dir):
    from cohortlens.operators import views

    district = q.load_district(spark, small_dir)
    overall = reports.attainment_overall(district.growth_cells)
    transitions = reports.quartile_transitions(district.growth_cells)
    school = sorted(r["school"] for r in views.school_list(district.growth_cells).collect())[0]
    one = views.growth_summary(overall, school)
    every = views.growth_summary(overall).where(F.col("school") == school)
    assert support.normalise(tuple(r) for r in one.collect()) == support.normalise(tuple(r) for r in every.collect())
    edges = views.transition_edges(transitions, school=school)
    assert {r["school"] for r in edges.collect()} <= {school}
    assert edges.count() == views.transition_edges(transitions).where(F.col("school") == school).count()
    growth_rows = views.school_growth(district.student_growth, school)
    assert growth_rows.count() == district.student_growth.where(F.col("school") == school).count()
