"""Rules that are easy to get wrong: NULL handling, gate order, repeated records, rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from cohortlens.functions.columns import half_even_percent, parse_grade, percent_text, quartile
from cohortlens.operators import exports, reports
from cohortlens.operators.scores import SCORE_COLUMNS
from cohortlens.plans import queries as q
from cohortlens.sources.norms import InvalidLookupError, Norms

T1, T2, T3, T4 = golden.GOLDEN[:4]


def build(spark, templates, norms=None, edit=None):
    rows = golden.export_rows(templates)
    if edit:
        edit(rows)
    return golden.district(spark, rows, norms)


def test_one_missing_percentile_blanks_the_rate(spark):
    def off_the_scale(rows):
        rows[0]["TestRITScore"] = 350

    d = build(spark, golden.GOLDEN, edit=off_the_scale)
    overall = reports.attainment_overall(d.growth_cells).collect()
    assert {r["n"] for r in overall} == {16}
    assert all(r["total"] is None and r["total_label"] is None and r["label_loc"] is None for r in overall)
    skip = {r["growth"]: r["total"] for r in reports.attainment_overall(d.growth_cells, skip_missing=True).collect()}
    assert skip == {"Tiered": 5 / 15, "Typ_not": 5 / 15}
    exit_rows = reports.exit_status(d.status_cells).collect()
    assert {r["total"] for r in exit_rows} == {16}
    transitions = reports.quartile_transitions(d.growth_cells).where(F.col("start_q") == "QNA Start").collect()
    assert [(r["end_q"], r["rank"]) for r in transitions] == [("QNA End", None)]


def test_missing_multiplier_keeps_false_and_null_apart(spark):
    without = golden.multipliers(spark).where(~((F.col("Grade") == 2) & (F.col("Start_Q") == 3)))
    d = build(spark, golden.GOLDEN, norms=golden.invented_norms(spark, without))
    got = {
        (r["start_rit"], r["met_tiered"], r["typ_not_tiered"])
        for r in d.student_growth.where(F.col("start_q") == 3).collect()
    }
    assert got == {(170, None, None), (176, None, 0)}


def test_null_student_id_finds_its_spring_score(spark):
    def no_id(rows):
        rows[0]["StudentID"] = None

    d = build(spark, golden.GOLDEN, edit=no_id)
    lone = d.student_growth.where(F.col("student_id").isNull()).collect()
    assert [(r["start_rit"], r["end_rit"]) for r in lone] == [(170, 190)]


def test_repeated_record_multiplies_growth_but_not_the_summary(spark):
    def repeat(rows):
        rows.append(dict(rows[0]))

    d = build(spark, golden.GOLDEN, edit=repeat)
    assert d.student_growth.count() == 23
    assert d.student_growth.where(F.col("student_id") == "0001").count() == 4
    assert d.student_growth_own_record.count() == 21
    assert exports.student_summary(d.dated_test_status).where(F.col("student_id") == "0001").count() == 1


def test_consecutive_grades_cross_match_prior_springs(spark):
    rows = golden.export_rows([(1, "North", "2", 190, 20, None, 14, golden.GOAL), (1, "North", "3", 200, 10, None, 12, golden.GOAL)])
    rows[1]["StudentID"] = rows[0]["StudentID"]
    d = golden.district(spark, rows, golden.invented_norms(spark))
    pairs = d.growth_rows.where(F.col("grade") == 2).select("growth_season", "start_rit", "end_rit").collect()
    # The grade 2 record's start scores pair with its own spring (190) and the grade 3
    # record's prior spring (200 - 12 = 188, last year grade 2).
    assert sorted(tuple(r) for r in pairs) == [
        ("Fall-to-Spring", 170, 188),
        ("Fall-to-Spring", 170, 190),
        ("Spring-to-Spring", 176, 188),
        ("Spring-to-Spring", 176, 190),
    ]


def test_repeated_lookup_key_is_refused(spark):
    doubled = golden.multipliers(spark).unionByName(golden.multipliers(spark).limit(1))
    with pytest.raises(InvalidLookupError):
        Norms.from_frames(golden.status_norms(spark), golden.growth_norms(spark), doubled)


def test_district_gate_before_school_reports(spark):
    d = build(spark, [(8, "East", "2", 190, 20, None, None, golden.GOAL), (8, "West", "2", 180, 10, None, None, golden.GOAL)])
    assert d.student_growth.count() == 16
    assert reports.attainment_overall(d.growth_cells).count() == 0
    assert reports.attainment_by_grade(d.growth_cells).count() == 0
    assert reports.attainment_by_quartile(d.growth_cells).count() == 0
    assert reports.quartile_transitions(d.growth_cells).count() == 0
    shift = reports.quartile_shift(d.growth_cells)
    assert {r["school"] for r in shift.collect()} == {"East", "West"}
    assert reports.quartile_shift(d.growth_cells, gated=True).count() == 0


def test_small_top_grade_gives_way_to_lower_grade(spark):
    # Grade 8 at score 150 is in the first quartile; grade 7 at 300 in the top one.
    d = build(spark, [(15, "North", "8", 150, None, None, None, golden.GOAL), (15, "North", "7", 300, None, None, None, golden.GOAL)])
    assert {r["grade"] for r in reports.exit_status(d.status_cells).collect()} == {7}


def test_quartile_edges(spark):
    df = spark.createDataFrame([(n,) for n in (1, 25, 26, 50, 51, 75, 76, 99, None)], "npr int")
    assert [r[0] for r in df.select(quartile(F.col("npr"))).collect()] == [1, 1, 2, 2, 3, 3, 4, 4, None]


def test_tiered_goal_in_doubles_and_negative_goals(spark):
    d = build(spark, [(15, "North", "2", 190, 20, None, None, golden.GOAL)])
    pairs = spark.createDataFrame(
        [("Mathematics", "North", 2, "1", "Fall-to-Spring", 170, 167, 2, 50.0, "Fall", None),
         ("Mathematics", "North", 2, "2", "Fall-to-Spring", 170, 167, 2, -2.0, "Fall", None)],
        "subject string, school string, grade int, student_id string, growth_season string, start_rit int, "
        "end_rit int, start_q int, typical_goal double, start_season string, end_npr int",
    )
    from cohortlens.operators.scores import score_growth

    mult = spark.createDataFrame([(2, 2, 1.1), (2, 2, 2.0)], "Grade int, Start_Q int, multiplier double")
    first = score_growth(pairs.where("student_id = '1'"), golden.invented_norms(spark, mult.limit(1))).collect()[0]
    assert first["tiered_goal"] == 56
    second_norms = golden.invented_norms(spark, mult.where("multiplier = 2.0"))
    second = score_growth(pairs.where("student_id = '2'"), second_norms).collect()[0]
    assert (second["tiered_goal"], second["growth"], second["met_tiered"], second["met_typical"]) == (-4, -3, 1, 0)
    assert d.student_growth.count() == 15


def test_empty_export_gives_empty_tables_with_schema(spark):
    d = golden.district(spark, [], golden.invented_norms(spark))
    assert d.season_scores.columns == list(SCORE_COLUMNS)
    assert d.season_scores.count() == 0
    assert reports.quartile_shift(d.growth_cells).count() == 0
    assert reports.exit_status(d.status_cells).count() == 0


def test_half_even_percent_labels(spark):
    df = spark.createDataFrame([(2, 16), (2, 20), (7, 40), (1, 8)], "k long, n long")
    got = df.select(half_even_percent(F.col("k"), F.col("n")).alias("p"), percent_text(F.col("k"), F.col("n"), " ").alias("t")).collect()
    assert [(r["p"], r["t"]) for r in got] == [(12, "12 %"), (10, "10 %"), (18, "18 %"), (12, "12 %")]


def test_prior_spring_uses_last_years_norms_and_this_years_multiplier(spark):
    d = build(spark, [(15, "North", "4", 200, None, None, 10, golden.GOAL)])
    row = d.student_growth.collect()[0]
    # Start 190 in grade 3 spring: centre 184, NPR 62, quartile 3; goal 6 - 1 + 2 = 7;
    # the multiplier is grade 4's for quartile 3.
    assert (row["grade"], row["start_rit"], row["start_q"], row["typical_goal"], row["multiplier"]) == (4, 190, 3, 7.0, 1.5)


def test_grade_text_rules(spark):
    df = spark.createDataFrame([(g,) for g in ("K", "03", " 4", "8 ", "k", "PK", "5.0", "Grade 6", "", None, "12")], "g string")
    assert [r[0] for r in df.select(parse_grade(F.col("g"))).collect()] == [0, 3, 4, 8, None, None, None, None, None, None, 12]


def test_percentiles_follow_the_supplied_norms(spark):
    other = golden.status_norms(spark).withColumn("NPR", F.lit(10))
    norms = Norms.from_frames(other, golden.growth_norms(spark), golden.multipliers(spark))
    d = build(spark, golden.GOLDEN, norms=norms)
    assert {r["npr"] for r in d.season_scores.select("npr").distinct().collect()} == {10}


def test_spring_goals_are_whole_numbers(spark, small_dir):
    types = dict(q.next_spring_goals(spark, small_dir).dtypes)
    assert {types[c] for c in ("tiered_goal", "typical_target", "tiered_target")} == {"bigint"}
