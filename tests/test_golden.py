"""The golden export: 23 invented rows whose every result was worked out by hand."""

from __future__ import annotations

import pytest

import golden
from cohortlens.operators import exports, reports


@pytest.fixture(scope="module")
def golden_district(spark):
    return golden.district(spark, golden.export_rows(golden.GOLDEN))


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_row_counts(golden_district):
    assert golden_district.season_scores.count() == 52
    assert golden_district.test_status.count() == 40
    assert exports.test_export(golden_district.test_status).count() == 40


def test_student_growth_values(golden_district):
    growth = golden_district.student_growth
    assert growth.count() == 20
    got = set(
        rows_of(
            growth,
            "school",
            "growth_season",
            "start_rit",
            "start_q",
            "end_rit",
            "end_q",
            "typical_goal",
            "multiplier",
            "tiered_goal",
            "growth",
            "met_typical",
            "met_tiered",
            "typ_not_tiered",
            "n_tested",
        )
    )
    assert got == {
        ("North", "Fall-to-Spring", 170, 3, 190, 4, 10.0, 1.25, 13, 20, 1, 1, 0, 20),
        ("North", "Fall-to-Spring", 159, 2, 170, 2, 10.0, 1.5, 15, 11, 1, 0, 1, 20),
        ("North", "Fall-to-Spring", 176, 3, 180, 3, 10.0, 1.25, 13, 4, 0, 0, 0, 20),
        ("South", "Fall-to-Spring", 150, 1, 150, 1, 11.0, 1.75, 20, 0, 0, 0, 0, 20),
    }


def test_exit_status(golden_district):
    got = rows_of(reports.exit_status(golden_district.status_cells), "school", "grade", "quartile", "n", "total", "percent", "label_loc", "label")
    assert got == [
        ("North", 2, 3, 5, 16, 0.3125, 0.15625, "31%"),
        ("North", 2, 4, 6, 16, 0.375, 0.5, "38%"),
    ]


def test_attainment_overall_and_by_grade(golden_district):
    expected = [
        ("North", 16, "Tiered", 0.375, "38 %", 0.1875),
        ("North", 16, "Typ_not", 0.3125, "31 %", 0.53125),
    ]
    columns = ("school", "n", "growth", "total", "total_label", "label_loc")
    assert rows_of(reports.attainment_overall(golden_district.growth_cells), *columns) == expected
    assert rows_of(reports.attainment_by_grade(golden_district.growth_cells), *columns) == expected


def test_attainment_by_quartile(golden_district):
    got = rows_of(reports.attainment_by_quartile(golden_district.growth_cells), "school", "start_q", "n", "value", "label")
    assert got == [("North", 2, 16, 1.0, "100%"), ("North", 3, 16, 6 / 11, "55%")]


def test_quartile_shift(golden_district):
    got = rows_of(reports.quartile_shift(golden_district.growth_cells), "school", "display", "q1", "q2", "q3", "q4")
    assert got == [
        ("North", "Grade 2<br>Fall", None, -0.3125, 0.6875, None),
        ("North", "Grade 2<br>Spring", None, -0.3125, 0.3125, 0.375),
        ("South", "Grade 2<br>Fall", -1.0, None, None, None),
        ("South", "Grade 2<br>Spring", -1.0, None, None, None),
    ]


def test_quartile_transitions_in_order(golden_district):
    got = [
        (r["school"], r["start_q"], r["end_q"], r["total"], r["cumtotal"])
        for r in reports.quartile_transitions(golden_district.growth_cells).collect()
    ]
    assert got == [
        ("North", "Q3 Start", "Q4 End", 6, 16),
        ("North", "Q3 Start", "Q3 End", 5, 16),
        ("North", "Q2 Start", "Q2 End", 5, 16),
    ]


def test_student_summary(golden_district):
    summary = exports.student_summary(golden_district.dated_test_status)
    assert summary.count() == 20
    assert summary.where("ps_rit IS NOT NULL OR ps_npr IS NOT NULL").count() == 0
