"""Rows of the chart and selector views come in display order, and only for the values given."""

from __future__ import annotations

import pytest

from cohortlens.plans import queries as q

#: Each view with its sort columns; those with a minus come from high to low.
ORDERS = {
    "shift_summary": ("school", "subject", "growth_season", "grade", "display"),
    "transition_edges": ("school", "subject", "growth_season", "grade", "-source", "-target"),
    "exit_grades": ("school", "grade"),
    "school_list": ("school",),
    "subject_list": ("school", "subject"),
    "growth_season_list": ("school", "-growth_season"),
    "test_season_list": ("-season",),
    "transition_grades": ("school", "subject", "growth_season", "grade"),
    "multiplier_matrix": ("starting_quartile",),
}
SLICED = {
    "grade_summary": ("school", "growth_season"),
    "quartile_summary": ("school", "subject", "growth_season"),
    "shift_summary": ("school", "subject", "growth_season"),
    "transition_edges": ("school", "subject", "growth_season", "grade"),
    "transition_grades": ("school", "subject", "growth_season"),
    "subject_list": ("school",),
    "growth_season_list": ("school",),
}


@pytest.mark.parametrize("name", ORDERS)
def test_rows_come_in_display_order(spark, small_dir, name):
    rows = [r.asDict() for r in getattr(q, name)(spark, small_dir).collect()]
    expected = rows
    for column in reversed(ORDERS[name]):
        key = column.lstrip("-")
        # Nulls are the lowest values, so they come first, or last from high to low.
        expected = sorted(expected, key=lambda r: (r[key] is not None, r[key]), reverse=column[0] == "-")
    assert rows and rows == expected


@pytest.mark.parametrize("name", SLICED)
def test_values_choose_the_rows(spark, small_dir, name):
    every = getattr(q, name)(spark, small_dir).collect()
    chosen = {column: every[len(every) // 2][column] for column in SLICED[name]}
    expected = [r for r in every if all(r[c] == v for c, v in chosen.items())]
    assert getattr(q, name)(spark, small_dir, **chosen).collect() == expected
