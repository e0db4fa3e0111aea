"""Chart and selector data: each report reshaped for one page of the district dashboard.

Every view covers all schools (and seasons, subjects, grades) unless slicing values are
given, so one job serves every school. Pivots use fixed value lists, so a missing
quartile or season is a NULL column rather than a missing one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import text_or_na
from cohortlens.operators.reports import TIERED, TYPICAL_ONLY


def sliced(df: DataFrame, **values) -> DataFrame:
    """Filter on each given column value (exact match); None means every value."""
    conditions = [F.col(name) == value for name, value in values.items() if value is not None]
    return df.where(reduce(lambda a, b: a & b, conditions)) if conditions else df


def stack_total(a: Column, b: Column) -> Column:
    """Sum of the non-NULL ones of two shares; NULL when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
    )


def _pick(value: str, column: str, key: str = "growth", measure: str = "total") -> Column:
    return F.max(F.when(F.col(key) == value, F.col(measure))).alias(column)


def growth_summary(attainment_overall: DataFrame, school: str | None = None) -> DataFrame:
    """Typical-only and tiered rates per (school, subject), with the share meeting either goal."""
    wide = sliced(attainment_overall, school=school).groupBy("school", "subject").agg(
        _pick(TYPICAL_ONLY, "typical"), _pick(TIERED, "tiered")
    )
    return wide.select("school", "subject", "typical", "tiered", stack_total(F.col("typical"), F.col("tiered")).alias("stack_total"))


def exit_summary(exit_status: DataFrame, school: str | None = None) -> DataFrame:
    """Top-quartile (college ready) and third-quartile shares of each school's exit grade."""
    wide = sliced(exit_status, school=school).groupBy("school", "subject").agg(
        F.max("grade").alias("grade"),
        F.max(F.when(F.col("quartile") == 4, F.col("percent"))).alias("college_ready"),
        F.max(F.when(F.col("quartile") == 3, F.col("percent"))).alias("third_quartile"),
    )
    return wide.select(
        "school",
        "subject",
        "grade",
        "college_ready",
        "third_quartile",
        stack_total(F.col("college_ready"), F.col("third_quartile")).alias("stack_total"),
    )


def exit_grades(exit_status: DataFrame, school: str | None = None) -> DataFrame:
    """Distinct exit grades per school, ordered by school then grade."""
    return sliced(exit_status, school=school).select("school", "grade").distinct().orderBy("school", "grade")


def grade_summary(
    attainment_by_grade: DataFrame, school: str | None = None, growth_season: str | None = None
) -> DataFrame:
    """Typical-only and tiered rates per cohort with a 'Reading<br>3' category label."""
    keys = ("school", "growth_season", "subject", "grade")
    wide = sliced(attainment_by_grade, school=school, growth_season=growth_season).groupBy(*keys).agg(
        _pick(TYPICAL_ONLY, "typical"), _pick(TIERED, "tiered")
    )
    category = F.concat(text_or_na(F.col("subject")), F.lit("<br>"), F.col("grade").cast("string"))
    return wide.select(
        *keys,
        category.alias("category"),
        "typical",
        "tiered",
        stack_total(F.col("typical"), F.col("tiered")).alias("stack_total"),
    )


def quartile_summary(
    attainment_by_quartile: DataFrame,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
) -> DataFrame:
    """Typical-goal rate per grade, one column per starting quartile (NULL quartile not shown)."""
    keys = ("school", "subject", "growth_season", "grade")
    names = ("bottom", "second", "third", "top")
    df = sliced(attainment_by_quartile, school=school, subject=subject, growth_season=growth_season)
    wide = df.groupBy(*keys).agg(
        *[F.max(F.when(F.col("start_q") == q, F.col("value"))).alias(name) for q, name in enumerate(names, 1)]
    )
    label = F.concat(F.lit("Grade "), F.col("grade").cast("string"))
    return wide.select(*keys, label.alias("label"), *names)


def shift_summary(
    quartile_shift: DataFrame,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
) -> DataFrame:
    """Quartile shift columns renamed for the chart, each slice ordered by grade then display."""
    df = sliced(quartile_shift, school=school, subject=subject, growth_season=growth_season)
    return df.select(
        "school",
        "subject",
        "growth_season",
        "grade",
        "display",
        F.col("q1").alias("bottom"),
        F.col("q2").alias("second"),
        F.col("q4").alias("top"),
        F.col("q3").alias("third"),
    ).orderBy("school", "subject", "growth_season", "grade", "display")


def transition_edges(
    quartile_transitions: DataFrame,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
    grade: int | None = None,
) -> DataFrame:
    """Weighted edges 'Q3 Start' -> 'Q4 End' per slice, ordered by source then target descending."""
    df = sliced(quartile_transitions, school=school, subject=subject, growth_season=growth_season, grade=grade)
    return df.select(
        "school",
        "subject",
        "growth_season",
        "grade",
        F.col("start_q").alias("source"),
        F.col("end_q").alias("target"),
        F.col("total").alias("weight"),
    ).orderBy("school", "subject", "growth_season", "grade", F.desc("source"), F.desc("target"))


def school_growth(student_growth: DataFrame, school: str | None = None) -> DataFrame:
    """One school's gated growth rows (or every school's), columns unchanged."""
    return sliced(student_growth, school=school)


def school_list(growth_cells: DataFrame) -> DataFrame:
    """Schools with growth results, ascending by exact text."""
    return growth_cells.where(F.col("school").isNotNull()).select("school").distinct().orderBy("school")


def subject_list(growth_cells: DataFrame, school: str | None = None) -> DataFrame:
    """(school, subject) pairs with growth results, NULL subjects left out."""
    df = sliced(growth_cells, school=school).where(F.col("subject").isNotNull())
    return df.select("school", "subject").distinct().orderBy("school", "subject")


def growth_season_list(growth_cells: DataFrame, school: str | None = None) -> DataFrame:
    """Growth seasons per school, 'Spring-to-Spring' before 'Fall-to-Spring'."""
    df = sliced(growth_cells, school=school).select("school", "growth_season").distinct()
    return df.orderBy(F.asc("school"), F.desc("growth_season"))


def test_season_list(status_cells: DataFrame) -> DataFrame:
    """Seasons present after the status gate, descending by text."""
    return status_cells.select("season").distinct().orderBy(F.desc("season"))


def transition_grades(
    quartile_transitions: DataFrame,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
) -> DataFrame:
    """Grades that passed the transition gate, per slice, ascending."""
    df = sliced(quartile_transitions, school=school, subject=subject, growth_season=growth_season)
    keys = ("school", "subject", "growth_season", "grade")
    return df.select(*keys).distinct().orderBy(*keys)
