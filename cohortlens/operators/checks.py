"""Data-quality reports: what scoring drops, what it cannot score, and which records multiply.

These explain the numbers in the reports: a missing percentile blanks a school's rate,
a repeated record multiplies its growth rows, a student in two consecutive grades pairs
with the other record. Each is a grouped aggregation over the export or the score tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.functions.columns import grade_is_readable, parse_grade
from cohortlens.operators.cells import COHORT
from cohortlens.operators.gate import null_safe_join
from cohortlens.operators.scores import GROWTH_GATE, STATUS_GATE, growth_starts, kept_tests
from cohortlens.sources.norms import Norms



def _record():
    """A student record's key: subject, school and student id, as exported."""
    return (
        F.col("Discipline").alias("subject"),
        F.col("SchoolName").alias("school"),
        F.col("StudentID").alias("student_id"),
    )


def filter_reason(policy: Policy = DEFAULT_POLICY):
    """The first rule of season scoring that drops an export row, or 'kept'."""
    right_type = F.coalesce(F.col("TestType") == policy.test_type, F.lit(False))
    readable = F.coalesce(grade_is_readable(F.col("Grade")), F.lit(False))
    grade = parse_grade(F.col("Grade"))
    return (
        F.when(~right_type, F.lit("test_type"))
        .when(~readable, F.lit("grade_unreadable"))
        .when(grade.isNull() | (grade > policy.max_grade), F.lit(f"grade_above_{policy.max_grade}"))
        .when(F.col("TestRITScore").isNull(), F.lit("no_spring_score"))
        .otherwise(F.lit("kept"))
    )


def export_filter_audit(export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Export rows per (school, reason they are dropped or 'kept'); the rows sum to the export."""
    return (
        export.select(F.col("SchoolName").alias("school"), filter_reason(policy).alias("reason"))
        .groupBy("school", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def missing_norm_report(season_scores: DataFrame) -> DataFrame:
    """Season-score groups with at least one score that found no national percentile."""
    missing = F.col("npr").isNull()
    return (
        season_scores.groupBy("subject", "grade", "season", "prior_spring")
        .agg(
            F.count(F.when(missing, 1)).alias("missing"),
            F.count(F.lit(1)).alias("scored"),
            F.min(F.when(missing, F.col("rit"))).alias("min_rit"),
            F.max(F.when(missing, F.col("rit"))).alias("max_rit"),
        )
        .where(F.col("missing") > 0)
    )


def repeated_record_check(export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Students with two or more kept rows for one subject and school, and the growth rows they give."""
    return (
        kept_tests(export, policy)
        .groupBy(*_record())
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("TestID").alias("distinct_tests"))
        .where(F.col("records") >= 2)
        .withColumn("growth_rows", F.col("records") * F.col("records"))
    )


def grade_conflict_check(export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Students with kept rows in two consecutive grades of one school and subject.

    Rows are first counted per (student record, grade), so a hot key shrinks to one row per
    grade before the window that looks at the next grade.
    """
    per_grade = kept_tests(export, policy).groupBy(*_record(), "grade").agg(F.count(F.lit(1)).alias("rows"))
    nxt = Window.partitionBy("subject", "school", "student_id").orderBy("grade")
    paired = per_grade.select(
        "subject",
        "school",
        "student_id",
        F.col("grade").alias("lower_grade"),
        F.col("rows").alias("lower_rows"),
        F.lead("grade").over(nxt).alias("_upper"),
        F.lead("rows").over(nxt).alias("upper_rows"),
    )
    return paired.where(F.col("_upper") == F.col("lower_grade") + 1).drop("_upper")


def multi_school_students(export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Students tested in two or more schools in one subject."""
    return (
        kept_tests(export, policy)
        .where(F.col("StudentID").isNotNull())
        .groupBy(F.col("StudentID").alias("student_id"), F.col("Discipline").alias("subject"))
        .agg(F.countDistinct("SchoolName").alias("schools"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("schools") >= 2)
    )


def suppression_report(status_cells: DataFrame, growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every size-gate group of the status and growth tables, its size and whether it passed.

    Reads the ungated cells (status cells with ``n``, growth cells with ``rows``), whose
    counts sum to the gate groups' sizes.
    """
    status = status_cells.groupBy(*STATUS_GATE).agg(F.sum("n").alias("n")).select(
        F.lit("status").alias("stage"), "grade", "subject", F.col("season").alias("period"), "n"
    )
    growth = growth_cells.groupBy(*GROWTH_GATE).agg(F.sum("rows").alias("n")).select(
        F.lit("growth").alias("stage"), "grade", "subject", F.col("growth_season").alias("period"), "n"
    )
    return status.unionByName(growth).withColumn("passed", F.col("n") >= policy.min_n)


def growth_pairing_check(growth_cells: DataFrame, season_scores: DataFrame, norms: Norms) -> DataFrame:
    """Growth rows per reported cohort against its start scores; extra_rows > 0 flags multiplied records."""
    rows = growth_cells.groupBy(*COHORT).agg(F.sum("rows").alias("rows"))
    starts = growth_starts(season_scores, norms).groupBy(*COHORT).agg(F.count(F.lit(1)).alias("starts"))
    joined = null_safe_join(rows, starts, COHORT, "left")
    return joined.select(*COHORT, "rows", "starts", (F.col("rows") - F.col("starts")).alias("extra_rows"))
