"""Approximate statistics for very large exports: cut scores, distinct students, median gain.

All three are sketch aggregates (quantile summaries, HyperLogLog++) that merge partial
results, so a group with a third of the rows costs one sketch per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators.cells import COHORT, gate_cells
from cohortlens.operators.scores import GROWTH_GATE, STATUS_GATE, kept_tests

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def local_quartile_cuts(status_rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """District quartile cut scores per (subject, grade, season) of the gated status rows.

    The groups are the status gate groups, so gating is the n >= min_n filter on the result.
    """
    cuts = status_rows.groupBy(*STATUS_GATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rit", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_cuts"),
    )
    return cuts.where(F.col("n") >= policy.min_n).select(
        "subject",
        "grade",
        "season",
        "n",
        F.col("_cuts")[0].alias("p25"),
        F.col("_cuts")[1].alias("p50"),
        F.col("_cuts")[2].alias("p75"),
    )


def distinct_students_approx(export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated distinct students and exact kept rows per (school, subject)."""
    return kept_tests(export, policy).groupBy(
        F.col("SchoolName").alias("school"), F.col("Discipline").alias("subject")
    ).agg(
        F.approx_count_distinct("StudentID", DISTINCT_RSD).alias("students"),
        F.count(F.lit(1)).alias("rows"),
    )


def cohort_growth_summary(growth_rows: DataFrame) -> DataFrame:
    """Per cohort, before the gate: all rows, rows with a gain, approximate median gain and
    mean typical goal of the rows with a gain."""
    known = F.col("growth").isNotNull()
    return growth_rows.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count("growth").alias("n"),
        F.percentile_approx("growth", 0.5, QUANTILE_ACCURACY).alias("median_growth"),
        F.avg(F.when(known, F.col("typical_goal"))).alias("mean_typical_goal"),
    )


def growth_median_approx(
    cohort_summary: DataFrame, group_bound: int | None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Approximate median gain and mean typical goal per reported cohort, over rows with a gain.

    Reads :func:`cohort_growth_summary`; the district gate counts every growth row.
    """
    gated = gate_cells(cohort_summary, GROWTH_GATE, "all_rows", group_bound, policy)
    return gated.where(F.col("n") > 0).select(
        "school", "subject", "grade", "growth_season", "n", "median_growth", "mean_typical_goal"
    )
