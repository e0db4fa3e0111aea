"""School, grade and cohort reports: exit status, goal attainment and quartile movement.

Every report reads the gated cells of :mod:`cohortlens.operators.cells`, never the row
tables, so the windows below run over a few rows per group. Rates are single divisions of
integer counts, and a rate is NULL as soon as one of its flags is NULL unless the report
says it skips missing flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, FALL, FALL_TO_SPRING, PRIOR_SPRING, SPRING, SPRING_TO_SPRING, Policy
from cohortlens.functions.columns import known_rate, percent_text, strict_rate, text_or_na
from cohortlens.operators.cells import COHORT

EXIT_COLUMNS = ("subject", "school", "grade", "quartile", "n", "total", "percent", "label_loc", "label")
ATTAINMENT_MEASURES = ("n", "growth", "total", "total_label", "label_loc")
TIERED = "Tiered"
TYPICAL_ONLY = "Typ_not"


def status_by_grade(
    status_cells: DataFrame, policy: Policy = DEFAULT_POLICY, school: Sequence[str] = ("school",)
) -> DataFrame:
    """Third- and top-quartile shares of every spring (subject, school, grade) with at least ``min_n`` scores.

    total counts every quartile, NULL included. label_loc stacks quartile 3 below 4:
    q3 share / 2 for quartile 3, q3 share (0 if absent) + q4 share / 2 for quartile 4.
    The columns ``school`` tell schools apart.
    """
    group = Window.partitionBy("subject", *school, "grade")
    spring = status_cells.where(F.col("season") == SPRING).select("subject", *school, "grade", "quartile", "n")
    upper = (
        spring.withColumn("total", F.sum("n").over(group))
        .where((F.col("total") >= policy.min_n) & F.col("quartile").isin(3, 4))
        .withColumn("percent", F.col("n") / F.col("total"))
    )
    q3 = F.coalesce(F.max(F.when(F.col("quartile") == 3, F.col("percent"))).over(group), F.lit(0.0))
    half = F.col("percent") / F.lit(2)
    return upper.select(
        "subject",
        *school,
        "grade",
        "quartile",
        "n",
        "total",
        "percent",
        F.when(F.col("quartile") == 3, half).otherwise(q3 + half).alias("label_loc"),
        percent_text(F.col("n"), F.col("total")).alias("label"),
    )


def exit_status(
    status_cells: DataFrame, policy: Policy = DEFAULT_POLICY, school: Sequence[str] = ("school",)
) -> DataFrame:
    """:func:`status_by_grade` for the highest grade each (subject, school) still reports."""
    by_grade = status_by_grade(status_cells, policy, school)
    top = F.max("grade").over(Window.partitionBy("subject", *school))
    own = [c for c in school if c not in EXIT_COLUMNS]
    return by_grade.withColumn("_top", top).where(F.col("grade") == F.col("_top")).select(*own, *EXIT_COLUMNS)


def exit_status_by_district(status_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """:func:`exit_status` with schools told apart by district, from cells that have a ``district``."""
    shares = exit_status(status_cells, policy, ("district", "school"))
    return shares.select("district", "school", "subject", *[c for c in EXIT_COLUMNS if c not in ("school", "subject")])


def overall_rule(policy: Policy = DEFAULT_POLICY) -> Column:
    """Each grade's main growth season: fall-to-spring for some grades, spring-to-spring for the rest."""
    fall = F.col("grade").isin(*policy.fall_growth_grades) & (F.col("growth_season") == FALL_TO_SPRING)
    spring = F.col("grade").isin(*policy.spring_growth_grades) & (F.col("growth_season") == SPRING_TO_SPRING)
    return fall | spring


def _label(total: Column, ones: Column, denominator: Column) -> Column:
    """'38 %' when the rate is above 0.1, empty text at or below, NULL when the rate is NULL."""
    return F.when(total > 0.1, percent_text(ones, denominator, " ")).when(total.isNotNull(), F.lit(""))


def attainment(
    growth_cells: DataFrame,
    keys: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
    skip_missing: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Tiered and typical-only attainment per ``keys``: two rows per group, groups of at least ``min_n``.

    label_loc stacks the tiered bar below the typical-only one. ``extra`` aggregates are
    computed in the same pass and kept on both rows.
    """
    keys = list(keys)
    sums = growth_cells.groupBy(*keys).agg(
        F.sum("rows").alias("n"),
        *[F.sum(c).alias(c) for c in ("tiered_ones", "tiered_known", "typnot_ones", "typnot_known")],
        *extra,
    )
    sums = sums.where(F.col("n") >= policy.min_n)
    rates = {}
    for short in ("tiered", "typnot"):
        ones, known = F.col(f"{short}_ones"), F.col(f"{short}_known")
        if skip_missing:
            total, denominator = known_rate(ones, known), known
        else:
            total, denominator = strict_rate(ones, known, F.col("n")), F.col("n")
        rates[short] = (total, _label(total, ones, denominator))
    tiered, typnot = rates["tiered"][0], rates["typnot"][0]
    two_rows = F.array(
        F.struct(
            F.lit(TIERED).alias("growth"),
            tiered.alias("total"),
            rates["tiered"][1].alias("total_label"),
            (tiered / F.lit(2)).alias("label_loc"),
        ),
        F.struct(
            F.lit(TYPICAL_ONLY).alias("growth"),
            typnot.alias("total"),
            rates["typnot"][1].alias("total_label"),
            (tiered + typnot / F.lit(2)).alias("label_loc"),
        ),
    )
    extra_names = [sums.columns[len(keys) + 5 + i] for i in range(len(extra))]
    return sums.select(*keys, "n", *extra_names, F.inline(two_rows))


def attainment_overall(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY, skip_missing: bool = False) -> DataFrame:
    """Attainment per (subject, school), pooling grades by row under the main-season rule."""
    kept = growth_cells.where(overall_rule(policy))
    return attainment(kept, ("subject", "school"), policy, skip_missing).select(
        "subject", "school", *ATTAINMENT_MEASURES
    )


def attainment_by_grade(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Attainment per cohort (school, subject, grade, growth_season), every growth season."""
    keys = ("school", "subject", "grade", "growth_season")
    return attainment(growth_cells, keys, policy).select(*keys, *ATTAINMENT_MEASURES)


def district_attainment(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Attainment per subject over every school under the main-season rule, with the school count."""
    kept = growth_cells.where(overall_rule(policy))
    rates = attainment(kept, ("subject",), policy, extra=[F.countDistinct("school").alias("schools")])
    return rates.select("subject", "n", "schools", "growth", "total")


def attainment_by_quartile(
    growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY, skip_missing: bool = False
) -> DataFrame:
    """Typical-goal rate per cohort and starting quartile (NULL quartile its own group).

    n is the whole cohort's row count and gates it; label_loc = value + 0.05. With
    ``skip_missing`` only students whose goal could be judged count in the rate.
    """
    cohort = Window.partitionBy(*COHORT)
    groups = growth_cells.groupBy(*COHORT, "start_q").agg(
        F.sum("rows").alias("m"), F.sum("typical_ones").alias("ones"), F.sum("typical_known").alias("known")
    )
    groups = groups.withColumn("n", F.sum("m").over(cohort)).where(F.col("n") >= policy.min_n)
    if skip_missing:
        value, of = known_rate(F.col("ones"), F.col("known")), F.col("known")
    else:
        value, of = strict_rate(F.col("ones"), F.col("known"), F.col("m")), F.col("m")
    label = F.when(value >= 0.1, percent_text(F.col("ones"), of)).when(value.isNotNull(), F.lit(""))
    return groups.select(
        *COHORT,
        "start_q",
        "n",
        F.lit("Typical").alias("growth_type"),
        value.alias("value"),
        (value + F.lit(0.05)).alias("label_loc"),
        label.alias("label"),
    )


def _start_point() -> Column:
    return F.when(F.col("growth_season") == SPRING_TO_SPRING, F.lit(PRIOR_SPRING)).otherwise(F.lit(FALL))


def quartile_shift(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY, gated: bool = False) -> DataFrame:
    """Quartile shares of each cohort at its start point and its end point, lower quartiles negative.

    Shares divide by every row at the point, NULL quartiles included; a quartile with no
    rows is NULL. ``gated`` keeps only cohorts of at least ``min_n`` growth rows.
    """
    start = growth_cells.select(*COHORT, _start_point().alias("point"), F.col("start_q").alias("q"), "rows")
    end = growth_cells.select(*COHORT, F.col("end_season").alias("point"), F.col("end_q").alias("q"), "rows")
    counts = [F.sum(F.when(F.col("q") == k, F.col("rows"))).alias(f"c{k}") for k in (1, 2, 3, 4)]
    points = start.unionByName(end).groupBy(*COHORT, "point").agg(F.sum("rows").alias("points"), *counts)
    if gated:
        points = points.where(F.col("points") >= policy.min_n)

    def share(k: int) -> Column:
        value = F.col(f"c{k}") / F.col("points")
        return (-value if k <= 2 else value).alias(f"q{k}")

    display = F.concat(F.lit("Grade "), F.col("grade").cast("string"), F.lit("<br>"), text_or_na(F.col("point")))
    return points.select(
        "school", "grade", "subject", "growth_season", display.alias("display"), *[share(k) for k in (1, 2, 3, 4)]
    )


def quartile_transitions(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Start-to-end quartile counts per cohort of at least ``min_n``, labelled 'Q3 Start' / 'Q4 End'.

    Ordered by rank (start_q + end_q) descending with NULL last, then start and end label descending.
    """
    cohort = Window.partitionBy(*COHORT)
    groups = growth_cells.groupBy(*COHORT, "start_q", "end_q").agg(F.sum("rows").alias("total"))
    groups = groups.withColumn("cumtotal", F.sum("total").over(cohort)).where(F.col("cumtotal") >= policy.min_n)
    out = groups.select(
        *COHORT,
        F.concat(F.lit("Q"), text_or_na(F.col("start_q")), F.lit(" Start")).alias("start_q"),
        F.concat(F.lit("Q"), text_or_na(F.col("end_q")), F.lit(" End")).alias("end_q"),
        "total",
        "cumtotal",
        (F.col("start_q") + F.col("end_q")).alias("rank"),
    )
    return out.orderBy(F.desc_nulls_last("rank"), F.desc("start_q"), F.desc("end_q"))


def multiplier_matrix(multipliers: DataFrame) -> DataFrame:
    """Grade 3 and grade 4 tier multipliers side by side, one row per grade 3 starting quartile."""
    third = multipliers.where(F.col("Grade") == 3).select(
        F.col("Start_Q").alias("starting_quartile"), F.col("multiplier").alias("k_3rd")
    )
    fourth = multipliers.where(F.col("Grade") == 4).select(
        F.col("Start_Q").alias("starting_quartile"), F.col("multiplier").alias("k_4th")
    )
    return third.join(fourth, "starting_quartile", "left").orderBy("starting_quartile")
