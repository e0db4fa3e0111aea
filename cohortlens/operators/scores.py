"""Season scores, test status and student growth: the row-level tables every report builds on.

An export row carries only the spring score and three observed gains; the fall, winter
and prior-spring scores are rebuilt from them. Percentiles and goals are looked up in
the caller's norms by exact score; nothing is interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import (
    DEFAULT_POLICY,
    FALL,
    FALL_TO_SPRING,
    PRIOR_SPRING,
    SPRING,
    SPRING_TO_SPRING,
    WINTER,
    Policy,
)
from cohortlens.functions.columns import flag, parse_grade, quartile, shift_grade
from cohortlens.operators.gate import bounded_broadcast, hashed_null_safe_join, size_gate
from cohortlens.sources.norms import Norms

SCORE_COLUMNS = (
    "subject",
    "school",
    "grade",
    "student_id",
    "first_name",
    "last_name",
    "season",
    "rit",
    "prior_spring",
    "npr",
)
STATUS_COLUMNS = (*SCORE_COLUMNS, "quartile", "n_tested")
GROWTH_COLUMNS = (
    "subject",
    "school",
    "grade",
    "student_id",
    "growth_season",
    "start_rit",
    "end_rit",
    "start_q",
    "end_q",
    "typical_goal",
    "start_season",
    "end_season",
    "multiplier",
    "tiered_goal",
    "growth",
    "met_typical",
    "met_tiered",
    "typ_not_tiered",
    "n_tested",
)
# Gate keys: scores are counted district-wide per grade, subject and (growth) season.
STATUS_GATE = ("grade", "subject", "season")
GROWTH_GATE = ("grade", "subject", "growth_season")

_IDS = ("subject", "school", "grade", "student_id", "first_name", "last_name")


def kept_tests(export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Export rows that season scoring keeps, with their grade read as an int (``grade``)."""
    return (
        export.where(F.col("TestType") == policy.test_type)
        .withColumn("grade", parse_grade(F.col("Grade")))
        .where(F.col("grade") <= policy.max_grade)
    )


def test_recency() -> Column:
    """``taken``: orders the tests of a student by start date (NULL first), then export time, then test id."""
    return F.struct("TestStartDate", "ExportedAt", "TestID").alias("taken")


def score_records(export: DataFrame, policy: Policy = DEFAULT_POLICY, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per kept export row with its four rebuilt season scores, and ``extra`` export columns.

    fall = spring - fall-to-spring gain, winter = fall + fall-to-winter gain,
    prior = spring - spring-to-spring gain; a NULL (or overflowing) operand gives NULL.
    """
    spring = F.col("TestRITScore")
    fall = F.try_subtract(spring, F.col("FallToSpringObservedGrowth"))
    return kept_tests(export, policy).select(
        F.col("Discipline").alias("subject"),
        F.col("SchoolName").alias("school"),
        F.col("grade"),
        F.col("StudentID").alias("student_id"),
        F.col("StudentFirstName").alias("first_name"),
        F.col("StudentLastName").alias("last_name"),
        fall.alias("fall"),
        F.try_add(fall, F.col("FallToWinterObservedGrowth")).alias("winter"),
        spring.alias("spring"),
        F.try_subtract(spring, F.col("SpringToSpringObservedGrowth")).alias("prior"),
        *extra,
    )


def status_lookup(norms: Norms) -> DataFrame:
    """Percentile norms keyed the way season rows are: grade, subject, rit, season."""
    lookup = norms.status.select(
        F.col("Grade").alias("grade"),
        F.col("Subject").alias("subject"),
        F.col("RIT").alias("rit"),
        F.col("Season").alias("season"),
        F.col("NPR").alias("npr"),
    )
    return bounded_broadcast(lookup, norms.rows.get("status_norms"))


def goal_lookup(norms: Norms) -> DataFrame:
    """Typical goals for growth ending in spring, keyed by subject, grade, start season and rit."""
    lookup = norms.growth.where(F.col("End_Season") == SPRING).select(
        F.col("Subject").alias("subject"),
        F.col("Grade").alias("grade"),
        F.col("Start_Season").alias("season"),
        F.col("RIT").alias("rit"),
        F.col("Growth_Goal").alias("typical_goal"),
    )
    return bounded_broadcast(lookup, norms.rows.get("growth_norms"))


def multiplier_lookup(norms: Norms) -> DataFrame:
    """Tier multipliers keyed by current grade and starting quartile."""
    lookup = norms.multipliers.select(
        F.col("Grade").alias("grade"), F.col("Start_Q").alias("start_q"), F.col("multiplier")
    )
    return bounded_broadcast(lookup, norms.rows.get("multipliers"))


def _season_row(season: str, score: str, prior: int):
    return F.struct(
        F.lit(season).alias("season"), F.col(score).alias("rit"), F.lit(prior).alias("prior_spring")
    )


def season_scores(
    export: DataFrame, norms: Norms, policy: Policy = DEFAULT_POLICY, extra: Sequence[Column] = ()
) -> DataFrame:
    """Each kept export row as up to four season rows with the national percentile.

    Columns ``extra`` of the export row go along with each of its season rows.

    Prior-spring rows get season 'Spring', prior_spring 1 and last year's grade, so they
    are looked up in last year's norms. Repeated export rows all count.
    """
    records = score_records(export, policy, extra)
    carried = [c for c in records.columns if c not in (*_IDS, "fall", "winter", "spring", "prior")]
    rows = (
        records.select(
            *_IDS,
            *carried,
            F.inline(
                F.array(
                    _season_row(FALL, "fall", 0),
                    _season_row(WINTER, "winter", 0),
                    _season_row(SPRING, "spring", 0),
                    _season_row(SPRING, "prior", 1),
                )
            ),
        )
        .where(F.col("rit").isNotNull())
        .withColumn("grade", shift_grade(F.col("grade"), F.col("prior_spring"), -1))
    )
    scored = rows.join(status_lookup(norms), ["grade", "subject", "rit", "season"], "left")
    return scored.select(*SCORE_COLUMNS, *carried)


def status_rows(scores: DataFrame) -> DataFrame:
    """Season rows with the current grade restored, 'Prior Spring' named, and the quartile.

    Columns beyond the scores' own are kept.
    """
    prior = F.col("prior_spring") == 1
    return scores.select(
        "subject",
        "school",
        shift_grade(F.col("grade"), F.col("prior_spring"), 1).alias("grade"),
        "student_id",
        "first_name",
        "last_name",
        F.when(prior, F.lit(PRIOR_SPRING)).otherwise(F.col("season")).alias("season"),
        "rit",
        "prior_spring",
        "npr",
        quartile(F.col("npr")).alias("quartile"),
        *[c for c in scores.columns if c not in SCORE_COLUMNS],
    )


def test_status(scores: DataFrame, group_bound: int | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Status rows of (grade, subject, season) groups with at least ``min_n`` scores district-wide."""
    gated = size_gate(status_rows(scores), STATUS_GATE, "n_tested", group_bound, policy)
    return gated.select(*STATUS_COLUMNS)


def _growth_season(season):
    return F.when(season == FALL, F.lit(FALL_TO_SPRING)).when(season == SPRING, F.lit(SPRING_TO_SPRING))


def growth_starts(scores: DataFrame, norms: Norms) -> DataFrame:
    """Fall and prior-spring rows with their typical goal, moved to the current grade.

    The goal is looked up with the grade the start score was taken in; the row then
    takes the current grade, which later picks the multiplier and the report cohort.
    """
    starts = scores.where((F.col("season") == FALL) | (F.col("prior_spring") == 1))
    starts = starts.join(goal_lookup(norms), ["subject", "grade", "season", "rit"], "left")
    return starts.select(
        "subject",
        "school",
        shift_grade(F.col("grade"), F.col("prior_spring"), 1).alias("grade"),
        "student_id",
        _growth_season(F.col("season")).alias("growth_season"),
        F.col("rit").alias("start_rit"),
        quartile(F.col("npr")).alias("start_q"),
        "typical_goal",
        F.col("season").alias("start_season"),
    )


def score_growth(pairs: DataFrame, norms: Norms) -> DataFrame:
    """Goals and met flags for start/end pairs (before the size gate).

    tiered_goal = ceil(typical_goal * multiplier) in doubles; met flags are 1/0, NULL when
    a side is NULL; typ_not_tiered is 1 for typical met and tiered missed, 0 when typical
    is missed or tiered met, else NULL.
    """
    staged = pairs.withColumns(
        {
            "end_q": quartile(F.col("end_npr")),
            "end_season": F.when(F.col("end_rit").isNotNull(), F.lit(SPRING)),
        }
    ).join(multiplier_lookup(norms), ["grade", "start_q"], "left")
    growth = F.try_subtract(F.col("end_rit"), F.col("start_rit"))
    tiered = F.ceil(F.col("typical_goal") * F.col("multiplier"))
    met_typical = flag(growth >= F.col("typical_goal"))
    met_tiered = flag(growth >= tiered)
    scored = staged.select(
        "subject",
        "school",
        "grade",
        "student_id",
        "growth_season",
        "start_rit",
        "end_rit",
        "start_q",
        "end_q",
        "typical_goal",
        "start_season",
        "end_season",
        "multiplier",
        tiered.alias("tiered_goal"),
        growth.alias("growth"),
        met_typical.alias("met_typical"),
        met_tiered.alias("met_tiered"),
    )
    typical_only = (
        F.when((F.col("met_typical") == 1) & (F.col("met_tiered") == 0), F.lit(1))
        .when((F.col("met_typical") == 0) | (F.col("met_tiered") == 1), F.lit(0))
    )
    return scored.withColumn("typ_not_tiered", typical_only)


def growth_rows(records: DataFrame, norms: Norms) -> DataFrame:
    """Student growth before the size gate: every fall and prior-spring score paired with every spring
    score of the same subject, school, current grade and student (NULL matching NULL).

    ``records`` are those of :func:`score_records`. Last spring's scores are end scores, too, in the grade
    they were taken in, so a record gives one end score at most to another: this spring's within a grade,
    last spring's to the grade below. Records are therefore paired before their scores become rows, in a
    left outer sort-merge join of the records with themselves that shuffles them once. Adaptive execution
    splits a hot key on the start side. A record that finds no end score keeps NULL end fields.
    """
    # One array for both sides of the join: columns that only one of them reads would make them differ.
    side = records.select("subject", "school", "student_id", "grade", F.array("fall", "spring", "prior").alias("scores"))
    others = side.withColumnsRenamed({"grade": "end_grade", "scores": "end_scores"})
    end = F.when(F.col("end_grade") == F.col("grade"), F.col("end_scores")[1]).when(F.col("end_grade") - 1 == F.col("grade"), F.col("end_scores")[2])
    pairs = hashed_null_safe_join(side, others, ("subject", "school", "student_id"), "left", end.isNotNull())
    return _growth_of(pairs.withColumns({"fall": F.col("scores")[0], "prior": F.col("scores")[2], "end_rit": end}), norms)


def gate_growth(rows: DataFrame, group_bound: int | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Growth rows of (grade, subject, growth_season) groups with at least ``min_n`` rows."""
    return size_gate(rows, GROWTH_GATE, "n_tested", group_bound, policy).select(*GROWTH_COLUMNS)


def student_growth(
    records: DataFrame, norms: Norms, group_bound: int | None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Gated student growth rows with typical and tiered goals and which were met."""
    return gate_growth(growth_rows(records, norms), group_bound, policy)


def own_record_growth_rows(export: DataFrame, norms: Norms, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Growth before the gate, pairing each start score only with its own row's spring score."""
    return _growth_of(score_records(export, policy).withColumn("end_rit", F.col("spring")), norms)


def _growth_of(pairs: DataFrame, norms: Norms) -> DataFrame:
    """Growth of the ``fall`` and ``prior`` score of each row up to its ``end_rit``.

    The spring percentile is attached before the start scores are unpivoted; every join here is a lookup.
    """
    ends = pairs.withColumns({"rit": F.col("end_rit"), "season": F.lit(SPRING)})
    with_end = ends.join(status_lookup(norms), ["grade", "subject", "rit", "season"], "left")
    starts = (
        with_end.select(
            "subject",
            "school",
            "grade",
            "student_id",
            "end_rit",
            F.col("npr").alias("end_npr"),
            F.inline(F.array(_season_row(FALL, "fall", 0), _season_row(SPRING, "prior", 1))),
        )
        .where(F.col("rit").isNotNull())
        .withColumn("grade", shift_grade(F.col("grade"), F.col("prior_spring"), -1))
    )
    starts = starts.join(status_lookup(norms), ["grade", "subject", "rit", "season"], "left")
    starts = starts.join(goal_lookup(norms), ["subject", "grade", "season", "rit"], "left")
    scored = starts.select(
        "subject",
        "school",
        shift_grade(F.col("grade"), F.col("prior_spring"), 1).alias("grade"),
        "student_id",
        _growth_season(F.col("season")).alias("growth_season"),
        F.col("rit").alias("start_rit"),
        quartile(F.col("npr")).alias("start_q"),
        "typical_goal",
        F.col("season").alias("start_season"),
        "end_rit",
        "end_npr",
    )
    return score_growth(scored, norms)
