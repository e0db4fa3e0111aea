"""What a district does with its results: goals for next spring, schools on track, changed reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, SPRING, Policy
from cohortlens.functions.columns import known_rate, quartile
from cohortlens.operators.exports import SUMMARY_KEY
from cohortlens.operators.gate import null_safe_join
from cohortlens.operators.reports import TIERED, overall_rule
from cohortlens.operators.scores import goal_lookup, multiplier_lookup, season_scores, status_lookup, test_recency
from cohortlens.plans.workspace import checkpointed
from cohortlens.sources.norms import Norms

SUCCESS_SUBJECTS = (("math", "Mathematics"), ("reading", "Reading"))


def next_spring_goals(current: DataFrame, norms: Norms, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The lowest whole scores that meet each student's typical and tiered goal next spring.

    ``current`` is the current export. Of a student's retests the latest counts. The typical goal
    is that of this spring's grade and score; the multiplier is that of next year's grade. Where
    a norm is missing the student stays, without the values that need it.
    """
    spring = season_scores(current, norms, policy, (test_recency(),)).where((F.col("season") == SPRING) & (F.col("prior_spring") == 0))
    students = spring.groupBy(*SUMMARY_KEY).agg(F.max(F.struct("taken", "rit", "npr")).alias("latest"))
    students = students.select(
        *SUMMARY_KEY,
        F.col("latest.rit").alias("rit"),
        quartile(F.col("latest.npr")).alias("start_q"),
        (F.col("grade") + 1).alias("next_grade"),
        F.lit(SPRING).alias("season"),
    )
    goals = students.join(goal_lookup(norms), ["subject", "grade", "season", "rit"], "left")
    goals = goals.join(multiplier_lookup(norms).withColumnRenamed("grade", "next_grade"), ["next_grade", "start_q"], "left")
    tiered = F.ceil(F.col("typical_goal") * F.col("multiplier"))
    return goals.select(
        *SUMMARY_KEY,
        "rit",
        "start_q",
        "next_grade",
        "typical_goal",
        tiered.alias("tiered_goal"),
        (F.col("rit") + F.ceil("typical_goal")).alias("typical_target"),
        (F.col("rit") + tiered).alias("tiered_target"),
    )


def _later_scores(norms: Norms, policy: Policy) -> DataFrame:
    """For every grade, subject and score: whether it is in the top quartile now, and whether it will be in the
    highest grade if all typical goals, or all tiered goals, are met until then. NULL where a norm is missing.
    """
    status = status_lookup(norms).where(F.col("season") == SPRING).select("subject", "grade", "rit", quartile(F.col("npr")).alias("start_q"))
    goals = goal_lookup(norms).where(F.col("season") == SPRING).select("subject", "grade", "rit", "typical_goal")
    steps = status.join(goals, ["subject", "grade", "rit"], "full").withColumn("next_grade", F.col("grade") + 1)
    steps = steps.join(multiplier_lookup(norms).withColumnRenamed("grade", "next_grade"), ["next_grade", "start_q"], "left")
    now = F.col("start_q") == 4
    steps = checkpointed(
        steps.select(
            "subject", "grade", "rit", now.alias("now"), (F.col("rit") + F.ceil("typical_goal")).alias("typical"), (F.col("rit") + F.ceil(F.col("typical_goal") * F.col("multiplier"))).alias("tiered")
        )
    )
    last = steps.where(F.col("grade") == policy.max_grade).select("subject", "grade", "rit", "now", F.col("now").alias("typical"), F.col("now").alias("tiered"))
    every = [last]
    for grade in reversed(range(policy.max_grade)):
        found = steps.where(F.col("grade") == grade)
        for path in ("typical", "tiered"):
            target = last.select("subject", F.col("rit").alias(path), F.col(path).alias(f"{path}_end"))
            found = found.join(target, ["subject", path], "left")
        last = checkpointed(found.select("subject", "grade", "rit", "now", F.col("typical_end").alias("typical"), F.col("tiered_end").alias("tiered")))
        every.append(last)
    return reduce(DataFrame.union, every)


def readiness_outlook(goals: DataFrame, norms: Norms, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shares of students in the top quartile today and on leaving the highest grade, if they meet their goals every year.

    ``goals`` are rows of :func:`next_spring_goals`. A share leaves out students for whom a norm on the way is
    missing. Scores follow from the norms alone, so the ways are worked out per score and not per student.
    """
    counts = goals.groupBy("school", "subject", "grade", "rit").agg(F.count("*").alias("n"))
    found = null_safe_join(counts, _later_scores(norms, policy), ["subject", "grade", "rit"], "left")

    def share(flag: str) -> Column:
        return F.try_divide(F.sum(F.when(F.col(flag), F.col("n")).when(~F.col(flag), 0)), F.sum(F.when(F.col(flag).isNotNull(), F.col("n"))))

    shares = found.groupBy("school", "subject", "grade").agg(
        F.sum("n").alias("students"), share("now").alias("ready_now"), share("typical").alias("ready_typical"), share("tiered").alias("ready_tiered")
    )
    return shares.where(F.col("students") >= policy.min_n)


def school_success(growth_cells: DataFrame, exit_status: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Schools where over half meet a growth goal and over half leave in the top quartile, in both subjects.

    The growth share counts students whose goals could both be judged, in the grades' main growth
    season, for groups of at least ``min_n`` rows. on_track is false as soon as one known share is
    a half or less, and NULL if one that could decide it is missing.
    """
    growth = (
        growth_cells.where(overall_rule(policy))
        .groupBy("school", "subject")
        .agg(F.sum("rows").alias("n"), F.sum("judged").alias("judged"), F.sum("met_any").alias("met"))
        .where(F.col("n") >= policy.min_n)
        .select("school", "subject", F.lit("growth").alias("measure"), known_rate(F.col("met"), F.col("judged")).alias("share"))
    )
    top = F.coalesce(F.max(F.when(F.col("quartile") == 4, F.col("percent"))), F.lit(0.0))
    ready = exit_status.groupBy("school", "subject").agg(top.alias("share")).select("school", "subject", F.lit("ready").alias("measure"), "share")
    columns = {
        f"{short}_{measure}": F.max(F.when((F.col("subject") == subject) & (F.col("measure") == measure), F.col("share")))
        for measure in ("growth", "ready")
        for short, subject in SUCCESS_SUBJECTS
    }
    schools = growth.union(ready).groupBy("school").agg(*[value.alias(name) for name, value in columns.items()])
    on_track = F.lit(True)
    for name in columns:
        on_track &= F.col(name) > 0.5
    return schools.where(F.coalesce(*columns).isNotNull()).select("school", *columns, on_track.alias("on_track"))


def published_results(attainment_skip_missing: DataFrame, exit_status: DataFrame) -> DataFrame:
    """Growth and exit results as rows: school, subject, measure, grade, n and value."""
    growth = attainment_skip_missing.where(F.col("growth") == TIERED).select(
        "school", "subject", F.lit("growth").alias("measure"), F.lit(None).cast("int").alias("grade"), "n", F.col("total").alias("value")
    )
    leaving = exit_status.groupBy("school", "subject").agg(
        F.max("grade").alias("grade"), F.max("total").alias("n"), F.max(F.when(F.col("quartile") == 4, F.col("percent"))).alias("value")
    )
    return growth.union(leaving.select("school", "subject", F.lit("exit").alias("measure"), "grade", "n", "value"))


def restatement_report(first: DataFrame, now: DataFrame) -> DataFrame:
    """Published results side by side with today's, changed or not; see :func:`published_results`."""
    both = first.withColumn("set", F.lit("first")).union(now.withColumn("set", F.lit("now")))
    values = {f"{s}_{c}": F.max(F.when(F.col("set") == s, F.col(c))) for c in ("grade", "n", "value") for s in ("first", "now")}
    wide = both.groupBy("school", "subject", "measure").agg(*[value.alias(name) for name, value in values.items()])
    return wide.withColumn("change", F.col("now_value") - F.col("first_value"))
