"""Intervals of attainment rates: how often they hold the true rate, and hand-worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.intervals import attainment_intervals

GROWTH = "subject string, school struct<district: string, school: string>, grade int, growth_season string, student_id string, met_tiered int"


def row(school, student, met, subject="Reading", grade=5):
    return (subject, {"district": "d", "school": school}, grade, "Fall-to-Spring", student, met)


@pytest.mark.parametrize("copies", [1, 3])
def test_intervals_hold_the_true_rate(spark, copies):
    """Simulated schools of 15 to 54 students; with ``copies``, records are repeated."""
    students = spark.range(0, 1200 * 54, numPartitions=4).select(
        (F.col("id") % 1200).alias("s"), F.expr("id div 1200").alias("k"), F.rand(7).alias("luck")
    )
    students = students.where("k < 15 + s % 40").withColumn("true", F.element_at(F.array(*map(F.lit, (0.1, 0.5, 0.95))), (F.col("s") % 3 + 1).cast("int")))
    school = F.struct(F.col("true").cast("string").alias("district"), F.col("s").cast("string").alias("school"))
    growth = students.select(
        F.lit("Reading").alias("subject"), school.alias("school"), F.lit(5).alias("grade"), F.lit("Fall-to-Spring").alias("growth_season"),
        F.concat_ws("-", "s", "k").alias("student_id"), (F.col("luck") < F.col("true")).cast("int").alias("met_tiered"),
        F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"),
    )
    found = attainment_intervals(growth).groupBy("district").agg(
        F.count("*").alias("schools"), F.avg(F.expr("double(low <= double(district) and double(district) <= high)")).alias("held"),
        F.avg(F.expr("double(stands != 'level')")).alias("differ"),
    ).collect()
    assert [r.schools for r in found] == [400] * 3
    assert all(r.held > 0.91 and r.differ < 0.09 for r in found), found


def test_repeated_and_missing_ids_and_small_schools(spark):
    rows = [row("a", f"{k}", int(k < 10)) for k in range(20)]
    rows += [row("b", None, 1) for _ in range(16)] + [row("c", "one", 1) for _ in range(16)]
    rows += [row("small", f"{k}", 0) for k in range(14)] + [row("a", "x", None), row("a", "y", 1, grade=4)]
    found = {r.school: r for r in attainment_intervals(spark.createDataFrame(rows, GROWTH)).collect()}
    assert set(found) == {"a", "b", "c"}
    assert (found["a"].n, found["a"].students, found["a"].rate) == (20, 20, 0.5)
    assert (found["a"].low, found["a"].high) == pytest.approx((0.2993, 0.7007), abs=1e-4)
    assert found["a"].district_rate == pytest.approx(42 / 66)
    assert (found["b"].students, found["b"].stands) == (16, "above")
    assert (found["c"].students, found["c"].stands) == (1, "level")
    assert attainment_intervals(spark.createDataFrame([], GROWTH)).count() == 0
