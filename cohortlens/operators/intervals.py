"""How sure a school's attainment rate is, given how few students may stand behind it.

A rate from 20 students moves by five points with each of them, so a table of rates alone invites
comparisons that chance explains. Rates here come with Wilson intervals, which also hold for small
schools and for rates near 0 and 1. Repeated records give a student several growth rows that say
nearly the same, so all rows of a student count as alike and not as so many more students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators.reports import overall_rule

#: Two-sided 95 % of the normal distribution.
Z = 1.96


def attainment_intervals(growth: DataFrame, policy: Policy = DEFAULT_POLICY, z: float = Z) -> DataFrame:
    """Tiered attainment per school and subject with its interval and where it stands in the district.

    ``growth`` are growth rows whose ``school`` has district and school; those in each grade's main
    season whose tiered goal could be judged count. ``students`` is the number of equally
    informative students: the judged rows squared over the sum of squared rows per student. Rows
    without a student id count as a student each. ``stands`` is 'above' or 'below' when the
    district's rate lies outside the interval, else 'level'. Schools with fewer than ``min_n``
    judged rows count towards the district's rate and aren't shown.
    """
    judged = growth.where(overall_rule(policy) & F.col("met_tiered").isNotNull())
    students = judged.groupBy("subject", "school", "student_id").agg(F.count("*").alias("rows"), F.sum("met_tiered").alias("met"))
    alike = F.when(F.col("student_id").isNull(), F.col("rows")).otherwise(F.col("rows") * F.col("rows"))
    schools = students.groupBy("subject", "school").agg(F.sum("rows").alias("n"), F.sum("met").alias("met"), F.sum(alike).alias("squares"))
    district = Window.partitionBy("subject", "school.district")
    rated = schools.select(
        "school.district",
        "school.school",
        "subject",
        "n",
        (F.col("n") * F.col("n") / F.col("squares")).alias("students"),
        (F.col("met") / F.col("n")).alias("rate"),
        (F.sum("met").over(district) / F.sum("n").over(district)).alias("district_rate"),
    ).where(F.col("n") >= policy.min_n)
    rate, size = F.col("rate"), F.col("students")
    middle = (rate + z * z / (2 * size)) / (1 + z * z / size)
    reach = z * F.sqrt(rate * (1 - rate) / size + z * z / (4 * size * size)) / (1 + z * z / size)
    stands = F.when(F.col("district_rate") < F.col("low"), "above").when(F.col("district_rate") > F.col("high"), "below").otherwise("level")
    return rated.withColumns({"low": middle - reach, "high": middle + reach}).select(
        "district", "school", "subject", "n", "students", "rate", "low", "high", "district_rate", stands.alias("stands")
    )
