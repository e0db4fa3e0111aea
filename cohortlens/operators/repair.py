"""Mends misspelt grades, subjects and test types of an export, and says what is still wrong with a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, SPRING, Policy
from cohortlens.operators.scores import status_lookup
from cohortlens.sources.norms import Norms

#: Every character that Unicode counts as white space, for regular expressions.
WHITE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
GRADE = r"(?:grade )?(?:(k|0+(?:\.0+)?)|0*([1-9][0-9]*)(?:\.0+)?)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, f"^{WHITE}+|{WHITE}+$", "")


def alike(text: Column) -> Column:
    """Equal for texts that differ only in outer white space and the case of A to Z."""
    return F.translate(trimmed(text), CAPITALS, SMALL)


def mended_grade(grade: Column) -> Column:
    """'K' or a plain whole number; NULL if the text is neither."""
    text = alike(grade)
    number = F.regexp_extract(text, f"^{GRADE}$", 2)
    return F.when(number != "", number).when(F.regexp_extract(text, f"^{GRADE}$", 1) != "", "K")


def repair_export(current: DataFrame, norms: Norms, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The tests that carry growth goals, their texts mended, with a ``problem`` where reports would drop a row
    or miss a percentile: 'student', 'subject', 'grade' or 'score', the first that applies, else NULL.

    ``current`` has one row per test. Names and ids lose outer white space and are NULL if nothing is left.
    Mending a mended export changes nothing.
    """
    subjects = norms.status.groupBy(alike(F.col("Subject")).alias("_like")).agg(F.min("Subject").alias("_subject"))
    rows = current.where(alike(F.col("TestType")) == alike(F.lit(policy.test_type)))
    rows = rows.join(subjects, alike(F.col("Discipline")) == F.col("_like"), "left").withColumn("_grade", mended_grade(F.col("Grade")))
    changed = {"TestType": F.lit(policy.test_type), "Discipline": F.coalesce("_subject", "Discipline"), "Grade": F.coalesce("_grade", "Grade")}
    for name in ("StudentID", "StudentFirstName", "StudentLastName"):
        changed[name] = F.when(trimmed(F.col(name)) != "", trimmed(F.col(name)))
    rows = rows.withColumns(changed).withColumn("_number", F.when(F.col("_grade") == "K", 0).otherwise(F.col("_grade").try_cast("int")))

    spring = status_lookup(norms).where(F.col("season") == SPRING).select(F.col("grade").alias("_g"), F.col("subject").alias("_s"), F.col("rit").alias("_rit"), "npr")
    rows = rows.join(spring, (F.col("_number") == F.col("_g")) & (F.col("_subject") == F.col("_s")) & (F.col("TestRITScore") == F.col("_rit")), "left")
    problem = (
        F.when(F.col("StudentID").isNull(), "student")
        .when(F.col("_subject").isNull(), "subject")
        .when(F.col("_number").isNull() | (F.col("_number") > policy.max_grade), "grade")
        .when(F.col("npr").isNull(), "score")
    )
    return rows.select(*current.columns, problem.alias("problem"))
