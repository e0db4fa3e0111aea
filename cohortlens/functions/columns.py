"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a grade: space, tab, newline, vertical tab, form feed, return.
_WHITE_SPACE = " \t\n\u000b\f\r"


def _trimmed(grade: Column) -> Column:
    return F.btrim(grade, F.lit(_WHITE_SPACE))


def grade_is_readable(grade: Column) -> Column:
    """True when the grade text is 'K' or digits only (after trimming outer white space)."""
    trimmed = _trimmed(grade)
    return (grade == "K") | ((F.length(trimmed) > 0) & (F.translate(trimmed, "0123456789", "") == ""))


def parse_grade(grade: Column) -> Column:
    """Grade text as an int: 'K' is 0, '03' and ' 4' are 3 and 4, anything else is NULL.

    Digit strings too long for an int are also NULL; callers that need to tell them
    apart from unreadable text use :func:`grade_is_readable`. No regular expression is
    run: trimming and a character translation decide, which is cheaper per row.
    """
    trimmed = _trimmed(grade)
    digits_only = (F.length(trimmed) > 0) & (F.translate(trimmed, "0123456789", "") == "")
    return F.when(grade == "K", F.lit(0)).when(digits_only, trimmed.try_cast("int"))


def quartile(npr: Column) -> Column:
    """National quartile from a percentile rank: 1-25 is 1, 26-50 is 2, 51-75 is 3, 76-99 is 4."""
    return F.ceil(npr / F.lit(25)).cast("int")


def shift_grade(grade: Column, prior_spring: Column, step: int) -> Column:
    """Move a prior-spring row's grade by ``step``; other rows keep theirs."""
    return F.when(prior_spring == 1, grade + F.lit(step)).otherwise(grade)


def flag(test: Column) -> Column:
    """1 / 0 for a predicate, NULL when the predicate is NULL."""
    return test.cast("int")


def strict_rate(ones: Column, known: Column, rows: Column) -> Column:
    """Mean of a 0/1 flag that is NULL as soon as one flag is NULL."""
    return F.when(known == rows, F.try_divide(ones, rows))


def known_rate(ones: Column, known: Column) -> Column:
    """Mean of the non-NULL flags only; NULL when every flag is NULL."""
    return F.when(known > 0, F.try_divide(ones, known))


def half_even_percent(k: Column, n: Column) -> Column:
    """100 * k / n rounded half to even, as an int.

    The product is taken on integers before the one division, so exact ties such as
    12.5 stay exact in the double and round to even.
    """
    return F.bround(F.try_divide(k * F.lit(100), n), 0).cast("int")


def percent_text(k: Column, n: Column, sep: str = "") -> Column:
    """'38%' (or '38 %' with ``sep=' '``) from counts k of n."""
    return F.concat(half_even_percent(k, n).cast("string"), F.lit(sep + "%"))


def text_or_na(value: Column) -> Column:
    """Text of a value, 'NA' when it is NULL, for labels built by concatenation."""
    return F.coalesce(value.cast("string"), F.lit("NA"))
