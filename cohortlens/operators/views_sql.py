"""Reference SQL (DuckDB dialect) for the chart and selector views, over every school."""

from cohortlens.operators.reports_sql import (
    ATTAINMENT_BY_GRADE_SQL,
    ATTAINMENT_BY_QUARTILE_SQL,
    ATTAINMENT_OVERALL_SQL,
    EXIT_STATUS_SQL,
    QUARTILE_SHIFT_SQL,
    QUARTILE_TRANSITIONS_SQL,
)
from cohortlens.operators.scores_sql import STUDENT_GROWTH_SQL, TEST_STATUS_SQL


def _stack(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE coalesce({a}, 0) + coalesce({b}, 0) END"


GROWTH_SUMMARY_SQL = f"""
WITH w AS (
    SELECT school, subject, max(CASE WHEN growth = 'Typ_not' THEN total END) AS typical,
           max(CASE WHEN growth = 'Tiered' THEN total END) AS tiered
    FROM ({ATTAINMENT_OVERALL_SQL}) a GROUP BY school, subject
)
SELECT school, subject, typical, tiered, {_stack("typical", "tiered")} AS stack_total FROM w
"""

EXIT_SUMMARY_SQL = f"""
WITH w AS (
    SELECT school, subject, max(grade) AS grade,
           max(CASE WHEN quartile = 4 THEN percent END) AS college_ready,
           max(CASE WHEN quartile = 3 THEN percent END) AS third_quartile
    FROM ({EXIT_STATUS_SQL}) e GROUP BY school, subject
)
SELECT school, subject, grade, college_ready, third_quartile, {_stack("college_ready", "third_quartile")} AS stack_total
FROM w
"""

EXIT_GRADES_SQL = f"""
SELECT DISTINCT school, grade FROM ({EXIT_STATUS_SQL}) e ORDER BY school, grade
"""

GRADE_SUMMARY_SQL = f"""
WITH w AS (
    SELECT school, growth_season, subject, grade,
           max(CASE WHEN growth = 'Typ_not' THEN total END) AS typical,
           max(CASE WHEN growth = 'Tiered' THEN total END) AS tiered
    FROM ({ATTAINMENT_BY_GRADE_SQL}) a GROUP BY school, growth_season, subject, grade
)
SELECT school, growth_season, subject, grade, coalesce(subject, 'NA') || '<br>' || CAST(grade AS VARCHAR) AS category,
       typical, tiered, {_stack("typical", "tiered")} AS stack_total
FROM w
"""

QUARTILE_SUMMARY_SQL = f"""
SELECT school, subject, growth_season, grade, 'Grade ' || CAST(grade AS VARCHAR) AS label,
       max(CASE WHEN start_q = 1 THEN value END) AS bottom,
       max(CASE WHEN start_q = 2 THEN value END) AS second,
       max(CASE WHEN start_q = 3 THEN value END) AS third,
       max(CASE WHEN start_q = 4 THEN value END) AS top
FROM ({ATTAINMENT_BY_QUARTILE_SQL}) a GROUP BY school, subject, growth_season, grade
"""

SHIFT_SUMMARY_SQL = f"""
SELECT school, subject, growth_season, grade, display, q1 AS bottom, q2 AS second, q4 AS top, q3 AS third
FROM ({QUARTILE_SHIFT_SQL}) s
ORDER BY school, subject, growth_season, grade, display
"""

TRANSITION_EDGES_SQL = f"""
SELECT school, subject, growth_season, grade, start_q AS source, end_q AS target, total AS weight
FROM ({QUARTILE_TRANSITIONS_SQL}) t
ORDER BY school, subject, growth_season, grade, source DESC, target DESC
"""

SCHOOL_GROWTH_SQL = STUDENT_GROWTH_SQL

SCHOOL_LIST_SQL = f"""
SELECT DISTINCT school FROM ({STUDENT_GROWTH_SQL}) g WHERE school IS NOT NULL ORDER BY school
"""

SUBJECT_LIST_SQL = f"""
SELECT DISTINCT school, subject FROM ({STUDENT_GROWTH_SQL}) g WHERE subject IS NOT NULL ORDER BY school, subject
"""

GROWTH_SEASON_LIST_SQL = f"""
SELECT DISTINCT school, growth_season FROM ({STUDENT_GROWTH_SQL}) g ORDER BY school, growth_season DESC
"""

TEST_SEASON_LIST_SQL = f"""
SELECT DISTINCT season FROM ({TEST_STATUS_SQL}) t ORDER BY season DESC
"""

TRANSITION_GRADES_SQL = f"""
SELECT DISTINCT school, subject, growth_season, grade FROM ({QUARTILE_TRANSITIONS_SQL}) t
ORDER BY school, subject, growth_season, grade
"""
