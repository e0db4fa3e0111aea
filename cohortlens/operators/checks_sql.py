"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from cohortlens.operators.scores_sql import (
    GROWTH_ROWS_SQL,
    GROWTH_STARTS_SQL,
    SEASON_SCORES_SQL,
    STATUS_ROWS_SQL,
    STUDENT_GROWTH_SQL,
)

_GRADE_DIGITS = r"regexp_extract(Grade, '^\s*([0-9]+)\s*$', 1)"

EXPORT_FILTER_AUDIT_SQL = rf"""
SELECT SchoolName AS school,
       CASE WHEN TestType IS NULL OR TestType <> 'Survey With Goals' THEN 'test_type'
            WHEN Grade IS NULL OR NOT (Grade = 'K' OR regexp_matches(Grade, '^\s*[0-9]+\s*$')) THEN 'grade_unreadable'
            WHEN Grade <> 'K' AND coalesce(TRY_CAST({_GRADE_DIGITS} AS INTEGER) > 8, TRUE) THEN 'grade_above_8'
            WHEN TestRITScore IS NULL THEN 'no_spring_score'
            ELSE 'kept' END AS reason,
       count(*) AS rows
FROM assessment_export
GROUP BY 1, 2
"""

MISSING_NORM_REPORT_SQL = f"""
SELECT subject, grade, season, prior_spring,
       count(*) FILTER (WHERE npr IS NULL) AS missing, count(*) AS scored,
       min(rit) FILTER (WHERE npr IS NULL) AS min_rit, max(rit) FILTER (WHERE npr IS NULL) AS max_rit
FROM ({SEASON_SCORES_SQL}) s
GROUP BY subject, grade, season, prior_spring
HAVING count(*) FILTER (WHERE npr IS NULL) > 0
"""

KEPT_TESTS_SQL = f"""
SELECT * FROM (
    SELECT *, CASE WHEN Grade = 'K' THEN 0 ELSE TRY_CAST(NULLIF({_GRADE_DIGITS}, '') AS INTEGER) END AS grade_read
    FROM assessment_export WHERE TestType = 'Survey With Goals'
) k WHERE grade_read <= 8
"""

REPEATED_RECORD_CHECK_SQL = f"""
SELECT Discipline AS subject, SchoolName AS school, StudentID AS student_id, count(*) AS records,
       count(DISTINCT TestID) AS distinct_tests, count(*) * count(*) AS growth_rows
FROM ({KEPT_TESTS_SQL}) k
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""

GRADE_CONFLICT_CHECK_SQL = f"""
WITH c AS (
    SELECT Discipline AS subject, SchoolName AS school, StudentID AS student_id, grade_read AS grade, count(*) AS n
    FROM ({KEPT_TESTS_SQL}) k GROUP BY 1, 2, 3, 4
)
SELECT a.subject, a.school, a.student_id, a.grade AS lower_grade, a.n AS lower_rows, b.n AS upper_rows
FROM c a JOIN c b
  ON a.subject IS NOT DISTINCT FROM b.subject AND a.school IS NOT DISTINCT FROM b.school
 AND a.student_id IS NOT DISTINCT FROM b.student_id AND b.grade = a.grade + 1
"""

MULTI_SCHOOL_STUDENTS_SQL = f"""
SELECT StudentID AS student_id, Discipline AS subject, count(DISTINCT SchoolName) AS schools, count(*) AS rows
FROM ({KEPT_TESTS_SQL}) k
WHERE StudentID IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT SchoolName) >= 2
"""

SUPPRESSION_REPORT_SQL = f"""
SELECT 'status' AS stage, grade, subject, season AS period, count(*) AS n, count(*) >= 15 AS passed
FROM ({STATUS_ROWS_SQL}) s GROUP BY grade, subject, season
UNION ALL
SELECT 'growth', grade, subject, growth_season, count(*), count(*) >= 15
FROM ({GROWTH_ROWS_SQL}) g GROUP BY grade, subject, growth_season
"""

GROWTH_PAIRING_CHECK_SQL = f"""
WITH r AS (
    SELECT subject, school, grade, growth_season, count(*) AS n FROM ({STUDENT_GROWTH_SQL}) g GROUP BY 1, 2, 3, 4
), s AS (
    SELECT subject, school, grade, growth_season, count(*) AS starts FROM ({GROWTH_STARTS_SQL}) x GROUP BY 1, 2, 3, 4
)
SELECT r.subject, r.school, r.grade, r.growth_season, r.n AS rows, s.starts, r.n - s.starts AS extra_rows
FROM r LEFT JOIN s
  ON r.subject IS NOT DISTINCT FROM s.subject AND r.school IS NOT DISTINCT FROM s.school
 AND r.grade IS NOT DISTINCT FROM s.grade AND r.growth_season IS NOT DISTINCT FROM s.growth_season
"""
