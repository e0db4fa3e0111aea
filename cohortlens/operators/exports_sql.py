"""Reference SQL (DuckDB dialect) for downloads, loading, the current export table and whole jobs."""

from cohortlens.operators.reports_sql import (
    ATTAINMENT_BY_GRADE_SQL,
    ATTAINMENT_BY_QUARTILE_SQL,
    ATTAINMENT_OVERALL_SKIP_MISSING_SQL,
    ATTAINMENT_OVERALL_SQL,
    EXIT_STATUS_SQL,
    OVERALL_RULE_SQL,
    QUARTILE_SHIFT_SQL,
    QUARTILE_TRANSITIONS_SQL,
)
from cohortlens.operators.scores_sql import SEASON_SCORES_SQL, STUDENT_GROWTH_SQL, TEST_STATUS_SQL, season_scores_sql, test_status_sql
from cohortlens.operators.views_sql import EXIT_SUMMARY_SQL

TEST_EXPORT_SQL = f"""
SELECT school, grade, subject, student_id, first_name, last_name, season, rit, npr, quartile
FROM ({TEST_STATUS_SQL}) t
"""

_KEY = "school, grade, subject, student_id, first_name, last_name"
_LATEST = "ORDER BY TestStartDate DESC NULLS LAST, ExportedAt DESC, TestID DESC"

STUDENT_SUMMARY_SQL = f"""
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY {_KEY}, season {_LATEST}) AS place
    FROM ({test_status_sql(", TestStartDate, ExportedAt, TestID")}) t
)
SELECT {_KEY},
       max(CASE WHEN season = 'Prior Spring' AND place = 1 THEN rit END) AS ps_rit,
       max(CASE WHEN season = 'Prior Spring' AND place = 1 THEN npr END) AS ps_npr,
       max(CASE WHEN season = 'Fall' AND place = 1 THEN rit END) AS f_rit,
       max(CASE WHEN season = 'Fall' AND place = 1 THEN npr END) AS f_npr,
       max(CASE WHEN season = 'Spring' AND place = 1 THEN rit END) AS s_rit,
       max(CASE WHEN season = 'Spring' AND place = 1 THEN npr END) AS s_npr
FROM latest GROUP BY {_KEY}
"""


def _text(column: str, name: str) -> str:
    return f"NULLIF(NULLIF({column}, ''), 'NA') AS {name}"


EXPORT_INGEST_SQL = f"""
SELECT TestID AS test_id, {_text("TestType", "test_type")}, TestRITScore AS test_rit_score,
       FallToSpringObservedGrowth AS fall_to_spring_growth, FallToWinterObservedGrowth AS fall_to_winter_growth,
       SpringToSpringObservedGrowth AS spring_to_spring_growth, {_text("Discipline", "discipline")},
       {_text("SchoolName", "school_name")}, {_text("Grade", "grade")}, {_text("StudentID", "student_id")},
       {_text("StudentFirstName", "student_first_name")}, {_text("StudentLastName", "student_last_name")},
       ExportedAt AS exported_at
FROM assessment_export
"""


def _lookup_check(name: str, keys: tuple[str, ...]) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{name}' AS lookup, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE any_null), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE n > 1) = 0 AND coalesce(sum(n) FILTER (WHERE any_null), 0) = 0 AS valid
FROM (SELECT count(*) AS n, bool_or({any_null}) AS any_null FROM {name} GROUP BY {key_list}) k
"""


NORMS_LOAD_SQL = "\nUNION ALL\n".join(
    [
        _lookup_check("status_norms", ("Grade", "Subject", "RIT", "Season")),
        _lookup_check("growth_norms", ("Subject", "Grade", "Start_Season", "End_Season", "RIT")),
        _lookup_check("multipliers", ("Grade", "Start_Q")),
    ]
)

EXPORT_UPSERT_SQL = """
SELECT * EXCLUDE (version_rank)
FROM (SELECT *, row_number() OVER (PARTITION BY TestID ORDER BY ExportedAt DESC) AS version_rank
      FROM assessment_export) v
WHERE version_rank = 1
"""


def on_current_export(sql: str) -> str:
    """``sql`` computed over the latest version of each test instead of the raw export."""
    return f"WITH current_export AS ({EXPORT_UPSERT_SQL}) SELECT * FROM ({sql.replace('FROM assessment_export', 'FROM current_export')}) q"


ATTAINMENT_CURRENT_SQL = on_current_export(ATTAINMENT_OVERALL_SQL)
EXIT_STATUS_CURRENT_SQL = on_current_export(EXIT_STATUS_SQL)
STUDENT_SUMMARY_CURRENT_SQL = on_current_export(STUDENT_SUMMARY_SQL)

NEXT_SPRING_GOALS_SQL = on_current_export(
    f"""
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} {_LATEST}) AS place
    FROM ({season_scores_sql(", TestStartDate, ExportedAt, TestID")}) s WHERE season = 'Spring' AND prior_spring = 0
), goals AS (
    SELECT l.school, l.grade, l.subject, l.student_id, l.first_name, l.last_name, l.rit,
           CAST(ceil(l.npr / 25.0) AS INTEGER) AS start_q, l.grade + 1 AS next_grade, g.Growth_Goal AS typical_goal
    FROM latest l LEFT JOIN growth_norms g
      ON g.Start_Season = 'Spring' AND g.End_Season = 'Spring' AND g.Subject = l.subject AND g.Grade = l.grade AND g.RIT = l.rit
    WHERE l.place = 1
)
SELECT {_KEY}, rit, start_q, next_grade, typical_goal, CAST(ceil(typical_goal * multiplier) AS BIGINT) AS tiered_goal,
       rit + CAST(ceil(typical_goal) AS BIGINT) AS typical_target,
       rit + CAST(ceil(typical_goal * multiplier) AS BIGINT) AS tiered_target
FROM goals LEFT JOIN (SELECT Grade AS m_grade, Start_Q AS m_q, multiplier FROM multipliers) m ON m_grade = next_grade AND m_q = start_q
"""
)

SCHOOL_SUCCESS_CHECK_SQL = on_current_export(
    f"""
WITH g AS (
    SELECT school, subject, count(*) AS n, count(*) FILTER (WHERE met_typical IS NOT NULL AND met_tiered IS NOT NULL) AS judged,
           count(*) FILTER (WHERE met_typical IS NOT NULL AND met_tiered IS NOT NULL AND (met_typical = 1 OR met_tiered = 1)) AS met
    FROM ({STUDENT_GROWTH_SQL}) x WHERE {OVERALL_RULE_SQL} GROUP BY school, subject
), shares AS (
    SELECT school, subject, 'growth' AS measure, CASE WHEN judged > 0 THEN met / judged END AS share FROM g WHERE n >= 15
    UNION ALL
    SELECT school, subject, 'ready', coalesce(max(CASE WHEN quartile = 4 THEN percent END), 0)
    FROM ({EXIT_STATUS_SQL}) e GROUP BY school, subject
), w AS (
    SELECT school,
           max(share) FILTER (WHERE subject = 'Mathematics' AND measure = 'growth') AS math_growth,
           max(share) FILTER (WHERE subject = 'Reading' AND measure = 'growth') AS reading_growth,
           max(share) FILTER (WHERE subject = 'Mathematics' AND measure = 'ready') AS math_ready,
           max(share) FILTER (WHERE subject = 'Reading' AND measure = 'ready') AS reading_ready
    FROM shares GROUP BY school
)
SELECT *, math_growth > 0.5 AND reading_growth > 0.5 AND math_ready > 0.5 AND reading_ready > 0.5 AS on_track
FROM w WHERE coalesce(math_growth, reading_growth, math_ready, reading_ready) IS NOT NULL
"""
)

_RESULTS_SQL = f"""
SELECT school, subject, 'growth' AS measure, CAST(NULL AS INTEGER) AS grade, n, total AS value
FROM ({ATTAINMENT_OVERALL_SKIP_MISSING_SQL}) a WHERE growth = 'Tiered'
UNION ALL
SELECT school, subject, 'exit', max(grade), max(total), max(CASE WHEN quartile = 4 THEN percent END)
FROM ({EXIT_STATUS_SQL}) e GROUP BY school, subject
"""


def restatement_report_sql(published: str = "2026-06-20 00:00:00+00") -> str:
    """Results of the exports before ``published`` next to those of all exports."""
    before = EXPORT_UPSERT_SQL.replace("FROM assessment_export", f"FROM assessment_export WHERE ExportedAt < TIMESTAMPTZ '{published}'")
    first = f"WITH first_export AS ({before}) SELECT * FROM ({_RESULTS_SQL.replace('FROM assessment_export', 'FROM first_export')}) q"
    both = f"SELECT 'first' AS set, * FROM ({first}) f UNION ALL SELECT 'now', * FROM ({on_current_export(_RESULTS_SQL)}) n"
    values = ", ".join(f"max({c}) FILTER (WHERE set = '{s}') AS {s}_{c}" for c in ("grade", "n", "value") for s in ("first", "now"))
    return f"SELECT *, now_value - first_value AS change FROM (SELECT school, subject, measure, {values} FROM ({both}) b GROUP BY school, subject, measure) w"


RESTATEMENT_REPORT_SQL = restatement_report_sql()

GROWTH_REPORT_JOB_SQL = ATTAINMENT_OVERALL_SQL
EXIT_STATUS_JOB_SQL = EXIT_SUMMARY_SQL

_REFRESHED = (
    ("season_scores", SEASON_SCORES_SQL),
    ("test_status", TEST_STATUS_SQL),
    ("student_growth", STUDENT_GROWTH_SQL),
    ("exit_status", EXIT_STATUS_SQL),
    ("attainment_overall", ATTAINMENT_OVERALL_SQL),
    ("attainment_by_grade", ATTAINMENT_BY_GRADE_SQL),
    ("attainment_by_quartile", ATTAINMENT_BY_QUARTILE_SQL),
    ("quartile_shift", QUARTILE_SHIFT_SQL),
    ("quartile_transitions", QUARTILE_TRANSITIONS_SQL),
    ("test_export", TEST_EXPORT_SQL),
)
DISTRICT_REPORT_REFRESH_SQL = (
    "SELECT report, rows FROM ("
    + "\nUNION ALL\n".join(f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql}) t" for name, sql in _REFRESHED)
    + ") r ORDER BY report"
)

# Targets year by year from every score of a student to the highest grade.
READINESS_OUTLOOK_SQL = f"""
WITH RECURSIVE goals AS ({NEXT_SPRING_GOALS_SQL}), status AS (
    SELECT Subject, Grade, RIT, CAST(ceil(NPR / 25.0) AS INTEGER) AS q FROM status_norms WHERE Season = 'Spring'
), steps AS (
    SELECT g.Subject, g.Grade, g.RIT, g.RIT + CAST(ceil(g.Growth_Goal) AS BIGINT) AS typical, g.RIT + CAST(ceil(g.Growth_Goal * m.multiplier) AS BIGINT) AS tiered
    FROM growth_norms g LEFT JOIN status s ON s.Subject = g.Subject AND s.Grade = g.Grade AND s.RIT = g.RIT
    LEFT JOIN multipliers m ON m.Grade = g.Grade + 1 AND m.Start_Q = s.q
    WHERE g.Start_Season = 'Spring' AND g.End_Season = 'Spring'
), ways AS (
    SELECT DISTINCT subject, grade AS from_grade, rit AS from_rit, CAST(grade AS INTEGER) AS grade, CAST(rit AS BIGINT) AS typical, CAST(rit AS BIGINT) AS tiered FROM goals
    UNION ALL
    SELECT w.subject, from_grade, from_rit, w.grade + 1, a.typical, b.tiered
    FROM ways w LEFT JOIN steps a ON a.Subject = w.subject AND a.Grade = w.grade AND a.RIT = w.typical
    LEFT JOIN steps b ON b.Subject = w.subject AND b.Grade = w.grade AND b.RIT = w.tiered
    WHERE w.grade < 8
), ends AS (
    SELECT w.subject, from_grade, from_rit, a.q = 4 AS typical, b.q = 4 AS tiered
    FROM ways w LEFT JOIN status a ON a.Subject = w.subject AND a.Grade = 8 AND a.RIT = w.typical
    LEFT JOIN status b ON b.Subject = w.subject AND b.Grade = 8 AND b.RIT = w.tiered
    WHERE w.grade = 8
)
SELECT school, g.subject, g.grade, count(*) AS students, avg(CAST(s.q = 4 AS INTEGER)) AS ready_now,
       avg(CAST(e.typical AS INTEGER)) AS ready_typical, avg(CAST(e.tiered AS INTEGER)) AS ready_tiered
FROM goals g LEFT JOIN status s ON s.Subject = g.subject AND s.Grade = g.grade AND s.RIT = g.rit
LEFT JOIN ends e ON e.subject = g.subject AND e.from_grade = g.grade AND e.from_rit = g.rit
GROUP BY school, g.subject, g.grade HAVING count(*) >= 15
"""


def _alike(text: str) -> str:
    return f"translate({_trimmed(text)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"


_WHITE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

EXPORT_REPAIR_SQL = f"""
WITH t AS (
    SELECT *, replace({_alike("Grade")}, 'grade ', '') AS g FROM ({EXPORT_UPSERT_SQL}) e
    WHERE {_alike("TestType")} = 'survey with goals'
), m AS (
    SELECT *, CASE WHEN g = 'k' THEN 0 WHEN regexp_full_match(g, '[0-9]+([.]0+)?') THEN CAST(split_part(g, '.', 1) AS INTEGER) END AS number,
           (SELECT min(Subject) FROM status_norms s WHERE {_alike("s.Subject")} = {_alike("t.Discipline")}) AS subject
    FROM t
), c AS (
    SELECT * REPLACE ('Survey With Goals' AS TestType, coalesce(subject, Discipline) AS Discipline,
                      CASE WHEN number = 0 THEN 'K' WHEN number IS NOT NULL THEN CAST(number AS VARCHAR) ELSE Grade END AS Grade,
                      nullif({_trimmed("StudentID")}, '') AS StudentID, nullif({_trimmed("StudentFirstName")}, '') AS StudentFirstName,
                      nullif({_trimmed("StudentLastName")}, '') AS StudentLastName)
    FROM m
)
SELECT c.* EXCLUDE (g, number, subject),
       CASE WHEN StudentID IS NULL THEN 'student' WHEN subject IS NULL THEN 'subject' WHEN number IS NULL OR number > 8 THEN 'grade'
            WHEN NOT EXISTS (SELECT 1 FROM status_norms s WHERE s.Season = 'Spring' AND s.Grade = number AND s.Subject = c.subject AND s.RIT = TestRITScore) THEN 'score'
       END AS problem
FROM c
"""
