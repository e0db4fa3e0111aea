"""Reference SQL (DuckDB dialect) for the exit-status and growth reports, used to test the Spark plans."""

from cohortlens.operators.scores_sql import STUDENT_GROWTH_SQL, TEST_STATUS_SQL, test_status_sql


def _percent(ones: str, denominator: str, sep: str = "") -> str:
    return f"CAST(CAST(round_even(100 * {ones} / {denominator}, 0) AS INTEGER) AS VARCHAR) || '{sep}%'"


def status_by_grade_sql(school: str = "school", status_sql: str = TEST_STATUS_SQL) -> str:
    """Upper-quartile shares of every reported grade; ``school`` lists the columns that tell schools apart."""
    return f"""
WITH sp AS (
    SELECT subject, {school}, grade, quartile, count(*) AS n
    FROM ({status_sql}) ts WHERE season = 'Spring'
    GROUP BY subject, {school}, grade, quartile
), t AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY subject, {school}, grade) AS BIGINT) AS total FROM sp
), u AS (
    SELECT subject, {school}, grade, quartile, n, total, n / total AS percent
    FROM t WHERE total >= 15 AND quartile IN (3, 4)
)
SELECT subject, {school}, grade, quartile, n, total, percent,
       CASE WHEN quartile = 3 THEN percent / 2
            ELSE coalesce(max(CASE WHEN quartile = 3 THEN percent END)
                          OVER (PARTITION BY subject, {school}, grade), 0) + percent / 2 END AS label_loc,
       {_percent("n", "total")} AS label
FROM u
"""


def exit_status_sql(school: str = "school", status_sql: str = TEST_STATUS_SQL) -> str:
    return f"""
SELECT subject, {school}, grade, quartile, n, total, percent, label_loc, label
FROM (SELECT *, max(grade) OVER (PARTITION BY subject, {school}) AS top FROM ({status_by_grade_sql(school, status_sql)}) x) y
WHERE grade = top
"""


STATUS_BY_GRADE_SQL = status_by_grade_sql()
EXIT_STATUS_SQL = exit_status_sql()

EXIT_STATUS_BY_DISTRICT_SQL = f"""
SELECT DistrictName AS district, school, subject, grade, quartile, n, total, percent, label_loc, label
FROM ({exit_status_sql("DistrictName, school", test_status_sql(", DistrictName"))}) e
"""

OVERALL_RULE_SQL = (
    "((grade IN (0, 1, 2, 5) AND growth_season = 'Fall-to-Spring') "
    "OR (grade IN (3, 4, 6, 7, 8) AND growth_season = 'Spring-to-Spring'))"
)


def _label(rate: str, ones: str, denominator: str) -> str:
    return f"CASE WHEN {rate} > 0.1 THEN {_percent(ones, denominator, ' ')} WHEN {rate} IS NOT NULL THEN '' END"


def attainment_sql(keys: str, where: str = "TRUE", skip_missing: bool = False, growth_sql: str = STUDENT_GROWTH_SQL) -> str:
    """Tiered and typical-only attainment per ``keys`` over growth rows meeting ``where``."""
    if skip_missing:
        tiered, typnot, dt, dn = "CASE WHEN tk > 0 THEN t1 / tk END", "CASE WHEN nk > 0 THEN n1 / nk END", "tk", "nk"
    else:
        tiered, typnot, dt, dn = "CASE WHEN tk = n THEN t1 / n END", "CASE WHEN nk = n THEN n1 / n END", "n", "n"
    return f"""
WITH k AS (
    SELECT {keys}, count(*) AS n,
           count(met_tiered) AS tk, count(*) FILTER (WHERE met_tiered = 1) AS t1,
           count(typ_not_tiered) AS nk, count(*) FILTER (WHERE typ_not_tiered = 1) AS n1
    FROM ({growth_sql}) g WHERE {where} GROUP BY {keys}
), r AS (
    SELECT *, {tiered} AS tiered, {typnot} AS typnot FROM k WHERE n >= 15
)
SELECT {keys}, n, 'Tiered' AS growth, tiered AS total, {_label("tiered", "t1", dt)} AS total_label,
       tiered / 2 AS label_loc
FROM r
UNION ALL
SELECT {keys}, n, 'Typ_not', typnot, {_label("typnot", "n1", dn)}, tiered + typnot / 2 FROM r
"""


ATTAINMENT_OVERALL_SQL = attainment_sql("subject, school", OVERALL_RULE_SQL)
ATTAINMENT_OVERALL_SKIP_MISSING_SQL = attainment_sql("subject, school", OVERALL_RULE_SQL, skip_missing=True)
ATTAINMENT_BY_GRADE_SQL = attainment_sql("school, subject, grade, growth_season")

DISTRICT_ATTAINMENT_SQL = f"""
WITH a AS ({attainment_sql("subject", OVERALL_RULE_SQL)}),
s AS (SELECT subject, count(DISTINCT school) AS schools FROM ({STUDENT_GROWTH_SQL}) g
      WHERE {OVERALL_RULE_SQL} GROUP BY subject)
SELECT a.subject, a.n, s.schools, a.growth, a.total
FROM a JOIN s ON a.subject IS NOT DISTINCT FROM s.subject
"""

def attainment_by_quartile_sql(skip_missing: bool = False) -> str:
    value, of = ("CASE WHEN known > 0 THEN ones / known END", "known") if skip_missing else ("CASE WHEN known = m THEN ones / m END", "m")
    return f"""
WITH k AS (
    SELECT subject, school, grade, growth_season, start_q, count(*) AS m, count(met_typical) AS known,
           count(*) FILTER (WHERE met_typical = 1) AS ones
    FROM ({STUDENT_GROWTH_SQL}) g GROUP BY subject, school, grade, growth_season, start_q
), c AS (
    SELECT *, CAST(sum(m) OVER (PARTITION BY subject, school, grade, growth_season) AS BIGINT) AS n FROM k
), v AS (
    SELECT *, {value} AS value FROM c WHERE n >= 15
)
SELECT subject, school, grade, growth_season, start_q, n, 'Typical' AS growth_type, value,
       value + CAST(0.05 AS DOUBLE) AS label_loc,
       CASE WHEN value >= 0.1 THEN {_percent("ones", of)} WHEN value IS NOT NULL THEN '' END AS label
FROM v
"""


ATTAINMENT_BY_QUARTILE_SQL = attainment_by_quartile_sql()
ATTAINMENT_BY_QUARTILE_SKIP_MISSING_SQL = attainment_by_quartile_sql(skip_missing=True)


def quartile_shift_sql(gated: bool = False) -> str:
    gate = "WHERE total >= 15" if gated else ""
    shares = ",\n       ".join(
        f"{'-' if k <= 2 else ''}(CASE WHEN c{k} > 0 THEN c{k} / total END) AS q{k}" for k in (1, 2, 3, 4)
    )
    counts = ", ".join(f"count(*) FILTER (WHERE q = {k}) AS c{k}" for k in (1, 2, 3, 4))
    return f"""
WITH g AS ({STUDENT_GROWTH_SQL}),
pts AS (
    SELECT school, grade, subject, growth_season,
           CASE WHEN growth_season = 'Spring-to-Spring' THEN 'Prior Spring' ELSE start_season END AS point,
           start_q AS q
    FROM g
    UNION ALL
    SELECT school, grade, subject, growth_season, end_season, end_q FROM g
), a AS (
    SELECT school, grade, subject, growth_season, point, count(*) AS total, {counts}
    FROM pts GROUP BY school, grade, subject, growth_season, point
)
SELECT school, grade, subject, growth_season,
       'Grade ' || CAST(grade AS VARCHAR) || '<br>' || coalesce(point, 'NA') AS display,
       {shares}
FROM a {gate}
"""


QUARTILE_SHIFT_SQL = quartile_shift_sql()
QUARTILE_SHIFT_GATED_SQL = quartile_shift_sql(gated=True)

QUARTILE_TRANSITIONS_SQL = f"""
WITH k AS (
    SELECT subject, school, grade, growth_season, start_q AS sq, end_q AS eq, count(*) AS total
    FROM ({STUDENT_GROWTH_SQL}) g GROUP BY subject, school, grade, growth_season, start_q, end_q
), c AS (
    SELECT *, CAST(sum(total) OVER (PARTITION BY subject, school, grade, growth_season) AS BIGINT) AS cumtotal FROM k
)
SELECT subject, school, grade, growth_season,
       'Q' || coalesce(CAST(sq AS VARCHAR), 'NA') || ' Start' AS start_q,
       'Q' || coalesce(CAST(eq AS VARCHAR), 'NA') || ' End' AS end_q,
       total, cumtotal, sq + eq AS rank
FROM c WHERE cumtotal >= 15
ORDER BY sq + eq DESC NULLS LAST, 5 DESC, 6 DESC
"""

MULTIPLIER_MATRIX_SQL = """
SELECT a.Start_Q AS starting_quartile, a.multiplier AS k_3rd, b.multiplier AS k_4th
FROM multipliers a LEFT JOIN multipliers b ON b.Grade = 4 AND b.Start_Q = a.Start_Q
WHERE a.Grade = 3
ORDER BY 1
"""

# A school's name with its district in front, so that the report above tells schools of one name apart.
GROWTH_BY_DISTRICT_SQL = f"""
WITH named AS (SELECT * REPLACE (DistrictName || chr(31) || SchoolName AS SchoolName) FROM assessment_export)
SELECT split_part(school, chr(31), 1) AS district, split_part(school, chr(31), 2) AS school, subject, n, growth, total, total_label, label_loc
FROM ({ATTAINMENT_OVERALL_SQL.replace("FROM assessment_export", "FROM named")}) a
"""

# Rates with Wilson intervals; all rows of a student count as alike, rows without an id as a student each.
ATTAINMENT_INTERVALS_SQL = f"""
WITH named AS (SELECT * REPLACE (DistrictName || chr(31) || SchoolName AS SchoolName) FROM assessment_export),
students AS (
    SELECT split_part(school, chr(31), 1) AS district, split_part(school, chr(31), 2) AS school, subject, student_id,
           count(*) AS c, sum(met_tiered) AS met
    FROM ({STUDENT_GROWTH_SQL.replace("FROM assessment_export", "FROM named")}) g
    WHERE met_tiered IS NOT NULL AND {OVERALL_RULE_SQL} GROUP BY ALL
),
schools AS (
    SELECT district, school, subject, CAST(sum(c) AS BIGINT) AS n, sum(met) AS met,
           sum(c) * sum(c) / sum(CASE WHEN student_id IS NULL THEN c ELSE c * c END) AS students
    FROM students GROUP BY ALL
),
rated AS (
    SELECT *, met / n AS rate, sum(met) OVER d / sum(n) OVER d AS district_rate
    FROM schools WINDOW d AS (PARTITION BY district, subject)
),
bounds AS (
    SELECT *, (rate + 3.8416e0 / (2 * students)) / (1 + 3.8416e0 / students) AS middle,
           1.96e0 * sqrt(rate * (1 - rate) / students + 3.8416e0 / (4 * students * students)) / (1 + 3.8416e0 / students) AS reach
    FROM rated WHERE n >= 15
)
SELECT district, school, subject, n, students, rate, middle - reach AS low, middle + reach AS high, district_rate,
       CASE WHEN district_rate < middle - reach THEN 'above' WHEN district_rate > middle + reach THEN 'below' ELSE 'level' END AS stands
FROM bounds
"""
