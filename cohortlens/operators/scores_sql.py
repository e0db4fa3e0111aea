"""Reference SQL (DuckDB dialect) for the row-level scoring tables, used to test the Spark plans.

Each constant is a complete query over tables registered under their own names:
assessment_export, status_norms, growth_norms and multipliers.
"""

def season_scores_sql(extra: str = "") -> str:
    """Season scores; ``extra`` names more export columns to keep, each after a comma."""
    return rf"""
WITH rec AS (
    SELECT Discipline AS subject, SchoolName AS school,
           CASE WHEN Grade = 'K' THEN 0
                ELSE TRY_CAST(NULLIF(regexp_extract(Grade, '^\s*([0-9]+)\s*$', 1), '') AS INTEGER) END AS grade,
           StudentID AS student_id, StudentFirstName AS first_name, StudentLastName AS last_name{extra},
           TestRITScore - FallToSpringObservedGrowth AS fall,
           TestRITScore - FallToSpringObservedGrowth + FallToWinterObservedGrowth AS winter,
           TestRITScore AS spring,
           TestRITScore - SpringToSpringObservedGrowth AS prior
    FROM assessment_export
    WHERE TestType = 'Survey With Goals'
), kept AS (
    SELECT * FROM rec WHERE grade <= 8
), long AS (
    SELECT subject, school, grade, student_id, first_name, last_name{extra}, 'Fall' AS season, fall AS rit, 0 AS prior_spring
    FROM kept WHERE fall IS NOT NULL
    UNION ALL
    SELECT subject, school, grade, student_id, first_name, last_name{extra}, 'Winter', winter, 0 FROM kept WHERE winter IS NOT NULL
    UNION ALL
    SELECT subject, school, grade, student_id, first_name, last_name{extra}, 'Spring', spring, 0 FROM kept WHERE spring IS NOT NULL
    UNION ALL
    SELECT subject, school, grade - 1, student_id, first_name, last_name{extra}, 'Spring', prior, 1 FROM kept WHERE prior IS NOT NULL
)
SELECT l.subject, l.school, l.grade, l.student_id, l.first_name, l.last_name, l.season, l.rit, l.prior_spring,
       n.NPR AS npr{extra}
FROM long l
LEFT JOIN status_norms n ON n.Grade = l.grade AND n.Subject = l.subject AND n.RIT = l.rit AND n.Season = l.season
"""


SEASON_SCORES_SQL = season_scores_sql()


def status_rows_sql(extra: str = "") -> str:
    return f"""
SELECT subject, school, CASE WHEN prior_spring = 1 THEN grade + 1 ELSE grade END AS grade,
       student_id, first_name, last_name,
       CASE WHEN prior_spring = 1 THEN 'Prior Spring' ELSE season END AS season,
       rit, prior_spring, npr, CAST(ceil(npr / 25.0) AS INTEGER) AS quartile{extra}
FROM ({season_scores_sql(extra)}) ss
"""


STATUS_ROWS_SQL = status_rows_sql()


def test_status_sql(extra: str = "") -> str:
    return f"""
WITH s AS ({status_rows_sql(extra)}),
g AS (SELECT grade, subject, season, count(*) AS n_tested FROM s GROUP BY grade, subject, season)
SELECT s.subject, s.school, s.grade, s.student_id, s.first_name, s.last_name, s.season, s.rit, s.prior_spring,
       s.npr, s.quartile, g.n_tested{extra}
FROM s JOIN g ON s.grade = g.grade AND s.subject IS NOT DISTINCT FROM g.subject AND s.season = g.season
WHERE g.n_tested >= 15
"""


TEST_STATUS_SQL = test_status_sql()

GROWTH_STARTS_SQL = f"""
SELECT s.subject, s.school, CASE WHEN s.prior_spring = 1 THEN s.grade + 1 ELSE s.grade END AS grade, s.student_id,
       CASE WHEN s.season = 'Fall' THEN 'Fall-to-Spring' WHEN s.season = 'Spring' THEN 'Spring-to-Spring' END
           AS growth_season,
       s.rit AS start_rit, s.npr AS start_npr, g.Growth_Goal AS typical_goal, s.season AS start_season
FROM ({SEASON_SCORES_SQL}) s
LEFT JOIN (SELECT * FROM growth_norms WHERE End_Season = 'Spring') g
  ON g.Subject = s.subject AND g.Grade = s.grade AND g.Start_Season = s.season AND g.RIT = s.rit
WHERE s.season = 'Fall' OR s.prior_spring = 1
"""


def _scored_growth(pairs: str, min_n: int = 15) -> str:
    """Goals, flags and the district gate (groups of at least ``min_n``) over a start/end pair query."""
    return f"""
WITH p AS ({pairs}),
scored AS (
    SELECT p.subject, p.school, p.grade, p.student_id, p.growth_season, p.start_rit, p.end_rit,
           CAST(ceil(p.start_npr / 25.0) AS INTEGER) AS start_q, CAST(ceil(p.end_npr / 25.0) AS INTEGER) AS end_q,
           p.typical_goal, p.start_season, p.end_season, m.multiplier,
           CAST(ceil(p.typical_goal * m.multiplier) AS BIGINT) AS tiered_goal,
           p.end_rit - p.start_rit AS growth
    FROM p LEFT JOIN multipliers m ON m.Grade = p.grade AND m.Start_Q = CAST(ceil(p.start_npr / 25.0) AS INTEGER)
), flagged AS (
    SELECT *, CAST(growth >= typical_goal AS INTEGER) AS met_typical,
           CAST(growth >= tiered_goal AS INTEGER) AS met_tiered
    FROM scored
), full_rows AS (
    SELECT *, CASE WHEN met_typical = 1 AND met_tiered = 0 THEN 1
                   WHEN met_typical = 0 OR met_tiered = 1 THEN 0 END AS typ_not_tiered
    FROM flagged
), g AS (
    SELECT grade, subject, growth_season, count(*) AS n_tested FROM full_rows GROUP BY grade, subject, growth_season
)
SELECT f.subject, f.school, f.grade, f.student_id, f.growth_season, f.start_rit, f.end_rit, f.start_q, f.end_q,
       f.typical_goal, f.start_season, f.end_season, f.multiplier, f.tiered_goal, f.growth, f.met_typical,
       f.met_tiered, f.typ_not_tiered, g.n_tested
FROM full_rows f
JOIN g ON f.grade = g.grade AND f.subject IS NOT DISTINCT FROM g.subject AND f.growth_season = g.growth_season
WHERE g.n_tested >= {min_n}
"""


_PAIRS_SQL = f"""
    WITH st AS ({GROWTH_STARTS_SQL}),
    ends AS (SELECT subject, school, grade, student_id, rit AS end_rit, npr AS end_npr
             FROM ({SEASON_SCORES_SQL}) x WHERE season = 'Spring')
    SELECT st.*, e.end_rit, e.end_npr, CASE WHEN e.end_rit IS NOT NULL THEN 'Spring' END AS end_season
    FROM st LEFT JOIN ends e
      ON st.subject IS NOT DISTINCT FROM e.subject AND st.school IS NOT DISTINCT FROM e.school
     AND st.grade IS NOT DISTINCT FROM e.grade AND st.student_id IS NOT DISTINCT FROM e.student_id
"""

STUDENT_GROWTH_SQL = _scored_growth(_PAIRS_SQL)

# Pairs each start score with the spring score of its own export row, by position in the export.
STUDENT_GROWTH_OWN_RECORD_SQL = _scored_growth(
    r"""
    WITH rec AS (
        SELECT row_number() OVER () AS rid, Discipline AS subject, SchoolName AS school,
               CASE WHEN Grade = 'K' THEN 0
                    ELSE TRY_CAST(NULLIF(regexp_extract(Grade, '^\s*([0-9]+)\s*$', 1), '') AS INTEGER) END AS grade,
               StudentID AS student_id,
               TestRITScore - FallToSpringObservedGrowth AS fall,
               TestRITScore AS spring,
               TestRITScore - SpringToSpringObservedGrowth AS prior
        FROM assessment_export WHERE TestType = 'Survey With Goals'
    ), kept AS (SELECT * FROM rec WHERE grade <= 8 AND spring IS NOT NULL),
    starts AS (
        SELECT rid, subject, school, grade, grade AS test_grade, student_id, 'Fall' AS season, fall AS rit, spring
        FROM kept WHERE fall IS NOT NULL
        UNION ALL
        SELECT rid, subject, school, grade, grade - 1, student_id, 'Spring', prior, spring FROM kept WHERE prior IS NOT NULL
    )
    SELECT s.subject, s.school, s.grade, s.student_id,
           CASE WHEN s.season = 'Fall' THEN 'Fall-to-Spring' ELSE 'Spring-to-Spring' END AS growth_season,
           s.rit AS start_rit, sn.NPR AS start_npr, g.Growth_Goal AS typical_goal, s.season AS start_season,
           s.spring AS end_rit, en.NPR AS end_npr, 'Spring' AS end_season
    FROM starts s
    LEFT JOIN status_norms sn ON sn.Grade = s.test_grade AND sn.Subject = s.subject AND sn.RIT = s.rit
                             AND sn.Season = s.season
    LEFT JOIN status_norms en ON en.Grade = s.grade AND en.Subject = s.subject AND en.RIT = s.spring
                             AND en.Season = 'Spring'
    LEFT JOIN (SELECT * FROM growth_norms WHERE End_Season = 'Spring') g
      ON g.Subject = s.subject AND g.Grade = s.test_grade AND g.Start_Season = s.season AND g.RIT = s.rit
    """
)

# Student growth before the district gate (every pair), for the gate and pairing reports.
GROWTH_ROWS_SQL = _scored_growth(_PAIRS_SQL, min_n=0)
