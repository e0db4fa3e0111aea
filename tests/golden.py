"""Hand-checkable inputs: invented lookups and a small export built in the test session.

All values here are made up for the tests; they are not real norms or students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.district import District
from cohortlens.sources.export import EXPORT_SCHEMA, select_export
from cohortlens.sources.norms import Norms

# Invented subject offsets; grade -1 is left out so a kindergartner's prior spring has no norm.
SUBJECT_OFFSET = {"Mathematics": 0, "Reading": 1, "Science": 2}
# Invented season lags of the percentile centre.
SEASON_LAG = {"Fall": 9, "Winter": 4, "Spring": 0}
# Invented base gains per (start season, end season).
GROWTH_BASE = {("Fall", "Spring"): 9, ("Spring", "Spring"): 6, ("Fall", "Winter"): 4}
# Invented multipliers: grades 0-3 and 4-8, quartiles 1-4.
MULTIPLIERS = {"low": (1.75, 1.5, 1.25, 1.0), "high": (2.25, 2.0, 1.5, 1.25)}


def _npr(grade: int, subject: str, rit: int, season: str) -> int:
    """NPR = 50 + 2 (RIT - centre) + RIT % 2, clamped to 1..99, centre = 160 + 8 grade - lag + offset."""
    centre = 160 + 8 * grade - SEASON_LAG[season] + SUBJECT_OFFSET[subject]
    return max(1, min(99, 50 + 2 * (rit - centre) + rit % 2))


def _goal(grade: int, rit: int, start: str, end: str) -> float:
    """Growth_Goal = base - (grade div 2) + ((300 - RIT) div 50)."""
    return float(GROWTH_BASE[(start, end)] - grade // 2 + (300 - rit) // 50)


_GRID = [(g, s, r) for g in range(9) for s in SUBJECT_OFFSET for r in range(100, 301)]
_CACHE: dict = {}


def status_norms(spark: SparkSession) -> DataFrame:
    rows = [(g, s, r, season, _npr(g, s, r, season)) for g, s, r in _GRID for season in SEASON_LAG]
    return spark.createDataFrame(rows, "Grade int, Subject string, RIT int, Season string, NPR int")


def growth_norms(spark: SparkSession) -> DataFrame:
    rows = [(s, g, start, end, r, _goal(g, r, start, end)) for g, s, r in _GRID for start, end in GROWTH_BASE]
    return spark.createDataFrame(
        rows, "Subject string, Grade int, Start_Season string, End_Season string, RIT int, Growth_Goal double"
    )


def multipliers(spark: SparkSession) -> DataFrame:
    rows = [
        (grade, q, MULTIPLIERS["low" if grade <= 3 else "high"][q - 1]) for grade in range(9) for q in range(1, 5)
    ]
    return spark.createDataFrame(rows, "Grade int, Start_Q int, multiplier double")


def invented_norms(spark: SparkSession, multiplier_rows: DataFrame | None = None) -> Norms:
    """The invented lookups, validated; built once per session unless multipliers are given."""
    if multiplier_rows is not None:
        return Norms.from_frames(status_norms(spark), growth_norms(spark), multiplier_rows)
    key = spark.sparkContext.applicationId
    if key not in _CACHE:
        _CACHE[key] = Norms.from_frames(
            status_norms(spark).cache(), growth_norms(spark).cache(), multipliers(spark).cache()
        )
    return _CACHE[key]


def export_rows(templates) -> list[dict]:
    """Expand (copies, school, grade, score, f2s, f2w, s2s, test_type) templates, one student id per copy."""
    rows, next_id = [], 1
    for copies, school, grade, score, f2s, f2w, s2s, test_type in templates:
        for _ in range(copies):
            rows.append(
                {
                    "TestID": next_id,
                    "SchoolName": school,
                    "StudentID": f"{next_id:04d}",
                    "StudentFirstName": f"F{next_id}",
                    "StudentLastName": f"L{next_id}",
                    "Grade": grade,
                    "Discipline": "Mathematics",
                    "TestType": test_type,
                    "TestRITScore": score,
                    "FallToSpringObservedGrowth": f2s,
                    "FallToWinterObservedGrowth": f2w,
                    "SpringToSpringObservedGrowth": s2s,
                }
            )
            next_id += 1
    return rows


GOAL = "Survey With Goals"
# The golden export: 23 invented rows whose results can be worked out by hand.
GOLDEN = [
    (6, "North", "2", 190, 20, 8, 14, GOAL),  # T1
    (5, "North", "2", 170, 11, None, None, GOAL),  # T2
    (5, "North", "2", 180, 4, None, None, GOAL),  # T3
    (4, "South", "2", 150, 0, None, None, GOAL),  # T4
    (1, "North", "2", 190, 20, 8, 14, "Survey"),  # T5, wrong test type
    (1, "North", "9", 190, 20, 8, 14, GOAL),  # T6, high school
    (1, "North", "PK", 190, 20, 8, 14, GOAL),  # T7, pre-kindergarten
]


def export_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [{f.name: r.get(f.name) for f in EXPORT_SCHEMA.fields} for r in rows]
    return select_export(spark.createDataFrame(full, EXPORT_SCHEMA))


def district(spark: SparkSession, rows: list[dict], norms: Norms | None = None) -> District:
    return District(export_frame(spark, rows), norms or invented_norms(spark))
