"""Mending an export: odd spellings, and what stays as it is. The spellings are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import support
from cohortlens.operators.repair import mended_grade, repair_export
from cohortlens.plans import queries as q


def test_grades(spark):
    expected = {
        "K": "K", " k ": "K", "0": "K", "00.0": "K", "grade K": "K", "03": "3", "5.0": "5", "Grade 6": "6", "GRADE 07": "7", "12": "12",
        "PK": None, "": None, "5.5": None, "6th": None, "grade": None, "-1": None, "٣": None, None: None,
    }
    rows = spark.createDataFrame([(g,) for g in expected], "grade string").select("grade", mended_grade(F.col("grade")).alias("m")).collect()
    assert {r.grade: r.m for r in rows} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mending_again_changes_nothing_and_reports_can_read_the_result(spark, scale):
    folder = support.data_dir(scale)
    norms = q.load_norms(spark, folder)
    mended = q.export_repair(spark, folder).cache()
    again = repair_export(mended.drop("problem"), norms)
    assert mended.exceptAll(again).count() == again.exceptAll(mended).count() == 0
    good = q.District(mended.where("problem is null").drop("problem"), norms)
    assert good.season_scores.where("season = 'Spring' and prior_spring = 0").count() == mended.where("problem is null").count()
    assert good.season_scores.where("season = 'Spring' and prior_spring = 0 and npr is null").count() == 0
