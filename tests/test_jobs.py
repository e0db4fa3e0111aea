"""Whole-district jobs: lookups validated first, every table written, re-runs give the same outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

import support
from cohortlens.operators import reports_sql, scores_sql
from cohortlens.plans import jobs
from cohortlens.plans import queries as q
from cohortlens.sources.norms import InvalidLookupError


def _paths(tables_dir: str):
    return [q.table_path(tables_dir, t) for t in ("assessment_export", "status_norms", "growth_norms", "multipliers")]


def test_growth_job_writes_its_side_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-job-")
    jobs.growth_report_job(spark, *_paths(small_dir), out)
    out = jobs.latest_run(spark, out)
    written = set(os.listdir(out))
    assert {"season_scores", "student_growth", *jobs.GROWTH_REPORTS} <= written
    support.assert_same_rows(spark.read.parquet(f"{out}/season_scores"), scores_sql.SEASON_SCORES_SQL, small_dir)
    support.assert_same_rows(spark.read.parquet(f"{out}/student_growth"), scores_sql.STUDENT_GROWTH_SQL, small_dir)
    support.assert_same_rows(
        spark.read.parquet(f"{out}/attainment_by_quartile"), reports_sql.ATTAINMENT_BY_QUARTILE_SQL, small_dir
    )


def test_refresh_twice_gives_the_same_outputs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-refresh-")
    first = sorted(tuple(r) for r in jobs.district_report_refresh(spark, *_paths(small_dir), out).collect())
    first_run = jobs.latest_run(spark, out)
    second = sorted(tuple(r) for r in jobs.district_report_refresh(spark, *_paths(small_dir), out).collect())
    assert first == second
    assert jobs.latest_run(spark, out) != first_run
    out = jobs.latest_run(spark, out)
    assert {name for name, _ in first} == set(jobs.REFRESH_REPORTS)
    schools = [d for d in os.listdir(f"{out}/downloads/school_growth") if d.startswith("school=")]
    assert schools and os.path.exists(f"{out}/downloads/test_export/_SUCCESS")
    support.assert_same_rows(spark.read.parquet(f"{out}/exit_status"), reports_sql.EXIT_STATUS_SQL, small_dir)


def test_job_refuses_an_invalid_lookup_before_writing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-bad-lookup-")
    multipliers = spark.read.parquet(q.table_path(small_dir, "multipliers"))
    # A lookup made invalid for the test: one key repeated.
    multipliers.unionByName(multipliers.limit(1)).write.parquet(f"{folder}/multipliers.parquet")
    out = os.path.join(folder, "out")
    paths = _paths(small_dir)
    with pytest.raises(InvalidLookupError):
        jobs.district_report_refresh(spark, paths[0], paths[1], paths[2], f"{folder}/multipliers.parquet", out)
    assert not os.path.exists(out)


def test_status_reports_run_without_growth_norms(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-status-only-")
    for name in ("assessment_export", "status_norms"):
        os.symlink(q.table_path(small_dir, name), q.table_path(folder, name))
    support.assert_same_rows(q.exit_status(spark, folder), reports_sql.EXIT_STATUS_SQL, small_dir)
    assert q.exit_status_job(spark, folder).count()
