"""Runnable queries over a folder of district tables.

Each function takes a Spark session and a folder holding ``assessment_export.parquet``,
``status_norms.parquet``, ``growth_norms.parquet`` and ``multipliers.parquet`` and returns
the query's DataFrame over every school. Queries that write files put them in a fresh
folder under the session's checkpoint directory (see :mod:`cohortlens.plans.workspace`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import approx as approx_ops
from cohortlens.operators import cells, checks, effects, exports, intervals, outlook, peers, percentiles, protection, repair, reports, views
from cohortlens.operators.upsert import latest_versions
from cohortlens.plans import jobs
from cohortlens.plans.district import District
from cohortlens.plans.workspace import checkpointed, new_work_dir
from cohortlens.sources.export import ingest_export, read_export, select_export
from cohortlens.sources.norms import Norms
from cohortlens.sources.sinks import read_csv_table, write_csv, written
from cohortlens.streaming.ingest import upsert_batch


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a district folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_district(spark: SparkSession, tables_dir: str) -> District:
    """Export and lookups of a district folder."""
    return District.load(
        spark,
        table_path(tables_dir, "assessment_export"),
        table_path(tables_dir, "status_norms"),
        table_path(tables_dir, "growth_norms"),
        table_path(tables_dir, "multipliers"),
    )


def load_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export of a district folder, columns typed by name."""
    return read_export(spark, table_path(tables_dir, "assessment_export"))


def load_norms(spark: SparkSession, tables_dir: str, validate: bool = True) -> Norms:
    """The lookups of a district folder, each read when needed and refused if invalid unless ``validate`` is off."""
    return Norms.load(
        spark,
        table_path(tables_dir, "status_norms"),
        table_path(tables_dir, "growth_norms"),
        table_path(tables_dir, "multipliers"),
        validate=validate,
    )


# Row-level scoring tables.


def season_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fall, winter, spring and prior-spring score of every kept test, with its national percentile."""
    return load_district(spark, tables_dir).season_scores


def test_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season scores with quartile, in grade/subject/season groups of at least 15 scores district-wide."""
    return load_district(spark, tables_dir).test_status


def student_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start scores paired with every spring score of the student record, goals and met flags, gated."""
    return load_district(spark, tables_dir).student_growth


def student_growth_own_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start scores paired only with their own row's spring score, goals and met flags, gated."""
    return load_district(spark, tables_dir).student_growth_own_record


def test_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long per-test download: every gated season score with names, percentile and quartile."""
    return exports.test_export(load_district(spark, tables_dir).test_status)


def student_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide per-student download; of repeated tests the latest counts."""
    return exports.student_summary(load_district(spark, tables_dir).dated_test_status)


def school_growth(spark: SparkSession, tables_dir: str, school: str | None = None) -> DataFrame:
    """Growth rows of one school (every school when none is given), after the district gate."""
    return views.school_growth(load_district(spark, tables_dir).student_growth, school)


# Reports.


def exit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third- and top-quartile shares of each school's oldest reported grade, per subject."""
    return reports.exit_status(load_district(spark, tables_dir).status_cells)


def exit_status_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit status with schools of the same name in two districts kept apart."""
    district = load_district(spark, tables_dir)
    rows = district.status_with(F.col("DistrictName").alias("district"))
    return reports.exit_status_by_district(cells.status_cells(rows, ("district",)))


def status_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third- and top-quartile shares of every reported grade, per school and subject."""
    return reports.status_by_grade(load_district(spark, tables_dir).status_cells)


def attainment_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered and typical-only goal attainment per school and subject under the main-season rule."""
    return reports.attainment_overall(load_district(spark, tables_dir).growth_cells)


def growth_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall attainment with schools of the same name in two districts kept apart."""
    overall = reports.attainment_overall(load_district(spark, tables_dir).by_district.growth_cells)
    return overall.select("school.district", "school.school", "subject", *reports.ATTAINMENT_MEASURES)


def attainment_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's tiered attainment with its interval, and whether it differs from the district's."""
    return intervals.attainment_intervals(load_district(spark, tables_dir).by_district.student_growth)


def school_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each school's students outgrow the typical goal, beyond what chance explains."""
    return effects.school_effects(load_district(spark, tables_dir).by_district.student_growth)


def similar_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten schools for each one whose students started from the most similar quartiles."""
    return peers.similar_schools(load_district(spark, tables_dir).by_district.growth_cells)


def protected_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth counts per school and grade with totals, without small groups and what would reveal them."""
    return protection.protected_growth(load_district(spark, tables_dir).growth_cells)


def growth_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The percentile lines of every cohort; each growth row is written with its growth percentile."""
    growth = current_district(spark, tables_dir, details=False).student_growth
    out = new_work_dir(spark, "growth_percentiles")
    lines = written(spark, percentiles.percentile_lines(growth), f"{out}/lines")
    percentiles.with_growth_percentile(growth, lines).write.parquet(f"{out}/growth_rows")
    return lines


def attainment_overall_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall attainment counting only students whose goal could be judged."""
    return reports.attainment_overall(load_district(spark, tables_dir).growth_cells, skip_missing=True)


def attainment_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered and typical-only attainment per school, subject, grade and growth season."""
    return reports.attainment_by_grade(load_district(spark, tables_dir).growth_cells)


def attainment_by_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical-goal rate per cohort and starting quartile, cohorts of at least 15."""
    return reports.attainment_by_quartile(load_district(spark, tables_dir).growth_cells)


def attainment_by_quartile_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical-goal rate per starting quartile, counting only students whose goal could be judged."""
    return reports.attainment_by_quartile(load_district(spark, tables_dir).growth_cells, skip_missing=True)


def district_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attainment per subject pooling every school, with the number of schools."""
    return reports.district_attainment(load_district(spark, tables_dir).growth_cells)


def quartile_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile shares of each cohort at its start and end point, lower quartiles negative."""
    return reports.quartile_shift(load_district(spark, tables_dir).growth_cells)


def quartile_shift_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile shift of cohorts with at least 15 growth rows only."""
    return reports.quartile_shift(load_district(spark, tables_dir).growth_cells, gated=True)


def quartile_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-to-end quartile counts per cohort of at least 15, in chart order."""
    return reports.quartile_transitions(load_district(spark, tables_dir).growth_cells)


def multiplier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier multipliers of grades 3 and 4 side by side per starting quartile."""
    return reports.multiplier_matrix(load_norms(spark, tables_dir).multipliers)


# Chart and selector views: every school, subject and season unless values are given.


def growth_summary(spark: SparkSession, tables_dir: str, school: str | None = None) -> DataFrame:
    """Overall-growth chart data: typical-only and tiered rates and their stacked total."""
    return views.growth_summary(attainment_overall(spark, tables_dir), school)


def exit_summary(spark: SparkSession, tables_dir: str, school: str | None = None) -> DataFrame:
    """Exit-status chart data: college-ready and third-quartile shares and their total."""
    return views.exit_summary(exit_status(spark, tables_dir), school)


def exit_grades(spark: SparkSession, tables_dir: str, school: str | None = None) -> DataFrame:
    """The exit grade(s) reported for each school."""
    return views.exit_grades(exit_status(spark, tables_dir), school)


def grade_summary(
    spark: SparkSession, tables_dir: str, school: str | None = None, growth_season: str | None = None
) -> DataFrame:
    """Growth-by-grade chart data with 'Subject<br>grade' categories."""
    return views.grade_summary(attainment_by_grade(spark, tables_dir), school, growth_season)


def quartile_summary(
    spark: SparkSession,
    tables_dir: str,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
) -> DataFrame:
    """Growth-by-starting-quartile chart data, one column per quartile."""
    return views.quartile_summary(attainment_by_quartile(spark, tables_dir), school, subject, growth_season)


def shift_summary(
    spark: SparkSession,
    tables_dir: str,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
) -> DataFrame:
    """Quartile-shift chart data in chart order."""
    return views.shift_summary(quartile_shift(spark, tables_dir), school, subject, growth_season)


def transition_edges(
    spark: SparkSession,
    tables_dir: str,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
    grade: int | None = None,
) -> DataFrame:
    """Weighted edge list of the quartile flow chart."""
    return views.transition_edges(quartile_transitions(spark, tables_dir), school, subject, growth_season, grade)


def school_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools with growth results."""
    return views.school_list(load_district(spark, tables_dir).growth_cells)


def subject_list(spark: SparkSession, tables_dir: str, school: str | None = None) -> DataFrame:
    """Subjects with growth results per school."""
    return views.subject_list(load_district(spark, tables_dir).growth_cells, school)


def growth_season_list(spark: SparkSession, tables_dir: str, school: str | None = None) -> DataFrame:
    """Growth seasons present per school."""
    return views.growth_season_list(load_district(spark, tables_dir).growth_cells, school)


def test_season_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test seasons present after the status gate."""
    return views.test_season_list(load_district(spark, tables_dir).status_cells)


def transition_grades(
    spark: SparkSession,
    tables_dir: str,
    school: str | None = None,
    subject: str | None = None,
    growth_season: str | None = None,
) -> DataFrame:
    """Grades that passed the transition gate per school, subject and growth season."""
    return views.transition_grades(quartile_transitions(spark, tables_dir), school, subject, growth_season)


# Data-quality checks.


def export_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows per school by the reason season scoring drops them (or 'kept')."""
    return checks.export_filter_audit(load_export(spark, tables_dir))


def missing_norm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score groups with scores that found no national percentile."""
    return checks.missing_norm_report(load_district(spark, tables_dir).season_scores)


def repeated_record_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with several kept rows for one subject and school."""
    return checks.repeated_record_check(load_export(spark, tables_dir))


def grade_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with kept rows in two consecutive grades of one school and subject."""
    return checks.grade_conflict_check(load_export(spark, tables_dir))


def multi_school_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students tested in more than one school in one subject."""
    return checks.multi_school_students(load_export(spark, tables_dir))


def suppression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every size-gate group of the status and growth tables and whether it passed."""
    district = load_district(spark, tables_dir)
    return checks.suppression_report(district.raw_status_cells, district.raw_growth_cells)


def growth_pairing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth rows per cohort against its start scores, exposing multiplied records."""
    district = load_district(spark, tables_dir)
    return checks.growth_pairing_check(district.growth_cells, district.season_scores, district.norms)


# Approximate statistics.


def local_quartile_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate district quartile cut scores per subject, grade and season."""
    return approx_ops.local_quartile_cuts(load_district(spark, tables_dir).status_rows)


def distinct_students_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct students and exact kept rows per school and subject."""
    return approx_ops.distinct_students_approx(load_export(spark, tables_dir))


def growth_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median gain and mean typical goal per reported cohort."""
    district = load_district(spark, tables_dir)
    summary = checkpointed(approx_ops.cohort_growth_summary(district.growth_rows))
    return approx_ops.growth_median_approx(summary, district.gate_bound)


# Loading, downloads and the current export table.


def export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export table, written under the work folder and read back."""
    out = new_work_dir(spark, "export_ingest")
    typed = ingest_export(spark.read.parquet(table_path(tables_dir, "assessment_export")))
    return written(spark, typed, f"{out}/export")


def norms_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation table of the three lookups (scoring refuses any lookup marked not valid)."""
    return load_norms(spark, tables_dir, validate=False).check_frame(spark)


def _csv_round_trip(spark: SparkSession, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Write ``df`` as a compressed CSV download under a fresh work folder and read it back by column name."""
    out = write_csv(df, f"{new_work_dir(spark, name)}/{name}", partition_by, compression="gzip")
    return read_csv_table(spark, out, df.schema, partition_by)


def student_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide student summary as a CSV download, read back."""
    return _csv_round_trip(spark, student_summary(spark, tables_dir), "student_summary")


def test_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long per-test table as a CSV download, read back."""
    return _csv_round_trip(spark, test_export(spark, tables_dir), "test_export")


def school_growth_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-school growth CSV folders, read back with the school taken from the folder name."""
    return _csv_round_trip(spark, student_growth(spark, tables_dir), "school_growth", ["school"])


def export_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current export table: the export upserted by TestID into an empty table."""
    return upsert_batch(spark, load_export(spark, tables_dir), f"{new_work_dir(spark, 'export_upsert')}/current_export", 0)


# Export columns that no score depends on, and those that only tables naming students need.
NOT_SCORED = ("TermName", "TestDurationMinutes", "TestStandardError")
STUDENT_DETAILS = ("StudentFirstName", "StudentLastName", "TestStartDate")


def current_district(spark: SparkSession, tables_dir: str, before: str | None = None, details: bool = True) -> District:
    """A district scored on the latest version of each test, as far as exported before a time.

    Columns that scoring doesn't read are NULL, without ``details`` also names and test dates, so that
    finding the latest versions moves only what the report needs.
    """
    export = load_export(spark, tables_dir).drop(*NOT_SCORED, *(() if details else STUDENT_DETAILS))
    if before:
        export = export.where(F.col("ExportedAt") < F.to_timestamp(F.lit(before)))
    return District(select_export(checkpointed(latest_versions(export))), load_norms(spark, tables_dir))


def attainment_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall attainment on the latest version of each test."""
    return reports.attainment_overall(current_district(spark, tables_dir, details=False).growth_cells)


def student_summary_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide student summary on the latest version of each test, as a CSV download, read back."""
    summary = exports.student_summary(current_district(spark, tables_dir).dated_test_status)
    return _csv_round_trip(spark, summary, "student_summary_current")


def next_spring_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's typical and tiered target score for next spring."""
    district = current_district(spark, tables_dir)
    return outlook.next_spring_goals(district.export, district.norms)


def readiness_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students ready today and on leaving grade 8 if they meet their goals every year."""
    district = current_district(spark, tables_dir)
    return outlook.readiness_outlook(outlook.next_spring_goals(district.export, district.norms), district.norms)


def export_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mended export; rows without a problem are written as an export, the rest to a table beside it."""
    out = new_work_dir(spark, "export_repair")
    mended = repair.repair_export(latest_versions(load_export(spark, tables_dir)), load_norms(spark, tables_dir))
    mended = written(spark, mended, f"{out}/mended")
    mended.where("problem is null").drop("problem").write.parquet(f"{out}/assessment_export.parquet")
    mended.where("problem is not null").write.parquet(f"{out}/quarantine.parquet")
    return mended


def school_success_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools on track in growth and exit status, in both mathematics and reading."""
    district = current_district(spark, tables_dir, details=False)
    return outlook.school_success(district.growth_cells, reports.exit_status(district.status_cells))


def restatement_report(spark: SparkSession, tables_dir: str, published: str = "2026-06-20T00:00:00Z") -> DataFrame:
    """How exports since the publication time changed each school's growth and exit results."""
    results = []
    for before in (published, None):
        district = current_district(spark, tables_dir, before, details=False)
        growth = reports.attainment_overall(district.growth_cells, skip_missing=True)
        results.append(outlook.published_results(growth, reports.exit_status(district.status_cells)))
    return outlook.restatement_report(*results)


# Whole-district jobs.


def _job(job, spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Run a whole-district job on the folder's tables, writing under a fresh work folder."""
    return job(
        spark,
        table_path(tables_dir, "assessment_export"),
        table_path(tables_dir, "status_norms"),
        table_path(tables_dir, "growth_norms"),
        table_path(tables_dir, "multipliers"),
        new_work_dir(spark, name),
    )


def growth_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole growth job: scores, growth and the five growth reports written; returns overall attainment."""
    return _job(jobs.growth_report_job, spark, tables_dir, "growth_report_job")


def exit_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole exit status job: test status and exit status written; returns the exit summary."""
    return _job(jobs.exit_status_job, spark, tables_dir, "exit_status_job")


def district_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites every report and download of the district; returns each output's row count."""
    return _job(jobs.district_report_refresh, spark, tables_dir, "district_report_refresh")
