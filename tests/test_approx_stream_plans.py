"""Approximate statistics against exact brute force, the current export table under a restarting
stream, and the shape of the physical plans (broadcast lookups, no Python, gates without windows)."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import support
from pyspark.sql import functions as F

from cohortlens.operators import approx, exports_sql, reports, scores
from cohortlens.operators.scores_sql import STATUS_ROWS_SQL, STUDENT_GROWTH_SQL
from cohortlens.operators.upsert import latest_versions
from cohortlens.plans import queries as q
from cohortlens.sources.export import EXPORT_SCHEMA
from cohortlens.streaming import ingest
from cohortlens.streaming.ingest import current_export, current_report, report_after_batch, stream_exports, upsert_batch


def _within(value, ordered: list, q_: float) -> bool:
    """value sits at a position r of the sorted list with |r - q n| <= 0.01 n + 1."""
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - q_ * n) <= 0.01 * n + 1 for r in positions)


def test_local_quartile_cuts_against_sorted_scores(spark, small_dir):
    _, rows = support.duck_rows(f"SELECT subject, grade, season, rit FROM ({STATUS_ROWS_SQL}) s", small_dir)
    groups = defaultdict(list)
    for subject, grade, season, rit in rows:
        groups[(subject, grade, season)].append(rit)
    result = q.local_quartile_cuts(spark, small_dir).collect()
    expected_groups = {k for k, v in groups.items() if len(v) >= 15}
    assert {(r["subject"], r["grade"], r["season"]) for r in result} == expected_groups
    for r in result:
        ordered = sorted(groups[(r["subject"], r["grade"], r["season"])])
        assert r["n"] == len(ordered)
        assert r["p25"] <= r["p50"] <= r["p75"]
        for cut, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _within(r[cut], ordered, share)


def test_distinct_students_within_tolerance(spark, small_dir):
    exact_sql = (
        "SELECT SchoolName, Discipline, count(DISTINCT StudentID), count(*) FROM (SELECT *, CASE WHEN Grade = 'K' "
        "THEN 0 ELSE TRY_CAST(NULLIF(regexp_extract(Grade, '^\\s*([0-9]+)\\s*$', 1), '') AS INTEGER) END AS g "
        "FROM assessment_export WHERE TestType = 'Survey With Goals') k WHERE g <= 8 GROUP BY 1, 2"
    )
    _, rows = support.duck_rows(exact_sql, small_dir)
    exact = {(s, d): (c, n) for s, d, c, n in rows}
    result = q.distinct_students_approx(spark, small_dir).collect()
    assert len(result) == len(exact)
    for r in result:
        c, n = exact[(r["school"], r["subject"])]
        assert r["rows"] == n
        assert abs(r["students"] - c) <= max(1, 0.05 * c)


def test_growth_median_against_sorted_gains(spark, small_dir):
    _, rows = support.duck_rows(
        f"SELECT school, subject, grade, growth_season, growth, typical_goal FROM ({STUDENT_GROWTH_SQL}) g "
        "WHERE growth IS NOT NULL",
        small_dir,
    )
    groups = defaultdict(list)
    for school, subject, grade, season, growth, goal in rows:
        groups[(school, subject, grade, season)].append((growth, goal))
    result = q.growth_median_approx(spark, small_dir).collect()
    assert {(r["school"], r["subject"], r["grade"], r["growth_season"]) for r in result} == set(groups)
    for r in result:
        values = groups[(r["school"], r["subject"], r["grade"], r["growth_season"])]
        assert r["n"] == len(values)
        assert _within(r["median_growth"], sorted(v for v, _ in values), 0.5)
        goals = [g for _, g in values if g is not None]
        if goals:
            assert abs(r["mean_typical_goal"] - sum(goals) / len(goals)) < 1e-9
        else:
            assert r["mean_typical_goal"] is None


def test_stream_with_restart_equals_the_upsert(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-stream-")
    export = spark.read.parquet(os.path.join(small_dir, "assessment_export.parquet"))
    arrival = F.pmod(F.xxhash64("TestID", "ExportedAt"), F.lit(4))
    table, checkpoint = os.path.join(work, "current"), os.path.join(work, "checkpoint")
    for phase in ((0, 1), (2, 3)):
        for i in phase:
            export.where(arrival == i).write.parquet(os.path.join(work, "landing", f"arrival-{i}"))
        stream_exports(spark, os.path.join(work, "landing", "*"), table, checkpoint, files_per_batch=1)
    assert spark.read.parquet(table).select("batch").distinct().count() >= 2
    current = current_export(spark, table)
    assert current.columns == [f.name for f in EXPORT_SCHEMA.fields]
    support.assert_same_rows(current, exports_sql.EXPORT_UPSERT_SQL, small_dir)
    # A restart with nothing new changes nothing.
    stream_exports(spark, os.path.join(work, "landing", "*"), table, checkpoint, files_per_batch=1)
    support.assert_same_rows(current_export(spark, table), exports_sql.EXPORT_UPSERT_SQL, small_dir)


def test_replayed_batches_change_nothing(spark, small_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="run-upsert-"), "current")
    export = spark.read.parquet(os.path.join(small_dir, "assessment_export.parquet"))
    for number in (0, 0, 1):
        support.assert_same_rows(upsert_batch(spark, export, table, number), exports_sql.EXPORT_UPSERT_SQL, small_dir)
    upsert_batch(spark, export.limit(0), table, 2)
    support.assert_same_rows(current_export(spark, table), exports_sql.EXPORT_UPSERT_SQL, small_dir)


def test_reports_follow_the_batches(spark, small_dir):
    export = spark.read.parquet(os.path.join(small_dir, "assessment_export.parquet"))
    work = tempfile.mkdtemp(prefix="run-reports-")
    hook = report_after_batch("exit_status", lambda d: reports.exit_status(d.status_cells), q.load_norms(spark, small_dir), f"{work}/reports")
    assert current_report(spark, "exit_status", f"{work}/reports") is None
    hook(spark, upsert_batch(spark, export, f"{work}/current", 0), 0)
    support.assert_same_rows(current_report(spark, "exit_status", f"{work}/reports"), exports_sql.EXIT_STATUS_CURRENT_SQL, small_dir)
    # A later run with nothing to report replaces the earlier one.
    hook(spark, export.limit(0), 1)
    assert current_report(spark, "exit_status", f"{work}/reports").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_and_no_python_runs(spark, small_dir):
    district = q.load_district(spark, small_dir)
    for df in (district.season_scores, district.growth_rows, district.test_status):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(district.season_scores)
    assert "PushedFilters: [IsNotNull(TestType), EqualTo(TestType,Survey With Goals)]" in scan
    assert "TestStartDate" not in scan


def test_reports_read_cells_and_gates_use_no_window(spark, small_dir):
    district = q.load_district(spark, small_dir)
    # The only files that a report reads are those of the saved cells.
    files = reports.exit_status(district.status_cells).inputFiles()
    assert files and all("/cohortlens/checkpoint-" in name for name in files)
    for df in (district.test_status, district.student_growth):
        assert "Window" not in _plan(df)


def test_student_records_are_shuffled_once_for_their_pairing(spark, small_dir):
    rows = q.load_district(spark, small_dir).growth_rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = _plan(rows).split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final and final.count("+- Exchange hashpartitioning(") == 1


def test_only_repeated_tests_are_shuffled_for_their_latest_versions(spark):
    # Made-up versions: test 1 is corrected, test 2 is loaded twice, one row has no test id.
    rows = spark.createDataFrame([(1, 5, "old"), (1, 6, "new"), (2, 5, "b"), (2, 5, "b"), (3, 5, "c"), (None, 5, "d"), (None, 4, "e")], "TestID long, ExportedAt long, x string")
    expected = [(1, 6, "new"), (2, 5, "b"), (3, 5, "c"), (None, 5, "d")]
    for keys in (10, 0):
        assert sorted(map(tuple, latest_versions(rows, broadcast_keys=keys).collect()), key=str) == sorted(expected, key=str)
    assert "Exchange" not in _plan(latest_versions(rows.where("x in ('new', 'c', 'd')")))


def test_summary_has_one_row_for_each_test(spark, small_dir):
    district = q.load_district(spark, small_dir)
    tests = scores.kept_tests(district.export).count()
    assert 0 < district.dated_test_status.count() <= tests


def test_stream_reports_save_only_what_they_read(spark, small_dir, tmp_path, monkeypatch):
    saved = []
    monkeypatch.setattr(ingest, "checkpointed", lambda df: saved.append(df.columns) or df)
    hook = report_after_batch("exit_status", lambda d: reports.exit_status(d.status_cells), q.load_norms(spark, small_dir), str(tmp_path), ["StudentLastName"])
    hook(spark, q.load_export(spark, small_dir), 0)
    assert "SchoolName" in saved[0] and "StudentLastName" not in saved[0]
    assert sorted(current_report(spark, "exit_status", str(tmp_path)).collect(), key=str) == sorted(q.exit_status(spark, small_dir).collect(), key=str)
