"""Every query with reference SQL gives the same rows as the SQL, on the small set and the odd set."""

from __future__ import annotations

import pytest

import support
from cohortlens.operators import checks_sql, exports_sql, reports_sql, scores_sql, views_sql
from cohortlens.plans import queries as q

# Query function and its reference SQL.
CASES = {
    "season_scores": (q.season_scores, scores_sql.SEASON_SCORES_SQL),
    "test_status": (q.test_status, scores_sql.TEST_STATUS_SQL),
    "student_growth": (q.student_growth, scores_sql.STUDENT_GROWTH_SQL),
    "student_growth_own_record": (q.student_growth_own_record, scores_sql.STUDENT_GROWTH_OWN_RECORD_SQL),
    "test_export": (q.test_export, exports_sql.TEST_EXPORT_SQL),
    "student_summary": (q.student_summary, exports_sql.STUDENT_SUMMARY_SQL),
    "student_summary_csv": (q.student_summary_csv, exports_sql.STUDENT_SUMMARY_SQL),
    "student_summary_current": (q.student_summary_current, exports_sql.STUDENT_SUMMARY_CURRENT_SQL),
    "next_spring_goals": (q.next_spring_goals, exports_sql.NEXT_SPRING_GOALS_SQL),
    "readiness_outlook": (q.readiness_outlook, exports_sql.READINESS_OUTLOOK_SQL),
    "export_repair": (q.export_repair, exports_sql.EXPORT_REPAIR_SQL),
    "school_success_check": (q.school_success_check, exports_sql.SCHOOL_SUCCESS_CHECK_SQL),
    "restatement_report": (q.restatement_report, exports_sql.RESTATEMENT_REPORT_SQL),
    "exit_status_by_district": (q.exit_status_by_district, reports_sql.EXIT_STATUS_BY_DISTRICT_SQL),
    "growth_by_district": (q.growth_by_district, reports_sql.GROWTH_BY_DISTRICT_SQL),
    "attainment_intervals": (q.attainment_intervals, reports_sql.ATTAINMENT_INTERVALS_SQL),
    "attainment_by_quartile_skip_missing": (
        q.attainment_by_quartile_skip_missing,
        reports_sql.ATTAINMENT_BY_QUARTILE_SKIP_MISSING_SQL,
    ),
    "school_growth": (q.school_growth, views_sql.SCHOOL_GROWTH_SQL),
    "exit_status": (q.exit_status, reports_sql.EXIT_STATUS_SQL),
    "status_by_grade": (q.status_by_grade, reports_sql.STATUS_BY_GRADE_SQL),
    "attainment_overall": (q.attainment_overall, reports_sql.ATTAINMENT_OVERALL_SQL),
    "attainment_overall_skip_missing": (
        q.attainment_overall_skip_missing,
        reports_sql.ATTAINMENT_OVERALL_SKIP_MISSING_SQL,
    ),
    "attainment_by_grade": (q.attainment_by_grade, reports_sql.ATTAINMENT_BY_GRADE_SQL),
    "attainment_by_quartile": (q.attainment_by_quartile, reports_sql.ATTAINMENT_BY_QUARTILE_SQL),
    "district_attainment": (q.district_attainment, reports_sql.DISTRICT_ATTAINMENT_SQL),
    "quartile_shift": (q.quartile_shift, reports_sql.QUARTILE_SHIFT_SQL),
    "quartile_shift_gated": (q.quartile_shift_gated, reports_sql.QUARTILE_SHIFT_GATED_SQL),
    "quartile_transitions": (q.quartile_transitions, reports_sql.QUARTILE_TRANSITIONS_SQL),
    "multiplier_matrix": (q.multiplier_matrix, reports_sql.MULTIPLIER_MATRIX_SQL),
    "growth_summary": (q.growth_summary, views_sql.GROWTH_SUMMARY_SQL),
    "exit_summary": (q.exit_summary, views_sql.EXIT_SUMMARY_SQL),
    "exit_grades": (q.exit_grades, views_sql.EXIT_GRADES_SQL),
    "grade_summary": (q.grade_summary, views_sql.GRADE_SUMMARY_SQL),
    "quartile_summary": (q.quartile_summary, views_sql.QUARTILE_SUMMARY_SQL),
    "shift_summary": (q.shift_summary, views_sql.SHIFT_SUMMARY_SQL),
    "transition_edges": (q.transition_edges, views_sql.TRANSITION_EDGES_SQL),
    "school_list": (q.school_list, views_sql.SCHOOL_LIST_SQL),
    "subject_list": (q.subject_list, views_sql.SUBJECT_LIST_SQL),
    "growth_season_list": (q.growth_season_list, views_sql.GROWTH_SEASON_LIST_SQL),
    "test_season_list": (q.test_season_list, views_sql.TEST_SEASON_LIST_SQL),
    "transition_grades": (q.transition_grades, views_sql.TRANSITION_GRADES_SQL),
    "export_filter_audit": (q.export_filter_audit, checks_sql.EXPORT_FILTER_AUDIT_SQL),
    "missing_norm_report": (q.missing_norm_report, checks_sql.MISSING_NORM_REPORT_SQL),
    "repeated_record_check": (q.repeated_record_check, checks_sql.REPEATED_RECORD_CHECK_SQL),
    "grade_conflict_check": (q.grade_conflict_check, checks_sql.GRADE_CONFLICT_CHECK_SQL),
    "multi_school_students": (q.multi_school_students, checks_sql.MULTI_SCHOOL_STUDENTS_SQL),
    "suppression_report": (q.suppression_report, checks_sql.SUPPRESSION_REPORT_SQL),
    "growth_pairing_check": (q.growth_pairing_check, checks_sql.GROWTH_PAIRING_CHECK_SQL),
    "export_ingest": (q.export_ingest, exports_sql.EXPORT_INGEST_SQL),
    "norms_load": (q.norms_load, exports_sql.NORMS_LOAD_SQL),
    "test_export_csv": (q.test_export_csv, exports_sql.TEST_EXPORT_SQL),
    "school_growth_csv": (q.school_growth_csv, views_sql.SCHOOL_GROWTH_SQL),
    "export_upsert": (q.export_upsert, exports_sql.EXPORT_UPSERT_SQL),
    "attainment_current": (q.attainment_current, exports_sql.ATTAINMENT_CURRENT_SQL),
    "growth_report_job": (q.growth_report_job, exports_sql.GROWTH_REPORT_JOB_SQL),
    "exit_status_job": (q.exit_status_job, exports_sql.EXIT_STATUS_JOB_SQL),
    "district_report_refresh": (q.district_report_refresh, exports_sql.DISTRICT_REPORT_REFRESH_SQL),
}

# The row-level and report queries also run on the odd set (NULL keys, repeated rows).
ODD_CASES = [
    "attainment_intervals",
    "season_scores",
    "test_status",
    "student_growth",
    "student_growth_own_record",
    "student_summary",
    "student_summary_current",
    "next_spring_goals",
    "readiness_outlook",
    "export_repair",
    "school_success_check",
    "restatement_report",
    "exit_status_by_district",
    "growth_by_district",
    "attainment_by_quartile_skip_missing",
    "exit_status",
    "attainment_overall",
    "attainment_overall_skip_missing",
    "attainment_by_grade",
    "attainment_by_quartile",
    "district_attainment",
    "quartile_shift",
    "quartile_transitions",
    "export_filter_audit",
    "missing_norm_report",
    "repeated_record_check",
    "grade_conflict_check",
    "multi_school_students",
    "growth_pairing_check",
    "export_upsert",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    query, sql = CASES[name]
    support.assert_same_rows(query(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    support.assert_same_rows(query(spark, odd_dir), sql, odd_dir)
