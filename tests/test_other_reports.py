"""Listing, dropped-file, ledger and cross-extract queries against their reference SQL."""

import pytest

from quarterflow.plans import extracts, extracts_sql, files, files_sql, ledger_reports, ledger_sql
from tests.compare import assert_same

CASES = [
    (files.file_catalog, files_sql.FILE_CATALOG_SQL),
    (files.latest_snapshot, files_sql.LATEST_SNAPSHOT_SQL),
    (files.newest_complete_run, files_sql.NEWEST_COMPLETE_RUN_SQL),
    (files.orphan_run_outputs, files_sql.ORPHAN_RUN_OUTPUTS_SQL),
    (files.storage_usage, files_sql.STORAGE_USAGE_SQL),
    (files.raw_line_count, files_sql.RAW_LINE_COUNT_SQL),
    (files.line_vs_row_count, files_sql.LINE_VS_ROW_COUNT_SQL),
    (files.header_mismatch_files, files_sql.HEADER_MISMATCH_FILES_SQL),
    (ledger_reports.run_history, ledger_sql.RUN_HISTORY_SQL),
    (ledger_reports.run_constraint_violations, ledger_sql.RUN_CONSTRAINT_VIOLATIONS_SQL),
    (ledger_reports.ledger_drift, ledger_sql.LEDGER_DRIFT_SQL),
    (ledger_reports.merged_ledger, ledger_sql.LEDGER_MERGE_SQL),
    (ledger_reports.job_run_stats, ledger_sql.JOB_RUN_STATS_SQL),
    (ledger_reports.failed_runs_latest, ledger_sql.FAILED_RUNS_LATEST_SQL),
    (ledger_reports.last_success_per_job, ledger_sql.LAST_SUCCESS_PER_JOB_SQL),
    (ledger_reports.stuck_runs, ledger_sql.STUCK_RUNS_SQL),
    (ledger_reports.daily_job_outcomes, ledger_sql.DAILY_JOB_OUTCOMES_SQL),
    (ledger_reports.job_success_gaps, ledger_sql.JOB_SUCCESS_GAPS_SQL),
    (ledger_reports.ingest_volume_trend, ledger_sql.INGEST_VOLUME_TREND_SQL),
    (extracts.duplicate_id_conflicts, extracts_sql.DUPLICATE_ID_CONFLICTS_SQL),
    (extracts.snapshot_diff, extracts_sql.SNAPSHOT_DIFF_SQL),
    (extracts.snapshot_row_counts, extracts_sql.SNAPSHOT_ROW_COUNTS_SQL),
    (extracts.trip_lineage, extracts_sql.TRIP_LINEAGE_SQL),
    (extracts.late_arrival_report, extracts_sql.LATE_ARRIVAL_REPORT_SQL),
    (extracts.quarter_restatement, extracts_sql.QUARTER_RESTATEMENT_SQL),
    (extracts.trips_current, extracts_sql.TRIPS_CURRENT_UPSERT_SQL),
    (extracts.current_quarterly_stats, extracts_sql.CURRENT_QUARTERLY_STATS_SQL),
    (extracts.vendor_late_share, extracts_sql.VENDOR_LATE_SHARE_SQL),
    (extracts.extract_column_changes, extracts_sql.EXTRACT_COLUMN_CHANGES_SQL),
    (extracts.extract_deletions, extracts_sql.EXTRACT_DELETIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
