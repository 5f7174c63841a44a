"""Every query against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tallyline.plans import (
    chain_jobs,
    curve_jobs,
    extract_jobs as ex,
    gap_jobs,
    history_jobs,
    message_jobs as mj,
    place_jobs,
    revision_jobs,
    report_jobs as rj,
    snapshot_jobs as sj,
    store_jobs as st,
    stream_jobs as sm,
)
from tests.reference_compare import compare, duck

CASES = [
    (ex.page_cutoff, ex.KEPT_PAGES_SQL),
    (ex.page_records, ex.PAGE_RECORDS_SQL),
    (ex.records_to_table, ex.KEPT_RECORDS_SQL),
    (ex.union_extracts, ex.UNION_EXTRACTS_SQL),
    (ex.csv_sink, ex.CSV_SINK_SQL),
    (ex.csv_scan, ex.CSV_ROUND_TRIP_SQL),
    (ex.record_counts, ex.RECORD_COUNTS_SQL),
    (ex.crawl_outcomes, ex.CRAWL_OUTCOMES_SQL),
    (ex.crawl_extract_to_csv, ex.EXTRACT_CSV_SQL),
    (sj.parse_dates, sj.PARSED_DATES_SQL),
    (sj.cast_counts, sj.COUNTS_SQL),
    (sj.format_dates, sj.ISO_DATES_SQL),
    (sj.encode_lines, sj.ENCODED_LINES_SQL),
    (sj.parent_level_rows, sj.REGION_LINES_SQL),
    (sj.project_columns, sj.PROJECTED_SQL),
    (sj.max_per_key, sj.MAX_DATE_PER_STATE_SQL),
    (sj.join_on_latest, sj.LINES_ON_LATEST_SQL),
    (sj.latest_per_key, sj.LATEST_SNAPSHOT_SQL),
    (sj.latest_city_rows, sj.LATEST_CITY_LINES_SQL),
    (sj.snapshot_publish, sj.SNAPSHOT_MESSAGES_SQL),
    (sj.pages_latest_snapshot, sj.PAGES_SNAPSHOT_SQL),
    (mj.decode_json, mj.DECODED_MESSAGES_SQL),
    (mj.valid_records, mj.VALID_MESSAGES_SQL),
    (mj.rejected_records, mj.REJECTED_MESSAGES_SQL),
    (mj.reject_reason_counts, mj.OUTCOME_COUNTS_SQL),
    (st.store_scan, st.STORE_STATUS_SQL),
    (st.store_field_presence, st.FIELD_PRESENCE_SQL),
    (st.store_latest_per_state, st.STORE_LATEST_PER_STATE_SQL),
    (st.upsert_merge, st.MERGED_STORE_SQL),
    (st.upsert_merge_actions, st.MERGE_ACTIONS_SQL),
    (st.snapshot_to_store, st.SNAPSHOT_IN_STORE_SQL),
    (rj.above_threshold, rj.ABOVE_THRESHOLD_SQL),
    (rj.sort_descending, rj.STORE_ORDER_SQL),
    (rj.threshold_report, rj.THRESHOLD_REPORT_SQL),
    (rj.confirmed_threshold_report, rj.CONFIRMED_REPORT_SQL),
    (rj.latest_threshold_report, rj.LATEST_THRESHOLD_REPORT_SQL),
    (rj.nest_results, rj.NESTED_REPORT_SQL),
    (rj.report_lines, rj.REPORT_LINES_SQL),
    (rj.query_metadata, rj.REPORT_WITH_METADATA_SQL),
    (rj.saved_query_sink, rj.LOG_AFTER_SAVE_SQL),
    (rj.saved_results_long, rj.SAVED_RESULTS_LONG_SQL),
    (rj.threshold_report_save, rj.THRESHOLD_REPORT_SQL),
    (sm.message_source, mj.TOPIC_COPY_SQL),
    (sm.stream_ingest_store, st.MERGED_STORE_SQL),
    (sm.stream_latest_per_state, st.LATEST_OF_MERGED_STORE_SQL),
    (sm.stream_rejects, mj.REJECTED_MESSAGES_SQL),
    (sm.stream_outcome_counts, mj.OUTCOME_COUNTS_SQL),
    (sm.store_compaction, st.MERGED_STORE_SQL),
    (sm.stream_restart_resume, st.MERGED_STORE_SQL),
    (sm.store_change_feed, sm.STORE_CHANGES_SQL),
    (sm.stream_threshold_alerts, sm.FIRST_ALERTS_SQL),
    (sm.keyed_topic_publish, sm.KEYED_TOPIC_SQL),
    (chain_jobs.end_to_end_report, chain_jobs.CHAIN_REPORT_SQL),
    (history_jobs.region_daily_changes, history_jobs.REGION_DAILY_CHANGES_SQL),
    (history_jobs.region_city_reconciliation, history_jobs.REGION_CITY_RECONCILIATION_SQL),
    (history_jobs.weekly_incidence, history_jobs.WEEKLY_INCIDENCE_SQL),
    (history_jobs.saved_query_history, history_jobs.SAVED_QUERY_HISTORY_SQL),
    (history_jobs.page_files_scan, history_jobs.SAVED_PAGES_SQL),
    (gap_jobs.reporting_gaps, gap_jobs.REPORTING_GAPS_SQL),
    (gap_jobs.page_retry_list, gap_jobs.PAGE_RETRY_LIST_SQL),
    (place_jobs.extract_to_clean_table, place_jobs.CLEAN_TABLE_SQL),
    (place_jobs.worst_hit_cities, place_jobs.WORST_HIT_CITIES_SQL),
    (curve_jobs.national_daily_totals, curve_jobs.NATIONAL_DAILY_TOTALS_SQL),
    (curve_jobs.cumulative_curve_repair, curve_jobs.CUMULATIVE_CURVE_REPAIR_SQL),
    (curve_jobs.store_backfill, curve_jobs.MISSING_HISTORY_SQL),
    (revision_jobs.saved_report_drift, revision_jobs.SAVED_REPORT_DRIFT_SQL),
    (revision_jobs.saved_report_audit, revision_jobs.SAVED_REPORT_AUDIT_SQL),
    (revision_jobs.crawl_changes, revision_jobs.CRAWL_CHANGES_SQL),
    (revision_jobs.region_spellings, revision_jobs.REGION_SPELLINGS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path, duck(path)


@pytest.mark.parametrize("job, sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j, _ in CASES])
def test_query_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    missing, extra, got_cols, want_cols = compare(job(spark, path), con, sql)
    assert got_cols == want_cols
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
