"""Every job compared with its independent SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from compare import diff, rows_of_spark, rows_of_sql

from engagelake.plans import ingest_jobs, ingest_sql, insight_jobs, insight_sql, landing_jobs, refresh, report_export, report_jobs, report_sql
from engagelake.plans import star_jobs, upserts

CASES = [
    (star_jobs.conform_events, report_sql.CONFORM_EVENTS_SQL),
    (star_jobs.dim_media, report_sql.DIM_MEDIA_SQL),
    (star_jobs.dim_visitor, report_sql.DIM_VISITOR_SQL),
    (star_jobs.fact_media_engagement, report_sql.FACT_MEDIA_ENGAGEMENT_SQL),
    (star_jobs.enriched_engagement, report_sql.ENRICHED_ENGAGEMENT_SQL),
    (star_jobs.masked_visitors, report_sql.MASKED_VISITORS_SQL),
    (star_jobs.gold_registration, report_sql.GOLD_REGISTRATION_SQL),
    (star_jobs.star_integrity, report_sql.STAR_INTEGRITY_SQL),
    (star_jobs.shared_titles, report_sql.SHARED_TITLES_SQL),
    (star_jobs.visitor_country_conflicts, report_sql.VISITOR_COUNTRY_CONFLICTS_SQL),
    (star_jobs.late_event_audit, report_sql.LATE_EVENT_AUDIT_SQL),
    (star_jobs.redelivery_report, report_sql.REDELIVERY_REPORT_SQL),
    (landing_jobs.medallion_rebuild, report_sql.FACT_MEDIA_ENGAGEMENT_SQL),
    (upserts.silver_upsert, report_sql.SILVER_EVENTS_SQL),
    (upserts.dim_visitor_upsert, report_sql.DIM_VISITOR_SQL),
    (report_jobs.kpi_summary, report_sql.KPI_SUMMARY_SQL),
    (report_jobs.date_bounds, report_sql.DATE_BOUNDS_SQL),
    (report_jobs.title_options, report_sql.TITLE_OPTIONS_SQL),
    (report_jobs.country_options, report_sql.COUNTRY_OPTIONS_SQL),
    (report_jobs.daily_trend, report_sql.DAILY_TREND_SQL),
    (report_jobs.watch_histogram, report_sql.WATCH_HISTOGRAM_SQL),
    (report_jobs.video_performance, report_sql.VIDEO_PERFORMANCE_SQL),
    (report_jobs.media_performance, report_sql.MEDIA_PERFORMANCE_SQL),
    (report_jobs.visitors_by_country, report_sql.VISITORS_BY_COUNTRY_SQL),
    (report_jobs.top_countries, report_sql.TOP_COUNTRIES_SQL),
    (report_jobs.plays_per_visitor, report_sql.PLAYS_PER_VISITOR_SQL),
    (report_jobs.loyalty_split, report_sql.LOYALTY_SPLIT_SQL),
    (report_jobs.visitor_frequency, report_sql.VISITOR_FREQUENCY_SQL),
    (report_jobs.video_daily_trend, report_sql.VIDEO_DAILY_TREND_SQL),
    (report_jobs.media_daily_trend, report_sql.MEDIA_DAILY_TREND_SQL),
    (report_jobs.media_completion, report_sql.MEDIA_COMPLETION_SQL),
    (star_jobs.media_title_changes, report_sql.MEDIA_TITLE_CHANGES_SQL),
    (ingest_jobs.ingest_run_summary, ingest_sql.INGEST_RUN_SUMMARY_SQL),
    (report_jobs.selection_kpis, report_sql.SELECTION_KPIS_SQL),
    (report_jobs.selection_daily_trend, report_sql.SELECTION_DAILY_TREND_SQL),
    (report_jobs.selection_video_performance, report_sql.SELECTION_VIDEO_PERFORMANCE_SQL),
    (report_jobs.selection_top_countries, report_sql.SELECTION_TOP_COUNTRIES_SQL),
    (report_jobs.selection_loyalty, report_sql.SELECTION_LOYALTY_SQL),
    (report_jobs.selection_histogram, report_sql.SELECTION_HISTOGRAM_SQL),
    (report_jobs.data_presence, report_sql.DATA_PRESENCE_SQL),
    (report_jobs.filtered_records, report_sql.FILTERED_RECORDS_SQL),
    (report_export.filtered_records_csv, report_sql.FILTERED_RECORDS_SQL),
    (report_export.engagement_report, report_sql.ENGAGEMENT_REPORT_SQL),
    (ingest_jobs.page_validation, ingest_sql.PAGE_VALIDATION_SQL),
    (ingest_jobs.pagination_cutoff, ingest_sql.PAGINATION_CUTOFF_SQL),
    (ingest_jobs.decode_pages, ingest_sql.DECODE_PAGES_SQL),
    (ingest_jobs.media_titles, ingest_sql.MEDIA_TITLES_SQL),
    (ingest_jobs.event_time_resolution, ingest_sql.EVENT_TIME_RESOLUTION_SQL),
    (ingest_jobs.current_marks, ingest_sql.CURRENT_MARKS_SQL),
    (ingest_jobs.new_events_since_mark, ingest_sql.NEW_EVENTS_SINCE_MARK_SQL),
    (ingest_jobs.incremental_ingest, ingest_sql.INCREMENTAL_INGEST_SQL),
    (ingest_jobs.ingest_restart, ingest_sql.INCREMENTAL_INGEST_SQL),
    (ingest_jobs.ingest_error_report, ingest_sql.INGEST_ERROR_REPORT_SQL),
    (ingest_jobs.ingest_freshness, ingest_sql.INGEST_FRESHNESS_SQL),
    (ingest_jobs.run_replay, ingest_sql.RUN_REPLAY_SQL),
    (landing_jobs.landing_scan, ingest_sql.LANDING_SCAN_SQL),
    (landing_jobs.landing_quarantine, ingest_sql.LANDING_QUARANTINE_SQL),
    (landing_jobs.bronze_file_audit, ingest_sql.BRONZE_FILE_AUDIT_SQL),
    (landing_jobs.unknown_field_report, ingest_sql.UNKNOWN_FIELD_REPORT_SQL),
    (insight_jobs.related_videos, insight_sql.RELATED_VIDEOS_SQL),
    (insight_jobs.visitor_retention, insight_sql.VISITOR_RETENTION_SQL),
    (insight_jobs.kpi_history, insight_sql.KPI_HISTORY_SQL),
    (insight_jobs.dim_media_history, insight_sql.DIM_MEDIA_HISTORY_SQL),
    (insight_jobs.report_day_range, insight_sql.REPORT_DAY_RANGE_SQL),
    (insight_jobs.visitor_erasure, insight_sql.VISITOR_ERASURE_SQL),
    (refresh.refresh_with_erasures, insight_sql.REFRESH_WITH_ERASURES_SQL),
    (refresh.daily_refresh, insight_sql.DAILY_REFRESH_SQL),
    (landing_jobs.medallion_from_files, ingest_sql.MEDALLION_FROM_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, sf, duck_sf, job, sql):
    got = rows_of_spark(job(spark, sf))
    want = rows_of_sql(duck_sf, sql)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_silver_matches_sql_apart_from_run_stamp(spark, sf, duck_sf):
    got = rows_of_spark(star_jobs.silver_events(spark, sf).drop("silver_processed_at"))
    want = rows_of_sql(duck_sf, report_sql.SILVER_EVENTS_SQL)
    assert diff(got, want) == ([], [])


def test_commit_marks_match_sql(spark, sf, duck_sf):
    got = rows_of_spark(ingest_jobs.commit_marks(spark, sf).drop("committed_at"))
    want = rows_of_sql(
        duck_sf,
        ingest_sql.PAGE_CTES
        + "SELECT run_id, target_media_id, max(event_time) FROM landed WHERE ended_cleanly GROUP BY 1, 2",
    )
    assert diff(got, want) == ([], [])


def test_landing_page_documents_round_trip(spark, sf, duck_sf):
    import json

    docs = ingest_jobs.landing_sink_files(spark, sf)
    counts = rows_of_spark(docs.drop("body"))
    assert diff(counts, rows_of_sql(duck_sf, ingest_sql.LANDING_SINK_FILES_COUNTS_SQL)) == ([], [])
    landed = {(r["response_id"], r["position"]) for r in ingest_jobs.incremental_ingest(spark, sf).collect()}
    seen = set()
    for row in docs.collect():
        events = json.loads(row["body"])
        assert len(events) == row["events"]
        positions = [e["position"] for e in events]
        assert positions == sorted(positions)
        assert all(e["extracted_at"].endswith("Z") for e in events)
        seen |= {(e["response_id"], e["position"]) for e in events}
    assert seen == landed
