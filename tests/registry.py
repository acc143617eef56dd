"""Jobs of (spark, data_dir) paired with the SQL that states their rules."""

from __future__ import annotations

from panelspark.plans import (
    cleaning,
    cleaning_runs,
    cleaning_sql,
    dashboard,
    history,
    history_sql,
    progress,
    progress_sql,
    quality,
    quality_sql,
    recent_days,
    recent_days_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    warehouse,
    warehouse_sql,
    withdrawals,
    withdrawals_sql,
)
from panelspark.sources import api_landing, api_pages, api_pages_sql, csv_feed, serving, serving_sql
from panelspark.streaming import ingest, ingest_sql

CLEANING = {
    "clean_cases": (cleaning_runs.cases_run, cleaning_sql.CLEAN_CASES_SQL),
    "clean_vax_state": (cleaning_runs.vax_state_run, cleaning_sql.CLEAN_VAX_STATE_SQL),
    "clean_vax_national": (cleaning_runs.vax_national_run, cleaning_sql.CLEAN_VAX_NATIONAL_SQL),
    "build_dimension": (cleaning.build_dimension_job, cleaning_sql.BUILD_DIMENSION_SQL),
}

REPORTS = {
    name: (getattr(reports, f"{name}_job"), getattr(reports_sql, f"{name.upper()}_SQL"))
    for name in (
        "national_cases_trend", "top_states_cases", "national_vax_trend", "latest_vax_by_state",
        "state_cases_vs_vax", "state_series", "kpi_totals", "top_vax_states", "cases_vs_vax_complete",
        "state_summary", "date_bounds", "reporting_locations", "kpi_display", "rollup_reconciliation",
        "parent_rollup", "weekly_totals", "week_over_week_change", "rate_ranking", "vax_milestone_dates",
        "dose_mix_share", "peak_case_days", "case_fatality_ratio", "state_national_dose_gap",
        "daily_anomaly_flags", "cumulative_decreases", "missing_report_days", "stale_reporters",
        "population_gaps", "reporting_coverage", "running_total", "cumulative_consistency",
        "cases_vs_vax_regression",
    )
}
REPORTS |= {
    "reporting_triangle": (history.reporting_triangle_job, history_sql.REPORTING_TRIANGLE_SQL),
    "case_report_versions": (history.case_report_versions_job, history_sql.CASE_REPORT_VERSIONS_SQL),
    "surge_periods": (progress.surge_periods_job, progress_sql.SURGE_PERIODS_SQL),
    "case_rate_by_vax_level": (progress.case_rate_by_vax_level_job, progress_sql.CASE_RATE_BY_VAX_LEVEL_SQL),
    "nowcast": (recent_days.nowcast_job, recent_days_sql.NOWCAST_SQL),
    "forecast_features": (recent_days.forecast_features_job, recent_days_sql.FORECAST_FEATURES_SQL),
    "withdraw_landing_runs": (withdrawals.withdraw_landing_runs_job, withdrawals_sql.WITHDRAW_LANDING_RUNS_SQL),
    "weekly_doses": (progress.weekly_doses_job, progress_sql.WEEKLY_DOSES_SQL),
}
REPORTS["run_named_query"] = (dashboard.run_named_query_job, reports_sql.NATIONAL_CASES_TREND_SQL)

QUALITY = {
    name: (getattr(quality, f"{name}_job"), getattr(quality_sql, f"{name.upper()}_SQL"))
    for name in (
        "check_not_null", "check_unique", "check_foreign_key", "null_profile", "negative_counts",
        "feed_quality_report", "quarantine_bad_rows", "duplicate_deliveries", "report_revisions",
        "late_report_lag", "approx_heavy_reporters",
    )
}

SOURCES = {
    "paged_json_source": (api_pages.paged_json_source_job, api_pages_sql.PAGED_JSON_SOURCE_SQL),
    "fetch_attempt_summary": (api_pages.fetch_attempt_summary_job, api_pages_sql.FETCH_ATTEMPT_SUMMARY_SQL),
    "bad_pages": (api_pages.bad_pages_job, api_pages_sql.BAD_PAGES_SQL),
    "page_schema_drift": (api_pages.page_schema_drift_job, api_pages_sql.PAGE_SCHEMA_DRIFT_SQL),
    "extract_feeds": (api_pages.extract_feeds_job, api_pages_sql.EXTRACT_FEEDS_SQL),
    "land_api_records": (api_landing.land_api_records_job, api_pages_sql.PAGED_JSON_SOURCE_SQL),
    "source_select_order": (serving.source_select_order_job, serving_sql.SOURCE_SELECT_ORDER_SQL),
    "csv_sink": (csv_feed.csv_sink_job, serving_sql.CSV_SINK_SQL),
}

WRITERS = {
    "clustered_write": (warehouse.clustered_write_job, warehouse_sql.CLUSTERED_WRITE_SQL),
    "load_star_schema": (warehouse.load_star_schema_job, warehouse_sql.LOAD_STAR_SCHEMA_SQL),
    "run_etl": (warehouse.run_etl_job, warehouse_sql.RUN_ETL_SQL),
    "stream_case_ingest": (ingest.stream_case_ingest_job, ingest_sql.STREAM_CASE_INGEST_SQL),
    "stream_arrivals_per_hour": (ingest.stream_arrivals_per_hour_job, ingest_sql.STREAM_ARRIVALS_PER_HOUR_SQL),
    "stream_latest_by_location": (ingest.stream_latest_by_location_job, ingest_sql.STREAM_LATEST_BY_LOCATION_SQL),
    "stream_late_rows": (ingest.stream_late_rows_job, ingest_sql.STREAM_LATE_ROWS_SQL),
    "stream_kpi_totals": (ingest.stream_kpi_totals_job, ingest_sql.STREAM_KPI_TOTALS_SQL),
}

STEPS = {
    name: (getattr(steps, f"{name}_job"), getattr(steps_sql, f"{name.upper()}_SQL"))
    for name in (
        "rename_columns",
        "safe_date",
        "safe_numeric",
        "drop_null_keys",
        "domain_filter",
        "null_negatives",
        "date_range_filter",
        "key_filter",
        "exclude_rollup",
        "complete_rows",
        "dedup_keep_last",
        "impute_delta",
        "forward_fill",
        "rolling_mean",
        "cumulative_to_delta",
        "lookup_enrich",
        "fact_dim_join",
        "latest_snapshot",
        "entity_date_grid",
        "group_max",
        "global_aggregates",
        "describe",
        "row_audit",
        "sort_rows",
        "top_k",
        "union_batches",
        "format_date",
        "round_half_even",
        "clip",
        "rate_per_100k",
        "capped_percent",
        "format_count",
    )
}
