"""Every job with an exact result, compared with its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import daily, dashboard, ingest, past_reports, places, refresh, star, warehouse
from tests.oracle import assert_same_rows

CASES = {
    "riskiest_neighborhoods": (dashboard.riskiest_neighborhoods, dashboard.RISKIEST_NEIGHBORHOODS_SQL),
    "riskiest_neighborhoods_by_year": (
        dashboard.riskiest_neighborhoods_by_year, dashboard.RISKIEST_NEIGHBORHOODS_BY_YEAR_SQL),
    "riskiest_streets": (dashboard.riskiest_streets, dashboard.RISKIEST_STREETS_SQL),
    "accidents_by_borough": (dashboard.accidents_by_borough, dashboard.ACCIDENTS_BY_BOROUGH_SQL),
    "accidents_by_hour": (dashboard.accidents_by_hour, dashboard.ACCIDENTS_BY_HOUR_SQL),
    "contributing_factor_share": (dashboard.contributing_factor_share, dashboard.CONTRIBUTING_FACTOR_SHARE_SQL),
    "factor_share_by_borough": (dashboard.factor_share_by_borough, dashboard.FACTOR_SHARE_BY_BOROUGH_SQL),
    "neighborhood_alerts": (dashboard.neighborhood_alerts, dashboard.NEIGHBORHOOD_ALERTS_SQL),
    "borough_hour_heatmap": (dashboard.borough_hour_heatmap, dashboard.BOROUGH_HOUR_HEATMAP_SQL),
    "weekday_hour_heatmap": (dashboard.weekday_hour_heatmap, dashboard.WEEKDAY_HOUR_HEATMAP_SQL),
    "monthly_crash_trend": (dashboard.monthly_crash_trend, dashboard.MONTHLY_CRASH_TREND_SQL),
    "vulnerable_road_users_by_borough": (
        dashboard.vulnerable_road_users_by_borough, dashboard.VULNERABLE_ROAD_USERS_BY_BOROUGH_SQL),
    "vehicle_pairs_in_crashes": (dashboard.vehicle_pairs_in_crashes, dashboard.VEHICLE_PAIRS_IN_CRASHES_SQL),
    "approx_top_streets": (dashboard.approx_top_streets, dashboard.APPROX_TOP_STREETS_SQL),
    "staging_accidents": (star.staging_accidents, star.STAGING_ACCIDENTS_SQL),
    "accidents_fact": (star.accidents_fact, star.ACCIDENTS_FACT_SQL),
    "location_dim": (star.location_dim, star.LOCATION_DIM_SQL),
    "contributing_factors_dim": (star.contributing_factors_dim, star.CONTRIBUTING_FACTORS_DIM_SQL),
    "vehicle_types_dim": (star.vehicle_types_dim, star.VEHICLE_TYPES_DIM_SQL),
    "location_dim_keys": (star.location_dim_keys, star.LOCATION_DIM_KEYS_SQL),
    "factor_dim_keys": (star.factor_dim_keys, star.FACTOR_DIM_KEYS_SQL),
    "vehicle_dim_keys": (star.vehicle_dim_keys, star.VEHICLE_DIM_KEYS_SQL),
    "join_location": (star.join_location, star.JOIN_LOCATION_SQL),
    "join_contributing_factors": (star.join_contributing_factors, star.JOIN_CONTRIBUTING_FACTORS_SQL),
    "join_vehicle_types": (star.join_vehicle_types, star.JOIN_VEHICLE_TYPES_SQL),
    "denormalized_crashes": (star.denormalized_crashes, star.DENORMALIZED_CRASHES_SQL),
    "fatal_crashes_by_factor": (star.fatal_crashes_by_factor, star.FATAL_CRASHES_BY_FACTOR_SQL),
    "injuries_by_vehicle_type": (star.injuries_by_vehicle_type, star.INJURIES_BY_VEHICLE_TYPE_SQL),
    "zip_codes_in_several_boroughs": (star.zip_codes_in_several_boroughs, star.ZIP_CODES_IN_SEVERAL_BOROUGHS_SQL),
    "check_unique_collision_ids": (star.check_unique_collision_ids, star.CHECK_UNIQUE_COLLISION_IDS_SQL),
    "build_star_schema": (star.build_star_schema, star.BUILD_STAR_SCHEMA_SQL),
    "injury_total_mismatches": (star.injury_total_mismatches, star.INJURY_TOTAL_MISMATCHES_SQL),
    "street_spelling_variants": (star.street_spelling_variants, star.STREET_SPELLING_VARIANTS_SQL),
    "dimension_key_collisions": (star.dimension_key_collisions, star.DIMENSION_KEY_COLLISIONS_SQL),
    "clean_crashes": (ingest.clean_crashes, ingest.CLEAN_CRASHES_SQL),
    "clean_crash_extract": (ingest.clean_crash_extract, ingest.CLEAN_CRASH_EXTRACT_SQL),
    "clean_all_feeds": (ingest.clean_all_feeds, ingest.CLEAN_ALL_FEEDS_SQL),
    "extract_crashes": (ingest.extract_crashes, ingest.EXTRACT_CRASHES_SQL),
    "csv_round_trip": (ingest.csv_round_trip, ingest.CSV_ROUND_TRIP_SQL),
    "compact_output": (ingest.compact_output, ingest.COMPACT_OUTPUT_SQL),
    "stage_row_counts": (ingest.stage_row_counts, ingest.STAGE_ROW_COUNTS_SQL),
    "value_shapes_by_column": (ingest.value_shapes_by_column, ingest.VALUE_SHAPES_SQL),
    "null_loss_by_column": (ingest.null_loss_by_column, ingest.NULL_LOSS_BY_COLUMN_SQL),
    "rejected_crash_rows": (ingest.rejected_crash_rows, ingest.REJECTED_CRASH_ROWS_SQL),
    "duplicate_crash_rows": (ingest.duplicate_crash_rows, ingest.DUPLICATE_CRASH_ROWS_SQL),
    "conflicting_collision_versions": (
        ingest.conflicting_collision_versions, ingest.CONFLICTING_COLLISION_VERSIONS_SQL),
    "preview_rows": (ingest.preview_rows, ingest.PREVIEW_ROWS_SQL),
    "title_case_function": (ingest.title_case_function, ingest.TITLE_CASE_FUNCTION_SQL),
    "strict_time_cast": (ingest.strict_time_cast, ingest.STRICT_TIME_CAST_SQL),
    "load_warehouse": (warehouse.load_warehouse, warehouse.LOAD_WAREHOUSE_SQL),
    "crashes_in_date_range": (warehouse.crashes_in_date_range, warehouse.CRASHES_IN_DATE_RANGE_SQL),
    "upsert_crash_refresh": (refresh.upsert_crash_refresh, refresh.UPSERT_CRASH_REFRESH_SQL),
    "months_touched_by_refresh": (refresh.months_touched_by_refresh, refresh.MONTHS_TOUCHED_BY_REFRESH_SQL),
    "incremental_fact_refresh": (refresh.incremental_fact_refresh, refresh.INCREMENTAL_FACT_REFRESH_SQL),
    "refresh_change_summary": (refresh.refresh_change_summary, refresh.REFRESH_CHANGE_SUMMARY_SQL),
    "crash_version_history": (refresh.crash_version_history, refresh.CRASH_VERSION_HISTORY_SQL),
    "late_reported_crashes": (refresh.late_reported_crashes, refresh.LATE_REPORTED_CRASHES_SQL),
    "near_repeat_crashes": (places.near_repeat_crashes, places.NEAR_REPEAT_CRASHES_SQL),
    "crash_hotspots": (places.crash_hotspots, places.CRASH_HOTSPOTS_SQL),
    "reports_as_of_dates": (past_reports.reports_as_of_dates, past_reports.REPORTS_AS_OF_DATES_SQL),
    "refresh_audit": (refresh.refresh_audit, refresh.REFRESH_AUDIT_SQL),
    "daily_refresh": (daily.daily_refresh, daily.DAILY_REFRESH_SQL),
}

# Jobs also run over the odd tables (nulls, repeated rows, repeated keys).
ODD = [
    "clean_crashes", "clean_crash_extract", "staging_accidents", "accidents_fact", "location_dim",
    "join_location", "denormalized_crashes", "check_unique_collision_ids", "null_loss_by_column",
    "rejected_crash_rows", "duplicate_crash_rows", "conflicting_collision_versions", "riskiest_neighborhoods",
    "riskiest_streets", "upsert_crash_refresh", "months_touched_by_refresh", "incremental_fact_refresh",
    "refresh_change_summary", "late_reported_crashes", "zip_codes_in_several_boroughs", "daily_refresh",
    "injury_total_mismatches", "street_spelling_variants", "refresh_audit",
    "near_repeat_crashes", "crash_hotspots", "reports_as_of_dates",
    "neighborhood_alerts", "value_shapes_by_column",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, data_root, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/odd"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
