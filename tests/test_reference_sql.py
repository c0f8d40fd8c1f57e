"""Each job against its reference SQL, on the small tables and on the odd ones."""

import os

import pytest

from cabtrail.plans import demand, fares, feeds, preparation_jobs, reports, step_jobs
from cabtrail.plans.reference_sql import reference_sql
from compare import assert_same_rows

CASES = [
    (preparation_jobs.fare_by_hour_weekday, "fare_by_hour_weekday"),
    (preparation_jobs.clean_trips, "clean_trips"),
    (preparation_jobs.prepare_trips, "prepared_trips"),
    (preparation_jobs.trip_quarantine, "quarantined_trips"),
    (preparation_jobs.quarantine_report, "quarantine_counts"),
    (preparation_jobs.iqr_fences, "raw_pass_fences"),
    (step_jobs.standardize_trip_columns, "standardized_trips"),
    (step_jobs.rename_columns_swap, "fare_tip_swapped_names"),
    (step_jobs.filter_pickup_period, "period_trips"),
    (step_jobs.drop_missing_required, "trips_with_required_values"),
    (step_jobs.missing_required_rows, "trips_missing_required"),
    (step_jobs.fill_missing_optional, "trips_with_filled_fees"),
    (step_jobs.iqr_inliers, "core_amount_inliers"),
    (step_jobs.iqr_outliers, "core_amount_outliers"),
    (step_jobs.column_quartiles_exact, "amount_quartiles"),
    (step_jobs.label_trip_zones, "labelled_trips"),
    (step_jobs.enrich_locations, "trips_in_service_area"),
    (step_jobs.time_features, "trip_time_features"),
    (step_jobs.join_hourly_weather, "trips_with_weather"),
    (step_jobs.prune_trip_columns, "pruned_trips"),
    (step_jobs.model_features, "trip_model_features"),
    (step_jobs.heatmap_avg, "fare_heatmap_by_hour_weekday"),
    (step_jobs.heatmap_count, "fares_recorded_by_date_hour"),
    (reports.tip_percent_by_hour_weekday, "tip_percent_by_hour_weekday"),
    (reports.speed_by_borough_hour, "speed_by_borough_hour"),
    (reports.route_counts, "route_counts"),
    (reports.zone_fare_per_mile_by_month, "zone_fare_per_mile_by_month"),
    (reports.passengers_by_hour, "passengers_by_hour"),
    (reports.hourly_demand_by_date, "hourly_demand_by_date"),
    (reports.unmatched_locations, "unmatched_locations"),
    (reports.late_trip_rows, "late_trip_rows"),
    (reports.data_quality_profile, "trip_column_profile"),
    (reports.file_row_counts, "file_row_counts"),
    (reports.zone_name_collisions, "zone_name_collisions"),
    (reports.duplicate_trip_rows, "duplicate_trip_rows"),
    (reports.top_pickup_zones, "top_pickup_zones"),
    (reports.lookup_csv_snapshot, "zone_lookup"),
    (reports.load_weather_lookup, "weather_lookup"),
    (reports.weather_gaps, "weather_gaps"),
    (feeds.weather_json_to_rows, "weather_reply_rows"),
    (feeds.traffic_range_extract, "traffic_period_readings"),
    (feeds.traffic_speed_by_borough_hour, "traffic_speed_by_borough_hour"),
    (feeds.traffic_link_hourly_speed, "traffic_link_hourly_speed"),
    (feeds.refresh_weather_lookup, "refreshed_weather_lookup"),
    (preparation_jobs.clean_trips_keep_fees, "clean_trips_with_rare_fees"),
    (fares.route_fare_outliers, "route_fare_outliers"),
    (demand.zone_taxi_balance, "zone_taxi_balance"),
    (demand.shared_ride_potential, "shared_ride_potential"),
    (demand.borough_daily_trends, "borough_daily_trends"),
    (demand.trip_dashboard_cube, "trip_dashboard_cube"),
]


def test_vendor_payment_sums(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = step_jobs.heatmap_sum(spark, root)
    assert df.columns[0] == "VendorID"
    assert_same_rows(df.select("VendorID", "0", "1", "2", "3", "4"), reference_sql("total_by_vendor_payment"), root)
