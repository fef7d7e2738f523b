"""Each job equals a DuckDB statement of the same rules over the raw tables."""

import pytest

from stationflow.jobs import forecasts, panels, stations, trips
from oracle import assert_same

CASES = {
    "trip_time_parse": (trips.trip_time_parse, trips.TRIP_TIME_PARSE_SQL),
    "trip_duration_filter": (trips.trip_duration_filter, trips.TRIP_DURATION_FILTER_SQL),
    "dockless_trip_drop": (trips.dockless_trip_drop, trips.CLEANED_TRIPS_SQL),
    "cleaning_summary": (trips.cleaning_summary, trips.CLEANING_SUMMARY_SQL),
    "null_profile": (trips.null_profile, trips.NULL_PROFILE_SQL),
    "ride_duplicate_ids": (trips.ride_duplicate_ids, trips.RIDE_DUPLICATE_IDS_SQL),
    "trip_files_for_years": (trips.trip_files_for_years, trips.TRIP_FILES_FOR_YEARS_SQL),
    "monthly_trip_volume": (trips.monthly_trip_volume, trips.MONTHLY_TRIP_VOLUME_SQL),
    "system_hourly_heartbeat": (trips.system_hourly_heartbeat, trips.SYSTEM_HOURLY_HEARTBEAT_SQL),
    "hourly_trips_by_rider": (trips.hourly_trips_by_rider, trips.HOURLY_TRIPS_BY_RIDER_SQL),
    "hourly_trips_by_daytype": (trips.hourly_trips_by_daytype, trips.HOURLY_TRIPS_BY_DAYTYPE_SQL),
    "hourly_rider_pivot": (trips.hourly_rider_pivot, trips.HOURLY_RIDER_PIVOT_SQL),
    "weekday_trips_by_rider": (trips.weekday_trips_by_rider, trips.WEEKDAY_TRIPS_BY_RIDER_SQL),
    "ghost_stations": (stations.ghost_stations, stations.GHOST_STATIONS_SQL),
    "low_activity_stations": (stations.low_activity_stations, stations.LOW_ACTIVITY_STATIONS_SQL),
    "stations_to_remove": (stations.stations_to_remove, stations.STATIONS_TO_REMOVE_SQL),
    "station_exclusion": (stations.station_exclusion, stations.STATION_EXCLUSION_SQL),
    "station_coordinates": (stations.station_coordinates, stations.STATION_COORDINATES_SQL),
    "top_start_stations": (stations.top_start_stations, stations.TOP_START_STATIONS_SQL),
    "top_end_stations": (stations.top_end_stations, stations.TOP_END_STATIONS_SQL),
    "station_spelling_merge": (stations.station_spelling_merge, stations.STATION_SPELLINGS_SQL),
    "hour_of_day_station_flow": (stations.hour_of_day_station_flow, stations.HOUR_OF_DAY_STATION_FLOW_SQL),
    "imbalance_snapshot": (stations.imbalance_snapshot, stations.IMBALANCE_SNAPSHOT_SQL),
    "station_activity": (stations.station_activity, panels.STATION_ACTIVITY_SQL),
    "station_encoding": (stations.station_encoding, panels.STATION_ENCODING_SQL),
    "station_hour_counts": (panels.station_hour_counts, panels.STATION_HOUR_COUNTS_SQL),
    "station_hour_net_flow": (panels.station_hour_net_flow, panels.STATION_HOUR_NET_FLOW_SQL),
    "station_hour_net_flow_start": (panels.station_hour_net_flow_start,
                                    panels.STATION_HOUR_NET_FLOW_START_SQL),
    "monthly_flow_row_counts": (panels.monthly_flow_row_counts, panels.MONTHLY_FLOW_ROW_COUNTS_SQL),
    "station_hour_grid_months": (panels.station_hour_grid_months, panels.STATION_HOUR_GRID_MONTHS_SQL),
    "station_hour_grid_range": (panels.station_hour_grid_range, panels.STATION_HOUR_GRID_RANGE_SQL),
    "hourly_feature_panel": (panels.hourly_feature_panel, panels.HOURLY_FEATURE_PANEL_SQL),
    "station_hour_panel_partitioned": (panels.station_hour_panel_partitioned, panels.STORED_PANEL_SQL),
    "weather_hours": (panels.weather_hours, panels.WEATHER_HOURS_SQL),
    "weather_duplicate_hours": (panels.weather_duplicate_hours, panels.WEATHER_DUPLICATE_HOURS_SQL),
    "duration_describe": (trips.duration_describe, trips.DURATION_DESCRIBE_SQL),
    "forecast_metrics": (forecasts.forecast_metrics, forecasts.FORECAST_METRICS_SQL),
    "baseline_comparison": (forecasts.baseline_comparison, forecasts.BASELINE_COMPARISON_SQL),
    "percentage_errors": (forecasts.percentage_errors, forecasts.PERCENTAGE_ERRORS_SQL),
    "nonzero_metrics": (forecasts.nonzero_metrics, forecasts.NONZERO_METRICS_SQL),
    "hourly_mae": (forecasts.hourly_mae, forecasts.HOURLY_MAE_SQL),
    "station_metrics": (forecasts.station_metrics, forecasts.STATION_METRICS_SQL),
    "split_comparison": (forecasts.split_comparison, forecasts.SPLIT_COMPARISON_SQL),
    "dataset_overview": (panels.dataset_overview, forecasts.DATASET_OVERVIEW_SQL),
    "holdout_split": (panels.holdout_split, forecasts.HOLDOUT_SPLIT_SQL),
    "validation_split": (panels.validation_split, forecasts.VALIDATION_SPLIT_SQL),
    "macro_vs_pooled": (forecasts.macro_vs_pooled, forecasts.MACRO_VS_POOLED_SQL),
    "dispatch_list": (forecasts.dispatch_list, forecasts.DISPATCH_LIST_SQL),
    "panel_time_gaps": (panels.panel_time_gaps, panels.PANEL_TIME_GAPS_SQL),
    "panel_lags": (panels.panel_lags, panels.PANEL_LAGS_SQL),
    "panel_rolling_mean": (panels.panel_rolling_mean, panels.PANEL_ROLLING_MEAN_SQL),
    "calendar_features": (panels.calendar_features, panels.CALENDAR_FEATURES_SQL),
    "leakage_gate": (panels.leakage_gate, panels.LEAKAGE_GATE_SQL),
    "station_hour_variability": (panels.station_hour_variability, panels.STATION_HOUR_VARIABILITY_SQL),
    "residual_density": (forecasts.residual_density, forecasts.RESIDUAL_DENSITY_SQL),
    "daily_bike_requirement": (panels.daily_bike_requirement, panels.DAILY_BIKE_REQUIREMENT_SQL),
    "weather_demand_effect": (panels.weather_demand_effect, panels.WEATHER_DEMAND_EFFECT_SQL),
    "deduplicated_trip_table": (trips.deduplicated_trip_table, trips.DEDUPLICATED_TRIPS_SQL),
}

# Jobs that only aggregate trips run on the odd copy as well, whose nulls,
# repeated rows and repeated keys exercise the edge rules.
PANEL_LEVEL = ("duration_describe", "residual_density", "daily_bike_requirement","station_hour_grid", "hourly_feature", "station_activity", "station_encoding", "forecast_metrics",
               "baseline_comparison", "percentage_errors", "nonzero_metrics", "hourly_mae", "station_metrics",
               "split_comparison", "dataset_overview", "holdout_split", "validation_split", "macro_vs_pooled",
               "dispatch_list", "panel_time_gaps", "panel_lags", "panel_rolling_mean",
               "leakage_gate", "station_hour_variability", "station_hour_panel")
TRIP_LEVEL = [n for n in CASES if not n.startswith(PANEL_LEVEL)]


@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, small_root, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_root), small_root, sql)


@pytest.mark.parametrize("name", TRIP_LEVEL)
def test_matches_sql_on_odd_rows(spark, odd_root, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_root), odd_root, sql)
