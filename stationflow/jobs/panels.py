"""Jobs that build flows, grids and feature panels, and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.calendar import add_calendar, add_cyclical
from stationflow.functions.times import month_key
from stationflow.jobs import common
from stationflow.operators import explore, features, flows, quality, stations
from stationflow.operators import split as split_ops
from stationflow.plans import panels
from stationflow.sources.archives import zipped_trip_rows as read_zipped
from stationflow.sources.sinks import write_report, write_table
from stationflow.sources.tables import read_ride_archives

# --- flows -----------------------------------------------------------------


def station_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per station and clock hour of the kept trips."""
    return flows.station_hour_counts(common.kept_trips(spark, root))


def station_hour_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Sparse station-hour outflow, inflow and net demand, arrivals at their end hour."""
    return flows.net_flow(common.kept_trips(spark, root), arrival="end")


def station_hour_net_flow_start(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour net demand of the hourly build, arrivals at the start hour."""
    return flows.net_flow(common.hourly_trips(spark, root), arrival="start")


def monthly_flow_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sparse flow rows per month of the flow hour; written as a report."""
    counts = flows.monthly_flow_counts(station_hour_net_flow(spark, root))
    return write_report(counts, common.out(spark, "monthly_flow_row_counts", root), "csv")


# --- grids and features ------------------------------------------------------


def station_hour_grid_months(spark: SparkSession, root: str) -> DataFrame:
    """Every station times every hour of each month having a flow."""
    return common.months_grid(spark, root)


def station_hour_grid_range(spark: SparkSession, root: str) -> DataFrame:
    """Every station times every hour from the first to the last start-hour flow."""
    return panels.range_grid(common.hourly_trips(spark, root))


def hourly_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """The 18-column hourly panel."""
    return common.hourly_panel(spark, root)


def station_hour_panel_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The hourly panel as stored for the audits, forecasts and models: by month, bucketed by station."""
    return common.store_hourly_panel(spark, root)


def panel_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """The month grid with each hour's weather and the rain and snow flags."""
    joined = features.attach_weather(common.months_grid(spark, root), common.weather(spark, root))
    return joined.select("station", "datetime_hour", "net_demand", "lat", "lng",
                         *features.WEATHER_MEASURES, "is_raining", "is_snowing")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and cyclical fields of every clock hour carrying a flow."""
    hours = station_hour_net_flow(spark, root).select("datetime_hour").distinct()
    out = add_cyclical(add_calendar(hours, full=True))
    return out.select("datetime_hour", "date", "hour", "day_of_week", "day_name", "is_weekend", "day_type",
                      "month_key", "month", "hour_sin", "hour_cos", "day_sin", "day_cos")


def panel_lags(spark: SparkSession, root: str) -> DataFrame:
    """Zero-history lags and 3-hour mean on the month grid."""
    out = features.add_zero_history_features(common.months_grid(spark, root))
    return out.select("station", "datetime_hour", "net_demand", "lag_1h", "lag_2h", "lag_3h", "lag_24h",
                      "rolling_mean_3h")


def panel_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3-row mean on the range grid, null until 3 earlier rows exist."""
    out = features.add_rolling_mean(station_hour_grid_range(spark, root))
    return out.select("station", "datetime_hour", "net_demand", "rolling_mean_3h")


def panel_time_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive month-grid rows of a station not one hour apart."""
    return quality.time_gaps(common.months_grid(spark, root))


def daily_bike_requirement(spark: SparkSession, root: str) -> DataFrame:
    """Bikes that each station needs at midnight to get through each day."""
    return explore.daily_requirement(common.months_grid(spark, root))


def weather_demand_effect(spark: SparkSession, root: str) -> DataFrame:
    """Trips in wet and in dry hours, by day type and hour of day."""
    weather = common.weather(spark, root)
    features.assert_unique_hours(weather)
    return explore.weather_effect(explore.system_heartbeat(common.clean_trips(spark, root)), weather)


def weather_hours(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly weather rows parsed from the export lines."""
    return common.weather(spark, root)


def weather_duplicate_hours(spark: SparkSession, root: str) -> DataFrame:
    """Weather hours that occur more than once."""
    return features.duplicate_hours(common.weather(spark, root))


# --- full builds -------------------------------------------------------------


def enriched_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """Raw rides and weather lines to the 30-column panel, with its side reports.

    Writes the cleaning summary, the removed stations, monthly flow partitions,
    station coordinates, the hourly rider and day-type tables and the station
    rankings, then the panel in fixed column order.  Every write overwrites, so
    a rerun replaces its outputs.  Derived tables that several outputs share
    (clean trips, kept trips, flows) are written once and read back.
    """
    from stationflow.operators import clean

    base = common.out(spark, "enriched_panel_build", root)
    rides = common.rides(spark, root)
    write_report(clean.cleaning_summary(rides), f"{base}/cleaning_summary", "csv")
    cleaned = write_table(clean.clean_trips(rides, "end"), f"{base}/tables/clean_trips")
    removed = write_report(stations.stations_to_remove(cleaned), f"{base}/removed_stations", "csv")
    kept = write_table(stations.exclude_stations(cleaned, removed), f"{base}/tables/kept_trips")
    weather = common.weather(spark, root)
    features.assert_unique_hours(weather)
    flow = flows.net_flow(kept, arrival="end")
    flows.write_monthly_flows(flow, f"{base}/monthly_flows")
    flow = spark.read.parquet(f"{base}/monthly_flows").drop("month_key")
    coords = write_report(stations.station_coords(kept), f"{base}/station_coordinates", "csv")
    write_report(explore.hourly_by_rider(kept), f"{base}/hourly_by_rider", "csv")
    write_report(explore.hourly_by_daytype(kept), f"{base}/hourly_by_daytype", "csv")
    write_report(stations.top_stations(kept, "start", None), f"{base}/top_start_stations", "csv")
    write_report(stations.top_stations(kept, "end", None), f"{base}/top_end_stations", "csv")
    from stationflow.operators import grid as grid_ops
    grid_rows = grid_ops.build_complete_grid(flow, coords, span="months")
    panel = panels.enriched_from_grid(grid_rows, weather)
    return write_table(panel.withColumn("month_key", month_key("datetime_hour")), f"{base}/panel",
                       partition_by=["month_key"]).select(*panels.ENRICHED_COLUMNS)


def profile_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """The leaky exploration panel, written; the leakage gate must reject it."""
    panel = write_table(panels.profile_panel(common.rides(spark, root)),
                        common.out(spark, "profile_panel_build", root) + "/panel")
    if quality.leakage_report(panel).first()["passed"]:
        raise ValueError("the profile panel unexpectedly passed the leakage gate")
    return panel


def hourly_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """ZIP archives to the gated, written and audited 18-column hourly panel.

    Fails and writes nothing when the leakage gate fails or a station-hour key
    repeats; after writing, the stored panel is re-read and the fourteen-check
    validation report is written as JSON with null counts per column.
    """
    base = common.out(spark, "hourly_panel_build", root)
    trips = read_zipped(read_ride_archives(spark, root))
    staged = panels.hourly_panel(panels.hourly_trips(trips)).persist()
    quality.assert_no_leakage(quality.leakage_report(staged))
    if quality.duplicate_keys(staged, ["station", "datetime_hour"]).first()["duplicates"]:
        raise ValueError("repeated station and hour keys in the hourly panel")
    stored = write_table(staged.select(*panels.HOURLY_COLUMNS), f"{base}/panel")
    staged.unpersist()
    checks = quality.validate_training_dataset(stored)
    nulls = quality.null_counts(stored)
    report = checks.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("check", "passed"))).alias("checks"))
    report = report.select("checks", nulls.select(F.struct(*nulls.columns)).scalar().alias("null_counts"))
    write_report(report, f"{base}/validation", "json")
    return stored


def monthly_panel_extend(spark: SparkSession, root: str) -> DataFrame:
    """Append the latest month to the stored enriched panel from the previous 24 hours.

    The earlier months are the stored panel; the new month's rows are computed
    from its flows and each station's last 24 stored rows only, and written to
    that month's partition with dynamic overwrite, so a restart after a stop
    redoes the month without duplicating rows.
    """
    from stationflow.operators import grid as grid_ops

    base = common.out(spark, "monthly_panel_extend", root)
    kept = write_table(common.kept_trips(spark, root), f"{base}/tables/kept_trips")
    flow = flows.net_flow(kept, arrival="end")
    coords = stations.station_coords(kept)
    weather = common.weather(spark, root)
    full_grid = grid_ops.build_complete_grid(flow, coords, span="months")
    months = write_table(full_grid.select(month_key("datetime_hour").alias("month_key")).distinct(),
                         f"{base}/tables/months")
    latest = months.agg(F.max("month_key")).first()[0]
    history = panels.enriched_from_grid(full_grid, weather).withColumn("month_key", month_key("datetime_hour"))
    stored = write_table(history.filter(F.col("month_key") < latest), f"{base}/panel", partition_by=["month_key"])
    new_grid = full_grid.filter(month_key("datetime_hour") == latest)
    new_rows = panels.extend_panel(stored, new_grid, weather)
    write_table(new_rows.withColumn("month_key", F.lit(latest)), f"{base}/panel", partition_by=["month_key"], keep_others=True)
    return spark.read.parquet(f"{base}/panel").filter(F.col("month_key") == latest).select(*panels.ENRICHED_COLUMNS)


# --- audits of the hourly panel --------------------------------------------


def leakage_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether the hourly panel leaks its target; raises when it does."""
    report = quality.leakage_report(common.hourly_panel(spark, root))
    stored = write_report(report, common.out(spark, "leakage_gate", root), "json")
    quality.assert_no_leakage(stored)
    return stored


def lag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-lag mismatches between stored and recomputed lags."""
    return quality.audit_lags(common.hourly_panel(spark, root))


def rolling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose stored 3-hour mean is outside tolerance."""
    return quality.audit_rolling(common.hourly_panel(spark, root))


def station_hour_variability(spark: SparkSession, root: str) -> DataFrame:
    """How often demand at a station's hour of day differs across dates."""
    return quality.station_hour_variability(common.hourly_panel(spark, root))


def calendar_audit(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and cyclical fields checked against their definitions."""
    return quality.audit_calendar(common.hourly_panel(spark, root))


def training_dataset_validation(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen named checks on the stored hourly panel, plus null counts as JSON."""
    base = common.out(spark, "training_dataset_validation", root)
    stored = common.hourly_panel(spark, root)
    checks = quality.validate_training_dataset(stored)
    nulls = quality.null_counts(stored)
    report = checks.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("check", "passed"))).alias("checks"))
    report = report.select("checks", nulls.select(F.struct(*nulls.columns)).scalar().alias("null_counts"))
    write_report(report, f"{base}/report", "json")
    return checks


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stations and time range of the hourly panel, overall and per split."""
    return explore.dataset_overview(common.split_panel(spark, root), by="split", scopes=["train", "test"])


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the fourteen panel features, long form."""
    return explore.feature_correlation(common.hourly_panel(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Hourly panel rows labelled train or test by the final seven days."""
    return common.split_panel(spark, root).select("station", "datetime_hour", "split", "cutoff")


def validation_split(spark: SparkSession, root: str) -> DataFrame:
    """Hourly panel rows labelled train, val (14 days) or test (7 days) by date."""
    return split_ops.validation_split(common.hourly_panel(spark, root)).select(
        "station", "datetime_hour", "date", "split")


# --- DuckDB statements of what the jobs above return ---------------------

# Flows of the kept trips (arrivals at the end hour), flows of the hourly build
# (both ends at the start hour), station positions of each, and both grids.
PANEL_STEPS_SQL = common.CLEAN_TRIPS_SQL + """
, legs AS (
  SELECT start_station_name AS station, date_trunc('hour', started_at) AS datetime_hour, 1 AS o, 0 AS i
  FROM kept WHERE start_station_name IS NOT NULL
  UNION ALL SELECT end_station_name, date_trunc('hour', ended_at), 0, 1 FROM kept
), flow AS (
  SELECT station, datetime_hour, sum(o)::BIGINT AS outflow, sum(i)::BIGINT AS inflow,
         (sum(i) - sum(o))::BIGINT AS net_demand
  FROM legs GROUP BY 1, 2
), hlegs AS (
  SELECT start_station_name AS station, date_trunc('hour', started_at) AS datetime_hour, 1 AS o, 0 AS i
  FROM hourly
  UNION ALL SELECT end_station_name, date_trunc('hour', started_at), 0, 1 FROM hourly
), hflow AS (
  SELECT station, datetime_hour, sum(o)::BIGINT AS outflow, sum(i)::BIGINT AS inflow,
         (sum(i) - sum(o))::BIGINT AS net_demand
  FROM hlegs GROUP BY 1, 2
), kept_ends AS (
  SELECT start_station_name AS station, start_lat AS lat, start_lng AS lng FROM kept
  UNION ALL SELECT end_station_name, end_lat, end_lng FROM kept
), coords AS (
  SELECT station, avg(lat) AS lat, avg(lng) AS lng FROM kept_ends
  WHERE station IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY station
), hourly_ends AS (
  SELECT start_station_name AS station, start_lat AS lat, start_lng AS lng FROM hourly
  UNION ALL SELECT end_station_name, end_lat, end_lng FROM hourly
), hcoords AS (
  SELECT station, avg(lat) AS lat, avg(lng) AS lng FROM hourly_ends GROUP BY station
), month_hours AS (
  SELECT unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS datetime_hour
  FROM (SELECT DISTINCT date_trunc('month', datetime_hour) AS m FROM flow)
), range_hours AS (
  SELECT unnest(generate_series(min(datetime_hour), max(datetime_hour), INTERVAL 1 HOUR)) AS datetime_hour
  FROM hflow
), mgrid AS (
  SELECT c.station, h.datetime_hour, coalesce(f.net_demand, 0)::BIGINT AS net_demand, c.lat, c.lng
  FROM coords c CROSS JOIN month_hours h
  LEFT JOIN flow f ON f.station = c.station AND f.datetime_hour = h.datetime_hour
), rgrid AS (
  SELECT c.station, h.datetime_hour, coalesce(f.net_demand, 0)::BIGINT AS net_demand, c.lat, c.lng
  FROM hcoords c CROSS JOIN range_hours h
  LEFT JOIN hflow f ON f.station = c.station AND f.datetime_hour = h.datetime_hour
), hpanel AS (
  SELECT station, CAST(datetime_hour AS DATE) AS date, hour(datetime_hour)::INTEGER AS hour, datetime_hour,
         CASE WHEN isodow(datetime_hour) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         net_demand::DOUBLE AS net_demand, lat, lng,
         sin(2 * pi() * hour(datetime_hour) / 24.0) AS hour_sin,
         cos(2 * pi() * hour(datetime_hour) / 24.0) AS hour_cos,
         (isodow(datetime_hour) - 1)::INTEGER AS day_of_week,
         sin(2 * pi() * (isodow(datetime_hour) - 1) / 7.0) AS day_sin,
         cos(2 * pi() * (isodow(datetime_hour) - 1) / 7.0) AS day_cos,
         lag(net_demand, 1) OVER w::DOUBLE AS lag_1h, lag(net_demand, 2) OVER w::DOUBLE AS lag_2h,
         lag(net_demand, 3) OVER w::DOUBLE AS lag_3h, lag(net_demand, 24) OVER w::DOUBLE AS lag_24h,
         avg(net_demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
         row_number() OVER w AS rn
  FROM rgrid WINDOW w AS (PARTITION BY station ORDER BY datetime_hour)
)
"""

STATION_HOUR_COUNTS_SQL = PANEL_STEPS_SQL + """
SELECT CASE WHEN o = 1 THEN 'departure' ELSE 'arrival' END AS side, station, datetime_hour,
       count(*)::BIGINT AS trips
FROM legs GROUP BY 1, 2, 3
"""

STATION_HOUR_NET_FLOW_SQL = PANEL_STEPS_SQL + "SELECT station, datetime_hour, outflow, inflow, net_demand FROM flow"

STATION_HOUR_NET_FLOW_START_SQL = PANEL_STEPS_SQL + """
SELECT station, datetime_hour, outflow, inflow, net_demand FROM hflow
"""

MONTHLY_FLOW_ROW_COUNTS_SQL = PANEL_STEPS_SQL + """
SELECT strftime(datetime_hour, '%Y%m') AS month_key, count(*)::BIGINT AS rows FROM flow GROUP BY 1
"""

STATION_HOUR_GRID_MONTHS_SQL = PANEL_STEPS_SQL + "SELECT station, datetime_hour, net_demand, lat, lng FROM mgrid"

STATION_HOUR_GRID_RANGE_SQL = PANEL_STEPS_SQL + "SELECT station, datetime_hour, net_demand, lat, lng FROM rgrid"

HOURLY_FEATURE_PANEL_SQL = PANEL_STEPS_SQL + """
SELECT station, date, hour, datetime_hour, is_weekend, net_demand, lat, lng, hour_sin, hour_cos,
       day_of_week, day_sin, day_cos, lag_1h, lag_2h, lag_3h, lag_24h, rolling_mean_3h
FROM hpanel WHERE rn > 24
"""

STORED_PANEL_SQL = f"SELECT *, strftime(datetime_hour, '%Y%m') AS month_key FROM ({HOURLY_FEATURE_PANEL_SQL})"

STATION_ENCODING_SQL = PANEL_STEPS_SQL + """
SELECT station, (row_number() OVER (ORDER BY station COLLATE "binary") - 1)::INTEGER AS station_id
FROM (SELECT DISTINCT station FROM hpanel WHERE rn > 24)
"""

STATION_ACTIVITY_SQL = PANEL_STEPS_SQL + """
SELECT station, activity,
       row_number() OVER (ORDER BY activity DESC, station COLLATE "binary")::INTEGER AS rank
FROM (SELECT station, sum(abs(net_demand))::BIGINT AS activity FROM mgrid GROUP BY station)
"""

# Weather lines: line 4 of each file names the columns; a header field binds
# by its text before ' ('.
WEATHER_HOURS_SQL = r"""
WITH hdr AS (
  SELECT file_name, list_transform(string_split(line, ','), lambda x: split_part(x, ' (', 1)) AS h
  FROM weather_lines WHERE line_no = 4
), data AS (
  SELECT string_split(w.line, ',') AS f, h FROM weather_lines w JOIN hdr USING (file_name)
  WHERE w.line_no > 4
), typed AS (
  SELECT CASE WHEN regexp_full_match(f[list_position(h, 'time')], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
              THEN TRY_CAST(replace(f[list_position(h, 'time')], 'T', ' ') || ':00' AS TIMESTAMP)
         END AS datetime_hour,
         TRY_CAST(f[list_position(h, 'temperature_2m')] AS DOUBLE) AS temp_2m,
         TRY_CAST(f[list_position(h, 'relative_humidity_2m')] AS DOUBLE) AS rh_2m,
         TRY_CAST(f[list_position(h, 'rain')] AS DOUBLE) AS rain_mm,
         TRY_CAST(f[list_position(h, 'snowfall')] AS DOUBLE) AS snow_cm,
         TRY_CAST(f[list_position(h, 'wind_speed_10m')] AS DOUBLE) AS wind_kmh,
         TRY_CAST(f[list_position(h, 'precipitation')] AS DOUBLE) AS precip_mm,
         TRY_CAST(f[list_position(h, 'cloud_cover')] AS DOUBLE) AS cloud_cover,
         TRY_CAST(f[list_position(h, 'cloud_cover_low')] AS DOUBLE) AS cloud_low,
         TRY_CAST(f[list_position(h, 'cloud_cover_mid')] AS DOUBLE) AS cloud_mid,
         TRY_CAST(f[list_position(h, 'cloud_cover_high')] AS DOUBLE) AS cloud_high
  FROM data
)
SELECT * FROM typed WHERE datetime_hour IS NOT NULL
"""

WEATHER_DUPLICATE_HOURS_SQL = WEATHER_HOURS_SQL.replace("SELECT * FROM typed WHERE datetime_hour IS NOT NULL", """
SELECT datetime_hour, count(*)::BIGINT AS rows, (count(*) - 1)::BIGINT AS extra FROM typed
WHERE datetime_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

WEATHER_DEMAND_EFFECT_SQL = common.CLEAN_TRIPS_SQL + ", weather AS (" + WEATHER_HOURS_SQL + """)
, beat AS (SELECT date_trunc('hour', started_at) AS t, count(*) AS trips FROM clean GROUP BY 1)
, hours AS (
  SELECT CASE WHEN isodow(datetime_hour) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
         hour(datetime_hour) AS hour, precip_mm > 0 AS wet, coalesce(trips, 0) AS trips
  FROM weather LEFT JOIN beat ON t = datetime_hour
  WHERE precip_mm IS NOT NULL AND datetime_hour BETWEEN (SELECT min(t) FROM beat) AND (SELECT max(t) FROM beat)
), means AS (
  SELECT d.day_type, h.hour::INTEGER AS hour, count(*) FILTER (WHERE NOT wet)::BIGINT AS dry_hours,
         count(*) FILTER (WHERE wet)::BIGINT AS wet_hours, avg(trips) FILTER (WHERE NOT wet) AS dry_mean,
         avg(trips) FILTER (WHERE wet) AS wet_mean
  FROM (VALUES ('weekday'), ('weekend')) d(day_type) CROSS JOIN range(24) h(hour)
  LEFT JOIN hours x ON x.day_type = d.day_type AND x.hour = h.hour
  GROUP BY 1, 2
)
SELECT *, wet_mean / nullif(dry_mean, 0) - 1 AS change FROM means
"""

DAILY_BIKE_REQUIREMENT_SQL = PANEL_STEPS_SQL + """
, balances AS (
  SELECT station, CAST(datetime_hour AS DATE) AS date, hour(datetime_hour) AS hour, net_demand,
         sum(net_demand) OVER (PARTITION BY station, CAST(datetime_hour AS DATE) ORDER BY datetime_hour) AS balance
  FROM mgrid
)
SELECT station, date, greatest(0, -min(balance))::BIGINT AS bikes_needed,
       CASE WHEN min(balance) < 0 THEN arg_min(hour, balance * 24 + hour) END::INTEGER AS critical_hour,
       sum(net_demand)::BIGINT AS closing_balance
FROM balances GROUP BY 1, 2
"""

PANEL_TIME_GAPS_SQL = PANEL_STEPS_SQL + """
SELECT station, prev_hour, datetime_hour,
       (epoch(datetime_hour) - epoch(prev_hour)) / 3600.0 AS gap_hours
FROM (SELECT station, datetime_hour,
             lag(datetime_hour) OVER (PARTITION BY station ORDER BY datetime_hour) AS prev_hour FROM mgrid)
WHERE prev_hour IS NOT NULL AND datetime_hour - prev_hour <> INTERVAL 1 HOUR
"""

PANEL_LAGS_SQL = PANEL_STEPS_SQL + """
SELECT station, datetime_hour, net_demand,
       coalesce(lag(net_demand, 1) OVER w, 0)::BIGINT AS lag_1h, coalesce(lag(net_demand, 2) OVER w, 0)::BIGINT AS lag_2h,
       coalesce(lag(net_demand, 3) OVER w, 0)::BIGINT AS lag_3h,
       coalesce(lag(net_demand, 24) OVER w, 0)::BIGINT AS lag_24h,
       (coalesce(lag(net_demand, 1) OVER w, 0) + coalesce(lag(net_demand, 2) OVER w, 0)
        + coalesce(lag(net_demand, 3) OVER w, 0)) / 3.0 AS rolling_mean_3h
FROM mgrid WINDOW w AS (PARTITION BY station ORDER BY datetime_hour)
"""

PANEL_ROLLING_MEAN_SQL = PANEL_STEPS_SQL + """
SELECT station, datetime_hour, net_demand,
       CASE WHEN count(*) OVER f = 3 THEN avg(net_demand) OVER f END AS rolling_mean_3h
FROM rgrid WINDOW f AS (PARTITION BY station ORDER BY datetime_hour ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

CALENDAR_FEATURES_SQL = PANEL_STEPS_SQL + """
SELECT datetime_hour, CAST(datetime_hour AS DATE) AS date, hour(datetime_hour)::INTEGER AS hour,
       (isodow(datetime_hour) - 1)::INTEGER AS day_of_week, dayname(datetime_hour) AS day_name,
       CASE WHEN isodow(datetime_hour) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN isodow(datetime_hour) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       strftime(datetime_hour, '%Y%m') AS month_key, month(datetime_hour)::INTEGER AS month,
       sin(2 * pi() * hour(datetime_hour) / 24.0) AS hour_sin, cos(2 * pi() * hour(datetime_hour) / 24.0) AS hour_cos,
       sin(2 * pi() * (isodow(datetime_hour) - 1) / 7.0) AS day_sin,
       cos(2 * pi() * (isodow(datetime_hour) - 1) / 7.0) AS day_cos
FROM (SELECT DISTINCT datetime_hour FROM flow)
"""

_STATION_HOUR_SQL = PANEL_STEPS_SQL + """
, panel AS (SELECT * FROM hpanel WHERE rn > 24)
, per AS (SELECT station, hour, count(DISTINCT net_demand) AS k FROM panel GROUP BY station, hour)
"""

LEAKAGE_GATE_SQL = _STATION_HOUR_SQL + """
, t AS (SELECT avg(CASE WHEN net_demand = lag_24h THEN 1.0 ELSE 0.0 END) AS exact_match_ratio,
               avg(abs(net_demand - lag_24h)) AS lag24_mae FROM panel)
, g AS (SELECT count(*)::BIGINT AS station_hour_groups, coalesce(bool_and(k = 1), true) AS all_constant FROM per)
SELECT exact_match_ratio, lag24_mae, station_hour_groups, all_constant,
       coalesce(exact_match_ratio < 0.999999 AND lag24_mae > 1e-12 AND NOT all_constant, false) AS passed
FROM t, g
"""

STATION_HOUR_VARIABILITY_SQL = _STATION_HOUR_SQL + """
SELECT count(*)::BIGINT AS groups, avg(CASE WHEN k = 1 THEN 1.0 ELSE 0.0 END) AS constant_ratio,
       min(k)::BIGINT AS nunique_min, quantile_cont(k, 0.5) AS nunique_median, max(k)::BIGINT AS nunique_max,
       avg(CASE WHEN k = 1 THEN 1.0 ELSE 0.0 END) = 1 AS all_constant
FROM per
"""
