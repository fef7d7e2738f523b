"""Jobs over raw trip lines: parsing, cleaning accounts and trip profiles.

Each job takes a session and the folder of the raw tables and returns a
DataFrame; jobs with reports write them below the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.jobs import common
from stationflow.jobs.panels import PANEL_STEPS_SQL
from stationflow.operators import clean, explore
from stationflow.sources.sinks import write_report, write_table
from stationflow.sources.tables import RIDE_COLUMNS, files_for_years


def trip_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose start and end times both parse, times as ``TIMESTAMP_NTZ``."""
    kept = clean.parse_trip_times(common.rides(spark, root))
    return kept.select("ride_id", "source_file", "started_at", "ended_at")


def trip_duration_filter(spark: SparkSession, root: str) -> DataFrame:
    """Parsed trips lasting 1 to 1440 minutes, both ends inclusive."""
    kept = clean.filter_duration(clean.parse_trip_times(common.rides(spark, root)))
    return kept.select("ride_id", "source_file", "started_at", "ended_at", "duration_mins")


def dockless_trip_drop(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned trip table: bounded trips with an end name and end coordinates."""
    return common.clean_trips(spark, root).select(*RIDE_COLUMNS, "duration_mins")


def deduplicated_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Every ride once, stored by start month; rejected lines go to a quarantine table."""
    base = common.out(spark, "deduplicated_trip_table", root)
    write_table(clean.rejected_lines(common.rides(spark, root)), f"{base}/quarantine")
    trips = clean.latest_deliveries(common.clean_trips(spark, root).select(*RIDE_COLUMNS, "duration_mins"))
    stored = write_table(trips.withColumn("start_month", F.date_format("started_at", "yyyy-MM")), f"{base}/trips",
                         partition_by=["start_month"])
    return stored.drop("start_month")


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped at each cleaning rule, first failure only; written as a report."""
    summary = clean.cleaning_summary(common.rides(spark, root))
    return write_report(summary, common.out(spark, "cleaning_summary", root), "csv")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every raw column."""
    return explore.null_profile(common.rides(spark, root))


def ride_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ride ids delivered more than once, exact repeats told from conflicts."""
    return explore.ride_duplicate_ids(common.rides(spark, root))


def trip_files_for_years(spark: SparkSession, root: str, years=(2023, 2024, 2025)) -> DataFrame:
    """Lines delivered in files named for a wanted year; no match is an error."""
    return files_for_years(common.rides(spark, root), years)


def duration_density(spark: SparkSession, root: str) -> DataFrame:
    """One-minute duration histograms of parsed lines and of clean trips."""
    raw = explore.with_duration(clean.parse_trip_times(common.rides(spark, root)))
    cleaned = common.clean_trips(spark, root)
    return explore.duration_histogram(raw, "raw").unionByName(explore.duration_histogram(cleaned, "clean"))


def duration_describe(spark: SparkSession, root: str) -> DataFrame:
    """Distribution summary of clean trip durations and of hourly panel demand."""
    trips = explore.describe_column(common.clean_trips(spark, root), "duration_mins")
    demand = explore.describe_column(common.hourly_panel(spark, root), "net_demand")
    return trips.unionByName(demand)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th duration percentile per start month and rider type."""
    return explore.approx_duration_quantiles(common.clean_trips(spark, root))


def monthly_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the hourly build per start month."""
    return explore.monthly_volume(common.hourly_trips(spark, root))


def system_hourly_heartbeat(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide clean trips per start clock hour."""
    return explore.system_heartbeat(common.clean_trips(spark, root))


def hourly_trips_by_rider(spark: SparkSession, root: str) -> DataFrame:
    """Kept trips by start hour and rider type; written as a report."""
    table = explore.hourly_by_rider(common.kept_trips(spark, root))
    return write_report(table, common.out(spark, "hourly_trips_by_rider", root), "csv")


def hourly_trips_by_daytype(spark: SparkSession, root: str) -> DataFrame:
    """Kept trips by start hour and weekday/weekend; written as a report."""
    table = explore.hourly_by_daytype(common.kept_trips(spark, root))
    return write_report(table, common.out(spark, "hourly_trips_by_daytype", root), "csv")


def hourly_rider_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Member and casual trips per hour 0 to 23, zero-filled."""
    return explore.pivot_hourly(explore.hourly_by_rider(common.kept_trips(spark, root)))


def weekday_trips_by_rider(spark: SparkSession, root: str) -> DataFrame:
    """Kept trips by day of week and rider type."""
    return explore.weekday_by_rider(common.kept_trips(spark, root))



# --- DuckDB statements of what the jobs above return ---------------------

_C = common.CLEAN_TRIPS_SQL

TRIP_TIME_PARSE_SQL = _C + """
SELECT ride_id, source_file, started_at, ended_at FROM parsed
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
"""

TRIP_DURATION_FILTER_SQL = _C + """
SELECT ride_id, source_file, started_at, ended_at, duration_mins FROM bounded
"""

CLEANED_TRIPS_SQL = _C + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       source_file, duration_mins
FROM clean
"""

DEDUPLICATED_TRIPS_SQL = _C + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       source_file, duration_mins
FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_file DESC) AS k FROM clean)
WHERE k = 1
"""

CLEANING_SUMMARY_SQL = _C + """
, labelled AS (
  SELECT CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'drop_invalid_timestamp'
              WHEN (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 < 1 THEN 'drop_duration_lt_1m'
              WHEN (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 > 1440 THEN 'drop_duration_gt_1440m'
              WHEN end_station_name IS NULL OR end_lat IS NULL OR end_lng IS NULL
                THEN 'drop_missing_end_station_or_coords' END AS reason
  FROM parsed
)
SELECT 'raw_rows' AS metric, count(*)::BIGINT AS value FROM labelled
UNION ALL SELECT m, (SELECT count(*) FROM labelled WHERE reason = m)::BIGINT
FROM (VALUES ('drop_invalid_timestamp'), ('drop_duration_lt_1m'), ('drop_duration_gt_1440m'),
             ('drop_missing_end_station_or_coords')) v(m)
"""

NULL_PROFILE_SQL = """
WITH counts AS (
  UNPIVOT (SELECT count(*) - count(ride_id) AS ride_id, count(*) - count(rideable_type) AS rideable_type,
                  count(*) - count(started_at) AS started_at, count(*) - count(ended_at) AS ended_at,
                  count(*) - count(start_station_name) AS start_station_name,
                  count(*) - count(start_station_id) AS start_station_id,
                  count(*) - count(end_station_name) AS end_station_name,
                  count(*) - count(end_station_id) AS end_station_id,
                  count(*) - count(start_lat) AS start_lat, count(*) - count(start_lng) AS start_lng,
                  count(*) - count(end_lat) AS end_lat, count(*) - count(end_lng) AS end_lng,
                  count(*) - count(member_casual) AS member_casual,
                  count(*) - count(source_file) AS source_file
           FROM rides)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count::BIGINT AS null_count,
       100.0 * null_count / (SELECT count(*) FROM rides) AS null_pct
FROM counts
"""

RIDE_DUPLICATE_IDS_SQL = """
SELECT ride_id, count(*)::BIGINT AS lines, count(DISTINCT source_file)::BIGINT AS files,
       (count(*) - 1)::BIGINT AS copies,
       count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id,
                       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
                       member_casual)) = 1 AS identical
FROM rides GROUP BY ride_id HAVING count(*) > 1
"""

TRIP_FILES_FOR_YEARS_SQL = """
SELECT * FROM rides
WHERE regexp_matches(source_file, '^[0-9]{6}')
  AND CAST(substr(source_file, 1, 4) AS INTEGER) IN (2023, 2024, 2025)
"""

MONTHLY_TRIP_VOLUME_SQL = _C + """
SELECT strftime(started_at, '%Y-%m') AS month, count(*)::BIGINT AS trips FROM hourly GROUP BY 1
"""

SYSTEM_HOURLY_HEARTBEAT_SQL = _C + """
SELECT date_trunc('hour', started_at) AS datetime_hour, count(*)::BIGINT AS trips FROM clean GROUP BY 1
"""

HOURLY_TRIPS_BY_RIDER_SQL = _C + """
SELECT hour(started_at)::INTEGER AS hour, member_casual, count(*)::BIGINT AS trip_count
FROM kept GROUP BY 1, 2
"""

HOURLY_TRIPS_BY_DAYTYPE_SQL = _C + """
SELECT hour(started_at)::INTEGER AS hour,
       CASE WHEN isodow(started_at) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*)::BIGINT AS trip_count
FROM kept GROUP BY 1, 2
"""

HOURLY_RIDER_PIVOT_SQL = _C + """
SELECT h.hour::INTEGER AS hour,
       count(k.ride_id) FILTER (WHERE k.member_casual = 'member')::BIGINT AS member,
       count(k.ride_id) FILTER (WHERE k.member_casual = 'casual')::BIGINT AS casual
FROM range(24) h(hour) LEFT JOIN kept k ON hour(k.started_at) = h.hour
GROUP BY 1
"""

WEEKDAY_TRIPS_BY_RIDER_SQL = _C + """
SELECT (isodow(started_at) - 1)::INTEGER AS day_of_week, dayname(started_at) AS day_name, member_casual,
       count(*)::BIGINT AS trip_count
FROM kept GROUP BY 1, 2, 3
"""


def _describe_sql(values: str, name: str) -> str:
    return f"""
SELECT '{name}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max, avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE v IS NOT NULL) AS zero_share
FROM ({values})"""


DURATION_DESCRIBE_SQL = PANEL_STEPS_SQL + _describe_sql("SELECT duration_mins AS v FROM clean", "duration_mins") + \
    "\nUNION ALL" + _describe_sql("SELECT net_demand AS v FROM hpanel WHERE rn > 24", "net_demand")
