"""Derived tables shared by the jobs, each built from the raw tables in a folder.

``root`` is the folder holding ``rides.parquet``, ``ride_archives.parquet`` and
``weather_lines.parquet``.
"""

from __future__ import annotations

import zlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import clean as clean_ops
from stationflow.operators import split as split_ops
from stationflow.operators import stations as station_ops
from stationflow.plans import panels
from stationflow.session import job_dir
from stationflow.sources.panel_store import buckets_for, read_panel, source_mark, write_panel
from stationflow.sources.tables import read_rides, read_weather_lines, table_path
from stationflow.sources.weather import weather_hours


TRIP_ENDS = [f"{end}_{what}" for end in ("start", "end") for what in ("station_name", "lat", "lng")]


def rides(spark: SparkSession, root: str) -> DataFrame:
    return read_rides(spark, root)


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid times, 1 to 1440 minutes, end name and coordinates present."""
    return clean_ops.clean_trips(rides(spark, root), require="end")


def removed_stations(spark: SparkSession, root: str) -> DataFrame:
    return station_ops.stations_to_remove(clean_trips(spark, root))


def kept_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips without those touching a removed station."""
    return panels.enriched_trips(rides(spark, root))


def hourly_trips(spark: SparkSession, root: str) -> DataFrame:
    return panels.hourly_trips(rides(spark, root))


def weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_hours(read_weather_lines(spark, root))


def store_hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Build the hourly panel from the ride lines and store it in place of an earlier one."""
    mark = source_mark(spark, table_path(root, "rides"))
    buckets = buckets_for(spark, table_path(root, "rides"))
    # spine, positions and flows each pass over the trips, whose times are parsed once
    trips = hourly_trips(spark, root).select("started_at", *TRIP_ENDS).persist(StorageLevel.DISK_ONLY)
    try:
        panel = panels.hourly_panel(trips, buckets, series=True)
        return write_panel(panel, out(spark, "station_hour_panel", root), mark, buckets, in_order=True)
    finally:
        trips.unpersist()


def hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly panel, built first if there is none of the present ride lines."""
    mark = source_mark(spark, table_path(root, "rides"))
    stored = read_panel(spark, out(spark, "station_hour_panel", root), mark)
    if stored is None:
        stored = store_hourly_panel(spark, root)
    return stored.select(*panels.HOURLY_COLUMNS)


def months_grid(spark: SparkSession, root: str) -> DataFrame:
    return panels.months_grid(kept_trips(spark, root))


def split_panel(spark: SparkSession, root: str) -> DataFrame:
    """The hourly panel with ``split`` by the final seven days."""
    return split_ops.holdout_split(hourly_panel(spark, root))


def naive_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Test rows of the hourly panel with the seasonal naive forecast (``lag_24h``)."""
    test = split_panel(spark, root).filter(F.col("split") == "test")
    return test.select("station", "datetime_hour", "date", "hour",
                       F.col("net_demand").alias("y_true"), F.col("lag_24h").alias("y_pred"),
                       "lag_1h", "lag_24h", "rolling_mean_3h")


def split_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """All hourly panel rows with split, truth and the seasonal naive forecast."""
    return split_panel(spark, root).select(
        "station", "datetime_hour", "split", F.col("net_demand").alias("y_true"),
        F.col("lag_24h").alias("y_pred"))


def out(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Output folder of a job, its own for each source folder ``root``."""
    if root is None:
        return job_dir(spark, name)
    source = root.rstrip("/")
    return job_dir(spark, f"{name}/{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}")


# DuckDB statements over the raw tables (registered as views under their own
# names) that restate the cleaning rules independently of Spark.  Every query
# statement in the job modules starts with this chain of named steps:
# parsed -> timed -> bounded -> clean (end side required) and hourly (both
# sides required); ghosts, low and removed name the excluded stations; kept is
# the clean trips that touch no removed station.
CLEAN_TRIPS_SQL = r"""
WITH parsed AS (
  SELECT ride_id, rideable_type,
    CASE WHEN regexp_full_match(trim(started_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(trim(started_at), 'T', ' ') AS TIMESTAMP) END AS started_at,
    CASE WHEN regexp_full_match(trim(ended_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(trim(ended_at), 'T', ' ') AS TIMESTAMP) END AS ended_at,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual, source_file
  FROM rides
), timed AS (
  SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration_mins
  FROM parsed WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
), bounded AS (
  SELECT * FROM timed WHERE duration_mins BETWEEN 1 AND 1440
), clean AS (
  SELECT * FROM bounded
  WHERE end_station_name IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), hourly AS (
  SELECT * FROM bounded
  WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL AND start_lat IS NOT NULL
    AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), names AS (
  SELECT start_station_name AS station FROM clean WHERE start_station_name IS NOT NULL
  UNION SELECT end_station_name FROM clean
), ghosts AS (
  SELECT station FROM names
  WHERE regexp_matches(lower(station), 'test|workshop|maintenance|dot|charging|check|hub|warehouse')
), low AS (
  SELECT start_station_name AS station, count(*) AS departures FROM clean
  WHERE start_station_name IS NOT NULL GROUP BY 1 HAVING count(*) < 5
), removed AS (
  SELECT coalesce(g.station, l.station) AS station, g.station IS NOT NULL AS is_ghost,
         l.station IS NOT NULL AS is_low_activity
  FROM ghosts g FULL JOIN low l ON g.station = l.station
), kept AS (
  SELECT * FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM removed x WHERE x.station = c.start_station_name)
    AND NOT EXISTS (SELECT 1 FROM removed x WHERE x.station = c.end_station_name)
)
"""
