"""Jobs about stations: service-station removal, positions, rankings and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import common
from stationflow.operators import flows, regions, spellings, stations
from stationflow.plans import panels
from stationflow.sources.sinks import write_report, write_table


def ghost_stations(spark: SparkSession, root: str) -> DataFrame:
    """Service and test station names at either end of clean trips."""
    return stations.ghost_stations(common.clean_trips(spark, root))


def low_activity_stations(spark: SparkSession, root: str) -> DataFrame:
    """Start names with 1 to 4 departures over the clean trips."""
    return stations.low_activity_stations(common.clean_trips(spark, root))


def stations_to_remove(spark: SparkSession, root: str) -> DataFrame:
    """Ghost and low-activity names with their reasons; written as a report."""
    removed = common.removed_stations(spark, root)
    return write_report(removed, common.out(spark, "stations_to_remove", root), "csv")


def station_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips not touching a removed station (a null start name stays)."""
    return common.kept_trips(spark, root)


def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Mean position per station over the kept trips; written as a table."""
    coords = stations.station_coords(common.kept_trips(spark, root))
    return write_report(coords, common.out(spark, "station_coordinates", root), "csv")


def regional_station_flow(spark: SparkSession, root: str, k: int = 20, seed: int = 42) -> DataFrame:
    """Stations in regions by position; writes each region's hourly net demand."""
    base = common.out(spark, "regional_station_flow", root)
    kept = write_table(common.kept_trips(spark, root), f"{base}/trips")
    found = write_table(regions.station_regions(stations.station_coords(kept), k, seed), f"{base}/regions")
    write_table(regions.regional_flow(panels.months_grid(kept), found), f"{base}/flow")
    return found


def station_spelling_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered station name with the station it means; writes the station-hour flows of merged stations."""
    base = common.out(spark, "station_spelling_merge", root)
    clean = common.clean_trips(spark, root)
    found = write_table(spellings.station_spellings(clean), f"{base}/names")
    write_table(spellings.merge_spellings(flows.net_flow(clean), found), f"{base}/flow")
    return found


def top_start_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten busiest start stations; the full ranking is written as a report."""
    full = write_report(stations.top_stations(common.kept_trips(spark, root), "start", None),
                        common.out(spark, "top_start_stations", root), "csv")
    return full.filter(full["rank"] <= k)


def top_end_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten busiest end stations; the full ranking is written as a report."""
    full = write_report(stations.top_stations(common.kept_trips(spark, root), "end", None),
                        common.out(spark, "top_end_stations", root), "csv")
    return full.filter(full["rank"] <= k)


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by total absolute net demand over the month grid."""
    return stations.station_activity(common.months_grid(spark, root))


def station_selection_top_activity(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The 30 most active stations with some activity."""
    return stations.select_stations(station_activity(spark, root), k)


def station_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Dense integer ids of the hourly panel's stations, by sorted name."""
    return stations.encode_stations(common.hourly_panel(spark, root).select("station"))


def hour_of_day_station_flow(spark: SparkSession, root: str) -> DataFrame:
    """Outflow, inflow and net flow per station and start hour of day, with positions."""
    cleaned = common.clean_trips(spark, root)
    return stations.attach_coords(flows.hour_of_day_flow(cleaned), stations.station_coords(cleaned)).select(
        "station", "hour", "outflow", "inflow", "net_flow", "lat", "lng")


def imbalance_snapshot(spark: SparkSession, root: str, hour: int = 8) -> DataFrame:
    """Sources and sinks at one hour of day and their magnitudes."""
    from stationflow.operators.explore import imbalance_snapshot as snapshot
    return snapshot(hour_of_day_station_flow(spark, root), hour)


# --- DuckDB statements of what the jobs above return ---------------------

_C = common.CLEAN_TRIPS_SQL

GHOST_STATIONS_SQL = _C + "SELECT station FROM ghosts"

LOW_ACTIVITY_STATIONS_SQL = _C + "SELECT station, departures::BIGINT AS departures FROM low"

STATIONS_TO_REMOVE_SQL = _C + "SELECT station, is_ghost, is_low_activity FROM removed"

STATION_EXCLUSION_SQL = _C + """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       source_file, duration_mins
FROM kept
"""

STATION_COORDINATES_SQL = _C + """
, ends AS (
  SELECT start_station_name AS station, start_lat AS lat, start_lng AS lng FROM kept
  UNION ALL SELECT end_station_name, end_lat, end_lng FROM kept
)
SELECT station, avg(lat) AS lat, avg(lng) AS lng, count(*)::BIGINT AS observations FROM ends
WHERE station IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY station
"""

TOP_START_STATIONS_SQL = _C + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_name COLLATE "binary")::INTEGER AS rank,
         start_station_name AS station, count(*)::BIGINT AS trip_count
  FROM kept WHERE start_station_name IS NOT NULL GROUP BY start_station_name
) WHERE rank <= 10
"""

TOP_END_STATIONS_SQL = _C + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, end_station_name COLLATE "binary")::INTEGER AS rank,
         end_station_name AS station, count(*)::BIGINT AS trip_count
  FROM kept GROUP BY end_station_name
) WHERE rank <= 10
"""

HOUR_OF_DAY_STATION_FLOW_SQL = _C + """
, legs AS (
  SELECT start_station_name AS station, hour(started_at) AS hour, 1 AS o, 0 AS i FROM clean
  WHERE start_station_name IS NOT NULL
  UNION ALL SELECT end_station_name, hour(started_at), 0, 1 FROM clean
), ends AS (
  SELECT start_station_name AS station, start_lat AS lat, start_lng AS lng FROM clean
  UNION ALL SELECT end_station_name, end_lat, end_lng FROM clean
), coords AS (
  SELECT station, avg(lat) AS lat, avg(lng) AS lng FROM ends
  WHERE station IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY station
)
SELECT l.station, l.hour::INTEGER AS hour, sum(o)::BIGINT AS outflow, sum(i)::BIGINT AS inflow,
       (sum(i) - sum(o))::BIGINT AS net_flow, any_value(c.lat) AS lat, any_value(c.lng) AS lng
FROM legs l LEFT JOIN coords c ON c.station = l.station GROUP BY l.station, l.hour
"""

IMBALANCE_SNAPSHOT_SQL = HOUR_OF_DAY_STATION_FLOW_SQL.replace(
    "SELECT l.station, l.hour::INTEGER", ", flow AS (SELECT l.station, l.hour::INTEGER", 1) + """
)
SELECT station, lat, lng, net_flow, abs(net_flow)::BIGINT AS magnitude,
       CASE WHEN net_flow > 0 THEN 'sink' WHEN net_flow < 0 THEN 'source' ELSE 'balanced' END AS role,
       (max(abs(net_flow)) OVER ())::BIGINT AS max_magnitude
FROM flow WHERE hour = 8
"""

STATION_SPELLINGS_SQL = common.CLEAN_TRIPS_SQL + r"""
, ends AS (
  SELECT start_station_name AS name FROM clean WHERE start_station_name IS NOT NULL
  UNION ALL SELECT end_station_name FROM clean
), counted AS (
  SELECT name, count(*) AS trip_ends,
         trim(regexp_replace(nfc_normalize(lower(name)), '[\s\p{Z}]+', ' ', 'g')) AS plain
  FROM ends GROUP BY name
)
SELECT name, first_value(name) OVER (PARTITION BY plain ORDER BY trip_ends DESC, encode(name)) AS station, trip_ends
FROM counted
"""
