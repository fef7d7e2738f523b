"""Streaming jobs: cleaning accounts and station-hour flows kept current as lines arrive."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import common
from stationflow.jobs import trips as trips_sql
from stationflow.sources.tables import table_path
from stationflow.streaming import flows as stream_flows


def _base(spark: SparkSession, name: str, root: str) -> str:
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return common.out(spark, f"{name}/{source}")


def streaming_cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning accounts of every ride line that has arrived so far."""
    base = _base(spark, "streaming_cleaning_summary", root)
    lines = stream_flows.ride_stream(spark, table_path(root, "rides"))
    stream_flows.stream_cleaning_summary(lines, f"{base}/summary", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/summary")


def streaming_station_hour_flow(spark: SparkSession, root: str) -> DataFrame:
    """Station-hour outflow, inflow and net demand of every clean line arrived so far."""
    base = _base(spark, "streaming_station_hour_flow", root)
    lines = stream_flows.ride_stream(spark, table_path(root, "rides"))
    stream_flows.stream_station_hour_flow(lines, f"{base}/log", f"{base}/checkpoint")
    return stream_flows.read_station_hour_flow(spark, f"{base}/log")


# --- DuckDB statements of what the jobs above return once every line arrived ---

STREAMING_CLEANING_SUMMARY_SQL = trips_sql.CLEANING_SUMMARY_SQL

STATION_HOUR_FLOW_UNREMOVED_SQL = common.CLEAN_TRIPS_SQL + """
, legs AS (
  SELECT start_station_name AS station, date_trunc('hour', started_at) AS datetime_hour, 1 AS o, 0 AS i
  FROM clean WHERE start_station_name IS NOT NULL
  UNION ALL SELECT end_station_name, date_trunc('hour', ended_at), 0, 1 FROM clean
)
SELECT station, datetime_hour, sum(o)::BIGINT AS outflow, sum(i)::BIGINT AS inflow,
       (sum(i) - sum(o))::BIGINT AS net_demand
FROM legs GROUP BY 1, 2
"""
