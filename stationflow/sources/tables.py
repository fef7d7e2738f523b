"""Readers for the raw tables: trip lines, delivered archives and weather lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 13 columns of a monthly trip file, in the order the files usually carry them.
TRIP_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]
COORD_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]
RIDE_COLUMNS = TRIP_COLUMNS + ["source_file"]

RIDES_SCHEMA = ", ".join(
    f"{c} double" if c in COORD_COLUMNS else f"{c} string" for c in RIDE_COLUMNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_rides(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip lines: the 13 trip columns as delivered plus ``source_file``."""
    return spark.read.parquet(table_path(root, "rides")).select(*RIDE_COLUMNS)


def read_ride_archives(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ZIP archives: ``archive_name``, ``delivered_at``, ``content``."""
    return (spark.read.parquet(table_path(root, "ride_archives"))
            .select("archive_name", F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
                    "content"))


def read_weather_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather export lines: ``file_name``, ``line_no``, ``line``."""
    return spark.read.parquet(table_path(root, "weather_lines")).select("file_name", "line_no", "line")


def files_for_years(rides: DataFrame, years=(2023, 2024, 2025), require_any: bool = True) -> DataFrame:
    """Lines delivered in files whose name starts with six ASCII digits naming a wanted year.

    The file name decides, not the ride's own times.  With ``require_any`` an
    empty selection is an error; the check reads at most one row.
    """
    name = F.col("source_file")
    wanted = [int(y) for y in years]
    kept = rides.filter(name.rlike(r"^[0-9]{6}") & F.substring(name, 1, 4).cast("int").isin(wanted))
    if require_any and not kept.select("source_file").take(1):
        raise ValueError(f"no trip file matches years {sorted(wanted)}")
    return kept
