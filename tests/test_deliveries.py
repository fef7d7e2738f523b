"""Rides delivered more than once, and lines that fail cleaning, on rows made up for the test."""

from pyspark.sql import functions as F

from stationflow.jobs import panels
from stationflow.operators import clean
from stationflow.sources.tables import RIDES_SCHEMA


def _line(ride, file, start="2024-03-01 08:00:00", end="2024-03-01 08:10:00", stop="B"):
    return (ride, "classic_bike", start, end, "A", "1", stop, "2", 40.0, -74.0, 40.1, -74.1, "member", file)


def test_the_latest_clean_delivery_stays(spark):
    rides = spark.createDataFrame([
        _line("R1", "202403-tripdata_1.csv"), _line("R1", "202404-tripdata_1.csv"), _line("R1", "202404-tripdata_1.csv"),
        _line("R2", "202403-tripdata_1.csv"), _line("R2", "202404-tripdata_1.csv", end=" NaT"),
        _line("R3", "202403-tripdata_1.csv", stop=None),
    ], RIDES_SCHEMA)
    kept = clean.latest_deliveries(clean.clean_trips(rides)).select("ride_id", "source_file").collect()
    assert sorted(map(tuple, kept)) == [("R1", "202404-tripdata_1.csv"), ("R2", "202403-tripdata_1.csv")]
    rejected = clean.rejected_lines(rides).select("ride_id", "ended_at", "reason").collect()
    assert sorted(map(tuple, rejected)) == [
        ("R2", " NaT", "drop_invalid_timestamp"), ("R3", "2024-03-01 08:10:00", "drop_missing_end_station_or_coords")]


def test_a_stored_panel_passes_its_audits(spark, small_root):
    lags = panels.lag_audit(spark, small_root)
    assert lags.count() == 4 and lags.filter((F.col("mismatches") > 0) | (F.col("rows_checked") == 0)).isEmpty()
    assert panels.rolling_audit(spark, small_root).first()["mismatches"] == 0
    assert panels.calendar_audit(spark, small_root).first()["weekend_mismatches"] == 0
