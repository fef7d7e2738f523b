"""The stored panel is whole, current and laid out for work by month and by station."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.functions.times import month_key
from stationflow.jobs import common, panels
from stationflow.operators.explore import dataset_overview
from stationflow.operators.features import add_lags
from stationflow.plans.panels import hourly_panel
from stationflow.sources.panel_store import BUCKET_BYTES, BUCKETS, buckets_for, read_panel, source_mark, write_panel
from stationflow.sources.tables import read_rides


@pytest.fixture
def panel(spark):
    """Made-up hours of stations whose names differ in case, spaces and Unicode form only."""
    names = ["Dock", "dock", "Dock ", "Café", "Café", 'He said "hi", ok', "NA"]
    hours = [dt.datetime(2024, 1, 31, 20) + dt.timedelta(hours=h) for h in range(9)]
    rows = [(name, hour, float(i * h)) for i, name in enumerate(names) for h, hour in enumerate(hours)]
    return spark.createDataFrame(rows, "station string, datetime_hour timestamp_ntz, net_demand double")


def _rows(df):
    return sorted(map(tuple, df.select("station", "datetime_hour", "net_demand", "month_key").collect()))


def test_another_session_reads_the_same_panel(spark, panel, tmp_path):
    stored = write_panel(panel, str(tmp_path), "a")
    wanted = _rows(stored)
    assert [r[:3] for r in wanted] == sorted(map(tuple, panel.collect()))
    name = spark.read.parquet(f"{tmp_path}/current").first()["name"]
    spark.sql(f"DROP TABLE {name}")  # a new session does not know the table; its files stay
    again = read_panel(spark, str(tmp_path), "a")
    assert _rows(again) == wanted
    assert read_panel(spark, str(tmp_path), "b") is None
    assert read_panel(spark, f"{tmp_path}/nothing") is None


def test_a_new_panel_replaces_all_of_the_old_one(spark, panel, tmp_path):
    first = write_panel(panel, str(tmp_path), "a")
    before = _rows(first)
    write_panel(panel.filter("station = 'NA' and datetime_hour >= '2024-02-01'"), str(tmp_path), "b")
    now = _rows(read_panel(spark, str(tmp_path)))
    assert {(r[0], r[3]) for r in now} == {("NA", "202402")} and len(now) == 5
    assert _rows(first) == before  # whoever still reads the old panel can go on


def test_a_month_reads_its_files_and_stations_stay_in_place(spark, panel, tmp_path):
    stored = write_panel(panel, str(tmp_path), "a")
    month = stored.filter("month_key = '202402'")
    assert {r[1].month for r in _rows(month)} == {2}
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "(month_key" in plan(month).split("PartitionFilters: ")[1].split("]")[0]
    assert "Exchange" not in plan(add_lags(stored))


def test_stations_are_dealt_once_for_lags_and_storage(spark, small_root, tmp_path):
    trips = common.hourly_trips(spark, small_root)
    built = hourly_panel(trips, 24)
    dealt = built.repartition(24, "station").sortWithinPartitions("station", "datetime_hour")
    above_lags = dealt._jdf.queryExecution().executedPlan().toString().split("Window [")[0]
    assert "Exchange" not in above_lags and "Sort" not in above_lags
    stored = write_panel(built, str(tmp_path), "a", 24)
    spark.sql(f"DROP TABLE {spark.read.parquet(f'{tmp_path}/current').first()['name']}")
    again = read_panel(spark, str(tmp_path), "a")
    assert again.count() == built.count() and again.exceptAll(built.withColumn("month_key", month_key("datetime_hour"))).isEmpty()
    assert stored.columns == again.columns


def test_buckets_grow_with_the_ride_files(spark, tmp_path):
    (tmp_path / "small").write_bytes(b"x")
    assert buckets_for(spark, str(tmp_path)) == BUCKETS
    with open(tmp_path / "large", "wb") as file:
        file.truncate(100 * BUCKET_BYTES)
    assert buckets_for(spark, str(tmp_path)) == 101


def test_changed_rides_never_meet_an_old_panel(spark, small_root, tmp_path):
    rides = read_rides(spark, small_root)
    few = rides.filter(F.col("start_station_name").startswith("A") | F.col("start_station_name").startswith("B"))
    path = str(tmp_path / "rides.parquet")
    few.filter("source_file < '202407'").write.parquet(path)
    first = panels.hourly_feature_panel(spark, str(tmp_path))
    assert common.hourly_panel(spark, str(tmp_path)).inputFiles() == first.inputFiles()  # not built again
    mark = source_mark(spark, path)
    few.write.mode("overwrite").parquet(path)
    assert source_mark(spark, path) != mark
    latest = lambda df: df.agg(F.max("datetime_hour")).first()[0]
    assert latest(panels.hourly_feature_panel(spark, str(tmp_path))) > latest(first)


def test_hourly_panel_rows_are_built_without_sorting_them(spark):
    """Made-up trips: a station without departures, hours without trips, and names that differ in case."""
    hour = lambda h: dt.datetime(2024, 1, 30, 22, 15) + dt.timedelta(hours=h)
    rows = [(hour(h), a, 1.0, 2.0, b, 3.0, 4.0) for h, a, b in
            [(0, "Dock", "Pier"), (0, "Dock", "dock"), (3, "dock", "Dock"), (26, "Dock", "Sink"), (27, "dock", "Pier"), (60, "Dock", "dock")]]
    ends = ", ".join(f"{end}_station_name string, {end}_lat double, {end}_lng double" for end in ("start", "end"))
    trips = spark.createDataFrame(rows, f"started_at timestamp_ntz, {ends}")
    got, wanted = hourly_panel(trips, 3, series=True), hourly_panel(trips, 3)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
    assert got.count() == 4 * (61 - 24)
    plan = got.repartition(3, "station")._jdf.queryExecution().executedPlan().toString()
    above_hours = plan.split("Generate posexplode")[0]
    assert above_hours != plan and "Window" not in plan
    assert "Exchange" not in above_hours and "Sort" not in above_hours


def test_an_overview_reads_the_panel_once(spark, panel):
    got = dataset_overview(panel.withColumn("split", F.when(F.col("station") == "NA", "test").otherwise("train")), by="split")
    assert {(r.scope, r.rows, r.stations) for r in got.collect()} == {("all", 63, 7), ("train", 54, 6), ("test", 9, 1)}
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()
