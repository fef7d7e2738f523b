"""Builds give the result of a fresh folder however often, and on whatever, they ran before."""

import pytest
from pyspark.sql import functions as F

from stationflow.jobs import panels
from stationflow.sources.tables import read_rides


@pytest.fixture(scope="module")
def sources(spark, small_root, tmp_path_factory):
    """Folders with two months and with one month of rides from a few stations."""
    top = str(tmp_path_factory.mktemp("sources"))
    rides = read_rides(spark, small_root)
    few = rides.groupBy("start_station_name").count().orderBy(F.desc("count"), "start_station_name").limit(5)
    rides = rides.join(few.select("start_station_name"), "start_station_name", "left_semi")
    for name, months in (("two", ["2024-03", "2024-04"]), ("one", ["2024-03"])):
        chosen = rides.filter(F.substring(F.trim("started_at"), 1, 7).isin(months) & F.substring(F.trim("ended_at"), 1, 7).isin(months))
        chosen.write.parquet(f"{top}/{name}/rides.parquet")
        spark.read.parquet(f"{small_root}/weather_lines.parquet").write.parquet(f"{top}/{name}/weather_lines.parquet")
    return top


def _rows(df):
    return sorted(map(str, df.collect()))


def test_extending_twice_gives_the_same_month(spark, sources):
    first = _rows(panels.monthly_panel_extend(spark, f"{sources}/two"))
    assert first and _rows(panels.monthly_panel_extend(spark, f"{sources}/two")) == first
    built = panels.enriched_panel_build(spark, f"{sources}/two").filter("datetime_hour >= '2024-04-01'")
    assert _rows(built) == first


def test_a_shorter_input_leaves_no_old_months(spark, sources):
    longer = panels.enriched_panel_build(spark, f"{sources}/two")
    shorter = panels.enriched_panel_build(spark, f"{sources}/one")
    months = lambda df: {r[0] for r in df.select(F.date_format("datetime_hour", "yyyy-MM")).distinct().collect()}
    assert months(shorter) == {"2024-03"}
    assert months(longer) == {"2024-03", "2024-04"}  # still readable after the second call
