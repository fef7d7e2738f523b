import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.sources.training import TRAINING_TYPES, narrow_types, read_training_table, write_training_table


@pytest.fixture
def panel(spark):
    """Made-up rows: odd station names, unknown demand and weather, a missing station and date."""
    day = dt.date(2024, 3, 31)
    rows = [("NA", day, 2, 1.1), ("", day, 23, -2.0), ('a "b", c', day, 0, 0.0), ("Café", day, 1, None), (None, day, 1, 3.0), ("x", None, 1, 3.0)]
    df = spark.createDataFrame(rows, "station string, date date, hour int, net_demand double")
    others = {c: F.lit(0.1).cast("double") for c in TRAINING_TYPES if c not in df.columns}
    return df.withColumns({**others, "temp_2m": F.lit(None).cast("double"), "day_of_week": F.lit(6), "extra": F.lit("left out")})


def test_known_demand_comes_back_in_compact_types(spark, panel, tmp_path):
    write_training_table(panel, str(tmp_path / "t"))
    table = read_training_table(spark, str(tmp_path / "t"))
    assert {c: t for c, t in table.dtypes if c != "datetime_hour"} == {**TRAINING_TYPES}
    rows = {r.station: r for r in table.collect()}
    assert set(rows) == {"NA", "", 'a "b", c'}
    assert rows["NA"].datetime_hour == dt.datetime(2024, 3, 31, 2)  # an hour that some time zones skip
    assert rows[""].datetime_hour == dt.datetime(2024, 3, 31, 23)
    assert rows["NA"].net_demand == pytest.approx(1.1, abs=1e-7) and rows["NA"].net_demand != 1.1
    assert rows["NA"].temp_2m is None and rows["NA"].rh_2m == 0.1 and rows["NA"].day_of_week == 6


def test_only_the_columns_asked_for_are_read(spark, panel, tmp_path):
    path = str(tmp_path / "t")
    write_training_table(panel, path)
    table = read_training_table(spark, path, ["lat", "datetime_hour"])
    assert table.columns == ["station", "date", "hour", "datetime_hour", "net_demand", "lat"]
    assert "lag_24h" not in table._jdf.queryExecution().executedPlan().toString()


def test_missing_columns_are_errors(spark, panel, tmp_path):
    with pytest.raises(ValueError, match="lag_2h"):
        narrow_types(panel.drop("lag_2h"))
    path = str(tmp_path / "t")
    panel.drop("rh_2m").write.parquet(path)
    with pytest.raises(ValueError, match="rh_2m"):
        read_training_table(spark, path)
    with pytest.raises(ValueError, match="speed"):
        read_training_table(spark, path, ["speed"])


def test_a_second_write_replaces_the_first(spark, panel, tmp_path):
    path = str(tmp_path / "t")
    write_training_table(panel, path)
    write_training_table(panel.filter("station = 'NA'"), path)
    assert [r.station for r in read_training_table(spark, path).collect()] == ["NA"]
