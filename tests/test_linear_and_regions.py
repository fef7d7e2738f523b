import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationflow.models.linear import RidgeModel, fit_ridge
from stationflow.operators.regions import regional_flow, station_regions


def test_ridge_equals_a_direct_solution(spark, tmp_path):
    luck = np.random.default_rng(3)
    x = luck.normal(size=(500, 3)) * [1, 50, 1e-3] + [0, 1000, 5]
    x[:, 0] = x[:, 1] / 60 + 0.1 * x[:, 0]  # nearly the same feature twice
    y = x @ [2.0, -0.1, 400.0] + luck.normal(size=500)
    names = ["a", "b", "c", "same"]
    table = pd.DataFrame(np.column_stack([x, np.full(500, 7.0), y]), columns=[*names, "net_demand"])
    df = spark.createDataFrame(table).repartition(5).unionByName(spark.createDataFrame([(None, 1.0, 1.0, 7.0, 1.0)], "a double, b double, c double, same double, net_demand double"))
    model = fit_ridge(df, names, penalty=20.0)

    z = (x - x.mean(0)) / x.std(0)
    # the penalty as extra rows of a plain least-squares problem
    left = np.vstack([np.column_stack([np.ones(500), z]), np.column_stack([np.zeros(3), np.eye(3) * 20.0**0.5])])
    wanted = np.linalg.lstsq(left, np.concatenate([y, np.zeros(3)]), rcond=None)[0]
    assert np.allclose([model.intercept, *model.weights], [*wanted, 0.0], atol=1e-8)

    model.save(spark, str(tmp_path / "m"))
    loaded = RidgeModel.load(spark, str(tmp_path / "m"))
    assert loaded == model
    new = spark.createDataFrame([(1.0, 900.0, 5.0, 8.0)], "a double, b double, c double, same double")
    z = (np.array([1.0, 900.0, 5.0]) - x.mean(0)) / x.std(0)
    assert new.select(loaded.prediction()).first()[0] == pytest.approx(wanted[0] + z @ wanted[1:], abs=1e-8)


def test_ridge_without_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        fit_ridge(spark.createDataFrame([(None, 1.0)], "a double, net_demand double"), ["a"])


def _check_laws(regions, k, coords):
    points = regions[["lat", "lng"]].to_numpy()
    positions = len(np.unique(points, axis=0))
    assert sorted(regions.region_id.unique()) == list(range(min(k, positions)))
    assert sorted(map(tuple, regions[["station", "lat", "lng"]].to_numpy())) == sorted(coords)
    middle = regions.groupby("region_id")[["lat", "lng"]].mean().to_numpy()
    assert np.allclose(regions[["centre_lat", "centre_lng"]], middle[regions.region_id])
    assert [tuple(m) for m in middle] == sorted(tuple(m) for m in middle)
    distance = np.sqrt(((points[:, None] - middle) ** 2).sum(axis=2))
    assert (distance[np.arange(len(points)), regions.region_id] <= distance.min(axis=1) + 1e-6).all()
    assert (regions.groupby(["lat", "lng"]).region_id.nunique() == 1).all()


@pytest.mark.parametrize(("n", "k", "spread"), [(300, 20, 1000), (60, 20, 5), (10, 20, 100), (25, 20, 1000), (1, 3, 10), (40, 1, 50)])
def test_regions_keep_their_laws(spark, n, k, spread):
    luck = np.random.default_rng(n)
    # few steps make many stations share a position
    coords = [(f"s{i}", 40 + float(luck.integers(spread)) / spread, -74 + float(luck.integers(spread)) / spread) for i in range(n)]
    df = spark.createDataFrame(coords, "station string, lat double, lng double")
    first = station_regions(df.repartition(4), k).toPandas()
    _check_laws(first, k, coords)
    again = station_regions(df.orderBy(F.desc("station")), k).toPandas()
    assert first.set_index("station").sort_index().equals(again.set_index("station").sort_index())


def test_regional_flow_adds_up_stations(spark):
    hours = [dt.datetime(2024, 1, 1, h) for h in range(2)]
    grid = spark.createDataFrame([("a", hours[0], 2), ("b", hours[0], -5), ("b", hours[1], 1), ("c", hours[1], 4)], "station string, datetime_hour timestamp_ntz, net_demand long")
    regions = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "station string, region_id int")
    got = sorted(map(tuple, regional_flow(grid, regions).collect()))
    assert got == [(0, hours[0], -3), (0, hours[1], 1), (1, hours[1], 4)]
