import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationflow.models.backtest import weekly_backtest
from stationflow.models.linear import fit_ridge
from stationflow.models.seasonal import PARTS, RHYTHMS, fit_rhythms, with_rhythms
from stationflow.operators.evaluate import metrics

START = dt.datetime(2024, 1, 1)
FEATURES = ["lat", "lag_1h", "lag_24h", "rolling_mean_3h", "same"]


@pytest.fixture(scope="module")
def history():
    """Six weeks and a day of two made-up stations."""
    luck = np.random.default_rng(5)
    hours = pd.date_range(START, periods=43 * 24, freq="h")
    parts = []
    for station, lat in (("a", 40.71), ("b", 40.74)):
        y = np.round(5 * np.sin(np.arange(len(hours)) / 24 * 2 * np.pi) + luck.normal(0, 2, len(hours)))
        s = pd.Series(y)
        parts.append(pd.DataFrame({"station": station, "datetime_hour": hours, "lat": lat, "lag_1h": s.shift(1, fill_value=0), "lag_24h": s.shift(24, fill_value=0),
                                   "rolling_mean_3h": s.rolling(3, min_periods=1).mean(), "same": 40.1, "net_demand": y}))
    return pd.concat(parts)


def _table(spark, rows):
    df = spark.createDataFrame(rows)
    return df.withColumn("datetime_hour", df["datetime_hour"].cast("timestamp_ntz"))


def test_every_week_equals_a_model_fitted_on_the_hours_before_it(spark, history):
    panel = _table(spark, history)
    got = {(r.week_end, r.model): r for r in weekly_backtest(panel, FEATURES).collect()}
    last = history["datetime_hour"].max()
    ends = [last, last - pd.Timedelta(days=7)]  # the week before begins after 22 days
    assert sorted({k[0] for k in got}) == sorted(e.to_pydatetime() for e in ends) and len(got) == 10
    for end in ends:
        start = end - pd.Timedelta(days=7)
        train, test = history[history.datetime_hour <= start], history[(history.datetime_hour > start) & (history.datetime_hour <= end)]
        ridge = fit_ridge(_table(spark, train), FEATURES).prediction()
        for model, y_pred in (("ridge", ridge), ("lag_24h", F.col("lag_24h"))):
            wanted = metrics(_table(spark, test).withColumnRenamed("net_demand", "y_true").withColumn("y_pred", y_pred)).first()
            row = got[end.to_pydatetime(), model]
            assert (row.train_rows, row.test_rows) == (len(train), len(test))
            assert [row.rmse, row.mae, row.r2] == pytest.approx([wanted.rmse, wanted.mae, wanted.r2], rel=1e-7)
    assert weekly_backtest(panel.limit(0), FEATURES).count() == 0


def test_rhythms_equal_a_direct_solution(spark, history):
    table = _table(spark, history)
    split = START + dt.timedelta(days=36)
    new = _table(spark, pd.DataFrame({"station": ["new"], "datetime_hour": [pd.Timestamp(split)], "net_demand": [1.0]}))
    rows = table.select("station", "datetime_hour", "net_demand").unionByName(new)
    got = with_rhythms(rows, fit_rhythms(table.filter(table["datetime_hour"] < split))).toPandas().set_index(["station", "datetime_hour"]).sort_index()
    assert got.loc["new"][[*PARTS, "y_pred"]].isna().all(axis=None)
    for station, part in history.groupby("station"):
        days = ((part["datetime_hour"] - START) / pd.Timedelta(days=1)).to_numpy()
        train = days < 36
        waves = {name: np.column_stack([f(2 * np.pi * k * days / p) for k in range(1, n + 1) for f in (np.sin, np.cos)]) for name, (p, n) in RHYTHMS.items()}
        x = np.column_stack([np.ones(len(days)), days / days[train].max(), *waves.values()])
        # the penalty as extra rows of a plain least-squares problem
        weights = np.linalg.lstsq(np.vstack([x[train], np.eye(x.shape[1])[1:]]), np.append(part["net_demand"][train], np.zeros(x.shape[1] - 1)), rcond=None)[0]
        assert np.allclose(got.loc[station]["y_pred"], x @ weights, atol=1e-7)
        assert np.allclose(got.loc[station]["trend"], x[:, :2] @ weights[:2], atol=1e-7)
        assert np.allclose(got.loc[station]["daily"], x[:, -8:] @ weights[-8:], atol=1e-7)


def test_a_station_with_a_single_hour_has_a_constant_forecast(spark):
    one = _table(spark, pd.DataFrame({"station": ["a"], "datetime_hour": [pd.Timestamp(START)], "net_demand": [4.0]}))
    row = with_rhythms(one, fit_rhythms(one)).first()
    assert row.y_pred == pytest.approx(4.0) and row.trend == pytest.approx(4.0)
