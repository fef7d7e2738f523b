"""Model invariants on small planted signals built by the test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.models import arimax, mlp, trees


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up hourly rows for three stations where the target is 3 * x1 - 2 * x2."""
    rng = np.random.default_rng(7)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for s in ("A", "B", "C"):
        for h in range(400):
            x1, x2 = float(rng.normal()), float(rng.normal())
            rows.append((s, start + dt.timedelta(hours=h), x1, x2, 3 * x1 - 2 * x2 + 0.01 * float(rng.normal()),
                         "train" if h < 350 else "test"))
    return spark.createDataFrame(rows, "station string, datetime_hour timestamp_ntz, x1 double, x2 double, "
                                       "label double, split string")


def _mae(df):
    return df.agg(F.avg(F.abs(F.col("label") - F.col("y_pred")))).first()[0]


def test_loading_a_missing_model_fails(spark, planted, tmp_path):
    with pytest.raises(Exception):
        trees.fit_or_load(None, planted, str(tmp_path / "absent"), train_now=False)


def test_mlp_learns_the_planted_signal(spark, planted):
    train = planted.filter("split = 'train'")
    params, history = mlp.fit(train, ["x1", "x2"], layers=(16,), batch=64, epochs=30, rate=5e-3)
    assert history and np.isfinite(history[-1][1])
    pb = spark.sparkContext.broadcast(params)
    test = planted.filter("split = 'test'")
    scored = mlp.score(pb, test, ["x1", "x2"])
    zero = test.agg(F.avg(F.abs("label"))).first()[0]
    assert _mae(scored) < 0.5 * zero


def test_training_holds_one_block_of_rows_at_a_time(spark):
    """Made-up rows, far more of them in a partition than a block may hold."""
    n = 9 * mlp.BLOCK_ROWS
    rows = spark.range(n).select(F.lit("A").alias("station"), F.col("id").alias("datetime_hour"), F.col("id").alias("x"), F.lit(1).alias("label"))
    sizes = mlp._blocks(rows.coalesce(1), ["x"]).map(lambda lines: (len(lines), float(lines[:, 0].sum(dtype=float)))).collect()
    assert max(size for size, _ in sizes) <= mlp.BLOCK_ROWS
    assert sum(size for size, _ in sizes) == n and sum(x for _, x in sizes) == n * (n - 1) / 2


def test_arimax_recovers_planted_coefficients():
    rng = np.random.default_rng(0)
    n = 3000
    x = rng.normal(size=(n, 2))
    e = rng.normal(size=n)
    u = np.zeros(n)
    for t in range(1, n):
        u[t] = 0.6 * u[t - 1] + e[t] + 0.3 * e[t - 1]
    y = x @ np.array([2.0, -1.0]) + u
    m = arimax.fit(y, x, (1, 0, 1))
    assert np.allclose(m["beta"], [2.0, -1.0], atol=0.05)
    assert abs(m["ar"][0] - 0.6) < 0.08 and abs(m["ma"][0] - 0.3) < 0.08


def test_arimax_differencing_is_undone_on_levels():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 1))
    # Regression on x with random-walk errors whose innovations happen to be zero after a level shift.
    y = 1.5 * x[:, 0] + 10.0
    m = arimax.fit(y[:500], x[:500], (0, 1, 0))
    pred = arimax.forecast(m, y[:500], x[:500], x[500:])
    assert np.allclose(pred, y[500:], atol=1e-6)
