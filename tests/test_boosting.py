import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationflow.jobs import models
from stationflow.models import boosting
from stationflow.models.boosting import Settings, bin_edges, fit_boosting, load_boosting


def _frame(spark, n=3000, seed=1):
    """Made-up rows with a step in x, a slope in y, noise in z and gaps in x."""
    luck = np.random.default_rng(seed)
    x, y, z = luck.integers(0, 20, n).astype(float), luck.normal(size=n), luck.normal(size=n)
    label = np.where(x > 12, 5.0, 0.0) + 2 * y + 0.1 * luck.normal(size=n)
    table = pd.DataFrame({"x": x, "y": y, "z": z, "label": label})
    return spark.createDataFrame(table).withColumn("x", F.when(F.col("x") != 3, F.col("x"))).repartition(3)


def test_one_tree_has_exact_leaf_values(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (2.0, 10.0), (2.0, 12.0), (2.0, 14.0), (None, 0.0)], "x double, label double")
    model = fit_boosting(df, ["x"], str(tmp_path / "m"), Settings(trees=1, rate=0.5, depth=1, penalty=1.0))
    mean = 7.0
    left, right = np.array([2, 4, 0]) - mean, np.array([10, 12, 14]) - mean
    got = {r.x: r.y_pred for r in model.predict(df).collect()}
    assert got[1.0] == got[None] == pytest.approx(mean + 0.5 * left.sum() / (3 + 1))
    assert got[2.0] == pytest.approx(mean + 0.5 * right.sum() / (3 + 1))
    importance = model.importance(spark).first()
    assert importance.splits == 1 and importance.gain == pytest.approx(left.sum() ** 2 / 4 + right.sum() ** 2 / 4)


def test_every_tree_takes_the_stated_share(spark, tmp_path):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 8.0)] * 50, "x double, label double")
    model = fit_boosting(df, ["x"], str(tmp_path / "m"), Settings(trees=5, rate=0.1, depth=2, penalty=0.0), step=2)
    assert model.predict(df).filter("x = 1").first().y_pred == pytest.approx(8 - 4 * 0.9**5)
    curve = {r["round"]: r["rmse"] for r in model.learning_curve(df).collect()}
    assert curve == pytest.approx({i: 4 * 0.9**i for i in range(1, 6)})


def test_a_stopped_run_ends_as_one_that_was_not(spark, tmp_path):
    df, features = _frame(spark).persist(), ["x", "y", "z"]
    settings = Settings(trees=9, rate=0.3, depth=3, rows=0.8, columns=0.7)
    whole = fit_boosting(df, features, str(tmp_path / "m"), settings, step=3)
    # the same start, with the later stages not yet trained
    for part in ("start", "blocks", "trees_00000"):
        spark.read.parquet(str(tmp_path / "m" / part)).write.parquet(str(tmp_path / "n" / part))
    assert len(load_boosting(spark, str(tmp_path / "n")).trees) == 3
    assert len(fit_boosting(df, features, str(tmp_path / "n"), settings, step=3, stop_after=1).trees) == 6
    resumed = fit_boosting(df, features, str(tmp_path / "n"), settings, step=3)
    again = fit_boosting(df, features, str(tmp_path / "n"), settings, step=3)
    forecasts = [m.predict(df.orderBy("y")).select("y_pred").toPandas() for m in (whole, resumed, again)]
    assert len(again.trees) == 9
    assert np.allclose(forecasts[0], forecasts[1], atol=1e-9) and forecasts[1].equals(forecasts[2])
    new = _frame(spark, seed=2)
    errors = whole.predict(new).agg(F.avg(F.abs(F.col("label") - F.col("y_pred"))), F.avg(F.abs("label"))).first()
    assert errors[0] < 0.3 * errors[1]
    gains = {r.feature: r.gain * r.splits for r in whole.importance(spark).collect()}
    assert gains["x"] > 20 * gains["z"] and gains["y"] > 20 * gains["z"]


def test_only_the_smaller_child_of_a_node_is_summed(spark, monkeypatch, tmp_path):
    cells, add_up = [], boosting._sums

    def counted(rdd):
        found = add_up(rdd)
        cells.append(found.size)
        return found

    monkeypatch.setattr(boosting, "_sums", counted)
    df = _frame(spark)
    model = fit_boosting(df, ["x", "y", "z"], str(tmp_path / "m"), Settings(trees=1, rate=1.0, depth=4, penalty=0.0))
    assert [n // cells[0] for n in cells] == [1, 1, 2, 4]
    # without penalty a leaf's value is the mean of its rows, whether they were summed or not
    leaves = model.predict(df).groupBy("y_pred").agg(F.avg("label").alias("mean")).collect()
    assert len(leaves) == 16 and all(leaf.mean == pytest.approx(leaf.y_pred) for leaf in leaves)


def test_bins_part_the_different_values(spark):
    df = spark.createDataFrame([(0.0, None)] * 500 + [(1.0, 7.0), (2.0, float("nan")), (None, 7.0)], "x double, y double").repartition(4)
    assert [e.tolist() for e in bin_edges(df, ["x", "y"])] == [[0.0, 1.0], []]


def test_a_missing_model_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_boosting(spark, str(tmp_path / "nothing"))


def test_jobs_keep_the_finished_model_and_report(spark, monkeypatch, tmp_path):
    """A made-up hourly panel of two stations, and boosters of a few trees."""
    hours = spark.range(24 * 30).select(F.timestamp_add("HOUR", F.col("id"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("datetime_hour"))
    panel = hours.join(spark.createDataFrame([("a",), ("b",)], "station string"))
    panel = panel.withColumns({"date": F.to_date("datetime_hour"), "hour": F.hour("datetime_hour")})
    demand = F.when(F.col("station") == "a", F.col("hour") % 5).otherwise(0).cast("double")
    others = [c for c in (*models.split_ops.BASE12,) if c != "hour"]
    panel = panel.withColumns({"net_demand": demand, **{c: F.col("hour").cast("double") for c in others}})
    spark.range(3).write.parquet(str(tmp_path / "rides.parquet"))
    monkeypatch.setattr(models.common, "hourly_panel", lambda *_: panel)
    monkeypatch.setattr(models, "BASELINE_BOOSTING", Settings(trees=6, rate=0.5, depth=3))
    monkeypatch.setattr(models, "RESUMABLE_BOOSTING", Settings(trees=50, rate=0.5, depth=2))
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        models.boosting_baseline_train(spark, root, train_now=False)
    first = models.boosting_baseline_train(spark, root)
    rows = sorted(map(tuple, first.collect()))
    assert first.count() == 2 * 24 * 7 and first.filter("y_pred is null or isnan(y_pred)").count() == 0
    assert first.agg(F.avg(F.abs(F.col("y_true") - F.col("y_pred")))).first()[0] < 0.5
    first = models.boosting_baseline_train(spark, root, train_now=False)
    assert sorted(map(tuple, first.collect())) == rows
    importance = models.feature_importance(spark, root).collect()
    assert [r.rank_gain for r in sorted(importance, key=lambda r: (-r.gain, r.feature))] == list(range(1, 14))
    scored = models.batch_score(spark, root).join(first.select("station", "datetime_hour", F.col("y_pred").alias("same")), ["station", "datetime_hour"])
    assert scored.count() == first.count() and scored.filter("y_pred != same").count() == 0
    assert models.boosting_resumable_train(spark, root, max_stages=1).first().trees == 25
    assert models.boosting_resumable_train(spark, root).first().trees == 50
    assert models.boosting_resumable_train(spark, root).first().trees == 50
