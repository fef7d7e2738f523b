"""Model jobs: global tree ensembles trained on the station-hour panels and scored.

Each job stores the rows it trains on as a table below its work folder first,
which cuts the panel's lineage: training passes and scoring then read stored
Parquet, and a lost executor never forces the panel to be rebuilt.  Models,
predictions and reports are written next to it and overwritten by a rerun.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.jobs import common
from stationflow.models import backtest, boosting, seasonal, trees
from stationflow.operators import evaluate
from stationflow.operators import split as split_ops
from stationflow.operators import stations as station_ops
from stationflow.plans import panels
from stationflow.sources.panel_store import source_mark
from stationflow.sources.sinks import write_report, write_table
from stationflow.sources.tables import table_path


def model_dir(spark: SparkSession, name: str, root: str) -> str:
    """Work folder of a model job for one source folder."""
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return common.out(spark, f"{name}/{source}")


def with_station_ids(panel: DataFrame) -> DataFrame:
    """The panel with ``station_id``, numbered by sorted station name."""
    ids = station_ops.encode_stations(panel.select("station"))
    return panel.join(ids, "station")


def hourly_model_rows(spark: SparkSession, root: str, by: str = "timestamp") -> DataFrame:
    """Hourly panel rows with station ids, ``split`` and ``label``."""
    rows = split_ops.holdout_split(with_station_ids(common.hourly_panel(spark, root)), by=by)
    return rows.withColumn("label", F.col("net_demand").cast("double"))


def enriched_model_rows(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Enriched panel rows with station ids, ``split`` and ``label``, stored once below ``base``."""
    if trees.path_exists(spark, f"{base}/rows/_SUCCESS"):
        return spark.read.parquet(f"{base}/rows")
    panel = panels.enriched_panel(common.kept_trips(spark, root), common.weather(spark, root))
    rows = split_ops.holdout_split(with_station_ids(panel))
    return write_table(rows.withColumn("label", F.col("net_demand").cast("double")), f"{base}/rows")


def _scored(model, rows: DataFrame, extra=()) -> DataFrame:
    return model.transform(rows).select(
        "station", "datetime_hour", F.col("label").alias("y_true"), F.col("y_pred").cast("double").alias("y_pred"), *extra)


#: How the boosted models are grown; penalties are those of the usual defaults.
BASELINE_BOOSTING = boosting.Settings(trees=100, rate=0.05, depth=6, rows=0.8, columns=0.8)
RESUMABLE_BOOSTING = boosting.Settings(trees=100, rate=0.1, depth=6)
WEATHER_BOOSTING = boosting.Settings(trees=500, rate=0.05, depth=8, rows=0.8, columns=0.8)


def _boosting_path(spark: SparkSession, root: str, name: str, *tables: str) -> str:
    """Where the model of the present source tables is saved: other rides never meet an old model."""
    mark = source_mark(spark, *(table_path(root, t) for t in tables))
    return f"{common.out(spark, name, root)}/model-{mark}"


def _ranked(importance: DataFrame) -> DataFrame:
    # one row a feature
    by_gain = Window.orderBy(F.col("gain").desc(), F.col("feature"))
    return importance.withColumn("rank_gain", F.row_number().over(by_gain).cast("int"))


def _predictions(model: boosting.BoostedTrees, rows: DataFrame, *extra) -> DataFrame:
    return model.predict(rows).select("station", "datetime_hour", F.col("label").alias("y_true"), "y_pred", *extra)


def boosting_baseline_train(spark: SparkSession, root: str, train_now: bool = True) -> DataFrame:
    """The 13-feature booster: test predictions beside the naive baselines.

    Writes the model, predictions, metrics, baseline and non-zero comparisons and the
    importance of the features.  With ``train_now=False`` the saved model is loaded,
    and a missing one is an error.
    """
    base = common.out(spark, "boosting_baseline_train", root)
    rows = hourly_model_rows(spark, root)
    path = _boosting_path(spark, root, "boosting_baseline_train", "rides")
    if train_now:
        boosting.fit_boosting(rows.filter(F.col("split") == "train"), split_ops.ID13, path, BASELINE_BOOSTING)
    model = boosting.load_boosting(spark, path)
    preds = _predictions(model, rows.filter(F.col("split") == "test"), "date", "lag_1h", "lag_24h", "rolling_mean_3h")
    stored = write_table(preds, f"{base}/predictions")
    write_report(evaluate.metrics(stored), f"{base}/metrics", "json")
    write_report(evaluate.baseline_comparison(stored), f"{base}/baseline_comparison", "json")
    write_report(evaluate.nonzero_metrics(stored), f"{base}/nonzero_metrics", "json")
    write_report(_ranked(model.importance(spark)), f"{base}/importance", "csv")
    return stored


def _baseline_model(spark: SparkSession, root: str) -> boosting.BoostedTrees:
    """The saved 13-feature booster, trained first if there is none of the present rides."""
    path = _boosting_path(spark, root, "boosting_baseline_train", "rides")
    train = hourly_model_rows(spark, root).filter(F.col("split") == "train")
    return boosting.fit_boosting(train, split_ops.ID13, path, BASELINE_BOOSTING)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split counts and mean loss reduction of the 13 features in the baseline booster."""
    return _ranked(_baseline_model(spark, root).importance(spark))


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """The baseline booster's forecast for every hourly panel row."""
    return _predictions(_baseline_model(spark, root), hourly_model_rows(spark, root))


def _weather_model(spark: SparkSession, root: str) -> tuple[boosting.BoostedTrees, DataFrame]:
    """The 27-feature booster of the present rides and weather, and the rows it belongs to."""
    path = _boosting_path(spark, root, "boosting_weather_train", "rides", "weather_lines")
    rows = enriched_model_rows(spark, root, path)
    return boosting.fit_boosting(rows.filter(F.col("split") == "train"), split_ops.WEATHER27, path, WEATHER_BOOSTING, step=50), rows


def boosting_weather_train(spark: SparkSession, root: str) -> DataFrame:
    """The 27-feature weather booster scored on the final week; missing weather has a bin of its own.

    Writes the model, metrics and feature list, hourly MAE, test RMSE after each round
    and the importance of the features.
    """
    base = common.out(spark, "boosting_weather_train", root)
    model, rows = _weather_model(spark, root)
    test = rows.filter(F.col("split") == "test")
    stored = write_table(_predictions(model, test), f"{base}/predictions")
    metrics = evaluate.metrics(stored).select("rmse", "mae", "r2").withColumn(
        "features", F.array(*[F.lit(c) for c in split_ops.WEATHER27]))
    write_report(metrics, f"{base}/metrics", "json")
    write_report(evaluate.hourly_mae(stored), f"{base}/hourly_mae", "csv")
    write_report(model.learning_curve(test), f"{base}/learning_curve", "csv")
    write_report(_ranked(model.importance(spark)), f"{base}/importance", "csv")
    return stored


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the weather booster after each round."""
    model, rows = _weather_model(spark, root)
    return model.learning_curve(rows.filter(F.col("split") == "test"))


def boosting_resumable_train(spark: SparkSession, root: str, max_stages: int | None = None) -> DataFrame:
    """The 12-feature booster built in saved stages of 25 trees, 100 in total.

    A stopped run resumes from its last saved stage; a finished one trains
    nothing more.  Writes test metrics.
    """
    base = common.out(spark, "boosting_resumable_train", root)
    rows = hourly_model_rows(spark, root, by="date")
    path = _boosting_path(spark, root, "boosting_resumable_train", "rides")
    model = boosting.fit_boosting(rows.filter(F.col("split") == "train"), split_ops.BASE12, path, RESUMABLE_BOOSTING, step=25, stop_after=max_stages)
    preds = _predictions(model, rows.filter(F.col("split") == "test"), F.lit(len(model.trees)).alias("trees"))
    stored = write_table(preds, f"{base}/predictions")
    write_report(evaluate.metrics(stored), f"{base}/metrics", "json")
    return stored


def random_forest_train(spark: SparkSession, root: str) -> DataFrame:
    """A 300-tree random forest on the 13 hourly features, scored on the final week.

    Writes the model, predictions, train and test metrics and impurity importance.
    """
    base = model_dir(spark, "random_forest_train", root)
    rows = hourly_model_rows(spark, root)
    model = trees.fit_or_load(trees.random_forest(split_ops.ID13), rows.filter(F.col("split") == "train"),
                              f"{base}/model")
    scored = model.transform(rows).select("station", "datetime_hour", "split", F.col("label").alias("y_true"),
                                          F.col("y_pred").cast("double").alias("y_pred"))
    write_report(evaluate.grouped_metrics(scored, "split"), f"{base}/metrics", "json")
    write_report(trees.impurity_importance(model, split_ops.ID13, spark), f"{base}/importance", "csv")
    preds = scored.filter(F.col("split") == "test").drop("split")
    return write_table(preds, f"{base}/predictions")


def ridge_regression_train(spark: SparkSession, root: str) -> DataFrame:
    """The linear benchmark: ridge regression on the 12 base features, scored on the final week.

    Writes the model, whose rows are the coefficients, and the metrics of both periods.
    """
    from stationflow.models.linear import RidgeModel, fit_ridge

    base = model_dir(spark, "ridge_regression_train", root)
    rows = common.split_panel(spark, root)
    fit_ridge(rows.filter(F.col("split") == "train"), split_ops.BASE12).save(spark, f"{base}/model")
    model = RidgeModel.load(spark, f"{base}/model")
    write_report(model.coefficients(spark), f"{base}/coefficients", "csv")
    scored = rows.select("station", "datetime_hour", "split", F.col("net_demand").alias("y_true"), model.prediction().alias("y_pred"))
    write_report(evaluate.grouped_metrics(scored, "split"), f"{base}/metrics", "json")
    return write_table(scored.filter(F.col("split") == "test").drop("split"), f"{base}/predictions")


def weekly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The naive forecasts and the linear benchmark on every week of the history, refitted on all hours before it."""
    return backtest.weekly_backtest(common.hourly_panel(spark, root), split_ops.BASE12)


def trend_seasonality_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The final week forecast from each station's trend and rhythms alone.

    Writes the weights of each station and the metrics of both periods.
    """
    base = model_dir(spark, "trend_seasonality_forecast", root)
    rows = common.split_panel(spark, root).select("station", "datetime_hour", "split", "net_demand")
    fitted = write_table(seasonal.fit_rhythms(rows.filter(F.col("split") == "train")), f"{base}/weights")
    scored = seasonal.with_rhythms(rows.withColumnRenamed("net_demand", "y_true"), fitted)
    write_report(evaluate.grouped_metrics(scored, "split"), f"{base}/metrics", "json")
    return write_table(scored.filter(F.col("split") == "test").select("station", "datetime_hour", "y_true", "y_pred", *seasonal.PARTS), f"{base}/predictions")


# --- per-station ARIMAX ------------------------------------------------------

def _arimax_rows(spark: SparkSession, root: str, base: str, split: str, chosen: DataFrame | None = None) -> DataFrame:
    """Stored hourly panel rows, of the ``chosen`` stations if given, with ``split`` by holdout ('holdout') or
    validation window of the whole panel."""
    panel = common.hourly_panel(spark, root)
    rows = split_ops.holdout_split(panel) if split == "holdout" else split_ops.validation_split(panel)
    if chosen is not None:
        rows = rows.join(chosen, "station", "left_semi")
    return write_table(rows, f"{base}/rows")


def _chosen(spark: SparkSession, root: str, k: int) -> DataFrame:
    from stationflow.jobs.stations import station_selection_top_activity
    return station_selection_top_activity(spark, root, k).select("station", "rank")


def _forecast_job(rows: DataFrame, exog, order, seasonal, min_train: int, train_splits=("train",)):
    from stationflow.models import arimax

    def run(pdf):
        return arimax.station_forecast(pdf, exog, order, seasonal, min_train, train_splits, "test")

    cols = ["station", "datetime_hour", "split", "net_demand", *exog]
    return rows.select(*cols).groupBy("station").applyInPandas(run, arimax.FORECAST_SCHEMA)


def _write_forecasts(out: DataFrame, base: str) -> DataFrame:
    stored = write_table(out, f"{base}/forecast_rows")
    coefs = stored.filter(F.col("coef").isNotNull()).select("station", "status", "train_rows", "coef")
    write_table(coefs, f"{base}/coefficients")
    per = stored.groupBy("station").agg(
        F.first("status").alias("status"), F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"), F.first("seconds").alias("train_seconds"),
        F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("mae"),
        F.sqrt(F.avg((F.col("y_true") - F.col("y_pred")) ** 2)).alias("rmse"))
    write_report(per, f"{base}/station_metrics", "csv")
    ok = stored.filter(F.col("status") == "ok")
    macro = per.filter(F.col("status") == "ok").agg(
        F.lit("macro").alias("kind"), F.count(F.lit(1)).alias("stations"), F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"))
    pooled = ok.agg(F.lit("pooled").alias("kind"), F.count_distinct("station").alias("stations"),
                    F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("mae"),
                    F.sqrt(F.avg((F.col("y_true") - F.col("y_pred")) ** 2)).alias("rmse"))
    write_report(macro.unionByName(pooled), f"{base}/macro_vs_pooled", "csv")
    return stored.select("station", "datetime_hour", "y_true",
                         F.when(F.col("status") == "ok", F.col("y_pred")).alias("y_pred"), "status")


def arimax_station_forecast(spark: SparkSession, root: str) -> DataFrame:
    """ARIMAX (1,0,1) on the nine lag and calendar regressors, per station, over the test week."""
    base = model_dir(spark, "arimax_station_forecast", root)
    rows = _arimax_rows(spark, root, base, "holdout")
    out = _forecast_job(rows, split_ops.EXOG9, (1, 0, 1), (0, 0, 0, 0), min_train=200)
    return _write_forecasts(out, base)


def arimax_seasonal_forecast(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Seasonal ARIMAX (1,0,1)(1,0,1,24) for the 30 most active stations over the test week."""
    base = model_dir(spark, "arimax_seasonal_forecast", root)
    rows = _arimax_rows(spark, root, base, "holdout", _chosen(spark, root, k))
    out = _forecast_job(rows, split_ops.EXOG9, (1, 0, 1), (1, 0, 1, 24), min_train=504)
    return _write_forecasts(out, base)


def _order_search(spark: SparkSession, root: str, name: str, exog, grid, tune_k: int, final_k: int,
                  min_train: int) -> DataFrame:
    from stationflow.models import arimax

    base = model_dir(spark, name, root)
    # ranked once, as every ranking passes over the whole month grid; the search reads no other station
    chosen = write_table(_chosen(spark, root, max(tune_k, final_k)), f"{base}/stations")
    rows = _arimax_rows(spark, root, base, "validation", chosen)
    tune = rows.join(chosen.filter(F.col("rank") <= tune_k), "station", "left_semi")

    def run(pdf):
        return arimax.search_station(pdf, exog, grid, min_train)

    cols = ["station", "datetime_hour", "split", "net_demand", *exog]
    per = write_table(tune.select(*cols).groupBy("station").applyInPandas(run, arimax.SEARCH_SCHEMA),
                      f"{base}/station_trials")
    texts = spark.createDataFrame(
        [(i + 1, arimax.order_text(o), arimax.order_text(s)) for i, (o, s) in enumerate(grid)],
        "trial int, order string, seasonal_order string")
    ok = F.col("status") == "ok"
    scores = per.groupBy("trial").agg(
        F.count_if(ok).cast("int").alias("stations_ok"),
        F.avg(F.when(ok, F.col("val_mae"))).alias("val_mae_mean"),
        F.avg(F.when(ok, F.col("val_rmse"))).alias("val_rmse_mean"), F.sum("seconds").alias("seconds"))
    trials = texts.join(scores, "trial", "left").select(
        "trial", "order", "seasonal_order", F.coalesce("stations_ok", F.lit(0)).alias("stations_ok"),
        "val_mae_mean", "val_rmse_mean", F.coalesce("seconds", F.lit(0.0)).alias("seconds"))
    trials = write_report(trials, f"{base}/trials", "csv")
    best = trials.filter(F.col("val_mae_mean").isNotNull()).orderBy("val_mae_mean", "trial").limit(1)
    write_report(best, f"{base}/best", "json")
    winner = best.select("trial").collect()
    if winner:
        order, seasonal = grid[winner[0]["trial"] - 1]
        final = rows.join(chosen.filter(F.col("rank") <= final_k), "station", "left_semi")
        refit = _forecast_job(final, exog, order, seasonal, min_train, train_splits=("train", "val"))
        _write_forecasts(refit, f"{base}/refit")
    return trials


def arimax_order_search(spark: SparkSession, root: str) -> DataFrame:
    """All 64 (p,d,q)(P,D,Q,24) orders with 0/1 terms scored on the validation window."""
    import itertools
    grid = [((p, d, q), (P, D, Q, 24)) for p, d, q, P, D, Q in itertools.product((0, 1), repeat=6)]
    return _order_search(spark, root, "arimax_order_search", split_ops.EXOG9, grid, 12, 30, 720)


def arimax_safe_order_search(spark: SparkSession, root: str) -> DataFrame:
    """The 32 orders without seasonal differencing, calendar regressors only, scored on levels."""
    import itertools
    grid = [((p, d, q), (P, 0, Q, 24)) for p, d, q, P, Q in itertools.product((0, 1), repeat=5)]
    return _order_search(spark, root, "arimax_safe_order_search", split_ops.EXOG4, grid, 8, 20, 720)


# --- neural regressor --------------------------------------------------------

def _scaled_rows(rows: DataFrame, fit_on: DataFrame, features):
    """Rows with features and ``label`` scaled by ``fit_on``'s mean and population deviation."""
    from stationflow.models import scaling
    cols = [*features, "label"]
    scaler = scaling.fit_scaler(fit_on, cols)
    return scaling.transform(rows, scaler, cols), scaler


def _mlp_fit_score(spark, train: DataFrame, target: DataFrame, features, settings: dict):
    """Fit on ``train`` and score ``target``; returns (params, scaler, history, scored target)."""
    from stationflow.models import mlp, scaling
    train_s, scaler = _scaled_rows(train, train, features)
    params, history = mlp.fit(train_s, features, **settings)
    target_s = scaling.transform(target.withColumn("y_true", F.col("label")), scaler, features)
    scored = mlp.score(spark.sparkContext.broadcast(params), target_s, features)
    out = scored.select("station", "datetime_hour", "split", "y_true", scaling.inverse(F.col("y_pred"), *scaler["label"]).alias("y_pred"))
    return params, scaler, history, out


def _scaler_table(spark, scaler):
    return spark.createDataFrame([(c, float(m), float(s)) for c, (m, s) in scaler.items()],
                                 "column string, mean double, sd double")


def mlp_train(spark: SparkSession, root: str) -> DataFrame:
    """Network (128, 64) on the 14 standardised features, scored on the final week.

    Saves the parameters and scalers, train and test metrics with sMAPE, and
    the per-epoch training loss.
    """
    from stationflow.models import mlp
    base = model_dir(spark, "mlp_train", root)
    rows = hourly_model_rows(spark, root)
    train = rows.filter(F.col("split") == "train")
    settings = {"layers": (128, 64), "alpha": 1e-4, "rate": 1e-3, "batch": 4096, "epochs": 50, "patience": 5}
    params, scaler, history, scored = _mlp_fit_score(spark, train, rows, split_ops.DOW14, settings)
    mlp.save(params, f"{base}/model/params", spark)
    write_table(_scaler_table(spark, scaler), f"{base}/model/scalers")
    write_report(spark.createDataFrame(history, "epoch int, train_loss double, holdout_mse double"),
                 f"{base}/epochs", "csv")
    stored = write_table(scored.select("station", "datetime_hour", "split", "y_true", "y_pred"),
                         f"{base}/scored")
    m = evaluate.grouped_metrics(stored, "split").join(
        stored.groupBy("split").agg(F.avg(F.lit(2.0) * F.abs(F.col("y_true") - F.col("y_pred")) /
                                          (F.abs("y_true") + F.abs("y_pred") + F.lit(1e-8))).alias("smape")),
        "split")
    write_report(m, f"{base}/metrics", "json")
    return stored.filter(F.col("split") == "test").select("station", "datetime_hour", "y_true", "y_pred")


# The random search space of the neural regressor.
MLP_SPACE = {
    "layers": [(128, 64), (256, 128), (256, 128, 64), (128, 128)],
    "alpha": [1e-5, 1e-4, 5e-4, 1e-3],
    "rate": [5e-4, 1e-3, 2e-3],
    "batch": [1024, 2048, 4096],
    "epochs": [35, 50],
}


def draw_trials(n: int = 12, seed: int = 42) -> list[dict]:
    import numpy as np
    rng = np.random.default_rng(seed)
    return [{k: vals[int(rng.integers(len(vals)))] for k, vals in MLP_SPACE.items()} for _ in range(n)]


def mlp_random_search(spark: SparkSession, root: str, trials: int = 12) -> DataFrame:
    """Random search on the validation window; the best is refit on train plus val.

    Writes the trials, the best settings (for reuse), and the refit model's test
    predictions and metrics.
    """
    import time

    base = model_dir(spark, "mlp_random_search", root)
    panel = with_station_ids(common.hourly_panel(spark, root))
    rows = write_table(split_ops.validation_split(panel).withColumn("label", F.col("net_demand").cast("double")),
                       f"{base}/rows")
    train, val = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "val")
    out = []
    for i, s in enumerate(draw_trials(trials), start=1):
        t0 = time.perf_counter()
        _, _, _, scored = _mlp_fit_score(spark, train, val, split_ops.DOW14, {**s, "patience": 5})
        m = evaluate.metrics(scored).first()
        out.append((i, str(tuple(s["layers"])), str(s["alpha"]), str(s["rate"]), str(s["batch"]),
                    str(s["epochs"]), float(m["mae"]), float(m["rmse"]), time.perf_counter() - t0))
    best = min(out, key=lambda r: (r[6], r[0]))
    table = spark.createDataFrame(
        [r + (r[0] == best[0],) for r in out],
        "trial int, hidden_layers string, alpha string, learning_rate string, batch_size string, "
        "epochs string, val_mae double, val_rmse double, train_seconds double, best boolean")
    table = write_report(table, f"{base}/trials", "csv")
    write_report(table.filter("best"), f"{base}/best_params", "json")
    chosen = draw_trials(trials)[best[0] - 1]
    both = rows.filter(F.col("split").isin("train", "val"))
    test = rows.filter(F.col("split") == "test")
    _, _, _, scored = _mlp_fit_score(spark, both, test, split_ops.DOW14, {**chosen, "patience": 5})
    preds = write_table(scored.select("station", "datetime_hour", "y_true", "y_pred"), f"{base}/test_predictions")
    write_report(evaluate.metrics(preds), f"{base}/test_metrics", "json")
    return table


def forecast_dispatch_refresh(spark: SparkSession, root: str, threshold: float = -5.0,
                              horizon: int = 3) -> DataFrame:
    """Retrain the weather booster on the latest panel and publish the dispatch list.

    The booster's forecasts for the final week stand for the coming hours; a
    station is listed in an hour when its next ``horizon`` forecast hours sum
    below ``threshold`` (net loss of bikes), most urgent first.  The list is
    written as a report beside the model.
    """
    base = model_dir(spark, "boosting_weather_train", root)
    forecasts = boosting_weather_train(spark, root)
    listed = evaluate.dispatch_list(forecasts, threshold, horizon)
    return write_report(listed, f"{base}/dispatch_list", "csv")
