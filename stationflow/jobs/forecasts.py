"""Evaluation jobs over forecast tables of the hourly panel's test week.

Without a trained model the forecast is the seasonal naive one (``lag_24h``),
which gives every evaluation an exactly known input; the same operators score
model predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.jobs import common
from stationflow.jobs.panels import PANEL_STEPS_SQL
from stationflow.operators import evaluate, split, stations
from stationflow.sources.sinks import read_csv, write_csv, write_report, write_table

STANDARDIZED = ["net_demand", "lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h",
                "hour_sin", "hour_cos", "day_sin", "day_cos", "lat", "lng"]
PREDICTION_SCHEMA = ("y_true double, y_pred double, lag_1h double, lag_24h double, rolling_mean_3h double, "
                     "datetime_hour timestamp_ntz, date date, station string")


def baseline_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Zero, previous-hour, same-hour-yesterday and 3-hour-mean forecasts scored; JSON report."""
    table = evaluate.baseline_comparison(common.naive_forecasts(spark, root))
    return write_report(table, common.out(spark, "baseline_comparison", root), "json")


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R² of the seasonal naive forecast."""
    return evaluate.metrics(common.naive_forecasts(spark, root))


def percentage_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAPE and symmetric MAPE of the seasonal naive forecast."""
    return evaluate.percentage_errors(common.naive_forecasts(spark, root))


def nonzero_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Zero-target share and the errors on non-zero rows."""
    return evaluate.nonzero_metrics(common.naive_forecasts(spark, root))


def hourly_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE by hour of day; written as a report."""
    table = evaluate.hourly_mae(common.naive_forecasts(spark, root))
    return write_report(table, common.out(spark, "hourly_mae", root), "csv")


def station_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-station row counts and test errors; written as a report."""
    table = evaluate.station_metrics(common.split_forecasts(spark, root))
    return write_report(table, common.out(spark, "station_metrics", root), "csv")


def macro_vs_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Mean of station errors beside errors pooled over all test rows."""
    per = evaluate.station_metrics(common.split_forecasts(spark, root))
    return evaluate.macro_vs_pooled(per, common.naive_forecasts(spark, root))


def split_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the seasonal naive forecast on train and test rows."""
    return evaluate.grouped_metrics(common.split_forecasts(spark, root), "split")


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sixty equal-width bins of the naive forecast's residuals."""
    return evaluate.residual_histogram(common.naive_forecasts(spark, root))


def residual_density(spark: SparkSession, root: str) -> DataFrame:
    """The smooth density curve over the histogram of the naive forecast's residuals."""
    return evaluate.residual_density(common.naive_forecasts(spark, root))


def normalized_trace(spark: SparkSession, root: str) -> DataFrame:
    """The first 168 forecast rows, truth and forecast min-max scaled."""
    return evaluate.normalized_trace(common.naive_forecasts(spark, root))


def best_worst_stations(spark: SparkSession, root: str) -> DataFrame:
    """Ten lowest- and ten highest-error stations."""
    return evaluate.best_worst_stations(evaluate.station_metrics(common.split_forecasts(spark, root)))


def dispatch_list(spark: SparkSession, root: str, threshold: float = -5.0) -> DataFrame:
    """Stations whose next three forecast hours sum below the threshold, by priority."""
    return evaluate.dispatch_list(common.naive_forecasts(spark, root), threshold)


def capped_split_rows(spark: SparkSession, root: str, max_train: int = 50_000,
                      max_test: int = 10_000) -> DataFrame:
    """The first rows of each split in file order."""
    return split.cap_rows(common.split_panel(spark, root), max_train, max_test).select(
        "station", "datetime_hour", "split")


def nonzero_target_sample(spark: SparkSession, root: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of test rows with non-zero demand."""
    test = common.split_panel(spark, root).filter((F.col("split") == "test") & (F.col("net_demand") != 0))
    return split.sample_rows(test, n, seed).select("station", "datetime_hour", "net_demand", "lag_24h")


def feature_selection(spark: SparkSession, root: str, preset: str = "id13", strict: bool = True) -> DataFrame:
    """The hourly panel projected on a feature list plus the label."""
    panel = common.hourly_panel(spark, root)
    ids = stations.encode_stations(panel.select("station"))
    return split.select_features(panel.join(ids, "station"), preset, strict=strict)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Features and target scaled by training mean and population deviation."""
    from stationflow.models.scaling import fit_scaler, transform

    panel = common.split_panel(spark, root)
    scaler = fit_scaler(panel.filter(F.col("split") == "train"), STANDARDIZED)
    return transform(panel, scaler, STANDARDIZED).select("station", "datetime_hour", "split", *STANDARDIZED)


def prediction_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows stored as Parquet and CSV and read back; a rerun overwrites."""
    base = common.out(spark, "prediction_store_roundtrip", root)
    preds = common.naive_forecasts(spark, root).select(
        F.col("y_true").cast("double").alias("y_true"), F.col("y_pred").cast("double").alias("y_pred"),
        "lag_1h", "lag_24h", "rolling_mean_3h", "datetime_hour", "date", "station")
    stored = write_table(preds, f"{base}/parquet")
    write_csv(stored, f"{base}/csv")
    from_csv = read_csv(spark, f"{base}/csv", PREDICTION_SCHEMA)
    if from_csv.exceptAll(stored).limit(1).count() or stored.exceptAll(from_csv).limit(1).count():
        raise ValueError("the CSV copy of the predictions does not match the Parquet copy")
    return stored


# --- DuckDB statements of what the jobs above return ---------------------


# The hourly panel with its holdout split and the seasonal naive forecast.
_NAIVE_SQL = PANEL_STEPS_SQL + """
, panel AS (SELECT * FROM hpanel WHERE rn > 24)
, split AS (
  SELECT *, CASE WHEN datetime_hour <= (SELECT max(datetime_hour) - INTERVAL 7 DAY FROM panel)
                 THEN 'train' ELSE 'test' END AS split,
         net_demand AS y_true, lag_24h AS y_pred
  FROM panel
), test AS (SELECT * FROM split WHERE split = 'test')
"""


def _metrics_sql(rows: str, group: str = "") -> str:
    """rows, rmse, mae, r2 over ``rows`` (optionally grouped by ``group``)."""
    keys = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    return f"""
SELECT {keys}count(*)::BIGINT AS rows, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse, avg(abs(y_true - y_pred)) AS mae,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN var_pop(y_true) = 0 THEN CASE WHEN sum((y_true - y_pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) * count(*)) END AS r2
FROM {rows}{by}"""


FORECAST_METRICS_SQL = _NAIVE_SQL + _metrics_sql("test")

BASELINE_COMPARISON_SQL = _NAIVE_SQL + """
, long AS (
  SELECT 'zero' AS model, y_true, 0.0 AS y_pred FROM test
  UNION ALL SELECT 'lag_1h', y_true, lag_1h FROM test
  UNION ALL SELECT 'lag_24h', y_true, lag_24h FROM test
  UNION ALL SELECT 'rolling_mean_3h', y_true, rolling_mean_3h FROM test
)""" + _metrics_sql("long", "model")

PERCENTAGE_ERRORS_SQL = _NAIVE_SQL + """
SELECT avg(abs(y_true - y_pred) / greatest(abs(y_true), 2.220446049250313e-16)) AS mape,
       avg(2 * abs(y_true - y_pred) / (abs(y_true) + abs(y_pred) + 1e-8)) AS smape
FROM test
"""

NONZERO_METRICS_SQL = _NAIVE_SQL + """
, nz AS (SELECT * FROM test WHERE y_true <> 0)
, m AS (""" + _metrics_sql("nz") + """)
SELECT (SELECT avg(CASE WHEN y_true = 0 THEN 1.0 ELSE 0.0 END) FROM test) AS zero_share,
       rows AS nonzero_rows, rmse, mae, r2 FROM m
"""

HOURLY_MAE_SQL = _NAIVE_SQL + """
SELECT hour(datetime_hour)::INTEGER AS hour, count(*)::BIGINT AS rows, avg(abs(y_true - y_pred)) AS mae
FROM test GROUP BY 1
"""

STATION_METRICS_SQL = _NAIVE_SQL + """
SELECT station, count(*) FILTER (WHERE split = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_rows,
       avg(abs(y_true - y_pred)) FILTER (WHERE split = 'test') AS mae,
       sqrt(avg((y_true - y_pred) ^ 2) FILTER (WHERE split = 'test')) AS rmse
FROM split GROUP BY station
"""

SPLIT_COMPARISON_SQL = _NAIVE_SQL + _metrics_sql("split", "split")

DATASET_OVERVIEW_SQL = _NAIVE_SQL + """
SELECT s.scope, count(p.station)::BIGINT AS rows, count(DISTINCT p.station)::BIGINT AS stations,
       min(p.datetime_hour) AS first_hour, max(p.datetime_hour) AS last_hour
FROM (VALUES ('all'), ('train'), ('test')) s(scope)
LEFT JOIN split p ON s.scope = 'all' OR p.split = s.scope
GROUP BY s.scope
"""

HOLDOUT_SPLIT_SQL = _NAIVE_SQL + """
SELECT station, datetime_hour, split, (SELECT max(datetime_hour) - INTERVAL 7 DAY FROM panel) AS cutoff
FROM split
"""

VALIDATION_SPLIT_SQL = _NAIVE_SQL + """
, cut AS (SELECT max(date) - INTERVAL 7 DAY AS test_cut FROM panel)
SELECT station, datetime_hour, date,
       CASE WHEN date <= (SELECT test_cut FROM cut) - INTERVAL 14 DAY THEN 'train'
            WHEN date <= (SELECT test_cut FROM cut) THEN 'val' ELSE 'test' END AS split
FROM panel
"""

MACRO_VS_POOLED_SQL = _NAIVE_SQL + """
, per AS (
  SELECT station, avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse
  FROM test GROUP BY station
)
SELECT 'macro' AS kind, count(*)::BIGINT AS stations, avg(mae) AS mae, avg(rmse) AS rmse FROM per
UNION ALL
SELECT 'pooled', count(DISTINCT station)::BIGINT, avg(abs(y_true - y_pred)), sqrt(avg((y_true - y_pred) ^ 2))
FROM test
"""

RESIDUAL_DENSITY_SQL = _NAIVE_SQL + """
, r AS (SELECT (y_true - y_pred)::DOUBLE AS r FROM test)
, s AS (SELECT count(*) AS n, min(r) AS lo, max(r) AS hi, stddev_samp(r) * count(*) ^ -0.2 AS h FROM r)
, x AS (SELECT point, lo + (hi - lo) * point / 199 AS x, n, hi - lo AS span, h FROM s, range(200) p(point))
, d AS (
  SELECT point, x, n, span, sum(exp(-((x - r) ^ 2) / (2 * h ^ 2))) / (n * h * sqrt(2 * pi())) AS d
  FROM x, r GROUP BY point, x, n, span, h
)
SELECT point::INTEGER AS point, x AS residual, CASE WHEN d < 1e-12 THEN 0 ELSE d END AS density,
       CASE WHEN d < 1e-12 THEN 0 ELSE d END * n * span / 60 AS expected_count
FROM d
"""

DISPATCH_LIST_SQL = _NAIVE_SQL + """
, ahead AS (
  SELECT t.station, t.datetime_hour, count(n.station) AS k, sum(n.y_pred) AS next_sum
  FROM test t LEFT JOIN test n ON n.station = t.station
   AND n.datetime_hour IN (t.datetime_hour + INTERVAL 1 HOUR, t.datetime_hour + INTERVAL 2 HOUR,
                           t.datetime_hour + INTERVAL 3 HOUR)
  GROUP BY t.station, t.datetime_hour
)
SELECT datetime_hour,
       row_number() OVER (PARTITION BY datetime_hour ORDER BY next_sum, station COLLATE "binary")::INTEGER
         AS priority,
       station, next_sum
FROM ahead WHERE k = 3 AND next_sum < -5
"""
