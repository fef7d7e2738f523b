"""Backtests: forecasts scored on every week of a history, each fitted on the hours before it.

A ridge regression depends on its training rows only through sums of products.
These are taken once per week; added up from the first week on, they give the exact
model for every later one.  The panel is read once to fit all weeks and once to
score them, however many there are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import epoch_seconds
from stationflow.models.linear import grouped_product_sums
from stationflow.operators.evaluate import metric_aggs

WEEK = 7 * 24 * 3600
NAIVE = ("lag_1h", "lag_24h", "rolling_mean_3h")
_MODEL = "week int, train_rows long, intercept double, centres array<double>, weights array<double>"


def ridge_from_sums(sums: np.ndarray, penalty: float = 1.0) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, centres and weights of the unscaled features, from the product sums of ones, features and label.

    The penalty applies to the weights of features scaled by their deviation; one
    that never varies has weight zero.
    """
    rows, means = sums[0, 0], sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] - rows * np.outer(means, means)
    deviation = np.sqrt(np.maximum(np.diag(spread)[:-1] / rows, 0))
    # what is left of a constant after rounding
    varies = deviation > 1e-7 * np.sqrt(np.diag(sums)[1:-1] / rows)
    weights, scale = np.zeros(len(deviation)), deviation[varies]
    left = spread[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale)
    weights[varies] = np.linalg.solve(left + penalty * np.eye(len(scale)), spread[:-1, -1][varies] / scale) / scale
    return float(means[-1]), means[:-1], weights


def weekly_backtest(panel: DataFrame, features: list[str], history_days: int = 28) -> DataFrame:
    """Metrics of the naive forecasts and of a ridge regression for every week of ``panel``.

    Weeks end at the last hour and every seven days before it.  One counts if the
    panel begins at least ``history_days`` before its first hour.  Rows without a
    feature or ``net_demand`` train no model.  An empty panel has no weeks.
    """
    spark = panel.sparkSession
    first, last = panel.agg(F.min("datetime_hour"), F.max("datetime_hour")).first()
    rows = panel.withColumn("week", F.floor((epoch_seconds(F.lit(last).cast("timestamp_ntz")) - epoch_seconds("datetime_hour")) / WEEK).cast("int"))
    weeks = {r["week"]: r for r in rows.groupBy("week").agg(F.count("*").alias("rows"), F.min("datetime_hour").alias("start")).collect()}
    models = []
    if weeks:
        # sums around values of the oldest week lose no digits, and no later row changes them
        oldest = max(weeks)
        shift = rows.filter(F.col("week") == oldest).agg(*[F.avg(c).alias(c) for c in features]).first()
        shift = np.array([shift[c] or 0.0 for c in features])
        shifted = [(F.col(c) - F.lit(float(s))).alias(c) for c, s in zip(features, shift)]
        sums = grouped_product_sums(rows.select("week", *shifted, F.col("net_demand").cast("double").alias("_label")).dropna(), "week")
        total, train_rows = np.zeros((len(features) + 2,) * 2), 0
        for week in sorted(weeks, reverse=True):
            if weeks[week]["start"] - first >= dt.timedelta(days=history_days) and total[0, 0]:
                intercept, centres, weights = ridge_from_sums(total)
                models.append((week, train_rows, intercept, (centres + shift).tolist(), weights.tolist()))
            total, train_rows = total + sums.get(week, 0), train_rows + weeks[week]["rows"]
    ridge = F.col("intercept")
    for i, name in enumerate(features):
        ridge = ridge + F.col("weights")[i] * (F.col(name) - F.col("centres")[i])
    forecasts = [("zero", F.lit(0.0)), *((name, F.col(name).cast("double")) for name in NAIVE), ("ridge", ridge)]
    # one row a week
    tested = rows.join(F.broadcast(spark.createDataFrame(models, _MODEL)), "week").select(
        "week", "train_rows", F.col("net_demand").cast("double").alias("y_true"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("model"), y.alias("y_pred")) for name, y in forecasts])))
    end = F.lit(last).cast("timestamp_ntz") - F.make_dt_interval(F.col("week") * 7)
    return tested.groupBy("week", "train_rows", "model").agg(*metric_aggs()).select(
        end.alias("week_end"), "model", "train_rows", F.col("rows").alias("test_rows"), "rmse", "mae", "r2")
