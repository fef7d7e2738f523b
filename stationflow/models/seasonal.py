"""Forecasts from each station's trend and its yearly, weekly and daily rhythm alone.

Every rhythm is a sum of sine and cosine waves.  The weights are those of a ridge
regression over the station's training hours, whose number is bounded by the length
of the history, so a station is fitted within one task and stations in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import epoch_seconds

#: Length in days and number of waves of each rhythm.
RHYTHMS = {"yearly": (365.25, 10), "weekly": (7.0, 3), "daily": (1.0, 4)}
PARTS = ("trend", *RHYTHMS)


def _terms(days: np.ndarray, span: float) -> np.ndarray:
    """One column a weight: constant, trend, then sine and cosine of each wave."""
    columns = [np.ones(len(days)), days / span if span else np.zeros(len(days))]
    for period, waves in RHYTHMS.values():
        for k in range(1, waves + 1):
            angle = 2 * math.pi * k / period * days
            columns += [np.sin(angle), np.cos(angle)]
    return np.column_stack(columns)


def fit_rhythms(train: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per station: ``first_second`` and ``span`` (days) of its training hours, and ``weights``.

    The squared weights count ``penalty`` times, except for the constant.  Rows
    without station, hour or ``net_demand`` are left out.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["second"].min())
        days = (rows["second"].to_numpy() - first) / 86400
        x, y = _terms(days, days.max()), rows["net_demand"].to_numpy(float)
        left = x.T @ x + penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
        return pd.DataFrame({"station": [rows["station"].iloc[0]], "first_second": [first], "span": [days.max()], "weights": [np.linalg.solve(left, x.T @ y)]})

    rows = train.select("station", epoch_seconds("datetime_hour").cast("long").alias("second"), F.col("net_demand").cast("double").alias("net_demand")).dropna()
    return rows.groupBy("station").applyInPandas(fit, "station string, first_second long, span double, weights array<double>")


def with_rhythms(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """``rows`` with ``trend``, ``yearly``, ``weekly``, ``daily`` and their sum ``y_pred``; null for stations not fitted."""
    days = (epoch_seconds("datetime_hour") - F.col("first_second")) / 86400
    weight = lambda i: F.col("weights")[i]
    parts: dict[str, Column] = {"trend": weight(0) + F.when(F.col("span") == 0, 0.0).otherwise(weight(1) * F.col("_days") / F.col("span"))}
    at = 2
    for name, (period, waves) in RHYTHMS.items():
        angles = [F.col("_days") * (2 * math.pi * k / period) for k in range(1, waves + 1)]
        parts[name] = sum((weight(at + 2 * k) * F.sin(a) + weight(at + 2 * k + 1) * F.cos(a) for k, a in enumerate(angles)), F.lit(0.0))
        at += 2 * waves
    out = rows.join(fitted, "station", "left").withColumn("_days", days).withColumns(parts)
    return out.withColumn("y_pred", sum((F.col(p) for p in PARTS[1:]), F.col(PARTS[0]))).drop("_days", "first_second", "span", "weights")
