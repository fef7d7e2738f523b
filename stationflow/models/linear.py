"""Ridge regression fitted exactly from sums over the training rows.

The best weights depend on the rows only through the sums of products of each pair
of columns.  Every task adds these up for its rows, Spark adds the tasks' sums, and
a small system of equations gives the model: one pass, however many rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.models.scaling import fit_scaler, scaled
from stationflow.sources.sinks import write_table


def grouped_product_sums(df: DataFrame, by: str) -> dict[int, np.ndarray]:
    """For each value of the integer column ``by``: the sum of each pair's products, over the other columns and a column of ones before them.

    One small matrix a group comes to the driver, so groups must be few.
    """
    names = [c for c in df.columns if c != by]
    n = len(names) + 1

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, rows in batch.groupby(by):
                values = np.column_stack([np.ones(len(rows)), rows[names].to_numpy(np.float64)])
                totals[group] = totals.get(group, 0) + values.T @ values
        for group, total in totals.items():
            yield pd.DataFrame({"part": group, "cell": np.arange(n * n), "value": total.ravel()})

    out: dict[int, np.ndarray] = {}
    for row in df.mapInPandas(add, "part int, cell int, value double").groupBy("part", "cell").agg(F.sum("value").alias("value")).collect():
        out.setdefault(row["part"], np.zeros(n * n))[row["cell"]] = row["value"]
    return {group: total.reshape(n, n) for group, total in out.items()}


def product_sums(df: DataFrame) -> np.ndarray:
    """For all columns of ``df`` and a column of ones before them: the sum of each pair's products."""
    n = len(df.columns) + 1
    return grouped_product_sums(df.withColumn("_all", F.lit(0)), "_all").get(0, np.zeros((n, n)))


@dataclass
class RidgeModel:
    """``intercept + Σ weight · (x − mean) / deviation``; a feature without deviation counts nothing."""

    intercept: float
    features: list[str]
    weights: list[float]
    means: list[float]
    deviations: list[float]

    def prediction(self) -> Column:
        """The forecast from the feature columns."""
        total = F.lit(self.intercept)
        for name, *numbers in zip(self.features, self.weights, self.means, self.deviations):
            total = total + F.lit(numbers[0]) * _standard(name, *numbers[1:])
        return total

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row a feature, and one named ``intercept``."""
        rows = [("intercept", self.intercept, 0.0, 1.0), *zip(self.features, self.weights, self.means, self.deviations)]
        return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "place int, feature string, weight double, mean double, deviation double")

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        return write_table(self.coefficients(spark), path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> RidgeModel:
        first, *rows = spark.read.parquet(path).orderBy("place").collect()
        return RidgeModel(first["weight"], *([r[c] for r in rows] for c in ("feature", "weight", "mean", "deviation")))


def _standard(name: str, mean: float, deviation: float) -> Column:
    return scaled(F.col(name), mean, deviation) if deviation else F.lit(0.0)


def fit_ridge(train: DataFrame, features: list[str], label: str = "net_demand", penalty: float = 1.0) -> RidgeModel:
    """The model that minimises squared errors plus ``penalty`` times the squared weights of standardised features.

    Errors are summed, not averaged, and the intercept is free of the penalty.  Rows
    with a null feature or label are left out.
    """
    train = train.select(*features, label).dropna()
    scaler = fit_scaler(train, features)
    if any(mean is None for mean, _ in scaler.values()):
        raise ValueError("no complete row to train on")
    sums = product_sums(train.select(*[_standard(c, *scaler[c]).alias(c) for c in features], F.col(label).cast("double").alias("_label")))
    left, right = sums[:-1, :-1].copy(), sums[:-1, -1]
    left[np.arange(1, len(left)), np.arange(1, len(left))] += penalty
    intercept, *weights = np.linalg.solve(left, right).tolist()
    return RidgeModel(intercept, list(features), weights, *map(list, zip(*(scaler[c] for c in features))))
