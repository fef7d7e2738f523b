"""Exact distributed quantiles against NumPy's linear interpolation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.operators.explore import describe_column, exact_quantiles


@pytest.mark.parametrize("n", [1, 2, 5, 997, 5000])
def test_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    # Rounded values give many ties, which must not move the order statistics.
    vals = np.round(rng.exponential(size=n) * 10, 1)
    df = spark.createDataFrame([(float(x),) for x in vals] + [(None,)], "x double")
    got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0], partitions=7)
    assert np.allclose(got, np.quantile(vals, [0.0, 0.25, 0.5, 0.75, 1.0]))


def test_a_value_that_most_rows_share(spark):
    df = spark.range(10_000).select(F.when(F.col("id") % 100 == 0, F.col("id") - 5000).otherwise(0).alias("x"))
    vals = [i - 5000 if i % 100 == 0 else 0 for i in range(10_000)]
    probs = [0.001, 0.004, 0.5, 0.996, 0.999]
    assert np.allclose(exact_quantiles(df, "x", probs, partitions=5), np.quantile(vals, probs))
    row = describe_column(df, "x").first()
    assert (row["count"], row["q25"], row["q50"], row["max"]) == (10_000, 0, 0, 4900)
    assert row["zero_share"] == pytest.approx(vals.count(0) / 10_000)


def test_empty_column_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]
