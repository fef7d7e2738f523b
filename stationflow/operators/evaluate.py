"""Forecast evaluation over any predictions table with ``y_true`` and ``y_pred``.

Metrics are single-pass aggregates: sums of errors and the population
variance of the truth (a numerically stable running moment), so they combine
map-side and never gather rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.times import epoch_seconds

MAPE_FLOOR = 2.220446049250313e-16
SMAPE_EPS = 1e-8


def _err():
    return F.col("y_true") - F.col("y_pred")


def metric_aggs(prefix: str = "", where=None):
    """rows, rmse, mae and r2 as aggregate expressions, over rows meeting ``where``.

    R² is 1 − SSE / SST; when the truth is constant it is 1 if every error is
    0, else 0.  All three are null over no rows.
    """
    keep = F.lit(True) if where is None else where
    e = F.when(keep, _err())
    y = F.when(keep, F.col("y_true"))
    n = F.count_if(keep)
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    r2 = (F.when(n == 0, F.lit(None))
           .when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0))
           .otherwise(F.lit(1.0) - sse / sst))
    return [n.alias(prefix + "rows"), F.sqrt(F.avg(e * e)).alias(prefix + "rmse"),
            F.avg(F.abs(e)).alias(prefix + "mae"), r2.cast("double").alias(prefix + "r2")]


def metrics(preds: DataFrame) -> DataFrame:
    """One row: rows, rmse, mae, r2."""
    return preds.agg(*metric_aggs())


def grouped_metrics(preds: DataFrame, by) -> DataFrame:
    return preds.groupBy(by).agg(*metric_aggs())


def percentage_errors(preds: DataFrame) -> DataFrame:
    """MAPE (denominator floored at machine epsilon) and symmetric MAPE, as fractions."""
    e = F.abs(_err())
    y, p = F.abs(F.col("y_true")), F.abs(F.col("y_pred"))
    return preds.agg(
        F.avg(e / F.greatest(y, F.lit(MAPE_FLOOR))).alias("mape"),
        F.avg(F.lit(2.0) * e / (y + p + F.lit(SMAPE_EPS))).alias("smape"))


def baseline_comparison(test: DataFrame, baselines=("lag_1h", "lag_24h", "rolling_mean_3h")) -> DataFrame:
    """Metrics of the zero forecast and of each baseline column on the same rows."""
    cols = [F.struct(F.lit("zero").alias("model"), F.lit(0.0).alias("y_pred"))]
    cols += [F.struct(F.lit(b).alias("model"), F.col(b).cast("double").alias("y_pred")) for b in baselines]
    long = test.select(F.col("y_true").cast("double").alias("y_true"), F.inline(F.array(*cols)))
    return long.groupBy("model").agg(*metric_aggs())


def nonzero_metrics(preds: DataFrame) -> DataFrame:
    """Share of zero targets and the metrics over the non-zero rows."""
    m = preds.agg(F.avg((F.col("y_true") == 0).cast("double")).alias("zero_share"),
                  *metric_aggs(where=F.col("y_true") != 0))
    return m.select("zero_share", F.col("rows").alias("nonzero_rows"), "rmse", "mae", "r2")


def hourly_mae(preds: DataFrame) -> DataFrame:
    """MAE by hour of day."""
    return (preds.groupBy(F.hour("datetime_hour").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(_err())).alias("mae")))


def station_metrics(panel_split: DataFrame) -> DataFrame:
    """Per station: train and test row counts, test MAE and RMSE (null without test rows)."""
    is_test = F.col("split") == "test"
    e = F.when(is_test, _err())
    return panel_split.groupBy("station").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"))


def macro_vs_pooled(per_station: DataFrame, preds: DataFrame) -> DataFrame:
    """Unweighted mean of station metrics beside metrics pooled over all rows."""
    tested = per_station.filter(F.col("test_rows") > 0)
    macro = tested.agg(F.lit("macro").alias("kind"), F.count(F.lit(1)).alias("stations"),
                       F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"))
    e = _err()
    pooled = preds.agg(F.lit("pooled").alias("kind"), F.count_distinct("station").alias("stations"),
                       F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
    return macro.unionByName(pooled)


def residual_histogram(preds: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width histogram of ``y_true − y_pred`` over its range, last bin closed.

    Exactly ``bins`` rows; with a zero-width range every residual is in bin 0.
    """
    spark = preds.sparkSession
    r = preds.select(_err().alias("r"))
    lo = r.agg(F.min("r")).scalar()
    span = r.agg(F.max("r") - F.min("r")).scalar()
    width = span / F.lit(float(bins))
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("r") - lo) * bins / span).cast("int"), F.lit(bins - 1)))
    counts = r.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
                 .select("bin", (lo + F.col("bin") * width).alias("lower"),
                         (lo + (F.col("bin") + 1) * width).alias("upper"),
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def residual_density(preds: DataFrame, points: int = 200, bins: int = 60) -> DataFrame:
    """Gaussian kernel density of ``y_true − y_pred`` at equally spaced points of its range.

    The bandwidth is the sample deviation times ``n^(−1/5)``.  Equal residuals
    are counted first, so each distinct one is spread over the points once.
    ``expected_count`` is the curve on the scale of a histogram of ``bins`` bins.
    Both are null when all residuals are equal.
    """
    spark = preds.sparkSession
    r, n = F.col("r"), F.col("n")
    counts = (preds.select(_err().cast("double").alias("r")).filter(r.isNotNull())
                   .groupBy("r").agg(F.count(F.lit(1)).cast("double").alias("n")))
    total = F.sum(n)
    variance = (F.sum(n * r * r) - F.sum(n * r) * F.sum(n * r) / total) / F.nullif(total - 1, F.lit(0.0))
    stats = counts.agg(F.struct(total.alias("n"), F.min(r).alias("lo"), (F.max(r) - F.min(r)).alias("span"),
                                F.sqrt(variance).alias("s")).alias("stats")).scalar()
    at = stats["lo"] + stats["span"] * F.col("point") / (points - 1)
    width = F.nullif(stats["s"] * F.pow(stats["n"], F.lit(-0.2)), F.lit(0.0))
    z = (at - r) / width
    sums = (counts.select("r", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
                  .groupBy("point").agg(F.sum(n * F.exp(-z * z / 2)).alias("kernels")))
    density = F.col("kernels") / (stats["n"] * width * math.sqrt(2 * math.pi))
    spine = spark.range(points).select(F.col("id").cast("int").alias("point"))
    return (spine.join(sums, "point", "left")
                 .select("point", at.alias("residual"),
                         F.when(stats["span"] > 0, F.when(density < 1e-12, 0.0).otherwise(density)).alias("density"))
                 .withColumn("expected_count", F.col("density") * stats["n"] * stats["span"] / bins))


def normalized_trace(preds: DataFrame, n: int = 168) -> DataFrame:
    """First ``n`` rows by hour then station, truth and forecast each min-max scaled."""
    first = preds.orderBy("datetime_hour", "station").limit(n)
    w_all = Window.partitionBy(F.lit(0))
    w_pos = Window.orderBy("datetime_hour", "station")

    def scaled(c):
        lo, hi = F.min(c).over(w_all), F.max(c).over(w_all)
        return (F.col(c) - lo) / (hi - lo + F.lit(1e-12))

    return first.select(
        (F.row_number().over(w_pos) - 1).cast("int").alias("position"), "station", "datetime_hour",
        "y_true", "y_pred", scaled("y_true").alias("y_true_scaled"), scaled("y_pred").alias("y_pred_scaled"))


def best_worst_stations(per_station: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest and the ``k`` with the lowest MAE."""
    tested = per_station.filter(F.col("test_rows") > 0).select("station", "mae")
    out = []
    for group, order in (("worst", F.col("mae").desc()), ("best", F.col("mae").asc())):
        top = tested.orderBy(order, "station").limit(k)
        w = Window.orderBy(order, "station")
        out.append(top.select(F.lit(group).alias("group_name"),
                              F.row_number().over(w).cast("int").alias("position"), "station", "mae"))
    return out[0].unionByName(out[1])


def dispatch_list(preds: DataFrame, threshold: float, horizon: int = 3) -> DataFrame:
    """Stations whose next ``horizon`` predicted hours sum below ``threshold``.

    The sum is taken only when every one of the next hours is a forecast row of
    the station (a range frame over epoch seconds).  Priority ranks stations
    within each hour by that sum, ties by name; each hour holds at most one row
    per station.
    """
    t = epoch_seconds("datetime_hour")
    w = Window.partitionBy("station").orderBy(t).rangeBetween(3600, 3600 * horizon)
    ahead = (preds.withColumn("_n", F.count(F.lit(1)).over(w))
                  .withColumn("next_sum", F.sum(F.col("y_pred").cast("double")).over(w)))
    flagged = ahead.filter((F.col("_n") == horizon) & (F.col("next_sum") < threshold))
    w_hour = Window.partitionBy("datetime_hour").orderBy("next_sum", "station")
    return flagged.select("datetime_hour", F.row_number().over(w_hour).cast("int").alias("priority"),
                          "station", "next_sum")
