"""Per-station window features and the weather join.

All lag and rolling features share one window specification, partitioned by
station and ordered by hour, so Spark sorts each station once for all of them.
The grid generated by :mod:`stationflow.operators.grid` is already
hash-partitioned by station, so the window adds no exchange.  Grid rows that carry
their station's ``series`` need no window at all: earlier values are looked up in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = (1, 2, 3, 24)
WEATHER_MEASURES = ["temp_2m", "rh_2m", "rain_mm", "snow_cm", "wind_kmh", "precip_mm",
                    "cloud_cover", "cloud_low", "cloud_mid", "cloud_high"]


def station_window(order=("datetime_hour",), key: str = "station"):
    return Window.partitionBy(key).orderBy(*order)


def add_lags(panel: DataFrame, lags=LAGS, value: str = "net_demand", default=None,
             order=("datetime_hour",)) -> DataFrame:
    """``lag_<k>h`` = the value ``k`` rows earlier in the station's hour order.

    ``default`` fills rows with no earlier row (``None`` leaves them null).
    """
    if "series" in panel.columns:
        earlier = {f"lag_{k}h": F.get("series", F.col("place") - k) for k in lags}
        return panel.withColumns({c: x if default is None else F.coalesce(x, F.lit(default)) for c, x in earlier.items()})
    w = station_window(order)
    out = panel
    for k in lags:
        out = out.withColumn(f"lag_{k}h", F.lag(value, k, default).over(w))
    return out


def add_rolling_mean(panel: DataFrame, n: int = 3, value: str = "net_demand",
                     order=("datetime_hour",), name: str | None = None) -> DataFrame:
    """Mean of the ``n`` rows before this one (this row excluded); null until
    all ``n`` exist."""
    name = name or f"rolling_mean_{n}h"
    if "series" in panel.columns:
        earlier = [F.get("series", F.col("place") - k).cast("double") for k in range(n, 0, -1)]
        return panel.withColumn(name, sum(earlier[1:], earlier[0]) / n)
    w = station_window(order).rowsBetween(-n, -1)
    return panel.withColumn(
        name, F.when(F.count(value).over(w) == n, F.avg(F.col(value).cast("double")).over(w)))


def add_zero_history_features(panel: DataFrame, lags=LAGS, value: str = "net_demand") -> DataFrame:
    """Lags with history before a station's first row taken as 0, and the
    3-hour mean as ``(lag_1h + lag_2h + lag_3h) / 3``."""
    out = add_lags(panel, lags, value, default=0)
    return out.withColumn("rolling_mean_3h",
                          (F.col("lag_1h") + F.col("lag_2h") + F.col("lag_3h")).cast("double") / F.lit(3.0))


def drop_warmup(panel: DataFrame, rows: int = 24, order=("datetime_hour",)) -> DataFrame:
    """Remove each station's first ``rows`` rows."""
    if "series" in panel.columns:
        return panel.filter(F.col("place") >= rows)
    w = station_window(order)
    return (panel.withColumn("_rn", F.row_number().over(w))
                 .filter(F.col("_rn") > rows).drop("_rn"))


def apply_warmup(panel: DataFrame, policy: str = "drop", lags=LAGS) -> DataFrame:
    """Lag and 3-hour mean features under a warm-up policy.

    ``drop`` leaves early features null and removes each station's first
    ``max(lags)`` rows; ``zero`` treats earlier history as 0 and keeps all rows.
    """
    if policy == "zero":
        return add_zero_history_features(panel, lags)
    if policy == "drop":
        out = add_rolling_mean(add_lags(panel, lags))
        return drop_warmup(out, max(lags))
    if policy == "keep":
        return add_rolling_mean(add_lags(panel, lags))
    raise ValueError("policy must be 'drop', 'zero' or 'keep'")


def duplicate_hours(weather: DataFrame) -> DataFrame:
    """Weather hours that occur more than once: ``datetime_hour, rows, extra``."""
    return (weather.groupBy("datetime_hour").agg(F.count(F.lit(1)).alias("rows"))
                   .filter(F.col("rows") > 1).withColumn("extra", F.col("rows") - 1))


def assert_unique_hours(weather: DataFrame) -> None:
    """Raise when any weather hour repeats; a join would silently multiply rows."""
    dup = duplicate_hours(weather).limit(1).collect()
    if dup:
        raise ValueError(f"weather hour {dup[0]['datetime_hour']} occurs {dup[0]['rows']} times")


def add_weather_flags(df: DataFrame) -> DataFrame:
    """``is_raining`` from precipitation (not rain), ``is_snowing`` from snowfall;
    a null measure gives 0."""
    return (df.withColumn("is_raining", (F.coalesce(F.col("precip_mm"), F.lit(0.0)) > 0).cast("int"))
              .withColumn("is_snowing", (F.coalesce(F.col("snow_cm"), F.lit(0.0)) > 0).cast("int")))


def attach_weather(panel: DataFrame, weather: DataFrame, check: bool = True) -> DataFrame:
    """Give every row its hour's weather measures and flags; hours without
    weather stay null.

    Weather holds at most one row per clock hour of the covered span (a few
    thousand per year, independent of the trip volume), which :func:`assert_unique_hours`
    verifies before the join, so it is broadcast.
    """
    if check:
        assert_unique_hours(weather)
    measures = weather.select("datetime_hour", *WEATHER_MEASURES)
    return add_weather_flags(panel.join(F.broadcast(measures), "datetime_hour", "left"))
