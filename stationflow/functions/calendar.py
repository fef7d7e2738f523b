"""Calendar and cyclical features of an hour timestamp."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import month_key

TWO_PI = 2.0 * math.pi


def day_of_week(ts_col: str = "datetime_hour"):
    """Monday 0 to Sunday 6."""
    return F.weekday(F.col(ts_col))


def add_calendar(df: DataFrame, ts_col: str = "datetime_hour", full: bool = False) -> DataFrame:
    """Add date, hour, day_of_week (Monday 0), is_weekend and, with ``full``,
    day_name, day_type, month_key and month."""
    ts = F.col(ts_col)
    out = (df.withColumn("date", F.to_date(ts))
             .withColumn("hour", F.hour(ts))
             .withColumn("day_of_week", F.weekday(ts))
             .withColumn("is_weekend", (F.col("day_of_week") >= 5).cast("int")))
    if full:
        out = (out.withColumn("day_name", F.date_format(ts, "EEEE"))
                  .withColumn("day_type", F.when(F.col("is_weekend") == 1, "weekend").otherwise("weekday"))
                  .withColumn("month_key", month_key(ts))
                  .withColumn("month", F.month(ts)))
    return out


def add_cyclical(df: DataFrame, hour_col: str = "hour", dow_col: str = "day_of_week") -> DataFrame:
    """Sine and cosine of 2*pi*hour/24 and 2*pi*day_of_week/7."""
    h = F.lit(TWO_PI) * F.col(hour_col) / F.lit(24.0)
    d = F.lit(TWO_PI) * F.col(dow_col) / F.lit(7.0)
    return (df.withColumn("hour_sin", F.sin(h)).withColumn("hour_cos", F.cos(h))
              .withColumn("day_sin", F.sin(d)).withColumn("day_cos", F.cos(d)))
