"""Chronological splits, feature projection, capped and sampled rows.

Cutoffs are one-row aggregates read back as scalar subqueries, so every row
compares against them without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE12 = ["hour", "lat", "lng", "hour_sin", "hour_cos", "day_sin", "day_cos",
          "lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h"]
ID13 = ["station_id"] + BASE12
DOW14 = ID13 + ["day_of_week"]
WEATHER27 = DOW14 + ["is_weekend", "temp_2m", "rh_2m", "rain_mm", "snow_cm", "wind_kmh", "precip_mm",
                     "cloud_cover", "cloud_low", "cloud_mid", "cloud_high", "is_raining", "is_snowing"]
EXOG9 = ["hour_sin", "hour_cos", "day_sin", "day_cos", "lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h"]
EXOG4 = ["hour_sin", "hour_cos", "day_sin", "day_cos"]
PRESETS = {"base12": BASE12, "id13": ID13, "dow14": DOW14, "weather27": WEATHER27,
           "exog9": EXOG9, "exog4": EXOG4}


def holdout_split(panel: DataFrame, days: int = 7, by: str = "timestamp") -> DataFrame:
    """Add ``split`` ('train' up to and including the cutoff, else 'test') and ``cutoff``.

    ``by='timestamp'``: cutoff is the greatest ``datetime_hour`` minus ``days``
    days.  ``by='date'``: the greatest ``date`` minus ``days`` days, rows
    compared by date.
    """
    if by == "timestamp":
        cutoff = panel.agg(F.timestamp_add("DAY", F.lit(-days), F.max("datetime_hour"))).scalar()
        key = F.col("datetime_hour")
    elif by == "date":
        cutoff = panel.agg(F.date_sub(F.max("date"), days)).scalar()
        key = F.col("date")
    else:
        raise ValueError("by must be 'timestamp' or 'date'")
    return (panel.withColumn("cutoff", cutoff)
                 .withColumn("split", F.when(key <= F.col("cutoff"), "train").otherwise("test")))


def validation_split(panel: DataFrame, val_days: int = 14, days: int = 7) -> DataFrame:
    """Add ``split``: 'train' up to the validation cutoff, 'val' up to the test
    cutoff, 'test' after; both cutoffs by date."""
    test_cutoff = panel.agg(F.date_sub(F.max("date"), days)).scalar()
    val_cutoff = F.date_sub(test_cutoff, val_days)
    d = F.col("date")
    return panel.withColumn(
        "split", F.when(d <= val_cutoff, "train").when(d <= test_cutoff, "val").otherwise("test"))


def select_features(df: DataFrame, preset="id13", label: str = "net_demand", strict: bool = True,
                    keys=("station", "datetime_hour")) -> DataFrame:
    """Project keys, a named feature list and ``label``.

    A missing feature raises when ``strict`` and is skipped otherwise.
    """
    names = PRESETS[preset] if isinstance(preset, str) else list(preset)
    missing = [c for c in names if c not in df.columns]
    if missing and strict:
        raise ValueError(f"missing feature columns: {missing}")
    present = [c for c in names if c in df.columns]
    return df.select(*keys, *present, F.col(label).cast("double").alias("label"))


def cap_rows(df: DataFrame, max_train: int | None, max_test: int | None) -> DataFrame:
    """The first N rows of each split in file order (month, station, hour).

    Each cap is a top-N sort, so no task holds more than N rows of a split.
    """
    order = [F.date_format("datetime_hour", "yyyyMM"), F.col("station"), F.col("datetime_hour")]
    parts = []
    for name, cap in (("train", max_train), ("test", max_test)):
        part = df.filter(F.col("split") == name)
        parts.append(part if cap is None else part.orderBy(*order).limit(cap))
    return parts[0].unionByName(parts[1])


def sample_rows(df: DataFrame, n: int, seed: int = 42, keys=("station", "datetime_hour")) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, repeatable by seed.

    Rows are ordered by a seeded 64-bit hash of their key and the first ``n``
    taken with a top-N sort, so the sample is the same for any partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")
