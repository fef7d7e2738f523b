"""Data-quality audits of a stored feature panel.

Each audit returns a DataFrame of findings; :func:`assert_no_leakage` raises
where a build must stop.  Recomputed lags use the same per-station window as
the build, so an audit costs one sort per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import TWO_PI
from stationflow.functions.times import epoch_seconds

LAGS = (1, 2, 3, 24)
PANEL_COLUMNS = [
    "station", "date", "hour", "datetime_hour", "is_weekend", "net_demand", "lat", "lng",
    "hour_sin", "hour_cos", "day_of_week", "day_sin", "day_cos",
    "lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h",
]
CHECKS = [
    "schema_complete", "no_key_duplicates", "hourly_continuity", "lag_1h_exact", "lag_2h_exact",
    "lag_3h_exact", "lag_24h_exact", "rolling_mean_exact", "not_perfect_lag24_leakage",
    "not_all_station_hour_constant", "cyclic_features_valid", "is_weekend_consistent",
    "hour_range_valid", "day_range_valid",
]
EXACT_MATCH_LIMIT = 0.999999
MAE_FLOOR = 1e-12


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """One row: ``duplicates`` = rows beyond the first for each key."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def time_gaps(panel: DataFrame, key: str = "station") -> DataFrame:
    """Consecutive rows of a station not exactly one hour apart."""
    w = Window.partitionBy(key).orderBy("datetime_hour")
    prev = F.lag("datetime_hour").over(w)
    gaps = panel.select(key, prev.alias("prev_hour"), "datetime_hour")
    gap = (epoch_seconds("datetime_hour") - epoch_seconds("prev_hour")) / F.lit(3600.0)
    return (gaps.filter(F.col("prev_hour").isNotNull()).withColumn("gap_hours", gap)
                .filter(F.col("gap_hours") != 1.0))


def leakage_report(panel: DataFrame) -> DataFrame:
    """One row on whether the target leaks through ``lag_24h`` or constant daily profiles."""
    y, lag = F.col("net_demand"), F.col("lag_24h")
    per_group = (panel.groupBy("station", "hour")
                      .agg(F.count_distinct("net_demand").alias("nunique")))
    groups = per_group.agg(F.count(F.lit(1)).alias("station_hour_groups"),
                           F.coalesce(F.bool_and(F.col("nunique") == 1), F.lit(True)).alias("all_constant"))
    totals = panel.agg(F.avg((y == lag).cast("double")).alias("exact_match_ratio"),
                       F.avg(F.abs(y - lag)).alias("lag24_mae"))
    passed = ((F.col("exact_match_ratio") < EXACT_MATCH_LIMIT) & (F.col("lag24_mae") > MAE_FLOOR)
              & ~F.col("all_constant"))
    return (totals.select("exact_match_ratio", "lag24_mae",
                          groups.select("station_hour_groups").scalar().alias("station_hour_groups"),
                          groups.select("all_constant").scalar().alias("all_constant"))
                  .withColumn("passed", F.coalesce(passed, F.lit(False))))


def assert_no_leakage(report: DataFrame) -> None:
    """Raise unless the one-row leakage report passed."""
    row = report.first()
    if row is None or not row["passed"]:
        raise ValueError(f"leakage gate failed: {None if row is None else row.asDict()}")


def audit_lags(panel: DataFrame, lags=LAGS) -> DataFrame:
    """Per lag: rows with an earlier row to compare, mismatches and their ratio."""
    w = Window.partitionBy("station").orderBy("datetime_hour")
    exp = panel.select(*[F.lag("net_demand", k).over(w).alias(f"e{k}") for k in lags],
                       *[F.col(f"lag_{k}h") for k in lags])
    aggs = []
    for k in lags:
        have = F.col(f"e{k}").isNotNull()
        bad = have & ~F.col(f"lag_{k}h").eqNullSafe(F.col(f"e{k}"))
        aggs += [F.count_if(have).alias(f"c{k}"), F.count_if(bad).alias(f"m{k}")]
    row = exp.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f"lag_{k}h").alias("lag"), F.col(f"c{k}").alias("rows_checked"),
                              F.col(f"m{k}").alias("mismatches")) for k in lags])
    return (row.select(F.inline(rows))
               .withColumn("mismatch_ratio",
                           F.when(F.col("rows_checked") > 0, F.col("mismatches") / F.col("rows_checked"))
                            .otherwise(F.lit(0.0))))


def audit_rolling(panel: DataFrame, n: int = 3) -> DataFrame:
    """Rows with ``n`` earlier rows, and those whose stored mean is off tolerance."""
    w = Window.partitionBy("station").orderBy("datetime_hour").rowsBetween(-n, -1)
    exp = panel.select(F.count("net_demand").over(w).alias("c"),
                       F.avg(F.col("net_demand").cast("double")).over(w).alias("e"), "rolling_mean_3h")
    have = F.col("c") == n
    off = F.col("rolling_mean_3h").isNull() | (
        F.abs(F.col("rolling_mean_3h") - F.col("e")) > F.lit(1e-6) + F.lit(1e-5) * F.abs(F.col("e")))
    return (exp.agg(F.count_if(have).alias("rows_checked"), F.count_if(have & off).alias("mismatches"))
               .withColumn("mismatch_ratio",
                           F.when(F.col("rows_checked") > 0, F.col("mismatches") / F.col("rows_checked"))
                            .otherwise(F.lit(0.0))))


def station_hour_variability(panel: DataFrame) -> DataFrame:
    """Distinct targets per (station, hour of day): groups, constant share and spread."""
    per = panel.groupBy("station", "hour").agg(F.count_distinct("net_demand").alias("k"))
    return per.agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg((F.col("k") == 1).cast("double")).alias("constant_ratio"),
        F.min("k").alias("nunique_min"),
        F.percentile("k", 0.5).alias("nunique_median"),
        F.max("k").alias("nunique_max"),
    ).withColumn("all_constant", F.col("constant_ratio") == 1.0)


def audit_calendar(panel: DataFrame) -> DataFrame:
    """Largest sine/cosine errors, weekend mismatches and hour/day ranges."""
    h = F.lit(TWO_PI) * F.col("hour") / 24.0
    d = F.lit(TWO_PI) * F.col("day_of_week") / 7.0
    weekend = (F.col("day_of_week") >= 5).cast("int")
    return panel.agg(
        F.max(F.abs(F.col("hour_sin") - F.sin(h))).alias("hour_sin_err"),
        F.max(F.abs(F.col("hour_cos") - F.cos(h))).alias("hour_cos_err"),
        F.max(F.abs(F.col("day_sin") - F.sin(d))).alias("day_sin_err"),
        F.max(F.abs(F.col("day_cos") - F.cos(d))).alias("day_cos_err"),
        F.count_if(~F.col("is_weekend").eqNullSafe(weekend)).alias("weekend_mismatches"),
        F.min("hour").cast("int").alias("hour_min"), F.max("hour").cast("int").alias("hour_max"),
        F.min("day_of_week").cast("int").alias("day_min"), F.max("day_of_week").cast("int").alias("day_max"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the null count of every column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def window_audit(panel: DataFrame, lags=LAGS, n: int = 3) -> DataFrame:
    """One row of every per-row audit, from a single pass over the panel.

    The recomputed lags, the trailing mean and the previous hour share one
    station window, so the panel is shuffled and sorted once; the calendar and
    leakage measures are plain aggregates of the same rows.
    """
    w = Window.partitionBy("station").orderBy("datetime_hour")
    frame = w.rowsBetween(-n, -1)
    y = F.col("net_demand")
    rows = panel.select(
        "*", F.lag("datetime_hour").over(w).alias("_prev"),
        *[F.lag("net_demand", k).over(w).alias(f"_e{k}") for k in lags],
        F.count("net_demand").over(frame).alias("_rc"),
        F.avg(y.cast("double")).over(frame).alias("_re"))
    gap = F.col("_prev").isNotNull() & (F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("datetime_hour")) != 3_600_000_000)
    have_r = F.col("_rc") == n
    off = F.col("rolling_mean_3h").isNull() | (
        F.abs(F.col("rolling_mean_3h") - F.col("_re")) > F.lit(1e-6) + F.lit(1e-5) * F.abs(F.col("_re")))
    h = F.lit(TWO_PI) * F.col("hour") / 24.0
    d = F.lit(TWO_PI) * F.col("day_of_week") / 7.0
    aggs = [F.count_if(gap).alias("gaps")]
    for k in lags:
        aggs.append(F.count_if(F.col(f"_e{k}").isNotNull()
                               & ~F.col(f"lag_{k}h").eqNullSafe(F.col(f"_e{k}"))).alias(f"lag_{k}h_mismatches"))
    aggs += [
        F.count_if(have_r & off).alias("rolling_mismatches"),
        F.max(F.abs(F.col("hour_sin") - F.sin(h))).alias("hour_sin_err"),
        F.max(F.abs(F.col("hour_cos") - F.cos(h))).alias("hour_cos_err"),
        F.max(F.abs(F.col("day_sin") - F.sin(d))).alias("day_sin_err"),
        F.max(F.abs(F.col("day_cos") - F.cos(d))).alias("day_cos_err"),
        F.count_if(~F.col("is_weekend").eqNullSafe((F.col("day_of_week") >= 5).cast("int"))).alias(
            "weekend_mismatches"),
        F.min("hour").cast("int").alias("hour_min"), F.max("hour").cast("int").alias("hour_max"),
        F.min("day_of_week").cast("int").alias("day_min"), F.max("day_of_week").cast("int").alias("day_max"),
        F.avg((y == F.col("lag_24h")).cast("double")).alias("exact_match_ratio"),
        F.avg(F.abs(y - F.col("lag_24h"))).alias("lag24_mae"),
    ]
    return rows.agg(*aggs)


def validate_training_dataset(panel: DataFrame) -> DataFrame:
    """The fourteen named checks and ``all_checks_passed``: ``(check, passed)``.

    A panel missing a column fails ``schema_complete`` and every check that
    needs that column.
    """
    spark = panel.sparkSession
    missing = [c for c in PANEL_COLUMNS if c not in panel.columns]
    if missing:
        values = {c: False for c in CHECKS}
    else:
        dup = duplicate_keys(panel, ["station", "datetime_hour"]).first()["duplicates"]
        per_group = panel.groupBy("station", "hour").agg(F.count_distinct("net_demand").alias("k"))
        all_constant = per_group.agg(F.coalesce(F.bool_and(F.col("k") == 1), F.lit(True))).first()[0]
        row = window_audit(panel).first()
        gaps = row["gaps"]
        lags = {f"lag_{k}h": row[f"lag_{k}h_mismatches"] for k in LAGS}
        rolling = row["rolling_mismatches"]
        leak = {"exact_match_ratio": row["exact_match_ratio"], "lag24_mae": row["lag24_mae"],
                "all_constant": all_constant}
        cal = row
        values = {
            "schema_complete": True,
            "no_key_duplicates": dup == 0,
            "hourly_continuity": gaps == 0,
            **{f"lag_{k}h_exact": lags[f"lag_{k}h"] == 0 for k in LAGS},
            "rolling_mean_exact": rolling == 0,
            "not_perfect_lag24_leakage": bool(
                leak["exact_match_ratio"] is not None and leak["exact_match_ratio"] < EXACT_MATCH_LIMIT
                and leak["lag24_mae"] > MAE_FLOOR),
            "not_all_station_hour_constant": not leak["all_constant"],
            "cyclic_features_valid": all(
                cal[c] is not None and cal[c] < 1e-6
                for c in ("hour_sin_err", "hour_cos_err", "day_sin_err", "day_cos_err")),
            "is_weekend_consistent": cal["weekend_mismatches"] == 0,
            "hour_range_valid": cal["hour_min"] == 0 and cal["hour_max"] == 23,
            "day_range_valid": cal["day_min"] == 0 and cal["day_max"] == 6,
        }
    rows = [(c, bool(values[c])) for c in CHECKS]
    rows.append(("all_checks_passed", all(v for _, v in rows)))
    return spark.createDataFrame(rows, "check string, passed boolean")
