"""Exploration tables: trip counts by time and rider, distributions, profiles.

Every table here is a grouped aggregate with a bounded number of groups (hours,
days, months, rider types, bins), so partial aggregation keeps the shuffle at
one row per group and task however skewed the trips are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.times import duration_mins, hour_floor

DESCRIBE_QUANTILES = [0.25, 0.5, 0.75]
CORRELATION_FEATURES = ["net_demand", "hour", "hour_sin", "hour_cos", "day_of_week", "day_sin", "day_cos",
                        "lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h", "lat", "lng"]


def hourly_by_rider(trips: DataFrame) -> DataFrame:
    """Trips by start hour of day and ``member_casual``."""
    return (trips.groupBy(F.hour("started_at").alias("hour"), "member_casual")
                 .agg(F.count(F.lit(1)).alias("trip_count")))


def hourly_by_daytype(trips: DataFrame) -> DataFrame:
    """Trips by start hour of day and weekday/weekend, as totals."""
    day_type = F.when(F.weekday("started_at") >= 5, "weekend").otherwise("weekday")
    return (trips.groupBy(F.hour("started_at").alias("hour"), day_type.alias("day_type"))
                 .agg(F.count(F.lit(1)).alias("trip_count")))


def pivot_hourly(counts: DataFrame, column: str = "member_casual", values=("member", "casual"),
                 value_col: str = "trip_count") -> DataFrame:
    """Wide, zero-filled form of hourly counts with one row for each hour 0 to 23."""
    spark = counts.sparkSession
    wide = counts.groupBy("hour").pivot(column, list(values)).agg(F.sum(value_col))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(wide, "hour", "left").select(
        "hour", *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values])


def monthly_volume(trips: DataFrame) -> DataFrame:
    """Trips per ``yyyy-MM`` of their start."""
    return (trips.groupBy(F.date_format("started_at", "yyyy-MM").alias("month"))
                 .agg(F.count(F.lit(1)).alias("trips")))


def system_heartbeat(trips: DataFrame) -> DataFrame:
    """Network-wide trips per start clock hour; hours without trips are absent."""
    return trips.groupBy(hour_floor("started_at").alias("datetime_hour")).agg(F.count(F.lit(1)).alias("trips"))


def weather_effect(heartbeat: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean trips of wet and dry hours for each day type and hour of day, and the relative change.

    All hours between the first and the last trip count if their precipitation
    is known; those without trips count as zero.  Always 48 rows.
    """
    spark = heartbeat.sparkSession
    span = heartbeat.agg(F.struct(F.min("datetime_hour").alias("first"), F.max("datetime_hour").alias("last"))).scalar()
    known = weather.select("datetime_hour", "precip_mm").filter(
        F.col("precip_mm").isNotNull() & F.col("datetime_hour").between(span["first"], span["last"]))
    hours = known.join(heartbeat, "datetime_hour", "left")
    trips, wet = F.coalesce("trips", F.lit(0)), F.col("precip_mm") > 0
    means = hours.groupBy(
        F.when(F.weekday("datetime_hour") >= 5, "weekend").otherwise("weekday").alias("day_type"),
        F.hour("datetime_hour").alias("hour"),
    ).agg(F.count_if(~wet).alias("dry_hours"), F.count_if(wet).alias("wet_hours"),
          F.avg(F.when(~wet, trips)).alias("dry_mean"), F.avg(F.when(wet, trips)).alias("wet_mean"))
    spine = spark.range(48).select(F.when(F.col("id") < 24, "weekday").otherwise("weekend").alias("day_type"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    return spine.join(means, ["day_type", "hour"], "left").select(
        "day_type", "hour", F.coalesce("dry_hours", F.lit(0)).alias("dry_hours"),
        F.coalesce("wet_hours", F.lit(0)).alias("wet_hours"), "dry_mean", "wet_mean",
        (F.col("wet_mean") / F.nullif("dry_mean", F.lit(0.0)) - 1).alias("change"))


def daily_requirement(grid: DataFrame) -> DataFrame:
    """Per station and day of a gap-free grid: how far the stock falls below its midnight level.

    ``critical_hour`` is the first hour after which the stock is lowest, null if
    it never falls below that level.
    """
    days = grid.select("station", F.to_date("datetime_hour").alias("date"), F.hour("datetime_hour").alias("hour"), "net_demand")
    so_far = Window.partitionBy("station", "date").orderBy("hour")
    lowest = F.min(F.struct("balance", "hour"))
    return days.withColumn("balance", F.sum("net_demand").over(so_far)).groupBy("station", "date").agg(
        lowest.alias("lowest"), F.sum("net_demand").cast("bigint").alias("closing_balance"),
    ).select("station", "date", F.greatest(F.lit(0), -F.col("lowest.balance")).cast("bigint").alias("bikes_needed"),
             F.when(F.col("lowest.balance") < 0, F.col("lowest.hour")).alias("critical_hour"), "closing_balance")


def weekday_by_rider(trips: DataFrame) -> DataFrame:
    """Trips by day of week (Monday 0) and rider type."""
    return (trips.groupBy(F.weekday("started_at").alias("day_of_week"),
                          F.date_format("started_at", "EEEE").alias("day_name"), "member_casual")
                 .agg(F.count(F.lit(1)).alias("trip_count")))


def duration_histogram(trips: DataFrame, stage: str, bins: int = 120) -> DataFrame:
    """One-minute bins 0 to ``bins - 1`` of ``duration_mins`` with density over all lines."""
    spark = trips.sparkSession
    d = F.col("duration_mins")
    b = F.when((d >= 0) & (d < bins), F.floor(d).cast("int"))
    counts = trips.groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).alias("trips"))
    total = counts.agg(F.sum("trips")).scalar()
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin_start"))
    return (spine.join(counts.filter(F.col("bin_start").isNotNull()), "bin_start", "left")
                 .select(F.lit(stage).alias("stage"), "bin_start",
                         F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
                 .withColumn("density", F.col("trips") / total))


def with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration_mins", duration_mins("started_at", "ended_at"))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage of every column (an empty string is not null)."""
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = row.unpivot(["_n"], df.columns, "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                       (F.lit(100.0) * F.col("null_count") / F.col("_n")).alias("null_pct"))


def exact_quantiles(df: DataFrame, column: str, probs=DESCRIBE_QUANTILES, partitions: int | None = None) -> list:
    """Linearly interpolated quantiles of a column, exactly, without one task holding it.

    Equal values are counted before they are shuffled, so a value that most rows
    share is one row.  The distinct values are range-partitioned and sorted
    within partitions; the rows that every partition stands for give its first
    global rank, so only the partitions holding a wanted rank are searched, each
    by its own task.  The driver receives partition counts and the wanted values
    only.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(column).cast("double")
    ranged = (df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
                .groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                .repartitionByRange(parts, "v").sortWithinPartitions("v")
                .withColumn("pid", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        counts = sorted((r["pid"], r["n"]) for r in ranged.groupBy("pid").agg(F.sum("n").alias("n")).collect())
        n = sum(c for _, c in counts)
        if n == 0:
            return [None for _ in probs]
        starts, acc = {}, 0
        for pid, c in counts:
            starts[pid] = acc
            acc += c
        wanted = set()
        for q in probs:
            h = (n - 1) * q
            lo = int(h)
            wanted.update({lo, min(lo + 1, n - 1)})
        where = {}
        for r in wanted:
            pid = max(p for p, s0 in starts.items() if s0 <= r)
            where.setdefault(pid, []).append(r - starts[pid])
        w = Window.partitionBy("pid").orderBy("v")
        # a value holds the ranks from begin up to end of its partition
        local = ranged.filter(F.col("pid").isin(list(where))).withColumn("end", F.sum("n").over(w))
        local = local.withColumn("begin", F.col("end") - F.col("n"))
        cond = F.lit(False)
        for pid, ks in where.items():
            for k in ks:
                cond = cond | ((F.col("pid") == pid) & (F.col("begin") <= k) & (F.col("end") > k))
        found = {starts[r["pid"]] + k: r["v"] for r in local.filter(cond).collect()
                 for k in where[r["pid"]] if r["begin"] <= k < r["end"]}
    finally:
        ranged.unpersist()
    out = []
    for q in probs:
        h = (n - 1) * q
        lo = int(h)
        hi = min(lo + 1, n - 1)
        out.append(found[lo] + (h - lo) * (found[hi] - found[lo]))
    return out


def describe_column(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles, max and zero share."""
    c = F.col(column).cast("double")
    q = exact_quantiles(df, column, DESCRIBE_QUANTILES)
    return df.agg(
        F.lit(name or column).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"),
        (F.count_if(c == 0) / F.count(c)).alias("zero_share"),
    ).select("column_name", "count", "mean", "std", "min",
             *[F.lit(v).cast("double").alias(a) for v, a in zip(q, ("q25", "q50", "q75"))],
             "max", "zero_share")

def feature_correlation(df: DataFrame, cols=CORRELATION_FEATURES) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair, long form.

    Rows are grouped by which of the columns are null (a handful of patterns),
    and each group keeps only plain sums of shifted values and their products,
    so the pass over the panel is one partially aggregated hash aggregate of
    sums.  Values are shifted by each column's mean first, which leaves the
    correlation unchanged and keeps the sums free of cancellation.  A pair then
    combines the groups where both columns are present.  Zero variance or fewer
    than two complete rows give null; the diagonal is exactly 1 otherwise.
    """
    cols = list(cols)
    k = len(cols)
    values = [F.col(c).cast("double") for c in cols]
    shift = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)])
    shifted = df.crossJoin(F.broadcast(shift)).select(
        *[(values[i] - F.coalesce(F.col(f"m{i}"), F.lit(0.0))).alias(f"x{i}") for i in range(k)])
    mask = sum((F.when(F.col(f"x{i}").isNotNull(), 1 << i).otherwise(0) for i in range(k)), F.lit(0))
    sums = [F.sum(F.coalesce(F.col(f"x{i}"), F.lit(0.0))).alias(f"s{i}") for i in range(k)]
    prods = [F.sum(F.coalesce(F.col(f"x{i}") * F.col(f"x{j}"), F.lit(0.0))).alias(f"p{i}_{j}")
             for i in range(k) for j in range(i, k)]
    groups = shifted.groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"), *sums, *prods)
    pairs = []
    for i in range(k):
        for j in range(k):
            a, b = min(i, j), max(i, j)
            pairs.append(F.struct(
                F.lit(i).alias("i"), F.lit(j).alias("j"),
                F.col(f"s{i}").alias("sx"), F.col(f"s{j}").alias("sy"),
                F.col(f"p{i}_{i}").alias("sxx"), F.col(f"p{j}_{j}").alias("syy"),
                F.col(f"p{a}_{b}").alias("sxy")))
    long = groups.select("mask", "n", F.inline(F.array(*pairs)))
    both = F.expr("(shiftright(mask, i) & 1) = 1 AND (shiftright(mask, j) & 1) = 1")
    totals = long.filter(both).groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"))
    n = F.col("n").cast("double")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (F.col("n") >= 2) & (vx > 0) & (vy > 0)
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(vx * vy))))
    names = F.array(*[F.lit(c) for c in cols])
    spark = df.sparkSession
    every = spark.range(k * k).select((F.col("id") / k).cast("int").alias("i"),
                                      (F.col("id") % k).cast("int").alias("j"))
    return (every.join(totals, ["i", "j"], "left")
                 .select(names[F.col("i")].alias("feature_a"), names[F.col("j")].alias("feature_b"),
                         F.when(ok, r).alias("corr")))


def dataset_overview(df: DataFrame, by: str | None = None, scopes=None) -> DataFrame:
    """Rows, distinct stations and time range overall and, with ``by``, per group.

    ``scopes`` lists groups that get a row even when empty.
    """
    # the rows are read once; what follows has a row for each station and group
    per = df.groupBy("station", *([by] if by else [])).agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime_hour").alias("first_hour"), F.max("datetime_hour").alias("last_hour"))

    def summary(scope_col):
        return per.groupBy(scope_col.alias("scope")).agg(
            F.sum("rows").alias("rows"), F.count_distinct("station").alias("stations"),
            F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"))

    out = summary(F.lit("all"))
    if by is not None:
        out = out.unionByName(summary(F.col(by)))
    if scopes:
        spark = df.sparkSession
        spine = spark.createDataFrame([(s,) for s in ["all", *scopes]], "scope string")
        out = spine.join(out, "scope", "left").select(
            "scope", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("stations", F.lit(0)).alias("stations"),
            "first_hour", "last_hour")
    return out


def ride_duplicate_ids(rides: DataFrame) -> DataFrame:
    """Ride ids on more than one line, and whether those lines agree apart from the file.

    The lines of an id agree when the least and the greatest struct of their
    other columns are equal; struct ordering treats two nulls as equal.
    """
    other = F.struct(*[F.col(c) for c in rides.columns if c not in ("ride_id", "source_file")])
    per = rides.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files"),
        F.min(other).alias("_lo"), F.max(other).alias("_hi"))
    return per.filter(F.col("lines") > 1).select(
        "ride_id", "lines", "files", (F.col("lines") - 1).alias("copies"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def approx_duration_quantiles(trips: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 1000) -> DataFrame:
    """Per start month and rider type: exact trip count and approximate quantiles.

    ``percentile_approx`` keeps a mergeable summary per group; its rank error
    is at most ``1 / accuracy`` of the group's rows (0.1% by default) and the
    values it returns are durations from the group.
    """
    q = F.percentile_approx("duration_mins", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    out = trips.groupBy(F.date_format("started_at", "yyyy-MM").alias("month"), "member_casual").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("month", "member_casual", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def imbalance_snapshot(flow: DataFrame, hour: int = 8) -> DataFrame:
    """Stations at one hour of day: net flow, magnitude, sink/source role and the
    largest magnitude at that hour."""
    at = flow.filter(F.col("hour") == hour)
    mag = F.abs(F.col("net_flow"))
    role = (F.when(F.col("net_flow") > 0, "sink").when(F.col("net_flow") < 0, "source")
             .otherwise("balanced"))
    top = at.agg(F.max(F.abs(F.col("net_flow")))).scalar()
    return at.select("station", "lat", "lng", "net_flow", mag.alias("magnitude"), role.alias("role"),
                     top.alias("max_magnitude"))

