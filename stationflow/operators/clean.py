"""Trip cleaning: time parsing, duration bounds and dockless drops.

Each rule is a plain filter, so Catalyst pushes the null checks into the scan
and fuses the rest into one generated stage.  :func:`cleaning_summary`
classifies every line by its first failing rule in a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import duration_mins, parse_trip_time

MIN_DURATION_MINS = 1.0
MAX_DURATION_MINS = 1440.0

END_FIELDS = ["end_station_name", "end_lat", "end_lng"]
START_FIELDS = ["start_station_name", "start_lat", "start_lng"]

SUMMARY_METRICS = [
    "raw_rows", "drop_invalid_timestamp", "drop_duration_lt_1m",
    "drop_duration_gt_1440m", "drop_missing_end_station_or_coords",
]


def with_parsed_times(trips: DataFrame) -> DataFrame:
    """Replace the time texts by parsed ``TIMESTAMP_NTZ`` values (null if invalid).

    Filters on the parsed times stay above the ``inline``, so each text is parsed
    once and not again in every condition.
    """
    names = ("started_at", "ended_at")
    times = F.inline(F.array(F.struct(*[parse_trip_time(c).alias(c) for c in names])))
    return trips.select(*[c for c in trips.columns if c not in names], times).select(*trips.columns)


def parse_trip_times(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Keep lines whose start and end times are both valid.

    With ``strict`` an invalid line is an error instead; the check stops at the
    first invalid line it finds.
    """
    parsed = with_parsed_times(trips)
    valid = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    if strict:
        bad = parsed.filter(~valid).limit(1).collect()
        if bad:
            raise ValueError(f"invalid trip time on line {bad[0].asDict()}")
        return parsed
    return parsed.filter(valid)


def filter_duration(trips: DataFrame, lo: float = MIN_DURATION_MINS,
                    hi: float = MAX_DURATION_MINS) -> DataFrame:
    """Add fractional ``duration_mins`` and keep ``lo <= duration_mins <= hi``."""
    return (trips.withColumn("duration_mins", duration_mins("started_at", "ended_at"))
                 .filter(F.col("duration_mins").between(lo, hi)))


def drop_incomplete(trips: DataFrame, require: str = "end") -> DataFrame:
    """Drop dockless trips: ``end`` needs the end name and coordinates, ``both``
    also the start ones.  An empty name counts as present."""
    if require not in ("end", "both"):
        raise ValueError("require must be 'end' or 'both'")
    fields = END_FIELDS + (START_FIELDS if require == "both" else [])
    return trips.dropna(subset=fields)


def clean_trips(rides: DataFrame, require: str = "end") -> DataFrame:
    """Parsed, duration-bounded, docked trips: the cleaned trip table."""
    return drop_incomplete(filter_duration(parse_trip_times(rides)), require)


def drop_reason(parsed: DataFrame) -> DataFrame:
    """Label each parsed line with the first cleaning rule it fails (null if none)."""
    d = F.col("duration_mins")
    missing_end = F.col("end_station_name").isNull() | F.col("end_lat").isNull() | F.col("end_lng").isNull()
    reason = (F.when(F.col("started_at").isNull() | F.col("ended_at").isNull(), "drop_invalid_timestamp")
               .when(d < MIN_DURATION_MINS, "drop_duration_lt_1m")
               .when(d > MAX_DURATION_MINS, "drop_duration_gt_1440m")
               .when(missing_end, "drop_missing_end_station_or_coords"))
    return (parsed.withColumn("duration_mins", duration_mins("started_at", "ended_at"))
                  .withColumn("drop_reason", reason))


def rejected_lines(rides: DataFrame) -> DataFrame:
    """Lines that fail cleaning, all columns as delivered, with the ``reason``."""
    delivered = rides.withColumns({"_start": F.col("started_at"), "_end": F.col("ended_at")})
    failed = drop_reason(with_parsed_times(delivered)).filter(F.col("drop_reason").isNotNull())
    return failed.withColumns({"started_at": F.col("_start"), "ended_at": F.col("_end")}).select(
        *rides.columns, F.col("drop_reason").alias("reason"))


def latest_deliveries(trips: DataFrame) -> DataFrame:
    """One line per ``ride_id``: that of the greatest ``source_file``, the latest delivery.

    The greatest struct is kept, which is combined before the shuffle; copies
    of a line are equal, so it does not matter which of them stays.
    """
    rest = [c for c in trips.columns if c not in ("ride_id", "source_file")]
    latest = trips.groupBy("ride_id").agg(F.max(F.struct("source_file", *rest)).alias("line"))
    return latest.select("ride_id", "line.*").select(*trips.columns)


def summary_counts(labelled: DataFrame) -> DataFrame:
    """One row of the five counters over lines labelled by :func:`drop_reason`."""
    r = F.col("drop_reason")
    return labelled.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(r == m).alias(m) for m in SUMMARY_METRICS[1:]])


def to_metric_rows(counts: DataFrame) -> DataFrame:
    """Turn one row of counters into ``(metric, value)`` rows."""
    return counts.unpivot([], SUMMARY_METRICS, "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value"))


def cleaning_summary(rides: DataFrame) -> DataFrame:
    """``(metric, value)``: all lines and the lines dropped by each rule, in order.

    A line counts under its first failing rule only, so ``raw_rows`` minus the
    four drops equals the cleaned trip count.
    """
    return to_metric_rows(summary_counts(drop_reason(with_parsed_times(rides))))
