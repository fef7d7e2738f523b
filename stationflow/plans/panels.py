"""The three feature-panel builds, as compositions of the operators.

``hourly``: both trip ends required, no station removed, arrivals keyed by the
start hour, every hour from the first to the last flow hour, each station's
first 24 rows dropped.  ``enriched``: end required, service and pop-up stations
removed first, arrivals at their end hour, whole months having a flow, history
before the first row taken as 0, same-hour weather.  ``profile``: the first
exploratory build, whose hour-of-day totals are copied onto every date; it
leaks its target and exists as the negative control of the leakage gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import add_calendar, add_cyclical
from stationflow.operators import clean, features, flows, grid, stations

HOURLY_COLUMNS = [
    "station", "date", "hour", "datetime_hour", "is_weekend", "net_demand", "lat", "lng",
    "hour_sin", "hour_cos", "day_of_week", "day_sin", "day_cos",
    "lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h",
]
ENRICHED_COLUMNS = HOURLY_COLUMNS + features.WEATHER_MEASURES + ["is_raining", "is_snowing"]
PROFILE_COLUMNS = [c for c in HOURLY_COLUMNS if c not in ("datetime_hour", "is_weekend")]
LAG_COLUMNS = ["lag_1h", "lag_2h", "lag_3h", "lag_24h", "rolling_mean_3h"]


def _typed(panel: DataFrame, columns) -> DataFrame:
    casts = {"hour": "int", "is_weekend": "int", "day_of_week": "int", "net_demand": "double",
             "is_raining": "int", "is_snowing": "int", **{c: "double" for c in LAG_COLUMNS}}
    return panel.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in columns])


# --- trips of each build -------------------------------------------------

def hourly_trips(rides: DataFrame) -> DataFrame:
    """Valid times, 1 to 1440 minutes, both names and all four coordinates."""
    return clean.clean_trips(rides, require="both")


def enriched_trips(rides: DataFrame) -> DataFrame:
    """Clean trips without those touching a ghost or low-activity station."""
    cleaned = clean.clean_trips(rides, require="end")
    return stations.exclude_stations(cleaned, stations.stations_to_remove(cleaned))


# --- grids ---------------------------------------------------------------

def range_grid(trips: DataFrame, partitions: int | None = None, series: bool = False) -> DataFrame:
    """Start-hour flows densified from the first to the last flow hour."""
    f = flows.net_flow(trips, arrival="start")
    return grid.build_complete_grid(f, stations.station_coords(trips), span="range", partitions=partitions, series=series)


def months_grid(trips: DataFrame, start=None, end=None) -> DataFrame:
    """End-hour flows densified over every month having a flow."""
    f = flows.net_flow(trips, arrival="end")
    return grid.build_complete_grid(f, stations.station_coords(trips), span="months", start=start, end=end)


# --- panels --------------------------------------------------------------

def with_calendar(panel: DataFrame) -> DataFrame:
    return add_cyclical(add_calendar(panel))


def hourly_panel(trips: DataFrame, partitions: int | None = None, series: bool = False) -> DataFrame:
    """The 18-column hourly panel from ``hourly`` trips, dealt by station over ``partitions``.

    Its rows come station by station in the order of their hours.  With ``series`` each
    station's history is held as one array instead of being joined, sorted and
    windowed hour by hour; the rows are the same.
    """
    out = features.apply_warmup(range_grid(trips, partitions, series), "drop")
    return _typed(with_calendar(out), HOURLY_COLUMNS)


def enriched_from_grid(grid_rows: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Zero-history lags, calendar and weather on a month grid."""
    out = with_calendar(features.add_zero_history_features(grid_rows))
    if weather is None:
        out = features.add_weather_flags(out.select(
            "*", *[F.lit(None).cast("double").alias(m) for m in features.WEATHER_MEASURES]))
    else:
        out = features.attach_weather(out, weather)
    return _typed(out, ENRICHED_COLUMNS)


def enriched_panel(trips: DataFrame, weather: DataFrame | None) -> DataFrame:
    """The 30-column enriched panel from ``enriched`` trips and parsed weather."""
    return enriched_from_grid(months_grid(trips), weather)


def extend_panel(history: DataFrame, new_grid: DataFrame, weather: DataFrame | None,
                 carry: int = 24) -> DataFrame:
    """Rows of a new period built from the previous ``carry`` rows per station.

    ``history`` is the stored panel of the earlier months and ``new_grid`` the
    new period's grid rows (station, datetime_hour, net_demand, lat, lng).
    Only each station's last ``carry`` earlier rows are read back, so the cost
    does not grow with the stored history; a station without history starts
    from zeros, exactly as a full rebuild does.
    """
    w = Window.partitionBy("station").orderBy(F.col("datetime_hour").desc())
    tail = (history.select("station", "datetime_hour", F.col("net_demand").cast("bigint").alias("net_demand"))
                   .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= carry).drop("_rn")
                   .withColumn("_new", F.lit(False)))
    fresh = new_grid.select("station", "datetime_hour", "net_demand").withColumn("_new", F.lit(True))
    both = features.add_zero_history_features(tail.unionByName(fresh))
    new_rows = both.filter("_new").drop("_new", "net_demand")
    joined = new_grid.join(new_rows, ["station", "datetime_hour"], "inner")
    out = with_calendar(joined)
    if weather is None:
        out = features.add_weather_flags(out.select(
            "*", *[F.lit(None).cast("double").alias(m) for m in features.WEATHER_MEASURES]))
    else:
        out = features.attach_weather(out, weather)
    return _typed(out, ENRICHED_COLUMNS)


def profile_removed_starts(cleaned: DataFrame) -> DataFrame:
    """Start names with a service keyword or fewer than 5 departures."""
    ghosts = stations.ghost_stations(cleaned, sides=("start",))
    low = stations.low_activity_stations(cleaned, 5).select("station")
    return ghosts.unionByName(low).distinct()


def profile_panel(rides: DataFrame) -> DataFrame:
    """The leaky exploration panel: hour-of-day totals repeated on every date.

    Flows and coordinates use all clean trips; the station removal only decides
    which dates exist.  The (station, hour of day) flow table has at most 24
    rows per station and the date spine one entry per calendar day.
    """
    cleaned = clean.clean_trips(rides, require="end")
    hod = flows.hour_of_day_flow(cleaned)
    coords = stations.station_coords(cleaned).select("station", "lat", "lng")
    kept = stations.exclude_stations(cleaned, profile_removed_starts(cleaned))
    days = kept.select(F.to_date("started_at").alias("d")).distinct()
    spine = days.agg(F.flatten(F.array_sort(F.collect_list(F.sequence(
        F.col("d").cast("timestamp_ntz"),
        F.timestamp_add("HOUR", F.lit(23), F.col("d").cast("timestamp_ntz")),
        grid.one_hour())))).alias("hours"))
    names = hod.select("station").distinct().join(coords, "station", "left").repartition("station")
    rows = names.select("*", F.explode(spine.select("hours").scalar()).alias("datetime_hour"))
    rows = rows.withColumn("hour", F.hour("datetime_hour"))
    rows = rows.join(hod.select("station", "hour", F.col("net_flow").alias("net_demand")),
                     ["station", "hour"], "left")
    rows = rows.withColumn("net_demand", F.coalesce("net_demand", F.lit(0).cast("bigint")))
    out = features.add_rolling_mean(features.add_lags(rows))
    out = with_calendar(out).dropna()
    return _typed(out, PROFILE_COLUMNS)

