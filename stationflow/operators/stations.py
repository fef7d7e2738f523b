"""Station operators: service-station detection, removal, positions and ids.

Stations are keyed by their name exactly as typed; the operator ids are not a
reliable key.  The removal list and the coordinate table are at most one row
per distinct name.  Joins against them are left to adaptive execution, which
broadcasts a side only after measuring it under the broadcast threshold and
otherwise keeps a shuffle join, so no side is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Words that mark service, test and warehouse stations in a station name.  They
# match anywhere in the name, in any case.
GHOST_KEYWORDS = ("test", "workshop", "maintenance", "dot", "charging", "check", "hub", "warehouse")
LOW_ACTIVITY_THRESHOLD = 5

#: Station names that every executor can hold.
BROADCAST_NAMES = 200_000


def keyword_pattern(keywords=GHOST_KEYWORDS) -> str:
    return "(?i)(" + "|".join(keywords) + ")"


def station_names(trips: DataFrame, sides=("start", "end")) -> DataFrame:
    """Distinct non-null station names at the given trip ends."""
    cols = [F.col(f"{s}_station_name") for s in sides]
    names = trips.select(F.explode(F.array(*cols)).alias("station"))
    return names.filter(F.col("station").isNotNull()).distinct()


def ghost_stations(trips: DataFrame, keywords=GHOST_KEYWORDS, sides=("start", "end")) -> DataFrame:
    """Names containing a service keyword as a substring, ignoring case."""
    return station_names(trips, sides).filter(F.col("station").rlike(keyword_pattern(keywords)))


def departures(trips: DataFrame) -> DataFrame:
    """Departures per non-null start name, repeated lines counting each time."""
    return (trips.filter(F.col("start_station_name").isNotNull())
                 .groupBy(F.col("start_station_name").alias("station"))
                 .agg(F.count(F.lit(1)).alias("departures")))


def low_activity_stations(trips: DataFrame, threshold: int = LOW_ACTIVITY_THRESHOLD) -> DataFrame:
    """Start names with 1 to ``threshold - 1`` departures over the given trips."""
    return departures(trips).filter(F.col("departures") < threshold)


def stations_to_remove(trips: DataFrame, keywords=GHOST_KEYWORDS,
                       threshold: int = LOW_ACTIVITY_THRESHOLD) -> DataFrame:
    """Ghost and low-activity names with a flag for each reason.

    One pass: both trip ends are emitted with a departure flag and grouped by
    name, so each name's departures and its keyword test come from a single
    partially aggregated hash aggregate.
    """
    ends = F.array(F.struct(F.col("start_station_name").alias("station"), F.lit(1).alias("dep")),
                   F.struct(F.col("end_station_name").alias("station"), F.lit(0).alias("dep")))
    per_name = (trips.select(F.inline(ends)).filter(F.col("station").isNotNull())
                     .groupBy("station").agg(F.sum("dep").alias("departures")))
    ghost = F.col("station").rlike(keyword_pattern(keywords))
    low = F.col("departures").between(1, threshold - 1)
    return per_name.filter(ghost | low).select("station", ghost.alias("is_ghost"), low.alias("is_low_activity"))


def exclude_stations(trips: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop a trip when either end name equals a removed name.

    Anti joins keep a trip with a null start name, which matches nothing.  Trips
    are not shuffled as long as the names are few enough to broadcast.
    """
    names = removed.select("station").distinct().persist()
    if names.count() <= BROADCAST_NAMES:
        names = F.broadcast(names)
    kept = trips.join(names.withColumnRenamed("station", "start_station_name"),
                      "start_station_name", "left_anti")
    kept = kept.join(names.withColumnRenamed("station", "end_station_name"),
                     "end_station_name", "left_anti")
    return kept.select(*trips.columns)


def coordinate_observations(trips: DataFrame) -> DataFrame:
    """Every complete (name, lat, lng) triple at either trip end."""
    ends = F.array(
        F.struct(F.col("start_station_name").alias("station"), F.col("start_lat").alias("lat"),
                 F.col("start_lng").alias("lng")),
        F.struct(F.col("end_station_name").alias("station"), F.col("end_lat").alias("lat"),
                 F.col("end_lng").alias("lng")))
    return trips.select(F.inline(ends)).dropna(subset=["station", "lat", "lng"])


def station_coords(trips: DataFrame) -> DataFrame:
    """Mean position per station over all complete end observations."""
    return (coordinate_observations(trips).groupBy("station")
            .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                 F.count(F.lit(1)).alias("observations")))


def attach_coords(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Left join of station coordinates."""
    return df.join(coords.select("station", "lat", "lng"), "station", "left")


def encode_stations(stations: DataFrame) -> DataFrame:
    """Dense zero-based ``station_id`` by name in code-point order.

    The input is the distinct station list (one row per name, a few thousand at
    most), so the global ordering window runs over a bounded table.
    """
    w = Window.orderBy(F.col("station"))
    return (stations.select("station").distinct()
            .withColumn("station_id", (F.row_number().over(w) - 1).cast("int")))


def top_stations(trips: DataFrame, side: str = "start", k: int | None = 10) -> DataFrame:
    """Busiest start or end stations: ``rank``, ``station``, ``trip_count``.

    Ties go to the name in code-point order.  ``k=None`` gives the full ranking.
    """
    name = F.col(f"{side}_station_name")
    counts = (trips.filter(name.isNotNull()).groupBy(name.alias("station"))
                   .agg(F.count(F.lit(1)).alias("trip_count")))
    order = [F.col("trip_count").desc(), F.col("station")]
    if k is not None:
        counts = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "station", "trip_count")


def station_activity(grid: DataFrame) -> DataFrame:
    """Sum of absolute net demand per station, ranked from the most active."""
    act = grid.groupBy("station").agg(F.sum(F.abs(F.col("net_demand"))).cast("bigint").alias("activity"))
    w = Window.orderBy(F.col("activity").desc(), F.col("station"))
    return act.select("station", "activity", F.row_number().over(w).cast("int").alias("rank"))


def select_stations(activity: DataFrame, k: int = 30, positive: bool = True) -> DataFrame:
    """The ``k`` most active stations, optionally only those with activity above 0."""
    rows = activity.filter(F.col("activity") > 0) if positive else activity
    return rows.orderBy("rank").limit(k)
