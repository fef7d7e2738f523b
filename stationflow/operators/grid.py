"""Dense station x hour grids.

The hour spine is collapsed into a single row holding the hour list, read as a
scalar subquery (evaluated once), and exploded on every station row.  Each station's hours are therefore generated
inside the task that holds the station, after the station table (one row per
name) is hash-partitioned by station: the grid is never shuffled, and the
sparse flows are shuffled once by station to meet it.  That same partitioning
then serves the per-station lag windows, so the whole panel build costs one
exchange of the flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import month_start

def one_hour():
    return F.expr("INTERVAL 1 HOUR")


def hour_spine_months(flows: DataFrame, start=None, end=None) -> DataFrame:
    """One row holding every hour of each calendar month with at least one flow.

    Months without flow are skipped.  ``start`` and ``end`` (``yyyy-MM-dd``
    text or ``datetime``) optionally bound the hours, inclusive.
    """
    months = flows.select(month_start("datetime_hour").alias("m")).distinct()
    hours = months.select(F.sequence(
        F.col("m"), F.timestamp_add("HOUR", F.lit(-1), F.add_months(F.col("m"), 1).cast("timestamp_ntz")),
        one_hour()).alias("hours"))
    spine = hours.agg(F.flatten(F.array_sort(F.collect_list("hours"))).alias("hours"))
    return _bound(spine, start, end)


def hour_spine_range(flows: DataFrame, start=None, end=None) -> DataFrame:
    """One row holding every hour from the first to the last flow hour, inclusive."""
    spine = flows.agg(F.sequence(F.min("datetime_hour"), F.max("datetime_hour"), one_hour()).alias("hours"))
    return _bound(spine, start, end)


def _bound(spine: DataFrame, start, end) -> DataFrame:
    if start is None and end is None:
        return spine

    def inside(h):
        cond = F.lit(True)
        if start is not None:
            cond = cond & (h >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            cond = cond & (h <= F.lit(end).cast("timestamp_ntz"))
        return cond

    return spine.select(F.filter("hours", inside).alias("hours"))


def complete_grid(flows: DataFrame, stations: DataFrame, spine: DataFrame,
                  value_col: str = "net_demand", partitions: int | None = None) -> DataFrame:
    """Every station of ``stations`` times every hour of ``spine``.

    ``stations`` carries ``station`` and any per-station columns (``lat``,
    ``lng``).  The value comes from ``flows`` where present, else 0; flows of
    names outside ``stations`` are ignored.  The result is hash-partitioned by
    station.
    """
    stations = (stations.repartition(partitions, "station") if partitions
                else stations.repartition("station"))
    hours = spine.select("hours").scalar()
    grid = stations.select(*stations.columns, F.explode(hours).alias("datetime_hour"))
    values = flows.select("station", "datetime_hour", value_col)
    values = values.repartition(partitions, "station") if partitions else values.repartition("station")
    out = grid.join(values, ["station", "datetime_hour"], "left")
    return out.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0).cast("bigint")))


def series_grid(flows: DataFrame, stations: DataFrame, spine: DataFrame,
                value_col: str = "net_demand", partitions: int | None = None) -> DataFrame:
    """The rows of :func:`complete_grid` for a ``spine`` without gaps, each with its station's whole history.

    ``series`` holds the station's value in every hour of the spine and ``place`` the
    row's own position in it, so that earlier values are looked up and no hour has to
    be joined or sorted.  A series is as long as the spine, whatever the trip volume.
    Rows come station by station in the order of their hours.
    """
    hours = spine.select("hours").scalar()
    at = F.timestamp_diff("HOUR", F.get(hours, F.lit(0)), F.col("datetime_hour")).cast("int")
    values = flows.select("station", at.alias("at"), F.coalesce(value_col, F.lit(0).cast("bigint")).alias("value"))
    values = values.filter((F.col("at") >= 0) & (F.col("at") < F.size(hours)))
    values = values.repartition(partitions, "station") if partitions else values.repartition("station")
    values = values.groupBy("station").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("known"))

    def zeros(n):
        return F.array_repeat(F.lit(0).cast("bigint"), n.cast("int"))

    def after_gap(flow, i):
        before = F.coalesce(F.get("known", i - 1)["at"], F.lit(-1))
        return F.concat(zeros(flow["at"] - before - 1), F.array(flow["value"]))

    series = F.concat(F.flatten(F.transform("known", after_gap)), zeros(F.size(hours) - 1 - F.element_at("known", -1)["at"]))
    stations = (stations.repartition(partitions, "station") if partitions
                else stations.repartition("station"))
    whole = stations.join(values, "station", "left").select(
        *stations.columns, F.coalesce(series, zeros(F.size(hours))).alias("series")).sortWithinPartitions("station")
    rows = whole.select("*", F.posexplode(hours).alias("place", "datetime_hour"))
    return rows.withColumn(value_col, F.get("series", "place"))


def build_complete_grid(flows: DataFrame, coords: DataFrame, span: str = "months",
                        start=None, end=None, partitions: int | None = None, series: bool = False) -> DataFrame:
    """Densify flows over ``span``: ``months`` (whole months having a flow) or
    ``range`` (first to last flow hour).  Columns: station, datetime_hour,
    net_demand, lat, lng; with ``series``, which needs ``range``, also those of
    :func:`series_grid`."""
    if series and span != "range":
        raise ValueError("series needs the span 'range'")
    if span == "months":
        spine = hour_spine_months(flows, start, end)
    elif span == "range":
        spine = hour_spine_range(flows, start, end)
    else:
        raise ValueError("span must be 'months' or 'range'")
    build = series_grid if series else complete_grid
    grid = build(flows, coords.select("station", "lat", "lng"), spine, partitions=partitions)
    return grid.select("station", "datetime_hour", "net_demand", "lat", "lng", *(["series", "place"] if series else []))

