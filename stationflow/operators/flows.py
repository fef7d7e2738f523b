"""Station-hour flows: departures, arrivals and net demand.

Both trip ends are emitted from one scan with ``inline`` and summed in one hash
aggregate.  The aggregate combines map-side first, so a station that starts a
third of all rides reaches the shuffle as one partial row per task and hour,
never as its raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import hour_floor, month_key

FLOW_COLUMNS = ["station", "datetime_hour", "outflow", "inflow", "net_demand"]


def _legs(trips: DataFrame, arrival: str, key) -> DataFrame:
    """One row per trip end: station, key, departure flag, arrival flag."""
    if arrival not in ("start", "end"):
        raise ValueError("arrival must be 'start' or 'end'")
    dep_key = key("started_at")
    arr_key = key("started_at" if arrival == "start" else "ended_at")
    legs = F.array(
        F.struct(F.col("start_station_name").alias("station"), dep_key.alias("k"),
                 F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("end_station_name").alias("station"), arr_key.alias("k"),
                 F.lit(0).alias("o"), F.lit(1).alias("i")))
    return trips.select(F.inline(legs)).filter(F.col("station").isNotNull())


def _net(legs: DataFrame, key_name: str, net_name: str = "net_demand") -> DataFrame:
    return (legs.groupBy("station", F.col("k").alias(key_name))
                .agg(F.sum("o").cast("bigint").alias("outflow"), F.sum("i").cast("bigint").alias("inflow"))
                .withColumn(net_name, F.col("inflow") - F.col("outflow")))


def legs(trips: DataFrame, arrival: str = "end") -> DataFrame:
    """One row per trip end with ``station``, ``datetime_hour`` and 0/1 ``o`` and ``i``."""
    return _legs(trips, arrival, hour_floor).withColumnRenamed("k", "datetime_hour")


def net_flow(trips: DataFrame, arrival: str = "end") -> DataFrame:
    """Sparse ``(station, datetime_hour) -> outflow, inflow, net_demand``.

    Departures count at the start hour.  Arrivals count at the end hour, or at
    the start hour with ``arrival='start'``.  A trip with a null start name adds
    an arrival and no departure.  The same rows as a full outer join of the two
    sides with the missing side 0.
    """
    return _net(_legs(trips, arrival, hour_floor), "datetime_hour").select(*FLOW_COLUMNS)


def station_hour_counts(trips: DataFrame) -> DataFrame:
    """``(side, station, datetime_hour, trips)`` for departures and arrivals."""
    legs = _legs(trips, "end", hour_floor)
    return (legs.withColumn("side", F.when(F.col("o") == 1, "departure").otherwise("arrival"))
                .groupBy("side", "station", F.col("k").alias("datetime_hour"))
                .agg(F.count(F.lit(1)).alias("trips")))


def hour_of_day_flow(trips: DataFrame) -> DataFrame:
    """Outflow, inflow and net flow per station and start hour of day, over all dates."""
    legs = _legs(trips, "start", lambda c: F.hour(F.col(c)))
    return _net(legs, "hour", "net_flow").select("station", "hour", "outflow", "inflow", "net_flow")


def monthly_flow_counts(flows: DataFrame) -> DataFrame:
    """Sparse flow rows per ``yyyyMM`` of the flow hour."""
    return (flows.groupBy(month_key("datetime_hour").alias("month_key"))
                 .agg(F.count(F.lit(1)).alias("rows")))


def write_monthly_flows(flows: DataFrame, path: str) -> None:
    """One flow partition per ``month_key``, rows sorted by station and hour.

    The whole table is replaced, so a rerun leaves neither a second copy nor
    months that the new flows no longer have.
    """
    (flows.withColumn("month_key", month_key("datetime_hour"))
          .repartition("month_key")
          .sortWithinPartitions("station", "datetime_hour")
          .write.mode("overwrite").option("partitionOverwriteMode", "static")
          .partitionBy("month_key").parquet(path))
