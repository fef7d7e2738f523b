"""The station-hour panel stored as a table of its own, so that jobs read it instead of raw ride lines.

The table is partitioned by month and bucketed by station: reading a month touches
its files only, and work station by station needs no shuffle.  Every write makes a
new table in a new folder and then points to it, so the stored panel is always one
whole panel, and a job that still reads an earlier one is not disturbed.  Earlier
folders stay until whoever owns the storage removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.times import month_key

#: The fewest buckets, and the bytes of source files that one more bucket stands for.
BUCKETS, BUCKET_BYTES = 16, 16 << 20
#: While a panel is written, the lags of a station are taken in memory (ten years have fewer hours), and each task
#: keeps the files of many months open, so that no row is sorted by month.
_WRITING = {"spark.sql.windowExec.buffer.in.memory.threshold": "100000", "spark.sql.maxConcurrentOutputFileWriters": "240"}
_CURRENT = "name string, columns string, mark string, buckets int"


def source_mark(spark: SparkSession, *paths: str) -> str:
    """A text that changes when the files of the given tables do: their names, sizes and times."""
    # only the listing is read, not the files
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark")).first()
    return f"{mark['n']}-{mark['mark']}"


def buckets_for(spark: SparkSession, *paths: str) -> int:
    """Buckets for a panel made from the given tables: their number grows with the files, so that a bucket does not."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return max(BUCKETS, -(-(files.agg(F.sum("length")).first()[0] or 0) // BUCKET_BYTES))


def write_panel(panel: DataFrame, folder: str, mark: str, buckets: int = BUCKETS, in_order: bool = False) -> DataFrame:
    """Store ``panel`` with its ``month_key`` as the one below ``folder``, made from sources with this ``mark``.

    A panel that is already dealt by station over as many partitions as ``buckets`` is
    written where it is; any other is shuffled first.  Rows that do not come station by
    station in the order of their hours (``in_order``) are sorted.
    """
    spark = panel.sparkSession
    name = f"station_hour_panel_{uuid.uuid4().hex[:12]}"
    panel = panel.withColumn("month_key", month_key("datetime_hour"))
    before = {key: spark.conf.get(key) for key in _WRITING}
    try:
        for key, value in _WRITING.items():
            spark.conf.set(key, value)
        panel = panel.repartition(buckets, "station")
        (panel if in_order else panel.sortWithinPartitions("station", "datetime_hour")).write.partitionBy("month_key").bucketBy(
            buckets, "station").option("path", f"{folder}/{name}").saveAsTable(name)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in panel.schema)
    # from here on the new table is the stored one
    spark.createDataFrame([(name, columns, mark, buckets)], _CURRENT).coalesce(1).write.mode("overwrite").parquet(f"{folder}/current")
    return spark.table(name)


def read_panel(spark: SparkSession, folder: str, mark: str | None = None) -> DataFrame | None:
    """The panel stored below ``folder``; None if there is none, or none from sources with this ``mark``."""
    try:
        current = spark.read.schema(_CURRENT).parquet(f"{folder}/current").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if current is None or mark not in (None, current["mark"]):
        return None
    name = current["name"]
    if not spark.catalog.tableExists(name):  # written by another session
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({current['columns']}) USING parquet PARTITIONED BY (month_key) "
                  f"CLUSTERED BY (station) INTO {current['buckets'] or BUCKETS} BUCKETS LOCATION '{folder}/{name}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)
