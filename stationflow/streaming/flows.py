"""Structured Streaming versions of the cleaning accounts and station-hour flows.

Ride lines arrive as files.  Neither job sets a watermark: no line is ever
discarded for being late, so a line that arrives months after its ride still
updates its hour.  Progress and aggregate state live in a checkpoint folder,
and every sink write is keyed by the micro-batch id, so a batch replayed after
a restart replaces what its first attempt wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import clean, flows
from stationflow.sources.tables import RIDES_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def ride_stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Ride lines as a stream from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(RIDES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query_writer, checkpoint: str, until_done: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def stream_cleaning_summary(lines: DataFrame, table_path: str, checkpoint: str, until_done: bool = True):
    """Keep ``(metric, value)`` cleaning counts current in ``table_path``.

    The running counts are one state row per drop reason; each micro-batch
    overwrites the whole five-row table, so replays are harmless.
    """
    labelled = clean.drop_reason(clean.with_parsed_times(lines))
    counts = labelled.groupBy(F.coalesce("drop_reason", F.lit("kept")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int):
        wide = batch.agg(F.sum("n").alias("raw_rows"), *[
            F.coalesce(F.sum(F.when(F.col("reason") == m, F.col("n"))), F.lit(0)).alias(m)
            for m in clean.SUMMARY_METRICS[1:]])
        clean.to_metric_rows(wide).coalesce(1).write.mode("overwrite").parquet(table_path)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, until_done)


def stream_station_hour_flow(lines: DataFrame, log_path: str, checkpoint: str, until_done: bool = True):
    """Keep station-hour outflow and inflow current in an update log.

    The state holds each station-hour's running totals.  Each micro-batch
    writes the totals it changed into its own ``batch_id`` partition of the
    log (a replay overwrites that partition), and :func:`read_station_hour_flow`
    takes every key's latest totals.
    """
    trips = clean.clean_trips(lines, require="end")
    legs = flows.legs(trips, "end")
    totals = legs.groupBy("station", "datetime_hour").agg(
        F.sum("o").cast("bigint").alias("outflow"), F.sum("i").cast("bigint").alias("inflow"))

    def publish(batch: DataFrame, batch_id: int):
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(log_path))

    return _run(totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint, until_done)


def read_station_hour_flow(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest totals per station and hour from the update log."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy("station", "datetime_hour").agg(
        F.max_by(F.struct("outflow", "inflow"), "batch_id").alias("t"))
    return latest.select("station", "datetime_hour", F.col("t.outflow").alias("outflow"),
                         F.col("t.inflow").alias("inflow"),
                         (F.col("t.inflow") - F.col("t.outflow")).alias("net_demand"))
