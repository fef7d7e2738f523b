"""Exactly-once loading of delivered trip archives into a partitioned trip table.

Archives are taken in order of ``delivered_at``, a few per commit, or a quarter of
them where many are pending: each commit lists the whole table, so their number
must not grow with the archives.  Each commit
writes the rows of its archives with dynamic partition overwrite, partitioned
by delivery month and archive name, so an archive's rows land all together or
not at all, and loading an archive again replaces its partition instead of
adding a copy.  Only after the data commit succeeds are the archives appended
to a ledger; a run stopped between the two reloads those archives on restart
and overwrites the same partitions, so no row is doubled or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stationflow.sources.archives import zipped_trip_rows
from stationflow.sources.tables import TRIP_COLUMNS

#: A load makes at most so many commits, unless told how many archives each takes.
COMMITS = 4
LEDGER_SCHEMA = "archive_name string, delivered_at timestamp_ntz, archive_month string, rows long"


def _has_table(spark, path: str) -> bool:
    """Whether a committed Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def loaded_archives(spark, ledger_path: str) -> DataFrame:
    """Archives already committed to the trip table."""
    if _has_table(spark, ledger_path):
        return spark.read.parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def pending_archives(archives: DataFrame, ledger: DataFrame) -> list:
    """Names and delivery times of archives not yet loaded, in delivery order.

    Only the archive list travels to the driver, never archive bytes.
    """
    todo = (archives.select("archive_name", "delivered_at")
                    .join(ledger.select("archive_name"), "archive_name", "left_anti")
                    .orderBy("delivered_at", "archive_name"))
    return todo.collect()


def ingest_archives(archives: DataFrame, table_path: str, ledger_path: str,
                    per_commit: int | None = None, max_archives: int | None = None) -> int:
    """Load every pending archive once; returns how many archives were loaded.

    ``max_archives`` stops after that many archives, as a stopped run would.
    """
    spark = archives.sparkSession
    pending = pending_archives(archives, loaded_archives(spark, ledger_path))
    if max_archives is not None:
        pending = pending[:max_archives]
    per_commit = per_commit or max(8, -(-len(pending) // COMMITS))
    done = 0
    for start in range(0, len(pending), per_commit):
        names = [r["archive_name"] for r in pending[start:start + per_commit]]
        chosen = archives.filter(F.col("archive_name").isin(names))
        month = F.date_format(F.col("delivered_at"), "yyyyMM")
        months = chosen.select("archive_name", month.alias("archive_month"), "delivered_at")
        rows = zipped_trip_rows(chosen, require_any=False).join(
            F.broadcast(months.select("archive_name", "archive_month")), "archive_name")
        (rows.select(*TRIP_COLUMNS, "source_file", "archive_name", "archive_month")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("archive_month", "archive_name").parquet(table_path))
        counts = spark.read.parquet(table_path).filter(F.col("archive_name").isin(names)) \
            .groupBy("archive_name").agg(F.count(F.lit(1)).alias("rows"))
        ledger_rows = (months.join(counts, "archive_name", "left")
                             .select("archive_name", "delivered_at", "archive_month",
                                     F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
        ledger_rows.write.mode("append").parquet(ledger_path)
        done += len(names)
    return done


def read_ingested(spark, table_path: str) -> DataFrame:
    """The trip table with the 13 trip columns, ``source_file`` and ``archive_name``."""
    if not _has_table(spark, table_path):
        raise ValueError(f"no trip table at {table_path}")
    return spark.read.parquet(table_path).select(*TRIP_COLUMNS, "source_file", "archive_name")
