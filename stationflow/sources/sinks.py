"""Writers and readers for panels, reports, predictions and flow partitions.

Every writer overwrites its target, so a rerun replaces rather than appends.
A written table is read back and returned: later steps then start from the
stored files instead of recomputing the lineage, which also bounds the work a
lost executor forces Spark to redo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by=None, sort_within=None, keep_others: bool = False) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table.

    The whole table is replaced; with ``partition_by`` and ``keep_others``, only
    the partitions being written are.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        mode = "dynamic" if keep_others else "static"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Store a small report table under ``path``: Parquet for reuse and a
    ``fmt`` ('csv' or 'json') copy for people; returns the Parquet table.

    Reports are summaries (a handful to a few thousand rows), so the copy is
    written as a single file.
    """
    stored = write_table(df, f"{path}/table")
    copy = stored.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        copy.option("header", True).csv(f"{path}/{fmt}")
    elif fmt == "json":
        copy.json(f"{path}/{fmt}")
    else:
        raise ValueError("fmt must be 'csv' or 'json'")
    return stored


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header; doubles keep full precision
    and text keeps its leading and trailing spaces."""
    (df.write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with its declared schema."""
    return (spark.read.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))
