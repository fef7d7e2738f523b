"""Jobs over the delivered ZIP archives of trip files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import common
from stationflow.sources.archives import zipped_trip_rows as read_zipped
from stationflow.sources.ingest import ingest_archives, read_ingested
from stationflow.sources.tables import read_ride_archives


def zipped_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every top-level CSV member, tagged with member and archive."""
    return read_zipped(read_ride_archives(spark, root))


def trip_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the pending archives into the trip table once each and return the table.

    The table and its ledger live below the work folder, in a folder of their
    own for each source folder, so a second run over the same source finds
    every archive loaded and adds nothing.
    """
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    base = common.out(spark, f"trip_archive_ingest/{source}")
    ingest_archives(read_ride_archives(spark, root), f"{base}/trips", f"{base}/ledger")
    return read_ingested(spark, f"{base}/trips")
