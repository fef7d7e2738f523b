"""Stations whose names are delivered in several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationflow.operators.flows import FLOW_COLUMNS


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:
    """Lower case, composed characters, and single spaces between words only."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name.lower()).split()))


def station_spellings(trips: DataFrame) -> DataFrame:
    """``name, station, trip_ends`` for every name at either end of ``trips``.

    Names that differ only in case, white space or the way accented characters are
    composed are one station, called by the spelling that most trip ends carry (the
    least one of equals).  Accents and punctuation still tell stations apart.
    """
    ends = trips.select(F.explode(F.array("start_station_name", "end_station_name")).alias("name")).filter("name is not null")
    # names are compared once each, not once a trip
    names = ends.groupBy("name").agg(F.count("*").alias("trip_ends")).withColumn("plain", _plain("name"))
    usual = names.groupBy("plain").agg(F.min(F.struct(-F.col("trip_ends"), "name")).alias("usual")).select("plain", F.col("usual.name").alias("station"))
    return names.join(usual, "plain").select("name", "station", "trip_ends")


def merge_spellings(flows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Station-hour ``flows`` with the spellings of each station added up; unknown names stay as they are."""
    names = spellings.select(F.col("name").alias("station"), F.col("station").alias("merged"))
    merged = flows.join(names, "station", "left").groupBy(F.coalesce("merged", "station").alias("station"), "datetime_hour")
    return merged.agg(*[F.sum(c).alias(c) for c in FLOW_COLUMNS[2:]])
