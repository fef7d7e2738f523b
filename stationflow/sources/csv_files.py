"""Folders of plain trip CSV files, whose columns may stand in any order.

Spark binds CSV fields by position, so files are grouped by their header, each
group is read with the columns it names, and the groups are joined by column name.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources.archives import NULL_TOKENS, as_number
from stationflow.sources.tables import COORD_COLUMNS, TRIP_COLUMNS

#: The columns of a trip file that the library uses; station ids are no reliable keys.
LOADED_COLUMNS = [c for c in TRIP_COLUMNS if not c.endswith("_station_id")]

#: Fields are taken as written: a quote inside quotes is doubled and nothing else is special.
_AS_WRITTEN = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def concat_tables(*tables: DataFrame) -> DataFrame:
    """All rows of all tables, repeated ones too, by column name; columns that a table lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The CSV files in a folder and the folders below it; none is an error."""
    # only the listing is read, not the files
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]")
             .load(folder).select("path").collect())
    if not found:
        raise FileNotFoundError(f"no CSV file in {folder}")
    return sorted(row["path"] for row in found)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a file's first line; empty for an empty file."""
    first = spark.read.options(**_AS_WRITTEN).option("header", False).csv(path).limit(1).collect()
    return tuple((name or "").strip("﻿ \r") for name in first[0]) if first else ()


def read_trip_files(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """Every line of every CSV file as a trip: :data:`LOADED_COLUMNS` and ``source_file``, the file's name.

    Fields are bound by header name; a column that a file lacks is null in its rows,
    and other columns are left out.  A field that is empty, ``NA``, ``NULL`` or
    ``N/A`` is null, other text comes back as written, and coordinates are doubles.
    With ``line_breaks``, quoted fields may hold line breaks, and a file is read by
    one task; without, large files are read by many.
    """
    groups = defaultdict(list)
    files = csv_files(spark, folder)
    with ThreadPoolExecutor(16) as pool:  # each header is a small read of its own
        for path, header in zip(files, pool.map(lambda path: _header(spark, path), files)):
            groups[header].append(path)
    groups.pop((), None)
    tables = []
    for header, paths in groups.items():
        # position numbers keep unnamed and repeated columns apart; of repeated names the first counts
        names = [name if name in LOADED_COLUMNS and name not in header[:i] else f"_{i}" for i, name in enumerate(header)]
        rows = (spark.read.options(**_AS_WRITTEN).option("header", True).option("multiLine", line_breaks)
                .schema(", ".join(f"`{name}` string" for name in names)).csv(paths))
        # Spark gives the name as part of an address, where a plus sign is itself but url_decode takes it for a space
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        tables.append(rows.select(*[c for c in LOADED_COLUMNS if c in names], name.alias("source_file")))
    nothing = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*LOADED_COLUMNS, "source_file"]))
    text = lambda c: F.when(~F.col(c).isin(NULL_TOKENS), F.col(c)).alias(c)
    return concat_tables(nothing, *tables).select(
        *[as_number(c) if c in COORD_COLUMNS else text(c) for c in LOADED_COLUMNS], "source_file")
