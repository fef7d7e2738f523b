"""ZIP archives of monthly trip CSV files, read inside Spark tasks.

Spark has no ZIP reader, so archives are opened by a ``mapInArrow`` function:
each task receives a few archives (their bytes are a column of the archive
table), walks the members, and streams every CSV member through Arrow's CSV
reader in blocks, so memory per task is bounded by one block, not by an
archive.  Columns bind by the header name of each member, since members do not
agree on column order.  Numeric conversion of the coordinates happens
afterwards in Spark.
"""

from __future__ import annotations

import csv
import io
import zipfile

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.sources.tables import COORD_COLUMNS, TRIP_COLUMNS

NULL_TOKENS = ["", "NA", "NULL", "N/A"]
BLOCK_BYTES = 8 << 20
RAW_SCHEMA = pa.schema([(c, pa.string()) for c in TRIP_COLUMNS]
                       + [("source_file", pa.string()), ("archive_name", pa.string())])
RAW_DDL = ", ".join(f"{c} string" for c in TRIP_COLUMNS + ["source_file", "archive_name"])


def is_trip_member(name: str) -> bool:
    """A member at the archive's top level whose name ends in ``.csv``."""
    return "/" not in name and name.lower().endswith(".csv")


def _member_batches(handle, member: str, archive: str):
    """Arrow batches of one CSV member, columns bound by header name.

    A line with too few fields gets nulls for those it lacks, one with too many
    loses the surplus; an empty member has no rows.
    """
    uneven = []

    def keep(row):
        uneven.append(row.text)
        return "skip"

    options = dict(
        read_options=pacsv.ReadOptions(block_size=BLOCK_BYTES),
        parse_options=pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=keep),
        convert_options=pacsv.ConvertOptions(
            column_types={c: pa.string() for c in TRIP_COLUMNS}, null_values=NULL_TOKENS,
            strings_can_be_null=True, quoted_strings_can_be_null=True, auto_dict_encode=False))
    try:
        reader = pacsv.open_csv(handle, **options)
    except pa.ArrowInvalid as error:
        if "Empty CSV" in str(error):
            return
        raise
    header = reader.schema.names
    for batch in reader:
        n = batch.num_rows
        cols = []
        for c in TRIP_COLUMNS:
            if c in header:
                arr = batch.column(header.index(c))
                cols.append(arr if arr.type == pa.string() else arr.cast(pa.string()))
            else:
                cols.append(pa.nulls(n, pa.string()))
        cols.append(pa.array([member] * n, pa.string()))
        cols.append(pa.array([archive] * n, pa.string()))
        yield pa.RecordBatch.from_arrays(cols, schema=RAW_SCHEMA)
    if uneven:
        rows = [dict(zip(header, fields)) for fields in csv.reader(uneven)]
        value = lambda row, c: None if row.get(c) in (None, *NULL_TOKENS) else row[c]
        cols = [pa.array([value(row, c) for row in rows], pa.string()) for c in TRIP_COLUMNS]
        yield pa.RecordBatch.from_arrays([*cols, pa.array([member] * len(rows)), pa.array([archive] * len(rows))], schema=RAW_SCHEMA)


def _read_archives(batches):
    for batch in batches:
        names = batch.column("archive_name").to_pylist()
        contents = batch.column("content")
        for i, archive in enumerate(names):
            data = contents[i].as_py()
            with zipfile.ZipFile(io.BytesIO(data)) as zf:
                for member in [m for m in zf.namelist() if is_trip_member(m)]:
                    with zf.open(member) as handle:
                        yield from _member_batches(handle, member, archive)


def archive_rows_raw(archives: DataFrame) -> DataFrame:
    """Every data line of every CSV member as text, tagged with member and archive.

    Archives are spread by name over shuffle partitions first; adaptive
    execution then merges small partitions up to its advisory size, which bounds
    the archive bytes one task holds.
    """
    spread = archives.select("archive_name", "content").repartition("archive_name")
    return spread.mapInArrow(_read_archives, RAW_DDL)


def as_number(column: str) -> Column:
    """A text column as double; text that is no plain number becomes null."""
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return F.when(F.col(column).rlike(number), F.trim(F.col(column)).cast("double")).alias(column)


def typed_trip_rows(raw: DataFrame) -> DataFrame:
    """Coordinates as double (non-numeric text becomes null); other fields as text."""
    return raw.select(*[as_number(c) if c in COORD_COLUMNS else F.col(c) for c in TRIP_COLUMNS], "source_file", "archive_name")


def zipped_trip_rows(archives: DataFrame, require_any: bool = True) -> DataFrame:
    """Trip rows of every CSV member of every archive.

    With ``require_any``, archives holding no CSV member at all are an error;
    the check reads at most one row.
    """
    rows = typed_trip_rows(archive_rows_raw(archives))
    if require_any and not rows.select("archive_name").take(1):
        raise ValueError("no CSV member found in the archives")
    return rows
