"""Hourly weather export lines to one typed row per hour.

Each export file has three preamble lines, a header on line 4 and one line per
hour.  The header spells units into the names and the files order columns
differently, so every file's header is mapped to positions first (one small
row per file) and the data lines then pick their fields by those positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.times import parse_weather_time

HEADER_LINE = 4

# Header names (the text before " (", which carries the unit) and the column
# each becomes.
HEADER_NAMES = {
    "time": "datetime_hour",
    "temperature_2m": "temp_2m",
    "relative_humidity_2m": "rh_2m",
    "rain": "rain_mm",
    "snowfall": "snow_cm",
    "wind_speed_10m": "wind_kmh",
    "precipitation": "precip_mm",
    "cloud_cover": "cloud_cover",
    "cloud_cover_low": "cloud_low",
    "cloud_cover_mid": "cloud_mid",
    "cloud_cover_high": "cloud_high",
}
MEASURES = [c for c in HEADER_NAMES.values() if c != "datetime_hour"]
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file, the 1-based field position of each known column."""
    header = lines.filter(F.col("line_no") == HEADER_LINE)
    fields = header.select("file_name", F.posexplode(F.split("line", ",")).alias("pos", "field"))
    base = F.trim(F.split(F.col("field"), r" \(").getItem(0))
    mapping = F.create_map(*[x for k, v in HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    named = fields.select("file_name", (F.col("pos") + 1).alias("pos"), mapping[base].alias("column"))
    named = named.filter(F.col("column").isNotNull())
    return named.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("column", "pos"))).alias("positions"))


def _measure(fields, positions, name):
    pos = positions[F.lit(name)]
    text = F.when(pos.isNotNull() & (pos <= F.size(fields)), F.element_at(fields, pos))
    return F.when(F.trim(text).rlike(NUMBER_PATTERN), F.trim(text).cast("double")).alias(name)


def weather_hours(lines: DataFrame) -> DataFrame:
    """One row per data line whose time is a real ``yyyy-MM-ddTHH:mm``.

    An empty or non-numeric measure is null; a repeated hour yields repeated
    rows (see :func:`stationflow.operators.features.duplicate_hours`).  The
    header table has one row per export file and is broadcast.
    """
    positions = header_positions(lines)
    data = lines.filter(F.col("line_no") > HEADER_LINE).join(F.broadcast(positions), "file_name")
    fields = F.split(F.col("line"), ",")
    pos = F.col("positions")
    parsed = data.select(
        parse_weather_time(F.try_element_at(fields, pos[F.lit("datetime_hour")])).alias("datetime_hour"),
        *[_measure(fields, pos, m) for m in MEASURES])
    return parsed.filter(F.col("datetime_hour").isNotNull())
