"""Training tables: feature panels in compact types, as models read them.

The stored table has no timestamp; it is rebuilt from date and hour.  Demand that
is not known yet is stored as null, and such rows are left out when loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.features import WEATHER_MEASURES
from stationflow.sources.sinks import write_table

#: The column types of the stored table, in its order.  Weather keeps its precision.
TRAINING_TYPES = {
    "station": "string", "date": "date", "hour": "tinyint", "is_weekend": "tinyint", "net_demand": "float",
    "lat": "float", "lng": "float", "hour_sin": "float", "hour_cos": "float", "day_of_week": "tinyint",
    "day_sin": "float", "day_cos": "float", "lag_1h": "float", "lag_2h": "float", "lag_3h": "float",
    "lag_24h": "float", "rolling_mean_3h": "float", **dict.fromkeys(WEATHER_MEASURES, "double"),
    "is_raining": "tinyint", "is_snowing": "tinyint",
}
_REQUIRED = ["station", "date", "net_demand"]


def _check_columns(found: list[str], wanted: list[str], where: str) -> None:
    missing = [c for c in wanted if c not in found]
    if missing:
        raise ValueError(f"{where} lacks the columns {missing}")


def narrow_types(df: DataFrame, types: dict[str, str] = TRAINING_TYPES) -> DataFrame:
    """The columns of ``types`` in its order, cast to its types; a missing column is an error."""
    _check_columns(df.columns, list(types), "the table")
    return df.select(*[F.col(c).cast(kind).alias(c) for c, kind in types.items()])


def rebuild_timestamp(df: DataFrame, date: str = "date", hour: str = "hour") -> DataFrame:
    """Add ``datetime_hour``: midnight of the date plus the hour, without a time zone."""
    return df.withColumn("datetime_hour", F.timestamp_add("HOUR", F.col(hour).cast("int"), F.col(date).cast("timestamp_ntz")))


def write_training_table(panel: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``panel`` in compact types."""
    return write_table(narrow_types(panel), path)


def read_training_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The rows that a model can learn from: station, date and demand are known.

    ``columns`` names those needed beside the keys and the demand; all by default.  A
    column that the table lacks is an error.  Texts are texts: a station named ``NA``
    or with an empty name is not missing.
    """
    stored = spark.read.parquet(path)
    wanted = [c for c in TRAINING_TYPES if columns is None or c in [*columns, *_REQUIRED, "hour"]]
    _check_columns(stored.columns, [*wanted, *(c for c in columns or () if c != "datetime_hour")], path)
    rows = rebuild_timestamp(stored.select(*wanted).dropna(subset=_REQUIRED))
    keys = ["station", "date", "hour", "datetime_hour"]
    return rows.select(*keys, *[c for c in wanted if c not in keys])
