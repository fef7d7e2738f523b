"""Tables that a job writes for its own next steps, below the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationflow.session import fresh_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps do not compute it again.

    The files lie in shared storage: a lost executor takes nothing with it.  With
    ``free_shuffles``, what was shuffled for the table is deleted once it is written.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
