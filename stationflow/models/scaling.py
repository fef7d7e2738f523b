"""Standardisation by training-period mean and population deviation.

The scaler is two numbers per column, computed in one aggregate pass and kept
on the driver as model parameters; rows are then scaled with literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(train: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """``{column: (mean, population sd)}`` over ``train``."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_pop(x).alias(f"{c}_sd")]
    row = train.agg(*aggs).first()
    return {c: (row[f"{c}_mean"], row[f"{c}_sd"]) for c in cols}


def scaled(col, mean: float, sd: float):
    """``(x − mean) / sd``, or ``x − mean`` when the deviation is 0."""
    centred = col.cast("double") - F.lit(mean)
    return centred if not sd else centred / F.lit(sd)


def transform(df: DataFrame, scaler: dict, cols) -> DataFrame:
    """Scale ``cols`` of ``df`` in place."""
    return df.withColumns({c: scaled(F.col(c), *scaler[c]) for c in cols})


def inverse(col, mean: float, sd: float):
    """Undo the scaling of a scaled value ``col``."""
    return col + F.lit(mean) if not sd else col * F.lit(sd) + F.lit(mean)
