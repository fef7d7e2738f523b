"""Regions: groups of stations that lie closer to the middle of their own group than to any other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_positions(positions: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Split different positions into ``k`` groups, none empty, until no position is nearer to another group's mean.

    Starting points are drawn far apart from each other.  Every move shortens the
    total distance, so the search ends.
    """
    k = min(k, len(positions))
    luck = np.random.default_rng(seed)
    starts = [int(luck.integers(len(positions)))]
    away = ((positions - positions[starts[0]]) ** 2).sum(axis=1)
    while len(starts) < k:
        starts.append(int(luck.choice(len(positions), p=away / away.sum())))
        away = np.minimum(away, ((positions - positions[starts[-1]]) ** 2).sum(axis=1))
    centres, group = positions[starts], None
    while True:
        distance = ((positions[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        every = np.arange(len(positions))
        if group is not None:  # stay where the gain is only rounding
            nearest = np.where(distance[every, nearest] < distance[every, group] - 1e-13, nearest, group)
        for empty in np.flatnonzero(np.bincount(nearest, minlength=k) == 0):
            alone = np.bincount(nearest, minlength=k)[nearest] == 1
            nearest[np.where(alone, -1, distance[every, nearest]).argmax()] = empty
        if group is not None and (nearest == group).all():
            return group
        group = nearest
        total = np.bincount(group, weights, k)
        centres = np.column_stack([np.bincount(group, weights * positions[:, i], k) / total for i in range(2)])


def station_regions(coords: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """Each station's ``region_id`` and the mean position of its region.

    Regions are numbered by the latitude, then the longitude of their middle.  With
    fewer than ``k`` different positions, each is a region.  One task groups all
    stations: there are a few thousand, however many trips they see.
    """

    def split(stations: pd.DataFrame) -> pd.DataFrame:
        stations = stations.sort_values(["lat", "lng", "station"], ignore_index=True)
        points, number, count = np.unique(stations[["lat", "lng"]].to_numpy(), axis=0, return_inverse=True, return_counts=True)
        stations["region"] = group_positions(points, count.astype(float), k, seed)[number.ravel()]
        middles = stations.groupby("region")[["lat", "lng"]].mean().sort_values(["lat", "lng"])
        middles.columns = ["centre_lat", "centre_lng"]
        middles["region_id"] = np.arange(len(middles))
        return stations.join(middles, on="region")[["station", "lat", "lng", "region_id", "centre_lat", "centre_lng"]]

    known = coords.select("station", "lat", "lng").dropna()
    return known.groupBy().applyInPandas(
        split, "station string, lat double, lng double, region_id int, centre_lat double, centre_lng double")


def regional_flow(grid: DataFrame, regions: DataFrame) -> DataFrame:
    """Net demand of each region and hour: the sum over its stations."""
    return (grid.join(regions.select("station", "region_id"), "station").groupBy("region_id", "datetime_hour")
            .agg(F.sum("net_demand").alias("net_demand")))
