"""Exact top-k search by inner product over a pivot-distance index.

One more component lifts all vectors to the same length, which turns the largest
inner products into the smallest distances.  The index files every vector under
its nearest pivot and sorts it by its distance to it; runs of that order form
blocks, the annuli.  A query first searches its own block.  The score of its
k-th best there is a radius, and by the triangle inequality no annulus outside
that radius around the query can improve the answer.  Only the others are
searched, block against block.

Vectors that are null or hold a null or non-finite component take no part;
shorter vectors count as padded with zeros.  Rows with equal ids are separate
candidates, but a query id is answered once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.tables import stored

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(column), dims))
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a component that gives all of them the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates in a block for each query; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**53
    scores = (queries @ vectors.T if exact else queries.astype(np.int64) @ vectors.astype(np.int64).T).astype(np.int64)
    own = query_ids[:, None] == ids
    rank = np.argsort(np.where(own, np.iinfo(np.int64).max, -scores), axis=1, kind="stable")[:, :k]
    row = np.arange(len(queries))[:, None]
    kept = ~own[row, rank]
    return pd.DataFrame({"query_id": np.broadcast_to(query_ids[:, None], rank.shape)[kept], "vec_id": ids[rank][kept], "score": scores[row, rank][kept]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = 32, block: int = 2048) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; a
    query is no candidate of its own.  Returns query_id, rank, vec_id and score.
    """
    whole = lambda df: df.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    vectors = whole(vectors).withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    bounds = vectors.agg(F.max("length").alias("length"), F.max(F.size("vector")).alias("dims")).first()
    spark = vectors.sparkSession
    if bounds["dims"] is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest, dims = bounds["length"], bounds["dims"]
    sample = vectors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()["vector"]
    centres = _lifted(_matrix(sample, dims), longest)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            away = _distances(_lifted(_matrix(rows["vector"], dims), longest), centres)
            near = away.argmin(axis=1)
            yield rows.assign(pivot=near.astype(np.int32), away=away[np.arange(len(rows)), near])[["vec_id", "vector", "pivot", "away"]]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, group in rows.groupby("pivot", sort=False):
                for i in range(0, len(group), block):
                    own = group.iloc[i : i + block]
                    yield pd.DataFrame([(int(own["pivot"].iloc[0]), own["away"].min(), own["away"].max(), own["vec_id"].to_numpy(np.int64).tobytes(),
                                         _matrix(own["vector"], dims).tobytes())], columns=["pivot", "inner", "outer", "ids", "data"])

    kinds = "vec_id long, vector array<double>, pivot int, away double"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    deal = lambda df: df.mapInPandas(keyed, kinds).repartitionByRange(parts, "pivot", "away", "vec_id").sortWithinPartitions("pivot", "away", "vec_id")
    index = deal(vectors.select("vec_id", "vector")).mapInPandas(blocks, "pivot int, inner double, outer double, ids binary, data binary")
    index = stored(index.withColumn("block", F.monotonically_increasing_id()), "vector-index")

    asked = whole(queries).dropDuplicates(["vec_id"])
    asked = deal(asked).mapInPandas(blocks, "pivot int, inner double, outer double, ids binary, data binary")
    asked = stored(asked.select(F.monotonically_increasing_id().alias("group"), "pivot", "inner", "outer",
                                F.col("ids").alias("query_ids"), F.col("data").alias("query_data")), "vector-queries")
    # the annulus nearest to each group of queries gives a first radius
    homes = asked.select("group", "pivot", ((F.col("inner") + F.col("outer")) / 2).alias("middle")).join(
        index.select("pivot", "block", "inner", "outer"), "pivot", "left").groupBy("group").agg(
        F.min_by("block", F.abs((F.col("inner") + F.col("outer")) / 2 - F.col("middle"))).alias("block"))

    def decode(row) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row.query_ids, np.int64)
        return ids, np.frombuffer(row.query_data).reshape(len(ids), dims)

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each group of queries and each pivot, the distances at which annuli matter."""
        for rows in batches:
            for row in rows.itertuples():
                ids, data = decode(row)
                radius = np.full(len(ids), np.inf)
                if row.ids is not None:
                    near = np.frombuffer(row.ids, np.int64)
                    found = _best(data, ids, np.frombuffer(row.data).reshape(len(near), dims), near, k)
                    kth = found.groupby("query_id")["score"].agg(["size", "min"])
                    kth = kth["min"].where(kth["size"] >= k).reindex(ids).to_numpy(np.float64, na_value=np.nan)
                    square = (data**2).sum(axis=1) + longest**2 - 2 * kth
                    radius = np.where(np.isnan(square), np.inf, np.sqrt(np.maximum(square, 0)))
                # queries are points without the added component
                away = _distances(np.column_stack((data, np.zeros(len(data)))), centres)
                slack = 1e-6 * (1 + longest)
                yield pd.DataFrame({"group": row.group, "pivot": np.arange(len(centres), dtype=np.int32),
                                    "low": (away - radius[:, None]).min(axis=0) - slack, "high": (away + radius[:, None]).max(axis=0) + slack})

    ranges = asked.join(homes, "group").join(index.select("block", "ids", "data"), "block", "left").select(
        "group", "query_ids", "query_data", "ids", "data").mapInPandas(reach, "group long, pivot int, low double, high double")
    pairs = stored(ranges.join(index.select("pivot", "block", "inner", "outer"), "pivot").filter(
        (F.col("outer") >= F.col("low")) & (F.col("inner") <= F.col("high"))).select("group", "block"), "vector-pairs")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                ids, data = decode(row)
                near = np.frombuffer(row.ids, np.int64)
                yield _best(data, ids, np.frombuffer(row.data).reshape(len(near), dims), near, k)

    found = pairs.join(index.select("block", "ids", "data"), "block").join(asked.select("group", "query_ids", "query_data"), "group").select(
        "query_ids", "query_data", "ids", "data").mapInPandas(search, _FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
