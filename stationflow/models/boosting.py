"""Boosted regression trees with exact learning rate and L2 penalty, grown over the cluster.

Feature values are replaced by the number of their bin, and each task keeps its
rows as a few arrays.  To grow a tree level by level, every task sums the residuals
of its rows by node and bin, Spark adds these sums up, and the best splits and the
values of the new leaves follow from them: rows never move, and what is added up
does not grow with the rows.  Of the two children of a node only the smaller one is
summed; the other has what is left of their parent's sums.  This imperative work on
cached arrays is what RDDs are for.

Trees are saved stage by stage.  A run that was stopped goes on from the last saved
stage and gives the same model, since bins, row blocks and random draws are fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.models.trees import path_exists
from stationflow.session import work_dir
from stationflow.sources.sinks import write_table

#: Values of a feature are told apart by up to so many bins, besides one for nulls.
_BINS = 64
_BLOCK_ROWS = 1 << 17
_TREE = "tree int, feature array<int>, bin array<int>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class Settings:
    """How trees are grown: ``rows`` and ``columns`` are the shares that each tree sees."""

    trees: int
    rate: float
    depth: int
    rows: float = 1.0
    columns: float = 1.0
    penalty: float = 1.0
    seed: int = 42


@dataclass
class Tree:
    """Nodes in heap order: the children of node i are 2i + 1 and 2i + 2; a leaf has no feature (-1).

    Rows in a bin up to ``bin`` go left.  ``value`` already holds the learning rate.
    """

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @staticmethod
    def empty(depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return Tree(np.full(n, -1, np.int32), np.zeros(n, np.int32), np.zeros(n), np.zeros(n))

    def ends(self, bins: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf, and which rows end in it; ``bins`` has one line a feature."""
        found = [(0, np.ones(bins.shape[1], bool))]
        while found:
            node, rows = found.pop()
            if self.feature[node] < 0:
                yield node, rows
            else:
                right = rows & (bins[self.feature[node]] > np.uint8(self.bin[node]))
                found += [(2 * node + 1, rows ^ right), (2 * node + 2, right)]

    def forecast(self, bins: np.ndarray) -> np.ndarray:
        """What the tree adds to the forecast of each row."""
        leaf = np.zeros(bins.shape[1], np.uint16)
        for node, rows in self.ends(bins):
            leaf += rows * np.uint16(node)
        return self.value[leaf]


@dataclass
class BoostedTrees:
    features: list[str]
    edges: list[np.ndarray]
    base: float
    trees: list[Tree] = field(default_factory=list)

    def binned(self, columns: list[np.ndarray]) -> np.ndarray:
        """The bin of every value: 0 for null, then one more than the edges below it."""
        return np.stack([np.where(np.isnan(x), 0, 1 + np.searchsorted(e, x)).astype(np.uint8) for x, e in zip(columns, self.edges)])

    def predict(self, df: DataFrame, name: str = "y_pred") -> DataFrame:
        """``df`` with the forecast of all trees."""
        model = df.sparkSession.sparkContext.broadcast(self)

        def score(*columns: pd.Series) -> pd.Series:
            bins = model.value.binned([c.to_numpy(np.float64) for c in columns])
            total = np.full(bins.shape[1], model.value.base)
            for tree in model.value.trees:
                total += tree.forecast(bins)
            return pd.Series(total)

        return df.withColumn(name, F.pandas_udf(score, "double")(*[F.col(c).cast("double") for c in self.features]))

    def learning_curve(self, df: DataFrame, label: str = "label") -> DataFrame:
        """The root mean squared error on ``df`` of the first 1, 2, ... trees, in one pass."""
        model = df.sparkSession.sparkContext.broadcast(self)

        def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            squares, n = np.zeros(len(model.value.trees)), 0
            for batch in batches:
                values = batch.to_numpy(np.float64).T
                bins, left = model.value.binned(list(values[:-1])), values[-1] - model.value.base
                n += len(batch)
                for i, tree in enumerate(model.value.trees):
                    left -= tree.forecast(bins)
                    squares[i] += left @ left
            yield pd.DataFrame({"round": np.arange(1, len(squares) + 1), "squares": squares, "n": n})

        columns = [F.col(c).cast("double") for c in (*self.features, label)]
        sums = df.select(*columns).mapInPandas(errors, "round int, squares double, n long").groupBy("round")
        return sums.agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))

    def importance(self, spark: SparkSession) -> DataFrame:
        """Per feature: how many nodes split on it, and by how much a split lowers the penalised squared error on average."""
        feature = np.concatenate([t.feature for t in self.trees])
        gain = np.concatenate([t.gain for t in self.trees])
        rows = [(name, int((feature == i).sum()), float(gain[feature == i].mean()) if (feature == i).any() else 0.0) for i, name in enumerate(self.features)]
        return spark.createDataFrame(rows, "feature string, splits long, gain double")


def bin_edges(df: DataFrame, features: list[str]) -> list[np.ndarray]:
    """For each feature, the values that part its different values into bins of about equal number.

    A value that most rows have, such as no demand, takes one bin and leaves the others to the rest.
    """

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [column.unique() for column in batch.columns]
            places = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.concat_arrays(found)], names=["place", "value"])

    values = df.select(*[F.col(c).cast("double") for c in features]).mapInArrow(different, "place int, value double")
    shares = [i / _BINS for i in range(1, _BINS)]
    cuts = values.dropna().distinct().groupBy("place").agg(F.percentile_approx("value", shares).alias("cuts"), F.max("value").alias("most")).collect()
    found = {row["place"]: np.unique([c for c in row["cuts"] if c < row["most"]]) for row in cuts}
    return [found.get(i, np.zeros(0)) for i in range(len(features))]


def _row_blocks(train: DataFrame, model: BoostedTrees, label: str) -> DataFrame:
    """The training rows as a few large arrays: bins and labels."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, number = [], TaskContext.get().partitionId() << 32

        def block() -> pd.DataFrame:
            values = np.concatenate(held).T
            return pd.DataFrame([(number, model.binned(list(values[:-1])).tobytes(), values[-1].tobytes())], columns=["number", "bins", "labels"])

        for batch in batches:
            held.append(batch.to_numpy(np.float64))
            if sum(map(len, held)) >= _BLOCK_ROWS:
                yield block()
                held, number = [], number + 1
        if held:
            yield block()

    return train.select(*[F.col(c).cast("double") for c in (*model.features, label)]).mapInPandas(pack, "number long, bins binary, labels binary")


def _sums(rdd: RDD) -> np.ndarray:
    """All arrays added up; with many partitions, executors add most of them."""
    return rdd.reduce(np.add) if rdd.getNumPartitions() <= 32 else rdd.treeReduce(np.add)


def _sibling(node: int) -> int:
    return node + 1 if node % 2 else node - 1


def _grow(data: RDD, number: int, settings: Settings, features: int) -> Tree:
    """One more tree for ``data``: (block number, bins, residuals)."""
    tree = Tree.empty(settings.depth)
    luck = np.random.default_rng((settings.seed, number))
    columns = np.sort(luck.permutation(features)[: max(1, round(settings.columns * features))])
    width = _BINS + 1
    sums, counted, nodes = {}, [0], [0]
    for level in range(settings.depth):

        def histogram(block: tuple, tree: Tree = tree, counted: list[int] = counted) -> np.ndarray:
            place, bins, residuals = block
            seen = np.random.default_rng((settings.seed, number, place)).random(len(residuals)) < settings.rows
            held = dict(tree.ends(bins))
            rows = [np.flatnonzero(held[node] & seen) for node in counted]
            first = np.repeat(np.arange(len(counted)) * width, [len(r) for r in rows])
            rows = np.concatenate(rows)
            left, out = residuals[rows], np.empty((2, len(columns), len(counted) * width))
            for i, column in enumerate(columns):
                cell = first + bins[column][rows]
                out[0, i] = np.bincount(cell, left, out.shape[2])
                out[1, i] = np.bincount(cell, minlength=out.shape[2])
            return out

        found = _sums(data.map(histogram)).reshape(2, len(columns), len(counted), width)
        parents, sums = sums, {node: found[:, :, i] for i, node in enumerate(counted)}
        if level:
            sums |= {_sibling(node): parents[(node - 1) // 2] - sums[node] for node in counted}
        below = np.stack([sums[node] for node in nodes], axis=2).cumsum(axis=3)
        total, count = below[:, 0, :, -1]
        score = lambda residuals, rows: residuals**2 / (rows + settings.penalty + 1e-300)
        rest = np.stack([total, count])[:, None, :, None] - below
        gain = score(*below) + score(*rest) - score(total, count)[None, :, None]
        gain = np.where((below[1] >= 1) & (rest[1] >= 1), gain, -1.0)
        best = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
        choice = best.argmax(axis=1)
        leaf = lambda residuals, rows: settings.rate * residuals / (rows + settings.penalty + 1e-300)
        if level == 0:
            tree.value[0] = leaf(total, count)[0]
        counted, later = [], []
        for i, node in enumerate(nodes):
            if best[i, choice[i]] <= 1e-9:
                continue
            column, cut = divmod(int(choice[i]), width)
            tree.feature[node], tree.bin[node], tree.gain[node] = columns[column], cut, best[i, choice[i]]
            tree.value[2 * node + 1] = leaf(*below[:, column, i, cut])
            tree.value[2 * node + 2] = leaf(*rest[:, column, i, cut])
            later += [2 * node + 1, 2 * node + 2]
            counted.append(later[-2] if below[1, column, i, cut] <= rest[1, column, i, cut] else later[-1])
        nodes = later
        if not nodes:
            break
    return tree


def _stage(path: str, number: int) -> str:
    return f"{path}/trees_{number:05d}"


def load_boosting(spark: SparkSession, path: str) -> BoostedTrees:
    """The model saved at ``path``, with the trees of all finished stages; a missing model is an error."""
    if not path_exists(spark, f"{path}/start/_SUCCESS"):
        raise FileNotFoundError(f"no saved model at {path}")
    start = spark.read.parquet(f"{path}/start").first()
    model = BoostedTrees(start["features"], [np.array(e) for e in start["edges"]], start["base"])
    while path_exists(spark, f"{_stage(path, len(model.trees))}/_SUCCESS"):
        for row in spark.read.parquet(_stage(path, len(model.trees))).orderBy("tree").collect():
            model.trees.append(Tree(np.array(row["feature"], np.int32), np.array(row["bin"], np.int32), np.array(row["value"]), np.array(row["gain"])))
    return model


def fit_boosting(train: DataFrame, features: list[str], path: str, settings: Settings, label: str = "label",
                 step: int = 25, stop_after: int | None = None) -> BoostedTrees:
    """Grow ``settings.trees`` trees, saving every ``step`` of them below ``path``.

    What is already saved there is kept and continued, so ``path`` must belong to one
    set of rows and settings.  Features may be null, labels not.  ``stop_after`` ends
    the run early, after so many stages.
    """
    spark = train.sparkSession
    if not path_exists(spark, f"{path}/start/_SUCCESS"):
        model = BoostedTrees(list(features), bin_edges(train, features), float(train.agg(F.avg(label)).first()[0]))
        write_table(_row_blocks(train, model, label), f"{path}/blocks")
        start = [(model.features, [e.tolist() for e in model.edges], model.base)]
        write_table(spark.createDataFrame(start, "features array<string>, edges array<array<double>>, base double"), f"{path}/start")
    model = load_boosting(spark, path)
    if len(model.trees) >= settings.trees:
        return model

    work_dir(spark)  # sets the folder for checkpoints where the cluster names none
    started = spark.sparkContext.broadcast(model)

    def unpack(row) -> tuple:
        labels = np.frombuffer(row["labels"], np.float64) - started.value.base
        bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels))
        for tree in started.value.trees:
            labels = labels - tree.forecast(bins)
        return row["number"], bins, labels

    blocks = spark.read.parquet(f"{path}/blocks")
    blocks = blocks.repartitionByRange(min(blocks.count(), spark.sparkContext.defaultParallelism), "number")
    data = blocks.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
    before, stages = None, 0
    while len(model.trees) < settings.trees and stages != stop_after:
        fresh = []
        for number in range(len(model.trees), min(len(model.trees) + step, settings.trees)):
            tree = _grow(data, number, settings, len(features))
            if before is not None:
                before.unpersist()  # the first sums of this tree have brought its successor into memory
            fresh.append(tree)
            before = data
            data = before.map(lambda b, tree=tree: (b[0], b[1], b[2] - tree.forecast(b[1]))).persist(StorageLevel.MEMORY_AND_DISK)
            if len(fresh) == step:
                data.checkpoint()  # or the steps behind each array would grow with every tree
        rows = [(len(model.trees) + i, t.feature.tolist(), t.bin.tolist(), t.value.tolist(), t.gain.tolist()) for i, t in enumerate(fresh)]
        write_table(spark.createDataFrame(rows, _TREE).coalesce(1), _stage(path, len(model.trees)))
        model.trees += fresh
        stages += 1
    before.unpersist()
    return model
