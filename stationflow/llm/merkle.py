"""A Merkle manifest of a dataset: one digest that stands for all rows, and proofs for single rows.

Rows are the leaves of one hash tree a group.  A node is the SHA-256 of its two
children's digests, written as hexadecimal text one after the other; the last node
of a level may have one child only.  The groups' roots are the leaves of one more
tree, whose root is the digest of the dataset.

Trees are built by many tasks.  Each takes an aligned run of leaves and appends
every node to its log as soon as the node is complete, which is postorder.  The
roots of the runs are the leaves of the next tier of logs.  Where a node stands in
a log follows from the sizes of the subtrees before it, so a proof reads the
siblings on a leaf's way to the root by position and searches nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.tables import stored

_LOG = "tree long, segment long, n long, digests binary"
_PATH = "array<struct<left: string, right: string>>"
_STEP = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


class Manifest(NamedTuple):
    """``leaves``: the rows given, each with its ``tree`` and its ``index`` there.

    ``segments``: the lowest logs, each over up to ``2**bits`` leaves, with the path from
    there on.  ``root`` is None for an empty table.
    """

    leaves: DataFrame
    segments: DataFrame
    root: str | None
    bits: int


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its UTF-8 length, a colon and its value; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _parent(left: str, right: str) -> str:
    return hashlib.sha256((left + right).encode()).hexdigest()


def append_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes up to level ``height`` of the tree over ``leaves``, in the order in which they are complete."""
    log, waiting = [], []  # waiting: complete subtrees without their right sibling
    for count, node in enumerate(leaves, 1):
        log.append(node)
        while not count & 1:
            node = _parent(waiting.pop(), node)
            log.append(node)
            count >>= 1
        waiting.append(node)
    if waiting:
        node, lowest = waiting.pop(), _trailing_zeros(len(leaves))
        for level in range(lowest, height):
            left = waiting.pop() if level > lowest and len(leaves) >> level & 1 else ""
            node = _parent(left, node)
            log.append(node)
    return log


def _trailing_zeros(n: int) -> int:
    return (n & -n).bit_length() - 1


def positions(level: np.ndarray, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the nodes ``index`` of each ``level`` stand in the log of a tree with so many leaves.

    Before leaf k stand the complete subtrees that the binary digits of k name; one
    over 2**h leaves has 2**(h + 1) - 1 nodes, which adds up to 2k less the digits
    set.  A node follows its last leaf by as many places as its level.  Nodes that
    are not full come at the end, from the lowest up.
    """
    last = ((index + 1) << level) - 1
    full = 2 * last - np.bitwise_count(last) + level
    rest = 2 * leaves - leaves.bit_count() + level - _trailing_zeros(leaves) - 1
    return np.where(last < leaves, full, rest)


def _height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def _siblings(leaves: int, height: int, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf in ``index`` and each level: the sibling's position, -1 if there is none, and whether it is on the left."""
    level = np.arange(height)
    node = index[:, None] >> level
    other = node ^ 1
    found = positions(level, other, leaves)
    return np.where(other < -(-leaves >> level), found, -1), node & 1 == 1


def _paths(index: np.ndarray, segment: dict, bits: int) -> pa.Array:
    """The steps from each leaf of a segment, by its index there, to the root of the dataset."""
    inside = min(segment["n"] - (segment["segment"] << bits), 1 << bits)
    height = bits if segment["n"] > 1 << bits else _height(inside)
    raw, outer = segment["digests"].hex(), segment["outer"]
    digests = [raw[i : i + 64] for i in range(0, len(raw), 64)]
    known = pa.array([*digests, *(s["left"] or s["right"] for s in outer), ""], pa.string())
    place, left = _siblings(inside, height, index)
    steps = np.arange(len(outer)) + len(digests)
    place = np.hstack([np.where(place < 0, len(known) - 1, place), np.tile(steps, (len(index), 1))])
    left = np.hstack([left, np.tile(np.array([s["left"] != "" for s in outer], bool), (len(index), 1))])
    sides = [known.take(pa.array(np.where(side, place, len(known) - 1).ravel().astype(np.int64))) for side in (left, ~left)]
    offsets = np.arange(len(index) + 1) * place.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(sides, ["left", "right"]))


def _build(nodes: DataFrame, most: int, bits: int) -> list[DataFrame]:
    """The tiers of logs over ``nodes`` (tree, index, n, digest); ``most``: the leaves of the largest tree."""

    def build(key: tuple, run: pa.Table) -> pa.Table:
        run = run.sort_by("index")
        n = run["n"][0].as_py()
        log = append_log([d.hex() for d in run["digest"].to_pylist()], bits if n > 1 << bits else _height(len(run)))
        return pa.table({"tree": [key[0].as_py()], "segment": [key[1].as_py()], "n": [n], "digests": [bytes.fromhex("".join(log))]})

    tiers = []
    while True:
        nodes = nodes.withColumn("segment", F.shiftright("index", bits))
        tiers.append(stored(nodes.groupBy("tree", "segment").applyInArrow(build, _LOG), "merkle-log"))
        if most <= 1 << bits:
            return tiers
        most = -(-most >> bits)
        nodes = tiers[-1].filter(F.col("n") > 1 << bits).select(
            "tree", F.col("segment").alias("index"), (-F.shiftright(-F.col("n"), bits)).alias("n"), _last_digest().alias("digest"))


def _last_digest() -> Column:
    return F.substring("digests", -32, 32)


def _roots(tiers: list[DataFrame], bits: int) -> DataFrame:
    return reduce(DataFrame.unionAll, (t.filter(F.col("n") <= 1 << bits).select("tree", _last_digest().alias("digest")) for t in tiers))


def _all_paths(segments: DataFrame, bits: int) -> DataFrame:
    """The path of every leaf of ``segments``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["segment"] << bits
                index = np.arange(min(row["n"] - first, 1 << bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(index), row["tree"])), pa.array(first + index), _paths(index, row, bits)], ["tree", "index", "outer"])

    return segments.mapInArrow(expand, f"tree long, index long, outer {_PATH}")


def _with_outer(tiers: list[DataFrame], trees: DataFrame, bits: int) -> DataFrame:
    """The lowest logs, each with the path from its root on; ``trees`` holds the path of each tree's root."""
    above = None
    for tier in reversed(tiers):
        whole = tier.filter(F.col("n") <= 1 << bits).join(trees, "tree")
        if above is not None:
            part = tier.filter(F.col("n") > 1 << bits).join(above.withColumnRenamed("index", "segment"), ["tree", "segment"])
            whole = whole.unionByName(part)
        above = _all_paths(whole, bits)
    return whole


def _numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``number``, its place from 0 when ordered by these columns, nulls first."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # equal rows are told apart by where they were read, so that many of them don't meet in one task
    df = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in (*order, "_tie")]
    df = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("_tie")
    df = stored(df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), "merkle-order")
    counts = df.groupBy("_part").count()  # one row a partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return df.join(F.broadcast(offsets), "_part").withColumn("number", F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")


def build_manifest(rows: DataFrame, group: str, key: str, bits: int = 12) -> Manifest:
    """Hash trees over ``rows``, which hold their digests as hexadecimal text in ``leaf``.

    Each value of ``group``, null too, has its tree; its leaves ascend by ``key``,
    nulls first.  Rows with equal keys keep the order in which they are read.
    ``rows`` should hold little more than these columns: they are shuffled.  Columns
    named ``tree``, ``index``, ``segment`` or ``number`` are replaced.
    """
    rows = rows.drop("tree", "index", "segment", "number").withColumn("leaf", F.unhex("leaf"))
    placed = _numbered(rows, group, key)
    sizes = placed.groupBy(F.col(group).alias("_group")).agg(F.min("number").alias("_first"), F.count("*").alias("n"))
    sizes = stored(_numbered(sizes, "_group").withColumnRenamed("number", "tree"), "merkle-groups")
    groups = sizes.agg(F.count("*").alias("trees"), F.max("n").alias("most")).first()
    # the table of groups is broadcast only if Spark finds it small
    leaves = placed.join(sizes, placed[group].eqNullSafe(sizes["_group"])).withColumn("index", F.col("number") - F.col("_first"))
    leaves = leaves.withColumn("segment", F.shiftright("index", bits)).select(*rows.columns, "tree", "index", "segment", "n")
    if not groups["trees"]:
        return Manifest(leaves.drop("n"), leaves.select("tree", "segment"), None, bits)
    leaves = stored(leaves, "merkle-leaves")

    tiers = _build(leaves.select("tree", "index", "n", F.col("leaf").alias("digest")), groups["most"], bits)
    roots = _roots(tiers, bits)
    upper = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(groups["trees"]).cast("long").alias("n"), "digest")
    upper = _build(upper, groups["trees"], bits)
    nothing = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(_PATH).alias("outer"))
    trees = _all_paths(_with_outer(upper, nothing, bits), bits).select(F.col("index").alias("tree"), "outer")
    trees = stored(trees, "merkle-trees")
    root = _roots(upper, bits).first()["digest"]
    segments = _with_outer(tiers, trees, bits).join(roots.withColumnRenamed("digest", "subroot"), "tree")
    return Manifest(leaves.drop("n"), stored(segments, "merkle-segments"), bytes(root).hex(), bits)


def proofs(wanted: DataFrame, manifest: Manifest) -> DataFrame:
    """``wanted`` rows of ``manifest.leaves`` with ``subroot``, their group's root, and ``path``.

    ``path`` leads from the leaf to the root of the dataset.  Each step gives the
    digests that stand ``left`` and ``right`` of the node so far; both are empty where
    a node is alone.  :func:`folded` walks it.
    """
    bits = manifest.bits
    names = [c for c in wanted.columns if c not in ("subroot", "path")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema if f.name in names)

    def prove(asked: pa.Table, log: pa.Table) -> pa.Table:
        asked, segment = asked.select(names), log.to_pylist()
        if not len(asked) or not segment:
            return asked.slice(0, 0).append_column("subroot", pa.array([], pa.string())).append_column("path", pa.array([], _STEP))
        index = asked["index"].to_numpy() - (segment[0]["segment"] << bits)
        subroot = pa.array([segment[0]["subroot"].hex()] * len(asked), pa.string())
        return asked.append_column("subroot", subroot).append_column("path", _paths(index, segment[0], bits))

    if manifest.root is None:
        return wanted.select(*names, F.lit(None).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path"))
    by = ("tree", "segment")
    return wanted.groupBy(*by).cogroup(manifest.segments.groupBy(*by)).applyInArrow(prove, f"{schema}, subroot string, path {_PATH}")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf, as hexadecimal text, and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))
