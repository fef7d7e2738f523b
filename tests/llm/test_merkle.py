import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import merkle


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    """All levels of a tree, built the plain way."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 13, 16, 21])
@pytest.mark.parametrize("extra", [0, 2])
def test_positions_address_the_log(n, extra):
    leaves = [_h(str(i)) for i in range(n)]
    levels = _levels(leaves)
    for _ in range(extra):  # a part of a larger tree goes on to its full height
        levels.append([_h(levels[-1][0])])
    log = merkle.append_log(leaves, len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[p] for p in merkle.positions(np.full(len(nodes), level), np.arange(len(nodes)), n)] == nodes


def _manifest_by_hand(rows):
    """Leaf and siblings, and the root, from plain lists."""
    trees = defaultdict(list)
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)):
        trees[group].append((key, leaf))
    built = {g: _levels([leaf for _, leaf in members]) for g, members in trees.items()}
    top = _levels([levels[-1][0] for levels in built.values()])

    def siblings(levels, i):
        for nodes in levels[:-1]:
            yield "".join(nodes[i ^ 1 : (i ^ 1) + 1])
            i >>= 1

    found = {}
    for place, (group, members) in enumerate(trees.items()):
        for i, (key, leaf) in enumerate(members):
            found[group, key] = (leaf, built[group][-1][0], [*siblings(built[group], i), *siblings(top, place)])
    return found, top[-1][0]


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_proofs_lead_to_the_root(spark, bits):
    luck = random.Random(bits)
    groups = [None, "", "a", "é", "Z", "hot", "hot", "hot"]
    rows = [(luck.choice(groups), key, _h(f"leaf {key}")) for key in [None, *range(-40, 60)]] + [("one", 1, _h("one"))]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumn("tree", F.lit("x")).repartition(3)
    wanted, root = _manifest_by_hand(rows)
    manifest = merkle.build_manifest(docs, "lang", "doc_id", bits)
    assert manifest.root == root
    leaf = F.lower(F.hex("leaf"))
    proved = merkle.proofs(manifest.leaves, manifest)
    got = proved.select("lang", "doc_id", leaf.alias("leaf"), "subroot", "path", merkle.folded(leaf, F.col("path")).alias("top")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, [s.left + s.right for s in r.path]) == wanted[r.lang, r.doc_id]
        assert r.top == root



def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", i) for i in range(9)], "doc_id long, text string, n_chars long")
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"), F.col("n_chars"))
    changed = merkle.leaf_digest(F.col("doc_id"), F.col("text"), F.col("n_chars") + 1)
    rows = docs.select(F.lit("en").alias("lang"), "doc_id", leaf.alias("leaf"), F.when(F.col("doc_id") == 4, changed).otherwise(leaf).alias("claimed"))
    manifest = merkle.build_manifest(rows, "lang", "doc_id")
    got = merkle.proofs(manifest.leaves, manifest).select("doc_id", (merkle.folded(F.col("claimed"), F.col("path")) == manifest.root).alias("ok"))
    assert dict(got.collect()) == {i: i != 4 for i in range(9)}


def test_leaf_digests_of_odd_fields(spark):
    row = spark.createDataFrame([(None, "", "é:1", 7)], "a string, b string, c string, d long")
    assert row.select(merkle.leaf_digest(*map(F.col, "abcd"))).first()[0] == _h("-" "0:" "4:é:1" "1:7")


def test_repeated_rows_and_an_empty_table(spark):
    rows = [("x", 1, _h("same"))] * 5
    manifest = merkle.build_manifest(spark.createDataFrame(rows, "lang string, doc_id long, leaf string"), "lang", "doc_id")
    assert manifest.root == _levels([_h("same")] * 5)[-1][0]
    assert merkle.proofs(manifest.leaves, manifest).count() == 5
    empty = merkle.build_manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string"), "lang", "doc_id")
    assert empty.root is None and merkle.proofs(empty.leaves, empty).count() == 0
