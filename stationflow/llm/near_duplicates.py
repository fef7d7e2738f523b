"""Near-duplicate documents by order MinHash.

Documents are sequences of five-word shingles.  For each of several hash
functions, a sketch takes the two smallest shingles, equal ones told apart by
their occurrence, and keeps them in text order; two documents agree on it about
as often as their shingles match in the same order.  Documents that agree on two
sketches of a band are candidates, and a banded alignment of their shingles
decides: the matched share of all shingles must reach the threshold.

Texts with the same words are one node from the start.  In a band's bucket nodes
are first compared with the one that shares most buckets.  Where that leaves a
bucket in several parts, its nodes are searched completely: two texts that reach
the threshold share one of their rarest shingles, so all pairs that do, and are not
linked yet, are compared.  Linked nodes form a class.

Texts without words, null ones included, are equal if their characters are.  A
text of fewer than five words is a single shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.alignment import common_length
from stationflow.llm.batches import mixed, ranges, slices, words
from stationflow.llm.components import connected_components
from stationflow.llm.tables import stored

SHINGLE, BANDS, ROWS = 5, 16, 2
_BITS = 1 << 24
_COUNTERS = 1 << 20
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1)) | np.uint64(1)


def shingles(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin; short texts have one."""
    sizes = np.diff(edges)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    first = ranges(edges[:-1], counts)
    last = np.repeat(edges[1:], counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        at = first + k
        here = np.where(at < last, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(k)) if len(first) else out
        out = mixed(out * np.uint64(31) + here)
    return out, np.concatenate(([0], np.cumsum(counts)))


def band_keys(own: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The band keys of each text with shingles, one row a text."""
    sizes = np.diff(edges)
    starts = edges[:-1]
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    order = np.argsort(mixed(text) ^ own, kind="stable")
    keys = (mixed(text) ^ own)[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    occurrence = np.zeros(len(own), np.uint64)
    occurrence[order] = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
    labelled = mixed(own + occurrence * np.uint64(0x9E3779B97F4A7C15))
    # the place of a shingle rides along in the low bits of its rank
    bits = np.uint64(max(len(own), 2).bit_length())
    place, low = np.arange(len(own), dtype=np.uint64), (np.uint64(1) << bits) - np.uint64(1)
    sketches = []
    for factor in _FACTORS:
        rank = (labelled * factor) & ~low | place
        one = (np.minimum.reduceat(rank, starts) & low).astype(np.int64)
        rank[one] = np.iinfo(np.uint64).max
        two = (np.minimum.reduceat(rank, starts) & low).astype(np.int64)
        two = np.where(sizes > 1, two, one)
        sketches.append(mixed(own[np.minimum(one, two)] * np.uint64(3) + mixed(own[np.maximum(one, two)])))
    return np.stack([mixed(sketches[2 * b] + mixed(sketches[2 * b + 1]) + np.uint64(b)) for b in range(BANDS)], axis=1).astype(np.int64)


def _digests(texts: Sequence[str], hashes: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The node of each text: a digest of its words, or of its characters if it has none."""
    return [hashlib.blake2b(hashes[a:b].tobytes() if b > a else b"-" + t.encode("utf-8", "replace"), digest_size=16).digest()
            for a, b, t in zip(edges, edges[1:], texts)]


def _sketch(docs: DataFrame) -> DataFrame:
    """Per row: its number, document id, a hash of the text, its node and the band keys."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 40
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for part in slices(texts):
                hashes, edges = words(texts[part])
                filled = np.flatnonzero(np.diff(edges))
                keys = np.full(len(edges) - 1, None, object)
                if filled.size:
                    own, where = shingles(hashes, edges)
                    keys[filled] = list(band_keys(own, np.append(where[:-1][filled], where[-1])))
                yield pd.DataFrame({"row": number + np.arange(len(keys)), "doc_id": rows["doc_id"].iloc[part].to_numpy(),
                                    "text_hash": rows["text_hash"].iloc[part].to_numpy(), "node": _digests(texts[part], hashes, edges), "bands": keys})
                number += len(keys)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        sketch, f"row long, doc_id {kind}, text_hash long, node binary, bands array<long>")


def _words_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``node`` and its shingles, 32-bit hashes in text order (``words``), for the rows of ``docs`` that ``chosen`` names.

    Most documents are no candidates.  A bitmap of fixed size turns nearly all of
    them away before their words are shuffled; a join removes the rest.
    """
    place = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_BITS))
    spot = place + 1  # buckets count from one
    maps = chosen.groupBy(F.bitmap_bucket_number(spot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).collect()
    wanted = np.zeros((_BITS >> 15, 1 << 12), np.uint8)
    for r in maps:
        wanted[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(shared.value, bitorder="little").astype(bool)
        for rows in batches:
            texts = [t or "" for t in rows["text"][bits[rows["place"].to_numpy()]]]
            for part in slices(texts):
                hashes, edges = words(texts[part])
                own, where = shingles(hashes, edges)
                own = (own >> np.uint64(32)).astype("<u4")
                packed = [own[a:b].tobytes() for a, b in zip(where, where[1:])]
                yield pd.DataFrame({"node": _digests(texts[part], hashes, edges), "words": packed})

    found = docs.withColumn("text_hash", F.xxhash64("text")).select("text", place.alias("place")).mapInPandas(pack, "node binary, words binary")
    return found.join(chosen.select("node"), "node", "left_semi").dropDuplicates(["node"])


def similarity(a: Sequence[int], b: Sequence[int], least: float) -> float:
    """Shingles matched in order, as a share of all shingles of both; 0 if below ``least``."""
    shared = least * (len(a) + len(b)) / (1 + least)  # so many must match
    band = int(max(len(a), len(b)) - shared) + 1
    if min(len(a), len(b)) < shared:
        return 0.0
    head, most = 0, min(len(a), len(b))
    differ = np.flatnonzero(a[:most] != b[:most])
    head = int(differ[0]) if differ.size else most
    differ = np.flatnonzero(a[::-1][: most - head] != b[::-1][: most - head])
    tail = int(differ[0]) if differ.size else most - head
    common = head + tail + common_length(a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist(), band)
    share = common / (len(a) + len(b) - common)
    return share if share >= least else 0.0


def _may_match(a: list[np.ndarray], b: list[np.ndarray], least: float) -> np.ndarray:
    """The pairs that hold enough equal shingles in any order; only these need an alignment."""
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    pair = [np.repeat(np.arange(len(n)), n) for n in sizes]
    keys = [p << 32 | np.concatenate(side).astype(np.int64) for p, side in zip(pair, (a, b))]
    most = np.minimum(*(np.bincount(pair[i][np.isin(keys[i], keys[1 - i])], minlength=len(a)) for i in (0, 1)))
    return np.flatnonzero(most >= least * (sizes[0] + sizes[1] - most) - 1e-9)


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            a, b = ([np.frombuffer(x, "<u4") for x in rows[c]] for c in ("words_a", "words_b"))
            for k in range(0, len(rows), 500):
                likely = _may_match(a[k : k + 500], b[k : k + 500], least)
                kept = [k + i for i in likely if similarity(a[k + i], b[k + i], least) > 0]
                yield rows[["a", "b"]].iloc[kept]

    side = lambda name: texts.select(F.col("node").alias(name), F.col("words").alias(f"words_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(align, "a binary, b binary")


def _labelled(own: np.ndarray) -> np.ndarray:
    """The shingles of a text, equal ones told apart by their occurrence."""
    own = np.sort(own).astype(np.int64)
    begins = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    occurrence = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
    return (own - (1 << 31)) * (1 << 32) + occurrence


def _counter(labelled: np.ndarray) -> np.ndarray:
    return (mixed(labelled.view(np.uint64)) % np.uint64(_COUNTERS)).astype(np.int64)


def _rarest(texts: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of each text, of which two similar texts share at least one.

    Both texts are sorted by one order of all shingles.  If they share ``n``, the
    first shared one has ``n - 1`` others after it in each.  ``n`` is at least
    ``least`` times the longer text, and ``2 * least / (1 + least)`` times the
    shorter one, whose part can therefore be smaller (``short``).  Shingles that
    fall on the same counter only make the order less sharp.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                slot, n = np.unique(np.concatenate([_counter(_labelled(np.frombuffer(x, "<u4"))) for x in rows["words"]]), return_counts=True)
                yield pd.DataFrame({"slot": slot.astype(np.int32), "n": n})

    counts = texts.select("words").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(_COUNTERS, np.int64)
    often[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for node, packed in zip(rows["node"], rows["words"]):
                own = _labelled(np.frombuffer(packed, "<u4"))
                n = shared.value[_counter(own)]
                long, short = (len(own) - int(np.ceil(x * len(own) - 1e-6)) + 1 for x in (least, 2 * least / (1 + least)))
                first = np.lexsort((own, n))[:long]
                place = np.arange(len(first))
                alone = n[first] < 2  # no other text has it
                yield pd.DataFrame({"node": node, "shingle": own[first], "size": len(own), "place": place, "short": place < short})[~alone]

    return texts.select("node", "words").mapInPandas(pick, "node binary, shingle long, size int, place int, short boolean")


def _unlinked_pairs(texts: DataFrame, homes: DataFrame, least: float) -> DataFrame:
    """All pairs ``a, b`` of texts with different homes that can be similar."""
    rare = stored(_rarest(texts, least).join(homes, "node"), "rare-shingles")
    # of two nodes with different homes, one is outside the home that most nodes with the shingle have
    most = rare.groupBy("shingle", "home").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "home")).alias("most"), F.count("*").alias("homes")).filter("homes > 1").select("shingle", F.col("most.home").alias("main"))
    rare = rare.join(most, "shingle")
    x, y = rare.filter("home != main").alias("x"), rare.alias("y")
    size = lambda f: f(F.col("x.size"), F.col("y.size"))
    after = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    fits = (size(F.least) >= least * size(F.greatest) - 1e-6) & (after >= least / (1 + least) * (F.col("x.size") + F.col("y.size")) - 1e-6)
    roles = F.col("x.short") & (F.col("x.size") <= F.col("y.size")) | F.col("y.short") & (F.col("y.size") <= F.col("x.size"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.home") != F.col("y.home")) & fits & roles).select(
        F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, class_id, class_size`` and whether it ``stays``.

    ``class_id`` is the smallest document id of the class; one row of each class stays.
    """
    rows = stored(_sketch(docs), "sketches")
    nodes = rows.join(rows.groupBy("node").agg(F.min("row").alias("row")).select("row"), "row", "left_semi")
    bands = stored(nodes.select("node", F.explode("bands").alias("key")), "bands")
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stored(bands.join(shared, "key"), "buckets")
    known = stored(buckets.groupBy("node").agg(F.sum("n").alias("known")), "known")
    buckets = buckets.join(known, "node").select("key", "node", "known")
    texts = stored(_words_of(docs, nodes.join(known, "node").select("doc_id", "text_hash", "node")), "words")
    heads = buckets.groupBy("key").agg(F.max(F.struct("known", "node")).alias("head")).select("key", F.col("head.node").alias("head"))
    pairs = buckets.join(heads, "key").filter("node != head").select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct()
    links = connected_components(_verified(pairs, texts, least))
    homes = buckets.join(links.withColumnRenamed("root", "home"), "node", "left").select("key", "node", F.coalesce("home", "node").alias("home"))
    apart = homes.groupBy("key").agg(F.min("home").alias("x"), F.max("home").alias("y")).filter("x != y").select("key")
    homes = stored(homes.join(apart, "key").select("node", "home").distinct(), "homes")
    if not homes.isEmpty():
        texts = stored(texts.join(homes.select("node"), "node", "left_semi"), "words")
        new = stored(_verified(_unlinked_pairs(texts, homes, least), texts, least), "links")
        if not new.isEmpty():
            # classes found so far are stars already, so new links settle in few passes
            links = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(new))
    sizes = rows.groupBy("node").agg(F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("n"))
    sizes = sizes.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = sizes.groupBy("root").agg(F.min("first").alias("class_id"), F.min("stays").alias("stays"), F.sum("n").alias("class_size"))
    classes = sizes.select("node", "root").join(classes, "root").select("node", "class_id", "class_size", F.col("stays.row").alias("kept"))
    return rows.select("row", "doc_id", "text_hash", "node").join(classes, "node").select(
        "doc_id", "text_hash", "class_id", "class_size", (F.col("row") == F.col("kept")).alias("stays"))


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay when each class keeps one."""
    classes = near_duplicate_classes(docs, least)
    gone = classes.filter("not stays").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    kept = classes.filter("stays").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    # the same row can be there twice: such rows cannot be told apart, so one of them is rebuilt
    repeated = stored(gone.join(kept, gone["_id"].eqNullSafe(kept["_id"]) & gone["_hash"].eqNullSafe(kept["_hash"]), "left_semi"), "repeated-rows")
    hashed = docs.withColumn("_text", F.xxhash64("text"))
    same = lambda table: hashed["doc_id"].eqNullSafe(table["_id"]) & hashed["_text"].eqNullSafe(table["_hash"])
    out = hashed.join(gone, same(gone), "left_anti").drop("_text")
    if repeated.isEmpty():
        return out
    return out.unionByName(hashed.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text"))
