"""Find benchmark passages in documents by latent semantic retrieval.

Documents are cut into passages of 24 words, weighed by TF-IDF over the words of the
benchmark; no other word can add to a cosine with a benchmark text.  A randomised
singular value decomposition, summed over the cluster, gives a latent space in which
passages that share few exact words can still be close.  It is fitted to all passages.
Benchmark texts are the queries.  The places nearest to one of them are read first,
and the longest common subsequence with the text around a place decides.  Nearly all
words in order mean a copy.  Fewer do as a paraphrase, provided that the answer, the
last sentence of the item, is there too.

No place is left out for its cosine or for how common its words are: only where the
text around it lacks too many of the item's words for either verdict.

The benchmark is read in blocks of items, so that the vocabulary a task holds is
bounded.  Documents and items without words match nothing; an item id that
repeats with another text stands for both texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.alignment import common_length
from stationflow.llm.batches import ranges, slices, words
from stationflow.llm.tables import stored

PASSAGE, RANK = 24, 128
#: The share of an item, its most common words, that says little about a place.
COMMON = 0.5
COPY, PARAPHRASE = 0.8, 0.6
ITEMS = 2000
#: How many of the most common terms are held as columns of a full matrix.
OFTEN = 256
_CHUNK = 1 << 14
_FOUND = "doc_id long, text_hash long, item_id long, cosine double, in_order double, answered boolean, first_word long"


def _lookup(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The place of each word among the sorted ``terms``, or -1."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


class _Filter:
    """:func:`_lookup` behind a table of low bits, which names the term of most words and turns most others away."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.held = terms, np.full(1 << 18, -1, np.int32)
        self.held[terms & np.uint64((1 << 18) - 1)] = np.arange(len(terms))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are terms, and which terms they are."""
        term = self.held[(hashes & np.uint64((1 << 18) - 1)).astype(np.int64)]
        at = np.flatnonzero(term >= 0)
        term, own = term[at].astype(np.int64), hashes[at]
        # another term may share the low bits
        other = np.flatnonzero(self.terms[term] != own)
        term[other] = _lookup(own[other], self.terms)
        return at[term >= 0], term[term >= 0]


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(values), 1), bool), values[1:] != values[:-1])))


def _add_rows(total: np.ndarray, to: np.ndarray, table: np.ndarray, take: np.ndarray) -> None:
    """``total[to] += table[take]`` where ``to`` may repeat: first the first row for each place, then the second ones."""
    order = np.argsort(to, kind="stable")
    begins = _changes(to[order])
    turn = np.arange(len(to)) - np.repeat(begins, np.diff(np.append(begins, len(to))))
    order = order[np.argsort(turn, kind="stable")]
    for now in np.split(order, np.cumsum(np.bincount(turn))[:-1]):
        total[to[now]] += table[take[now]]


def _passages(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each text's first passage, the passages in all, and the words before each text."""
    counts = -(-np.diff(edges) // PASSAGE)
    return np.concatenate(([0], np.cumsum(counts))), counts, edges[:-1]


def _cells(hashes: np.ndarray, edges: np.ndarray, known: _Filter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage and term of every distinct benchmark word in each passage, and where texts begin."""
    first, _, _ = _passages(edges)
    at, term = known.find(hashes)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[at]
    passage = first[text] + (at - edges[text]) // PASSAGE
    cells = np.sort(passage * np.int64(len(known.terms)) + term)
    cells = cells[np.diff(cells, prepend=-1) > 0]
    passage = cells // len(known.terms)
    return passage, cells - passage * len(known.terms), first


def _summed(blocks: DataFrame) -> np.ndarray:
    """Add up arrays that tasks emit in chunks (``chunk, part, data``), in two steps."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in rows["data"])
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "part": 0, "data": [np.asarray(total).tobytes()]})

    kinds = "chunk int, part int, data binary"
    once = blocks.withColumn("part", F.col("part") % 32).groupBy("chunk", "part").applyInPandas(add, kinds)
    chunks = sorted(once.groupBy("chunk").applyInPandas(add, kinds).collect(), key=lambda r: r["chunk"])
    return np.concatenate([np.zeros(0), *(np.frombuffer(r["data"]) for r in chunks)])


def _emit(array: np.ndarray) -> pd.DataFrame:
    part = TaskContext.get().partitionId()
    chunks = [array[i : i + _CHUNK].tobytes() for i in range(0, len(array), _CHUNK)]
    return pd.DataFrame({"chunk": np.arange(len(chunks), dtype=np.int32), "part": part, "data": chunks})


def _document_counts(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many passages each term occurs, and how many passages there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = _Filter(terms), np.zeros(len(terms) + 1)
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for part in slices(texts):
                _, term, first = _cells(*words(texts[part]), known)
                total[:-1] += np.bincount(term, minlength=len(terms))
                total[-1] += first[-1]
        yield _emit(total)

    total = _summed(docs.select("text").mapInPandas(count, "chunk int, part int, data binary"))
    return (total[:-1], int(total[-1])) if len(total) else (np.zeros(len(terms)), 0)


def _latent_space(docs: DataFrame, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the matrix of all passages.

    With passages as rows of A, the pass sums AᵀA times random directions; the
    eigenvectors of AᵀA follow from that product alone.
    """
    width = min(RANK + 8, len(terms))
    # a few terms make up most of all text: for them whole matrices are multiplied, for the others rows are added up
    common = np.argsort(weights, kind="stable")[:OFTEN]
    column = np.full(len(terms), -1)
    column[common] = np.arange(len(common))
    directions = np.random.default_rng(0).standard_normal((len(terms), width))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = _Filter(terms), np.zeros((len(terms), width))
        weighted = (directions * weights[:, None]).astype(np.float32)
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for part in slices(texts, 100_000):  # each word found takes a row of numbers
                passage, term, _ = _cells(*words(texts[part]), known)
                if not len(term):
                    continue
                row = np.cumsum(np.diff(passage, prepend=passage[0]) > 0)
                square = np.bincount(row, weights[term] ** 2)
                often = column[term] >= 0
                held = np.zeros((len(square), len(common)), np.float32)
                held[row[often], column[term[often]]] = 1
                seen = held @ weighted[common]
                row, term = row[~often], term[~often]
                _add_rows(seen, row, weighted, term)
                seen /= square[:, None].astype(np.float32)
                total[common] += held.T @ seen
                _add_rows(total, term, seen, row)
        yield _emit(total * weights[:, None])

    # each task sends a whole matrix, so there are no more of them than can run at once
    few = docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    product = _summed(few.mapInPandas(sketch, "chunk int, part int, data binary")).reshape(len(terms), width)
    inner = directions.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    kept = values > max(values[-1], 0) * 1e-10
    if not kept.any():
        return np.eye(len(terms), min(RANK, len(terms)))
    basis, sizes, _ = np.linalg.svd(product @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return basis[:, sizes > 0][:, :RANK]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class _Telling:
    """The rarer words of each item, by term, to find places that can hold enough of an item.

    Of the words that a verdict needs, at most those of the ``COMMON`` share can be
    common ones.  The rest must be among the rarer words.
    """

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], terms: np.ndarray, counts: np.ndarray):
        self.sizes = np.array([len(own) for _, own, _ in items])
        rarer = np.ceil((1 - COMMON) * self.sizes - 1e-9).astype(int)
        self.least = PARAPHRASE - (self.sizes - rarer) / self.sizes - 1e-6
        held = [_lookup(own, terms) for _, own, _ in items]
        term = np.concatenate([t[np.lexsort((t, counts[t]))[:n]] for t, n in zip(held, rarer)])
        cells, times = np.unique(term * np.int64(len(items)) + np.repeat(np.arange(len(items)), rarer), return_counts=True)
        self.item = cells % len(items)
        self.share = times / self.sizes[self.item]
        self.starts = np.searchsorted(cells // len(items), np.arange(len(terms) + 1))

    def places(self, passage: np.ndarray, term: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, and the item that the text around each can hold."""
        n = self.starts[term + 1] - self.starts[term]
        cell, total = ranges(self.starts[term], n), int(first[-1])
        keys = self.item[cell] * total + np.repeat(passage, n)
        order = np.argsort(keys, kind="stable")
        keys, summed = keys[order], np.concatenate(([0.0], np.cumsum(self.share[cell[order]])))
        found = keys[_changes(keys)]
        item, at = found // total, found % total
        text, reach = np.searchsorted(first, at, "right") - 1, -(-self.sizes[item] // PASSAGE)
        low, high = np.maximum(first[text], at - reach), np.minimum(first[text + 1], at + 2 + reach)
        around = summed[np.searchsorted(keys, item * total + high)] - summed[np.searchsorted(keys, item * total + low)]
        enough = around >= self.least[item]
        return at[enough], item[enough]


def _search(docs: DataFrame, items: list[tuple[int, np.ndarray, np.ndarray]], terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, space: np.ndarray) -> DataFrame:
    vectors = (space * weights[:, None]).astype(np.float32)
    queries = _unit(np.stack([vectors[np.unique(_lookup(own, terms))].sum(axis=0) for _, own, _ in items]))
    telling = _Telling(items, terms, counts)
    held = [_lookup(own, terms) for _, own, _ in items]

    def cosines(passage: np.ndarray, term: np.ndarray, at: np.ndarray, last: np.ndarray, item: np.ndarray) -> np.ndarray:
        """How near each passage, alone or with the next one of its text, is to its item."""
        # each passage is added up once, however many items it may hold
        starts = _changes(passage)
        wanted = np.zeros(int(passage[-1]) + 3, bool)
        wanted[at], wanted[at + 1] = True, True
        starts, ends = starts[wanted[passage[starts]]], np.append(starts[1:], len(passage))[wanted[passage[starts]]]
        row = np.full(len(wanted), len(starts))  # the last row stands for passages without terms
        row[passage[starts]] = np.arange(len(starts))
        latent, n = np.zeros((len(starts) + 1, vectors.shape[1]), np.float32), ends - starts
        _add_rows(latent, np.repeat(np.arange(len(n)), n), vectors, term[ranges(starts, n)])
        best = np.empty(len(at))
        for k in range(0, len(at), 1000):
            here, sought = at[k : k + 1000], queries[item[k : k + 1000]]
            alone = latent[row[here]]
            both = alone + latent[np.where(here + 1 < last[k : k + 1000], row[here + 1], len(starts))]
            best[k : k + 1000] = np.maximum((_unit(alone) * sought).sum(axis=1), (_unit(both) * sought).sum(axis=1))
        return best

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, present = _Filter(terms), np.zeros(len(terms), bool)
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for part in slices(texts):
                hashes, edges = words(texts[part])
                passage, term, first = _cells(hashes, edges, known)
                if not len(term):
                    continue
                places, item_at = telling.places(passage, term, first)
                text = np.searchsorted(first, places, "right") - 1
                cosine = cosines(passage, term, places, first[text + 1], item_at)
                at, reach = edges[text] + (places - first[text]) * PASSAGE, telling.sizes[item_at]
                lows, highs = np.maximum(edges[text], at - reach), np.minimum(edges[text + 1], at + 2 * PASSAGE + reach)
                spots, terms_there = known.find(hashes)
                begins, ends = np.searchsorted(spots, lows), np.searchsorted(spots, highs)
                found: dict[tuple[int, int], tuple] = {}
                for k in np.argsort(-cosine, kind="stable"):
                    t, i = int(text[k]), int(item_at[k])
                    item, sought, answer = items[i]
                    best = found.get((t, i), (0, 0.0))
                    # words that both have at all bound what they have in order
                    around = terms_there[begins[k] : ends[k]]
                    present[around] = True
                    both = np.count_nonzero(present[held[i]]) / len(held[i])
                    present[around] = False
                    if both <= max(best[1], PARAPHRASE - 1e-9):
                        continue
                    low, region = lows[k], hashes[lows[k] : highs[k]]
                    share = common_length(sought.tolist(), region.tolist()) / len(sought)
                    answered = len(answer) > 0 and common_length(answer.tolist(), region.tolist()) == len(answer)
                    if share > best[1] and (share >= COPY or share >= PARAPHRASE and answered):
                        found[t, i] = (float(cosine[k]), share, answered, int(low - edges[t]))
                if found:
                    keys, hashed = (rows[c].iloc[part].to_numpy() for c in ("doc_id", "text_hash"))
                    yield pd.DataFrame([(keys[t], hashed[t], items[i][0], *rest) for (t, i), rest in found.items()], columns=[c.split()[0] for c in _FOUND.split(", ")])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(search, _FOUND)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row for each ``doc_id`` and ``item_id``.

    ``text_hash`` tells documents apart whose id is null or repeated, ``in_order`` is the share of the item's words found in order, ``answered``
    whether its last sentence is among them, ``first_word`` where the text
    that was compared begins.
    """
    spark = docs.sparkSession
    # by text alone: each block is a search through all documents, however many partitions there are
    blocks = max(1, -(-benchmark.count() // ITEMS))
    benchmark = stored(benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
                       .withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))), "benchmark")
    out = spark.createDataFrame([], _FOUND)
    for block in [r["block"] for r in benchmark.select("block").distinct().orderBy("block").collect()]:
        rows = benchmark.filter(F.col("block") == block).orderBy("item_id", "text").collect()
        hashes, edges = words([r["text"] for r in rows])
        last = [words([re.split(r"(?<=[.!?])\s+", r["text"].strip())[-1]])[0] for r in rows]
        items = [(r["item_id"], hashes[a:b], answer) for r, a, b, answer in zip(rows, edges, edges[1:], last) if b > a]
        if not items:
            continue
        terms = np.unique(hashes)
        counts, passages = _document_counts(docs, terms)
        if not passages:
            break
        weights = np.log((passages + 1) / (counts + 1)) + 1e-3  # never 0: copies of an item make its own words common
        out = out.unionByName(_search(docs, items, terms, counts, weights, _latent_space(docs, terms, weights)))
    return out
