"""Mix a corpus to target weights when documents belong to domains only in part.

A classifier, trained on a bounded sample of labelled documents, gives every
document its probability for each domain.  Each document then gets a rate, the
number of times it should be read.  Rates are fitted by projected-gradient least
squares, so that the tokens of each domain that are expected to be read match the
target weights.  Every domain counts in units of its own goal, however rare it is.

No document of a wanted domain is read less than once: scarce domains are repeated
instead.  Documents that more likely belong to domains with target 0 than to others
are not read.  :func:`expected_shares` tells how near a mix comes to its targets,
which can be out of reach where the classifier hardly tells two domains apart.
Documents without words have no tokens and keep the rate that their probabilities
give.  Without labels, every document has rate one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import slices, words
from stationflow.llm.tables import stored

_COLUMNS = 1 << 18
_STYLES = 64  # columns for how a text is written, after those for its words


def _capitals(text: str) -> int:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return int(np.count_nonzero((data >= 65) & (data <= 90)))


def _bag(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct columns that each text fills, the text of each, and the words of each text."""
    hashes, edges = words(texts)
    sizes = np.diff(edges)
    owner = np.repeat(np.arange(len(texts)), sizes)
    cells = np.unique(owner * np.int64(_COLUMNS) + (hashes % np.uint64(_COLUMNS)).astype(np.int64))
    text, column = cells // _COLUMNS, cells % _COLUMNS
    distinct = np.bincount(text, minlength=len(texts)) / np.maximum(sizes, 1)
    capitals = np.array([_capitals(t) / max(len(t), 1) for t in texts])
    signs = np.array([(t.count("!") + t.count("|") + t.count("<")) / max(len(t), 1) for t in texts])
    level = lambda x, steps: np.minimum((x * steps).astype(int), 15)
    styles = np.stack([level(distinct, 15), 16 + level(capitals, 30), 32 + level(signs, 100), 48 + np.minimum(np.log2(sizes + 1), 15).astype(int)])
    return (np.concatenate((column, _COLUMNS + styles.T.ravel())),
            np.concatenate((text, np.repeat(np.arange(len(texts)), 4))), sizes)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, steps: int = 60) -> tuple[list[str], np.ndarray] | None:
    """Domain names and softmax weights, learned from about ``sample`` documents.

    ``labels`` has one ``domain`` for a ``doc_id``; a null one is no label.  Rare
    domains have a larger part of their labels in the sample than others, which the
    weights make up for.
    """
    labels = labels.filter(F.col("domain").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("domain").alias("domain"))
    counts = {r["domain"]: r["count"] for r in labels.groupBy("domain").count().collect()}
    if not counts:
        return None
    usual, least = sample / sum(counts.values()), sample / (5 * len(counts))
    part = {d: min(1.0, max(usual, least / n)) for d, n in counts.items()}
    luck = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1e6
    chosen = labels.filter(luck < F.create_map(*[F.lit(x) for pair in part.items() for x in pair])[F.col("domain")]).limit(2 * sample)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            column, text, _ = _bag([t or "" for t in rows["text"]])
            for i, domain in enumerate(rows["domain"]):
                yield pd.DataFrame({"domain": [domain], "columns": [column[text == i].astype(np.int32).tobytes()]})

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain").mapInPandas(
        bags, "domain string, columns binary").limit(4 * sample).toPandas()
    if found.empty:
        return None
    domains = sorted(set(found["domain"]))
    truth = np.eye(len(domains))[[domains.index(d) for d in found["domain"]]]
    filled = [np.frombuffer(x, np.int32) for x in found["columns"]]
    row, column = np.repeat(np.arange(len(filled)), [len(x) for x in filled]), np.concatenate(filled)
    common = np.bincount(column, minlength=_COLUMNS + _STYLES) >= 3  # rarer words say nothing about new texts
    row, column = row[common[column]], column[common[column]]
    weights, seen = np.zeros((_COLUMNS + _STYLES, len(domains))), np.full((_COLUMNS + _STYLES, 1), 1e-6)
    for _ in range(steps):
        error = truth - _softmax(np.stack([np.bincount(row, w[column], len(filled)) for w in weights.T], axis=1))
        slope = np.stack([np.bincount(column, e[row], len(weights)) for e in error.T], axis=1) - 0.3 * weights
        seen += (slope**2).mean(axis=1, keepdims=True)
        weights += 0.1 * slope / np.sqrt(seen)
    # every text fills one of the last 16 columns, so these can hold how much rarer a domain is than in the sample
    weights[-16:] -= np.log([part[d] / min(part.values()) for d in domains])
    return domains, weights.astype(np.float32)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def memberships(docs: DataFrame, domains: list[str], weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_tokens`` (words) and ``membership``, the probabilities in whole hundredths."""
    used = np.flatnonzero(np.abs(weights).sum(axis=1) > 0)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = np.zeros((_COLUMNS + _STYLES, len(domains)), np.float32)
        full[model.value[0]] = model.value[1]
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for part in slices(texts):
                column, text, sizes = _bag(texts[part])
                p = _softmax(np.stack([np.bincount(text, w[column], len(sizes)) for w in full.T], axis=1))
                whole = np.floor(100 * p)  # the largest remainders make up what is missing from 100
                rank = np.argsort(np.argsort(whole - 100 * p, axis=1), axis=1)
                whole += rank < (100 - whole.sum(axis=1, keepdims=True))
                yield pd.DataFrame({"doc_id": rows["doc_id"].iloc[part].to_numpy(), "text_hash": rows["text_hash"].iloc[part].to_numpy(),
                                    "n_tokens": sizes, "membership": list(whole.astype(np.int32))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(judge, f"doc_id {kind}, text_hash long, n_tokens long, membership array<int>")


def fit_rates(members: DataFrame, targets: np.ndarray, tolerance: float = 1e-3, most: float = 10.0, passes: int = 40) -> Column:
    """The rate of a document by its ``membership``; ``targets``: the weight of each domain, in order.

    Every pass adds up, over all documents to be read, how far each domain is from
    its goal.  A step then moves each document's rate down the slope of the squared
    gaps, in proportion to what the document holds of each domain, and lifts rates
    below one back to one.  Steps are as long as the documents that can still move
    need to close the gaps.  The fit ends when every domain is within ``tolerance``
    of its own goal, or when getting nearer would mean reading the corpus more than
    ``most`` times.
    """
    wanted = np.flatnonzero(targets > 0)
    if not len(wanted):
        return F.lit(1.0)
    read = sum((F.col("membership")[int(d)] for d in wanted), F.lit(0)) >= 50
    # documents with equal memberships have equal rates in every step
    alike = stored(members.filter(read & (F.col("n_tokens") > 0)).groupBy("membership").agg(F.sum("n_tokens").alias("n_tokens")), "equal-memberships")
    share = lambda d: F.col("membership")[int(d)] / 100
    first = alike.agg(*[F.coalesce(F.sum(F.col("n_tokens") * share(d)), F.lit(0.0)) for d in wanted]).first()
    tokens = np.array(first, float)
    wanted, tokens = wanted[tokens > 0], tokens[tokens > 0]
    if len(wanted) < 2:
        return F.when(read, 1.0).otherwise(0.0)
    goals = targets[wanted] / targets[wanted].sum()
    held = sum((share(d) for d in wanted), F.lit(0.0))
    # what reading a document once more adds to each domain's gap, in units of its goal
    pulls = [(share(d) - float(g) * held) / float(g) for d, g in zip(wanted, goals)]

    def move(step: np.ndarray, gaps: np.ndarray) -> Column:
        """A document's way down; what it adds to the whole narrows or widens the gaps too, as they are shares."""
        return sum((q * float(s) for q, s in zip(pulls, step)), held * -float(gaps @ step))

    def rate(steps: list[tuple[np.ndarray, np.ndarray]]) -> Column:
        if not steps:
            return F.lit(1.0)
        moves = F.array(*[move(*s) for s in steps])
        return F.aggregate(moves, F.lit(1.0), lambda r, move: F.greatest(F.lit(1.0), r - move))

    def measure(steps: list[tuple[np.ndarray, np.ndarray]], gaps: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """The gaps and the tokens read with these steps, and the products of pulls of documents that can move."""
        rows = alike.select("n_tokens", rate(steps).alias("rate"), F.array(*pulls).alias("pull"), held.alias("held"), move(gaps, gaps).alias("move"))
        free = F.when((F.col("rate") > 1) | (F.col("move") < 0), F.col("n_tokens")).otherwise(0)
        pull = lambda i: F.col("pull")[i]
        change = lambda i: pull(i) - F.col("held") * float(gaps[i])
        pairs = list(zip(*np.tril_indices(len(wanted))))
        out = rows.agg(F.sum(F.col("n_tokens") * F.col("rate") * F.col("held")), *[F.sum(F.col("n_tokens") * F.col("rate") * pull(i)) for i in range(len(wanted))],
                       *[F.sum(free * change(int(i)) * change(int(j))) for i, j in pairs]).first()
        total, found, products = out[0], np.array(out[1 : len(wanted) + 1]), np.zeros((len(wanted), len(wanted)))
        for (i, j), x in zip(pairs, out[len(wanted) + 1 :]):
            products[i, j] = products[j, i] = x
        return found / total, total, products / total

    steps: list[tuple[np.ndarray, np.ndarray]] = []
    gaps = tokens / tokens.sum() / goals - 1
    gaps, _, products = measure(steps, gaps)
    current = True  # whether the products were taken at these gaps
    for _ in range(passes):
        if np.abs(gaps).max() <= tolerance:
            break
        step = np.linalg.pinv(products, rcond=1e-9) @ gaps
        for _ in range(6):
            new = measure([*steps, (step, gaps)], gaps)
            if new[1] <= most * tokens.sum() and new[0] @ new[0] < 0.98 * gaps @ gaps:
                break
            step = step / 4
        else:
            if current:
                break  # no way to get nearer
            products, current = measure(steps, gaps)[2], True
            continue
        steps.append((step, gaps))
        (gaps, _, products), current = new, False
    return F.when(read, rate(steps)).otherwise(0.0)


def expected_shares(mixed: DataFrame) -> DataFrame:
    """``domain`` and its ``share`` of the tokens that the rates of ``mixed`` are expected to read."""
    tokens = mixed.select(F.explode("membership").alias("domain", "part"), (F.col("n_tokens") * F.col("rate")).alias("n"))
    tokens = tokens.groupBy("domain").agg(F.sum(F.col("n") * F.col("part")).alias("n"))
    # one row a domain
    return tokens.select("domain", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))).alias("share"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_tokens, membership`` (a map of probabilities) and ``rate``."""
    model = fit(docs, labels)
    if model is None:
        return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(F.split(F.coalesce("text", F.lit("")), r"\s+")).cast("long").alias("n_tokens"),
                           F.lit(None).cast("map<string,double>").alias("membership"), F.lit(1.0).alias("rate"))
    domains, weights = model
    members = stored(memberships(docs, domains, weights), "memberships")
    rate = fit_rates(members, np.array([targets.get(d, 0.0) for d in domains]))
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.transform("membership", lambda x: x / 100))
    return members.select("doc_id", "text_hash", "n_tokens", named.alias("membership"), rate.alias("rate"))
