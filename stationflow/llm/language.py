"""Language identification with a small convolutional network over bytes.

The network reads windows of 128 lower-cased UTF-8 bytes: an embedding of each
byte, filters of several widths, the strongest answer of each filter in the
window, and a softmax over the languages.  A text is cut into consecutive windows
to its end; its probabilities are the mean of theirs, weighted by their letters.
It is trained in NumPy on a bounded sample of labelled texts, equally many per
language.

A null text, or one without letters, gets the language ``und`` and score 0, and
so does every text when no labelled text exists.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import ranges, slices

UNKNOWN = "und"
WINDOW = 128
_WIDTHS, _FILTERS, _DIMS = (2, 3, 4, 5), 12, 8
_HAS_LETTER = re.compile(r"[^\W\d_]")
_IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, zero-padded at each text's end, and the text of each."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(x) for x in encoded], np.int64)
    counts = -(-sizes // WINDOW)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[ranges((np.cumsum(counts) - counts) * WINDOW, sizes)] = np.frombuffer(b"".join(encoded), np.uint8)
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """Embedding, convolutions of several widths, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.weights = {"bytes": normal(256, _DIMS, scale=0.5)}
        for w in _WIDTHS:
            self.weights[f"filter{w}"] = normal(w * _DIMS, _FILTERS, scale=(w * _DIMS) ** -0.5)
        self.weights["out"] = normal(len(_WIDTHS) * _FILTERS, len(languages), scale=0.1)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _convolve(self, seen: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Filter answers at each position, with the inputs that they saw; positions come first."""
        n = WINDOW - width + 1
        inputs = np.concatenate([seen[k : k + n] for k in range(width)], axis=2)
        return inputs @ self.weights[f"filter{width}"], inputs

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Of each language, for each window."""
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for k in range(0, len(data), 256):
            seen = self.weights["bytes"][data[k : k + 256].T]
            out.append(self._softmax(np.concatenate([self._convolve(seen, w)[0].max(axis=0) for w in _WIDTHS], axis=1)))
        return np.concatenate(out)

    def _gradients(self, data: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        seen = self.weights["bytes"][data.T]
        pooled, kept = [], []
        for w in _WIDTHS:
            answers, inputs = self._convolve(seen, w)
            best = answers.argmax(axis=0)
            pooled.append(np.take_along_axis(answers, best[None], axis=0)[0])
            kept.append((w, best, inputs))
        pooled = np.concatenate(pooled, axis=1)
        error = self._softmax(pooled)
        error[np.arange(len(data)), truth] -= 1
        error /= len(data)
        grads = {"out": np.maximum(pooled, 0).T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        row = np.arange(len(data))[:, None]
        for i, (w, best, inputs) in enumerate(kept):
            own = back[:, i * _FILTERS : (i + 1) * _FILTERS]
            grads[f"filter{w}"] = np.einsum("nf,nfd->df", own, inputs[best, row])
            to_bytes = (own[:, :, None] * self.weights[f"filter{w}"].T).reshape(len(data), _FILTERS, w, _DIMS)
            np.add.at(grads["bytes"], data[row[:, :, None], best[:, :, None] + np.arange(w)], to_bytes)
        return grads

    def train(self, data: np.ndarray, truth: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on random batches, with a falling rate."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(data), batch)
            for k, g in self._gradients(data[rows], truth[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                scale = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[k] -= scale * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)


def fit(docs: DataFrame, trusted: Column | None = None, per_language: int = 300, chars: int = 1024) -> ByteNetwork | None:
    """Learn from about ``per_language`` texts of each ``lang``; None if no text has one.

    ``trusted`` says which rows may be used.  Of a sampled text, ``chars``
    characters from a random place are enough to learn from; this bounds what
    the driver holds.
    """
    rows = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = (rows if trusted is None else rows.filter(trusted)).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    luck = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1e6
    share = F.create_map([F.lit(x) for k, n in counts.items() for x in (k, 2.0 * per_language / n)])
    place = F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - chars, F.lit(1))).cast("int")
    found = (rows.filter(luck < share[F.col("lang")]).select("lang", F.substr("text", place, F.lit(chars)).alias("text"))
             .limit(4 * per_language * len(counts)).collect())
    languages = sorted(counts)
    data, owner = windows([r["text"] for r in found])
    truth = np.array([languages.index(r["lang"]) for r in found])[owner]
    useful = _IS_LETTER[data].sum(axis=1) * (data > 0).any(axis=1) > 8
    # short texts must be told apart as well: half of the windows are seen cut short
    cut = data[useful][::2].copy()
    cut[np.arange(WINDOW) >= np.random.default_rng(1).integers(6, WINDOW, len(cut))[:, None]] = 0
    data, truth = np.concatenate((data[useful], cut)), np.concatenate((truth[useful], truth[useful][::2]))
    if not len(data):
        return None
    order = np.concatenate([np.resize(np.flatnonzero(truth == k), np.bincount(truth).max()) for k in np.unique(truth)])
    network = ByteNetwork(languages)
    network.train(data[order], truth[order])
    return network


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language."""
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            texts = [t if t and _HAS_LETTER.search(t) else "" for t in column]
            out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
            for part in slices(texts):
                data, owner = windows(texts[part])
                if not len(data):
                    continue
                weight = _IS_LETTER[data].sum(axis=1) - (data == 0).sum(axis=1) * int(_IS_LETTER[0]) + 1e-3
                n = part.stop - part.start
                total = np.stack([np.bincount(owner, p * weight, n) for p in network.probabilities(data).T], axis=1)
                some = np.flatnonzero(np.bincount(owner, minlength=n))
                share = total[some] / total[some].sum(axis=1, keepdims=True)
                out.iloc[part.start + some, 0] = np.array(network.languages, object)[share.argmax(axis=1)]
                out.iloc[part.start + some, 1] = np.minimum(share.max(axis=1), 1.0)
            yield out

    return docs.withColumn("_judged", judge("text")).withColumns(
        {"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")
