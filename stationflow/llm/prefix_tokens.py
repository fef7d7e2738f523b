"""Exact token counts of every prefix of a text, without encoding the text again.

A tokenizer encodes each piece of a text on its own.  The count of a prefix that
ends between two pieces is therefore the count of the prefix one piece shorter
plus the tokens of that piece: one running sum gives them all.  A prefix that
ends inside a piece adds the tokens of the begun piece, the only part that is
ever encoded again.  Positions refer to the text as the tokenizer sees it
(composed and lower-cased, for tokenizers that do so).

A null text counts as an empty one; rows, repeated ones too, are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.pieces import PieceVocabulary, vocabulary


class PrefixTable(NamedTuple):
    """``tokens[i]`` is the count of the text up to ``ends[i]``, the end of piece ``i``."""

    text: str
    begins: np.ndarray
    ends: np.ndarray
    tokens: np.ndarray

    def count(self, vocab: PieceVocabulary, position: int) -> int:
        """Tokens of the first ``position`` characters."""
        done = int(np.searchsorted(self.ends, position, "right"))
        count = int(self.tokens[done - 1]) if done else 0
        begin = int(self.begins[done]) if done < len(self.begins) else position
        if begin < position:
            count += len(vocab.tokenizer.encode(self.text[begin:position], add_special_tokens=False).ids)
        return count

    def longest(self, budget: int) -> int:
        """Characters of the longest run of whole pieces that has at most ``budget`` tokens."""
        fits = int(np.searchsorted(self.tokens, budget, "right"))
        return len(self.text) if fits == len(self.tokens) else int(self.ends[fits - 1]) if fits else 0


def prefix_tables(vocab: PieceVocabulary, texts: list[str]) -> Iterator[PrefixTable]:
    """The prefix table of each text."""
    found = vocab.split(texts)
    running = np.cumsum(vocab.counts(found.row))
    edges = np.searchsorted(found.text, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        a, b = edges[i], edges[i + 1]
        before = running[a - 1] if a else 0
        yield PrefixTable(vocab.normalise(text), found.begin[a:b], found.end[a:b], running[a:b] - before)


def token_budgets(docs: DataFrame, tokenizer: str, budget: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds ``budget``, and how much of it fits.

    ``budget_chars`` counts the characters of the longest run of whole pieces
    within the budget, ``budget_tokens`` their tokens.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(tokenizer)
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            for part in slices(texts):
                own = []
                for table in prefix_tables(vocab, texts[part]):
                    total = int(table.tokens[-1]) if len(table.tokens) else 0
                    chars = table.longest(budget)
                    own.append((total, total > budget, chars, total if total <= budget else table.count(vocab, chars)))
                out = pd.DataFrame(own, columns=["n_tokens", "over_limit", "budget_chars", "budget_tokens"])
                out.insert(0, "n_bytes", [len(t.encode("utf-8", "replace")) for t in texts[part]])
                out.insert(0, "key", rows["key"].iloc[part].to_numpy())
                yield out

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        measure, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean, budget_chars long, budget_tokens long"
    ).withColumnRenamed("key", key)
