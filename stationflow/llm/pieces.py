"""Token ids of text pieces, each distinct piece encoded once.

A byte-pair tokenizer first splits a text into pieces (words, numbers, runs of
signs) and then encodes every piece on its own.  Texts repeat their pieces, so
this module splits whole batches with NumPy and asks the tokenizers library only
for pieces that it has not met before.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from stationflow.llm.batches import ranges, run_hashes

_SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(5)
#: The characters of Unicode's White_Space property.
_WHITE = {*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
#: Split patterns of the two supported kinds of tokenizer.
_BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_MOST_PIECES = 2_000_000


class Pieces(NamedTuple):
    """The pieces of a batch: where each begins and ends in its text, and its row in the vocabulary."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray


class _Index:
    """Row numbers of 64-bit keys, for whole arrays at a time (open addressing)."""

    def __init__(self, slots: int = 1 << 16):
        self.keys, self.rows, self.size = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32), 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slots(keys)
        found = self.rows[slot]
        wrong = np.flatnonzero((found >= 0) & (self.keys[slot] != keys))
        while wrong.size:
            slot[wrong] = (slot[wrong] + 1) & (len(self.keys) - 1)
            found[wrong] = self.rows[slot[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.keys[slot[wrong]] != keys[wrong])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys on from the last row."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            used = self.rows >= 0
            old = self.keys[used][np.argsort(self.rows[used])]
            self.__init__(1 << int(4 * (len(old) + len(keys))).bit_length())
            keys = np.concatenate((old, keys))
        rows, slot, left = np.arange(self.size, self.size + len(keys)), self._slots(keys), np.arange(len(keys))
        self.size += len(keys)
        while left.size:
            free = left[self.rows[slot[left]] < 0]
            won = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[won]], self.rows[slot[won]] = keys[won], rows[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)


class PieceVocabulary:
    """Splits texts as the tokenizer does and knows the token ids of every piece.

    Two kinds of tokenizer file are supported: byte-level ones whose pieces keep
    a leading space, and lower-casing ones that drop white space.  Special token
    strings inside a text count as one token, which is the library's default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        self.keeps_space = _BYTE_LEVEL.items() <= pre.items() and not spec["normalizer"]
        split = (pre.get("pretokenizers") or [{}])[0].get("pattern", {}).get("Regex")
        if not self.keeps_space and split != _WORD_PATTERN:
            raise ValueError(f"{path}: this tokenizer splits its texts in a way that is not supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._index, self._ids = _Index(), np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def normalise(self, text: str) -> str:
        """The text as the tokenizer sees it; positions of pieces refer to it."""
        if self.keeps_space:
            return text
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _parts(self, texts: Sequence[str]) -> tuple[list[str], list[int], list[int]]:
        """The texts cut at special tokens: the parts, their text, and the id of a special one or -1."""
        parts, owner, special = [], [], []
        for i, text in enumerate(texts):
            found = self._special.split(text) if self._special and "<" in text else [text]
            for k, part in enumerate(found):
                if part:
                    parts.append(part if k % 2 else self.normalise(part))
                    owner.append(i)
                    special.append(self.special[part] if k % 2 else -1)
        return parts, owner, special

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        kinds = self._kinds[chars]
        for c in np.unique(chars[kinds == _UNKNOWN]):
            major = unicodedata.category(chr(c))[0]
            self._kinds[c] = _SPACE if int(c) in _WHITE else {"L": _LETTER, "N": _NUMBER}.get(major, _OTHER)
        return self._kinds[chars] if (kinds == _UNKNOWN).any() else kinds

    def _begins(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each character; ``first``: where parts begin."""
        kind, n = self._classes(chars), len(chars)
        begin = np.ones(n, bool)
        begin[1:] = kind[1:] != kind[:-1]
        edge = np.zeros(n + 3, bool)
        edge[first], edge[n:] = True, True
        begin |= edge[:n]
        if self.keeps_space:
            # the last white space before a word stands alone, or joins the word if it is a blank
            after = np.flatnonzero(begin[1:] & ~edge[1:n] & (kind[:-1] == _SPACE)) + 1
            begin[after - 1] = True
            begin[after[chars[after - 1] == 32]] = False
        else:
            begin |= kind == _NUMBER
        # 's 't 'm 'd 're 've 'll after a lone apostrophe are pieces of their own
        marks = np.flatnonzero((chars == 39) & begin)
        at = lambda k: chars[np.minimum(marks + k, n - 1)]
        inside = ~edge[marks + 1]
        one = inside & np.isin(at(1), [ord(c) for c in "stmd"])
        pair = at(1).astype(np.int64) * 0x110000 + at(2)
        two = inside & ~edge[marks + 2] & np.isin(pair, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
        for chosen, length in ((one, 2), (two, 3)):
            begin[marks[chosen] + 1] = False
            end = marks[chosen] + length
            begin[end[end < n]] = True
        return begin

    def split(self, texts: Sequence[str]) -> Pieces:
        """The pieces of all texts in order, without white space that the tokenizer drops."""
        parts, owner, special = self._parts(texts)
        if not parts:
            empty = np.zeros(0, np.int64)
            return Pieces(empty, empty, empty, empty)
        joined = "".join(parts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(p) for p in parts])
        first = np.cumsum(sizes) - sizes
        begin = self._begins(chars, first)
        for k in (k for k, s in enumerate(special) if s >= 0):
            begin[first[k] + 1 : first[k] + sizes[k]] = False
        begins = np.flatnonzero(begin)
        ends = np.append(begins[1:], len(chars))
        part = np.searchsorted(first, begins, "right") - 1
        keys = run_hashes(chars, begins)
        if any(s >= 0 for s in special):
            keys = np.where(np.array(special)[part] >= 0, ~keys, keys)
        if not self.keeps_space:
            kept = self._kinds[chars[begins]] != _SPACE
            begins, ends, part, keys = begins[kept], ends[kept], part[kept], keys[kept]
        rows = self._rows(keys, joined, begins, ends, np.array(special)[part])
        text = np.array(owner)[part]
        lead = np.bincount(owner, sizes, len(texts)).astype(np.int64)
        lead = (np.cumsum(lead) - lead)[text]
        return Pieces(text, begins - lead, ends - lead, rows)

    def _rows(self, keys, joined, begins, ends, special) -> np.ndarray:
        if self._index.size > _MOST_PIECES:
            self._forget()
        rows = self._index.find(keys)
        new = np.flatnonzero(rows < 0)
        if new.size:
            distinct, where = np.unique(keys[new], return_index=True)
            where = new[where]
            pieces = [joined[b:e] for b, e in zip(begins[where].tolist(), ends[where].tolist())]
            self._index.add(distinct[self._learn(pieces, special[where])])
            rows[new] = self._index.find(keys[new])
        return rows

    def _learn(self, pieces: list[str], special: np.ndarray) -> np.ndarray:
        """Append the ids of new pieces; returns the order in which they were appended.

        Plain words are encoded together, which is faster; the others one by one.
        """
        blank = " " if self.keeps_space else ""
        joint = [i for i, p in enumerate(pieces) if p.startswith(blank) and p[len(blank) :].isalpha() and special[i] < 0]
        order, ids, sizes = [], [self._ids[: self.offsets[-1]]], []
        for k in range(0, len(joint), 1000):
            group = joint[k : k + 1000]
            got = self.tokenizer.encode(("" if self.keeps_space else " ").join([pieces[i] for i in group]), add_special_tokens=False)
            own = np.bincount(np.array(got.word_ids, np.int64), minlength=len(group))
            if len(own) == len(group) and own.all():  # it was split as expected
                order += group
                ids.append(np.array(got.ids, np.uint32))
                sizes.append(own)
        single = np.setdiff1d(np.arange(len(pieces)), order).tolist()
        encoded = self.tokenizer.encode_batch(["" if special[i] >= 0 else pieces[i] for i in single], add_special_tokens=False)
        found = [e.ids if special[i] < 0 else [int(special[i])] for i, e in zip(single, encoded)]
        ids.append(np.array([x for own in found for x in own], np.uint32))
        sizes.append(np.array([len(own) for own in found], np.int64))
        self._ids = np.concatenate(ids)
        self.offsets = np.concatenate((self.offsets, self.offsets[-1] + np.cumsum(np.concatenate(sizes))))
        return np.array(order + single)

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """Tokens of each piece."""
        return self.offsets[rows + 1] - self.offsets[rows]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and how many each text has."""
        found = self.split(texts)
        sizes = self.counts(found.row)
        ids = self._ids[ranges(self.offsets[found.row], sizes)]
        return ids, np.bincount(found.text, sizes, len(texts)).astype(np.int64)


_loaded: dict[str, PieceVocabulary] = {}


def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of a tokenizer file, kept for the next batches of this Python process."""
    if path not in _loaded:
        _loaded[path] = PieceVocabulary(path)
    return _loaded[path]
