"""Helpers that turn columns of texts into NumPy arrays, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: An odd multiplier, so that its powers can be undone modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def slices(texts: Sequence[str], limit: int = 250_000) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` characters; a longer text gets its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned integers."""
    h = values.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(n, 1 << 16), factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values``; runs begin at ``starts`` and fill the array.

    Equal runs get equal hashes wherever they stand.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(values))
    terms = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    terms ^= terms >> np.uint64(32)
    terms *= up[: len(values)]
    return mixed(np.add.reduceat(terms, starts) * down[starts])


_WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of ``texts``, and where each text's words begin.

    A word is a run of letters, digits and non-ASCII characters.  The second
    array has one entry more than there are texts.
    """
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = _WORD_BYTES[data]
    begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    ends = np.cumsum([len(x) + 1 for x in encoded])
    offsets = np.concatenate(([0], np.searchsorted(begins, ends)))
    packed = np.cumsum(inside) - 1
    return run_hashes(data[inside], packed[begins]), offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + length - 1``, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.asarray(starts, np.int64) - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return np.repeat(shift, lengths) + np.arange(total)
