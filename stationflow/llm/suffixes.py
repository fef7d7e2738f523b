"""Sorted suffixes of many short pieces of bytes, by two-stage sorting.

A suffix is *rising* if it is smaller than the suffix one byte further on.  Only
rising suffixes are sorted by comparing their bytes.  The order of the others
follows: one that begins with byte c comes before the rising ones of c, in the
order of the suffixes behind it, so a scan over the bytes in ascending order puts
each in its place.
"""

from __future__ import annotations

import numpy as np

from stationflow.llm.batches import ranges


def _words_at(data: np.ndarray, places: np.ndarray, offset: int) -> np.ndarray:
    """Eight bytes from each place on, as numbers that sort like the bytes."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return words[places + offset].byteswap()


def _next_different(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the next one; the end of a piece is smaller than any byte."""
    n = len(data)
    step = np.empty(n, np.int8)
    step[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    step[ends - 1] = -1
    # inside a run of equal bytes, the first different byte decides
    place = np.where(step != 0, np.arange(n), n)
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``data`` where a string of ``depth`` bytes fits into its piece, ordered by that string.

    Pieces follow one another from ``starts`` on and fill ``data``.  Equal strings
    stand next to each other in any order.
    """
    ends = starts + lengths
    fits = np.maximum(lengths - depth + 1, 0)
    rising = _next_different(data, ends)
    # a suffix that is not rising needs those behind it, up to the next rising one or the end of the piece
    after = np.where(rising, np.arange(len(data)), len(data))
    after[ends - 1] = np.minimum(after[ends - 1], ends - 1)
    after = np.minimum.accumulate(after[::-1])[::-1]
    some = fits > 0
    needed = np.zeros(len(data) + 1, np.int32)
    np.add.at(needed, starts[some], 1)
    np.add.at(needed, after[np.minimum((starts + fits)[some], ends[some] - 1)] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0

    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
    direct = np.flatnonzero(needed & rising)
    if len(direct):
        direct = direct[np.lexsort([_words_at(padded, direct, o) for o in range((depth - 1) // 8 * 8, -1, -8)])]
    by_byte = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))

    before = np.concatenate((np.zeros(1, np.uint8), data[:-1]))
    first = np.zeros(len(data), bool)
    first[starts[lengths > 0]] = True
    follows = needed & ~rising
    follows = np.concatenate((np.zeros(1, bool), follows[:-1])) & ~first  # the place before is to be put by this one
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]

    def pass_on(found: np.ndarray, own: int) -> np.ndarray:
        """Hand the places before ``found`` to the queues of their bytes; return those of the same byte."""
        found = found[follows[found]]
        bytes_before = before[found]
        same = found[bytes_before == own] - 1
        larger = bytes_before > own
        found, bytes_before = found[larger] - 1, bytes_before[larger]
        order = np.argsort(bytes_before, kind="stable")
        found, bytes_before = found[order], bytes_before[order]
        cuts = np.flatnonzero(np.diff(bytes_before)) + 1
        for part in np.split(found, cuts) if len(found) else []:
            queues[data[part[0]]].append(part)
        return same

    # the ends of pieces come first: each puts the last byte of its piece in place
    last = ends[lengths > 0] - 1
    last = last[needed[last]]
    order = np.argsort(data[last], kind="stable")
    for part in np.split(last[order], np.flatnonzero(np.diff(data[last[order]])) + 1) if len(last) else []:
        queues[data[part[0]]].append(part)
    out = []
    for byte in range(256):
        while queues[byte]:
            found = np.concatenate(queues[byte])
            queues[byte] = []
            out.append(found)
            same = pass_on(found, byte)
            if len(same):
                queues[byte].append(same)
        out.append(by_byte[byte])
        pass_on(by_byte[byte], byte)
    found = np.concatenate(out)
    valid = np.zeros(len(data), bool)
    valid[ranges(starts[some], fits[some])] = True
    return found[valid[found]]


def equal_neighbours(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in ``order`` but the first: whether it shares ``depth`` bytes with the place before."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    same = np.ones(max(len(order) - 1, 0), bool)
    for offset in range(0, depth, 8):
        words = _words_at(padded, order, offset)
        if depth - offset < 8:
            words >>= np.uint64(8 * (8 - depth + offset))
        same &= words[1:] == words[:-1]
    return same
