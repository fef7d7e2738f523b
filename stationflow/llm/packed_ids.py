"""Word-aligned packing of token ids (Simple-8b).

Each 64-bit word holds a 4-bit selector and 60 bits of ids that share one width:
sixty 1-bit ids, or five 12-bit ones, up to a single id of 60 bits, the escape
for ids that no other width takes.  Ids are packed in blocks; a table tells where
each block's words begin, so that blocks decode independently and all words with
the same selector decode in one NumPy step.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Ids per word and bits per id, by selector.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
_PER_WORD = np.array([n for n, _ in PACKINGS])
#: The smallest id too wide for each packing, and the rank of its width.
_LIMITS = np.array([1 << width for _, width in PACKINGS], np.uint64)
#: That rank for every id below 2**16.
_SMALL = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)


def _ranks(ids: np.ndarray) -> np.ndarray:
    """The rank of the width that each id needs."""
    ranks = _SMALL[(ids & np.uint64(len(_SMALL) - 1)).astype(np.int64)]
    large = np.flatnonzero(ids >= len(_SMALL))
    ranks[large] = np.searchsorted(_LIMITS, ids[large], "right")
    return ranks


def _packings(ranks: np.ndarray) -> np.ndarray:
    """For a word that begins at each id, the selector that holds most ids; ``ranks``: the width each id needs."""
    chosen, widest, size = np.full(len(ranks), len(PACKINGS) - 1, np.uint8), ranks, 1
    for selector in range(len(PACKINGS) - 1, -1, -1):
        more = PACKINGS[selector][0] - size
        if more:  # the widest of a longer run is that of two shorter ones
            longer = widest.copy()
            np.maximum(widest[:-more], widest[more:], out=longer[:-more])
            widest, size = longer, size + more
        chosen[widest <= selector] = selector
    return chosen


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all ids, and the index of each block's first word (one more at the end).

    All blocks advance together: each takes the packing that holds most of its
    next ids, until every block is used up.  What a last word lacks is padding.
    """
    ids = np.asarray(ids, np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + _PER_WORD[0]), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[: len(ids)] = ids
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    padded = padded.reshape(-1)
    best = _packings(_ranks(padded))
    places = np.arange(len(padded))
    after = places + _PER_WORD[best]
    spare = after.reshape(blocks, -1)[:, BLOCK:]
    spare[:] = places.reshape(blocks, -1)[:, BLOCK:]  # a block that is used up stays where it is
    used, at = np.zeros(len(padded), bool), np.arange(blocks) * (BLOCK + _PER_WORD[0])
    while (at % (BLOCK + _PER_WORD[0]) < BLOCK).any():
        for _ in range(16):
            used[at] = True
            at = after[at]
    used = used.reshape(blocks, -1)
    used[:, BLOCK:] = False
    used[-1, len(ids) - (blocks - 1) * BLOCK :] = False
    begins = np.flatnonzero(used)
    selectors = best[begins]
    words = selectors.astype(np.uint64)
    for selector in np.unique(selectors):
        count, width = PACKINGS[selector]
        rows = np.flatnonzero(selectors == selector)
        held, at = words[rows], begins[rows]
        for k in range(count):
            held |= padded[at + k] << np.uint64(4 + k * width)
        words[rows] = held
    first = np.arange(blocks) * (BLOCK + _PER_WORD[0])
    return words, np.append(np.searchsorted(begins, first), len(words))


def unpack(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` turned into ``words`` and ``blocks``."""
    own = (words & np.uint64(15)).astype(np.int64)
    counts = _PER_WORD[own]
    running = np.cumsum(counts) - counts
    sizes = np.diff(blocks)
    block = np.repeat(np.arange(len(sizes)), sizes)
    begins = running - np.repeat(running[blocks[:-1]], sizes) + block * BLOCK if len(words) else running
    out = np.zeros(n + _PER_WORD[0], np.uint64)
    end = np.minimum((block + 1) * BLOCK, n)
    for selector in np.unique(own):
        count, width = PACKINGS[selector]
        rows = np.flatnonzero(own == selector)
        for k in range(count):
            at = begins[rows] + k
            inside = at < end[rows]
            out[at[inside]] = (words[rows[inside]] >> np.uint64(4 + k * width)) & np.uint64((1 << width) - 1)
    return out[:n]
