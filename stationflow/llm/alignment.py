"""Longest common subsequences, a whole row of the table at a time in the bits of an integer."""

from __future__ import annotations

from collections.abc import Sequence


def common_length(a: Sequence[int], b: Sequence[int], band: int | None = None) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``.

    With ``band``, only equal items whose positions differ by at most ``band``
    can be matched, which is enough when few items may stay unmatched.
    """
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for j, y in enumerate(b):
        match = places.get(y)
        if match is None:
            continue
        if band is not None:
            match &= ((1 << (2 * band + 1)) - 1) << (j - band) if j >= band else (1 << (j + band + 1)) - 1
        taken = row & match
        row = ((row + taken) | (row - taken)) & full
    return len(a) - row.bit_count()
