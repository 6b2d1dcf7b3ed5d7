"""Anchors of long repeated byte strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from candela.llm.text import BYTE_VALUES, U64, mix, powers

_PIECE = 1 << 17
_PLACE = U64((1 << 20) - 1)
_PLACES = np.arange(1 << 18, dtype=U64)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cover every string of ``length`` bytes by the runs of strings that share an anchor.

    The anchor of a string is the place of the smallest hash among its
    substrings of ``gram`` bytes, so equal strings have equal anchors. Yields
    ``(start, n, mark, whole)`` for pieces of the data: the first string
    of each run, the number of strings, the hash at the anchor, and the hash of
    all bytes the run covers together with the anchor's place. No string crosses an offset.
    """
    up, down = powers(_PIECE + length + 1)
    ends = offsets[1:]
    last = np.maximum(ends - length + 1, offsets[:-1])
    wide = length - gram + 1
    for lo in range(0, max(0, len(data) - length + 1), _PIECE):
        part = data[lo : lo + _PIECE + length - 1]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        hashes = (sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1]
        low = hashes & ~_PLACE  # the upper bits are random enough to order by
        low |= _PLACES[: len(low)]
        step = 1
        while 2 * step <= wide:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if wide > step:
            low = np.minimum(low[: -(wide - step)], low[wide - step :])
        edge = np.ones(len(low) + 1, bool)
        np.not_equal(low[1:], low[:-1], out=edge[1:-1])
        # Runs also end with the last string that fits into a text, and where a text does.
        near = slice(np.searchsorted(ends, lo, "right"), np.searchsorted(ends, lo + len(part)) + 1)
        for cut in (ends[near], last[near]):
            edge[cut[(cut >= lo) & (cut < lo + len(low))] - lo] = True
        cuts = np.flatnonzero(edge)
        start, stop = cuts[:-1], cuts[1:]
        row = np.searchsorted(ends, lo + start, "right")
        keep = lo + start < last[row]
        start, stop = start[keep], stop[keep]
        place = (low[start] & _PLACE).astype(np.int64)
        whole = mix((sums[stop - 1 + length] - sums[start]) * down[start] + (place - start).astype(U64) * U64(0x9E3779B97F4A7C15))
        yield lo + start, stop - start, mix(hashes[place]), whole
