"""The piece lattice against a plain list of all segmentations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from candela.llm.lattice import Lattice, Pieces
from candela.llm.text import U64, mix

# An invented vocabulary: one empty control piece, the 256 bytes, then longer pieces by rank.
PIECES = Pieces([b"", *(bytes([i]) for i in range(256)), b"a", b"b", b" ", b"ab", b"aba", b" a", b"bab", "é".encode()], 1)


def segmentations(text: bytes):
    """All ways to write ``text``; a character that is no piece is spelt in bytes."""
    whole = {p: i for i, p in enumerate(PIECES.pieces) if i > 256}
    if not text:
        yield ()
        return
    width = len(text.decode()[0].encode())
    if text[:width] not in whole:
        for rest in segmentations(text[width:]):
            yield (*(1 + b for b in text[:width]), *rest)
    for piece, i in whole.items():
        if text.startswith(piece):
            for rest in segmentations(text[len(piece) :]):
                yield (i, *rest)


def read(texts, weights):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    lattice = Lattice(data, offsets, PIECES)
    return lattice, offsets, lattice.forward(weights)


def test_sums_and_samples_equal_all_segmentations():
    texts = [t.encode() for t in ("abababab ab", "a", "xaba é", "ab" * 9 + "日 a")]
    weights = np.random.default_rng(2).random((len(PIECES.pieces), 2))
    lattice, offsets, (log, share) = read(texts, weights)
    first = np.searchsorted(lattice.starts, offsets)
    for k, text in enumerate(texts):
        ways = np.array([[weights[list(s), c].prod() for c in (0, 1)] for s in segmentations(text)])
        assert log[lattice.unit_of[first[k] : first[k + 1]]].sum(axis=0) == pytest.approx(np.log(ways.sum(axis=0)))

    draws = 4000
    lattice, offsets, (_, share) = read([texts[0]] * draws, weights)
    ids, at = lattice.sample(share, mix(np.arange(draws, dtype=U64)), offsets)
    seen = Counter(tuple(ids[i:j].tolist()) for i, j in zip(at[:-1], at[1:]))
    chance = defaultdict(float)
    for way in segmentations(texts[0]):
        chance[way] += weights[list(way), 0].prod()
    total = sum(chance.values())
    assert set(seen) <= set(chance)
    for way, weight in chance.items():
        expected = weight / total
        assert abs(seen[way] / draws - expected) < 5 * (expected / draws) ** 0.5 + 1e-3
