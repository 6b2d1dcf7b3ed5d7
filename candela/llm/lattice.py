"""The lattice of all ways to write a text with the pieces of a fixed vocabulary.

Many characters stand side by side in no piece, a letter and a space for one,
so a text falls apart into units that are segmented on their own. Equal units are worked out once per
batch. A node of the lattice is a place in a unit, an edge is a piece between
two places.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from candela.llm.byte_trie import ByteTrie, build_trie
from candela.llm.text import U64, distinct, gather, mix, run_hashes

# Weight that each byte of a piece adds in the forward pass, so that sums over
# long units stay near 1; taken out again in the logarithm.
_LIFT = 20.0
_RESCALE = 16


@dataclass
class Pieces:
    """A vocabulary: the bytes of each piece by id, and the ids of the 256 single-byte pieces."""

    pieces: list[bytes]
    first_byte_id: int

    @cached_property
    def trie(self) -> tuple[ByteTrie, np.ndarray]:
        """A trie of the pieces that are more than a single-byte piece, and the id of each of its keys."""
        single = range(self.first_byte_id, self.first_byte_id + 256)
        known = {piece: i for i, piece in enumerate(self.pieces) if piece and i not in single}
        return build_trie(pa.array(known, pa.binary())), np.array(list(known.values()), np.int32)

    @cached_property
    def joined(self) -> np.ndarray:
        """Which byte may follow which inside a piece; elsewhere a text can be cut."""
        pairs = np.zeros((256, 256), bool)
        for piece in self.pieces:
            pairs[list(piece[:-1]), list(piece[1:])] = True
        return pairs

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' bytes laid end to end, with offsets."""
        sizes = np.cumsum([0, *map(len, self.pieces)])
        return np.frombuffer(b"".join(self.pieces), np.uint8), sizes

    def rank_weights(self) -> np.ndarray:
        """Probabilities that fall with a piece's rank; single bytes weigh least.

        The public vocabulary orders its pieces by use but holds no
        probabilities, so the usual inverse-rank law stands in for them.
        """
        rank = np.arange(len(self.pieces), dtype=float) - self.first_byte_id - 255
        weight = 1 / (np.maximum(rank, 1) + 10)
        weight[: self.first_byte_id + 256] = 1 / (10 * len(rank))
        return weight / weight.sum()


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """The pieces of a SentencePiece model file's content, its space mark read as a space."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(sp.get_piece_size())
    first = next(i for i in ids if sp.is_byte(i))
    pieces = [
        b"" if sp.is_control(i) or sp.is_unknown(i) else bytes([i - first]) if sp.is_byte(i)
        else sp.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    return Pieces(pieces, first)


def units(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the units: cut between characters that no piece holds side by side, and at texts' ends."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~pieces.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    return cuts[:-1], cuts[1:]


class Lattice:
    """Edges of all distinct units of a batch, by the node they end at."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, pieces: Pieces):
        self.pieces = pieces
        self.starts, self.ends = units(data, offsets, pieces)
        holder, self.unit_of = distinct(run_hashes(data, self.starts, self.ends))
        sizes = self.ends[holder] - self.starts[holder]
        order = np.argsort(-sizes, kind="stable")  # long units first: those still open form a prefix
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.unit_of = place[self.unit_of] if len(order) else self.unit_of
        holder, self.sizes = holder[order], sizes[order]
        text, at = gather(data, self.starts[holder], self.ends[holder])
        self.base = at[:-1] + np.arange(len(holder))  # a unit of n bytes has n + 1 nodes
        self._link(text, at)

    def _link(self, text: np.ndarray, at: np.ndarray) -> None:
        trie, ids = self.pieces.trie
        unit = np.repeat(np.arange(len(self.sizes)), self.sizes)
        stop = at[1:][unit]
        found = []
        pos, node, length = np.arange(len(text)), np.full(len(text), trie.root, np.int32), 0
        char = np.flatnonzero((text & 0xC0) != 0x80)
        known = np.zeros(len(text), bool)  # the character that starts here is a piece itself
        width = np.diff(np.append(char, len(text)))
        size = np.zeros(len(text), np.int64)
        size[char] = width
        while len(pos):
            node, live = trie.step(node, text[pos + length])
            length += 1
            pos, node = pos[live], node[live]
            piece = trie.key_at[node]
            hit = piece >= 0
            found.append((pos[hit], length, ids[piece[hit]]))
            known[pos[hit][size[pos[hit]] == length]] = True
            more = pos + length < stop[pos]
            pos, node = pos[more], node[more]
        # A character that is no piece is written byte by byte.
        spell = np.flatnonzero(~np.repeat(known[char], width)) if len(char) else np.arange(len(text))
        if len(char) and char[0] > 0:
            spell = np.append(np.arange(char[0]), spell + char[0])
        found.append((spell, 1, self.pieces.first_byte_id + text[spell].astype(np.int32)))
        nodes = len(text) + len(self.sizes)
        degree = np.zeros(nodes + 1, np.int64)
        for pos, length, _ in found:
            degree[pos + unit[pos] + length] += 1
        self.first = np.concatenate([[0], np.cumsum(degree[:-1])])
        fill = self.first[:-1].copy()
        self.origin = np.empty(self.first[-1], np.int64)
        self.piece = np.empty(self.first[-1], np.int32)
        for pos, length, piece in found:
            node = pos + unit[pos]
            slot = fill[node + length]
            fill[node + length] += 1
            self.origin[slot], self.piece[slot] = node, piece

    def forward(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum over all segmentations of each unit, for each column of piece ``weights``.

        Returns the logarithm of the sums, one row a unit, and for the first
        column each edge's share of the sum at the node it ends at.
        """
        lifted = weights * (_LIFT ** np.diff(self.pieces.flat[1]))[:, None]
        total = np.zeros((len(self.first) - 1, weights.shape[1]))
        total[self.base] = 1.0
        log = np.zeros((len(self.sizes), weights.shape[1]))
        share = np.zeros(len(self.piece))
        open_units = len(self.sizes)
        for step in range(1, int(self.sizes[0]) + 1 if open_units else 0):
            open_units = int(np.searchsorted(-self.sizes[:open_units], -step, "right"))
            node = self.base[:open_units] + step
            edge, last = self.first[node], self.first[node + 1]
            row = np.arange(open_units)
            parts = []
            while len(row):
                live = edge < last
                row, edge, last = row[live], edge[live], last[live]
                value = total[self.origin[edge]] * lifted[self.piece[edge]]
                total[node[row]] += value
                parts.append((edge, row, value[:, 0]))
                edge = edge + 1
            for edge, row, value in parts:
                share[edge] = value / np.maximum(total[node[row], 0], 1e-300)
            if step % _RESCALE == 0:
                back = node[:, None] - np.arange(min(step, self.pieces.longest + 1))
                top = total[back].max(axis=1)
                top[top == 0] = 1.0
                total[back] /= top[:, None, :]
                log[:open_units] += np.log(top)
        end = total[self.base + self.sizes]
        with np.errstate(divide="ignore"):
            log += np.log(end) - self.sizes[:, None] * np.log(_LIFT)
        return log, share

    def sample(self, share: np.ndarray, seeds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation of every text, walking each unit from its end to its start.

        ``seeds`` has a 64-bit value for each text. A draw depends only on the
        text's seed and the place in it, so it is the same in any batch.
        Returns the piece ids of all texts and the offsets of each text's ids.
        """
        degree = np.diff(self.first)
        reach = share.copy()  # cumulated shares within each node
        nodes = np.flatnonzero(degree > 1)
        for k in range(1, int(degree.max(initial=0))):
            nodes = nodes[degree[nodes] > k]
            reach[self.first[nodes] + k] += reach[self.first[nodes] + k - 1]
        reach[self.first[1:][degree > 0] - 1] = 2.0  # the last edge takes what rounding leaves
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(self.starts, offsets)))
        at = np.zeros(int(offsets[-1]) + 1, np.int32)
        base, end = self.base[self.unit_of], self.ends
        node = base + self.sizes[self.unit_of]
        seed, begin = seeds[text_of], offsets[text_of]
        while len(node):
            draw = (mix(seed + (end - begin).astype(U64) * U64(0x9E3779B97F4A7C15)) >> U64(11)) * 2.0**-53
            edge = self.first[node]
            look = np.flatnonzero(draw >= reach[edge])
            while len(look):
                edge[look] += 1
                look = look[draw[look] >= reach[edge[look]]]
            at[end] = self.piece[edge] + 1
            source = self.origin[edge]
            end = end - (node - source)
            live = source > base
            node, base, end, seed, begin = source[live], base[live], end[live], seed[live], begin[live]
        used = np.flatnonzero(at)
        return at[used] - 1, np.searchsorted(used, offsets, "right")
