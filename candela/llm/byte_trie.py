"""A double-array trie over byte strings, followed from many places of a text at once.

Node ``s`` has a child for byte ``b`` when ``owner[base[s] + b] == s``; that
place is then the child. The arrays are built level by level, and places are
found for many nodes at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candela.llm.text import byte_column


@dataclass
class ByteTrie:
    """The arrays, the place of the root, and the key that ends at each place (-1: none)."""

    base: np.ndarray
    owner: np.ndarray
    key_at: np.ndarray
    root: int

    def step(self, states: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one byte from each state: the new states, and which of them exist."""
        to = self.base[states] + values
        return to, self.owner[to] == states

    def find(self, prefix: bytes) -> int:
        """The state after ``prefix``, or -1."""
        state = np.array([self.root])
        for b in prefix:
            state, there = self.step(state, np.array([b]))
            if not there[0]:
                return -1
        return int(state[0])


def build_trie(keys: pa.Array) -> ByteTrie:
    """The trie of distinct, non-empty binary ``keys``; a key is known by its place among them."""
    data, offsets = byte_column(keys)
    sizes = np.diff(offsets)
    node = np.zeros(len(keys), np.int64)  # node of each key's first bytes, so far
    ends = np.empty(len(keys), np.int64)
    parents, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    live, count = np.arange(len(keys)), 1
    for depth in range(int(sizes.max(initial=0))):
        edges, place = np.unique(node[live] * 256 + data[offsets[live] + depth], return_inverse=True)
        parents.append(edges >> 8)
        values.append(edges & 255)
        node[live] = count + place
        count += len(edges)
        done = sizes[live] == depth + 1
        ends[live[done]] = node[live[done]]
        live = live[~done]
    parent, value = np.concatenate(parents), np.concatenate(values)
    base, size = _places(parent, value, count)
    slot = np.empty(count, np.int64)
    slot[0] = size
    slot[1:] = base[parent] + value
    trie = ByteTrie(
        np.zeros(size + 1, np.int32), np.full(size + 256, -1, np.int32), np.full(size + 1, -1, np.int32), size
    )
    trie.base[slot] = base
    trie.owner[slot[1:]] = slot[parent]
    trie.key_at[slot[ends]] = np.arange(len(keys))
    return trie


def _places(parent: np.ndarray, value: np.ndarray, count: int) -> tuple[np.ndarray, int]:
    """A base for each node so that no two children share a place, and the number of places.

    All nodes still without one try a random base at once. A node takes it when all its
    children's places are free and no other node claimed one of them. Nodes
    with many children go first, while most places are free.
    """
    rng = np.random.default_rng(0)
    size = 2 * len(parent) + 1024
    free = np.ones(size, bool)
    claim = np.empty(size, np.int64)
    base = np.zeros(count, np.int64)
    children = np.bincount(parent, minlength=count)
    for least in (64, 16, 4, 1):
        edges = np.flatnonzero((children[parent] >= least) & (base[parent] == 0))
        while len(edges):
            nodes = parent[edges]
            base[nodes] = 0
            base[np.unique(nodes)] = rng.integers(1, size - 256, len(np.unique(nodes)))
            to = base[nodes] + value[edges]
            claim[to] = edges
            lost = np.zeros(count, bool)
            lost[nodes[~free[to] | (claim[to] != edges)]] = True
            open_ = lost[nodes]
            free[to[~open_]] = False
            edges = edges[open_]
    return base, size
