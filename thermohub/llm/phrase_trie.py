"""Matching many phrases at every place of a text at once, with a double-array trie over bytes.

The trie is two arrays: a state's child for a byte lies at ``base[state] + byte``, and ``check``
there names the state it belongs to. So one step of numpy moves all places of a text on by a byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROOT = 0
LABELS = 256


class Trie(NamedTuple):
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    def walk(self, key: bytes, state: int = ROOT) -> int:
        """The state behind a key, or -1."""
        for byte in key:
            child = int(self.base[state]) + byte
            if self.check[child] != state:
                return -1
            state = child
        return state

    def match(self, text: np.ndarray, at: np.ndarray, states: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which of the places ``at`` start a key that ends before a byte marked in ``ends``.

        ``states`` are the states to start from, -1 for none. At most one end may fit a place.
        """
        found = np.zeros(len(at), bool)
        place = np.flatnonzero(states >= 0)
        at, states = at[place], states[place]
        while len(place):
            child = self.base[states] + text[at]
            there = self.check[child] == states
            place, at, states = place[there], at[there] + 1, child[there]
            found[place[self.accepts[states] & ends[at]]] = True
        return found


def tree(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie of sorted keys as edges in order of their parents: parent and label of each node, and each key's node."""
    sizes = np.array([len(key) for key in keys], np.int64)
    data = np.frombuffer(b"".join(keys), np.uint8)
    offsets = np.cumsum(sizes) - sizes
    node, nodes = np.zeros(len(keys), np.int64), 1
    parents, labels = [], []
    depth, open_ = 0, np.flatnonzero(sizes > 0)
    while len(open_):
        parent, label = node[open_], data[offsets[open_] + depth]
        first = np.ones(len(open_), bool)
        first[1:] = (parent[1:] != parent[:-1]) | (label[1:] != label[:-1])
        node[open_] = nodes + np.cumsum(first) - 1
        parents.append(parent[first])
        labels.append(label[first])
        nodes += int(first.sum())
        depth += 1
        open_ = open_[sizes[open_] > depth]
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
    return join(parents, np.int64), join(labels, np.int64), node


def bases(parent: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for every node such that no two edges share a slot, and the number of slots.

    Nodes with many children take places at random while there is most room; those with a single
    child fill the gaps.
    """
    nodes = len(parent) + 1
    fan = np.bincount(parent, minlength=nodes)
    first = np.cumsum(fan) - fan
    size = 2 * nodes + 4 * LABELS
    base, used = np.zeros(nodes, np.int64), np.zeros(size, bool)
    owner = np.empty(size, np.int64)
    pick = np.random.default_rng(3)
    for width in range(int(fan.max(initial=0)), 1, -1):
        open_, rounds = np.flatnonzero(fan == width), 0
        while len(open_):
            tried = pick.integers(1, size - LABELS, len(open_))
            slots = tried[:, None] + label[first[open_][:, None] + np.arange(width)]
            owner[slots] = np.arange(len(open_))[:, None]
            fits = ~used[slots].any(1) & (owner[slots] == np.arange(len(open_))[:, None]).all(1)
            base[open_[fits]] = tried[fits]
            used[slots[fits]] = True
            open_, rounds = open_[~fits], rounds + 1
            if rounds % 64 == 0:
                used, owner, size = np.concatenate([used, np.zeros(size, bool)]), np.empty(2 * size, np.int64), 2 * size
    single = np.flatnonzero(fan == 1)
    base[single] = np.flatnonzero(~used[LABELS:])[: len(single)] + LABELS - label[first[single]]
    return base, size


def build(keys: list[bytes]) -> Trie:
    """The trie of keys that are sorted by their bytes, without repeats."""
    parent, label, ends = tree(keys)
    place, size = bases(parent, label)
    slot = np.concatenate([[ROOT], place[parent] + label])
    base, check, accepts = np.zeros(size + LABELS, np.int32), np.full(size + LABELS, -1, np.int32), np.zeros(size + LABELS, bool)
    base[slot] = place
    check[slot[1:]] = slot[parent]
    accepts[slot[ends]] = True
    return Trie(base, check, accepts)
