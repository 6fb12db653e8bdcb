"""Parity sketches of sets, and the keys under which similar sets meet.

A sketch has one bit for each of many slots; every member of the set flips the
bit of its slot. Two sketches differ in at most as many bits as the sets
differ in members. Sets with a Jaccard similarity of at least t differ in at
most (1 - t) / (1 + t) of the sum of their sizes. So if a sketch is cut into
more blocks than that, similar sets agree on some whole block.

Blocks have a slot for every hash, since with few slots different sets agree on
many blocks by chance. Their bits are never laid out: the XOR of the slots whose
bit is set names a block's content.

Sizes fall into bands whose bounds grow by 1 / t, so that similar sets are in
the same band or in neighbouring ones. A set is sketched for its own band and
for the one below, where it meets smaller sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from churnlens.llm.words import mixed

SHORT_WORDS = 4


def short_sketch(members: np.ndarray, n_words: int = SHORT_WORDS) -> np.ndarray:
    """Parity sketch of ``n_words`` 64-bit words, a power of two, to compare two sets at once."""
    words = np.zeros(n_words, np.uint64)
    word = (members >> np.uint64(8) & np.uint64(n_words - 1)).astype(np.int64)
    np.bitwise_xor.at(words, word, np.uint64(1) << (members & np.uint64(63)))
    return words


class SketchKeys:
    """Block keys for sets that reach ``percent`` per cent Jaccard similarity."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        bounds = [1]
        while bounds[-1] <= largest:
            bounds.append(bounds[-1] * 100 // percent + 1)
        self.bounds = np.array(bounds)

    def most_different(self, size: int, other: int) -> int:
        """Most members in which two similar sets of these sizes can differ."""
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def blocks(self, members: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
        """For each band: keys of the blocks in use, the most members in which a similar set can differ,
        and a key for nearly empty sketches, or 0.

        ``members`` are sorted hashes, so every block is a run of them. There
        are twice as many blocks as needed, so that every set can leave out
        half of them, as :meth:`keys` does.
        """
        size, found = len(members), []
        band = int(np.searchsorted(self.bounds, size, "right")) - 1
        for home in range(max(band - 1, 0), band + 1):
            top = int(self.bounds[home + 1]) - 1
            differ = self.most_different(size, size * 100 // self.percent if home == band else top)
            if not differ:
                continue
            blocks = 2 * (self.most_different(top, top * 100 // self.percent) + 1)
            block = (members >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            used = block[first]
            keys = mixed(np.bitwise_xor.reduceat(members, first) + np.uint64(home << 40) + used)
            found.append((keys, differ, home + 1 if len(used) <= differ else 0))
        return found

    def keys(self, members: np.ndarray, frequency: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Keys under which a set meets every different set that is similar to it.

        ``frequency`` gives 0 for keys that no other set has, and more for
        more common ones. All sets leave out the most common keys first. Two
        sets that differ in d members agree on at least one of the d + 1
        rarest keys of each, unless both sketches are nearly empty. Keys that
        no other set has take up room among these but need not be returned.
        """
        found = []
        for keys, differ, empty in self.blocks(members):
            rank = frequency(keys).astype(np.uint64)
            if len(keys) > differ + 1:
                rarest = np.argpartition(rank << np.uint64(60) | keys >> np.uint64(4), differ)[: differ + 1]
                keys, rank = keys[rarest], rank[rarest]
            found.append(keys[rank > 0])
            if empty:
                found.append(mixed(np.array([empty], np.uint64)))
        return np.concatenate(found) if found else np.zeros(0, np.uint64)
