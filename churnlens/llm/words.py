"""Words of whole texts as hash arrays, computed straight from Arrow's text buffers.

A word is a run of bytes other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). In UTF-8 these bytes never
occur inside another character, so working on bytes gives the same words as
working on characters.

Hashes are 64 bits wide and depend only on the word, never on the process,
the batch or the position, so every task computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 15

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.ones(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 64, 256, np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES * 2), _powers(_INVERSE, PIECE_BYTES * 2)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; a null text is an empty one."""
    return [x or b"" for x in batch.column(column).cast(pa.large_binary()).to_pylist()]


def hash_words(
    values: list[bytes], fold_case: bool = False, letters_only: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``values`` in order, and the number of words in each value.

    ``fold_case`` treats A-Z as a-z. ``letters_only`` lets ASCII punctuation
    part words like blanks do.
    """
    data = np.frombuffer(b" ".join(values) + b" ", np.uint8)
    table = _FOLDED if fold_case else _BYTE
    blank = (_LETTERS if letters_only else _BLANK)[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(data) and not blank[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[::2], edge[1::2]
    out = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        first = int(starts[word])
        last = max(word + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        size = int(ends[last - 1]) - first
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[first : first + size]] * up[:size], out=sums[1:])
        a, b = starts[word:last] - first, ends[word:last] - first
        out[word:last] = mixed((sums[b] - sums[a]) * down[a])
        word = last
    bounds = np.cumsum([0, *(len(v) + 1 for v in values)])
    return out, np.diff(np.searchsorted(starts, bounds))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries of ``words``; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mixed(out)


def whole_windows(counts: np.ndarray, size: int) -> np.ndarray:
    """Positions in the joined word array at which a window of ``size`` words of one text starts."""
    starts = np.cumsum(counts) - counts
    room = np.maximum(counts - size + 1, 0)
    return np.repeat(starts - (np.cumsum(room) - room), room) + np.arange(int(room.sum()))
