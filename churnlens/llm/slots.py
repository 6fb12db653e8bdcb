"""Bitmaps of fixed size that tell which of many hashes cannot be in a set, or cannot be common."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import slices, texts

BITS = 1 << 25
FREQUENCY_BITS = 27
PART_KEYS = 4_000_000


def slot_map(hashes: DataFrame, bits: int = BITS) -> np.ndarray:
    """Bitmap of ``bits`` bits, a power of two, in which the single long column of ``hashes`` sets one bit each.

    Spark joins the bits in 64-bit words, so at most ``bits / 64`` rows (0.5
    million by default) reach the driver however many hashes there are. A
    fuller map lets more through, which costs time and never changes a result.
    """
    slot = F.pmod(hashes.columns[0], F.lit(bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = hashes.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def may_hold(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for the hashes that are surely not in the set that ``slots`` was made from."""
    slot = hashes & np.uint64(len(slots) * 64 - 1)
    return (slots[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def often(keys: np.ndarray, least: Sequence[int], bits: int) -> bytes:
    """Bitmaps of ``2 ** bits`` bits, one for each number in ``least``, of the 32-bit ``keys`` found so often.

    The leading bits of a key name its bit. ``keys`` are sorted in place: then
    a key is frequent if the same one stands so many places further on, and no
    counts are held beside the keys.
    """
    keys.sort()
    packed = []
    for number in least:
        first = keys[: max(0, len(keys) - number + 1)]
        one = np.zeros(1 << bits, bool)
        one[first[first == keys[number - 1 :]] >> np.uint32(32 - bits)] = True
        packed.append(np.packbits(one, bitorder="little").tobytes())
    return b"".join(packed)


def frequency_maps(
    docs: DataFrame,
    keys_of: Callable[[list[bytes]], np.ndarray],
    n_keys: int,
    least: Sequence[int],
    chosen: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter,
) -> np.ndarray:
    """A bitmap for each number in ``least``, in which the keys found so often set their bits.

    ``keys_of`` gives the 64-bit keys of some texts, with repeats; ``n_keys``
    is about their number in all ``docs``, and ``chosen`` may leave rows out.
    Keys travel as packed 32-bit
    numbers, dealt out by their leading bits, and every part returns its piece
    of the maps. The maps have ``2 ** FREQUENCY_BITS`` bits whatever the
    input; the fuller they are, the more rare keys pass for common ones.
    """
    part_bits = min(FREQUENCY_BITS - 3, max(4, (n_keys // PART_KEYS).bit_length()))
    piece_bits = FREQUENCY_BITS - part_bits

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(chosen(batches)):
            keys = np.sort(keys_of(texts(batch)))
            part = (keys >> np.uint64(64 - part_bits)).astype(np.int64)
            short = (keys >> np.uint64(32 - part_bits)).astype("<u4")
            cuts = np.searchsorted(part, np.arange((1 << part_bits) + 1))
            found = [(i, short[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            columns = [pa.array([i for i, _ in found], pa.int32()), pa.array([k for _, k in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "keys"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, keys in zip(batch.column("part").to_pylist(), batch.column("keys"), strict=True):
                parts.setdefault(part, []).append(np.frombuffer(keys.as_buffer(), "<u4"))
        while parts:
            part, pieces = parts.popitem()
            keys = np.concatenate(pieces)
            del pieces
            packed = often(keys, least, piece_bits)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], ["part", "maps"])

    dealt = docs.mapInArrow(deal, "part int, keys binary").repartition(1 << part_bits, "part")
    out = np.zeros((len(least), 1 << part_bits, 1 << (piece_bits - 3)), np.uint8)
    for row in dealt.mapInArrow(count, "part int, maps binary").collect():
        out[:, row.part] = np.frombuffer(row.maps, np.uint8).reshape(len(least), -1)
    return out.reshape(len(least), -1)


def is_frequent(one_map: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that were surely found less often than the map's number."""
    slot = (keys >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
    return (one_map[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
