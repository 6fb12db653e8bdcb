"""Remove lines that many documents repeat, such as navigation, licences and footers.

The repeated lines are indexed by minimal perfect hash functions: each line's
64-bit hash leads to one slot of compact arrays, without the lines and without
empty slots. The index is cut into shards of bounded size in the shared folder.
Documents look their lines up in these arrays where they are, so no text is
shuffled, and a line that a third of all documents hold costs no more than any
other.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.llm.shared import read_file, write_file
from churnlens.llm.words import mixed, slices, texts
from churnlens.sources.storage import work_path

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
SHARD_LINES = 1_000_000
SHARDS_IN_MEMORY = 4


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1, in about four bits a key.

    Each level has two bits a key and keeps the keys that are alone on their
    bit; the others move on to the next level. A key's slot is the number of
    set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        words = np.concatenate([np.zeros(0, np.uint64), *levels])
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        self.words = words

    @staticmethod
    def _bits(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return (mixed(keys + seed) % np.uint64(words * 64)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = len(keys) // 32 + 1
            bits = cls._bits(keys, len(levels), words)
            alone = np.bincount(bits, minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64))
            keys = keys[~alone[bits]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 or any slot for a key that is not in the set."""
        out = np.full(len(keys), -1, np.int64)
        open_, first = np.arange(len(keys)), 0
        for level, words in enumerate(self.levels):
            bits = self._bits(keys[open_], level, len(words))
            word, bit = self.words[first + (bits >> 6)], (bits & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (self.before[first + (bits >> 6)] + below)[hit]
            open_ = open_[~hit]
            first += len(words)
        return out


def line_hashes(lines: list[bytes], min_length: int = MIN_LENGTH) -> np.ndarray:
    """Hash of each line's key, or 0 where the key is shorter than ``min_length`` characters.

    The key is the line without ASCII blanks at both ends, A-Z as a-z.
    """
    out = []
    for line in lines:
        key = line.strip().lower()
        size = len(key)
        long_enough = size >= 4 * min_length or size >= min_length and len(key.decode("utf-8", "replace")) >= min_length
        out.append(xxhash.xxh3_64_intdigest(key) or 1 if long_enough else 0)
    return np.array(out, np.uint64)


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Lines found in at least ``min_documents`` documents: hash, documents, largest doc_id holding it.

    A task sums up its own documents first, so a line in a third of all
    documents is a few rows in the shuffle.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [np.unique(line_hashes(text.split(b"\n"), min_length)) for text in texts(batch)]
            hashes = np.concatenate(found)
            owner = np.repeat(ids, [len(x) for x in found])
            hashes, owner = hashes[hashes > 0], owner[hashes > 0]
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)[: len(hashes)])
            columns = [hashes[last].view(np.int64), np.diff(last, prepend=-1), owner[last].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["line", "documents", "keeper"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    rows = rows.mapInArrow(count, "line long, documents long, keeper long")
    rows = rows.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
    return rows.where(F.col("documents") >= min_documents)


def write_line_index(spark: SparkSession, lines: DataFrame, shard_lines: int = SHARD_LINES) -> tuple[str, int]:
    """Write the shards of the index and return their folder and number.

    A task that runs again writes the same shard to a new file; the rows that
    reach the driver, one per shard, name the files that count.
    """
    lines = lines.checkpoint()
    folder = work_path(spark, "line-index")
    shards = lines.count() // shard_lines + 1

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=arrow)
        column = {name: table.column(name).to_numpy() for name in table.column_names}
        for shard in np.unique(column["shard"]).tolist():
            own = column["shard"] == shard
            keys = column["line"][own].view(np.uint64)
            index = PerfectHash.build(keys)
            slot = index.slots(keys)
            arrays = {f"level{i}": words for i, words in enumerate(index.levels)}
            for name, values in (("fingerprint", keys), ("keeper", column["keeper"][own]), ("documents", column["documents"][own])):
                arrays[name] = np.empty_like(values)
                arrays[name][slot] = values
            file, name = io.BytesIO(), f"{shard}-{uuid.uuid4().hex}.npz"
            np.savez(file, **arrays)
            write_file(folder, name, file.getvalue())
            yield pa.RecordBatch.from_pydict({"shard": [shard], "name": [name]})

    arrow = pa.schema([("line", pa.int64()), ("documents", pa.int64()), ("keeper", pa.int64()), ("shard", pa.int64())])
    parts = lines.withColumn("shard", F.pmod("line", F.lit(shards))).repartition(shards, "shard")
    files = {r.shard: r.name for r in parts.mapInArrow(build, "shard long, name string").collect()}
    return folder, [files.get(i) for i in range(shards)]


@lru_cache(SHARDS_IN_MEMORY)
def _shard(folder: str, name: str) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    with np.load(io.BytesIO(read_file(folder, name))) as file:
        index = PerfectHash([file[f"level{i}"] for i in range(len(file.files) - 3)])
        return index, file["fingerprint"], file["keeper"]


def keepers(hashes: np.ndarray, folder: str, files: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each line hash whether only one document keeps the line, and which."""
    repeated, out = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    shard = hashes.view(np.int64) % len(files)
    for number in np.unique(shard[hashes > 0]).tolist():
        if files[number]:
            index, fingerprint, keeper = _shard(folder, files[number])
            own = np.flatnonzero((shard == number) & (hashes > 0))
            slot = index.slots(hashes[own])
            hit = (slot >= 0) & (fingerprint[slot] == hashes[own])
            repeated[own[hit]], out[own[hit]] = True, keeper[slot[hit]]
    return repeated, out


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and the columns ``n_lines`` and ``n_dropped``.

    A line of at least ``min_length`` characters that at least
    ``min_documents`` documents hold stays only in the largest ``doc_id``, as
    often as it occurs there. A null text counts as empty, which is one empty
    line. Documents with a null ``doc_id`` keep all lines and count nowhere.
    Other columns are returned as they are, but for earlier ones named
    ``n_lines`` or ``n_dropped``.
    """
    docs = docs.drop("n_lines", "n_dropped")
    folder, files = write_line_index(spark, repeated_lines(docs, min_length, min_documents))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = [text.split(b"\n") for text in texts(batch)]
            sizes = np.array([len(x) for x in split])
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            repeated, keeper = keepers(line_hashes([line for x in split for line in x], min_length), folder, files)
            gone = repeated & (keeper != np.repeat(ids, sizes)) & np.repeat(known, sizes)
            ends = np.cumsum(sizes)
            dropped = np.add.reduceat(gone, ends - sizes, dtype=np.int64)
            for i in np.flatnonzero(dropped).tolist():
                lost = gone[ends[i] - sizes[i] : ends[i]].tolist()
                split[i] = [line for line, out in zip(split[i], lost, strict=True) if not out]
            kept = pa.array([b"\n".join(x) for x in split], pa.binary()).cast(pa.string(), safe=False)
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", kept)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()), pa.array(dropped)], [*batch.schema.names, "n_lines", "n_dropped"]
            )

    added = StructType().add("n_lines", "long").add("n_dropped", "long")
    return docs.mapInArrow(clean, StructType([*docs.schema.fields, *added.fields]))
