"""Near-duplicate documents: all pairs whose word shingles overlap by a given share, and their groups.

Every document is the set of its runs of five words. Parity sketches of these
sets (see :mod:`churnlens.llm.sketches`) bring similar sets together under
common keys; the overlap is then counted on the sets themselves. No similar
pair is lost. Within a large group of copies not every pair is compared: sets
that are already connected need no further link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.sketches import SHORT_WORDS, SketchKeys, short_sketch
from churnlens.llm.slots import frequency_maps, is_frequent, may_hold, slot_map
from churnlens.llm.words import hash_windows, hash_words, mixed, slices, texts
from churnlens.sources.storage import work_path, write_snapshot

SHINGLE_WORDS = 5
PERCENT = 80
#: Keys that at least so many sets have are left out before others.
COMMON = 8
LONG_SKETCH = 64
#: Sets under a key that meet in a join; where there are more, they meet in blocks of this size.
FEW = 32
BLOCK = 2_000
SKETCH = [f"s{i}" for i in range(SHORT_WORDS)]


def shingle_sets(values: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    words, counts = hash_words(values, fold_case=True)
    hashes, sets = hash_windows(words, size), []
    for end, n in zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True):
        own = np.sort(hashes[end - n : end - size + 1] if n >= size else hash_windows(words[end - n : end], n) if n else words[:0])
        sets.append(own[np.concatenate([np.ones(len(own[:1]), bool), own[1:] != own[:-1]])])
    return sets


def set_id(members: np.ndarray) -> int:
    """64-bit hash of a whole set."""
    return int(mixed(np.array([mixed(members).sum() + np.uint64(len(members))], np.uint64)).view(np.int64)[0])


def _documents(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document the number of shingles and the hash of their set, null for none."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(texts(batch), size)
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    return _documents(docs).mapInArrow(rows, "doc_id long, n_shingles long, set_id long")


def _only(slots: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that leaves out documents which are surely not in a slot map of ``doc_id``."""

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(may_hold(slots.value, ids)))

    return chosen


def meeting_keys(spark: SparkSession, docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (``key``, ``set_id``) for the keys that sets may share.

    Of equal documents little more than the first is read.
    """
    owners = described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).where("n > 0")
    n_shingles = owners.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    chosen = _only(spark.sparkContext.broadcast(slot_map(owners.select("doc_id"))))
    sketches = SketchKeys(percent)

    def all_keys(values: list[bytes]) -> np.ndarray:
        sets = {s.tobytes(): s for s in shingle_sets(values, size)}
        return np.concatenate([np.zeros(0, np.uint64), *(keys for s in sets.values() for keys, _, _ in sketches.blocks(s))])

    maps = spark.sparkContext.broadcast(frequency_maps(_documents(docs), all_keys, n_shingles, (2, COMMON), chosen))

    def frequency(keys: np.ndarray) -> np.ndarray:
        return sum(is_frequent(one, keys).astype(int) for one in maps.value)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(chosen(batches)):
            keys, ids = [], []
            for members in shingle_sets(texts(batch), size):
                if len(members) and (name := set_id(members)) not in seen:
                    seen.add(name)
                    keys.append(sketches.keys(members, frequency))
                    ids.append(name)
            if keys:
                owner = np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owner)], ["key", "set_id"])

    return _documents(docs).mapInArrow(rows, "key long, set_id long")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Sizes and short sketches allow the similarity."""
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    return (small * 100 >= large * percent) & (apart * (100 + percent) <= (small + large) * (100 - percent))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set hashes whose sets overlap enough.

    Long sketches rule most pairs out before whole sets are joined.
    """

    def both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            own = sets.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])
            pairs = pairs.join(own, side)
        return pairs

    apart = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    total = F.col("a_size") + F.col("b_size")
    pairs = both(pairs, "size", "sketch").where(apart * (100 + percent) <= total * (100 - percent)).select("a", "b")
    shared = F.size(F.array_intersect("a_members", "b_members"))
    union = F.size("a_members") + F.size("b_members") - F.col("shared")
    return both(pairs, "members").withColumn("shared", shared).where(F.col("shared") * 100 >= union * percent).select("a", "b")


def pairs_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (``x``, ``y``) of sets of different groups under one key that their long sketches allow to be similar.

    ``rows`` have ``key``, ``n`` (sets under the key), ``set_id``, ``group``,
    ``size`` and ``sketch``. Sets are compared block by block inside tasks,
    which return the few pairs that may be links and never write out the rest.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "set_id", "group", "size", "sketch")

    def compare(block: pa.Table) -> pa.Table:
        own, a, b, ids, groups, sizes = (block.column(c).to_numpy() for c in ("own", "a", "b", "set_id", "group", "size"))
        sketches = pc.list_flatten(block.column("sketch")).to_numpy().view(np.uint64).reshape(-1, LONG_SKETCH)
        seekers, others = np.flatnonzero(own == a), np.flatnonzero(own == b)
        found = [(ids[:0], ids[:0])]
        for i in seekers.tolist():
            near = (groups[others] != groups[i]) & (sizes[others] * 100 >= sizes[i] * percent) & (sizes[i] * 100 >= sizes[others] * percent)
            k = others[near & (ids[others] > ids[i])] if a[0] == b[0] else others[near]
            apart = np.bitwise_count(sketches[k] ^ sketches[i]).sum(1, dtype=np.int64)
            k = k[apart * (100 + percent) <= (sizes[k] + sizes[i]) * (100 - percent)]
            found.append((np.full(len(k), ids[i]), ids[k]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["x", "y"])

    return rows.groupBy("key", "a", "b").applyInArrow(compare, "x long, y long")


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if at least ``percent`` per cent of their shingles are
    common to both; ``component_id`` is the smallest ``doc_id`` that links lead
    to. Documents without words are linked with nothing. Rows with a null
    ``doc_id`` are left out.
    """
    described = describe_sets(docs, size).checkpoint()
    keys = write_snapshot(meeting_keys(spark, docs, described, size, percent), work_path(spark, "meeting-keys"))

    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("n"))
    met = write_snapshot(keys.join(shared.where("low < high").drop("high"), "key"), work_path(spark, "shared-keys"))
    owners = described.join(met.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    chosen = _only(spark.sparkContext.broadcast(slot_map(owners.select("doc_id"))))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(chosen(batches)):
            sets = [s.view(np.int64) for s in shingle_sets(texts(batch), size)]
            long = [short_sketch(s.view(np.uint64), LONG_SKETCH).view(np.int64) for s in sets]
            short = np.array([short_sketch(s.view(np.uint64)) for s in sets], np.uint64).reshape(-1, SHORT_WORDS).view(np.int64)
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(long, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int64()))]
            columns += [pa.array(np.ascontiguousarray(c)) for c in short.T]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "sketch", "members", *SKETCH])

    schema = "doc_id long, size long, sketch array<long>, members array<long>, " + ", ".join(f"{s} long" for s in SKETCH)

    sets = _documents(docs).mapInArrow(load, schema).join(owners, "doc_id").drop("doc_id")
    sets = write_snapshot(sets, work_path(spark, "shingle-sets"))

    def linked(x: str, y: str, met: DataFrame) -> DataFrame:
        pairs = met.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where("a < b").distinct()
        return similar_pairs(pairs, sets, percent).checkpoint()

    def grouped(links: DataFrame) -> DataFrame:
        return connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group"}).checkpoint()

    # First each set meets the lowest one under every key, which connects most copies. Then only sets of keys
    # with several groups are left to meet, those of common keys in blocks.
    links = linked("low", "set_id", met)
    groups = grouped(links)
    rest = met.where("n > 2").select("key", "n", "set_id").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    open_keys = rest.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    rest = write_snapshot(rest.join(open_keys, "key"), work_path(spark, "open-keys"))

    few = rest.where(F.col("n") <= FEW).join(sets.select("set_id", "size", *SKETCH), "set_id")
    row = F.struct("set_id", "size", "group", *SKETCH)
    apart = (F.col("x.group") != F.col("y.group")) & (F.col("x.set_id") < F.col("y.set_id"))
    pairs = few.select("key", row.alias("x")).join(few.select("key", row.alias("y")), "key").where(apart & _may_be_similar("x", "y", percent))
    pairs = pairs.select(F.col("x.set_id").alias("x"), F.col("y.set_id").alias("y"))
    many = rest.where(F.col("n") > FEW).join(sets.select("set_id", "size", "sketch"), "set_id")
    links = links.union(linked("x", "y", pairs.union(pairs_in_blocks(many, percent))))
    groups = grouped(links)

    members = described.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    first = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return members.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
