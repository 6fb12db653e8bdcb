"""Find benchmark items in training documents, also where some words were replaced.

Fixed masks pick some of ten neighbouring words and skip the others, so a
replaced word spoils only the picks that use it. Picks are hashed and joined;
where document and item agree, the agreeing words of all masks are laid side
by side, and a stretch counts if it is long and most of its words agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.slots import may_hold, slot_map
from churnlens.llm.words import hash_words, mixed, slices, texts, whole_windows

MASKS = ("1101011011", "1110010111", "1011101101")
#: Finds items that are too short for the other masks. All their words must agree.
SHORT_MASK = "11111"
MIN_WORDS = 12
MIN_SHARE = 0.8
MAX_GAP = 4

SEEDS = "id long, place int, mask int, seed long, n_words int"


def _picks(mask: str) -> list[int]:
    return [i for i, used in enumerate(mask) if used == "1"]


def _seeds(column: str, keep: Callable[[np.ndarray], np.ndarray] | None = None):
    """Function for ``mapInArrow``: a row for each mask at each place of each text.

    With ``keep``, only seeds that pass it are returned; without it, texts are
    benchmark items, of which only short ones need the short mask.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column(column).to_numpy(zero_copy_only=False)
            words, counts = hash_words(texts(batch), fold_case=True, letters_only=True)
            ends = np.cumsum(counts)
            for number, mask in enumerate((*MASKS, SHORT_MASK)):
                place = whole_windows(counts, len(mask))
                if keep is None and mask == SHORT_MASK:
                    place = place[counts[np.searchsorted(ends, place, "right")] < len(MASKS[0])]
                seed = np.full(len(place), number + 1, np.uint64)
                for pick in _picks(mask):
                    seed = seed * np.uint64(0x9E3779B97F4A7C15) + words[place + pick]
                seed = mixed(seed)
                if keep is not None:
                    kept = np.flatnonzero(keep(seed))
                    place, seed = place[kept], seed[kept]
                owner = np.searchsorted(ends, place, "right")
                columns = [
                    ids[owner].astype(np.int64),
                    (place - (ends - counts)[owner]).astype(np.int32),
                    np.full(len(place), number, np.int32),
                    seed.view(np.int64),
                    counts[owner].astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "place", "mask", "seed", "n_words"])

    return rows


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Stretches of benchmark items in documents: a row per document and item, with the longest one.

    Returns ``doc_id``, ``item_id``, ``matched_words``, ``overlap_words``,
    ``first_word`` (place in the document). Words are runs of letters and
    digits without regard to A-Z or a-z. A stretch needs ``MIN_WORDS`` equal
    words, or ``MIN_SHARE`` of a shorter item, and at least ``MIN_SHARE`` of
    its words equal. Items of five to nine words are found only whole and
    unchanged. Shorter ones are too short to tell from chance and match
    nothing, as do null texts and rows with a null key. Of items with one text
    the smallest ``item_id`` is named.
    """
    items = benchmark.where("item_id is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    items = items.select("item_id", "text").mapInArrow(_seeds("item_id"), SEEDS).checkpoint()
    slots = spark.sparkContext.broadcast(slot_map(items.select("seed")))
    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = found.mapInArrow(_seeds("doc_id", lambda seed: may_hold(slots.value, seed)), SEEDS)
    items = items.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "seed", F.col("n_words").alias("item_words"))
    hits = found.select(F.col("id").alias("doc_id"), "place", "mask", "seed").join(items, "seed")

    picks = F.array(*[F.array(*map(F.lit, _picks(mask))) for mask in (*MASKS, SHORT_MASK)])
    stretch = ["doc_id", "item_id", "item_words", "shift"]
    equal = hits.select(
        "doc_id", "item_id", "item_words", (F.col("place") - F.col("item_place")).alias("shift"), "place", F.explode(picks[F.col("mask")]).alias("pick")
    ).select(*stretch, (F.col("place") + F.col("pick")).alias("word")).distinct()
    along = Window.partitionBy(*stretch).orderBy("word")
    parted = F.coalesce(F.col("word") - F.lag("word").over(along) > MAX_GAP, F.lit(False)).cast("int")
    runs = equal.withColumn("parted", parted).withColumn("run", F.sum("parted").over(along))
    runs = runs.groupBy(*stretch, "run").agg(
        F.count("word").alias("matched_words"),
        (F.max("word") - F.min("word") + 1).cast("long").alias("overlap_words"),
        F.min("word").alias("first_word"),
    )
    least = F.least(F.lit(float(MIN_WORDS)), F.col("item_words") * F.when(F.col("item_words") < len(MASKS[0]), 1.0).otherwise(MIN_SHARE))
    runs = runs.where((F.col("matched_words") >= least) & (F.col("matched_words") >= MIN_SHARE * F.col("overlap_words")))
    best = F.max(F.struct("matched_words", -F.col("overlap_words"), -F.col("first_word"))).alias("best")
    return runs.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.matched_words", (-F.col("best.col2")).alias("overlap_words"), (-F.col("best.col3")).alias("first_word")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those in which :func:`benchmark_overlaps` finds an item."""
    return docs.join(benchmark_overlaps(spark, docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
