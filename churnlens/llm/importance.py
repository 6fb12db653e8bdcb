"""Draw the documents that read most like a target set, by importance resampling.

Documents are described by how often their single words and word pairs fall
into hashed buckets. A bucket's gain tells how much more common it is in the
target texts than in the corpus. A document's weight is the mean gain of its
features; random noise of its own turns the weights into a draw without
repeats (Gumbel top-k), which can be repeated with the same seed.

Texts stay in Arrow arrays: words are split and numbered by Arrow's kernels, and
only the distinct words and pairs of a batch are hashed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.ranks import with_ranks
from churnlens.llm.words import slices

#: What parts words: all ASCII characters but digits and letters. Texts are lower-cased before.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
SCALE = 1000


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the text that each belongs to, and the number of words per text."""
    # Lower-cased before the cast: Arrow misreads the cast form of a slice that does not begin its batch.
    lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    split = pc.split_pattern_regex(lowered, BREAK)
    pieces, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    whole = pc.greater(pc.binary_length(pieces), 0)
    coded = pc.dictionary_encode(pc.filter(pieces, whole))
    words = coded.dictionary.cast(pa.large_binary()).to_pylist()
    index = coded.indices.to_numpy().astype(np.int64)
    owner = pc.filter(owner, whole).to_numpy().astype(np.int64)

    follows = np.flatnonzero(owner[1:] == owner[:-1])
    pairs, pair = np.unique(index[follows] * len(words) + index[follows + 1], return_inverse=True)
    first, second = np.divmod(pairs, max(len(words), 1))
    starts = [crc32(b" ", crc32(w)) for w in words]
    single = np.fromiter((crc32(w) % BUCKETS for w in words), np.int64, len(words))
    double = np.fromiter((crc32(words[b], starts[a]) % BUCKETS for a, b in zip(first.tolist(), second.tolist(), strict=True)), np.int64, len(pairs))
    buckets = np.concatenate([single.take(index), double.take(pair)])
    return buckets, np.concatenate([owner, owner[follows]]), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket. At most ``BUCKETS`` sums reach the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(batch.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one added to every count."""
    ratio = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, owner, n_words = feature_buckets(batch.column("text"))
            n_features = n_words + np.maximum(n_words - 1, 0)
            order = np.argsort(owner, kind="stable")
            found = np.flatnonzero(n_features)
            total = np.zeros(batch.num_rows, np.int64)
            if len(found):
                starts = (np.cumsum(n_features) - n_features)[found]
                total[found] = np.add.reduceat(shared.value.take(buckets[order]), starts)
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` per cent of the documents of at least ``MIN_WORDS`` words, those most like ``target`` first.

    Both tables have a ``text``. Returns for every row of ``docs`` its
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    counts from 1 and is null for documents that were not drawn. Ties go to
    the smaller ``doc_id``. A null or empty text has no features and weighs
    0. Rows with a null ``doc_id`` have no score and are never drawn.
    """
    weights = document_weights(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-SCALE * F.log(-F.log(chance)))
    scored = weights.withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("able", F.col("score").isNotNull() & (F.col("n_words") >= MIN_WORDS)).drop("n_words")
    ranked = with_ranks(spark, scored, ["able"], [F.desc("score"), F.asc("doc_id")])
    drawn = F.col("able") & (F.col("rank") < F.expr(f"total * {percent} div 100"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank") + 1).alias("rank"))
