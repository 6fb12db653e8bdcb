"""Pack documents into training sequences of a fixed number of tokens.

Minimum bin slack: every sequence is filled with the combination of pieces
that leaves the least room, found by subset sums over the available lengths
held as bits of one integer. Lengths run from 1 to the capacity, so the number
of pieces per length says all there is to know about a corpus of any size.
Only these counts reach Spark's driver. It returns a plan of bounded size:
which lengths go together, and how often. Spark then deals the pieces out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.words import slices, texts
from churnlens.sources.storage import work_path, write_snapshot

CAPACITY = 2048
END_OF_TEXT = 0
SHARES = 128
MEMO_WORDS = 1_000_000

#: Letters, single digits and runs of other characters; words with an apostrophe, a control character or a
#: special token's brackets go to the tokenizer as they are.
_PARTS = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")
_UNPLAIN = re.compile(rb"['<\x00-\x1f\x7f]")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SEGMENTS = "length long, first long, after long, sequence long, per_sequence long, offset long"


def word_tokenizer(vocabulary: str) -> Callable[[bytes], bytes]:
    """Function from a text to its token ids, as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the JSON of a tokenizer that never joins characters
    across blanks, so each distinct word is encoded once and remembered. New
    words are encoded together, with a special token between them. Where the
    tokenizer also parts letters, single digits and other characters, which is
    tried out first, new ASCII words are put together from remembered parts.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    mark, mark_id = max((t.content.encode(), i) for i, t in tokenizer.get_added_tokens_decoder().items())
    memo: dict[bytes, bytes] = {}

    def ids_of(text: bytes) -> np.ndarray:
        return np.array(tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")

    def parted(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    by_parts = (
        tokenizer.normalizer is not None
        and tokenizer.pre_tokenizer is not None
        and parted("Ab,.c12-D") == ["ab", ",.", "c", "1", "2", "-", "d"]
    )
    model = tokenizer.model

    def part_ids(part: bytes) -> bytes:
        ids = memo.get(part)
        if ids is None:
            ids = memo[part] = b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(part.decode())])
        return ids

    def learn(words: set[bytes]) -> None:
        plain = []
        for word in words:
            if by_parts and word.isascii() and not _UNPLAIN.search(word):
                memo[word] = b"".join([part_ids(part) for part in _PARTS.findall(word.lower())])
            elif mark in word:
                memo[word] = ids_of(word).tobytes()
            else:
                plain.append(word)
        if plain:
            ids = ids_of(mark.join(plain))
            ends = [*np.flatnonzero(ids == mark_id).tolist(), len(ids)]
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ends, strict=True):
                memo[word] = data[4 * start : 4 * end]
                start = end + 1

    def encode(text: bytes) -> bytes:
        if len(memo) > MEMO_WORDS:
            memo.clear()
        words = text.split()
        found = list(map(memo.get, words))
        if None in found:
            gaps = [i for i, ids in enumerate(found) if ids is None]
            learn({words[i] for i in gaps})
            for i in gaps:
                found[i] = memo[words[i]]
        return b"".join(found)

    return encode


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's tokens, closed by the end-of-text id, into pieces of at most ``capacity``.

    A null or empty text has the closing id alone.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(vocabulary)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                ids = encode(text) + END_OF_TEXT.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest available piece and those that leave the least room beside it.

    ``counts`` has the available pieces by length, longest first. Bit ``n`` of
    ``reach`` says that some of the lengths seen so far add up to ``n``.
    """
    longest = next(iter(counts))
    room = capacity - longest
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length, count in counts.items():
        if length > room:
            continue
        steps.append((length, reach))
        for _ in range(min(count - (length == longest), room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            reach = wider
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Rows of ``SEGMENTS``: where the n-th piece of a length goes.

    A combination is repeated for as long as its lengths last, so the plan's
    size depends on the capacity and not on the number of pieces.
    """
    left = dict(sorted(counts.items(), reverse=True))
    taken = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        used = fullest(left, capacity)
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            first = taken[length]
            taken[length] += n * times
            plan.append((length, first, taken[length], sequence, n, offset))
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Pieces of one length are numbered within ``SHARES`` shares, so that a very
    common length does not meet in one task.
    """
    keys = ["doc_id", "piece"]
    pieces = write_snapshot(pieces, work_path(spark, "token-pieces"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(*keys), F.lit(SHARES)))
    sizes = pieces.groupBy("length", "share").count().orderBy("length", "share").toPandas()
    sizes["before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    plan = packing_plan(sizes.groupby("length")["count"].sum().to_dict(), capacity)
    before = spark.createDataFrame(
        sizes[["length", "share", "before"]].values.tolist(), "length long, share long, before long"
    )
    segments = spark.createDataFrame(plan, SEGMENTS)
    within = Window.partitionBy("length", "share").orderBy(*keys)
    turn = F.col("place") - F.col("first")
    return (
        pieces.withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(before), ["length", "share"])
        .withColumn("place", F.col("before") + F.col("number"))
        .join(F.broadcast(segments), "length")
        .where((F.col("place") >= F.col("first")) & (F.col("place") < F.col("after")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("per_sequence")))
        .withColumn("offset", F.col("offset") + turn % F.col("per_sequence") * F.col("length"))
        .select(*keys, "start", "length", "ids_crc32", "sequence_id", "offset")
    )


def pack_documents(
    spark: SparkSession, docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY
) -> DataFrame:
    """Place the tokens of all documents in as few sequences as the plan finds.

    Returns a row per piece. Repeated documents are packed as often as they
    occur; an empty table gives an empty result.
    """
    return pack(spark, token_pieces(docs, vocabulary_path, capacity), capacity)
