"""Remove passages that occurred before, wherever they start and end.

A passage counts as repeated if twenty consecutive words of it were found
earlier. Such windows are confirmed by hash over the whole corpus. Each window
names one short phrase inside it, which its neighbours mostly share. Automata
of the repeated windows' phrases lie in shards. Every stretch of text that may
be repeated goes only to the shard that knows its phrase, whose automaton
locates the phrase and whose windows tell which words go. So the work grows in
proportion to the texts.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.llm.shared import freed_shuffles, read_file, write_file
from churnlens.llm.slots import frequency_maps, is_frequent, may_hold, slot_map
from churnlens.llm.words import hash_windows, hash_words, slices, texts, whole_windows
from churnlens.sources.storage import work_path, write_snapshot

WINDOW = 20
PHRASE = 5
STRIDE = WINDOW - PHRASE + 1
SHARD_WINDOWS = 400_000
#: The bitmap of repeated windows has about eight bits for each, but no more than this.
MOST_BITS = 1 << 28
PASSAGE_BYTES = 4 << 20
KNOWN = np.dtype([("window", "<u8"), ("doc_id", "<i8")])
#: Phrases as numbers have six bits a word; an odd factor spreads them, so that no word is preferred.
PHRASE_CODES = 1 << 6 * PHRASE
SPREAD = 0x9E3779B97F4B
FIRST_SYMBOL = 48
#: Columns that meet a document's own ones; their names should not clash.
FOUND, FOUND_DOC, FOUND_ROW = "repeated spans", "repeated doc", "repeated row"


def _windows(values: list[bytes]) -> np.ndarray:
    """Hashes of all windows of some texts."""
    words, counts = hash_words(values)
    return hash_windows(words, WINDOW)[whole_windows(counts, WINDOW)]


def _symbols(words: np.ndarray) -> np.ndarray:
    """One of 64 characters per word. Five words in a row still tell phrases apart, and automata stay narrow."""
    return ((words >> np.uint64(58)) + np.uint64(FIRST_SYMBOL)).astype(np.uint8)


def window_phrases(words: np.ndarray) -> np.ndarray:
    """For every window of ``words`` the phrase that stands for it, as a number.

    The choice depends on the window's own words alone, so every copy of a
    window picks the same phrase, and neighbouring windows mostly share theirs.
    """
    n = len(words) - PHRASE + 1
    code = np.zeros(max(n, 0), np.uint64)
    for k in range(PHRASE if n > 0 else 0):
        code = code << np.uint64(6) | words[k : k + n] >> np.uint64(58)
    code = code * np.uint64(SPREAD) & np.uint64(PHRASE_CODES - 1)
    out = code[: max(n - STRIDE + 1, 0)].copy()
    for k in range(1, STRIDE):
        np.minimum(out, code[k : k + len(out)], out=out)
    return out


def phrase_texts(phrases: np.ndarray) -> list[str]:
    """The symbols of phrases that :func:`window_phrases` gave as numbers."""
    code = phrases.astype(np.uint64) * np.uint64(pow(SPREAD, -1, PHRASE_CODES)) & np.uint64(PHRASE_CODES - 1)
    steps = np.arange(6 * (PHRASE - 1), -1, -6, dtype=np.uint64)
    joined = ((code[:, None] >> steps & np.uint64(63)) + np.uint64(FIRST_SYMBOL)).astype(np.uint8).tobytes().decode("ascii")
    return [joined[i : i + PHRASE] for i in range(0, len(joined), PHRASE)]


def window_map(spark: SparkSession, docs: DataFrame) -> Broadcast:
    """Bitmap that rules out most windows which occur once."""
    n_words = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // 6
    return spark.sparkContext.broadcast(frequency_maps(docs, _windows, n_words, (2,))[0])


def repeated_windows(docs: DataFrame, repeated: Broadcast) -> DataFrame:
    """Windows found more than once: ``window`` (hash), ``phrase`` and the smallest ``doc_id`` that holds it."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, counts = hash_words(texts(batch))
            place = whole_windows(counts, WINDOW)
            window = hash_windows(words, WINDOW)
            place = place[is_frequent(repeated.value, window[place])] if len(place) else place
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[np.searchsorted(np.cumsum(counts), place, "right")]
            columns = [window[place].view(np.int64), window_phrases(words)[place].view(np.int64), ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["window", "phrase", "doc_id"])

    found = docs.mapInArrow(rows, "window long, phrase long, doc_id long")
    found = found.groupBy("window").agg(F.min("phrase").alias("phrase"), F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    return found.where("n > 1").drop("n")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("phrase"), F.lit(shards)).cast("int").alias("shard")


def write_automata(spark: SparkSession, windows: DataFrame) -> tuple[str, dict[int, str], int]:
    """Write an automaton of phrases, with their windows, for every shard; folder, files by shard and number of shards.

    A shard has about ``SHARD_WINDOWS`` windows, and all of a phrase.
    """
    folder, shards = work_path(spark, "phrase-automata"), windows.count() // SHARD_WINDOWS + 1

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        table = pa.Table.from_batches(batches, schema=arrow)
        column = {name: table.column(name).to_numpy() for name in table.column_names}
        for shard in np.unique(column["shard"]).tolist():
            own = np.flatnonzero(column["shard"] == shard)
            known = np.empty(len(own), KNOWN)
            known["window"], known["doc_id"] = column["window"][own].view(np.uint64), column["doc_id"][own]
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for phrase in phrase_texts(np.unique(column["phrase"][own])):
                automaton.add_word(phrase)
            automaton.make_automaton()
            name = f"{uuid.uuid4().hex}.pickle"
            write_file(folder, name, pickle.dumps((automaton, known[np.argsort(known["window"])])))
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([name])], ["shard", "name"])

    arrow = pa.schema([("window", pa.int64()), ("phrase", pa.int64()), ("doc_id", pa.int64()), ("shard", pa.int32())])
    parts = windows.select("window", "phrase", "doc_id", _shard(shards)).repartition(shards, "shard")
    return folder, {r.shard: r.name for r in parts.mapInArrow(build, "shard int, name string").collect()}, shards


def load_shard(folder: str, name: str) -> tuple:
    """Automaton and known windows of one shard."""
    return pickle.loads(read_file(folder, name))


def possible_passages(docs: DataFrame, repeated: Broadcast) -> DataFrame:
    """Stretches of neighbouring windows that share a phrase and are in the bitmap ``repeated``.

    ``first`` is the word at which the first window starts, ``symbols`` has a
    character for every word, and ``windows`` the hashes, 0 for a window that
    its own text already had.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, counts = hash_words(texts(batch))
            place, window, ends = whole_windows(counts, WINDOW), hash_windows(words, WINDOW), np.cumsum(counts)
            place = place[may_hold(repeated.value, window[place])] if len(place) else place
            if not len(place):
                continue
            phrase, own, text = window_phrases(words)[place], window[place], np.searchsorted(ends, place, "right")
            order = np.lexsort((place, own, text))
            again = (own[order][1:] == own[order][:-1]) & (text[order][1:] == text[order][:-1])
            own[order[1:][again]] = 0

            first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1] + 1) | (phrase[1:] != phrase[:-1])]))
            offsets = np.append(first, len(place))
            spots = np.cumsum(np.concatenate([[0], np.diff(offsets) + WINDOW - 1]))
            within = np.arange(spots[-1]) + np.repeat(place[first] - spots[:-1], np.diff(spots))
            buffers = [None, pa.py_buffer(spots.astype(np.int32)), pa.py_buffer(_symbols(words[within]))]
            start = place[first] - (ends - counts)[text[first]]
            columns = [
                batch.column("doc_id").take(pa.array(text[first])),
                batch.column("row").take(pa.array(text[first])),
                pa.array(phrase[first].view(np.int64)),
                pa.array(start),
                pa.StringArray.from_buffers(len(first), *buffers[1:]),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(own.view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "phrase", "first", "symbols", "windows"])

    return docs.mapInArrow(rows, "doc_id long, row long, phrase long, first long, symbols string, windows array<long>")


def _repeats(shard: tuple, symbols: str, windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for the windows that a shard knows from an earlier document.

    All arrays have an entry for each word in ``symbols``: the hash of the
    window that starts there, or 0, and its document.
    """
    automaton, known = shard
    ends = np.fromiter((end for end, _ in automaton.iter(symbols)), np.int64)
    near = np.zeros(len(windows) + 1, np.int64)
    np.add.at(near, np.maximum(ends - WINDOW + 1, 0), 1)
    np.add.at(near, np.maximum(ends - PHRASE + 2, 0), -1)
    starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (windows != 0))
    row = np.searchsorted(known["window"], windows[starts])
    row[row == len(known)] = 0
    out = np.zeros(len(windows), bool)
    out[starts] = (known["window"][row] == windows[starts]) & (known["doc_id"][row] != ids[starts])
    return out


def repeated_spans(passages: DataFrame, folder: str, files: dict[int, str], shards: int) -> DataFrame:
    """Per row of the documents the ``spans`` of repeated words: first word and end.

    Stretches are dealt out by shard. Adaptive execution splits the part of a
    shard whose phrases very many documents hold, and each task then loads
    that shard for itself.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in slices(batches, "symbols", PASSAGE_BYTES):
            numbers = batch.column("shard").to_numpy()
            for n in np.unique(numbers).tolist():
                part = batch.filter(pa.array(numbers == n))
                if n != number:
                    shard = None
                    number, shard = n, load_shard(folder, files[n]) if n in files else None
                size = pc.binary_length(part.column("symbols")).to_numpy().astype(np.int64)
                runs = size - WINDOW + 1
                begin = np.cumsum(size) - size
                place = np.arange(runs.sum()) + np.repeat(begin - (np.cumsum(runs) - runs), runs)
                own, windows = pc.list_flatten(part.column("windows")).to_numpy().view(np.uint64), np.zeros(size.sum(), np.uint64)
                windows[place] = own
                gone = np.zeros(len(windows), bool)
                if shard:
                    ids = np.repeat(part.column("doc_id").to_numpy(), size)
                    gone = _repeats(shard, "".join(part.column("symbols").to_pylist()), windows, ids)
                gone[place[own == 0]] = True
                # A stretch ends with words at which no window starts, so runs of repeated windows never touch the next one.
                edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                low, high = edge[::2], edge[1::2]
                text = np.searchsorted(begin, low, "right") - 1
                shift = part.column("first").to_numpy()[text] - begin[text]
                columns = [part.column(c).take(pa.array(text)) for c in ("doc_id", "row")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(low + shift), pa.array(high + shift + WINDOW - 1)], ["doc_id", "row", "low", "high"])

    dealt = passages.select("*", _shard(shards)).drop("phrase").hint("rebalance", F.col("shard")).sortWithinPartitions("shard")
    found = dealt.mapInArrow(find, "doc_id long, row long, low long, high long")
    return found.groupBy("doc_id", "row").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with earlier passages removed from ``text``, and the columns ``n_words`` and ``n_removed``.

    A word goes if a window of ``WINDOW`` words around it also starts earlier:
    in a smaller ``doc_id``, or before it in the same text. Windows are judged
    on the texts as given. What is left is joined by single spaces, also where
    nothing was removed; a null text becomes empty. Rows with a null
    ``doc_id`` are left out, and rows that share one do not count as earlier
    than each other. Earlier columns ``n_words`` and ``n_removed`` are
    replaced.
    """
    docs = docs.where("doc_id is not null").drop("n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    row = F.xxhash64("doc_id", "text").alias("row")
    plain = docs.select("doc_id", row, "text")
    with freed_shuffles(spark):
        repeated = window_map(spark, plain)
        windows = write_snapshot(repeated_windows(plain, repeated), work_path(spark, "repeated-windows"))
        folder, files, shards = write_automata(spark, windows)
        bits = min(MOST_BITS, max(1 << 20, 1 << (8 * SHARD_WINDOWS * shards).bit_length()))
        confirmed = spark.sparkContext.broadcast(slot_map(windows.select("window"), bits))
    spans = repeated_spans(possible_passages(plain, confirmed), folder, files, shards)
    spans = spans.select(F.col("doc_id").alias(FOUND_DOC), F.col("row").alias(FOUND_ROW), F.col("spans").alias(FOUND))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts, removed = [], [], []
            for text, found in zip(texts(batch), batch.column(FOUND).to_pylist(), strict=True):
                own, start, left = text.split(), 0, []
                for span in sorted((s["low"], s["high"]) for s in found or []):
                    left += own[start : max(start, span[0])]
                    start = max(start, span[1])
                left += own[start:]
                kept.append(b" ".join(left))
                counts.append(len(own))
                removed.append(len(own) - len(left))
            batch = batch.drop_columns([FOUND])
            text = pa.array(kept, pa.binary()).cast(pa.string(), safe=False)
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", text)
            columns = [*batch.columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_words", "n_removed"])

    added = StructType().add("n_words", "long").add("n_removed", "long")
    same = (F.col("doc_id") == F.col(FOUND_DOC)) & (F.xxhash64("doc_id", "text") == F.col(FOUND_ROW))
    joined = docs.join(spans, same, "left").select(*docs.columns, FOUND)
    return joined.mapInArrow(clean, StructType([*docs.schema.fields, *added.fields]))
