"""Dataset manifest, resampling and byte-level tokens against plain Python. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import sys
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from churnlens.llm import bpe, importance, manifest
from churnlens.llm.ranks import with_ranks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, ids string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    rows = []
    for i in range(70):
        text = " ".join(pick.choices(["Red", "green,", "blue\n", "façade", "x1", "don't", "日本", "—"], k=pick.randrange(60)))
        rows.append((i * 3, text, "en", "big" if i % 3 else f"small{i % 4}", len(text), "t", "x"))
    rows += [(500, None, None, None, None, None, None), (501, "", "", "", 0, "", ""), (502, "word " * 5000, "en", "big", 1, None, None)]
    rows += [(7, "same", "en", "twice", 4, None, None)] * 2 + [(None, "no id " * 30, "en", "big", 4, None, None)]
    return spark.createDataFrame(rows, DOCS)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and the digests beside each leaf's way up."""
    paths, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [(nodes[i : i + 3], owners[i : i + 3]) for i in range(0, len(nodes), 3)]
        for run, own in runs:
            for place, members in enumerate(own):
                for leaf in members:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        nodes, owners = [sha(*run) for run, _ in runs], [sum(own, []) for _, own in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_matches_plain_trees(spark, docs, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    by_source = {}
    for r in docs.collect():
        fields = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
        leaf = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])
        by_source.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(by_source[s])]) for s in sources]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    expected = []
    for source, (subroot, paths), top in zip(sources, trees, tops, strict=True):
        expected += [(leaf, subroot, root, path + top) for (*_, leaf), path in zip(sorted(by_source[source]), paths, strict=True)]
    found = manifest.document_proofs(spark, docs, ["n_chars"]).withColumn("folded", manifest.fold("leaf", "path")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found) == sorted(expected)
    assert {r.folded for r in found} == {root}
    assert Counter((r.doc_id, r.n_chars) for r in found) == Counter((r.doc_id, r.n_chars) for r in docs.collect())


def test_a_changed_document_misses_the_root(spark, docs):
    changed = docs.withColumn("received", manifest.leaf_digest("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit("!"))))
    found = manifest.document_proofs(spark, changed, ["received"]).where("doc_id != 500")
    assert found.where(manifest.fold("received", "path") == F.col("root")).count() == 0


def test_ranks_within_groups_spread_over_ranges(spark):
    rows = [(k % 3 or None, k * 7 % 100) for k in range(100)]
    got = with_ranks(spark, spark.createDataFrame(rows, "team int, size int"), ["team"], [F.desc("size")]).collect()
    for team in (None, 1, 2):
        own = sorted((r for r in got if r.team == team), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(len(own))) and {r.total for r in own} == {len(own)}
        assert [r.size for r in own] == sorted((r.size for r in own), reverse=True)


def plain_features(text):
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_features_of_later_slices_are_those_of_whole_texts():
    values = ["Aa bb, Cc", "dd", "Ee FF é1 gg", "", "HH ii hh"]
    for start in range(len(values)):
        buckets, owner, n_words = importance.feature_buckets(pa.array(values).slice(start))
        for i, text in enumerate(values[start:]):
            words, expected = plain_features(text)
            assert n_words[i] == words and sorted(buckets[owner == i]) == sorted(expected)


def test_resampling_matches_a_plain_draw(spark, docs):
    target = spark.createDataFrame([("Green blue x1",), (None,), ("facade don't",)], "text string")
    rows = docs.collect()
    corpus = Counter(b for r in rows for b in plain_features(r.text)[1])
    wanted = Counter(b for r in target.collect() for b in plain_features(r.text)[1])
    total, most = corpus.total() + 10000, wanted.total() + 10000
    expected, able = {}, []
    for r in rows:
        n_words, found = plain_features(r.text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * most))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        if r.doc_id is None:
            expected[None] = (len(found), weight, None, None)
            continue
        h = int(sha(f"7:{r.doc_id}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[r.doc_id] = (len(found), weight, score, None)
        able += [(-score, r.doc_id)] if n_words >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) * 25 // 100], 1):
        expected[doc_id] = (*expected[doc_id][:3], rank)
    got = importance.resample(spark, docs, target).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == expected


def odd_texts():
    pick = random.Random(11)
    signs = "aAeE tsrn\n\t \x1c\x85\xa0.,'1é日🎉"
    return ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(800)] + ["a" * 3000, " " * 500, "0123456789" * 50]


@pytest.mark.parametrize("most_states", [50, bpe.MOST_STATES])
def test_transducer_gives_the_library_s_tokens(monkeypatch, most_states):
    monkeypatch.setattr(bpe, "MOST_STATES", most_states)
    monkeypatch.setattr(bpe, "PIECES_AT_ONCE", 100)
    ranks = bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    own = bpe.Encoder(ranks)
    for text in odd_texts():
        assert own.encode(text).tolist() == library.encode_ordinary(text)


def test_tokens_decode_to_the_text(spark, docs, monkeypatch):
    monkeypatch.setattr(bpe, "DECODED_AT_ONCE", 1)
    found = bpe.decode_documents(bpe.encode_documents(docs, RANKS), RANKS).collect()
    assert len(found) == docs.count() and all(r.decoded == (r.text or "") for r in found)
    assert [len(r.ids) for r in found if r.doc_id in (500, 501)] == [0, 0]


def test_decoding_waits_for_the_rest_of_a_character():
    tokens = [b"\xe6\x97", b"\xa5", b"a", b"\xff"]
    assert "".join(bpe.decoded(np.array([0, 1, 2, 3, 0]), tokens)) == "日a��"


def test_new_words_take_few_steps():
    pick = random.Random(5)
    # Made-up words of common syllables, nearly all of them different.
    words = ["".join(pick.choices(["the", "an", "ou", "er", "ai", "tion", "ch", "ê", "eux", "st"], k=5)) for _ in range(20_000)]
    own, calls = bpe.Encoder(bpe.read_ranks(RANKS)), Counter()
    own.encode(" ".join(words[:10_000]))
    sys.setprofile(lambda _, event, __: calls.update([event]))
    try:
        own.encode(" ".join(words[10_000:]))
    finally:
        sys.setprofile(None)
    assert calls["call"] < 5 * 10_000


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert manifest.document_proofs(spark, none).count() == 0
    assert importance.resample(spark, none, none).count() == 0
    assert bpe.decode_documents(bpe.encode_documents(none, RANKS), RANKS).count() == 0
