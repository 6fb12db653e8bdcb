"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import decontamination, lines, packing, phrases, pii, similar, toxicity, urls, vectors, warc
from churnlens.llm.components import connected_components
from churnlens.llm.slots import often

DOCS = "doc_id long, text string, n_lines string"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    texts = [base, base, base.replace(" ", "\n", 3) + " end", words(2, 60) + " " + " ".join(base.split()[30:75]), None, "", " ", "short text", words(3, 4000)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_lines_stay_only_in_the_largest_document(spark):
    line = "A line of more than twenty characters"
    rows = [(1, f"{line}\nshort"), (2, f" {line.upper()} \nshort"), (3, f"{line}\n{line}\nown"), (4, None), (5, "short")]
    got = by_id(lines.drop_repeated_lines(spark, spark.createDataFrame([(*r, "x") for r in rows], DOCS)))
    assert [got[i].text for i in range(1, 6)] == ["short", "short", f"{line}\n{line}\nown", "", "short"]
    assert [(got[i].n_lines, got[i].n_dropped) for i in range(1, 6)] == [(2, 1), (2, 1), (3, 0), (1, 0), (1, 0)]


def test_repeated_lines_stay_in_a_document_of_any_number(spark):
    line = "A line of more than twenty characters"
    rows = [(i, line, "x") for i in (-3, -2, -1)]
    got = by_id(lines.drop_repeated_lines(spark, spark.createDataFrame(rows, DOCS)))
    assert [got[i].text for i in (-3, -2, -1)] == ["", "", line]


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 5000, np.uint64)
    assert sorted(lines.PerfectHash.build(keys).slots(keys).tolist()) == list(range(5000))
    assert lines.PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_frequent_keys_are_marked_in_little_memory():
    keys = np.random.default_rng(5).integers(0, 600_000, 1_000_000).astype("<u4") << np.uint32(12)
    counts = Counter(keys.tolist())
    tracemalloc.start()
    try:
        maps = np.frombuffer(often(keys, (2, 5), 20), np.uint8).reshape(2, -1)
        assert tracemalloc.get_traced_memory()[1] < 2 * keys.nbytes
    finally:
        tracemalloc.stop()
    for one, number in zip(maps, (2, 5), strict=True):
        marked = np.flatnonzero(np.unpackbits(one, bitorder="little")).tolist()
        assert marked == sorted({key >> 12 for key, n in counts.items() if n >= number})
    assert not any(often(keys[:1], (2, 5), 20))


def test_repeated_passages_match_a_plain_search(spark, docs):
    seen, expected = set(), {}
    for row in sorted(docs.collect()):
        own = (row.text or "").split()
        gone = set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[row.doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = by_id(phrases.drop_repeated_passages(spark, docs))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in got.items()} == expected


@pytest.mark.parametrize("few", [2, 1000])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(similar, "FEW", few)
    monkeypatch.setattr(similar, "BLOCK", 5)
    base = words(5, 150).split()
    texts = [None, "", "One two", "one TWO"]
    for i in range(40):
        own = base[: 150 - i % 7 * 5]
        own[i * 3] = f"new{i % 11}"
        texts.append(" ".join(own))
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(similar.near_duplicates(spark, spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_benchmark_items_are_found_despite_replaced_words(spark):
    item = words(7, 40).split()
    changed = [w if i % 13 else "other" for i, w in enumerate(item)]
    rows = [(1, words(8, 50) + " " + " ".join(changed)), (2, words(9, 90)), (3, None), (4, " ".join(item[:8]))]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    got = decontamination.benchmark_overlaps(spark, spark.createDataFrame([(*r, "x") for r in rows], DOCS), items).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(1, 5)]


def test_short_benchmark_items_are_found_only_whole(spark):
    items = {1: "Who wrote the old song?", 2: "name the seven tallest hills of the town", 3: "too short to tell"}
    texts = ["so, who wrote the OLD song", "who wrote the new song", "now name the seven tallest hills of the town please", "name the seven tallest trees of the town", "too short to tell"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    found = decontamination.benchmark_overlaps(spark, frame, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2)}


def test_personal_data_is_confirmed(spark):
    # All of this is made up for the test.
    text = "é a@b.cd 1.2.3.4 1.2.3.400, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (724) 555-7058 GB82 WEST 1234 5698 7654 32"
    got = by_id(pii.find_personal_data(spark.createDataFrame([(1, text, "x"), (2, None, "x")], DOCS)))
    assert [(s.kind, text[s.start : s.end]) for s in got[1].spans] == [
        ("email", "a@b.cd"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (724) 555-7058"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert got[2].spans == []


def test_pieces_fill_sequences_without_gaps(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(spark, docs, path).toPandas()
    sizes = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert rows.groupby("doc_id")["length"].sum().to_dict() == sizes
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= packing.CAPACITY


def test_fullest_combination_leaves_the_least_room():
    assert packing.fullest({7: 1, 6: 1, 4: 1, 3: 2}, 13) == {7: 1, 6: 1}
    assert sum(k * n for k, n in packing.fullest({9: 1, 5: 3, 2: 1}, 16).items()) == 16


def test_archives_return_every_page(spark):
    pages = [(i, f"http://a.b/{i}", ("x" * 120, "y", None)[i % 3]) for i in range(9)]
    files = warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"))
    for size in (150, 1 << 20):
        got = by_id(warc.read_archives(spark, files, size), "page_id")
        assert [got[i].refers_to for i in range(9)] == [None, None, None, 0, None, None, 0, None, None]
        assert all(got[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for i, _, h in pages)


def test_aliases_inherit_a_block_unless_one_is_allowed(spark):
    pages = [(1, "http://bad.org/p", None), (2, "http://new.org/q", '<link rel="canonical" href="http://www.bad.org/p.html">'), (3, None, None)]
    got = by_id(urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "bad.org", "/")]), "page_id")
    assert [got[i].verdict for i in (1, 2, 3)] == ["block", "block", "allow"]


def test_pages_follow_rules_on_addresses_they_only_link_to(spark):
    refresh = '<meta http-equiv="refresh" content="0; url=%s">'
    pages = [
        (1, "http://new.org/q", refresh % "http://bad.org/p"),
        (2, "http://new.org/b/x.html?a=1", '<link rel="canonical" href="../shut/./page.html">'),
        (3, "http://new.org/shut2/y", refresh % "next.html"),
        (4, "http://new.org", refresh % "shut/z"),
        (5, "http://new.org/r", refresh % "mailto:a@bad.org"),
        (6, "http://new.org/s", refresh % "http://bad.org/fine/p"),
    ]
    rules = [("block", "bad.org", "/"), ("allow", "bad.org", "/fine/"), ("block", "new.org", "/shut/"), ("block", "new.org", "/shut2/next")]
    got = by_id(urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules), "page_id")
    assert [got[i].verdict for i in range(1, 7)] == ["block"] * 4 + ["allow"] * 2


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = by_id(connected_components(spark.createDataFrame(edges, "a long, b long")), "node")
    assert {n: r.component for n, r in got.items()} == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 130)}}


def test_toxicity_on_held_out_documents(spark):
    rows = [(i, words(i, 30) + (" vile" if i % 5 == 0 else "") + (" awful" if i % 10 == 0 else "")) for i in range(400)] + [(400, None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = by_id(toxicity.score_severity(frame, toxicity.fit_severity(frame, labels)))
    assert all((got[i].toxic_chance >= 0.5) == (i % 5 == 0) for i in range(300, 400)) and got[400].toxic_chance < 0.5


def test_toxic_terms_of_a_language_with_few_flagged_documents(spark):
    rows = [(i, words(i, 30) + (" infame" if i % 50 == 0 else " vile" if i % 5 == 0 else "")) for i in range(400)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = by_id(toxicity.score_severity(frame, toxicity.fit_severity(frame, labels)))
    assert [i for i in range(300, 400) if got[i].toxic_chance >= 0.5] == list(range(300, 400, 5))


def test_vectors_are_linked_by_exact_cosine(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    points = np.concatenate([base, base[:10] + 0.05 * rng.normal(size=(10, 16)), base[:3]]).astype(np.float32)
    rows = [(i, i % 10 % 2, p.tolist()) for i, p in enumerate(points)] + [(90, 1, None), (91, 1, [0.0] * 16), (92, None, points[0].tolist()), (93, 0, [float("nan")] * 16)]
    got = by_id(vectors.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")), "vec_id")
    unit = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(33)[:, None] % 10 % 2 == np.arange(33) % 10 % 2)
    assert [got[i].n_links for i in range(33)] == (close.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (90, 91, 92, 93))


def test_vectors_are_compared_within_each_length(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 5)
    rng = np.random.default_rng(9)
    rows = [(i * 10 + k, 1, p.tolist()) for i, n in enumerate([8, 8, 8, 8, 5, 5, 5, 5, 5, 3]) for p in [rng.normal(size=n)] for k in range(2 if i % 2 else 1)]
    got = by_id(vectors.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")), "vec_id")
    assert [got[i * 10].n_links for i in range(10)] == [0, 1] * 5 and got[91].component_id == 90


def test_vectors_are_linked_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(vectors, "SAMPLE", 400)
    rng = np.random.default_rng(5)
    base = vectors.unit(rng.normal(size=(4000, 64)))
    points = np.concatenate([base, base[:1000] + 0.36 * vectors.unit(rng.normal(size=(1000, 64)))])
    rows = [(i, 1, p.tolist()) for i, p in enumerate(points)]
    got = by_id(vectors.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")), "vec_id")
    unit = vectors.unit(points)
    expected = (unit @ unit.T >= vectors.MIN_COSINE).sum() - len(points)
    assert expected > 1000 and sum(r.n_links for r in got.values()) >= 0.98 * expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert lines.drop_repeated_lines(spark, none).count() == 0
    assert phrases.drop_repeated_passages(spark, none).count() == 0
    assert similar.near_duplicates(spark, none).count() == 0
    assert pii.find_personal_data(none).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(spark, none, path).count() == 0
