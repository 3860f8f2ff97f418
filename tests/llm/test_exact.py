"""Operators with exact results against brute force. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from tokenizers import Tokenizer

from meteoflow.llm import bpe, decontaminate, jobs, licenses, near_duplicates, neighbours, repeats

DOCS = "doc_id long, text string, score double, n int"  # further columns with names that operators use


def _texts():
    """Random texts with copies, edited copies, shared passages and odd rows."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Äpfel", "naïve", "A-b", "x"]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 40, 120]))) for _ in range(40)]
    passage = " ".join(pick.choices(words, k=70))
    texts += [texts[i] for i in range(8)] + [passage + " " + t for t in texts[:6]] + ["again and " * 60]
    for text in texts[10:20]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    rows = [(i, text, 0.5, 1) for i, text in enumerate(texts)]
    return rows + [(900, None, None, None), (901, "", 1.0, 2), (902, " \t\n", 1.0, 2), (None, texts[3], 0.0, 0), rows[1], rows[1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), DOCS)


def _sorted(rows):
    return sorted(rows, key=str)


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs):
    sets = []
    for key, text, *_ in _texts():
        words = (text or "").lower().split()
        sets.append((key, frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(k for (k, _), h in zip(sets, group) if h == g and k is not None) for g, (k, _) in zip(group, sets)}
    want = [(k, len(s), smallest[g], k == smallest[g]) for (k, s), g in zip(sets, group)]
    assert _sorted(map(tuple, near_duplicates.find_groups(docs).collect())) == _sorted(want)


def test_a_text_without_an_id_links_the_documents_around_it(spark):
    words = [f"w{i}" for i in range(100)]
    one, two = (" ".join("changed" if i in places else w for i, w in enumerate(words)) for places in ((20, 40), (60, 80)))
    rows = [(1, one), (2, two), (None, " ".join(words)), (None, " ".join(words))]
    found = near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [1] * 4
    apart = near_duplicates.find_groups(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in apart) == [1, 2]


def _links(sets):
    """All pairs of sets that are similar enough, by brute force."""
    return {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 75 * len(a | b)}


def test_texts_that_are_alike_but_not_enough_are_not_paired(spark):
    pick = random.Random(7)
    sets = []
    for i in range(300):  # one page with 2 to 40 of its 150 lines changed
        changed = pick.sample(range(150), pick.choice([2, 30, 40]))
        sets.append({n * 1000 + (i + 1 if n in changed else 0) for n in range(150)})
    frame = spark.createDataFrame([(i, i, list(s)) for i, s in enumerate(sets)], "node long, root long, hashes array<long>")
    links = _links(sets)
    found = {tuple(r) for r in near_duplicates._rare_matches(frame, 0.75).collect()}
    assert links and links <= found
    few = [i for i in range(300) if not any(i in link for link in links)]
    assert len(few) > 50 and sum(a in few or b in few for a, b in found) < 5 * len(few)


def test_split_lists_of_near_duplicates_lose_no_link(docs, monkeypatch):
    want = _sorted(near_duplicates.find_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert _sorted(near_duplicates.find_groups(docs).collect()) == want


@pytest.mark.parametrize("wide", [repeats.WIDE, 0])
def test_all_repeated_bytes_are_found(docs, wide):
    texts = [(k, (t or "").encode()) for k, t, *_ in _texts()]
    seen = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for key, text in texts:
        hit = {b for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for b in range(i, i + 200)}
        want.append((key, sorted(hit)))
    found = repeats.repeated_spans(docs, keep_first=False, wide=wide).collect()
    assert [*found[0].asDict()] == [*docs.columns, "spans"]
    assert _sorted((r.doc_id, [b for s in repeats.merge(r.spans) for b in range(*s)]) for r in found) == _sorted(want)


def test_many_long_texts_are_cut_in_little_memory(docs, monkeypatch):
    frame = docs.select(F.lit(1).alias("doc"), "doc_id", "text")
    monkeypatch.setattr(type(frame), "mapInArrow", lambda self, function, schema: function)
    cut = repeats._cut(frame, 200)
    text = "".join(random.Random(3).choices("abcdefgh ", k=100_000))
    batch = pa.RecordBatch.from_pydict({"doc": [*range(60)], "doc_id": [*range(60)], "text": [text] * 60})
    tracemalloc.start()
    try:
        assert {row for found in cut(iter([batch])) for row in found.column(0).to_pylist()} == {*range(60)}
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_benchmark_phrases_are_found_in_several_packets(spark, docs, monkeypatch):
    items = [(1, " ".join(_texts()[5][1].split()[:20])), (2, "w1"), (3, None), (4, ""), (5, "Again, and AGAIN and again")]
    phrases = {}
    for key, text in items:
        words = [w.decode() for w in decontaminate.alnum_words(text)]
        for i in range(max(1, len(words) - 12) if words else 0):
            phrases.setdefault(tuple(words[i : i + 13]), set()).add(str(key))
    want = []
    for key, text, *_ in _texts():
        words, hit, held = [w.decode() for w in decontaminate.alnum_words(text)], set(), set()
        for phrase, keys in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    held |= keys
        want.append((key, len(words), sorted(hit), sorted(held)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontaminate.PACKET_BYTES, 3):
        monkeypatch.setattr(decontaminate, "PACKET_BYTES", size)
        found = decontaminate.find_phrases(docs.select("doc_id", "text"), table).collect()
        assert _sorted((r.doc_id, r.n_words, [w for s in r.spans for w in range(s.start, s.end)], r["items"]) for r in found) == _sorted(want)


def test_the_last_text_of_a_batch_may_fill_a_shard(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "_SHARD_WORDS", 3)
    table = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    rows = [(1, "three"), (2, "zero one two three four")]
    found = decontaminate.find_phrases(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), table).collect()
    assert [(r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found] == [(1, [], []), (5, [(1, 4)], ["1"])]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    pick = random.Random(2)
    odd = ["".join(pick.choices("aab  \n\t'stred0129éß中²!?-=<|💡\x1c\x85", k=n)) for n in range(80)]
    texts = [*odd, "x" * 500, "a<|endoftext|>b <|endoftext|>", "don't we'll", "", None]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_texts(frame, jobs.tokenizer_text(path), with_ids=True).collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.n_tokens == len(want)
        decoded = library.decode(want, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_words_stay_known_while_many_others_follow():
    encoder = bpe.Encoder(bpe.Vocabulary(jobs.tokenizer_text()))
    first = encoder.encode([["first"]])
    for start in range(0, 200_000, 50_000):
        encoder.encode([[str(n) for n in range(start, start + 50_000)]])
    encoder.vocabulary.encode_words = None  # nothing is left to encode
    assert encoder.encode([["first", "199999"]])[0][0] == first[0][0]


def test_license_phrases_and_edited_notices(spark):
    texts = [
        "Under the MIT license, or the Apache License; MIT License.",
        "Released under this MIT License",
        "this program is free software you can redistribute it and modify it under the terms of the GNU general public license",
        "gnu public license, apache, license", "apache", "", None,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan(frame.union(frame.limit(1))).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 2, 8, "apache,mit")
    assert found[2].labels == "gpl,gpl-notice"
    assert found[3].n_base == 1 and found[3].base_labels == "apache"
    assert [(found[i].n_words, found[i].labels, found[i].score) for i in (4, 5, 6)] == [(1, "", 0.0), (0, "", 0.0), (0, "", 0.0)]


def test_neighbours_of_many_queries_are_searched_in_bounded_groups(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(1200, 8))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    want = _sorted(map(tuple, neighbours.search(frame, F.lit(True), k=3).collect()))
    apply = PandasCogroupedOps.applyInPandas

    def watched(self, func, schema):
        def checked(asked, held):
            assert len(asked) < 600 and len(held) < 600
            return func(asked, held)

        return apply(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", watched)
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    found = _sorted(map(tuple, neighbours.search(frame, F.lit(True), k=3).collect()))
    assert [r[:3] for r in found] == [r[:3] for r in want]


def test_neighbours_reach_the_recall_and_rank_exactly(spark):
    points = np.random.default_rng(1).normal(size=(3000, 16))
    points[7:300] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.search(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        score = points @ points[query]
        score[query] = -np.inf
        assert near == sorted(near, key=lambda n: (-n[1], n[0])) and len(near) == 10
        assert np.allclose([s for _, s in near], score[[i for i, _ in near]])
        hits += len({i for i, _ in near} & set(np.argsort(-score, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.search(frame.limit(0), F.lit(True)).count() == 0
