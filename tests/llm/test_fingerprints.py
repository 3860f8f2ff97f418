"""Fingerprints stay alike under edits, and only then. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflow.llm import fingerprints

RANKS = np.arange(fingerprints.LEVELS)


def _text(seed, words=300):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij klmnopé", k=draw.randrange(2, 9))) for _ in range(400)]
    return " ".join(draw.choices(vocabulary, k=words))


def _digest(text):
    return fingerprints.digests([text.encode()], RANKS)[0]


def test_levels_follow_the_entropy_of_each_window():
    data = np.frombuffer((_text(1, 40) + "a" * 50 + "abab" * 20).encode(), np.uint8)
    width, levels = fingerprints.WINDOW, fingerprints.LEVELS
    found = fingerprints._windows(data)
    assert len(found) == len(data) - width + 1
    for i, level in enumerate(found):
        counts = np.array(list(Counter(data[i : i + width].tolist()).values()))
        spread = -(counts / width * np.log2(counts / width)).sum() / np.log2(width)
        assert abs(level - (1 - spread) * (levels - 1)) <= 1


@pytest.mark.parametrize("words", [6, 40, 300, 20_000])
def test_edits_keep_texts_alike_and_other_texts_are_not(words):
    text, other = _text(1, words), _text(2, words)
    third = len(text) // 3
    a, b = map(_digest, (text, other))
    edited = _digest(text[: len(text) - third] + other[:third])
    moved = _digest("A new first line.\n" + text)
    assert 0.4 < fingerprints.compare(a, edited) < 0.9
    assert fingerprints.compare(a, moved) > (0.45 if words > 6 else 0)  # the new line is most of the shortest text
    assert fingerprints.compare(a, b) < 0.05
    assert fingerprints.compare(a, a) == 1 and fingerprints.compare(edited, a) == pytest.approx(fingerprints.compare(a, edited))
    assert len(a) >= words * 6 / fingerprints.RUN / fingerprints.FILTER_FEATURES


def test_packs_and_blocks_of_texts_give_the_same_results(spark, monkeypatch):
    texts = [_text(i, n).encode() for i, n in enumerate((3000, 1, 5, 0, 400, 180, 170, 2500))]
    docs = spark.createDataFrame([(t.decode(),) for t in texts], "text string")
    alone = [_digest(t.decode()) for t in texts]
    ranks = fingerprints.learn_rarity(docs)
    monkeypatch.setattr(fingerprints, "_BLOCK", 997)
    assert all(np.array_equal(a, b) for a, b in zip(fingerprints.digests(texts, RANKS), alone))
    assert fingerprints.learn_rarity(docs) == ranks
    new = sum(p.end - p.first_new for _, pieces in fingerprints._blocks(texts) for p in pieces)
    assert new == sum(map(len, texts))


def test_table_with_odd_rows(spark):
    rows = [(1, _text(1), "x"), (2, _text(1), "y"), (None, None, None), (3, "", "z"), (4, "é", "z"), (4, "é", "z")]
    docs = spark.createDataFrame(rows, "id long, text string, n string").withColumn("other", F.col("text"))
    ranks = fingerprints.learn_rarity(docs)
    assert sorted(ranks) == list(range(fingerprints.LEVELS))
    out = fingerprints.fingerprint_texts(docs, ranks, {"text": "n", "other": "mark"})
    assert out.columns == ["id", "n", "mark"]
    out = out.withColumn("near", fingerprints.likeness(F.col("n"), F.col("mark"))).withColumn("far", fingerprints.likeness(F.col("n"), F.lit(None).cast("string")))
    found = out.collect()
    assert len(found) == 6 and all(r.n == r.mark and r.near == 1 for r in found)
    by_id = {r.id: r for r in found}
    assert by_id[1].n == by_id[2].n and by_id[None].n == by_id[3].n == "" and by_id[4].n
    assert (by_id[1].far, by_id[3].far) == (0, 1)
    empty = docs.limit(0)
    assert fingerprints.fingerprint_texts(empty, fingerprints.learn_rarity(empty), {"text": "mark"}).isEmpty()
