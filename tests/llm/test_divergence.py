"""The audit of sources against plain sums over all terms. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from meteoflow.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, items string"


def _expected(rows, least, most):
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        counts = {source: c for (of, source), c in groups.items() if of == lang}
        counts[None] = sum(counts.values(), Counter())
        size = {source: sum(c[t] for t in kept) + 5 * len(kept) for source, c in counts.items()}
        p = {source: {t: 1 + 10**9 * (c[t] + 5) // size[source] for t in kept} for source, c in counts.items()}
        for source in counts.keys() - {None}:
            pairs = [(-sum(abs(p[source][t] - p[o][t]) for t in kept), o.encode(), o) for o in counts.keys() - {None, source}]
            terms = [(p[None][t] - p[source][t], t.encode(), t) for t in kept if counts[source][t] and p[source][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [1, 3, 99])
def test_audit_equals_sums_over_all_terms(spark, least):
    draw = random.Random(least)
    words = ["Alpha", "beta", "gamma7delta", "état", "ÉTAT", "x", "the", "the", "the", "名前", "it's"]
    rows = [
        (i, " ".join(draw.choices(words, k=draw.randrange(12))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", "Z", None]), "extra")
        for i in range(120)
    ]
    rows += [(None, None, "fr", "only", None), (1, "", "fr", "other", None), (2, "alone " * 5, "it", "one", None)] + rows[:3]
    found = divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(5), least_docs=least, most_terms=4)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, least, 4)


def test_long_texts_are_counted_in_pieces_and_once_per_document(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_PIECE", 7)
    monkeypatch.setattr(divergence, "_MOST_TERMS", 2)
    rows = [(1, "one two  two " * 50, "en", "a", None), (2, "two", "en", "b", None)]
    got = defaultdict(lambda: [0, 0])
    for r in divergence.count_terms(spark.createDataFrame(rows, SCHEMA)).collect():
        got[r.source, r.term][0] += r.n
        got[r.source, r.term][1] += r.docs
    assert got == {("a", "one"): [50, 1], ("a", "two"): [100, 1], ("b", "two"): [1, 1]}


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).isEmpty()
