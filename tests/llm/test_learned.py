"""Operators that learn, on held-out rows. All texts are made up for the tests."""

import itertools
import math
import random

import numpy as np

from meteoflow.llm import jobs, language, pages, quality, texts, toxicity


def _prose(pick, words, size=40):
    return " ".join(pick.choices(words, k=size))


def _labelled(spark, make):
    pick = random.Random(3)
    rows = [(i, make(pick, i % 2), i % 2) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 ?!")], "doc_id long, text string")
    return frame.where("doc_id < 160"), frame.where("doc_id >= 160").select("doc_id", "text").unionByName(odd)


def test_toxicity_finds_passages_with_learned_words(spark):
    words = [f"plain{i}" for i in range(50)]
    train, rest = _labelled(spark, lambda pick, bad: _prose(pick, words) + (" badword awful badword " if bad else " ") + _prose(pick, words))
    found = {r.doc_id: r for r in toxicity.score_texts(rest, toxicity.fit(train)).collect()}
    assert all((found[i].score >= 0.7) == bool(i % 2) for i in range(160, 240))
    assert [found[i].score for i in (900, 901, 902)] == [0.0, 0.0, 0.0]
    assert toxicity.score_texts(rest, toxicity.fit(train.limit(0))).where("score > 0").isEmpty()


def test_toxicity_learns_rare_words_with_clear_evidence(spark):
    plain = "concat_ws(' ', transform(sequence(1, 500), i -> concat('plain', pmod(hash(id, i), 5000))))"
    rare = "if(id % 2 = 1 and id < 80, ' rareword', '')"  # in 40 of millions of words
    docs = spark.range(0, 6400, 1, 8).selectExpr(f"concat({plain}, {rare}) text", "int(id % 2) label")
    model = toxicity.fit(docs)
    assert model.scores[b"rareword"] > 0 > model.unseen


def test_maximal_segments_equal_the_recursive_definition():
    def maximal(scores, start, end):
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return [*maximal(scores, start, a), (a, b), *maximal(scores, b, end)]

    pick = random.Random(5)
    for _ in range(200):
        scores = [pick.uniform(-2, 1.5) for _ in range(12)]
        assert [(a, b) for a, b, _ in toxicity.segments(np.array(scores))] == maximal(scores, 0, 12)


def test_quality_separates_noise_from_prose(spark):
    words = ["the", "river", "runs", "past", "old", "houses", "and", "quiet", "fields"]
    train, rest = _labelled(spark, lambda pick, good: _prose(pick, words) if good else _prose(pick, [w + "%%" for w in words]))
    found = {r.doc_id: r.score for r in quality.score_texts(rest, quality.fit(train)).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(160, 240))
    assert all(0 <= found[i] <= 1 for i in (900, 901, 902))


def test_language_backs_off_for_unseen_words(spark):
    rows = [(i, text, lang) for i in range(20) for text, lang in (("the thing with that thought", "en"), ("das ding schon zwischen schrift", "de"))]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "thinking thither", "en"), (2, "schrank schach", "de"), (3, None, "und"), (4, "12 34", "und"), (5, "", "und")]
    found = language.predict(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {key: lang for key, _, lang in asked}


def test_a_language_with_little_text_does_not_win_texts_of_others(spark):
    pick = random.Random(7)
    vocabulary = {lang: ["".join(pick.choices(letters, k=6)) for _ in range(400)] for lang, letters in (("aa", "abcdefgh"), ("bb", "ijklmnop"), ("rare", "qrstuvwxyz"))}
    rows = [(i, _prose(pick, vocabulary[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 300 + ["rare"] * 20)]
    train = spark.createDataFrame([t for t in rows if t[0] < 500 or t[0] in (600, 601)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([t for t in rows if t[0] >= 500 and t[0] not in (600, 601)], "doc_id long, text string, lang string")
    found = language.predict(asked, language.fit(train))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {r.doc_id: r.lang for r in asked.collect()}


def test_samples_keep_all_rows_of_small_groups(spark):
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 300 = 0, 'rare', 'usual') lang")
    found = {r.lang: r["count"] for r in texts.sample_of_each(rows, "lang", "doc_id", 300).groupBy("lang").count().collect()}
    assert found["rare"] == 10 and 230 < found["usual"] < 370


def test_page_text_leaves_out_what_surrounds_the_article():
    model = pages.fit(pages.labelled_pages())
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href=/a>Home</a></li></ul></nav>
    <div class="ad">Buy</div><article><h1>Head</h1><p>One &amp; <b>two</b>three<p>Four<div class="comments"><p>Nice!</p></div></article><footer>End</footer>"""
    assert pages.main_text(model, page) == "Head One & twothree Four"
    assert [pages.main_text(model, x) for x in (None, "", "<", "<nav>x</nav>")] == ["", "", "", ""]


def test_page_text_keeps_links_and_all_headings_of_the_article():
    model = pages.fit(pages.labelled_pages())
    article = """<h1>Head</h1><p>Read <a href=/r>this report</a> now, <span class="menu">or</span> <a href=/s><em>that</em> one</a>.</p><h3>Three</h3><p><a href=/t>Whole line</a></p>
    <h4>Four</h4><ul><li><a href=/u>Source</a></li><li>See <a href=/v>there</a></li></ul><h5>Five</h5><p>a</p><h6>Six</h6><p>b</p>"""
    for start, end in (("<article>", "</article>"), ("<div id=content>", "</div>"), ("<div>", "</div>")):
        page = f"<nav><ul><li><a href=/a>Home</a></li></ul></nav>{start}{article}{end}<aside class=related><h3>More</h3><ul><li><a href=/b>Other</a></li></ul></aside><footer><p>End <a href=/c>Imprint</a></p></footer>"
        assert pages.main_text(model, page) == "Head Read this report now, or that one. Three Whole line Four Source See there Five a Six b"


def test_page_text_survives_odd_markup():
    model = pages.fit(pages.labelled_pages())
    cases = {
        "Read <a href=x title=don't>link</a> now. It's here.": "Read link now. It's here.",
        '<span title="5" tall">A</span> b': "A b",
        "foo<img src=x>bar <big>A</big>bc": "foobar Abc",
        '<a href="/x?a>b">q</a>r<br>s': "qr s",
        "x<script>a</script>y<select><option>q</select><p>z": "xy z",
        "a<!-->b<!-- c -->d <b": "abd",
    }
    for markup, text in cases.items():
        assert pages.main_text(model, f"<nav>Home</nav><article><h1>Head</h1><p>{markup}") == f"Head {text}"
    for piece in ("<a ", "<a b='", '<a ="', "<!--", "</", "<"):  # a time that grows with the square would never end
        pages.main_text(model, piece * 200_000)


def test_page_marginals_equal_full_enumeration():
    pick = random.Random(11)
    for _ in range(30):
        nodes = [pages.Node("#page", -1)] + [pages.Node(pick.choice("pqr"), pick.randrange(i)) for i in range(1, 7)]
        edge = tuple((p, 1 - p) for p in (pick.uniform(0.1, 0.9), pick.uniform(0.1, 0.9)))
        model = pages.PageModel({f"tag {t}": pick.uniform(-2, 2) for t in "pqr"}, edge)
        weights = {}
        for states in itertools.product((0, 1), repeat=len(nodes)):
            weight = 1.0
            for node, state in zip(nodes, states):
                weight *= math.exp(state * model.own.get(f"tag {node.tag}", 0.0))
                weight *= edge[states[node.parent]][state] if node.parent >= 0 else 1.0
            weights[states] = weight
        exact = [sum(w for s, w in weights.items() if s[i]) / sum(weights.values()) for i in range(len(nodes))]
        assert np.allclose(model.marginals(nodes), exact)


def test_page_table_keeps_every_row(spark):
    rows = [(1, "u", "<article><p>One</p></article>", 5), (1, "u", "<article><p>One</p></article>", 5), (2, None, None, 6), (None, "v", "", 7)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")  # a column named like a result
    found = sorted(map(tuple, pages.extract(table).collect()), key=str)
    assert found == [(1, "u", "One", 3), (1, "u", "One", 3), (2, None, "", 0), (None, "v", "", 0)]
    assert pages.extract(table.limit(0)).isEmpty()


def test_letters_are_no_other_numbers_and_keep_their_marks():
    assert language.letter_words("½ ² 12 _") == []
    assert language.letter_words("हिन्दी में Été x2y") == ["हिन्दी", "में", "été", "x", "y"]


def test_toxic_openings_are_cut_between_characters():
    assert toxicity.tokens("éééééa".encode()) == [w.encode() for w in ("éééééa", "éééé*", "ééééé*")]


def test_training_rows_are_bounded_per_class_and_leave_out_the_evaluation_third(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id doc_id", "concat('text ', id) text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("if(doc_id = 7, null, doc_id) doc_id", "if(doc_id % 10 = 3, null, int(doc_id % 10 = 0)) toxic")
    labels.unionByName(labels.where("doc_id < 50")).write.parquet(f"{tmp_path}/labels.parquet")  # repeated rows
    usable = docs.where("crc32(string(doc_id)) % 3 != 1 and doc_id % 10 != 3 and doc_id != 7")
    whole = jobs.training_rows(spark, str(tmp_path), "toxic")
    assert sorted(r.doc_id for r in whole.collect()) == sorted(r.doc_id for r in usable.collect())
    few = {r.label: r["count"] for r in jobs.training_rows(spark, str(tmp_path), "toxic", 300).groupBy("label").count().collect()}
    assert few[1] == usable.where("doc_id % 10 = 0").count() and 230 < few[0] < 370
