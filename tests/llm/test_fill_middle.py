"""Fill-in-the-middle texts against a plain version, and back again. All texts are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from meteoflow.llm import fill_middle

TEXTS = [
    None, "", "one line", "a\nb\nc\n", "\n", "\n\n\n", "last\nwithout end", "é\n名前\n😀 end\r\nx y\u0085z", "holds <S> a marker\nx", "<P\nS>\n<\n",
    "costs $1 \\ $2\n\\Q\n", "line\n" * 30_000, "x" * 300_000,
]


def _plain_version(key, text, percent, spm):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_the_plain_version_does_and_restored(spark):
    rows = [(None if i % 40 == 39 else i, TEXTS[i % len(TEXTS)], "extra") for i in range(120)] + [(3, TEXTS[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for percent, spm in ((100, 50), (60, 0)):
        out = fill_middle.rearrange(docs, percent=percent, spm_percent=spm)
        out = out.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
        got = sorted(((r.doc_id or -1, *tuple(r)[2:7]) for r in out), key=str)
        assert got == sorted(((key or -1, *_plain_version(key, text, percent, spm)) for key, text, _ in rows), key=str)
        assert all(r.restored == r.text for r in out)
    assert {r.form for r in fill_middle.rearrange(docs).collect()} == {"plain", "psm", "spm"}


def test_markers_units_and_column_names_are_free(spark):
    docs = spark.createDataFrame([("k", "a b c d e f ")], "`the key` string, `my text` string")
    (row,) = fill_middle.rearrange(docs, "the key", "my text", unit=r"[^ ]*+ ", markers=("$1", "\\", "(*")).collect()
    assert row.n == 6 and sorted(row.output) == sorted("a b c d e f $1\\(*")


def test_empty_table(spark):
    assert fill_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
