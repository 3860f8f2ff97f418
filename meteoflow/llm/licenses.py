"""License scans by diagonal voting, with DataFrame functions only.

Every run of two words of a document is hashed and joined to the positions of the
same run in license templates. Hits of one copy share the offset between document and
template, so counting hits by offset (a diagonal) finds copies without comparing
texts. Two kinds of templates vote:

* **Phrases** count where every run lies on one diagonal: the phrase's words
  stand there consecutively.
* **Notices** may be edited. Their neighbouring diagonals are merged, which bridges
  inserted and missing words, and a merged span counts if it holds enough of
  the notice within about its length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings of common license notices, in words, with their labels.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
}


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    text = F.coalesce(text, F.lit(""))
    # Two characters would turn into ASCII letters in lower(); only texts that hold them need the slow way.
    odd = text.contains("K") | text.contains("İ")
    lowered = F.when(odd, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(found: Column) -> Column:
    """Hashes of all runs of two words."""
    size = F.size(found)
    second = F.slice(found, 2, F.greatest(size - 1, F.lit(0)))
    return F.zip_with(F.slice(found, 1, F.greatest(size - 1, F.lit(0))), second, lambda a, b: F.xxhash64(a, b))


def templates(spark: SparkSession) -> DataFrame:
    """``(run, place, label, is_phrase, runs)``: each template's hashed runs; a few hundred rows at most."""
    rows = [(text, label, kind) for kind, texts in ((True, PHRASES), (False, NOTICES)) for text, label in texts.items()]
    listed = spark.createDataFrame(rows, "text string, label string, is_phrase boolean")
    found = F.split("text", " ")
    return listed.select("label", "is_phrase", (F.size(found) - 1).alias("runs"), F.posexplode(_runs(found)).alias("place", "run"))


def scan(docs: DataFrame, *, slack: int = 3, least_share: float = 0.7) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: license phrases, labels and a score.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and largest
    start of phrase places (null without any); ``base_labels`` and ``labels``: distinct,
    sorted, comma-joined; ``score``: the largest share of a template found. ``slack``:
    words inserted or missing between neighbouring diagonals; ``least_share``: of a
    notice's runs that a span must hold. Null and empty texts have no words and no
    labels. Repeated rows each get a result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    runs = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_runs(F.col("words"))).alias("at", "run"))
    hits = runs.join(F.broadcast(templates(docs.sparkSession)), "run", "left")
    # A row without a hit stays as one group without a label.
    votes = hits.groupBy("row", "doc_id", "n_words", "label", "is_phrase", "runs", (F.col("at") - F.col("place")).alias("offset")).agg(F.count("*").alias("votes"))
    before = Window.partitionBy("row", "label").orderBy("offset")
    starts = F.col("is_phrase") | (F.col("offset") - F.lag("offset").over(before) > slack)
    bands = votes.withColumn("band", F.sum(F.coalesce(starts, F.lit(True)).cast("int")).over(before))
    spans = bands.groupBy("row", "doc_id", "n_words", "label", "is_phrase", "runs", "band").agg(
        F.min("offset").alias("start"), F.max("offset").alias("end"), F.sum("votes").alias("votes")
    )
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    exact = F.col("is_phrase") & (F.col("votes") == F.col("runs"))
    close = ~F.col("is_phrase") & (share >= least_share) & (F.col("end") - F.col("start") <= F.col("runs"))
    start = F.when(exact, F.col("start"))
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count(start).alias("n_base"),
            F.min(start).cast("long").alias("first_word"),
            F.max(start).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set(F.when(exact | close, F.col("label")))), ",").alias("labels"),
            F.coalesce(F.max(F.when(exact | close, share)), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
