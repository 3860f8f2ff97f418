"""Ready-to-run text jobs: ``(spark, root) -> DataFrame`` over ``<root>/<table>.parquet``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import bpe, decontaminate, divergence, fill_middle, language, licenses, neighbours, pages, quality, repeats, toxicity
from meteoflow.llm.near_duplicates import find_groups
from meteoflow.llm.repeats import merge, without
from meteoflow.llm.texts import bounded_sample, held_out, map_rows


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def training_rows(spark: SparkSession, root: str, label: str, rows_per_class: int = 50_000) -> DataFrame:
    """``(doc_id, text, label)`` of labelled documents outside the evaluation third.

    About ``rows_per_class`` labels of each class take part (all, if fewer), chosen by a hash
    of ``doc_id``. That bounds the broadcast of their ids, so no text is shuffled to find them.
    """
    labels = read(spark, root, "labels").select("doc_id", F.col(label).alias("label"))
    labels = labels.where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"), 3, 1)).dropDuplicates(["doc_id"])
    clean, marked = (bounded_sample(labels.where(F.col("label") == c), "doc_id", rows_per_class) for c in (0, 1))
    docs = read(spark, root, "documents").select("doc_id", "text")
    return docs.join(F.broadcast(clean.unionByName(marked)), "doc_id")


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    model = toxicity.fit(training_rows(spark, root, "toxic"))
    return _judged(toxicity.score_texts(read(spark, root, "documents"), model), 0.7)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    model = quality.fit(training_rows(spark, root, "quality", rows_per_class=4000))
    return _judged(quality.score_texts(read(spark, root, "documents"), model), 0.5)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read(spark, root, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", "text", "lang"))
    found = language.predict(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    ``tokenizer_path``: a byte-level BPE tokenizer file on the driver; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return bpe.encode_texts(read(spark, root, "documents"), tokenizer_text(tokenizer_path))


def tokenizer_text(path: str | None = None) -> str:
    """The content of a tokenizer file (see :func:`token_digests`)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (_hit_words() > 0) & (20 * _hit_words() >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages of 13 words."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return decontaminate.find_phrases(docs, read(spark, root, "benchmark")).select(
        "doc_id",
        "n_words",
        _hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one: ``query_id, rank, vec_id, score``."""
    return neighbours.search(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    return pages.extract(read(spark, root, "pages"))


def license_marks(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(read(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that strings of 200 bytes with another copy anywhere cover."""

    def row(key, text, spans):
        data, spans = (text or "").encode(), merge(spans)
        kept = without(data, spans)
        return key, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()

    found = repeats.repeated_spans(read(spark, root, "documents").select("doc_id", "text"), keep_first=False)
    return map_rows(found, row, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``."""
    return find_groups(read(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and their typical terms."""
    return divergence.audit(read(spark, root, "documents"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and the way back."""
    cut = fill_middle.rearrange(read(spark, root, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
