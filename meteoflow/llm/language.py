"""Language identification: known words first, then shorter and shorter n-grams.

A known word adds its log-frequency in each language. A word not seen in
training is cut into character n-grams; the longest length at which the model
knows at least one of them decides, and their mean log-frequency is added with a
lower weight. The language with the largest sum wins, ties going to the first
name in sorted order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.texts import arrow_schema, map_rows, sample_of_each, share

LONGEST = 4
#: Letters with the marks that belong to them, such as vowel signs; the second pattern does the same for ASCII text, faster.
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
_ASCII_LETTERS = re.compile(r"[a-z]+")
_CACHE_WORDS = 500_000
#: Words of a text whose evidence is added up at a time.
_SLICE = 100_000


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    text = (text or "").lower()
    return (_ASCII_LETTERS if text.isascii() else _LETTERS).findall(text)


def _pieces(word: str, n: int) -> list[str]:
    """Character n-grams with the word's edges marked; single letters carry no marks."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log-frequencies by language: one row of ``logs`` for each known word and n-gram."""

    languages: list[str]
    words: dict[str, int]
    pieces: dict[int, dict[str, int]]
    logs: np.ndarray
    backoff: float = 0.5

    def rows_of(self, word: str) -> list[int]:
        """Rows of the longest n-grams of an unseen word that the model knows; none if it knows no part."""
        for n in range(min(LONGEST, len(word) + 2), 0, -1):
            known = self.pieces.get(n, {})
            found = [known[p] for p in _pieces(word, n) if p in known]
            if found:
                return found
        return []

    def evidence(self, words: list[str]) -> np.ndarray:
        """What each word adds to the languages' sums: one row for each word."""
        out = np.zeros((len(words), len(self.languages)))
        seen = [(i, self.words[w]) for i, w in enumerate(words) if w in self.words]
        if seen:
            places, rows = np.array(seen).T
            out[places] = self.logs[rows]
        unseen = [(i, rows) for i, w in enumerate(words) if w not in self.words and (rows := self.rows_of(w))]
        if unseen:
            sizes = np.array([len(rows) for _, rows in unseen])
            sums = np.add.reduceat(self.logs[[r for _, rows in unseen for r in rows]], np.cumsum(sizes) - sizes)
            out[[i for i, _ in unseen]] = self.backoff * sums / sizes[:, None]
        return out


def fit(docs: DataFrame, *, rows_per_language: int = 20_000, least_share: float = 1e-5) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows without text or language are ignored.

    The model is fitted on about ``rows_per_language`` rows of each language (all, if fewer),
    whole texts. A word or n-gram enters it only with at least ``least_share`` of a
    language's counts of its length, so each table holds at most ``languages / least_share``
    entries. Where a language lacks an entry, half of that share stands in, however much
    text the language has: a lower floor for well-known languages would favour the others.
    """
    schema = "lang string, size int, piece string, n long"
    rows = sample_of_each(docs.where("text is not null and lang is not null"), "lang", "doc_id", rows_per_language).select("lang", "text")
    target = arrow_schema(rows, schema)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in source:
            for lang, text in zip(batch.column(0), batch.column(1)):
                words.setdefault(lang.as_py(), Counter()).update(letter_words(text.as_py()))
        for lang, counter in words.items():
            for size in range(LONGEST + 1):
                pieces = Counter() if size else counter
                if size:
                    for word in counter:  # once per distinct word: unseen words look like rare ones
                        pieces.update(_pieces(word, size))
                columns = [[lang] * len(pieces), [size] * len(pieces), list(pieces.keys()), list(pieces.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    counts = rows.mapInArrow(count, schema).groupBy("lang", "size", "piece").agg(F.sum("n").alias("n")).persist()
    try:
        totals = {(r.lang, r.size): r.total for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("total")).collect()}
        sums = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
        kept = counts.join(F.broadcast(sums), ["lang", "size"]).where(F.col("n") >= F.greatest(F.lit(2), F.col("total") * least_share))
        found = kept.select("lang", "size", "piece", "n").collect()
    finally:
        counts.unpersist()
    languages = sorted({lang for lang, _ in totals})
    column = {lang: i for i, lang in enumerate(languages)}
    tables: dict[int, dict[str, int]] = {size: {} for size in range(LONGEST + 1)}
    logs: list[np.ndarray] = []
    for r in found:
        place = tables[r.size].setdefault(r.piece, len(logs))
        if place == len(logs):
            logs.append(np.full(len(languages), np.log(least_share / 2)))
        logs[place][column[r.lang]] = np.log(r.n / totals[r.lang, r.size])
    return LanguageModel(languages, tables.pop(0), tables, np.stack(logs) if logs else np.zeros((0, len(languages))))


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``(key, lang_pred, score)`` per row.

    ``und`` with score 0 where the text is null or has no letter, or where the model
    knows no language. The score is the winner's share after a softmax over mean
    word evidence.
    """
    shared = share(docs, model)
    known: dict[str, int] = {}
    table = [np.zeros((0, len(model.languages)))]  # evidence of the known words, with room to grow

    def row(key, text):
        model, words = shared(), letter_words(text)
        if not words or not model.languages:
            return key, "und", 0.0
        if len(known) > _CACHE_WORDS:
            known.clear()
        new = list(set(words).difference(known))
        if new:
            begin, end = len(known), len(known) + len(new)
            if end > len(table[0]):
                table[0] = np.concatenate((table[0], np.zeros((end, len(model.languages)))))
            table[0][begin:end] = model.evidence(new)
            known.update(zip(new, range(begin, end)))
        places = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        total = sum(table[0][places[i : i + _SLICE]].sum(axis=0) for i in range(0, len(places), _SLICE)) / len(words)
        share = np.exp(total - total.max())
        return key, model.languages[int(total.argmax())], float(1 / share.sum())

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, "text"), row, f"`{key}` {kind}, lang_pred string, score double")
