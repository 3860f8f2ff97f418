"""Toxic passages: maximum-scoring segments over token log-odds.

1. **Token scores.** Counts of words and of their first letters in toxic and
   clean labelled documents give a log-odds ratio with an informative Dirichlet
   prior: the pooled counts, scaled by ``prior_share``. Its lower confidence bound
   is the token's score, so a rare token must earn its weight. A word scores as the
   highest of its tokens, less a constant drift that makes the expected score of
   clean text negative. Near copies among the training texts count once, or
   the words of one often copied text would look typical of its label.
2. **Segments.** A linear scan finds every maximal scoring passage of a text:
   the passages that cannot be extended or cut without losing score.
3. **Calibration.** In clean text, the best passage score follows an extreme-value
   distribution: ``P(best >= s) = 1 - exp(-K * n * exp(-lambda * s))`` for ``n`` words.
   Lambda solves ``sum(p * exp(lambda * score)) = 1`` over clean word frequencies ``p``. A
   document's score joins its significant passages: the expected number of such
   passages in clean text, multiplied over them, turned into a probability.

Repeated rows get equal scores. A text without any positively scored word (also a null or empty one) scores 0.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.texts import alnum_words, in_slices, arrow_schema, map_rows, share

#: Lengths, in characters, of the openings of words that count as tokens.
OPENINGS = (4, 5, 6, 7)
_CACHE_WORDS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores (absent words: ``unseen``) and the constants of the extreme-value law."""

    scores: dict[bytes, float]
    unseen: float
    decay: float
    scale: float


def tokens(word: bytes) -> list[bytes]:
    """The word itself and its openings, which inflected and compound forms share."""
    letters = word.decode("utf-8", "surrogatepass")
    return [word] + [letters[:n].encode("utf-8", "surrogatepass") + b"*" for n in OPENINGS if len(letters) > n]


def thinned(labelled: DataFrame) -> DataFrame:
    """One of the rows whose texts share the smallest hash of three consecutive words, per label.

    Texts are alike with the probability that they share it, so most copies go and other texts stay.
    """

    def row(text, label):
        words = alnum_words(text)
        return text, label, min(map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))), default=-1)

    marked = map_rows(labelled.select("text", F.col("label").cast("int")), row, "text string, label int, mark long")
    return marked.where("mark >= 0").dropDuplicates(["label", "mark"]).unionByName(marked.where("mark < 0")).drop("mark")


def token_counts(labelled: DataFrame) -> DataFrame:
    """``(word, toxic, clean)`` counts of tokens over whole texts of ``labelled(text, label)``.

    A text adds each of its distinct words once, whatever its repetitions.

    Each task counts its own rows first, so common words cross the network once per task.
    """
    schema = "word binary, toxic long, clean long"
    target = arrow_schema(labelled, schema)

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            for i, counter in enumerate(counts):
                counts[i] = Counter()
                for word, n in counter.items():
                    for token in tokens(word):
                        counts[i][token] += n
            words = list(counts[0].keys() | counts[1].keys())
            columns = [words, [counts[1][w] for w in words], [counts[0][w] for w in words]]
            for counter in counts:
                counter.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

        counts = [Counter(), Counter()]
        for batch in source:
            for text, label in zip(batch.column(0), batch.column(1)):
                counts[label.as_py()].update(set(alnum_words(text.as_py())))
                if len(counts[0]) + len(counts[1]) > _CACHE_WORDS:
                    yield flush()
        yield flush()

    return labelled.select("text", "label").mapInArrow(count, schema).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(
    labelled: DataFrame, *, prior_share: float = 0.05, drift: float = 1.5, confidence: float = 1.65
) -> ToxicityModel:
    """Learn word scores from ``labelled(text, label)``; rows with other labels than 0 and 1 are ignored.

    Without labelled rows of both classes, no word is toxic.
    """
    counts = token_counts(thinned(labelled.where("text is not null and label in (0, 1)"))).persist()
    try:
        toxic_all, clean_all = (counts.agg(F.sum("toxic"), F.sum("clean")).first() or (0, 0))
        toxic_all, clean_all = toxic_all or 0, clean_all or 0
        if not toxic_all or not clean_all:
            return ToxicityModel({}, -drift, 1.0, 1.0)
        # Other tokens score as unseen ones do, so only those with evidence leave the executors.
        prior, prior_all = prior_share * (F.col("toxic") + F.col("clean")), prior_share * (toxic_all + clean_all)
        odds = [F.log((F.col(c) + prior) / (total + prior_all - F.col(c) - prior)) for c, total in (("toxic", toxic_all), ("clean", clean_all))]
        doubt = confidence * F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
        rows = counts.where("toxic + clean > 1").where(F.abs(odds[0] - odds[1]) > doubt).collect()
    finally:
        counts.unpersist()
    words = [bytes(r.word) for r in rows]
    toxic, clean = (np.array([r[k] for r in rows], float) for k in ("toxic", "clean"))
    prior, prior_all = prior_share * (toxic + clean), prior_share * (toxic_all + clean_all)
    odds = [np.log((n + prior) / (total + prior_all - n - prior)) for n, total in ((toxic, toxic_all), (clean, clean_all))]
    ratio = odds[0] - odds[1]
    doubt = confidence * np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    score = np.sign(ratio) * np.maximum(np.abs(ratio) - doubt, 0) - drift
    share = (clean + prior) / (clean_all + prior_all)
    decay = _decay(score, share, -drift)
    scale = float((share * np.exp(decay * score) * (score > 0)).sum())
    return ToxicityModel(dict(zip(words, score.tolist())), -drift, decay, max(scale, 1e-9))


def _decay(score: np.ndarray, share: np.ndarray, unseen: float) -> float:
    """The positive root of ``sum(share * exp(x * score)) = 1``, by bisection."""
    rest = max(0.0, 1 - share.sum())
    low, high = 0.0, 4.0
    for _ in range(50):
        middle = (low + high) / 2
        over = (share * np.exp(middle * score)).sum() + rest * math.exp(middle * unseen) > 1
        low, high = (low, middle) if over else (middle, high)
    return max(low, 1e-3)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as ``(start, end, score)``, in order, ``end`` exclusive.

    One pass over the positive scores; sums of the negative runs between them
    come from running totals. Open passages are kept on a stack; each joins at
    most once, so the time is linear.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    stack: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = i, i + 1, float(total[i]), float(total[i + 1])
        while stack:
            # The nearest passage that begins lower; those before it that begin higher can never join.
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= left:
                k -= 1
            if k < 0 or stack[k][3] >= right:
                break
            start, left = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((start, end, left, right))
    return [(start, end, right - left) for start, end, left, right in stack]


def passage_score(model: ToxicityModel, found: list[tuple[int, int, float]], n_words: int) -> float:
    """Probability-like score of a document from its passages, 0 to 1.

    Each passage that clean text of this length would hold less than once
    multiplies the odds; weaker passages say nothing.
    """
    log_expected = [math.log(model.scale * n_words) - model.decay * s for _, _, s in found]
    evidence = -sum(e for e in log_expected if e < 0)
    return 1 - math.exp(-evidence)


def _scorer(docs: DataFrame, model: ToxicityModel) -> Callable[[str | None], tuple[float, list[tuple[int, int, float]]]]:
    """A function for tasks that gives the score and passages of a text."""
    shared = share(docs, model)
    known: dict[bytes, float] = {}

    def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        model, words = shared(), alnum_words(text)
        if len(known) > _CACHE_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = max(model.scores.get(t, model.unseen) for t in tokens(word))
        found = segments(np.fromiter(map(known.__getitem__, words), float, len(words)))
        return passage_score(model, found, len(words)) if found else 0.0, found

    return score


def score_texts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """``(key, score, passages)`` per row; passages are ``(start, end, score)`` in words."""
    score = _scorer(docs, model)

    def row(key, text):
        value, found = score(text)
        return key, value, [dict(start=a, end=b, score=s) for a, b, s in found]

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, "text"), row, f"`{key}` {kind}, score double, passages array<struct<start:int,end:int,score:double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns; null and empty texts stay."""
    score, place = _scorer(docs, model), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield batch.filter(pa.array([score(text.as_py())[0] < threshold for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
