"""Quality classifier: supervised subword embeddings.

A document is the mean of learned vectors: one for each word and one for each
of its character n-grams, all hashed into a table of fixed size. A softmax layer
turns the mean into class probabilities. Vectors and layer are trained by
stochastic gradient descent in numpy.

Case and punctuation are kept, as they tell quality. A word equal to the one
before it is read as one shared token, so that repetition can be learned.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.texts import bounded_sample, map_rows, share

_REPEAT = "\x00again"
_CACHE_WORDS = 500_000


@dataclass(frozen=True)
class QualityModel:
    """``gain``: per table slot, how far its vector moves the log-odds of class 1."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    grams: tuple[int, ...]

    def gain(self) -> np.ndarray:
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0])


def tokens(text: str | None) -> list[str]:
    """White-space separated words; immediate repeats become one shared token."""
    words = (text or "").split()
    return words[:1] + [_REPEAT if b == a else b for a, b in zip(words, words[1:])]


def slots(word: str, grams: tuple[int, ...], size: int) -> list[int]:
    """Table slots of a word and its character n-grams."""
    if word == _REPEAT:
        return [zlib.crc32(word.encode()) % size]
    marked = f"<{word}>".encode("utf-8", "surrogatepass")
    return [zlib.crc32(marked) % size] + [
        zlib.crc32(marked[i : i + n], n) % size for n in grams for i in range(len(marked) - n + 1)
    ]


def fit(
    labelled: DataFrame,
    *,
    rows_per_class: int = 2000,
    size: int = 2**18,
    width: int = 8,
    grams: tuple[int, ...] = (2, 3),
    epochs: int = 8,
    rate: float = 2.0,
    seed: int = 7,
) -> QualityModel:
    """Train on about ``rows_per_class`` rows of each class of ``labelled(doc_id, text, label)``.

    Rows with a null text or another label than 0 and 1 are ignored; with no rows, every
    score is 0.5. Texts are read whole; only their slot counts reach the driver.
    """

    def row(label, text):
        words = Counter(tokens(text))
        found = [slots(w, grams, size) for w in words]
        ids, places = np.unique(np.fromiter(chain.from_iterable(found), np.int64), return_inverse=True)
        counts = np.bincount(places, np.repeat([*words.values()], [*map(len, found)]) if found else None)
        return label, ids.astype("<i4").tobytes(), counts.astype("<f4").tobytes()

    rng = np.random.default_rng(seed)
    model = QualityModel(rng.uniform(-1, 1, (size, width)).astype(np.float32) / width, np.zeros((width, 2), np.float32), np.zeros(2, np.float32), grams)
    known = labelled.where("text is not null and text != ''")
    chosen = [bounded_sample(known.where(F.col("label") == c), "doc_id", rows_per_class).select(F.col("label").cast("int").alias("label"), "text") for c in (0, 1)]
    # Bounded by rows_per_class: the sampled rows' slot counts.
    rows = [r for part in chosen for r in map_rows(part, row, "label int, ids binary, counts binary").collect()]
    examples = [(r.label, np.frombuffer(r.ids, "<i4"), np.frombuffer(r.counts, "<f4")) for r in rows if len(r.ids)]
    weight = np.bincount([label for label, _, _ in examples], minlength=2)
    if not weight.all():
        return model
    weight = len(examples) / (2 * weight)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        label, ids, counts = examples[order[step % len(examples)]]
        share = counts / counts.sum()
        mean = share @ model.vectors[ids]
        odds = mean @ model.layer + model.bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        error *= rate * (1 - step / steps) * weight[label]
        back = model.layer @ error
        model.layer[...] -= 0.2 * np.outer(mean, error)
        model.bias[...] -= 0.02 * error
        model.vectors[ids] -= np.outer(share, back)
    return model


def score_texts(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``(key, score)`` per row: the probability of class 1.

    A null, empty or blank text has no vectors; the layer's bias alone scores it.
    """
    # One number per slot gives the same score as the vectors, and is all that tasks need.
    shared = share(docs, (model.gain(), float(model.bias[1] - model.bias[0]), model.grams))
    known: dict[str, complex] = {}

    def row(key, text):
        gain, bias, grams = shared()
        if len(known) > _CACHE_WORDS:
            known.clear()
        words = tokens(text)
        new = list(set(words).difference(known))
        if new:
            found = [slots(word, grams, len(gain)) for word in new]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            sums = np.add.reduceat(gain[np.fromiter(chain.from_iterable(found), np.int64)], np.cumsum(sizes) - sizes)
            known.update(zip(new, (sums + 1j * sizes).tolist()))  # sum and number of each word's gains
        total = sum(map(known.__getitem__, words), 0j)
        odds = bias + (total.real / total.imag if words else 0.0)
        return key, float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, "text"), row, f"`{key}` {kind}, score double")
