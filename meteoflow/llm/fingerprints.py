"""Short fingerprints of documents that stay alike when part of a text changes.

1. **Rarity.** The entropy of a window of :data:`WINDOW` bytes says how varied it is. One pass
   over all documents counts the windows of each entropy level; the rarest levels rank first.
   Repetitive windows, such as ruled lines, are rare too but tell nothing, so they rank last.
2. **Features.** Of every :data:`RUN` windows in a row the improbable one is selected, by rank
   and then by its hash. That depends on nearby bytes only, so an edit changes only features near it.
3. **Digest.** Features go into a Bloom filter in text order; a full filter is followed by the next.
4. **Likeness.** Two filters are compared by the set bits they share, scaled so that 0 is what chance
   gives and 1 is all bits of the smaller one. Every filter of one digest takes its best partner in
   the other, both ways, and their mean counts.

Work per byte is constant. Short texts are read in packs and long ones in blocks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.rolling import RollingHash, mix, sliding_min
from meteoflow.llm.texts import arrow_schema, in_slices, share

WINDOW = RUN = 32
#: Entropy levels; level 0 holds windows without a repeated byte, the last one those of a single byte.
LEVELS = 256
#: Windows with less than this share of the largest entropy are repetitive.
REPETITIVE = 0.4
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
_BLOCK = 1 << 18
_GAP = WINDOW - 1
_NONE = np.iinfo(np.uint64).max
_PLACES = np.arange(0, 11 * BITS_PER_FEATURE, 11, dtype=np.uint64)

_N = np.arange(1, WINDOW + 1)
#: What the n-th occurrence of a byte adds to a window's sum of n log n, as whole numbers.
_STEP = np.diff(np.rint(_N * np.log2(_N) * 2**20), prepend=0, append=0).astype(np.int64)
_MOST = int(_STEP[:WINDOW].sum())


def _windows(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``data``.

    A window differs from the one before by a byte less and a byte more. How often those two
    occur in their windows gives the change of the sum.
    """
    size = len(data)
    ahead, behind = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        ahead[:-distance] += same
        behind[distance:] += same
    sums = np.empty(size - WINDOW + 1, np.int64)
    sums[0] = _STEP[[np.count_nonzero(data[:i] == data[i]) for i in range(WINDOW)]].sum()
    np.subtract(_STEP[behind[WINDOW:]], _STEP[ahead[: size - WINDOW]], out=sums[1:])
    np.cumsum(sums, out=sums)
    return sums * (LEVELS - 1) // _MOST


class Piece(NamedTuple):
    """Where a text, or a part of a long one, stands in a block: its bytes, and the runs of windows that belong to it."""

    text: int
    start: int
    end: int
    first_run: int

    @property
    def first_new(self) -> int:
        """The end of the first window that no earlier block has."""
        return self.start if self.first_run < self.start else 2 * _GAP


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[Piece]]]:
    """The texts in blocks, with a gap of zero bytes around each, so that every byte ends a window.

    Blocks of a long text overlap by what windows and runs at their border need.
    """
    gap = bytes(_GAP)
    joined, size, pieces = [gap], _GAP, []
    for place, text in enumerate(texts):
        if len(text) > _BLOCK:
            whole = np.frombuffer(gap + text + gap, np.uint8)
            for start in range(0, len(text), _BLOCK):
                block = whole[start : start + _BLOCK + 2 * _GAP]
                yield block, [Piece(place, max(_GAP - start, 0), min(_GAP + len(text) - start, len(block)), _GAP if start else 0)]
        elif text:
            pieces.append(Piece(place, size, size + len(text), size - _GAP))
            joined += [text, gap]
            size += len(text) + _GAP
            if size > _BLOCK:
                yield np.frombuffer(b"".join(joined), np.uint8), pieces
                joined, size, pieces = [gap], _GAP, []
    if pieces:
        yield np.frombuffer(b"".join(joined), np.uint8), pieces


def learn_rarity(docs: DataFrame, text: str = "text") -> list[int]:
    """The rank of each entropy level, 0 for the rarest, from all windows of all texts of ``docs``.

    The result is a model: fingerprints can be compared if the same one made them.
    """
    schema = "level int, n long"
    target = arrow_schema(docs, schema)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in in_slices(batches):
            for block, pieces in _blocks(_encoded(batch.column(0))):
                levels = _windows(block)
                for piece in pieces:
                    total += np.bincount(levels[piece.first_new - _GAP : piece.end - _GAP], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total)], schema=target)

    counts = np.zeros(LEVELS, np.int64)
    for row in docs.select(text).mapInArrow(counted, schema).groupBy("level").agg(F.sum("n").alias("n")).collect():
        counts[row.level] = row.n
    repetitive = np.arange(LEVELS) > (1 - REPETITIVE) * LEVELS
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts, repetitive))] = np.arange(LEVELS)
    return ranks.tolist()


def _encoded(texts: pa.Array) -> list[bytes]:
    return [(text or "").encode() for text in texts.to_pylist()]


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, one per row, as bytes; none for an empty text."""
    features: list[list[np.ndarray]] = [[] for _ in texts]
    by_rank = ranks.astype(np.uint64) << np.uint64(56)
    for block, pieces in _blocks(texts):
        hashes = RollingHash(block)(slice(None, len(block) - _GAP), slice(WINDOW, None))
        found = by_rank[_windows(block)] | (hashes >> np.uint64(8))
        # Gaps hold no windows. Runs reach over them, so that short texts have several features too.
        keys = np.full(len(block), _NONE)
        for piece in pieces:
            start = max(piece.start, _GAP)
            keys[start : piece.end] = found[start - _GAP : piece.end - _GAP]
        best = sliding_min(keys, RUN)
        for piece in pieces:
            runs = best[piece.first_run : piece.end]
            features[piece.text].append(runs[np.flatnonzero(np.diff(runs, prepend=~runs[:1]))])  # a small copy, so the block can go
    return [_filled(np.concatenate(runs)) if runs else np.zeros((0, FILTER_BITS // 8), np.uint8) for runs in features]


def _filled(selected: np.ndarray) -> np.ndarray:
    """Chained Bloom filters that hold the selected windows, each once, in order."""
    features, first = np.unique(selected, return_index=True)
    features = mix(features[np.argsort(first)])
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    filters[row[:, None], (features[:, None] >> _PLACES) % np.uint64(FILTER_BITS)] = True
    return np.packbits(filters, axis=1)


def _best_partners(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each filter of ``a`` and of ``b``, its largest scaled overlap with a filter of the other side."""
    size_a, size_b = a.sum(1)[:, None], b.sum(1)[None, :]
    common = a @ b.T
    chance = size_a * size_b / FILTER_BITS
    noise = 4 * np.sqrt(chance * (1 - size_a / FILTER_BITS) * (1 - size_b / FILTER_BITS))
    scaled = np.where(common > chance + noise, (common - chance) / (np.minimum(size_a, size_b) - chance), 0)
    return scaled.max(1), scaled.max(0)


def compare(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two digests, 0 to 1; two empty ones are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if np.array_equal(a, b):
        return 1.0
    of_a, of_b = (np.unpackbits(x, axis=1).astype(np.float32) for x in (a, b))
    best_b = np.zeros(len(b))
    best_a = []
    for start in range(0, len(a), 1024):
        rows, columns = _best_partners(of_a[start : start + 1024], of_b)
        best_a.append(rows)
        np.maximum(best_b, columns, out=best_b)
    best = np.concatenate([*best_a, best_b])
    return float(np.average(best, weights=np.concatenate([of_a.sum(1), of_b.sum(1)])))


def fingerprint_texts(docs: DataFrame, ranks: list[int], columns: dict[str, str]) -> DataFrame:
    """``docs`` with fingerprints in place of texts.

    ``columns`` names the new column of each text column. Other columns are handed through, unless a
    new one has their name. A fingerprint is text (base64), about 7 % as long as a long document and
    344 characters at least. Equal texts have equal fingerprints. Null counts as an empty text,
    whose fingerprint is empty.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns.keys() | set(columns.values())]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{c}` string" for c in columns.values())])
    target, shared = arrow_schema(docs, schema), share(docs, ranks)

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.array(shared())
        for batch in in_slices(batches):
            made = [
                pa.array([base64.b64encode(found.tobytes()).decode() for found in digests(_encoded(batch.column(i)), order)], pa.string())
                for i in range(len(columns))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[len(columns) :], *made], schema=target)

    return docs.select(*[f"`{c}`" for c in columns], *[f"`{f.name}`" for f in kept]).mapInArrow(printed, schema)


def _filters(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, FILTER_BITS // 8)


def similarity(a: str | None, b: str | None) -> float:
    """Likeness of two fingerprints, 0 to 1; null counts as that of an empty text."""
    return compare(_filters(a), _filters(b))


def likeness(a: Column, b: Column) -> Column:
    """:func:`similarity` of two columns."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(list(map(similarity, left, right)), dtype="float64")

    return compared(a, b)
