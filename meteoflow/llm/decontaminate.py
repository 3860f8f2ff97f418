"""Benchmark decontamination with a full-text index per shard of documents.

Each task indexes the documents it reads, as words, and looks every test phrase up:

1. A **shard** is the text of the documents of one row batch. Words that no phrase
   holds can be in no occurrence, so they only end a run; runs shorter than the
   shortest phrase are left out. What remains is lossless for the search.
2. The **index** is the Burrows-Wheeler transform of the shard in a wavelet
   matrix: ``rank`` counts a word before any position in one step per bit.
3. **Backward search** narrows the suffix range of all phrases at once, from
   their last word to their first.
4. **Locating** walks back from each suffix of a range to the next sampled
   suffix position.
5. Overlapping occurrences merge into removal spans of each document.

Phrases are the windows of ``window`` consecutive words of a test item, or the
whole item where it is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meteoflow.llm.texts import alnum_words, arrow_schema, share

_SAMPLED = 8
_SHARD_WORDS = 2_000_000
#: Test items travel to every task in packets of about this many bytes of text;
#: each further packet is one more pass within the same stage.
PACKET_BYTES = 32_000_000


class WordIndex:
    """A searchable index of a sequence of word numbers, 1 and up; 0 separates runs."""

    def __init__(self, words: np.ndarray) -> None:
        text = np.concatenate((words + 1, [0])).astype(np.int64)  # a last word of its own, below all others
        order = _suffix_order(text)
        self.size = len(text)
        last = text[order - 1]  # the transform: the word before each suffix
        self.bits = max(1, int(text.max()).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=2**self.bits))))
        self.levels: list[tuple[np.ndarray, int]] = []  # zeros before each position, zeros in all
        for bit in reversed(range(self.bits)):
            ones = (last >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((zeros, int(zeros[-1])))
            last = np.concatenate((last[~ones], last[ones]))
        self.start = self._descend(np.arange(2**self.bits), np.zeros(2**self.bits, np.int64))
        self.position = np.where(order % _SAMPLED == 0, order, -1)

    def _descend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, (zeros, all_zeros) in zip(reversed(range(self.bits)), self.levels):
            at = np.where(words >> bit & 1, all_zeros + at - zeros[at], zeros[at])
        return at

    def rank(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transform before a position."""
        return self._descend(words, at) - self.start[words]

    def _back(self, at: np.ndarray) -> np.ndarray:
        """The suffix that starts one word earlier."""
        word, below = np.zeros_like(at), at
        for zeros, all_zeros in self.levels:
            one = zeros[below + 1] == zeros[below]
            word = word * 2 + one
            below = np.where(one, all_zeros + below - zeros[below], zeros[below])
        return self.first[word] + below - self.start[word]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases, given as rows that are padded with 0 at the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            words = column[live] + 1
            low[live] = self.first[words] + self.rank(words, low[live])
            high[live] = self.first[words] + self.rank(words, high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes."""
        found, at, steps = np.full(len(suffixes), -1), suffixes.copy(), 0
        left = np.arange(len(suffixes))
        while len(left):
            known = self.position[at]
            done = known >= 0
            found[left[done]] = known[done] + steps
            left, at, steps = left[~done], self._back(at[~done]), steps + 1
        return found


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    size, width = len(text), 1
    rank = text + 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[: max(0, size - width)] = rank[width:]
        key = rank * (rank.max() + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([1], 1 + np.cumsum(key[order[1:]] != key[order[:-1]])))
        rank = np.empty(size, np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == size:
            return order


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as word numbers, and the items that hold each."""

    numbers: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            codes = [numbers.setdefault(w, len(numbers) + 1) for w in alnum_words(text)]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                holders.setdefault(tuple(codes[i : i + window]), set()).add(str(item))
        rows = np.zeros((len(holders), window), np.int64)
        for row, phrase in zip(rows, holders):
            row[window - len(phrase) :] = phrase
        return cls(numbers, rows, (rows > 0).sum(axis=1), [sorted(h) for h in holders.values()])


def _shard_hits(phrases: Phrases, texts: list[np.ndarray]) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Merged spans ``(start, end)`` and found items of each document of a shard, given as word numbers (0: in no phrase)."""
    out: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
    if not len(phrases.rows):
        return out
    sizes = np.array([len(words) + 1 for words in texts])
    codes = np.concatenate([part for words in texts for part in (words, np.zeros(1, np.int32))])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0])))).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= phrases.lengths.min()]
    if not len(edges):
        return out
    spans = edges[:, 1] - edges[:, 0] + 1  # each run keeps the separator after it
    kept = np.repeat(edges[:, 0] - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
    index = WordIndex(codes[kept])
    low, high = index.search(phrases.rows)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    suffix = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    start = kept[index.locate(suffix)] if len(suffix) else suffix
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    doc = np.searchsorted(first, start, side="right") - 1
    for d, p in np.unique(np.stack((doc, phrase), axis=1), axis=0).tolist() if len(doc) else []:
        out[d][1].update(phrases.items[p])
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + phrases.lengths[phrase], -1)
    for a, b in np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(cover) > 0)))).reshape(-1, 2).tolist():
        d = int(np.searchsorted(first, a, side="right")) - 1
        out[d][0].append((a - int(first[d]), b - int(first[d])))
    return out


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 13, *, keep_text: bool = False) -> DataFrame:
    """Per row of ``docs(key, text)``: the key, ``n_words``, removal ``spans`` in words and the ``items`` found.

    ``items``: ``(item_id, text)``. Null and empty texts have no words, match nothing and
    give empty lists. Repeated rows each get their own result. ``keep_text`` hands the text through too.
    """
    key = docs.columns[0]
    found_fields = StructType.fromDDL("text string, n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    schema = StructType([docs.schema[key], *found_fields])
    found = docs.selectExpr(f"`{key}`", "text", "0L as n_words", "cast(array() as array<struct<start:int,end:int>>) as spans", "cast(array() as array<string>) as items")
    target = arrow_schema(docs, schema)

    def searcher(packet, more):
        def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in source:
                rows = {c: batch.column(i) for i, c in enumerate(("key", "text", "n", "spans", "items"))}
                counts, spans, names, shard = [], [], [], []

                def close() -> None:
                    for own, ids in _shard_hits(packet(), shard):
                        i = len(spans)
                        spans.append(_merged(own, [(s["start"], s["end"]) for s in rows["spans"][i].as_py()]))
                        names.append(sorted(ids.union(rows["items"][i].as_py())))
                    shard.clear()

                words_in_shard = 0
                number = packet().numbers.get
                for text in rows["text"]:
                    words = alnum_words(text.as_py())
                    counts.append(len(words))
                    shard.append(np.fromiter((number(w, 0) for w in words), np.int32, len(words)))  # a tenth of the words' size
                    words_in_shard += len(words)
                    if words_in_shard > _SHARD_WORDS:
                        close()
                        words_in_shard = 0
                if shard:  # the last row may have filled one
                    close()
                listed = [[dict(start=a, end=b) for a, b in own] for own in spans]
                text = rows["text"] if more else pa.nulls(batch.num_rows, target.field(1).type)  # only a next pass needs it
                columns = [rows["key"], text, *(pa.array(v, target.field(i + 2).type) for i, v in enumerate((counts, listed, names)))]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

        return search

    packets = _packets(items)
    packet = next(packets)
    while packet is not None:
        following = next(packets, None)
        found = found.mapInArrow(searcher(share(docs, Phrases.of(packet, window)), keep_text or following is not None), schema)
        packet = following
    return found if keep_text else found.drop("text")


def _merged(one: list[tuple[int, int]], two: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not two:
        return one
    out: list[tuple[int, int]] = []
    for a, b in sorted(one + two):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _packets(items: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """Test items in packets of bounded size; at least one packet."""
    packet, size = [], 0
    for r in items.select("item_id", "text").where("text is not null").toLocalIterator():
        packet.append((r.item_id, r.text))
        size += len(r.text)
        if size > PACKET_BYTES:
            yield packet
            packet, size = [], 0
    yield packet
