"""Repeated passages: sorted windows over the parts of a corpus that can match.

A passage counts as repeated when a string of ``length`` bytes starts in two places
of the corpus. No task ever holds the corpus; candidates meet in four steps:

1. **Pieces.** Every string (window) of ``length`` bytes belongs to the smallest hash
   among its shorter substrings, its key. Equal windows have equal keys, so they meet
   in one group. Consecutive windows with one key form a piece.
2. **Exact pieces.** Pieces whose key occurs once hold no repeat and are left out. Pieces
   that are alike as a whole are repeated in full, and stand for one another below.
3. **Sorted windows.** All windows of a key's distinct pieces, in document order, are
   ranked by their ``length`` bytes, by doubling as for a suffix array. Equal windows then
   stand side by side, smaller positions first; this tells later copies from the first.
4. **Spans.** Repeated windows go back to their documents and merge.

A key with more than :data:`WIDE` distinct pieces is never gathered: its windows are
hashed and counted one by one instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.rolling import RollingHash, sliding_min
from meteoflow.llm.tables import saved
from meteoflow.llm.texts import arrow_schema, map_rows

SEED = 48
WIDE = 20_000
#: Bytes of text that are cut or sorted at a time; the working arrays take about 75 times as much.
_CHUNK = 500_000
RANGES = "array<struct<start:int,end:int>>"


def pieces(data: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Pieces of texts: text number, start, number of windows, key, hash, and whether windows may repeat inside."""
    sizes = np.array([len(text) for text in data])
    joined, first = np.frombuffer(b"".join(data), np.uint8), np.cumsum(sizes) - sizes
    if len(joined) < length:
        return tuple(np.zeros(0, t) for t in (int, int, int, np.uint64, np.uint64, bool))
    width = length - SEED + 1
    rolling = RollingHash(joined)
    seeds = rolling(slice(0, len(joined) - SEED + 1), slice(SEED, len(joined) + 1))
    keys = sliding_min(seeds, width)
    inside = np.zeros(len(keys) + 1, np.int64)
    long = sizes >= length
    np.add.at(inside, first[long], 1)
    np.add.at(inside, (first + sizes - length + 1)[long], -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])))
    new[first[first < len(new)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(keys))
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    # Places of smallest seeds; a window can only repeat in a piece that holds its key twice.
    chosen = np.flatnonzero(~sliding_min(~np.pad(keys, width - 1), width) == seeds)
    values, code = np.unique(seeds[chosen], return_inverse=True)
    places = np.sort(code * len(joined) + chosen)
    own = np.searchsorted(values, keys[starts]) * len(joined)
    second = np.append(places, [np.iinfo(np.int64).max] * 2)[np.searchsorted(places, own + starts) + 1]
    text = np.searchsorted(first, starts, side="right") - 1
    return text, starts - first[text], ends - starts, keys[starts], rolling(starts, ends + length - 1), second < own + ends + width - 1


def copies(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``parts``, in order: its part's number, whether it has an earlier copy, and whether it has any."""
    sizes = np.array([len(part) for part in parts])
    text = np.frombuffer(b"".join(parts) + bytes(length), np.uint8)
    counts = np.maximum(sizes - length + 1, 0)
    part = np.repeat(np.arange(len(parts)), counts)
    at = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    size, known = len(text) - length, min(8, length)
    rank = np.zeros(len(text), np.uint64)
    for i in range(known):
        rank[: len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    rank = _dense(rank)
    while known < length:  # ranks by twice as many bytes, the last step by as many as are left
        step = min(known, length - known)
        ahead = np.zeros_like(rank)
        ahead[: len(rank) - step] = rank[step:]
        rank = rank << np.uint64(32) | ahead
        known += step
        if known < length:
            rank = _dense(rank)
    rank = rank[at]
    order = np.argsort(rank, kind="stable")  # alike windows side by side, smaller positions first
    alike = np.concatenate(([False], rank[order[1:]] == rank[order[:-1]], [False]))
    earlier, any_copy = np.zeros(len(at), bool), np.zeros(len(at), bool)
    earlier[order] = alike[:-1]
    any_copy[order] = alike[:-1] | alike[1:]
    return part, earlier, any_copy


def _dense(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    new = np.zeros(len(keys), np.uint64)
    new[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]])
    return new


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    return [dict(start=a, end=b) for a, b in np.flatnonzero(np.diff(np.concatenate(([0], flags, [0])))).reshape(-1, 2).tolist()]


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Pieces of all documents, ``docs(doc, doc_id, text)``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc long, doc_id {kind}, start int, windows int, key long, piece long, again boolean"
    target = arrow_schema(docs, schema)

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts, begin, size = [], 0, 0
            for i, text in enumerate(batch.column(2)):
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size > _CHUNK or i + 1 == batch.num_rows:
                    number, *rest = pieces(texts, length)
                    rows = pa.array(number + begin)
                    columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
                    columns += [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(target.field(j + 2).type) for j, c in enumerate(rest)]
                    yield pa.RecordBatch.from_arrays(columns, schema=target)
                    texts, begin, size = [], i + 1, 0

    return docs.select("doc", "doc_id", "text").mapInArrow(cut, schema)


def _sorted_copies(parts: DataFrame, length: int) -> DataFrame:
    """Windows of ``parts(key, piece, doc_id, start, body)`` that have copies; tasks sort complete keys together."""
    schema = f"key long, piece long, earlier {RANGES}, copied {RANGES}"
    target = arrow_schema(parts, schema)

    def sort(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            part, earlier, any_copy = copies([h[2] for h in held], length)
            ends = np.searchsorted(part, np.arange(len(held) + 1))
            found = [(k, p, _runs(earlier[a:b]), _runs(any_copy[a:b])) for (k, p, _), a, b in zip(held, ends, ends[1:])]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), target)], schema=target)

        for batch in source:
            for key, piece, body in zip(*(batch.column(i) for i in range(3))):
                key = key.as_py()
                if held and held[-1][:2] == (key, piece.as_py()):
                    continue  # the same document in a repeated row
                if size > _CHUNK and key != held[-1][0]:
                    yield flush()
                    size = 0
                held.append((key, piece.as_py(), body.as_py()))
                size += len(held[-1][2])
        if held:
            yield flush()

    ordered = parts.repartition("key").sortWithinPartitions("key", "doc_id", "start", "piece")
    return ordered.select("key", "piece", "body").mapInArrow(sort, schema)


def _counted_copies(parts: DataFrame, length: int) -> DataFrame:
    """The same as :func:`_sorted_copies`, by counting the hash of every window."""
    kind = parts.schema["doc_id"].dataType.simpleString()

    def row(key, piece, doc_id, start, body):
        data = np.frombuffer(body, np.uint8)
        rolling = RollingHash(data)
        hashes = rolling(slice(0, len(data) - length + 1), slice(length, len(data) + 1))
        return key, piece, doc_id, start, hashes.view(np.int64).tolist()

    hashed = map_rows(parts.select("key", "piece", "doc_id", "start", "body"), row, f"key long, piece long, doc_id {kind}, start int, hashes array<long>")
    windows = hashed.select("key", "piece", "doc_id", "start", F.posexplode("hashes").alias("at", "hash"))
    place = F.struct("doc_id", "start", "piece", "at")
    seen = windows.groupBy("key", "hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    flagged = windows.join(seen, ["key", "hash"]).withColumn("later", place != F.col("first"))
    # One range for each window; they merge with all others in the end.
    span = F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
    return flagged.groupBy("key", "piece").agg(
        F.collect_list(F.when(F.col("later"), span)).cast(RANGES).alias("earlier"), F.collect_list(span).cast(RANGES).alias("copied")
    )


def repeated_spans(docs: DataFrame, *, length: int = 200, keep_first: bool = True, wide: int = WIDE) -> DataFrame:
    """``docs(doc_id, text)`` with ``spans``: merged byte ranges ``(start, end)`` that repeat.

    With ``keep_first``, the copy in the smallest ``doc_id`` (then the earliest in its
    text) is no repeat; otherwise all copies are. Null, empty and short texts have no spans.
    Repeated rows all get the spans of their text; as rows alike in both columns cannot be
    told apart, neither is a later copy of the other. Further columns of ``docs`` stay.
    """
    rows = docs
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    cut = _cut(docs, length).repartition("key")
    keys = cut.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("key")
    found = saved(cut.join(keys, "key"), "repeat-pieces")
    place = F.struct("doc_id", "doc", "start", "windows")
    kinds = found.groupBy("key", "piece").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max("again").alias("again"))
    by_key = Window.partitionBy("key")
    kinds = kinds.withColumn("kinds", F.count("*").over(by_key)).withColumn("again", F.max("again").over(by_key))
    kinds = saved(kinds, "repeat-kinds")
    asked = kinds.where("kinds > 1 or again").select(F.col("first.doc").alias("doc"), F.struct("key", "piece", "first.start", "first.windows", "kinds").alias("part"))
    texts = docs.join(asked.groupBy("doc").agg(F.collect_list("part").alias("parts")), "doc")
    parts = texts.select("doc_id", F.encode("text", "utf-8").alias("body"), F.explode("parts").alias("part")).select(
        "part.key", "part.piece", "doc_id", "part.start", F.expr(f"substring(body, part.start + 1, part.windows + {length - 1})").alias("body"), "part.kinds"
    )
    compared = _sorted_copies(parts.where(F.col("kinds") <= wide), length)
    if not kinds.where(F.col("kinds") > wide).isEmpty():
        large = parts.where(F.col("kinds") > wide).dropDuplicates(["key", "piece"])
        compared = compared.unionByName(_counted_copies(large, length))
    marked = found.join(kinds.select("key", "piece", "n", "first"), ["key", "piece"]).join(compared, ["key", "piece"], "left")
    whole = F.expr(f"cast(array(struct(0, windows)) as {RANGES})")
    if keep_first:
        is_first = (F.col("doc") == F.col("first.doc")) & (F.col("start") == F.col("first.start"))
        ranges = F.when(is_first, F.col("earlier")).otherwise(whole)
    else:
        ranges = F.when(F.col("n") > 1, whole).otherwise(F.col("copied"))
    spans = marked.select("doc", F.explode(F.transform(ranges, lambda r: F.struct((F.col("start") + r["start"]).alias("start"), (F.col("start") + r["end"] + length - 1).alias("end")))).alias("span"))
    merged = spans.groupBy("doc").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    none = F.expr(f"cast(array() as {RANGES})")
    joined = rows.alias("r").join(merged.alias("m"), F.xxhash64("r.doc_id", "r.text") == F.col("m.doc"), "left")
    return joined.select("r.*", F.coalesce("m.spans", none).alias("spans"))


def merge(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Join sorted ranges that touch or overlap."""
    out: list[tuple[int, int]] = []
    for span in spans:
        start, end = span["start"], span["end"]
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside of merged ranges."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
