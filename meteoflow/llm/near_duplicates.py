"""Near-duplicate documents by an inverted join of MinHash coordinates.

Documents are alike when their sets of word shingles have a Jaccard similarity of at
least ``similarity``.

1. **Signatures.** Each distinct shingle set gets ``coordinates`` minima. Copies
   with equal sets are one node from here on.
2. **Postings.** A node is posted under its (coordinate, value) pairs. Similar nodes
   collide in at least ``T`` of them (missing one in a million), so a pair must
   already meet in a prefix of all but ``T - 1`` postings, taken from the rarest up.
   The longest posting lists, those of common lines and passages, are never merged.
3. **Links.** Each list first links its members with its smallest one, then each
   member with the one of another component that it collides with most.
4. **Rare shingles.** What still collides in ``T`` coordinates with another component is
   joined on its rarest shingles: two similar sets have so much in common that they must
   share one early in the order of rarity, with enough shingles after it in both.
5. **Components** grow by taking over the smallest label around, until none changes.

Every link is confirmed on the full sets. So a group of copies costs about one pair for
each member, as do texts that are alike but not enough, and no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.rolling import RollingHash, mix
from meteoflow.llm.tables import saved
from meteoflow.llm.texts import arrow_schema, lower_ascii

#: Most members of a posting list that are compared in one group; longer lists are split.
BLOCK = 4096
#: Bytes of text that are hashed at a time; the working arrays take about 30 times as much.
_CHUNK = 1_000_000
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTORS = np.random.default_rng(3).integers(1, 2**62, 64, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run, one without words none."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = RollingHash(data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i : i + len(runs)] * _FACTORS[i]
    runs = mix(runs)
    sizes = np.array([len(text) + 1 for text in texts])
    first = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if 0 < b - a < words:
            out.append(mix((hashes[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.unique(runs[a : max(a, b - words + 1)]))
    return out


def least_matches(coordinates: int, similarity: float, missed: float = 1e-6) -> int:
    """The most coordinates that all but a share ``missed`` of pairs at ``similarity`` have in common."""
    total = 0.0
    for k in range(coordinates):
        total += math.comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if total > missed:
            return max(1, k)
    return coordinates


def _sketch(docs: DataFrame, words: int, coordinates: int, *, with_set: bool) -> DataFrame:
    """``(doc_id, n, node)`` with the signature, or with the full set; ``node`` hashes the whole set."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, node long, brief binary, hashes array<long>"
    target = arrow_schema(docs, schema)

    def sketch(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts: list[bytes] = []
            begin = size = 0
            for i, text in enumerate(batch.column(1)):
                texts.append(lower_ascii(text.as_py()))
                size += len(texts[-1])
                if size < _CHUNK and i + 1 < batch.num_rows:
                    continue
                sets = shingle_sets(texts, words)
                counts = np.array([len(s) for s in sets])
                joined, first = np.concatenate(sets), np.cumsum(counts) - counts
                filled = counts > 0
                nodes = np.zeros(len(sets), np.uint64)
                minima = np.zeros((len(sets), coordinates), np.uint64)
                if len(joined):
                    nodes[filled] = mix(np.add.reduceat(mix(joined + _FACTORS[-1]), first[filled]))
                    for c in range(0 if with_set else coordinates):
                        minima[filled, c] = np.minimum.reduceat(joined * _FACTORS[c], first[filled])
                lists = (joined, np.append(first, len(joined))) if with_set else (minima.ravel() >> np.uint64(32), np.arange(len(sets) + 1) * coordinates)
                brief = [b""] * len(sets) if with_set else [m.tobytes() for m in (minima >> np.uint64(40)).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(sets)), pa.array(counts, pa.int64()), pa.array(nodes.view(np.int64)), pa.array(brief, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(lists[1], pa.int32()), pa.array(lists[0].view(np.int64))).cast(target.field(4).type)],
                    schema=target,
                )
                texts, begin, size = [], i + 1, 0

    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _pairs_within(rows: DataFrame, keys: list[str], compare: Callable[..., Iterator[np.ndarray]]) -> DataFrame:
    """Distinct pairs ``(a, b)`` that ``compare`` finds in each group of ``rows`` with equal ``keys``.

    ``compare`` gets the other columns as arrays, ``node`` first and in ascending order.
    """
    schema = "a long, b long"
    target = arrow_schema(rows, schema)
    values = [c for c in rows.columns if c not in keys]

    def column(of: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_binary(of.type):
            return np.frombuffer(b"".join(of.to_pylist()), np.uint16).reshape(len(of), -1)
        return of.to_numpy()

    def pairs(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close(table: pa.Table, last: bool) -> tuple[list[np.ndarray], pa.Table]:
            """Pairs of all complete groups, and the rows of the last one, which may go on."""
            groups = np.stack([table.column(k).to_numpy() for k in keys], axis=1)
            edges = np.concatenate(([0], np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1, [len(groups)]))
            if len(edges) == 2 and not last:
                return [], table
            columns = [column(table.column(v)) for v in values]
            found = [p for a, b in zip(edges[: len(edges) - (1 if last else 2)], edges[1:]) if b - a > 1 for p in compare(*(c[a:b] for c in columns))]
            return found, table.slice(edges[-2])

        def batch_of(found: list[np.ndarray]) -> pa.RecordBatch:
            both = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], schema=target)

        for batch in source:
            if batch.num_rows:
                found, rest = close(pa.Table.from_batches([*held, batch]), False)
                held = rest.to_batches()
                if found:
                    yield batch_of(found)
        if held:
            found, _ = close(pa.Table.from_batches(held), True)
            if found:
                yield batch_of(found)

    return rows.repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(pairs, schema).distinct()


def _collisions(lists: DataFrame, least: int, similarity: float, *, heads: bool = False) -> DataFrame:
    """Pairs ``(a, b)`` of different roots that share a list block and collide in ``least`` coordinates.

    Each member's pair with the most collisions; with ``heads``, its pair with the first member of the block.
    """

    def compare(nodes: np.ndarray, roots: np.ndarray, sizes: np.ndarray, brief: np.ndarray) -> Iterator[np.ndarray]:
        if (roots == roots[0]).all():
            return
        for i in range(1 if heads else len(nodes)):
            others = np.flatnonzero((roots != roots[i]) & (np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i])))
            common = (brief[others] == brief[i]).sum(axis=1)
            if not heads and len(others):
                others, common = others[[common.argmax()]], common.max(keepdims=True)
            others = others[common >= least]
            if len(others):
                yield np.stack((np.full(len(others), nodes[i]), nodes[others]))

    return _pairs_within(lists.select("posting", "block", "node", "root", "n", "brief").distinct(), ["posting", "block"], compare)


def _rare_matches(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``sets(node, root, hashes)`` with different roots, all similar ones among them.

    ``left`` counts the shingles of a set from one on, rarest first, that any other set has too.
    Two sets have no more in common than is left of either at the first shingle they share.
    """
    part = similarity / (1 + similarity)  # of both sizes together, which similar sets have in common

    def compare(nodes: np.ndarray, roots: np.ndarray, sizes: np.ndarray, left: np.ndarray) -> Iterator[np.ndarray]:
        able = np.flatnonzero(left + 1e-6 >= part * (sizes + sizes.min()))
        names, root, counts = np.unique(roots[able], return_inverse=True, return_counts=True)
        if len(names) < 2:
            return
        able = able[np.argsort(root == counts.argmax(), kind="stable")]  # the largest component last: it has no pairs of its own
        nodes, roots, sizes, left = nodes[able], roots[able], sizes[able], left[able]
        for i in range(len(nodes) - counts.max()):
            later = slice(i + 1, None)
            fits = (roots[later] != roots[i]) & (np.minimum(left[later], left[i]) + 1e-6 >= part * (sizes[later] + sizes[i]))
            if fits.any():
                yield np.stack((np.full(fits.sum(), nodes[i]), nodes[later][fits]))

    shingles = sets.select("node", F.explode("hashes").alias("shingle")).repartition("shingle")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = shingles.join(counts, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    sized = shared.join(sets.select("node", "root", F.size("hashes").cast("long").alias("n")), "node")
    ranked = sized.select("node", "root", "n", F.size("shared").alias("all"), F.posexplode("shared").alias("at", "one"))
    left = (F.col("all") - F.col("at")).cast("long")
    rare = ranked.select(F.col("one.shingle").alias("shingle"), "node", "root", "n", left.alias("left")).where(F.col("left") + 1e-6 >= similarity * F.col("n"))
    return _pairs_within(rare, ["shingle"], compare)


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node it is connected with."""
    both = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "root", F.least("root", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = saved(lower.join(above, "next").select("node", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("changed")), "labels")
        labels = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return labels


def find_groups(docs: DataFrame, *, similarity: float = 0.75, words: int = 5, coordinates: int = 64) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links; ``kept`` marks that
    document. A text without words (also a null one) is linked with nothing. Rows
    without an id take part but name no component; where all members lack one,
    ``component_id`` is null and ``kept`` false. Repeated rows get equal results.
    """
    least = least_matches(coordinates, similarity)
    sketches = saved(_sketch(docs, words, coordinates, with_set=False), "sketches")
    nodes = sketches.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("brief").alias("brief"), F.first("hashes").alias("hashes"))
    posted = nodes.select("node", F.posexplode("hashes").alias("c", "value")).select("node", F.xxhash64("c", "value").alias("posting")).repartition("posting")
    lengths = posted.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1")
    ranked = posted.join(lengths, "posting").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("length", "posting"))).alias("postings"))
    # Postings of one member come first in the prefix; what is left of it is all but the longest lists.
    prefix = ranked.where(F.size("postings") >= least).select("node", F.explode(F.expr(f"slice(postings, 1, size(postings) - {least - 1})")).alias("posting"))
    block = F.pmod(F.xxhash64("node", "posting.posting"), F.ceil(F.col("posting.length") / BLOCK)).alias("block")
    lists = prefix.select("node", "posting.posting", F.ceil(F.col("posting.length") / BLOCK).cast("int").alias("blocks"), block.cast("int"))
    lists = saved(lists.join(nodes.select("node", "n", "brief"), "node"), "postings")
    met = _collisions(lists.withColumn("root", F.col("node")), least, similarity, heads=True)
    needed = lists.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    full = _sketch(docs.join(needed.select("doc_id"), "doc_id", "left_semi"), words, coordinates, with_set=True)
    if not sketches.where("doc_id is null and n > 0").isEmpty():  # texts that no id leads to are found by their node
        nameless = _sketch(docs.where("doc_id is null"), words, coordinates, with_set=True)
        full = full.unionByName(nameless.join(needed.where("doc_id is null").select("node"), "node", "left_semi").dropDuplicates(["node"]))
    sets = saved(full.drop("doc_id"), "shingles")
    links = saved(_confirmed(met, sets, similarity), "confirmed")
    for _ in range(2):  # most members join their group before rare shingles are compared
        placed = lists.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = placed.groupBy("posting").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("posting")
        placed = placed.join(mixed, "posting")
        met = saved(_collisions(placed, least, similarity), "met")
        links = links.union(saved(_confirmed(met, sets, similarity), "confirmed"))
    # Members of split lists have not met all others there.
    unsure = met.select(F.explode(F.array("a", "b")).alias("node")).union(placed.where("blocks > 1").select("node")).distinct()
    unsure = sets.join(unsure, "node", "left_semi").dropDuplicates(["node"]).join(components(links), "node", "left")
    across = _rare_matches(saved(unsure.select("node", F.coalesce("root", "node").alias("root"), "hashes"), "unsure"), similarity)
    roots = components(links.union(saved(_confirmed(across, sets, similarity), "confirmed")))

    members = sketches.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    names = members.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = members.join(names, "root", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return named.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("hashes").alias("one"))
    two = sets.select(F.col("node").alias("b"), F.col("hashes").alias("two"))
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("one", "two")))
    union = F.size("one") + F.size("two") - F.col("common")
    return both.where(F.col("common") * 10_000 >= union * round(similarity * 10_000)).select("a", "b").distinct()
