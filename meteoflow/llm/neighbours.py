"""Approximate nearest neighbours by inner product: an inverted multi-index.

Each half of a vector is quantised on its own, so ``centroids`` codewords per
half give ``centroids ** 2`` cells. A query visits cells in order of the summed
nearness of their two codewords, found one by one with a heap, until the
visited cells hold the share ``probe`` of all vectors, 1000 at least. Those are reranked with exact inner products
in double precision.

Equal vectors share a cell and a score, so only the ``k + 1`` smallest ids of each
distinct vector are indexed: enough for any query, its own row excluded. Large cells
are split into blocks, and so are the queries, so no task holds a whole cell or all that ask for it.

How much must be visited depends on the data: vectors without clusters need
a ``probe`` of more than half for a recall of 0.9 in 64 dimensions, clustered ones far less.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.texts import arrow_schema, bounded_sample, share

BLOCK = 4096


@dataclass(frozen=True)
class Codebook:
    """Codewords of the first and the second half of the vectors."""

    halves: tuple[np.ndarray, np.ndarray]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell number of each vector: the nearest codeword of each half."""
        cut, found = self.halves[0].shape[1], []
        for part, words in zip((vectors[:, :cut], vectors[:, cut:]), self.halves):
            found.append(np.argmin((words**2).sum(axis=1) - 2 * part @ words.T, axis=1))
        return found[0] * len(self.halves[1]) + found[1]

    def visit(self, query: np.ndarray, sizes: np.ndarray, least: int) -> list[int]:
        """Occupied cells by falling summed nearness, until they hold ``least`` vectors."""
        cut = self.halves[0].shape[1]
        near = [words @ part for part, words in zip((query[:cut], query[cut:]), self.halves)]
        order = [np.argsort(-n, kind="stable") for n in near]
        heap, seen, found, held = [(-near[0][order[0][0]] - near[1][order[1][0]], 0, 0)], {(0, 0)}, [], 0
        while heap and held < least:
            _, i, j = heapq.heappop(heap)
            cell = int(order[0][i] * len(order[1]) + order[1][j])
            if sizes[cell]:
                found.append(cell)
                held += int(sizes[cell])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(order[0]) and b < len(order[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-near[0][order[0][a]] - near[1][order[1][b]], a, b))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, every component finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Codewords of points by k-means; an emptied codeword moves to a random point."""
    words = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = np.argmin((words**2).sum(axis=1) - 2 * points @ words.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points[rng.integers(len(points), size=len(words))])
    return words


def fit(vectors: DataFrame, *, centroids: int, sample_rows: int = 20_000, seed: int = 5) -> Codebook | None:
    """Codewords from about ``sample_rows`` rows of ``vectors(vec_id, embedding)``; none without rows."""
    rows = bounded_sample(vectors, "vec_id", sample_rows).select("embedding").collect()  # bounded by sample_rows
    if not rows:
        return None
    points = np.array([r.embedding for r in rows], np.float64)
    cut, rng = max(1, points.shape[1] // 2), np.random.default_rng(seed)
    return Codebook((_means(points[:, :cut], centroids, rng), _means(points[:, cut:], centroids, rng)))


def search(vectors: DataFrame, queries: Column, *, k: int = 20, probe: float = 0.7, centroids: int = 16) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest rows found, nearest first.

    ``vectors``: ``(vec_id, embedding)`` of one width. ``queries`` marks the rows to search
    for. Ties go to the smaller id. Rows with a null id or an unusable vector take no
    part (see :func:`usable`). Fewer than ``k`` candidates are all returned.
    """
    result = "query_id long, rank int, vec_id long, score double"
    good = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    book = fit(good, centroids=centroids)
    if book is None:
        return vectors.sparkSession.createDataFrame([], result)
    shared = share(vectors, book)
    schema = "vec_id long, vector binary, cell int, block int"
    target = arrow_schema(vectors, schema)

    def place(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                points = np.array(batch.column(1).to_pylist(), np.float64)
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                columns = ids, [p.tobytes() for p in points], shared().cells(points), ids // 20
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, target)], schema=target)

    # Spark cuts each group to k + 1 rows before it shuffles them.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = good.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    entries = distinct.mapInArrow(place, schema)
    sizes = np.zeros(len(book.halves[0]) * len(book.halves[1]), np.int64)
    for r in entries.groupBy("cell").count().collect():  # bounded by the number of cells
        sizes[r.cell] = r["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK))
    least = max(1000, int(np.ceil(probe * sizes.sum())))
    plan = share(vectors, (book, sizes, blocks))
    spread = F.element_at(F.array(*map(F.lit, map(int, blocks))), F.col("cell") + 1) if blocks.max() > 1 else F.lit(1)
    entries = entries.withColumn("block", F.pmod(F.xxhash64("vec_id"), spread).cast("int"))

    def route(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                query = np.array(vector, np.float64)
                book, sizes, blocks = plan()
                rows += [(key, query.tobytes(), c, b) for c in book.visit(query, sizes, least) for b in range(blocks[c])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    asking = good.where(queries)
    parts = max(1, -(-asking.count() // BLOCK))
    routed = asking.mapInArrow(route, schema).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    entries = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))  # every part meets every block

    def rerank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, points = held["vec_id"].to_numpy(), np.frombuffer(b"".join(held["vector"]), np.float64).reshape(len(held), -1)
        out = []
        for i in range(0, len(asked), 256):
            own = asked["vec_id"].to_numpy()[i : i + 256]
            score = np.frombuffer(b"".join(asked["vector"][i : i + 256]), np.float64).reshape(len(own), -1) @ points.T
            score[own[:, None] == ids] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            out.append(pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel()}))
        found = pd.concat(out)
        return found[found["score"] > -np.inf]

    found = routed.groupBy("cell", "block", "part").cogroup(entries.groupBy("cell", "block", "part")).applyInPandas(rerank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
