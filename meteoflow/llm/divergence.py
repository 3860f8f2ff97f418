"""How far the sources of each language differ in their choice of words.

Term probabilities are whole numbers (parts of :data:`SCALE`), smoothed, so sums are exact and
the same on every cluster. The distance of two sources is the sum of differences over all kept
terms. Most terms are missing in most sources, so the distance starts from the difference that
two missing terms have and is corrected where a source has the term:

1. for every source and probability that terms have in it, once per other source,
2. for terms that both sources have, by a **frequent-pattern tree**: each term is a row of
   ``(source, probability)`` items in source order, equal rows are counted first, and rows with
   equal beginnings share the nodes of the tree. The correction of two sources is computed once for
   each node and ancestor, times the number of terms below the node.

The tree is never built as a whole. Sorted rows are its depth-first walk, so a task keeps only the
current path. Any split of the sorted rows gives the same sums.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.tables import saved
from meteoflow.llm.texts import arrow_schema

SCALE = 1_000_000_000
SMOOTHING = 5
#: ASCII bytes other than letters become spaces, A-Z lower case.
_TERM_BYTES = bytes(b + 32 if chr(b) in string.ascii_uppercase else b if b >= 0x80 or chr(b) in string.ascii_lowercase else 0x20 for b in range(256))
_PIECE = 1 << 20
_MOST_TERMS = 300_000


def _pieces(data: bytes) -> Iterator[bytes]:
    """Parts of prepared text of about a megabyte, cut at spaces."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE) if len(data) > start + _PIECE else -1
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of every term, in parts.

    Tasks add up what they read, and hand on their counts when they hold many terms. So a
    term may have several rows, whose numbers add up.
    """
    schema = "lang string, source string, term string, n long, docs long"
    target = arrow_schema(docs, schema)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (places, holders) in groups.items():
                terms = [t.decode("utf-8", "replace") for t in places]
                columns = [[lang] * len(terms), [source] * len(terms), terms, list(places.values()), [holders[t] for t in places]]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, target)], schema=target)
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                places, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                seen: set[bytes] = set()
                for piece in _pieces(text.encode().translate(_TERM_BYTES)):
                    found = piece.split()
                    places.update(found)
                    seen.update(found)
                holders.update(seen)
            if sum(len(places) for places, _ in groups.values()) > _MOST_TERMS:
                yield from rows()
        yield from rows()

    return docs.select("lang", "source", "text").mapInArrow(counted, schema)


def _probability(count: str) -> Column:
    """Smoothed share of a term in parts of :data:`SCALE`; ``total`` and ``kept`` count its group's terms."""
    whole = f"cast({SCALE} as decimal(10,0)) * cast({count} + {SMOOTHING} as decimal(20,0))"
    return F.expr(f"1 + ({whole}) div cast(nullif(total + {SMOOTHING} * kept, 0) as decimal(20,0))")


def shared_corrections(rows: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: corrections of two sources for the terms that both have.

    ``rows`` holds ``lang``, ``items`` (source, probability ``p`` and that of a missing term ``p0``,
    in source order) and ``terms``, the number of terms with these items.
    """
    schema = "lang string, source string, item string, value long"
    target = arrow_schema(rows, schema)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        path: list[list] = []  # the current nodes, each with its item and the terms below it
        here = None

        def leave(depth: int) -> None:
            while len(path) > depth:
                (source, p, p0), terms = path.pop()
                for (other, q, q0), _ in path:
                    sums[here, other, source] += terms * (abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0))
                if path:
                    path[-1][1] += terms

        for batch in batches:
            for lang, items, terms in zip(*(column.to_pylist() for column in batch.columns)):
                nodes = [(item["source"], item["p"], item["p0"]) for item in items]
                shared = 0
                if lang == here:
                    while shared < min(len(path), len(nodes)) and path[shared][0] == nodes[shared]:
                        shared += 1
                leave(shared)
                here = lang
                path += [[node, 0] for node in nodes[shared:]]
                path[-1][1] += terms
        leave(0)
        columns = [*zip(*sums), list(sums.values())] if sums else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, target)], schema=target)

    ordered = rows.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
    return ordered.select("lang", "items", "terms").mapInArrow(walked, schema)


def audit(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: distances and typical terms of every source.

    ``part`` is ``pair`` for the distance to each other source of the language, and ``term`` for
    the ``most_terms`` terms that the source uses more often than its language does, by how much.
    A language keeps the terms that at least ``least_docs`` of its documents hold; case matters
    only outside A-Z. Null ``lang``, ``source`` and ``text`` count as empty texts. A source without
    terms takes part; one that is alone in its language has no pairs. Ranks are unique:
    equal values go by ``item``. Other columns of ``docs`` play no part.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One shuffle serves both steps: the second groups by fewer columns than the first.
    counts = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    terms = saved(terms.where(F.col("docs") >= least_docs).drop("docs"), "divergence-terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("total"))
    in_source = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    totals = in_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs.select("lang", "kept"), "lang", "left")
    sources = saved(sources.na.fill(0).withColumn("p0", _probability("0")), "divergence-sources")

    known = saved(in_source.join(sources, ["lang", "source"]).withColumn("p", _probability("n")).drop("total", "kept", "n"), "divergence-items")
    pairs = _distances(sources, known)
    typical = known.join(langs, "lang").withColumn("value", F.col("p") - _probability("lang_n")).where("value > 0")
    parts = [_ranked(pairs, "pair", "item"), _ranked(typical, "term", "term").where(F.col("rank") <= most_terms)]
    return parts[0].unionByName(parts[1])


def _distances(sources: DataFrame, known: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language, both ways."""
    others = sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    missing = F.abs(F.col("p0") - F.col("q0"))
    none = sources.join(others, "lang").where("source != item").select("lang", "source", "item", F.coalesce(F.col("kept") * missing, F.lit(0)).alias("value"))
    levels = known.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("terms"))
    one = levels.join(others, "lang").where("source != item")
    one = one.groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * (F.abs(F.col("p") - F.col("q0")) - missing)).alias("value"))
    items = known.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "p0"))).alias("items"))
    both = shared_corrections(items.where(F.size("items") > 1).groupBy("lang", "items").agg(F.count("*").alias("terms")))
    half = one.unionByName(both)
    turned = half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return none.unionByName(half).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc(item))
    return rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", F.row_number().over(order).alias("rank"))
