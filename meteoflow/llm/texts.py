"""Helpers that the text operators share: words, row batches, label splits."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows whose results are held at a time.
_ROWS = 500
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(
    _LOWER[b] if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def lower_ascii(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z lower-cased; nothing for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def share(frame: DataFrame, value: object) -> Callable[[], object]:
    """Broadcast ``value``; tasks get it by calling the result, which unpacks it once per task."""
    packed = frame.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    opened: list[object] = []

    def get() -> object:
        if not opened:
            opened.append(cloudpickle.loads(packed.value))
        return opened[0]

    return get


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row's key falls into the part kept for evaluation; a null key counts as part 0."""
    return F.coalesce(F.crc32(key.cast("string")) % parts, F.lit(0)) == part


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = _ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows."""
    return (whole.slice(start, rows) for whole in batches for start in range(0, whole.num_rows, rows))


def map_rows(frame: DataFrame, row: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply ``row(*values)`` to each row of ``frame``, batch by batch.

    ``row`` returns one tuple in the order of ``schema``. Only one row's
    working data is alive at a time, and the results of a few hundred rows.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(source):
            columns = [column for column in batch.columns]
            out = [row(*(column[i].as_py() for column in columns)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, type=field.type) for values, field in zip(zip(*out) if out else [[]] * len(target), target)],
                schema=target,
            )

    target = arrow_schema(frame, schema)
    return frame.mapInArrow(batches, schema)


def arrow_schema(frame: DataFrame, schema: str | StructType) -> pa.Schema:
    """The Arrow schema that Spark expects for a schema, which may be given as DDL."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema, prefers_large_types=False)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows (all, if fewer), chosen by a hash of ``key``; repeatable, without a shuffle of the rows."""
    total = rows.count()
    if total <= most:
        return rows
    share = int(most / total * 2**31)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(2**31)) < share)


def sample_of_each(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``group`` (all, if fewer), chosen as in :func:`bounded_sample`."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(2**31)) / 2**31
    return rows.join(F.broadcast(sizes), group).where(place < most / F.col("group_rows")).select(*rows.columns)
