"""The table store: staging, daily, stations and code tables under one folder.

Layout under ``root`` (shared storage on a cluster):

* ``staging/``  typed readings waiting for a merge (with the archive line they came from)
* ``daily/``    the wide daily table, Parquet partitioned by ``year`` and bucket of stations
* ``stations/`` station metadata
* ``codes/``    element and flag code tables
* ``quarantine/`` archive lines that failed validation
* ``merges/`` one row when a merge is prepared and one when it is done
* ``_scratch/`` typed archive lines of a load, and merged partitions, in progress

Parquet has no in-place update, so a merge reads only the partitions a batch
touches and overwrites exactly those: a correction of one reading rewrites one
bucket of one year. It first writes the merged partitions to a scratch folder
and records itself as prepared, which decides
that it takes effect. A stop at any later moment leaves work that
:meth:`TableStore.finish_merges` repeats from the scratch folder before the
store is written again. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas


#: What a merge records of each archive it takes in.
MERGED_FILE = "file_name string, landed_at timestamp_ntz, merged_at timestamp_ntz, batch_id bigint, first_line bigint, last_line bigint"
_MERGES = f"merge_id string, state string, clears_staging boolean, files array<struct<{MERGED_FILE}>>"
_FILE_FIELDS = [column.split()[0] for column in MERGED_FILE.split(", ")]
_BUCKET = "station_bucket"
#: What a merge did to a row, kept with the merged partitions until they are counted.
_CHANGE = "change"


def station_bucket(buckets: int) -> Column:
    """The bucket of a row's station."""
    return F.pmod(F.xxhash64("station_id"), F.lit(buckets)).cast("int")


@dataclass
class TableStore:
    """The tables under ``root``.

    ``station_buckets`` cuts each year of the daily table into as many parts. Choose about
    one for each gigabyte of a year, and keep the number: a store opened with another one
    finds no daily table.
    """

    spark: SparkSession
    root: str
    versioned: bool = False
    station_buckets: int = 4
    _finished: bool = field(default=False, init=False, repr=False)

    # --- locations -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def daily_schema(self):
        return schemas.DAILY_VERSIONED if self.versioned else schemas.DAILY

    @property
    def _stored_schema(self) -> T.StructType:
        return T.StructType([*self.daily_schema.fields, T.StructField(_BUCKET, T.IntegerType())])

    # --- creation --------------------------------------------------------------
    def init_tables(
        self,
        stations: DataFrame | None = None,
        daily: DataFrame | None = None,
        staging: DataFrame | None = None,
        code_lists: DataFrame | None = None,
    ) -> None:
        """Create or reset staging, stations and daily in their final shapes; seed code tables.

        Supplied stations are cast to the station schema with ``enabled``
        defaulting to false; a supplied daily snapshot is stored by year.
        """
        self.finish_merges()
        self.write_staging(staging if staging is not None else self._empty(schemas.STAGED_WITH_SOURCE), "overwrite")
        st = stations if stations is not None else self._empty(schemas.STATIONS)
        self.write_stations(st)
        d = daily if daily is not None else self._empty(schemas.DAILY)
        self.write_daily(d, mode="overwrite")
        if code_lists is not None:
            code_lists.select(*[f.name for f in schemas.CODE_LISTS.fields]).write.mode("overwrite").partitionBy("kind").parquet(self.path("codes"))

    def _empty(self, schema: T.StructType | str) -> DataFrame:
        fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])

    # --- stations --------------------------------------------------------------
    def write_stations(self, stations: DataFrame) -> None:
        """Write the station table; a source without ``enabled`` gets false."""
        cols = []
        for f in schemas.STATIONS.fields:
            if f.name in stations.columns:
                c = F.col(f.name)
            else:
                c = F.lit(False) if f.name == "enabled" else F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        stations.select(*cols).write.mode("overwrite").parquet(self.path("stations"))

    def read_stations(self) -> DataFrame:
        return self.spark.read.schema(schemas.STATIONS).parquet(self.path("stations"))

    def read_codes(self) -> DataFrame:
        return self.spark.read.schema(schemas.CODE_LISTS).parquet(self.path("codes"))

    # --- staging ---------------------------------------------------------------
    def write_staging(self, rows: DataFrame, mode: str = "append") -> None:
        if mode == "append":
            self.finish_merges()  # which may empty staging
        cols = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.STAGED_WITH_SOURCE.fields
        ]
        rows.select(*cols).write.mode(mode).parquet(self.path("staging"))

    def read_staging(self) -> DataFrame:
        return self.spark.read.schema(schemas.STAGED_WITH_SOURCE).parquet(self.path("staging"))

    def clear_staging(self) -> None:
        """Empty staging (after the merge that consumed it has been written)."""
        self.write_staging(self._empty(schemas.STAGED_WITH_SOURCE), "overwrite")

    # --- daily -----------------------------------------------------------------
    def _daily_columns(self, df: DataFrame) -> DataFrame:
        """The stored columns of the daily table, and what a merge did to the row if ``df`` says so."""
        cols = [station_bucket(self.station_buckets).alias(_BUCKET), *(c for c in df.columns if c == _CHANGE)]
        for f in self.daily_schema.fields:
            if f.name == "year":
                c = F.year("obs_date")
            elif f.name in df.columns:
                c = F.col(f.name)
            else:
                c = F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    @property
    def _daily_path(self) -> str:
        return self.path(f"daily/buckets={self.station_buckets}")

    def write_daily(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write daily rows by year and station bucket (``overwrite`` replaces the whole table).

        Rows of a partition are brought together first, as each task would write a file into
        every partition otherwise; large partitions are spread over several tasks.
        """
        (
            self._daily_columns(df)
            .hint("rebalance", F.col("year"), F.col(_BUCKET))
            .write.mode(mode)
            .option("partitionOverwriteMode", "static")
            .partitionBy("year", _BUCKET)
            .parquet(self._daily_path)
        )

    def read_daily(self, parts: dict[int, list[int]] | None = None) -> DataFrame:
        """Daily rows, limited to ``parts`` (station buckets by year) by partition pruning when given."""
        df = self.spark.read.schema(self._stored_schema).parquet(self._daily_path)
        if parts is not None:
            years: dict[tuple[int, ...], list[int]] = {}
            for year, buckets in parts.items():
                years.setdefault(tuple(sorted(buckets)), []).append(year)
            asked = [F.col("year").isin(sorted(of)) & F.col(_BUCKET).isin(list(buckets)) for buckets, of in years.items()]
            df = df.where(reduce(Column.__or__, asked, F.lit(False)))
        return df.drop(_BUCKET)

    def replace_daily_parts(self, merged: DataFrame, clears_staging: bool = False, files: list[tuple] = ()) -> dict[str, int]:
        """Overwrite the partitions present in ``merged`` and no others.

        ``merged`` may be computed from the very partitions it replaces. With
        ``clears_staging`` staging is emptied too. ``files`` (rows of
        :data:`MERGED_FILE`) count as merged from the moment the merge is prepared.
        Returns how many rows have each value of the column ``change``, where ``merged`` has it.
        """
        merge_id = uuid.uuid4().hex
        self._daily_columns(merged).write.partitionBy("year", _BUCKET).parquet(self._merged_parts(merge_id))
        self._finished = False
        self._record_merge(merge_id, "prepared", clears_staging, files)
        self._finish_merge(merge_id, clears_staging)
        self._finished = True
        changed = self.spark.read.schema(f"{_CHANGE} string").parquet(self._merged_parts(merge_id)).where(F.col(_CHANGE).isNotNull())
        counts = {r[_CHANGE]: r["count"] for r in changed.groupBy(_CHANGE).count().collect()}
        folder, files_of = self._folder(self._merged_parts(merge_id))
        files_of.delete(folder, True)
        return counts

    # --- merges ------------------------------------------------------------------
    def finish_merges(self) -> None:
        """Complete a merge that was prepared but stopped before its end."""
        if self._finished:
            return
        merges = self._read_merges().groupBy("merge_id").agg(
            F.bool_or(F.col("state") == "done").alias("done"), F.bool_or("clears_staging").alias("clears_staging")
        )
        for r in merges.where("not done").collect():  # one writer: at most one
            self._finish_merge(r.merge_id, r.clears_staging)
        self._finished = True

    def merged_files(self) -> DataFrame:
        """Archives that merges took in, each once, in the columns of :data:`MERGED_FILE`."""
        return self._read_merges().select(F.inline("files"))

    def record_files(self, files: list[tuple]) -> None:
        """Count archives without any kept reading as merged."""
        self._record_merge(uuid.uuid4().hex, "done", False, files)

    def _finish_merge(self, merge_id: str, clears_staging: bool) -> None:
        """Repeatable: the scratch folder holds the merged partitions in full."""
        merged = self.spark.read.schema(self._stored_schema).parquet(self._merged_parts(merge_id))
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", _BUCKET)
            .parquet(self._daily_path)
        )
        if clears_staging:
            self.clear_staging()
        self._record_merge(merge_id, "done", False, [])

    def _record_merge(self, merge_id: str, state: str, clears_staging: bool, files: list[tuple]) -> None:
        """Write the record as a small file of its own, which appears as a whole."""
        named = [dict(zip(_FILE_FIELDS, (v.isoformat() if isinstance(v, dt.datetime) else v for v in file))) for file in files]
        record = {"merge_id": merge_id, "state": state, "clears_staging": clears_staging, "files": named}
        name = f"{merge_id}-{state}.json"
        folder, storage = self._folder(self.path("merges"))
        unfinished, final = (self._folder(self.path(f"merges/{n}"))[0] for n in (f"_{name}", name))
        out = storage.create(unfinished, True)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        if not storage.rename(unfinished, final):
            raise OSError(f"could not record a merge in {folder}")

    def _read_merges(self) -> DataFrame:
        folder, files = self._folder(self.path("merges"))
        if not files.exists(folder):
            return self._empty(_MERGES)
        return self.spark.read.schema(_MERGES).json(self.path("merges"))

    def _merged_parts(self, merge_id: str) -> str:
        return self.path(f"_scratch/merge-{merge_id}")

    def _folder(self, path: str):
        """A path and its file system, whatever storage it is on."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    # --- quarantine --------------------------------------------------------------
    def write_quarantine(self, rows: DataFrame) -> None:
        """Store failing lines. Lines of a file replace those it had before, so a repeated write adds nothing."""
        (
            rows.select("line_no", "line", "reason", "file_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(self.path("quarantine"))
        )

    def read_quarantine(self) -> DataFrame:
        schema = "file_name string, line_no bigint, line string, reason string"
        rows = self.spark.read.schema(schema).parquet(self.path("quarantine"))
        return rows.select("file_name", "line_no", "line", "reason")

