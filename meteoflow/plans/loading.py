"""Load yearly archives: select, validate, stage and merge, one file after the other.

1. Select archives by year prefix (a listing of file names, kept on the driver
   as it is metadata, at most a few thousand names).
2. Type every selected line once and write the lines that matter (kept or
   failing) to a scratch folder, by file. One aggregate over it describes every
   file.
3. Take the valid files in name order. The kept lines of a file get arrival
   numbers after those of all readings that wait in staging, and are merged
   together with them in one step that also empties staging. So waiting readings
   merge with the first file, as older ones, and a stop never leaves a file half
   taken in.
4. The first failing file stops the load. It and every later file change
   nothing; its failing lines go to the quarantine table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.clock import wall_clock
from meteoflow.functions.joins import broadcast_if_small
from meteoflow.functions.text import clean_prefixes
from meteoflow.operators.validation import classify_lines
from meteoflow.plans.merging import BatchProfile, UnknownStationError, merge_staged, parts_by_year, profile_batch, touched_parts
from meteoflow.plans.store import TableStore
from meteoflow.schemas import STAGED_COLUMNS

LOAD_LOG = "item string, status string, kept bigint, added bigint, updated bigint"


@dataclass
class FileOutcome:
    """What became of an archive: ``merged``, ``empty`` (no kept lines), ``failed`` or ``skipped``."""

    name: str
    status: str
    kept: int | None = None
    added: int | None = None
    updated: int | None = None


@dataclass
class LoadReport:
    """Outcomes in load order, the requested prefixes that match no archive, and why the load stopped.

    ``unknown_stations``: stations of waiting readings that the station table lacks, which fail the
    first file that would merge them.
    """

    outcomes: list[FileOutcome]
    unmatched: list[str] = field(default_factory=list)
    failing_lines: DataFrame | None = None
    unknown_stations: list[str] = field(default_factory=list)

    @property
    def files(self) -> list[str]:
        return [o.name for o in self.outcomes]

    @property
    def loaded(self) -> list[str]:
        return [o.name for o in self.outcomes if o.status in ("merged", "empty")]

    @property
    def failed_file(self) -> str | None:
        return next((o.name for o in self.outcomes if o.status == "failed"), None)

    def rows(self) -> list[tuple]:
        """The report as rows of :data:`LOAD_LOG`: one per archive and one per unmatched prefix."""
        files = [(o.name, o.status, o.kept, o.added, o.updated) for o in self.outcomes]
        return files + [(prefix, "unmatched", None, None, None) for prefix in self.unmatched]


def archive_names(lines: DataFrame, prefixes: list[str] | None = None) -> tuple[list[str], list[str]]:
    """Distinct ``.gz`` archive names that start with any prefix, in binary name order, and the prefixes without any.

    Without ``prefixes`` all archives are meant.
    """
    wanted = clean_prefixes(prefixes or [])
    asked = F.lit(prefixes is None)
    for prefix in wanted:
        asked = asked | F.col("file_name").startswith(prefix)
    rows = lines.select("file_name").distinct().where(F.col("file_name").endswith(".gz") & asked).collect()
    names = sorted((r.file_name for r in rows), key=str.encode)
    return names, [p for p in wanted if not any(n.startswith(p) for n in names)]


@dataclass
class TypedFile:
    """One archive of a load: counts of its lines and the daily partitions its kept lines touch."""

    name: str
    failing: int
    profile: BatchProfile


def describe_files(typed: DataFrame, buckets: int, *extra: Column) -> list:
    """One row per archive of classified lines, see :func:`typed_file`, with ``extra`` aggregates."""
    return typed.groupBy("file_name").agg(
        F.count("reason").alias("failing"),
        F.count(F.when(F.col("kept"), True)).alias("rows"),
        touched_parts(buckets, F.col("kept")).alias("parts"),
        F.max("line_no").alias("last_line"),
        *extra,
    ).collect()


def typed_file(row) -> TypedFile:
    profile = BatchProfile(parts=parts_by_year([tuple(p) for p in row.parts]), rows=row.rows, last_seq=row.last_line or 0)
    return TypedFile(row.file_name, row.failing, profile)


def type_archives(store: TableStore, lines: DataFrame, listed: DataFrame, stations: DataFrame, names: list[str], by_file: bool = True) -> tuple[DataFrame, list[TypedFile]]:
    """Kept and failing lines of the named archives, written once, and what each archive holds.

    ``by_file`` writes a folder for each archive, for callers that read them one by one. That
    makes every task sort its lines, which takes memory for all of them.
    """
    chosen = broadcast_if_small(store.spark.createDataFrame([(n,) for n in names], "file_name string"))
    typed = classify_lines(lines.join(chosen, "file_name", "left_semi"), listed, stations)
    typed = typed.where(F.col("kept") | F.col("reason").isNotNull()).select(
        *[c for c in STAGED_COLUMNS if c not in ("ingest_seq", "created_at")], "file_name", "line_no", "kept", "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    scratch = store.path(f"_scratch/load-{uuid.uuid4().hex}")
    typed.write.partitionBy(*["file_name"] * by_file).parquet(scratch)
    typed = store.spark.read.schema(typed.schema).parquet(scratch)
    found = {f.name: f for f in map(typed_file, describe_files(typed, store.station_buckets))}
    return typed, [found.get(n) or TypedFile(n, 0, BatchProfile()) for n in names]


def staged_rows(typed: DataFrame, name: str, after: int, clock: dt.datetime) -> DataFrame:
    """The kept lines of an archive as staging rows, numbered by line after arrival number ``after``."""
    kept = typed.where((F.col("file_name") == name) & F.col("kept"))
    return kept.withColumn("ingest_seq", F.col("line_no") + after).withColumn("created_at", wall_clock(clock))


def in_file_order(typed: DataFrame, files: list[TypedFile], first: int = 0) -> DataFrame:
    """The kept lines of ``files`` with ``ingest_seq``, from ``first`` up, rising by file, then line."""
    stride = max((f.profile.last_seq for f in files), default=0) + 1
    places = typed.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(files)], "_place bigint, file_name string")
    kept = typed.where("kept").join(broadcast_if_small(places), "file_name")
    return kept.withColumn("ingest_seq", first + F.col("_place") * stride + F.col("line_no"))


def merge_files(
    store: TableStore,
    typed: DataFrame,
    files: Iterable[TypedFile],
    stations: DataFrame,
    clock: dt.datetime | None = None,
) -> tuple[list[FileOutcome], list[str]]:
    """Merge valid archives one by one up to the first failing one; later ones are skipped.

    Also returns the unknown stations of waiting readings, if they are what stopped the load:
    nothing is staged or merged then.
    """
    waiting: BatchProfile | None = profile_batch(store.read_staging(), stations, store.station_buckets)
    outcomes: list[FileOutcome] = []
    unknown: list[str] = []
    stopped = False
    for file in files:
        merges = not stopped and not file.failing and file.profile.rows > 0
        if merges and waiting.unknown_stations:
            unknown = waiting.unknown_stations
        if stopped:
            outcomes.append(FileOutcome(file.name, "skipped"))
        elif file.failing or unknown:
            stopped = True
            outcomes.append(FileOutcome(file.name, "failed"))
        elif not merges:
            outcomes.append(FileOutcome(file.name, "empty"))
        else:
            now = clock or dt.datetime.now()
            batch = staged_rows(typed, file.name, waiting.last_seq, now).select(*STAGED_COLUMNS)
            if waiting.rows:
                batch = store.read_staging().select(*STAGED_COLUMNS).unionByName(batch)
            done = merge_staged(store, now, staged=batch, check_stations=False, clear=waiting.rows > 0, profile=waiting + file.profile)
            waiting = BatchProfile()
            outcomes.append(FileOutcome(file.name, "merged", file.profile.rows, done.added, done.updated))
    return outcomes, unknown


def merge_files_at_once(
    store: TableStore,
    typed: DataFrame,
    files: list[TypedFile],
    stations: DataFrame,
    records: dict[str, tuple],
    clock: dt.datetime | None = None,
) -> tuple[str | None, list[str]]:
    """Merge the valid archives before the first failing one in a single step.

    The daily rows become those of :func:`merge_files`, as readings of later archives have higher
    arrival numbers, but they are read and written once instead of once for each archive.
    ``records`` holds what the store remembers of each merged archive. Returns the failing archive,
    if any, and the unknown stations of waiting readings, if they made it fail.
    """
    waiting = profile_batch(store.read_staging(), stations, store.station_buckets)
    end = next((i for i, f in enumerate(files) if f.failing or (f.profile.rows and waiting.unknown_stations)), len(files))
    valid, failed = files[:end], files[end].name if end < len(files) else None
    taken = [records[f.name] for f in valid]
    if any(f.profile.rows for f in valid):
        now = clock or dt.datetime.now()
        batch = in_file_order(typed, valid, waiting.last_seq + 1).withColumn("created_at", wall_clock(now)).select(*STAGED_COLUMNS)
        if waiting.rows:
            batch = store.read_staging().select(*STAGED_COLUMNS).unionByName(batch)
        profile = sum((f.profile for f in valid), waiting)
        merge_staged(store, now, staged=batch, check_stations=False, clear=waiting.rows > 0, profile=profile, files=taken)
    elif taken:
        store.record_files(taken)
    return failed, waiting.unknown_stations if failed is not None and not files[end].failing else []


def load_archives(
    store: TableStore,
    lines: DataFrame,
    listed: DataFrame,
    stations: DataFrame,
    prefixes: list[str],
    clock: dt.datetime | None = None,
) -> LoadReport:
    """Load the selected archives into the store's daily table, each merged at ``clock`` or its own time.

    A stop in between leaves the files merged so far; a rerun merges all of them again, which
    leaves keys and measures as they are.
    """
    store.finish_merges()
    names, unmatched = archive_names(lines, prefixes)
    if not names:
        return LoadReport([], unmatched)
    typed, files = type_archives(store, lines, listed, stations, names)
    outcomes, unknown = merge_files(store, typed, files, stations, clock)
    report = LoadReport(outcomes, unmatched, unknown_stations=unknown)
    if report.failed_file is not None:
        store.write_quarantine(typed.where((F.col("file_name") == report.failed_file) & F.col("reason").isNotNull()))
        report.failing_lines = store.read_quarantine().where(F.col("file_name") == report.failed_file)
    return report


def stage_archives(
    store: TableStore,
    lines: DataFrame,
    listed: DataFrame,
    stations: DataFrame,
    prefixes: list[str],
    clock: dt.datetime | None = None,
) -> tuple[list[str], DataFrame]:
    """Append the kept lines of the archives before the first failing one to staging, without a merge.

    Arrival numbers follow the highest one already staged and rise by archive name, then line.
    Returns the staged archives and the appended rows as stored.
    """
    last = store.read_staging().agg(F.max("ingest_seq").alias("last")).collect()[0].last or 0
    names, _ = archive_names(lines, prefixes)
    valid: list[str] = []
    if names:
        typed, files = type_archives(store, lines, listed, stations, names, by_file=False)
        failing = next((i for i, f in enumerate(files) if f.failing), len(files))
        valid = names[:failing]
        kept = in_file_order(typed, files[:failing], last + 1)
        store.write_staging(kept.withColumn("created_at", wall_clock(clock or dt.datetime.now())))
    return valid, store.read_staging().where(F.col("ingest_seq") > last)
