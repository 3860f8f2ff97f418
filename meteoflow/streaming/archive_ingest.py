"""Merge each archive into the daily table as it lands.

Each micro-batch holds one or more landed archives, taken in landing order
(ties by name). Archives already recorded as merged are skipped; the others
are validated in one pass before anything is written. Those before the first
failing archive are merged in one step, where readings of later archives win.
The failing archive is recorded with its failing lines and stops the stream;
later archives are not merged.

Replaying a micro-batch after a crash is safe: archives are recorded in the
same step that decides their merge, so a restart finishes that merge and then
skips them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from meteoflow.functions.text import clean_prefixes
from meteoflow.operators.validation import classify_lines
from meteoflow.plans.loading import describe_files, merge_files_at_once, typed_file
from meteoflow.plans.store import TableStore
from meteoflow.streaming.sources import archive_line_stream, archive_text_stream

STOPPED_LOG = "stopped_at"
_STOPPED_SCHEMA = "file_name string, failing_lines bigint, batch_id bigint"


class ArchiveRejected(RuntimeError):
    """An archive failed validation; the stream stops before merging it."""


class ArchiveSplit(RuntimeError):
    """More lines of an archive arrived after it was merged; archives must land whole."""


@dataclass
class IngestOutcome:
    merged: list[str] = field(default_factory=list)
    failed_file: str | None = None


def stop_record(store: TableStore) -> DataFrame:
    return store.spark.read.schema(_STOPPED_SCHEMA).parquet(store.path(STOPPED_LOG))


class ArchiveIngest:
    """The per-micro-batch work of the archive ingest stream."""

    def __init__(
        self,
        store: TableStore,
        listed: DataFrame,
        stations: DataFrame,
        prefixes: list[str],
        clock: dt.datetime | None = None,
    ):
        self.store = store
        self.listed = listed
        self.stations = stations
        self.prefixes = clean_prefixes(prefixes)
        self.clock = clock
        self.rejected: str | None = None
        store.spark.createDataFrame([], _STOPPED_SCHEMA).write.mode("append").parquet(store.path(STOPPED_LOG))

    def _selected(self, name: str) -> bool:
        return name.endswith(".gz") and any(name.startswith(p) for p in self.prefixes)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if "line_no" not in batch.columns:
            # Lines read straight from gzip archives: number them in file order
            # (a gzip file is one partition, read front to back).
            batch = batch.withColumn("line_no", F.monotonically_increasing_id())
        # Read for the counts, then for the merge; a lost cached block is recomputed
        # from the replayable file source. Only the text of failing lines is needed again.
        classified = classify_lines(batch, self.listed, self.stations)
        classified = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(classified, batch_id)
        finally:
            classified.unpersist()

    def _process(self, classified: DataFrame, batch_id: int) -> None:
        store = self.store
        store.finish_merges()
        found = describe_files(classified, store.station_buckets, F.min("landed_at").alias("landed_at"), F.min("line_no").alias("first_line"))
        found.sort(key=lambda r: (r.landed_at, r.file_name.encode()))
        done = {r.file_name: (r.first_line, r.last_line) for r in store.merged_files().collect()}
        for r in found:
            if r.file_name in done and (r.first_line, r.last_line) != done[r.file_name]:
                raise ArchiveSplit(
                    "archive {} was merged with lines {} to {}; lines {} to {} arrived later".format(r.file_name, *done[r.file_name], r.first_line, r.last_line)
                )
        todo = [r for r in found if r.file_name not in done and self._selected(r.file_name)]
        now = dt.datetime.now()
        records = {r.file_name: (r.file_name, r.landed_at, now, batch_id, r.first_line, r.last_line) for r in todo}
        failed, unknown = merge_files_at_once(store, classified, [typed_file(r) for r in todo], self.stations, records, self.clock)
        if failed is not None:
            failing = next(r.failing for r in todo if r.file_name == failed)
            self._record_stop(classified, failed, failing, batch_id)
            self.rejected = failed
            raise ArchiveRejected(f"archive {failed} has {failing} failing lines; unknown stations among waiting readings: {unknown}")

    def _record_stop(self, classified: DataFrame, failed: str, failing: int, batch_id: int) -> None:
        """Repeatable: the failing lines replace those of an earlier try, and a recorded stop stays as it is."""
        self.store.write_quarantine(classified.where((F.col("file_name") == failed) & F.col("reason").isNotNull()))
        if stop_record(self.store).where(F.col("file_name") == failed).isEmpty():
            record = self.store.spark.createDataFrame([(failed, failing, batch_id)], _STOPPED_SCHEMA)
            record.write.mode("append").parquet(self.store.path(STOPPED_LOG))


def run_archive_ingest(
    store: TableStore,
    landing: str,
    checkpoint: str,
    listed: DataFrame,
    stations: DataFrame,
    prefixes: list[str],
    clock: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    gzip_files: bool = False,
) -> IngestOutcome:
    """Process every archive available in ``landing`` and stop (``availableNow``).

    ``landing`` holds archive-line files (Parquet with ``file_name, line_no,
    line, landed_at``) or, with ``gzip_files``, the ``*.gz`` archives
    themselves. Returns the archives merged so far (from the durable log) and
    the archive that stopped the stream, if any. Calling it again resumes from
    the checkpoint.
    """
    spark = store.spark
    ingest = ArchiveIngest(store, listed, stations, prefixes, clock)
    source = archive_text_stream if gzip_files else archive_line_stream
    query = (
        source(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if ingest.rejected is None:  # any other failure
            raise
    merged = [r.file_name for r in store.merged_files().orderBy("merged_at", "landed_at", "file_name").collect()]
    stopped = stop_record(store).limit(1).collect()
    return IngestOutcome(merged, stopped[0].file_name if stopped else None)


__all__ = ["ArchiveIngest", "ArchiveRejected", "IngestOutcome", "run_archive_ingest"]
