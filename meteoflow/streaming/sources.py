"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas

#: Files are taken by modification time; archives that land late stay eligible.
_NO_AGE_LIMIT = "1000000d"


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    r = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def archive_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Archive lines (``file_name, line_no, line, landed_at``) as files land in ``landing``."""
    return _reader(spark, schemas.OBS_LINES, max_files_per_trigger).parquet(landing)


def staged_reading_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged readings as files land in ``landing``."""
    return _reader(spark, schemas.STAGED, max_files_per_trigger).parquet(landing)


def archive_text_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of gzip archives (``*.gz``) as they land in ``landing``: ``file_name, line, landed_at``.

    Gzip is decoded by the text source and a file is never split. Line numbers
    cannot be assigned on a stream; :class:`~meteoflow.streaming.archive_ingest.ArchiveIngest`
    numbers the lines of each micro-batch before anything else touches it.
    """
    r = spark.readStream.format("text").option("pathGlobFilter", "*.gz").option("maxFileAge", _NO_AGE_LIMIT)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(landing).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
