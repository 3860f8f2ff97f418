"""Quarantine failing archive lines continuously as archives land.

Stateless: every line is classified against the static station list and
station table (size-checked broadcasts) and failing lines are appended to a
Parquet table by the file sink, whose commit log gives exactly-once output
across restarts. A failing archive does not stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators.validation import validate_archive_lines
from meteoflow.streaming.sources import archive_line_stream


def run_line_quarantine(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    listed: DataFrame,
    stations: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Quarantine every failing line of the archives in ``landing``; returns the sink table."""
    lines = archive_line_stream(spark, landing, max_files_per_trigger)
    failing = validate_archive_lines(lines, listed, stations)
    query = (
        failing.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("file_name string, line_no bigint, line string, reason string").parquet(sink)
