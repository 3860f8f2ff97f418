"""Alerts for arriving highs that beat the record of their calendar day.

Records come from a static daily table. As a reading competes with the years before its
own, each record is stored with the years for which it was the one to beat; a reading then
finds at most one. The join keeps no state, and the file sink's commit log writes every
alert exactly once, also after a restart at any step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.streaming.sources import staged_reading_stream

_ALERTS = "ingest_seq bigint, station_id string, obs_date date, value int, record_high int, record_year int"
_DAY = ["station_id", "month", "day"]


def standing_records(daily: DataFrame) -> DataFrame:
    """``(station_id, month, day, record_high, record_year, last_year)``: each record and the last year that had to beat it."""
    highs = daily.where("tmax is not null").groupBy("station_id", F.month("obs_date").alias("month"), F.dayofmonth("obs_date").alias("day"), F.year("obs_date").alias("record_year"))
    highs = highs.agg(F.max("tmax").alias("record_high"))
    by_year = Window.partitionBy(*_DAY).orderBy("record_year")
    before = F.max("record_high").over(by_year.rowsBetween(Window.unboundedPreceding, -1))
    records = highs.withColumn("before", before).where("before is null or record_high > before").drop("before")
    return records.withColumn("last_year", F.coalesce(F.lead("record_year").over(by_year), F.lit(9999)))


def record_alerts(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Unflagged highs above the record of the years before theirs; every reading is judged on its own."""
    year = F.year("obs_date")
    highs = readings.where("element = 'TMAX' and qflag is null and value is not null").select(
        "ingest_seq", "station_id", "obs_date", "value", F.month("obs_date").alias("month"), F.dayofmonth("obs_date").alias("day")
    )
    found = highs.join(records, _DAY).where((F.col("record_year") < year) & (year <= F.col("last_year")) & (F.col("value") > F.col("record_high")))
    return found.select("ingest_seq", "station_id", "obs_date", "value", "record_high", "record_year")


def run_record_highs(
    spark: SparkSession, landing: str, records: DataFrame, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Write the alerts of all readings that landed in ``landing`` since the last run; returns all alerts so far."""
    readings = staged_reading_stream(spark, landing, max_files_per_trigger)
    query = (
        record_alerts(readings, records)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(_ALERTS).parquet(sink)
