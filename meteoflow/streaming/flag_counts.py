"""Running counts of quality-flagged readings per element and flag.

A streaming aggregation keeps the counts in the checkpointed state store;
each micro-batch rewrites the (small) result table with the complete counts,
so replaying a batch after a restart writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.streaming.sources import staged_reading_stream

_RESULT_SCHEMA = "element string, qflag string, n bigint"


def quality_flag_counts(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("qflag").isNotNull()).groupBy("element", "qflag").agg(F.count(F.lit(1)).alias("n"))


def run_quality_flag_counts(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count quality flags over every file in ``landing``; returns the result table."""
    counts = quality_flag_counts(staged_reading_stream(spark, landing, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("element", "qflag", "n").write.mode("overwrite").parquet(result)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(_RESULT_SCHEMA).parquet(result)
