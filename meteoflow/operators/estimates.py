"""Cheap estimates over large tables: distinct counts, quantiles and hot keys.

HyperLogLog++ and quantile summaries are mergeable aggregation buffers, so
each is built per partition and merged after the shuffle; a station with a
third of all rows costs one small buffer per partition, never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.text import comma_fields, field

#: Relative standard deviation of the distinct-count sketches; 1% keeps every
#: estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_dates(daily: DataFrame) -> DataFrame:
    return daily.groupBy("station_id").agg(
        F.approx_count_distinct("obs_date", DISTINCT_RSD).cast("double").alias("est_dates")
    )


def approx_distinct_stations_per_year(daily: DataFrame) -> DataFrame:
    return daily.groupBy(F.year("obs_date").alias("year")).agg(
        F.approx_count_distinct("station_id", DISTINCT_RSD).cast("double").alias("est_stations")
    )


def approx_tmax_quantiles(daily: DataFrame) -> DataFrame:
    """Per station: rows with a high, and its approximate median and 90th-percentile high."""
    d = daily.filter(F.col("tmax").isNotNull())
    g = d.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tmax", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select("station_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_stations_by_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most archive lines (first field, stripped; empty ones ignored).

    Counts are exact: the per-station count is a partial aggregate (map-side
    combine), and the top ``k`` is a bounded ``TakeOrderedAndProject``.
    """
    station = field(comma_fields("line"), 1)
    counts = lines.select(station.alias("station_id")).filter(F.col("station_id") != "")
    counts = counts.groupBy("station_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("station_id").asc()).limit(k)
