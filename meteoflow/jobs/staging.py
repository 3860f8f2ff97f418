"""Audits of the staging table (typed readings waiting for a merge)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import audits, merge, validation
from meteoflow.sources import tables


def measurement_flagged_readings(spark: SparkSession, root: str) -> DataFrame:
    return audits.measurement_flagged(tables.staged_readings(spark, root))


def quality_flagged_readings(spark: SparkSession, root: str) -> DataFrame:
    return audits.quality_flagged(tables.staged_readings(spark, root))


def distinct_mflags(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_mflags(tables.staged_readings(spark, root))


def distinct_qflags(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_qflags(tables.staged_readings(spark, root))


def incomplete_days(spark: SparkSession, root: str, threshold: int = 4) -> DataFrame:
    return audits.incomplete_days(tables.staged_readings(spark, root), threshold)


def days_missing_element(spark: SparkSession, root: str, element: str = "TMIN") -> DataFrame:
    return audits.days_missing_element(tables.staged_readings(spark, root), element)


def element_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.element_reading_counts(tables.staged_readings(spark, root))


def flag_rate_by_station(spark: SparkSession, root: str) -> DataFrame:
    return audits.flag_rate_by_station(tables.staged_readings(spark, root))


def late_arriving_readings(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return audits.late_arriving_readings(tables.staged_readings(spark, root), days)


def describe_flagged_readings(spark: SparkSession, root: str) -> DataFrame:
    return audits.describe_flagged_readings(tables.staged_readings(spark, root), tables.code_lists(spark, root))


def station_day_lookup(spark: SparkSession, root: str, station_id: str = "USW80000001", obs_date: str = "2025-01-24") -> DataFrame:
    return audits.station_day_lookup(tables.staged_readings(spark, root), tables.station_meta(spark, root), station_id, obs_date)


def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    return merge.latest_observations(tables.staged_readings(spark, root))


def widen_observations(spark: SparkSession, root: str) -> DataFrame:
    return merge.widen_observations(tables.staged_readings(spark, root))


def conflicting_staged_readings(spark: SparkSession, root: str) -> DataFrame:
    return merge.conflicting_staged_readings(tables.staged_readings(spark, root))


def staged_row_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.staged_row_violations(tables.staged_readings(spark, root))


def code_list_check(spark: SparkSession, root: str) -> DataFrame:
    return audits.code_list_check(tables.code_lists(spark, root))
