"""Audits and summaries of the daily table, and previews of a staged merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import audits, estimates, merge, reports
from meteoflow.sources import tables

#: Clock of the merge previews.
PREVIEW_CLOCK = dt.datetime(2025, 7, 1)


def duplicate_daily_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_daily_keys(tables.daily_obs(spark, root))


def yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.yearly_counts(tables.daily_obs(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    return audits.date_range(tables.daily_obs(spark, root))


def incomplete_years(spark: SparkSession, root: str) -> DataFrame:
    return audits.incomplete_years(tables.daily_obs(spark, root))


def incomplete_years_leap_aware(spark: SparkSession, root: str) -> DataFrame:
    return audits.incomplete_years_leap_aware(tables.daily_obs(spark, root))


def year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audits.year_gaps(tables.daily_obs(spark, root))


def station_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audits.station_year_gaps(tables.daily_obs(spark, root))


def dry_spells(spark: SparkSession, root: str) -> DataFrame:
    return audits.dry_spells(tables.daily_obs(spark, root))


def station_year_completeness(spark: SparkSession, root: str) -> DataFrame:
    return audits.station_year_completeness(tables.daily_obs(spark, root))


def split_time_days(spark: SparkSession, root: str) -> DataFrame:
    return audits.split_time_days(tables.daily_obs(spark, root))


def station_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.station_coverage_summary(tables.daily_obs(spark, root), tables.station_meta(spark, root))


def station_year_detail(spark: SparkSession, root: str, station_id: str = "USW80000001", year: int = 2024) -> DataFrame:
    return reports.station_year_detail(tables.daily_obs(spark, root), station_id, year)


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_dates(tables.staged_readings(spark, root), tables.daily_obs(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    names = ["obs_lines", "staged_readings", "daily_obs", "station_meta"]
    return audits.row_counts({n: tables.read_table(spark, root, n) for n in names})


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.data_quality_summary(tables.staged_readings(spark, root), tables.daily_obs(spark, root))


def _merge_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The daily rows of the years that staging touches, and the staged readings."""
    staged = tables.staged_readings(spark, root)
    return merge.in_touched_years(tables.daily_obs(spark, root), staged), staged


def new_daily_keys(spark: SparkSession, root: str) -> DataFrame:
    daily, staged = _merge_inputs(spark, root)
    return merge.new_daily_keys(staged, daily)


def apply_measures(spark: SparkSession, root: str, clock: dt.datetime = PREVIEW_CLOCK) -> DataFrame:
    return merge.apply_measures(*_merge_inputs(spark, root), clock)


def merge_change_log(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_change_log(*_merge_inputs(spark, root))


def null_overwrite_readings(spark: SparkSession, root: str) -> DataFrame:
    return merge.null_overwrite_readings(*_merge_inputs(spark, root))


def merge_preview_summary(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_preview_summary(*_merge_inputs(spark, root))


def approx_distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_dates(tables.daily_obs(spark, root))


def approx_distinct_stations_per_year(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_stations_per_year(tables.daily_obs(spark, root))


def approx_tmax_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_tmax_quantiles(tables.daily_obs(spark, root))
