"""Temperature reports and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import reports
from meteoflow.sources import forecasts, tables

STATE = "CO"
MONTH, DAY = 1, 24
EXCLUDED = ("USC90000001",)
ANCHOR = "USW80000001"


def fahrenheit_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.fahrenheit_daily(tables.daily_obs(spark, root))


def temperature_report(spark: SparkSession, root: str, state: str = STATE) -> DataFrame:
    return reports.temperature_report(tables.daily_obs(spark, root), tables.station_meta(spark, root), state)


def same_day_history(
    spark: SparkSession, root: str, state: str = STATE, month: int = MONTH, day: int = DAY, excluded=EXCLUDED
) -> DataFrame:
    return reports.same_day_history(
        tables.daily_obs(spark, root), tables.station_meta(spark, root), state, month, day, excluded
    )


def comparison_series(
    spark: SparkSession, root: str, temperature: float | None = 41.0, anchor: str = ANCHOR
) -> DataFrame:
    history = same_day_history(spark, root)
    return reports.comparison_series(history, temperature, anchor)


def same_day_comparison_chart(spark: SparkSession, root: str, anchor: str = ANCHOR) -> DataFrame:
    history = same_day_history(spark, root)
    return reports.same_day_chart(history, tables.forecast_payloads(spark, root), anchor)


def calendar_day_records(spark: SparkSession, root: str) -> DataFrame:
    return reports.calendar_day_records(tables.daily_obs(spark, root))


def monthly_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_temperature_summary(tables.daily_obs(spark, root))


def station_warming_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_warming_trends(tables.daily_obs(spark, root))


def precipitation_snow_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.precipitation_snow_totals(tables.daily_obs(spark, root))


def forecast_high(spark: SparkSession, root: str, override: float | None = None) -> DataFrame:
    return forecasts.forecast_high(tables.forecast_payloads(spark, root), override)


def forecast_vs_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.forecast_vs_history(tables.forecast_payloads(spark, root), tables.daily_obs(spark, root))
