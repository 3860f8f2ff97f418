"""Read the project tables with their explicit schemas.

``root`` is a folder holding one ``<name>.parquet`` per table. Reading with
a schema means no inference pass and stable types; filters and column
selections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def obs_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "obs_lines")


def staged_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_readings")


def daily_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_obs")


def station_meta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_meta")


def station_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_cohorts")


def code_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_lists")


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_pages")


def forecast_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_payloads")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every table under ``root`` as a temporary view of the same name, for ad hoc SQL."""
    for name in schemas.TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(schemas.TABLES)
