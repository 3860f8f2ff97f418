"""Jobs that write tables: merge, archive load, staging, table set-up, station
switches and line quarantine.

Each job builds a fresh table store under the shared checkpoint folder
(``spark.checkpoint.dir``), starts it from the project tables under ``root``,
runs, and returns the written table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.audits import compare_with_archives
from meteoflow.operators.stations import enable_stations as switch_on
from meteoflow.operators.stations import listed_stations
from meteoflow.operators.validation import validate_archive_lines as quarantine_lines
from meteoflow.plans.loading import LOAD_LOG, archive_names, in_file_order, load_archives, stage_archives, type_archives
from meteoflow.plans.merging import UnknownStationError, merge_staged
from meteoflow.plans.repairing import repair_daily
from meteoflow.plans.store import TableStore
from meteoflow.schemas import DAILY_COLUMNS
from meteoflow.session import new_run_dir
from meteoflow.sources import tables

MERGE_CLOCK = dt.datetime(2025, 7, 1)
LOAD_PREFIXES = ["1", "2"]


def _store(spark: SparkSession, label: str, versioned: bool = False) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label), versioned=versioned)


def merge_staged_into_daily(spark: SparkSession, root: str, clock: dt.datetime = MERGE_CLOCK) -> DataFrame:
    """Merge all staged readings into the daily table; an unknown station rejects the batch."""
    store = _store(spark, "merge")
    stations = tables.station_meta(spark, root)
    store.init_tables(stations=stations, daily=tables.daily_obs(spark, root), staging=tables.staged_readings(spark, root))
    try:
        merge_staged(store, clock, stations=store.read_stations())
    except UnknownStationError:
        # The batch is rejected as a whole: daily and staging stay as they were.
        pass
    return store.read_daily().select(*DAILY_COLUMNS)


def load_yearly_archives(spark: SparkSession, root: str, prefixes=LOAD_PREFIXES) -> DataFrame:
    """Load the selected archives for the ``collect`` stations, stopping at the first failing file."""
    store = _store(spark, "load")
    stations = tables.station_meta(spark, root)
    store.init_tables(stations=stations, daily=tables.daily_obs(spark, root))
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    load_archives(store, tables.obs_lines(spark, root), listed, store.read_stations(), list(prefixes))
    return store.read_daily().select(*DAILY_COLUMNS)


def load_run_log(spark: SparkSession, root: str, prefixes=("201", "2020", "202", "1763", " 18 ", "")) -> DataFrame:
    """What became of each archive and requested prefix of a load that finds older readings waiting in staging.

    ``status``: ``merged``, ``empty`` (no kept lines), ``failed`` or ``skipped`` (after the failed one) for
    archives, ``unmatched`` for prefixes that no archive starts with. Merged archives have their kept lines
    and the daily rows that their merge added and updated.
    """
    store = _store(spark, "load-log")
    store.init_tables(
        stations=tables.station_meta(spark, root), daily=tables.daily_obs(spark, root), staging=tables.staged_readings(spark, root)
    )
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    report = load_archives(store, tables.obs_lines(spark, root), listed, store.read_stations(), list(prefixes))
    return spark.createDataFrame(report.rows(), LOAD_LOG)


def audit_daily_against_archives(spark: SparkSession, root: str) -> DataFrame:
    """Whether the daily table holds what the valid archives say, per station and year (see ``compare_with_archives``)."""
    lines = tables.obs_lines(spark, root)
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    typed, files = type_archives(_store(spark, "audit"), lines, listed, tables.station_meta(spark, root), archive_names(lines)[0], by_file=False)
    readings = in_file_order(typed, [f for f in files if not f.failing])
    return compare_with_archives(tables.daily_obs(spark, root), readings)


def repair_daily_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with one row per key; the rows removed are kept in a table of their own."""
    store = _store(spark, "repair")
    store.init_tables(daily=tables.daily_obs(spark, root))
    repair_daily(store)
    return store.read_daily()


def stage_archive_lines(spark: SparkSession, root: str, prefixes=LOAD_PREFIXES) -> DataFrame:
    """Append the kept lines of the valid archives to staging; returns the appended rows."""
    store = _store(spark, "stage")
    stations = tables.station_meta(spark, root)
    store.init_tables(stations=stations, staging=tables.staged_readings(spark, root))
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    _, appended = stage_archives(store, tables.obs_lines(spark, root), listed, store.read_stations(), list(prefixes))
    return appended.select(
        "file_name", "line_no", "ingest_seq", "station_id", "obs_date", "element", "value",
        "mflag", "qflag", "sflag", "obs_minute", "created_at",
    )


def init_weather_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create empty staging, station and daily tables and seed the code tables.

    Returns one row per created table with its row count and column names.
    """
    store = _store(spark, "init")
    store.init_tables(code_lists=tables.code_lists(spark, root))
    created = {
        "staging": store.read_staging(),
        "stations": store.read_stations(),
        "daily": store.read_daily(),
        "codes": store.read_codes(),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(",".join(df.columns)).alias("columns")
        )
        for name, df in created.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enable_stations(spark: SparkSession, root: str, cohort: str = "enable") -> DataFrame:
    """Switch on the stations of a list and write the updated station table."""
    store = _store(spark, "enable")
    ids = listed_stations(tables.station_cohorts(spark, root), cohort)
    store.write_stations(switch_on(tables.station_meta(spark, root), ids))
    return store.read_stations()


def validate_archive_lines(spark: SparkSession, root: str, cohort: str = "collect") -> DataFrame:
    """Write every line that would fail a load of the listed stations to the quarantine table."""
    store = _store(spark, "quarantine")
    listed = listed_stations(tables.station_cohorts(spark, root), cohort)
    store.write_quarantine(quarantine_lines(tables.obs_lines(spark, root), listed, tables.station_meta(spark, root)))
    return store.read_quarantine()
