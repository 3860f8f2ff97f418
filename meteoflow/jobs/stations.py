"""Station searches and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import stations
from meteoflow.operators.validation import station_row_violations as rule_check
from meteoflow.sources import tables

#: States the routine "outside the usual states" check treats as expected.
USUAL_STATES = ["CO", "NY", "TX", "CA", "WA", "MT", "WY", "NM", "UT", "KS", "NE", "AZ", "OR", "ID", "MN", "IA", "MO", "OK", "PA", "OH", "MI", "WI", "IL", "NC"]


def stations_without_state(spark: SparkSession, root: str) -> DataFrame:
    return stations.stations_without_state(tables.station_meta(spark, root))


def stations_outside_states(spark: SparkSession, root: str, states: list[str] = USUAL_STATES) -> DataFrame:
    return stations.stations_outside_states(tables.station_meta(spark, root), states)


def station_search(
    spark: SparkSession, root: str, states=("CO",), id_prefix: str = "USW", name_prefix: str | None = "e"
) -> DataFrame:
    return stations.station_search(tables.station_meta(spark, root), list(states), id_prefix, name_prefix)


def stations_in_cohort(spark: SparkSession, root: str, state: str = "CO", cohort: str = "study") -> DataFrame:
    return stations.stations_in_cohort(tables.station_meta(spark, root), tables.station_cohorts(spark, root), state, cohort)


def station_row_violations(spark: SparkSession, root: str) -> DataFrame:
    return rule_check(tables.station_meta(spark, root))
