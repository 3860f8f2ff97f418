"""Station table operations: state checks, search, cohorts and switching stations on.

Station lists are matched with semi joins against a size-checked broadcast of
the list rather than long literal ``IN`` lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.joins import broadcast_if_small
from meteoflow.functions.positions import with_position
from meteoflow.functions.text import strip
from meteoflow.schemas import STATION_COLUMNS


def listed_stations(cohorts: DataFrame, cohort: str) -> DataFrame:
    """Distinct stripped station ids of one named list (case kept)."""
    return (
        cohorts.filter(F.col("cohort") == F.lit(cohort))
        .select(strip(F.col("station_id")).alias("station_id"))
        .distinct()
    )


def stations_without_state(stations: DataFrame) -> DataFrame:
    """Stations whose state is NULL or empty (spaces are a state)."""
    return stations.filter(F.col("state").isNull() | (F.col("state") == ""))


def stations_outside_states(stations: DataFrame, states: list[str]) -> DataFrame:
    """Stations with a non-NULL state equal to none of ``states`` (case-sensitive)."""
    return stations.filter(F.col("state").isNotNull() & ~F.col("state").isin(list(states)))


def station_search(
    stations: DataFrame, states: list[str], id_prefix: str, name_prefix: str | None = None
) -> DataFrame:
    """Stations in ``states`` whose id starts with ``id_prefix`` and, optionally, whose
    name starts with ``name_prefix`` ignoring case. ``pos`` orders them by name
    (code point order, NULL names last, ties by id).
    """
    found = stations.filter(F.col("state").isin(list(states)) & F.col("station_id").startswith(id_prefix))
    if name_prefix is not None:
        found = found.filter(F.lower(F.col("name")).startswith(name_prefix.lower()))
    found = found.select("station_id", "name", "state")
    order = [F.col("name").asc_nulls_last(), F.col("station_id").asc()]
    return with_position(found, order, "pos")


def stations_in_cohort(stations: DataFrame, cohorts: DataFrame, state: str, cohort: str) -> DataFrame:
    """Stations of one state that belong to a named station list (each once), ordered by id."""
    ids = broadcast_if_small(listed_stations(cohorts, cohort))
    found = stations.filter(F.col("state") == F.lit(state)).join(ids, "station_id", "left_semi")
    return found.orderBy(F.col("station_id").asc_nulls_last())


def enable_stations(stations: DataFrame, ids: DataFrame) -> DataFrame:
    """Switch on the listed stations; every other row keeps its ``enabled`` value, even NULL."""
    flagged = broadcast_if_small(ids.select("station_id").distinct().withColumn("_listed", F.lit(True)))
    joined = stations.join(flagged, "station_id", "left")
    enabled = F.when(F.col("_listed"), F.lit(True)).otherwise(F.col("enabled")).alias("enabled")
    return joined.select(*[enabled if c == "enabled" else F.col(c) for c in STATION_COLUMNS])
