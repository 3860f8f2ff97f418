"""Validation of archive lines and table constraints.

The loader keeps a line when its (stripped) station is listed and its element
is exactly SNOW, PRCP, TMIN or TMAX; other lines are never type-checked. A
load fails on any line with under 3 fields, on a kept line with a parsing
problem, and on a kept line whose station is missing from the station table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.joins import broadcast_if_small
from meteoflow.functions.parsing import typed_line
from meteoflow.functions.text import comma_fields, field
from meteoflow.schemas import COLLECTED_ELEMENTS


def parse_observation_lines(lines: DataFrame) -> DataFrame:
    """Every archive line with its typed fields, field count and first problem."""
    return typed_line(lines).select(
        "file_name", "line_no", "station_id", "obs_date", "element", "value", "mflag", "qflag", "sflag",
        "obs_minute", "field_count", "problem",
    )


def _kept(listed_flag: Column) -> Column:
    return (F.col("field_count") >= 3) & listed_flag & F.col("element").isin(COLLECTED_ELEMENTS)


def collected_readings(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Lines of listed stations for the four collected elements (nothing else is checked)."""
    fields = comma_fields("line")
    split = lines.select(
        "file_name", "line_no", F.size(fields).alias("field_count"),
        field(fields, 1).alias("station_id"), field(fields, 3).alias("element"),
    )
    kept = split.filter((F.col("field_count") >= 3) & F.col("element").isin(COLLECTED_ELEMENTS))
    kept = kept.join(broadcast_if_small(listed.select("station_id")), "station_id", "left_semi")
    return kept.select("file_name", "line_no", "station_id", "element")


def classify_lines(lines: DataFrame, listed: DataFrame, stations: DataFrame) -> DataFrame:
    """Parsed lines with ``kept`` (the loader keeps it) and ``reason`` (it fails a load, or NULL).

    Station lists and the station table are joined as size-checked
    broadcasts, so archive lines are never shuffled for validation.
    """
    parsed = typed_line(lines)
    lst = broadcast_if_small(listed.select("station_id").distinct().withColumn("_listed", F.lit(True)))
    known = broadcast_if_small(stations.select("station_id").distinct().withColumn("_known", F.lit(True)))
    j = parsed.join(lst, "station_id", "left").join(known, "station_id", "left")
    kept = _kept(F.coalesce(F.col("_listed"), F.lit(False)))
    reason = (
        F.when(F.col("field_count") < 3, F.lit("fields"))
        .when(kept & F.col("problem").isNotNull(), F.col("problem"))
        .when(kept & F.col("_known").isNull(), F.lit("station"))
    )
    return j.withColumn("kept", kept).withColumn("reason", reason).drop("_listed", "_known")


def validate_archive_lines(lines: DataFrame, listed: DataFrame, stations: DataFrame) -> DataFrame:
    """Every line that would make a load of the listed stations fail, with its reason."""
    c = classify_lines(lines, listed, stations)
    return c.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def orphan_station_readings(lines: DataFrame, listed: DataFrame, stations: DataFrame) -> DataFrame:
    """Collected stations missing from the station table: lines, files and first file."""
    c = collected_readings(lines, listed)
    known = broadcast_if_small(stations.select("station_id").distinct())
    orphans = c.join(known, "station_id", "left_anti")
    return orphans.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
    )


def file_load_report(lines: DataFrame, listed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per archive: landing time, lines read, lines kept and lines that would fail a load."""
    c = classify_lines(lines, listed, stations)
    return c.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kept"), True)).alias("kept"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rejected"),
    )


# --- table constraints --------------------------------------------------------

def _rule_rows(df: DataFrame, id_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per input row and broken rule: ``id_col, reason``."""
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    out = df.select(F.col(id_col), F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("reason"))
    return out


def _repeated(df: DataFrame, id_col: str, reason: str) -> DataFrame:
    """One row per row whose id occurs on more than one row (ids counted with a partial aggregate)."""
    repeated_ids = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(id_col)
    return df.select(id_col).join(repeated_ids, id_col, "left_semi").withColumn("reason", F.lit(reason))


def staged_row_violations(staged: DataFrame) -> DataFrame:
    """Staged readings breaking the staging table's column constraints, one row per rule broken."""
    rules = [
        ("null_key", F.col("station_id").isNull() | F.col("obs_date").isNull() | F.col("element").isNull()),
        ("station_length", F.char_length("station_id") > 11),
        ("element_length", F.char_length("element") > 4),
        ("value_range", (F.col("value") < -99999) | (F.col("value") > 99999)),
        ("flag_length", (F.char_length("mflag") > 1) | (F.char_length("qflag") > 1) | (F.char_length("sflag") > 1)),
        ("minute_range", (F.col("obs_minute") < 0) | (F.col("obs_minute") > 1440)),
    ]
    per_row = _rule_rows(staged, "ingest_seq", rules)
    return per_row.unionByName(_repeated(staged.filter(F.col("ingest_seq").isNotNull()), "ingest_seq", "repeated_seq"))


def station_row_violations(stations: DataFrame) -> DataFrame:
    """Station rows breaking the station table's constraints, one row per rule broken."""
    rules = [
        ("id_length", F.char_length("station_id") > 11),
        ("state_length", F.char_length("state") > 2),
        ("name_length", F.char_length("name") > 30),
        ("flag_length", (F.char_length("gsn_flag") > 3) | (F.char_length("hcn_crn_flag") > 3)),
        ("wmo_length", F.char_length("wmo_id") > 5),
        ("latitude_range", (F.col("latitude") < -90) | (F.col("latitude") > 90)),
        ("longitude_range", (F.col("longitude") < -180) | (F.col("longitude") > 180)),
    ]
    per_row = _rule_rows(stations, "station_id", rules)
    return per_row.unionByName(_repeated(stations.filter(F.col("station_id").isNotNull()), "station_id", "repeated_id"))
