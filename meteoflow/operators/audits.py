"""Data-quality audits of the staging and daily tables.

All are aggregations or filters that Spark runs with partial (map-side)
aggregation, so one busy station is combined before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.codes import expected_rows
from meteoflow.functions.joins import broadcast_if_small
from meteoflow.schemas import DAILY_KEY, MEASURES



def _rows():
    return F.count(F.lit(1))


# --- staging ---------------------------------------------------------------

def measurement_flagged(staged: DataFrame) -> DataFrame:
    """Staged readings carrying a measurement flag (an empty string counts)."""
    return staged.filter(F.col("mflag").isNotNull())


def quality_flagged(staged: DataFrame) -> DataFrame:
    """Staged readings that failed a quality check (non-NULL quality flag)."""
    return staged.filter(F.col("qflag").isNotNull())


def distinct_mflags(staged: DataFrame) -> DataFrame:
    return measurement_flagged(staged).groupBy("mflag").agg(_rows().alias("n"))


def distinct_qflags(staged: DataFrame) -> DataFrame:
    return quality_flagged(staged).groupBy("qflag").agg(_rows().alias("n"))


def incomplete_days(staged: DataFrame, threshold: int = 4) -> DataFrame:
    """Station-days with fewer than ``threshold`` staged rows (all elements and repeats count)."""
    g = staged.groupBy("station_id", "obs_date").agg(_rows().alias("n"))
    return g.filter(F.col("n") < threshold)


def days_missing_element(staged: DataFrame, element: str = "TMIN") -> DataFrame:
    """Station and date of every staged reading whose day has no reading of ``element``.

    Not deduplicated: one output row per reading. Times are ignored.
    """
    having = staged.filter(F.col("element") == F.lit(element)).select("station_id", "obs_date").distinct()
    return staged.select("station_id", "obs_date").join(having, ["station_id", "obs_date"], "left_anti")


def element_reading_counts(staged: DataFrame) -> DataFrame:
    return staged.groupBy("element").agg(
        _rows().alias("n"),
        F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
        F.count_distinct("station_id").alias("stations"),
    )


def flag_rate_by_station(staged: DataFrame) -> DataFrame:
    g = staged.groupBy("station_id").agg(
        _rows().alias("readings"),
        F.count("mflag").alias("mflagged"),
        F.count("qflag").alias("qflagged"),
    )
    return g.withColumn("q_rate", F.col("qflagged").cast("double") / F.col("readings"))


def late_arriving_readings(staged: DataFrame, days: int = 30) -> DataFrame:
    """Readings whose date is more than ``days`` before the date they arrived."""
    lag = F.datediff(F.to_date("created_at"), F.col("obs_date"))
    return staged.filter(F.col("created_at").isNotNull() & (lag > days)).select(
        "ingest_seq", "station_id", "obs_date", "element", lag.cast("int").alias("lag_days")
    )


def describe_flagged_readings(staged: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Quality-flagged readings with the meaning of their flag (smallest id wins on repeats)."""
    meanings = (
        code_lists.filter(F.col("kind") == "qflag")
        .groupBy(F.col("code").alias("qflag"))
        .agg(F.min_by("description", "id").alias("description"))
    )
    return quality_flagged(staged).join(broadcast_if_small(meanings), "qflag", "left").select(
        "ingest_seq", "station_id", "obs_date", "element", "value", "qflag", "description"
    )


def station_day_lookup(staged: DataFrame, stations: DataFrame, station_id: str, obs_date: str) -> DataFrame:
    """Every staged reading of one station on one date, with the station's details."""
    readings = staged.filter((F.col("station_id") == F.lit(station_id)) & (F.col("obs_date") == F.lit(obs_date).cast("date")))
    st = broadcast_if_small(
        stations.filter(F.col("station_id") == F.lit(station_id)).select("station_id", "name", "state", "latitude", "longitude")
    )
    return readings.join(st, "station_id").select(
        "ingest_seq", "station_id", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_minute",
        "name", "state", "latitude", "longitude",
    )


# --- daily -------------------------------------------------------------------

def duplicate_daily_keys(daily: DataFrame) -> DataFrame:
    """Daily keys on more than one row (NULL times group together)."""
    g = daily.groupBy(*DAILY_KEY).agg(_rows().alias("n"))
    return g.filter(F.col("n") > 1)


def yearly_counts(daily: DataFrame) -> DataFrame:
    """Rows per year, in year order (one row per year, so the sort is tiny)."""
    return daily.groupBy(F.year("obs_date").alias("year")).agg(_rows().alias("n")).orderBy(F.col("year").asc_nulls_last())


def date_range(daily: DataFrame) -> DataFrame:
    """Exactly one row: first and last observation date (NULLs on an empty table)."""
    return daily.agg(F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))


def _both_temperature_years(daily: DataFrame) -> DataFrame:
    d = daily.filter(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return d.groupBy("station_id", F.year("obs_date").alias("year")).agg(_rows().alias("n"))


def incomplete_years(daily: DataFrame, expected: int = 365) -> DataFrame:
    """Station-years whose rows with both temperatures number other than ``expected``.

    Rows are counted, not dates; a complete leap year (366) is reported.
    Ordered by year, then station.
    """
    out = _both_temperature_years(daily).filter(F.col("n") != expected)
    return out.orderBy(F.col("year").asc_nulls_last(), F.col("station_id").asc_nulls_last())


def _days_in_year(year):
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def incomplete_years_leap_aware(daily: DataFrame) -> DataFrame:
    """Station-years whose rows with both temperatures differ from the year's length."""
    g = _both_temperature_years(daily).withColumn("expected", _days_in_year(F.col("year")))
    return g.filter(F.col("n") != F.col("expected"))


def year_gaps(daily: DataFrame) -> DataFrame:
    """Breaks in the run of years with data: consecutive years more than 1 apart.

    The window runs over the distinct years only (one row per year).
    """
    years = daily.select(F.year("obs_date").alias("year")).distinct()
    prev = F.lag("year").over(Window.orderBy("year"))
    out = years.select(prev.alias("prev_year"), "year")
    return out.filter(F.col("year") - F.col("prev_year") > 1)


def station_year_gaps(daily: DataFrame) -> DataFrame:
    """Per station, breaks in its run of years (window over distinct station-years)."""
    years = daily.select("station_id", F.year("obs_date").alias("year")).distinct()
    prev = F.lag("year").over(Window.partitionBy("station_id").orderBy("year"))
    out = years.select("station_id", prev.alias("prev_year"), "year")
    return out.filter(F.col("year") - F.col("prev_year") > 1)


def dry_spells(daily: DataFrame, least_days: int = 14) -> DataFrame:
    """Runs of at least ``least_days`` successive dates without precipitation, per station.

    A date is dry when its rows of all times report 0 and nothing else. Successive dry dates
    have the same distance to their place in the station's list of dry dates.
    """
    dates = daily.groupBy("station_id", "obs_date").agg(F.min("prcp").alias("least"), F.max("prcp").alias("most"))
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    runs = dates.where("least = 0 and most = 0").withColumn("run", F.date_sub("obs_date", place))
    spells = runs.groupBy("station_id", "run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"), _rows().cast("int").alias("days")
    )
    return spells.where(F.col("days") >= least_days).drop("run")


def station_year_completeness(daily: DataFrame) -> DataFrame:
    """Per station and year, the share of calendar days with both temperatures in one row, and its rank in the year.

    Stations are counted per number of days before they are ranked, so a year's ranks come from
    at most 367 rows, however many stations it has.
    """
    both = F.max((F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).cast("int"))
    dates = daily.groupBy("station_id", "obs_date").agg(both.alias("both"))
    years = dates.groupBy("station_id", F.year("obs_date").alias("year")).agg(F.sum("both").alias("days"))
    better = F.sum("stations").over(Window.partitionBy("year").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = years.groupBy("year", "days").agg(_rows().alias("stations")).withColumn("year_rank", (F.coalesce(better, F.lit(0)) + 1).cast("int"))
    year_days = _days_in_year(F.col("year"))
    return years.join(broadcast_if_small(ranks.drop("stations")), ["year", "days"]).select(
        "station_id", "year", "days", year_days.alias("year_days"), (F.col("days") / year_days).alias("share"), "year_rank"
    )


def compare_with_archives(daily: DataFrame, readings: DataFrame) -> DataFrame:
    """Per station and year, how many daily keys hold what archive readings say.

    ``readings`` are typed archive lines with their order in ``ingest_seq``; the last one of a key and
    element counts. Both sides are tagged and grouped once by key, where NULL times are equal, so
    neither is joined; rows are dealt out by key first, so that a task holds the wide counts of its
    own keys only, not of every key in a file split. ``same``: every daily row of the key has all its expected measures;
    ``different``: one has not; ``missing``: no daily row; ``extra``: no reading.
    """
    stored = daily.select(*DAILY_KEY, *MEASURES.values(), F.lit(True).alias("stored"))
    expected = readings.select(*DAILY_KEY, "element", "value", "ingest_seq")
    aggregates, holds = [F.count("stored").alias("rows"), F.count("element").alias("readings")], F.lit(True)
    for element, m in MEASURES.items():
        order = F.when(F.col("element") == element, F.col("ingest_seq"))
        aggregates += [F.max_by("value", order).alias(f"want_{m}"), F.min(m).alias(f"least_{m}"), F.max(m).alias(f"most_{m}"), F.count(m).alias(f"n_{m}")]
        want, equal = F.col(f"want_{m}"), F.col(f"n_{m}") == F.col("rows")
        equal = equal & (F.col(f"least_{m}") == want) & (F.col(f"most_{m}") == want)
        holds = holds & (want.isNull() | F.coalesce(equal, F.lit(False)))
    keys = stored.unionByName(expected, allowMissingColumns=True).repartition(*DAILY_KEY).groupBy(*DAILY_KEY).agg(*aggregates)
    found = F.when(F.col("readings") == 0, "extra").when(F.col("rows") == 0, "missing").when(holds, "same").otherwise("different")
    counts = [F.count(F.when(F.col("found") == name, True)).alias(name) for name in ("same", "different", "missing", "extra")]
    return keys.withColumn("found", found).groupBy("station_id", F.year("obs_date").alias("year")).agg(*counts)


def split_time_days(daily: DataFrame) -> DataFrame:
    """Station-days stored on several rows with different times (NULL is one time)."""
    g = daily.groupBy("station_id", "obs_date").agg(
        (F.count_distinct("obs_minute") + F.max(F.when(F.col("obs_minute").isNull(), 1).otherwise(0))).alias("times"),
        _rows().alias("rows"),
    )
    return g.filter(F.col("times") > 1).select("station_id", "obs_date", F.col("times").cast("bigint"), "rows")


def station_coverage_summary(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station in the daily table: span, rows, days, years, and its name and state."""
    # Days are grouped first: two distinct counts side by side would copy each row.
    days = daily.groupBy("station_id", "obs_date").agg(_rows().alias("rows"))
    g = days.groupBy("station_id").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum("rows").alias("rows"),
        F.count("obs_date").alias("days"),
        F.count_distinct(F.year("obs_date")).alias("years"),
    )
    st = broadcast_if_small(stations.select("station_id", "name", "state"))
    return g.join(st, "station_id", "left").select(
        "station_id", "name", "state", "first_date", "last_date", "rows", "days", "years"
    )


def distinct_dates(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct observation dates in staging and in the daily table."""
    s = staged.agg(F.count_distinct("obs_date").alias("n_dates")).select(F.lit("staged_readings").alias("table_name"), "n_dates")
    d = daily.agg(F.count_distinct("obs_date").alias("n_dates")).select(F.lit("daily_obs").alias("table_name"), "n_dates")
    return s.unionByName(d)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count (repeats included) of each named table."""
    parts = [df.agg(_rows().alias("n")).select(F.lit(name).alias("table_name"), "n") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn the named columns of a one-row aggregate into (check_name, n) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n")) for n in names])
    return one_row.select(F.explode(pairs).alias("c")).select("c.check_name", "c.n")


def data_quality_summary(staged: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per audit with the number of rows it reports, for a health check after a load.

    The plain and flag counts of each table come from one aggregate per table;
    the grouped audits each add their own pass.
    """
    staged_counts = staged.agg(
        _rows().alias("staged_rows"),
        F.count("mflag").alias("measurement_flagged"),
        F.count("qflag").alias("quality_flagged"),
    )
    stacked = _stack(staged_counts, ["staged_rows"]).unionByName(
        _stack(daily.agg(_rows().alias("daily_rows")), ["daily_rows"])
    ).unionByName(_stack(staged_counts, ["measurement_flagged", "quality_flagged"]))
    grouped = {
        "incomplete_days": incomplete_days(staged),
        "days_missing_tmin": days_missing_element(staged, "TMIN"),
        "duplicate_daily_keys": duplicate_daily_keys(daily),
        "incomplete_years": incomplete_years(daily),
    }
    return stacked.unionByName(row_counts(grouped).withColumnRenamed("table_name", "check_name"))


# --- code tables -------------------------------------------------------------

def code_list_check(code_lists: DataFrame) -> DataFrame:
    """Compare the code tables with the expected codes and ids.

    One row per (kind, code) expected or present: ``expected_id``,
    ``actual_id`` (smallest id present) and ``status``: ``ok``, ``wrong_id``,
    ``missing`` or ``unexpected``. Kinds and codes compare exactly.
    """
    spark = code_lists.sparkSession
    expected = spark.createDataFrame(expected_rows(), "kind string, code string, expected_id int")
    actual = code_lists.groupBy("kind", "code").agg(F.min("id").alias("actual_id"))
    joined = expected.join(actual, ["kind", "code"], "full")
    status = (
        F.when(F.col("expected_id").isNull(), F.lit("unexpected"))
        .when(F.col("actual_id").isNull(), F.lit("missing"))
        .when(F.col("expected_id") == F.col("actual_id"), F.lit("ok"))
        .otherwise(F.lit("wrong_id"))
    )
    return joined.select("kind", "code", "expected_id", "actual_id", status.alias("status"))
