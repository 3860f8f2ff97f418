"""Audits on small hand-made tables, with the rows each must return."""

import collections
import datetime as dt

import pytest

from meteoflow import schemas
from meteoflow.operators import audits

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)


def _rows(frame):
    return collections.Counter(map(tuple, frame.collect()))


@pytest.fixture(scope="module")
def staged(spark):
    # Made-up readings: an empty flag, flags that differ in case, a repeated row, NULL keys and values.
    late, soon = dt.datetime(2020, 2, 1, 0, 0), dt.datetime(2020, 1, 31, 23, 59)
    rows = [
        (1, "A", JAN, "TMAX", 5, "", None, None, 420, late),        # 31 days late
        (2, "A", JAN, "TMIN", None, None, "X", None, None, soon),   # 30 days
        (3, "B", JAN, "TMAX", 7, "T", "x", None, None, None),
        (4, None, FEB, "tmax", 7, None, "", None, None, soon),
        (5, "B", JAN, "TMAX", 7, None, None, None, None, late),
        (5, "B", JAN, "TMAX", 7, None, None, None, None, late),
        (6, "B", None, None, 7, None, None, None, None, late),
    ]
    return spark.createDataFrame(rows, schemas.STAGED)


@pytest.fixture(scope="module")
def daily(spark):
    # Made-up days: two times on one date, a repeated row, a row without a date and one without a station.
    rows = [
        ("A", JAN, None), ("A", JAN, 420), ("A", JAN, 420), ("A", dt.date(2021, 3, 1), None), ("A", None, None),
        ("B", JAN, None), ("B", JAN, None), ("C", FEB, 1), ("C", FEB, 2), (None, FEB, 1),
    ]
    return spark.createDataFrame(rows, "station_id string, obs_date date, obs_minute int")


def test_an_empty_flag_counts_as_a_flag(staged):
    assert [r.ingest_seq for r in audits.measurement_flagged(staged).orderBy("ingest_seq").collect()] == [1, 3]
    assert [r.ingest_seq for r in audits.quality_flagged(staged).orderBy("ingest_seq").collect()] == [2, 3, 4]
    assert audits.quality_flagged(staged).columns == staged.columns


def test_elements_are_counted_exactly_as_written(staged):
    want = [("TMAX", 4, 0, 2), ("TMIN", 1, 1, 1), ("tmax", 1, 0, 0), (None, 1, 0, 1)]
    assert _rows(audits.element_reading_counts(staged)) == collections.Counter(want)


def test_flag_rates_per_station(staged):
    want = [("A", 2, 1, 1, 0.5), ("B", 4, 1, 1, 0.25), (None, 1, 0, 1, 1.0)]
    assert _rows(audits.flag_rate_by_station(staged)) == collections.Counter(want)


def test_late_means_more_than_thirty_days_by_calendar_date(staged):
    want = [(1, "A", JAN, "TMAX", 31), (5, "B", JAN, "TMAX", 31), (5, "B", JAN, "TMAX", 31)]
    assert _rows(audits.late_arriving_readings(staged)) == collections.Counter(want)


def test_flag_meanings_match_case_and_take_the_smallest_id(spark, staged):
    codes = [("qflag", 9, "X", "second"), ("qflag", 2, "X", "first"), ("mflag", 1, "x", "other list")]
    found = audits.describe_flagged_readings(staged, spark.createDataFrame(codes, schemas.CODE_LISTS))
    want = [
        (2, "A", JAN, "TMIN", None, "X", "first"), (3, "B", JAN, "TMAX", 7, "x", None), (4, None, FEB, "tmax", 7, "", None),
    ]
    assert _rows(found) == collections.Counter(want)


def test_a_missing_time_is_one_of_the_times_of_a_day(daily):
    want = [("A", JAN, 2, 3), ("C", FEB, 2, 2)]
    assert _rows(audits.split_time_days(daily)) == collections.Counter(want)


def test_coverage_counts_rows_days_and_years(spark, daily):
    stations = spark.createDataFrame([("A", "ALPHA", "CO"), ("D", "DELTA", "CO")], "station_id string, name string, state string")
    want = [
        ("A", "ALPHA", "CO", JAN, dt.date(2021, 3, 1), 5, 2, 2), ("B", None, None, JAN, JAN, 2, 1, 1),
        ("C", None, None, FEB, FEB, 2, 1, 1), (None, None, None, FEB, FEB, 1, 1, 1),
    ]
    found = audits.station_coverage_summary(daily, stations)
    assert _rows(found) == collections.Counter(want)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_row_counts_include_repeats(staged, daily):
    found = audits.row_counts({"staged": staged, "daily": daily, "none": daily.limit(0)})
    assert _rows(found) == collections.Counter([("staged", 7), ("daily", 10), ("none", 0)])
