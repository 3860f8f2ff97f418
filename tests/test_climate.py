"""Spells, completeness, trends, repairs, archive audits, record alerts and requests on small tables. All readings are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import audits, reports
from meteoflow.plans.repairing import repair_daily
from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir
from meteoflow.streaming.record_highs import run_record_highs, standing_records
from tests.golden import A, B, stations_df

T = dt.datetime(2020, 1, 1)


def _daily(spark, rows):
    """Rows ``(station, date, minute, tmax, tmin, prcp, snow)``, and created and modified days after 2020 if given."""
    full = []
    for station, day, minute, tmax, tmin, prcp, snow, *stamps in rows:
        created, modified = (T + dt.timedelta(days=n) for n in stamps or (0, 0))
        day = dt.date.fromisoformat(day) if isinstance(day, str) else day
        full.append((station, day, minute, tmax, tmin, prcp, snow, created, modified, day.year))
    return spark.createDataFrame(full, schemas.DAILY)


def test_dry_spells_cross_years_and_end_at_mixed_days(spark):
    first = dt.date(2019, 12, 25)
    dry = [(A, first + dt.timedelta(days=i), None, None, None, 0, None) for i in range(20)]
    mixed = [(B, first + dt.timedelta(days=i), 1, None, None, 0, None) for i in range(29)] + [(B, first + dt.timedelta(days=14), 2, None, None, 3, None)]
    silent = [(B, first + dt.timedelta(days=i), 5, None, None, None, None) for i in range(3)]
    got = {(r.station_id, r.start_date, r.end_date, r.days) for r in audits.dry_spells(_daily(spark, dry + dry[:2] + mixed + silent)).collect()}
    day = lambda i: first + dt.timedelta(days=i)
    assert got == {(A, first, day(19), 20), (B, first, day(13), 14), (B, day(15), day(28), 14)}
    assert audits.dry_spells(_daily(spark, dry), least_days=21).isEmpty()


def test_completeness_counts_days_once_and_ranks_equal_shares_alike(spark):
    rows = [
        ("a", "2020-01-01", 1, 5, 1, None, None), ("a", "2020-01-01", 2, 6, 2, None, None), ("a", "2020-01-02", None, 5, 1, None, None),
        ("b", "2020-01-01", None, 5, 1, None, None), ("b", "2020-01-02", None, 5, 1, None, None),
        ("c", "2020-01-01", None, 5, 1, None, None), ("d", "2020-01-01", 1, 5, None, None, None), ("d", "2020-01-01", 2, None, 1, None, None),
        ("d", "2021-01-01", 2, None, 1, None, None),
    ]
    got = {(r.station_id, r.year): (r.days, r.year_days, round(r.share * r.year_days), r.year_rank) for r in audits.station_year_completeness(_daily(spark, rows)).collect()}
    assert got == {("a", 2020): (2, 366, 2, 1), ("b", 2020): (2, 366, 2, 1), ("c", 2020): (1, 366, 1, 3), ("d", 2020): (0, 366, 0, 4), ("d", 2021): (0, 365, 0, 1)}


def test_trends_do_not_change_with_the_level(spark):
    rows = [(A, f"{y}-07-0{d}", None, 200 + 5 * (y - 2000) + 10 * d, 100, None, None) for y in (2000, 2001, 2005) for d in (1, 3)] + [(A, "2001-08-01", None, 1, 1, None, None)]
    warmer = [(s, d, m, tmax + 50, *rest) for s, d, m, tmax, *rest in rows]
    for daily in (rows, warmer):
        got = {r.month: tuple(r)[2:] for r in reports.station_warming_trends(_daily(spark, daily)).collect()}
        assert got == {7: (3, 2000, 2005, 9.0), 8: (1, 2001, 2001, None)}


def test_repair_keeps_one_whole_row_per_key(spark):
    rows = [
        (A, "2001-01-01", None, 1, None, 5, None, 0, 3), (A, "2001-01-01", None, 9, 9, 9, 9, 0, 2), (A, "2001-01-01", 0, 7, None, None, None),
        (B, "2001-01-01", 5, None, 2, None, None), (B, "2001-01-01", 5, -8, None, None, None), (B, "2001-01-01", 5, -8, None, None, None),
        (B, "2005-01-01", 5, 4, 4, 4, 4), (A, "2001-01-02", None, 3, 3, 3, 3),
    ]
    store = TableStore(spark, new_run_dir(spark, "test-repair"))
    store.init_tables(daily=_daily(spark, rows))
    removed = spark.read.parquet(repair_daily(store))
    measures = ["station_id", "obs_date", "obs_minute", "tmax", "tmin", "prcp", "snow"]
    read = lambda df: sorted((tuple(str(x) for x in r) for r in df.select(*measures).collect()))
    want = [rows[i] for i in (0, 2, 4, 6, 7)]
    assert read(store.read_daily()) == sorted(tuple(str(x) for x in r[:7]) for r in want)
    assert read(removed) == sorted(tuple(str(x) for x in rows[i][:7]) for i in (1, 3, 5))
    again = spark.read.parquet(repair_daily(store))
    assert again.isEmpty() and store.read_daily().count() == 5


def test_archives_are_compared_with_every_row_of_a_key(spark):
    daily = [
        (A, "2001-01-01", None, 1, None, 7, None), (A, "2001-01-02", 5, 1, None, None, None), (A, "2001-01-02", 5, 2, None, None, None),
        (A, "2001-01-03", 5, None, None, None, None), (A, "2001-01-04", 5, 1, 1, 1, 1), (B, "2002-01-01", 5, 3, None, None, None),
    ]
    lines = [(1, A, "2001-01-01", None, "TMAX", 5), (2, A, "2001-01-01", None, "TMAX", 1), (3, A, "2001-01-02", 5, "TMAX", 1), (4, A, "2001-01-03", 5, "SNOW", 0), (5, A, "2001-01-09", None, "TMIN", 0), (6, B, "2002-01-01", 5, "TMAX", 3)]
    readings = spark.createDataFrame([(s, i, dt.date.fromisoformat(d), m, e, v) for s, i, d, m, e, v in lines], "ingest_seq long, station_id string, obs_date date, obs_minute int, element string, value int")
    got = {(r.station_id, r.year): tuple(r)[2:] for r in audits.compare_with_archives(_daily(spark, daily), readings).collect()}
    assert got == {(A, 2001): (1, 2, 1, 1), (B, 2002): (1, 0, 0, 0)}


def test_record_alerts_are_written_once_across_restarts(spark):
    daily = _daily(spark, [(A, f"{y}-02-{d}", None, v, None, None, None) for y, d, v in ((2000, 29, 90), (2000, 28, 10), (2003, 28, 30), (2005, 28, 30), (2007, 28, 20), (2010, 28, 50))])
    run = new_run_dir(spark, "test-records")
    standing_records(daily).write.parquet(f"{run}/records")
    cases = [  # number, date, element, value, flag, and the record beaten
        (1, "2000-02-28", "TMAX", 99, None, None), (2, "2001-02-28", "TMAX", 11, None, (10, 2000)), (3, "2006-02-28", "TMAX", 31, None, (30, 2003)),
        (4, "2006-02-28", "TMAX", 30, None, None), (5, "2011-02-28", "TMAX", 51, None, (50, 2010)), (6, "2011-02-28", "TMAX", 51, "I", None),
        (7, "2011-02-28", "TMIN", 51, None, None), (8, "2004-02-29", "TMAX", 91, None, (90, 2000)), (9, "2011-02-28", "TMAX", None, None, None), (10, "2011-02-28", "TMAX", 51, None, (50, 2010)),
        (11, "2011-03-01", "TMAX", 99, None, None),
    ]
    rows = spark.createDataFrame([(n, A, dt.date.fromisoformat(d), e, v, None, q, None, None, T) for n, d, e, v, q, _ in cases], schemas.STAGED)
    args = (spark, f"{run}/landing", spark.read.parquet(f"{run}/records"), f"{run}/alerts", f"{run}/checkpoint", 1)
    for odd in (0, 1):
        rows.where(F.col("ingest_seq") % 2 == odd).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        run_record_highs(*args)
    got = [(r.ingest_seq, (r.record_high, r.record_year)) for r in run_record_highs(*args).collect()]
    assert sorted(got) == [(n, beaten) for n, *_, beaten in cases if beaten]


def test_requests_for_a_day_share_its_history(spark):
    days = [(A, "2001-07-04", 5, 100, 0, None, None), (A, "2002-07-04", 5, 200, 0, None, None), (B, "2001-07-04", 5, 300, 0, None, None), (A, "2001-01-24", 5, 0, 0, None, None), (A, "2001-01-25", 5, 0, 0, None, None)]
    payloads = spark.createDataFrame([(1, A, T, '{"temperatureMax": [70.5]}')], schemas.FORECAST_PAYLOADS)
    requests = spark.createDataFrame([(1, None, None, None), (2, None, None, 88.5), (3, 1, 24, None), (4, 12, 1, 3.0)], "request int, month int, day int, temperature double")

    def answers(payloads, excluded=()):
        rows = reports.compare_days(requests, _daily(spark, days), stations_df(spark), payloads, dt.date(2025, 7, 4), "CO", A, excluded).collect()
        return sorted((r.request, r.series, str(r.obs_date), r.temp_f) for r in rows)

    history = [("ALPHA", "2001-07-04", 50.0), ("ALPHA", "2002-07-04", 68.0), ("BRAVO", "2001-07-04", 86.0)]
    today = lambda n, t: [(n, "Today", "2001-07-04", t), (n, "Today", "2002-07-04", t)]
    both = [(n, *row) for n in (1, 2) for row in history] + today(2, 88.5) + [(3, "ALPHA", "2001-01-24", 32.0)]
    assert answers(payloads) == sorted(both + today(1, 70.5) + [(3, "Today", "2001-01-24", 70.5)])
    assert answers(payloads.limit(0)) == sorted(both)
    assert answers(payloads, (B,)) == [r for r in answers(payloads) if r[1] != "BRAVO"]
