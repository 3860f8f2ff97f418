import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.operators.stations import listed_stations
from meteoflow.operators.validation import parse_observation_lines
from meteoflow.plans.loading import load_archives, stage_archives
from meteoflow.plans.store import TableStore
from meteoflow.schemas import DAILY_COLUMNS, MEASURES
from meteoflow.session import new_run_dir
from meteoflow.sources import tables
from tests.golden import A, B, BATCH1_LINES, C, lines_df, listed_df, stations_df

CLOCK = dt.datetime(2025, 7, 1)


def _store(spark, root, label):
    s = TableStore(spark, new_run_dir(spark, label))
    s.init_tables(stations=tables.station_meta(spark, root), daily=tables.daily_obs(spark, root))
    return s


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _brute_force(spark, root, prefixes):
    """Sequential file-by-file merge in plain Python over collected rows."""
    lines = tables.obs_lines(spark, root)
    parsed = {(r.file_name, r.line_no): r for r in parse_observation_lines(lines).collect()}
    listed = {r.station_id for r in listed_stations(tables.station_cohorts(spark, root), "collect").collect()}
    known = {r.station_id for r in tables.station_meta(spark, root).select("station_id").collect()}
    files = sorted({f for f, _ in parsed if f.endswith(".gz") and any(f.startswith(p) for p in prefixes)}, key=str.encode)
    daily = {}
    for r in tables.daily_obs(spark, root).collect():
        daily.setdefault((r.station_id, r.obs_date, r.obs_minute), []).append([r.tmax, r.tmin, r.prcp, r.snow])
    loaded = []
    for f in files:
        rows = sorted((k[1], v) for k, v in parsed.items() if k[0] == f)
        kept, bad = [], False
        for _, r in rows:
            keep = r.field_count >= 3 and r.station_id in listed and r.element in MEASURES
            if r.field_count < 3 or (keep and (r.problem is not None or r.station_id not in known)):
                bad = True
            if keep:
                kept.append(r)
        if bad:
            break
        loaded.append(f)
        winners = {}
        for r in kept:
            winners[((r.station_id, r.obs_date, r.obs_minute), r.element)] = r.value
        for (key, element), value in winners.items():
            targets = daily.setdefault(key, [[None, None, None, None]])
            for t in targets:
                t[list(MEASURES).index(element)] = value
    return loaded, sorted((k[0], k[1], k[2], *m) for k, ms in daily.items() for m in ms)


def test_load_matches_brute_force(spark, root):
    prefixes = ["1999", "202"]
    loaded, want = _brute_force(spark, root, prefixes)
    s = _store(spark, root, "test-load-all")
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    report = load_archives(s, tables.obs_lines(spark, root), listed, s.read_stations(), prefixes, clock=CLOCK)
    assert report.loaded == loaded
    got = sorted(tuple(r) for r in s.read_daily().select("station_id", "obs_date", "obs_minute", *MEASURES.values()).collect())
    assert got == want
    stamps = s.read_daily().filter(F.col("created_at") > F.col("modified_at")).count()
    assert stamps == 0
    # A rerun after the stop leaves keys and measures as they are.
    again = load_archives(s, tables.obs_lines(spark, root), listed, s.read_stations(), prefixes, clock=CLOCK + dt.timedelta(days=1))
    assert again.failed_file == report.failed_file
    rerun = sorted(tuple(r) for r in s.read_daily().select("station_id", "obs_date", "obs_minute", *MEASURES.values()).collect())
    assert rerun == want


def test_failing_file_stops_load(spark):
    s = TableStore(spark, new_run_dir(spark, "test-load-fail"))
    s.init_tables(stations=stations_df(spark))
    bad = ["USC00000101,20100230,TMAX,1,,,0,0700", "USW00000104,20100230,TMAX,1,,,0,0700"]
    lines = (
        lines_df(spark, BATCH1_LINES, "2010.csv.gz")
        .unionByName(lines_df(spark, bad, "2011.csv.gz"))
        .unionByName(lines_df(spark, BATCH1_LINES, "2012.csv.gz"))
    )
    report = load_archives(s, lines, listed_df(spark, [A, B, C]), stations_df(spark), ["201"], clock=CLOCK)
    assert report.loaded == ["2010.csv.gz"] and report.failed_file == "2011.csv.gz"
    assert [(r.line_no, r.reason) for r in report.failing_lines.collect()] == [(1, "date")]
    assert s.read_daily().count() == 6


def _log(report):
    return {o.name: (o.status, o.kept, o.added, o.updated) for o in report.outcomes}


def test_waiting_readings_merge_first_and_lose_to_the_archive(spark):
    s = TableStore(spark, new_run_dir(spark, "test-load-waiting"))
    day = dt.date(2010, 1, 24)
    waiting = [(90, A, day, "TMAX", 1, 420), (91, A, day, "TMAX", 2, 421), (92, C, dt.date(1999, 1, 1), "SNWD", 3, None)]
    s.init_tables(stations=stations_df(spark), daily=spark.createDataFrame([(A, dt.date(1999, 1, 1), 7)], "station_id string, obs_date date, tmax int"))
    s.write_staging(spark.createDataFrame(waiting, "ingest_seq long, station_id string, obs_date date, element string, value int, obs_minute int"))
    lines = lines_df(spark, ["USC00000101,20100124,TMAX,100,,,0,0700", "USW00000102,20100124,TMAX,5,,,0,"], "2010.csv.gz")
    lines = lines.unionByName(lines_df(spark, ["USC00000101,20100124,SNWD,1,,,0,0700"], "2009.csv.gz"))
    lines = lines.unionByName(lines_df(spark, ["USC00000101,20100124,PRCP,9,,,0,0700"], "2011.csv.gz"))
    report = load_archives(s, lines, listed_df(spark, [A, B]), s.read_stations(), ["20", "1763"], clock=CLOCK)
    assert _log(report) == {"2009.csv.gz": ("empty", None, None, None), "2010.csv.gz": ("merged", 2, 4, 0), "2011.csv.gz": ("merged", 1, 0, 1)}
    assert report.unmatched == ["1763"]
    rows = {(r.station_id, r.obs_date.year, r.obs_minute): (r.tmax, r.prcp) for r in s.read_daily().collect()}
    assert rows == {(A, 1999, None): (7, None), (A, 2010, 420): (100, 9), (A, 2010, 421): (2, None), (B, 2010, None): (5, None), (C, 1999, None): (None, None)}
    assert s.read_staging().isEmpty() and s.read_daily().where("created_at is null").count() == 1  # the row that had no stamp


def test_waiting_readings_of_unknown_stations_fail_the_first_merge(spark):
    s = TableStore(spark, new_run_dir(spark, "test-load-unknown"))
    s.init_tables(stations=stations_df(spark))
    s.write_staging(spark.createDataFrame([(90, "ZZ000000000", dt.date(2010, 1, 1), "TMAX", 1)], "ingest_seq long, station_id string, obs_date date, element string, value int"))
    lines = lines_df(spark, BATCH1_LINES, "2010.csv.gz").unionByName(lines_df(spark, BATCH1_LINES, "2011.csv.gz"))
    report = load_archives(s, lines, listed_df(spark, [A, B, C]), s.read_stations(), ["201"], clock=CLOCK)
    assert [o.status for o in report.outcomes] == ["failed", "skipped"] and report.unknown_stations == ["ZZ000000000"]
    assert s.read_daily().isEmpty() and [r.ingest_seq for r in s.read_staging().collect()] == [90]
    assert report.failing_lines.isEmpty()


def test_staging_appends_with_increasing_numbers(spark, root):
    s = TableStore(spark, new_run_dir(spark, "test-stage"))
    s.init_tables(stations=tables.station_meta(spark, root), staging=tables.staged_readings(spark, root))
    before = s.read_staging().agg(F.max("ingest_seq")).collect()[0][0]
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    valid, appended = stage_archives(s, tables.obs_lines(spark, root), listed, s.read_stations(), ["1", "2"])
    rows = appended.orderBy("ingest_seq").collect()
    assert rows and rows[0].ingest_seq > before
    order = [(r.file_name.encode(), r.line_no) for r in rows]
    assert order == sorted(order)
    assert len({r.ingest_seq for r in rows}) == len(rows)
    assert {r.file_name for r in rows} <= set(valid)


def test_init_creates_tables_and_seeds_codes(spark, root):
    from meteoflow import schemas
    from meteoflow.jobs.tables import init_weather_tables

    out = {r.table_name: r for r in init_weather_tables(spark, root).collect()}
    assert {n: out[n].rows for n in ("staging", "stations", "daily")} == {"staging": 0, "stations": 0, "daily": 0}
    assert out["daily"].columns.split(",") == schemas.DAILY_COLUMNS
    assert out["codes"].rows == 58
    assert set(out["stations"].columns.split(",")) == set(schemas.STATION_COLUMNS)


def test_staged_rows_are_the_kept_lines_of_valid_files(spark, root):
    s = TableStore(spark, new_run_dir(spark, "test-stage-content"))
    s.init_tables(stations=tables.station_meta(spark, root), staging=tables.staged_readings(spark, root))
    listed = listed_stations(tables.station_cohorts(spark, root), "collect")
    _, appended = stage_archives(s, tables.obs_lines(spark, root), listed, s.read_stations(), ["1", "2"])
    # Brute force over collected rows: files in name order up to the first failing one.
    listed_ids = {r.station_id for r in listed.collect()}
    known = {r.station_id for r in tables.station_meta(spark, root).select("station_id").collect()}
    parsed = parse_observation_lines(tables.obs_lines(spark, root)).collect()
    files = sorted({r.file_name for r in parsed if r.file_name.endswith(".gz") and r.file_name[:1] in "12"}, key=str.encode)
    want = []
    for f in files:
        rows = [r for r in parsed if r.file_name == f]
        kept = [r for r in rows if r.field_count >= 3 and r.station_id in listed_ids and r.element in MEASURES]
        failing = any(r.field_count < 3 for r in rows) or any(r.problem is not None or r.station_id not in known for r in kept)
        if failing:
            break
        want += [(r.file_name, r.line_no, r.station_id, r.obs_date, r.element, r.value, r.mflag, r.qflag, r.sflag, r.obs_minute) for r in kept]
    cols = ["file_name", "line_no", "station_id", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_minute"]
    got = collections.Counter(tuple(r) for r in appended.select(*cols).collect())
    assert got == collections.Counter(want)
    assert s.read_staging().count() == tables.staged_readings(spark, root).count() + len(want)
