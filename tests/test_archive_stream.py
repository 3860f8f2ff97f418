"""Archives are merged as they land, once each, up to the first failing one. All lines are made up for the tests."""

import datetime as dt

from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir
from meteoflow.streaming.archive_ingest import run_archive_ingest
from tests.golden import A, lines_df, listed_df, stations_df


def test_stream_merges_waiting_readings_first_and_stops_at_the_failing_archive(spark):
    run = new_run_dir(spark, "test-archive-stream")
    store = TableStore(spark, f"{run}/tables")
    store.init_tables(stations=stations_df(spark))
    waiting = [(90, A, dt.date(2010, 1, 24), "TMAX", 1, 420)]
    store.write_staging(spark.createDataFrame(waiting, "ingest_seq long, station_id string, obs_date date, element string, value int, obs_minute int"))
    archives = [("2010.csv.gz", 100, 1), ("2009.csv.gz", 200, 2), ("2011.csv.gz", "bad", 3), ("2012.csv.gz", 300, 4)]
    for name, value, day in archives:
        lines = lines_df(spark, [f"{A},20100124,TMAX,{value},,,0,0700"], name, dt.datetime(2020, 1, day))
        lines.coalesce(1).write.mode("append").parquet(f"{run}/landing")
    args = (store, f"{run}/landing", f"{run}/checkpoint", listed_df(spark, [A]), store.read_stations(), ["20"])
    for _ in range(2):  # the second run is a restart after the stop
        found = run_archive_ingest(*args)
        assert (found.merged, found.failed_file) == (["2010.csv.gz", "2009.csv.gz"], "2011.csv.gz")
        assert [r.tmax for r in store.read_daily().collect()] == [200] and store.read_staging().isEmpty()
        assert [(r.file_name, r.reason) for r in store.read_quarantine().collect()] == [("2011.csv.gz", "value")]


def test_archives_that_land_together_merge_in_one_step(spark, monkeypatch):
    run = new_run_dir(spark, "test-archive-batch")
    store = TableStore(spark, f"{run}/tables")
    store.init_tables(stations=stations_df(spark))
    archives = [("2012.csv.gz", ["TMAX,1", "TMIN,-9"]), ("2010.csv.gz", ["SNOW,5", "TMAX,2"]), ("2011.csv.gz", ["TMAX,3"]), ("2013.csv.gz", ["AWND,3"])]
    for day, (name, readings) in enumerate(archives, 1):
        lines = lines_df(spark, [f"{A},20100124,{r},,,0,0700" for r in readings], name, dt.datetime(2020, 1, day))
        lines.coalesce(1).write.mode("append").parquet(f"{run}/landing")
    merges, replace = [], store.replace_daily_parts
    monkeypatch.setattr(store, "replace_daily_parts", lambda *args, **more: merges.append(1) or replace(*args, **more))
    found = run_archive_ingest(store, f"{run}/landing", f"{run}/checkpoint", listed_df(spark, [A]), store.read_stations(), ["20"])
    assert sorted(found.merged) == sorted(name for name, _ in archives) and found.failed_file is None
    assert [(r.tmax, r.tmin, r.snow) for r in store.read_daily().collect()] == [(3, -9, 5)]
    assert len(merges) == 1
