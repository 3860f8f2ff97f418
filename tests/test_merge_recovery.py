"""Merges that stop halfway are finished by the next use of the store. All readings are made up for the tests."""

import datetime as dt

import pytest

from meteoflow.jobs import daily as jobs
from meteoflow.plans.merging import merge_staged
from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir

CLOCK = dt.datetime(2025, 1, 1)
FILE = ("2015.csv.gz", CLOCK, CLOCK, 0, 1, 9)


def _readings(spark, rows):
    rows = [(i, "USW80000001", dt.date.fromisoformat(day), "TMAX", value) for i, (day, value) in enumerate(rows)]
    return spark.createDataFrame(rows, "ingest_seq long, station_id string, obs_date date, element string, value int")


def _found(store):
    return {str(r.obs_date): r.tmax for r in store.read_daily().collect()}


@pytest.mark.parametrize("step", ["_record_merge", "_finish_merge", "clear_staging", "done"])
def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, monkeypatch, step):
    root = new_run_dir(spark, "recovery")
    store = TableStore(spark, root)
    store.init_tables()
    store.write_staging(_readings(spark, [("2014-05-01", 1), ("2015-05-01", 2)]))
    merge_staged(store, CLOCK, check_stations=False)
    store.write_staging(_readings(spark, [("2015-05-01", 7), ("2015-05-02", 8)]))

    record = store._record_merge

    def stop(*args):
        if step == "done" and args[1] != "done":
            return record(*args)
        raise OSError("stopped")

    monkeypatch.setattr(store, "_record_merge" if step == "done" else step, stop)
    with pytest.raises(OSError):
        merge_staged(store, CLOCK, check_stations=False, files=[FILE])

    again = TableStore(spark, root)
    again.finish_merges()
    prepared = step != "_record_merge"
    assert again.read_staging().isEmpty() == prepared
    assert [r.file_name for r in again.merged_files().collect()] == ["2015.csv.gz"] * prepared
    again.write_staging(_readings(spark, [("2014-05-03", 9)]))
    merge_staged(again, CLOCK, check_stations=False)
    assert _found(again) == {"2014-05-01": 1, "2014-05-03": 9, "2015-05-01": 7, "2015-05-02": 8}
    assert again.read_staging().isEmpty()


@pytest.mark.parametrize("name", ["new_daily_keys", "apply_measures", "merge_change_log", "null_overwrite_readings", "merge_preview_summary"])
def test_merge_previews_read_only_the_years_of_the_batch(spark, tmp_path, name):
    store = TableStore(spark, new_run_dir(spark, "previews"))
    store.init_tables()
    store.write_staging(_readings(spark, [("2014-05-01", 1), ("2015-05-01", 2)]))
    merge_staged(store, CLOCK, check_stations=False)
    store.read_daily().write.partitionBy("year").parquet(f"{tmp_path}/daily_obs.parquet")
    store.write_staging(_readings(spark, [("2015-05-01", None), ("2015-05-02", 3)]))
    store.read_staging().write.parquet(f"{tmp_path}/staged_readings.parquet")
    found = getattr(jobs, name)(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = [line.split("PartitionFilters: [")[1].split("]")[0] for line in plan.splitlines() if "FileScan" in line]
    daily = [f for f in filters if "year" in f]
    assert len(daily) == 1 and "2015" in daily[0] and "2014" not in daily[0]
    if name == "merge_preview_summary":
        want = {"staged_readings": 2, "new_keys": 1, "updated_rows": 1, "changed_measures": 1, "blanked_measures": 1}
        assert {r.check_name: r.n for r in found.collect()} == want
