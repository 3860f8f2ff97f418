import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import audits, merge, reports
from meteoflow.operators.validation import classify_lines
from meteoflow.plans import merging
from meteoflow.plans.merging import UnknownStationError, merge_staged
from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir
from tests.golden import A, B, BATCH1_LINES, C, T1, T2, batch2_df, lines_df, listed_df, stations_df

D24, D25, D26 = dt.date(2010, 1, 24), dt.date(2010, 1, 25), dt.date(2010, 1, 26)

# Daily table after both golden batches, merged at T1 and T2.
EXPECTED_DAILY = {
    (A, D24, 420): (101, -50, None, 0, T1, T2),
    (A, D25, 420): (None, -20, None, None, T1, T1),
    (A, D25, 1080): (20, None, None, None, T1, T1),
    (A, dt.date(2012, 1, 24), 420): (150, 10, None, None, T2, T2),
    (B, D24, None): (60, -83, None, None, T1, T2),
    (B, D25, None): (None, None, 13, None, T1, T1),
    (B, D26, None): (None, None, None, None, T2, T2),
    (C, D24, 1440): (0, -100, None, None, T1, T1),
}


def _batch1(spark):
    """Typed kept lines of the golden archive, line number as arrival order."""
    c = classify_lines(lines_df(spark, BATCH1_LINES), listed_df(spark, [A, B, C]), stations_df(spark))
    assert c.filter(F.col("reason").isNotNull()).count() == 0
    kept = c.filter("kept").withColumn("ingest_seq", F.col("line_no")).withColumn("created_at", F.lit(T1).cast("timestamp_ntz"))
    return kept.select(*schemas.STAGED_COLUMNS)


def _rows(df):
    return {
        (r.station_id, r.obs_date, r.obs_minute): (r.tmax, r.tmin, r.prcp, r.snow, r.created_at, r.modified_at)
        for r in df.collect()
    }


@pytest.fixture(scope="module")
def store(spark):
    s = TableStore(spark, new_run_dir(spark, "test-merge"))
    s.init_tables(stations=stations_df(spark))
    return s


def test_batch1_operators(spark):
    b1 = _batch1(spark)
    assert b1.count() == 12
    assert merge.latest_observations(b1).count() == 11
    latest_tmax = merge.latest_observations(b1).filter((F.col("station_id") == A) & (F.col("element") == "TMAX") & (F.col("obs_date") == D24))
    assert [r.value for r in latest_tmax.collect()] == [101]
    assert audits.distinct_dates(b1, b1).collect()[0].n_dates == 2
    assert [(r.mflag, r.n) for r in audits.distinct_mflags(b1).collect()] == [("T", 1)]
    assert [(r.qflag, r.n) for r in audits.distinct_qflags(b1).collect()] == [("I", 1)]
    got = {(r.station_id, r.obs_date, r.n) for r in audits.incomplete_days(b1).collect()}
    assert got == {(A, D25, 2), (B, D24, 2), (B, D25, 1), (C, D24, 2)}
    assert [(r.station_id, r.obs_date) for r in audits.days_missing_element(b1, "TMIN").collect()] == [(B, D25)]
    assert audits.station_day_lookup(b1, stations_df(spark), A, "2010-01-24").count() == 5


def test_two_batches_give_golden_daily(spark, store):
    store.write_staging(_batch1(spark))
    merge_staged(store, T1)
    assert store.read_staging().count() == 0
    after1 = _rows(store.read_daily())
    assert len(after1) == 6
    store.write_staging(batch2_df(spark))
    merge_staged(store, T2)
    daily = store.read_daily()
    assert _rows(daily) == EXPECTED_DAILY
    assert audits.duplicate_daily_keys(daily).count() == 0
    assert sorted((r.year, r.n) for r in audits.yearly_counts(daily).collect()) == [(2010, 7), (2012, 1)]
    rng = audits.date_range(daily).collect()[0]
    assert (rng.first_date, rng.last_date) == (D24, dt.date(2012, 1, 24))
    assert sorted((r.prev_year, r.year) for r in audits.year_gaps(daily).collect()) == [(2010, 2012)]
    assert sorted(r.n for r in audits.incomplete_years(daily).collect()) == [1, 1, 1, 1]
    report = reports.temperature_report(daily, stations_df(spark), "CO").collect()
    assert [(r.station_id, r.obs_date, str(r.tmax_f), str(r.tmin_f), str(r.tavg_f)) for r in report] == [
        (A, D24, "50.18", "23.00", "36.59"),
        (A, dt.date(2012, 1, 24), "59.00", "33.80", "46.40"),
        (B, D24, "42.80", "17.06", "29.93"),
        (C, D24, "32.00", "14.00", "23.00"),
    ]
    history = reports.same_day_history(daily, stations_df(spark), "CO", 1, 24, [C])
    assert history.count() == 3
    series = reports.comparison_series(history, 41.0, A).collect()
    today = sorted((r.obs_date, r.temp_f) for r in series if r.series == "Today")
    assert today == [(D24, 41.0), (dt.date(2012, 1, 24), 41.0)]


def test_large_batches_merge_the_same(spark, monkeypatch):
    monkeypatch.setattr(merging, "DEFAULT_BROADCAST_ROWS", 0)
    large = TableStore(spark, new_run_dir(spark, "test-large-merge"))
    large.init_tables(stations=stations_df(spark))
    for batch, clock in ((_batch1(spark), T1), (batch2_df(spark), T2)):
        large.write_staging(batch)
        merge_staged(large, clock)
    assert _rows(large.read_daily()) == EXPECTED_DAILY and large.read_daily().count() == len(EXPECTED_DAILY)


def test_only_daily_rows_that_a_batch_may_touch_are_joined(spark):
    day = F.date_add(F.lit(D24), F.col("id").cast("int"))
    minute = F.when(F.col("id") % 2 == 0, 420)
    keys = spark.range(2000).select("id", F.lit(A).alias("station_id"), day.alias("obs_date"), minute.alias("obs_minute"))
    batch = keys.where("id % 20 < 2").drop("id")  # 200 keys, half of them without a time
    may_match, others = merge.split_by_batch(keys, batch, 200)
    first, second = ({r.id for r in df.collect()} for df in (may_match, others))
    assert first | second == set(range(2000)) and not first & second
    assert {i for i in range(2000) if i % 20 < 2} <= first and len(first) < 600


def test_replay_changes_only_modified_at(spark, store):
    before = _rows(store.read_daily())
    store.write_staging(batch2_df(spark, first_seq=5000))
    later = dt.datetime(2022, 1, 1)
    merge_staged(store, later)
    after = _rows(store.read_daily())
    assert {k: v[:5] for k, v in after.items()} == {k: v[:5] for k, v in before.items()}
    touched = {k for k in after if after[k][5] == later}
    assert touched == {(A, D24, 420), (A, dt.date(2012, 1, 24), 420), (B, D24, None)}


def test_unknown_station_rejects_batch(spark, store):
    before = _rows(store.read_daily())
    bad = batch2_df(spark).withColumn("station_id", F.lit("ZZ000000000"))
    store.write_staging(bad)
    with pytest.raises(UnknownStationError):
        merge_staged(store, dt.datetime(2023, 1, 1))
    assert _rows(store.read_daily()) == before
    assert store.read_staging().count() == len(bad.collect())
    store.clear_staging()


def test_unknown_stations_lists_missing_ids(spark):
    from meteoflow.plans.merging import profile_batch, unknown_stations

    bad = batch2_df(spark).withColumn("station_id", F.when(F.col("ingest_seq") == 1000, F.lit("ZZ000000000")).otherwise(F.col("station_id")))
    assert [r.station_id for r in unknown_stations(bad, stations_df(spark)).collect()] == ["ZZ000000000"]
    profile = profile_batch(bad, stations_df(spark), 4)
    assert profile.unknown_stations == ["ZZ000000000"] and profile.years == [2010, 2012] and profile.rows == 6


def test_broadcast_and_shuffled_merge_agree(spark):
    b1 = _batch1(spark)
    empty = spark.createDataFrame([], schemas.DAILY)
    daily1 = merge.merge_daily(empty, b1, T1)
    b2 = batch2_df(spark)
    small = merge.merge_daily(daily1, b2, T2)
    large = merge.merge_daily(daily1, b2, T2, batch_rows=0)
    assert _rows(small) == _rows(large) == EXPECTED_DAILY


def test_concatenated_batches_equal_sequential(spark):
    b1, b2 = _batch1(spark), batch2_df(spark)
    empty = spark.createDataFrame([], schemas.DAILY)
    seq = merge.merge_daily(merge.merge_daily(empty, b1, T1), b2, T1)
    once = merge.merge_daily(empty, b1.unionByName(b2), T1)
    strip = lambda rows: {k: v[:4] for k, v in rows.items()}
    assert strip(_rows(seq)) == strip(_rows(once))


def test_versioned_merge_ignores_batch_order(spark):
    b1, b2 = _batch1(spark), batch2_df(spark)
    empty = spark.createDataFrame([], schemas.DAILY_VERSIONED)
    in_order = merge.merge_daily(merge.merge_daily(empty, b1, T1, versioned=True), b2, T2, versioned=True)
    reversed_ = merge.merge_daily(merge.merge_daily(empty, b2, T1, versioned=True), b1, T2, versioned=True)
    strip = lambda rows: {k: v[:4] for k, v in rows.items()}
    assert strip(_rows(in_order)) == strip(_rows(reversed_)) == strip(EXPECTED_DAILY)
    # Replaying a batch changes nothing at all.
    replay = merge.merge_daily(in_order, b1, dt.datetime(2030, 1, 1), versioned=True)
    assert _rows(replay) == _rows(in_order)


def test_widen_keeps_absent_apart_from_null(spark):
    b2 = batch2_df(spark)
    wide = {(r.station_id, r.obs_date, r.obs_minute): r for r in merge.widen_observations(b2).collect()}
    r = wide[(A, D24, 420)]
    assert r.prcp is None and r.has_prcp and not r.has_tmax
    snwd_only = wide[(B, D26, None)]
    assert not any([snwd_only.has_tmax, snwd_only.has_tmin, snwd_only.has_prcp, snwd_only.has_snow])


def test_change_log_and_null_overwrite(spark):
    b1, b2 = _batch1(spark), batch2_df(spark)
    empty = spark.createDataFrame([], schemas.DAILY)
    daily1 = merge.merge_daily(empty, b1, T1)
    log = {(r.station_id, r.element, r.old_value, r.new_value) for r in merge.merge_change_log(daily1, b2).collect()}
    assert log == {(B, "TMAX", 56, 60), (A, "PRCP", 0, None)}
    blanks = [(r.station_id, r.element, r.old_value) for r in merge.null_overwrite_readings(daily1, b2).collect()]
    assert blanks == [(A, "PRCP", 0)]
    applied = merge.apply_measures(daily1, b2, T2).collect()
    assert {(r.station_id, r.obs_date, r.obs_minute) for r in applied} == {(A, D24, 420), (B, D24, None)}
    assert merge.new_daily_keys(b2, daily1).count() == 2


def test_conflicting_readings_count_null_as_value(spark):
    rows = [
        (1, A, D24, "TMAX", 5, None, None, None, None, T1),
        (2, A, D24, "TMAX", None, None, None, None, None, T1),
        (3, A, D24, "TMAX", 5, None, None, None, None, T1),
        (4, B, D24, "TMAX", 7, None, None, None, 420, T1),
        (5, B, D24, "TMAX", 7, None, None, None, 420, T1),
    ]
    df = spark.createDataFrame(rows, schemas.STAGED)
    out = merge.conflicting_staged_readings(df).collect()
    assert [(r.station_id, r.readings, r.distinct_values, r.winning_value) for r in out] == [(A, 3, 2, 5)]
