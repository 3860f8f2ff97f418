"""Plan shape: no Python UDFs, no nested-loop joins, pruned partitions, broadcast dimensions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.jobs import reports, stations
from meteoflow.operators.audits import compare_with_archives
from meteoflow.operators.merge import merge_daily
from meteoflow.operators.reports import station_year_detail
from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir
from meteoflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_broadcasts_small_batch_and_shuffles_large(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    d, s = tables.daily_obs(spark, root), tables.staged_readings(spark, root)
    small = _plan(merge_daily(d, s, dt.datetime(2025, 7, 1)))
    assert "BroadcastHashJoin" in small and "SortMergeJoin" not in small
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        large = _plan(merge_daily(d, s, dt.datetime(2025, 7, 1), batch_rows=0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in large and "FullOuter" not in large and "BroadcastHashJoin" not in large
    assert "LeftOuter" in large and "LeftAnti" in large


def test_year_filter_prunes_daily_partitions(spark, data_dir):
    store = TableStore(spark, new_run_dir(spark, "test-prune"))
    store.init_tables(daily=tables.daily_obs(spark, f"{data_dir}/sf0.001"))
    df = station_year_detail(store.read_daily(), "USW80000001", 2024)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2024)" in plan
    assert df.filter(F.year("obs_date") != 2024).count() == 0


def test_reports_broadcast_stations(spark, data_dir):
    plan = _plan(reports.temperature_report(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_forecast_history_cut_by_broadcast_semi_join(spark, data_dir):
    plan = _plan(reports.forecast_vs_history(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_positions_are_exact_across_partitions(spark):
    from meteoflow.functions.positions import with_position

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")).repartition(16)
    rows = with_position(df, [F.col("g").asc(), F.col("k").desc()], "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [(r.g, -r.k) for r in ordered] == sorted((r.g, -r.k) for r in rows)
    plan = _plan(with_position(df, [F.col("k").asc()], "pos"))
    assert "Window" not in plan.split("BroadcastExchange")[0]
