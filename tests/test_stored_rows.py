"""Loads keep stored rows; forecasts and links are read strictly. All inputs are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.plans.merging import merge_staged
from meteoflow.plans.store import TableStore
from meteoflow.session import new_run_dir
from meteoflow.sources.forecasts import forecast_temperature


def _reading(seq, day, value):
    return (seq, "USW80000001", dt.date.fromisoformat(day), "TMAX", value)


def test_merge_keeps_other_rows_of_every_staged_year(spark):
    store = TableStore(spark, new_run_dir(spark, "stored-rows"))
    store.init_tables()
    schema = "ingest_seq long, station_id string, obs_date date, element string, value int"
    clock = dt.datetime(2025, 1, 1)
    for rows in ([_reading(i, f"2015-01-{i:02}", i) for i in range(1, 11)], [_reading(20, "2010-03-01", 5), _reading(21, "2015-01-01", 99)]):
        store.write_staging(spark.createDataFrame(rows, schema))
        merge_staged(store, clock, check_stations=False)
    found = {str(r.obs_date): r.tmax for r in store.read_daily().collect()}
    assert len(found) == 11
    assert found["2015-01-01"] == 99 and found["2015-01-10"] == 10 and found["2010-03-01"] == 5


@pytest.mark.parametrize(
    ("payload", "high"),
    [
        ('{"temperatureMax": [41, 2]}', 41.0),
        ('{"a": {"b": 1}, "temperatureMax": [ -3.5e0 ]}', -3.5),
        ('{"temperatureMax": [41]} tail', None),
        ('{"temperatureMax": [41]}, 1', None),
        ("{'temperatureMax': [41]}", None),
        ('{"temperatureMax": "[41, 2]"}', None),
        ('{"temperatureMax": ["41"]}', None),
        ('{"temperatureMax": [true]}', None),
        ('{"temperatureMax": [null, 3]}', None),
        ('{"temperatureMax": []}', None),
        ('[{"temperatureMax": [41]}]', None),
        ("", None),
        (None, None),
    ],
)
def test_forecast_needs_one_valid_object(spark, payload, high):
    row = spark.createDataFrame([(payload,)], "payload string").select(forecast_temperature(F.col("payload")).alias("t")).first()
    assert row.t == high
