"""The merge against a plain-Python model of its rules, on random small inputs."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoflow import schemas
from meteoflow.operators.merge import merge_daily

T0 = dt.datetime(2024, 1, 1)
T = dt.datetime(2025, 7, 1)
ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]
MEASURE_INDEX = {"TMAX": 0, "TMIN": 1, "PRCP": 2, "SNOW": 3}

keys = st.tuples(st.sampled_from(["USC00000001", "USW00000002"]), st.sampled_from([dt.date(2001, 1, 1), dt.date(2002, 2, 2)]), st.sampled_from([None, 0, 420]))
values = st.sampled_from([None, -5, 0, 7])
daily_rows = st.lists(st.tuples(keys, st.lists(values, min_size=4, max_size=4)), max_size=6)
readings = st.lists(st.tuples(keys, st.sampled_from(ELEMENTS), values), min_size=1, max_size=12)


def model(daily, staged):
    """Rows after the merge: (key..., tmax, tmin, prcp, snow, created, modified)."""
    rows = [[key, list(m), T0, T0] for key, m in daily]
    winners = {}
    for seq, (key, element, value) in enumerate(staged):
        winners[(key, element)] = value  # later arrival (higher seq) wins
    present = {k for k, _ in daily}
    for key in dict.fromkeys(k for k, _, _ in staged):
        if key not in present:
            rows.append([key, [None] * 4, T, T])
            present.add(key)
    for (key, element), value in winners.items():
        if element in MEASURE_INDEX:
            for r in rows:
                if r[0] == key:
                    r[1][MEASURE_INDEX[element]] = value
                    r[3] = T
    return collections.Counter((*k, *m, c, u) for k, m, c, u in rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(daily=daily_rows, staged=readings)
def test_merge_matches_model(spark, daily, staged):
    d = spark.createDataFrame([(*k, *m, T0, T0, k[1].year) for k, m in daily], schemas.DAILY)
    s = spark.createDataFrame(
        [(seq + 1, k[0], k[1], e, v, None, None, None, k[2], T0) for seq, (k, e, v) in enumerate(staged)], schemas.STAGED
    )
    want = model(daily, staged)
    cols = ["station_id", "obs_date", "obs_minute", "tmax", "tmin", "prcp", "snow", "created_at", "modified_at"]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for batch_rows, auto_broadcast in ((500_000, previous), (0, "-1")):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto_broadcast)
        try:
            merged = merge_daily(d, s.repartition(3), T, batch_rows=batch_rows).select(*cols).collect()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        assert collections.Counter(tuple(r) for r in merged) == want
