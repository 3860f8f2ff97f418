import datetime as dt

from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import audits, estimates, reports, stations
from meteoflow.sources.forecasts import forecast_high
from tests.golden import A, B, C, D, stations_df


def test_state_checks_and_search(spark):
    st = stations_df(spark)
    assert sorted(r.station_id for r in stations.stations_without_state(st).collect()) == ["CA000000106", "MX000000107"]
    assert sorted(r.station_id for r in stations.stations_outside_states(st, ["CO", "NY"]).collect()) == ["MX000000107", "US100000105"]
    found = stations.station_search(st, ["CO"], "USW").orderBy("pos").collect()
    assert [(r.station_id, r.pos) for r in found] == [(B, 1), (C, 2)]
    named = stations.station_search(st, ["CO"], "US", "al").collect()
    assert [(r.station_id, r.pos) for r in named] == [(A, 1)]


def test_cohorts_and_enable(spark):
    st = stations_df(spark).withColumn("enabled", F.when(F.col("station_id") == D, F.lit(None).cast("boolean")).otherwise(F.col("enabled")))
    # Made-up station lists: ids typed with spaces, repeated, one unknown.
    cohorts = spark.createDataFrame(
        [("study", f" {A} ", dt.date(2024, 1, 1)), ("study", A, None), ("study", D, None), ("enable", f"{B} ", None), ("enable", "ZZ000000001", None)],
        schemas.STATION_COHORTS,
    )
    assert [r.station_id for r in stations.stations_in_cohort(st, cohorts, "CO", "study").collect()] == [A]
    enabled = {r.station_id: r.enabled for r in stations.enable_stations(st, stations.listed_stations(cohorts, "enable")).collect()}
    assert enabled[B] is True and enabled[A] is False and enabled[D] is None
    assert len(enabled) == 7


def test_forecast_payload_cases(spark):
    # Made-up forecast responses, including broken ones.
    payloads = [
        '{"temperatureMax":[41,50]}', '{"temperatureMax":[]}', '{"temperatureMax":["41",50]}', '{"temperatureMax":[null,1]}',
        '{"temperatureMin":[1]}', '{"temperatureMax":[41.5,50],"x":[1', "<html>error</html>", None,
        '{\n  "time": ["2024-01-01"],\n  "temperatureMax" : [ 38.25 ]\n}', '{"temperatureMax": 41}',
    ]
    df = spark.createDataFrame([(i, A, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)], schemas.FORECAST_PAYLOADS)
    got = [r.temp_f for r in forecast_high(df).orderBy("request_id").collect()]
    assert got == [41.0, None, None, None, None, None, None, None, 38.25, None]
    assert {r.temp_f for r in forecast_high(df, 38).collect()} == {38.0}


def _daily(spark, rows):
    full = [(sid, d, m, tx, tn, None, None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), d.year) for sid, d, m, tx, tn in rows]
    return spark.createDataFrame(full, schemas.DAILY)


def test_leap_years_and_records(spark):
    rows = []
    for year, days in ((2001, 365), (2002, 364), (2004, 366), (2008, 365)):
        start = dt.date(year, 1, 1)
        rows += [(A, start + dt.timedelta(days=i), 420, 100, 0) for i in range(days)]
    daily = _daily(spark, rows)
    plain = {(r.year, r.n) for r in audits.incomplete_years(daily).collect()}
    assert plain == {(2002, 364), (2004, 366)}
    leap = {(r.year, r.n, r.expected) for r in audits.incomplete_years_leap_aware(daily).collect()}
    assert leap == {(2002, 364, 365), (2008, 365, 366)}
    gaps = {(r.station_id, r.prev_year, r.year) for r in audits.station_year_gaps(daily).collect()}
    assert gaps == {(A, 2002, 2004), (A, 2004, 2008)}


def test_calendar_records_take_earliest_year(spark):
    rows = [
        (A, dt.date(2001, 2, 29 - 1), 0, 50, -10),
        (A, dt.date(2003, 2, 28), 0, 70, -30),
        (A, dt.date(2005, 2, 28), 0, 70, -30),
        (A, dt.date(2004, 2, 29), 0, None, -5),
        (B, dt.date(2004, 2, 29), 0, None, None),
    ]
    out = {(r.station_id, r.month, r.day): r for r in reports.calendar_day_records(_daily(spark, rows)).collect()}
    feb28 = out[(A, 2, 28)]
    assert (feb28.record_high, feb28.record_high_year, feb28.record_low, feb28.record_low_year, feb28.years) == (70, 2003, -30, 2003, 3)
    feb29 = out[(A, 2, 29)]
    assert (feb29.record_high, feb29.record_high_year, feb29.record_low, feb29.years) == (None, None, -5, 0)
    assert (B, 2, 29) not in out


def test_estimates_are_within_bounds(spark, data_dir):
    from meteoflow.sources import tables

    daily = tables.daily_obs(spark, f"{data_dir}/sf0.01")
    exact = {r.station_id: r.n for r in daily.groupBy("station_id").agg(F.count_distinct("obs_date").alias("n")).collect()}
    for r in estimates.approx_distinct_dates(daily).collect():
        assert abs(r.est_dates - exact[r.station_id]) <= 0.05 * exact[r.station_id]
    values = {}
    for r in daily.filter(F.col("tmax").isNotNull()).select("station_id", "tmax").collect():
        values.setdefault(r.station_id, []).append(r.tmax)
    for r in estimates.approx_tmax_quantiles(daily).collect():
        xs = sorted(values[r.station_id])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_code_list_check_statuses(spark):
    from meteoflow.codes import expected_rows

    # Made-up altered code table: one id swapped, one code dropped, one lower-cased extra.
    rows = [(k, i, c, "d") for k, c, i in expected_rows() if (k, c) != ("qflag", "Z")]
    rows = [(k, 99 if (k, c) == ("element", "TMIN") else i, c, d) for k, i, c, d in rows]
    rows.append(("mflag", 10, "t", "lower case"))
    df = spark.createDataFrame(rows, schemas.CODE_LISTS)
    out = {(r.kind, r.code): (r.expected_id, r.actual_id, r.status) for r in audits.code_list_check(df).collect()}
    assert out[("element", "TMIN")] == (5, 99, "wrong_id")
    assert out[("qflag", "Z")] == (14, None, "missing")
    assert out[("mflag", "t")] == (None, 10, "unexpected")
    assert out[("sflag", "z")] == (30, 30, "ok")
    assert len(out) == 59


def test_chart_takes_latest_usable_forecast(spark):
    from decimal import Decimal

    history = spark.createDataFrame(
        [
            (A, "ALPHA", "CO", dt.date(2010, 1, 24), 420, Decimal("50.18"), Decimal("23.00"), Decimal("36.59")),
            (A, "ALPHA", "CO", dt.date(2010, 1, 24), 1080, Decimal("51.00"), Decimal("23.00"), Decimal("37.00")),
            (A, "ALPHA", "CO", dt.date(2012, 1, 24), 420, Decimal("59.00"), Decimal("33.80"), Decimal("46.40")),
            (B, None, "CO", dt.date(2010, 1, 24), None, Decimal("42.80"), Decimal("17.06"), Decimal("29.93")),
        ],
        "station_id string, name string, state string, obs_date date, obs_minute int, tmax_f decimal(7,2), tmin_f decimal(7,2), tavg_f decimal(7,2)",
    )
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Made-up forecast responses: the latest fetch ties on time; the higher usable request wins.
    payloads = spark.createDataFrame(
        [
            (1, A, t1, '{"temperatureMax":[40]}'),
            (2, A, t2, '{"temperatureMax":[50]}'),
            (4, A, t2, '{"temperatureMax":[55.5]}'),
            (5, A, t2, '{"temperatureMax":[null]}'),
            (6, B, dt.datetime(2024, 2, 1), '{"temperatureMax":[99]}'),
        ],
        schemas.FORECAST_PAYLOADS,
    )
    chart = reports.same_day_chart(history, payloads, A).collect()
    today = sorted((r.obs_date, r.temp_f) for r in chart if r.series == "Today")
    assert today == [(dt.date(2010, 1, 24), 55.5), (dt.date(2012, 1, 24), 55.5)]
    assert sorted(r.series or "" for r in chart if r.series != "Today") == ["", "ALPHA", "ALPHA", "ALPHA"]
    unusable = payloads.filter("request_id = 5")
    assert [r for r in reports.same_day_chart(history, unusable, A).collect() if r.series == "Today"] == []


def test_forecast_against_earlier_years_only(spark):
    daily = _daily(spark, [
        (A, dt.date(2020, 2, 29), 0, 100, 0),   # 50.00 F
        (A, dt.date(2016, 2, 29), 0, 200, 0),   # 68.00 F
        (A, dt.date(2016, 2, 28), 0, 300, 0),   # other calendar day
        (A, dt.date(2024, 2, 29), 0, 0, 0),     # same year as the fetch: not history
        (A, dt.date(2012, 2, 29), 0, 150, None),  # no low: not history
    ])
    # Made-up forecast responses.
    payloads = spark.createDataFrame(
        [
            (1, A, dt.datetime(2024, 2, 29, 6), '{"temperatureMax":[60]}'),
            (2, B, dt.datetime(2024, 2, 29, 6), '{"temperatureMax":[60]}'),
            (3, None, dt.datetime(2024, 2, 29, 6), '{"temperatureMax":[60]}'),
            (4, A, dt.datetime(2024, 2, 29, 6), '{"temperatureMax":[]}'),
        ],
        schemas.FORECAST_PAYLOADS,
    )
    out = {r.request_id: r for r in reports.forecast_vs_history(payloads, daily).collect()}
    assert set(out) == {1, 2}
    r = out[1]
    assert (r.forecast_f, r.years, str(r.hist_max_f), r.hist_mean_f, r.warmer_than) == (60.0, 2, "68.00", 59.0, 1)
    none = out[2]
    assert (none.years, none.hist_max_f, none.hist_mean_f, none.warmer_than) == (0, None, None, 0)


def test_yearly_totals_and_monthly_summary(spark):
    def row(sid, d, minute, tmax, tmin, prcp, snow):
        return (sid, d, minute, tmax, tmin, prcp, snow, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), d.year)

    d1, d2 = dt.date(2010, 1, 5), dt.date(2010, 1, 6)
    daily = spark.createDataFrame([
        row(A, d1, 420, 100, 0, 5, None),
        row(A, d1, 420, 100, 0, 5, None),      # repeated row counts again
        row(A, d1, 1080, None, None, 0, 10),
        row(A, d2, 420, 200, 100, None, 0),
        row(B, d1, None, None, None, None, None),
    ], schemas.DAILY)
    totals = {r.station_id: r for r in reports.precipitation_snow_totals(daily).collect()}
    a = totals[A]
    assert (a.prcp_total, a.snow_total, a.prcp_days, a.snow_days, a.reported_days) == (10, 10, 2, 1, 1)
    b = totals[B]
    assert (b.prcp_total, b.snow_total, b.prcp_days, b.snow_days, b.reported_days) == (None, None, 0, 0, 0)
    (m,) = reports.monthly_temperature_summary(daily).collect()
    assert (m.station_id, m.days, m.rows, str(m.max_tmax_f), str(m.min_tmin_f)) == (A, 2, 3, "68.00", "32.00")
    assert abs(m.mean_tmax_f - (50.0 + 50.0 + 68.0) / 3) < 1e-9
