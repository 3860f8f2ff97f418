import datetime as dt

from meteoflow.operators.validation import classify_lines, parse_observation_lines
from tests.golden import A, B, C, lines_df, listed_df, stations_df


def _parse(spark, lines):
    rows = parse_observation_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    return [r.asDict() for r in rows]


def test_fields_are_stripped_and_typed(spark):
    (r,) = _parse(spark, [" USW00000102 ,20100124,TMIN, -83 ,,I,W,"])
    assert r["station_id"] == "USW00000102"
    assert r["obs_date"] == dt.date(2010, 1, 24)
    assert r["value"] == -83
    assert (r["mflag"], r["qflag"], r["sflag"], r["obs_minute"]) == (None, "I", "W", None)
    assert r["field_count"] == 8 and r["problem"] is None


def test_tab_and_ninth_field(spark):
    (r,) = _parse(spark, ["\tUSC00000101\t,20100124,TMAX,100,,,0,0700,extra"])
    assert r["station_id"] == "USC00000101" and r["obs_minute"] == 420
    assert r["field_count"] == 9 and r["problem"] is None


def test_times_keep_24_00_and_reject_bad_ones(spark):
    rows = _parse(spark, [
        "X,20100124,TMAX,1,,,0,2400",
        "X,20100124,TMAX,1,,,0,2500",
        "X,20100124,TMAX,1,,,0,0760",
        "X,20100124,TMAX,1,,,0,2401",
        "X,20100124,TMAX,1,,,0,123",
    ])
    assert [r["obs_minute"] for r in rows] == [1440, None, None, None, None]
    assert [r["problem"] for r in rows] == [None, "time", "time", "time", "time"]


VALUES = {
    "12.5": 13, "-12.5": -13, "12.49": 12, "99999.4": 99999, "99999.5": None, "100000": None,
    "-9999": -9999, "+7": 7, "1.": 1, ".5": 1, "-.5": -1, ".4": 0, "1e2": 100, "-2.5e0": -3, "2.5E-1": 0,
    "5e-1": 1, "4.9999999999999999999999999999999999999999e-1": 0, "0.0000123e6": 12, "00000000000000012": 12,
    "1e400": None, "1e-400": 0, "0e99999999999999999999": 0, "1e99999999999999999999": None, "9e4": 90000, "1e5": None,
    "abc": None, "": None, ".": None, "+": None, "e5": None, "1e": None, "1e2.5": None, "1 2": None, "0x10": None,
}


def test_values_are_decimal_numbers_rounded_half_away_from_zero(spark):
    rows = _parse(spark, [f"X,20100124,TMAX,{text},,,0,0700" for text in VALUES])
    assert dict(zip(VALUES, [r["value"] for r in rows])) == VALUES
    assert [r["problem"] for r in rows] == ["value" if v is None else None for v in VALUES.values()]


def test_problem_order_and_field_counts(spark):
    rows = _parse(spark, ["", "a,b", "X,20100230,TMAX,1,,,0,0700", "X,2010012,TMAX,1,,,0,0700",
                          "X,20100124,TMAX,1,XX,,0,0700", "X,20100124,TMAX,1,,,0", "X,20100230,TMAX,abc,,,0,2500"])
    assert [r["field_count"] for r in rows] == [1, 2, 8, 8, 8, 7, 8]
    assert [r["problem"] for r in rows] == ["fields", "fields", "date", "date", "flag", "fields", "date"]


def test_classification_checks_kept_lines_only(spark):
    lines = [
        "USC00000101,20100124,TMAX,abc,,,0,0700",   # kept, bad value
        "USW00000104,20100124,TMAX,abc,,,0,0700",   # not listed: never checked
        "USC00000101,20100124,SNWD,abc,,,0,0700",   # element not collected
        "USC00000101,20100124,tmax,1,,,0,0700",     # lower case does not match
        "",                                          # under 3 fields fails any load
        "USC00000101,20100124,TMAX,1,,,0",           # kept with 7 fields
        "ZZZ00000999,20100124,TMAX,1,,,0,0700",     # listed but unknown station
        "USW00000102,20100124,PRCP,5,,,W,",         # fine
    ]
    listed = listed_df(spark, [A, B, C, "ZZZ00000999"])
    out = classify_lines(lines_df(spark, lines), listed, stations_df(spark)).orderBy("line_no").collect()
    assert [r.reason for r in out] == ["value", None, None, None, "fields", "fields", "station", None]
    assert [r.kept for r in out] == [True, False, False, False, False, True, True, True]
