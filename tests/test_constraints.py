import collections
import datetime as dt
from decimal import Decimal

from meteoflow import schemas
from meteoflow.operators.validation import staged_row_violations, station_row_violations

T = dt.datetime(2025, 1, 1)
D = dt.date(2024, 12, 31)


def test_staged_rules_one_row_per_broken_rule(spark):
    # Made-up staged readings, each breaking the rules named in its comment.
    rows = [
        (1, "USC00000101", D, "TMAX", 5, None, None, None, 420, T),          # fine
        (2, "USC000001012", D, "TMAXX", 100000, "XX", None, None, 1441, T),  # station, element, value, flag, minute
        (3, None, D, "TMAX", None, None, None, None, None, T),               # null key only (NULL passes the rest)
        (4, "USC00000101", D, "TMAX", -99999, "", " ", "a", 0, T),            # fine: edges and one-character flags
        (5, "USC00000101", D, "TMAX", 1, None, None, None, -1, T),           # minute
        (5, "USC00000101", D, "TMIN", 1, None, None, None, 0, T),            # repeated arrival number (with the row above)
        (6, "ÜSC00000101", D, "TMAX", 1, None, None, None, 0, T),            # 11 characters, more bytes: fine
    ]
    df = spark.createDataFrame(rows, schemas.STAGED)
    got = collections.Counter((r.ingest_seq, r.reason) for r in staged_row_violations(df).collect())
    assert got == collections.Counter([
        (2, "station_length"), (2, "element_length"), (2, "value_range"), (2, "flag_length"), (2, "minute_range"),
        (3, "null_key"), (5, "minute_range"), (5, "repeated_seq"), (5, "repeated_seq"),
    ])


def test_station_rules(spark):
    def station(sid, state=None, name=None, lat=None, lon=None, gsn=None, wmo=None, elev=None):
        return (sid, lat, lon, elev, state, name, gsn, None, wmo, False)

    # Made-up station rows, each breaking the rules named in its comment.
    rows = [
        station("USC00000101", "CO", "ALPHA", Decimal("39.5"), Decimal("-104.9")),   # fine
        station("USC000001012", "COL"),                                               # id, state
        station("USC00000103", name="X" * 30 + " "),                                  # name with a trailing space: 31
        station("USC00000104", name="É" * 30, elev=Decimal("-999.9")),               # 30 characters: fine
        station("USC00000105", lat=Decimal("90.0001"), lon=Decimal("-180.0001")),     # latitude, longitude
        station("USC00000106", gsn="GSNX", wmo="123456"),                              # flag, wmo
        station("USC00000107"),
        station("USC00000107"),                                                        # repeated id (two rows)
    ]
    df = spark.createDataFrame(rows, schemas.STATIONS)
    got = collections.Counter((r.station_id, r.reason) for r in station_row_violations(df).collect())
    assert got == collections.Counter([
        ("USC000001012", "id_length"), ("USC000001012", "state_length"), ("USC00000103", "name_length"),
        ("USC00000105", "latitude_range"), ("USC00000105", "longitude_range"),
        ("USC00000106", "flag_length"), ("USC00000106", "wmo_length"),
        ("USC00000107", "repeated_id"), ("USC00000107", "repeated_id"),
    ])
