"""Small invented inputs shared by the tests (station ids, archive lines and readings are made up)."""

import datetime as dt

from meteoflow import schemas

A, B, C, D = "USC00000101", "USW00000102", "USW00000103", "USW00000104"

# Made-up station table: other columns NULL, enabled false.
STATIONS = [
    (A, "CO", "ALPHA"),
    (B, "CO", "BRAVO"),
    (C, "CO", None),
    (D, "NY", "DELTA"),
    ("US100000105", "TX", "ECHO"),
    ("CA000000106", None, "FOXTROT"),
    ("MX000000107", "", "GOLF"),
]

# Made-up archive 2010.csv.gz, loaded for stations A, B and C.
BATCH1_LINES = [
    "USC00000101,20100124,TMAX,100,,,0,0700",
    "USC00000101,20100124,TMIN,-50,,,0,0700",
    "USC00000101,20100124,PRCP,0,T,,0,0700",
    "USC00000101,20100124,SNOW,0,,,0,0700",
    "USC00000101,20100124,TMAX,101,,,0,0700",
    "USC00000101,20100124,SNWD,25,,,0,0700",
    "USW00000102,20100124,TMAX,56,,,W,",
    " USW00000102 ,20100124,TMIN, -83 ,,I,W,",
    "USW00000103,20100124,TMAX,0,,,0,2400",
    "USW00000103,20100124,TMIN,-100,,,0,2400",
    "USC00000101,20100125,TMAX,20,,,0,1800",
    "USC00000101,20100125,TMIN,-20,,,0,0700",
    "USW00000102,20100125,PRCP,13,,,W,",
    "USW00000104,20100124,TMAX,90,,,W,",
]

# Made-up second batch of typed readings: (station, date, minute, element, value).
BATCH2 = [
    (B, dt.date(2010, 1, 24), None, "TMAX", 60),
    (A, dt.date(2010, 1, 24), 420, "PRCP", None),
    (A, dt.date(2012, 1, 24), 420, "TMAX", 150),
    (A, dt.date(2012, 1, 24), 420, "TMIN", 10),
    (B, dt.date(2010, 1, 26), None, "SNWD", 30),
    (C, dt.date(2010, 1, 24), 1440, "SNWD", 5),
]

T1 = dt.datetime(2020, 1, 1, 12, 0)
T2 = dt.datetime(2021, 6, 1, 8, 30)


def stations_df(spark):
    rows = [(sid, None, None, None, st, name, None, None, None, False) for sid, st, name in STATIONS]
    return spark.createDataFrame(rows, schemas.STATIONS)


def lines_df(spark, lines, file_name="2010.csv.gz", landed=dt.datetime(2011, 1, 3)):
    rows = [(file_name, i + 1, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.OBS_LINES)


def listed_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "station_id string")


def batch2_df(spark, first_seq=1000):
    rows = [
        (first_seq + i, sid, d, el, v, None, None, None, minute, T2)
        for i, (sid, d, minute, el, v) in enumerate(BATCH2)
    ]
    return spark.createDataFrame(rows, schemas.STAGED)
