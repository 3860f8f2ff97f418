"""Explicit schemas of every table the library reads or writes.

Timestamps carry no time zone (``timestamp_ntz``); the daily table is stored
partitioned by ``year``. Reading with these schemas never infers types and
works on empty partitioned folders.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Archive lines as read from the yearly gzip files.
OBS_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S), ("landed_at", _TS))

#: Typed readings waiting for the next merge (one row per reading).
STAGED = _struct(
    ("ingest_seq", _L),
    ("station_id", _S),
    ("obs_date", _D),
    ("element", _S),
    ("value", _I),
    ("mflag", _S),
    ("qflag", _S),
    ("sflag", _S),
    ("obs_minute", _I),
    ("created_at", _TS),
)
STAGED_COLUMNS = [f.name for f in STAGED.fields]

#: Staging rows loaded from archives keep the archive line they came from.
STAGED_WITH_SOURCE = T.StructType(STAGED.fields + [T.StructField("file_name", _S), T.StructField("line_no", _L)])

#: The daily key: NULL obs_minute is a time of its own and matches NULL.
DAILY_KEY = ["station_id", "obs_date", "obs_minute"]

#: The four measures the loader collects, with their daily column names.
MEASURES = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp", "SNOW": "snow"}
COLLECTED_ELEMENTS = list(MEASURES)

#: The wide daily table, stored by year.
DAILY = _struct(
    ("station_id", _S),
    ("obs_date", _D),
    ("obs_minute", _I),
    ("tmax", _I),
    ("tmin", _I),
    ("prcp", _I),
    ("snow", _I),
    ("created_at", _TS),
    ("modified_at", _TS),
    ("year", _I),
)
DAILY_COLUMNS = [f.name for f in DAILY.fields]

#: The daily table of a streaming merge also keeps, per measure, the arrival
#: number of the reading that set it, so that late micro-batches never undo a
#: newer reading.
DAILY_VERSIONED = T.StructType(
    DAILY.fields[:-1] + [T.StructField(f"{m}_seq", _L) for m in MEASURES.values()] + DAILY.fields[-1:]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", _S),
        T.StructField("latitude", T.DecimalType(7, 4)),
        T.StructField("longitude", T.DecimalType(7, 4)),
        T.StructField("elevation", T.DecimalType(5, 1)),
        T.StructField("state", _S),
        T.StructField("name", _S),
        T.StructField("gsn_flag", _S),
        T.StructField("hcn_crn_flag", _S),
        T.StructField("wmo_id", _S),
        T.StructField("enabled", T.BooleanType()),
    ]
)
STATION_COLUMNS = [f.name for f in STATIONS.fields]

STATION_COHORTS = _struct(("cohort", _S), ("station_id", _S), ("listed_on", _D))

CODE_LISTS = _struct(("kind", _S), ("id", _I), ("code", _S), ("description", _S))

INDEX_PAGES = _struct(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S))

FORECAST_PAYLOADS = _struct(("request_id", _L), ("station_id", _S), ("fetched_at", _TS), ("payload", _S))

#: Table name -> schema, for the readers in :mod:`meteoflow.sources.tables`.
TABLES = {
    "obs_lines": OBS_LINES,
    "staged_readings": STAGED,
    "daily_obs": DAILY,
    "station_meta": STATIONS,
    "station_cohorts": STATION_COHORTS,
    "code_lists": CODE_LISTS,
    "index_pages": INDEX_PAGES,
    "forecast_payloads": FORECAST_PAYLOADS,
}
