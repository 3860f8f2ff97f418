"""Wall-clock literals for the stamp columns (``timestamp_ntz``).

A Python ``datetime`` literal becomes a session-time-zone timestamp in Spark;
going through its ISO text instead keeps the wall-clock value exact whatever
the session or process time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime | Column) -> Column:
    """``value`` as a ``timestamp_ntz`` column (a column is cast, a datetime is taken as wall-clock time)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
