"""Unit conversions for temperatures stored in tenths of a degree Celsius.

``t / 10 * 9 / 5 + 32`` reduces to ``t * 0.18 + 32`` and the midpoint of
high and low to ``(tmax + tmin) * 0.09 + 32``. Both are computed in decimal
arithmetic, so the results are exact at two decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FAHRENHEIT = "decimal(7,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths_c_to_f(t: Column | str) -> Column:
    """Tenths of °C to °F as decimal(7,2); NULL stays NULL."""
    return (_col(t) * F.lit(Decimal("0.18")) + F.lit(32)).cast(FAHRENHEIT)


def midpoint_f(tmax: Column | str, tmin: Column | str) -> Column:
    """Midpoint of high and low in °F as decimal(7,2); NULL when either is NULL."""
    total = _col(tmax).cast("bigint") + _col(tmin).cast("bigint")
    return (total * F.lit(Decimal("0.09")) + F.lit(32)).cast(FAHRENHEIT)


def fahrenheit_columns(tmax: str = "tmax", tmin: str = "tmin") -> list[Column]:
    """``tmax_f``, ``tmin_f`` and ``tavg_f`` columns."""
    return [
        tenths_c_to_f(tmax).alias("tmax_f"),
        tenths_c_to_f(tmin).alias("tmin_f"),
        midpoint_f(tmax, tmin).alias("tavg_f"),
    ]
