"""The line parser against a plain-Python model of the parsing rules, on random dirty lines."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoflow.operators.validation import parse_observation_lines
from tests.golden import lines_df

SPACE = " \t\n\r\x0b\x0c"
pad = st.sampled_from(["", " ", "\t", " \t "])
pools = [
    ["USC00000101", "usc00000101", ""],
    ["20100124", "20100230", "2010012", "abcdefgh", "20241231", "201001245", ""],
    ["TMAX", "tmax", "PRCP", "SNWD"],
    ["12.5", "-12.5", "12.49", "100000", "99999.4", "99999.5", "abc", "", "1.", ".5", ".", "1.5e3", "-25e-1", "1e-9", "9.99995e4", "-0", "+3", "007", "-9999"],
    ["", "T", "XX"],
    ["", "I", "Q1"],
    ["", "0", "a"],
    ["0700", "2400", "2401", "0760", "", "123", "1200"],
    ["extra"],
]


@st.composite
def line(draw):
    count = draw(st.integers(min_value=1, max_value=9))
    fields = [draw(pad) + draw(st.sampled_from(pools[i])) + draw(pad) for i in range(count)]
    return ",".join(fields)


def model(text):
    raw = text.split(",")
    f = [x.strip(SPACE) for x in raw] + [None] * 8
    station, date_t, element, value_t, mflag, qflag, sflag, time_t = f[:8]
    mflag, qflag, sflag, time_t = [x if x else None for x in (mflag, qflag, sflag, time_t)]
    obs_date = None
    if date_t and re.fullmatch(r"[0-9]{8}", date_t):
        try:
            obs_date = dt.datetime.strptime(date_t, "%Y%m%d").date()
        except ValueError:
            obs_date = None
    value = None
    if value_t and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value_t):
        rounded = Decimal(value_t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        value = int(rounded) if abs(rounded) <= 99999 else None
    minute = None
    if time_t and re.fullmatch(r"[0-9]{4}", time_t):
        hh, mm = int(time_t[:2]), int(time_t[2:])
        minute = hh * 60 + mm if mm <= 59 and hh * 60 + mm <= 1440 else None
    if len(raw) < 8:
        problem = "fields"
    elif obs_date is None:
        problem = "date"
    elif value is None:
        problem = "value"
    elif time_t is not None and minute is None:
        problem = "time"
    elif any(x is not None and len(x) > 1 for x in (mflag, qflag, sflag)):
        problem = "flag"
    else:
        problem = None
    return (station, obs_date, element, value, mflag, qflag, sflag, minute, len(raw), problem)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line(), min_size=20, max_size=40))
def test_parser_matches_model(spark, lines):
    cols = ["station_id", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_minute", "field_count", "problem"]
    got = [tuple(r) for r in parse_observation_lines(lines_df(spark, lines)).orderBy("line_no").select(*cols).collect()]
    assert got == [model(x) for x in lines]
