"""Typing of archive lines.

An archive line is ``station,yyyyMMdd,element,value,mflag,qflag,sflag,HHmm``.
Fields are split on commas and stripped of white space; later fields are
ignored and missing ones are NULL. Each typed field is NULL when its text is
not valid, and :func:`problem` names the first reason a load would reject the
line. Everything is a built-in expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.functions.text import comma_fields, field

# Reasons, in the order they are checked.
REASONS = ["fields", "date", "value", "time", "flag"]

_DATE_TEXT = r"^[0-9]{8}$"
_PLAIN_VALUE = r"^[+-]?[0-9]{1,9}$"
_VALUE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_TEXT = r"^[0-9]{4}$"
MAX_ABS_VALUE = 99999


def parse_date(text: Column) -> Column:
    """``yyyyMMdd`` written as exactly 8 digits and a real calendar date, else NULL."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


def parse_value(text: Column) -> Column:
    """A decimal number rounded half away from zero, within ±99999, else NULL.

    ``1.``, ``.5`` and ``-2.5e0`` are numbers too. Plain whole numbers, which nearly all
    values are, take the first branch. The long expression for the others stands in a lambda,
    as it would make the generated code for a line too large for the JVM to compile.
    """
    other = F.get(F.transform(F.array(text), _rounded), 0)
    number = F.when(text.rlike(_PLAIN_VALUE), text.try_cast("int")).when(text.rlike(_VALUE_TEXT), other)
    return F.when(F.abs(number) <= MAX_ABS_VALUE, number)


def _rounded(text: Column) -> Column:
    """The number in ``text`` rounded half away from zero; NULL from a million up.

    Works on the digits, as a cast would round long fractions and overflow on large
    exponents: the first significant ones up to the decimal point make the whole number,
    and the next one decides the rounding.
    """

    def part(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1)

    whole, fraction = part(r"^[+-]?([0-9]*)"), part(r"\.([0-9]*)")
    digits = F.concat(whole, fraction)
    significant = F.ltrim(digits, F.lit("0"))
    exponent_text = part(r"[eE]([+-]?[0-9]+)$")
    huge = F.when(exponent_text.startswith("-"), F.lit(-(10**12))).otherwise(F.lit(10**12))
    exponent = F.when(exponent_text == "", F.lit(0)).otherwise(F.coalesce(exponent_text.try_cast("bigint"), huge))
    exponent = F.greatest(F.least(exponent, F.lit(10**12)), F.lit(-(10**12)))
    point = F.length(whole) + exponent - (F.length(digits) - F.length(significant))
    taken = F.greatest(F.least(point, F.lit(6)), F.lit(0)).cast("int")
    kept = F.rpad(F.substring(significant, F.lit(1), taken), taken, "0")
    up = (point >= 0) & (F.substring(significant, taken + 1, F.lit(1)) >= "5")
    size = F.coalesce(kept.try_cast("int"), F.lit(0)) + up.cast("int")
    signed = F.when(text.startswith("-"), -size).otherwise(size)
    return F.when(significant == "", F.lit(0)).when(point <= 6, signed)


def parse_minute(text: Column) -> Column:
    """Minutes after midnight from ``HHmm`` (minutes at most 59, total at most 1440)."""
    hh = F.substring(text, 1, 2).try_cast("int")
    mm = F.substring(text, 3, 2).try_cast("int")
    total = hh * 60 + mm
    return F.when(text.rlike(_TIME_TEXT) & (mm <= 59) & (total <= 1440), total)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def parsed_fields(line: str = "line") -> list[Column]:
    """Columns of a parsed line: the typed fields, ``field_count`` and ``problem``.

    Intermediate text columns are prefixed with ``_``; :func:`typed_line`
    drops them.
    """
    fields = comma_fields(line)
    return [
        F.size(fields).alias("field_count"),
        field(fields, 1).alias("station_id"),
        field(fields, 2).alias("_date_text"),
        field(fields, 3).alias("element"),
        field(fields, 4).alias("_value_text"),
        empty_to_null(field(fields, 5)).alias("mflag"),
        empty_to_null(field(fields, 6)).alias("qflag"),
        empty_to_null(field(fields, 7)).alias("sflag"),
        empty_to_null(field(fields, 8)).alias("_time_text"),
    ]


def problem() -> Column:
    """The first failing check of a split line, or NULL for a valid line."""
    flag_too_long = (
        (F.length("mflag") > 1) | (F.length("qflag") > 1) | (F.length("sflag") > 1)
    )
    return (
        F.when(F.col("field_count") < 8, F.lit("fields"))
        .when(F.col("obs_date").isNull(), F.lit("date"))
        .when(F.col("value").isNull(), F.lit("value"))
        .when(F.col("_time_text").isNotNull() & F.col("obs_minute").isNull(), F.lit("time"))
        .when(F.coalesce(flag_too_long, F.lit(False)), F.lit("flag"))
    )


def typed_line(df, line: str = "line"):
    """Add the parsed fields of ``line`` to ``df``.

    Adds ``station_id, obs_date, element, value, mflag, qflag, sflag,
    obs_minute, field_count, problem``.
    """
    split = df.select("*", *parsed_fields(line))
    typed = split.select(
        "*",
        parse_date(F.col("_date_text")).alias("obs_date"),
        parse_value(F.coalesce(F.col("_value_text"), F.lit(""))).alias("value"),
        parse_minute(F.col("_time_text")).alias("obs_minute"),
    )
    out = typed.withColumn("problem", problem())
    return out.drop("_date_text", "_value_text", "_time_text")
