"""Forecast payloads: today's forecast high from a JSON response.

The payload must be one JSON object whose ``temperatureMax`` is an array; the
first entry counts only when it is a JSON number (integers become doubles,
quoted numbers, booleans and nulls give NULL). Parsed inside brackets, a payload
with anything after its object has a second element, which makes it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forecast_temperature(payload: Column) -> Column:
    """First entry of the payload's ``temperatureMax`` array as a double, or NULL."""
    parsed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    first = F.try_variant_get(parsed, "$[0].temperatureMax[0]", "variant")
    number = F.schema_of_variant(first).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone & number, F.try_variant_get(first, "$", "double"))


def forecast_high(payloads: DataFrame, override: float | None = None) -> DataFrame:
    """One row per payload: ``request_id, station_id, temp_f``.

    A supplied ``override`` takes precedence over every payload.
    """
    temp = F.lit(float(override)) if override is not None else forecast_temperature(F.col("payload"))
    return payloads.select("request_id", "station_id", temp.cast("double").alias("temp_f"))
