"""Temperature reports: Fahrenheit conversion, state reports, same-day history,
chart series, records, monthly and yearly summaries, forecast comparisons.

Every report filters daily rows before joining them to the (small, size-checked,
broadcast) station table, so the daily side is never shuffled for the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.joins import broadcast_if_small
from meteoflow.functions.units import FAHRENHEIT, fahrenheit_columns, tenths_c_to_f
from meteoflow.sources.forecasts import forecast_temperature



def report_order() -> list:
    """Station, date, then time with NULL last (a plain ascending sort puts NULL first)."""
    return [F.col("station_id").asc(), F.col("obs_date").asc(), F.col("obs_minute").asc_nulls_last()]

REPORT_COLUMNS = ["station_id", "name", "state", "obs_date", "obs_minute", "tmax_f", "tmin_f", "tavg_f"]


def both_temperatures(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())


def fahrenheit_daily(daily: DataFrame) -> DataFrame:
    """Every daily row's high, low and midpoint in °F (decimal(7,2))."""
    return daily.select("station_id", "obs_date", "obs_minute", *fahrenheit_columns())


def _state_stations(stations: DataFrame, state: str) -> DataFrame:
    return broadcast_if_small(
        stations.filter(F.col("state") == F.lit(state)).select("station_id", "name", "state")
    )


def temperature_report(daily: DataFrame, stations: DataFrame, state: str, ordered: bool = True) -> DataFrame:
    """Days with both temperatures at one state's stations, in °F.

    Daily rows without a station row are left out; repeated daily rows each
    appear. Ordered by station, date and time (NULL time last).
    """
    days = both_temperatures(daily).select("station_id", "obs_date", "obs_minute", "tmax", "tmin")
    report = days.join(_state_stations(stations, state), "station_id").select(
        "station_id", "name", "state", "obs_date", "obs_minute", *fahrenheit_columns()
    )
    return report.orderBy(*report_order()) if ordered else report


def same_day_history(
    daily: DataFrame,
    stations: DataFrame,
    state: str,
    month: int,
    day: int,
    excluded: list[str] | tuple[str, ...] = (),
    ordered: bool = True,
) -> DataFrame:
    """:func:`temperature_report` limited to one calendar day of every year, minus excluded stations."""
    days = daily.filter((F.month("obs_date") == month) & (F.dayofmonth("obs_date") == day))
    if excluded:
        days = days.filter(~F.col("station_id").isin(list(excluded)))
    return temperature_report(days, stations, state, ordered=ordered)


def comparison_series(history: DataFrame, temperature: float | None, anchor: str) -> DataFrame:
    """Chart data: one series of highs per station plus a constant ``Today`` line.

    ``Today`` has one row per distinct date of the anchor station's history,
    and none when the anchor has no history or ``temperature`` is NULL.
    """
    highs = history.select(
        F.col("name").alias("series"), "station_id", "obs_date", F.col("tmax_f").cast("double").alias("temp_f")
    )
    if temperature is None:
        return highs
    today = (
        history.filter(F.col("station_id") == F.lit(anchor))
        .select("obs_date")
        .distinct()
        .select(
            F.lit("Today").alias("series"),
            F.lit(anchor).alias("station_id"),
            "obs_date",
            F.lit(float(temperature)).cast("double").alias("temp_f"),
        )
    )
    return highs.unionByName(today)


def latest_forecast_per_station(payloads: DataFrame) -> DataFrame:
    """Per station, the forecast high of its latest fetch with a usable value.

    Ties on ``fetched_at`` go to the highest ``request_id``. One row per station.
    """
    usable = payloads.select("station_id", "fetched_at", "request_id", forecast_temperature(F.col("payload")).alias("temp_f"))
    usable = usable.filter(F.col("station_id").isNotNull() & F.col("temp_f").isNotNull())
    return usable.groupBy("station_id").agg(
        F.max_by("temp_f", F.struct("fetched_at", "request_id")).alias("temp_f")
    )


def same_day_chart(history: DataFrame, payloads: DataFrame, anchor: str) -> DataFrame:
    """Chart data whose ``Today`` line is the anchor's latest forecast high.

    The forecast is joined on the anchor's station id (an equi-join with one
    row per station), so nothing is collected to the driver.
    """
    highs = history.select(
        F.col("name").alias("series"), "station_id", "obs_date", F.col("tmax_f").cast("double").alias("temp_f")
    )
    anchor_dates = history.filter(F.col("station_id") == F.lit(anchor)).select("station_id", "obs_date").distinct()
    forecast = latest_forecast_per_station(payloads.filter(F.col("station_id") == F.lit(anchor)))
    today = anchor_dates.join(forecast, "station_id").select(
        F.lit("Today").alias("series"), "station_id", "obs_date", F.col("temp_f").cast("double").alias("temp_f")
    )
    return highs.unionByName(today)


def _year_packed(value, year, earliest_wins_on_max: bool):
    """Pack (value, year) into one long so a plain max/min picks the record and its earliest year.

    Values lie within ±99999 and years within 1..9999, so the packed key keeps
    the aggregate a hash aggregate (a struct key would force a sort aggregate).
    """
    shifted = (value.cast("bigint") + F.lit(100000)) * F.lit(10000)
    return shifted + ((F.lit(9999) - year) if earliest_wins_on_max else year)


def calendar_day_records(daily: DataFrame) -> DataFrame:
    """Per station and calendar day, the record high and low and the earliest year of each.

    29 February is a calendar day of its own. NULL measures are ignored.
    """
    d = daily.select(
        "station_id",
        F.month("obs_date").alias("month"),
        F.dayofmonth("obs_date").alias("day"),
        F.year("obs_date").alias("year"),
        "tmax",
        "tmin",
    ).filter(F.col("tmax").isNotNull() | F.col("tmin").isNotNull())
    agg = d.groupBy("station_id", "month", "day").agg(
        F.max(_year_packed(F.col("tmax"), F.col("year"), True)).alias("_hi"),
        F.min(_year_packed(F.col("tmin"), F.col("year"), False)).alias("_lo"),
        F.count_distinct(F.when(F.col("tmax").isNotNull(), F.col("year"))).alias("years"),
    )
    hi_value = (F.floor(F.col("_hi") / 10000) - 100000).cast("int")
    lo_value = (F.floor(F.col("_lo") / 10000) - 100000).cast("int")
    return agg.select(
        "station_id",
        "month",
        "day",
        hi_value.alias("record_high"),
        (F.lit(9999) - F.pmod(F.col("_hi"), F.lit(10000))).cast("int").alias("record_high_year"),
        lo_value.alias("record_low"),
        F.pmod(F.col("_lo"), F.lit(10000)).cast("int").alias("record_low_year"),
        "years",
    )


def monthly_temperature_summary(daily: DataFrame) -> DataFrame:
    """Per station, year and month: days, rows, mean and extreme highs and lows in °F."""
    d = both_temperatures(daily).select(
        "station_id",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        "obs_date",
        tenths_c_to_f("tmax").alias("tmax_f"),
        tenths_c_to_f("tmin").alias("tmin_f"),
    )
    return d.groupBy("station_id", "year", "month").agg(
        F.count_distinct("obs_date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("tmax_f").cast("double")).alias("mean_tmax_f"),
        F.avg(F.col("tmin_f").cast("double")).alias("mean_tmin_f"),
        F.max("tmax_f").cast(FAHRENHEIT).alias("max_tmax_f"),
        F.min("tmin_f").cast(FAHRENHEIT).alias("min_tmin_f"),
    )


def station_warming_trends(daily: DataFrame) -> DataFrame:
    """Per station and calendar month, the least-squares trend of monthly mean highs over the years, in °F per decade.

    NULL with a single year. Years count alike; missing ones are left out.
    """
    slope = F.when(F.count(F.lit(1)) > 1, F.round(F.regr_slope("mean_tmax_f", "year") * 10, 6))
    return monthly_temperature_summary(daily).groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"), slope.alias("trend_f")
    )


def compare_days(
    requests: DataFrame,
    daily: DataFrame,
    stations: DataFrame,
    payloads: DataFrame,
    today: dt.date,
    state: str,
    anchor: str,
    excluded: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Chart data of :func:`same_day_chart` for many ``requests(request, month, day, temperature)`` in one pass.

    Without month and day, ``today`` is meant. A temperature takes the place of the
    anchor's forecast in the ``Today`` rows. The daily table is read once, whatever the number of
    requests; those for the same day share its rows.
    """
    now = (F.col("month").isNull() & F.col("day").isNull())
    asked = requests.select(
        "request", "temperature", F.when(now, today.month).otherwise(F.col("month")).alias("month"), F.when(now, today.day).otherwise(F.col("day")).alias("day")
    )
    of_day = [F.month("obs_date").alias("month"), F.dayofmonth("obs_date").alias("day")]
    rows = daily.where(~F.col("station_id").isin(list(excluded))).select("*", *of_day)
    rows = rows.join(broadcast_if_small(asked.select("month", "day").distinct()), ["month", "day"], "left_semi").drop("month", "day")
    history = temperature_report(rows, stations, state, ordered=False).select("*", *of_day).join(broadcast_if_small(asked), ["month", "day"])
    highs = history.select("request", F.col("name").alias("series"), "station_id", "obs_date", F.col("tmax_f").cast("double").alias("temp_f"))
    dates = history.where(F.col("station_id") == anchor).select("request", "temperature", "station_id", "obs_date").distinct()
    forecast = latest_forecast_per_station(payloads.where(F.col("station_id") == anchor))
    lines = dates.join(forecast, "station_id", "left").withColumn("temp_f", F.coalesce(F.col("temperature").cast("double"), "temp_f"))
    today_rows = lines.where("temp_f is not null").select("request", F.lit("Today").alias("series"), "station_id", "obs_date", "temp_f")
    return highs.unionByName(today_rows)


def precipitation_snow_totals(daily: DataFrame) -> DataFrame:
    """Per station and year: precipitation and snowfall totals, wet, snowy and reported days."""
    d = daily.select("station_id", F.year("obs_date").alias("year"), "obs_date", "prcp", "snow")
    return d.groupBy("station_id", "year").agg(
        F.sum(F.col("prcp").cast("bigint")).alias("prcp_total"),
        F.sum(F.col("snow").cast("bigint")).alias("snow_total"),
        F.count(F.when(F.col("prcp") > 0, True)).alias("prcp_days"),
        F.count(F.when(F.col("snow") > 0, True)).alias("snow_days"),
        F.count_distinct(F.when(F.col("prcp").isNotNull(), F.col("obs_date"))).alias("reported_days"),
    )


def forecast_vs_history(payloads: DataFrame, daily: DataFrame) -> DataFrame:
    """Each forecast high against the station's highs on the same calendar day in earlier years.

    Daily rows are first cut to the (station, month, day) keys that some
    forecast asks about, with a semi join against those keys (a size-checked
    broadcast), so only relevant history is shuffled for the final join.
    """
    f = payloads.select(
        "request_id",
        "station_id",
        forecast_temperature(F.col("payload")).alias("forecast_f"),
        F.to_date("fetched_at").alias("_fdate"),
    ).filter(F.col("station_id").isNotNull() & F.col("forecast_f").isNotNull())
    f = f.select(
        "*",
        F.month("_fdate").alias("_m"),
        F.dayofmonth("_fdate").alias("_d"),
        F.year("_fdate").alias("_y"),
    )
    h = both_temperatures(daily).select(
        F.col("station_id").alias("_sid"),
        F.month("obs_date").alias("_hm"),
        F.dayofmonth("obs_date").alias("_hd"),
        F.year("obs_date").alias("_hy"),
        tenths_c_to_f("tmax").alias("_tf"),
    )
    asked = f.select(F.col("station_id").alias("_sid"), F.col("_m").alias("_hm"), F.col("_d").alias("_hd")).distinct()
    h = h.join(broadcast_if_small(asked), ["_sid", "_hm", "_hd"], "left_semi")
    joined = f.join(
        h,
        (f["station_id"] == h["_sid"]) & (f["_m"] == h["_hm"]) & (f["_d"] == h["_hd"]) & (h["_hy"] < f["_y"]),
        "left",
    )
    return joined.groupBy("request_id", "station_id", "forecast_f").agg(
        F.count_distinct("_hy").alias("years"),
        F.max("_tf").cast(FAHRENHEIT).alias("hist_max_f"),
        F.avg(F.col("_tf").cast("double")).alias("hist_mean_f"),
        F.count(F.when(F.col("_tf").cast("double") < F.col("forecast_f"), True)).alias("warmer_than"),
    )


def station_year_detail(daily: DataFrame, station_id: str, year: int) -> DataFrame:
    """One station's rows with both temperatures in one year, in date order.

    The filter on the ``year`` partition column prunes the other years' files.
    """
    rows = both_temperatures(
        daily.filter((F.col("year") == year) & (F.col("station_id") == F.lit(station_id)))
    ).filter(F.year("obs_date") == year)
    return rows.orderBy(F.col("obs_date").asc(), F.col("obs_minute").asc_nulls_last())


