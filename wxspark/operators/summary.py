"""Cleaning, enrichment and per-city summaries of the observation history.

The daily summary is the package's headline table: for each city name and UTC
day, the unweighted means of nine measures over the day's *complete* rows.  A
row is complete when none of the 18 analysis columns is NULL or NaN ('' is a
value, infinities are values, ``wind_gust`` and ``rain_1h`` do not matter).

Everything here is a single pruned scan, a filter whose ``IS NOT NULL`` parts
reach the Parquet reader, and a hash aggregate that combines partially before
its one shuffle on the group key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxspark.functions.time import (
    epoch_to_timestamp,
    hour_start,
    month_start,
    utc_day,
    week_start,
)
from wxspark.functions.units import kelvin_to_celsius, ms_to_kmh
from wxspark.schemas import ANALYSIS_COLUMNS, SUMMARY_MEASURES

#: Groups compare names exactly; case, blanks and '' all distinguish cities.
CITY = "city_name"


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def is_complete(df: DataFrame) -> Column:
    """True when none of the 18 analysis columns is NULL or NaN."""
    return reduce(lambda a, b: a & b, [_present(df, c) for c in ANALYSIS_COLUMNS])


def complete_rows(history: DataFrame) -> DataFrame:
    """Rows the summaries trust: no NULL or NaN in any analysis column."""
    return history.filter(is_complete(history))


def with_measures(df: DataFrame) -> DataFrame:
    """Add the converted measures the summaries average, and the UTC ``day``."""
    return df.withColumns({
        "temp_celsius": kelvin_to_celsius("temp"),
        "feels_like_celsius": kelvin_to_celsius("feels_like"),
        "temp_min_celsius": kelvin_to_celsius("temp_min"),
        "temp_max_celsius": kelvin_to_celsius("temp_max"),
        "wind_speed_kmph": ms_to_kmh("wind_speed"),
        "day": utc_day("dt"),
    })


def enrich(history: DataFrame) -> DataFrame:
    """Every stored row with unit-converted and calendar columns, no filtering.

    Keeps the 18 analysis columns and adds Celsius temperatures, km/h wind,
    zone-less ``timestamp``/``sunrise_time``/``sunset_time``, the UTC ``day``,
    ``hour`` (0-23) and ``day_of_week`` ('Monday' to 'Sunday').
    """
    ts = epoch_to_timestamp("dt")
    return history.select(
        *ANALYSIS_COLUMNS,
        kelvin_to_celsius("temp").alias("temp_celsius"),
        kelvin_to_celsius("feels_like").alias("feels_like_celsius"),
        kelvin_to_celsius("temp_min").alias("temp_min_celsius"),
        kelvin_to_celsius("temp_max").alias("temp_max_celsius"),
        ms_to_kmh("wind_speed").alias("wind_speed_kmph"),
        ts.alias("timestamp"),
        epoch_to_timestamp("sunrise").alias("sunrise_time"),
        epoch_to_timestamp("sunset").alias("sunset_time"),
        utc_day("dt").alias("day"),
        F.hour(ts).alias("hour"),
        F.date_format(ts, "EEEE").alias("day_of_week"),
    )


def mean_measures() -> list[Column]:
    """The nine unweighted means of the daily summary, with their output names."""
    return [F.avg(src).alias(name) for name, src in SUMMARY_MEASURES]


def _summary_input(history: DataFrame) -> DataFrame:
    return with_measures(complete_rows(history))


def daily_summary(history: DataFrame) -> DataFrame:
    """Each city's mean conditions per UTC day over complete rows.

    One row per ``(city_name, day)`` with complete rows; names compare exactly
    and places sharing a name merge.  Columns: ``city_name, day`` and the nine
    ``avg_*`` means.
    """
    return _summary_input(history).groupBy(CITY, "day").agg(*mean_measures())


def location_daily_summary(history: DataFrame, locations: DataFrame, parsed: DataFrame) -> DataFrame:
    """The nine daily means per configured location, under its own name, with ``n_obs``.

    A location's places are the coordinates that the service gave in its responses.  Each is
    listed once per location, so an observation counts once however many responses name it.
    """
    place = ["latitude", "longitude"]
    places = parsed.select("site_id", *place).distinct().join(locations.select("site_id", "city"), "site_id")
    means = _summary_input(history).join(places, place).groupBy("site_id", "day", "city")
    return means.agg(*mean_measures(), F.count(F.lit(1)).alias("n_obs"))


def hourly_city_means(history: DataFrame) -> DataFrame:
    """The nine means per city and UTC hour (``hour_start``), with ``n_obs``."""
    return (
        _summary_input(history)
        .withColumn("hour_start", hour_start("dt"))
        .groupBy(CITY, "hour_start")
        .agg(*mean_measures(), F.count(F.lit(1)).alias("n_obs"))
    )


def weekly_city_means(history: DataFrame) -> DataFrame:
    """The nine means per city and ISO week (``week_start`` is the Monday)."""
    return (
        _summary_input(history)
        .withColumn("week_start", week_start("day"))
        .groupBy(CITY, "week_start")
        .agg(
            *mean_measures(),
            F.count(F.lit(1)).alias("n_obs"),
            F.count_distinct("day").alias("n_days"),
        )
    )


def local_day_means(history: DataFrame) -> DataFrame:
    """The nine means per city and the place's own calendar day (``dt + timezone``)."""
    return (
        _summary_input(history)
        .withColumn("local_day", utc_day(F.col("dt") + F.col("timezone")))
        .groupBy(CITY, "local_day")
        .agg(*mean_measures())
    )


def daily_place_means(history: DataFrame) -> DataFrame:
    """The nine means per place (coordinates) and UTC day, so places sharing a
    name stay apart; ``city_name`` is that of the group's earliest row."""
    return (
        _summary_input(history)
        .groupBy("latitude", "longitude", "day")
        .agg(
            F.min_by(CITY, "dt").alias(CITY),
            *mean_measures(),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def monthly_city_stats(history: DataFrame) -> DataFrame:
    """Monthly climate figures per city: mean, lowest and highest temperature,
    mean humidity and wind, row and day counts."""
    return (
        _summary_input(history)
        .withColumn("month", month_start("day"))
        .groupBy(CITY, "month")
        .agg(
            F.avg("temp_celsius").alias("avg_temp_celsius"),
            F.min("temp_min_celsius").alias("min_temp_celsius"),
            F.max("temp_max_celsius").alias("max_temp_celsius"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("wind_speed_kmph").alias("avg_wind_speed_kmph"),
            F.count(F.lit(1)).alias("n_obs"),
            F.count_distinct("day").alias("n_days"),
        )
    )


def daily_extremes(history: DataFrame) -> DataFrame:
    """True daily lowest and highest temperature and strongest wind and gust."""
    gust = F.when(~F.isnan("wind_gust"), ms_to_kmh("wind_gust"))
    return (
        _summary_input(history)
        .groupBy(CITY, "day")
        .agg(
            F.min("temp_min_celsius").alias("min_temp_celsius"),
            F.max("temp_max_celsius").alias("max_temp_celsius"),
            F.max("wind_speed_kmph").alias("max_wind_speed_kmph"),
            F.max(gust).alias("max_wind_gust_kmph"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def country_daily_means(history: DataFrame) -> DataFrame:
    """Mean temperature and humidity per country code and UTC day."""
    return (
        _summary_input(history)
        .groupBy("country", "day")
        .agg(
            F.avg("temp_celsius").alias("avg_temp_celsius"),
            F.avg("humidity").alias("avg_humidity"),
            F.count_distinct("latitude", "longitude").alias("n_places"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def grid_cell_daily_means(history: DataFrame) -> DataFrame:
    """Mean temperature per one-degree grid cell and UTC day, whatever the names."""
    return (
        _summary_input(history)
        .withColumns({
            "cell_lat": F.floor("latitude").cast("int"),
            "cell_lon": F.floor("longitude").cast("int"),
        })
        .groupBy("cell_lat", "cell_lon", "day")
        .agg(
            F.avg("temp_celsius").alias("avg_temp_celsius"),
            F.count_distinct("latitude", "longitude").alias("n_places"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def rainy_observation_share(history: DataFrame) -> DataFrame:
    """Share of complete rows with rain in the last hour, per city and UTC day."""
    rows = _summary_input(history).filter(F.col("rain_1h").isNotNull() & ~F.isnan("rain_1h"))
    return (
        rows.groupBy(CITY, "day")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count(F.when(F.col("rain_1h") > 0, True)).alias("n_rainy"),
        )
        .withColumn("rainy_share", F.col("n_rainy") / F.col("n_obs"))
    )


def daylight_hours(history: DataFrame) -> DataFrame:
    """Mean daylight length (sunset - sunrise, in hours) per city and UTC day."""
    return (
        _summary_input(history)
        .groupBy(CITY, "day")
        .agg(
            F.avg((F.col("sunset") - F.col("sunrise")) / F.lit(3600.0)).alias("avg_daylight_hours"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def city_day_coverage(history: DataFrame) -> DataFrame:
    """Completeness per city and UTC day over all rows: stored and complete row
    counts, distinct UTC hours among complete rows, distinct places."""
    complete = is_complete(history)
    return (
        history.select(
            CITY,
            "latitude",
            "longitude",
            utc_day("dt").alias("day"),
            complete.alias("_complete"),
            F.when(complete, F.floor(F.pmod("dt", F.lit(86400)) / 3600)).alias("_hour"),
        )
        .groupBy(CITY, "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_complete"), True)).alias("n_complete"),
            F.count_distinct("_hour").alias("n_hours"),
            F.count_distinct("latitude", "longitude").alias("n_places"),
        )
    )


def latest_conditions(history: DataFrame) -> DataFrame:
    """The most recent stored row of every place, whatever its NULLs.

    The latest ``dt`` per place is a hash aggregate; since ``(place, dt)`` is
    the key, joining it back picks exactly one row.  The per-place result is
    small, so AQE broadcasts it instead of shuffling the history.
    """
    last = history.groupBy("latitude", "longitude").agg(F.max("dt").alias("dt"))
    rows = history.select("latitude", "longitude", "city_name", "dt", "temp", "humidity", "wind_speed")
    return rows.join(last, ["latitude", "longitude", "dt"], "left_semi").select(
        "latitude",
        "longitude",
        "city_name",
        "dt",
        epoch_to_timestamp("dt").alias("observed_at"),
        kelvin_to_celsius("temp").alias("temp_celsius"),
        "humidity",
        ms_to_kmh("wind_speed").alias("wind_speed_kmph"),
    )


def shared_city_names(history: DataFrame) -> DataFrame:
    """Names under which several distinct places are stored."""
    return (
        history.filter(F.col(CITY).isNotNull())
        .groupBy(CITY)
        .agg(
            F.count_distinct("latitude", "longitude").alias("n_places"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("country").alias("n_countries"),
        )
        .filter(F.col("n_places") > 1)
    )
