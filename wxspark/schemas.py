"""Table schemas and the column lists that jobs agree on."""

from __future__ import annotations

from pyspark.sql import types as T

#: Key of the stored observation history: one row per place and observation time.
HISTORY_KEY = ["latitude", "longitude", "dt"]

#: The 20 stored columns of the observation history, in table order.
HISTORY_COLUMNS = [
    "latitude", "longitude", "city_name", "dt", "temp", "feels_like", "temp_min",
    "temp_max", "pressure", "humidity", "visibility", "wind_speed", "wind_deg",
    "wind_gust", "rain_1h", "clouds_all", "country", "sunrise", "sunset", "timezone",
]

#: Stored columns a merge overwrites from the latest response (city_name is kept).
UPDATED_COLUMNS = [
    "temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity", "visibility",
    "wind_speed", "wind_deg", "wind_gust", "rain_1h", "clouds_all", "country",
    "sunrise", "sunset", "timezone",
]

#: The 18 columns the summary reads; a NULL or NaN in any of them drops the row.
ANALYSIS_COLUMNS = [
    "longitude", "latitude", "temp", "feels_like", "temp_min", "temp_max", "pressure",
    "humidity", "visibility", "wind_speed", "wind_deg", "clouds_all", "dt", "country",
    "sunrise", "sunset", "timezone", "city_name",
]

TEMPERATURE_COLUMNS = ["temp", "feels_like", "temp_min", "temp_max"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("dt", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in [
        "temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity",
        "visibility", "wind_speed", "wind_deg", "wind_gust", "rain_1h", "clouds_all"]],
    T.StructField("country", T.StringType()),
    T.StructField("sunrise", T.LongType()),
    T.StructField("sunset", T.LongType()),
    T.StructField("timezone", T.IntegerType()),
])

RAW_RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

LOCATION_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

POLL_RUN_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("scheduled_for", T.TimestampNTZType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("units", T.StringType()),
    T.StructField("run_trigger", T.StringType()),
])

APPLIED_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("applied_at", T.TimestampNTZType()),
])

POLL_SCHEDULE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("due_at", T.TimestampNTZType()),
])

HISTORY_WRITE_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("dt", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
])

#: Names of the nine daily means and the column each averages (after conversion).
SUMMARY_MEASURES = [
    ("avg_temp_celsius", "temp_celsius"),
    ("avg_feels_like_celsius", "feels_like_celsius"),
    ("avg_temp_min_celsius", "temp_min_celsius"),
    ("avg_temp_max_celsius", "temp_max_celsius"),
    ("avg_pressure", "pressure"),
    ("avg_humidity", "humidity"),
    ("avg_wind_speed_kmph", "wind_speed_kmph"),
    ("avg_cloud_coverage", "clouds_all"),
    ("avg_visibility", "visibility"),
]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("city_name", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(name, T.DoubleType()) for name, _ in SUMMARY_MEASURES]
)

TABLE_SCHEMAS = {
    "raw_responses": RAW_RESPONSE_SCHEMA,
    "weather_data": HISTORY_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "poll_runs": POLL_RUN_SCHEMA,
    "applied_polls": APPLIED_POLL_SCHEMA,
    "poll_schedule": POLL_SCHEDULE_SCHEMA,
    "history_writes": HISTORY_WRITE_SCHEMA,
}
