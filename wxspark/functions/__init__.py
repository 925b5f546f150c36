"""``Column`` helpers shared by every job.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from wxspark.functions.geo import haversine_km
from wxspark.functions.text import collapse_spaces, redact_appid, shortest_decimal
from wxspark.functions.time import (
    epoch_to_timestamp,
    hour_start,
    month_start,
    utc_day,
    week_start,
)
from wxspark.functions.units import (
    KELVIN_OFFSET,
    kelvin_to_celsius,
    ms_to_kmh,
    to_kelvin,
    to_metres_per_second,
)

__all__ = [
    "KELVIN_OFFSET", "collapse_spaces", "epoch_to_timestamp", "haversine_km",
    "hour_start", "kelvin_to_celsius", "month_start", "ms_to_kmh", "redact_appid",
    "shortest_decimal", "to_kelvin", "to_metres_per_second", "utc_day", "week_start",
]
