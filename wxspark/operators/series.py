"""Time-series operators over the daily summary and the per-place history.

Windows over the daily summary partition by city; the summary holds one row per
city and day, so no partition outgrows the number of days.  Windows over raw
per-place rows would put a busy place in one task, so those operators split each
place's rows into UTC-day chunks and stitch chunk boundaries with a second,
much smaller window over per-chunk summaries (or over a few context rows copied
from the previous chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions.time import epoch_to_timestamp
from wxspark.functions.units import kelvin_to_celsius
from wxspark.operators.summary import complete_rows

PLACE = ["latitude", "longitude"]
_DAY = 86400


def rolling_mean_7d(summary: DataFrame) -> DataFrame:
    """Seven-day moving average of each city's daily mean temperature.

    The frame is the calendar range ``[day - 6, day]``; missing days are absent,
    not zero, and ``n_days`` counts the summary rows in it.
    """
    w = (
        Window.partitionBy("city_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return summary.select(
        "city_name",
        "day",
        "avg_temp_celsius",
        F.avg("avg_temp_celsius").over(w).alias("avg_temp_celsius_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def day_over_day_change(summary: DataFrame) -> DataFrame:
    """Change of daily mean temperature and pressure from the previous calendar day.

    A self-join on ``(city_name, day - 1)``: a missing previous day gives no row.
    """
    prev = summary.select(
        "city_name",
        F.date_add("day", 1).alias("day"),
        F.col("avg_temp_celsius").alias("_prev_temp"),
        F.col("avg_pressure").alias("_prev_pressure"),
    )
    return summary.join(prev, ["city_name", "day"]).select(
        "city_name",
        "day",
        (F.col("avg_temp_celsius") - F.col("_prev_temp")).alias("delta_temp_celsius"),
        (F.col("avg_pressure") - F.col("_prev_pressure")).alias("delta_pressure"),
    )


def heat_wave_runs(summary: DataFrame, threshold_celsius: float = 30.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive hot days per city (gaps-and-islands).

    A hot day has ``avg_temp_max_celsius >= threshold_celsius``; consecutive hot
    days share ``day - row_number``, which identifies the run.
    """
    hot = summary.filter(F.col("avg_temp_max_celsius") >= F.lit(threshold_celsius))
    w = Window.partitionBy("city_name").orderBy("day")
    islands = hot.withColumn("_run", F.date_sub("day", F.row_number().over(w)))
    return (
        islands.groupBy("city_name", "_run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.max("avg_temp_max_celsius").alias("peak_celsius"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("_run")
    )


def top_hottest_cities_per_day(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` warmest cities of each day by ``avg_temp_celsius`` (ties by name)."""
    w = Window.partitionBy("day").orderBy(F.desc("avg_temp_celsius"), F.asc("city_name"))
    return (
        summary.select("day", "city_name", "avg_temp_celsius", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "city_name", "avg_temp_celsius")
    )


def temperature_trend(summary: DataFrame) -> DataFrame:
    """Least-squares slope of daily mean temperature over days since 1970-01-01.

    Uses the numerically stable population covariance and variance aggregates;
    ``intercept_at_first_day`` is the fitted value at the city's first day.
    """
    x = F.unix_date("day").cast("double")
    fitted = summary.groupBy("city_name").agg(
        F.covar_pop(x, F.col("avg_temp_celsius")).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"),
        F.avg("avg_temp_celsius").alias("_my"),
        F.min(x).alias("_x0"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_distinct("day").alias("_distinct_days"),
    )
    slope = F.col("_cov") / F.col("_var")
    return fitted.filter(F.col("_distinct_days") >= 2).select(
        "city_name",
        slope.alias("slope_per_day"),
        (F.col("_my") + slope * (F.col("_x0") - F.col("_mx"))).alias("intercept_at_first_day"),
        "n_days",
    )


def observation_gaps(history: DataFrame, max_gap_seconds: int = 10800) -> DataFrame:
    """Stretches longer than ``max_gap_seconds`` in which a place reported nothing.

    Consecutive ``dt`` pairs within a UTC day come from a window per
    ``(place, day)``; pairs across days come from a window over one summary row
    per ``(place, day)`` (its first and last ``dt``).
    """
    rows = history.select(*PLACE, "dt").withColumn("_chunk", F.floor(F.col("dt") / _DAY))
    w_in = Window.partitionBy(*PLACE, "_chunk").orderBy("dt")
    inner = rows.select(
        *PLACE, F.lag("dt").over(w_in).alias("gap_start_dt"), F.col("dt").alias("gap_end_dt")
    ).filter(F.col("gap_start_dt").isNotNull())
    chunks = rows.groupBy(*PLACE, "_chunk").agg(F.min("dt").alias("_first"), F.max("dt").alias("_last"))
    w_across = Window.partitionBy(*PLACE).orderBy("_chunk")
    across = chunks.select(
        *PLACE,
        F.lag("_last").over(w_across).alias("gap_start_dt"),
        F.col("_first").alias("gap_end_dt"),
    ).filter(F.col("gap_start_dt").isNotNull())
    pairs = inner.unionByName(across)
    return pairs.withColumn("gap_seconds", F.col("gap_end_dt") - F.col("gap_start_dt")).filter(
        F.col("gap_seconds") > max_gap_seconds
    )


def pressure_tendency(history: DataFrame, lookback: tuple[int, int] = (14400, 10800)) -> DataFrame:
    """Three-hour pressure change per place over complete rows.

    The reference row is the same place's complete row with the largest ``dt``
    in ``[dt - 14400, dt - 10800]``.  Rows are processed in ``(place, UTC day)``
    chunks; each chunk also receives the previous chunk's last hours as
    reference-only context rows, so a range window inside the chunk sees every
    candidate.
    """
    far, near = lookback
    rows = complete_rows(history).select(*PLACE, "dt", "pressure")
    own = rows.withColumns({"_chunk": F.floor(F.col("dt") / _DAY), "_ctx": F.lit(False)})
    context = (
        rows.filter(F.pmod("dt", F.lit(_DAY)) >= _DAY - far)
        .withColumns({"_chunk": F.floor(F.col("dt") / _DAY) + 1, "_ctx": F.lit(True)})
    )
    w = (
        Window.partitionBy(*PLACE, "_chunk")
        .orderBy("dt")
        .rangeBetween(-far, -near)
    )
    ref = F.max(F.struct("dt", "pressure")).over(w)
    return (
        own.unionByName(context)
        .withColumn("_ref", ref)
        .filter(~F.col("_ctx") & F.col("_ref").isNotNull())
        .select(
            *PLACE,
            "dt",
            F.col("_ref.dt").alias("ref_dt"),
            (F.col("pressure") - F.col("_ref.pressure")).alias("tendency_hpa"),
        )
    )


def hourly_series_gap_fill(history: DataFrame) -> DataFrame:
    """Regular hourly temperature series per place with linear interpolation.

    Complete rows are first reduced to one mean per ``(place, hour)``, so a busy
    place contributes at most one row per hour.  Every known hour then generates the
    empty hours before the next known one, whose values are linear in time between the two.
    """
    hours = (
        complete_rows(history)
        .withColumn("_h", F.col("dt") - F.pmod("dt", F.lit(3600)))
        .groupBy(*PLACE, "_h")
        .agg(F.avg(kelvin_to_celsius("temp")).alias("_v"))
    )
    w = Window.partitionBy(*PLACE).orderBy("_h")
    known = hours.withColumns({"_next_h": F.lead("_h").over(w), "_next_v": F.lead("_v").over(w)})
    last = F.coalesce(F.col("_next_h") - 3600, F.col("_h"))
    series = known.withColumn("_at", F.explode(F.sequence("_h", last, F.lit(3600).cast("bigint"))))
    share = (F.col("_at") - F.col("_h")) / (F.col("_next_h") - F.col("_h"))
    filled = F.col("_at") > F.col("_h")
    return series.select(
        *PLACE,
        epoch_to_timestamp("_at").alias("hour_start"),
        F.when(filled, F.col("_v") + (F.col("_next_v") - F.col("_v")) * share).otherwise(F.col("_v")).alias("temp_celsius"),
        filled.alias("filled"),
    )

