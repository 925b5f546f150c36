"""Statistical operators: quantile sketches, distinct-count sketches, standard
scores, sigma clipping, range checks and wind roses.

Sketch-based aggregates (``percentile_approx``, ``approx_count_distinct``) merge
partial sketches before the shuffle, so their memory per group is bounded by
the accuracy, not by the group size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxspark.functions.time import month_start, ntz_to_epoch_micros, utc_day
from wxspark.functions.units import KELVIN_OFFSET, kelvin_to_celsius
from wxspark.operators.summary import complete_rows
from wxspark.schemas import TEMPERATURE_COLUMNS
from wxspark.session import checkpoint_frame

PLACE = ["latitude", "longitude"]

#: Accuracy of quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_temperature_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per city and month."""
    rows = complete_rows(history).select(
        "city_name", month_start(utc_day("dt")).alias("month"), kelvin_to_celsius("temp").alias("t")
    )
    q = F.percentile_approx("t", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("city_name", "month").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_obs")).select(
        "city_name",
        "month",
        F.col("_q")[0].alias("p10_celsius"),
        F.col("_q")[1].alias("p50_celsius"),
        F.col("_q")[2].alias("p90_celsius"),
        "n_obs",
    )


def approx_distinct_places_per_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct places (coordinates) reporting per UTC day of ``dt``."""
    return (
        parsed.select(utc_day("dt").alias("day"), F.xxhash64("latitude", "longitude").alias("_place"))
        .groupBy("day")
        .agg(F.approx_count_distinct("_place", rsd).alias("approx_places"))
    )


def approx_landing_delay_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile landing delay per request day.

    Copies of a fetch are identical, so they are removed with a narrow
    ``dropDuplicates`` on ``fetch_id`` before the per-day sketch.
    """
    delay = (ntz_to_epoch_micros("landed_at") - ntz_to_epoch_micros("requested_at")) / F.lit(1e6)
    rows = (
        raw.select("fetch_id", "requested_at", "landed_at")
        .dropDuplicates(["fetch_id"])
        .select(F.to_date("requested_at").alias("day"), delay.alias("_d"))
    )
    q = F.percentile_approx("_d", [0.5, 0.99], accuracy)
    return rows.groupBy("day").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_fetches")).select(
        "day",
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p99_delay_seconds"),
        "n_fetches",
    )


def temperature_anomalies(history: DataFrame, min_rows: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Rows far from their place's monthly mean temperature by standard score.

    Per-(place, month) statistics come from a partial+final aggregate and are
    joined back; AQE splits a hot group's partitions in that join.
    """
    rows = complete_rows(history).select(
        *PLACE, "dt", month_start(utc_day("dt")).alias("_month"), kelvin_to_celsius("temp").alias("temp_celsius")
    )
    stats = rows.groupBy(*PLACE, "_month").agg(
        F.avg("temp_celsius").alias("month_mean_celsius"),
        F.stddev_samp("temp_celsius").alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    ).filter((F.col("_n") >= min_rows) & (F.col("_s") > 0))
    z = (F.col("temp_celsius") - F.col("month_mean_celsius")) / F.col("_s")
    return (
        rows.join(stats, [*PLACE, "_month"])
        .withColumn("z_score", z)
        .filter(F.abs("z_score") > z_limit)
        .select(*PLACE, "dt", "temp_celsius", "month_mean_celsius", "z_score")
    )


def sigma_clipped_daily_means(history: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Daily mean temperature per city after iterative three-sigma clipping.

    Each round drops the values more than ``sigmas`` (at least 1) population standard
    deviations from the mean of those still kept, until no group drops any.  Equal values
    are never dropped, though rounding may move their mean.

    The kept values of a group are always those of one range, so the state is a row per
    group: the range, its mean and deviation.  Its ends tell whether a group still drops
    something, and only such groups are read again.
    """
    keys = ["city_name", "day"]
    rows = complete_rows(history).select("city_name", utc_day("dt").alias("day"), F.col("temp").alias("_t"))
    measures = [
        F.count(F.lit(1)).alias("n_kept"),
        F.avg("_t").alias("_mean"),
        F.stddev_pop("_t").alias("_deviation"),
        F.min("_t").alias("_low"),
        F.max("_t").alias("_high"),
    ]

    def is_far(value: str) -> Column:
        return F.abs(F.col(value) - F.col("_mean")) > F.lit(sigmas) * F.col("_deviation")

    drops = (F.col("_low") < F.col("_high")) & (is_far("_low") | is_far("_high"))
    groups = rows.groupBy(*keys).agg(*measures)
    groups = checkpoint_frame(groups.withColumns({"_n": F.col("n_kept"), "n_rounds": F.lit(0)}))
    finished = groups.filter(~drops)
    while not (dropping := groups.filter(drops)).isEmpty():
        kept = rows.join(dropping, keys).filter(F.col("_t").between(F.col("_low"), F.col("_high")) & ~is_far("_t"))
        groups = kept.groupBy(*keys, "_n", (F.col("n_rounds") + 1).alias("n_rounds")).agg(*measures)
        groups = checkpoint_frame(groups)
        finished = finished.unionByName(groups.filter(~drops))
    return finished.select(
        *keys,
        kelvin_to_celsius("_mean").alias("clipped_avg_temp_celsius"),
        "n_kept",
        (F.col("_n") - F.col("n_kept")).alias("n_dropped"),
        "n_rounds",
    )


#: Range checks on stored observations: name, columns read, inclusive bounds.
#: Possible air temperatures in Kelvin.
TEMP_LIMITS = (173.15, 343.15)

RANGE_CHECKS = [
    ("clouds_range", ["clouds_all"], 0.0, 100.0),
    ("humidity_range", ["humidity"], 0.0, 100.0),
    ("negative", ["wind_speed", "wind_gust", "visibility", "rain_1h"], 0.0, None),
    ("pressure_range", ["pressure"], 870.0, 1085.0),
    ("temp_range", ["temp", "feels_like", "temp_min", "temp_max"], *TEMP_LIMITS),
    ("wind_deg_range", ["wind_deg"], 0.0, 360.0),
]


def _outside(col: str, lo: float | None, hi: float | None):
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return F.coalesce(~F.isnan(c) & bad, F.lit(False))


def range_violations() -> Column:
    """Sorted names of the physical checks that a history row fails.

    NULL and NaN values pass every check that reads them; bounds are inclusive.
    """
    checks = {}
    for name, cols, lo, hi in RANGE_CHECKS:
        cond = F.lit(False)
        for c in cols:
            cond = cond | _outside(c, lo, hi)
        checks[name] = cond
    tmin, tmax = F.col("temp_min"), F.col("temp_max")
    checks["temp_order"] = F.coalesce(~F.isnan(tmin) & ~F.isnan(tmax) & (tmin > tmax), F.lit(False))
    checks["sun_order"] = F.coalesce(F.col("sunset") <= F.col("sunrise"), F.lit(False))
    names = sorted(checks)
    return F.filter(F.array(*[F.when(checks[n], F.lit(n)) for n in names]), lambda x: x.isNotNull())


def range_checked_observations(history: DataFrame) -> DataFrame:
    """Rows failing at least one physical check, with the failed check names sorted."""
    checked = history.select("latitude", "longitude", "dt", range_violations().alias("violations"))
    return checked.filter(F.size("violations") > 0)


#: Possible air temperatures in Celsius; none of them is a possible reading in Kelvin.
CELSIUS_LIMITS = (-100.0, 70.0)


def is_in_celsius() -> Column:
    """Whether a history row holds Celsius: some temperature is present, and all that are fit the limits."""
    present = [F.col(c).isNotNull() & ~F.isnan(c) for c in TEMPERATURE_COLUMNS]
    fits = [~here | F.col(c).between(*CELSIUS_LIMITS) for here, c in zip(present, TEMPERATURE_COLUMNS)]
    return reduce(Column.__or__, present) & reduce(Column.__and__, fits)


def celsius_rows_report(history: DataFrame) -> DataFrame:
    """Stored rows whose temperatures are in Celsius, with the values they have in Kelvin."""
    return history.filter(is_in_celsius()).select(
        "latitude", "longitude", "dt", "city_name",
        *[(F.col(c) + KELVIN_OFFSET).alias(f"{c}_kelvin") for c in TEMPERATURE_COLUMNS],
    )


def repaired(history: DataFrame) -> DataFrame:
    """The history with Celsius rows brought to Kelvin, and the checks each row then fails as ``violations``."""
    wrong = is_in_celsius()
    kelvin = {c: F.when(wrong, F.col(c) + KELVIN_OFFSET).otherwise(F.col(c)) for c in TEMPERATURE_COLUMNS}
    return history.withColumns(kelvin).withColumn("violations", range_violations())


#: The 16 compass sectors, clockwise from north.
COMPASS_SECTORS = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]

#: Wind speed bands in m/s: label and exclusive upper bound (None: no bound).
SPEED_BANDS = [("0-2", 2.0), ("2-5", 5.0), ("5-10", 10.0), ("10+", None)]


def wind_rose(history: DataFrame) -> DataFrame:
    """How often wind blew from each compass sector within each speed band, per city.

    ``share`` divides by the city's total, computed as a second small aggregate
    and joined back, rather than a window over all of a city's rows.
    """
    rows = complete_rows(history).filter(F.col("wind_speed") >= 0)
    idx = F.pmod(F.floor((F.pmod("wind_deg", F.lit(360.0)) + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    sector = F.element_at(F.array(*[F.lit(s) for s in COMPASS_SECTORS]), idx + 1)
    band = F.when(F.col("wind_speed") < SPEED_BANDS[0][1], SPEED_BANDS[0][0])
    for label, bound in SPEED_BANDS[1:-1]:
        band = band.when(F.col("wind_speed") < bound, label)
    band = band.otherwise(SPEED_BANDS[-1][0])
    counts = rows.groupBy("city_name", sector.alias("sector"), band.alias("speed_band")).agg(
        F.count(F.lit(1)).alias("n_obs")
    )
    totals = counts.groupBy("city_name").agg(F.sum("n_obs").alias("_total"))
    return counts.join(totals, "city_name").select(
        "city_name", "sector", "speed_band", "n_obs", (F.col("n_obs") / F.col("_total")).alias("share")
    )
