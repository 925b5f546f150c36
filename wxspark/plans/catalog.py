"""Named reports and jobs over a folder of tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
package's Parquet tables (``raw_responses``, ``weather_data``, ``locations``,
``poll_runs``, ``applied_polls``), and returns a DataFrame.  Reports return
their result lazily; jobs that write tables do their writes under a fresh
folder in the shared checkpoint location and return the written table read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.functions.time import month_start, utc_day
from wxspark.operators import health, locations as loc_ops, merge, parse, series, stats, summary, versions
from wxspark.plans import jobs
from wxspark.schemas import HISTORY_COLUMNS, HISTORY_KEY, SUMMARY_SCHEMA
from wxspark.session import scratch_path
from wxspark.sinks import summary_csv
from wxspark.sinks.files import read_partitioned_history, write_partitioned_history
from wxspark.sources import tables as table_io
from wxspark.sources.tables import read_table

# ---------------------------------------------------------------- inputs


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_data")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_responses")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "poll_runs")


def _incoming(spark: SparkSession, folder: str) -> DataFrame:
    return merge.incoming_rows(parse.parse_responses(_raw(spark, folder)), _runs(spark, folder))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.daily_summary(_history(spark, folder))


# ---------------------------------------------------------------- parsing


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Successful, well-formed responses flattened to 31 typed fields."""
    return parse.parse_responses(_raw(spark, folder))


def quarantine_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses set aside because their document fails a check."""
    return parse.quarantine_responses(_raw(spark, folder))


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed fetches with cause and a message free of API keys."""
    return parse.fetch_failures(_raw(spark, folder))


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown paths in successful response documents."""
    return health.response_schema_drift(_raw(spark, folder))


def missing_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Absent and null counts of each flattened field."""
    return health.missing_field_profile(_raw(spark, folder))


def condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Reported weather conditions per city and month, last response per key."""
    parsed = parse.parse_responses(_raw(spark, folder))
    order = F.struct("requested_at", "fetch_id")
    last = parsed.groupBy(*HISTORY_KEY).agg(F.max_by(F.struct("city_name", "weather_main"), order).alias("_r"))
    return (
        last.select(
            F.col("_r.city_name").alias("city_name"),
            month_start(utc_day("dt")).alias("month"),
            F.col("_r.weather_main").alias("weather_main"),
        )
        .groupBy("city_name", "month", "weather_main")
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )


# ---------------------------------------------------------------- merging


def resolve_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming responses collapsed to one row per key, in request order."""
    return merge.resolve_key_conflicts(_incoming(spark, folder))


def upsert_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the landed responses does to each touched key."""
    return merge.change_log(_history(spark, folder), _incoming(spark, folder))


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose kept name differs from the latest response's name."""
    return merge.name_changes(_history(spark, folder), _incoming(spark, folder))


def _managed(spark: SparkSession, folder: str, name: str) -> jobs.TablePaths:
    paths = jobs.TablePaths.under(scratch_path(spark, name))
    jobs.init_history(_history(spark, folder), paths)
    return paths


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed response into the stored history (written, read back)."""
    paths = _managed(spark, folder, "ingest")
    jobs.ingest(spark, _raw(spark, folder), _runs(spark, folder), paths)
    return read_partitioned_history(spark, paths.history).select(*HISTORY_COLUMNS)


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed responses, then rebuild the daily summary from the merged history."""
    paths = _managed(spark, folder, "refresh")
    return jobs.scheduled_refresh(spark, _raw(spark, folder), _runs(spark, folder), paths)


def resume_unapplied_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Merge only responses of runs not yet applied, then record those runs."""
    paths = _managed(spark, folder, "resume")
    applied = read_table(spark, folder, "applied_polls")
    out = jobs.resume_unapplied_polls(spark, _raw(spark, folder), _runs(spark, folder), applied, paths)
    return out.select(*HISTORY_COLUMNS)


#: Days a repair rebuilds by default: 2024-03-01 through 2024-03-07.
DEFAULT_REBUILD_DAYS = [_dt.date(2024, 3, 1) + _dt.timedelta(days=i) for i in range(7)]


def rebuild_history_days(spark: SparkSession, folder: str, days: list | None = None) -> DataFrame:
    """Rebuild chosen UTC days of the history from the landed responses alone."""
    paths = _managed(spark, folder, "rebuild")
    out = jobs.rebuild_history_days(
        spark, _raw(spark, folder), _runs(spark, folder), DEFAULT_REBUILD_DAYS if days is None else days, paths
    )
    return out.select(*HISTORY_COLUMNS)


def daily_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the daily city summary table from the stored history (written, read back)."""
    paths = jobs.TablePaths.under(scratch_path(spark, "summary"))
    from wxspark.sinks.files import replace_table

    replace_table(_summary(spark, folder), paths.summary)
    return spark.read.parquet(paths.summary)


def export_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The daily city summary as CSV files in city and day order (written, read back)."""
    path = scratch_path(spark, "export") + "/daily_summary"
    summary_csv.write_ordered(_summary(spark, folder), ["city_name", "day"], path)
    return summary_csv.read_back(spark, path, SUMMARY_SCHEMA)


def summary_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows a refresh adds, removes or changes."""
    old = _summary(spark, folder)
    incoming = _incoming(spark, folder)
    new = summary.daily_summary(merge.merge_history(_history(spark, folder), incoming))
    return summary_changes(old, new)


def summary_changes(old: DataFrame, new: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare two daily summaries: ``added``, ``removed`` or ``changed`` rows."""
    from wxspark.schemas import SUMMARY_MEASURES

    keys = ["city_name", "day"]
    o = old.select(*keys, F.struct(*[n for n, _ in SUMMARY_MEASURES]).alias("o"))
    n = new.select(*keys, F.struct(*[n for n, _ in SUMMARY_MEASURES]).alias("n"))
    j = o.join(n, keys, "full_outer")

    def differs(name: str):
        a, b = F.col("o").getField(name), F.col("n").getField(name)
        scale = F.greatest(F.abs(a), F.abs(b))
        return ~a.eqNullSafe(b) & ~(F.abs(a - b) <= F.lit(rel_tol) * scale)

    any_diff = F.lit(False)
    for name, _ in SUMMARY_MEASURES:
        any_diff = any_diff | F.coalesce(differs(name), F.lit(True))
    change = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(any_diff, "changed")
    )
    return j.select(
        *keys,
        change.alias("change"),
        F.col("o.avg_temp_celsius").alias("old_avg_temp_celsius"),
        F.col("n.avg_temp_celsius").alias("new_avg_temp_celsius"),
    ).filter(F.col("change").isNotNull())


def _managed_with_order(spark: SparkSession, folder: str, name: str) -> jobs.TablePaths:
    """A managed history that knows which response last wrote each row."""
    paths = jobs.TablePaths.under(scratch_path(spark, name))
    jobs.init_history(merge.with_recorded_order(_history(spark, folder), read_table(spark, folder, "history_writes")), paths)
    return paths


#: Runs applied in this time are undone by default: March and April 2024.
DEFAULT_UNDONE = (_dt.datetime(2024, 3, 1), _dt.datetime(2024, 5, 1))


def undo_applied_polls(spark: SparkSession, folder: str, between: tuple = DEFAULT_UNDONE) -> DataFrame:
    """Take wrongly merged poll runs back out of the history, so that they can be merged afresh."""
    paths = _managed_with_order(spark, folder, "undo")
    applied = read_table(spark, folder, "applied_polls")
    return jobs.undo_applied_polls(spark, _raw(spark, folder), _runs(spark, folder), applied, *between, paths)


def prune_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landed responses that later merges, replays and rebuilds still need."""
    landing = scratch_path(spark, "prune") + "/raw_responses"
    return jobs.prune_responses(spark, _raw(spark, folder), read_table(spark, folder, "applied_polls"), landing)


def replay_applied_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the runs already applied once more; no older response undoes a newer one."""
    paths = _managed_with_order(spark, folder, "replay")
    applied = read_table(spark, folder, "applied_polls")
    return jobs.replay_applied_polls(spark, _raw(spark, folder), _runs(spark, folder), applied, paths)


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bring rows stored in Celsius to Kelvin and take out rows with impossible values."""
    return jobs.repair_history(spark, _managed(spark, folder, "repair")).select(*HISTORY_COLUMNS)


def _decoded_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All landed responses, decoded once for several uses."""
    return jobs.decode_batch(_raw(spark, folder))


def summary_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of the daily summary, as twice-daily refreshes would have shown them."""
    landed = merge.incoming_rows(
        parse.parsed(parse.decode_responses(_raw(spark, folder)), "landed_at"), _runs(spark, folder), "landed_at"
    )
    return versions.summary_versions(_history(spark, folder), landed)


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every fetch, up to the summary row it counts in."""
    decoded = _decoded_batch(spark, folder)
    incoming = merge.incoming_rows(parse.parsed(decoded), _runs(spark, folder))
    return health.response_outcomes(_history(spark, folder), decoded, incoming)


# ---------------------------------------------------------------- history layout


def partition_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history partitioned by UTC day and read it back."""
    path = scratch_path(spark, "by_day") + "/weather_data"
    write_partitioned_history(_history(spark, folder), path)
    return read_partitioned_history(spark, path)


#: Default window of :func:`read_history_window`: 2024-02-01 to 2024-03-01 UTC.
DEFAULT_WINDOW = (1706745600, 1709251200)


def read_history_window(spark: SparkSession, folder: str, from_dt: int | None = None, to_dt: int | None = None) -> DataFrame:
    """Stored rows with ``from_dt <= dt < to_dt``, read with pushed-down bounds."""
    lo = DEFAULT_WINDOW[0] if from_dt is None else from_dt
    hi = DEFAULT_WINDOW[1] if to_dt is None else to_dt
    return table_io.read_history_window(_history(spark, folder), lo, hi)


# ---------------------------------------------------------------- summaries


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's mean conditions per UTC day (the headline report)."""
    return _summary(spark, folder)


def enrich_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation with converted units and calendar columns."""
    return summary.enrich(_history(spark, folder))


def latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent stored observation of every place."""
    return summary.latest_conditions(_history(spark, folder))


def hourly_city_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean conditions per city and UTC hour."""
    return summary.hourly_city_means(_history(spark, folder))


def weekly_city_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean conditions per city and ISO week."""
    return summary.weekly_city_means(_history(spark, folder))


def monthly_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate figures per city."""
    return summary.monthly_city_stats(_history(spark, folder))


def local_day_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean conditions per city and local calendar day."""
    return summary.local_day_means(_history(spark, folder))


def daily_place_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean conditions per place (coordinates) and UTC day."""
    return summary.daily_place_means(_history(spark, folder))


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lowest/highest temperature and strongest wind per city."""
    return summary.daily_extremes(_history(spark, folder))


def country_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature and humidity per country and UTC day."""
    return summary.country_daily_means(_history(spark, folder))


def grid_cell_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per one-degree cell and UTC day."""
    return summary.grid_cell_daily_means(_history(spark, folder))


def rainy_observation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of observations with rain, per city and UTC day."""
    return summary.rainy_observation_share(_history(spark, folder))


def daylight_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daylight length per city and UTC day."""
    return summary.daylight_hours(_history(spark, folder))


def city_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Data completeness per city and UTC day."""
    return summary.city_day_coverage(_history(spark, folder))


def location_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean conditions per configured location under its own name."""
    parsed = parse.parse_responses(_raw(spark, folder))
    return summary.location_daily_summary(_history(spark, folder), read_table(spark, folder, "locations"), parsed)


def shared_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names under which several places are stored."""
    return summary.shared_city_names(_history(spark, folder))


# ---------------------------------------------------------------- series and statistics


def top_hottest_cities_per_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` warmest cities of each UTC day."""
    return series.top_hottest_cities_per_day(_summary(spark, folder), k)


def rolling_7day_city_means(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day moving average of each city's daily mean temperature."""
    return series.rolling_mean_7d(_summary(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of daily mean temperature and pressure from the previous day."""
    return series.day_over_day_change(_summary(spark, folder))


def heat_wave_runs(spark: SparkSession, folder: str, threshold_celsius: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of consecutive hot days per city."""
    return series.heat_wave_runs(_summary(spark, folder), threshold_celsius, min_days)


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares warming or cooling trend per city."""
    return series.temperature_trend(_summary(spark, folder))


def observation_gaps(spark: SparkSession, folder: str, max_gap_seconds: int = 10800) -> DataFrame:
    """Stretches in which a place reported nothing for too long."""
    return series.observation_gaps(_history(spark, folder), max_gap_seconds)


def pressure_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Three-hour pressure change per place."""
    return series.pressure_tendency(_history(spark, folder))


def hourly_series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature series per place with linear gap filling."""
    return series.hourly_series_gap_fill(_history(spark, folder))


def range_checked_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations failing physical range checks."""
    return stats.range_checked_observations(_history(spark, folder))


def celsius_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose temperatures are in Celsius instead of Kelvin."""
    return stats.celsius_rows_report(_history(spark, folder))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Wind direction and speed distribution per city."""
    return stats.wind_rose(_history(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Observations far from their place's monthly mean by standard score."""
    return stats.temperature_anomalies(_history(spark, folder))


def sigma_clipped_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature per city after iterative three-sigma clipping."""
    return stats.sigma_clipped_daily_means(_history(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate temperature percentiles per city and month."""
    return stats.approx_temperature_quantiles(_history(spark, folder))


def approx_distinct_places_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting places per UTC day."""
    return stats.approx_distinct_places_per_day(parse.parse_responses(_raw(spark, folder)))


def approx_landing_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate landing-delay percentiles per request day."""
    return stats.approx_landing_delay_quantiles(_raw(spark, folder))


# ---------------------------------------------------------------- operations


def poll_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Start delay, duration, state and fetch outcomes of every poll run."""
    return health.poll_run_health(
        _runs(spark, folder), _raw(spark, folder), read_table(spark, folder, "applied_polls")
    )


def poll_schedule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Planned runs that left no run record or no responses."""
    return health.poll_schedule_gaps(
        read_table(spark, folder, "poll_schedule"), _runs(spark, folder), _raw(spark, folder)
    )


def site_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rates and latest status per site."""
    return health.site_failure_rates(_raw(spark, folder))


def unresponsive_sites(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Locations whose most recent fetches all failed."""
    return health.unresponsive_sites(read_table(spark, folder, "locations"), _raw(spark, folder), k)


def stale_responses(spark: SparkSession, folder: str, max_age_seconds: int = 7200) -> DataFrame:
    """Successful responses with old observations."""
    return health.stale_responses(parse.parse_responses(_raw(spark, folder)), max_age_seconds)


def landing_delay_report(spark: SparkSession, folder: str, late_seconds: int = 3600) -> DataFrame:
    """Late landings and worst delay per poll run."""
    return health.landing_delay_report(_raw(spark, folder), late_seconds)


def validate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location list checks: bad coordinates, repeated places, tidy names."""
    return loc_ops.validate_locations(read_table(spark, folder, "locations"))


def request_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Key-free request address of every usable location."""
    return loc_ops.request_urls(read_table(spark, folder, "locations"))


def site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Location entries that denote the same place, grouped transitively."""
    return loc_ops.site_groups(
        read_table(spark, folder, "locations"), parse.parse_responses(_raw(spark, folder))
    )


# ---------------------------------------------------------------- streaming


def _landing(folder: str) -> str:
    """The landed responses of ``folder`` as a stream source path."""
    return f"{folder.rstrip('/')}/raw_responses.parque[t]"


def streaming_dedupe_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed fetch once, from a stream over the landing zone."""
    from wxspark.streaming import jobs as stream_jobs

    root = scratch_path(spark, "stream-dedupe")
    return stream_jobs.dedupe_responses(spark, _landing(folder), f"{root}/responses", f"{root}/_checkpoint")


def streaming_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-run fetch outcome counts from the stream of landings."""
    from wxspark.streaming import jobs as stream_jobs

    root = scratch_path(spark, "stream-poll-health")
    return stream_jobs.poll_health(spark, _landing(folder), f"{root}/poll_health", f"{root}/_checkpoint")


def streaming_failure_alerts(spark: SparkSession, folder: str, min_failures: int = 3) -> DataFrame:
    """Sites whose fetches keep failing within an hour, from the stream of landings."""
    from wxspark.streaming import jobs as stream_jobs

    root = scratch_path(spark, "stream-alerts")
    return stream_jobs.failure_alerts(
        spark, _landing(folder), f"{root}/alerts", f"{root}/_checkpoint", min_failures
    )


def streaming_record_alerts(spark: SparkSession, folder: str, min_readings: int = 10) -> DataFrame:
    """Readings that beat the stored temperature records of their place, from the stream of landings."""
    from wxspark.streaming import jobs as stream_jobs

    root = scratch_path(spark, "stream-records")
    return stream_jobs.record_alerts(
        spark, _landing(folder), _runs(spark, folder), _history(spark, folder),
        f"{root}/alerts", f"{root}/_checkpoint", min_readings,
    )


def streaming_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest parsed reading per site, maintained from the stream of landings."""
    from wxspark.streaming import jobs as stream_jobs

    root = scratch_path(spark, "stream-latest")
    return stream_jobs.latest_conditions(
        spark, _landing(folder), _runs(spark, folder), f"{root}/latest", f"{root}/_checkpoint"
    )


def streaming_hourly_window_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean temperature per city in tumbling windows over the stream."""
    from wxspark.streaming import jobs as stream_jobs

    root = scratch_path(spark, "stream-hourly")
    return stream_jobs.hourly_window_means(
        spark, _landing(folder), _runs(spark, folder), f"{root}/hourly", f"{root}/_checkpoint"
    )


def streaming_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """History and daily summary kept up to date by a restartable stream."""
    from wxspark.streaming import jobs as stream_jobs

    paths = _managed(spark, folder, "stream-refresh")
    stream_jobs.init_summary(spark, paths)
    checkpoint = paths.history.rsplit("/", 1)[0] + "/_checkpoint"
    return stream_jobs.refresh(spark, _landing(folder), _runs(spark, folder), paths, checkpoint)


# ---------------------------------------------------------------- databases

#: JDBC driver of the embedded database used when the environment names none.
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _database(spark: SparkSession, name: str):
    """The database named by the environment, else an embedded one in the shared folder.

    The embedded database lives inside this Spark process (no server, no port).
    """
    from wxspark.sinks.jdbc import Connection

    conn = Connection.from_env()
    if conn is None:
        conn = Connection(url=f"jdbc:derby:{scratch_path(spark, name)}/db;create=true", driver=EMBEDDED_DRIVER)
    return conn


def publish_summary_database(spark: SparkSession, folder: str, table: str = "daily_summary") -> DataFrame:
    """Publish the daily city summary to a database table, replacing it atomically."""
    from wxspark.sinks import jdbc

    conn = _database(spark, "publish")
    jdbc.replace_table(spark, _summary(spark, folder), conn, table)
    back = jdbc.read_table(spark, conn, table, by="day")
    return back.select(*[F.col(c).alias(c.lower()) for c in back.columns])


def upsert_history_database(spark: SparkSession, folder: str, table: str = "weather_data") -> DataFrame:
    """Merge landed responses into a database-held history with one staged MERGE."""
    from wxspark.sinks import jdbc

    conn = _database(spark, "upsert")
    jdbc.write_history(spark, _history(spark, folder), conn, table)
    resolved = merge.resolve_key_conflicts(_incoming(spark, folder))
    jdbc.upsert_history(spark, resolved, conn, table)
    return jdbc.read_history(spark, conn, table)


# ---------------------------------------------------------------- spatial


def nearest_places(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each stored place's ``k`` nearest other places by great-circle distance."""
    from wxspark.operators import spatial

    return spatial.nearest_places(_history(spark, folder), k)


def spatial_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows far warmer or colder than places within 250 km in the same hour."""
    from wxspark.operators import spatial

    return spatial.spatial_outliers(_history(spark, folder))


# ---------------------------------------------------------------- models


def climate_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Places clustered into climate types from monthly temperature, humidity and wind."""
    from wxspark.models import climate

    return climate.climate_clusters(_history(spark, folder), k)


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's predicted next-day mean temperature from a model trained on the history."""
    from wxspark.models import climate

    return climate.temperature_forecast(_history(spark, folder))


def missing_measure_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with missing wind direction and visibility filled by learned models."""
    from wxspark.models import climate

    return climate.impute_missing_measures(_history(spark, folder))


# ---------------------------------------------------------------- fetching


def fetch_current_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Request current conditions for every usable location and land each response once.

    The run gets the next poll id after those in ``poll_runs`` and requests
    the ``metric`` units; requests go to the configured service host.
    """
    from wxspark.sources.http import fetch_responses

    locations = loc_ops.validate_locations(read_table(spark, folder, "locations")).filter(F.col("status") == "ok")
    urls = loc_ops.request_urls(read_table(spark, folder, "locations").join(locations.select("site_id"), "site_id", "left_semi"))
    next_poll = (_runs(spark, folder).agg(F.max("poll_id")).first()[0] or 0) + 1
    landing = scratch_path(spark, "landing") + "/raw_responses"
    return fetch_responses(spark, urls, next_poll, landing, timeout=5.0)
