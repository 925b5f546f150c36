"""Structured Streaming jobs over the landing zone of responses.

All jobs read landed files as a stream with a declared schema and keep their
progress in a checkpoint, so a restart neither skips nor repeats a file.  Two
patterns are used:

* Spark's own state - hourly windows of accepted readings, closed by a watermark;
* ``foreachBatch`` merges - each micro-batch is decoded with the batch API and
  merged into keyed tables with an idempotent rule (first name, last values by
  request order), so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.functions.time import epoch_to_timestamp, hour_start, ntz_to_epoch_seconds, utc_day
from wxspark.operators.merge import incoming_rows, to_stored_units
from wxspark.operators.parse import distinct_fetches, fetch_outcomes, parse_responses, parsed
from wxspark.operators.stats import TEMP_LIMITS
from wxspark.operators.summary import daily_summary
from wxspark.plans.jobs import TablePaths, decode_batch, report_rejects
from wxspark.session import checkpoint_frame
from wxspark.sinks.files import empty_days, history_exists, read_partitioned_history, upsert_history
from wxspark.streaming.landing import (
    append_new_fetches,
    latest_by,
    read_landing_zone,
    run_to_end,
    start_available_now,
    time_span,
)

#: Kelvin by which a reading must beat a record, so that rounding alone never does.
RECORD_MARGIN = 0.005


# ---------------------------------------------------------------- exactly-once landing


def dedupe_responses(spark: SparkSession, landing: str, out_path: str, checkpoint: str) -> DataFrame:
    """Land each fetched response once downstream, whatever copies the zone holds."""
    append_new_fetches(spark, landing, out_path, checkpoint, distinct_fetches)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- monitors


def poll_health(spark: SparkSession, landing: str, out_path: str, checkpoint: str) -> DataFrame:
    """Running fetch outcome counts per poll run, repeated landings counted once.

    ``out_path`` keeps the outcome of every fetch; the counts are taken from it.
    """
    append_new_fetches(spark, landing, out_path, checkpoint, fetch_outcomes)
    return spark.read.parquet(out_path).groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "rejected").alias("n_rejected"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
    )


def failure_alerts(
    spark: SparkSession, landing: str, out_path: str, checkpoint: str, min_failures: int = 3
) -> DataFrame:
    """Sites with at least ``min_failures`` bad fetches in one UTC hour of request.

    Bad fetches are kept under ``out_path``.  In the micro-batch in which a site and hour
    reach the threshold, a row is appended to ``alerts`` there; the returned table has
    their present counts, late landings included.
    """
    bad_path, alerts_path = f"{out_path}/bad_fetches", f"{out_path}/alerts"
    keys = ["site_id", "hour_start"]

    def bad_fetches(batch: DataFrame) -> DataFrame:
        hour = hour_start(ntz_to_epoch_seconds("requested_at"))
        bad = fetch_outcomes(batch).filter("outcome <> 'ok'")
        return bad.select("fetch_id", "site_id", "requested_at", hour.alias("hour_start"))

    def reached(bad: DataFrame) -> DataFrame:
        counts = bad.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_bad"))
        return counts.filter(F.col("n_bad") >= min_failures)

    def alert(batch: DataFrame) -> None:
        session = batch.sparkSession
        hour = hour_start(ntz_to_epoch_seconds("requested_at"))
        span = F.col("hour_start").between(*time_span(batch, hour))
        new = reached(session.read.parquet(bad_path).filter(span))
        if history_exists(session, alerts_path):
            new = new.join(session.read.schema(new.schema).parquet(alerts_path).filter(span), keys, "left_anti")
        new.write.mode("append").parquet(alerts_path)

    append_new_fetches(spark, landing, bad_path, checkpoint, bad_fetches, alert)
    return reached(spark.read.parquet(bad_path))


def temperature_records(history: DataFrame, min_readings: int = 10) -> DataFrame:
    """Lowest and highest plausible ``temp`` of every place with ``min_readings`` such rows."""
    plausible = history.filter(F.col("temp").between(*TEMP_LIMITS)).groupBy("latitude", "longitude")
    found = plausible.agg(F.min("temp").alias("lowest"), F.max("temp").alias("highest"), F.count(F.lit(1)).alias("n"))
    return found.filter(F.col("n") >= min_readings).drop("n")


def record_alerts(
    spark: SparkSession, landing: str, poll_runs: DataFrame, history: DataFrame, out_path: str, checkpoint: str,
    min_readings: int = 10,
) -> DataFrame:
    """Readings warmer or colder than anything stored for their place, as soon as they land.

    The records are taken from ``history`` once, one row a place, before the stream starts.
    A reading must beat them by more than rounding (``RECORD_MARGIN``) and be plausible
    itself.  Alerts are appended to ``out_path`` in the micro-batch in which a response first
    lands; repeated landings, repeated micro-batches and later corrections change nothing.
    """
    records = checkpoint_frame(temperature_records(history, min_readings))

    def alerts(batch: DataFrame) -> DataFrame:
        readings = to_stored_units(parse_responses(batch), poll_runs).withColumnRenamed("temp", "temp_kelvin")
        temp, lowest, highest = F.col("temp_kelvin"), F.col("lowest"), F.col("highest")
        high, low = temp > highest + RECORD_MARGIN, temp < lowest - RECORD_MARGIN
        beaten = readings.filter(temp.between(*TEMP_LIMITS)).join(
            records.withColumnsRenamed({"latitude": "_latitude", "longitude": "_longitude"}),
            (F.col("latitude") == F.col("_latitude")) & (F.col("longitude") == F.col("_longitude")),
        ).filter(high | low)
        return beaten.select(
            "fetch_id", "site_id", "requested_at", "latitude", "longitude", "dt", "city_name",
            F.when(high, "high").otherwise("low").alias("record"),
            "temp_kelvin",
            F.when(high, highest).otherwise(lowest).alias("record_kelvin"),
        )

    append_new_fetches(spark, landing, out_path, checkpoint, alerts)
    return spark.read.parquet(out_path)


def latest_conditions(
    spark: SparkSession, landing: str, poll_runs: DataFrame, out_path: str, checkpoint: str
) -> DataFrame:
    """Latest parsed reading per site by request order, whatever order responses land in.

    Each micro-batch appends its own latest reading per site to ``out_path``; the latest of
    those is the result.  A repeated micro-batch or landing adds rows that change nothing.
    """
    cols = ["fetch_id", "requested_at", "dt", "city_name", "temp_kelvin", "humidity", "wind_speed_ms"]

    def latest(readings: DataFrame) -> DataFrame:
        return latest_by(readings, ["site_id"], F.struct("requested_at", "fetch_id"), cols)

    def append(batch: DataFrame, _: int) -> None:
        rows = to_stored_units(parse_responses(batch), poll_runs)
        rows = rows.withColumnsRenamed({"temp": "temp_kelvin", "wind_speed": "wind_speed_ms"})
        latest(rows).write.mode("append").parquet(out_path)

    run_to_end(start_available_now(read_landing_zone(spark, landing).writeStream.foreachBatch(append), checkpoint))
    return latest(spark.read.parquet(out_path))


def hourly_window_means(
    spark: SparkSession,
    landing: str,
    poll_runs: DataFrame,
    out_path: str,
    checkpoint: str,
    watermark: str = "2 hours",
) -> DataFrame:
    """Hourly tumbling-window mean temperature (Kelvin) per city by observation time.

    A first stream stores every accepted reading once under ``out_path``.  A second one
    averages them in windows, which close once the newest accepted observation is
    ``watermark`` past their end; rejected responses never close a window.  Readings of a
    closed window that land later stay in ``readings`` and leave its mean as published.
    """
    readings, windows = f"{out_path}/readings", f"{out_path}/windows"

    def accepted(batch: DataFrame) -> DataFrame:
        rows = to_stored_units(parse_responses(batch), poll_runs)
        return rows.select("fetch_id", "requested_at", "city_name", "dt", F.col("temp").alias("temp_kelvin"))

    append_new_fetches(spark, landing, readings, f"{checkpoint}/readings", accepted)
    stored = spark.readStream.schema(spark.read.parquet(readings).schema).parquet(readings)
    observed = stored.withColumn("observed_at", F.timestamp_seconds("dt")).withWatermark("observed_at", watermark)
    means = (
        observed.groupBy(F.window("observed_at", "1 hour"), "city_name")
        .agg(F.avg("temp_kelvin").alias("avg_temp_kelvin"), F.count(F.lit(1)).alias("n_obs"))
        .select(
            "city_name",
            epoch_to_timestamp(F.unix_seconds("window.start")).alias("window_start"),
            epoch_to_timestamp(F.unix_seconds("window.end")).alias("window_end"),
            "avg_temp_kelvin",
            "n_obs",
        )
    )
    writer = means.writeStream.outputMode("append").format("parquet").option("path", windows)
    run_to_end(start_available_now(writer, f"{checkpoint}/windows"))
    return spark.read.schema(means.schema).parquet(windows)


# ---------------------------------------------------------------- history refresh


def refresh_batch(batch: DataFrame, poll_runs: DataFrame, paths: TablePaths) -> None:
    """Apply one micro-batch of landed responses: report, merge, re-summarise.

    The history is upserted on the UTC days the batch touches; the summary rows
    of exactly those days are recomputed from the merged history and swapped
    in, and touched days left without complete rows are emptied.  Every step is
    idempotent, so a retried micro-batch gives the same tables.
    """
    spark = batch.sparkSession
    decoded = decode_batch(batch)
    report_rejects(spark, batch, paths, decoded)
    incoming = checkpoint_frame(incoming_rows(parsed(decoded), poll_runs))
    upsert_history(spark, paths.history, incoming)
    days = [r["day"] for r in incoming.select(utc_day("dt").alias("day")).distinct().collect()]
    if not days:
        return
    history = read_partitioned_history(spark, paths.history).filter(F.col("day").isin(days))
    fresh = checkpoint_frame(daily_summary(history.drop("day")))
    with_rows = {r["day"] for r in fresh.select("day").distinct().collect()}
    if with_rows:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            fresh.write.mode("overwrite").partitionBy("day").parquet(paths.summary)
        finally:
            if previous is None:
                spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
            else:
                spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    empty_days(spark, paths.summary, [d for d in days if d not in with_rows])


def init_summary(spark: SparkSession, paths: TablePaths) -> None:
    """Write the day-partitioned summary of the current history."""
    history = read_partitioned_history(spark, paths.history).drop("day")
    daily_summary(history).write.mode("overwrite").partitionBy("day").parquet(paths.summary)


def refresh(
    spark: SparkSession,
    landing: str,
    poll_runs: DataFrame,
    paths: TablePaths,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the history and the daily city summary up to date from the landing zone.

    Each trigger processes only newly landed files.  Merge order is request
    order, not landing order, so late landings, repeated landings and
    corrections give the same tables as one batch refresh over everything.
    """
    landed = read_landing_zone(spark, landing, max_files_per_trigger)
    writer = landed.writeStream.foreachBatch(lambda batch, _: refresh_batch(batch, poll_runs, paths))
    run_to_end(start_available_now(writer, checkpoint))
    return spark.read.parquet(paths.summary).select(
        "city_name", "day", *[c for c in spark.read.parquet(paths.summary).columns if c.startswith("avg_")]
    )
