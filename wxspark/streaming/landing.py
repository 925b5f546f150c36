"""The landing zone as a stream, and the plumbing shared by streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators.parse import last_duplicate_key_wins
from wxspark.schemas import RAW_RESPONSE_SCHEMA
from wxspark.sinks.files import history_exists


def read_landing_zone(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed responses as a stream of Parquet files with the declared schema.

    ``path`` is a folder of landed files or a glob naming them; new files are
    picked up on each trigger, and the file source's log in the query
    checkpoint makes every file count exactly once across restarts.
    """
    reader = spark.readStream.schema(RAW_RESPONSE_SCHEMA)
    if any(ch in path for ch in "*?["):
        reader = reader.option("basePath", os.path.dirname(path.rstrip("/")))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def time_span(rows: DataFrame, time: Column) -> tuple[Column, Column]:
    """The first and last ``time`` (``TIMESTAMP_NTZ``) of ``rows`` as literals.

    They travel as text: Python datetimes would be shifted into the session time zone.
    """
    first, last = rows.agg(F.min(time).cast("string"), F.max(time).cast("string")).first()
    return F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")


def append_new_fetches(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    distinct_rows: Callable[[DataFrame], DataFrame],
    then: Callable[[DataFrame], None] | None = None,
) -> None:
    """Append every landed fetch to the table at ``path`` once, however late its copies land.

    ``distinct_rows`` turns a micro-batch into one row per fetch, with ``fetch_id`` and
    ``requested_at``.  The table itself tells which fetches are known, so there is no state to
    outgrow memory, no watermark to drop late files, and a repeated micro-batch adds nothing.
    Copies agree in ``requested_at``, so only that span of the table is read.

    ``then`` is called with each micro-batch after its rows are stored.
    """

    def append(batch: DataFrame, _: int) -> None:
        rows = distinct_rows(batch)
        session = batch.sparkSession
        if history_exists(session, path):
            known = session.read.schema(rows.schema).parquet(path)
            requested = F.col("requested_at")
            known = known.filter(requested.between(*time_span(batch, requested))).select("fetch_id")
            rows = rows.join(known, "fetch_id", "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(path)
        if then:
            then(batch)

    with last_duplicate_key_wins(spark):
        stream = read_landing_zone(spark, landing).writeStream.foreachBatch(append)
        run_to_end(start_available_now(stream, checkpoint))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_available_now(writer, checkpoint: str):
    """Process everything landed so far, then stop (restartable from ``checkpoint``)."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_by(df: DataFrame, key: list[str], order, cols: list[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` (columns ``cols``)."""
    last = F.max_by(F.struct(*cols), order)
    return df.groupBy(*key).agg(last.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])
