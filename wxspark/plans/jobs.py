"""End-to-end jobs: ingest, summarise, refresh, resume and repair.

Each job reads its inputs, runs one lazy plan per output and writes with Spark's
own committers.  The history and the list of applied runs change in one commit, so
they never disagree, and every job first finishes a commit that an earlier one left
half done.  Replaying a batch changes nothing (the merge is idempotent), and the
summary is always recomputed from the written history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.operators.locations import DEFAULT_UNITS, request_urls
from wxspark.operators.merge import SEQ_COLUMNS, incoming_rows
from wxspark.operators.parse import decode_responses, distinct_fetches, failures, parse_responses, parsed, quarantined
from wxspark.operators.stats import repaired
from wxspark.operators.summary import daily_summary
from wxspark.schemas import (
    APPLIED_POLL_SCHEMA, HISTORY_COLUMNS, HISTORY_KEY, POLL_RUN_SCHEMA, RAW_RESPONSE_SCHEMA, UPDATED_COLUMNS,
)
from wxspark.session import checkpoint_frame, scratch_path
from wxspark.sinks.files import (
    Change,
    commit,
    finish_pending,
    history_exists,
    read_partitioned_history,
    rebuild_days,
    replace_table,
    upsert_history,
    write_partitioned_history,
)
from wxspark.sources.http import Service, Transport, land_answers, request_all


@dataclass(frozen=True)
class TablePaths:
    """Where a deployment keeps its tables (all folders on shared storage)."""

    history: str
    summary: str
    quarantine: str
    failures: str
    applied: str
    removed: str
    undone: str

    @classmethod
    def under(cls, root: str) -> "TablePaths":
        root = root.rstrip("/")
        return cls(
            history=f"{root}/weather_data",
            summary=f"{root}/daily_summary",
            quarantine=f"{root}/quarantine",
            failures=f"{root}/fetch_failures",
            applied=f"{root}/applied_polls",
            removed=f"{root}/removed_rows",
            undone=f"{root}/undone_rows",
        )


def init_history(history: DataFrame, paths: TablePaths) -> None:
    """Create the managed, day-partitioned history from a plain history table."""
    write_partitioned_history(history, paths.history)


def report_rejects(spark: SparkSession, raw: DataFrame, paths: TablePaths, decoded: DataFrame | None = None) -> None:
    """Append this batch's failed fetches and quarantined documents to their tables.

    Rejected rows are written apart from the history and never merged.  Both
    reports hold each ``fetch_id`` once, so replaying a batch adds nothing.
    """
    decoded = decoded if decoded is not None else decode_responses(raw)
    for rows, path in ((failures(decoded), paths.failures), (quarantined(decoded), paths.quarantine)):
        if history_exists(spark, path):
            known = spark.read.schema(rows.schema).parquet(path).select("fetch_id")
            rows = rows.join(known, "fetch_id", "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(path)


def decode_batch(raw: DataFrame) -> DataFrame:
    """Decode a batch of landed responses once, into a table in the shared folder.

    Failures, rejects and the merge each read the columns they need of it instead of
    parsing every body again; the table also lets a lost executor's work be recovered
    without re-reading the landing zone.
    """
    decoded, path = decode_responses(raw), scratch_path(raw.sparkSession, "decoded")
    decoded.write.parquet(path)
    return raw.sparkSession.read.schema(decoded.schema).parquet(path)


def ingest(
    spark: SparkSession, raw: DataFrame, poll_runs: DataFrame, paths: TablePaths, others: list[Change] | None = None
) -> None:
    """Merge landed responses into the history, reporting failures and rejects.

    Responses are read with a declared schema by the caller; parsing, unit
    conversion and the keyed merge run as Spark stages, and only the UTC days
    holding incoming keys are rewritten.  ``others`` are committed with the merge.
    """
    decoded = decode_batch(raw)
    report_rejects(spark, raw, paths, decoded)
    incoming = incoming_rows(parsed(decoded), poll_runs)
    upsert_history(spark, paths.history, incoming, others)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _recorded_as_applied(spark: SparkSession, runs: DataFrame, applied: DataFrame | None, paths: TablePaths) -> Change:
    """The list of applied runs with ``runs`` (``poll_id``) added, at the time of this commit.

    Before the first commit, the list starts from ``applied``.
    """
    finish_pending(spark, paths.history)
    known = spark.read.schema(APPLIED_POLL_SCHEMA).parquet(paths.applied) if history_exists(spark, paths.applied) else applied
    fresh = runs.select("poll_id").distinct()
    if known is not None:
        fresh = fresh.join(known, "poll_id", "left_anti")
    fresh = fresh.select("poll_id", F.lit(_utc_now()).cast("timestamp_ntz").alias("applied_at"))
    return Change(paths.applied, fresh if known is None else known.select("poll_id", "applied_at").unionByName(fresh))


def poll_and_store(
    spark: SparkSession,
    locations: DataFrame,
    poll_runs_path: str,
    landing: str,
    paths: TablePaths,
    units: str = DEFAULT_UNITS,
    transport: Transport | None = None,
    service: Service | None = None,
) -> int:
    """Request current conditions for every usable location and merge them into the history.

    The run is appended to the table at ``poll_runs_path``, with its units, before the first
    request, so no landed response can lack them.  It is recorded as applied together with the
    merge.  If the job stops after landing, :func:`resume_unapplied_polls` stores what it left.
    Its ``finished_at`` stays NULL: when a run ends is for the scheduler to record.

    Requests go over HTTP through ``transport``, or to a ``service`` that answers all of them as
    a table.  Returns the run's ``poll_id``.
    """
    known = history_exists(spark, poll_runs_path)
    runs = spark.read.schema(POLL_RUN_SCHEMA).parquet(poll_runs_path) if known else None
    poll_id = ((runs.agg(F.max("poll_id")).first()[0] or 0) if known else 0) + 1
    now = _utc_now()
    run = spark.createDataFrame([(poll_id, now, now, None, units, "schedule")], POLL_RUN_SCHEMA)
    run.write.mode("append").parquet(poll_runs_path)
    requests = request_urls(locations, units=units)
    answers = service(requests) if service else request_all(requests, transport)
    landed = land_answers(spark, answers, poll_id, landing)
    ingest(spark, landed, run, paths, [_recorded_as_applied(spark, run, None, paths)])
    return poll_id


#: Answers landed at a time, so that a stopped run keeps those it has.
REQUESTS_PER_LANDING = 10_000


def complete_last_poll(
    spark: SparkSession,
    locations: DataFrame,
    poll_runs_path: str,
    landing: str,
    transport: Transport | None = None,
    service: Service | None = None,
    requests_per_second: float = 50.0,
) -> DataFrame:
    """Ask only the locations that the latest started run has no answer for, and close the run.

    A fetch that did not fail is an answer, also if its document is rejected.  New answers land
    under the run's ``poll_id`` in portions, so a restart asks only what is still missing.
    ``finished_at`` is recorded after the last of them.

    Returns one row per location of the run: ``site_id``, ``poll_id``, whether it was ``asked`` now,
    and the ``http_status`` and ``outcome`` of its answer.  No run was started: no rows.
    """
    finish_pending(spark, poll_runs_path)
    runs = spark.read.schema(POLL_RUN_SCHEMA).parquet(poll_runs_path)
    run = runs.filter("started_at is not null").orderBy(F.desc("started_at"), F.desc("poll_id")).first()
    landed = spark.read.schema(RAW_RESPONSE_SCHEMA).parquet(landing)
    poll_id, units = (run.poll_id, run.units) if run else (None, DEFAULT_UNITS)
    requests = request_urls(locations.filter(F.lit(run is not None)), units=units)
    before = landed.agg(F.max("fetch_id")).first()[0] or 0
    answered = decode_responses(landed.filter(F.col("poll_id") == poll_id)).filter("outcome <> 'failed'")
    missing = checkpoint_frame(requests.join(answered, "site_id", "left_anti"))
    n_portions = -(-missing.count() // REQUESTS_PER_LANDING)
    for i in range(n_portions):
        portion = missing.filter(F.pmod(F.xxhash64("site_id"), F.lit(n_portions)) == i)
        answers = service(portion) if service else request_all(portion, transport, requests_per_second=requests_per_second)
        land_answers(spark, answers, poll_id, landing, after=before)
    if run:
        ended = F.when(F.col("poll_id") == poll_id, F.lit(_utc_now()).cast("timestamp_ntz")).otherwise(F.col("finished_at"))
        commit(spark, poll_runs_path, [Change(poll_runs_path, runs.withColumn("finished_at", ended))])
    now = spark.read.schema(RAW_RESPONSE_SCHEMA).parquet(landing).filter(F.col("poll_id") == poll_id)
    is_new = F.col("fetch_id") > before
    known = decode_responses(now).filter(is_new | (F.col("outcome") != "failed"))
    last = known.groupBy("site_id").agg(
        F.max_by(F.struct(is_new.alias("asked"), "http_status", "outcome"), F.struct("requested_at", "fetch_id")).alias("last")
    )
    return requests.join(last, "site_id").select("site_id", F.lit(poll_id).cast("bigint").alias("poll_id"), "last.*")


def repair_history(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """Bring rows stored in Celsius to Kelvin and take out rows with impossible values.

    Rows taken out are kept at ``paths.removed``, each with the checks it failed as
    ``violations``.  Both tables change in one commit.  Repairing again changes nothing.
    """
    finish_pending(spark, paths.history)
    stored = checkpoint_frame(repaired(read_partitioned_history(spark, paths.history, with_seq=True)).drop("day"))
    removed = stored.filter(F.size("violations") > 0)
    if history_exists(spark, paths.removed):
        removed = spark.read.schema(removed.schema).parquet(paths.removed).unionByName(removed)
    kept = Change(paths.history, stored.filter(F.size("violations") == 0).drop("violations"), by_day=True)
    commit(spark, paths.history, [kept, Change(paths.removed, removed)])
    return read_partitioned_history(spark, paths.history).drop("day")


def summarize(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """Rebuild the daily city summary from the stored history, replacing it whole."""
    finish_pending(spark, paths.history)
    history = read_partitioned_history(spark, paths.history)
    replace_table(daily_summary(history), paths.summary)
    return spark.read.parquet(paths.summary)


def scheduled_refresh(spark: SparkSession, raw: DataFrame, poll_runs: DataFrame, paths: TablePaths) -> DataFrame:
    """One recurring run: merge landed responses, then rebuild the summary from
    the merged history (written first, so the summary never sees half a merge)."""
    ingest(spark, raw, poll_runs, paths)
    return summarize(spark, paths)


def resume_unapplied_polls(
    spark: SparkSession,
    raw: DataFrame,
    poll_runs: DataFrame,
    applied_polls: DataFrame,
    paths: TablePaths,
) -> DataFrame:
    """Merge only responses of runs not yet recorded as applied, and record those runs with it.

    New runs are added to ``paths.applied``, so ``applied_polls`` may be that table itself.
    """
    finish_pending(spark, paths.history)
    pending = raw.join(applied_polls.select("poll_id"), "poll_id", "left_anti")
    ingest(spark, pending, poll_runs, paths, [_recorded_as_applied(spark, pending, applied_polls, paths)])
    return read_partitioned_history(spark, paths.history).drop("day")


def replay_applied_polls(
    spark: SparkSession, raw: DataFrame, poll_runs: DataFrame, applied_polls: DataFrame, paths: TablePaths
) -> DataFrame:
    """Merge the responses of runs already applied once more, after a decoder fix or a lost write.

    The history keeps the order of the response that last wrote each row, so an older response
    undoes no newer one, whichever run it belongs to.  Row and order are stored in one table and
    advance together.  Returns the 20 history columns with that order as ``requested_at`` and
    ``fetch_id``; both are NULL where no response is known to have written the row.
    """
    again = raw.join(applied_polls.select("poll_id"), "poll_id", "left_semi")
    ingest(spark, again, poll_runs, paths)
    return _with_order(spark, paths)


def _with_order(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """The history with the order of the response that last wrote each row."""
    stored = read_partitioned_history(spark, paths.history, with_seq=True)
    return stored.select(*HISTORY_COLUMNS, "value_seq.requested_at", "value_seq.fetch_id")


def undo_applied_polls(
    spark: SparkSession, raw: DataFrame, poll_runs: DataFrame, applied_polls: DataFrame,
    since: datetime, until: datetime, paths: TablePaths,
) -> DataFrame:
    """Take the runs applied from ``since`` to before ``until`` (UTC) back out of the history.

    A row that such a run wrote last keeps its name and gets the values of the latest response
    among the other applied runs.  Without one the row is taken out and kept at ``paths.undone``.
    The runs leave the list of applied ones in the same commit, so that
    :func:`resume_unapplied_polls` merges them afresh.  Undoing them again changes nothing.

    Returns what :func:`replay_applied_polls` does.
    """
    finish_pending(spark, paths.history)
    low, high = (F.lit(t.isoformat()).cast("timestamp_ntz") for t in (since, until))
    is_undone = (F.col("applied_at") >= low) & (F.col("applied_at") < high)
    kept_runs = checkpoint_frame(applied_polls.select("poll_id", "applied_at").filter(~is_undone))
    undone_runs = applied_polls.filter(is_undone).select("poll_id")
    fetches = raw.join(undone_runs, "poll_id", "left_semi").select("fetch_id", F.lit(True).alias("undone")).distinct()
    others = incoming_rows(parse_responses(raw.join(kept_runs, "poll_id", "left_semi")), poll_runs)
    last = others.groupBy(*HISTORY_KEY).agg(F.max_by(F.struct(*UPDATED_COLUMNS, "seq"), "seq").alias("last"))
    stored = read_partitioned_history(spark, paths.history, with_seq=True).drop("day")
    marked = checkpoint_frame(stored.withColumn("fetch_id", F.col("value_seq.fetch_id")).join(fetches, "fetch_id", "left").drop("fetch_id"))
    hit = checkpoint_frame(marked.filter("undone").drop("undone").join(last, HISTORY_KEY, "left"))
    rebuilt = hit.filter("last is not null").select(
        *HISTORY_KEY, "city_name", *[F.col("last").getField(c).alias(c) for c in UPDATED_COLUMNS],
        "name_seq", F.col("last.seq").alias("value_seq"),
    )
    rows = marked.filter("undone is null").select(*HISTORY_COLUMNS, *SEQ_COLUMNS).unionByName(rebuilt)
    taken_out = hit.filter("last is null").select(*HISTORY_COLUMNS, *SEQ_COLUMNS)
    if history_exists(spark, paths.undone):
        taken_out = spark.read.schema(taken_out.schema).parquet(paths.undone).unionByName(taken_out)
    commit(spark, paths.history, [
        Change(paths.history, rows, by_day=True), Change(paths.applied, kept_runs), Change(paths.undone, taken_out),
    ])
    return _with_order(spark, paths)


def prune_responses(spark: SparkSession, raw: DataFrame, applied_polls: DataFrame, landing: str) -> DataFrame:
    """Shrink the landed responses to those that later merges, replays and rebuilds still need.

    Runs not yet applied keep every fetch.  Of the others, a place and time needs its first
    response (for the name) and its last (for the values); rejected documents stay too, since a
    mended decoder may read them.  The table at ``landing`` is replaced as a whole.
    """
    finish_pending(spark, landing)
    is_applied = applied_polls.select("poll_id", F.lit(True).alias("applied")).distinct()
    decoded = checkpoint_frame(decode_responses(raw).join(is_applied, "poll_id", "left"))
    order = F.struct("requested_at", "fetch_id")
    ends = decoded.filter("applied and outcome = 'ok'").groupBy(*HISTORY_KEY).agg(
        F.min_by("fetch_id", order).alias("first"), F.max_by("fetch_id", order).alias("last")
    )
    needed = decoded.filter("applied is null or outcome = 'rejected'").select("fetch_id").union(
        ends.select(F.explode(F.array("first", "last")))
    )
    kept = distinct_fetches(raw.join(needed.distinct(), "fetch_id", "left_semi")).select(*raw.columns)
    commit(spark, landing, [Change(landing, kept)])
    return spark.read.schema(RAW_RESPONSE_SCHEMA).parquet(landing)


def rebuild_history_days(
    spark: SparkSession, raw: DataFrame, poll_runs: DataFrame, days: list, paths: TablePaths
) -> DataFrame:
    """Rebuild the chosen UTC days of the history from the landed responses alone."""
    incoming = incoming_rows(parse_responses(raw), poll_runs)
    rebuild_days(spark, paths.history, incoming, days)
    return read_partitioned_history(spark, paths.history).drop("day")

