"""Jobs that are stopped, repeated or started on nothing end with the tables of one clean run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxspark.functions.time import ntz_to_epoch_seconds
from wxspark.operators.stats import sigma_clipped_daily_means
from wxspark.plans import jobs
from wxspark.session import scratch_path
from wxspark.sinks import files
from wxspark.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.001")
    return {n: read_table(spark, folder, n).cache() for n in ("raw_responses", "poll_runs", "weather_data", "applied_polls")}


def rows(df):
    return sorted(map(str, df.collect()))


def managed(spark, tables):
    paths = jobs.TablePaths.under(scratch_path(spark, "recovery"))
    jobs.init_history(tables["weather_data"], paths)
    return paths


def test_stopped_swap_is_finished_by_the_next_job(spark, tables, monkeypatch):
    clean, stopped = managed(spark, tables), managed(spark, tables)
    batch = tables["raw_responses"], tables["poll_runs"]
    jobs.ingest(spark, *batch, clean)
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt

        m.setattr(files, "_swap_in", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.ingest(spark, *batch, stopped)
    jobs.ingest(spark, batch[0].limit(0), batch[1], stopped)
    read = lambda paths: rows(files.read_partitioned_history(spark, paths.history, with_seq=True))
    assert read(stopped) == read(clean)


def test_history_and_applied_runs_never_disagree(spark, tables, monkeypatch):
    """A stop before, between or after the tables of a commit leaves all old or all new to the next job."""
    clean = managed(spark, tables)
    batch = tables["raw_responses"], tables["poll_runs"], tables["applied_polls"]
    want = rows(jobs.resume_unapplied_polls(spark, *batch, clean))
    runs = lambda paths: rows(spark.read.parquet(paths.applied).select("poll_id"))
    overwrite = files._overwrite
    for n_done in (0, 1):
        paths, done = managed(spark, tables), []

        def stop_after(*change):
            if len(done) == n_done:
                raise KeyboardInterrupt
            done.append(overwrite(*change))

        with monkeypatch.context() as m:
            m.setattr(files, "_overwrite", stop_after)
            with pytest.raises(KeyboardInterrupt):
                jobs.resume_unapplied_polls(spark, *batch, paths)
        jobs.summarize(spark, paths)
        assert rows(files.read_partitioned_history(spark, paths.history).drop("day")) == want
        assert runs(paths) == runs(clean)


def test_resuming_and_replaying_change_nothing(spark, tables):
    paths = managed(spark, tables)
    batch = tables["raw_responses"], tables["poll_runs"]
    first = rows(jobs.resume_unapplied_polls(spark, *batch, tables["applied_polls"], paths))
    reports = [rows(spark.read.parquet(p)) for p in (paths.applied, paths.failures, paths.quarantine)]
    applied = spark.read.parquet(paths.applied)
    assert rows(jobs.resume_unapplied_polls(spark, *batch, applied, paths)) == first
    assert [rows(spark.read.parquet(p)) for p in (paths.applied, paths.failures, paths.quarantine)] == reports
    pending = batch[0].join(tables["applied_polls"], "poll_id", "left_anti").select(*batch[0].columns)
    jobs.ingest(spark, pending, batch[1], paths)
    assert [rows(spark.read.parquet(p)) for p in (paths.failures, paths.quarantine)] == reports[1:]


def test_first_ingest_into_an_empty_history(spark, tables):
    paths, other = (jobs.TablePaths.under(scratch_path(spark, "recovery")) for _ in range(2))
    jobs.init_history(tables["weather_data"].limit(0), paths)
    for own in (paths, other):
        jobs.ingest(spark, tables["raw_responses"], tables["poll_runs"], own)
    read = lambda own: rows(files.read_partitioned_history(spark, own.history))
    assert read(paths) == read(other) != []


def test_equal_readings_are_never_clipped(spark, tables):
    one = tables["weather_data"].filter("wind_gust is not null and visibility is not null").dropna().limit(1)
    same = one.select(F.explode(F.sequence(F.lit(0), F.lit(299))).alias("place"), *(c for c in one.columns))
    same = same.select("*", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("hour"))
    same = same.withColumns({
        "city_name": F.col("place").cast("string"), "temp": 280 + F.col("place") / 7,
        "dt": F.lit(1_710_028_800).cast("bigint") + F.col("hour") * 3600,
    }).drop("place", "hour")
    got = sigma_clipped_daily_means(same).collect()
    assert len(got) == 300 and all(r.n_kept == 6 and r.n_dropped == 0 for r in got)


def test_time_differences_ignore_clock_changes(spark):
    """The session runs in New York, whose clocks moved an hour on 10 March 2024."""
    times = [dt.datetime(2024, 3, 10, 1, 45), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 15, 0, 999_999), dt.datetime(1969, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(ntz_to_epoch_seconds("t").alias("s"))
    assert [r.s for r in df.collect()] == [int((t.replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds()) for t in times]
