"""Streaming jobs: restarts over a landing zone split into files in landing order."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from wxspark.operators import merge, parse
from wxspark.plans import catalog, jobs
from wxspark.schemas import RAW_RESPONSE_SCHEMA
from wxspark.sources.tables import read_table
from wxspark.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def landing(spark):
    """sf0.01 responses written as four landing files, in landing-time order."""
    folder = data_dir("sf0.01")
    raw = read_table(spark, folder, "raw_responses")
    zone = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = [r[0] for r in raw.selectExpr("percentile_approx(landed_at, array(0.25, 0.5, 0.75))").collect()][0]
    edges = [dt.datetime(1970, 1, 1)] + list(bounds) + [dt.datetime(2100, 1, 1)]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = raw.filter((F.col("landed_at") >= F.lit(lo)) & (F.col("landed_at") < F.lit(hi)))
        part.coalesce(1).write.parquet(f"{zone}/all/part{i}")
    return zone, folder


def _stage(zone, target, parts):
    """Copy some of the landing files to the folder ``target``."""
    os.makedirs(target, exist_ok=True)
    for i in parts:
        for f in glob.glob(f"{zone}/all/part{i}/*.parquet"):
            shutil.copy(f, f"{target}/part{i}.parquet")
    return target


def _out_of_order(zone, job):
    """Run ``job(landing, out, checkpoint)`` on the last file, then again when the others land."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job(_stage(zone, f"{root}/landing", [3]), f"{root}/out", f"{root}/ck")
    return job(_stage(zone, f"{root}/landing", [0, 1, 2]), f"{root}/out", f"{root}/ck")


def test_refresh_after_restart_equals_batch_refresh(spark, landing):
    zone, folder = landing
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = jobs.TablePaths.under(root)
    jobs.init_history(read_table(spark, folder, "weather_data"), paths)
    stream_jobs.init_summary(spark, paths)
    runs = read_table(spark, folder, "poll_runs")
    ckpt = f"{root}/_checkpoint"
    stream_jobs.refresh(spark, _stage(zone, f"{root}/landing", [0, 1]), runs, paths, ckpt, 1)
    got = stream_jobs.refresh(spark, _stage(zone, f"{root}/landing", [2, 3]), runs, paths, ckpt, 1)
    want = catalog.scheduled_refresh(spark, folder)
    assert_same_rows(
        [r.asDict() for r in got.collect()], [r.asDict() for r in want.collect()], ["city_name", "day"]
    )


def test_latest_conditions_follow_request_order(spark, landing):
    zone, folder = landing
    runs = read_table(spark, folder, "poll_runs")
    got = _out_of_order(zone, lambda landed, *paths: stream_jobs.latest_conditions(spark, landed, runs, *paths))
    parsed = parse.parse_responses(read_table(spark, folder, "raw_responses"))
    want = (
        parsed.groupBy("site_id")
        .agg(F.max_by("fetch_id", F.struct("requested_at", "fetch_id")).alias("fetch_id"))
    )
    assert_same_rows(
        [{"site_id": r["site_id"], "fetch_id": r["fetch_id"]} for r in got.collect()],
        [r.asDict() for r in want.collect()],
        ["site_id"],
    )


def test_dedupe_lands_each_fetch_once(spark, landing):
    zone, folder = landing
    got = _out_of_order(zone, lambda *paths: stream_jobs.dedupe_responses(spark, *paths))
    raw = read_table(spark, folder, "raw_responses")
    assert got.count() == got.select("fetch_id").distinct().count() == raw.select("fetch_id").distinct().count()


def test_failure_alerts_match_batch_counts(spark, landing):
    zone, folder = landing
    got = _out_of_order(zone, lambda *paths: stream_jobs.failure_alerts(spark, *paths))
    outcomes = parse.fetch_outcomes(read_table(spark, folder, "raw_responses"))
    want = (
        outcomes.filter("outcome != 'ok'")
        .groupBy("site_id", F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_bad"))
        .filter("n_bad >= 3")
    )
    assert_same_rows([r.asDict() for r in got.collect()], [r.asDict() for r in want.collect()], ["site_id", "hour_start"])


def _reading(fetch_id, hour, temp, sections=', "wind": {}, "clouds": {}, "sys": {}'):
    """A landed response made up for the test; without ``sections`` it is rejected."""
    at = dt.datetime(2024, 3, 10) + dt.timedelta(hours=hour)
    seconds = int((at - dt.datetime(1970, 1, 1)).total_seconds())
    body = f'{{"coord": {{"lon": 1, "lat": 2}}, "weather": [{{}}], "main": {{"temp": {temp}}}{sections}, "dt": {seconds}, "name": "Town"}}'
    return fetch_id, 1, 1, at, 200, None, body, at


def test_hourly_windows_close_on_accepted_readings_only(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = spark.createDataFrame([(1, "metric")], "poll_id long, units string")
    landings = [
        [_reading(1, 0, 10), _reading(2, 0.5, 20), _reading(2, 0.5, 20), _reading(3, 90_000, 0, sections="")],
        [_reading(4, 1, 30), _reading(1, 0, 10)],
        [_reading(5, 4, 40)],
    ]
    for rows in landings:
        spark.createDataFrame(rows, RAW_RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        means = stream_jobs.hourly_window_means(spark, f"{root}/landing", runs, f"{root}/out", f"{root}/checkpoint")
    got = {(r.window_start, r.window_end): (r.city_name, r.avg_temp_kelvin, r.n_obs) for r in means.collect()}
    start, hour = dt.datetime(2024, 3, 10), dt.timedelta(hours=1)
    assert got == {
        (start, start + hour): ("Town", pytest.approx(288.15), 2),
        (start + hour, start + 2 * hour): ("Town", pytest.approx(303.15), 1),
    }


def test_records_alert_once_when_their_response_lands(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = spark.createDataFrame([(1, "metric")], "poll_id long, units string")
    stored = [(2.0, 1.0, 280.0 + i) for i in range(10)] + [(2.0, 1.0, x) for x in (10.0, None, float("nan"))]
    history = spark.createDataFrame(stored, "latitude double, longitude double, temp double")
    landings = [
        [_reading(1, 5, 20), _reading(2, 5, 16), _reading(3, 5, 15.852), _reading(4, 5, 500)],
        [_reading(1, 5, 20), _reading(5, 5, 10), _reading(6, 1, 0), _reading(7, 1, 0, sections="")],
        [_reading(6, 1, 0), _reading(8, 6, 21)],
    ]
    for rows in landings:
        spark.createDataFrame(rows, RAW_RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        args = (spark, f"{root}/landing", runs, history, f"{root}/out", f"{root}/checkpoint")
        alerts = stream_jobs.record_alerts(*args)
    got = sorted((r.fetch_id, r.record, r.temp_kelvin, r.record_kelvin) for r in alerts.collect())
    assert got == [
        (1, "high", pytest.approx(293.15), 289.0),
        (2, "high", pytest.approx(289.15), 289.0),
        (6, "low", pytest.approx(273.15), 280.0),
        (8, "high", pytest.approx(294.15), 289.0),
    ]
    assert stream_jobs.temperature_records(history, min_readings=11).count() == 0


def test_record_alerts_equal_those_of_one_batch(spark, landing):
    zone, folder = landing
    history, runs = read_table(spark, folder, "weather_data"), read_table(spark, folder, "poll_runs")
    got = _out_of_order(zone, lambda landed, *paths: stream_jobs.record_alerts(spark, landed, runs, history, *paths))
    stored = {}
    for row in history.select("latitude", "longitude", "temp").collect():
        if row.temp is not None and 173.15 <= row.temp <= 343.15:
            stored.setdefault((row.latitude, row.longitude), []).append(row.temp)
    want = {}
    for row in merge.to_stored_units(parse.parse_responses(read_table(spark, folder, "raw_responses")), runs).collect():
        temps = stored.get((row.latitude, row.longitude), [])
        if len(temps) >= 10 and row.temp is not None and 173.15 <= row.temp <= 343.15:
            if row.temp > max(temps) + 0.005 or row.temp < min(temps) - 0.005:
                want[row.fetch_id] = "high" if row.temp > max(temps) else "low"
    rows = got.collect()
    assert want and len(rows) == len(want) and {r.fetch_id: r.record for r in rows} == want
