"""Fetching with an injected transport (no network), and request addresses."""

import tempfile
from decimal import Decimal

from tests.conftest import data_dir
from wxspark.operators import locations as loc_ops
from wxspark.operators.parse import decode_responses
from wxspark.plans import jobs
from wxspark.sinks.files import read_partitioned_history
from wxspark.sources.http import fetch_responses
from wxspark.sources.tables import read_table


def fake_transport(url, timeout):
    """Made-up service answers for the test: one success, one error status, one transport error."""
    if "lat=10" in url:
        return 200, '{"coord":{"lon":20,"lat":10},"weather":[{}],"main":{"temp":280},"wind":{},"clouds":{},"sys":{},"dt":5}', None
    if "lat=11" in url:
        return 401, '{"cod":401}', f"HTTPError: 401 for url: {url}"
    return None, None, f"ConnectionError: refused (url: {url})"


def test_fetch_lands_each_request_once_without_key(spark, monkeypatch):
    monkeypatch.setenv("WXSPARK_API_KEY", "made-up-key-123")
    locs = spark.createDataFrame([(1, 10.0, 20.0), (2, 11.0, 20.0), (3, 12.0, 20.0)], "site_id long, lat double, lon double")
    urls = loc_ops.request_urls(locs)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    landed = fetch_responses(spark, urls, 7, landing, transport=fake_transport, partitions=2)
    rows = {r.site_id: r for r in landed.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].http_status == 200 and rows[2].http_status == 401 and rows[3].http_status is None
    for r in rows.values():
        assert "made-up-key-123" not in str(r.asDict())
    outcomes = {r.site_id: r.outcome for r in decode_responses(landed).collect()}
    assert outcomes == {1: "ok", 2: "failed", 3: "failed"}


def test_polled_celsius_is_stored_as_kelvin(spark):
    def answer(url, timeout):
        """Made-up service answer for the test, in the units the address asks for."""
        temp = 20 if "units=metric" in url else 293.15
        return 200, f'{{"coord":{{"lon":20,"lat":10}},"weather":[{{}}],"main":{{"temp":{temp}}},"wind":{{}},"clouds":{{}},"sys":{{}},"dt":5}}', None

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = jobs.TablePaths.under(root)
    locs = spark.createDataFrame([(1, 10.0, 20.0)], "site_id long, lat double, lon double")
    ids = [
        jobs.poll_and_store(spark, locs, f"{root}/poll_runs", f"{root}/landing", paths, units, answer)
        for units in ("metric", "standard")
    ]
    stored = read_partitioned_history(spark, paths.history).collect()
    assert ids == [1, 2] and [round(r.temp, 6) for r in stored] == [293.15]
    assert spark.read.parquet(f"{root}/poll_runs").count() == 2


def _plain(x):
    if x == 0:
        return "0"
    t = format(Decimal(repr(x)), "f")
    return t.rstrip("0").rstrip(".") if "." in t else t


def test_request_urls_use_shortest_plain_coordinates(spark):
    folder = data_dir("sf0.01")
    locs = [r.asDict() for r in read_table(spark, folder, "locations").collect()]
    want = {}
    for r in locs:
        lat, lon = r["lat"], r["lon"]
        if lat is None or lon is None or lat != lat or lon != lon or abs(lat) > 90 or abs(lon) > 180:
            continue
        want[r["site_id"]] = f"https://api.wx-feed.example/data/2.5/weather?lat={_plain(lat)}&lon={_plain(lon)}&units=metric"
    got = {r.site_id: r.url for r in loc_ops.request_urls(read_table(spark, folder, "locations")).collect()}
    assert got == want
    tiny = spark.createDataFrame([(1, 0.0001, -0.0)], "site_id long, lat double, lon double")
    assert loc_ops.request_urls(tiny).first().url.endswith("lat=0.0001&lon=0&units=metric")
