"""Operational reports against brute-force versions built on the row-by-row decoder."""

import json
from collections import defaultdict

from tests import brute_force as bf
from tests.conftest import data_dir
from wxspark.plans import catalog
from wxspark.sources.tables import read_table


def _distinct_raw(spark, folder):
    seen = {}
    for r in read_table(spark, folder, "raw_responses").collect():
        seen.setdefault(r["fetch_id"], r.asDict())
    return list(seen.values())


def test_missing_field_profile(spark):
    folder = data_dir("sf0.01")
    bodies = []
    for r in _distinct_raw(spark, folder):
        if r["http_status"] is not None and 200 <= r["http_status"] <= 399:
            doc = bf.load(r["body"])
            if doc is not None:
                bodies.append(doc)
    got = {r["field"]: r for r in catalog.missing_field_profile(spark, folder).collect()}
    assert len(got) == 31
    for name, path, _, _ in bf.FIELDS:
        absent = sum(1 for d in bodies if bf.lookup(d, path) is bf.MISSING)
        null = sum(1 for d in bodies if bf.lookup(d, path) is None)
        assert (got[name]["n_bodies"], got[name]["n_absent"], got[name]["n_null"]) == (len(bodies), absent, null), name


KNOWN = {
    "coord", "coord.lon", "coord.lat", "weather", "weather[]", "weather[].id", "weather[].main",
    "weather[].description", "weather[].icon", "base", "main", "main.temp", "main.feels_like", "main.temp_min",
    "main.temp_max", "main.pressure", "main.humidity", "main.sea_level", "main.grnd_level", "visibility", "wind",
    "wind.speed", "wind.deg", "wind.gust", "rain", "rain.1h", "clouds", "clouds.all", "dt", "sys", "sys.type",
    "sys.id", "sys.country", "sys.sunrise", "sys.sunset", "timezone", "id", "name", "cod",
}


def _paths(node, prefix=""):
    if isinstance(node, dict):
        for k, v in node.items():
            p = k if prefix == "" else f"{prefix}.{k}"
            yield p
            yield from _paths(v, p)
    elif isinstance(node, list):
        for v in node:
            yield f"{prefix}[]"
            yield from _paths(v, f"{prefix}[]")


def test_response_schema_drift(spark):
    folder = data_dir("odd")
    want = defaultdict(lambda: [0, None])
    for r in _distinct_raw(spark, folder):
        if r["http_status"] is None or not 200 <= r["http_status"] <= 399:
            continue
        doc = bf.load(r["body"])
        if doc is None:
            continue
        for p in set(_paths(doc)) - KNOWN:
            want[p][0] += 1
            t = r["requested_at"]
            want[p][1] = t if want[p][1] is None else min(want[p][1], t)
    got = {r["path"]: [r["n_bodies"], r["first_requested_at"]] for r in catalog.response_schema_drift(spark, folder).collect()}
    assert got == dict(want)


def test_unresponsive_sites(spark):
    folder = data_dir("sf0.01")
    by_site = defaultdict(list)
    for r in _distinct_raw(spark, folder):
        by_site[r["site_id"]].append((r["requested_at"], r["fetch_id"], bf.decode(r)[0] == "ok"))
    cities = {r["site_id"]: r["city"] for r in read_table(spark, folder, "locations").collect()}
    want = {}
    for site, fetches in by_site.items():
        if site not in cities:
            continue
        recent = sorted(fetches)[-3:]
        if not any(ok for *_, ok in recent):
            oks = [t for t, _, ok in fetches if ok]
            want[site] = (cities[site], len(recent), max(oks) if oks else None)
    got = {r["site_id"]: (r["city"], r["n_recent"], r["last_success_at"]) for r in catalog.unresponsive_sites(spark, folder).collect()}
    assert got == want
