"""History jobs and reports against the row-by-row merge in brute_force."""

import datetime as dt
import math
from collections import defaultdict

from tests import brute_force as bf
from tests.conftest import assert_same_rows, data_dir, same_value
from wxspark.operators.summary import complete_rows
from wxspark.plans import catalog
from wxspark.sources.tables import read_table

KEY = ["latitude", "longitude", "dt"]


def _inputs(spark, folder):
    stored = [r.asDict() for r in read_table(spark, folder, "weather_data").collect()]
    raw = [r.asDict() for r in read_table(spark, folder, "raw_responses").collect()]
    units = {r["poll_id"]: r["units"] for r in read_table(spark, folder, "poll_runs").collect()}
    return stored, raw, units


def test_resume_merges_only_unapplied_runs(spark):
    folder = data_dir("sf0.01")
    stored, raw, units = _inputs(spark, folder)
    applied = {r["poll_id"] for r in read_table(spark, folder, "applied_polls").collect()}
    want = bf.ingest(stored, [r for r in raw if r["poll_id"] not in applied], units)
    got = [r.asDict() for r in catalog.resume_unapplied_polls(spark, folder).collect()]
    assert_same_rows(got, want, KEY)


def test_rebuild_replaces_only_chosen_days(spark):
    folder = data_dir("sf0.01")
    stored, raw, units = _inputs(spark, folder)
    days = set(catalog.DEFAULT_REBUILD_DAYS)

    def on_days(t):
        return (dt.date(1970, 1, 1) + dt.timedelta(days=t // 86400)) in days

    fresh = [r for r in bf.ingest([], raw, units) if on_days(r["dt"])]
    want = [r for r in stored if not on_days(r["dt"])] + fresh
    got = [r.asDict() for r in catalog.rebuild_history_days(spark, folder).collect()]
    assert_same_rows(got, want, KEY)


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and same_value(a, b, rel=0, abs_tol=0))


def test_change_log_and_name_changes(spark):
    folder = data_dir("sf0.01")
    stored, raw, units = _inputs(spark, folder)
    merged = {tuple(r[k] + 0.0 if isinstance(r[k], float) else r[k] for k in KEY): r for r in bf.ingest(stored, raw, units)}
    old = {tuple(r[k] for k in KEY): r for r in stored}
    incoming = defaultdict(list)
    seen = {}
    for r in raw:
        seen.setdefault(r["fetch_id"], r)
    for r in seen.values():
        outcome, f = bf.decode(r)
        if outcome == "ok":
            incoming[(f["latitude"], f["longitude"], f["dt"])].append((r["requested_at"], r["fetch_id"], f["city_name"]))
    want_log, want_names = [], []
    for key, rows in incoming.items():
        rows.sort()
        new = merged[key]
        if key in old:
            diff = sorted(c for c in bf.STORED if c not in KEY and not _same(old[key][c], new[c]))
            change = "update" if diff else "unchanged"
        else:
            diff, change = None, "insert"
        want_log.append(dict(zip(KEY, key), change=change, n_incoming=len(rows), last_fetch_id=rows[-1][1], changed_columns=diff))
        last_name = rows[-1][2]
        if new["city_name"] != last_name:
            names = {n for *_, n in rows if n is not None} | ({old[key]["city_name"]} - {None} if key in old else set())
            want_names.append(dict(zip(KEY, key), kept_name=new["city_name"], last_name=last_name, n_names=len(names)))
    got_log = [r.asDict() for r in catalog.upsert_change_log(spark, folder).collect()]
    assert_same_rows(got_log, want_log, KEY)
    got_names = [r.asDict() for r in catalog.name_changes(spark, folder).collect()]
    assert_same_rows(got_names, want_names, KEY)


def test_gap_fill_interpolates_between_hours(spark):
    folder = data_dir("sf0.01")
    hours = defaultdict(list)
    for r in complete_rows(read_table(spark, folder, "weather_data")).collect():
        hours[(r["latitude"], r["longitude"], r["dt"] - r["dt"] % 3600)].append(r["temp"] - 273.15)
    by_place = defaultdict(dict)
    for (la, lo, h), v in hours.items():
        by_place[(la, lo)][h] = sum(v) / len(v)
    want = []
    for (la, lo), series in by_place.items():
        known = sorted(series)
        for h in range(known[0], known[-1] + 1, 3600):
            if h in series:
                val, filled = series[h], False
            else:
                import bisect

                i = bisect.bisect(known, h)
                h0, h1 = known[i - 1], known[i]
                v0, v1 = series[h0], series[h1]
                val, filled = v0 + (v1 - v0) * ((h - h0) / (h1 - h0)), True
            want.append({"latitude": la, "longitude": lo, "hour_start": dt.datetime(1970, 1, 1) + dt.timedelta(seconds=h),
                         "temp_celsius": val, "filled": filled})
    got = [r.asDict() for r in catalog.hourly_series_gap_fill(spark, folder).collect()]
    assert_same_rows(got, want, ["latitude", "longitude", "hour_start"])


def test_site_groups_are_connected_components(spark):
    folder = data_dir("sf0.01")
    locs = [r.asDict() for r in read_table(spark, folder, "locations").collect()]
    parent = {r["site_id"]: r["site_id"] for r in locs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_coord = defaultdict(list)
    for r in locs:
        la, lo = r["lat"], r["lon"]
        if la is not None and lo is not None and not math.isnan(la) and not math.isnan(lo) and abs(la) <= 90 and abs(lo) <= 180:
            by_coord[(la, lo)].append(r["site_id"])
    by_loc = defaultdict(set)
    for r in catalog.parse_responses(spark, folder).collect():
        if r["location_id"] is not None and r["site_id"] in parent:
            by_loc[r["location_id"]].add(r["site_id"])
    for group in list(by_coord.values()) + [sorted(s) for s in by_loc.values()]:
        for s in group[1:]:
            union(group[0], s)
    roots = {s: find(s) for s in parent}
    sizes = defaultdict(int)
    for s in roots.values():
        sizes[s] += 1
    want = [{"site_id": s, "group_id": g, "group_size": sizes[g]} for s, g in roots.items()]
    got = [r.asDict() for r in catalog.site_groups(spark, folder).collect()]
    assert_same_rows(got, want, ["site_id"])
