"""Fetch-outcome reports against brute-force versions built on the row-by-row decoder."""

import datetime as dt
import math
from collections import defaultdict

from tests import brute_force as bf
from tests.conftest import assert_same_rows, data_dir
from wxspark.plans import catalog
from wxspark.sources.tables import read_table


def _fetches(spark, folder):
    seen = {}
    for r in read_table(spark, folder, "raw_responses").collect():
        seen.setdefault(r["fetch_id"], r.asDict())
    return [(r, bf.decode(r)) for r in seen.values()]


def _secs(a, b):
    return math.floor((a - b).total_seconds())


def test_poll_run_health(spark):
    folder = data_dir("odd")
    counts = defaultdict(lambda: {"n_fetches": 0, "n_ok": 0, "n_rejected": 0, "n_failed": 0})
    for r, (outcome, _) in _fetches(spark, folder):
        c = counts[r["poll_id"]]
        c["n_fetches"] += 1
        c[{"ok": "n_ok", "rejected": "n_rejected", "failed": "n_failed"}[outcome]] += 1
    applied = {r["poll_id"] for r in read_table(spark, folder, "applied_polls").collect()}
    want = []
    for p in read_table(spark, folder, "poll_runs").collect():
        state = "not_started" if p["started_at"] is None else "stopped" if p["finished_at"] is None else "finished"
        want.append({
            "poll_id": p["poll_id"],
            "start_delay_seconds": None if p["started_at"] is None else _secs(p["started_at"], p["scheduled_for"]),
            "duration_seconds": None if p["started_at"] is None or p["finished_at"] is None else _secs(p["finished_at"], p["started_at"]),
            "state": state, "applied": p["poll_id"] in applied, **counts[p["poll_id"]],
        })
    got = [r.asDict() for r in catalog.poll_run_health(spark, folder).collect()]
    assert_same_rows(got, want, ["poll_id"])


def test_site_failure_rates(spark):
    folder = data_dir("odd")
    per = defaultdict(list)
    for r, (outcome, _) in _fetches(spark, folder):
        per[r["site_id"]].append((r["requested_at"], r["fetch_id"], outcome, r["http_status"]))
    want = []
    for site, rows in per.items():
        n_failed = sum(1 for *_, o, _ in rows if o == "failed")
        n_rej = sum(1 for *_, o, _ in rows if o == "rejected")
        want.append({"site_id": site, "n_fetches": len(rows), "n_failed": n_failed, "n_rejected": n_rej,
                     "failure_rate": (n_failed + n_rej) / len(rows), "last_http_status": max(rows)[3]})
    got = [r.asDict() for r in catalog.site_failure_rates(spark, folder).collect()]
    assert_same_rows(got, want, ["site_id"])


def test_stale_responses_and_condition_frequency(spark):
    folder = data_dir("sf0.01")
    stale, last = [], {}
    for r, (outcome, f) in _fetches(spark, folder):
        if outcome != "ok":
            continue
        age = math.floor((r["requested_at"] - dt.datetime(1970, 1, 1)).total_seconds() - f["dt"])
        if age > 7200:
            stale.append({"fetch_id": r["fetch_id"], "site_id": r["site_id"], "dt": f["dt"], "requested_at": r["requested_at"], "age_seconds": age})
        key = (f["latitude"], f["longitude"], f["dt"])
        order = (r["requested_at"], r["fetch_id"])
        if key not in last or order > last[key][0]:
            last[key] = (order, f["city_name"], f["weather_main"], f["dt"])
    assert_same_rows([r.asDict() for r in catalog.stale_responses(spark, folder).collect()], stale, ["fetch_id"])
    freq = defaultdict(int)
    for _, city, main, t in last.values():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=t // 86400)
        freq[(city, day.replace(day=1), main)] += 1
    want = [{"city_name": c, "month": m, "weather_main": w, "n_obs": n} for (c, m, w), n in freq.items()]
    got = [r.asDict() for r in catalog.condition_frequency(spark, folder).collect()]
    assert_same_rows(got, want, ["city_name", "month", "weather_main"])


def test_summary_delta_kinds(spark):
    folder = data_dir("sf0.01")
    got = catalog.summary_delta(spark, folder).collect()
    old = {(r.city_name, r.day): r for r in catalog.daily_summary(spark, folder).collect()}
    new = {(r.city_name, r.day): r for r in catalog.scheduled_refresh(spark, folder).collect()}
    for r in got:
        k = (r.city_name, r.day)
        assert r.change == ("added" if k not in old else "removed" if k not in new else "changed")
    added = {k for k in new if k not in old}
    removed = {k for k in old if k not in new}
    assert {(r.city_name, r.day) for r in got if r.change == "added"} == added
    assert {(r.city_name, r.day) for r in got if r.change == "removed"} == removed
