"""Replays, repairs, outcomes and summary versions against row-by-row versions of their rules."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from tests import brute_force as bf
from tests.conftest import assert_same_rows, data_dir, same_value
from wxspark.operators import stats, versions
from wxspark.operators.merge import with_recorded_order
from wxspark.plans import catalog, jobs
from wxspark.schemas import ANALYSIS_COLUMNS, HISTORY_SCHEMA, SUMMARY_MEASURES
from wxspark.session import scratch_path
from wxspark.sinks import files
from wxspark.sources.tables import read_table

KEY = ["latitude", "longitude", "dt"]
TEMPERATURES = ["temp", "feels_like", "temp_min", "temp_max"]
FOLDER = data_dir("sf0.001")


def rows_of(spark, name):
    return [r.asDict() for r in read_table(spark, FOLDER, name).collect()]


@pytest.fixture(scope="module")
def tables(spark):
    names = ("weather_data", "raw_responses", "poll_runs", "applied_polls", "history_writes", "poll_schedule")
    found = {name: rows_of(spark, name) for name in names}
    found["units"] = {r["poll_id"]: r["units"] for r in found["poll_runs"]}
    return found


def key_of(row):
    return row["latitude"] + 0.0, row["longitude"] + 0.0, row["dt"]


def incoming(tables, polls=None):
    """Parsed rows in stored units with their order, each fetch once."""
    fetches = {r["fetch_id"]: r for r in tables["raw_responses"] if polls is None or r["poll_id"] in polls}
    out = []
    for r in fetches.values():
        outcome, fields = bf.decode(r)
        if outcome == "ok":
            fields = bf.to_stored_units(fields, tables["units"][r["poll_id"]])
            out.append({**fields, "order": (r["requested_at"], r["fetch_id"]), "landed_at": r["landed_at"]})
    return sorted(out, key=lambda r: r["order"])


def replayed_by_hand(tables):
    orders = {key_of(r): (r["requested_at"], r["fetch_id"]) for r in tables["history_writes"]}
    table = {key_of(r): {**r, "order": orders.get(key_of(r))} for r in tables["weather_data"]}
    for row in incoming(tables, {r["poll_id"] for r in tables["applied_polls"]}):
        old = table.get(key_of(row))
        if old is None or old["order"] is None or old["order"] <= row["order"]:
            kept = row["city_name"] if old is None else old["city_name"]
            table[key_of(row)] = {**{c: row[c] for c in bf.STORED}, "city_name": kept, "order": row["order"]}
    for row in table.values():
        row["requested_at"], row["fetch_id"] = row.pop("order") or (None, None)
    return list(table.values())


def test_replay_undoes_no_newer_response(spark, tables):
    want = replayed_by_hand(tables)
    paths = jobs.TablePaths.under(scratch_path(spark, "replay"))
    stored, writes = (read_table(spark, FOLDER, n) for n in ("weather_data", "history_writes"))
    jobs.init_history(with_recorded_order(stored, writes), paths)
    inputs = [read_table(spark, FOLDER, n) for n in ("raw_responses", "poll_runs", "applied_polls")]
    for _ in range(2):
        assert_same_rows([r.asDict() for r in jobs.replay_applied_polls(spark, *inputs, paths).collect()], want, KEY)


def test_undone_runs_leave_the_history(spark, tables):
    low, high = catalog.DEFAULT_UNDONE
    undone = {r["poll_id"] for r in tables["applied_polls"] if low <= r["applied_at"] < high}
    fetches = {r["fetch_id"] for r in tables["raw_responses"] if r["poll_id"] in undone}
    orders = {key_of(r): (r["requested_at"], r["fetch_id"]) for r in tables["history_writes"]}
    last = {key_of(r): r for r in incoming(tables, {r["poll_id"] for r in tables["applied_polls"]} - undone)}
    want, n_hit = [], 0
    for row in tables["weather_data"]:
        order = orders.get(key_of(row), (None, None))
        if order[1] in fetches:
            n_hit += 1
            if key_of(row) not in last:
                continue
            order = last[key_of(row)]["order"]
            row = {**{c: last[key_of(row)][c] for c in bf.STORED}, "city_name": row["city_name"]}
        want.append({**row, "requested_at": order[0], "fetch_id": order[1]})
    assert n_hit and len(want) < len(tables["weather_data"])
    paths = catalog._managed_with_order(spark, FOLDER, "undo")
    inputs = [read_table(spark, FOLDER, n) for n in ("raw_responses", "poll_runs", "applied_polls")]
    assert_same_rows([r.asDict() for r in jobs.undo_applied_polls(spark, *inputs, low, high, paths).collect()], want, KEY)
    assert spark.read.parquet(paths.undone).count() == len(tables["weather_data"]) - len(want)
    left = spark.read.parquet(paths.applied)
    assert {r.poll_id for r in left.collect()} == {r["poll_id"] for r in tables["applied_polls"]} - undone
    again = jobs.undo_applied_polls(spark, *inputs[:2], left, low, high, paths)
    assert_same_rows([r.asDict() for r in again.collect()], want, KEY)


def test_pruned_responses_are_the_needed_ones(spark, tables):
    applied = {r["poll_id"] for r in tables["applied_polls"]}
    fetches = {r["fetch_id"]: r for r in tables["raw_responses"]}
    needed = {i for i, r in fetches.items() if r["poll_id"] not in applied or bf.decode(r)[0] == "rejected"}
    by_key = defaultdict(list)
    for r in incoming(tables, applied):
        by_key[key_of(r)].append(r["order"][1])
    needed |= {i for ids in by_key.values() for i in (ids[0], ids[-1])}
    assert len(needed) < len(fetches)
    got = [r.asDict() for r in catalog.prune_responses(spark, FOLDER).collect()]
    assert_same_rows(got, [fetches[i] for i in needed], ["fetch_id"])


def test_summary_per_location(spark, tables):
    cities = {r["site_id"]: r["city"] for r in rows_of(spark, "locations")}
    sites = defaultdict(set)
    for r in {r["fetch_id"]: r for r in tables["raw_responses"]}.values():
        outcome, fields = bf.decode(r)
        if outcome == "ok" and r["site_id"] in cities:
            sites[key_of(fields)[:2]].add(r["site_id"])
    copies = [{**row, "city_name": site} for row in tables["weather_data"] if row["city_name"] is not None for site in sites[key_of(row)[:2]]]
    sizes = defaultdict(int)
    for row in filter(is_complete, copies):
        sizes[row["city_name"], day_of(row)] += 1
    names = [name for name, _ in SUMMARY_MEASURES]
    want = [
        {"site_id": site, "day": day, "city": cities[site], **dict(zip(names, means)), "n_obs": sizes[site, day]}
        for (site, day), means in summarised(copies).items()
    ]
    assert want
    got = [r.asDict() for r in catalog.location_daily_summary(spark, FOLDER).collect()]
    assert_same_rows(got, want, ["site_id", "day"])


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def is_celsius(row):
    present = [row[c] for c in TEMPERATURES if not is_missing(row[c])]
    return bool(present) and all(-100 <= v <= 70 for v in present)


def invented_history(spark):
    """Made-up rows at the limits: mixed scales, missing temperatures, impossible values."""
    row = dict.fromkeys(HISTORY_SCHEMA.names)
    nan = float("nan")
    cases = [
        (20.0, 20.0, 20.0, 20.0, 50.0), (69.0, -99.0, None, nan, 50.0), (70.1, 20.0, 20.0, 20.0, 50.0),
        (None, None, None, None, 50.0), (nan, nan, nan, nan, nan), (280.0, 20.0, 280.0, 280.0, 50.0),
        (290.0, 290.0, 291.0, 290.0, 50.0), (10.0, 10.0, 11.0, 10.0, 50.0), (290.0, 290.0, 290.0, 290.0, 255.0),
    ]
    rows = [
        {**row, "latitude": 1.0, "longitude": float(i), "dt": 86_400 * i, **dict(zip([*TEMPERATURES, "humidity"], case))}
        for i, case in enumerate(cases)
    ]
    return spark.createDataFrame([tuple(r[c] for c in HISTORY_SCHEMA.names) for r in rows], HISTORY_SCHEMA)


def test_celsius_rows(spark, tables):
    for history in (read_table(spark, FOLDER, "weather_data"), invented_history(spark)):
        want = [
            {**{c: r[c] for c in (*KEY, "city_name")}, **{f"{c}_kelvin": None if r[c] is None else r[c] + 273.15 for c in TEMPERATURES}}
            for r in (r.asDict() for r in history.collect()) if is_celsius(r)
        ]
        assert want
        assert_same_rows([r.asDict() for r in stats.celsius_rows_report(history).collect()], want, KEY)


def test_repair_is_whole_and_changes_nothing_twice(spark, monkeypatch):
    paths = jobs.TablePaths.under(scratch_path(spark, "repair"))
    jobs.init_history(invented_history(spark), paths)
    removed = lambda: {r.longitude: r.violations for r in spark.read.parquet(paths.removed).collect()}
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt

        m.setattr(files, "_swap_in", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.repair_history(spark, paths)
    assert not files.history_exists(spark, paths.removed)
    for _ in range(2):
        kept = {r.longitude: r.temp for r in jobs.repair_history(spark, paths).collect()}
        assert sorted(kept) == [0, 1, 3, 4] and kept[0] == 293.15 and kept[3] is None and math.isnan(kept[4])
        assert removed() == {
            2: ["temp_range"], 5: ["temp_range"], 6: ["temp_order"], 7: ["temp_order"], 8: ["humidity_range"]
        }


def is_complete(row):
    return not any(is_missing(row[c]) for c in ANALYSIS_COLUMNS)


def day_of(row):
    return dt.date(1970, 1, 1) + dt.timedelta(days=row["dt"] // 86_400)


def test_every_fetch_has_one_outcome(spark, tables):
    merged = {key_of(r): r for r in bf.ingest(tables["weather_data"], tables["raw_responses"], tables["units"])}
    last = {key_of(r): r["order"][1] for r in incoming(tables)}
    want = []
    for r in {r["fetch_id"]: r for r in tables["raw_responses"]}.values():
        outcome, fields = bf.decode(r)
        row = None
        if outcome == "ok":
            row = merged[key_of(fields)]
            outcome = "replaced" if last[key_of(fields)] != r["fetch_id"] else "summarised" if is_complete(row) else "incomplete"
        counts = outcome == "summarised"
        want.append({
            **{c: r[c] for c in ("fetch_id", "poll_id", "site_id", "requested_at")}, "outcome": outcome,
            "city_name": row["city_name"] if counts else None, "day": day_of(row) if counts else None,
        })
    assert {"failed", "replaced", "summarised", "incomplete"} <= {w["outcome"] for w in want}
    assert_same_rows([r.asDict() for r in catalog.response_outcomes(spark, FOLDER).collect()], want, ["fetch_id"])


def test_schedule_gaps(spark, tables):
    recorded, landed = {r["poll_id"] for r in tables["poll_runs"]}, defaultdict(set)
    for r in tables["raw_responses"]:
        landed[r["poll_id"]].add(r["fetch_id"])
    want = [
        {**r, "run_recorded": r["poll_id"] in recorded, "n_fetches": len(landed[r["poll_id"]])}
        for r in tables["poll_schedule"] if r["poll_id"] not in recorded or not landed[r["poll_id"]]
    ]
    assert_same_rows([r.asDict() for r in catalog.poll_schedule_gaps(spark, FOLDER).collect()], want, ["poll_id"])


def summarised(rows):
    groups = defaultdict(list)
    for r in rows:
        if is_complete(r):
            groups[r["city_name"], day_of(r)].append(r)
    shift = {"temp": 1, "feels_like": 1, "temp_min": 1, "temp_max": 1}
    columns = [source.removesuffix("_celsius").replace("wind_speed_kmph", "wind_speed") for _, source in SUMMARY_MEASURES]

    def mean(members, c):
        values = [m[c] - 273.15 if c in shift else m[c] * 3.6 if c == "wind_speed" else m[c] for m in members]
        return sum(values) / len(values)

    return {g: [mean(members, c) for c in columns] for g, members in groups.items()}


def test_versions_match_a_rerun_of_every_refresh(spark, tables):
    landed = incoming(tables)
    stored = {key_of(r): r for r in tables["weather_data"]}
    refresh = dt.datetime(2024, 1, 1, 6)
    standing = {g: (None, means) for g, means in summarised(stored.values()).items()}
    want, step = [], dt.timedelta(hours=12)
    while refresh <= max(r["landed_at"] for r in landed) + step:
        if any(refresh - step < r["landed_at"] <= refresh for r in landed):
            table = dict(stored)
            for r in (r for r in landed if r["landed_at"] <= refresh):
                name = table[key_of(r)]["city_name"] if key_of(r) in table else r["city_name"]
                table[key_of(r)] = {**r, "city_name": name}
            now = summarised(table.values())
            for group in set(standing) | set(now):
                old, new = standing.get(group), now.get(group)
                if old and new and all(same_value(a, b, rel=1e-9, abs_tol=1e-9) for a, b in zip(old[1], new)):
                    continue
                if old:
                    want.append((group, old[0], refresh, old[1]))
                    del standing[group]
                if new:
                    standing[group] = (refresh, new)
        refresh += step
    want += [(group, since, None, means) for group, (since, means) in standing.items()]
    names = [name for name, _ in SUMMARY_MEASURES]
    want = [{"city_name": g[0], "day": g[1], "valid_from": a, "valid_to": b, **dict(zip(names, m))} for g, a, b, m in want]
    assert any(w["valid_to"] for w in want) and any(w["valid_from"] for w in want)
    got = [r.asDict() for r in catalog.summary_versions(spark, FOLDER).collect()]
    assert_same_rows(got, want, ["city_name", "day", "valid_from"])


def test_refresh_of_a_landing(spark):
    times = [dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 10, 6, 0, 0, 1), dt.datetime(2024, 3, 10, 18), dt.datetime(2024, 3, 9, 18, 0, 1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    df = df.withColumn("n", versions.refresh_number("t")).withColumn("at", versions._refresh_time("n"))
    day = dt.datetime(2024, 3, 10)
    assert [r["at"] for r in df.orderBy("i").collect()] == [day.replace(hour=h) for h in (6, 18, 18, 6)]
