"""Decoding and merging checked against the row-by-row versions in brute_force."""

import pytest

from tests import brute_force as bf
from tests.conftest import assert_same_rows, data_dir
from wxspark.operators import merge, parse
from wxspark.plans import catalog
from wxspark.schemas import HISTORY_COLUMNS, RAW_RESPONSE_SCHEMA
from wxspark.sources.tables import read_table


def _raw_rows(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "raw_responses").collect()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_fetch_lands_in_exactly_one_output(spark, sf):
    folder = data_dir(sf)
    rows = _raw_rows(spark, folder)
    expected = {}
    for r in rows:
        expected[r["fetch_id"]] = (r, bf.decode(r))
    ok = {r["fetch_id"]: r.asDict() for r in catalog.parse_responses(spark, folder).collect()}
    rej = {r["fetch_id"]: r.asDict() for r in catalog.quarantine_responses(spark, folder).collect()}
    fail = {r["fetch_id"]: r.asDict() for r in catalog.fetch_failures(spark, folder).collect()}
    assert not (set(ok) & set(rej)) and not (set(ok) & set(fail)) and not (set(rej) & set(fail))
    assert set(ok) | set(rej) | set(fail) == set(expected)
    for fid, (row, (outcome, detail)) in expected.items():
        if outcome == "failed":
            assert fid in fail, (fid, detail)
            assert fail[fid]["kind"] == detail
            assert fail[fid]["message"] == bf.redact(row["error"])
        elif outcome == "rejected":
            assert fid in rej, (fid, detail, row["body"][:300])
            assert rej[fid]["reason"] == detail
            assert rej[fid]["body"] == row["body"]
        else:
            assert fid in ok, (fid, row["body"][:300])
            got = ok[fid]
            for name, *_ in bf.FIELDS:
                assert bf.__dict__ and (got[name] == detail[name]), (fid, name, got[name], detail[name])


def test_bodies_are_read_once_and_travel_for_rejects_only(spark):
    folder = data_dir("odd")
    decoded = parse.decode_responses(read_table(spark, folder, "raw_responses"))
    assert decoded.filter("(body is not null) <> (outcome = 'rejected')").isEmpty()
    plan = catalog.quarantine_responses(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_messages_carry_no_key(spark):
    folder = data_dir("sf0.01")
    keys = set()
    import re

    for r in _raw_rows(spark, folder):
        if r["error"]:
            keys.update(re.findall(r"appid=([^&\s'\"()]+)", r["error"]))
    assert keys
    for r in catalog.fetch_failures(spark, folder).collect():
        for v in r.asDict().values():
            assert not any(k in str(v) for k in keys)


# Made-up response bodies for the edge cases of the flattening rules.
OK_BODY = '{"coord":{"lon":1,"lat":2},"weather":[{}],"main":{},"wind":{},"clouds":{},"sys":{},"dt":1}'
CASES = {
    1: '{"coord":{"lon":1.5,"lat":2.5},"weather":[{}],"main":{"temp":"280.5"},"wind":{},"clouds":{},'
       '"sys":{"country":null},"dt":100,"dt":200,"cod":"200"}',
    2: '{"coord":{"lon":1,"lat":2},"weather":[{"id":1.5}],"main":{},"wind":{},"clouds":{},"sys":{},"dt":1}',
    3: '{"coord":{"lon":1,"lat":2},"weather":[],"main":{},"wind":{},"clouds":{},"sys":{},"dt":1}',
    4: '{"coord":{"lon":1,"lat":2},"weather":[{}],"main":{"humidity":"n/a"},"wind":{},"clouds":{},"sys":{},"dt":1}',
    5: '{"coord":{"lon":1},"weather":[{}],"main":{},"wind":{},"clouds":{},"sys":{},"dt":1}',
    6: '{"coord":{"lon":1,"lat":2},"weather":[{}],"main":{},"wind":{},"clouds":{},"sys":{},"dt":1,"rain":null}',
    7: '[1,2]',
    8: '{"coord":{"lon":1,"lat":2},"weather":[{"main":5}],"main":{},"wind":{},"clouds":{},"sys":{},"dt":1}',
    9: '{"coord":{"lon":1,"lat":2},"weather":[{}],"main":{"temp":true},"wind":{},"clouds":{},"sys":{},"dt":1}',
    10: '{"coord":{"lon":1,"lat":2},"weather":[{}],"main":{"temp":" 12"},"wind":{},"clouds":{},"sys":{},"dt":"1e3"}',
    11: "\n\t" + OK_BODY + "\r\n",
    12: OK_BODY + "<html>",
    13: OK_BODY + OK_BODY,
    14: OK_BODY + "," + OK_BODY,
    15: OK_BODY.replace('"dt":1', '"dt":100.00000000001'),
    16: OK_BODY.replace('"dt":1', '"dt":100.000'),
    17: OK_BODY + "]",
    18: " ",
}


def test_edge_cases_follow_the_rules(spark):
    import datetime as dt

    rows = [(fid, 1, 1, dt.datetime(2024, 1, 1), 200, None, body, dt.datetime(2024, 1, 1)) for fid, body in CASES.items()]
    raw = spark.createDataFrame(rows, RAW_RESPONSE_SCHEMA)
    out = {r["fetch_id"]: r for r in parse.decode_responses(raw).collect()}
    for fid, body in CASES.items():
        outcome, detail = bf.decode({"http_status": 200, "body": body})
        assert out[fid]["outcome"] == outcome, (fid, out[fid]["outcome"], outcome)
        if outcome == "ok":
            for name, *_ in bf.FIELDS:
                assert out[fid][name] == detail[name], (fid, name)
        elif outcome == "rejected":
            assert out[fid]["reason"] == detail
    first = out[1]
    assert (first["dt"], first["temp"], first["country"], first["rain_1h"], first["weather_id"], first["cod"]) == (
        200, 280.5, None, 0.0, 0, 200)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_matches_applying_rows_in_request_order(spark, sf):
    folder = data_dir(sf)
    stored = [r.asDict() for r in read_table(spark, folder, "weather_data").collect()]
    units = {r["poll_id"]: r["units"] for r in read_table(spark, folder, "poll_runs").collect()}
    want = bf.ingest(stored, _raw_rows(spark, folder), units)
    got = [r.asDict() for r in catalog.ingest_responses(spark, folder).collect()]
    assert_same_rows(got, want, ["latitude", "longitude", "dt"])


def test_resolved_conflicts_keep_first_name_and_last_values(spark):
    import datetime as dt

    from wxspark.schemas import HISTORY_SCHEMA

    from pyspark.sql import types as T

    schema = T.StructType(
        list(HISTORY_SCHEMA.fields)
        + [T.StructField("requested_at", T.TimestampNTZType()), T.StructField("fetch_id", T.LongType())]
    )
    rows = []
    for i, (name, temp) in enumerate([("A", 1.0), ("B", None), ("C", 3.0)]):
        r = {c: None for c in HISTORY_COLUMNS}
        r.update(latitude=1.0, longitude=2.0, dt=10, city_name=name, temp=temp)
        r.update(requested_at=dt.datetime(2024, 1, 1, 0, 0, 3 - i), fetch_id=10 + i)
        rows.append(tuple(r[f.name] for f in schema))
    df = spark.createDataFrame(rows, schema)
    df = df.withColumn("seq", merge.merge_order(1, df["requested_at"], df["fetch_id"]))
    out = merge.resolve_key_conflicts(df).collect()[0]
    # request order is C (fetch 12), B (11), A (10): first name C, last values from A
    assert (out["city_name"], out["temp"], out["n_rows"], out["first_fetch_id"], out["last_fetch_id"]) == (
        "C", 1.0, 3, 12, 10)
