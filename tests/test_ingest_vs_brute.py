"""The Spark ingest against the plain-Python statement of its rules, message by message."""

import datetime as dt
import json
import math
import os

import pytest

from telemetra.families import AIR, DISTANCE, FAMILIES, SOUND
from telemetra.operators import messages as M
from tests import brute_ingest as B

NOW = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def _num(x):
    try:
        f = float(x)
        return f if math.isfinite(f) else x
    except (TypeError, ValueError):
        return x


def _norm(v):
    if isinstance(v, dt.datetime):
        return int(v.timestamp())
    return _num(v)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_dir):
    path = os.path.join(data_dir, request.param, "sensor_messages.parquet")
    msgs = spark.read.parquet(path)
    rows = [r.asDict() for r in msgs.select("topic_partition", "msg_offset", "value").collect()]
    staged = M.stage_messages(msgs, NOW, batch_id=7).cache()
    yield staged, B.ingest(rows, NOW, batch_id=7)
    staged.unpersist()


@pytest.mark.parametrize("fam", FAMILIES, ids=lambda f: f.code)
def test_readings_match(case, fam):
    staged, brute = case
    got = {(r["topic_partition"], r["msg_offset"]): r.asDict() for r in M.readings(staged, fam).collect()}
    want = brute["readings"][fam.code]
    assert set(got) == set(want)
    for pos, row in want.items():
        g = got[pos]
        for c in fam.columns:
            assert _norm(g[c]) == _norm(row[c]), (pos, c, g[c], row[c])


@pytest.mark.parametrize("fam", FAMILIES, ids=lambda f: f.code)
def test_documents_match(case, fam):
    staged, brute = case
    got = {(r["topic_partition"], r["msg_offset"]): json.loads(r["doc"]) for r in M.documents(staged, fam).collect()}
    want = brute["documents"][fam.code]
    assert set(got) == set(want)
    for pos, doc in want.items():
        g = got[pos]
        assert set(g) == set(doc), (pos, g, doc)
        for k in doc:
            assert _num(g[k]) == _num(doc[k]) or (g[k] != g[k] and doc[k] != doc[k]), (pos, k, g[k], doc[k])
            assert type(g[k]) is type(doc[k]) or isinstance(doc[k], (int, float)), (pos, k, g[k], doc[k])


def test_rejects_match(case):
    staged, brute = case
    got = {(r["topic_partition"], r["msg_offset"], r["family"]) for r in M.rejects(staged).collect()}
    assert got == brute["rejects"]


def test_unrouted_match(case):
    staged, brute = case
    got = {(r["topic_partition"], r["msg_offset"]): r.asDict() for r in M.unrouted(staged).collect()}
    want = brute["unrouted"]
    assert set(got) == set(want)
    for pos, row in want.items():
        g = got[pos]
        for c in ("time", "device_name", "tenant_name", "Address", "Location"):
            assert _norm(g[c]) == _norm(row[c]), (pos, c, g[c], row[c])
        gj = None if g["data_json"] is None else json.loads(g["data_json"])
        assert json.dumps(gj, sort_keys=True) == json.dumps(row["data_json"], sort_keys=True)


def test_counts_match(case):
    staged, brute = case
    got = {r["family"]: (r["routed"], r["stored"], r["rejected"]) for r in M.ingest_counts(staged).collect()}
    for fam in FAMILIES:
        routed = len(brute["claims"][fam.code])
        stored = len(brute["readings"][fam.code])
        assert got[fam.code] == (routed, stored, routed - stored)


@pytest.fixture(scope="module")
def raw_case(spark, data_dir):
    path = os.path.join(data_dir, "odd", "sensor_messages.parquet")
    msgs = spark.read.parquet(path)
    rows = [r.asDict() for r in msgs.select("topic_partition", "msg_offset", "value").collect()]
    return msgs, rows


@pytest.mark.parametrize("fam", FAMILIES, ids=lambda f: f.code)
def test_route_matches(raw_case, fam):
    msgs, rows = raw_case
    got = {(r[0], r[1]) for r in M.route(msgs, fam).collect()}
    want = set()
    for r in rows:
        o = B.parse(r["value"])
        if o is not None and B.claims(o, fam.code):
            want.add((r["topic_partition"], r["msg_offset"]))
    assert got == want


def test_parse_messages_keys_match(raw_case):
    msgs, rows = raw_case
    got = {(r[0], r[1]): (list(r[2]), None if r[3] is None else list(r[3])) for r in M.parse_messages(msgs).collect()}
    want = {}
    for r in rows:
        o = B.parse(r["value"])
        if o is None:
            continue
        obj = o.get("object")
        want[(r["topic_partition"], r["msg_offset"])] = (
            sorted(o), sorted(obj) if isinstance(obj, dict) else None)
    assert got == want


def test_bare_nonfinite_edge_cases(spark):
    # Made up for the test: messages with bare NaN / Infinity in various places.
    values = [
        '{"time":"2026-01-01T00:00:00Z","deviceInfo":{"deviceName":NaN},"object":{"distance":5,"status":"ok"}}',
        '{"time":"2026-01-01T00:00:00Z","object":{"distance":NaN,"status":"ok"}}',
        '{"time":"2026-01-01T00:00:00Z","object":{"co2":1,"battery":-Infinity}}',
        '{"time":"2026-01-01T00:00:00Z","object":{"LAeq":Infinity}}',
        '{"time":"2026-01-01T00:00:00Z","object":{"Distance":NaN,"note":"NaN, Infinity"}}',
        '{"object":{"distance":-NaN,"status":"ok"}}',
        '{"time":"2026-01-01T00:00:00Z","object":{"distance":"4","status":"\\u0000\\u0089x"}}',
        '{"time":"2026-01-01T00:00:00Z","object":{"distance":NaN,"status":"\\u0000NaN"}}',
    ]
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, value binary")
    brute = B.ingest([{"topic_partition": a, "msg_offset": b, "value": c} for a, b, c in rows], NOW, 1)
    staged = M.stage_messages(msgs, NOW, 1)
    for fam in FAMILIES:
        got = {(r[0], r[1]): r.asDict() for r in M.readings(staged, fam).collect()}
        want = brute["readings"][fam.code]
        assert set(got) == set(want), fam.code
        for pos, row in want.items():
            assert all(_norm(got[pos][c]) == _norm(row[c]) for c in fam.columns), (pos, got[pos], row)
        docs = {(r[0], r[1]): r[2] for r in M.documents(staged, fam).collect()}
        for pos, doc in brute["documents"][fam.code].items():
            assert json.dumps(json.loads(docs[pos]), sort_keys=True) == json.dumps(doc, sort_keys=True)
    assert {(r[0], r[1], r[2]) for r in M.rejects(staged).collect()} == brute["rejects"]
    got_unrouted = {(r[0], r[1]): json.loads(r["data_json"]) for r in M.unrouted(staged).collect()}
    assert set(got_unrouted) == set(brute["unrouted"])
    for pos, u in brute["unrouted"].items():
        assert json.dumps(got_unrouted[pos], sort_keys=True) == json.dumps(u["data_json"], sort_keys=True)


def test_messages_are_parsed_once(spark):
    """A filter on parsed messages must not copy the parser into its condition, once for each use."""
    # Made-up messages: an object in white space, other values, and text around an object.
    texts = [' \n\t{"object": {"LAI": null}}\r ', '["object"]', '{"object": {"LAI": 1}} {}', 'x{"object": {"LAI": 1}}', "{", " ",
             ' {"object": {"LAI": 1}}', '{"object": {"lai": 1}}']
    rows = [(0, i, bytearray(t.encode())) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, value binary")
    for found, want in ((M.route(messages, SOUND), [0]), (M.parse_messages(messages), [0, 7])):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.lower().count("parse_json") <= 4
        assert sorted(r.msg_offset for r in found.collect()) == want
