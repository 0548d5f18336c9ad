"""One store shared by jobs and reports; quiet inputs; strict parsing; counts after failed attempts."""

import datetime as dt
import json
import os

import pytest

from telemetra.families import DISTANCE
from telemetra.operators import messages as M

NOW = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def rows_by_target(df):
    return {r["target"]: r["rows"] for r in df.collect()}


def as_topic(spark, texts):
    return spark.createDataFrame([(0, i, bytearray(t.encode())) for i, t in enumerate(texts)],
                                 "topic_partition int, msg_offset long, value binary")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_only_a_single_json_object_is_a_message(spark):
    # Made-up messages with text after the object, bare numbers that JSON lacks, and numbers beyond a double.
    good = [' {"a":1}\n', '{"a":1,"a":2}', '{"object":{"z":NaN}}', '{"a":"x}{"}', '{"~end~":"~end~"}']
    bad = ['{"a":1}{"b":2}', '{"a":1}}', '{"a":1} x}', '{"a":1},{"b":1}', '{NaN:1}', '[1]', '{"a":1}],"~end~"]', '{"a":1},"~end~"']
    assert sorted(r["msg_offset"] for r in M.parse_messages(as_topic(spark, good + bad)).collect()) == list(range(len(good)))
    odd = ['{"object":{"distance":1e400,"status":"x"}}', '{"object":{"distance":"Infinity","status":"x"}}',
           '{"object":{"distance":4,"status":"x"},"time":"2026-01-01T00:00:00+01:00\\n"}', '{"deviceInfo":{"deviceName":NaN},"object":{}}']
    staged = M.stage_messages(as_topic(spark, odd), NOW)
    assert [(r["msg_offset"], r["distance"]) for r in M.readings(staged, DISTANCE).collect()] == [(1, "Infinity")]
    assert sorted((r["msg_offset"], r["reason"][:4]) for r in M.rejects(staged).collect()) == [(0, "bare"), (2, "time")]
    assert [r["device_name"] for r in M.unrouted(staged).collect()] == [None]
    payload = ['{"object":{"a":1e400,"b":"Infinity","c\\"":[1,{"d":null}],"e":-1e999}}', '{"object":{}}', '{"x":1e400}']
    kept = {r["msg_offset"]: r["data_json"] for r in M.unrouted(M.stage_messages(as_topic(spark, payload), NOW)).collect()}
    assert json.loads(kept[0]) == {"a": float("inf"), "b": "Infinity", 'c"': [1, {"d": None}], "e": -float("inf")}
    assert kept[1] == "{}" and kept[2] is None
    codes = M.multi_family(M.stage_messages(as_topic(spark, ['{"object":{"distance":1,"co2":1}}', '{"object":{"co2":1}}']), NOW)).collect()
    assert [(r["msg_offset"], r["families"]) for r in codes] == [(0, ["EM310", "EM500"])]


def test_numbers_beyond_a_double_are_rejected_however_they_are_written(spark):
    # Made-up messages: exponents and long runs of digits, too large for a double or just below that.
    numbers = ["1e309", "1E+0309", "1" + "0" * 309, "-1" + "0" * 400 + ".5", "1e99", "1" + "0" * 299, '"' + "9" * 320 + '"', '"Infinity"']
    staged = M.stage_messages(as_topic(spark, [f'{{"object":{{"distance":{n},"status":"x"}}}}' for n in numbers]), NOW)
    assert sorted((r["msg_offset"], r["reason"][:4]) for r in M.rejects(staged).collect()) == [(i, "bare") for i in range(4)]
    assert sorted(r["msg_offset"] for r in M.readings(staged, DISTANCE).collect()) == [4, 5, 6, 7]
