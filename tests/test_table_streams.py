"""Hourly history and alerts from a stream: equal to one pass over the topic, whatever the order and the stops."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telemetra.families import FAMILIES
from telemetra.functions.numbers import decimal_number
from telemetra.operators import messages as M
from telemetra.operators import series as Se
from telemetra.plans import queries as Q
from telemetra.streaming import tables as T

LONG_AGO = dt.datetime(1999, 1, 1, tzinfo=dt.timezone.utc)


def arrived_values(spark, topic):
    """(position, series, device, time, value) of every accepted reading, gathered family by family."""
    published = {(r[0], r[1]): r[2] for r in topic.select("topic_partition", "msg_offset", "publish_time").collect()}
    staged = M.stage_messages(topic, LONG_AGO)
    for fam in FAMILIES:
        rows = M.readings(staged, fam)
        for r in rows.withColumns({c: decimal_number(F.col(c)) for _, c in fam.series}).collect():
            time = r["time"]
            if time is not None and time.year == 1999:  # the message has no time
                at = published[(r["topic_partition"], r["msg_offset"])]
                time = (at + dt.timedelta(microseconds=500_000)).replace(microsecond=0)
            for series, c in fam.series:
                if r[c] is not None:
                    yield (r["topic_partition"], r["msg_offset"]), series, r[fam.identity], time, r[c]


@pytest.fixture(scope="module")
def topic(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "sensor_messages.parquet"))


def arrive(topic, path, *waves):
    """Yields after each wave of messages has arrived in `path`, in several files."""
    for wave in waves:
        topic.where(wave).repartition(3).write.mode("append").parquet(path)
        yield topic.sparkSession.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_hourly_history(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "MERGE_EVERY", 2)
    want = defaultdict(list)
    for _, series, device, time, value in arrived_values(spark, topic):
        if time is not None:
            want[series, device, time.replace(minute=0, second=0, microsecond=0)].append(value)
    store = str(tmp_path / "store")
    for stream in arrive(topic, str(tmp_path / "topic"), "topic_partition > 1", "msg_offset % 2 = 1 and topic_partition < 2", "msg_offset % 2 = 0 and topic_partition < 2"):
        got = T.run_hourly_history(stream, store)
    # A micro-batch that is run again replaces its own part.
    last = max(int(p.name.split("=")[1]) for p in (tmp_path / "store/hourly_history/parts").glob("batch=*"))
    history = T.HourlyHistory(f"{store}/hourly_history")
    before = sorted(map(repr, got.collect()))
    part = spark.read.parquet(f"{store}/hourly_history/parts/batch={last}")
    monkeypatch.setattr(T, "hourly_parts", lambda _: part.checkpoint())
    history.add(topic, last)
    assert sorted(map(repr, history.read(spark).collect())) == before
    rows = {(r["series"], r["device"], r["hour"]): r for r in got.collect()}
    assert rows.keys() == want.keys() and len(rows) == len(before)
    for key, values in want.items():
        r = rows[key]
        assert (r["rows"], r["min"], r["max"]) == (len(values), min(values), max(values))
        assert math.isclose(r["mean"], sum(values) / len(values), rel_tol=1e-9)


def test_alerts_once_each(spark, data_dir, topic, tmp_path):
    series = Se.build_series(*Q._readings(spark, os.path.join(data_dir, "sf0.001")))
    bounds = {r["series"]: (r["mean"] - 3 * r["sd"], r["mean"] + 3 * r["sd"]) for r in Se.series_stats(series).collect()}
    want = {(*at, s, device, value) for at, s, device, _, value in arrived_values(spark, topic)
            if s in bounds and not bounds[s][0] <= value <= bounds[s][1]}
    store = str(tmp_path / "store")
    for stream in arrive(topic, str(tmp_path / "topic"), "topic_partition > 1", "topic_partition < 2"):
        got = T.run_reading_alerts(stream, series, store)
        series = series.where("label > 0 and id < 50")  # later changes of the history don't move the bounds
    rows = [tuple(r)[:5] for r in got.collect()]
    assert len(rows) == len(want) > 0 and set(rows) == want
    quiet = spark.readStream.schema(topic.schema).parquet(str(tmp_path / "topic")).where("false")
    assert T.run_reading_alerts(quiet, series, str(tmp_path / "quiet")).columns == got.columns


def test_unique_readings_store_holds_every_reading_once(spark, data_dir, tmp_path):
    root, store = os.path.join(data_dir, "odd"), str(tmp_path / "unique")
    kept = Q.unique_readings(spark, root, store)
    for f, rows in zip(FAMILIES, Q._readings(spark, root)):
        stored = spark.read.parquet(f"{store}/{f.table}")
        ids = kept.where(F.col("family") == f.code)
        assert stored.columns == rows.columns and ids.agg(F.sum("copies")).first()[0] == rows.count()
        assert stored.exceptAll(rows.join(ids, "id", "left_semi").select(rows.columns)).isEmpty() and stored.count() == ids.count()
    assert Q.unique_readings(spark, store).where("copies > 1").isEmpty()
