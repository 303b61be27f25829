"""Recovered messages against plain Python, and relabelled histories that survive a failure."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest

import bruteforce
from meteoflow import schemas
from meteoflow.functions import timefn
from meteoflow.operators import recovery, rollup
from meteoflow.plans import pipelines, quality
from meteoflow.sources import files, history, tables

EPOCH = dt.datetime(1970, 1, 1)
GOOD = '{"coord":[1.5,2],"list":[{"dt":1740801198,"main":{"temp":20,"feels_like":NaN,"humidity":45,"pressure":1000}}]}'
# Payloads made up to be faulty.
ODD = [
    GOOD, f"[{GOOD},{GOOD}]", f'[1,"x",null,[2],{GOOD}]', f"[{GOOD}] x", f"{GOOD}{GOOD}", f"{GOOD},{GOOD}", f"[{GOOD}],[{GOOD}]", "[]", "", None, "{}", " \n[ {} ]", "7", GOOD[:-3],
    '{"coord":{"lon":1,"lat":2.5},"list":[{"dt":1740801198999,"main":{"temp":"20","feels_like":NaN,"humidity":45.5,"pressure":1000}},null,{"dt":1740801198,"main":{"temp":1}}]}',
    '{"coord":{"lon":1},"list":[{"dt":1740801198,"main":{"temp":1}}]}', '{"coord":{"lon":1,"lat":2},"list":[{"dt":1740801198,"main":{}},{"dt":999999999999999999,"main":{"temp":1}}]}',
    '{"timestamp":1740801198,"longitude":1,"latitude":2,"temperature":5}', '{"timestamp":1740801198000,"longitude":1,"latitude":2,"temperature":"NaN","humidity":3}',
    '{"timestamp":1740801198,"longitude":1,"latitude":2,"temperature":5,"list":[]}', '[{"timestamp":1740801198,"longitude":1,"latitude":2,"pressure":5},{"coord":{"lon":3,"lat":4},"list":[{"dt":5,"main":{"temp":1}}]}]',
]


def plain(value):
    """(pos, faults, reading) of every reading with a known fault, by Python's own JSON reader."""
    try:
        payload = json.loads(value) if value is not None else None
    except ValueError:
        return
    messages = payload if isinstance(payload, list) else [payload]
    pos = -1
    for message in (m for m in messages if isinstance(m, dict)):
        faults = {"wrapped"} if isinstance(payload, list) else set()
        found = [r[1:] for r in bruteforce.measures(message)]
        position = bruteforce.coords(message)
        if "list" not in message and "timestamp" in message:
            faults.add("flat")
            found = [bruteforce.measures({"list": [{"dt": message["timestamp"], "main": {"temp": message.get("temperature"), **message}}]})[0][1:]]
            position = bruteforce.coords({"coord": [message.get("longitude"), message.get("latitude")]})
        elif isinstance(message.get("coord"), dict):
            faults.add("coord_object")
            position = bruteforce.coords({"coord": [message["coord"].get("lon"), message["coord"].get("lat")]})
        for when, *measures in found:
            pos += 1
            own = set(faults)
            if when is not None and when > bruteforce.MAX_EPOCH:
                own.add("milliseconds")
                when //= 1000
            if own and None not in position and bruteforce.epoch_ok(when) and any(m is not None for m in measures):
                yield pos, ",".join(sorted(own)), *position, *measures, EPOCH + dt.timedelta(seconds=when)


def bag(rows):
    return collections.Counter(tuple(bruteforce.norm(v) for v in r) for r in rows)


def test_odd_payloads(spark):
    rows = [(k, k, None if v is None else bytearray(v.encode())) for k, v in enumerate(ODD)]
    got = recovery.recover_readings(spark.createDataFrame(rows, "partition int, offset long, value binary")).collect()
    want = [(k, k, *r) for k, v in enumerate(ODD) for r in plain(v)]
    assert bag(got) == bag(want)
    assert len(want) == 9


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_recovered_readings_join_the_history(spark, request, dataset, tmp_path):
    records = tables.topic_records(spark, request.getfixturevalue(dataset))
    want = [(r.partition, r.offset, *row) for r in records.collect() if r.value is not None for row in plain(bytes(r.value).decode("utf-8", "replace"))]
    bad, store = str(tmp_path / "bad"), str(tmp_path / "history")
    quality.route_messages(records, bad, store, "topic")
    before = history.read_history(spark, store).count()
    for _ in range(2):  # the second recovery adds nothing
        got = quality.recover_quarantined(spark, bad, store, "recovered").collect()
        assert bag(got) == bag(want) and {r.faults for r in got} >= {"wrapped", "flat", "coord_object"}
        assert history.read_history(spark, store).count() == before + len(want)


def stored(spark, root):
    """A history of two batches, with positions in, on the edge of and outside boxes."""
    names = schemas.READING.fieldNames()
    positions = [(1.0, 1.0), (2.0, 2.0), (3.5, 1.0), (None, 1.0), (math.nan, 1.0), (1.0, 1.0)]
    for batch in range(2):
        rows = [{"longitude": x, "latitude": y, "city": f"old{batch}", "temperature": float(k), "timestamp": dt.datetime(2025, 3, 1 + k) if k else None} for k, (x, y) in enumerate(positions)]
        history.append_history(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.READING).withColumn("ingested_at", timefn.clock(timefn.utc(2025, 4, 1))), root, f"b{batch}")
    boxes = [(1, "Low", 5, 0.0, 2.0, 0.0, 2.0), (2, " High ", 1, 2.0, 3.0, 2.0, 3.0), (3, "Inverted", 0, 9.0, 0.0, 0.0, 9.0), (4, "Later", 5, 0.0, 2.0, 0.0, 2.0)]
    return spark.createDataFrame(boxes, schemas.GEOFENCES)


def test_relabelling_keeps_all_but_the_label(spark, tmp_path):
    root, daily = str(tmp_path / "history"), str(tmp_path / "daily")
    boxes = stored(spark, root)
    before = bag(history.read_history(spark, root).drop("city").collect())
    report = {(r.old_city, r.city): r.readings for r in pipelines.relabel_history(spark, root, boxes, daily).collect()}
    assert report == {(f"old{b}", city): n for b in range(2) for city, n in (("Low", 2), (" High ", 1), ("Unknown", 3))}
    after = history.read_history(spark, root)
    assert bag(after.drop("city").collect()) == before
    assert bag(history.read_snapshot(spark, daily).collect()) == bag(rollup.daily_stats(after).collect())
    assert all(r.old_city == r.city for r in pipelines.relabel_history(spark, root, boxes, daily).collect())
    # A batch that is retried afterwards still replaces its own rows.
    again = history.read_history(spark, root).where("temperature = 1").limit(1).collect()
    history.append_history(spark.createDataFrame(again, schemas.READING), root, "b1")
    assert history.read_history(spark, root).count() == 12


def test_a_failure_leaves_the_old_history(spark, tmp_path):
    root = str(tmp_path / "history")
    stored(spark, root)
    before = bag(history.read_history(spark, root).collect())

    def broken(rows):
        from pyspark.sql import functions as F

        return rows.withColumn("city", F.when(F.col("temperature") < 4, F.col("city")).otherwise(F.raise_error(F.lit("lost"))))

    with pytest.raises(Exception, match="lost"):
        history.rewrite_history(spark, root, broken)
    assert bag(history.read_history(spark, root).collect()) == before and files.children(spark, str(tmp_path)) == ["history"]


def test_batches_that_arrive_meanwhile_are_kept(spark, tmp_path):
    root, arrived = str(tmp_path / "history"), []
    stored(spark, root)
    late = history.read_history(spark, root).where("temperature = 2").limit(1).collect()

    def slow(rows):
        if not arrived:
            arrived.append(1)
            history.append_history(spark.createDataFrame(late, schemas.READING), root, "late")
        from pyspark.sql import functions as F

        return rows.withColumn("city", F.lit("new"))

    history.rewrite_history(spark, root, slow)
    assert [tuple(r) for r in history.read_history(spark, root).groupBy("city").count().collect()] == [("new", 13)]
    assert history.rewrite_history(spark, str(tmp_path / "none"), slow) is None
