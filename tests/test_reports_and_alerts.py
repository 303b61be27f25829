"""Previews, top lists, alerts and plain streams against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

import bruteforce
from meteoflow import schemas
from meteoflow.operators import reports, rollup, stats
from meteoflow.plans import pipelines, streams
from meteoflow.sources import tables

EPOCH = dt.datetime(1970, 1, 1)


def bag(rows):
    return collections.Counter(tuple(bruteforce.norm(v) for v in r) for r in rows)


def topic_rows(spark, folder):
    return tables.topic_records(spark, folder).collect()


def decoded(records):
    """(record, flat reading) pairs of readings with a usable time."""
    for r in records:
        for row in bruteforce.flat_rows([(r.partition, r.offset, r.value)]):
            if bruteforce.epoch_ok(row[3]):
                yield r, row


def reading(day, temperature, city="Hanoi", **other):
    when = None if day is None else dt.datetime(2025, 1, day, 12)
    return {"timestamp": when, "temperature": temperature, "city": city} | other


def readings(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.READING) for r in rows], schemas.READING)


def test_limit_rows_takes_the_latest(spark):
    df = readings(spark, [reading(d, float(d or 0)) for d in (3, None, 9, 1, 7)])
    assert [r.timestamp.day for r in reports.limit_rows(df, 2).collect()] == [9, 7]
    assert reports.limit_rows(df, 20).count() == 4
    assert reports.limit_rows(df, 3, order_by=None).count() == 3


def test_latest_readings_come_first_and_null_times_last(spark):
    df = readings(spark, [reading(d, 1.0, longitude=x) for d, x in ((3, 1.0), (None, 2.0), (9, 1.0), (None, 1.0), (9, 0.0))])
    got = [(r.timestamp and r.timestamp.day, r.longitude) for r in reports.sort_latest_reading_first(df).collect()]
    assert got == [(9, 0.0), (9, 1.0), (3, 1.0), (None, 1.0), (None, 2.0)]


def test_hottest_days(spark):
    rows = [reading(1, 30.0), reading(1, 35.0), reading(2, math.nan), reading(2, 33.0), reading(3, None), reading(None, 50.0), reading(1, 34.0, "HCM")]
    got = rollup.hottest_days_top_k(readings(spark, rows), 2).collect()
    assert [(r.date.day, r.city, r.max_temperature) for r in got] == [(1, "Hanoi", 35.0), (1, "HCM", 34.0)]


def test_anomalies_are_the_same_however_they_are_joined(spark, sf001):
    hist = tables.reading_history(spark, sf001)
    small, salted = stats.temperature_anomaly_flags(hist), stats.temperature_anomaly_flags(hist, broadcast_groups=0, salts=5)
    assert bag(small.collect()) == bag(salted.collect()) and small.count() > 0
    plan = small._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_topic_stream_holds_every_record(spark, sf0001):
    got = streams.read_message_stream(spark, sf0001).collect()
    want = [(r.topic, r.partition, r.offset, r.timestamp, None if r.value is None else bytes(r.value).decode("utf-8", "replace")) for r in topic_rows(spark, sf0001)]
    assert bag(got) == bag(want)


def test_raw_sink_holds_every_flat_reading(spark, sf0001):
    source = [(r.partition, r.offset, r.value) for r in topic_rows(spark, sf0001)]
    got = streams.stream_parquet_sink(spark, sf0001).drop("processed_time").collect()
    assert bag(got) == bag([r[3:] for r in bruteforce.flat_rows(source)])


def test_alerts_name_readings_over_a_day_late(spark, sf001):
    want = []
    for r, row in decoded(topic_rows(spark, sf001)):
        when = EPOCH + dt.timedelta(seconds=row[3])
        if r.timestamp is not None and r.timestamp - when > dt.timedelta(days=1):
            want.append((*row[:3], when, r.timestamp, (r.timestamp - when) // dt.timedelta(seconds=1)))
    assert bag(streams.stream_late_reading_alerts(spark, sf001).collect()) == bag(want) and want


def test_daily_statistics_straight_from_the_topic(spark, sf0001):
    days = collections.Counter((EPOCH + dt.timedelta(seconds=row[3])).date() for _, row in decoded(topic_rows(spark, sf0001)))
    got = collections.Counter()
    for r in pipelines.topic_daily_stats(spark, sf0001).where("date is not null").collect():
        got[r.date] += r.record_count
    assert got == days
