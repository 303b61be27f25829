"""Forecast errors and temperature summaries against plain Python."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import json
import math
import random

import pytest

import bruteforce
from meteoflow.operators import forecasts, stats
from meteoflow.plans import statistics
from meteoflow.sources import tables


def plain(payloads):
    measured, ahead = collections.defaultdict(lambda: collections.defaultdict(list)), []
    usable = lambda m: bruteforce.epoch_ok(m[1]) and m[2] is not None and -60 <= m[2] <= 60
    for payload in payloads:
        message = bruteforce.parse(payload)
        position, found = bruteforce.coords(message), bruteforce.measures(message)
        if not found or None in position or not all(map(math.isfinite, position)) or not usable(found[0]):
            continue
        measured[position][found[0][1]].append(found[0][2])
        ahead += [(position, found[0][1], m[1], m[2]) for m in found[1:] if usable(m) and m[1] > found[0][1]]
    out = collections.defaultdict(list)
    for position, sent, due, value in ahead:
        near = [(abs(at - due), at) for at in measured[position] if abs(at - due) <= 1800 and at > sent]
        actual = measured[position][min(near)[1]] if near else None
        out[(due - sent) // 3600].append(value - sum(actual) / len(actual) if actual else None)
    for lead, errors in out.items():
        known = [e for e in errors if e is not None]
        yield lead, len(errors), len(known), *((sum(known) / len(known), sum(map(abs, known)) / len(known)) if known else (None, None))


def check(got, payloads):
    want = {r[0]: r for r in plain(payloads)}
    assert {r[0] for r in got} == set(want)
    for r in got:
        assert tuple(r) == pytest.approx(want[r[0]], abs=1e-9)
    return want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_forecast_errors(spark, request, dataset):
    records = tables.topic_records(spark, request.getfixturevalue(dataset))
    check(forecasts.forecast_accuracy(records).collect(), [None if r.value is None else bytes(r.value).decode("utf-8", "replace") for r in records.collect()])


def test_forecasts_are_not_paired_with_all_measurements(spark, sf001):
    plan = forecasts.forecast_accuracy(tables.topic_records(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def test_forecasts_with_many_measurements(spark):
    rng, payloads = random.Random(3), []
    for _ in range(600):
        at, place = rng.randrange(0, 40_000, 300), [rng.choice([1.0, 2.0]), 5.0]
        later = [{"dt": at + rng.choice([-600, 0, 300, 1800, 3600, 5400, 86_400]), "main": {"temp": rng.choice([20, 21.5, 99])}} for _ in range(rng.randint(0, 5))]
        payloads.append(json.dumps({"coord": place, "list": [{"dt": at, "main": {"temp": rng.randint(15, 30)}}, *later]}))
    payloads += [payloads[0], '{"coord": [NaN, 1], "list": [{"dt": 5, "main": {"temp": 1}}, {"dt": 9, "main": {"temp": 1}}]}', '{"coord": [1, 2], "list": [null, {"dt": 9, "main": {"temp": 1}}]}', "[]", None]
    table = spark.createDataFrame([(None if p is None else bytearray(p.encode()),) for p in payloads], "value binary")
    want = check(forecasts.forecast_accuracy(table).collect(), payloads)
    assert sum(r[2] for r in want.values()) > 300 and want[24][2] == 0


def test_quantiles_of_spans_stay_within_their_ranks(spark, sf001):
    history = tables.reading_history(spark, sf001)
    days = collections.defaultdict(list)
    for r in history.collect():
        if r.timestamp is not None and r.temperature is not None and not math.isnan(r.temperature):
            days[r.city, r.timestamp.date()].append(r.temperature)
    got = statistics.rolling_temperature_quantiles(spark, sf001).collect()
    assert {(r.city, r.date) for r in got} == set(days)
    for r in got:
        span = sorted(t for back in range(30) for t in days.get((r.city, r.date - dt.timedelta(days=back)), ()))
        assert r.readings == len(span)
        for value, share in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            wanted, room = math.ceil(share * len(span)), max(1, len(span) // 100)
            assert bisect.bisect_left(span, value) + 1 <= wanted + room and bisect.bisect_right(span, value) >= wanted - room and value in span


def test_summaries_stay_small(spark):
    readings = spark.range(400_000).selectExpr("timestamp_seconds(id % 86400) AS timestamp", "'Hanoi' AS city", "rand(5) * 50 AS temperature")
    whole = stats.temperature_summaries(readings).selectExpr("length(summary)", "readings").collect()
    assert whole[0][1] == 400_000 and whole[0][0] < 100_000
    merged = stats.quantiles_over_spans(stats.temperature_summaries(readings)).collect()[0]
    assert abs(merged.p50 - 25) < 0.5 and abs(merged.p10 - 5) < 0.5 and abs(merged.p90 - 45) < 0.5
