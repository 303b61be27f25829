"""Proposed geofences against plain density clustering over all pairs."""

from __future__ import annotations

import collections
import math
import random

import pytest

from compare import rows_match
from meteoflow import schemas
from meteoflow.operators import areas
from meteoflow.sources import tables


def near(a, b, km):
    (lon, lat), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h)) <= km


def plain(sensors, km=25.0, others=3):
    around = {a: [b for b in sensors if abs(a[1] - b[1]) < km / 100 and near(a, b, km)] for a in sensors}
    central = {a for a, found in around.items() if len(found) > others}
    while central:
        area, waiting = set(), [central.pop()]
        while waiting:
            area.add(sensor := waiting.pop())
            waiting += [b for b in around[sensor] if b in central]
            central -= set(waiting)
        members = {b for a in area for b in around[a]}
        lons, lats = zip(*members, strict=True)
        yield min(lats), max(lats), min(lons), max(lons), len(members), sum(sensors[m] for m in members)


def check(spark, readings):
    sensors = collections.Counter((r.longitude, r.latitude) for r in readings.collect() if r.city == "Unknown" and r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180)
    got = areas.propose_geofences(readings, cut=lambda df: df.checkpoint())
    assert got.columns == ["lat_min", "lat_max", "lon_min", "lon_max", "sensors", "readings"]
    want = list(plain(sensors))
    ok, why = rows_match(got.collect(), want)
    assert ok, why
    return want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_areas_of_the_history(spark, request, dataset):
    assert check(spark, tables.reading_history(spark, request.getfixturevalue(dataset)))


def test_chains_and_shared_borders(spark):
    rng = random.Random(9)
    chain = [(100 + k / 10, 10 + math.sin(k / 5) / 20) for k in range(150)]  # one long, thin area
    crowd = [(50 + rng.random() / 9, 20 + rng.random() / 9) for _ in range(200)]
    between = [*[(70 - k / 100, 0.0) for k in range(4)], (70.22, 0.0), *[(70.44 + k / 100, 0.0) for k in range(4)]]  # the middle one belongs to both
    alone = [(0.0, 50.0), (0.1, 50.0), (0.2, 50.0), (float("nan"), 1.0), (None, 1.0), (200.0, 1.0)]
    names = schemas.READING.fieldNames()
    rows = [{"longitude": x, "latitude": y, "city": "Unknown"} for x, y in chain + crowd * 2 + between + alone] + [{"longitude": 0.05, "latitude": 50.0, "city": "Hanoi"}] * 3
    found = check(spark, spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.READING))
    assert sorted(r[4] for r in found) == [5, 5, 150, 200]
    assert areas.propose_geofences(spark.createDataFrame([], schemas.READING), cut=lambda df: df.checkpoint()).collect() == []
