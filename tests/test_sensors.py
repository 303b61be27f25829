"""Sensors against their neighbours: DuckDB over all pairs, planted faults, and positions where maps end."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from compare import duck, rows_match
from meteoflow import schemas
from meteoflow.operators import nearby
from meteoflow.plans import sensors

CASES = {
    "neighbours": (sensors.sensor_neighbour_check, sensors.SENSOR_NEIGHBOUR_CHECK_SQL),
    "drift": (sensors.sensor_drift_report, sensors.SENSOR_DRIFT_REPORT_SQL),
    "map": (sensors.hourly_temperature_map, sensors.HOURLY_TEMPERATURE_MAP_SQL),
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_over_all_pairs(spark, request, dataset, name):
    tables_dir = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    found = job(spark, tables_dir)
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    assert found.columns == [d[0] for d in con.description]
    ok, why = rows_match(found.collect(), want)
    assert ok and want, why


def distance(a, b):
    one, other = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((other[1] - one[1]) / 2) ** 2 + math.cos(one[1]) * math.cos(other[1]) * math.sin((other[0] - one[0]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("km", [5.0, 300.0])
def test_pairs_at_the_poles_and_the_date_line(spark, km):
    rng = random.Random(4)
    step = km / 111
    points = {(180.0, 0.0), (-180.0, 0.0), (0.0, 90.0), (90.0, 90.0), (0.0, -90.0)}
    points |= {(rng.choice([-180, 180]) * (1 - rng.random() * step / 200), rng.uniform(-step, step)) for _ in range(60)}
    points |= {(rng.uniform(-180, 180), rng.choice([-1, 1]) * (90 - rng.random() * step)) for _ in range(60)}
    table = spark.createDataFrame([*points, (None, 1.0)], "longitude double, latitude double")
    got = {tuple(r)[:4] for r in nearby.within_distance(table, table, km).collect()}
    assert got == {(*a, *b) for a in points for b in points if distance(a, b) <= km} and len(got) > 500


def history(spark, rows):
    names = schemas.READING.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.READING)


def test_planted_bias_and_shift_are_found(spark):
    rng, start = random.Random(6), dt.datetime(2025, 3, 1)
    rows = []
    for day in range(30):
        for k in range(6):
            level = 20 + day % 7 + (4 if k == 2 else 0) + (3 if k == 4 and day >= 17 else 0)
            rows.append({"timestamp": start + dt.timedelta(days=day, minutes=k), "temperature": level + rng.random() / 10, "longitude": 105.5 + k / 100, "latitude": 21.5})
    table = history(spark, rows)
    bias = {round((r.longitude - 105.5) * 100): r.bias for r in nearby.neighbour_check(table).collect()}
    assert max(bias, key=bias.get) == 2 and bias[2] > 3 and all(abs(b) < 2 for k, b in bias.items() if k != 2)
    found = {round((r.longitude - 105.5) * 100): r for r in nearby.drift_report(table).collect()}
    assert found[4].drifted and found[4].shift_date == dt.date(2025, 3, 18) and abs(found[4].shift - 3) < 0.1


def test_steady_sensors_and_empty_histories(spark):
    start = dt.datetime(2025, 3, 1)
    rows = [{"timestamp": start + dt.timedelta(days=d), "temperature": 0.1 * k, "longitude": 105.5 + k / 100, "latitude": 21.5} for d in range(20) for k in range(3)]
    steady = nearby.drift_report(history(spark, rows)).collect()
    assert [(r.days, r.shift_date, r.explained, r.drifted) for r in steady] == [(20, dt.date(2025, 3, 6), 0.0, False)] * 3
    none = history(spark, [])
    for out in (nearby.neighbour_check(none), nearby.drift_report(none), nearby.temperature_map(none, sensors.map_points(spark))):
        assert out.collect() == []
