"""Heat alerts: the same whatever the order of arrival, and late readings that join two alerts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import duck, rows_match
from meteoflow import schemas
from meteoflow.plans import streams
from meteoflow.sources import topic
from meteoflow.streaming import ingest, windows

START = dt.datetime(2025, 4, 1, 12)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    want = duck(tables_dir).execute(streams.STREAM_HEAT_ALERTS_SQL).fetchall()
    ok, why = rows_match(streams.stream_heat_alerts(spark, tables_dir).collect(), want)
    assert ok and want, why


def reading(minutes, temperature=40.0, city="Hanoi", seconds=0):
    when = None if minutes is None else START + dt.timedelta(minutes=minutes, seconds=seconds)
    return tuple({"timestamp": when, "temperature": temperature, "city": city}.get(n) for n in schemas.READING.fieldNames())


def alerts(spark, folder, waves):
    """Feeds the waves to one stream, stopping it after each, and returns every version of the alerts."""
    out = []
    for wave in waves:
        spark.createDataFrame(wave, schemas.READING).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = windows.heat_alerts(topic.watch_parquet(spark, f"{folder}/in", schemas.READING))
        ingest.run_to_end(windows.start_versions(stream, f"{folder}/out", f"{folder}/checkpoint", {"availableNow": True}))
        found = windows.read_latest_version(spark, f"{folder}/out", streams._ALERT_SCHEMA).collect()
        out.append(sorted((r.city, round((r.alert_start - START).total_seconds() / 60, 3), round((r.alert_end - START).total_seconds() / 60, 3), r.readings, r.max_temperature) for r in found))
    return out


def test_a_late_reading_joins_two_alerts(spark, tmp_path):
    waves = [
        [reading(0), reading(100, 41.0), reading(50, 20.0), reading(10, float("nan")), reading(10, None), reading(None), reading(10, 45.0, "hanoi"), reading(0, 37.0, "HCM")],
        [reading(50, 36.0)],
        [reading(160), reading(219, seconds=59), reading(50, 36.0)],
    ]
    first, second, third = alerts(spark, str(tmp_path), waves)
    assert first == [("Hanoi", 0, 0, 1, 40.0), ("Hanoi", 100, 100, 1, 41.0)]
    assert second == [("Hanoi", 0, 100, 3, 41.0)]
    assert third == [("Hanoi", 0, 100, 4, 41.0), ("Hanoi", 160, 219.983, 2, 40.0)]  # an hour apart: another alert


def test_order_of_arrival_does_not_matter(spark, tmp_path):
    rng = random.Random(5)
    rows = [reading(rng.randrange(0, 6000), rng.choice([36.0, 37.5, 39.0, 30.0]), rng.choice(["Hanoi", "HCM", "DaNang", "Unknown"])) for _ in range(300)]
    results = []
    for k in range(2):
        rng.shuffle(rows)
        results.append(alerts(spark, str(tmp_path / str(k)), [rows[:90], rows[90:120], rows[120:]])[-1])
    assert results[0] == results[1] and len(results[0]) > 10


def test_no_stream_no_alerts(spark, tmp_path):
    assert windows.read_latest_version(spark, str(tmp_path / "none"), streams._ALERT_SCHEMA).collect() == []
