"""Archived histories keep their daily statistics, and outages are filled once."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import bruteforce
from compare import duck, rows_match
from meteoflow import schemas
from meteoflow.operators import readings as readings_ops
from meteoflow.operators import rollup
from meteoflow.plans import pipelines
from meteoflow.sources import archive, files, history, tables

CUT = dt.date(2025, 4, 1)
ARCHIVE_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, longitude, latitude, city, count(*), count(temperature), avg(temperature), min(temperature), max(temperature),
       count(humidity), avg(humidity), min(humidity), max(humidity), count(pressure), avg(pressure)
FROM reading_history WHERE "timestamp" < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY ALL
"""


def bag(rows):
    return collections.Counter(tuple(bruteforce.norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_archive_keeps_daily_statistics(spark, request, dataset, tmp_path):
    tables_dir, root, target = request.getfixturevalue(dataset), str(tmp_path / "history"), str(tmp_path / "archive")
    readings = tables.reading_history(spark, tables_dir)
    # Two batches, so that hours have to be merged.
    history.append_history(readings.where("humidity % 2 = 0"), root, "even")
    history.append_history(readings.where("humidity % 2 <> 0 OR humidity IS NULL"), root, "odd")
    before = rollup.daily_stats(history.read_history(spark, root)).collect()
    for run in range(2):
        assert (archive.archive_history(spark, root, target, CUT) is None) == (run == 1)
        ok, why = rows_match(archive.read_archive(spark, target).collect(), duck(tables_dir).execute(ARCHIVE_SQL).fetchall())
        assert ok, why
        left = history.read_history(spark, root)
        assert left.where("timestamp < '2025-04-01'").isEmpty() and left.count() == readings.where("timestamp >= '2025-04-01' OR timestamp IS NULL").count()
        together = archive.daily_stats(left, archive.read_archive(spark, target))
        assert together.columns == schemas.DAILY_STATS_COLUMNS
        ok, why = rows_match(together.collect(), before)
        assert ok, why


def test_a_failure_between_archive_and_history_counts_nothing_twice(spark, sf001, tmp_path, monkeypatch):
    root, target = str(tmp_path / "history"), str(tmp_path / "archive")
    history.append_history(tables.reading_history(spark, sf001), root, "all")
    moves, move = [], files.move

    def fail_later(*args):
        moves.append(args)
        if len(moves) == 3:
            raise OSError("lost")
        move(*args)

    monkeypatch.setattr(files, "move", fail_later)
    with pytest.raises(OSError, match="lost"):
        archive.archive_history(spark, root, target, CUT)
    archive.archive_history(spark, root, target, CUT)
    ok, why = rows_match(archive.read_archive(spark, target).collect(), duck(sf001).execute(ARCHIVE_SQL).fetchall())
    assert ok, why


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_backfill_adds_what_is_missing_once(spark, request, dataset, tmp_path):
    root, records = str(tmp_path / "history"), tables.topic_records(spark, request.getfixturevalue(dataset))
    outage = "CAST(timestamp AS DATE) = DATE '2025-04-10'"
    history.append_history(readings_ops.decode_readings(records.where(f"NOT {outage}")), root, "existing")
    plain = lambda rows: set(bag(r[3:] for r in bruteforce.flat_rows([(r.partition, r.offset, r.value) for r in rows])))

    def timed(rows):  # the wire format's epoch seconds as the history's event time
        return {(*r[1:], dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r[0]) if bruteforce.epoch_ok(r[0]) else None) for r in plain(rows)}

    want = timed(records.where(outage).collect()) - timed(records.where(f"NOT {outage}").collect())
    before = history.read_history(spark, root).count()
    got = pipelines.backfill_missed(spark, records, root)
    assert bag(got.collect()) == collections.Counter(want) and (want or dataset == "odd")
    assert history.read_history(spark, root).count() == before + len(want)
    assert pipelines.backfill_missed(spark, records, root).isEmpty() and history.read_history(spark, root).count() == before + len(want)
