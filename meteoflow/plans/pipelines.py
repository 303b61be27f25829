"""End-to-end batch pipelines of the speed and batch layers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas
from meteoflow.functions import geo, timefn
from meteoflow.operators import readings as readings_ops
from meteoflow.operators import rollup, zones
from meteoflow.plans.decoding import INGEST_CLOCK
from meteoflow.sources import history, tables
from meteoflow.session import work_dir


def topic_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per UTC day and city straight from raw topic messages.

    Decode, label and time-stamp every record, then aggregate: one scan of
    the topic, a narrow decode stage and one partially aggregated shuffle.
    """
    decoded = readings_ops.decode_readings(tables.topic_records(spark, tables_dir), ingested_at=INGEST_CLOCK)
    return rollup.daily_stats(decoded)


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the daily snapshot from the whole history, replace it, and read it back.

    The snapshot is written sorted by (date, city); only the small aggregate
    is sorted.
    """
    target = work_dir(spark, "daily-snapshot")
    stats = rollup.sort_daily_stats(rollup.daily_stats(tables.reading_history(spark, tables_dir)))
    history.overwrite_snapshot(stats, target)
    return history.read_snapshot(spark, target)


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the history as one batch of larger files per day and read the result back."""
    target = work_dir(spark, "compacted-history")
    history.compact_history(spark, tables.reading_history(spark, tables_dir), target)
    return history.read_history(spark, target)


def relabel_history(spark: SparkSession, root: str, boxes: DataFrame, snapshot: str) -> DataFrame:
    """Give a stored history the labels of a changed geofence table, then publish new daily statistics from it.

    Zones are looked up once per position.  Returns the number of readings
    per old and new label.  Running it again changes nothing.
    """
    stored = history.read_history(spark, root)
    by_position = zones.assign_geofence_zones(stored, boxes).checkpoint()
    report = zones.label_changes(stored, by_position).checkpoint()

    def change(rows: DataFrame) -> DataFrame:
        # Batches that arrived after the look-up can bring new positions.
        missing = rows.select("longitude", "latitude").distinct().join(by_position, ["longitude", "latitude"], "left_anti")
        return zones.relabel(rows, by_position.unionByName(zones.assign_geofence_zones(missing, boxes)))

    history.rewrite_history(spark, root, change)
    history.replace_snapshot_atomically(spark, rollup.daily_stats(history.read_history(spark, root)), snapshot)
    return report


def backfill_missed(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Add the topic's readings that a stored history lacks, each distinct one once, and return them.

    Readings are equal if position, measures and event time are, nulls and
    NaN included; a reading that was received twice and stored once isn't
    missing.  Running it again finds nothing.
    """
    columns = [c for c in schemas.READING_COLUMNS if c not in ("ingested_at", "city")]
    decoded = readings_ops.decode_readings(records).select(*columns)
    missing = decoded.distinct().exceptAll(history.read_history(spark, root).select(*columns).distinct()).checkpoint()
    labelled = missing.withColumn("city", geo.label_city()).withColumn("ingested_at", timefn.clock(None))
    history.append_history(labelled, root, f"backfill-{uuid.uuid4().hex[:12]}")
    return missing
