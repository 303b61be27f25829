"""Monitoring jobs: message quality, history checks and geofence configuration."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions import decode, geo, timefn
from meteoflow.operators import quality, recovery, zones
from meteoflow.operators.readings import decode_readings
from meteoflow.session import work_dir
from meteoflow.sources import files, history, tables

# Reporting span of the recorded history, checked for daily coverage.
SPAN_START = _dt.date(2025, 3, 1)
SPAN_END = _dt.date(2025, 4, 30)


QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def route_messages(records: DataFrame, quarantine: str, history_root: str, key: str) -> None:
    """Write bad records to the ``quarantine`` table and good readings to the history.

    A record can hold both: its complete readings continue to the history
    although the record is also set aside.  Both writes belong to batch
    ``key``, so a repeated call changes nothing.  Each message is parsed
    once: both tables are written from the same parsed messages, which are
    kept in the shared work folder until then.
    """
    spark = records.sparkSession
    staged = work_dir(spark, "parsed")
    text = F.when(F.size("reasons") > 0, F.col("_text")).alias("_text")
    quality.parse_messages(records).select("partition", "offset", "reasons", text, decode.PARSED).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    (
        quality.listed_reasons(parsed.where(F.size("reasons") > 0))
        .withColumn("batch", F.lit(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(quarantine)
    )
    history.append_history(quality.complete_readings(decode_readings(parsed)), history_root, key)
    files.remove_own(spark, staged)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The records set aside so far, one row per (record, reason)."""
    return tables.read_parquet(spark, path, QUARANTINE, missing_ok=True).drop("batch")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes the topic to a quarantine table and a history, and returns the quarantine table."""
    root = work_dir(spark, "quarantine")
    route_messages(tables.topic_records(spark, tables_dir), f"{root}/bad", f"{root}/history", "topic")
    return read_quarantine(spark, f"{root}/bad")


def recover_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes the topic, then recovers what it can from the messages set aside and adds it to the history.

    Returns the recovered readings with their place in the topic and the
    names of their faults.  The history takes them as a batch of its own, so
    a repeated recovery adds nothing.
    """
    root = work_dir(spark, "recovery")
    route_messages(tables.topic_records(spark, tables_dir), f"{root}/bad", f"{root}/history", "topic")
    return recover_quarantined(spark, f"{root}/bad", f"{root}/history", "recovered")


def recover_quarantined(spark: SparkSession, quarantine: str, history_root: str, key: str) -> DataFrame:
    """Append the readings recoverable from the ``quarantine`` table to the history as batch ``key``, and return them."""
    set_aside = read_quarantine(spark, quarantine).groupBy("partition", "offset").agg(F.first("value").alias("value"))
    recovered = recovery.recover_readings(set_aside).checkpoint()
    labelled = recovered.withColumn("city", geo.label_city()).withColumn("ingested_at", timefn.clock(None))
    history.append_history(labelled, history_root, key)
    return recovered


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per quarantine reason, and clean records."""
    return quality.message_quality_report(tables.topic_records(spark, tables_dir))


def range_check_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings with implausible measures, one row per problem."""
    return quality.range_check_readings(tables.reading_history(spark, tables_dir))


def dedupe_replayed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without exact repeats."""
    return quality.dedupe_replayed_readings(tables.reading_history(spark, tables_dir))


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings ingested on a later UTC day than their event, per city."""
    return quality.late_reading_report(tables.reading_history(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offsets per topic partition."""
    return quality.offset_gap_report(tables.topic_records(spark, tables_dir))


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of ingest lag per city."""
    return quality.ingest_lag_percentiles(tables.reading_history(spark, tables_dir))


def daily_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per day of the reporting span for each main city."""
    return quality.daily_completeness_check(tables.reading_history(spark, tables_dir), SPAN_START, SPAN_END)


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per broker hour."""
    return quality.topic_throughput(tables.topic_records(spark, tables_dir))


def geofence_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the geofence configuration, one row per (zone, problem)."""
    return zones.geofence_config_check(tables.geofences(spark, tables_dir))


def assign_geofence_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone of every distinct stored position under the configured geofences."""
    return zones.assign_geofence_zones(tables.reading_history(spark, tables_dir), tables.geofences(spark, tables_dir))


def unknown_location_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled readings per 0.1-degree cell."""
    return zones.unknown_location_grid(tables.reading_history(spark, tables_dir))


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.
RANGE_CHECK_READINGS_SQL = """
SELECT r.*, p.problem FROM reading_history r, LATERAL (
  SELECT 'temperature_range' AS problem WHERE isnan(r.temperature) OR r.temperature NOT BETWEEN -60 AND 60
  UNION ALL SELECT 'feels_like_range' WHERE isnan(r.feels_like) OR r.feels_like NOT BETWEEN -60 AND 60
  UNION ALL SELECT 'humidity_range' WHERE r.humidity NOT BETWEEN 0 AND 100
  UNION ALL SELECT 'pressure_range' WHERE r.pressure NOT BETWEEN 870 AND 1085) p
"""
DEDUPE_REPLAYED_READINGS_SQL = "SELECT DISTINCT * FROM reading_history"
LATE_READING_REPORT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date,
                  CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, city,
                  CAST(floor((epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6) AS BIGINT) AS d
           FROM reading_history WHERE "timestamp" IS NOT NULL)
SELECT ingest_date, event_date, city, count(*) AS readings, max(d) AS max_delay_seconds
FROM r WHERE ingest_date > event_date GROUP BY ALL
"""
OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM sensor_messages GROUP BY topic, "partition"
"""
DAILY_COMPLETENESS_CHECK_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS date, c AS city
             FROM range(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d),
                  (VALUES ('Hanoi'), ('HCM'), ('DaNang')) v(c)),
n AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, city, count(*) AS readings
      FROM reading_history GROUP BY ALL)
SELECT cal.date, cal.city, coalesce(n.readings, 0) AS readings, coalesce(n.readings, 0) > 0 AS complete
FROM cal LEFT JOIN n ON cal.date = n.date AND cal.city = n.city
"""
TOPIC_THROUGHPUT_SQL = """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_payloads
FROM sensor_messages GROUP BY ALL
"""
GEOFENCE_CONFIG_CHECK_SQL = """
WITH g AS (SELECT *, lat_min > lat_max OR lon_min > lon_max AS inv FROM geofences)
SELECT zone_id, 'inverted' AS problem FROM g WHERE inv
UNION ALL SELECT zone_id, 'untrimmed' FROM g WHERE regexp_matches(label, '^\\s|\\s$')
UNION ALL SELECT zone_id, 'long_label' FROM g WHERE length(label) > 50
UNION ALL SELECT zone_id, 'shared_priority' FROM g a
  WHERE EXISTS (SELECT 1 FROM g b WHERE b.priority = a.priority AND b.zone_id <> a.zone_id)
UNION ALL SELECT zone_id, 'shadowed' FROM g a WHERE NOT a.inv AND EXISTS (
  SELECT 1 FROM g b WHERE NOT b.inv
    AND (b.priority < a.priority OR (b.priority = a.priority AND b.zone_id < a.zone_id))
    AND b.lat_min <= a.lat_max AND a.lat_min <= b.lat_max
    AND b.lon_min <= a.lon_max AND a.lon_min <= b.lon_max)
"""
ASSIGN_GEOFENCE_ZONES_SQL = """
WITH p AS (SELECT DISTINCT longitude, latitude FROM reading_history
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
m AS (SELECT p.longitude, p.latitude, g.zone_id, g.label,
             row_number() OVER (PARTITION BY p.longitude, p.latitude ORDER BY g.priority, g.zone_id) AS rn
      FROM p JOIN geofences g
        ON NOT isnan(p.latitude) AND NOT isnan(p.longitude)
       AND p.latitude BETWEEN g.lat_min AND g.lat_max AND p.longitude BETWEEN g.lon_min AND g.lon_max)
SELECT p.longitude, p.latitude, m.zone_id, coalesce(m.label, 'Unknown') AS label
FROM p LEFT JOIN m ON p.longitude = m.longitude AND p.latitude = m.latitude AND m.rn = 1
"""
UNKNOWN_LOCATION_GRID_SQL = """
SELECT floor(latitude * 10) / 10 AS lat_cell, floor(longitude * 10) / 10 AS lon_cell,
       count(*) AS readings, count(DISTINCT (longitude, latitude)) AS positions
FROM reading_history
WHERE city = 'Unknown' AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude)
GROUP BY ALL
"""
