"""Scans, dashboard queries and serving-table reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from meteoflow.functions import timefn
from meteoflow.operators import reports, rollup, serving
from meteoflow.sources import tables

# Dashboard clock of the recorded span's reports, and the panel's lookback.
REPORT_CLOCK = timefn.utc(2025, 4, 30, 12)
LOOKBACK = _dt.timedelta(hours=1)


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole reading history with its declared schema."""
    return tables.reading_history(spark, tables_dir)


def scan_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily snapshot with its declared schema, every row unchanged."""
    return tables.daily_snapshot(spark, tables_dir)


def filter_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings newer than one hour before the report clock."""
    return reports.filter_recent(tables.reading_history(spark, tables_dir), REPORT_CLOCK, LOOKBACK)


def recent_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last hour's temperature series before the report clock, newest first."""
    return reports.recent_temperature(tables.reading_history(spark, tables_dir), REPORT_CLOCK, LOOKBACK)


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC and city-local calendar date of every distinct event time."""
    times = tables.reading_history(spark, tables_dir).select("timestamp").distinct()
    return times.select(
        "timestamp",
        timefn.event_date("timestamp").alias("utc_date"),
        timefn.event_date("timestamp", timefn.CITY_ZONE).alias("local_date"),
    )


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot averages and temperature extremes rounded for reports."""
    return reports.round_measures(tables.daily_snapshot(spark, tables_dir))


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily temperatures from the serving table, latest day first."""
    return reports.daily_report(tables.served_stats(spark, tables_dir))


def daily_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounded daily means from the serving table, first by date and city."""
    return reports.daily_sample(tables.served_stats(spark, tables_dir))


def coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and distinct city labels in the history."""
    return reports.coverage_counts(tables.reading_history(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the reading history."""
    return reports.row_count(tables.reading_history(spark, tables_dir))


def served_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the serving table, one per (date, city)."""
    return reports.row_count(tables.served_stats(spark, tables_dir))


def sort_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot ordered by date, then city."""
    return rollup.sort_daily_stats(tables.daily_snapshot(spark, tables_dir))


def sort_latest_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table ordered by date descending, then city."""
    return reports.sort_latest_day_first(tables.served_stats(spark, tables_dir))


def sort_latest_reading_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history ordered newest event time first."""
    return reports.sort_latest_reading_first(tables.reading_history(spark, tables_dir))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of the 20 latest readings."""
    return reports.limit_rows(tables.reading_history(spark, tables_dir), 20)


def conform_served_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows in the serving table's layout."""
    return serving.conform_served_schema(tables.daily_snapshot(spark, tables_dir))


def check_served_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot keys the serving table would refuse, with reasons and row counts."""
    return serving.check_served_key(tables.daily_snapshot(spark, tables_dir))


def snapshot_vs_served_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the snapshot would change in the serving table, per key."""
    return serving.snapshot_vs_served_diff(
        tables.daily_snapshot(spark, tables_dir), tables.served_stats(spark, tables_dir)
    )


def upsert_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving rows a by-key merge of the snapshot would leave."""
    return serving.upsert(tables.served_stats(spark, tables_dir), tables.daily_snapshot(spark, tables_dir))


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.
def _rounded(c: str, alias: str) -> str:
    return (
        f"CAST(round(round(TRY_CAST(CASE WHEN NOT isnan({c}) AND NOT isinf({c}) THEN {c} END "
        f"AS DECIMAL(38,10)), 10), 2) AS DOUBLE) AS {alias}"
    )


SCAN_HISTORY_SQL = "SELECT * FROM reading_history"
SCAN_DAILY_SNAPSHOT_SQL = "SELECT * FROM daily_snapshot"
SCAN_SERVING_TABLE_SQL = "SELECT * FROM served_stats"
FILTER_RECENT_SQL = """
SELECT * FROM reading_history WHERE "timestamp" > TIMESTAMPTZ '2025-04-30 11:00:00+00'
"""
RECENT_TEMPERATURE_SQL = """
SELECT "timestamp" AS time, temperature, city FROM reading_history
WHERE "timestamp" > TIMESTAMPTZ '2025-04-30 11:00:00+00' ORDER BY time DESC
"""
EVENT_DATE_SQL = """
SELECT DISTINCT "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS utc_date,
       CAST(timezone('Asia/Ho_Chi_Minh', "timestamp") AS DATE) AS local_date
FROM reading_history
"""
ROUND_MEASURES_SQL = f"""
SELECT date, city, {_rounded('avg_temperature', 'avg_temperature')},
       {_rounded('min_temperature', 'min_temperature')}, {_rounded('max_temperature', 'max_temperature')},
       {_rounded('avg_humidity', 'avg_humidity')}, {_rounded('avg_pressure', 'avg_pressure')}
FROM daily_snapshot
"""
DAILY_REPORT_SQL = f"""
SELECT date, city, {_rounded('avg_temperature', 'avg_temp')}, {_rounded('min_temperature', 'min_temp')},
       {_rounded('max_temperature', 'max_temp')}, record_count
FROM served_stats ORDER BY date DESC, city
"""
DAILY_SAMPLE_SQL = f"""
SELECT date, city, {_rounded('avg_temperature', 'avg_temp')}
FROM served_stats ORDER BY date, city LIMIT 10
"""
COVERAGE_COUNTS_SQL = "SELECT count(*) AS readings, count(DISTINCT city) AS cities FROM reading_history"
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM reading_history"
SERVED_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM served_stats"
SORT_DAILY_STATS_SQL = "SELECT * FROM daily_snapshot ORDER BY date NULLS FIRST, city"
SORT_LATEST_DAY_FIRST_SQL = "SELECT * FROM served_stats ORDER BY date DESC, city"
SORT_LATEST_READING_FIRST_SQL = 'SELECT * FROM reading_history ORDER BY "timestamp" DESC NULLS LAST'
CONFORM_SERVED_SCHEMA_SQL = """
SELECT date, city, avg_temperature, min_temperature, max_temperature, avg_humidity,
       CAST(min_humidity AS DOUBLE) AS min_humidity, CAST(max_humidity AS DOUBLE) AS max_humidity,
       avg_pressure, record_count
FROM daily_snapshot
"""
CHECK_SERVED_KEY_SQL = """
WITH k AS (SELECT date, city, count(*) AS n FROM daily_snapshot GROUP BY date, city)
SELECT date, city, 'null_date' AS reason, n AS rows FROM k WHERE date IS NULL
UNION ALL SELECT date, city, 'null_city', n FROM k WHERE city IS NULL
UNION ALL SELECT date, city, 'long_city', n FROM k WHERE length(city) > 50
UNION ALL SELECT date, city, 'duplicate_key', n FROM k WHERE n > 1
"""
SNAPSHOT_VS_SERVED_DIFF_SQL = """
WITH s AS (
  SELECT date, city, count(*) AS n, any_value(avg_temperature) AS a1, any_value(min_temperature) AS a2,
         any_value(max_temperature) AS a3, any_value(avg_humidity) AS a4,
         any_value(CAST(min_humidity AS DOUBLE)) AS a5, any_value(CAST(max_humidity AS DOUBLE)) AS a6,
         any_value(avg_pressure) AS a7, any_value(record_count) AS a8
  FROM daily_snapshot WHERE date IS NOT NULL AND city IS NOT NULL GROUP BY date, city)
SELECT coalesce(s.date, v.date) AS date, coalesce(s.city, v.city) AS city,
  CASE WHEN s.n > 1 THEN 'conflict' WHEN v.date IS NULL THEN 'added' WHEN s.n IS NULL THEN 'removed'
       WHEN s.a1 IS NOT DISTINCT FROM v.avg_temperature AND s.a2 IS NOT DISTINCT FROM v.min_temperature
        AND s.a3 IS NOT DISTINCT FROM v.max_temperature AND s.a4 IS NOT DISTINCT FROM v.avg_humidity
        AND s.a5 IS NOT DISTINCT FROM v.min_humidity AND s.a6 IS NOT DISTINCT FROM v.max_humidity
        AND s.a7 IS NOT DISTINCT FROM v.avg_pressure AND s.a8 IS NOT DISTINCT FROM v.record_count
       THEN 'same' ELSE 'changed' END AS status
FROM s FULL OUTER JOIN served_stats v ON s.date = v.date AND s.city = v.city
"""
