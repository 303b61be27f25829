"""Roll-up jobs over the reading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.functions import timefn
from meteoflow.operators import rollup
from meteoflow.sources import tables


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per UTC day and city."""
    return rollup.daily_stats(tables.reading_history(spark, tables_dir))


def daily_stats_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per city-local (UTC+7) day and city."""
    return rollup.daily_stats(tables.reading_history(spark, tables_dir), timefn.CITY_ZONE)


def hourly_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature and humidity statistics per city."""
    return rollup.hourly_city_stats(tables.reading_history(spark, tables_dir))


def monthly_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature summary per city."""
    return rollup.monthly_city_stats(tables.reading_history(spark, tables_dir))


def station_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per sensor position."""
    return rollup.station_daily_stats(tables.reading_history(spark, tables_dir))


def daily_extremes_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highest and lowest temperature per city and when each first occurred."""
    return rollup.daily_extremes_with_time(tables.reading_history(spark, tables_dir))


def rolling_7day_city_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of each city's daily mean temperature."""
    return rollup.rolling_7day_city_avg(tables.reading_history(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each city's daily mean from the calendar day before."""
    return rollup.day_over_day_change(tables.reading_history(spark, tables_dir))


def city_daily_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by daily mean temperature within each day."""
    return rollup.city_daily_ranking(tables.reading_history(spark, tables_dir))


def hottest_days_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest (day, city) pairs."""
    return rollup.hottest_days_top_k(tables.reading_history(spark, tables_dir), 10)


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every sensor position."""
    return rollup.latest_reading_per_station(tables.reading_history(spark, tables_dir))


def feels_like_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between perceived and measured temperature per city."""
    return rollup.feels_like_gap(tables.reading_history(spark, tables_dir))


def pivot_city_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature with one column per main city."""
    return rollup.pivot_city_daily_temperature(tables.reading_history(spark, tables_dir))


def current_daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served daily statistics, completed with the readings that arrived since."""
    return rollup.current_daily_view(tables.served_stats(spark, tables_dir), tables.reading_history(spark, tables_dir))


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.  Days are taken in UTC explicitly.
_UTC_DATE = """CAST(timezone('UTC', "timestamp") AS DATE)"""

DAILY_STATS_SQL = f"""
SELECT {_UTC_DATE} AS date, city,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(pressure) AS avg_pressure, count(*) AS record_count
FROM reading_history GROUP BY ALL
"""

CURRENT_DAILY_VIEW_SQL = f"""
WITH latest AS (SELECT max(date) AS day FROM served_stats)
SELECT s.*, 'batch' AS source FROM served_stats s, latest WHERE s.date < latest.day
UNION ALL
SELECT d.*, 'speed' FROM ({DAILY_STATS_SQL}) d, latest
WHERE d.date IS NOT NULL AND (latest.day IS NULL OR d.date >= latest.day)
"""

DAILY_STATS_LOCAL_DAY_SQL = """
SELECT CAST(timezone('Asia/Ho_Chi_Minh', "timestamp") AS DATE) AS date, city,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(pressure) AS avg_pressure, count(*) AS record_count
FROM reading_history GROUP BY ALL
"""

HOURLY_CITY_STATS_SQL = """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, city, count(*) AS readings,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity
FROM reading_history WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

MONTHLY_CITY_STATS_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, city,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t
  FROM reading_history WHERE "timestamp" IS NOT NULL)
SELECT month, city, count(*) AS readings, avg(t) AS avg_temperature,
       min(t) AS min_temperature, max(t) AS max_temperature
FROM r GROUP BY ALL
"""

STATION_DAILY_STATS_SQL = f"""
WITH r AS (
  SELECT {_UTC_DATE} AS date, longitude, latitude, humidity,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t
  FROM reading_history
  WHERE "timestamp" IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT date, longitude, latitude, count(*) AS readings, avg(t) AS avg_temperature,
       min(t) AS min_temperature, max(t) AS max_temperature, avg(humidity) AS avg_humidity
FROM r GROUP BY ALL
"""

DAILY_EXTREMES_WITH_TIME_SQL = f"""
WITH v AS (
  SELECT {_UTC_DATE} AS date, city, temperature, "timestamp" AS ts FROM reading_history
  WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
e AS (SELECT date, city, max(temperature) AS hi, min(temperature) AS lo FROM v GROUP BY ALL)
SELECT e.date, e.city, e.hi AS max_temperature,
       (SELECT min(ts) FROM v WHERE v.date = e.date AND v.city = e.city AND v.temperature = e.hi) AS max_time,
       e.lo AS min_temperature,
       (SELECT min(ts) FROM v WHERE v.date = e.date AND v.city = e.city AND v.temperature = e.lo) AS min_time
FROM e
"""

_DAILY_AVG_CTE = f"""
daily AS (
  SELECT {_UTC_DATE} AS date, city,
         avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS daily_avg
  FROM reading_history WHERE "timestamp" IS NOT NULL GROUP BY ALL
  HAVING avg(CASE WHEN NOT isnan(temperature) THEN temperature END) IS NOT NULL)
"""

ROLLING_7DAY_CITY_AVG_SQL = f"""
WITH {_DAILY_AVG_CTE}
SELECT a.date, a.city, a.daily_avg, avg(b.daily_avg) AS avg_7d, CAST(count(*) AS INTEGER) AS days_used
FROM daily a JOIN daily b ON a.city = b.city AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.city, a.daily_avg
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {_DAILY_AVG_CTE}
SELECT a.date, a.city, a.daily_avg, b.daily_avg AS prev_avg, a.daily_avg - b.daily_avg AS change
FROM daily a LEFT JOIN daily b ON a.city = b.city AND b.date = a.date - 1
"""

CITY_DAILY_RANKING_SQL = f"""
WITH {_DAILY_AVG_CTE}
SELECT date, city, daily_avg,
       CAST(rank() OVER (PARTITION BY date ORDER BY daily_avg DESC) AS INTEGER) AS rank
FROM daily
"""

LATEST_READING_PER_STATION_SQL = """
SELECT longitude, latitude, "timestamp", ingested_at, temperature, humidity, city FROM (
  SELECT *, row_number() OVER (PARTITION BY longitude, latitude
      ORDER BY "timestamp" DESC, ingested_at DESC, temperature DESC NULLS LAST,
               city ASC, humidity DESC NULLS LAST) AS rn
  FROM reading_history
  WHERE "timestamp" IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL)
WHERE rn = 1
"""

FEELS_LIKE_GAP_SQL = """
SELECT city, count(*) AS readings, avg(feels_like - temperature) AS avg_gap,
       max(abs(feels_like - temperature)) AS max_abs_gap
FROM reading_history
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  AND feels_like IS NOT NULL AND NOT isnan(feels_like)
GROUP BY city
"""

PIVOT_CITY_DAILY_TEMPERATURE_SQL = f"""
WITH r AS (SELECT {_UTC_DATE} AS date, city,
                  CASE WHEN NOT isnan(temperature) THEN temperature END AS t
           FROM reading_history WHERE "timestamp" IS NOT NULL)
SELECT date,
       avg(t) FILTER (WHERE city = 'Hanoi') AS "Hanoi",
       avg(t) FILTER (WHERE city = 'HCM') AS "HCM",
       avg(t) FILTER (WHERE city = 'DaNang') AS "DaNang",
       avg(t) FILTER (WHERE city = 'Unknown') AS "Unknown"
FROM r GROUP BY date
"""
