"""Distribution and outlier jobs over the reading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import stats
from meteoflow.session import work_dir
from meteoflow.sources import tables


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting positions per day and city."""
    return stats.approx_distinct_stations(tables.reading_history(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature deciles 1, 5 and 9 per city."""
    return stats.approx_temperature_quantiles(tables.reading_history(spark, tables_dir))


def rolling_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature quantiles over 30 days per city, read from summaries that are stored once per day and city."""
    store = work_dir(spark, "temperature-summaries")
    stats.temperature_summaries(tables.reading_history(spark, tables_dir)).write.parquet(store)
    return stats.quantiles_over_spans(spark.read.parquet(store))


def exact_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median temperature per day and city."""
    return stats.exact_daily_median(tables.reading_history(spark, tables_dir))


def sigma_clipped_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean per city after iterative three-sigma clipping.

    The rounds are cut from each other's lineage with reliable checkpoints
    in the cluster's checkpoint folder.
    """
    from meteoflow.session import checkpoint_root

    checkpoint_root(spark)
    return stats.sigma_clipped_daily_mean(
        tables.reading_history(spark, tables_dir), cut=lambda df: df.checkpoint(eager=True)
    )


def temperature_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their day-and-city mean."""
    return stats.temperature_anomaly_flags(tables.reading_history(spark, tables_dir), cut=lambda df: df.checkpoint())


def station_outage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than six hours without readings from a position."""
    return stats.station_outage_gaps(tables.reading_history(spark, tables_dir))


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.
_VALID = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM reading_history
WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
"""

EXACT_DAILY_MEDIAN_SQL = f"""
SELECT date, city, count(*) AS readings, median(temperature) AS median FROM ({_VALID}) GROUP BY ALL
"""

TEMPERATURE_ANOMALY_FLAGS_SQL = f"""
WITH v AS ({_VALID}),
s AS (SELECT date, city, avg(temperature) AS m, stddev_pop(temperature) AS s FROM v GROUP BY ALL)
SELECT ingested_at, longitude, latitude, temperature, feels_like, humidity, pressure, v.city, "timestamp",
       (temperature - m) / s AS z
FROM v JOIN s ON v.date = s.date AND v.city = s.city
WHERE s.s > 0 AND abs(temperature - m) > 3 * s.s
"""

STATION_OUTAGE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT longitude, latitude, "timestamp" AS ts FROM reading_history
           WHERE "timestamp" IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
g AS (SELECT longitude, latitude, lag(ts) OVER (PARTITION BY longitude, latitude ORDER BY ts) AS gap_start,
             ts AS gap_end FROM t)
SELECT longitude, latitude, gap_start, gap_end,
       CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM g WHERE epoch(gap_end) - epoch(gap_start) > 6 * 3600
"""
