"""Dashboard and report queries over readings and daily statistics.

Sorted outputs with a row limit plan as Spark's top-k
(``TakeOrderedAndProject``): each task keeps only its best ``n`` rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.rounding import round_half_away


def filter_recent(
    readings: DataFrame, as_of: _dt.datetime, lookback: _dt.timedelta = _dt.timedelta(hours=1)
) -> DataFrame:
    """Readings strictly newer than ``as_of - lookback``; no upper bound, null times dropped.

    The bound is a literal on the bare column, so it is pushed into the
    Parquet scan (and into date-partition pruning when the history is
    partitioned by event date).
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return readings.where(F.col("timestamp") > F.lit(as_of - lookback).cast("timestamp"))


def recent_temperature(
    readings: DataFrame, as_of: _dt.datetime, lookback: _dt.timedelta = _dt.timedelta(hours=1)
) -> DataFrame:
    """Dashboard series: time, temperature and city of recent readings, newest first."""
    return (
        filter_recent(readings, as_of, lookback)
        .select(F.col("timestamp").alias("time"), "temperature", "city")
        .orderBy(F.col("time").desc())
    )


def round_measures(stats: DataFrame, scale: int = 2) -> DataFrame:
    """Daily statistics with averages and temperature extremes rounded for reports."""
    cols = ["avg_temperature", "min_temperature", "max_temperature", "avg_humidity", "avg_pressure"]
    return stats.select("date", "city", *[round_half_away(c, scale).alias(c) for c in cols])


def daily_report(stats: DataFrame) -> DataFrame:
    """Rounded daily temperatures per city, latest day first."""
    return stats.select(
        "date",
        "city",
        round_half_away("avg_temperature").alias("avg_temp"),
        round_half_away("min_temperature").alias("min_temp"),
        round_half_away("max_temperature").alias("max_temp"),
        "record_count",
    ).orderBy(F.col("date").desc(), F.col("city").asc())


def daily_sample(stats: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (date, city) with the rounded daily mean, as a load check."""
    return (
        stats.orderBy(F.col("date").asc(), F.col("city").asc())
        .limit(n)
        .select("date", "city", round_half_away("avg_temperature").alias("avg_temp"))
    )


def coverage_counts(readings: DataFrame) -> DataFrame:
    """Number of readings and exact number of distinct city labels."""
    return readings.agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("city").alias("cities")
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sort_latest_day_first(stats: DataFrame) -> DataFrame:
    """Daily statistics by date descending, then city ascending."""
    return stats.orderBy(F.col("date").desc(), F.col("city").asc())


def sort_latest_reading_first(readings: DataFrame) -> DataFrame:
    """Readings by event time descending, null times last.

    Equal times are ordered by arrival and position, which also lets the sort
    spread many readings without time over several tasks.
    """
    return readings.orderBy(F.col("timestamp").desc_nulls_last(), F.col("ingested_at").desc(), "longitude", "latitude")


def limit_rows(df: DataFrame, n: int = 20, order_by: str | None = "timestamp") -> DataFrame:
    """Preview: the ``n`` latest rows by ``order_by`` (non-null only), or any ``n`` rows."""
    if order_by is None:
        return df.limit(n)
    return df.where(F.col(order_by).isNotNull()).orderBy(F.col(order_by).desc()).limit(n)
