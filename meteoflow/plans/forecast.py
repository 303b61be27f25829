"""Forecast job over the reading history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import forecast, forecasts
from meteoflow.sources import tables

# Dates to predict: the last month of the recorded span, and the day after it.
FORECAST_START = _dt.date(2025, 4, 1)
FORECAST_END = _dt.date(2025, 5, 1)


def forecast_next_day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day mean temperature per city over a held-out month, learned from the days before it."""
    return forecast.forecast_next_day_temperature(tables.reading_history(spark, tables_dir), FORECAST_START, FORECAST_END)


def sensor_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the forecasts that messages carry, by how many hours they look ahead."""
    return forecasts.forecast_accuracy(tables.topic_records(spark, tables_dir))
