"""Next-day mean temperature forecast per city from recent daily statistics.

A linear regression (Spark MLlib, fitted with distributed aggregation) learns how far the next
calendar day's mean will move from today's.  It sees how today's mean differs from the means one
and two days before, from the last seven days' mean and from the city's mean over all days so
far.  Readings outside the plausible temperature range (sentinel values such as -999) are left
out before the daily means are taken, so one broken sensor cannot swing a day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators.quality import TEMPERATURE_RANGE
from meteoflow.operators.rollup import daily_mean_temperature

FEATURES = ("from_1_day", "from_2_days", "from_week", "from_usual")


def daily_features(readings: DataFrame) -> DataFrame:
    """Per city and target date: the mean of the day before, features from days before, and the actual mean.

    A missing earlier day counts as no difference.  The windows run over one row per city and day.
    """
    plausible = readings.where(F.col("temperature").between(*TEMPERATURE_RANGE))
    days = Window.partitionBy("city").orderBy(F.unix_date("date"))

    def mean_over(first: int, last: int):
        return F.avg("daily_avg").over(days.rangeBetween(first, last))

    def difference(first: int, last: int):
        return F.coalesce(F.col("daily_avg") - mean_over(first, last), F.lit(0.0))

    spans = ((-1, -1), (-2, -2), (-6, 0), (Window.unboundedPreceding, 0))
    return daily_mean_temperature(plausible).select(
        F.date_add("date", 1).alias("date"),
        "city",
        F.col("daily_avg").alias("previous_avg"),
        mean_over(1, 1).alias("actual_avg"),
        *[difference(*span).alias(name) for name, span in zip(FEATURES, spans, strict=True)],
    )


def forecast_next_day_temperature(readings: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Predict each city's mean temperature for every date from ``start`` to ``end``.

    The model is learned from dates before ``start``.  One row per (date, city) whose city has a
    daily mean on the day before: date, city, previous_avg (that mean), actual_avg (null while
    unknown) and predicted_avg.  Readings on or after a date never change its prediction.  Without
    any earlier date to learn from, the prediction is the day before.
    """
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(daily_features(readings).checkpoint())
    wanted = features.where(F.col("date").between(F.lit(start), F.lit(end)))
    past = features.where((F.col("date") < F.lit(start)) & F.col("actual_avg").isNotNull())
    change = F.lit(0.0)
    if not past.isEmpty():
        past = past.withColumn("change", F.col("actual_avg") - F.col("previous_avg"))
        wanted = LinearRegression(labelCol="change", regParam=0.01).fit(past).transform(wanted)
        change = F.col("prediction")
    return wanted.select("date", "city", "previous_avg", "actual_avg", (F.col("previous_avg") + change).alias("predicted_avg"))
