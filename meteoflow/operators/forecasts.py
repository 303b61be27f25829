"""Forecasts that messages carry, held against what was measured later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import decode
from meteoflow.operators.nearby import POSITION, TEMPERATURE_RANGE

#: Length of the spans of time in which forecasts and measurements meet, as a multiple of the search distance.
SPAN = 24


def _usable(element: Column) -> Column:
    return element["dt"].between(decode.MIN_EPOCH_SECONDS, decode.MAX_EPOCH_SECONDS) & element["main"]["temp"].between(*TEMPERATURE_RANGE)


def _finite(number: Column) -> Column:
    return F.abs(number) < F.lit(float("inf"))  # false for NaN, which counts as larger


def measured_and_forecast(records: DataFrame) -> DataFrame:
    """Topic records with a usable measurement: position, ``measured_at``, ``temperature`` and the ``later`` forecasts.

    The first list element is the measurement; later elements with a greater
    time are forecasts.  Elements without a time in years 1 to 9999 or with
    an implausible temperature are ignored, and so are records whose first
    element is one of them or whose position is not two finite numbers.
    """
    parsed = decode.with_envelope(records).select(
        decode.longitude_of(F.col("env.coord")).alias("longitude"), decode.latitude_of(F.col("env.coord")).alias("latitude"), F.col("env.list").alias("elements")
    )
    first = F.get("elements", F.lit(0))
    later = F.filter("elements", lambda e, i: (i > 0) & (e["dt"] > first["dt"]) & _usable(e))
    return parsed.where(_usable(first) & _finite(F.col("longitude")) & _finite(F.col("latitude"))).select(
        *POSITION, first["dt"].alias("measured_at"), first["main"]["temp"].alias("temperature"), later.alias("later")
    )


def forecast_accuracy(records: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Errors of forecasts by how many full hours they look ahead.

    A forecast is held against the measurement nearest in time at the same
    position, at most ``within_seconds`` away and later than the one it was
    sent with; of two equally near, the earlier.  Several measurements at one
    time count as their mean.  Resent messages count again.

    No forecast is paired with more than two measurements: sorted by time, they
    are the last one up to the forecast's time and the first one from there on.
    A busy sensor's rows are spread over spans of time, and measurements near
    the edge of a span are in both.
    """
    messages = measured_and_forecast(records)
    span = SPAN * within_seconds
    reached = F.array_distinct(F.array(*(F.floor((F.col("time") + s) / span) for s in (-within_seconds, within_seconds))))
    actual = messages.groupBy(*POSITION, F.col("measured_at").alias("time")).agg(F.avg("temperature").alias("actual"))
    actual = actual.select(*POSITION, F.explode(reached).alias("span"), "time", F.struct(F.col("time").alias("at"), "actual").alias("measurement"))
    forecasts = messages.select(*POSITION, "measured_at", F.explode("later").alias("e")).select(
        *POSITION, F.floor(F.col("e.dt") / span).alias("span"), F.col("e.dt").alias("time"), "measured_at", F.col("e.main.temp").alias("forecast")
    )
    sensor = Window.partitionBy(*POSITION, "span")
    last = F.last("measurement", ignorenulls=True)
    events = forecasts.unionByName(actual, allowMissingColumns=True).withColumns(
        {"before": last.over(sensor.orderBy("time")), "after": last.over(sensor.orderBy(F.desc("time")))}
    )

    def fitting(found: Column) -> Column:
        distance = F.abs(found["at"] - F.col("time"))
        fits = (distance <= within_seconds) & (found["at"] > F.col("measured_at"))
        return F.when(fits, F.struct(distance.alias("distance"), found["at"].alias("at"), found["actual"].alias("actual")))

    nearest = F.least(fitting(F.col("before")), fitting(F.col("after")))
    error = F.col("forecast") - nearest["actual"]
    return events.where("forecast is not null").select(F.floor((F.col("time") - F.col("measured_at")) / 3600).alias("lead_hours"), error.alias("error")).groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("error").alias("measured"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mean_abs_error")
    )
