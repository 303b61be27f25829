"""Sensors compared with what other sensors near them measure.

Positions near each other are found on the sphere, not on the map: a
position becomes a point in space, space is cut into cubes as wide as the
distance asked for, and a point's partners can only lie in its own cube or
the 26 around it.  The join is therefore an equi-join on cubes, and neither
the poles nor the date line need a rule of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import timefn
from meteoflow.functions.geo import EARTH_KM, great_circle_km

POSITION = ["longitude", "latitude"]
# Plausible temperatures in degrees Celsius; sentinels and NaN lie outside.
TEMPERATURE_RANGE = (-60.0, 60.0)

Cut = Callable[[DataFrame], DataFrame]


def cubes(latitude: Column, longitude: Column, width: float) -> list[Column]:
    """The cube of space, ``width`` km wide, that holds a position."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(x * F.lit(EARTH_KM / width)) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def within_distance(points: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Every pair of a point and another at most ``km`` apart by great-circle distance.

    Both sides hold one row per ``longitude`` and ``latitude``.  Columns:
    the point's position, ``near_longitude`` and ``near_latitude`` of the
    other, and ``km`` between them.  A point that is on both sides pairs
    with itself.  Null coordinates pair with nothing.
    """
    width = km * (1 + 1e-9)  # a straight line is never longer than the way along the sphere
    x, y, z = cubes(F.col("latitude"), F.col("longitude"), width)
    own = points.select(*POSITION, x.alias("x"), y.alias("y"), z.alias("z"))
    far = others.select(F.col("longitude").alias("near_longitude"), F.col("latitude").alias("near_latitude"), x.alias("x"), y.alias("y"), z.alias("z"))
    for axis in ("x", "y", "z"):
        far = far.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    return own.join(far, ["x", "y", "z"]).select(*POSITION, "near_longitude", "near_latitude", distance.alias("km")).where(F.col("km") <= km)


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean temperature of every sensor and UTC hour, over plausible readings with a time and a position on Earth.

    A sensor is its position.  Repeated readings count again.
    """
    return (
        readings.where(
            F.col("timestamp").isNotNull()
            & F.col("temperature").between(*TEMPERATURE_RANGE)
            & F.col("latitude").between(-90, 90)
            & F.col("longitude").between(-180, 180)
        )
        .groupBy(*POSITION, timefn.utc_hour("timestamp").alias("hour"))
        .agg(F.avg("temperature").alias("mean"))
    )


def neighbour_check(readings: DataFrame, km: float = 5.0, cut: Cut | None = None) -> DataFrame:
    """How much warmer each sensor measures than its neighbours in the same hours.

    Neighbours are other sensors at most ``km`` away.  An hour counts if the
    sensor and a neighbour have readings in it; the neighbours' hourly means
    weigh the same.  Sensors without such hours give no row.  Only hourly
    means are joined, so a busy sensor costs no more than a quiet one.
    ``cut`` keeps those means for the steps that read them (for example
    ``DataFrame.checkpoint``).
    """
    means = hourly_means(readings)
    means = cut(means) if cut else means
    sensors = means.select(*POSITION).distinct()
    pairs = within_distance(sensors, sensors, km).where(
        (F.col("longitude") != F.col("near_longitude")) | (F.col("latitude") != F.col("near_latitude"))
    )
    theirs = means.select(F.col("longitude").alias("near_longitude"), F.col("latitude").alias("near_latitude"), "hour", F.col("mean").alias("near_mean"))
    around = pairs.join(theirs, ["near_longitude", "near_latitude"]).groupBy(*POSITION, "hour").agg(F.avg("near_mean").alias("around"))
    return (
        means.join(around, [*POSITION, "hour"])
        .groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("mean").alias("sensor_avg"), F.avg("around").alias("neighbour_avg"))
        .withColumn("bias", F.col("sensor_avg") - F.col("neighbour_avg"))
    )


def drift_report(readings: DataFrame, least_days: int = 20, least_part: int = 5, cut: Cut | None = None) -> DataFrame:
    """The day on which each sensor's temperature shifted most against the others in its cell of one degree.

    A day's value is the mean, over its hours, of the sensor's mean less the
    average of the other sensors' means.  Values are split by date where two
    means explain them best, each part at least ``least_part`` days long.
    ``explained`` is the share of the variation that the split takes away;
    from one half on the sensor counts as drifted.  Sensors with fewer than
    ``least_days`` values give no row.  All splits of a sensor are judged
    from running sums, so its days are read once.
    """
    cell = [F.floor("longitude").alias("cell_lon"), F.floor("latitude").alias("cell_lat")]
    means = hourly_means(readings).select("*", *cell)
    means = cut(means) if cut else means
    together = means.groupBy("cell_lon", "cell_lat", "hour").agg(F.sum("mean").alias("total"), F.count(F.lit(1)).alias("sensors")).where("sensors > 1")
    gap = F.col("mean") - (F.col("total") - F.col("mean")) / (F.col("sensors") - 1)
    days = means.join(together, ["cell_lon", "cell_lat", "hour"]).groupBy(*POSITION, timefn.event_date("hour").alias("date")).agg(F.avg(gap).alias("value"))

    every = Window.partitionBy(*POSITION)
    before = every.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.count(F.lit(1)).over(every).alias("days"), F.avg("value").over(every).alias("middle")).where(F.col("days") >= least_days)
    days = days.withColumn("value", F.col("value") - F.col("middle"))  # sums of squares lose no digits to a common level
    sums = days.select(*POSITION, "date", "days", F.count(F.lit(1)).over(before).alias("n"), F.sum("value").over(before).alias("s"), F.sum("value").over(every).alias("total"), F.sum(F.col("value") ** 2).over(every).alias("squares"))
    first, second = F.col("s") / F.col("n"), (F.col("total") - F.col("s")) / (F.col("days") - F.col("n"))
    # What the split leaves, rounded so that equal splits stay equal.
    left = F.round(F.col("squares") - F.col("s") * first - (F.col("total") - F.col("s")) * second, 9)
    best = F.min(F.struct(left.alias("left"), F.col("date").alias("date"), (second - first).alias("shift")))
    whole = F.col("squares") - F.col("total") ** 2 / F.col("days")
    return (
        sums.where((F.col("n") >= least_part) & (F.col("days") - F.col("n") >= least_part))
        .groupBy(*POSITION, "days")
        .agg(best.alias("best"), F.first(whole).alias("whole"))
        .select(*POSITION, "days", F.col("best.date").alias("shift_date"), F.col("best.shift").alias("shift"), F.when(F.col("whole") > 1e-9, 1 - F.col("best.left") / F.col("whole")).otherwise(0.0).alias("explained"))
        .withColumn("drifted", F.col("explained") >= 0.5)
    )


def temperature_map(readings: DataFrame, points: DataFrame, km: float = 50.0, nearest: int = 5) -> DataFrame:
    """Temperature of every hour at given ``points`` (longitude, latitude), from the sensors around them.

    Up to ``nearest`` sensors with readings in the hour and at most ``km``
    away count, the nearer the more: a sensor d km away weighs
    1 / (1 + d * d).  Of equally near sensors the lower longitude, then
    latitude, comes first.  Hours and points without sensors give no row.
    Which sensors lie near a point is found once, not for every hour.
    """
    means = hourly_means(readings).select(F.col("longitude").alias("near_longitude"), F.col("latitude").alias("near_latitude"), "hour", "mean")
    sensors = readings.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(*POSITION).distinct()
    near = within_distance(points, sensors, km).join(means, ["near_longitude", "near_latitude"])
    order = Window.partitionBy("hour", "latitude", "longitude").orderBy("km", "near_longitude", "near_latitude")
    weight = 1 / (1 + F.col("km") * F.col("km"))
    return (
        near.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= nearest)
        .groupBy("hour", "latitude", "longitude")
        .agg((F.sum(F.col("mean") * weight) / F.sum(weight)).alias("temperature"), F.count(F.lit(1)).alias("sensors"))
    )
