"""Areas with many sensors outside every geofence, by density clustering on the sphere.

A sensor with enough others near it is central, and central sensors near
each other belong to one area.  Space is cut into cubes so small that all
sensors of a cube are near each other: its central sensors share an area
without being compared, and what is left to connect are cubes, of which an
area holds few however many sensors stand in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.geo import DEFAULT_LABEL
from meteoflow.operators.nearby import POSITION, cubes, within_distance

NEAR = ["near_longitude", "near_latitude"]


def connected(links: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Labels the nodes of links (``a``, ``b``), given in both directions, with the least node that links reach: (``a``, ``area``).

    Each round takes the least label around a node, then that label's own
    label, so labels travel twice as far every round.  ``cut`` keeps a round
    for the next one (``DataFrame.checkpoint``).
    """
    labels, before = links.groupBy("a").agg(F.min("b").alias("area")).select("a", F.least("a", "area").alias("area")), None
    while True:
        labels = cut(labels)
        state = tuple(labels.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "area").cast("decimal(38,0)"))).first())
        if state == before:
            return labels
        before = state
        there = labels.select(F.col("a").alias("b"), F.col("area").alias("theirs"))
        around = links.join(there, "b").groupBy("a").agg(F.min("theirs").alias("theirs"))
        nearer = labels.join(around, "a", "left").select("a", F.least("area", "theirs").alias("area"))
        ahead = nearer.select(F.col("a").alias("area"), F.col("area").alias("next"))
        labels = nearer.join(ahead, "area", "left").select("a", F.least("area", "next").alias("area"))


def propose_geofences(readings: DataFrame, cut: Callable[[DataFrame], DataFrame], km: float = 25.0, others: int = 3) -> DataFrame:
    """A box for every area of unlabelled sensors.

    A sensor is central if at least ``others`` more stand at most ``km``
    away.  Chains of near central sensors form an area, which also takes in
    every sensor near one of them; such a sensor may stand in several areas.
    Columns: the smallest box around an area's sensors, their number, and
    the number of their readings.  Sensors in no area give no row.
    """
    outside = (F.col("city") == DEFAULT_LABEL) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    sensors = cut(readings.where(outside).groupBy(*POSITION).agg(F.count(F.lit(1)).alias("readings")))
    # A cube's diagonal is a little shorter than the straight line between two sensors ``km`` apart.
    cube = F.concat_ws(",", *cubes(F.col("latitude"), F.col("longitude"), km * 0.999 / 3**0.5))
    pairs = cut(within_distance(sensors.select(*POSITION), sensors.select(*POSITION), km))
    central = cut(pairs.groupBy(*POSITION).count().where(F.col("count") > others).select(*POSITION, cube.alias("cube")))
    to = central.select(F.col("longitude").alias(NEAR[0]), F.col("latitude").alias(NEAR[1]), F.col("cube").alias("b"))
    links = cut(pairs.join(central, POSITION).join(to, NEAR).select(F.col("cube").alias("a"), "b").distinct())
    area_of = central.join(connected(links, cut).withColumnRenamed("a", "cube"), "cube").select(*POSITION, "area")
    members = pairs.join(area_of, POSITION).select("area", F.col(NEAR[0]).alias("longitude"), F.col(NEAR[1]).alias("latitude")).distinct()
    box = [f(c).alias(f"{short}_{name}") for c, short in (("latitude", "lat"), ("longitude", "lon")) for name, f in (("min", F.min), ("max", F.max))]
    return members.join(sensors, POSITION).groupBy("area").agg(*box, F.count(F.lit(1)).alias("sensors"), F.sum("readings").alias("readings")).drop("area")
