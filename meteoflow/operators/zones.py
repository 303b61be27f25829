"""Geofence tables: labelling positions by a configured box table, and checking it.

Containment is a range join.  Instead of comparing every position with every
box, both sides are keyed by the grid cells they touch (``CELL_DEGREES``
wide): a box is expanded to the cells it covers, a point maps to one cell,
and the equi-join on the cell is followed by the exact containment test.
The join's key is then the cell, so Spark can shuffle or broadcast it by
size like any other equi-join, and the work grows with positions and boxes,
not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.geo import DEFAULT_LABEL
from meteoflow.schemas import CITY_MAX_CHARS

# Width of the grid cells used to key the containment join, in degrees.
CELL_DEGREES = 1.0


def _cell(x: Column) -> Column:
    return F.floor(x / F.lit(CELL_DEGREES))


def _proper(boxes: DataFrame) -> DataFrame:
    """Boxes whose bounds are in order; an inverted box contains nothing."""
    return boxes.where((F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max")))


def box_cells(boxes: DataFrame) -> DataFrame:
    """Every (box, cell) pair for the grid cells a box touches."""
    return (
        _proper(boxes)
        .withColumn("cell_lat", F.explode(F.sequence(_cell(F.col("lat_min")), _cell(F.col("lat_max")))))
        .withColumn("cell_lon", F.explode(F.sequence(_cell(F.col("lon_min")), _cell(F.col("lon_max")))))
    )


def assign_geofence_zones(readings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Zone of every distinct position: lowest priority, then lowest zone_id, among boxes holding it.

    Positions outside every box (or with a NaN coordinate) get a null
    ``zone_id`` and the label ``Unknown``.
    """
    positions = (
        readings.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .select("longitude", "latitude")
        .distinct()
    )
    finite = ~F.isnan("longitude") & ~F.isnan("latitude")
    keyed = positions.select(
        "longitude",
        "latitude",
        F.when(finite, _cell(F.col("latitude"))).alias("cell_lat"),
        F.when(finite, _cell(F.col("longitude"))).alias("cell_lon"),
    )
    cells = box_cells(boxes).select("cell_lat", "cell_lon", "zone_id", "label", "priority", "lat_min", "lat_max", "lon_min", "lon_max")
    p, b = keyed.alias("p"), cells.alias("b")
    inside = (
        (F.col("p.cell_lat") == F.col("b.cell_lat"))
        & (F.col("p.cell_lon") == F.col("b.cell_lon"))
        & F.col("p.latitude").between(F.col("b.lat_min"), F.col("b.lat_max"))
        & F.col("p.longitude").between(F.col("b.lon_min"), F.col("b.lon_max"))
    )
    best = F.min(
        F.when(
            F.col("b.zone_id").isNotNull(),
            F.struct(F.col("b.priority").alias("priority"), F.col("b.zone_id").alias("zone_id"), F.col("b.label").alias("label")),
        )
    )
    return (
        p.join(b, inside, "left")
        .groupBy(F.col("p.longitude").alias("longitude"), F.col("p.latitude").alias("latitude"))
        .agg(best.alias("z"))
        .select(
            "longitude",
            "latitude",
            F.col("z.zone_id").alias("zone_id"),
            F.coalesce(F.col("z.label"), F.lit(DEFAULT_LABEL)).alias("label"),
        )
    )


def relabel(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings with the label of their position's zone as ``city``; other columns stay.

    ``zones`` is what ``assign_geofence_zones`` returns.  Positions missing
    there, such as those with a null coordinate, become ``Unknown``.  The
    old label is ignored.
    """
    z = zones.select(F.col("longitude").alias("zone_lon"), F.col("latitude").alias("zone_lat"), F.col("label").alias("new_city"))
    here = (F.col("longitude") == F.col("zone_lon")) & (F.col("latitude") == F.col("zone_lat"))
    joined = readings.join(z, here, "left")
    return joined.select(*[F.coalesce("new_city", F.lit(DEFAULT_LABEL)).alias("city") if c == "city" else F.col(c) for c in readings.columns])


def label_changes(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings per old and new label: ``old_city``, ``city``, ``readings``."""
    places = readings.groupBy("longitude", "latitude", "city").agg(F.count(F.lit(1)).alias("readings")).withColumn("old_city", F.col("city"))
    return relabel(places, zones).groupBy("old_city", "city").agg(F.sum("readings").alias("readings"))


GEOFENCE_PROBLEMS = ("inverted", "untrimmed", "long_label", "shared_priority", "shadowed")


def geofence_config_check(boxes: DataFrame) -> DataFrame:
    """One row per (zone_id, problem) in a geofence table; clean zones give none.

    ``shadowed``: a box with lower priority (or equal priority and lower
    zone_id) overlaps it, found with the same cell-keyed join as labelling.
    """
    shared = boxes.groupBy("priority").agg(F.count(F.lit(1)).alias("zones_at_priority"))
    cells = box_cells(boxes).select("zone_id", "priority", "lat_min", "lat_max", "lon_min", "lon_max", "cell_lat", "cell_lon")
    a, b = cells.alias("a"), cells.alias("b")
    overlap = (
        (F.col("a.cell_lat") == F.col("b.cell_lat"))
        & (F.col("a.cell_lon") == F.col("b.cell_lon"))
        & (
            (F.col("b.priority") < F.col("a.priority"))
            | ((F.col("b.priority") == F.col("a.priority")) & (F.col("b.zone_id") < F.col("a.zone_id")))
        )
        & (F.col("b.lat_min") <= F.col("a.lat_max"))
        & (F.col("a.lat_min") <= F.col("b.lat_max"))
        & (F.col("b.lon_min") <= F.col("a.lon_max"))
        & (F.col("a.lon_min") <= F.col("b.lon_max"))
    )
    shadowed = a.join(b, overlap, "left_semi").select(F.col("zone_id")).distinct().withColumn("shadowed", F.lit(True))
    flagged = boxes.join(shared, "priority", "left").join(shadowed, "zone_id", "left")
    problems = F.array_compact(
        F.array(
            F.when((F.col("lat_min") > F.col("lat_max")) | (F.col("lon_min") > F.col("lon_max")), F.lit("inverted")),
            F.when(F.regexp_like(F.col("label"), F.lit(r"(?U)^\s|\s$")), F.lit("untrimmed")),
            F.when(F.char_length("label") > CITY_MAX_CHARS, F.lit("long_label")),
            F.when(F.col("zones_at_priority") > 1, F.lit("shared_priority")),
            F.when(F.col("shadowed"), F.lit("shadowed")),
        )
    )
    return flagged.select("zone_id", F.explode(problems).alias("problem"))


# Grid used to summarise unlabelled positions, in degrees.
UNKNOWN_GRID_DEGREES = 0.1


def unknown_location_grid(readings: DataFrame) -> DataFrame:
    """Readings and distinct positions outside every geofence, per 0.1-degree cell."""
    scale = round(1 / UNKNOWN_GRID_DEGREES)
    return (
        readings.where(
            (F.col("city") == DEFAULT_LABEL)
            & F.col("longitude").isNotNull()
            & F.col("latitude").isNotNull()
            & ~F.isnan("longitude")
            & ~F.isnan("latitude")
        )
        .groupBy(
            (F.floor(F.col("latitude") * scale) / scale).alias("lat_cell"),
            (F.floor(F.col("longitude") * scale) / scale).alias("lon_cell"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(F.col("longitude"), F.col("latitude")).alias("positions"),
        )
    )
