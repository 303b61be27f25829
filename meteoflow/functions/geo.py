"""Geofence labelling of sensor positions.

The speed layer labels a position with the first of three fixed boxes that
contains it.  Boxes are closed on every side, and a point must fall inside
one box on both axes; null or NaN coordinates fall through to the default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """A named, closed latitude/longitude box."""

    label: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        return latitude.between(self.lat_min, self.lat_max) & longitude.between(self.lon_min, self.lon_max)


# The speed layer's boxes, tested in this order: label, latitude range, longitude range.
CITY_BOXES = (
    Box("Hanoi", 20.9, 21.2, 105.7, 106.1),
    Box("HCM", 10.7, 11.0, 106.4, 106.8),
    Box("DaNang", 15.9, 16.2, 108.0, 108.4),
)
DEFAULT_LABEL = "Unknown"
# Radius of the sphere on which distances are measured.
EARTH_KM = 6371.0


def label_city(
    latitude: Column | str = "latitude",
    longitude: Column | str = "longitude",
    boxes: tuple[Box, ...] = CITY_BOXES,
    default: str = DEFAULT_LABEL,
) -> Column:
    """Label of the first box holding the point, else ``default``.

    Compiles to one CASE expression.  NaN compares above every number in
    Spark, so a NaN coordinate fails the upper bound and gets ``default``.
    """
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    expr = None
    for box in boxes:
        cond = box.contains(lat, lon)
        expr = F.when(cond, F.lit(box.label)) if expr is None else expr.when(cond, F.lit(box.label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance of two positions along the sphere, precise for near ones too (haversine formula)."""
    lat, other = F.radians(latitude), F.radians(other_latitude)
    across = F.sin((other - lat) / 2) ** 2 + F.cos(lat) * F.cos(other) * F.sin(F.radians(other_longitude - longitude) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across)))
