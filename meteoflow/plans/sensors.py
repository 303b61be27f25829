"""Jobs that judge sensors by what others measure near them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import areas, nearby
from meteoflow.sources import tables

# The map's points: first and last latitude and longitude in steps of a quarter degree.
MAP_LATITUDES = (8, 24)
MAP_LONGITUDES = (102, 110)
MAP_STEPS = 4


def sensor_neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that measure warmer or colder than those within 5 km."""
    return nearby.neighbour_check(tables.reading_history(spark, tables_dir), 5.0, cut=lambda df: df.checkpoint())


def sensor_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sensor shifted most against the others in its one-degree cell."""
    return nearby.drift_report(tables.reading_history(spark, tables_dir), cut=lambda df: df.checkpoint())


def map_points(spark: SparkSession) -> DataFrame:
    """The regular grid on which the temperature map is drawn."""
    axes = [spark.range(lo * MAP_STEPS, hi * MAP_STEPS + 1).select((F.col("id") / MAP_STEPS).alias(name)) for name, (lo, hi) in (("longitude", MAP_LONGITUDES), ("latitude", MAP_LATITUDES))]
    return axes[0].crossJoin(axes[1])


def hourly_temperature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature on a regular grid for every hour, from up to five sensors within 50 km of each point."""
    return nearby.temperature_map(tables.reading_history(spark, tables_dir), map_points(spark), 50.0, 5)


def propose_geofences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A geofence box for every area with many sensors outside all geofences."""
    return areas.propose_geofences(tables.reading_history(spark, tables_dir), cut=lambda df: df.checkpoint())


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.
_MEANS = """
means AS (SELECT longitude, latitude, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, avg(temperature) AS mean
          FROM reading_history
          WHERE "timestamp" IS NOT NULL AND temperature BETWEEN -60 AND 60 AND NOT isnan(temperature)
            AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL)
"""


def _distance(one: str, other: str) -> str:
    lat, lon = f"radians({other}.latitude - {one}.latitude)", f"radians({other}.longitude - {one}.longitude)"
    return f"2 * 6371 * asin(sqrt(sin({lat} / 2) ** 2 + cos(radians({one}.latitude)) * cos(radians({other}.latitude)) * sin({lon} / 2) ** 2))"


SENSOR_NEIGHBOUR_CHECK_SQL = f"""
WITH {_MEANS},
s AS (SELECT DISTINCT longitude, latitude FROM means),
near AS (SELECT a.longitude, a.latitude, b.longitude AS lon, b.latitude AS lat FROM s a JOIN s b
         ON (a.longitude <> b.longitude OR a.latitude <> b.latitude) AND {_distance("a", "b")} <= 5),
around AS (SELECT n.longitude, n.latitude, hour, avg(mean) AS around
           FROM near n JOIN means m ON m.longitude = n.lon AND m.latitude = n.lat GROUP BY ALL)
SELECT longitude, latitude, count(*) AS hours, avg(mean) AS sensor_avg, avg(around) AS neighbour_avg, avg(mean) - avg(around) AS bias
FROM means JOIN around USING (longitude, latitude, hour) GROUP BY longitude, latitude
"""
SENSOR_DRIFT_REPORT_SQL = f"""
WITH {_MEANS},
c AS (SELECT *, floor(longitude) AS x, floor(latitude) AS y FROM means),
gaps AS (SELECT a.longitude, a.latitude, a.hour, any_value(a.mean) - avg(b.mean) AS gap FROM c a JOIN c b
         ON a.x = b.x AND a.y = b.y AND a.hour = b.hour AND (a.longitude <> b.longitude OR a.latitude <> b.latitude) GROUP BY ALL),
d AS (SELECT longitude, latitude, CAST(hour AS DATE) AS date, avg(gap) AS value FROM gaps GROUP BY ALL),
n AS (SELECT longitude, latitude, count(*) AS days, var_pop(value) * count(*) AS whole FROM d GROUP BY ALL HAVING count(*) >= 20),
splits AS (SELECT s.longitude, s.latitude, s.date, n.days, n.whole, avg(v.value) FILTER (v.date >= s.date) - avg(v.value) FILTER (v.date < s.date) AS shift,
             round(var_pop(v.value) FILTER (v.date < s.date) * count(*) FILTER (v.date < s.date)
                 + var_pop(v.value) FILTER (v.date >= s.date) * count(*) FILTER (v.date >= s.date), 9) AS rest
           FROM d s JOIN n USING (longitude, latitude) JOIN d v ON v.longitude = s.longitude AND v.latitude = s.latitude
           GROUP BY s.longitude, s.latitude, s.date, n.days, n.whole
           HAVING count(*) FILTER (v.date < s.date) >= 5 AND count(*) FILTER (v.date >= s.date) >= 5)
SELECT longitude, latitude, days, date AS shift_date, shift, CASE WHEN whole > 1e-9 THEN 1 - rest / whole ELSE 0 END AS explained,
       CASE WHEN whole > 1e-9 THEN 1 - rest / whole ELSE 0 END >= 0.5 AS drifted
FROM splits QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY rest, date) = 1
"""
HOURLY_TEMPERATURE_MAP_SQL = f"""
WITH {_MEANS},
s AS (SELECT DISTINCT longitude, latitude FROM means),
p AS (SELECT x / 4 AS longitude, y / 4 AS latitude FROM range(408, 441) a(x), range(32, 97) b(y)),
near AS (SELECT p.longitude, p.latitude, s.longitude AS lon, s.latitude AS lat, {_distance("p", "s")} AS km FROM p, s WHERE km <= 50),
ranked AS (SELECT n.*, m.hour, m.mean FROM near n JOIN means m ON m.longitude = n.lon AND m.latitude = n.lat
           QUALIFY row_number() OVER (PARTITION BY n.longitude, n.latitude, m.hour ORDER BY km, lon, lat) <= 5)
SELECT timezone('UTC', hour) AS hour, latitude, longitude, sum(mean / (1 + km * km)) / sum(1 / (1 + km * km)) AS temperature, count(*) AS sensors
FROM ranked GROUP BY ALL
"""
