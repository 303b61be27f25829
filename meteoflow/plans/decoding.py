"""Jobs of the speed layer's decode, run in batch over the recorded topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import decode, encode, geo, timefn
from meteoflow.operators import readings as readings_ops
from meteoflow.sources import tables

# Fixed processing clock of the batch decode: the end of the recorded span.
INGEST_CLOCK = timefn.utc(2025, 5, 1)
_POSITION = ["partition", "offset"]


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload as UTF-8 text, record metadata dropped."""
    return tables.topic_records(spark, tables_dir).select(decode.payload_text("value").alias("value"))


def parse_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload parsed against the envelope schema."""
    parsed = decode.with_envelope(tables.topic_records(spark, tables_dir), _POSITION)
    return parsed.select(*_POSITION, F.col("env.coord").alias("coord"), F.col("env.list").alias("list"))


def extract_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of every record; null when missing or too short."""
    parsed = decode.with_envelope(tables.topic_records(spark, tables_dir), _POSITION)
    coord = F.col("env.coord")
    return parsed.select(
        *_POSITION, decode.longitude_of(coord).alias("longitude"), decode.latitude_of(coord).alias("latitude")
    )


def explode_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per list element of every record, with its position in the list."""
    return decode.explode_measurements(tables.topic_records(spark, tables_dir), _POSITION)


def flatten_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per list element: epoch time, position and measures."""
    return decode.flatten_readings(tables.topic_records(spark, tables_dir), _POSITION)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list element's epoch time and its guarded event timestamp."""
    flat = decode.flatten_readings(tables.topic_records(spark, tables_dir), _POSITION)
    return flat.select(
        *_POSITION, "pos", "timestamp_unix", decode.epoch_to_timestamp("timestamp_unix").alias("timestamp")
    )


def label_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City label of every distinct stored position under the fixed boxes."""
    positions = tables.reading_history(spark, tables_dir).select("longitude", "latitude").distinct()
    return positions.select("longitude", "latitude", geo.label_city("latitude", "longitude").alias("city"))


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic decoded into enriched readings with a fixed ingest clock."""
    return readings_ops.decode_readings(tables.topic_records(spark, tables_dir), ingested_at=INGEST_CLOCK)


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings re-stamped with a fixed processing time."""
    return readings_ops.stamp_ingest_time(tables.reading_history(spark, tables_dir), INGEST_CLOCK)


def encode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading encoded as a one-element envelope message."""
    return tables.reading_history(spark, tables_dir).select(encode.encode_envelope().alias("value"))


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.
PAYLOAD_TEXT_SQL = "SELECT decode(value) AS value FROM sensor_messages"
LABEL_CITY_SQL = """
SELECT DISTINCT longitude, latitude,
  CASE WHEN latitude BETWEEN 20.9 AND 21.2 AND longitude BETWEEN 105.7 AND 106.1 THEN 'Hanoi'
       WHEN latitude BETWEEN 10.7 AND 11.0 AND longitude BETWEEN 106.4 AND 106.8 THEN 'HCM'
       WHEN latitude BETWEEN 15.9 AND 16.2 AND longitude BETWEEN 108.0 AND 108.4 THEN 'DaNang'
       ELSE 'Unknown' END AS city
FROM reading_history
"""
STAMP_INGEST_TIME_SQL = """
SELECT TIMESTAMPTZ '2025-05-01 00:00:00+00' AS ingested_at, longitude, latitude, temperature, feels_like,
       humidity, pressure, city, "timestamp"
FROM reading_history
"""
