"""Declared schemas of every table the engine reads or writes.

Schemas are declared once and passed to every reader, so an empty or missing
folder reads as zero rows with the right columns, and no job depends on
schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Measurement block of one list element.
MAIN = T.StructType(
    [
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
    ]
)

# One element of the envelope's measurement list.
MEASURE = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField("main", MAIN),
    ]
)

# The JSON envelope carried by every topic record: coord is [longitude, latitude].
ENVELOPE = T.StructType(
    [
        T.StructField("coord", T.ArrayType(T.DoubleType())),
        T.StructField("list", T.ArrayType(MEASURE)),
    ]
)

# A topic record as a Kafka source returns it (headers not requested).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Flat, unlabelled reading: one row per list element, before enrichment.
FLAT_READING = T.StructType(
    [
        T.StructField("timestamp_unix", T.LongType()),
        T.StructField("processed_time", T.TimestampType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
    ]
)

# Enriched reading, in the column order of the Parquet history.
READING = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
READING_COLUMNS = [f.name for f in READING.fields]

# The live SQL table puts the event time first; writes bind columns by name.
LIVE_TABLE_COLUMNS = ["timestamp"] + [c for c in READING_COLUMNS if c != "timestamp"]

# Daily statistics per (date, city), as the batch layer writes them.
DAILY_STATS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("min_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("min_humidity", T.IntegerType()),
        T.StructField("max_humidity", T.IntegerType()),
        T.StructField("avg_pressure", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
    ]
)
DAILY_STATS_COLUMNS = [f.name for f in DAILY_STATS.fields]

# The serving table: the daily statistics with humidity extremes widened to double.
SERVED_STATS = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in ("min_humidity", "max_humidity") else f.dataType)
        for f in DAILY_STATS.fields
    ]
)
SERVED_KEY = ("date", "city")
# Width of the serving and live tables' city column.
CITY_MAX_CHARS = 50

# Configured geofence boxes.
GEOFENCES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
    ]
)

# Statistics compared when previewing a serving-table load.
STAT_COLUMNS = [c for c in DAILY_STATS_COLUMNS if c not in SERVED_KEY]
