"""Parquet tables of a table folder, read with their declared schemas.

A table folder holds one ``<name>.parquet`` per table.  Readers pass the
declared schema, so Catalyst prunes columns and pushes filters into the scan
and no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None, missing_ok: bool = False) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a missing path raises, or gives zero rows if ``missing_ok``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as exc:
        if missing_ok and schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def topic_records(spark: SparkSession, tables_dir: str, name: str = "sensor_messages") -> DataFrame:
    """Recorded topic records, in the Kafka source's column layout."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TOPIC_RECORD)


def reading_history(spark: SparkSession, tables_dir: str, name: str = "reading_history") -> DataFrame:
    """The Parquet reading history with its nine declared columns."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.READING)


def daily_snapshot(spark: SparkSession, tables_dir: str, name: str = "daily_snapshot") -> DataFrame:
    """The daily statistics snapshot."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.DAILY_STATS)


def served_stats(spark: SparkSession, tables_dir: str, name: str = "served_stats") -> DataFrame:
    """A Parquet copy of the serving table's rows."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.SERVED_STATS)


def geofences(spark: SparkSession, tables_dir: str, name: str = "geofences") -> DataFrame:
    """The geofence configuration table."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.GEOFENCES)
