"""Reading the corpus tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table `name` of the folder `tables`."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
