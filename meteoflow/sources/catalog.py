"""Serving and live tables kept as Spark catalog tables instead of in a JDBC database.

For deployments whose dashboards query the lakehouse directly, the same
jobs write a Parquet-backed table of the session catalog.  It keeps its
definition across loads (``INSERT OVERWRITE`` replaces rows, never the
table), stores every double including NaN, and compares text exactly.  The
primary key is enforced by validating rows before they are written.

A hidden partition column names the load that wrote a row, so a load that is
retried under its name replaces its own rows instead of adding them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.sources import files

LOAD = "load_name"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class CatalogTable:
    """A Parquet table of the session catalog at a fixed location.

    ``max_lengths`` limits text columns, as ``varchar(n)`` does: a longer
    value fails the write.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, schema, max_lengths: dict[str, int] | None = None):
        self.spark, self.name, self.location, self.schema = spark, name, location, schema
        self.max_lengths = max_lengths or {}

    def _checked(self, rows: DataFrame) -> DataFrame:
        def limited(name: str) -> Column:
            most = self.max_lengths.get(name)
            if most is None:
                return F.col(name)
            error = F.raise_error(F.lit(f"{name} is longer than {most} characters"))
            return F.when(F.length(name) > most, error.cast("string")).otherwise(F.col(name)).alias(name)

        return rows.select(*map(limited, self.schema.fieldNames()))

    def create(self) -> CatalogTable:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}, `{LOAD}` string) "
            f"USING parquet PARTITIONED BY (`{LOAD}`) LOCATION '{self.location}'"
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.fieldNames())

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Add rows; columns bind by name into the table's order.

        A second append under the same ``load`` name replaces the first.
        """
        view, load = f"load_{uuid.uuid4().hex}", load or uuid.uuid4().hex
        self._checked(rows).createTempView(view)
        session = rows.sparkSession  # a micro-batch has a session of its own
        try:
            session.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({LOAD} = '{load}') SELECT * FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    def replace_contents(self, rows: DataFrame) -> None:
        """Replace all rows, keeping the table's definition.

        The new rows are fully written to a staging folder first, so they may
        be computed from this very table, and a failure before the final
        overwrite leaves the old rows in place.
        """
        staged = files.staging_path(self.location)
        self._checked(rows).write.mode("errorifexists").parquet(staged)
        new = self.spark.read.schema(self.schema).parquet(staged).withColumn(LOAD, F.lit(uuid.uuid4().hex))
        new.write.insertInto(self.name, overwrite=True)
        files.remove_own(self.spark, staged)

    def merge_rows(self, rows: DataFrame, key: tuple[str, ...] = schemas.SERVED_KEY) -> None:
        """Upsert by ``key``: matching rows replaced, new keys inserted, the rest kept."""
        kept = self.read().join(rows.select(*key), list(key), "left_anti")
        self.replace_contents(kept.unionByName(rows.select(*self.schema.fieldNames())))

    def row_count(self) -> DataFrame:
        return self.read().agg(F.count(F.lit(1)).alias("row_count"))
