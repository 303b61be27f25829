"""SQL tables over JDBC: the live readings table and the serving table of daily statistics.

Rows move between Spark and the database in parallel, one JDBC connection
and transaction per partition; they never pass through the driver.  The
driver only runs short DDL and set-based statements (create, swap, merge),
as a database client would.  Identifiers are quoted lower case, and the DDL
uses types that PostgreSQL and Derby both accept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas

_SQL_TYPES = {
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "bigint": "BIGINT",
}


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _column_ddl(field, not_null: bool) -> str:
    if field.name == "city":
        sql_type = f"VARCHAR({schemas.CITY_MAX_CHARS})"
    else:
        sql_type = _SQL_TYPES[field.dataType.simpleString()]
    return f"{_q(field.name)} {sql_type}" + (" NOT NULL" if not_null else "")


def serving_table_ddl(table: str) -> list[str]:
    """DDL of the serving table: primary key (date, city) and the dashboard indexes."""
    cols = [_column_ddl(f, f.name in schemas.SERVED_KEY) for f in schemas.SERVED_STATS.fields]
    key = ", ".join(_q(k) for k in schemas.SERVED_KEY)
    return [
        f"CREATE TABLE {table} ({', '.join(cols)}, PRIMARY KEY ({key}))",
        f"CREATE INDEX {table}_date_idx ON {table} ({_q('date')} DESC)",
        f"CREATE INDEX {table}_city_idx ON {table} ({_q('city')})",
    ]


def live_table_ddl(table: str) -> list[str]:
    """DDL of the live readings table: event time first, no key."""
    fields = {f.name: f for f in schemas.READING.fields}
    cols = [_column_ddl(fields[c], False) for c in schemas.LIVE_TABLE_COLUMNS]
    return [f"CREATE TABLE {table} ({', '.join(cols)})"]


class SqlTarget:
    """A JDBC database reachable from the driver and every executor."""

    def __init__(self, url: str, properties: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        if "driver" in self.properties:
            # Instantiate the named driver directly: DriverManager only sees
            # drivers of its own class loader.
            driver = jvm.java.lang.Class.forName(self.properties["driver"]).newInstance()
            conn = driver.connect(self.url, props)
            if conn is None:
                raise ValueError(f"driver {self.properties['driver']} does not accept {self.url}")
            return conn
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Run statements in one transaction on the driver; roll back on any error."""
        conn = self._connect(spark)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def table_exists(self, spark: SparkSession, table: str) -> bool:
        conn = self._connect(spark)
        try:
            meta = conn.getMetaData()
            schema, _, name = table.rpartition(".")
            for candidate in (name, name.upper(), name.lower()):
                rs = meta.getTables(None, schema.upper() or None if schema else None, candidate, None)
                found = rs.next()
                rs.close()
                if found:
                    return True
            return False
        finally:
            conn.close()

    def append(self, df: DataFrame, table: str, num_partitions: int | None = None, batchsize: int = 10000) -> None:
        """Insert rows in parallel, one transaction per partition; columns bind by name."""
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=table, batchsize=str(batchsize), **self.properties
        )
        if num_partitions:
            writer = writer.option("numPartitions", str(num_partitions))
        writer.mode("append").save()

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        lower_bound: str | None = None,
        upper_bound: str | None = None,
        num_partitions: int = 8,
        fetchsize: int = 10000,
    ) -> DataFrame:
        """Read a table; with a partition column, as ``num_partitions`` parallel range queries.

        Every row lands in exactly one range: the first range also takes
        values below ``lower_bound`` and nulls, the last those above.
        """
        reader = spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=str(fetchsize), **self.properties
        )
        if partition_column:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=str(num_partitions),
            )
        return reader.load()

    def staging_name(self, table: str) -> str:
        return f"{table}_stage_{uuid.uuid4().hex[:10]}"


def create_serving_table(spark: SparkSession, target: SqlTarget, table: str) -> None:
    """Create the serving table with its key and indexes."""
    target.execute(spark, serving_table_ddl(table))


def create_live_table(spark: SparkSession, target: SqlTarget, table: str) -> None:
    """Create the live readings table."""
    target.execute(spark, live_table_ddl(table))


def _stage(spark: SparkSession, target: SqlTarget, rows: DataFrame, table: str) -> str:
    """Load ``rows`` in parallel into a new keyless staging table shaped like the serving table."""
    stage = target.staging_name(table)
    cols = [_column_ddl(f, False) for f in schemas.SERVED_STATS.fields]
    target.execute(spark, [f"CREATE TABLE {stage} ({', '.join(cols)})"])
    target.append(rows.select(*schemas.SERVED_STATS.fieldNames()), stage)
    return stage


def replace_contents(spark: SparkSession, target: SqlTarget, rows: DataFrame, table: str) -> None:
    """Replace all rows of ``table`` with ``rows`` in one database transaction.

    Rows are first loaded in parallel into a staging table; then one
    transaction empties the table, copies the staged rows in and drops the
    stage.  The table keeps its definition, key and indexes, readers never
    see it half loaded, and a failure leaves the old rows in place.
    """
    stage = _stage(spark, target, rows, table)
    cols = ", ".join(_q(c) for c in schemas.SERVED_STATS.fieldNames())
    target.execute(
        spark,
        [
            f"DELETE FROM {table}",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}",
            f"DROP TABLE {stage}",
        ],
    )


def merge_rows(spark: SparkSession, target: SqlTarget, rows: DataFrame, table: str) -> None:
    """Upsert ``rows`` into ``table`` by (date, city) in one transaction.

    Matching rows are replaced, new keys inserted, other rows kept.  Keys in
    ``rows`` must be unique and non-null.
    """
    stage = _stage(spark, target, rows, table)
    cols = ", ".join(_q(c) for c in schemas.SERVED_STATS.fieldNames())
    d, c = _q("date"), _q("city")
    target.execute(
        spark,
        [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {stage} s "
            f"WHERE s.{d} = {table}.{d} AND s.{c} = {table}.{c})",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}",
            f"DROP TABLE {stage}",
        ],
    )


def row_count(spark: SparkSession, target: SqlTarget, table: str) -> DataFrame:
    """The table's row count, counted by the database."""
    return target.read(spark, f"(SELECT COUNT(*) AS {_q('row_count')} FROM {table}) counted")


class JdbcTable:
    """One table of a JDBC database, with the same interface as a catalog table."""

    def __init__(self, spark: SparkSession, target: SqlTarget, table: str, schema=schemas.SERVED_STATS):
        self.spark, self.target, self.table, self.schema = spark, target, table, schema

    def read(self, num_partitions: int = 8) -> DataFrame:
        """The table's rows; a dated table is read in parallel ranges of ``date``."""
        if "date" not in self.schema.fieldNames():
            return self.target.read(self.spark, self.table).select(*self.schema.fieldNames())
        d = _q("date")
        bounds = self.target.read(
            self.spark, f"(SELECT MIN({d}) AS {_q('lo')}, MAX({d}) AS {_q('hi')} FROM {self.table}) b"
        ).first()
        if bounds is None or bounds[0] is None:
            df = self.target.read(self.spark, self.table)
        else:
            df = self.target.read(
                self.spark,
                self.table,
                partition_column="date",
                lower_bound=str(bounds[0]),
                upper_bound=str(bounds[1]),
                num_partitions=num_partitions,
            )
        return df.select(*[df[c].cast(f.dataType).alias(c) for c, f in zip(self.schema.fieldNames(), self.schema.fields)])

    def append(self, rows: DataFrame) -> None:
        self.target.append(rows.select(*self.schema.fieldNames()), self.table)

    def replace_contents(self, rows: DataFrame) -> None:
        replace_contents(self.spark, self.target, rows, self.table)

    def merge_rows(self, rows: DataFrame) -> None:
        merge_rows(self.spark, self.target, rows, self.table)

    def row_count(self) -> DataFrame:
        return row_count(self.spark, self.target, self.table)
