"""Serving-layer jobs: validate, load, merge and read the daily statistics table.

``store`` is the serving table: a :class:`~meteoflow.sources.sqltable.JdbcTable`
(PostgreSQL or another JDBC database) or a
:class:`~meteoflow.sources.catalog.CatalogTable`.  Both load rows in
parallel and replace or merge them without dropping the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoflow.operators import serving


class InvalidSnapshotError(ValueError):
    """The snapshot holds rows the serving table would refuse; nothing was written.

    ``violations`` is the full list as a DataFrame, ``total`` its length; the
    message shows the first few.
    """

    def __init__(self, violations: DataFrame, total: int):
        self.violations, self.total = violations, total
        super().__init__(f"{total} snapshot key(s) the serving table would refuse, such as {violations.limit(5).collect()}")


def serve_daily_stats(snapshot: DataFrame, store) -> DataFrame:
    """Validate the snapshot, replace the serving table's rows with it, and count them back.

    Invalid keys (null, over-long city, duplicate) are listed with their
    reasons before the table is touched; if there are any the load is
    refused with :class:`InvalidSnapshotError` and the table keeps its rows.
    Returns the table's row count after the load.
    """
    violations = serving.check_served_key(snapshot)
    total = violations.count()
    if total:
        raise InvalidSnapshotError(violations, total)
    store.replace_contents(serving.conform_served_schema(snapshot))
    return store.row_count()


def replace_served_stats(snapshot: DataFrame, store) -> DataFrame:
    """Replace the serving table's rows with the snapshot's usable rows; return the refused rows.

    Rows the table would refuse (null or over-long key, duplicated key) are
    dropped, all copies of a duplicated key included, and returned with their
    reasons so the caller can report or store them.
    """
    store.replace_contents(serving.conform_served_schema(serving.usable_rows(snapshot)))
    return serving.refused_rows(snapshot)


def upsert_served_stats(snapshot: DataFrame, store) -> DataFrame:
    """Merge the snapshot's usable rows into the serving table by key; return the unusable rows."""
    store.merge_rows(serving.conform_served_schema(serving.usable_rows(snapshot)))
    return serving.refused_rows(snapshot)


def read_serving_table(store) -> DataFrame:
    """The serving table's rows in the serving layout (read in parallel ranges of date over JDBC)."""
    return serving.conform_served_schema(store.read())
