"""The Parquet reading history and the daily snapshot.

History layout: ``<root>/date=<UTC event date>/batch=<batch key>/part-*.parquet``.
Each appended batch owns its ``batch`` partitions and is written with
dynamic partition overwrite, so a retried batch replaces its own files and
its rows appear once; other batches' files are never rewritten.  The date
partition lets time-bounded queries skip whole days.  Readers get only the
nine declared reading columns.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.functions import timefn
from meteoflow.sources import files
from meteoflow.sources.tables import read_parquet

DATE_PARTITION = "date"
BATCH_PARTITION = "batch"
VERSION = "version-"

STORED = T.StructType(
    schemas.READING.fields
    + [T.StructField(DATE_PARTITION, T.DateType()), T.StructField(BATCH_PARTITION, T.StringType())]
)


def batch_key(stream_name: str, batch_id: int) -> str:
    """Key of one micro-batch: stream name and batch id.

    A new checkpoint restarts batch ids at 0, so it must come with a new
    stream name; otherwise its batches would replace older ones.
    """
    return f"{stream_name}-{batch_id}"


def append_history(readings: DataFrame, root: str, key: str) -> None:
    """Append readings to the history as batch ``key``; repeating the call changes nothing.

    Rows are gathered by day before the write, so a batch that spans many
    days writes about one file per day.  Adaptive execution splits a heavy
    day (or many rows without time) over several tasks.
    """
    (
        readings.select(*schemas.READING_COLUMNS)
        .withColumn(DATE_PARTITION, timefn.event_date("timestamp"))
        .withColumn(BATCH_PARTITION, F.lit(key))
        .hint("rebalance", F.col(DATE_PARTITION))
        .sortWithinPartitions(DATE_PARTITION, BATCH_PARTITION, "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_PARTITION, BATCH_PARTITION)
        .parquet(root)
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole history, nine columns; an empty or missing history has zero rows."""
    return read_parquet(spark, root, STORED, missing_ok=True).select(*schemas.READING_COLUMNS)


def read_history_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The history with its ``date`` partition column, for date-pruned queries."""
    return read_parquet(spark, root, STORED, missing_ok=True).drop(BATCH_PARTITION)


def read_recent(spark: SparkSession, root: str, as_of, lookback) -> DataFrame:
    """Readings strictly newer than ``as_of - lookback`` from the history, skipping older days.

    The bound on ``timestamp`` is repeated as a bound on the ``date``
    partition (the UTC day of the bound, inclusive), so the scan lists and
    reads only the days that can hold such readings.
    """
    import datetime as _dt

    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    bound = as_of - lookback
    first_day = bound.astimezone(_dt.timezone.utc).date()
    return (
        read_history_partitioned(spark, root)
        .where((F.col(DATE_PARTITION) >= F.lit(first_day)) & (F.col("timestamp") > F.lit(bound).cast("timestamp")))
        .select(*schemas.READING_COLUMNS)
    )


def _compacted_key() -> str:
    return f"compacted-{uuid.uuid4().hex[:12]}"


def compact_history(spark: SparkSession, readings: DataFrame, target: str) -> str:
    """Write readings to ``target`` as a history of one batch with few, large files per day.

    Files go to a hidden staging folder first and are published as
    ``target`` only when the write has finished, so readers never see a
    half-written history.  Later batches can be appended to it.  To compact a
    history that is in use, call ``compact_days``.
    """
    staged = files.staging_path(target)
    append_history(readings, staged, _compacted_key())
    files.publish(spark, staged, target)
    return target


def compact_days(spark: SparkSession, root: str, before: dt.date | None = None) -> str | None:
    """Merge the batches of each day of a history into one batch, in place.

    Takes the days earlier than ``before``, or all days and the rows without
    time when None.  Choose days whose batches are all committed, since a
    batch retried after its compaction would add its rows again.  Batches
    that arrive meanwhile stay as they are.  The merged batches are moved to a
    hidden sibling folder, whose path is returned (None: nothing to merge).
    A query that starts while folders are being moved can miss rows of these days.
    """
    root = root.rstrip("/")
    days = [d for d in files.children(spark, root) if d.startswith(f"{DATE_PARTITION}=")]
    if before is not None:
        days = [d for d in days if d < f"{DATE_PARTITION}={before.isoformat()}"]
    batches = {d: [b for b in files.children(spark, f"{root}/{d}") if b.startswith(f"{BATCH_PARTITION}=")] for d in days}
    batches = {d: names for d, names in batches.items() if len(names) > 1}
    if not batches:
        return None
    paths = [f"{root}/{d}/{b}" for d, names in batches.items() for b in names]
    key, staged, retired = _compacted_key(), files.staging_path(root), files.staging_path(root)
    append_history(spark.read.schema(STORED).option("basePath", root).parquet(*paths), staged, key)
    for day, names in batches.items():
        for name in names:
            files.move(spark, f"{root}/{day}/{name}", f"{retired}/{day}/{name}")
        merged = f"{day}/{BATCH_PARTITION}={key}"
        if files.exists(spark, f"{staged}/{merged}"):
            files.move(spark, f"{staged}/{merged}", f"{root}/{merged}")
    files.remove_own(spark, staged)
    return retired


def batches(spark: SparkSession, root: str) -> set[str]:
    """Folders of a history's batches, ``date=.../batch=...``, relative to its root."""
    days = [d for d in files.children(spark, root) if d.startswith(f"{DATE_PARTITION}=")]
    return {f"{d}/{b}" for d in days for b in files.children(spark, f"{root}/{d}") if b.startswith(f"{BATCH_PARTITION}=")}


def rewrite_history(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame]) -> str | None:
    """Pass every reading of a history through ``change`` and switch to the result once it is complete.

    ``change`` gets and returns rows with the reading columns and the two
    partition columns, and leaves the event time as it is.  Batches keep
    their keys, so a batch retried later still replaces its own rows.
    Batches that arrive during the rewrite are taken up before the switch.
    Until then readers see the old history, and a failure leaves it
    untouched.  Returns the hidden folder of the old history (None: no rows).
    """
    root = root.rstrip("/")
    staged, done = files.staging_path(root), set()
    try:
        while waiting := batches(spark, root) - done:
            rows = spark.read.schema(STORED).option("basePath", root).parquet(*[f"{root}/{b}" for b in sorted(waiting)])
            (
                change(rows)
                .select(*STORED.fieldNames())
                .hint("rebalance", F.col(DATE_PARTITION))
                .sortWithinPartitions(DATE_PARTITION, BATCH_PARTITION, "timestamp")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(DATE_PARTITION, BATCH_PARTITION)
                .parquet(staged)
            )
            done |= waiting
    except Exception:
        files.remove_own(spark, staged)
        raise
    return files.publish(spark, staged, root) if done else None


def overwrite_snapshot(stats: DataFrame, path: str) -> None:
    """Replace the whole daily snapshot at ``path``; reruns are idempotent."""
    stats.select(*schemas.DAILY_STATS_COLUMNS).write.mode("overwrite").parquet(path)


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in files.children(spark, path) if n.startswith(VERSION))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The daily snapshot with its declared schema: its latest version, if it has versions."""
    versions = _versions(spark, path)
    return read_parquet(spark, f"{path}/{versions[-1]}" if versions else path, schemas.DAILY_STATS)


def replace_snapshot_atomically(spark: SparkSession, stats: DataFrame, path: str) -> str:
    """Publish ``stats`` as the next version of the snapshot at ``path`` and return its folder.

    The version is written completely under a hidden name; one rename then
    makes it the latest.  ``read_snapshot`` gives the old or the new rows at any moment, and
    ``stats`` may itself read the snapshot (an incremental merge).  Earlier
    versions stay for the queries that are reading them.
    """
    versions = _versions(spark, path)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 0
    name = f"{VERSION}{number:012d}-{uuid.uuid4().hex[:12]}"
    stats.select(*schemas.DAILY_STATS_COLUMNS).write.mode("errorifexists").parquet(f"{path}/.{name}")
    files.move(spark, f"{path}/.{name}", f"{path}/{name}")
    return f"{path}/{name}"
