"""The archive of old readings: hourly summaries per sensor in place of single readings.

Layout: ``<root>/date=<UTC event date>/batch=<batch key>``, as in the
history.  Each batch of a day is summarised by itself, so archiving it again
after a failure replaces its own rows, and late readings of an archived day
come as one more batch.  Summaries are mergeable; readers merge the batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions import timefn
from meteoflow.schemas import DAILY_STATS_COLUMNS
from meteoflow.sources import files, history
from meteoflow.sources.tables import read_parquet

KEY = ["hour", "longitude", "latitude", "city"]

ARCHIVE = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("readings", T.LongType()),
        T.StructField("temperatures", T.LongType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("min_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("humidities", T.LongType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("min_humidity", T.IntegerType()),
        T.StructField("max_humidity", T.IntegerType()),
        T.StructField("pressures", T.LongType()),
        T.StructField("avg_pressure", T.DoubleType()),
    ]
)
_PARTS = [T.StructField(history.DATE_PARTITION, T.DateType()), T.StructField(history.BATCH_PARTITION, T.StringType())]
_COUNTS = {"temperature": "temperatures", "humidity": "humidities", "pressure": "pressures"}


def summarise(readings: DataFrame, *more: str) -> DataFrame:
    """Hourly summaries per sensor and city; ``more`` columns are part of the key."""
    measures = [F.count(m).alias(n) for m, n in _COUNTS.items()] + [F.avg(m).alias(f"avg_{m}") for m in _COUNTS]
    extremes = [f(m).alias(f"{name}_{m}") for m in ("temperature", "humidity") for name, f in (("min", F.min), ("max", F.max))]
    grouped = readings.groupBy(timefn.utc_hour("timestamp").alias("hour"), *KEY[1:], *more)
    return grouped.agg(F.count(F.lit(1)).alias("readings"), *measures, *extremes).select(*ARCHIVE.fieldNames(), *more)


def merged(summaries: DataFrame, *key: str | Column) -> DataFrame:
    """Summaries joined per ``key``: the same as summaries of all their readings together."""

    def mean(measure: str) -> Column:
        number = F.col(_COUNTS[measure])
        return F.try_divide(F.sum(F.col(f"avg_{measure}") * number), F.sum(number)).alias(f"avg_{measure}")

    extremes = [f(f"{name}_{m}").alias(f"{name}_{m}") for m in ("temperature", "humidity") for name, f in (("min", F.min), ("max", F.max))]
    return summaries.groupBy(*key).agg(*[F.sum(n).alias(n) for n in ("readings", *_COUNTS.values())], *map(mean, _COUNTS), *extremes)


def archive_history(spark: SparkSession, root: str, target: str, before: dt.date) -> str | None:
    """Move the readings of all UTC days earlier than ``before`` from a history to the archive ``target``.

    Readings without time stay.  Days leave the history only when the archive
    holds them all; they are moved to a hidden sibling folder, whose path is
    returned (None: nothing to do).  After a failure in between, the next run
    archives the remaining batches again, which changes nothing.
    """
    root = root.rstrip("/")
    bound = f"{history.DATE_PARTITION}={before.isoformat()}"
    old = sorted(b for b in history.batches(spark, root) if b < bound)
    if not old:
        return None
    rows = spark.read.schema(history.STORED).option("basePath", root).parquet(*[f"{root}/{b}" for b in old])
    parts = [p.name for p in _PARTS]
    summaries = summarise(rows, *parts).hint("rebalance", F.col(parts[0]))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(target)
    retired = files.staging_path(root)
    for batch in old:
        files.move(spark, f"{root}/{batch}", f"{retired}/{batch}")
    return retired


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """The archive, one row per hour, sensor and city; no rows if there is none."""
    stored = read_parquet(spark, target, T.StructType([*ARCHIVE.fields, *_PARTS]), missing_ok=True)
    return merged(stored, *KEY).select(*ARCHIVE.fieldNames())


def daily_stats(readings: DataFrame, archived: DataFrame) -> DataFrame:
    """Daily statistics per UTC date and city from a history and its archive together."""
    both = archived.unionByName(summarise(readings))
    days = merged(both, timefn.event_date("hour").alias("date"), "city")
    return days.withColumnRenamed("readings", "record_count").select(*DAILY_STATS_COLUMNS)
