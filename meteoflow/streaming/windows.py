"""Event-time windows and alerts over streams of readings or topic records.

Aggregations emit in ``update`` mode into a changelog sink: each
micro-batch appends the groups it changed, tagged with its batch id, and
readers keep the latest version of each group.  No sink is ever rewritten
whole, the sink is retry-safe per batch, and the final table equals a batch
aggregation over the same input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions import decode, timefn
from meteoflow.operators.readings import decode_readings
from meteoflow.schemas import DAILY_STATS, DAILY_STATS_COLUMNS
from meteoflow.sources import files
from meteoflow.sources.tables import read_parquet

BATCH_COLUMN = "batch_id"
MEASURES = ("temperature", "humidity", "pressure")

_PROGRESS = T.StructType([T.StructField("latest", T.LongType())])
_DAYS = T.StructType([*DAILY_STATS.fields, T.StructField("upto", T.LongType())])


def hourly_window_counts(readings: DataFrame) -> DataFrame:
    """Readings and mean temperature per city in tumbling one-hour event-time windows."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("city"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
        .select(F.col("w.start").alias("window_start"), "city", "readings", "avg_temperature")
    )


def sliding_window_avg(readings: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Mean temperature per city over sliding event-time windows (each reading in length/slide windows)."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", length, slide).alias("w"), F.col("city"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
        .select(F.col("w.start").alias("window_start"), "city", "readings", "avg_temperature")
    )


def closing_time(day: Column | str, delay_days: int) -> Column:
    """The instant at which a UTC day stops taking readings: ``delay_days`` after its end, in epoch microseconds."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(day) + F.lit(1 + delay_days)).cast("bigint") * F.lit(86_400_000_000)


def daily_parts(records: DataFrame, delay_days: int) -> DataFrame:
    """Mergeable daily statistics per city of the readings that reached the topic before their day closed."""
    readings = decode_readings(records.withColumnRenamed("timestamp", "broker_time"), keep=["broker_time"])
    dated = readings.withColumn("date", timefn.event_date("timestamp"))
    return (
        dated.where(F.unix_micros("broker_time") < closing_time("date", delay_days))
        .groupBy("date", "city")
        .agg(
            *[f(c).alias(f"{name}_{c}") for c in MEASURES for name, f in (("sum", F.sum), ("count", F.count), ("min", F.min), ("max", F.max))],
            F.count(F.lit(1)).alias("record_count"),
        )
    )


def merge_daily_parts(parts: DataFrame) -> DataFrame:
    """Daily statistics from the parts that micro-batches left."""

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(f"sum_{c}").cast("double"), F.sum(f"count_{c}")).alias(f"avg_{c}")

    return (
        parts.groupBy("date", "city")
        .agg(
            *[mean(c) for c in MEASURES],
            *[f(f"{name}_{c}").alias(f"{name}_{c}") for c in MEASURES for name, f in (("min", F.min), ("max", F.max))],
            F.sum("record_count").alias("record_count"),
        )
        .select(*DAILY_STATS_COLUMNS)
    )


def start_daily_parts(
    records: DataFrame, root: str, checkpoint: str, delay_days: int = 2, trigger: dict | None = None
) -> StreamingQuery:
    """Keep daily statistics of a topic stream as parts, one small set per micro-batch.

    Whether a reading is too late depends on its own broker time alone, so
    neither the batching nor the order in which records are read changes
    the result.  No state is held between batches, and a retried batch
    replaces its own files.  ``emit_closed_days`` turns parts into days.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        progress = batch.agg(F.max(F.unix_micros("timestamp")).alias("latest"))
        for rows, name in ((daily_parts(batch, delay_days), "parts"), (progress, "progress")):
            rows.write.mode("overwrite").parquet(f"{root}/{name}/{BATCH_COLUMN}={batch_id}")

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def emit_closed_days(spark: SparkSession, root: str, delay_days: int = 2) -> None:
    """Append the days that closed since the last call to ``<root>/days``, each day once.

    A day is closed when the topic's latest broker time has reached its
    closing time.  Call this when the stream has read all that the topic
    holds, as after an ``availableNow`` run.  A repeated call adds nothing.
    """
    progress = read_parquet(spark, f"{root}/progress", _PROGRESS, missing_ok=True)
    latest = progress.agg(F.max("latest")).first()[0]
    done = read_parquet(spark, f"{root}/days", _DAYS, missing_ok=True).agg(F.max("upto")).first()[0]
    if latest is None or (done is not None and done >= latest):
        return
    closing = closing_time("date", delay_days)
    due = spark.read.parquet(f"{root}/parts").where(closing <= latest)
    if done is not None:
        due = due.where(closing > done)
    merge_daily_parts(due).write.mode("overwrite").parquet(f"{root}/days/upto={latest}")


def read_closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The days emitted so far."""
    return read_parquet(spark, f"{root}/days", _DAYS, missing_ok=True).select(*DAILY_STATS_COLUMNS)


def late_reading_alerts(records: DataFrame, threshold_seconds: int = 24 * 3600) -> DataFrame:
    """Decoded readings that reached the topic more than ``threshold_seconds`` after their event time."""
    flat = decode.flatten_readings(
        records.withColumnRenamed("timestamp", "broker_time"), keep=["partition", "offset", "broker_time"]
    )
    readings = flat.withColumn("timestamp", decode.epoch_to_timestamp("timestamp_unix"))
    delay = timefn.seconds_between(F.col("timestamp"), F.col("broker_time"))
    exceeded = (F.unix_micros("broker_time") - F.unix_micros("timestamp")) > F.lit(threshold_seconds * 1_000_000)
    return readings.where(F.col("timestamp").isNotNull() & exceeded).select(
        "partition", "offset", "pos", "timestamp", "broker_time", delay.alias("delay_seconds")
    )


# Temperature in degrees Celsius from which a reading is hot, by city.
HEAT_LIMITS = {"Hanoi": 35.0, "DaNang": 36.0, "HCM": 38.0}


def heat_alerts(readings: DataFrame, limits: dict[str, float] = HEAT_LIMITS, apart_seconds: int = 3600) -> DataFrame:
    """Hot readings of a city, joined into one alert while each follows the last by less than ``apart_seconds``.

    A reading is hot from its city's limit on; cities without a limit, null
    times and null or NaN temperatures raise no alert.  On a stream the state
    holds alerts, not readings, and without a watermark none of it expires:
    a late reading can still lengthen an alert or join two into one.
    """
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    hot = readings.where(F.col("timestamp").isNotNull() & ~F.isnan("temperature") & (F.col("temperature") >= F.try_element_at(limit, F.col("city"))))
    # Sessions whose ends touch are joined, so a session is one microsecond shorter than the pause that parts two alerts.
    session = F.session_window("timestamp", f"{apart_seconds * 1_000_000 - 1} microseconds")
    return (
        hot.groupBy(session.alias("session"), "city")
        .agg(
            F.min("timestamp").alias("alert_start"),
            F.max("timestamp").alias("alert_end"),
            F.count(F.lit(1)).alias("readings"),
            F.max("temperature").alias("max_temperature"),
        )
        .select("city", "alert_start", "alert_end", "readings", "max_temperature")
    )


def start_versions(aggregated: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a small streaming aggregation whose groups can merge, writing its whole result as a new version per batch.

    A changelog cannot tell which of its groups a merged one replaces, so
    every batch writes all groups to a folder of its own.  A retried batch
    replaces its folder.  Old versions stay for the queries that read them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The last version that was written completely; no rows if there is none."""
    folders = files.children(spark, root)
    batches = [int(f.split("=")[1]) for f in folders if f.startswith(f"{BATCH_COLUMN}=") and files.exists(spark, f"{root}/{f}/_SUCCESS")]
    if not batches:
        return spark.createDataFrame([], schema)
    return read_parquet(spark, f"{root}/{BATCH_COLUMN}={max(batches)}", schema)


def start_changelog(
    aggregated: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending changed groups per batch.

    Each batch writes its own ``batch_id`` partition with dynamic overwrite,
    so a retried batch replaces only its own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(root)
        )

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_changelog(spark: SparkSession, root: str, key: list[str], schema) -> DataFrame:
    """Latest version of every group in a changelog sink.

    ``max`` over (batch id, values) per key picks the last update in one
    partial aggregation.
    """
    stored = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    log = read_parquet(spark, root, stored, missing_ok=True)
    values = [c for c in schema.fieldNames() if c not in key]
    latest = log.groupBy(*key).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("v"))
    return latest.select(*key, *[F.col("v")[c].alias(c) for c in values])
