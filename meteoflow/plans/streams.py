"""Streaming jobs over the recorded topic and the reading history.

Each job runs its stream with an ``availableNow`` trigger (or its fixed
trigger, stopped once all input is read), writes to a sink in a fresh
folder under the shared checkpoint folder, and returns the sink's contents.
On a live deployment the same functions run on a Kafka source until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import readings as readings_ops
from meteoflow.session import work_dir
from meteoflow.sources import tables, topic
from meteoflow.sources.tables import read_parquet
from meteoflow.streaming import ingest, windows

BOUNDED = {"availableNow": True}


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_recorded_stream(spark, tables.table_path(tables_dir, "sensor_messages"))


def _history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.watch_parquet(spark, tables.table_path(tables_dir, "reading_history"), schemas.READING)


def _append_and_read(spark: SparkSession, stream: DataFrame, name: str, schema: T.StructType, trigger=BOUNDED) -> DataFrame:
    root = work_dir(spark, name)
    query = ingest.start_append(stream, f"{root}/data", f"{root}/checkpoint", trigger)
    ingest.run_to_end(query)
    return read_parquet(spark, f"{root}/data", schema, missing_ok=True)


def read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest records: position, broker time and payload text."""
    stream = topic.payload_records(_topic_stream(spark, tables_dir))
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("value", T.StringType()),
        ]
    )
    return _append_and_read(spark, stream, "message-stream", schema)


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stateless decode as an append-mode stream; the sink's final contents."""
    stream = readings_ops.decode_readings(_topic_stream(spark, tables_dir))
    return _append_and_read(spark, stream, "stream-append", schemas.READING)


def stream_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat, unlabelled readings streamed to their own Parquet folder on a one-minute trigger."""
    root = work_dir(spark, "raw-readings")
    query = ingest.start_raw_sink(_topic_stream(spark, tables_dir), f"{root}/data", f"{root}/checkpoint")
    ingest.run_to_end(query)
    return read_parquet(spark, f"{root}/data", schemas.FLAT_READING, missing_ok=True)


def stream_late_reading_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings that reached the topic more than a day after their event time."""
    stream = windows.late_reading_alerts(_topic_stream(spark, tables_dir))
    schema = T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("broker_time", T.TimestampType()),
            T.StructField("delay_seconds", T.LongType()),
        ]
    )
    return _append_and_read(spark, stream, "late-alerts", schema)


_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("readings", T.LongType()),
        T.StructField("avg_temperature", T.DoubleType()),
    ]
)


def _changelog_and_read(spark: SparkSession, aggregated: DataFrame, name: str, key: list[str], schema) -> DataFrame:
    root = work_dir(spark, name)
    query = windows.start_changelog(aggregated, f"{root}/changes", f"{root}/checkpoint", BOUNDED)
    ingest.run_to_end(query)
    return windows.read_changelog(spark, f"{root}/changes", key, schema)


def stream_hourly_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean temperature per city in tumbling UTC hours, over the history as a stream."""
    agg = windows.hourly_window_counts(_history_stream(spark, tables_dir))
    return _changelog_and_read(spark, agg, "hourly-windows", ["window_start", "city"], _WINDOW_SCHEMA)


def stream_sliding_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per city over one-hour windows sliding every 15 minutes."""
    agg = windows.sliding_window_avg(_history_stream(spark, tables_dir))
    return _changelog_and_read(spark, agg, "sliding-windows", ["window_start", "city"], _WINDOW_SCHEMA)


def stream_daily_stats_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per city from the topic stream; a day is emitted once, when it closes two days after its end.

    Readings that reach the topic after their day has closed are dropped.
    """
    root = work_dir(spark, "closed-days")
    query = windows.start_daily_parts(_topic_stream(spark, tables_dir), root, f"{root}/checkpoint", trigger=BOUNDED)
    ingest.run_to_end(query)
    windows.emit_closed_days(spark, root)
    return windows.read_closed_days(spark, root)


_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("alert_start", T.TimestampType()),
        T.StructField("alert_end", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("max_temperature", T.DoubleType()),
    ]
)


def stream_heat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat alerts per city over the history as a stream; hot readings less than an hour apart share an alert."""
    root = work_dir(spark, "heat-alerts")
    query = windows.start_versions(windows.heat_alerts(_history_stream(spark, tables_dir)), f"{root}/alerts", f"{root}/checkpoint", BOUNDED)
    ingest.run_to_end(query)
    return windows.read_latest_version(spark, f"{root}/alerts", _ALERT_SCHEMA)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings published as envelope messages to a message folder, read back."""
    from meteoflow.functions.encode import encode_envelope

    folder = work_dir(spark, "published-messages")
    messages = tables.reading_history(spark, tables_dir).select(encode_envelope().alias("value"))
    topic.publish_to_folder(messages, folder)
    return topic.read_message_folder(spark, folder)


# DuckDB SQL stating what each job computes, over tables registered under their names; tests
# compare each job with it.
STREAM_HEAT_ALERTS_SQL = """
WITH hot AS (SELECT city, "timestamp" AS ts, temperature FROM reading_history
             WHERE "timestamp" IS NOT NULL AND NOT isnan(temperature)
               AND temperature >= CASE city WHEN 'Hanoi' THEN 35 WHEN 'DaNang' THEN 36 WHEN 'HCM' THEN 38 END),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY city ORDER BY ts) < INTERVAL 1 HOUR, false) AS same FROM hot),
numbered AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY city ORDER BY ts ROWS UNBOUNDED PRECEDING) AS alert FROM marked)
SELECT city, min(ts) AS alert_start, max(ts) AS alert_end, count(*) AS readings, max(temperature) AS max_temperature
FROM numbered GROUP BY city, alert
"""
