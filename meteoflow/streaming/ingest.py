"""The speed layer: topic stream to enriched readings in the history and the live table.

``foreachBatch`` writes each micro-batch to every sink.  The batch is
persisted once so the topic is read and decoded once per batch, and the
processing time is fixed per micro-batch, so every sink gets the same
``ingested_at``.  History writes are keyed by (stream name, batch id): a
retried batch replaces its own files, so history holds its rows once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meteoflow.operators.readings import decode_readings, flat_readings
from meteoflow.sources import history
from meteoflow.sources.sqltable import SqlTarget

BatchSink = Callable[[DataFrame, int], None]


def history_sink(root: str, stream_name: str) -> BatchSink:
    """Sink that appends a micro-batch to the Parquet history, retry-safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        history.append_history(batch, root, history.batch_key(stream_name, batch_id))

    return write


def live_table_sink(target: SqlTarget, table: str) -> BatchSink:
    """Sink that appends a micro-batch to the live SQL table over JDBC (at-least-once)."""
    from meteoflow.schemas import LIVE_TABLE_COLUMNS

    def write(batch: DataFrame, batch_id: int) -> None:
        target.append(batch.select(*LIVE_TABLE_COLUMNS), table)

    return write


def table_sink(store, stream_name: str) -> BatchSink:
    """Sink that appends a micro-batch to a catalog table, retry-safe: a repeated batch replaces its own rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, history.batch_key(stream_name, batch_id))

    return write


def fan_out(sinks: list[BatchSink]) -> BatchSink:
    """One ``foreachBatch`` function writing the same persisted batch to every sink, in order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def start_ingest(
    records: DataFrame,
    sinks: list[BatchSink],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the decode stream writing every micro-batch to ``sinks``.

    ``checkpoint`` stores the committed source offsets: a restart on it
    continues after the last committed batch.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` for
    a bounded run, ``{"processingTime": "1 minute"}`` for larger files).
    """
    readings = decode_readings(records)
    writer = readings.writeStream.outputMode("append").foreachBatch(fan_out(sinks)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_append(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Run a stateless stream in append mode into a file sink until stopped.

    The file sink commits each batch through its metadata log, so the folder
    holds every row once even across retries and restarts.  Late and
    repeated rows are kept.
    """
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_raw_sink(
    records: DataFrame, path: str, checkpoint: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Stream flat, unlabelled readings to their own Parquet folder on a fixed trigger.

    Keep ``path`` apart from the batch-written history: readers of a stream
    sink follow its metadata log and ignore files written there otherwise.
    """
    return start_append(flat_readings(records), path, checkpoint, {"processingTime": interval})


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a bounded query has read all available input, then stop it.

    An ``availableNow`` query ends by itself; any other trigger is stopped
    once everything available has been processed.  A failure of the query
    is raised here.
    """
    query.processAllAvailable()
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
