"""The message topic: Kafka, or a folder of recorded topic records.

Both sources give the Kafka record layout (key, value, topic, partition,
offset, timestamp, timestampType), so every decoder and report works on
either.  A recorded folder holds Parquet files of such records; it stands
in for the broker when replaying history or testing without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas

# The speed layer's topic.
DEFAULT_TOPIC = "weather_data"


def kafka_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for a Kafka subscription.

    ``fail_on_data_loss=False`` tolerates offsets that expired before they
    were read; ``max_offsets_per_trigger`` bounds a micro-batch and
    ``min_partitions`` splits large topic partitions over more tasks.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """Subscribe to a Kafka topic as an unbounded stream (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()


def read_recorded_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream recorded topic records from Parquet files; new files are picked up as they land.

    ``path`` is a folder (or a single file) of records.  Files are read
    oldest first, so a restart on the same checkpoint continues with the
    files it has not yet committed.
    """
    return watch_parquet(spark, path, schemas.TOPIC_RECORD, max_files_per_trigger)


def watch_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or one file), oldest first, with a declared schema."""
    from meteoflow.sources import files

    if not files.is_directory(spark, path):
        path = files.single_file_glob(path)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def payload_records(records: DataFrame) -> DataFrame:
    """Topic position, broker time and payload text; key and other metadata dropped."""
    return records.select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value")
    )


def publish_to_kafka(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Write ``value`` messages to a Kafka topic without a key (needs the Kafka connector)."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Write ``value`` messages as text files, one message per line.

    The JSON writer escapes line breaks inside strings, so each encoded
    envelope is exactly one line.
    """
    messages.select("value").write.mode("errorifexists").text(folder)


def read_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a message folder, one per line, as ``value`` text."""
    return spark.read.text(folder).select(F.col("value"))
