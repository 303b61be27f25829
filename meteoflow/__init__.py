"""meteoflow: weather-telemetry analytics on Apache Spark.

Raw sensor messages (JSON envelopes on a Kafka topic) are decoded into
enriched readings, kept as a Parquet history, rolled up into daily
statistics per city and served through a SQL table.  Every transform is a
``DataFrame -> DataFrame`` function that works on batch and streaming input
alike; reading and writing sit at the edges in ``sources`` and
``streaming``; ``plans`` holds the runnable jobs that read a folder of tables.
"""

__version__ = "0.1.0"
