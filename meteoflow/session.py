"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (history appends, snapshots, stream sinks, checkpoints) put
their files under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  It is read from the session; nothing here falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; all are runtime SQL settings.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Write event and ingest times as INT64 micros so Parquet min/max
    # statistics can prune row groups (INT96 has none).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def local_session(cores: int = 8, app: str = "meteoflow", **conf: str) -> SparkSession:
    """A local session with the engine's settings (tests and command-line tools)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in {**RECOMMENDED_SQL_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the engine's runtime SQL settings to an existing session."""
    for k, v in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: writing jobs need a folder that all
    executors and the driver share.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: writing jobs need a shared folder "
            "(set it in the cluster configuration or with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/meteoflow-{name}-{uuid.uuid4().hex[:12]}"
