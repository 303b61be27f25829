"""Enriched readings: decode, label, time-stamp and stamp with ingest time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import decode, geo, timefn
from meteoflow.schemas import READING_COLUMNS


def decode_readings(
    records: DataFrame,
    ingested_at: _dt.datetime | None = None,
    boxes: tuple[geo.Box, ...] = geo.CITY_BOXES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Topic records to enriched readings (the speed layer's transform).

    One row per list element of every readable payload; resent payloads give
    rows again.  ``ingested_at`` is the injected processing time, or the
    micro-batch time when None.  ``keep`` carries record columns through
    (for example partition and offset) ahead of the nine reading columns.
    """
    keep = keep if keep is not None else []
    flat = decode.flatten_readings(records, keep)
    return flat.select(
        *keep,
        timefn.clock(ingested_at).alias("ingested_at"),
        "longitude",
        "latitude",
        "temperature",
        "feels_like",
        "humidity",
        "pressure",
        geo.label_city("latitude", "longitude", boxes).alias("city"),
        decode.epoch_to_timestamp("timestamp_unix").alias("timestamp"),
    )


def flat_readings(records: DataFrame, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Flat, unlabelled readings: epoch time kept, no city (the raw stream sink's layout)."""
    flat = decode.flatten_readings(records)
    return flat.select(
        "timestamp_unix",
        timefn.clock(processed_at).alias("processed_time"),
        "longitude",
        "latitude",
        "temperature",
        "feels_like",
        "humidity",
        "pressure",
    )


def stamp_ingest_time(readings: DataFrame, clock: _dt.datetime | None = None) -> DataFrame:
    """Replace ``ingested_at`` with the batch's processing time (or a fixed clock)."""
    return readings.select(
        *[timefn.clock(clock).alias(c) if c == "ingested_at" else F.col(c) for c in READING_COLUMNS]
    )


def reading_columns(df: DataFrame) -> DataFrame:
    """Just the nine reading columns, in history order."""
    return df.select(*READING_COLUMNS)
