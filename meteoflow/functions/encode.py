"""Encoding of stored readings back into the topic's JSON envelope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON writer options: null fields are written as JSON null, not left out.
_JSON_OPTIONS = {"ignoreNullFields": "false"}
# The JSON writer quotes non-finite doubles; the envelope carries no string
# values, so every quoted NaN or Infinity is a measure and is unquoted.
_QUOTED_NON_FINITE = r'"(NaN|Infinity|-Infinity)"'


def encode_envelope(
    longitude: Column | str = "longitude",
    latitude: Column | str = "latitude",
    timestamp: Column | str = "timestamp",
    temperature: Column | str = "temperature",
    feels_like: Column | str = "feels_like",
    humidity: Column | str = "humidity",
    pressure: Column | str = "pressure",
) -> Column:
    """One-element envelope ``{"coord": [lon, lat], "list": [{"dt": ..., "main": {...}}]}``.

    ``dt`` is the epoch seconds of ``timestamp``.  Nulls are written as JSON
    null, so decoding the text yields exactly one reading with the same
    position, time and measures.
    """

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    measure = F.struct(
        F.unix_seconds(c(timestamp)).alias("dt"),
        F.struct(
            c(temperature).cast("double").alias("temp"),
            c(feels_like).cast("double").alias("feels_like"),
            c(humidity).cast("int").alias("humidity"),
            c(pressure).cast("int").alias("pressure"),
        ).alias("main"),
    )
    envelope = F.struct(
        F.array(c(longitude).cast("double"), c(latitude).cast("double")).alias("coord"),
        F.array(measure).alias("list"),
    )
    return F.regexp_replace(F.to_json(envelope, _JSON_OPTIONS), _QUOTED_NON_FINITE, "$1")
