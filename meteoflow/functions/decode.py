"""Decoding of topic payloads into measurement rows.

A payload is UTF-8 JSON holding ``{"coord": [lon, lat], "list": [{"dt": ...,
"main": {...}}, ...]}``.  Decoding is permissive: a payload that cannot be
read, or lacks a list, yields no reading instead of failing the job, and a
field of the wrong JSON type becomes null while the rest of its row survives.
All of it is built from ``from_json``, ``get`` and ``posexplode``: one parse
per record, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.schemas import ENVELOPE

# Earliest and latest epoch seconds whose instant falls in years 1 to 9999 (UTC).
MIN_EPOCH_SECONDS = -62135596800  # 0001-01-01 00:00:00
MAX_EPOCH_SECONDS = 253402300799  # 9999-12-31 23:59:59

# Parse options: JSON's NaN/Infinity tokens are numbers; malformed input gives nulls.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Column in which a job keeps parsed envelopes between its steps.
PARSED = "_env"


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes as UTF-8 text, unchanged; a null payload stays null."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_envelope(text: Column | str = "value") -> Column:
    """Parse JSON text against the fixed envelope schema.

    Invalid, truncated or non-object JSON gives null, as does text before or
    after the object; unknown fields are ignored.  The text is read as the
    only element of an array: a cut payload then breaks the array, and two
    joined objects make it longer than one.  ``NaN`` and the infinities are
    numbers only without quotes; ``from_json`` would also take them as
    strings, so such a string is first replaced by one that is no number.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = F.regexp_replace(text, '"(NaN|[+-]?(INF|Infinity))"', '"-"')
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(ENVELOPE), JSON_OPTIONS)
    return F.get(F.get(F.filter(F.array(parsed), lambda found: F.size(found) == 1), 0), 0)


def longitude_of(coord: Column) -> Column:
    """First element of the coordinate array, null when absent or too short."""
    return F.get(coord, 0)


def latitude_of(coord: Column) -> Column:
    """Second element of the coordinate array, null when absent or too short."""
    return F.get(coord, 1)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp, null outside years 1 to 9999.

    The guard turns millisecond epochs and overflowing values into null
    instead of an error or a far-future date; the conversion itself is
    independent of the session time zone.
    """
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(
        seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS)),
        F.timestamp_seconds(seconds),
    )


def with_envelope(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the parsed envelope ``env`` to topic records, keeping ``keep`` columns.

    Records that hold their parsed envelope already, as ``PARSED``, are not
    parsed again.
    """
    keep = keep if keep is not None else []
    env = F.col(PARSED) if PARSED in records.columns else parse_envelope(payload_text("value"))
    return records.select(*keep, env.alias("env"))


def explode_measurements(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per list element, null elements included, coordinates repeated.

    Columns: ``keep`` + pos, longitude, latitude, measure.  A payload without
    a readable list yields no row (inner explode, as the speed layer does).
    """
    keep = keep if keep is not None else []
    parsed = with_envelope(records, keep)
    return parsed.select(
        *keep,
        F.posexplode(F.col("env.list")).alias("pos", "measure"),
        longitude_of(F.col("env.coord")).alias("longitude"),
        latitude_of(F.col("env.coord")).alias("latitude"),
    ).select(*keep, "pos", "longitude", "latitude", "measure")


def flatten_measure(measure: Column | str = "measure") -> list[Column]:
    """Named flat columns lifted out of a measurement struct."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return [
        m["dt"].alias("timestamp_unix"),
        m["main"]["temp"].alias("temperature"),
        m["main"]["feels_like"].alias("feels_like"),
        m["main"]["humidity"].alias("humidity"),
        m["main"]["pressure"].alias("pressure"),
    ]


def flatten_readings(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to flat readings: ``keep`` + pos, timestamp_unix, position and measures."""
    keep = keep if keep is not None else []
    exploded = explode_measurements(records, keep)
    flat = flatten_measure("measure")
    return exploded.select(
        *keep,
        "pos",
        flat[0],
        "longitude",
        "latitude",
        *flat[1:],
    )


def is_json_object(text: Column) -> Column:
    """True when the text is one readable JSON object (NaN allowed as a number).

    Null for a null input.  Top-level arrays, scalars, invalid and truncated
    JSON give false.
    """
    return F.when(text.isNotNull(), parse_envelope(text).isNotNull())
