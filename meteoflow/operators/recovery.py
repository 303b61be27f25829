"""Readings from topic messages whose format has a known fault.

Besides the usual envelope, senders have used these shapes:

- ``wrapped``: the payload is an array, and each object in it is a message;
- ``flat``: a message without a list is one reading, its fields named as
  the history's columns, with ``timestamp`` in epoch seconds;
- ``coord_object``: ``coord`` is an object with ``lon`` and ``lat``;
- ``milliseconds``: times count milliseconds instead of seconds.

A message is parsed against two schemas that differ where the shapes do: a
field that has another type in one of them is null there and its neighbours
survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions import decode
from meteoflow.schemas import ENVELOPE, MAIN

FAULTS = ("coord_object", "flat", "milliseconds", "wrapped")
MEASURES = ["temperature", "feels_like", "humidity", "pressure"]

_FLAT = [("longitude", T.DoubleType()), ("latitude", T.DoubleType()), *zip(MEASURES, [f.dataType for f in MAIN.fields], strict=True), ("timestamp", T.LongType())]
_MESSAGE = T.StructType([*ENVELOPE.fields, *[T.StructField(name, kind) for name, kind in _FLAT]])
_OTHER = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField("list", T.StringType()),  # any list at all, readable or not
    ]
)
_READINGS = T.ArrayType(
    T.StructType([T.StructField(n, k) for n, k in [*_FLAT[:-1], ("seconds", T.LongType()), ("coord_object", T.BooleanType()), ("flat", T.BooleanType())]])
)


def _messages(text: Column) -> Column:
    """The JSON text of each object in the payload, an array for one object too; null for invalid JSON.

    A single object is put into an array first.  The whole then stands in one
    more array, which text after the payload would break or lengthen.
    Copying writes NaN in quotes, where ``from_json`` still takes it as a
    number; strings that say so already are replaced before.
    """
    text = F.regexp_replace(text, '"(NaN|[+-]?(INF|Infinity))"', '"-"')
    one = F.when(_wrapped(text), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(F.concat(F.lit("["), one, F.lit("]")), T.ArrayType(T.ArrayType(T.StringType())), decode.JSON_OPTIONS)
    elements = F.get(F.get(F.filter(F.array(parsed), lambda found: F.size(found) == 1), 0), 0)
    return F.filter(F.when(_wrapped(text) | (F.size(elements) == 1), elements), lambda e: F.startswith(e, F.lit("{")))


def _wrapped(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\["))


def _reading(longitude: Column, latitude: Column, measures: list[Column], seconds: Column, coord_object: Column, flat: bool) -> Column:
    return F.struct(
        longitude.alias("longitude"), latitude.alias("latitude"), *[m.alias(n) for m, n in zip(measures, MEASURES, strict=True)],
        seconds.alias("seconds"), coord_object.alias("coord_object"), F.lit(flat).alias("flat"),
    )


def _readings(text: Column) -> Column:
    """All readings of one message, null list elements included."""
    message, other = F.from_json(text, _MESSAGE, decode.JSON_OPTIONS), F.from_json(text, _OTHER, decode.JSON_OPTIONS)
    coord_object = other["coord"].isNotNull()
    longitude = F.coalesce(decode.longitude_of(message["coord"]), other["coord"]["lon"])
    latitude = F.coalesce(decode.latitude_of(message["coord"]), other["coord"]["lat"])
    listed = F.transform(
        message["list"],
        lambda e: _reading(longitude, latitude, [e["main"][f.name] for f in MAIN.fields], e["dt"], coord_object, flat=False),
    )
    alone = F.array(_reading(message["longitude"], message["latitude"], [message[m] for m in MEASURES], message["timestamp"], F.lit(False), flat=True))
    return F.when(other["list"].isNull() & message["timestamp"].isNotNull(), alone).otherwise(F.coalesce(listed, F.array().cast(_READINGS)))


def recover_readings(records: DataFrame) -> DataFrame:
    """Readings that only a known fault keeps from being decoded, with the names of their faults.

    Takes ``partition``, ``offset`` and ``value``.  ``pos`` numbers all
    readings of a payload from 0, those without a fault and null elements
    included.  Readings that still lack a position, a time or every measure
    give no row, and neither does invalid JSON.
    """
    text = decode.payload_text("value")
    readings = records.select("partition", "offset", _wrapped(text).alias("wrapped"), _messages(text).alias("messages")).select(
        "partition", "offset", "wrapped", F.posexplode(F.flatten(F.transform("messages", _readings))).alias("pos", "r")
    )
    flat = readings.select("partition", "offset", "pos", "wrapped", "r.*")
    too_late = F.col("seconds") > decode.MAX_EPOCH_SECONDS
    seconds = F.when(too_late, F.floor(F.col("seconds") / F.lit(1000).cast("decimal(4,0)")).cast("bigint")).otherwise(F.col("seconds"))
    when = decode.epoch_to_timestamp(seconds)
    faults = F.array_compact(F.array(*[F.when(held, F.lit(name)) for name, held in zip(FAULTS, (F.col("coord_object"), F.col("flat"), too_late, F.col("wrapped")), strict=True)]))
    return (
        flat.select("partition", "offset", "pos", F.array_join(faults, ",").alias("faults"), "longitude", "latitude", *MEASURES, when.alias("timestamp"))
        .where((F.col("faults") != "") & F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("timestamp").isNotNull())
        .where(F.coalesce(*[F.col(m).cast("double") for m in MEASURES]).isNotNull())
    )
