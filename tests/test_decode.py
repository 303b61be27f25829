"""Decoding: independent Python reading of the wire format, hand-made edge cases and the encode law."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from meteoflow.functions import decode, encode, geo
from meteoflow.operators import readings as readings_ops
from meteoflow.plans import decoding, quality as quality_jobs

BASE = (
    '{"coord": [105.8542, 21.0285], "list": [{"dt": 1704067200, '
    '"main": {"temp": 20.5, "feels_like": 21.0, "humidity": 70, "pressure": 1010}}]}'
)


def _records(spark, payloads):
    rows = [(i % 3, i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_flatten_matches_plain_python(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    recs = spark.read.parquet(f"{tables_dir}/sensor_messages.parquet").select("partition", "offset", "value").collect()
    want = collections.Counter(tuple(bf.norm(v) for v in r) for r in bf.flat_rows(recs))
    got = collections.Counter(
        tuple(bf.norm(v) for v in r)
        for r in decoding.flatten_readings(spark, tables_dir)
        .select("partition", "offset", "pos", "timestamp_unix", "longitude", "latitude",
                "temperature", "feels_like", "humidity", "pressure")
        .collect()
    )
    assert got == want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_quarantine_matches_plain_python(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    recs = spark.read.parquet(f"{tables_dir}/sensor_messages.parquet").select("partition", "offset", "value").collect()
    want = collections.Counter((r.partition, r.offset, x) for r in recs for x in bf.reasons(r.value))
    got = collections.Counter(
        (r.partition, r.offset, r.reason) for r in quality_jobs.quarantine_bad_messages(spark, tables_dir).collect()
    )
    assert got == want
    report = {r.reason: r.records for r in quality_jobs.message_quality_report(spark, tables_dir).collect()}
    per_reason = collections.Counter(k[2] for k in want.elements())
    clean = sum(1 for r in recs if not bf.reasons(r.value))
    assert report == {**per_reason, "ok": clean}


# Hand-made payloads (made up for the test): variations of one base message.
EDGE_CASES = [
    (BASE, 1),
    (BASE.replace('{"coord"', '{"id": 7, "name": "Hà Nội", "coord"'), 1),
    (BASE.replace('"list": [', '"list": [{"dt": 1704067260, "main": {"temp": 21}}, '), 2),
    ('{"coord": [105.8542, 21.0285], "list": []}', 0),
    ('{"coord": [105.8542, 21.0285]}', 0),
    (None, 0),
    ("not json", 0),
    (BASE[:60], 0),
    ("[" + BASE + "]", 0),
    ('{"timestamp": 1704067200, "longitude": 105.85, "latitude": 21.02, "temperature": 20.5, "city": "Hanoi"}', 0),
    (BASE.replace('"coord": [105.8542, 21.0285], ', ""), 1),
    (BASE.replace("[105.8542, 21.0285]", '{"lon": 105.8542, "lat": 21.0285}'), 1),
    (BASE.replace("[105.8542, 21.0285]", "[105.8542]"), 1),
    ('{"coord": [105.8542, 21.0285], "list": [null]}', 1),
    (BASE.replace('"main": {"temp": 20.5, "feels_like": 21.0, "humidity": 70, "pressure": 1010}', '"x": 1'), 1),
    (BASE.replace('"dt": 1704067200, ', ""), 1),
    (BASE.replace('"temp": 20.5', '"temp": 20'), 1),
    (BASE.replace('"temp": 20.5', '"temp": "20.5"'), 1),
    (BASE.replace('"humidity": 70', '"humidity": 70.5'), 1),
    (BASE.replace('"temp": 20.5', '"temp": NaN'), 1),
    (BASE.replace("1704067200", "1704067200000"), 1),
    (BASE.replace("1704067200", "9223372036854775807"), 1),
    (BASE.replace("{", "{\n\t", 1).replace(", ", ",\n  "), 1),
    (BASE.replace('"', "'"), 0),  # made-up faults: single quotes, text after the object, two joined objects
    (BASE + " x", 0),
    (BASE + BASE, 0),
    (BASE + "," + BASE, 0),
]


def test_edge_cases_follow_the_plain_python_reading(spark):
    payloads = [p for p, _ in EDGE_CASES]
    df = readings_ops.decode_readings(_records(spark, payloads), keep=["offset"]).collect()
    counts = collections.Counter(r.offset for r in df)
    for i, (_, n) in enumerate(EDGE_CASES):
        assert counts.get(i, 0) == n, (i, EDGE_CASES[i][0])
    by_offset = {r.offset: r for r in df}
    assert by_offset[11].longitude is None and by_offset[11].latitude is None
    assert by_offset[12].longitude == 105.8542 and by_offset[12].latitude is None
    assert by_offset[13].timestamp is None and by_offset[13].temperature is None
    assert by_offset[16].temperature == 20.0
    assert by_offset[17].temperature is None and by_offset[17].feels_like == 21.0
    assert by_offset[18].humidity is None and by_offset[18].pressure == 1010
    assert by_offset[19].temperature != by_offset[19].temperature  # NaN stays NaN
    assert by_offset[20].timestamp is None and by_offset[21].timestamp is None
    assert by_offset[22].temperature == 20.5
    assert by_offset[0].timestamp == dt.datetime(2024, 1, 1, 0, 0)
    assert by_offset[0].city == "Hanoi"


def test_json_object_check(spark):
    texts = ['{"a": NaN}', "{}", "[1]", '"s"', "{", "nope", None, ' \n {"a": 1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.o for r in df.select(decode.is_json_object(F.col("t")).alias("o")).collect()]
    assert got == [True, True, False, False, False, False, None, True]


@pytest.mark.parametrize(
    "lat,lon,label",
    [
        (20.9, 105.7, "Hanoi"),
        (21.2, 106.1, "Hanoi"),
        (10.7, 106.8, "HCM"),
        (16.2, 108.0, "DaNang"),
        (21.2001, 105.8542, "Unknown"),
        (21.0285, 108.2022, "Unknown"),
        (105.8542, 21.0285, "Unknown"),
        (None, 105.8542, "Unknown"),
        (float("nan"), 105.8542, "Unknown"),
    ],
)
def test_label_city_boxes(spark, lat, lon, label):
    df = spark.createDataFrame([(lat, lon)], "latitude double, longitude double")
    assert df.select(geo.label_city().alias("c")).first().c == label


def test_epoch_guard_is_zone_independent(spark):
    df = spark.createDataFrame([(1704128399,), (1704067200000,), (9223372036854775807,), (None,)], "s bigint")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.u for r in df.select(F.unix_seconds(decode.epoch_to_timestamp("s")).alias("u")).collect()]
        assert got == [1704128399, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encoded_history_decodes_back(spark, sf001):
    """Law: decoding an encoded reading gives back its position, time and measures."""
    hist = spark.read.parquet(f"{sf001}/reading_history.parquet")
    cols = ["longitude", "latitude", "temperature", "feels_like", "humidity", "pressure"]
    want = collections.Counter(
        tuple(bf.norm(v) for v in r) for r in hist.select(*cols, F.unix_seconds("timestamp")).collect()
    )
    messages = decoding.encode_envelope(spark, sf001)
    as_records = messages.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                                 F.col("value").cast("binary").alias("value"))
    decoded = readings_ops.decode_readings(as_records)
    got = collections.Counter(
        tuple(bf.norm(v) for v in r) for r in decoded.select(*cols, F.unix_seconds("timestamp")).collect()
    )
    assert got == want
    nan_row = spark.createDataFrame(
        [(1.0, 2.0, float("nan"), None, 3, None, dt.datetime(2024, 1, 1))],
        "longitude double, latitude double, temperature double, feels_like double, humidity int, pressure int, timestamp timestamp",
    )
    text = nan_row.select(encode.encode_envelope().alias("v")).first().v
    assert '"temp":NaN' in text and '"feels_like":null' in text


def test_decode_has_one_parse_and_no_shuffle(spark, sf001):
    plan = decoding.decode_readings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_quoted_nan_is_a_string_and_bare_nan_a_number(spark):
    payloads = [BASE.replace('"temp": 20.5', f'"temp": {v}') for v in ('"NaN"', '"-Infinity"', "NaN")]
    rows = {r.offset: r for r in readings_ops.decode_readings(_records(spark, payloads), keep=["offset"]).collect()}
    assert rows[0].temperature is None and rows[1].temperature is None and rows[0].humidity is not None
    assert rows[2].temperature != rows[2].temperature
