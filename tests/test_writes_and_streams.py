"""History, snapshot and table writes; streams against their batch equivalents."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import bruteforce
from meteoflow import schemas
from meteoflow.operators import readings as readings_ops
from meteoflow.operators import rollup, serving
from meteoflow.plans import quality as quality_jobs
from meteoflow.plans import serving as serving_jobs
from meteoflow.session import work_dir
from meteoflow.sources import files, history, sqltable, tables, topic
from meteoflow.sources.catalog import CatalogTable
from meteoflow.sources.sqltable import JdbcTable, SqlTarget
from meteoflow.streaming import ingest, windows

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def bag(rows):
    out = collections.Counter()
    for r in rows:
        out[tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)] += 1
    return out


def test_history_append_is_retry_safe_and_keeps_old_rows(spark, sf001):
    root = work_dir(spark, "test-history")
    old = tables.reading_history(spark, sf001)
    history.append_history(old, root, "existing")
    new = readings_ops.decode_readings(tables.topic_records(spark, sf001), ingested_at=dt.datetime(2025, 5, 1))
    for _ in range(3):
        history.append_history(new, root, history.batch_key("s", 0))
    got = history.read_history(spark, root)
    assert got.columns == schemas.READING_COLUMNS
    assert bag(got.collect()) == bag(old.collect()) + bag(new.collect())


def test_empty_history_reads_as_zero_rows(spark):
    df = history.read_history(spark, work_dir(spark, "missing"))
    assert df.count() == 0 and df.columns == schemas.READING_COLUMNS
    assert rollup.daily_stats(df).count() == 0


def test_compaction_keeps_the_multiset(spark, odd):
    src = tables.reading_history(spark, odd)
    target = work_dir(spark, "test-compact")
    history.compact_history(spark, src, target)
    assert bag(history.read_history(spark, target).collect()) == bag(src.collect())
    history.compact_history(spark, src, target)  # a rerun publishes a new copy; the old one is set aside
    assert bag(history.read_history(spark, target).collect()) == bag(src.collect())


def test_a_history_lives_on_after_compaction(spark, odd):
    root, rows = work_dir(spark, "test-compact-days"), tables.reading_history(spark, odd)
    bound = dt.date(2025, 4, 1)
    for key in ("a", "b"):
        history.append_history(rows, root, key)
    assert history.compact_days(spark, root, before=bound)
    history.append_history(rows, root, "c")
    assert bag(history.read_history(spark, root).collect()) == bag([*rows.collect()] * 3)
    history.compact_days(spark, root)
    assert bag(history.read_history(spark, root).collect()) == bag([*rows.collect()] * 3)
    days = files.children(spark, root)
    assert all(len(files.children(spark, f"{root}/{d}")) == 1 for d in days if d.startswith("date="))
    assert history.compact_days(spark, root) is None


def test_an_append_writes_one_file_per_small_day(spark, sf0001):
    root = work_dir(spark, "test-files")
    history.append_history(tables.reading_history(spark, sf0001).repartition(8), root, "a")
    stored = spark.read.parquet(root).select("date", F.input_file_name().alias("file")).distinct()
    assert stored.count() == stored.select("date").distinct().count()


def test_bad_messages_and_good_readings_part_ways(spark, sf001):
    # Made-up record: its first element is complete, its second has no time.
    mixed = b'{"coord": [1.0, 2.0], "list": [{"dt": 1740000000, "main": {"temp": 5.0}}, {"main": {"temp": 6.0}}]}'
    now = dt.datetime(2025, 4, 1)
    extra = spark.createDataFrame([(None, mixed, "t", 99, 0, now, 0)], schemas.TOPIC_RECORD)
    records = tables.topic_records(spark, sf001).unionByName(extra)
    root = work_dir(spark, "test-route")
    for _ in range(2):  # a repeated batch changes nothing
        quality_jobs.route_messages(records, f"{root}/bad", f"{root}/good", "b0")
    source = [(r.partition, r.offset, r.value) for r in records.collect()]
    bad = quality_jobs.read_quarantine(spark, f"{root}/bad").select("partition", "offset", "reason").collect()
    assert bag(bad) == bag([(p, o, reason) for p, o, value in source for reason in bruteforce.reasons(value)])
    want = [
        r[4:] for r in bruteforce.flat_rows(source)
        if r[4] is not None and r[5] is not None and bruteforce.epoch_ok(r[3]) and any(v is not None for v in r[6:])
    ]
    measures = ["longitude", "latitude", "temperature", "feels_like", "humidity", "pressure"]
    good = history.read_history(spark, f"{root}/good")
    assert bag(good.select(*measures).collect()) == bag(want)
    assert good.where("longitude = 1.0 AND latitude = 2.0 AND temperature = 5.0").count() == 1


def test_snapshot_overwrite_and_atomic_replace(spark, sf001):
    path = work_dir(spark, "test-snapshot")
    snap = tables.daily_snapshot(spark, sf001)
    tables.served_stats(spark, sf001).write.parquet(path)
    history.overwrite_snapshot(snap, path)
    history.overwrite_snapshot(snap, path)
    assert bag(history.read_snapshot(spark, path).collect()) == bag(snap.collect())
    merged = rollup.merge_touched_days(history.read_snapshot(spark, path), tables.reading_history(spark, sf001),
                                       dt.datetime(2025, 4, 20, tzinfo=dt.timezone.utc))
    before, want = history.read_snapshot(spark, path), bag(merged.collect())
    for _ in range(2):
        history.replace_snapshot_atomically(spark, merged, path)
        assert bag(history.read_snapshot(spark, path).collect()) == want
    assert bag(before.collect()) == bag(snap.collect())  # a reader that began earlier keeps the old rows


def test_incremental_rollup_equals_full_rollup_on_touched_keys(spark, sf001):
    hist = tables.reading_history(spark, sf001)
    since = dt.datetime(2025, 4, 20, tzinfo=dt.timezone.utc)
    merged = rollup.merge_touched_days(tables.daily_snapshot(spark, sf001), hist, since)
    full = {(r.date, r.city): r for r in rollup.daily_stats(hist).collect()}
    touched = {
        (r.d, r.city)
        for r in hist.where(F.col("ingested_at") >= F.lit(since)).select(F.to_date("timestamp").alias("d"), "city").collect()
    }
    rows = merged.collect()
    for r in rows:
        if (r.date, r.city) in touched:
            assert bag([r]) == bag([full[(r.date, r.city)]])
    assert touched <= {(r.date, r.city) for r in rows}


def test_catalog_serving_table_replace_and_merge(spark, sf001):
    store = CatalogTable(spark, "test_serving", work_dir(spark, "test-serving"), schemas.SERVED_STATS).create()
    store.replace_contents(tables.served_stats(spark, sf001))
    snap = tables.daily_snapshot(spark, sf001)
    with pytest.raises(serving_jobs.InvalidSnapshotError):
        serving_jobs.serve_daily_stats(snap, store)
    assert bag(store.read().collect()) == bag(tables.served_stats(spark, sf001).collect())
    serving_jobs.upsert_served_stats(snap, store)
    want = serving.upsert(tables.served_stats(spark, sf001), snap)
    assert bag(store.read().collect()) == bag(want.collect())
    refused = serving_jobs.replace_served_stats(snap, store)
    assert bag(store.read().collect()) == bag(serving.conform_served_schema(serving.usable_rows(snap)).collect())
    assert refused.count() == snap.count() - store.read().count()


def test_jdbc_serving_table_keeps_its_key(spark, sf001):
    # Derby stores no NaN and pads trailing spaces in comparisons, so this
    # check of the JDBC path uses rows with finite values and trimmed labels.
    folder = work_dir(spark, "test-derby").removeprefix("file:")
    target = SqlTarget(f"jdbc:derby:{folder};create=true", {"driver": DERBY})
    sqltable.create_serving_table(spark, target, "served")
    finite = " AND ".join(f"NOT isnan({c})" for c in ("avg_temperature", "min_temperature", "max_temperature",
                                                      "avg_humidity", "avg_pressure"))
    rows = tables.served_stats(spark, sf001).where(finite).where("city = trim(city)")
    store = JdbcTable(spark, target, "served")
    store.replace_contents(rows)
    store.replace_contents(rows)  # reload: same rows
    assert bag(serving_jobs.read_serving_table(store).collect()) == bag(rows.collect())
    assert store.row_count().first()[0] == rows.count()
    with pytest.raises(Exception):
        store.append(rows.limit(1))  # the primary key still refuses a duplicate
    assert store.row_count().first()[0] == rows.count()


def test_stream_decode_equals_batch_decode(spark, sf001):
    root = work_dir(spark, "test-stream")
    stream = readings_ops.decode_readings(topic.read_recorded_stream(spark, tables.table_path(sf001, "sensor_messages")))
    ingest.run_to_end(ingest.start_append(stream, f"{root}/data", f"{root}/ck", {"availableNow": True}))
    got = spark.read.schema(schemas.READING).parquet(f"{root}/data").drop("ingested_at")
    want = readings_ops.decode_readings(tables.topic_records(spark, sf001)).drop("ingested_at")
    assert bag(got.collect()) == bag(want.collect())


def test_fan_out_gives_both_sinks_one_ingest_time_per_batch(spark, sf001):
    root = work_dir(spark, "test-fanout")
    live = CatalogTable(spark, "test_live", work_dir(spark, "test-live"), schemas.READING).create()
    records = topic.read_recorded_stream(spark, tables.table_path(sf001, "sensor_messages"))
    sinks = [ingest.history_sink(f"{root}/h", "t"), ingest.table_sink(live, "t")]
    ingest.run_to_end(ingest.start_ingest(records, sinks, f"{root}/ck", {"availableNow": True}))
    hist = history.read_history(spark, f"{root}/h")
    assert bag(hist.collect()) == bag(live.read().collect())
    assert hist.select("ingested_at").distinct().count() == 1


def test_a_retried_batch_is_in_both_sinks_once(spark, sf0001):
    root = work_dir(spark, "test-retry")
    live = CatalogTable(spark, "test_retried", work_dir(spark, "test-retried"), schemas.READING).create()
    records = topic.read_recorded_stream(spark, tables.table_path(sf0001, "sensor_messages"))
    failures = iter([True])

    def fail_once(batch, batch_id):
        if next(failures, False):
            raise RuntimeError("stopped after both writes")

    sinks = [ingest.history_sink(f"{root}/h", "r"), ingest.table_sink(live, "r"), fail_once]
    with pytest.raises(Exception, match="stopped after both writes"):
        ingest.run_to_end(ingest.start_ingest(records, sinks, f"{root}/ck", {"availableNow": True}))
    ingest.run_to_end(ingest.start_ingest(records, sinks, f"{root}/ck", {"availableNow": True}))
    want = readings_ops.decode_readings(tables.topic_records(spark, sf0001)).drop("ingested_at")
    assert bag(live.read().drop("ingested_at").collect()) == bag(want.collect())
    assert bag(history.read_history(spark, f"{root}/h").collect()) == bag(live.read().collect())


def test_a_city_over_the_limit_fails_the_append(spark):
    schema = T.StructType([T.StructField("city", T.StringType())])
    store = CatalogTable(spark, "test_lengths", work_dir(spark, "test-lengths"), schema, {"city": 50}).create()
    store.append(spark.createDataFrame([("x" * 50,), (None,)], schema))
    with pytest.raises(Exception, match="longer than 50"):
        store.append(spark.createDataFrame([("x" * 51,)], schema))
    assert store.read().count() == 2


def test_every_invalid_key_is_listed(spark, sf0001):
    row = tables.served_stats(spark, sf0001).limit(1)
    bad = row.crossJoin(spark.range(120)).withColumn("city", F.concat(F.lit("c" * 51), F.col("id").cast("string"))).drop("id")
    with pytest.raises(serving_jobs.InvalidSnapshotError, match="^120 snapshot") as caught:
        serving_jobs.serve_daily_stats(bad, None)
    assert caught.value.total == caught.value.violations.count() == 120


def test_kafka_options_name_start_and_tolerance():
    options = topic.kafka_options("broker:9092")
    assert options["kafka.bootstrap.servers"] == "broker:9092" and options["subscribe"] == "weather_data"
    assert options["startingOffsets"] == "latest" and options["failOnDataLoss"] == "false"


def test_resume_continues_after_the_last_committed_batch(spark, sf001):
    root = work_dir(spark, "test-resume")
    recs = tables.topic_records(spark, sf001)
    waves = [recs.where("partition < 2"), recs.where("partition >= 2"), None]
    counts = []
    for wave in waves:
        if wave is not None:
            wave.write.mode("append").parquet(f"{root}/landing")
        stream = topic.read_recorded_stream(spark, f"{root}/landing")
        ingest.run_to_end(ingest.start_ingest(stream, [ingest.history_sink(f"{root}/h", "r")], f"{root}/ck",
                                              {"availableNow": True}))
        counts.append(history.read_history(spark, f"{root}/h").count())
    want = readings_ops.decode_readings(recs).drop("ingested_at")
    got = history.read_history(spark, f"{root}/h").drop("ingested_at")
    assert bag(got.collect()) == bag(want.collect())
    assert counts[1] == counts[2]  # a restart without new input adds nothing


@pytest.mark.parametrize("slide", [None, "15 minutes"])
def test_window_streams_equal_batch_aggregates(spark, sf001, slide):
    root = work_dir(spark, "test-windows")
    stream = topic.watch_parquet(spark, tables.table_path(sf001, "reading_history"), schemas.READING)
    agg = windows.hourly_window_counts(stream) if slide is None else windows.sliding_window_avg(stream)
    ingest.run_to_end(windows.start_changelog(agg, f"{root}/c", f"{root}/ck", {"availableNow": True}))
    schema = "window_start timestamp, city string, readings bigint, avg_temperature double"
    from pyspark.sql.types import _parse_datatype_string

    got = windows.read_changelog(spark, f"{root}/c", ["window_start", "city"], _parse_datatype_string(schema))
    batch_in = tables.reading_history(spark, sf001)
    want = windows.hourly_window_counts(batch_in) if slide is None else windows.sliding_window_avg(batch_in)
    assert bag(got.collect()) == bag(want.collect())


def test_published_messages_decode_to_the_history(spark, sf001):
    from meteoflow.plans import streams

    msgs = streams.publish_messages(spark, sf001)
    recs = msgs.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                       F.col("value").cast("binary").alias("value"))
    cols = ["longitude", "latitude", "temperature", "feels_like", "humidity", "pressure", "timestamp"]
    got = readings_ops.decode_readings(recs).select(*cols)
    assert bag(got.collect()) == bag(tables.reading_history(spark, sf001).select(*cols).collect())


def test_recent_read_prunes_history_days(spark, sf001):
    root = work_dir(spark, "test-recent")
    hist = tables.reading_history(spark, sf001)
    history.append_history(hist, root, "b0")
    as_of = dt.datetime(2025, 4, 30, 12, tzinfo=dt.timezone.utc)
    df = history.read_recent(spark, root, as_of, dt.timedelta(hours=1))
    from meteoflow.operators import reports

    assert bag(df.collect()) == bag(reports.filter_recent(hist, as_of).collect())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_days_close_by_broker_time_whatever_the_batches(spark, sf001):
    records = tables.topic_records(spark, sf001)
    late = dt.timedelta(days=3)  # a day closes two days after its end
    readings = readings_ops.decode_readings(records.withColumnRenamed("timestamp", "broker"), keep=["broker"]).where("timestamp is not null")
    latest = records.agg(F.max("timestamp")).first()[0]
    want = {}
    for r in readings.collect():
        day = dt.datetime.combine(r.timestamp.date(), dt.time())
        if r.broker < day + late <= latest:
            want.setdefault((day.date(), r.city), []).append(r)
    root = work_dir(spark, "test-closed")
    records.orderBy(F.xxhash64("offset", "partition")).repartition(5).write.parquet(f"{root}/topic")
    for _ in range(2):  # a second run emits nothing again
        stream = topic.read_recorded_stream(spark, f"{root}/topic", max_files_per_trigger=1)
        ingest.run_to_end(windows.start_daily_parts(stream, root, f"{root}/ck", trigger={"availableNow": True}))
        windows.emit_closed_days(spark, root)
    got = windows.read_closed_days(spark, root).collect()
    assert len(got) == len(want) > 0
    for r in got:
        rows = want[r.date, r.city]
        assert r.record_count == len(rows)
        humidity = [x.humidity for x in rows if x.humidity is not None]
        assert r.max_humidity == max(humidity, default=None)
        assert r.avg_humidity == (pytest.approx(sum(humidity) / len(humidity)) if humidity else None)


def test_days_that_close_later_are_emitted_by_a_later_run(spark):
    # Made-up topic: one reading on each of two days, then an unreadable record that only moves the time on.
    def record(offset, when, value):
        return (None, value, "t", 0, offset, when, 0)

    def reading(day):
        seconds = int(dt.datetime(2025, 1, day, 6, tzinfo=dt.timezone.utc).timestamp())
        return b'{"coord": [1.0, 2.0], "list": [{"dt": %d, "main": {"temp": 5.0}}]}' % seconds

    root, seen = work_dir(spark, "test-later"), []
    waves = [
        [record(0, dt.datetime(2025, 1, 1, 7), reading(1)), record(1, dt.datetime(2025, 1, 4), reading(2)), record(2, dt.datetime(2025, 1, 4), reading(1))],
        [record(3, dt.datetime(2025, 1, 5), None)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, schemas.TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        stream = topic.read_recorded_stream(spark, f"{root}/topic")
        ingest.run_to_end(windows.start_daily_parts(stream, root, f"{root}/ck", trigger={"availableNow": True}))
        windows.emit_closed_days(spark, root)
        seen.append(sorted((r.date.day, r.record_count) for r in windows.read_closed_days(spark, root).collect()))
    assert seen == [[(1, 1)], [(1, 1), (2, 1)]]


def test_a_missing_snapshot_leaves_the_served_rows(spark, sf001):
    store = CatalogTable(spark, "test_missing", work_dir(spark, "test-missing"), schemas.SERVED_STATS).create()
    store.replace_contents(tables.served_stats(spark, sf001))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        serving_jobs.serve_daily_stats(history.read_snapshot(spark, work_dir(spark, "nowhere")), store)
    assert store.row_count().first()[0] == tables.served_stats(spark, sf001).count()
