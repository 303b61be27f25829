"""Roll-ups, reports and statistics on hand-made rows and against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.functions.rounding import round_half_away
from meteoflow.operators import forecast as operators_forecast
from meteoflow.operators import reports, rollup, stats
from meteoflow.plans import forecast, quality, statistics
from meteoflow.sources import tables


def _readings(spark, rows):
    """Readings from (timestamp, city, temperature, humidity, pressure) tuples."""
    full = [
        (dt.datetime(2024, 2, 1), 105.85, 21.02, t, None, h, p, c, ts) for ts, c, t, h, p in rows
    ]
    return spark.createDataFrame(full, schemas.READING)


def test_daily_stats_hand_case(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0), "Hanoi", 20.0, 60, 1000),
        (dt.datetime(2024, 1, 1, 12, 0, 0), "Hanoi", None, None, None),
        (dt.datetime(2024, 1, 1, 23, 59, 59), "Hanoi", 30.0, 71, 1011),
        (dt.datetime(2024, 1, 2, 0, 0, 0), "Hanoi", 15.0, 90, 1020),
        (None, "Unknown", 10.0, 50, 1000),
    ]
    got = rollup.sort_daily_stats(rollup.daily_stats(_readings(spark, rows))).collect()
    assert [tuple(r) for r in got] == [
        (None, "Unknown", 10.0, 10.0, 10.0, 50.0, 50, 50, 1000.0, 1),
        (dt.date(2024, 1, 1), "Hanoi", 25.0, 20.0, 30.0, 65.5, 60, 71, 1005.5, 3),
        (dt.date(2024, 1, 2), "Hanoi", 15.0, 15.0, 15.0, 90.0, 90, 90, 1020.0, 1),
    ]


def test_local_day_moves_evening_readings(spark):
    rows = [(dt.datetime(2024, 1, 1, 16, 59, 59), "HCM", 1.0, 1, 1), (dt.datetime(2024, 1, 1, 17, 0, 0), "HCM", 2.0, 2, 2)]
    got = sorted(r.date for r in rollup.daily_stats(_readings(spark, rows), "Asia/Ho_Chi_Minh").collect())
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_nan_wins_max_and_avg(spark):
    rows = [(dt.datetime(2024, 1, 1), "Hanoi", float("nan"), 1, 1), (dt.datetime(2024, 1, 1), "Hanoi", 5.0, 1, 1)]
    r = rollup.daily_stats(_readings(spark, rows)).first()
    assert math.isnan(r.avg_temperature) and math.isnan(r.max_temperature) and r.min_temperature == 5.0


def test_report_rounding(spark):
    df = spark.createDataFrame([(1.005,), (16.025,), (-20.125,), (float("nan"),), (None,)], "x double")
    assert [r.r for r in df.select(round_half_away("x").alias("r")).collect()] == [1.01, 16.03, -20.13, None, None]


def test_recent_filter_bounds(spark):
    as_of = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    times = [dt.datetime(2024, 1, 1, 11, 0, 0), dt.datetime(2024, 1, 1, 11, 0, 1), dt.datetime(2024, 1, 1, 12, 30), None]
    df = _readings(spark, [(t, "Hanoi", 1.0, 1, 1) for t in times])
    got = sorted(r.timestamp for r in reports.filter_recent(df, as_of).collect())
    assert got == [dt.datetime(2024, 1, 1, 11, 0, 1), dt.datetime(2024, 1, 1, 12, 30)]
    plan = reports.filter_recent(spark.read.parquet(_hist_path(spark)), as_of)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in plan


def _hist_path(spark):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "reading_history.parquet")


def _groups(spark, tables_dir):
    hist = spark.read.parquet(f"{tables_dir}/reading_history.parquet").where(
        "timestamp is not null and temperature is not null and not isnan(temperature)"
    )
    out = collections.defaultdict(list)
    for r in hist.select(F.to_date("timestamp").alias("d"), "city", "temperature").collect():
        out[(r.d, r.city)].append(r.temperature)
    return out


def _clip(values, k=3.0):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return m, len(kept), len(values) - len(kept), rounds
        kept = kept[keep]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_sigma_clipping_matches_numpy(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    want = {k: _clip(v) for k, v in _groups(spark, tables_dir).items()}
    got = {(r.date, r.city): r for r in statistics.sigma_clipped_daily_mean(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, (m, kept, dropped, rounds) in want.items():
        r = got[k]
        assert math.isclose(r.clipped_mean, m, rel_tol=1e-9), k
        assert (r.kept, r.dropped, r.rounds) == (kept, dropped, rounds), k


def _rank_ok(values, q, got, tol=0.01):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = max(1, math.floor(target - tol * n))
    hi = min(n, math.ceil(target + tol * n))
    return s[lo - 1] <= got <= s[hi - 1]


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/reading_history.parquet").where("temperature is not null and not isnan(temperature)")
    by_city = collections.defaultdict(list)
    for r in hist.select("city", "temperature").collect():
        by_city[r.city].append(r.temperature)
    for r in statistics.approx_temperature_quantiles(spark, sf001).collect():
        vals = by_city[r.city]
        assert r.readings == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, v), (r.city, q)


def test_ingest_lag_percentiles_within_rank_tolerance(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/reading_history.parquet").where("timestamp is not null")
    lags = collections.defaultdict(list)
    for r in hist.select("city", (F.unix_micros("ingested_at") - F.unix_micros("timestamp")).alias("l")).collect():
        lags[r.city].append(r.l / 1e6)
    for r in quality.ingest_lag_percentiles(spark, sf001).collect():
        assert r.readings == len(lags[r.city])
        assert _rank_ok(lags[r.city], 0.5, r.p50_lag) and _rank_ok(lags[r.city], 0.95, r.p95_lag)


def test_approx_distinct_positions_within_five_percent(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/reading_history.parquet").where(
        "timestamp is not null and longitude is not null and latitude is not null"
    )
    exact = {
        (r.date, r.city): (r.n, r.p)
        for r in hist.groupBy(F.to_date("timestamp").alias("date"), "city")
        .agg(F.count("*").alias("n"), F.count_distinct("longitude", "latitude").alias("p"))
        .collect()
    }
    got = statistics.approx_distinct_stations(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[(r.date, r.city)]
        assert r.readings == n and abs(r.positions - p) <= 0.05 * p


def test_outage_gaps_from_hour_summaries(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base, base + dt.timedelta(minutes=30), base + dt.timedelta(hours=7), base + dt.timedelta(hours=7),
             base + dt.timedelta(hours=13, seconds=1), base + dt.timedelta(hours=13, seconds=2)]
    df = _readings(spark, [(t, "Hanoi", 1.0, 1, 1) for t in times])
    got = [(r.gap_start, r.gap_end, r.gap_seconds) for r in stats.station_outage_gaps(df).orderBy("gap_start").collect()]
    assert got == [(times[1], times[2], 6 * 3600 + 1800), (times[3], times[4], 6 * 3600 + 1)]


def test_forecast_beats_the_day_before_on_held_out_days(spark, sf001):
    df = forecast.forecast_next_day_temperature(spark, sf001)
    assert df.columns == ["date", "city", "previous_avg", "actual_avg", "predicted_avg"]
    rows = df.collect()
    assert all(r.predicted_avg is not None and math.isfinite(r.predicted_avg) for r in rows)
    known = [r for r in rows if r.actual_avg is not None]
    assert len(known) > 60

    def error(column):
        return math.sqrt(sum((r.actual_avg - r[column]) ** 2 for r in known) / len(known))

    assert error("predicted_avg") < error("previous_avg")


def test_forecast_uses_earlier_days_alone(spark, sf001):
    hist = tables.reading_history(spark, sf001)
    start, end = dt.date(2025, 4, 1), dt.date(2025, 4, 11)
    cut = hist.where("timestamp < TIMESTAMP '2025-04-10 00:00:00Z'")
    whole, part = ({(r.date, r.city): r.predicted_avg for r in operators_forecast.forecast_next_day_temperature(h, start, end).collect()} for h in (hist, cut))
    assert part and all(abs(whole[k] - v) < 1e-9 for k, v in part.items())
    first_day = operators_forecast.forecast_next_day_temperature(hist, dt.date(1990, 1, 1), end).collect()
    assert first_day and all(r.predicted_avg == r.previous_avg for r in first_day)  # nothing to learn from
