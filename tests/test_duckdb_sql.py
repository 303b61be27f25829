"""Every job with DuckDB SQL beside it returns what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from compare import duck, rows_match
from meteoflow.plans import decoding, quality, reporting, rollups, statistics

CASES = {
    "payload_text": (decoding.payload_text, decoding.PAYLOAD_TEXT_SQL),
    "label_city": (decoding.label_city, decoding.LABEL_CITY_SQL),
    "stamp_ingest_time": (decoding.stamp_ingest_time, decoding.STAMP_INGEST_TIME_SQL),
    "scan_history": (reporting.scan_history, reporting.SCAN_HISTORY_SQL),
    "scan_daily_snapshot": (reporting.scan_daily_snapshot, reporting.SCAN_DAILY_SNAPSHOT_SQL),
    "filter_recent": (reporting.filter_recent, reporting.FILTER_RECENT_SQL),
    "recent_temperature": (reporting.recent_temperature, reporting.RECENT_TEMPERATURE_SQL),
    "event_date": (reporting.event_date, reporting.EVENT_DATE_SQL),
    "round_measures": (reporting.round_measures, reporting.ROUND_MEASURES_SQL),
    "daily_report": (reporting.daily_report, reporting.DAILY_REPORT_SQL),
    "daily_sample": (reporting.daily_sample, reporting.DAILY_SAMPLE_SQL),
    "coverage_counts": (reporting.coverage_counts, reporting.COVERAGE_COUNTS_SQL),
    "row_count": (reporting.row_count, reporting.ROW_COUNT_SQL),
    "served_row_count": (reporting.served_row_count, reporting.SERVED_ROW_COUNT_SQL),
    "sort_daily_stats": (reporting.sort_daily_stats, reporting.SORT_DAILY_STATS_SQL),
    "sort_latest_day_first": (reporting.sort_latest_day_first, reporting.SORT_LATEST_DAY_FIRST_SQL),
    "sort_latest_reading_first": (reporting.sort_latest_reading_first, reporting.SORT_LATEST_READING_FIRST_SQL),
    "conform_served_schema": (reporting.conform_served_schema, reporting.CONFORM_SERVED_SCHEMA_SQL),
    "check_served_key": (reporting.check_served_key, reporting.CHECK_SERVED_KEY_SQL),
    "snapshot_vs_served_diff": (reporting.snapshot_vs_served_diff, reporting.SNAPSHOT_VS_SERVED_DIFF_SQL),
    "daily_stats": (rollups.daily_stats, rollups.DAILY_STATS_SQL),
    "daily_stats_local_day": (rollups.daily_stats_local_day, rollups.DAILY_STATS_LOCAL_DAY_SQL),
    "hourly_city_stats": (rollups.hourly_city_stats, rollups.HOURLY_CITY_STATS_SQL),
    "monthly_city_stats": (rollups.monthly_city_stats, rollups.MONTHLY_CITY_STATS_SQL),
    "station_daily_stats": (rollups.station_daily_stats, rollups.STATION_DAILY_STATS_SQL),
    "daily_extremes_with_time": (rollups.daily_extremes_with_time, rollups.DAILY_EXTREMES_WITH_TIME_SQL),
    "rolling_7day_city_avg": (rollups.rolling_7day_city_avg, rollups.ROLLING_7DAY_CITY_AVG_SQL),
    "day_over_day_change": (rollups.day_over_day_change, rollups.DAY_OVER_DAY_CHANGE_SQL),
    "city_daily_ranking": (rollups.city_daily_ranking, rollups.CITY_DAILY_RANKING_SQL),
    "latest_reading_per_station": (rollups.latest_reading_per_station, rollups.LATEST_READING_PER_STATION_SQL),
    "current_daily_view": (rollups.current_daily_view, rollups.CURRENT_DAILY_VIEW_SQL),
    "feels_like_gap": (rollups.feels_like_gap, rollups.FEELS_LIKE_GAP_SQL),
    "pivot_city_daily_temperature": (rollups.pivot_city_daily_temperature, rollups.PIVOT_CITY_DAILY_TEMPERATURE_SQL),
    "range_check_readings": (quality.range_check_readings, quality.RANGE_CHECK_READINGS_SQL),
    "dedupe_replayed_readings": (quality.dedupe_replayed_readings, quality.DEDUPE_REPLAYED_READINGS_SQL),
    "late_reading_report": (quality.late_reading_report, quality.LATE_READING_REPORT_SQL),
    "offset_gap_report": (quality.offset_gap_report, quality.OFFSET_GAP_REPORT_SQL),
    "daily_completeness_check": (quality.daily_completeness_check, quality.DAILY_COMPLETENESS_CHECK_SQL),
    "topic_throughput": (quality.topic_throughput, quality.TOPIC_THROUGHPUT_SQL),
    "geofence_config_check": (quality.geofence_config_check, quality.GEOFENCE_CONFIG_CHECK_SQL),
    "assign_geofence_zones": (quality.assign_geofence_zones, quality.ASSIGN_GEOFENCE_ZONES_SQL),
    "unknown_location_grid": (quality.unknown_location_grid, quality.UNKNOWN_LOCATION_GRID_SQL),
    "exact_daily_median": (statistics.exact_daily_median, statistics.EXACT_DAILY_MEDIAN_SQL),
    "temperature_anomaly_flags": (statistics.temperature_anomaly_flags, statistics.TEMPERATURE_ANOMALY_FLAGS_SQL),
    "station_outage_gaps": (statistics.station_outage_gaps, statistics.STATION_OUTAGE_GAPS_SQL),
}
# Jobs whose row order is part of the result: the order of their sort keys must match.
ORDERED = {
    "daily_report": ["date", "city"],
    "sort_daily_stats": ["date", "city"],
    "sort_latest_day_first": ["date", "city"],
    "daily_sample": ["date", "city"],
    "sort_latest_reading_first": ["timestamp"],
    "recent_temperature": ["time"],
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, request, dataset, name):
    tables_dir = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    got = df.collect()
    ok, why = rows_match(got, want)
    assert ok, why
    if name in ORDERED:
        idx = [cols.index(c) for c in ORDERED[name]]
        ok, why = rows_match([[r[i] for i in idx] for r in got], [[r[i] for i in idx] for r in want], ordered=True)
        assert ok, why
