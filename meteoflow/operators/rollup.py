"""Roll-ups of readings by day, hour, month, position and city.

All are single ``groupBy`` aggregations: Spark computes partial aggregates
before the shuffle, so a hot city or station is collapsed map-side and no
task ever holds one group's rows.  Windows run only over the small
per-day tables these produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import timefn
from meteoflow.schemas import DAILY_STATS_COLUMNS


def finite(c: Column | str) -> Column:
    """The value, or null when it is NaN: aggregates then skip NaN like null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def _daily_aggregates() -> list[Column]:
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.avg("pressure").alias("avg_pressure"),
        F.count(F.lit(1)).alias("record_count"),
    ]


def daily_stats(readings: DataFrame, zone: str = timefn.UTC) -> DataFrame:
    """Per (date, city): temperature, humidity and pressure statistics and a row count.

    ``date`` is the calendar day of the event time in ``zone``; a null time
    forms a null-date group.  Aggregates skip nulls, NaN sorts above every
    number (so it wins ``max`` and turns ``avg`` into NaN), and
    ``record_count`` counts every row.
    """
    return (
        readings.groupBy(timefn.event_date("timestamp", zone).alias("date"), F.col("city"))
        .agg(*_daily_aggregates())
        .select(*DAILY_STATS_COLUMNS)
    )


def sort_daily_stats(stats: DataFrame) -> DataFrame:
    """Daily statistics by date (null first), then city, ascending."""
    return stats.orderBy(F.col("date").asc_nulls_first(), F.col("city").asc_nulls_first())


def hourly_city_stats(readings: DataFrame) -> DataFrame:
    """Per (UTC hour, city): reading count and temperature and humidity statistics."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(timefn.utc_hour("timestamp").alias("hour"), F.col("city"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def monthly_city_stats(readings: DataFrame) -> DataFrame:
    """Per (UTC month, city): reading count and temperature statistics, NaN ignored."""
    t = finite("temperature")
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(timefn.utc_month("timestamp").alias("month"), F.col("city"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(t).alias("avg_temperature"),
            F.min(t).alias("min_temperature"),
            F.max(t).alias("max_temperature"),
        )
    )


def station_daily_stats(readings: DataFrame) -> DataFrame:
    """Per (UTC date, longitude, latitude): statistics of one sensor position."""
    t = finite("temperature")
    return (
        readings.where(F.col("timestamp").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("longitude"), F.col("latitude"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(t).alias("avg_temperature"),
            F.min(t).alias("min_temperature"),
            F.max(t).alias("max_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def _valid_temperatures(readings: DataFrame) -> DataFrame:
    return readings.where(
        F.col("timestamp").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    )


def daily_extremes_with_time(readings: DataFrame) -> DataFrame:
    """Per (UTC date, city): highest and lowest temperature and when each first occurred.

    ``max`` over (temperature, -time) and ``min`` over (temperature, time)
    pick the extreme and its earliest time in one partial aggregation.
    """
    valid = _valid_temperatures(readings)
    micros = F.unix_micros("timestamp")
    hot = F.max(F.struct(F.col("temperature"), (-micros).alias("neg_t")))
    cold = F.min(F.struct(F.col("temperature"), micros.alias("t")))
    return (
        valid.groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"))
        .agg(hot.alias("hot"), cold.alias("cold"))
        .select(
            "date",
            "city",
            F.col("hot.temperature").alias("max_temperature"),
            F.timestamp_micros(-F.col("hot.neg_t")).alias("max_time"),
            F.col("cold.temperature").alias("min_temperature"),
            F.timestamp_micros(F.col("cold.t")).alias("min_time"),
        )
    )


def daily_mean_temperature(readings: DataFrame) -> DataFrame:
    """Per (UTC date, city): mean of temperatures that are neither null nor NaN.

    Groups without such a temperature are dropped.
    """
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"))
        .agg(F.avg(finite("temperature")).alias("daily_avg"))
        .where(F.col("daily_avg").isNotNull())
    )


def rolling_7day_city_avg(readings: DataFrame) -> DataFrame:
    """Seven-day moving average of each city's daily mean; days without data are skipped."""
    daily = daily_mean_temperature(readings)
    w = Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        "date",
        "city",
        "daily_avg",
        F.avg("daily_avg").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_used"),
    )


def day_over_day_change(readings: DataFrame) -> DataFrame:
    """Each city's daily mean against its mean on the calendar day before."""
    daily = daily_mean_temperature(readings)
    prev = daily.select(
        F.date_add("date", 1).alias("date"), F.col("city"), F.col("daily_avg").alias("prev_avg")
    )
    return daily.join(prev, ["date", "city"], "left").select(
        "date", "city", "daily_avg", "prev_avg", (F.col("daily_avg") - F.col("prev_avg")).alias("change")
    )


def city_daily_ranking(readings: DataFrame) -> DataFrame:
    """Rank of each city's daily mean within its day; ties share a rank."""
    daily = daily_mean_temperature(readings)
    w = Window.partitionBy("date").orderBy(F.col("daily_avg").desc())
    return daily.select("date", "city", "daily_avg", F.rank().over(w).cast("int").alias("rank"))


def hottest_days_top_k(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (date, city) pairs with the highest maximum temperature (a top-k plan)."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"))
        .agg(F.max(finite("temperature")).alias("max_temperature"))
        .where(F.col("max_temperature").isNotNull())
        .orderBy(F.col("max_temperature").desc())
        .limit(k)
    )


def latest_reading_per_station(readings: DataFrame) -> DataFrame:
    """The most recent reading of every sensor position.

    One ``max`` over a struct settles every tie in a single partial
    aggregation: latest timestamp, then latest ingested_at, then highest
    temperature (Spark orders null below and NaN above every number), then
    the city first in binary order, then the highest humidity.  The city
    enters the struct as a descending key: its UTF-8 bytes in hex with every
    digit inverted and a terminator above all digits, so the larger key is
    the city that sorts first.
    """
    city_first = F.concat(F.translate(F.hex("city"), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    latest = F.max(
        F.struct(
            F.col("timestamp"),
            F.col("ingested_at"),
            F.col("temperature"),
            city_first.alias("city_key"),
            F.col("humidity"),
            F.col("city"),
        )
    )
    return (
        readings.where(F.col("timestamp").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("longitude", "latitude")
        .agg(latest.alias("r"))
        .select(
            "longitude",
            "latitude",
            F.col("r.timestamp").alias("timestamp"),
            F.col("r.ingested_at").alias("ingested_at"),
            F.col("r.temperature").alias("temperature"),
            F.col("r.humidity").alias("humidity"),
            F.col("r.city").alias("city"),
        )
    )


def feels_like_gap(readings: DataFrame) -> DataFrame:
    """Per city: mean and largest absolute gap between perceived and measured temperature."""
    gap = F.col("feels_like") - F.col("temperature")
    return (
        readings.where(
            F.col("temperature").isNotNull()
            & ~F.isnan("temperature")
            & F.col("feels_like").isNotNull()
            & ~F.isnan("feels_like")
        )
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(gap).alias("avg_gap"), F.max(F.abs(gap)).alias("max_abs_gap"))
    )


# Columns of the wide daily table: the speed layer's three cities and the default label.
PIVOT_CITIES = ("Hanoi", "HCM", "DaNang", "Unknown")


def pivot_city_daily_temperature(readings: DataFrame, cities: tuple[str, ...] = PIVOT_CITIES) -> DataFrame:
    """One row per UTC date, one mean-temperature column per named city.

    The pivot values are fixed, so Spark plans one aggregation with a
    conditional average per city and no extra pass to find the values.
    """
    return (
        readings.where(F.col("timestamp").isNotNull())
        .select(timefn.event_date("timestamp").alias("date"), "city", finite("temperature").alias("t"))
        .groupBy("date")
        .pivot("city", list(cities))
        .agg(F.avg("t"))
        .select("date", *cities)
    )


def merge_touched_days(
    snapshot: DataFrame, readings: DataFrame, since, zone: str = timefn.UTC
) -> DataFrame:
    """Incremental roll-up: recompute only the (date, city) keys touched by new readings.

    New readings are those ingested at or after ``since``.  Their keys are
    recomputed over the whole history; untouched snapshot rows are kept as
    they are.  Keys match null-safely, so a null-date group is refreshed too.

    The aggregation itself notes whether a key has a new reading, so readings
    are combined before the shuffle and never joined: only the small table of
    refreshed keys meets the snapshot.
    """
    is_new = F.col("ingested_at") >= F.lit(since).cast("timestamp")
    refreshed = (
        readings.groupBy(timefn.event_date("timestamp", zone).alias("date"), F.col("city"))
        .agg(*_daily_aggregates(), F.max(is_new).alias("touched"))
        .where("touched")
    )
    kept = snapshot.alias("s").join(
        refreshed.select("date", "city").alias("t"),
        F.col("s.date").eqNullSafe(F.col("t.date")) & F.col("s.city").eqNullSafe(F.col("t.city")),
        "left_anti",
    )
    return kept.select(*DAILY_STATS_COLUMNS).unionByName(refreshed.select(*DAILY_STATS_COLUMNS))


def current_daily_view(served: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily statistics up to now: served days, completed with the readings that arrived since.

    The latest served day may have been incomplete when it was served, so it
    and all later days come from ``readings`` (source ``speed``); earlier
    served rows are returned as they are (source ``batch``).  Only that one
    date reaches the driver, which lets the scan skip all older readings.
    """
    latest = served.agg(F.max("date")).first()[0]
    recent = readings.where(F.col("timestamp").isNotNull())
    if latest is not None:
        start = timefn.utc(latest.year, latest.month, latest.day)
        recent = recent.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    speed = daily_stats(recent).select(
        *[F.col(c).cast("double").alias(c) if c in ("min_humidity", "max_humidity") else F.col(c) for c in DAILY_STATS_COLUMNS],
        F.lit("speed").alias("source"),
    )
    batch = served.where(F.col("date") < F.lit(latest)).select(*DAILY_STATS_COLUMNS, F.lit("batch").alias("source"))
    return batch.unionByName(speed)
