"""Distribution statistics: sketches, medians, outliers and reporting gaps.

None of these gathers a group's rows in one place.  Approximate answers use
mergeable sketches; exact medians and clipped means work on per-group
histograms of distinct values; gaps are found from per-hour summaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import timefn
from meteoflow.schemas import READING_COLUMNS


def _valid_temperatures(readings: DataFrame) -> DataFrame:
    return readings.where(
        F.col("timestamp").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    )


def approx_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (UTC date, city): exact reading count and HyperLogLog++ count of distinct positions."""
    return (
        readings.where(F.col("timestamp").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct(F.struct("longitude", "latitude"), rsd).alias("positions"),
        )
    )


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: approximate 10th, 50th and 90th percentile of temperature."""
    valid = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (
        valid.groupBy("city")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("city", "readings", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


# Size of a stored temperature summary. Ranks read from it, or from many merged ones, are off by about 0.2 %.
SUMMARY_K = 1600


def temperature_summaries(readings: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """One mergeable summary (a KLL sketch) of the temperatures of every UTC date and city, and their number.

    A summary's size is bounded however many readings it covers.  It depends
    on its own day and city alone, so a late reading changes only that one.
    """
    return (
        _valid_temperatures(readings)
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"))
        .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("temperature", F.lit(k)).alias("summary"))
    )


def quantiles_over_spans(summaries: DataFrame, days: int = 30, k: int = SUMMARY_K) -> DataFrame:
    """10th, 50th and 90th percentile over the ``days`` that end with each stored date, per city, from summaries alone.

    Each summary joins the spans of the following days that have a summary
    themselves, and the summaries of a span are merged.
    """
    ends = summaries.select("city", "date")
    spread = summaries.withColumn("date", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.date_add("date", d))))
    merged = spread.join(ends, ["city", "date"]).groupBy("date", "city").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", F.lit(k)).alias("summary"))
    return merged.select("date", "city", "readings", *[F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.1, 0.5, 0.9)])


def exact_daily_median(readings: DataFrame) -> DataFrame:
    """Per (UTC date, city): exact median temperature (mean of the two middle values for even n).

    Spark's exact ``median`` keeps a map of distinct value to count per
    group and merges partial maps, so its state grows with the distinct
    temperatures of a day, not with its readings.
    """
    return (
        _valid_temperatures(readings)
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"))
        .agg(F.count(F.lit(1)).alias("readings"), F.median("temperature").alias("median"))
    )


def temperature_anomaly_flags(
    readings: DataFrame,
    k: float = 3.0,
    cut: Callable[[DataFrame], DataFrame] | None = None,
    broadcast_groups: int = 100_000,
    salts: int = 32,
) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their day-and-city mean.

    Group statistics are one small row per (date, city) and are computed and
    counted first.  Up to ``broadcast_groups`` of them are broadcast, so
    readings are not shuffled; beyond that, every group is joined in ``salts`` parts,
    so a busy day and city is spread over several tasks.  ``cut`` keeps the
    statistics between the count and the join (for example
    ``DataFrame.checkpoint``).
    """
    valid = _valid_temperatures(readings).withColumn("date", timefn.event_date("timestamp"))
    stats = (
        valid.groupBy("date", "city")
        .agg(F.avg("temperature").alias("m"), F.stddev_pop("temperature").alias("s"))
        .where("s > 0")
    )
    stats = cut(stats) if cut else stats
    if stats.count() <= broadcast_groups:
        joined = valid.join(F.broadcast(stats), ["date", "city"])
    else:
        parts = stats.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        salted = valid.withColumn("salt", F.pmod(F.xxhash64(*READING_COLUMNS), F.lit(salts).cast("long")))
        joined = salted.join(parts, ["date", "city", "salt"])
    return joined.where(F.abs(F.col("temperature") - F.col("m")) > k * F.col("s")).select(
        *READING_COLUMNS, ((F.col("temperature") - F.col("m")) / F.col("s")).alias("z")
    )


def sigma_clipped_daily_mean(
    readings: DataFrame,
    k: float = 3.0,
    cut: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per (UTC date, city): mean after repeatedly dropping values beyond ``k`` standard deviations.

    Each round computes the mean and population deviation of the kept
    values, drops every value with ``|v - m| > k s`` and stops for a group
    when nothing is dropped.  Rounds run on a histogram of (group, value,
    count), whose size is bounded by the distinct temperatures per day and
    city however many readings there are.  What is kept always lies between
    two values, so a group's state is one row, and a round is one join with
    these rows and one aggregation.  Finished groups leave the loop.
    Every round drops at least one value of each group still in the loop, so
    it ends, and no group is left out.
    ``cut`` cuts the lineage of the histogram and of each round's states (for
    example ``DataFrame.checkpoint``).
    """
    key = ["date", "city"]
    cut = cut or (lambda rows: rows)
    hist = cut(
        _valid_temperatures(readings)
        .groupBy(timefn.event_date("timestamp").alias("date"), F.col("city"), F.col("temperature").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    too_far = lambda v: F.abs(v - F.col("m")) > k * F.col("s")
    # No number exceeds NaN, so the first round keeps everything.
    active = hist.groupBy(*key).agg(
        F.sum("n").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.min("v").alias("m"), F.lit(math.nan).alias("s"),
    )
    finished: list[DataFrame] = []
    for rnd in count(1):
        n, off = F.col("n"), F.col("v") - F.col("m")  # squares around a value nearby keep their precision
        sums = (
            hist.join(active, key)
            .where(F.col("v").between(F.col("low"), F.col("high")) & ~too_far(F.col("v")))
            .groupBy(*key)
            .agg(
                F.first("total").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("cnt"),
                (F.sum(n * F.col("v")) / F.sum("n")).alias("m"),
                (F.sum(n * off * off) / F.sum("n") - (F.sum(n * off) / F.sum("n")) ** 2).alias("square"),
            )
        )
        states = cut(
            sums.withColumn("s", F.sqrt(F.greatest("square", F.lit(0.0))))
            .withColumn("open", (F.col("low") < F.col("high")) & (too_far(F.col("low")) | too_far(F.col("high"))))
            .withColumn("rounds", F.lit(rnd))
        )
        finished.append(states.where(~F.col("open")))
        active = states.where("open").select(*key, "total", "low", "high", "m", "s")
        if active.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished).select(
        *key,
        F.col("m").alias("clipped_mean"),
        F.col("cnt").alias("kept"),
        (F.col("total") - F.col("cnt")).alias("dropped"),
        "rounds",
    )


def station_outage_gaps(readings: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which a position sent nothing.

    Gaps longer than an hour can only lie between two non-empty UTC hours,
    so each position's readings are first summarised to (hour, first, last)
    by a partial aggregation; the ordered window then runs over those
    summaries, at most one row per position-hour, never over raw readings.
    """
    if min_gap_seconds < 3600:
        raise ValueError("hour summaries find gaps of at least one hour")
    pos = ["longitude", "latitude"]
    hours = (
        readings.where(F.col("timestamp").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy(*pos, timefn.utc_hour("timestamp").alias("hour"))
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )
    w = Window.partitionBy(*pos).orderBy("hour")
    gaps = hours.select(
        *pos,
        F.lag("last_ts").over(w).alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
    ).withColumn("gap_seconds", F.unix_seconds("gap_end") - F.unix_seconds("gap_start"))
    return gaps.where(F.col("gap_seconds") > min_gap_seconds).select(*pos, "gap_start", "gap_end", "gap_seconds")
