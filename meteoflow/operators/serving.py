"""Serving-table rules: column layout, key checks, load previews and merges.

The serving table has the primary key (date, city), both non-null, and a
``varchar(50)`` city.  These operators find what the table would refuse
before anything is written, so a load never fails halfway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.schemas import CITY_MAX_CHARS, SERVED_KEY, SERVED_STATS, STAT_COLUMNS

KEY_REASONS = ("null_date", "null_city", "long_city", "duplicate_key")


def conform_served_schema(stats: DataFrame) -> DataFrame:
    """Daily statistics in the serving table's column order and types."""
    return stats.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVED_STATS.fields])


def _key_counts(stats: DataFrame) -> DataFrame:
    # groupBy treats null keys as equal, which is the null-safe comparison we want.
    return stats.groupBy(*SERVED_KEY).agg(F.count(F.lit(1)).alias("rows"))


def _key_reasons(counted: DataFrame) -> Column:
    return F.array_compact(
        F.array(
            F.when(F.col("date").isNull(), F.lit("null_date")),
            F.when(F.col("city").isNull(), F.lit("null_city")),
            F.when(F.char_length("city") > CITY_MAX_CHARS, F.lit("long_city")),
            F.when(F.col("rows") > 1, F.lit("duplicate_key")),
        )
    )


def check_served_key(stats: DataFrame) -> DataFrame:
    """One row per (date, city, reason) the serving table would refuse, with its row count.

    Every reason depends only on the key and how often it occurs, so one
    aggregation by key finds them all.
    """
    counted = _key_counts(stats)
    return counted.select("date", "city", F.explode(_key_reasons(counted)).alias("reason"), "rows")


def usable_rows(stats: DataFrame) -> DataFrame:
    """Rows the serving table accepts: non-null key, city within width, key unique."""
    valid_keys = _key_counts(stats).where(
        F.col("date").isNotNull()
        & F.col("city").isNotNull()
        & (F.char_length("city") <= CITY_MAX_CHARS)
        & (F.col("rows") == 1)
    )
    return stats.join(valid_keys.select(*SERVED_KEY), list(SERVED_KEY), "left_semi")


def refused_rows(stats: DataFrame) -> DataFrame:
    """Rows the serving table refuses, each with its reasons."""
    counted = _key_counts(stats)
    reasons = counted.select(*SERVED_KEY, _key_reasons(counted).alias("reasons")).where(F.size("reasons") > 0)
    return stats.alias("s").join(
        reasons.alias("r"),
        F.col("s.date").eqNullSafe(F.col("r.date")) & F.col("s.city").eqNullSafe(F.col("r.city")),
        "inner",
    ).select("s.*", "r.reasons")


def snapshot_vs_served_diff(snapshot: DataFrame, served: DataFrame) -> DataFrame:
    """Preview a load: status of each key as added, removed, same, changed or conflict.

    Statistics compare null-safely; Spark's equality already treats NaN as
    equal to NaN.  Humidity extremes compare as double.
    """
    snap = conform_served_schema(snapshot.where(F.col("date").isNotNull() & F.col("city").isNotNull()))
    snap_by_key = snap.groupBy(*SERVED_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(*STAT_COLUMNS)).alias("s")
    )
    srv = conform_served_schema(served).select(*SERVED_KEY, F.struct(*STAT_COLUMNS).alias("v"))
    joined = snap_by_key.join(srv, list(SERVED_KEY), "full_outer")
    same = F.lit(True)
    for c in STAT_COLUMNS:
        same = same & F.col("s")[c].eqNullSafe(F.col("v")[c])
    status = (
        F.when(F.col("n") > 1, F.lit("conflict"))
        .when(F.col("v").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(*SERVED_KEY, status.alias("status"))


def upsert(served: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The serving rows after merging usable snapshot rows by key.

    Usable rows replace the served row with their key or are inserted;
    served rows without a usable snapshot row stay unchanged.
    """
    incoming = conform_served_schema(usable_rows(snapshot))
    kept = conform_served_schema(served).join(incoming.select(*SERVED_KEY), list(SERVED_KEY), "left_anti")
    return kept.unionByName(incoming)
