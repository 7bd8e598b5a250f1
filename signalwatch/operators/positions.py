"""Distinct readings and their 0-based positions, without hot-key tasks.

A window ``partitionBy(device)`` would put a whole device in one task; one
device may hold a large share of the table.  Instead, each device with more
than ``spec.bucket_rows`` rows is cut into time buckets of at most about half that
many rows, and work is partitioned by ``(device, bucket)``.  Buckets end at quantiles
of the readings' times, so a burst of readings gets as many buckets as it needs.
Positions come from a small per-bucket count table whose prefix sums give each
bucket's offset.

The heavy-device table that is broadcast has at most
``total rows / bucket_rows`` rows, so its size is bounded by construction.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.functions.columns import place_in, ts_micros
from signalwatch.spec import SeriesSpec

#: Time is cut at so many quantiles at most; between two of them, buckets have equal widths.
QUANTILES = 1024
SHARES = np.arange(QUANTILES + 1) / QUANTILES
BUCKET = "_bucket"
RANK = "_r"
BUCKET_COUNT = "_cnt"


def _heavy_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Series with more than ``bucket_rows`` rows: the times that cut them (``_cuts``), and
    into how many buckets each part between two cuts is divided (``_parts``)."""
    half = F.lit(max(spec.window, spec.bucket_rows // 2))
    large = df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(spec.bucket_rows))
    times = df.select(*spec.keys, ts_micros(spec.ts).alias("_us")).join(F.broadcast(large), list(spec.keys))
    cuts = times.groupBy(*spec.keys, "_n").agg(F.percentile_approx("_us", F.lit(SHARES), 10 * QUANTILES).alias("_all"))
    # A series of few buckets needs only every so many of the cuts.
    every = F.greatest(F.lit(1), F.floor(F.lit(QUANTILES) * half / F.col("_n")))
    kept = F.filter("_all", lambda _, i: (i % every == 0) | (i == F.lit(QUANTILES)))
    return cuts.select(*spec.keys, kept.alias("_cuts"), F.ceil(F.col("_n") / (F.lit(QUANTILES) * half)).alias("_parts"))


def _part(us, low, high, parts):
    """Which of ``parts`` equal widths of the range from ``low`` to ``high`` a time lies in."""
    inside = F.floor((us - low) * parts / (high - low + F.lit(1)))
    return F.when(parts > 1, F.coalesce(F.greatest(F.lit(0), F.least(inside, parts - 1)), F.lit(0))).otherwise(F.lit(0))


def with_series_bucket(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``_bucket``: 0 for ordinary series, a time bucket for heavy ones.

    Buckets follow time, so they follow the series order (``ts`` leads it).
    Readings of one instant share a bucket.
    """
    heavy = _heavy_series(df, spec)
    joined = df.join(F.broadcast(heavy), list(spec.keys), "left")
    us = ts_micros(spec.ts)
    joined = joined.withColumn("_place", F.when(F.col("_cuts").isNotNull(), place_in("_cuts", us)).otherwise(F.lit(0)))
    place, parts = F.col("_place"), F.coalesce("_parts", F.lit(1))
    part = _part(us, F.get("_cuts", place - F.lit(1)), F.get("_cuts", place), parts)
    return joined.withColumn(BUCKET, (place * parts + part).cast("long")).drop("_cuts", "_parts", "_place")


def bucket_window(spec: SeriesSpec) -> Window:
    return Window.partitionBy(*spec.keys, BUCKET).orderBy(*spec.order)


def ranked_readings(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Distinct readings with ``_bucket``, their 1-based rank ``_r`` in the
    bucket and the bucket's size ``_cnt``.

    Repeated deliveries are exact copies, so they sit next to each other in
    series order and are dropped by comparing with the previous row; this
    reuses the window's partitioning instead of a separate shuffle.
    """
    o = bucket_window(spec)
    rid = spec.reading_id
    b = with_series_bucket(df, spec)
    b = b.withColumn("_prev_id", F.lag(rid).over(o))
    b = b.where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(rid))).drop("_prev_id")
    b = b.withColumn(RANK, F.row_number().over(o))
    b = b.withColumn(
        BUCKET_COUNT, F.count(F.lit(1)).over(Window.partitionBy(*spec.keys, BUCKET))
    )
    return b


def bucket_offsets(ranked: DataFrame, spec: SeriesSpec, known: str | None = None) -> DataFrame:
    """Per ``(series, bucket)``: the number of readings in earlier buckets.

    Where only the latest part of a series is at hand, the column ``known`` holds the
    position of its first readings (NULL for the rest), and counting starts there."""
    first = F.min(known) if known else F.lit(None)
    counts = ranked.groupBy(*spec.keys, BUCKET).agg(F.max(BUCKET_COUNT).alias("_c"), first.cast("long").alias("_first"))
    before = (
        Window.partitionBy(*spec.keys)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.select(
        *spec.keys,
        BUCKET,
        (
            F.coalesce(F.sum("_c").over(before), F.lit(0))
            + F.coalesce(F.min("_first").over(Window.partitionBy(*spec.keys)), F.lit(0))
        ).cast("long").alias("_offset"),
    )


def series_positions(df: DataFrame, spec: SeriesSpec, name: str = "pos") -> DataFrame:
    """Distinct readings with their 0-based position ``name`` in their series."""
    ranked = ranked_readings(df, spec)
    offsets = bucket_offsets(ranked, spec)
    out = ranked.join(offsets, [*spec.keys, BUCKET], "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col(RANK) - F.lit(1)).cast("long"))
    return out.drop("_offset", RANK, BUCKET_COUNT, BUCKET)


def global_positions(
    df: DataFrame,
    spec: SeriesSpec,
    name: str = "global_pos",
    bucket_rows: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Distinct readings with their 0-based rank in the table-wide order
    ``(ts, keys, rest of the series order)``.

    The table is cut at quantiles of time into buckets of at most about
    ``bucket_rows / 2`` rows; ranks within buckets plus prefix sums of the
    bucket sizes give the rank.
    With ``total`` set, that column carries the table's distinct reading count,
    taken from the small bucket-size table.
    """
    bucket_rows = bucket_rows or spec.bucket_rows
    half = max(2, bucket_rows // 2)
    us = ts_micros(spec.ts)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(us, F.lit(SHARES), 10 * QUANTILES).alias("cuts")).first()
    n, cuts = stats["n"], stats["cuts"]
    rid = spec.reading_id
    if not n:
        empty = df.withColumn(name, F.lit(None).cast("long"))
        if total:
            empty = empty.withColumn(total, F.lit(0).cast("long"))
        return empty.limit(0)
    every, parts = max(1, QUANTILES * half // n), -(-n // (QUANTILES * half))
    cuts = [*sorted(set(cuts[::every])), float("inf")]
    b = df.withColumn("_us", us.cast("double"))
    b = Bucketizer(splits=[float("-inf"), *cuts], inputCol="_us", outputCol="_gb").transform(b)
    place = F.col("_gb").cast("int")
    if parts > 1:
        ends = F.lit(np.array(cuts))
        place = place * F.lit(parts) + _part(F.col("_us"), F.get(ends, place - F.lit(1)), F.get(ends, place), F.lit(parts))
    b = b.withColumn("_gb", place.cast("long")).drop("_us")
    o = Window.partitionBy("_gb").orderBy(*spec.global_order)
    b = b.withColumn("_prev_id", F.lag(rid).over(o))
    b = b.where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(rid))).drop("_prev_id")
    b = b.withColumn("_gr", F.row_number().over(o))
    counts = b.groupBy("_gb").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_gb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_gb",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("long").alias("_goff"),
        F.sum("_c").over(Window.partitionBy()).cast("long").alias("_gtotal"),
    )
    out = b.join(offsets, ["_gb"], "inner")
    out = out.withColumn(name, (F.col("_goff") + F.col("_gr") - F.lit(1)).cast("long"))
    if total:
        out = out.withColumnRenamed("_gtotal", total)
    return out.drop("_gb", "_gr", "_goff", "_gtotal")
