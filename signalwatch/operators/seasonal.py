"""Readings that are unusual for their device at that time of day, found without labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.functions.columns import nan_to_null, round_to
from signalwatch.operators.metrics import exact_percentiles
from signalwatch.sources.tables import checkpoint_root
from signalwatch.spec import SeriesSpec

HOUR, CHANNEL, VALUE = "_hour", "_channel", "_value"


def hourly_norms(history: DataFrame, min_values: int = 10, spec: SeriesSpec | None = None) -> DataFrame:
    """Per series, hour of day and channel with at least ``min_values`` values: their median
    and ``spread``, the median distance from it. ``history`` holds each reading once.

    Medians are exact, and no task holds the values of a group (see ``exact_percentiles``)."""
    spec = spec or SeriesSpec()
    checkpoint_root(history.sparkSession)
    by = [*spec.keys, HOUR, CHANNEL]
    listed = F.array(*[F.struct(F.lit(c).alias(CHANNEL), nan_to_null(F.col(c).cast("double")).alias(VALUE)) for c in spec.channel_columns])
    values = history.select(*spec.keys, F.hour(spec.ts).alias(HOUR), F.inline(listed)).where(F.col(VALUE).isNotNull())
    enough = values.groupBy(*by).agg(F.count(F.lit(1)).alias("_count")).where(F.col("_count") >= min_values)
    # One row for each device, hour and channel, needed several times below.
    medians = exact_percentiles(values, by, VALUE, [0.5]).join(enough, by).select(*by, F.col("_q")[0].alias("median")).checkpoint()
    distances = values.join(medians, by).withColumn(VALUE, F.abs(F.col(VALUE) - F.col("median")))
    return medians.join(exact_percentiles(distances, by, VALUE, [0.5]), by).select(*by, "median", F.col("_q")[0].alias("spread"))


def seasonal_outliers(later: DataFrame, norms: DataFrame, limit: float = 9.0, spec: SeriesSpec | None = None) -> DataFrame:
    """Distinct readings of ``later`` that lie ``limit`` spreads or more from the norm of their
    device and hour in some channel, with every channel's deviation.

    A deviation is NULL without a value, without a norm, or where the spread is 0."""
    spec = spec or SeriesSpec()
    by = [*spec.keys, HOUR]
    norm = lambda c, name: F.max(F.when(F.col(CHANNEL) == c, F.col(name)))
    wide = norms.groupBy(*by).agg(*[norm(c, name).alias(f"_{name}_{p}") for c, p in spec.channels for name in ("median", "spread")])
    rows = later.withColumn(HOUR, F.hour(spec.ts)).join(wide, by)
    names = [f"{p}_deviation" for _, p in spec.channels]
    apart = {f"{p}_deviation": round_to(F.try_divide(nan_to_null(F.col(c).cast("double")) - F.col(f"_median_{p}"), F.col(f"_spread_{p}")))
             for c, p in spec.channels}
    far = F.greatest(*[F.coalesce(F.abs(name), F.lit(0.0)) for name in names]) >= F.lit(float(limit))
    found = rows.withColumns(apart).where(far)
    # Few readings are left, so repeated deliveries are dropped last.
    return found.dropDuplicates([spec.reading_id]).select(spec.reading_id, *spec.keys, spec.ts, *names)
