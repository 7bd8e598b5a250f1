"""Readings on a regular one-minute grid, whatever the sampling rate of their device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.functions.columns import nan_to_null, ts_micros
from signalwatch.spec import SeriesSpec

MINUTE_US = 60_000_000


def _line(before, after, minute):
    """The value at ``minute`` on the straight line between two ``(minute, value)`` points."""
    share = (minute - before["at"]) / (after["at"] - before["at"])
    return before["value"] + (after["value"] - before["value"]) * share


def resample(df: DataFrame, gap_minutes: int = 10, spec: SeriesSpec | None = None) -> DataFrame:
    """One row per series and minute that has readings or a filled value.

    A channel is the mean of the minute's non-null values. Without any, it lies on the
    straight line between the nearest minutes around it that have some, if those are at most
    ``gap_minutes`` apart, and is NULL otherwise. ``n_readings`` counts distinct readings, and
    the label is their largest (NULL if none is labelled).

    Readings are averaged before anything is ordered, so a series has at most one row a
    minute however fast it was sampled, and each row only looks ``gap_minutes`` around itself.
    """
    spec = spec or SeriesSpec()
    keys, channels = list(spec.keys), spec.channel_columns
    rows = df.select(spec.reading_id, *keys, spec.ts, spec.label, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in channels])
    minutes = rows.dropDuplicates([spec.reading_id]).groupBy(*keys, F.floor(ts_micros(spec.ts) / F.lit(MINUTE_US)).alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(spec.label).alias("_label"), *[F.avg(c).alias(c) for c in channels])
    order = Window.partitionBy(*keys).orderBy("_at")
    upto, beyond = order.rangeBetween(-gap_minutes, 0), order.rangeBetween(1, gap_minutes)
    around = {"_next": F.min("_at").over(beyond)}
    for c in channels:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col("_at").alias("at"), F.col(c).alias("value")))
        around |= {f"_before_{c}": F.last(point, ignorenulls=True).over(upto), f"_after_{c}": F.first(point, ignorenulls=True).over(beyond)}
    # Each minute stands for itself and for those without readings that follow it.
    last = F.coalesce(F.col("_next") - F.lit(1), F.col("_at"))
    grid = minutes.withColumns(around).withColumn("_minute", F.explode(F.sequence("_at", last)))
    own = F.col("_minute") == F.col("_at")
    values = {}
    for c in channels:
        before, after = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        filled = F.when(after["at"] - before["at"] <= F.lit(gap_minutes), _line(before, after, F.col("_minute")))
        values[c] = F.when(own & F.col(c).isNotNull(), F.col(c)).otherwise(filled)
    start = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("_minute").cast("int"))
    out = grid.select(
        *keys,
        start.alias("minute"),
        F.when(own, F.col("_n")).otherwise(F.lit(0)).cast("long").alias("n_readings"),
        *[value.alias(c) for c, value in values.items()],
        F.when(own, F.col("_label")).alias(spec.label),
    )
    return out.where((F.col("n_readings") > 0) | F.coalesce(*channels).isNotNull())
