"""Readings from whose time a lasting fault is about to start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.functions.columns import ts_micros
from signalwatch.operators.faults import flagged_runs
from signalwatch.spec import SeriesSpec


def lasting_faults(df: DataFrame, min_readings: int = 10, spec: SeriesSpec | None = None) -> DataFrame:
    """``start_us`` of each unbroken run of at least ``min_readings`` labelled readings that are all 1."""
    spec = spec or SeriesSpec()
    labelled = df.select(spec.reading_id, *spec.keys, *[c for c in spec.order if c != spec.reading_id], spec.label).where(F.col(spec.label).isNotNull())
    runs = flagged_runs(labelled, {"fault": F.col(spec.label) == 1}, spec).where(F.col("fault").isNotNull())
    found = runs.groupBy(*spec.keys, "fault").agg(F.count(F.lit(1)).alias("_n"), F.min(ts_micros(spec.ts)).alias("start_us"))
    return found.where(F.col("_n") >= min_readings).select(*spec.keys, "start_us")


def with_fault_ahead(df: DataFrame, within_s: int = 3600, min_readings: int = 10, spec: SeriesSpec | None = None) -> DataFrame:
    """Add ``target``: 1 if a lasting fault of the series starts after the reading and at most
    ``within_s`` seconds later, else 0; NULL unless the reading is labelled 0.

    Time is cut into stretches of ``within_s``. A fault ahead starts in the reading's own stretch,
    where the last start decides, or in the next, where the first does. So one row per
    stretch is joined, however many faults it has."""
    spec = spec or SeriesSpec()
    keys, width = list(spec.keys), within_s * 1_000_000
    stretch = lambda us: F.floor(us / F.lit(width))
    per = lasting_faults(df, min_readings, spec).groupBy(*keys, stretch(F.col("start_us")).alias("_at")).agg(
        F.max("start_us").alias("_last"), F.min("start_us").alias("_first"))
    none = F.lit(None).cast("long")
    own = F.struct(F.col("_at").alias("_stretch"), F.col("_last").alias("_last_here"), none.alias("_first_next"))
    before = F.struct((F.col("_at") - F.lit(1)).alias("_stretch"), none.alias("_last_here"), F.col("_first").alias("_first_next"))
    starts = per.select(*keys, F.inline(F.array(own, before))).groupBy(*keys, "_stretch").agg(
        F.max("_last_here").alias("_last_here"), F.max("_first_next").alias("_first_next"))
    us = ts_micros(spec.ts)
    ahead = (F.col("_last_here") > us) | (F.col("_first_next") <= us + F.lit(width))
    joined = df.withColumn("_stretch", stretch(us)).join(starts, [*keys, "_stretch"], "left")
    target = F.when(F.col(spec.label) == 0, F.coalesce(ahead, F.lit(False)).cast("int"))
    return joined.withColumn("target", target).select(*df.columns, "target")
