"""Faults: unbroken runs of anomalous readings, and how early alerts warned of them.

A reading's place among all readings of its series, less its place among the flagged
ones, is the same for all readings of one unbroken run. Both places are running counts
over time buckets with the totals of earlier buckets added, so a run that
crosses buckets is still one, and no task holds a whole device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.functions.columns import ts_micros
from signalwatch.operators.positions import BUCKET, ranked_readings
from signalwatch.operators.ranking import bucketed_running_sums
from signalwatch.spec import DEFAULT_THRESHOLD, SeriesSpec


def flagged_runs(df: DataFrame, flags: dict[str, object], spec: SeriesSpec | None = None) -> DataFrame:
    """Distinct readings with a run number for each named flag (NULL where it isn't set).

    Flagged readings that follow each other directly in their series share a number."""
    spec = spec or SeriesSpec()
    counted = {"_row": F.lit(1)} | {f"_is_{name}": F.coalesce(flag, F.lit(False)).cast("int") for name, flag in flags.items()}
    ranked = ranked_readings(df, spec).withColumns(counted)
    sums = {"_place": "_row"} | {f"_place_{name}": f"_is_{name}" for name in flags}
    placed = bucketed_running_sums(ranked, list(spec.keys), BUCKET, list(spec.order), sums)
    runs = {name: F.when(F.col(f"_is_{name}") == 1, F.col("_place") - F.col(f"_place_{name}")) for name in flags}
    return placed.withColumns(runs).select(*df.columns, *flags)


def fault_detection(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, label: str = "is_anomaly",
                    score: str = "probability", spec: SeriesSpec | None = None) -> DataFrame:
    """One row per fault, a maximal run of readings labelled 1: its readings and alerts, and
    ``warning_s``, the seconds by which the warning came before its start (negative: after).

    Unlabelled readings are left out. A fault whose first reading alerts was warned of when
    the unbroken run of alerts that reading belongs to began, whatever its labels."""
    spec = spec or SeriesSpec()
    keys, ts = list(spec.keys), spec.ts
    labelled = scored.where(F.col(label).isNotNull())
    rows = flagged_runs(labelled, {"fault": F.col(label) == 1, "alert": F.col(score) >= F.lit(float(threshold))}, spec)
    alerts = rows.where(F.col("alert").isNotNull())
    began = alerts.groupBy(*keys, F.col("alert").alias("_run")).agg(F.min(ts).alias("_began"))
    faults = rows.where(F.col("fault").isNotNull()).groupBy(*keys, "fault").agg(
        F.min(F.struct(*spec.order, "alert")).alias("_first"),
        F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("alert").alias("n_alerts"),
        F.min(F.when(F.col("alert").isNotNull(), F.col(ts))).alias("_alerted"),
    )
    faults = faults.withColumn("_run", F.col("_first.alert")).join(began, [*keys, "_run"], "left")
    start = F.col(f"_first.{ts}")
    warned = F.coalesce("_began", "_alerted")
    return faults.select(
        F.col(f"_first.{spec.reading_id}").alias("start_reading_id"),
        *keys,
        start.alias("start_ts"),
        "end_ts",
        "n_readings",
        "n_alerts",
        (F.col("n_alerts") > 0).alias("caught"),
        ((ts_micros(start) - ts_micros(warned)) / F.lit(1e6)).alias("warning_s"),
    )
