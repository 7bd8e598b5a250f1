"""Alerts of a device that lie close together, as one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.functions.columns import ts_micros

INCIDENT_SCHEMA = "device_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_alerts bigint, peak_probability double"
DEFAULT_GAP_S = 1800


def _summed(rows: DataFrame, *by) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_alerts").cast("long").alias("n_alerts"),
        F.max("peak_probability").alias("peak_probability"),
    )


def alert_intervals(alerts: DataFrame, gap_s: int = DEFAULT_GAP_S, score: str = "probability") -> DataFrame:
    """Alerts counted per device and stretch of ``gap_s`` seconds.

    Alerts within one stretch always belong together, so a device has at most one
    row for each, however many alerts it raised; most of the counting is done
    before the shuffle."""
    one = alerts.select(
        "device_id",
        F.floor(ts_micros("ts") / F.lit(gap_s * 1_000_000)).alias("_stretch"),
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.lit(1).alias("n_alerts"),
        F.col(score).alias("peak_probability"),
    )
    return _summed(one, "device_id", "_stretch").drop("_stretch")


def merge_incidents(intervals: DataFrame, gap_s: int = DEFAULT_GAP_S) -> DataFrame:
    """Join intervals of a device that overlap or lie at most ``gap_s`` seconds apart.

    Incidents are intervals too: merging them with later alerts extends them, or joins
    two when an alert falls between them, whatever the order of arrival."""
    order = Window.partitionBy("device_id").orderBy("start_ts", "end_ts")
    reached = F.max(ts_micros("end_ts")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(ts_micros("start_ts") - reached > F.lit(gap_s * 1_000_000), F.lit(False))
    numbered = intervals.withColumn("_begins", begins.cast("int"))
    numbered = numbered.withColumn("_incident", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return _summed(numbered, "device_id", "_incident").drop("_incident")


def described(incidents: DataFrame, devices: DataFrame) -> DataFrame:
    """Incidents with the serial and site of their device (NULL for an unlisted one)."""
    return incidents.join(devices.select("device_id", "serial", "site_code"), "device_id", "left")
