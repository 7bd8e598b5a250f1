"""Per-device data-quality report over delivered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.functions.columns import ts_micros
from signalwatch.operators.positions import BUCKET, ranked_readings
from signalwatch.spec import SeriesSpec


def _missing(c):
    return F.col(c).isNull() | F.isnan(F.col(c))


def readings_quality_report(df: DataFrame, spec: SeriesSpec | None = None,
                            arrival: str = "ingest_ts") -> DataFrame:
    """One row per device: rows, distinct readings, repeated deliveries,
    missing channel values and labels, out-of-order arrivals, time range and
    the worst arrival delay in seconds.

    A reading is out of order when some later reading of its device (series
    order) arrived earlier (``ingest_ts``, then ``reading_id``).  That needs
    the earliest arrival among all later readings: a running minimum inside
    each ``(device, bucket)`` plus the minimum over later buckets from a
    small per-bucket table, so a large device is never one task.
    """
    spec = spec or SeriesSpec()
    keys = list(spec.keys)
    rid = spec.reading_id
    v, t = spec.channel_columns
    delivered = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))

    ranked = ranked_readings(df, spec)
    arr = F.struct(F.col(arrival), F.col(rid))
    # Readings later in the series, as a running frame over the reversed
    # order (Spark updates a growing frame incrementally; a shrinking
    # "to unbounded following" frame would be recomputed for every row).
    later_in_bucket = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*[F.col(c).desc() for c in spec.order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = ranked.withColumn("_arr", arr).withColumn("_later_min", F.min("_arr").over(later_in_bucket))
    bucket_min = ranked.groupBy(*keys, BUCKET).agg(F.min("_arr").alias("_bmin"))
    after = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    bucket_min = bucket_min.select(*keys, BUCKET, F.min("_bmin").over(after).alias("_after_min"))
    ranked = ranked.join(bucket_min, [*keys, BUCKET], "inner")
    later_min = F.least(F.col("_later_min"), F.col("_after_min"))
    late = F.coalesce(later_min < F.col("_arr"), F.lit(False))
    delay = (ts_micros(arrival) - ts_micros(spec.ts)).cast("double") / F.lit(1_000_000.0)

    per_device = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(_missing(v)).alias("n_vib_missing"),
        F.count_if(_missing(t)).alias("n_temp_missing"),
        F.count_if(F.col(spec.label).isNull()).alias("n_label_missing"),
        F.count_if(late).alias("n_out_of_order"),
        F.min(spec.ts).alias("first_ts"),
        F.max(spec.ts).alias("last_ts"),
        F.max(delay).alias("max_delay_s"),
    )
    out = delivered.join(per_device, keys, "inner")
    return out.select(
        *keys,
        "n_rows",
        "n_readings",
        (F.col("n_rows") - F.col("n_readings")).alias("n_repeated"),
        "n_vib_missing",
        "n_temp_missing",
        "n_label_missing",
        "n_out_of_order",
        "first_ts",
        "last_ts",
        "max_delay_s",
    )
