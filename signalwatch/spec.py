"""Table description and the fixed feature vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The twelve real features, in the fixed order models index them by.
REAL_FEATURES = [
    "sensor_vibration",
    "vib_roll_mean",
    "vib_roll_std",
    "vib_diff_mean",
    "vib_roll_range",
    "vib_rate",
    "sensor_temperature",
    "temp_roll_mean",
    "temp_roll_std",
    "temp_diff_mean",
    "temp_roll_range",
    "temp_rate",
]

# Seeded decoys added at training time only; feature selection should drop them.
NOISE_FEATURES = ["noise_gauss", "noise_uniform"]

# All fourteen candidates, in ordinal order.
CANDIDATE_FEATURES = REAL_FEATURES + NOISE_FEATURES

# Per-channel feature suffixes, in feature order after the raw value.
FEATURE_SUFFIXES = ["roll_mean", "roll_std", "diff_mean", "roll_range", "rate"]

DEFAULT_WINDOW = 10
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SeriesSpec:
    """Names the columns of a readings table.

    ``keys`` identify a series, ``order`` sorts readings within it (the last
    order column must make the order total), ``channels`` maps each channel
    column to its feature prefix, and ``window`` is the frame length in rows.

    ``bucket_rows`` bounds the rows that one window task handles: a series
    with more rows is cut into time buckets of about half that size, so one
    very large device never lands in a single task.
    """

    keys: tuple[str, ...] = ("device_id",)
    order: tuple[str, ...] = ("ts", "seq", "reading_id")
    channels: tuple[tuple[str, str], ...] = (
        ("sensor_vibration", "vib"),
        ("sensor_temperature", "temp"),
    )
    label: str = "is_anomaly"
    reading_id: str = "reading_id"
    ts: str = "ts"
    window: int = DEFAULT_WINDOW
    bucket_rows: int = 2_000_000

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("window must be at least 2 rows")
        if self.bucket_rows < 2 * self.window:
            raise ValueError("bucket_rows must be at least twice the window")

    def with_window(self, window: int) -> "SeriesSpec":
        return SeriesSpec(
            keys=self.keys,
            order=self.order,
            channels=self.channels,
            label=self.label,
            reading_id=self.reading_id,
            ts=self.ts,
            window=int(window),
            bucket_rows=max(self.bucket_rows, 2 * int(window)),
        )

    def with_bucket_rows(self, bucket_rows: int) -> "SeriesSpec":
        return SeriesSpec(
            keys=self.keys,
            order=self.order,
            channels=self.channels,
            label=self.label,
            reading_id=self.reading_id,
            ts=self.ts,
            window=self.window,
            bucket_rows=int(bucket_rows),
        )

    @property
    def channel_columns(self) -> list[str]:
        return [c for c, _ in self.channels]

    @property
    def feature_columns(self) -> list[str]:
        out = []
        for ch, prefix in self.channels:
            out.append(ch)
            out.extend(f"{prefix}_{s}" for s in FEATURE_SUFFIXES)
        return out

    @property
    def global_order(self) -> list[str]:
        """Table-wide order: time first, then series key, then series order."""
        rest = [c for c in self.order if c != self.ts]
        return [self.ts, *self.keys, *rest]


DEFAULT_SPEC = SeriesSpec()

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sensor_vibration", T.DoubleType()),
        T.StructField("sensor_temperature", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

BASELINE_SCHEMA = T.StructType(READINGS_SCHEMA.fields[:6])

RAMP_PLAN_SCHEMA = T.StructType(
    [
        T.StructField("ramp_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("center", T.LongType()),
        T.StructField("length", T.IntegerType()),
    ]
)

SPIKE_PLAN_SCHEMA = T.StructType(
    [
        T.StructField("spike_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("pos", T.LongType()),
    ]
)

DEVICES_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("serial", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("sample_period_ms", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

MANIFESTS_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("selected_features", T.ArrayType(T.StringType())),
        T.StructField("window", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

LATENCY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "holdout_readings": READINGS_SCHEMA,
    "baseline_readings": BASELINE_SCHEMA,
    "ramp_plan": RAMP_PLAN_SCHEMA,
    "spike_plan": SPIKE_PLAN_SCHEMA,
    "devices": DEVICES_SCHEMA,
    "model_manifests": MANIFESTS_SCHEMA,
    "latency_log": LATENCY_SCHEMA,
}
