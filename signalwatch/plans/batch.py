"""Batch jobs over a folder of readings tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs under their
declared schemas, runs the operators and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalwatch.operators import features as feat
from signalwatch.operators import inject, metrics, quality, validation
from signalwatch.operators.positions import global_positions, series_positions
from signalwatch.operators.resample import resample
from signalwatch.sources import models as model_store
from signalwatch.sources.tables import read_table
from signalwatch.spec import REAL_FEATURES, SeriesSpec

SPEC = SeriesSpec()
KEY_COLUMNS = ["reading_id", "device_id"]


def _features(spark, base_dir, table="readings", spec=SPEC) -> DataFrame:
    return feat.rolling_features(read_table(spark, base_dir, table), spec)


def rolling_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve rolling features of every distinct reading of ``readings``."""
    out = _features(spark, base_dir).select(*feat.ROLLING_KEY_COLUMNS, *REAL_FEATURES)
    return out


def _per_feature(spark, base_dir, suffix):
    cols = [f"vib_{suffix}", f"temp_{suffix}"]
    return _features(spark, base_dir).select(*KEY_COLUMNS, *cols)


def roll_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing ten-row mean of both channels per reading."""
    return _per_feature(spark, base_dir, "roll_mean")


def roll_std_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing ten-row sample standard deviation of both channels per reading."""
    return _per_feature(spark, base_dir, "roll_std")


def diff_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading minus its trailing ten-row mean, per channel."""
    return _per_feature(spark, base_dir, "diff_mean")


def roll_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing ten-row max minus min of both channels per reading."""
    return _per_feature(spark, base_dir, "roll_range")


def rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First difference of both channels between consecutive readings."""
    return _per_feature(spark, base_dir, "rate")


def latest_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve features of each device's newest held-out reading."""
    latest = feat.latest_features(read_table(spark, base_dir, "holdout_readings"), SPEC)
    return latest.select("device_id", "reading_id", "ts", *REAL_FEATURES)


def row_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-device and table-wide 0-based positions of every distinct reading."""
    readings = read_table(spark, base_dir, "readings").select("reading_id", "device_id", "seq", "ts")
    pos = series_positions(readings, SPEC, "pos")
    both = global_positions(pos, SPEC, "global_pos")
    return both.select("reading_id", "device_id", "ts", "pos", "global_pos")


def project_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels as doubles with NaN as NULL and the label as an integer, every row kept."""
    r = read_table(spark, base_dir, "readings")
    out = feat.clean_channels(r, SPEC).withColumn("is_anomaly", F.col("is_anomaly").cast("int"))
    return out.select("reading_id", "device_id", "seq", "ts", "sensor_vibration", "sensor_temperature", "is_anomaly")


def resample_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device on the one-minute grid that a ten-row window assumes, short gaps filled."""
    out = resample(read_table(spark, base_dir, "readings"), spec=SPEC)
    return out.select("device_id", "minute", "n_readings", "sensor_vibration", "sensor_temperature", "is_anomaly")


def _distinct(spark, base_dir, table):
    return read_table(spark, base_dir, table).dropDuplicates(["reading_id"])


def label_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: labelled, unlabelled and anomalous readings and the anomaly rate."""
    out = metrics.label_summary(_distinct(spark, base_dir, "readings"), ["device_id"])
    return out.select("device_id", "n_labelled", "n_unlabelled", "n_anomalies", "anomaly_rate")


def class_weight_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training weight of anomaly rows over the whole readings table."""
    out = metrics.class_weight(_distinct(spark, base_dir, "readings"))
    return out.select("n", "n_positive", "positive_weight", "negative_weight")


def weighted_training_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled reading with its class weight."""
    out = metrics.weighted_rows(_distinct(spark, base_dir, "readings"))
    return out.select("reading_id", "device_id", "is_anomaly", "weight")


def latency_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per replay run: exact latency mean, median, P95, P99 and rows a second."""
    log = read_table(spark, base_dir, "latency_log")
    out = metrics.latency_summary(log, ["run_id"], shared=["device_id"])
    return out.select("run_id", "device_id", "n", "mean_ms", "median_ms", "p95_ms", "p99_ms", "rows_per_s")


def approx_latency_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and fleet-wide: exact count and mean, sketched percentiles."""
    log = read_table(spark, base_dir, "latency_log")
    return metrics.approx_latency_summary(log, "run_id")


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-wide time-ordered 80/20 split of the distinct readings."""
    r = read_table(spark, base_dir, "readings").select("reading_id", "device_id", "seq", "ts")
    return validation.holdout_split(r, SPEC).select("reading_id", "pos", "is_validation")


def time_series_folds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block 0..5 of every distinct reading for five expanding folds."""
    r = read_table(spark, base_dir, "readings").select("reading_id", "device_id", "seq", "ts")
    return validation.time_series_folds(r, SPEC).select("reading_id", "pos", "block")


def blocked_features(spark, base_dir, spec=SPEC) -> DataFrame:
    """Rolling features of ``readings`` with the fold block of each reading."""
    return validation.with_fold_blocks(_features(spark, base_dir, spec=spec), read_table(spark, base_dir, "readings"), spec)


def standardize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold-wise z-scores of the twelve features with training statistics only."""
    blocked = blocked_features(spark, base_dir).select("reading_id", "block", *REAL_FEATURES)
    out = validation.standardize(blocked, REAL_FEATURES)
    return out.select(F.col("fold").cast("int"), "reading_id", "role", *REAL_FEATURES)


def fold_label_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold: sizes, positives and the training part's positive weight."""
    r = read_table(spark, base_dir, "readings").select("reading_id", "device_id", "seq", "ts", "is_anomaly")
    out = validation.fold_label_summary(validation.time_series_folds(r, SPEC))
    return out.select("fold", "n_train", "n_train_positive", "n_validate", "n_validate_positive", "positive_weight")


def _baseline(spark, base_dir):
    return read_table(spark, base_dir, "baseline_readings")


INJECTED_COLUMNS = ["reading_id", "device_id", "pos", "sensor_vibration", "sensor_temperature", "is_anomaly"]


def inject_ramps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Healthy readings with the planned ramps added and their tails labelled."""
    out = inject.inject_ramps(_baseline(spark, base_dir), read_table(spark, base_dir, "ramp_plan"), SPEC)
    return out.select(*INJECTED_COLUMNS)


def inject_spikes_job(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Healthy readings with the planned spikes added and labelled."""
    out = inject.inject_spikes(_baseline(spark, base_dir), read_table(spark, base_dir, "spike_plan"), seed, SPEC)
    return out.select(*INJECTED_COLUMNS, "n_spikes")


def inject_to_rate_job(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Healthy readings turned into labelled data at about 1% anomalies per device."""
    out = inject.inject_to_rate(_baseline(spark, base_dir), seed, SPEC)
    return out.select(*INJECTED_COLUMNS)


def assign_timestamps_job(spark: SparkSession, base_dir: str, start: str = "2026-06-01 00:00:00") -> DataFrame:
    """Every device's readings restamped on a one-minute grid from ``start``."""
    out = inject.assign_timestamps(_baseline(spark, base_dir), start, 1, SPEC)
    return out.select("reading_id", "device_id", "pos", "stamped_ts")


def add_noise_features_job(spark: SparkSession, base_dir: str, seed: int = 2) -> DataFrame:
    """Two seeded decoy columns for every distinct held-out reading."""
    r = _distinct(spark, base_dir, "holdout_readings").select("reading_id")
    return feat.add_noise_features(r, seed).select("reading_id", "noise_gauss", "noise_uniform")


def readings_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-device data-quality counts of the delivered readings."""
    return quality.readings_quality_report(read_table(spark, base_dir, "readings"), SPEC)


def load_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored manifests with defaults applied and feature names resolved."""
    out = model_store.resolve_manifests(read_table(spark, base_dir, "model_manifests"))
    return out.select("manifest_id", "model_name", "window", "threshold", "feature_index", "valid")


def project_features_job(spark: SparkSession, base_dir: str, manifest_id: int | None = None) -> DataFrame:
    """Held-out features narrowed to one stored manifest's selection and window."""
    manifests = model_store.resolve_manifests(read_table(spark, base_dir, "model_manifests"))
    m = model_store.pick_manifest(manifests, manifest_id)
    spec = SPEC.with_window(m["window"])
    feats = _features(spark, base_dir, "holdout_readings", spec)
    return feat.project_features(feats, list(m["selected_features"]), spec)

