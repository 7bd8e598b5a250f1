"""Causal trailing-window features per series.

For each channel ``x`` with prefix ``p`` the frame is the row and the
``W - 1`` rows before it in its series (NULL values included, so the frame
counts rows, not values):

* ``p_roll_mean``  mean of the frame's non-null values (NULL if none)
* ``p_roll_std``   their sample standard deviation, 0.0 below two values
* ``p_diff_mean``  ``x - p_roll_mean`` (NULL when ``x`` is NULL)
* ``p_roll_range`` max minus min of the frame's non-null values
* ``p_rate``       ``x`` minus the previous row's ``x``; 0.0 on a first row
                   or when either is NULL

Plan: one shuffle on ``(series, bucket)`` (see :mod:`positions`) and one
Window node for all twelve features.  Rows near the start of a bucket lack
their predecessors, so the first and last ``W - 1`` rows of every bucket are
windowed again per series (a set of at most ``2 (W - 1)`` rows per bucket),
and that pass supplies the first ``W - 1`` rows of each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.functions.columns import hashed_normal, hashed_uniform, nan_to_null
from signalwatch.operators.positions import (
    BUCKET,
    BUCKET_COUNT,
    RANK,
    bucket_window,
    ranked_readings,
)
from signalwatch.spec import REAL_FEATURES, SeriesSpec

# Output columns of the rolling feature table, after the key and order columns.
ROLLING_KEY_COLUMNS = ["reading_id", "device_id", "ts", "seq"]


def clean_channels(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Channels as doubles with NaN turned into NULL."""
    return df.withColumns({ch: nan_to_null(F.col(ch).cast("double")) for ch in spec.channel_columns})


def feature_columns(spec: SeriesSpec, order_window: Window) -> dict:
    """The ten derived features (raw channels excluded) over ``order_window``."""
    frame = order_window.rowsBetween(-(spec.window - 1), 0)
    cols = {}
    for ch, p in spec.channels:
        x = F.col(ch)
        mean = F.avg(x).over(frame)
        cols[f"{p}_roll_mean"] = mean
        cols[f"{p}_roll_std"] = F.coalesce(F.stddev_samp(x).over(frame), F.lit(0.0))
        cols[f"{p}_diff_mean"] = x - mean
        cols[f"{p}_roll_range"] = F.max(x).over(frame) - F.min(x).over(frame)
        cols[f"{p}_rate"] = F.coalesce(x - F.lag(x).over(order_window), F.lit(0.0))
    return cols


def rolling_features(df: DataFrame, spec: SeriesSpec | None = None) -> DataFrame:
    """One row per distinct reading: the input's columns (channels cleaned)
    plus the ten window features, so the twelve of ``spec.feature_columns``."""
    spec = spec or SeriesSpec()
    return framed_features(ranked_readings(clean_channels(df, spec), spec), spec)


def framed_features(ranked: DataFrame, spec: SeriesSpec) -> DataFrame:
    """The window features of readings that :func:`ranked_readings` put into buckets."""
    w1 = spec.window - 1
    inner = ranked.withColumns(feature_columns(spec, bucket_window(spec))).where(
        F.col(RANK) > F.lit(w1)
    )
    edges = ranked.where((F.col(RANK) <= F.lit(w1)) | (F.col(RANK) > F.col(BUCKET_COUNT) - F.lit(w1)))
    edge_window = Window.partitionBy(*spec.keys).orderBy(BUCKET, *spec.order)
    heads = edges.withColumns(feature_columns(spec, edge_window)).where(F.col(RANK) <= F.lit(w1))
    out = inner.unionByName(heads)
    return out.drop(BUCKET, RANK, BUCKET_COUNT)


def feature_table(df: DataFrame, spec: SeriesSpec | None = None) -> DataFrame:
    """Rolling features with the key, order and twelve feature columns only."""
    spec = spec or SeriesSpec()
    keep = [spec.reading_id, *spec.keys, *[c for c in spec.order if c != spec.reading_id]]
    return rolling_features(df, spec).select(*keep, *spec.feature_columns)


def _pick_last(feats: DataFrame, spec: SeriesSpec) -> DataFrame:
    cols = [c for c in feats.columns if c not in spec.keys]
    picked = feats.groupBy(*spec.keys).agg(F.max_by(F.struct(*cols), F.struct(*spec.order)).alias("_last"))
    return picked.select(*spec.keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def latest_features(df: DataFrame, spec: SeriesSpec | None = None) -> DataFrame:
    """The rolling features of each series' newest reading only.

    Only the newest ``W`` readings of a series matter. Spark applies the limit
    on their rank before the shuffle, so each task sends at most ``W`` distinct
    readings of a series; repeated deliveries share a rank and cost no places.
    """
    spec = spec or SeriesSpec()
    newest = Window.partitionBy(*spec.keys).orderBy(*[F.col(c).desc() for c in spec.order])
    tail = df.withColumn("_newness", F.dense_rank().over(newest)).where(F.col("_newness") <= spec.window)
    return _pick_last(rolling_features(tail.select(*df.columns), spec), spec)


def add_noise_features(df: DataFrame, seed: int = 2, key: str = "reading_id") -> DataFrame:
    """Two seeded decoy columns: ``noise_gauss`` ~ N(0, 1) and
    ``noise_uniform`` ~ U[-1, 1), each a function of the seed and ``key`` only."""
    return df.withColumns(
        {
            "noise_gauss": hashed_normal(seed, F.lit("gauss"), F.col(key)),
            "noise_uniform": F.lit(-1.0) + F.lit(2.0) * hashed_uniform(seed, F.lit("uniform"), F.col(key)),
        }
    )


def project_features(df: DataFrame, names: list[str], spec: SeriesSpec | None = None) -> DataFrame:
    """Narrow a feature table to ``names``, in that order, as an array column
    ``features`` beside ``feature_names``."""
    spec = spec or SeriesSpec()
    unknown = [n for n in names if n not in REAL_FEATURES]
    if not names or unknown:
        raise ValueError(f"feature names must be among the twelve real features: {unknown or names}")
    return df.select(
        spec.reading_id,
        *spec.keys,
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
        F.array(*[F.col(n).cast("double") for n in names]).alias("features"),
    )
