"""Boosted trees: probabilities, persistence, early stopping, importances, selection."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalwatch.functions.columns import hashed_normal, hashed_uniform
from signalwatch.operators import boosting


@pytest.fixture(scope="module")
def data(spark):
    """Made-up two-feature data: anomalies are large, noisy values."""
    n = 3000
    df = spark.range(n).withColumnRenamed("id", "reading_id")
    lab = (hashed_uniform(9, F.lit("lab"), F.col("reading_id")) < 0.03).cast("int")
    df = df.withColumn("is_anomaly", lab)
    df = df.withColumn("sensor_vibration", hashed_normal(9, F.lit("v"), F.col("reading_id")) + F.col("is_anomaly") * 4.0)
    df = df.withColumn("vib_rate", hashed_normal(9, F.lit("r"), F.col("reading_id")))
    df = df.withColumn("device_id", F.lit(1).cast("long")).withColumn("role", F.when(F.col("reading_id") < 2400, "train").otherwise("validate"))
    return df.cache()


FEATS = ["sensor_vibration", "vib_rate"]


def test_stopping_takes_the_first_best_before_a_gap():
    # A made-up curve: best at round 10, the next gain at round 65.
    curve = [boosting.Round(i, 0.5 + 0.01 * min(i, 10) + (0.2 if i >= 65 else 0.0), 0.0) for i in range(1, 200)]
    assert boosting.best_round(iter(curve), 50).trees == 10
    assert boosting.best_round(iter(curve), 60).trees == 65
    assert boosting.best_round(iter(curve[:30]), None).trees == 30
    assert boosting.best_round(iter([boosting.Round(i, None, 0.0) for i in range(1, 90)]), 50).trees == 1


@pytest.fixture(scope="module")
def coarse(data):
    """Few distinct values, so that both learners consider the same splits."""
    return data.withColumns({c: F.round(c, 1) for c in FEATS}).withColumn("fold", F.lit(1)).cache()


def test_precision_from_counts_equals_that_from_scores():
    draw = np.random.default_rng(3)
    for n in (1, 40, 500):
        score, positive = draw.integers(0, 60, n) / 7, draw.random(n) < 0.2
        steps = np.unique(score[positive])
        at = np.searchsorted(steps, score, "right")
        true, rows = (np.bincount(of, minlength=len(steps) + 1)[1:] for of in (at[positive], at))
        assert boosting.counted_precision(true, rows) == pytest.approx(boosting.average_precision(positive, score), abs=1e-12)
