"""Column helpers: rounding agrees with Spark's own ``round`` on hard cases."""

import numpy as np
from pyspark.sql import functions as F

from signalwatch.functions.columns import round_to


def test_round_to_matches_round_half_away_from_zero(spark):
    vals = [0.0, -0.0, 2.5e-6, -2.5e-6, 0.4999995, 1234.5678905, 2.0**52, 2.0**53 + 2, 1e300, -1e300,
            float("inf"), float("-inf"), float("nan"), None]
    for k in range(-300, 300):
        h = k / 1e6 + 0.5e-6
        vals += [h, float(np.nextafter(h, 1)), float(np.nextafter(h, -1)), k + 0.5, float(np.nextafter(k + 0.5, 0))]
    vals += [float(v) for v in np.random.default_rng(5).normal(0, 100, 2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    scale = 1e6
    spark_round = F.round(F.col("x") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
    got = df.select(round_to("x").alias("a"), spark_round.alias("b")).collect()
    for a, b in got:
        assert (a is None and b is None) or (a != a and b != b) or a == b
