"""How far features computed live differ from those recomputed once all readings are in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.spec import REAL_FEATURES


def serving_skew(live: DataFrame, recomputed: DataFrame, features: list[str] = REAL_FEATURES,
                 tolerance: float = 1e-6, key: str = "reading_id") -> DataFrame:
    """One row per feature over the readings that both tables hold.

    ``n_changed`` counts values more than ``tolerance`` apart, or NULL on one side only.
    Mean and largest difference are over readings with both values; differences within
    the tolerance count as 0, and both are NULL where there are no such readings."""
    pairs = live.select(key, *[F.col(f).alias(f"_live_{f}") for f in features]).join(recomputed.select(key, *features), key)
    totals, rows = [F.count(F.lit(1)).alias("_n")], []
    for i, name in enumerate(features):
        before, after = F.col(f"_live_{name}"), F.col(name)
        apart = F.abs(before - after)
        apart = F.when(apart > F.lit(tolerance), apart).when(apart.isNotNull(), F.lit(0.0))
        changed = (before.isNull() != after.isNull()) | F.coalesce(apart > 0, F.lit(False))
        totals += [F.count_if(changed).alias(f"_c{i}"), F.avg(apart).alias(f"_a{i}"), F.max(apart).alias(f"_m{i}")]
        rows.append(F.struct(F.lit(name).alias("feature"), F.col("_n").alias("n_readings"), F.col(f"_c{i}").alias("n_changed"),
                             F.col(f"_a{i}").alias("mean_abs_diff"), F.col(f"_m{i}").alias("max_abs_diff")))
    return pairs.agg(*totals).select(F.inline(F.array(*rows)))
