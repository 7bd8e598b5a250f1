"""How far feature distributions have moved from those of a history.

Distributions are summarized by counts between fixed cuts, taken at quantiles of the
history. Such summaries add up over tasks, days or devices. Values equal to a cut are
counted apart, so that frequent single values cause no error; between two cuts the
largest distance can only be missed by the share of the history that lies there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from signalwatch.functions.columns import round_to
from signalwatch.sources.tables import checkpoint_root
from signalwatch.spec import REAL_FEATURES

CUTS = 1000
#: Groups that a task counts side by side; their counts are passed on when there are more.
HELD_GROUPS = 64


def feature_cuts(history: DataFrame, features: list[str] = REAL_FEATURES, cuts: int = CUTS) -> DataFrame:
    """``feature, cuts``: distinct quantiles of each feature's values, rounded to six decimals.

    One pass; the sketches and the result have a fixed size."""
    shares = F.lit(np.arange(cuts + 1) / cuts)
    sketches = [F.percentile_approx(round_to(name), shares, 10 * cuts).alias(name) for name in features]
    rows = [F.struct(F.lit(name).alias("feature"), F.array_sort(F.array_distinct(name)).alias("cuts")) for name in features]
    return history.agg(*sketches).select(F.inline(F.array(*rows)))


def cell_counts(rows: DataFrame, cuts: dict[str, list[float]], by: str | None = None) -> DataFrame:
    """Values of each feature counted by group and cell, with their sum.

    Cell ``2 i`` lies between the i-th cut and the next, cell ``2 i - 1`` is the i-th
    cut itself; missing values of a feature have one row in their group, without a cell.
    Partitions count their own rows, so only cells are shuffled."""
    keys, edges = [by] if by else [], [np.array(values, np.float64) for values in cuts.values()]
    columns = [c for i, name in enumerate(cuts) for c in (F.col(name).cast("double").alias(f"_v{i}"), round_to(name).alias(f"_r{i}"))]
    listed = rows.select(*keys, *columns)

    def cells_of(key, counts: list) -> Iterator[pa.RecordBatch]:
        for name, (n, total, missing) in zip(cuts, counts):
            cells = np.flatnonzero(n)
            found = {"feature": pa.array([name] * (len(cells) + missing)), "cell": pa.array([*cells.tolist(), *[None] * missing], pa.int32()),
                     "n": pa.array([*n[cells].tolist(), *[0] * missing], pa.int64()), "total": pa.array([*total[cells].tolist(), *[None] * missing], pa.float64())}
            group = {by: pa.array([key] * (len(cells) + missing), kind)} if by else {}
            yield pa.RecordBatch.from_pydict(group | found)

    kind = to_arrow_type(listed.schema[by].dataType) if by else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            groups = batch[by].dictionary_encode("encode") if by else None
            for place, key in enumerate(groups.dictionary.to_pylist() if by else [None]):
                inside = groups.indices.to_numpy() == place if by else np.ones(len(batch), bool)
                counts = held.setdefault(key, [[np.zeros(2 * len(e) + 1, np.int64), np.zeros(2 * len(e) + 1), False] for e in edges])
                for i, (cut, sums) in enumerate(zip(edges, counts)):
                    known = inside & batch[f"_v{i}"].is_valid().to_numpy(zero_copy_only=False)
                    value, rounded = (batch[f"_{c}{i}"].to_numpy(zero_copy_only=False)[known] for c in "vr")
                    upto = np.searchsorted(cut, rounded, "right")
                    cell = upto + np.searchsorted(cut, rounded, "left")
                    sums[0] += np.bincount(cell, minlength=len(sums[0]))
                    sums[1] += np.bincount(cell, value, len(sums[1]))
                    sums[2] |= bool(known.sum() < inside.sum())
            if len(held) > HELD_GROUPS:
                for key in list(held):
                    yield from cells_of(key, held.pop(key))
        for key, counts in held.items():
            yield from cells_of(key, counts)

    group = f"`{by}` {listed.schema[by].dataType.simpleString()}, " if by else ""
    counted = listed.mapInArrow(count, group + "feature string, cell int, n bigint, total double")
    return counted.groupBy(*keys, "feature", "cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def drift(history: DataFrame, later: DataFrame, day: str = "day", features: list[str] = REAL_FEATURES) -> DataFrame:
    """Per ``day`` of ``later`` and feature: counts and means of both sides, and the largest
    distance between their cumulative distributions, at most ``1 / CUTS`` and the error of
    the quantiles too small. Means and distance are NULL where a side has no values."""
    # One list of fixed size for each feature.
    cuts = {row["feature"]: row["cuts"] or [] for row in feature_cuts(history, features).collect()}
    checkpoint_root(history.sparkSession)
    # At most two rows per cut, feature and day are left.
    before, after = cell_counts(history, cuts), cell_counts(later, cuts, day).checkpoint()
    days = after.select(day, "feature").distinct()
    sides = days.join(before, "feature", "left").select(day, "feature", "cell", F.col("n").alias("_h"), F.col("total").alias("_ht"), F.lit(0).alias("_d"), F.lit(None).cast("double").alias("_dt"))
    sides = sides.unionByName(after.select(day, "feature", "cell", F.lit(0).alias("_h"), F.lit(None).cast("double").alias("_ht"), F.col("n").alias("_d"), F.col("total").alias("_dt")))
    whole = Window.partitionBy(day, "feature")
    upto = whole.orderBy("cell").rangeBetween(Window.unboundedPreceding, 0)
    share = lambda column: F.try_divide(F.sum(column).over(upto).cast("double"), F.sum(column).over(whole).cast("double"))
    apart = sides.withColumn("_apart", F.abs(share("_h") - share("_d")))
    mean = lambda total, n: F.try_divide(F.sum(total), F.sum(n).cast("double"))
    return apart.groupBy(day, "feature").agg(
        F.coalesce(F.sum("_h"), F.lit(0)).cast("long").alias("n_history"),
        F.sum("_d").cast("long").alias("n_day"),
        mean("_ht", "_h").alias("history_mean"),
        mean("_dt", "_d").alias("day_mean"),
        F.max("_apart").alias("distance"),
    )
