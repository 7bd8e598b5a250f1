"""Which channel raised an alert: a model's probability split between vibration and temperature."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.operators import model as trees
from signalwatch.spec import SeriesSpec


def normal_values(feats: DataFrame, names: list[str], label: str = "is_anomaly") -> dict[str, float | None]:
    """The mean of each feature over readings labelled 0 (one row)."""
    return feats.where(F.col(label) == 0).agg(*[F.avg(name).alias(name) for name in names]).first().asDict()


def channel_effects(alerts: DataFrame, fitted: PipelineModel, normal: dict[str, float | None],
                    spec: SeriesSpec | None = None) -> DataFrame:
    """Add what each of the two channels contributes to ``probability``.

    An effect is the mean change of the probability when the channel's features go from
    ``normal`` to the reading's own, before and after those of the other channel do. So
    ``normal_probability`` and both effects add up to ``probability``. ``main_channel`` is the one
    with the larger effect, the first on ties."""
    spec = spec or SeriesSpec()
    names = trees.model_features(fitted)
    first, second = [{f for f in names if f == c or f.startswith(f"{p}_")} for c, p in spec.channels]
    rows = alerts.withColumnRenamed("probability", "_own").withColumn("_kept", F.struct(*names))
    for out, kept in (("_none", set()), ("_first", first), ("_second", second)):
        mixed = {f: F.col("_kept")[f] if f in kept else F.lit(normal[f]).cast("double") for f in names}
        rows = trees.score(fitted, rows.withColumns(mixed), out)
    none, a, b, p = (F.col(c) for c in ("_none", "_first", "_second", "_own"))
    first_name, second_name = [c.removeprefix("sensor_") for c in spec.channel_columns]
    effects = {f"{first_name}_effect": (a - none + p - b) / 2, f"{second_name}_effect": (b - none + p - a) / 2}
    larger = F.when(b > a, F.lit(second_name)).otherwise(F.lit(first_name))
    return rows.withColumns({f: F.col("_kept")[f] for f in names}).withColumns(effects).select(
        *[c for c in alerts.columns if c != "probability"], p.alias("probability"), none.alias("normal_probability"), *effects, larger.alias("main_channel"))
