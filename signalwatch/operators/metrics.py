"""Rare-event metrics as aggregations.

Every metric takes optional grouping columns ``by`` (device, fold, candidate,
asset type ...), so one job reports every group.  Scores are probabilities;
a row is predicted positive when its score is at or above the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalwatch.operators.ranking import bucketed_running_sums
from signalwatch.spec import DEFAULT_THRESHOLD


def _safe_div(num, den):
    """num / den, or 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def is_true(label: str = "is_anomaly"):
    return F.coalesce(F.col(label) == F.lit(1), F.lit(False))


def apply_threshold(df: DataFrame, score: str = "probability", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """0/1 ``prediction``, 1 at or above the threshold; NULL for a NULL score."""
    return df.withColumn("prediction", (F.col(score) >= F.lit(float(threshold))).cast("int"))


def label_summary(df: DataFrame, by=("device_id",), label: str = "is_anomaly") -> DataFrame:
    """Labelled, unlabelled and anomaly counts and the anomaly rate per group."""
    lab = F.col(label)
    return df.groupBy(*by).agg(
        F.count(lab).alias("n_labelled"),
        F.count_if(lab.isNull()).alias("n_unlabelled"),
        F.count_if(lab == F.lit(1)).alias("n_anomalies"),
    ).withColumn("anomaly_rate", F.try_divide(F.col("n_anomalies").cast("double"), F.col("n_labelled").cast("double")))


def class_weight(df: DataFrame, by=(), label: str = "is_anomaly") -> DataFrame:
    """Positive weight ``(n - n_positive) / max(n_positive, 1)`` over labelled rows."""
    lab = F.col(label)
    agg = df.where(lab.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(lab == F.lit(1)).alias("n_positive")
    )
    return agg.withColumns(
        {
            "positive_weight": (F.col("n") - F.col("n_positive")).cast("double")
            / F.greatest(F.col("n_positive"), F.lit(1)).cast("double"),
            "negative_weight": F.lit(1.0),
        }
    )


def weighted_rows(df: DataFrame, label: str = "is_anomaly", weight: str = "weight") -> DataFrame:
    """Labelled rows with a class weight: positives weigh
    ``negatives / max(positives, 1)``, negatives 1.0.

    The weight is two counts, gathered with one aggregate and applied as a
    literal, so the rows are not joined to anything.
    """
    lab = F.col(label)
    labelled = df.where(lab.isNotNull())
    row = labelled.agg(F.count(F.lit(1)).alias("n"), F.count_if(lab == F.lit(1)).alias("p")).first()
    n, p = int(row["n"] or 0), int(row["p"] or 0)
    spw = (n - p) / max(p, 1)
    return labelled.withColumn(weight, F.when(lab == F.lit(1), F.lit(spw)).otherwise(F.lit(1.0)))


def confusion(df: DataFrame, by=(), label: str = "is_anomaly", score: str = "probability",
              threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """tp, fp, fn, tn and positive-class precision, recall and F1 per group,
    over rows with a label and a score; undefined ratios are 0."""
    lab, s = F.col(label), F.col(score)
    pos = lab == F.lit(1)
    hit = s >= F.lit(float(threshold))
    agg = df.where(lab.isNotNull() & s.isNotNull()).groupBy(*by).agg(
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.withColumns(
        {
            "precision": _safe_div(tp, tp + fp),
            "recall": _safe_div(tp, tp + fn),
            "f1": _safe_div(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
        }
    )


def classification_report(df: DataFrame, label: str = "is_anomaly", score: str = "probability",
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages: five rows keyed by ``label``."""
    c = confusion(df, (), label, score, threshold)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    total = tp + fp + fn + tn
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1 = _safe_div(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = _safe_div(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        _safe_div(tp + tn, total).alias("acc"), total.alias("n"),
    )
    def w(a, b):
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return wide.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def _score_splits(scored: DataFrame, score: str, n_buckets: int) -> list[float]:
    """Bucket boundaries at approximate quantiles of the scores.

    A one-column scan with a bounded-memory sketch; each bucket then holds at
    most about ``1 / n_buckets`` of the rows, hence of the distinct scores.
    """
    if n_buckets <= 1:
        return [float("-inf"), float("inf")]
    qs = [i / n_buckets for i in range(1, n_buckets)]
    row = scored.agg(F.percentile_approx(score, qs, 10 * n_buckets).alias("q")).first()
    inner = sorted({float(q) for q in (row["q"] or []) if q is not None})
    return [float("-inf"), *inner, float("inf")]


def score_steps(df: DataFrame, by=(), label: str = "is_anomaly", score: str = "probability",
                score_buckets: int = 1000) -> DataFrame:
    """One row per group and distinct score, over rows with a label and a score: positives
    (``_tp``) and rows (``_n``) at it, and at or above it (``_ctp``, ``_cn``).

    Running sums over descending scores are computed in score buckets cut
    at approximate quantiles of the scores, with per-bucket offsets,
    so the sorted score set is never held by one task.
    """
    by = list(by)
    lab, s = F.col(label), F.col(score)
    usable = df.where(lab.isNotNull() & s.isNotNull())
    steps = usable.groupBy(*by, score).agg(
        F.count_if(lab == F.lit(1)).alias("_tp"), F.count(F.lit(1)).alias("_n")
    )
    splits = _score_splits(usable, score, score_buckets)
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_sb").transform(steps)
        bucketed = bucketed.withColumn("_sb", F.col("_sb").cast("int"))
    else:
        bucketed = steps.withColumn("_sb", F.lit(0))
    return bucketed_running_sums(
        bucketed, by, "_sb", [F.col(score).desc()], {"_ctp": "_tp", "_cn": "_n"}, descending_buckets=True
    )


def average_precision(df: DataFrame, by=(), label: str = "is_anomaly", score: str = "probability",
                      score_buckets: int = 1000) -> DataFrame:
    """Step-wise average precision per group, over rows with a label and a score.

    Over distinct scores ``s`` from high to low, the sum of
    ``(positives at s / all positives) * (positives at or above s / rows at or above s)``;
    tied scores form one step and nothing is interpolated.  NULL for a group
    without positives.  Also returns ``n`` and ``n_positive``.
    """
    by = list(by)
    cum = score_steps(df, by, label, score, score_buckets)
    term = F.col("_tp").cast("double") * F.col("_ctp").cast("double") / F.col("_cn").cast("double")
    out = cum.groupBy(*by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("_tp"), F.lit(0)).cast("long").alias("n_positive"),
        F.sum(term).alias("_num"),
    )
    return out.withColumn(
        "average_precision",
        F.when(F.col("n_positive") > 0, F.col("_num") / F.col("n_positive").cast("double")),
    ).drop("_num")


def alert_costs(df: DataFrame, thresholds: list[float], missed: float = 20.0, label: str = "is_anomaly",
                score: str = "probability") -> DataFrame:
    """``threshold, misses, false_alarms, cost`` of each given threshold, a missed anomaly
    costing as much as ``missed`` false alarms; rows without a label or score are left out."""
    usable = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    true = F.col(label) == F.lit(1)
    counts = []
    for i, threshold in enumerate(thresholds):
        hit = F.col(score) >= F.lit(float(threshold))
        counts += [F.count_if(true & ~hit).alias(f"_m{i}"), F.count_if(~true & hit).alias(f"_f{i}")]
    rows = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_m{i}").alias("misses"), F.col(f"_f{i}").alias("false_alarms"))
            for i, t in enumerate(thresholds)]
    listed = usable.agg(*counts).select(F.inline(F.array(*rows)))
    return listed.withColumn("cost", F.lit(float(missed)) * F.col("misses") + F.col("false_alarms"))


def cheapest_threshold(df: DataFrame, missed: float = 20.0, label: str = "is_anomaly", score: str = "probability") -> float:
    """The threshold of lowest cost (see :func:`alert_costs`) among all distinct scores and 1.0,
    the highest on ties."""
    steps = score_steps(df, (), label, score)
    totals = steps.agg(F.coalesce(F.sum("_tp"), F.lit(0)).alias("p")).first()["p"]
    cost = F.lit(float(missed)) * (F.lit(totals) - F.col("_ctp")) + F.col("_cn") - F.col("_ctp")
    found = steps.agg(F.min(F.struct(cost.alias("cost"), (-F.col(score)).alias("below"))).alias("best"), F.max(score).alias("top")).first()
    # At 1.0 every anomaly is missed, unless some score reaches it.
    if found["best"] is None or found["top"] < 1.0 and float(missed) * totals <= found["best"]["cost"]:
        return 1.0
    return -found["best"]["below"]


def alert_summary(df: DataFrame, by=(), label: str = "is_anomaly", score: str = "probability",
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows, alerts, true anomalies, caught anomalies and recall
    ``caught / max(true, 1)``.  A NULL score never alerts; a NULL label is not true."""
    alert = F.coalesce(F.col(score) >= F.lit(float(threshold)), F.lit(False))
    true = is_true(label)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(alert).alias("n_alerts"),
        F.count_if(true).alias("n_true"),
        F.count_if(alert & true).alias("n_caught"),
    )
    return agg.withColumn(
        "recall", F.col("n_caught").cast("double") / F.greatest(F.col("n_true"), F.lit(1)).cast("double")
    )


def exact_percentiles(df: DataFrame, by, value: str, shares: list[float], accuracy: int = 10_000) -> DataFrame:
    """``_q``, the percentiles of each group's non-null values at ``shares``, interpolated linearly
    between ranks.

    A sketch first gives a narrow range of values around each wanted rank. Then only
    the values in that range are ranked one by one; all below it are just counted. So
    nothing a task holds grows with a group, and the sorts can spill."""
    by, v, k = list(by), F.col(value), len(shares)
    usable = df.where(v.isNotNull()).select(*by, v.alias("_v"))
    ends = np.clip([q + side * 2 / accuracy for side in (-1, 1) for q in shares], 0, 1)
    ranges = usable.groupBy(*by).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", F.lit(ends), accuracy).alias("_ends"))
    goals = F.array(*[
        F.struct(F.lit(i).alias("_goal"), ((F.col("_n") - 1) * F.lit(q)).alias("_rank"),
                 F.col("_ends")[i].alias("_low"), F.col("_ends")[k + i].alias("_high"))
        for i, q in enumerate(shares)
    ])
    near = usable.join(ranges, by).select(*by, "_v", F.inline(F.filter(goals, lambda goal: F.col("_v") <= goal["_high"])))
    # All values below a range share one row, which stands for the largest of them.
    steps = near.groupBy(*by, "_goal", "_rank", F.when(F.col("_v") >= F.col("_low"), F.col("_v"))).agg(F.count("_v").alias("_c"), F.max("_v").alias("_v"))
    upto = Window.partitionBy(*by, "_goal").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = steps.withColumn("_upto", F.sum("_c").over(upto))
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_v")))
    found = ranked.groupBy(*by, "_goal", "_rank").agg(at(F.floor("_rank")).alias("_a"), at(F.ceil("_rank")).alias("_b"))
    between = F.col("_a") + (F.col("_b") - F.col("_a")) * (F.col("_rank") - F.floor("_rank"))
    one = lambda i: F.max(F.when(F.col("_goal") == i, between))
    return found.groupBy(*by).agg(F.array(*[one(i) for i in range(k)]).alias("_q"))


def latency_summary(df: DataFrame, by=("run_id",), value: str = "latency_ms", shared=()) -> DataFrame:
    """Mean, median, P95 and P99 (linear interpolation between ranks) and
    ``1000 / mean`` rows a second, over non-null values per group.

    ``shared`` names columns that all rows of a group have in common; they are kept."""
    v = F.col(value)
    agg = df.groupBy(*by).agg(F.count(v).alias("n"), F.avg(v).alias("mean_ms"), *[F.min(c).alias(c) for c in shared])
    agg = agg.join(exact_percentiles(df, by, value, [0.5, 0.95, 0.99]), list(by), "left")
    return agg.select(
        *by,
        *shared,
        "n",
        "mean_ms",
        F.col("_q")[0].alias("median_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
        F.try_divide(F.lit(1000.0), F.col("mean_ms")).alias("rows_per_s"),
    )


def approx_latency_summary(df: DataFrame, group: str = "run_id", value: str = "latency_ms",
                           accuracy: int = 10_000) -> DataFrame:
    """Per group and for all rows together (group NULL): exact count and mean,
    approximate median, P95 and P99 from a bounded-memory quantile sketch
    whose rank error is at most ``n / accuracy``."""
    v = F.col(value)
    agg = df.rollup(group).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean_ms"),
        F.percentile_approx(v, [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        group,
        "n",
        "mean_ms",
        F.col("_q")[0].alias("median_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def summary_stats(df: DataFrame, value: str, prefix: str, by=()) -> list:
    """Aggregates: mean, population std and variance of ``value``, NULLs skipped."""
    v = F.col(value)
    return [
        F.avg(v).alias(f"{prefix}_mean"),
        F.stddev_pop(v).alias(f"{prefix}_std"),
        F.var_pop(v).alias(f"{prefix}_var"),
    ]


def cv_summary(fold_metrics: DataFrame, by=(), with_trees: bool = False) -> DataFrame:
    """Mean, population std and variance of fold average precision (NULLs
    skipped, with the count of folds that have one) and of fold F1; with
    ``with_trees``, also the median fold tree count."""
    aggs = [
        F.count("average_precision").cast("int").alias("folds_with_ap"),
        *summary_stats(fold_metrics, "average_precision", "ap"),
        *summary_stats(fold_metrics, "f1", "f1"),
    ]
    if with_trees:
        aggs.append(F.median(F.col("trees").cast("double")).alias("median_trees"))
    return fold_metrics.groupBy(*by).agg(*aggs)


def fold_metrics(scored: DataFrame, fold: str = "fold", label: str = "is_anomaly",
                 score: str = "probability", threshold: float = DEFAULT_THRESHOLD, folds: int = 5) -> DataFrame:
    """Per fold from 1 to ``folds``: n, n_positive, average precision and F1 of the scored rows.

    A fold without usable rows has counts and F1 of 0 and no average precision."""
    numbers = scored.sparkSession.range(1, folds + 1).select(F.col("id").cast("int").alias(fold))
    ap = average_precision(scored, [fold], label, score)
    f1 = confusion(scored, [fold], label, score, threshold).select(fold, "tp", "fp", "fn", "f1")
    out = numbers.join(ap, [fold], "left").join(f1, [fold], "left")
    return out.fillna(0, ["n", "n_positive", "tp", "fp", "fn", "f1"])


def alert_message(score: str = "probability", idx: str = "idx", vib: str = "sensor_vibration",
                  temp: str = "sensor_temperature"):
    """'Anomaly precursor detected. predicted probability: P%  (idx=I, vib=V, temp=T)'
    with P in percent to one decimal, V to two and T to one; a missing reading prints nan."""
    def fmt(c, spec):
        return F.when(F.col(c).isNull(), F.lit("nan")).otherwise(F.format_string(spec, F.col(c)))

    return F.concat(
        F.lit("Anomaly precursor detected. predicted probability: "),
        F.format_string("%.1f", F.col(score) * F.lit(100.0)),
        F.lit("%  (idx="),
        F.col(idx).cast("string"),
        F.lit(", vib="),
        fmt(vib, "%.2f"),
        F.lit(", temp="),
        fmt(temp, "%.1f"),
        F.lit(")"),
    )


def alerts(scored: DataFrame, score: str = "probability", threshold: float = DEFAULT_THRESHOLD,
           idx: str = "idx") -> DataFrame:
    """Rows at or over the threshold, with the alert message."""
    hit = scored.where(F.col(score) >= F.lit(float(threshold)))
    return hit.withColumn("message", alert_message(score, idx))


__all__ = [
    "alert_costs",
    "alert_message",
    "alert_summary",
    "alerts",
    "apply_threshold",
    "approx_latency_summary",
    "average_precision",
    "cheapest_threshold",
    "class_weight",
    "classification_report",
    "confusion",
    "cv_summary",
    "exact_percentiles",
    "fold_metrics",
    "label_summary",
    "latency_summary",
    "score_steps",
    "weighted_rows",
]
