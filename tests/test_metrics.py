"""Rare-event metrics against hand-computed values and brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalwatch.operators import metrics


def scored(spark, labels, scores, extra=None):
    rows = [(i, lab, s) + tuple(extra[i] if extra else ()) for i, (lab, s) in enumerate(zip(labels, scores))]
    schema = "reading_id long, is_anomaly int, probability double"
    return spark.createDataFrame(rows, schema)


CASES = [
    ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], (1, 0, 1), 0.666667, 0.833333),
    ([1, 1, 0, 0, 1, 0], [0.9, 0.5, 0.5, 0.5, 0.2, 0.1], (2, 2, 1), 0.571429, 0.7),
    ([0, 0], [0.2, 0.7], (0, 1, 0), 0.0, None),
]


@pytest.mark.parametrize("labels,scores,counts,f1,ap", CASES)
def test_f1_and_average_precision(spark, labels, scores, counts, f1, ap):
    df = scored(spark, labels, scores)
    c = metrics.confusion(df).first()
    assert (c["tp"], c["fp"], c["fn"]) == counts
    assert c["f1"] == pytest.approx(f1, abs=1e-6)
    got = metrics.average_precision(df).first()["average_precision"]
    assert (got is None and ap is None) or got == pytest.approx(ap, abs=1e-6)


def _brute_ap(labels, scores):
    pos = sum(labels)
    if pos == 0:
        return None
    total = 0.0
    for s in sorted(set(scores), reverse=True):
        at = [lab for lab, x in zip(labels, scores) if x == s]
        above = [lab for lab, x in zip(labels, scores) if x >= s]
        total += sum(at) / pos * sum(above) / len(above)
    return total


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_average_precision_in_buckets_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    labels = [1 if rnd.random() < 0.1 else 0 for _ in range(400)]
    scores = [round(rnd.random(), 2) for _ in range(400)]  # many ties
    df = scored(spark, labels, scores)
    for buckets in (1, 3, 17):
        got = metrics.average_precision(df, score_buckets=buckets).first()["average_precision"]
        assert got == pytest.approx(_brute_ap(labels, scores), abs=1e-12)


def test_average_precision_per_group_and_null_rows(spark):
    rows = [(1, "a", 1, 0.9), (2, "a", 0, 0.8), (3, "a", None, 0.99), (4, "b", 0, 0.5), (5, "b", 1, None)]
    df = spark.createDataFrame(rows, "reading_id long, g string, is_anomaly int, probability double")
    out = {r["g"]: r for r in metrics.average_precision(df, ["g"]).collect()}
    assert out["a"]["average_precision"] == pytest.approx(1.0) and out["a"]["n"] == 2
    assert out["b"]["average_precision"] is None and out["b"]["n"] == 1


def test_classification_report_ties_case(spark):
    df = scored(spark, *CASES[1][:2])
    rep = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.5)
    assert rep["0"]["recall"] == pytest.approx(1 / 3)
    assert rep["0"]["f1"] == pytest.approx(0.4)
    assert rep["accuracy"]["f1"] == pytest.approx(0.5) and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["support"] == 6
    w = (rep["0"]["f1"] * rep["0"]["support"] + rep["1"]["f1"] * rep["1"]["support"]) / 6
    assert rep["weighted avg"]["f1"] == pytest.approx(w)


def test_class_weight(spark):
    df = spark.createDataFrame([(i, 1 if i < 200 else 0) for i in range(20000)], "reading_id long, is_anomaly int")
    assert metrics.class_weight(df).first()["positive_weight"] == pytest.approx(99.0)
    none = spark.createDataFrame([(0, 0), (1, 0), (2, None)], "reading_id long, is_anomaly int")
    row = metrics.class_weight(none).first()
    assert row["positive_weight"] == pytest.approx(2.0) and row["n"] == 2
    w = metrics.weighted_rows(df)
    sums = w.groupBy("is_anomaly").agg(F.sum("weight")).collect()
    assert {r[0]: r[1] for r in sums} == {0: 19800.0, 1: pytest.approx(19800.0)}


def test_cv_summary_population_statistics(spark):
    folds = spark.createDataFrame(
        [(i + 1, ap, 0.5, 10) for i, ap in enumerate([1.0, 1.0, 1.0, 1.0, 0.51, None])],
        "fold int, average_precision double, f1 double, trees int",
    )
    row = metrics.cv_summary(folds, with_trees=True).first()
    assert row["folds_with_ap"] == 5
    assert row["ap_mean"] == pytest.approx(0.902)
    assert row["ap_std"] == pytest.approx(0.196)
    assert row["ap_var"] == pytest.approx(0.038416)
    assert row["f1_std"] == 0.0 and row["median_trees"] == 10.0


def test_folds_and_tables_without_usable_rows_count_as_zero(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (1, 0, 0.1), (3, None, 0.9)], "fold int, is_anomaly int, probability double")
    folds = {r["fold"]: r for r in metrics.fold_metrics(df).collect()}
    assert sorted(folds) == [1, 2, 3, 4, 5]
    assert folds[1]["f1"] == 1.0 and (folds[3]["n"], folds[3]["f1"], folds[3]["average_precision"]) == (0, 0.0, None)
    assert metrics.cv_summary(metrics.fold_metrics(df)).first()["f1_mean"] == pytest.approx(0.2)
    none = metrics.average_precision(df.where("fold = 3")).first()
    assert (none["n"], none["n_positive"], none["average_precision"]) == (0, 0, None)


def test_latency_summary_linear_percentiles(spark):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 3.0, 10.0]] + [(2, None)],
                               "run_id long, latency_ms double")
    out = {r["run_id"]: r for r in metrics.latency_summary(df).collect()}
    r = out[1]
    assert (r["mean_ms"], r["median_ms"]) == (4.0, 2.5)
    assert r["p95_ms"] == pytest.approx(8.95) and r["p99_ms"] == pytest.approx(9.79)
    assert r["rows_per_s"] == pytest.approx(250.0)
    assert out[2]["n"] == 0 and out[2]["mean_ms"] is None and out[2]["median_ms"] is None


def test_approx_latency_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [(run, rnd.expovariate(1.0)) for run in range(3) for _ in range(3000)]
    df = spark.createDataFrame(rows, "run_id long, latency_ms double")
    out = metrics.approx_latency_summary(df).collect()
    assert len(out) == 4 and any(r["run_id"] is None for r in out)
    for r in out:
        values = sorted(v for run, v in rows if r["run_id"] is None or run == r["run_id"])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "median_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            rank = values.index(r[name]) + 1
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_alert_summary_and_message(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.7, 3, 9.256, 55.04), (2, 0, 0.5, 4, 1.0, None), (3, 1, None, 5, None, 1.0), (4, None, 0.9, 6, 1.0, 1.0)],
        "reading_id long, is_anomaly int, probability double, idx long, sensor_vibration double, sensor_temperature double",
    )
    row = metrics.alert_summary(df).first()
    assert (row["n_rows"], row["n_alerts"], row["n_true"], row["n_caught"]) == (4, 3, 2, 1)
    assert row["recall"] == 0.5
    msgs = {r["reading_id"]: r["message"] for r in metrics.alerts(df).collect()}
    assert set(msgs) == {1, 2, 4}
    assert msgs[1] == "Anomaly precursor detected. predicted probability: 70.0%  (idx=3, vib=9.26, temp=55.0)"
    assert msgs[2].endswith("(idx=4, vib=1.00, temp=nan)")


def test_apply_threshold_inclusive(spark):
    df = scored(spark, [0, 0, 0], [0.5, 0.4999, None])
    got = {r["reading_id"]: r["prediction"] for r in metrics.apply_threshold(df).collect()}
    assert got == {0: 1, 1: 0, 2: None}


def test_exact_percentiles_need_no_whole_group(spark):
    draw = np.random.default_rng(6)
    groups = {1: draw.exponential(size=5000), 2: np.round(draw.normal(size=700), 1), 3: np.array([4.0]), 4: np.arange(10.0), 5: np.full(90, 2.5)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (6, None)]
    table = spark.createDataFrame(rows, "run_id int, latency_ms double").repartition(3)
    # A coarse sketch leaves wide ranges to be ranked.
    found = {r["run_id"]: r["_q"] for r in metrics.exact_percentiles(table, ["run_id"], "latency_ms", [0.0, 0.5, 0.95, 1.0], accuracy=50).collect()}
    assert set(found) == set(groups)
    for group, values in groups.items():
        assert found[group] == pytest.approx(np.percentile(values, [0, 50, 95, 100]).tolist())
    summary = {r["run_id"]: r for r in metrics.latency_summary(table).collect()}
    assert summary[6]["n"] == 0 and summary[6]["median_ms"] is None and summary[4]["median_ms"] == 4.5
