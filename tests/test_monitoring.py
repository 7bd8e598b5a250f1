"""Faults, drift, thresholds and model versions, compared with plain Python on small tables."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import T0, norm, readings
from signalwatch.operators import drift, faults, metrics, resample, seasonal, skew, warning
from signalwatch.spec import SeriesSpec


def faults_by_brute_force(rows):
    series = {}
    for reading, device, seq, minute, p, _, label in sorted(set(rows), key=lambda r: (r[1], r[3], r[2], r[0])):
        if label is not None:
            series.setdefault(device, []).append((reading, minute * 60.0, label, p is not None and p >= 0.5))
    for device, run in series.items():
        i = 0
        while i < len(run):
            j = i
            while j < len(run) and run[j][2] == 1:
                j += 1
            if j > i:
                alerts = [k for k in range(i, j) if run[k][3]]
                warned = alerts[0] if alerts else None
                while warned == i or warned is not None and warned < i:
                    if not warned or not run[warned - 1][3]:
                        break
                    warned -= 1
                seconds = None if warned is None else run[i][1] - run[warned][1]
                yield run[i][0], device, j - i, len(alerts), bool(alerts), seconds
            i = max(j, i + 1)


@pytest.mark.parametrize("bucket_rows", [20, 2_000_000])
def test_faults_are_whole_across_bucket_edges(spark, bucket_rows):
    draw, label, rows = random.Random(3), 0, []
    for i in range(700):
        label = draw.choice([label] * 6 + [0, 1])
        rows.append((i, i % 2, i, i // 3, draw.choice([0.2, 0.5, 0.9, None]), 1.0, None if draw.random() < 0.05 else label))
    table = readings(spark, rows + rows[100:140]).withColumnRenamed("sensor_vibration", "probability")
    found = faults.fault_detection(table, spec=SeriesSpec(channels=(("probability", "p"),), window=2, bucket_rows=bucket_rows))
    columns = ["start_reading_id", "device_id", "n_readings", "n_alerts", "caught", "warning_s"]
    assert sorted(map(tuple, found.select(columns).collect()), key=str) == sorted(faults_by_brute_force(rows), key=str)
    summary = metrics.alert_summary(table.dropDuplicates(["reading_id"])).first()
    assert found.agg(F.sum("n_readings"), F.sum("n_alerts")).first() == (summary["n_true"], summary["n_caught"])


def test_drift_is_the_largest_distance_of_two_distributions(spark):
    random_numbers = np.random.default_rng(8)
    history = np.concatenate([random_numbers.normal(size=6000), np.zeros(3000), [7.0] * 50])
    days = {"same": history, "moved": random_numbers.normal(0.4, 1, 900), "constant": np.full(40, 0.1), "atom": np.zeros(300), "none": np.array([np.nan])}
    table = lambda values, day: [(day, None if np.isnan(v) else float(v), None) for v in values]
    schema = "day string, x double, y double"
    later = spark.createDataFrame([row for day, values in days.items() for row in table(values, day)], schema)
    found = {(r["day"], r["feature"]): r for r in drift.drift(spark.createDataFrame(table(history, None), schema), later, features=["x", "y"]).collect()}
    assert len(found) == 2 * len(days)
    at = np.unique(np.concatenate([np.round(history, 6), *(np.round(v, 6) for v in days.values())]))
    share = lambda values: np.searchsorted(np.sort(np.round(values, 6)), at, "right") / len(values)
    for day, values in days.items():
        row = found[day, "x"]
        assert found[day, "y"]["distance"] is None and found[day, "y"]["n_history"] == found[day, "y"]["n_day"] == 0
        if day == "none":
            assert (row["n_history"], row["n_day"], row["day_mean"], row["distance"]) == (len(history), 0, None, None)
            continue
        assert row["distance"] == pytest.approx(np.abs(share(history) - share(values)).max(), abs=0.005)
        assert (row["n_history"], row["n_day"]) == (len(history), len(values))
        assert (row["history_mean"], row["day_mean"]) == (pytest.approx(history.mean()), pytest.approx(values.mean()))
    assert found["same", "x"]["distance"] == 0


@pytest.mark.parametrize("missed", [0.5, 1.0, 20.0])
def test_cheapest_threshold_equals_trying_all(spark, missed):
    for seed in range(4):
        draw = random.Random(seed)
        rows = [(draw.choice([0, 1, None]), draw.choice([None, *(i / 8 for i in range(9))])) for _ in range(40)]
        table = spark.createDataFrame(rows, "is_anomaly int, probability double")
        usable = [(label, p) for label, p in rows if label is not None and p is not None]
        cost = lambda t: missed * sum(label == 1 and p < t for label, p in usable) + sum(label == 0 and p >= t for label, p in usable)
        best = min({1.0, *(p for _, p in usable)}, key=lambda t: (cost(t), -t))
        assert metrics.cheapest_threshold(table, missed) == best
        assert metrics.alert_costs(table, [best], missed).first()["cost"] == cost(best)
    assert metrics.cheapest_threshold(table.limit(0)) == 1.0


@pytest.mark.parametrize("bucket_rows", [20, 2_000_000])
def test_target_tells_whether_a_lasting_fault_is_near(spark, bucket_rows):
    draw, label, rows = random.Random(5), 0, []
    for i in range(900):
        label = draw.choice([label] * 9 + [0, 1])
        rows.append((i, i % 2, i, i // 2 * 3, 1.0, 1.0, None if draw.random() < 0.03 else label))
    starts = {(device, start) for device in (0, 1) for start in lasting_starts([r for r in rows if r[1] == device and r[6] is not None])}
    near = lambda device, minute: any(d == device and minute < start <= minute + 60 for d, start in starts)
    expected = {r[0]: int(near(r[1], r[3])) if r[6] == 0 else None for r in rows}
    found = warning.with_fault_ahead(readings(spark, rows + rows[50:90]), min_readings=5, spec=SeriesSpec(window=2, bucket_rows=bucket_rows))
    assert found.count() == len(rows) + 40
    assert {r["reading_id"]: r["target"] for r in found.collect()} == expected
    assert {0, 1, None} == set(expected.values())


def lasting_starts(rows, least=5):
    run = []
    for row in [*rows, (None,) * 7]:
        if row[6] == 1:
            run.append(row[3])
            continue
        if len(run) >= least:
            yield run[0]
        run = []


def test_short_gaps_are_filled_on_a_straight_line(spark):
    rows = [(1, 1, 1, 0, 3.0, None, 0), (2, 1, 2, 0, 5.0, float("nan"), 1), (3, 1, 3, 3, 10.0, 7.0, None),
            (4, 1, 4, 5, None, 9.0, 0), (5, 1, 5, 13, 20.0, None, 0), (6, 1, 6, 24, 31.0, 1.0, 0), (7, 2, 1, 4, None, None, None)]
    found = resample.resample(readings(spark, rows + rows[:2]))
    grid = {(r["device_id"], (r["minute"] - T0).seconds // 60): tuple(r)[2:] for r in found.collect()}
    expected = {(1, 0): (2, 4.0, None, 1), (1, 1): (0, 6.0, None, None), (1, 2): (0, 8.0, None, None), (1, 3): (1, 10.0, 7.0, None),
                (1, 4): (0, 11.0, 8.0, None), (1, 5): (1, 12.0, 9.0, 0), (1, 13): (1, 20.0, None, 0), (1, 24): (1, 31.0, 1.0, 0),
                (2, 4): (1, None, None, None)}
    expected |= {(1, m): (0, 7.0 + m, None, None) for m in range(6, 13)}
    assert {at: norm(row) for at, row in grid.items()} == expected
    assert resample.resample(readings(spark, [])).count() == 0


def test_outliers_are_measured_in_spreads_of_their_hour(spark):
    history = [(i, 1, i, i, float(i), 4.0, None) for i in range(1, 11)] + [(20 + i, 1, i, 60 + i, float(i), 4.0, 0) for i in range(9)]
    later = [(100, 1, 1, 1440, 28.0, 9.0, 0), (101, 1, 2, 1441, 27.9, None, 1), (102, 1, 3, 1442, -17.0, 4.0, None),
             (103, 1, 4, 1500, 99.0, 99.0, 0), (104, 2, 1, 1440, 99.0, 99.0, 0), (105, 1, 5, 1443, float("nan"), 4.0, 0)]
    norms = seasonal.hourly_norms(readings(spark, history))
    found = seasonal.seasonal_outliers(readings(spark, later + later[:1]), norms)
    assert sorted((r["reading_id"], r["vib_deviation"], r["temp_deviation"]) for r in found.collect()) == [(100, 9.0, None), (102, -9.0, None)]


def test_skew_counts_values_that_changed(spark):
    table = lambda rows: spark.createDataFrame(rows, "reading_id int, x double, y double")
    live = table([(1, 1.0, None), (2, 2.0, None), (3, None, None), (4, 4.0, None)])
    again = table([(1, 1.0000005, None), (2, 5.0, None), (3, 3.0, None), (4, 4.0, None)])
    assert [tuple(r) for r in skew.serving_skew(live, again, ["x", "y"]).collect()] == [("x", 4, 2, 1.0, 3.0), ("y", 4, 0, None, None)]


def test_cells_are_counted_where_the_rows_lie(spark):
    rows = [("a", 1.0), ("a", 1.5), ("a", 2.0), ("a", 2.0), ("a", None), ("b", None), (None, 0.5), (None, 3.0)]
    df = spark.createDataFrame(rows * 100, "day string, x double").coalesce(2)
    found = drift.cell_counts(df, {"x": [1.0, 2.0]}, "day")
    want = {("a", 1, 100, 100.0), ("a", 2, 100, 150.0), ("a", 3, 200, 400.0), ("a", None, 0, None), ("b", None, 0, None), (None, 0, 100, 50.0), (None, 4, 100, 300.0)}
    assert {(r["day"], r["cell"], r["n"], r["total"]) for r in found.collect()} == want
    # At most one row for each cell and partition is shuffled, so no row is expanded into its features.
    assert "Generate" not in found._jdf.queryExecution().toString()
