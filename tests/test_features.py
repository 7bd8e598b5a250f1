"""Rolling window features: hand-computed frames, nulls, bucketing, causality."""

import pytest
from pyspark.sql import functions as F

from helpers import as_rows, readings
from signalwatch.functions.columns import round_doubles
from signalwatch.operators import features as feat
from signalwatch.sources.tables import read_table
from signalwatch.spec import REAL_FEATURES, SeriesSpec


def _one_channel(spark, values, device=1):
    rows = [(device * 1000 + i, device, i, i, v, v, 0) for i, v in enumerate(values)]
    return readings(spark, rows)


def _by_seq(df):
    return {r["seq"]: r for r in df.orderBy("seq").collect()}


def test_frame_is_ten_rows(spark):
    out = _by_seq(feat.rolling_features(_one_channel(spark, [100.0] + [float(i) for i in range(1, 12)])))
    expected = {
        0: (100, 0, 0, 0, 0),
        1: (50.5, 70.003571, -49.5, 99, -99),
        2: (34.333333, 56.871200, -32.333333, 99, 1),
        9: (14.5, 30.152391, -5.5, 99, 1),
        10: (5.5, 3.027650, 4.5, 9, 1),
        11: (6.5, 3.027650, 4.5, 9, 1),
    }
    for pos, (mean, std, diff, rng, rate) in expected.items():
        r = out[pos]
        got = (r["vib_roll_mean"], r["vib_roll_std"], r["vib_diff_mean"], r["vib_roll_range"], r["vib_rate"])
        assert got == pytest.approx((mean, std, diff, rng, rate), abs=1e-6)
        assert r["temp_roll_mean"] == pytest.approx(mean, abs=1e-6)


def test_missing_reading(spark):
    out = _by_seq(feat.rolling_features(_one_channel(spark, [1.0, None, 3.0, 7.0])))
    expected = {
        0: (1, 0, 0, 0, 0),
        1: (1, 0, None, 0, 0),
        2: (2, 1.414214, 1, 2, 0),
        3: (3.666667, 3.055050, 3.333333, 6, 4),
    }
    for pos, values in expected.items():
        r = out[pos]
        got = (r["vib_roll_mean"], r["vib_roll_std"], r["vib_diff_mean"], r["vib_roll_range"], r["vib_rate"])
        for g, e in zip(got, values):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_nan_counts_as_null_and_frame_without_values(spark):
    out = _by_seq(feat.rolling_features(_one_channel(spark, [float("nan"), None, 2.0])))
    assert out[0]["sensor_vibration"] is None
    assert out[0]["vib_roll_mean"] is None and out[0]["vib_roll_range"] is None
    assert out[0]["vib_roll_std"] == 0.0 and out[0]["vib_rate"] == 0.0
    assert out[2]["vib_roll_mean"] == 2.0 and out[2]["vib_rate"] == 0.0


def test_repeated_deliveries_count_once(spark):
    rows = [(1, 7, 0, 0, 1.0, 1.0, 0), (2, 7, 1, 1, 3.0, 3.0, 0), (2, 7, 1, 1, 3.0, 3.0, 0), (3, 7, 2, 2, 5.0, 5.0, 0)]
    out = feat.rolling_features(readings(spark, rows))
    assert out.count() == 3
    assert _by_seq(out)[2]["vib_roll_mean"] == pytest.approx(3.0)


def test_one_row_series_and_ties_in_time(spark):
    rows = [(1, 1, 5, 0, 2.0, 2.0, 0), (3, 2, 1, 0, 1.0, 1.0, 0), (2, 2, 0, 0, 4.0, 4.0, 0)]
    out = {r["reading_id"]: r for r in feat.rolling_features(readings(spark, rows)).collect()}
    assert out[1]["vib_roll_std"] == 0.0
    # Equal ts: seq orders the series, so reading 2 (seq 0) comes first.
    assert out[2]["vib_rate"] == 0.0 and out[3]["vib_rate"] == pytest.approx(-3.0)


@pytest.mark.parametrize("bucket_rows", [20, 57])
def test_bucketed_windows_equal_plain_windows(spark, odd_dir, small_dir, bucket_rows):
    for base in (odd_dir, small_dir):
        r = read_table(spark, base, "readings")
        plain = round_doubles(feat.feature_table(r, SeriesSpec()))
        split = round_doubles(feat.feature_table(r, SeriesSpec(bucket_rows=bucket_rows)))
        assert as_rows(plain) == as_rows(split)


def test_causal(spark, small_dir):
    """Changing later readings never changes earlier readings' features."""
    r = read_table(spark, small_dir, "readings")
    cut = r.agg(F.percentile_approx(F.col("seq"), 0.5)).first()[0]
    before = feat.feature_table(r).where(F.col("seq") <= cut)
    changed = r.withColumn(
        "sensor_vibration", F.when(F.col("seq") > cut, F.lit(1e6)).otherwise(F.col("sensor_vibration"))
    )
    after = feat.feature_table(changed).where(F.col("seq") <= cut)
    assert as_rows(round_doubles(before)) == as_rows(round_doubles(after))


def test_latest_features_are_the_last_rows(spark, odd_dir):
    r = read_table(spark, odd_dir, "holdout_readings")
    latest = round_doubles(feat.latest_features(r).select("device_id", "reading_id", *REAL_FEATURES))
    full = feat.rolling_features(r)
    from pyspark.sql import Window

    w = Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("seq").desc(), F.col("reading_id").desc())
    last = full.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    assert as_rows(latest) == as_rows(round_doubles(last.select("device_id", "reading_id", *REAL_FEATURES)))


def _last_of_whole_table(df):
    from pyspark.sql import Window

    full = feat.rolling_features(df)
    w = Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("seq").desc(), F.col("reading_id").desc())
    last = full.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return as_rows(round_doubles(last.select("device_id", "reading_id", *REAL_FEATURES)))


def test_latest_features_tail_read_widens_and_keeps_odd_series(spark):
    rows = []
    # Device 1: 200 readings one minute apart, then 12 readings a day apart, so
    # the first look-back (sized from the average rate) holds too few readings.
    for i in range(200):
        rows.append((10_000 + i, 1, i, i, float(i % 7), 40.0 + i % 3, 0))
    for j in range(12):
        rows.append((20_000 + j, 1, 200 + j, 200 + 1440 * (j + 1), float(j), 41.0, 0))
    # Device 2: fewer readings than the window, one delivered twice.
    for i in range(4):
        rows.append((30_000 + i, 2, i, 5 * i, float(i), None, 0))
    rows.append((30_003, 2, 3, 15, 3.0, None, 0))
    # Device 3: one reading only.
    rows.append((40_000, 3, 0, 7, 2.5, 33.0, 0))
    df = readings(spark, rows)
    # Device 4: a reading with no time among timed ones.
    extra = readings(spark, [(50_000 + i, 4, i, 3 * i, float(i), 30.0, 0) for i in range(15)])
    extra = extra.withColumn("ts", F.when(F.col("seq") == 0, F.lit(None)).otherwise(F.col("ts")))
    # Device 5: no reading has a time.
    untimed = readings(spark, [(60_000 + i, 5, i, i, float(i), 31.0, 0) for i in range(3)])
    untimed = untimed.withColumn("ts", F.lit(None).cast(untimed.schema["ts"].dataType))
    df = df.unionByName(extra).unionByName(untimed)
    expected = _last_of_whole_table(df)
    assert len(expected) == 5
    got = round_doubles(feat.latest_features(df).select("device_id", "reading_id", *REAL_FEATURES))
    assert as_rows(got) == expected
    # No widening allowed: the look-back falls back to the whole series.


def test_latest_features_send_only_the_newest_readings(spark, odd_dir):
    plan = feat.latest_features(read_table(spark, odd_dir, "readings"))._jdf.queryExecution().executedPlan().toString()
    partial = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert partial and "dense_rank" in partial[0]


def test_noise_columns_are_seeded_and_well_spread(spark):
    ids = spark.range(20000).withColumnRenamed("id", "reading_id")
    a = feat.add_noise_features(ids, 2)
    b = feat.add_noise_features(ids.repartition(7), 2)
    c = feat.add_noise_features(ids, 3)
    assert as_rows(a) == as_rows(b)
    assert as_rows(a) != as_rows(c)
    s = a.agg(F.avg("noise_gauss"), F.stddev_pop("noise_gauss"), F.avg("noise_uniform"),
              F.min("noise_uniform"), F.max("noise_uniform"), F.count_if(F.col("noise_gauss").isNull())).first()
    n = 20000
    assert abs(s[0]) < 5 / n**0.5 and abs(s[1] - 1) < 5 / (2 * n) ** 0.5
    assert abs(s[2]) < 3 / n**0.5 and -1 <= s[3] and s[4] < 1 and s[5] == 0


def test_project_features_keeps_manifest_order(spark):
    df = feat.rolling_features(_one_channel(spark, [1.0, 2.0, 4.0]))
    out = feat.project_features(df, ["temp_rate", "sensor_vibration"]).orderBy("reading_id").collect()
    assert out[2]["feature_names"] == ["temp_rate", "sensor_vibration"]
    assert out[2]["features"] == [2.0, 4.0]
    with pytest.raises(ValueError):
        feat.project_features(df, ["noise_gauss"])
