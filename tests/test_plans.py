"""Physical plans: one full shuffle for the features, pruning, no single-partition work."""

from signalwatch.operators import features as feat
from signalwatch.operators.positions import series_positions
from signalwatch.sources.tables import read_table
from signalwatch.spec import SeriesSpec


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_features_plan(spark, small_dir):
    r = read_table(spark, small_dir, "readings")
    df = feat.feature_table(r, SeriesSpec(bucket_rows=100))
    df.collect()
    text = plan_text(df).split("Initial Plan")[0]
    assert "isFinalPlan=true" in text
    assert "SinglePartition" not in text
    # The readings are shuffled once on (device, bucket); the boundary pass
    # reuses that exchange and shuffles only its small boundary set by device.
    full = [line for line in text.split("\n")
            if "Exchange hashpartitioning(device_id" in line and "_bucket" in line and "ReusedExchange" not in line]
    assert len(full) == 1
    assert "ReusedExchange" in text
    assert "BroadcastExchange" in text


def test_scan_prunes_columns(spark, small_dir):
    r = read_table(spark, small_dir, "readings")
    df = series_positions(r.select("reading_id", "device_id", "seq", "ts"), SeriesSpec())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "sensor_vibration" not in text and "ingest_ts" not in text


def test_device_filter_reaches_the_scan(spark, small_dir):
    r = read_table(spark, small_dir, "readings").where("device_id = 199999999983")
    text = plan_text(feat.feature_table(r))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,199999999983)]" in text
