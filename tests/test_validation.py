"""Time-ordered splits, expanding folds and fold-wise scaling."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import readings
from signalwatch.operators.positions import global_positions, series_positions, with_series_bucket
from signalwatch.sources.tables import read_table
from signalwatch.spec import SeriesSpec


def table(spark, n, devices=3):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i, i % devices, i // devices, t0 + dt.timedelta(seconds=i)) for i in range(n)]
    return spark.createDataFrame(rows, "reading_id long, device_id long, seq long, ts timestamp_ntz")


def test_positions_have_no_gaps_under_buckets(spark, odd_dir):
    r = read_table(spark, odd_dir, "readings")
    spec = SeriesSpec(bucket_rows=30)
    pos = series_positions(r, spec).toPandas()
    for _, g in pos.groupby("device_id"):
        assert sorted(g["pos"]) == list(range(len(g)))
    plain = series_positions(r, SeriesSpec()).toPandas().set_index("reading_id")["pos"]
    assert (pos.set_index("reading_id")["pos"].sort_index() == plain.sort_index()).all()
    g = global_positions(r, spec, bucket_rows=40).toPandas()
    assert sorted(g["global_pos"]) == list(range(r.dropDuplicates(["reading_id"]).count()))
    order = g.sort_values(["ts", "device_id", "seq", "reading_id"])["global_pos"].tolist()
    assert order == sorted(order)


def test_wrong_clocks_leave_positions_and_bucket_sizes_alone(spark):
    df = table(spark, 4000, devices=1)
    stray = spark.createDataFrame([(9001, 0, 9001, dt.datetime(1970, 1, 1)), (9002, 0, 9002, dt.datetime(2300, 1, 1))], df.schema)
    both = df.unionByName(stray)
    spec = SeriesSpec(bucket_rows=400)
    for positions, name in ((global_positions, "global_pos"), (series_positions, "pos")):
        found = {r["reading_id"]: r[name] for r in positions(both, spec).collect()}
        assert found == {i: i + 1 for i in range(4000)} | {9001: 0, 9002: 4001}
    sizes = with_series_bucket(both, spec).groupBy("_bucket").count().agg(F.max("count")).first()[0]
    assert sizes <= 400
