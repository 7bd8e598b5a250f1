"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True where CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds == fold


def sample_ids(rows: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of ``(doc_id, label)`` for each label, in hashed id order.

    Rows are counted first, and only ids whose hash lies in the lowest part of
    its range, with about twice the rows wanted, go on to the final choice. So
    its size is bounded by ``per_class`` and the number of labels, whatever the input.
    """
    place = F.xxhash64("doc_id")
    part, low = place / 2.0**64 + 0.5, F.lit(False)
    for label, n in rows.groupBy("label").count().collect():
        low |= F.col("label").eqNullSafe(F.lit(label)) & (part <= (2 * per_class + 100) / n)
    order = Window.partitionBy("label").orderBy(place, "doc_id")
    ranked = rows.where(low).select("doc_id", "label").withColumn("_place", F.row_number().over(order))
    return ranked.where(F.col("_place") <= per_class).select("doc_id", "label")


def sampled_features(documents: DataFrame, sample: DataFrame, features: Column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, feature ids and row offsets of the sampled documents.

    ``features`` makes a distinct ``array<bigint>`` from ``text``. The sample
    is bounded by its parameters, so it is broadcast to the scan of documents.
    """
    ids = F.broadcast(sample.withColumnRenamed("doc_id", "_sampled"))
    rows = documents.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_sampled"))
    table = rows.select("doc_id", "label", features.alias("ids")).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    label, lists = table["label"].to_numpy(), table["ids"].combine_chunks()
    lengths = np.array([0, *np.diff(lists.offsets.to_numpy())], dtype=np.int64)
    # A copy of its own, so that the collected table can be freed.
    values = np.array(lists.flatten())
    del table, lists
    pa.default_memory_pool().release_unused()
    return label, values, np.cumsum(lengths)
