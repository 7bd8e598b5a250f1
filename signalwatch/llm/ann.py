"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become 128-bit codes by iterative quantisation: rotations learned on a
bounded sample so that the signs of the rotated axes keep neighbours together.
A code is split into substrings, each with an index of its own. If two codes
differ in at most r bits, then in one of m substrings they differ in at most
r / m, so probing every index within that distance finds each code within
radius r. Those are ranked by exact cosine. The radius is the one that holds
most true neighbours within the sample, where they lie further apart than among all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from signalwatch.sources.tables import checkpoint_root

#: Independent rotations, each giving up to 64 bits of a code.
WORDS = 2
SUBSTRINGS = 8 * WORDS
#: Rows that a task compares with all queries of a block at once.
ROWS = 1024


def usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Hasher:
    """The sample's centre and, for each word of a code, a rotation."""

    centre: np.ndarray
    rotations: tuple[np.ndarray, ...]
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Codes of unit vectors as rows of bytes."""
        return np.concatenate([np.packbits((unit - self.centre) @ r > 0, axis=1) for r in self.rotations], axis=1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_hasher(sample: np.ndarray, k: int, recall: float, rounds: int = 40, seed: int = 11) -> Hasher:
    """Learn rotations from sample vectors, and the radius that holds ``recall`` of their neighbours."""
    random, unit = np.random.default_rng(seed), unit_rows(np.unique(sample, axis=0))
    centre = unit.mean(axis=0)
    centred, size = unit - centre, unit.shape[1]
    axes = np.linalg.svd(centred, full_matrices=False)[2][:64].T if len(unit) >= size else np.eye(size)[:, :64]
    projected, rotations = centred @ axes, []
    for _ in range(WORDS):
        rotation = np.linalg.qr(random.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(rounds):
            signs = np.where(projected @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ signs)
            rotation = left @ right
        rotations.append(axes @ rotation)
    hasher = Hasher(centre, tuple(rotations), 64 * WORDS)
    codes = hasher.codes(unit)
    distances = []
    for row in range(min(256, len(unit))):
        nearness = unit @ unit[row]
        nearness[row] = -2
        nearest = np.argsort(-nearness)[:min(k, len(unit) - 1)]
        distances += np.bitwise_count(codes[nearest] ^ codes[row]).sum(axis=1).tolist()
    radius = int(np.quantile(distances, recall)) + 1 if distances else hasher.radius
    return Hasher(centre, tuple(rotations), radius)


def within(codes: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all (query, code) pairs that differ in at most ``radius`` bits."""
    found = np.zeros((len(queries), len(codes)), bool)
    width = codes.shape[1] // SUBSTRINGS or 1
    places = range(0, codes.shape[1], width)
    # Short vectors have codes of fewer substrings, which must each be probed further.
    reach = radius // max(len(places), 1)
    for at in places:
        keys, bucket = np.unique(codes[:, at:at + width], axis=0, return_inverse=True)
        near = np.bitwise_count(queries[:, None, at:at + width] ^ keys[None]).sum(axis=2) <= reach
        found |= near[:, bucket.ravel()]
    query, row = np.nonzero(found)
    distance = np.zeros(len(query), np.uint16)
    for byte in range(codes.shape[1]):
        distance += np.bitwise_count(queries[query, byte] ^ codes[row, byte])
    kept = distance <= radius
    return query[kept], row[kept]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97,
            sample_rows: int = 5000, query_block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query, by cosine.

    ``vectors (vec_id, embedding)`` all take part as candidates, except for each
    query's own row; vectors that are null, zero, hold null or non-finite
    components, or are not as long as most of the sample take no part. Ties go to
    the smaller vec_id. Queries are handled in blocks of ``query_block``, the most
    that is broadcast at a time. A query with fewer than ``k`` rows within the
    radius is compared with every row.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable(F.col("v")))
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").toArrow()["v"].to_pylist()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if not picked:
        return empty
    sizes = np.array([len(v) for v in picked])
    size = int(np.bincount(sizes).argmax())
    hasher = fit_hasher(np.array([v for v in picked if len(v) == size]), k, recall)
    rows = rows.where(F.size("v") == size)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["v"].flatten().to_numpy().reshape(-1, size)
            codes = hasher.codes(unit_rows(values)) if len(values) else np.zeros((0, 8), np.uint8)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array([c.tobytes() for c in codes], pa.binary())], ["vec_id", "v", "code"])

    indexed = rows.mapInArrow(index, "vec_id bigint, v array<double>, code binary").checkpoint()
    queries = indexed.where(is_query)
    blocks = max(1, -(-queries.count() // query_block))
    block_of = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    results = empty
    for block in range(blocks):
        asked = queries.where(block_of == block).toArrow()
        found = _search(indexed, asked, hasher.radius, k).checkpoint()
        full = set(found.where(F.col("rank") == k).select("query_id").toArrow()["query_id"].to_pylist())
        short = asked.filter(pa.array([i not in full for i in asked["vec_id"].to_pylist()], pa.bool_()))
        if short.num_rows:
            again = _search(indexed, short, 64 * WORDS, k)
            ids = short["vec_id"].to_pylist()
            found = found.where(~F.col("query_id").isin(ids)).unionByName(again).checkpoint()
        results = results.unionByName(found)
    return results


def _search(indexed: DataFrame, asked: pa.Table, radius: int, k: int) -> DataFrame:
    """The ``k`` best rows of the index within ``radius`` of each query of one block."""
    spark = indexed.sparkSession
    ids = asked["vec_id"].to_numpy()
    vectors = np.array(asked["v"].to_pylist(), np.float64).reshape(len(ids), -1)
    codes = np.array([np.frombuffer(c, np.uint8) for c in asked["code"].to_pylist()], np.uint8).reshape(len(ids), -1)
    sent = spark.sparkContext.broadcast((ids, vectors, codes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, codes = sent.value
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                own = part["vec_id"].to_numpy()
                values = part["v"].flatten().to_numpy().reshape(len(own), -1)
                own_codes = np.array([np.frombuffer(c, np.uint8) for c in part["code"].to_pylist()])
                own_lengths = np.sqrt((values * values).sum(axis=1))
                for start in range(0, len(ids), 1024):
                    query, row = within(own_codes, codes[start:start + 1024], radius)
                    query += start
                    other = own[row] != ids[query]
                    query, row = query[other], row[other]
                    score = np.concatenate([np.zeros(0), *(
                        (vectors[query[i:i + 65536]] * values[row[i:i + 65536]]).sum(axis=1) for i in range(0, len(query), 65536)
                    )]) / (lengths[query] * own_lengths[row])
                    best = _top(k, [np.concatenate(x) for x in zip(best, (query, own[row], score))])
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]], pa.int64()), pa.array(best[1], pa.int64()), pa.array(best[2], pa.float64())],
                                         ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = indexed.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _top(k: int, rows: list[np.ndarray]) -> list[np.ndarray]:
    """The first ``k`` of each query's ``(query, vec_id, score)``, by score and then vec_id."""
    query, vec_id, score = rows
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    kept = order[place < k]
    return [query[kept], vec_id[kept], score[kept]]
