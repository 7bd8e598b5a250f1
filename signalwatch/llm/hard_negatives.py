"""Hard negatives of anchor vectors, by lists that neighbouring anchors share.

Anchors with one label are clustered by direction. For a cluster, candidates are sorted
once by the most that any member's inner product with them can reach, relative to the
member's length: the candidate's length times the cosine of its angle to the cluster's
centre less the cluster's widest angle. Each member walks that list from the top and
stops once no later candidate can enter its result, so results are exact.

Two walks are needed: one finds each anchor's positives, whose scores then bound the
scores of its negatives in the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from signalwatch.sources.tables import checkpoint_root

#: Candidates that a task sorts at once, and how many of a list are compared at a time.
ROWS = 1 << 14
STRIDE = 1 << 10
#: Anchors of a cluster, on average.
MEMBERS = 32
#: The result type of both walks: a score belongs to one of the anchor's goals.
FOUND = "anchor_id bigint, goal int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Cluster:
    """Anchors of one label that point in similar directions, and which scores they look for.

    ``least`` and ``most`` bound the scores of each member's goals, a row for each member.
    """

    label: int
    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    angle: float
    least: np.ndarray
    most: np.ndarray


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (zero for zero) and lengths."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def grouped(vectors: np.ndarray, rounds: int = 5, seed: int = 5) -> np.ndarray:
    """A cluster number for each vector, by k-means over directions."""
    unit, _ = directions(vectors)
    centres = unit[np.random.default_rng(seed).choice(len(unit), -(-len(unit) // MEMBERS), replace=False)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = directions(sums)[0]
    return nearest


def clusters(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[Cluster]:
    found = []
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        groups = grouped(vectors[own])
        for group in np.unique(groups):
            rows = own[groups == group]
            unit, lengths = directions(vectors[rows])
            centre = directions(unit.sum(axis=0, keepdims=True))[0][0]
            widest = np.arccos(np.clip(unit[lengths > 0] @ centre, -1, 1)).max(initial=0.0)
            found.append(Cluster(int(label), ids[rows], vectors[rows], centre, float(widest), least[rows], most[rows]))
    return found


class Walk:
    """The best ``k`` candidates so far for every goal of a cluster's members."""

    def __init__(self, cluster: Cluster, k: int):
        self.cluster, self.k = cluster, k
        self.lengths = directions(cluster.vectors)[1]
        #: The score that a candidate needs to enter each goal's result.
        self.needed = cluster.least.copy()
        self.best = [np.zeros(0, np.int64)] * 3

    def over(self, ids: np.ndarray, vectors: np.ndarray, unit: np.ndarray, lengths: np.ndarray) -> None:
        """Walk the list of these candidates until none of the rest can enter a result."""
        angles = np.arccos(np.clip(unit @ self.cluster.centre, -1, 1))
        # The margin covers rounding, as scores are whole numbers but bounds are not.
        bounds = lengths * np.cos(np.maximum(angles - self.cluster.angle, 0)) + 1e-9 * lengths
        order = np.argsort(-bounds)
        for at in range(0, len(order), STRIDE):
            part = order[at:at + STRIDE]
            going = np.flatnonzero(bounds[part[0]] * self.lengths + 0.5 >= self.needed.min(axis=1))
            if not len(going):
                break
            self._compare(going, ids[part], vectors[part])

    def _compare(self, going: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = (self.cluster.vectors[going] @ vectors.T).astype(np.int64)
        own = self.cluster.ids[going][:, None] == ids
        goals, new = self.needed.shape[1], [self.best]
        for goal in range(goals):
            enters = (scores >= self.needed[going, goal, None]) & (scores <= self.cluster.most[going, goal, None]) & ~own
            member, row = np.nonzero(enters)
            new.append([going[member] * goals + goal, ids[row], scores[member, row]])
        goal, vec_id, score = (np.concatenate(column) for column in zip(*new))
        order = np.lexsort((vec_id, -score, goal))
        ordered = goal[order]
        place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        self.best = [column[order[place < self.k]] for column in (goal, vec_id, score)]
        last = order[place == self.k - 1]
        self.needed.ravel()[goal[last]] = score[last]

    def rows(self) -> list[np.ndarray]:
        goal, vec_id, score = self.best
        goals = self.needed.shape[1]
        return [self.cluster.ids[goal // goals], goal % goals, vec_id, score]


def _walk(candidates: DataFrame, groups: list[Cluster], k: int, same_label: bool) -> DataFrame:
    """The best ``k`` candidates of every task for each goal, of the anchor's label or of all others."""
    sent = candidates.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = [Walk(cluster, k) for cluster in sent.value]

        def finish(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
            unit, lengths = directions(vectors)
            for label in {walk.cluster.label for walk in walks}:
                kept = np.flatnonzero((labels == label) == same_label)
                columns = ids[kept], vectors[kept], unit[kept], lengths[kept]
                for walk in walks:
                    if walk.cluster.label == label and len(kept):
                        walk.over(*columns)

        parts, size = [], 0
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            parts.append(batch)
            size += len(batch)
            if size >= ROWS:
                finish(parts)
                parts, size = [], 0
        if parts:
            finish(parts)
        columns = [np.concatenate(column) for column in zip(*(walk.rows() for walk in walks))]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor_id", "goal", "vec_id", "score"])

    best = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    found = candidates.mapInArrow(run, FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, v`` of usable rows, with components times ``scale`` rounded down.

    Rows without an id or label, without a vector, with a null or non-finite component or
    of another length than most take no part. Of rows that share an id, the least one does.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("embedding").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall(v, finite), F.lit(False)))
    whole = F.struct(F.col("label").cast("bigint").alias("label"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"))
    one = rows.select("vec_id", whole.alias("of")).groupBy("vec_id").agg(F.min("of").alias("of")).select("vec_id", "of.*")
    size = one.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return one.where(F.size("v") == (size["n"] if size else 0))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, anchor_block: int = 4096) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the components of ``vectors (vec_id, label, embedding)``
    times ``scale``, rounded down. The positives of an anchor are the best other rows
    of its label. For each, the best rows of other labels follow whose scores lie between the
    given percentages of the positive's. Ties go to the smaller vec_id. Anchors are
    handled in blocks of ``anchor_block``, the most that is broadcast at a time. See
    ``whole_vectors`` for the rows that take no part; an anchor without positives, or
    a positive without negatives, has no rows. Scores must stay below 2**53.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = whole_vectors(vectors, scale).checkpoint()
    # Equal vectors tie everywhere, so only the smallest ids of each label can be chosen.
    copies = Window.partitionBy("label", "v").orderBy("vec_id")
    candidates = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= max(positives + 1, negatives)).drop("_copy").checkpoint()
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // anchor_block))
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    results = spark.createDataFrame([], schema)
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toArrow().sort_by("vec_id")
        if not asked.num_rows:
            continue
        ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        matrix = asked["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        limit = np.iinfo(np.int64)
        everything = np.full((len(ids), 1), limit.min), np.full((len(ids), 1), limit.max)
        near = _walk(candidates, clusters(ids, labels, matrix, *everything), positives, True).toArrow()
        member, goal, score = np.searchsorted(ids, near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1, near["score"].to_numpy()
        # Goals that no score can reach stand for missing positives, and for those with negative scores.
        least, most = np.full((len(ids), positives), limit.max), np.full((len(ids), positives), limit.min)
        least[member, goal] = np.where(score >= 0, -(-score * least_percent // 100), limit.max)
        most[member, goal] = score * most_percent // 100
        far = _walk(candidates, clusters(ids, labels, matrix, least, most), negatives, False)
        chosen = spark.createDataFrame(near.select(["anchor_id", "rank", "vec_id", "score"]).rename_columns(["anchor_id", "_place", "positive_id", "positive_score"]))
        pairs = far.withColumn("_place", F.col("goal") + 1).join(F.broadcast(chosen), ["anchor_id", "_place"])
        block_rows = pairs.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results = results.unionByName(block_rows.checkpoint())
    return results
