"""Repeated byte strings across documents, by blockwise sorting of suffixes.

Every string of the chosen length has an anchor: the 32 bytes in it with the
smallest hash, the leftmost of equals. Equal strings have equal anchors at equal
places, so suffixes are put into buckets by anchor and only suffixes of one
bucket are ever compared. Buckets whose anchor occurs once are dropped during
the scan, by a bitmap of fixed size.

A passage that many documents surround with different text makes a bucket larger than a
block. Its strings are then put into smaller buckets, by their distance from the anchor
and by the text that all strings within sixteen bytes of that distance have in common;
where that isn't enough, by the whole string. Equal strings still meet in one bucket.

Tasks sort a bounded block of buckets at a time. As a bucket's equal strings lie
at equal distances from its anchor, every sixteenth byte from there is a
difference cover of them: the ranks of the text at these sample positions are
computed first, by doubling, and then settle long ties between suffixes, which
otherwise compare only a few bytes at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from signalwatch.llm.arrow import portions, text_function
from signalwatch.sources.tables import checkpoint_root, work_path

ANCHOR = 32
COVER = 16
#: Strings of one text that are searched for anchors at a time.
PIECE = 1 << 19
#: Bytes of text whose buckets are sorted at a time; buckets with more are split.
BLOCK = 1 << 20
#: Neighbouring distances from the anchor that go into one bucket, for each time buckets are split.
SPLITS = (COVER, 1)
#: Bits of the maps that mark repeated anchors and large buckets.
ANCHOR_BITS, BUCKET_BITS = 27, 23


def _anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(hash, anchor position, first start, number of starts)`` for each run of strings with one anchor."""
    for begin in range(0, len(text) - length + 1, PIECE):
        piece = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - begin), begin)
        hashes, step = piece.astype(np.uint64) + np.uint64(1), 1
        while step < ANCHOR:
            hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
            hashes ^= hashes >> np.uint64(31)
            step *= 2
        low = np.uint64((1 << 21) - 1)
        least = hashes * np.uint64(0xD6E8FEB86659FD93) & ~low | np.arange(len(hashes), dtype=np.uint64)
        span, width = 1, length - ANCHOR + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        at = (least & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        counts = np.diff(np.append(first, len(at)))
        signed = hashes[at[first]].view(np.int64)
        yield from zip(signed.tolist(), (at[first] + begin).tolist(), (first + begin).tolist(), counts.tolist())


def _load(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes at each position as one number."""
    return np.ndarray((len(text) - 7,), np.uint64, text, strides=(1,))[at]


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """The place of each row of keys among the distinct ones."""
    rank = np.unique(keys[0], return_inverse=True)[1].astype(np.uint64)
    for key in keys[1:]:
        other = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        rank = np.unique(rank << np.uint64(32) | other, return_inverse=True)[1].astype(np.uint64)
    return rank


def repeated_starts(buckets: list[int], before: list[int], starts: list[int], texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each slice of text, which of its strings of ``length`` bytes occur in another slice of its bucket.

    Slice i holds ``starts[i]`` strings and its bucket's anchor ``before[i]`` bytes after its beginning.
    """
    pad, at, parts, begins = bytes(2 * COVER), 0, [], []
    for offset, text in zip(before, texts):
        gap = -(at + offset) % COVER + COVER
        begins.append(at + gap)
        parts += [bytes(gap), text]
        at += gap + len(text)
    buffer = np.frombuffer(b"".join([*parts, bytes(length), pad]), np.uint8)
    # Ranks of the text after each sample position, for lengths that double up to the most a string can hold.
    sample = np.arange(0, at + COVER, COVER)
    rank, reach, target = _ranks(_load(buffer, sample), _load(buffer, sample + 8)), COVER, (length - COVER + 1) // COVER * COVER
    while reach < target:
        step = min(reach, target - reach) // COVER
        rank = _ranks(rank, np.append(rank[step:], np.zeros(step, np.uint64)))
        reach += step * COVER
    counts = np.array(starts)
    owner = np.repeat(np.arange(len(texts)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.array(begins)[owner] + inner
    bucket = np.unique(np.array(buckets), return_inverse=True)[1][owner]
    distance = np.array(before)[owner] - inner
    tied = np.arange(len(owner))
    group = (bucket.astype(np.uint64) << np.uint64(32)) | (distance + PIECE).astype(np.uint64)
    ends = place + length - 2 * COVER
    for keys in ((rank[-(-place // COVER)],), (_load(buffer, place), _load(buffer, place + 8)), tuple(_load(buffer, ends + i) for i in range(0, 2 * COVER, 8))):
        # Only suffixes still tied with another one go on.
        group = _ranks(group, *(key[tied] for key in keys))
        more = np.bincount(group.astype(np.int64))[group.astype(np.int64)] > 1
        tied, group = tied[more], group[more]
        if not len(tied):
            break
    found = np.zeros(len(owner), bool)
    found[tied] = True
    return np.split(found, np.cumsum(counts)[:-1])


def _runs(flags: np.ndarray) -> list[int]:
    """Begin and end of each run of True, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))).tolist()


def _sort_blocks(length: int):
    """Tasks over slices in order of bucket: which strings of each slice are repeated."""

    def finish(rows: list[dict]) -> pa.RecordBatch:
        alone = {}
        for row in rows:
            alone[row["bucket"]] = alone.get(row["bucket"], 0) + 1
        compared = [row for row in rows if alone[row["bucket"]] > 1]
        columns = [[row[c] for row in compared] for c in ("bucket", "before", "starts", "slice")]
        flags = dict(zip((row["digest"] for row in compared), repeated_starts(*columns, length))) if compared else {}
        runs = [[0, row["starts"]] if row["copies"] > 1 else _runs(flags[row["digest"]]) if row["digest"] in flags else [] for row in rows]
        kept = [(row["digest"], run) for row, run in zip(rows, runs) if run]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in kept], pa.binary()), pa.array([r for _, r in kept], pa.list_(pa.int32()))], ["digest", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > BLOCK and row["bucket"] != rows[-1]["bucket"]:
                    yield finish(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["slice"])
        if rows:
            yield finish(rows)

    return run


SLICE = "doc_id bigint, bucket bigint, before int, first bigint, starts int, digest binary, slice binary"


def _bitmap(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bit for each of ``2 ** bits`` ranges of a hash column, set where ``hashes`` has a row."""
    high = F.shiftrightunsigned(column, 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")
    words = hashes.groupBy(F.shiftright(high, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _marked(bitmap: np.ndarray, value: int) -> bool:
    at = (value & (1 << 64) - 1) >> 65 - (64 * len(bitmap)).bit_length()
    return bool(int(bitmap[at >> 6]) >> (at & 63) & 1)


def _digest(part: bytes, before: int) -> bytes:
    """Equal for slices with equal text and an anchor at the same place."""
    return xxhash.xxh3_128_digest(part, before)


def _split(length: int, step: int, marked: Broadcast):
    """Cut slices of marked buckets into those of smaller buckets; the others stay as they are."""

    def parts(row: dict) -> Iterator[dict]:
        start = 0
        while start < row["starts"]:
            nearest = (row["before"] - start) // step * step
            stop = min(row["before"] - nearest + 1, row["starts"])
            # The part that strings from ``nearest`` to ``nearest + step - 1`` bytes before the anchor share.
            shared = row["slice"][row["before"] - nearest:row["before"] - nearest - step + 1 + length]
            piece, before = row["slice"][start:stop + length - 1], row["before"] - start
            bucket = xxhash.xxh3_64_intdigest(shared, (row["bucket"] + nearest) & (1 << 64) - 1)
            yield row | {"bucket": bucket - (bucket >> 63 << 64), "before": before, "first": row["first"] + start, "starts": stop - start,
                         "digest": _digest(piece, before), "slice": piece}
            start = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            large = np.array([_marked(marked.value, bucket) for bucket in batch["bucket"].to_pylist()], bool)
            yield batch.filter(pa.array(~large))
            for at in range(0, int(large.sum()), 256):
                rows = batch.filter(pa.array(large)).slice(at, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([part for row in rows for part in parts(row)], batch.schema)

    return run


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, spans``: begin and end of every repeated string's bytes, as pairs one after the other.

    A string of ``length`` bytes is repeated if it also starts anywhere else in
    ``documents (doc_id, text)``, the same document included. Documents without
    one are left out; pairs may overlap and are in no order.
    """
    if not 4 * COVER + ANCHOR <= length <= 1 << 16:
        raise ValueError("length must be from 96 to 65536")
    spark = documents.sparkSession
    checkpoint_root(spark)
    anchors = text_function("text", lambda: lambda text: ([a[0] for a in _anchors(text, length)],), {"h": "array<bigint>"})["h"]
    again = documents.select(F.explode(anchors).alias("h")).groupBy("h").agg(F.count("*").alias("n")).where("n > 1")
    sent = spark.sparkContext.broadcast(_bitmap(again, "h", ANCHOR_BITS))

    def slices(text: bytes) -> tuple:
        columns, seen = ([], [], [], [], [], []), {}
        for bucket, anchor, first, starts in _anchors(text, length):
            if _marked(sent.value, bucket):
                part = text[first:first + starts + length - 1]
                digest = _digest(part, anchor - first)
                row = (bucket, anchor - first, first, starts, digest, None if digest in seen else part)
                seen[digest] = seen.get(digest, 0) + 1
                for column, value in zip(columns, row):
                    column.append(value)
        return *columns, [int(seen[digest] > 1) for digest in columns[4]]

    kinds = {"bucket": "array<bigint>", "before": "array<int>", "first": "array<bigint>", "starts": "array<int>",
             "digest": "array<binary>", "slice": "array<binary>", "within": "array<int>"}
    path = work_path(spark, "repeated-slices")
    found = documents.select("doc_id", text_function("text", lambda: slices, kinds).alias("s")).select("doc_id", F.explode(F.arrays_zip(*[f"s.{k}" for k in kinds])).alias("e"))
    found.select("doc_id", "e.*").write.parquet(path)
    written = spark.read.parquet(path)
    # A slice that a document holds twice is repeated as a whole; only one needs comparing with other documents.
    within = written.where("within = 1").select("doc_id", F.array(F.col("first"), F.col("first") + F.col("starts") + length - 1).alias("spans"))
    occurrences = written.where("slice is not null").drop("within")
    for step in SPLITS:
        # Copies of a slice are merged before the sort, so only different ones make a bucket large.
        different = occurrences.groupBy("digest").agg(F.first("bucket").alias("bucket"), F.first("starts").alias("starts"))
        large = different.groupBy("bucket").agg(F.sum(F.col("starts") + length - 1).alias("size")).where(F.col("size") > BLOCK)
        marked = _bitmap(large, "bucket", BUCKET_BITS)
        if not marked.any():
            break
        occurrences = occurrences.mapInArrow(_split(length, step, spark.sparkContext.broadcast(marked)), SLICE)
    distinct = occurrences.groupBy("digest").agg(
        F.first("bucket").alias("bucket"), F.first("before").alias("before"), F.first("starts").alias("starts"),
        F.count("*").alias("copies"), F.max("slice").alias("slice"),
    )
    runs = distinct.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sort_blocks(length), "digest binary, runs array<int>")
    spans = F.transform("runs", lambda x, i: F.col("first") + x + F.when(i % 2 == 1, length - 1).otherwise(0))
    across = occurrences.select("doc_id", "digest", "first").join(runs, "digest").select("doc_id", spans.alias("spans"))
    return across.unionByName(within).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching ``(begin, end)`` rows as one, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > ends[:-1])
    return np.stack([spans[new, 0], ends[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], axis=1)


def cut(text: Column | str, spans: Column | str, whole_characters: bool = False) -> Column:
    """Struct ``(kept binary, n_bytes bigint, n_removed bigint, n_spans bigint)``: whole texts without their spans.

    ``n_spans`` counts the maximal removed runs. With ``whole_characters``, a
    character that a run cuts through stays, so that ``kept`` is valid UTF-8.
    Null texts are empty ones, and null spans remove nothing.
    """
    fields = [("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]

    def one(value: bytes, pairs: list[int] | None) -> tuple:
        if not pairs:
            return value, len(value), 0, 0
        runs = merged(np.array(pairs, np.int64).reshape(-1, 2)).tolist()
        if whole_characters:
            inside = lambda at: at < len(value) and value[at] & 0xC0 == 0x80
            for run in runs:
                while inside(run[0]):
                    run[0] += 1
                while inside(run[1]):
                    run[1] -= 1
        ends = [0, *(end for _, end in runs)]
        kept = b"".join(value[a:b] for a, b in zip(ends, [*(begin for begin, _ in runs), len(value)]))
        return kept, len(value), len(value) - len(kept), len(runs)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists, rows in ((t, s, r) for t, s in batches for r in portions(t)):
            found = [one(t.as_buffer().to_pybytes() if t.is_valid else b"", s.as_py()) for t, s in zip(texts[rows], lists[rows])]
            columns = list(zip(*found)) or [[]] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])

    column = lambda c: F.col(c) if isinstance(c, str) else c
    result = F.arrow_udf(run, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return result(column(text).cast("binary"), column(spans))
