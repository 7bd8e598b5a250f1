"""Test items that documents contain, by size-partitioned MinHash and exact containment.

An item's MinHash sketch is the share of its word shingles with the smallest
hashes. Items are partitioned by size, and a partition's sketches are just
long enough that a document holding the required share of an item's shingles
must hold one of its sketch: the share that may be missing never covers it.
Documents look their shingles up in bitmaps of fixed size, so the scan moves
only shingles of candidates; these are then counted exactly, as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from signalwatch.llm.arrow import decode, text_function
from signalwatch.sources.tables import checkpoint_root

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
#: Bits of each bitmap; more items raise the number of false candidates, not its size.
BITS = 24


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return WORD.findall(decode(text).lower().encode())


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    count = len(codes) - size + 1
    hashes = np.zeros(max(count, 0), np.uint64)
    for i in range(size if count > 0 else 0):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + count]
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _bitmap(buckets: Iterable[int]) -> np.ndarray:
    bits = np.zeros(1 << BITS, bool)
    bits[np.fromiter(buckets, np.int64)] = True
    return np.packbits(bits)


def _item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """``item_id, size, shingle, hash, width`` for each distinct shingle of each item."""

    def shingles(text: bytes) -> tuple:
        words = words_of(text)
        width = min(shingle_words, len(words))
        found = dict(zip((b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)), shingle_hashes(words, width).tolist())) if words else {}
        return [s.decode("utf-8", "replace") for s in found], [h - (1 << 63) for h in found.values()], width

    made = text_function("text", lambda: shingles, {"shingle": "array<string>", "hash": "array<bigint>", "width": "int"})
    rows = items.select("item_id", made.alias("s")).distinct()
    return rows.select("item_id", F.size("s.shingle").alias("size"), "s.width", F.explode(F.arrays_zip("s.shingle", "s.hash")).alias("e")).select(
        "item_id", "size", "width", "e.shingle", "e.hash"
    )


def contained_items(documents: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, shared, containment``: items of which a document holds the required share of shingles.

    Shingles are ``shingle_words`` lower-case words without punctuation; an item
    of fewer words is one shingle. Null texts and items without words match nothing.
    """
    checkpoint_root(documents.sparkSession)
    shingles = _item_shingles(items, shingle_words).checkpoint()
    top = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    order = F.row_number().over(Window.partitionBy("item_id", "size").orderBy("hash", "shingle"))
    sketch = shingles.withColumn("place", order).where(F.col("place") <= F.floor(top * F.lit(1 - containment) + 1e-9) + 1)
    bucket = F.shiftrightunsigned(F.col("hash"), 64 - BITS).alias("bucket")
    buckets = lambda df: df.select(bucket).distinct().toArrow()["bucket"].to_pylist()
    widths = [row[0] for row in shingles.select("width").distinct().collect()]
    sent = documents.sparkSession.sparkContext.broadcast((_bitmap(buckets(sketch)), _bitmap(buckets(shingles))))

    def make():
        sketches, all_items = sent.value
        held = lambda bits, at: bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 != 0

        def find(text: bytes) -> tuple:
            words, found = words_of(text), set()
            for width in widths:
                # The sign is flipped as in the items' hashes, which are bigints.
                at = ((shingle_hashes(words, width) ^ np.uint64(1 << 63)) >> np.uint64(64 - BITS)).astype(np.int64)
                if held(sketches, at).any():
                    found.update(b" ".join(words[i:i + width]) for i in np.flatnonzero(held(all_items, at)).tolist())
            return ([s.decode("utf-8", "replace") for s in found],)

        return find

    hits = documents.select("doc_id", text_function("text", make, {"shingle": "array<string>"})["shingle"].alias("found"))
    hits = hits.where(F.size("found") > 0).select("doc_id", F.explode("found").alias("shingle")).distinct()
    pairs = hits.join(shingles.select("item_id", "size", "shingle"), "shingle").groupBy("doc_id", "item_id", "size").agg(F.count("*").alias("shared"))
    share = F.col("shared") / F.col("size")
    return pairs.where(share >= containment - 1e-9).select("doc_id", "item_id", "shared", share.alias("containment"))
