"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into blocks, three more than the bits in which a linked pair may
differ, so that such a pair is equal in at least three of them. Each fingerprint enters a
cell for every choice of three blocks, named by their bits, and linked pairs meet in one.
Three blocks hold so many bits that others seldom meet. Pairs that meet are then verified
on all bits.

A large group of near copies would meet in every pair, so links are made in two
rounds. First each fingerprint is compared only with one leader of each cell it enters,
which already joins most near copies. Then fingerprints are compared only across the
groups so found, and never within one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from signalwatch.llm.arrow import text_function
from signalwatch.llm.components import connected_components
from signalwatch.sources.tables import checkpoint_root

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15
#: Blocks of bits in which two fingerprints that meet are equal.
ALIKE = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a whole text; 0 for one without words.

    A-Z count as a-z, and words are separated by ASCII white space. A bit is set
    if it is set in over half of the shingles' XXH64 values, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """SimHash of each whole text as a bigint (null text: as an empty one)."""
    return text_function(text, lambda: lambda value: (fingerprint(value, shingle_words),), {"print": "bigint"})["print"]


def block_masks(max_bits: int) -> list[int]:
    """The bits of every choice of ``ALIKE`` blocks, as signed 64-bit numbers."""
    blocks = max_bits + ALIKE
    ends = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(ends, ends[1:])]
    return np.array([sum(chosen) for chosen in combinations(masks, ALIKE)], np.uint64).view(np.int64).tolist()


def grid_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """``part, cell, print, node`` for the cells that each fingerprint enters, one in each part."""
    masks = F.array(*[F.lit(mask).cast("bigint") for mask in block_masks(max_bits)])
    entered = prints.select("print", "node", F.posexplode(masks).alias("part", "_mask"))
    return entered.select("print", "node", "part", F.col("print").bitwiseAND(F.col("_mask")).alias("cell"))


def _close(one: str, other: str, max_bits: int) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= max_bits


def leader_links(cells: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: fingerprints linked to the least one of a cell they enter; at most one row for each entry."""
    leaders = cells.groupBy("part", "cell").agg(F.min("print").alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = cells.join(leaders, ["part", "cell"]).where((F.col("print") != F.col("leader")) & _close("print", "leader", max_bits))
    return met.select(F.col("print").alias("a"), F.col("leader").alias("b"))


def group_links(cells: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: groups (``node``) with linked fingerprints.

    Of any two groups in a cell, one isn't the cell's usual group, so only the fingerprints
    of the others are compared with all; a cell with one group costs nothing."""
    usual = cells.groupBy("part", "cell").agg(F.first("node").alias("usual"))
    others = cells.join(usual, ["part", "cell"]).where("node <> usual").select("part", "cell", F.col("print").alias("other"), F.col("node").alias("b"))
    linked = (F.col("node") != F.col("b")) & _close("print", "other", max_bits)
    return cells.join(others, ["part", "cell"]).where(linked).select(F.col("node").alias("a"), "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, print, component_id`` for each row of ``documents (doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Equal fingerprints are compared once, so copies are never paired.
    """
    if not 1 <= max_bits <= 8:
        raise ValueError("max_bits must be from 1 to 8")
    checkpoint_root(documents.sparkSession)
    rows = documents.select("doc_id", simhash("text", shingle_words).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    near = connected_components(leader_links(grid_cells(prints.withColumn("node", F.col("print")), max_bits), max_bits))
    grouped = prints.join(near, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("node")).checkpoint()
    joined = connected_components(group_links(grid_cells(grouped, max_bits), max_bits))
    whole = grouped.join(joined, "node", "left").select("print", "first", F.coalesce("component", "node").alias("whole"))
    named = whole.join(whole.groupBy("whole").agg(F.min("first").alias("component_id")), "whole")
    return rows.join(named.select("print", "component_id"), "print").select("doc_id", "print", "component_id")
