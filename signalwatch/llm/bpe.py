"""Byte-level BPE encoding and decoding as reductions over a tree.

The encodings of two neighbouring byte strings are joined by encoding a window
around their boundary again. A token sequence is the encoding of its bytes
exactly if every two neighbouring tokens are the encoding of theirs, so once the
window's outermost tokens come out unchanged, nothing outside it can change
either; until then the window grows. Any way of halving a text therefore
gives the same tokens, and long texts need no quadratic merge.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from signalwatch.llm.arrow import decode as as_text, text_function

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte strings up to this length are merged directly, as leaves of the tree.
LEAF_BYTES = 24
#: Stands for a pair that has no rank.
NO_PAIR = 1 << 40
#: Tokens decoded in one piece, as leaves of the tree.
LEAF_TOKENS = 4096
#: Distinct pieces whose tokens a task remembers; the memory starts anew when full.
REMEMBERED_PIECES = 400_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with ``<base64> <rank>`` lines."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    else:
        lines = [row[0].encode() for row in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class TreeEncoder:
    """Encodes and decodes by one vocabulary of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}

    def merge(self, text: bytes) -> list[int]:
        """Merge the lowest-ranked pair, the leftmost first, until none is left."""
        if len(text) > 4 * LEAF_BYTES:
            return self._merge_long(text)
        ranks, parts = self.ranks, [text[i:i + 1] for i in range(len(text))]
        pairs = [ranks.get(a + b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < NO_PAIR:
            i = pairs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_PAIR)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_PAIR)
        return [ranks[part] for part in parts]

    def _merge_long(self, text: bytes) -> list[int]:
        """The same with a heap of pairs, for windows that had to grow."""
        ranks, n = self.ranks, len(text)
        end = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(ranks[text[i:i + 2]], i, i + 2) for i in range(n - 1) if text[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(text[i:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(text[left:stop])) is not None:
                heapq.heappush(heap, (rank, left, stop))
        tokens, i = [], 0
        while i < n:
            tokens.append(ranks[text[i:end[i]]])
            i = end[i]
        return tokens

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours together."""
        if not left or not right:
            return left + right
        width = 1
        while True:
            a, b = min(width, len(left)), min(width, len(right))
            window = self.merge(self.bytes_of(left[-a:] + right[:b]))
            if (a == len(left) or window[0] == left[-a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:-a] + window + right[b:]
            width *= 2

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._halves(piece)

    def _halves(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        middle = len(piece) // 2
        return self.join(self._halves(piece[:middle]), self._halves(piece[middle:]))

    def bytes_of(self, tokens: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, tokens))

    def decode(self, tokens: np.ndarray) -> bytes:
        """Bytes of a token sequence, concatenated up the tree."""
        parts = [self.bytes_of(tokens[i:i + LEAF_TOKENS].tolist()) for i in range(0, len(tokens), LEAF_TOKENS)]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0] if parts else b""


class _Packed(dict):
    """Packed tokens by piece, encoded when first asked for."""

    def __init__(self, encoder: TreeEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        packed = np.array(self.encoder.encode(piece.encode()), "<u4").tobytes()
        if len(piece) < 64:
            self[piece] = packed
        return packed


def encode_tokens(spark: SparkSession, text: Column | str, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct ``(tokens binary, n_tokens bigint)`` of each whole text.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. Each
    match of ``pattern`` is encoded separately; strings of special tokens are
    ordinary text. A null or empty text has no tokens. The vocabulary (a fixed
    file) is broadcast.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))

    def make():
        pieces = regex.compile(pattern)
        packed = _Packed(TreeEncoder(ranks.value)).__getitem__

        def encode(value: bytes) -> tuple:
            tokens = b"".join(map(packed, pieces.findall(as_text(value))))
            return tokens, len(tokens) // 4

        return encode

    return text_function(text, make, {"tokens": "binary", "n_tokens": "bigint"})


def decode_tokens(spark: SparkSession, tokens: Column | str, rank_file: str) -> Column:
    """Struct ``(decoded binary)``: the bytes that packed tokens stand for (null: empty)."""
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))

    def make():
        encoder = TreeEncoder(ranks.value)
        return lambda value: (encoder.decode(np.frombuffer(value, "<u4")),)

    return text_function(tokens, make, {"decoded": "binary"})


def token_table(spark: SparkSession, documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, decoded`` for each document, decoded from the tokens."""
    encoded = documents.select("doc_id", encode_tokens(spark, "text", rank_file).alias("e")).select("doc_id", "e.*")
    return encoded.select("doc_id", "n_tokens", "tokens", decode_tokens(spark, "tokens", rank_file)["decoded"].alias("decoded"))
