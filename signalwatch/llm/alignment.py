"""Which tokens of two tokenizers cover the same text, and how often across documents.

Both token sequences are arrays of byte offsets at which tokens end. Where both have a
common end, a group of tokens is complete. As long as both tokenizers cut alike, the
arrays agree at a constant shift of their indices, so runs of one-to-one groups are
found by comparing ever longer slices at that shift. A group that disagrees is walked
token by token to the next common end, which also gives the next shift.

Neither tokenizer joins a sign with white space after it, so texts are cut before white
space and the groups of frequent parts are remembered.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from signalwatch.llm.arrow import portions
from signalwatch.llm.pretrained import ENTRY, PARTS, PartTokens, part_tokens
from signalwatch.sources.tables import checkpoint_root, work_path

SPACE = "▁"
#: Bytes that a worker may spend on remembered parts; the memory starts anew when full.
REMEMBERED = 250 << 20
#: Bytes of links that are looked up together.
CHUNK = 1 << 23


def first_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where each group begins in two lists of ends that have the same last one."""
    firsts_a, firsts_b, i, j = [], [], 0, 0
    while i < len(a):
        width, grows = 1, True
        while width:
            if a[i:i + width] == b[j:j + width]:
                reached = min(i + width, len(a))
                firsts_a += range(i, reached)
                firsts_b += range(j, j + reached - i)
                i, j = reached, j + reached - i
                grows &= i < len(a)
            else:
                grows = False
            # A run that ends within a slice is followed in ever shorter ones.
            width = 2 * width if grows else width // 2
        if i < len(a):
            firsts_a.append(i)
            firsts_b.append(j)
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
    return firsts_a, firsts_b


class Aligner:
    """Groups and links of texts between a byte-level tokenizer (a) and a piece tokenizer (b)."""

    def __init__(self, a: PartTokens, b: SentencePieceProcessor):
        self.a, self.b = a, b
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the piece tokenizer joins words")
        # White space that some piece joins with a sign before it; texts that hold any are never cut.
        joined = {c for piece in pieces for before, c in zip(piece, piece[1:]) if c.isspace() and not before.isspace()}
        self.uncut = re.compile("[\x1c-\x1f" + re.escape("".join(sorted(joined))) + "]")
        self.code = np.dtype("<u4" if len(pieces) * len(a.token_bytes) < 1 << 32 else "<u8")
        self.known, self.size = {}, 0

    def _align(self, parts: list[str]) -> None:
        """Remember ``(groups, links, tokens of a, tokens of b, groups)`` of parts that follow each other, None if not covered."""
        text = "".join(parts)
        a = self.a.tokenizer.encode(text, add_special_tokens=False).ids
        # The sign in front keeps the piece tokenizer from adding a space to the text itself.
        b = self.b.encode("." + text)
        at = 1
        while len(b"".join(self.piece_bytes[i] for i in b[:at])) < 2:
            at += 1
        b, data = b[at:], text.encode()
        a_bytes, b_bytes = [self.a.token_bytes[i] for i in a], [self.piece_bytes[i] for i in b]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            if len(parts) == 1:
                self.known[text] = None
            for part in parts if len(parts) > 1 else ():
                self._align([part])
            return
        a_ends, b_ends = (np.cumsum(list(map(len, tokens))) for tokens in (a_bytes, b_bytes))
        firsts_a, firsts_b = first_tokens(a_ends.tolist(), b_ends.tolist())
        a_names, b_names = list(map(str, a)), list(map(str, b))
        bounds = zip(firsts_a, [*firsts_a[1:], len(a)], firsts_b, [*firsts_b[1:], len(b)])
        groups = [a_names[i] + "|" + b_names[j] if k - i == l - j == 1 else ",".join(a_names[i:k]) + "|" + ",".join(b_names[j:l]) for i, k, j, l in bounds]
        # Between two successive ends of any token, one token of each side covers the text.
        stretches = np.union1d(a_ends, b_ends)
        links = np.array(a)[np.searchsorted(a_ends, stretches)] * len(self.piece_bytes) + np.array(b)[np.searchsorted(b_ends, stretches)]
        packed, size = links.astype(self.code).tobytes(), self.code.itemsize
        ends = np.cumsum([len(part.encode()) for part in parts])
        group_ends = a_ends[np.append(firsts_a[1:], len(a)).astype(np.int64) - 1]
        cuts = np.stack([np.searchsorted(of, ends) + 1 for of in (group_ends, stretches, a_ends, b_ends)], axis=1)
        counts = np.diff(cuts, axis=0, prepend=0)
        for part, (group, link, _, _), (n, m, n_a, n_b) in zip(parts, cuts.tolist(), counts.tolist()):
            self.known[part] = ";".join(groups[group - n:group]).encode(), packed[size * (link - m):size * link], n_a, n_b, n

    def align(self, texts: list[str]) -> list[tuple]:
        """``(groups, links, tokens of a, tokens of b, groups)`` of each text with a space in front.

        A text without tokens, being empty or not covered by its pieces, has none of anything.
        """
        parts = [[" " + text] if self.uncut.search(text) else PARTS.findall(" " + text) for text in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = set().union(*parts).difference(self.known)
        together = [part for part in new if not part[-1].isspace() and SPACE not in part and not self.uncut.search(part)]
        if together:
            self._align(together)
        for part in new.difference(together):
            self._align([part])
        self.size += sum(4 * len(part) + 2 * ENTRY for part in new)
        return [self._joined(found) if text else EMPTY for text, found in zip(texts, parts)]

    def _joined(self, parts: list[str]) -> tuple:
        found = [self.known[part] for part in parts]
        if None in found:
            return EMPTY
        groups, links, n_a, n_b, n_groups = zip(*found)
        return b";".join(groups), b"".join(links), sum(n_a), sum(n_b), sum(n_groups)


EMPTY = (b"", b"", 0, 0, 0)


@functools.cache
def aligner(a: str, b: str) -> Aligner:
    """The aligner of two stored tokenizers, kept for all tasks of a worker."""
    return Aligner(part_tokens(a, plain_specials=True), SentencePieceProcessor(model_file=b))


def align_tokens(text: Column | str, a: str, b: str) -> Column:
    """Struct ``(groups binary, links binary, n_a bigint, n_b bigint, n_groups bigint, chunk bigint)`` of each whole text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids that cover the same bytes, in order.
    ``links`` packs a number for each two tokens that overlap (see ``link_type``).
    ``chunk`` is the same for successive texts with about ``CHUNK`` bytes of links in all.
    ``a`` names a byte-level tokenizer and ``b`` a piece tokenizer that puts a space in
    front of a text; ``a`` gets that space too. Strings of special tokens are plain text.
    Null and empty texts, and those that ``b`` can't restore, have no tokens.
    """
    fields = [("groups", pa.binary()), ("links", pa.binary()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("chunk", pa.int64())]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from pyspark import TaskContext

        chunk, size = TaskContext.get().partitionId() << 32, 0
        for texts, rows in ((batch, rows) for batch in batches for rows in portions(batch)):
            found = aligner(a, b).align([value or "" for value in texts[rows].to_pylist()])
            chunks = []
            for _, links, *_ in found:
                chunks.append(chunk)
                size += len(links)
                if size > CHUNK:
                    chunk, size = chunk + 1, 0
            columns = [*zip(*found), chunks] if found else [[]] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])

    source = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(run, "groups binary, links binary, n_a bigint, n_b bigint, n_groups bigint, chunk bigint")(source.cast("string"))


def link_type(a: str, b: str) -> tuple[str, int]:
    """How links are packed: the type of a number, and what divides it into ids of ``a`` and ``b``."""
    both = aligner(a, b)
    return both.code.str, len(both.piece_bytes)


def link_counts(aligned: DataFrame, packed: tuple[str, int]) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to rows with ``links`` and ``chunk`` from ``align_tokens``, and drop those.

    The count of a pair of ids is the number of rows that link it, over the whole
    table. ``count_sum`` adds up the counts of a row's links, and ``n_best`` says how many
    of them have the highest count of any link of their first id.

    Only the different pairs of a chunk are counted and looked up, so that no pair, however
    frequent, has more than one row for each.
    """
    spark = aligned.sparkSession
    checkpoint_root(spark)
    kind, pieces = packed
    path = work_path(spark, "links")
    kept = [field for field in aligned.schema.fields if field.name not in ("links", "chunk")]
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)

    # Nothing else runs in Python beside the alignment, so only its workers hold tokenizers and remembered parts.
    aligned.write.parquet(path)
    rows = spark.read.parquet(path)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(chunk: int, found: list[np.ndarray]) -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), chunk)), pa.array(pair.astype(np.int64)), pa.array(n)], ["chunk", "pair", "n"])

        now, found = None, []
        for batch in batches:
            for chunk, links in zip(batch["chunk"].to_pylist(), batch["links"]):
                if found and chunk != now:
                    yield counted(now, found)
                    found = []
                now = chunk
                found.append(np.unique(np.frombuffer(links.as_buffer(), kind)))
        if found:
            yield counted(now, found)

    of_chunks = spark.read.parquet(path).select("chunk", "links").mapInArrow(pairs, "chunk bigint, pair bigint, n bigint")
    of_chunks = of_chunks.checkpoint()
    counts = of_chunks.groupBy("pair").agg(F.sum("n").alias("count"))
    first = F.expr(f"pair div {pieces}")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(first.alias("_a")).agg(F.max("count").alias("_highest"))
    counts = counts.join(F.broadcast(highest), first == F.col("_a")).select("pair", "count", (F.col("count") == F.col("_highest")).alias("best"))
    found = of_chunks.select("chunk", "pair").join(counts, "pair")

    def look_up(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        pair, count, best = (pairs[name].to_numpy()[order] for name in ("pair", "count", "best"))
        n_links, n_best, count_sum = [], [], []
        for links in rows["links"]:
            at = np.searchsorted(pair, np.frombuffer(links.as_buffer(), kind).astype(np.int64))
            n_links.append(len(at))
            n_best.append(int(best[at].sum()) if len(at) else 0)
            count_sum.append(int(count[at].sum()) if len(at) else 0)
        table = rows.select([field.name for field in kept])
        for name, values in (("n_links", n_links), ("n_best", n_best), ("count_sum", count_sum)):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table

    result = f"{columns}, n_links bigint, n_best bigint, count_sum bigint"
    return rows.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(look_up, result)
