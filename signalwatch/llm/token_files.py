"""Token ids of documents in compact binary files, written and read by Spark tasks.

A file holds the ids of successive documents as independent blocks (see
:mod:`signalwatch.llm.range_coder`), then the documents' ids and lengths, then a
trailer that says where that table begins. The folder's ``manifest`` lists the files of
the tasks that finished, so one that a lost task left behind is never read.

Files lie on a file system that pyarrow opens by its URI (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from signalwatch.llm.arrow import portions
from signalwatch.llm.pretrained import part_tokens
from signalwatch.llm.range_coder import BLOCK_TOKENS, LANES, block_ends, decode_blocks, encode_blocks

#: Magic number, position and length of the document table, and its CRC-32.
TRAILER = struct.Struct("<8sQQI")
MAGIC = b"tokenid1"
#: Ids that are coded at once, and bytes of a file that are read at once.
TOGETHER = LANES * BLOCK_TOKENS
READ = 1 << 23
MANIFEST = "file string, first_id bigint, n_documents bigint, n_tokens bigint"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop also writes ``file:/path``."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def write_file(uri: str, documents: Iterator[tuple[list, list[bytes]]]) -> tuple[int, int]:
    """Write batches of ``(ids, packed tokens)`` to a new file; returns the counts of documents and tokens.

    Memory holds the tokens that are coded at once, however long the file or a document is.
    """
    system, path = _open(uri)
    names, lengths, pending, size = [], [], [], 0
    with system.open_output_stream(path, compression=None) as out:
        for ids, tokens in documents:
            names += ids
            lengths += [len(t) // 4 for t in tokens]
            pending += tokens
            size += sum(map(len, tokens))
            if size >= 4 * TOGETHER:
                data = b"".join(pending)
                whole = size // (4 * TOGETHER) * 4 * TOGETHER
                for at in range(0, whole, 4 * TOGETHER):
                    out.write(encode_blocks(np.frombuffer(data, "<u4", TOGETHER, at)))
                pending, size = [data[whole:]], size - whole
        out.write(encode_blocks(np.frombuffer(b"".join(pending), "<u4")))
        table = pa.table({"doc_id": pa.array(names, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        packed, at = zlib.compress(sink.getvalue(), 1), out.tell()
        out.write(packed + TRAILER.pack(MAGIC, at, len(packed), zlib.crc32(packed)))
    return len(names), sum(lengths)


def read_file(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and tokens, in the file's order; raises ``ValueError`` if the file is damaged."""
    system, path = _open(uri)
    with system.open_input_file(path) as file:
        magic, end, size, checksum = TRAILER.unpack(file.read_at(TRAILER.size, file.size() - TRAILER.size))
        packed = file.read_at(size, end)
        if magic != MAGIC or zlib.crc32(packed) != checksum:
            raise ValueError(f"{uri} has no valid document table")
        table = pa.ipc.open_stream(zlib.decompress(packed)).read_all()
        at, data, tokens = 0, b"", np.zeros(0, np.uint32)
        for name, length in zip(table["doc_id"].to_pylist(), table["n_tokens"].to_pylist()):
            parts, have = [tokens], len(tokens)
            while have < length:
                while len(ends := block_ends(data)[:LANES]) < LANES and at < end:
                    data += file.read_at(min(READ, end - at), at)
                    at = min(at + READ, end)
                if not ends:
                    raise ValueError(f"{uri} ends before its last document")
                parts.append(decode_blocks(data[:ends[-1]]))
                have, data = have + len(parts[-1]), data[ends[-1]:]
            joined = np.concatenate(parts) if len(parts) > 1 else tokens
            tokens = joined[length:]
            yield name, joined[:length]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``documents (doc_id, text)`` with a stored tokenizer and write them in ascending order of doc_id.

    ``end_id`` follows the tokens of each document; a null or empty text has no other.
    Rows that share an id, or have none (first), are documents of their own.
    """
    system, folder = _open(path)
    system.create_dir(folder)
    end = np.array([end_id], "<u4").tobytes()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def encoded(batches: Iterator[pa.RecordBatch], first: list) -> Iterator[tuple[list, list[bytes]]]:
        encoder = part_tokens(tokenizer)
        for batch in batches:
            for rows in portions(batch["text"]):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids = part["doc_id"].to_pylist()
                first.extend(ids[:1] if not first else [])
                yield ids, [tokens + end for tokens in encoder.encode([text or "" for text in part["text"].to_pylist()])]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (batch for batch in batches if len(batch))
        start = next(filled, None)
        if start is None:
            return
        file, first = f"{path}/{uuid.uuid4().hex}.tokens", []
        chain = (batch for group in ((start,), filled) for batch in group)
        n_documents, n_tokens = write_file(file, encoded(chain, first))
        row = {"file": file, "first_id": first[0], "n_documents": n_documents, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("first_id", "n_documents", "n_tokens"))]))

    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of each document in a folder of token files.

    ``start`` counts the tokens of all documents before it, and ``tokens`` holds
    the ids as little-endian unsigned 32-bit integers. Each file is a task of its own.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")).repartition(max(1, files.count()))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows, size = [], 0
                for name, tokens in read_file(file):
                    rows.append((name, start, len(tokens), tokens.astype("<u4").tobytes()))
                    start, size = start + len(tokens), size + len(tokens)
                    if size > TOGETHER // 8:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return placed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")
