"""Web archives: written, normalised to one gzip member per record, and read by index.

Spark's text writer gives each archive as a single gzip stream, in which no
record can be reached without inflating all before it. The normaliser inflates
such a stream once, rewrites every record as a gzip member of its own, and
writes an index of the members' offsets beside the archive, so that readers
fetch single records.

Archives lie on a file system that pyarrow opens by its URI (local, HDFS, S3,
GCS), as tasks stream them; pages are read by Spark from anywhere.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

END_OF_LINE = "\r\n"
END_OF_RECORD = "\r\n\r\n"
RECORD_ID = "urn:page:"
#: Rows of a payload held by many pages are spread over so many join keys.
SALTS = 32
CHUNK = 1 << 20


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of a binary column's SHA-1: four signs for every five hex digits."""
    digits, alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    fives = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + i, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*fives), digits, alphabet)


def page_records(pages: DataFrame, smallest_revisit: int = 0, captured: str | None = None) -> DataFrame:
    """``page_id, record``: one WARC record of each row of ``pages (page_id, url, html)``.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest page_id is a response record and the others are revisit
    records that refer to it, without a payload. A null html is an empty payload.
    """
    captured = captured or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    slim = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    slim = slim.where(F.col("size") >= smallest_revisit)
    shared = slim.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = shared.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    revisits = (
        slim.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
        .join(shared, ["digest", "salt"])
        .where("page_id <> first")
        .select(F.col("page_id").alias("revisit_id"), "first")
        .distinct()
    )
    rows = pages.select("page_id", "url", payload.alias("payload")).join(revisits, F.col("page_id") == F.col("revisit_id"), "left")
    first = F.col("first")
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.concat(F.lit(RECORD_ID), F.col("page_id")))
    answer = F.concat(
        F.lit(END_OF_LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
        F.octet_length("payload"), F.lit(END_OF_RECORD),
    )
    body = F.when(first.isNull(), F.concat(answer, F.col("payload").cast("string"))).otherwise(answer)
    head = F.concat_ws(
        END_OF_LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(first.isNull(), "response").otherwise("revisit")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload"))),
        F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), first, F.lit(">")),
        F.when(first.isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    )
    return rows.select("page_id", F.concat(head, F.lit(END_OF_RECORD), body).alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records as archives that are one gzip stream each, a file for every partition."""
    (records.select("record").write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(path))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop also writes ``file:/path``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def _header(stream) -> tuple[bytes, dict[str, str]]:
    """The next block of header lines with its end, and its fields by lower-case name."""
    lines = []
    while (line := stream.readline()) and (line.strip() or not lines):
        if line.strip():
            lines.append(line)
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return b"".join([*lines, b"\r\n"]) if lines else b"", {name.strip().lower(): value.strip() for name, _, value in fields}


def normalise(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record and a sidecar index; returns the record count.

    Memory holds one chunk at a time, however long the archive or a record is.
    Both files appear under their names only when complete, so a repeated or
    duplicated attempt leaves the same result.
    """
    system, path = _open(source)
    out_system, out_path = _open(target)
    attempt, count = f".{uuid.uuid4().hex}.tmp", 0
    with (
        io.BufferedReader(gzip.GzipFile(fileobj=system.open_input_stream(path, compression=None)), CHUNK) as stream,
        out_system.open_output_stream(out_path + attempt, compression=None) as out,
        out_system.open_output_stream(out_path + ".index.json" + attempt, compression=None) as index,
    ):
        while True:
            head, fields = _header(stream)
            if not head:
                break
            start, member = out.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
            out.write(member.compress(head))
            left = int(fields["content-length"])
            while left:
                chunk = stream.read(min(left, CHUNK))
                if not chunk:
                    raise ValueError(f"{source} ends inside a record")
                out.write(member.compress(chunk))
                left -= len(chunk)
            out.write(member.compress(END_OF_RECORD.encode()) + member.flush())
            entry = {"record_id": fields.get("warc-record-id"), "archive": target, "position": start, "length": out.tell() - start}
            index.write(json.dumps(entry).encode() + b"\n")
            count += 1
    out_system.move(out_path + attempt, out_path)
    out_system.move(out_path + ".index.json" + attempt, out_path + ".index.json")
    return count


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """``normalise`` every archive of a folder into ``<target>/*.warc.gz``; returns the record count."""
    system, path = _open(target)
    system.create_dir(path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    # Each archive is a task of its own; only the names are shuffled.
    files = files.repartition(max(1, files.count()), "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["path"].to_pylist()
            done = [normalise(name, f"{target}/{name.rsplit('/', 1)[-1].split('.')[0]}.warc.gz") for name in names]
            yield pa.RecordBatch.from_pydict({"records": pa.array(done, pa.int64())})

    return files.mapInArrow(run, "records bigint").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def read_record(member: bytes) -> dict:
    """Page, type and payload facts of one record's gzip member.

    A revisit gives the size and digest that its headers state of the payload it refers to.
    """
    stream = io.BytesIO(zlib.decompress(member, 31))
    _, fields = _header(stream)
    _, answer = _header(stream)
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID)) if name in fields else None
    record = {"page_id": number("warc-record-id"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to")}
    if record["record_type"] == "revisit":
        return record | {"payload": None, "payload_bytes": int(answer["content-length"]),
                         "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}
    payload = stream.read()[:-len(END_OF_RECORD)]
    return record | {"payload": payload, "payload_bytes": len(payload),
                     "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


RECORD_TYPES = {"page_id": "bigint", "payload": "binary", "payload_bytes": "bigint", "payload_digest": "string",
                "record_type": "string", "refers_to": "bigint"}


def read_archives(spark: SparkSession, path: str, columns: tuple[str, ...] = tuple(RECORD_TYPES)) -> DataFrame:
    """The chosen ``columns`` of every record in a folder of normalised archives, fetched by its index entry."""
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[RECORD_TYPES[name]]) for name in columns])
    index = spark.read.schema("archive string, position bigint, length bigint").option("pathGlobFilter", "*.index.json").json(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, archive = None, None
        for batch in batches:
            rows, size = [], 0
            for entry in batch.to_pylist():
                if entry["archive"] != name:
                    name = entry["archive"]
                    system, at = _open(name)
                    archive = system.open_input_file(at)
                record = read_record(archive.read_at(entry["length"], entry["position"]))
                rows.append({column: record[column] for column in columns})
                size += len(record["payload"] or b"") if "payload" in columns else 0
                if size > 32 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return index.mapInArrow(run, ", ".join(f"{name} {RECORD_TYPES[name]}" for name in columns))
