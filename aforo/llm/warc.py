"""Web archives: a deterministic sharded writer, and a reader.

Records are dealt by ranges of their id that depend on the ids alone, sorted, and
written as one gzip member each. A file rolls over to the next one at a compressed
size. Headers and digests are made anew from the payload, and dates are a parameter,
so the same pages always give the same files. A task writes under a hidden temporary
name and renames the finished file; a repeated task writes the same bytes again. The
manifest, a table with a row per file, is committed last: archives without one are
incomplete.

Of records with equal payloads, the one with the largest id is a response and the
others revisit it. That record is found by an aggregation over digests; its id then
travels with the digest in the same sort as the pages, just before the pages with that
id and payload, so payloads are shuffled once.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.ranges import range_of, range_starts

SHARD_PAGES = 2000
ROLL_BYTES = 32 << 20
DATE = "1970-01-01T00:00:00Z"
LEVEL = 5
STEP = 1 << 16  # bytes unpacked at once
MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, records bigint, first_id bigint, last_id bigint, bytes bigint, sha256 string"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One archive record: a response, or a revisit of the record ``refers_to``, which has no payload of its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'unnumbered' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _File:
    """An archive under a temporary name, and its manifest row once it is finished."""

    def __init__(self, folder: str, shard: int, number: int):
        self.name = f"shard-{shard:06d}-{number:04d}.warc.gz"
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.hidden = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.hidden, compression=None)
        self.hash, self.size, self.records, self.ids = hashlib.sha256(), 0, 0, []

    def add(self, page_id: int | None, data: bytes) -> None:
        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.stream.write(member)
        self.hash.update(member)
        self.size += len(member)
        self.records += 1
        if page_id is not None:
            self.ids = [*self.ids[:1], page_id]

    def finish(self) -> dict:
        self.stream.close()
        self.system.move(self.hidden, f"{self.folder}/{self.name}")
        first, last = (self.ids[0], self.ids[-1]) if self.ids else (None, None)
        row = {"file": self.name, "records": self.records, "first_id": first, "last_id": last}
        return row | {"bytes": self.size, "sha256": self.hash.hexdigest()}


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Archive all ``pages`` in ``folder``, a new one that all executors share; returns the manifest.

    A null payload is empty and a null URL is left out. Keys are whole numbers; rows whose key repeats are
    archived one by one, and where their payloads are equal too, all are responses. Pages without a key are
    responses as well, spread over all files by their payload.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"), body.alias("payload"))
    digests = pages.select("id", F.sha1("payload").alias("sha"), F.octet_length("payload").alias("size"))
    newest = digests.groupBy("sha", "size").agg(F.max("id").alias("refers_to"), F.min("id").alias("least"))
    revisits = digests.join(newest.filter("least < refers_to"), ["sha", "size"]).filter("id < refers_to")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("url", "string"), ("payload", "binary"))]
    notes = revisits.select("id", *nothing, "refers_to", "sha", "size")
    starts = range_starts(pages.select("id"), SHARD_PAGES)
    shards = len(starts) or -(-pages.count() // SHARD_PAGES) or 1
    anywhere = F.pmod(F.xxhash64("payload", "url"), F.lit(shards)).cast("int")
    shard = F.when(F.col("id").isNull(), anywhere).otherwise(range_of(F.col("id"), starts))
    rows = pages.unionByName(notes.distinct(), allowMissingColumns=True)
    same = F.coalesce("sha", F.sha1("payload")), F.coalesce("size", F.octet_length("payload"))
    rows = rows.withColumn("shard", shard).repartitionById(shards, F.col("shard"))  # a task for each
    rows = rows.sortWithinPartitions("shard", "id", *same, F.col("refers_to").desc(), "url")
    kind = pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("records", "first_id", "last_id", "bytes")), ("sha256", pa.string())])
    uri = folder if "://" in folder or folder.startswith("/") else re.sub("^([a-z]+):/*", r"\1:///", folder)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, at, number, note, done = None, None, 0, None, []
        for batch in batches:
            ids, urls, payloads, refers, shards = (batch.column(c) for c in ("id", "url", "payload", "refers_to", "shard"))
            shas, sizes = batch.column("sha"), batch.column("size")
            for i in range(len(batch)):
                page_id, refers_to = ids[i].as_py(), refers[i].as_py()
                if refers_to is not None:  # a note for the pages that follow, if they have its id and payload
                    note = (page_id, sizes[i].as_py(), shas[i].as_py()), refers_to
                    continue
                if file and (shards[i].as_py() != at or file.size >= ROLL_BYTES):
                    done.append(file.finish())
                    file = None
                if file is None:
                    number = number + 1 if shards[i].as_py() == at else 0
                    at = shards[i].as_py()
                    file = _File(uri, at, number)
                payload, other = payloads[i].as_py(), None
                if note and note[0][0] == page_id and note[0] == (page_id, len(payload), hashlib.sha1(payload).hexdigest()):
                    other = note[1]
                file.add(page_id, record(page_id, urls[i].as_py(), payload, other))
        if file:
            done.append(file.finish())
        yield pa.RecordBatch.from_pylist(done, kind)

    path = f"{folder}/{MANIFEST}"
    system, where = fs.FileSystem.from_uri(uri)
    system.create_dir(where)
    rows.mapInArrow(archive, MANIFEST_SCHEMA).write.parquet(path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


_HEADER = re.compile(rb"^([^:\r\n]+): ?(.*?)\r\n", re.M)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive file, unpacked in small steps."""
    data, at = memoryview(data), 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            step = data[at : at + STEP]
            if not step:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(step))
            at += len(step) - len(member.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = {k.decode(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
        yield headers, rest[: int(headers["Content-Length"])]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: page_id (or null), url, record_type, refers_to, payload_digest,
    payload_bytes (of the whole payload, also for revisits) and payload (null for revisits)."""
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in schema.split(", ")]

    def number(name: str) -> int | None:
        last = name.rpartition(":")[2].rstrip(">")
        return None if last == "unnumbered" else int(last)

    def rows(content: bytes) -> Iterator[tuple]:
        for headers, block in parse(content):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            response = headers["WARC-Type"] == "response"
            if response and (len(payload) != size or _digest(payload) != digest):
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            target = None if response else number(headers["WARC-Refers-To"])
            yield number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], target, digest, size, payload if response else None

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns = list(zip(*rows(content.as_py())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(unpack, schema)
