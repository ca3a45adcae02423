"""WARC archives: an index written with them, and reads of the indexed byte ranges.

Archives are ordinary ``.warc.gz`` files with one gzip member per record.  The
index table names for every record its archive, offset, length, URL and
payload digest, so a selection of records is read by a few sorted byte ranges
instead of whole archives.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

# Bytes of archives that one task reads.
READ_PER_TASK = 1 << 27

INDEX_SCHEMA = ("archive string, offset long, length long, record_id string, url string, "
                "payload_digest string, record_type string")
RECORD_SCHEMA = ("record_id string, url string, record_type string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of an address, which may name S3 as Spark does."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC writers label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the record holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + member.flush()


def parse_record(member: bytes) -> dict:
    """The fields of one record read back; the digest of a response is taken from its payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    name = re.compile("<urn:page:(.*)>")
    return {"record_id": name.match(fields["WARC-Record-ID"])[1] or None, "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": name.match(fields["WARC-Refers-To"])[1] if revisit else None,
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url",
                   payload: str = "html", date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write each row of ``pages`` as a WARC record below ``folder``; returns the index.

    Of rows with equal payloads, the one with the largest id becomes a response
    and the others revisit it.  A null payload is an empty one.  Rows repeated
    with the largest id are all responses, as are rows without an id where no
    row of that payload has one.  ``folder`` must be reachable by every
    executor.  A task writes one archive under a name of its own, and the index
    lists the archives of tasks that finished, so a task that is run again
    leaves no record twice.  Other columns of ``pages`` are not written.
    """
    rows = pages.select(F.col(record_id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = stored(rows.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1 and first is not null").select("digest", "first"), "warc-payloads")
    linked = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"))
    schema = _arrow_schema(INDEX_SCHEMA)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, name = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            index = []
            if out is None and batch.num_rows:
                store, path = _file_system(name)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path, compression=None)
            for row in batch.to_pylist():
                digest = payload_digest(row["payload"])
                member = record_bytes(row["id"] or "", row["url"], row["payload"], digest, row["refers_to"], date)
                out.write(member)
                index.append({"archive": name, "offset": offset, "length": len(member), "record_id": row["id"],
                              "url": row["url"], "payload_digest": digest,
                              "record_type": "response" if row["refers_to"] is None else "revisit"})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(index, schema)
        if out is not None:
            out.close()

    return stored(linked.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, with_payload: bool = True, gap: int = 1 << 16, span: int = 1 << 23) -> DataFrame:
    """The records that the rows of ``index`` name, read back from their archives.

    Rows are sorted by archive and offset; ranges at most ``gap`` bytes apart
    are read as one, up to ``span`` bytes at a time (a longer record is one
    read of its own).  Each index row gives one record.
    """
    schema = _arrow_schema(RECORD_SCHEMA)

    def fetch(archive: str, wanted: list[tuple[int, int]]) -> pa.RecordBatch:
        store, path = _file_system(archive)
        begin, end = wanted[0][0], max(o + n for o, n in wanted)
        with store.open_input_file(path) as source:
            data = source.read_at(end - begin, begin)
        records = [parse_record(data[o - begin : o - begin + n]) for o, n in wanted]
        if not with_payload:
            records = [r | {"payload": None} for r in records]
        return pa.RecordBatch.from_pylist(records, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, wanted = "", []
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted and (name != archive or offset - sum(wanted[-1]) > gap
                               or offset + length - wanted[0][0] > span):
                    yield fetch(archive, wanted)
                    wanted = []
                archive = name
                wanted.append((offset, length))
        if wanted:
            yield fetch(archive, wanted)

    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // READ_PER_TASK)
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD_SCHEMA)
