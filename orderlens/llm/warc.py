"""Web archives (WARC 1.1) in Zstandard: one frame per record behind a frame that holds the dictionary.

An archive begins with a skippable frame that carries the dictionary which all later frames need. Each record is a frame
of its own, so a reader can start at any record and needs the memory of one. Pages are short and alike; a dictionary
saves what they share.

Records with equal payloads are stored once: the one with the smallest page id is a ``response``, the others are
``revisit`` records that name it and keep the payload's digest and length.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.files import each_in_a_task, located

_SKIPPABLE = 0x184D2A5D
_CHUNK = 1 << 20
#: Keys over which every so many rows of one payload are dealt out when they look up their response.
SALTS, COMMON_ROWS = 16, 1_000_000
_WRITTEN = "name string, records long"
_READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None, copy: int) -> str:
    return f"<urn:page:{'' if page is None else page}:{copy}>"


def record(row: dict) -> bytes:
    """One WARC record. A revisit has the HTTP headers of its payload, but not the payload."""
    kind = "response" if row["payload"] is not None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"")
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_record_id(row['page_id'], row['copy'])}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        head.append(f"WARC-Refers-To: {_record_id(row['first_id'], 0)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; an error if its headers or lengths are wrong."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != "WARC/1.1" or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')}: version or length is wrong")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    kind, named = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or digest(payload) != named):
        raise ValueError(f"record {fields['WARC-Record-ID']}: the payload has another length or digest than stated")
    page = lambda name: int(k) if (k := fields[name].split(":")[2]) else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": kind,
        "refers_to": page("WARC-Refers-To") if kind == "revisit" else None,
        "payload_bytes": size,
        "payload_digest": named,
        "payload": payload if kind == "response" else None,
    }


def read_archive(uri: str) -> Iterator[dict]:
    """The records of one archive, one frame in memory at a time."""
    store, path = located(uri)
    with store.open_input_stream(path) as file:
        data = file.read(8)
        reader = zstandard.ZstdDecompressor()
        if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _SKIPPABLE:
            words = file.read(struct.unpack("<I", data[4:])[0])
            reader, data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words)), b""
        while data := data or file.read(_CHUNK):
            frame, parts = reader.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                if not (data := file.read(_CHUNK)):
                    raise ValueError(f"{uri} ends within a record")
            data = frame.unused_data
            yield parse_record(b"".join(parts))


def train_dictionary(pages: DataFrame, samples: int = 2000, size: int = 64 << 10) -> bytes:
    """A dictionary from the first 16 KB of about ``samples`` payloads, spread by hash over the pages.

    It only affects how small the archives get. Too few or too uniform payloads give none.
    """
    step = max(1, pages.count() // samples)
    spread = pages.filter((F.col("html") != "") & (F.pmod(F.xxhash64("page_id", "url"), F.lit(step)) == 0))
    rows = spread.select(F.substring(F.encode("html", "UTF-8"), 1, 16 << 10).alias("part")).limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [bytes(r.part) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _records(pages: DataFrame) -> DataFrame:
    """What to write: a response per distinct payload, and a revisit for every other row.

    Payloads take part in one aggregation, which combines equal ones before the shuffle. The other rows look their
    response up by digest without their payload. They are dealt out over ``SALTS`` keys for every ``COMMON_ROWS`` rows of the
    payload, so a very common one is spread at any size.
    """
    pages = pages.withColumn("digest", F.sha1("html"))
    first = F.min(F.struct("page_id", "url", "html")).alias("first")
    stored = pages.groupBy("digest").agg(first).select("digest", "first.*").withColumn("copy", F.lit(0))
    count = F.count(F.lit(1)).alias("n")
    rows = pages.groupBy("digest", "page_id", "url", F.octet_length("html").alias("size")).agg(count)
    firsts = pages.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), count.alias("total"))
    salts = (SALTS * F.ceil(F.col("total") / COMMON_ROWS)).cast("int").alias("salts")
    firsts = firsts.filter("total > 1").select("digest", F.col("first.page_id").alias("first_id"), "first", salts)
    common = F.broadcast(firsts.filter(F.col("salts") > SALTS).select("digest", "salts"))  # fewer than one per COMMON_ROWS pages
    firsts = firsts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts")
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("salts", F.lit(SALTS))).cast("int")
    again = rows.join(common, "digest", "left").withColumn("salt", salt).drop("salts")
    again = again.join(firsts, ["digest", "salt"]).withColumn(
        "skip", F.struct("page_id", "url").eqNullSafe(F.col("first")).cast("int")
    )
    again = again.filter("n > skip").withColumn("copy", F.explode(F.sequence("skip", F.col("n").cast("int") - 1)))
    columns = ["page_id", "url", "digest", "copy"]
    return stored.select(
        *columns, F.octet_length("html").alias("size"), F.encode("html", "UTF-8").alias("payload"), F.lit(None).cast("long").alias("first_id")
    ).unionByName(again.select(*columns, "size", F.lit(None).cast("binary").alias("payload"), "first_id"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as a record to archives in a new ``folder``.

    Null payloads are empty and count as equal. Of rows with equal payloads, the response is the one with the smallest
    page id, then url; a null id comes first. Repeated rows stay: all but one revisit the first. ``folder/index`` names
    the archives; files left by failed attempts are not in it. Other columns are not read.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    words = train_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst", 0
        store, top = located(folder)
        store.create_dir(top, recursive=True)
        shared = zstandard.ZstdCompressionDict(words) if words else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        with store.open_output_stream(os.path.join(top, name)) as out:
            if words:
                out.write(struct.pack("<II", _SKIPPABLE, len(words)) + words)
            for batch in batches:
                for k in range(len(batch)):
                    row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    row["digest"] = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    out.write(packer.compress(record(row)))
                count += len(batch)
        yield pa.RecordBatch.from_pylist([{"name": name, "records": count}])

    _records(pages).mapInArrow(write, _WRITTEN).write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in the index of ``folder``, each checked against its own headers and lengths.

    ``payload`` is null for revisits, which state the length and digest of the payload that they refer to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in map(str.split, _READ.split(", "))]
        )
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                for row in read_archive(f"{folder}/{name}"):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 8 * _CHUNK or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    index = spark.read.parquet(f"{folder}/index").filter("records > 0")
    return each_in_a_task(index, "name").mapInArrow(read, _READ)
