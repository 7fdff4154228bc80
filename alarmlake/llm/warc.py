"""Web archives (WARC) of pages, each record compressed by itself with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, as readers of ``.warc.zst`` files
expect; each record is a frame of its own. Spark's text writer stores the frames, so archives can lie
in any store that Spark writes to, and a lost task leaves nothing behind. That writer ends each row
with a separator; here it is an empty skippable frame, which every Zstandard reader passes over.

Pages with equal contents are stored once; the others are records that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.llm.text import prepare_workers, quoted

DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = "\x50\x2a\x4d\x18\0\0\0\0"  # frame 0x184D2A50 with no content

# The dictionary is built from about this many records; its size is fixed.
SAMPLED_RECORDS = 1000
DICTIONARY_BYTES = 65_536

_READ = pa.schema([("key", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])


def record(key: str | None, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or with ``refers_to`` a revisit of the record with that key."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        block += payload or b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
             f"WARC-Record-ID: <urn:page:{_escaped(key)}>", f"WARC-Target-URI: {_escaped(url)}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{_escaped(refers_to)}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _escaped(value: str | None) -> str:
    """A header value on one line; null is written as a lone percent sign."""
    return "%" if value is None else value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _plain(value: str) -> str | None:
    return None if value == "%" else value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def build_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary for records like these; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(df: DataFrame, folder: str, key: str, url: str, html: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record for each row of ``df`` to new archives in ``folder``.

    Of rows with equal contents of at least ``min_revisit_bytes`` bytes, that with the smallest key is
    stored and the others refer to it. Null contents count as empty ones. Rows that repeat the
    smallest key are all stored; where no equal row has a key, all are. Each partition gives one archive.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    payload = F.coalesce(quoted(html).cast("binary"), F.lit(b""))
    rows = df.select(quoted(key).alias("key"), quoted(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    total = max(1, df.count())
    sample = rows.where(F.pmod(F.xxhash64("key", "sha1"), F.lit(total)) < SAMPLED_RECORDS).select("payload")
    dictionary = spark.sparkContext.broadcast(build_dictionary([bytes(r[0]) for r in sample.limit(2 * SAMPLED_RECORDS).collect()]))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    first = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
             .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    again = F.col("first").isNotNull() & (F.col("key").isNull() | (F.col("key") != F.col("first")))
    records = rows.join(first, "sha1", "left").select(
        F.col("key").cast("string"), F.col("url").cast("string"), F.when(~again, F.col("payload")).alias("payload"),
        F.length("payload").cast("bigint").alias("size"), "sha1", F.when(again, F.col("first").cast("string")).alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = dictionary.value
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        lead = [struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared] if shared else []
        for batch in batches:
            found = lead + [writer.compress(record(*row, date)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            lead = []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])

    (records.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.mode("error").option("lineSep", SEPARATOR).text(folder))


def read_records(archive: bytes) -> Iterator[tuple]:
    """(key, url, payload bytes, digest, type, refers to, payload) of each record of an archive."""
    shared = None
    if archive[:4] == struct.pack("<I", DICTIONARY_FRAME):
        size = struct.unpack("<I", archive[4:8])[0]
        shared = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True), 1 << 17)
    while stream.readline():
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        block.readline()
        http = _headers(block)
        payload = block.read() if head["warc-type"] == "response" else None
        if payload is None:
            digest = head["warc-payload-digest"].removeprefix("sha1:")
        else:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = head.get("warc-refers-to")
        yield (_name(head["warc-record-id"]), _plain(head["warc-target-uri"]), int(http["content-length"]), digest,
               head["warc-type"], refers_to and _name(refers_to), payload)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name.lower()] = value
    return found


def _name(record_id: str) -> str | None:
    return _plain(record_id.removeprefix("<urn:page:").removesuffix(">"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder: key, url, payload_bytes, payload_digest, record_type,
    refers_to and payload (null for revisits, and everywhere without ``payloads``).

    Digests of stored payloads are computed anew. A task reads whole archives.
    """
    prepare_workers(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                held, size = [], 0
                for found in read_records(archive.as_py()):
                    held.append(found if payloads else (*found[:-1], None))
                    size += len(held[-1][-1] or b"") + 200
                    if size > 1 << 24:
                        yield _batch(held)
                        held, size = [], 0
                if held:
                    yield _batch(held)

    return (spark.read.format("binaryFile").load(folder).select("content").where(F.length("content") > 0).mapInArrow(
        parse, "key string, url string, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to string, payload binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _READ)], schema=_READ)
