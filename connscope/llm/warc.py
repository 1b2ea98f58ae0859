"""WARC archives whose records are compressed with a dictionary of their own kind.

Each archive begins with a skippable Zstandard frame that holds a dictionary
trained on its records.  Every record is a frame of its own, so one can be read
without the others.  A page whose payload equals another's is stored as a revisit:
headers that point to the record with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.sources.storage import fresh_dir

ARCHIVE_BYTES = 32 << 20  # of records, before compression; a longer record has an archive to itself
DICTIONARY_BYTES = 64 << 10  # at most, and at most a sixteenth of the records
SAMPLE_BYTES = 4 << 20  # of an archive's records, evenly spaced, that its dictionary is trained on
_SKIPPABLE = 0x184D2A5D
_RECORD_ID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-8000-([0-9a-f]{4})-([0-9a-f]{12})")


def record_id(page_id: int | None) -> str:
    """The WARC-Record-ID of a page: a UUID that ends with its number, or a random one if it has none."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    digits = f"{page_id & (1 << 64) - 1:016x}"
    return f"<urn:uuid:70616765-6964-8000-{digits[:4]}-{digits[4:]}>"


def page_of(record: str) -> int | None:
    found = _RECORD_ID.search(record)
    if not found:
        return None
    number = int("".join(found.groups()), 16)
    return number - (1 << 64) if number >> 63 else number


def build_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``original``, which keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    own = record_id(page_id)
    target = urllib.parse.quote(url or own.strip("<>"), safe="%/:?#[]@!$&'()*+,;=~")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: {own}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if original is not None:
        lines += [f"WARC-Refers-To: {record_id(original)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes]) -> bytes:
    """The dictionary's frame, then one frame per record."""
    total = sum(map(len, records))
    step = 1 + total // SAMPLE_BYTES
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, total // 16)), records[::step], k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records to learn from
        trained = zstandard.ZstdCompressionDict(b"")
    stored = trained.as_bytes()
    frames = [struct.pack("<II", _SKIPPABLE, len(stored)) + stored]
    coder = zstandard.ZstdCompressor(level=3, dict_data=trained if stored else None)
    return b"".join(frames + [coder.compress(record) for record in records])


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != _SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary frame")
    stored = data[8: 8 + size]
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored) if stored else None)
    text = io.BufferedReader(decoder.stream_reader(memoryview(data)[8 + size:], read_across_frames=True), 1 << 20)
    while text.readline():
        headers = {}
        while line := text.readline().strip().decode():
            name, _, value = line.partition(": ")
            headers[name] = value
        block = text.read(int(headers["Content-Length"]))
        text.read(4)
        yield headers, block


def arrow_uri(folder: str) -> str:
    """Spark's name of a folder as Arrow's file systems know it."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", folder))


def _store(folder: str, data: bytes) -> str:
    """Write an archive under a new name, so that a repeated task leaves no half of one behind."""
    files, root = fs.FileSystem.from_uri(arrow_uri(folder))
    name = f"{uuid.uuid4().hex}.warc.zst"
    files.create_dir(root)
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        out.write(data)
    return name


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id holds it and the others revisit that.  A null html is an empty
    payload, a null url is replaced by the record's own id.  A page without a page_id is
    written like any other, and no page revisits it.  Returns the names of the finished archives with
    their numbers of records.  Tasks write with Arrow's file systems, so
    ``folder`` must be one that these reach from every executor.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    # 128 bits tell payloads apart here: far cheaper than the SHA-1 that their records carry
    same = ["size", "hash", "other_hash"]
    rows = (rows.withColumn("size", F.octet_length("payload")).withColumn("hash", F.xxhash64("payload"))
            .withColumn("other_hash", F.xxhash64(F.lit("other"), "payload")))
    shared = rows.where(F.col("size") >= least_bytes).groupBy(same).agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1")
    rows = rows.join(shared.select(*same, "original"), same, "left").select(
        "page_id", "url", "payload", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"archive": [_store(folder, build_archive(held))], "records": [len(held)]})

        held, size = [], 0
        for batch in batches:
            batch = batch.set_column(2, "payload", batch.column(2).cast(pa.binary()))
            for values in zip(*batch.columns):
                record = build_record(*(v.as_py() for v in values), date)
                if held and size + len(record) > ARCHIVE_BYTES:
                    yield finish()
                    held, size = [], 0
                held.append(record)
                size += len(record)
        if held:
            yield finish()

    written = f"{folder}/written"
    rows.mapInArrow(run, "archive string, records bigint").write.parquet(written)
    return pages.sparkSession.read.schema("archive string, records bigint").parquet(written)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the finished archives in ``folder``: what each says of its page, and its payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for headers, block in read_archive(data.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
                    rows.append((page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                 int(re.search(rb"Content-Length: (\d+)", head)[1]), digest, headers["WARC-Type"],
                                 None if response else page_of(headers["WARC-Refers-To"]),
                                 payload if response else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    finished = spark.read.schema("archive string, records bigint").parquet(f"{folder}/written").select("archive")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return (files.withColumn("archive", F.substring_index("path", "/", -1)).join(finished, "archive", "left_semi")
            .select("content").mapInArrow(run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
                                               "record_type string, refers_to bigint, payload binary"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and list the records read back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    spark = pages.sparkSession
    folder = fresh_dir(spark, "archives")
    if write_archives(pages, folder).isEmpty():
        return spark.createDataFrame([], "page_id bigint, payload_bytes bigint, payload_digest string, "
                                         "record_type string, refers_to bigint")
    return read_archives(spark, folder).drop("url", "payload")
