"""Web archives: one WARC record per page, compressed one by one with a shared dictionary.

Each archive is a Zstandard file that starts with a skippable frame holding a
dictionary built from its own records. Every record is a frame of its own, so
short pages shrink well and any record can be read alone. A payload that
occurs again is stored once; its other records only refer to the first.

Spark writes and reads the files itself, so archives can lie in any store it
reaches, and a task that is run again leaves no partial file behind.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import struct
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.storage import saved
from cadence.session import work_path
from cadence.sources.tables import read_table

#: Payloads with fewer bytes are stored again each time; a reference would not save space.
LEAST_SHARED = 100
#: A dictionary's size, and how many bytes of records it is built from. It never changes what is read back.
DICTIONARY_BYTES, TRAINING_BYTES = 1 << 16, 6 << 20
#: Skippable frames: the one with the dictionary, and an empty one that ends each record's line.
_DICTIONARY_FRAME, _FRAME_END = 0x184D2A5D, b"P*M\x18\0\0\0\0"
#: So many payloads are common enough to be looked up without moving their pages to one task.
_COMMON = 1000
_CHUNK, _BATCH = 1 << 15, 1 << 22
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def record_id(page_id: int | None, digest: str) -> str:
    """A version 8 UUID that carries the page's id and the start of its payload's digest."""
    number = 1 << 64 if page_id is None else page_id & (1 << 64) - 1
    high, low = number >> 62, number & (1 << 62) - 1
    return f"<urn:uuid:{uuid.UUID(int=int(digest[:12], 16) << 80 | 8 << 76 | high << 64 | 2 << 62 | low)}>"


def page_of(record: str) -> int | None:
    """The page id that ``record_id`` put into a record's id."""
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    page = (number >> 64 & 7) << 62 | number & (1 << 62) - 1
    return None if page >> 64 else page - (page >> 63 << 64)


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names the record that holds the payload.

    Control characters and spaces in the URL are percent-encoded; a page
    without one gets ``about:blank``. A revisit keeps the HTTP header only,
    which still tells the payload's length.
    """
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or "about:blank"
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to:
        headers |= {"WARC-Refers-To": refers_to, "WARC-Profile": _PROFILE}
    headers["Content-Type"] = "application/http; msgtype=response"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(headers, http if refers_to else http + payload)


def compressed(records):
    """Yield an archive's frames: the dictionary's, then one for each record.

    The first ``TRAINING_BYTES`` of records build the dictionary. An archive
    too small to build one from has none.
    """
    import zstandard

    def frames():
        try:
            shared = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
        except zstandard.ZstdError:
            shared = None
        if shared:
            data = zstandard.ZstdCompressor(level=19).compress(shared.as_bytes())
            yield struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True).compress
        yield from map(compress, sample)
        yield from map(compress, records)

    records, sample, size = iter(records), [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if sample:
        yield from frames()


def records_of(archive: bytes | memoryview):
    """Yield the records of an archive, one decompressed at a time."""
    import zstandard

    archive, at, shared = memoryview(archive), 0, None
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic >> 4 == _DICTIONARY_FRAME >> 4:
            if magic == _DICTIONARY_FRAME and at == 0:
                shared = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(archive[8 : 8 + size]))
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(archive[at : at + _CHUNK]))
            at = min(at + _CHUNK, len(archive)) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's headers, the payload's full length, and the payload that it holds.

    Raises ValueError if a stored payload does not have the length or digest
    that the headers tell.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    if headers["WARC-Type"] == "response":
        if len(payload) != length or f"sha256:{hashlib.sha256(payload).hexdigest()}" != headers["WARC-Payload-Digest"]:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, length, payload


def _with_first(pages: DataFrame) -> DataFrame:
    """Add ``first_id``: the smallest page_id with the same payload, where others share it."""
    groups = pages.where(F.length("payload") >= LEAST_SHARED).groupBy("digest")
    groups = saved(groups.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    common = groups.orderBy(F.desc("n"), "digest").limit(_COMMON).select("digest", F.col("first").alias("common"))
    found = pages.join(F.broadcast(common), "digest", "left")
    # Pages that need no further look are spread by their own hash instead of their payload's.
    settled = F.col("common").isNotNull() | (F.length("payload") < LEAST_SHARED)
    found = found.withColumn("key", F.when(settled, F.xxhash64("page_id", "url").cast("string")).otherwise(F.col("digest")))
    rest = groups.select(F.col("digest").alias("key"), "first")
    return found.join(rest, "key", "left").withColumn("first_id", F.coalesce("common", "first")).drop("key", "common", "first")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for every row of ``pages`` (page_id, url, html) to archives in the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal
    payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest
    page_id holds the payload, and so does every other row with that page_id;
    the rest refer to it. Pages without an id refer to others but are never
    referred to. An empty table gives no archives.
    """
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = _with_first(rows.withColumn("digest", F.sha2("payload", 256)))

    def pack(batches):
        def records():
            for batch in batches:
                for page, url, payload, digest, first in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "first_id"))):
                    page, digest, first = page.as_py(), digest.as_py(), first.as_py()
                    target = None if first is None or first == page else record_id(first, digest)
                    yield page_record(page, url.as_py(), payload.as_py(), digest, target, now)

        held, size = [], 0
        for frame in compressed(records()):
            held.append(frame)
            size += len(frame)
            if size > _BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    # As lines of "text" that end in an empty skippable frame, frames form a valid archive.
    frames = rows.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", _FRAME_END.decode()).option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """All page records of the archives in ``path``; stored payloads are checked against their digests.

    Returns page_id, url, record_type (response or revisit), payload_bytes,
    payload_digest, refers_to (a page_id) and, if wanted, the stored payload.
    """

    def unpack(batches):
        names = [part.split()[0] for part in schema.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for archive in batch["content"]:
                held, size = [], 0
                for record in records_of(archive.as_buffer()):
                    headers, length, payload = parse_record(record)
                    target = headers.get("WARC-Refers-To")
                    row = (
                        page_of(headers["WARC-Record-ID"]),
                        headers["WARC-Target-URI"],
                        headers["WARC-Type"],
                        length,
                        headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                        target and page_of(target),
                    )
                    held.append((*row, payload if headers["WARC-Type"] == "response" else None) if payloads else row)
                    size += len(payload) if payloads else 200
                    if size > _BATCH:
                        yield table(held)
                        held, size = [], 0
                if held:
                    yield table(held)

    schema = _RECORD_SCHEMA + (", payload binary" if payloads else "")
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the folder's ``pages`` below the shared folder, and tell from the archives what each record holds."""
    path = work_path(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
