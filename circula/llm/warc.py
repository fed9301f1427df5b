"""Writing crawled pages as Zstandard-compressed WARC archives, and reading them back.

An archive starts with a skippable frame that holds the compression
dictionary, followed by one frame per record. Records are read one frame at a
time, so an archive of any size needs little memory; frames are decoded with
that dictionary, and headers, lengths and digests are checked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.llm.batches import open_store, text_slices
from circula.session import run_dir, shared_dir
from circula.sources.tables import table_path

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-record-id", "warc-date", "warc-type", "content-length")

# Payloads under this size are stored again rather than referred to.
LEAST_REVISITED = 1000
ARCHIVE_BYTES = 1_000_000_000
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_SAMPLE = 400  # pages that the dictionary is trained on, of at most 64 KB each
BROADCAST_PAYLOADS = 100_000  # repeated payloads whose table (under 10 MB) is broadcast
READ_BYTES = 1 << 20
EPOCH = "1970-01-01T00:00:00Z"


def _id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str | None, payload: bytes, original: int | None = None, date: str = EPOCH) -> bytes:
    """One WARC record: a response, or a revisit of the page `original` without the payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", _id(page)), ("WARC-Date", date),
               ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", digest)]
    if url:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if original is None:
        block += payload
    else:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _id(original))]
    headers.append(("Content-Length", str(len(block))))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers), "\r\n"]).encode() + block + b"\r\n\r\n"


class ArchiveWriter:
    """Appends records to a binary stream, after the frame with the dictionary."""

    def __init__(self, out: BinaryIO, dictionary: bytes):
        self.out = out
        packed = zstandard.ZstdCompressor().compress(dictionary)
        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        self.written = 8 + len(packed)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.written += len(frame)


def frames(source: BinaryIO) -> Iterator[bytes]:
    """Decoded frames of an archive, one after another. A damaged or cut frame raises an error."""
    held = b""

    def need(size: int) -> bool:
        nonlocal held
        while len(held) < size:
            more = source.read(max(READ_BYTES, size - len(held)))
            if not more:
                return False
            held += more
        return True

    decompressor = zstandard.ZstdDecompressor()
    while need(1):
        if not need(4):
            raise ValueError("the archive ends within a frame")
        magic = int.from_bytes(held[:4], "little")
        if magic in SKIPPABLE:
            if not need(8) or not need(8 + int.from_bytes(held[4:8], "little")):
                raise ValueError("the archive ends within a frame")
            size = int.from_bytes(held[4:8], "little")
            content, held = held[8:8 + size], held[8 + size:]
            if magic == DICTIONARY_FRAME:
                if content.startswith(FRAME_MAGIC):
                    content = zstandard.ZstdDecompressor().decompress(content)
                if content:
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            continue
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            if frame.eof:
                held = frame.unused_data
                break
            held = source.read(READ_BYTES)
            if not held:
                raise ValueError("the archive ends within a frame")
        yield b"".join(parts)


@dataclass
class Record:
    """A parsed record; `problem` names the first check that it fails."""

    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int | None = None
    digest: str | None = None
    problem: str | None = None


def parse(data: bytes) -> Record:
    """Parses and checks one record: version, required headers, lengths, end mark and payload digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    result = Record(headers)
    length = headers.get("content-length", "")
    if not found or not lines[0].startswith("WARC/1."):
        result.problem = "version"
    elif missing := [h for h in REQUIRED if h not in headers]:
        result.problem = f"missing {missing[0]}"
    elif not length.isdecimal() or len(rest) != int(length) + 4:
        result.problem = "length"
    elif not rest.endswith(b"\r\n\r\n"):
        result.problem = "end mark"
    if result.problem:
        return result
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    try:
        result.digest = base64.b32decode(stated).hex() if stated else None
    except ValueError:
        result.problem = "payload digest"
        return result
    result.payload_bytes = int(declared[1]) if declared else None
    if headers["warc-type"] == "response":
        own = hashlib.sha1(payload).hexdigest()
        if result.payload_bytes not in (None, len(payload)):
            result.problem = "payload length"
        elif result.digest not in (None, own):
            result.problem = "payload digest"
        result.payload, result.payload_bytes, result.digest = payload, len(payload), own
    return result


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for small records; too few or too short samples give none."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds `payload` and `original`: for repeated payloads, the page that keeps them, else NULL.

    Payloads of at least `LEAST_REVISITED` bytes that occur more than once are
    kept by their largest page_id. Only digests and ids are grouped.
    """
    digest = F.sha1("payload")
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    repeated = (known.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy(digest.alias("digest"))
                .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint())
    if repeated.count() <= BROADCAST_PAYLOADS:
        repeated = F.broadcast(repeated)
    joined = known.join(repeated, digest == F.col("digest"), "left")
    return joined.select("page_id", "url", "payload", F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper")).alias("original"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record per row of `pages(page_id, url, html)`; returns the archives' `(file, records)`.

    Tasks write archives of up to `archive_bytes` under fresh names, and only
    those of successful tasks are returned, so a repeated task leaves an unlisted
    file but no double record. `folder` must be one that all executors reach.
    NULL html is an empty payload. Repeated rows get a record each.
    """
    shared_dir(pages.sparkSession)
    sample = pages.where("html is not null").select(F.substring("html", 1, 64 * 1024)).limit(DICTIONARY_SAMPLE).collect()
    dictionary = train_dictionary([record(0, "http://example.com/", r[0].encode()) for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        archive, name, records, done = None, "", 0, []
        for part in text_slices(batches, "payload"):
            for row in part.to_pylist():
                if archive is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    archive, records = ArchiveWriter(store.open_output_stream(f"{path}/{name}"), dictionary), 0
                archive.add(record(row["page_id"], row["url"], row["payload"], row["original"]))
                records += 1
                if archive.written >= archive_bytes:
                    archive.out.close()
                    done.append((name, records))
                    archive = None
        if archive is not None:
            archive.out.close()
            done.append((name, records))
        names, counts = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string()), pa.array(counts, pa.int64())], ["file", "records"])

    return with_originals(pages).mapInArrow(run, "file string, records long").checkpoint()


RECORDS = pa.schema([("file", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string())])


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """A row per record of the archives named in `files(file)`.

    Digest and length are those of the full payload, for revisits as stated in
    the record. `problem` tells what is wrong with a record that fails a check,
    and is NULL otherwise; an archive that breaks off gives a last row with the
    reason. `with_payload` adds the stored payload as `payload`.
    """
    schema = RECORDS.append(pa.field("payload", pa.binary())) if with_payload else RECORDS

    def rows(file: str) -> Iterator[dict]:
        store, path = open_store(file)
        with store.open_input_stream(path) as source:
            try:
                for data in frames(source):
                    r = parse(data)
                    yield {"file": file, "record_id": r.headers.get("warc-record-id"), "record_type": r.headers.get("warc-type"),
                           "refers_to": r.headers.get("warc-refers-to"), "url": r.headers.get("warc-target-uri"), "payload_bytes": r.payload_bytes,
                           "payload_digest": r.digest, "problem": r.problem, "payload": r.payload}
            except (ValueError, zstandard.ZstdError) as error:
                yield {"file": file, "problem": f"archive: {error}"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for file in batch["file"].to_pylist():
                for row in rows(file):
                    held.append(row)
                    size += 200 + (len(row.get("payload") or b"") if with_payload else 0)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    ddl = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary' if f.type == pa.binary() else 'string'}" for f in schema)
    return files.select("file").where("file is not null").mapInArrow(run, ddl)


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archives all pages and lists the records as read back; a record that fails a check stops the job."""
    files = write_archives(spark.read.parquet(table_path(location, "pages")), run_dir(spark, "pages_warc"))
    records = read_archives(files)
    page = lambda c: F.nullif(F.regexp_extract(c, r"page:(-?\d*)", 1), F.lit("")).cast("long")
    checked = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat("file", F.lit(": "), "problem"))).otherwise(F.col("record_type"))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", checked.alias("record_type"),
                          page("refers_to").alias("refers_to"))
