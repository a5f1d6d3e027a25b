"""Web archives in WARC 1.1, compressed record by record with a shared dictionary.

Every archive file begins with a skippable frame that holds a Zstandard
dictionary trained on records of that file; each record follows as a frame of its
own, so it can be read alone and still compresses well. A payload that several
pages share is stored once, and the other pages refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: First bytes of the frame with the dictionary, as the format for Zstandard-compressed WARC files gives them.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
#: Payload bytes after which a task begins another file.
FILE_BYTES = 1 << 30
_RECORD = "urn:record:"


def _filesystem(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path)


def _header(value: str | None) -> str:
    """A header value on one line; control characters are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value or "")


def format_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
                  date: str) -> bytes:
    """One record: a response with its payload, or a revisit that only names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_RECORD}{'' if key is None else key}>"),
              ("WARC-Date", date), ("WARC-Target-URI", _header(url)), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if revisit:
        fields += [("WARC-Refers-To", f"<{_RECORD}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]):
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3, d=8, k=200)
    except zstandard.ZstdError:  # too few records to train on: their own text serves as well
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_file(records: Iterator[bytes], stream, dictionary) -> tuple[int, bool]:
    """Write records to an open file until it is full: (records written, whether more may follow)."""
    import zstandard

    content = dictionary.as_bytes()
    stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    written = size = 0
    for record in records:
        stream.write(compressor.compress(record))
        written += 1
        size += len(record)
        if size >= FILE_BYTES:
            return written, True
    return written, False


def write_archive(pages: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_shared_bytes: int = 0) -> DataFrame:
    """Write a record per row of `pages` into new .warc.zst files in `folder`; returns (path, records), to be read by `read_archive`.

    Of rows with equal payloads of at least `least_shared_bytes` bytes the one with the smallest key is a response and the others
    revisit it; rows that repeat that key as well are responses too. A null payload is empty; null keys and addresses
    are left blank, and a null key never is the one referred to unless there is no other. `folder` is a path or URI
    that all executors can write to. Only files named in the result count: a task that is run again writes new ones.
    """
    rows = pages.select(F.col(key_col).cast("long").alias("key"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.filter(F.octet_length("payload") >= least_shared_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        records = _records(batches, date)
        samples, size = [], 0
        for record in records:
            samples.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not samples:
            return
        dictionary = _dictionary([s[:64 << 10] for s in samples])
        records, more = chain(samples, records), True
        while more:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(path) as stream:
                written, more = write_file(records, stream, dictionary)
            yield pa.RecordBatch.from_arrays([pa.array([path.removeprefix(root + "/")]), pa.array([written])], names=["path", "records"])

    return rows.join(shared, "digest", "left").mapInArrow(write, "path string, records long")


def _records(batches, date: str) -> Iterator[bytes]:
    for batch in batches:
        for i in range(len(batch)):
            key, url, payload, digest, first = (batch.column(c)[i].as_py() for c in ("key", "url", "payload", "digest", "first"))
            yield format_record(key, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), first,
                                first is not None and key != first, date)


def read_file(raw) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record of an open archive file."""
    import zstandard

    magic, size = struct.unpack("<II", raw.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the file does not begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw.read(size)))
    stream = io.BufferedReader(reader.stream_reader(raw, read_across_frames=True), 1 << 18)
    while stream.readline():  # WARC/1.1
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        block.readline()
        yield fields, _fields(block), block.read()
        stream.read(4)


def _fields(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict((line.split(": ", 1) if ": " in line else (line.rstrip(":"), "")) for line in lines)


def read_archive(spark: SparkSession, files: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of the `files` that `write_archive` returned, a row each, with the length of the full payload also for revisits.

    A response whose payload does not match its digest is an error.
    """
    columns = ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload

    def read(batches):
        filesystem, root = _filesystem(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with filesystem.open_input_stream(f"{root}/{path}") as raw:
                records = (_row(*r)[:len(columns)] for r in read_file(raw))
                while rows := list(islice(records, 500)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=False)], names=columns)

    schema = "key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    tasks = max(1, files.count())
    return files.select("path").repartition(tasks, "path").mapInArrow(read, schema + ", payload binary" * with_payload)


_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]


def _row(fields: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    def key(name: str) -> int | None:
        value = fields.get(name, "").removeprefix(f"<{_RECORD}").removesuffix(">")
        return int(value) if value else None

    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (key("WARC-Record-ID"), fields["WARC-Target-URI"], int(http["Content-Length"]), digest, fields["WARC-Type"],
            key("WARC-Refers-To"), payload)
