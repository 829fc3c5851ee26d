"""Write and read WARC archives compressed with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the dictionary,
then one frame per record. This allows random access to any record while storing shared markup and headers
only once. Each task writes one archive, with a dictionary trained on its first records.
"""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import IO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.tasks import arrow_schema, checkpoint_dataframe, iter_text_slices
from meterloom.operators.relational import broadcast_if_few
from meterloom.sources.folder import Folder
from meterloom.sources.task_files import list_files, new_file, open_file

DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_FRAME_HEADER = "<II"
_SUFFIX = ".warc.zst"
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 128
_INDEX_SCHEMA = (
    "page_id bigint, record_type string, archive string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, refers_to_record string,"
    " payload_digest string, payload_bytes bigint, payload binary, archive string"
)


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings for an archive.

    Attributes:
        level: the Zstandard compression level.
        dictionary_bytes: the maximum dictionary size; small archives get a smaller dictionary.
        training_bytes: how many bytes of an archive's first records to buffer for dictionary training.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 4 << 20


DEFAULT_COMPRESSION_CONFIG = CompressionConfig()


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    compression: CompressionConfig = DEFAULT_COMPRESSION_CONFIG,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC archives in a new or empty folder, one record per row.

    The payload is the UTF-8 html, with no size limit, or empty if the html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a response record and the others
    become revisit records. Null ids sort lowest, and rows tied for the highest id are all responses. A missing url
    is written as ``about:blank``, and characters invalid in a URI are percent-encoded. A task with too little data
    to train a dictionary writes its archive without one, and an empty partition produces no archive.

    Returns the index, which is also stored in the folder as ``_index``: each record's ``page_id`` and
    ``record_type``, and the ``archive``, ``offset`` and ``length`` of its frame.
    """
    output = Folder(pages.sparkSession, folder)
    output.start_output()
    uri = output.uri()
    schema = arrow_schema(_INDEX_SCHEMA)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        location = f"{uri}/part-{TaskContext.get().partitionId():05d}{_SUFFIX}"
        index_entries = _write_archive(
            location, (_format_record(row, date) for row in rows), compression
        )
        return _batch_rows(index_entries, "length", schema)

    index = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index_path = (output / "_index/records").path
    index.write.parquet(index_path)
    output.mark_complete()
    return pages.sparkSession.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc.zst`` archives, streaming each in one task.

    A response has a ``payload``, from which ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed.
    A revisit has no payload and reports the size and digest of its original, which ``refers_to`` and
    ``refers_to_record`` identify. A corrupt archive or a payload digest mismatch fails the job.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location for batch in batches for location in batch["location"].to_pylist()
        )
        return _batch_rows(
            chain.from_iterable(map(_read_archive, locations)), "payload_bytes", schema
        )

    return list_files(spark, folder, f"*{_SUFFIX}").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the canonical page for each duplicated payload."""
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    records = pages.select(F.col("page_id").cast("bigint"), url, payload)
    # Deduplicate on SHA-256. WARC readers expect SHA-1 digests, but SHA-1 is vulnerable to collision attacks.
    records = records.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = records.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    groups = groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    originals = checkpoint_dataframe(
        groups.filter(F.col("n_pages") > 1).drop("n_pages"), "repeated-payloads"
    )
    url_bytes = F.coalesce(F.sum(F.octet_length("original.url")), F.lit(0))
    effective_row_count = originals.agg(
        F.count("*") + F.ceil(url_bytes / _ROW_BYTES)
    ).first()[0]
    return records.join(
        broadcast_if_few(originals, effective_row_count), "content", "left"
    )


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry (without archive, offset and length) and its serialised WARC record."""
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    index_entry = {"page_id": page["page_id"], "record_type": fields["WARC-Type"]}
    return index_entry, b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


def _record_id(page: dict, content_hash: bytes) -> str:
    """Return a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], content_hash.hex()))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or _NO_URL, safe=string.punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_archive(
    location: str, records: Iterator[tuple[dict, bytes]], compression: CompressionConfig
) -> Iterator[dict]:
    training_records, n_bytes = [], 0
    while n_bytes < compression.training_bytes and (record := next(records, None)):
        training_records.append(record)
        n_bytes += len(record[1])
    if not training_records:
        return
    dictionary = _train_dictionary(
        [record for _, record in training_records], compression
    )
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    with new_file(location) as archive:
        offset = 0
        if dictionary is not None:
            compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            offset = archive.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(compressed))
                + compressed
            )
        for index_entry, record in chain(training_records, records):
            length = archive.write(compressor.compress(record))
            yield index_entry | {
                "archive": location,
                "offset": offset,
                "length": length,
            }
            offset += length


def _train_dictionary(
    records: list[bytes], compression: CompressionConfig
) -> zstandard.ZstdCompressionDict | None:
    size = min(compression.dictionary_bytes, max(sum(map(len, records)) // 20, 1024))
    try:
        return zstandard.train_dictionary(
            size, records, k=512, d=8, steps=1, split_point=1.0, level=compression.level
        )
    except zstandard.ZstdError:
        return None


def _read_archive(location: str) -> Iterator[dict]:
    with open_file(location) as file:
        stream = io.BufferedReader(
            _ZstdFrameReader(file, zstandard.ZstdDecompressor(_read_dictionary(file)))
        )
        while version := stream.readline():
            fields = _read_fields(stream)
            block = stream.read(int(fields["content-length"]))
            if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{location} holds a malformed record")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_record(fields, block) | {"archive": location}


def _read_dictionary(file: pa.NativeFile) -> zstandard.ZstdCompressionDict | None:
    """Read the archive's leading dictionary frame, or rewind and return None if there is none."""
    magic, length = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return None
    data = file.read(length)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(data) if data[:4] == zstandard.FRAME_HEADER else data
    )


class _ZstdFrameReader(io.RawIOBase):
    """Streams a file's decompressed frames. Unlike Zstandard's own reader, it raises on a truncated final frame."""

    def __init__(self, file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor):
        self._file = file
        self._decompressor = decompressor
        self._frame = None
        self._input = b""
        self._output = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (n_bytes := self._output.readinto(buffer)):
            data, self._input = self._input or self._file.read(1 << 16), b""
            if not data:
                if self._frame is not None:
                    raise EOFError("the archive ends inside a record")
                break
            self._frame = self._frame or self._decompressor.decompressobj()
            self._output = io.BytesIO(self._frame.decompress(data))
            if self._frame.eof:
                self._frame, self._input = None, self._frame.unused_data
        return n_bytes


def _read_fields(stream: IO[bytes]) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_fields = _read_fields(message)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        digest = declared_digest
        n_bytes = _parse_optional_int(http_fields.get("content-length"))
    else:
        payload = message.read()
        digest, n_bytes = _digest(payload), len(payload)
        if algorithm == "sha1" and declared_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _batch_rows(
    rows: Iterable[dict], size_column: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for row in rows:
        pending.append(row)
        n_bytes += (row[size_column] or 0) + _ROW_BYTES
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, n_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
