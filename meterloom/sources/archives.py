"""Scan ``.tar.zst`` archives on the executors, without extracting anything to disk.

A compressed tar is not splittable, so each archive is streamed once, by one task, in bounded memory. That task
only decompresses: it emits the members' text in small blocks, which downstream tasks can parse in parallel.
Member names are never used as paths and links are never followed, which prevents path traversal attacks.
"""

import tarfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom.sources.task_files import read_line_blocks, open_file

UNREADABLE_MEMBER_NO = 0

_BLOCK_BYTES = 16 * 1024
_ROWS_PER_BATCH = 256
_CONTENTS_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "is_file": pa.bool_(),
        "is_absolute": pa.bool_(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)
# Arrow decompression errors that indicate corrupt data. Other I/O errors must fail the task so it is retried.
_CORRUPTION_MESSAGES = ("ZSTD decompress failed", "Truncated compressed stream")


def scan_archives(
    archives_df: DataFrame, with_text: bool = True, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Return the contents of the archives as three kinds of rows:

    - one metadata row per member, numbered from 1 in archive order;
    - if ``with_text`` is set, rows with the ``text`` of each regular ``.csv`` member, in blocks of complete
      lines starting at ``first_line_no``;
    - a sentinel row with ``member_no`` 0 for a corrupt archive, which invalidates that archive's other rows.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for archive in batch.to_pylist()
                for row in _iter_contents(archive, with_text, block_bytes)
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _CONTENTS_SCHEMA)

    return archives_df.mapInArrow(scan_partition, from_arrow_schema(_CONTENTS_SCHEMA))


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a missing or corrupt header, which ``tarfile`` would otherwise treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return tarfile.TarInfo.fromtarfile(tar)
        except tarfile.EOFHeaderError:
            raise
        except (tarfile.HeaderError, ValueError) as error:
            raise tarfile.ReadError(str(error)) from error


class _DecompressedStream:
    """A wrapper around a decompressed stream that raises ``TarError`` on corrupt data."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream

    def read(self, size: int) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            if str(error).startswith(_CORRUPTION_MESSAGES):
                raise tarfile.ReadError(str(error)) from error
            raise


def _iter_contents(archive: dict, with_text: bool, block_bytes: int) -> Iterator[dict]:
    try:
        for member_no, member, tar in _iter_members(archive):
            member_key = {
                "archive_name": archive["archive_name"],
                "member_no": member_no,
            }
            yield member_key | _describe(member)
            if (
                with_text
                and member.isreg()
                and member.name.rstrip("/").endswith(".csv")
            ):
                for block in read_line_blocks(tar.extractfile(member), block_bytes):
                    yield member_key | block
    except tarfile.TarError:
        yield {
            "archive_name": archive["archive_name"],
            "member_no": UNREADABLE_MEMBER_NO,
        }


def _iter_members(
    archive: dict,
) -> Iterator[tuple[int, tarfile.TarInfo, tarfile.TarFile]]:
    """Yield each member, then read to EOF. Raise ``TarError`` if the archive is truncated or corrupt."""
    with pa.CompressedInputStream(_open(archive), "zstd") as stream:
        reader = _DecompressedStream(stream)
        with tarfile.open(
            fileobj=reader,
            mode="r|",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        ) as tar:
            for member_no, member in enumerate(iter(tar.next, None), start=1):
                yield member_no, member, tar
                # tarfile caches every header it reads; clear the cache to keep memory bounded.
                tar.members.clear()
        while reader.read(_BLOCK_BYTES):
            pass


def _open(archive: dict) -> pa.NativeFile:
    return (
        pa.BufferReader(archive["payload"])
        if "payload" in archive
        else open_file(archive["location"])
    )


def _describe(member: tarfile.TarInfo) -> dict:
    return {
        "member_name": member.name.rstrip("/"),
        "size_bytes": member.size if member.isreg() else 0,
        "is_file": member.isreg(),
        # The root directory "/" has an empty name because tarfile strips trailing slashes.
        "is_absolute": member.name.startswith("/")
        or (member.isdir() and not member.name),
    }
