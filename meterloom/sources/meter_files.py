"""Read and write per-meter text files: top-level ``<id>.csv`` files or partitioned ``id=<id>/part-*`` exports."""

import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom.functions.text import id_from_file_name
from meterloom.operators.relational import as_table, join_lookup
from meterloom.sources.folder import STARTED_MARKER, Folder
from meterloom.sources.scratch import materialize
from meterloom.sources.task_files import (
    read_line_blocks,
    list_empty_files,
    list_files,
    make_folder,
    new_file,
    open_file,
)
from meterloom.sources.text_files import (
    FileFilter,
    Lines,
    all_files,
    file_name_of,
    explode_line_blocks,
    read_lines,
    unescape,
)

# File systems limit names to 255 bytes, and Spark's partition escaping expands each %XX to five bytes.
_MAX_FOLDER_ID_LENGTH = 150
# Prefix of the digest that replaces a long id. It cannot collide, because a tilde in an id is URL-encoded.
_DIGEST_PREFIX = "~"
_LONG_IDS_PATH = "_long_ids/table"
# The partition value Spark writes for a null or empty id.
_NULL_ID_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's readers skip file names with a leading underscore, but a meter id may start with one.
_HIDDEN_FILES_GLOB = "_*.csv"
_BLOCK_BYTES = 1 << 20
_BLOCKS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
        "fault": pa.string(),
    }
)


def read_meter_files(
    spark: SparkSession,
    path: str,
    file_filter: FileFilter = all_files,
    skip_unreadable: bool = False,
) -> Lines:
    """Read matching files as ``file_path``, ``line_no``, ``line_text`` and ``id``, ignoring unrelated subfolders."""
    folder = Folder(spark, path)

    def should_read(file_path: Column) -> Column:
        return _matches_relative_path(
            file_path, folder, r"[^/]+\.csv|id=[^/]+/part-[^/]+"
        ) & file_filter(file_path)

    lines, unreadable = read_lines(
        spark, path, should_read, skip_unreadable, recursiveFileLookup="true"
    )
    lines = lines.drop("modified_at")
    if hidden_uris := _hidden_files(folder):
        hidden = _read_in_tasks(
            as_table(spark, hidden_uris, "file_path").where(
                file_filter(F.col("file_path"))
            ),
            skip_unreadable,
        )
        lines = lines.unionByName(hidden.lines)
        unreadable = unreadable | hidden.unreadable
    return Lines(_with_ids(lines, folder), unreadable)


def list_top_level_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every top-level ``.csv`` file, including empty files."""
    folder = Folder(spark, path)
    location = F.col("location")
    files = (
        list_files(spark, path).select(location).union(list_empty_files(spark, path))
    )
    files = files.union(as_table(spark, _hidden_files(folder), "location"))
    return files.where(_matches_relative_path(location, folder, r"[^/]+\.csv")).select(
        file_name_of(location).alias("file_name")
    )


def meter_id_from_path(file_path: Column) -> Column:
    """Extract the meter id from an ``<id>.*`` file name, or its ``short_name`` from an ``id=<id>`` partition path."""
    # A partition value is escaped three times: by the export, by Spark's writer and in the URI.
    escaped = F.regexp_extract(file_path, r"/id=([^/]+)/[^/]+\z", 1)
    partition_value = F.url_decode(unescape(unescape(escaped)))
    return F.when(escaped != "", partition_value).otherwise(
        id_from_file_name(file_name_of(file_path))
    )


def short_name(meter_id: Column) -> Column:
    """Return the id, or its digest if it is too long for a folder name. ``store_long_ids`` saves the originals."""
    return F.when(
        _is_long(meter_id), F.concat(F.lit(_DIGEST_PREFIX), F.sha2(meter_id, 256))
    ).otherwise(meter_id)


def folder_name(meter_id: Column) -> Column:
    """URL-encode the id, or hash it if it is too long, so that ids from dirty input cannot fail an export."""
    return F.when(_is_long(meter_id), short_name(meter_id)).otherwise(
        F.url_encode(meter_id)
    )


def store_long_ids(df: DataFrame, path: str) -> None:
    """Write a lookup table of the ids that were replaced by digests in the export of ``df``, if any."""
    folder = Folder(df.sparkSession, path)
    if _has_long_ids(folder):
        df.select("id").where(_is_long(F.col("id"))).distinct().write.parquet(
            (folder / _LONG_IDS_PATH).path
        )


def write_in_tasks(
    lines: DataFrame, folder: Folder, header: str, extension: str
) -> DataFrame:
    """Return an empty DataFrame that, when evaluated, writes each ``text`` in ``lines`` to its ``id`` folder.

    ``id`` must be a ``folder_name``, and each meter's lines must be contiguous within a partition. A retried task
    overwrites the same files.
    """
    location = folder.uri().rstrip("/")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_folder(f"{location}/{STARTED_MARKER}")
        part_name = f"part-{TaskContext.get().partitionId():05d}.{extension}"
        for encoded_id, blocks in groupby(_blocks_by_meter(batches), itemgetter(0)):
            # These are the only two characters in a ``folder_name`` that Spark's writer escapes.
            escaped = (
                encoded_id.replace("%", "%25").replace("*", "%2A") or _NULL_ID_PARTITION
            )
            make_folder(meter_folder := f"{location}/id={quote(escaped)}")
            with new_file(f"{meter_folder}/{part_name}") as file:
                file.write(header.encode())
                for _, block in blocks:
                    file.write(block)
        return iter(())

    return lines.mapInArrow(write_partition, lines.schema)


def _blocks_by_meter(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the ``id`` and concatenated ``text`` of each contiguous run of a meter's rows within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["id"].fill_null(""))
        texts = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        blocks = pc.binary_join(texts, pa.scalar("", texts.type.value_type))
        yield from zip(
            runs.values.to_pylist(),
            (block.as_buffer() for block in blocks),
            strict=True,
        )


def _is_long(meter_id: Column) -> Column:
    return F.length(F.url_encode(meter_id)) > _MAX_FOLDER_ID_LENGTH


def _has_long_ids(folder: Folder) -> bool:
    return bool(folder.matching(f"id={_DIGEST_PREFIX}*"))


def _with_ids(lines: DataFrame, folder: Folder) -> DataFrame:
    lines = lines.withColumn("id", meter_id_from_path(F.col("file_path")))
    if not _has_long_ids(folder):
        return lines
    if not (folder / _LONG_IDS_PATH).is_complete():
        raise OSError(
            f"{folder.path} is half-written: the list of its long ids is missing"
        )
    long_ids = folder.spark.read.parquet((folder / _LONG_IDS_PATH).path)
    long_ids = long_ids.select(
        F.col("id").alias("long_id"), short_name(F.col("id")).alias("id")
    )
    return (
        join_lookup(lines, long_ids, "left")
        .withColumn("id", F.coalesce("long_id", "id"))
        .drop("long_id")
    )


def _matches_relative_path(file_path: Column, folder: Folder, pattern: str) -> Column:
    """Check whether the path relative to ``folder`` matches ``pattern``, or ``folder`` points to the file itself."""
    depth = len([segment for segment in folder.uri().split("/") if segment])
    return file_path.rlike(rf"\A(?:/*[^/]++){{{depth}}}(?:/(?:{pattern}))?\z")


def _hidden_files(folder: Folder) -> list[str]:
    return [
        uri
        for uri in folder.matching(_HIDDEN_FILES_GLOB)
        if "=" not in uri.rpartition("/")[2]
    ]


def _read_in_tasks(files: DataFrame, skip_unreadable: bool) -> Lines:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            try:
                with io.BufferedReader(open_file(file_row["file_path"])) as stream:
                    for block in read_line_blocks(stream, _BLOCK_BYTES):
                        yield pa.RecordBatch.from_pylist(
                            [file_row | block], _BLOCKS_SCHEMA
                        )
            except OSError as error:
                if not skip_unreadable:
                    raise
                yield pa.RecordBatch.from_pylist(
                    [file_row | {"fault": str(error)}], _BLOCKS_SCHEMA
                )

    blocks = materialize(
        files.mapInArrow(read_partition, from_arrow_schema(_BLOCKS_SCHEMA)),
        "file-blocks",
    )
    unreadable = dict(blocks.select("file_path", "fault").dropna().collect())
    return Lines(
        explode_line_blocks(
            blocks.where(~F.col("file_path").isin(list(unreadable))).drop("fault")
        ),
        unreadable,
    )
