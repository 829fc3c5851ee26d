"""Read text files of any size as numbered lines, using input splits and without shuffling the lines."""

import logging
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meterloom.operators.relational import broadcast_if_few
from meterloom.sources.scratch import materialize

# A predicate on a file's URI. Spark pushes it down to the file listing, so pruned files are never opened.
FileFilter = Callable[[Column], Column]

# Above this threshold, assume a storage outage rather than individually corrupt files.
_MAX_UNREADABLE_FILES = 1000
_BYTE_ORDER_MARK_BYTES = 3
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

log = logging.getLogger(__name__)


class Lines(NamedTuple):
    """The lines of all readable files, and a mapping from each unreadable file's URI to its failure reason."""

    lines: DataFrame
    unreadable: dict[str, str]

    def unreadable_files(self) -> DataFrame:
        """Return the ``file_name`` and failure ``reason`` of each unreadable file."""
        columns = [
            pa.array(list(values), pa.string())
            for values in (self.unreadable, self.unreadable.values())
        ]
        files = self.lines.sparkSession.createDataFrame(
            pa.table(columns, ["file_path", "reason"])
        )
        return files.select(
            file_name_of(F.col("file_path")).alias("file_name"), "reason"
        )


def all_files(file_path: Column) -> Column:
    return F.lit(True)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, **options: str
) -> DataFrame:
    """Read LF- or CRLF-terminated lines as ``line_text``, with their file metadata and split offset."""
    value = F.col("value")
    return (
        reader.options(lineSep="\n", **options)
        .text(path)
        .select(
            "_metadata.file_path",
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
            (F.octet_length(value) + 1).alias("line_bytes"),
            F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
            .otherwise(value)
            .alias("line_text"),
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a deterministic, 1-based, per-file ``line_no`` to the output of ``scan_lines``.

    A first pass counts the lines in each split. A line's number is then its position within its split plus the
    line count of the file's preceding splits.
    """
    # Both passes must split the files identically, but the default depends on the current number of cores.
    spark = lines.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)

    # The nondeterministic id also prevents Spark from pushing later filters below this projection.
    indexed = lines.withColumn("place", F.monotonically_increasing_id())
    split_key = F.xxhash64("file_path", "split_start").alias("split")
    counts = indexed.groupBy("file_path", "split_start").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    line_offset = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("n")
    splits = materialize(
        counts.select(split_key, "first", "n", line_offset.alias("before")),
        "line-counts",
    )

    split_line_no = F.col("place") - F.col("first") + 1
    input_changed_error = F.raise_error(
        "the text files, or the settings that split them, changed while they were being read"
    )
    line_no = F.when(
        split_line_no.between(1, F.col("n")), F.col("before") + split_line_no
    ).otherwise(input_changed_error)
    lookup = broadcast_if_few(splits, splits.count(), only_numbers=True)
    numbered = indexed.select("*", split_key).join(lookup, "split", "left")
    return numbered.select(
        "file_path", "modified_at", line_no.alias("line_no"), "line_text"
    )


def read_lines(
    spark: SparkSession,
    path: str,
    file_filter: FileFilter = all_files,
    skip_unreadable: bool = False,
    **options: str,
) -> Lines:
    """Read matching files as ``file_path``, ``modified_at``, ``line_no`` and ``line_text``.

    A read error fails its task, which Spark retries. Once retries are exhausted, the job fails or, with
    ``skip_unreadable``, the entire file is skipped. Partial file contents are never returned.
    """
    file_path, unreadable = F.col("file_path"), {}
    lines = scan_lines(spark.read, path, ignoreCorruptFiles="false", **options).filter(
        file_filter(file_path)
    )
    while True:
        try:
            return Lines(
                number_lines(lines.filter(~file_path.isin(list(unreadable)))),
                unreadable,
            )
        except (Py4JJavaError, PySparkException) as error:
            if not (skip_unreadable and _read_failure(error)):
                raise
            candidates = [
                uri
                for uri in _find_partially_read_files(spark, path, file_filter, options)
                if uri not in unreadable
            ]
            if len(unreadable) + len(candidates) > _MAX_UNREADABLE_FILES:
                raise
            failures = {
                uri: reason
                for uri in candidates
                if (reason := _try_to_read(lines.filter(file_path == uri)))
            }
            if not failures:
                raise
            for uri, reason in failures.items():
                log.warning("leaving out %s: %s", uri, reason)
            unreadable |= failures


def explode_line_blocks(blocks: DataFrame) -> DataFrame:
    """Explode line-aligned ``text`` blocks into one row per line, numbered from each block's ``first_line_no``."""
    passthrough_cols = blocks.drop("text", "first_line_no").columns
    lines = F.split(F.regexp_replace("text", r"\r?\n\z", ""), r"\r?\n")
    exploded = blocks.select(
        *passthrough_cols,
        "first_line_no",
        F.posexplode(lines).alias("offset", "line_text"),
    )
    return exploded.select(
        *passthrough_cols,
        (F.col("first_line_no") + F.col("offset")).alias("line_no"),
        "line_text",
    )


def file_name_of(file_path: Column) -> Column:
    return unescape(F.substring_index(file_path, "/", -1))


def unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _find_partially_read_files(
    spark: SparkSession, path: str, file_filter: FileFilter, options: dict[str, str]
) -> list[str]:
    """Find potentially corrupt files in a single pass by comparing their readable bytes with their file size."""
    readable = scan_lines(
        spark.read, path, ignoreCorruptFiles="true", **options
    ).select("file_path", "line_bytes")
    listed = spark.read.format("binaryFile").options(**options).load(path)
    byte_deltas = readable.union(
        listed.select("_metadata.file_path", -F.col("length"))
    ).filter(file_filter(F.col("file_path")))
    is_partial = (F.sum("line_bytes") < -_BYTE_ORDER_MARK_BYTES) | (F.count("*") == 1)
    partial_files = (
        byte_deltas.groupBy("file_path")
        .agg(is_partial.alias("is_short"))
        .filter("is_short")
    )
    return [
        row.file_path
        for row in partial_files.limit(_MAX_UNREADABLE_FILES + 1).collect()
    ]


def _try_to_read(lines: DataFrame) -> str | None:
    try:
        lines.count()
    except (Py4JJavaError, PySparkException) as error:
        if reason := _read_failure(error):
            return reason
        raise
    return None


def _read_failure(error: Exception) -> str | None:
    """Return the root cause of a file read error, or None for any other error."""
    if "FAILED_READ_FILE" not in str(error):
        return None
    return [str(error), *re.findall(r"Caused by: (.*)", str(error))][-1]
