"""File listing on shared storage, and executor-side I/O for files that Spark has no reader or writer for."""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BUFFER_BYTES = 1 << 20


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return the ``location``, ``n_bytes`` and ``modified_at`` of the non-hidden, non-empty files in ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(
        F.col("_metadata.file_path").alias("location"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``location`` of the non-hidden, zero-byte files in ``path``, which Spark lists but never scans."""
    files = spark.read.format("binaryFile").load(path)
    jvm = spark._jvm
    # Keep the listing in the JVM; transferring it to Python would cost one Py4J round trip per file.
    file_paths = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
    listed = spark._jsparkSession.createDataset(
        file_paths, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    scanned = files.select(F.col("_metadata.file_path").alias("value"))
    location = F.regexp_replace("value", "^([^/]*:)///", "$1/").alias("location")
    return DataFrame(listed, spark).select(location).subtract(scanned.select(location))


def open_file(location: str) -> pa.NativeFile:
    """Open the file at a URI for random-access reads."""
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)


def read_line_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[dict]:
    """Read a stream in line-aligned blocks, yielding each block's ``text`` and ``first_line_no``."""
    line_no = 1
    while block := stream.read(block_bytes) + stream.readline():
        yield {
            "first_line_no": line_no,
            "text": block.decode("utf-8", errors="replace"),
        }
        line_no += block.count(b"\n")


def make_folder(location: str) -> None:
    """Create the folder at a URI if it does not exist."""
    file_system, path = _resolve(location)
    file_system.create_dir(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so task failures and retries are safe."""
    file_system, path = _resolve(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location, safe=string.punctuation).replace("s3a://", "s3://", 1)
    )
