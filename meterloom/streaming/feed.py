"""Read file streams and process all available micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meterloom.config import BYTES_PER_BATCH
from meterloom.functions.text import matches
from meterloom.layouts import ACCEPTED_NAME
from meterloom.schemas import EXCHANGE_LINES, Dataset
from meterloom.sources.readers import (
    as_exchange_lines,
    is_parquet,
    read_parquet,
    without_nan,
)
from meterloom.sources.scratch import scratch_folder
from meterloom.sources.task_files import list_files
from meterloom.sources.text_files import file_name_of, number_lines, scan_lines

# Cap each backfill batch at this fraction of its table, so that a failure never loses all progress.
_MAX_PART_FRACTION = 0.4


def read_file_stream(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    bytes_per_batch: int = BYTES_PER_BATCH,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files that arrive in a folder as a streaming DataFrame.

    Only exchange files may be text; ``with_line_numbers`` numbers their lines per micro-batch. Corruption is
    tolerated only in files whose names are not accepted, such as an unrelated ``.gz``.
    """

    def create_reader() -> DataStreamReader:
        if files_per_batch:
            return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)

    if is_parquet(path):
        return without_nan(create_reader().schema(dataset.ddl).parquet(path))
    if dataset != EXCHANGE_LINES:
        raise ValueError(
            f"readings and series are streamed from a folder named *.parquet, not from {path}"
        )
    file_name = file_name_of(F.col("file_path"))
    accepted = scan_lines(create_reader(), path).filter(
        matches(file_name, ACCEPTED_NAME)
    )
    unaccepted = scan_lines(create_reader(), path, ignoreCorruptFiles="true").filter(
        ~matches(file_name, ACCEPTED_NAME)
    )
    return accepted.union(unaccepted).withColumn("file_name", file_name)


def with_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add line numbers and the other landed-table columns, if missing. The micro-batch must be unmodified."""
    return (
        batch_df
        if "line_no" in batch_df.columns
        else as_exchange_lines(number_lines(batch_df))
    )


def replay(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an existing table in several batches of at most ``bytes_per_batch``, to backfill a streaming job.

    A file stream reads whole files, so a table with files larger than a batch is first copied into smaller ones.
    """

    def compute_sizes(folder: str) -> tuple[int, int, int]:
        total_bytes, max_bytes = (
            list_files(spark, folder)
            .agg(F.sum("n_bytes"), F.max("n_bytes"))
            .fillna(1)
            .first()
        )
        return (
            total_bytes,
            max_bytes,
            min(bytes_per_batch, math.ceil(total_bytes * _MAX_PART_FRACTION)),
        )

    table_bytes, max_file_bytes, batch_bytes = compute_sizes(path)
    if max_file_bytes > batch_bytes:
        df = read_parquet(spark, path, dataset)
        path = f"{scratch_folder(spark, 'replay')}/rows.parquet"
        rows_per_file = (
            df.count()
            * batch_bytes
            / table_bytes
            / spark.sparkContext.defaultParallelism
        )
        df.write.option("maxRecordsPerFile", math.ceil(rows_per_file)).parquet(path)
        batch_bytes = compute_sizes(path)[2]
    return read_file_stream(spark, path, dataset, batch_bytes)


def process_available_batches(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``handler`` on every micro-batch available since the checkpoint in ``folder``, then stop."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.foreachBatch(handler).trigger(availableNow=True).start().awaitTermination()
