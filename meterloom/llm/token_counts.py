"""Count the tokens per document in flat, unindexed token files by scanning for the separator.

Files are split into blocks that tasks read by offset, so even a single huge file is scanned in parallel. A vectorised
comparison finds each block's separators. A prefix scan over one summary row per block then gives each block the
number of preceding documents and the start of its first document, which may be many blocks earlier.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.tasks import arrow_schema, checkpoint_dataframe
from meterloom.sources.task_files import open_file

_BLOCKS_PER_TASK = 16
_SCAN_SCHEMA = (
    "location string, block_start bigint, file_tokens bigint, ends array<bigint>"
)


def count_document_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Split token files into documents after each separator and count the tokens in each document.

    ``files`` has ``location`` and ``n_bytes``, as returned by ``list_files``. ``token_type`` is the NumPy dtype
    of a token id. ``block_tokens`` does not affect the result.

    Returns one row per document: ``location``, ``doc_no`` (zero-based within the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated`` (false for the tokens after a file's last separator).
    Consecutive separators produce an empty document. Trailing bytes that do not form a complete id are ignored.
    Empty files and rows with a null produce no documents, and files are deduplicated by ``location``.
    """
    itemsize = np.dtype(token_type).itemsize
    schema = arrow_schema(_SCAN_SCHEMA)
    if not np.iinfo(token_type).min <= separator <= np.iinfo(token_type).max:
        raise ValueError(
            f"ids of type {token_type} cannot hold the separator {separator}"
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block_start"]
            n_tokens = min(block_tokens, block["file_tokens"] - start)
            with open_file(block["location"]) as file:
                ids = np.frombuffer(
                    file.read_at(n_tokens * itemsize, start * itemsize),
                    token_type,
                    n_tokens,
                )
            yield pa.RecordBatch.from_pylist(
                [block | {"ends": np.flatnonzero(ids == separator) + start}], schema
            )

    file_sizes = files.groupBy("location").agg(
        F.expr(f"max(n_bytes) div {itemsize}").alias("file_tokens")
    )
    file_sizes = file_sizes.filter(
        F.col("location").isNotNull() & (F.col("file_tokens") > 0)
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = checkpoint_dataframe(
        file_sizes.withColumn("block_start", F.explode(block_starts)), "token-blocks"
    )
    # Set the partition count explicitly: each row triggers megabytes of I/O, which AQE cannot account for.
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _BLOCKS_PER_TASK,
    )
    scanned = blocks.repartition(n_partitions, "location", "block_start").mapInArrow(
        scan_blocks, _SCAN_SCHEMA
    )
    return _merge_blocks_into_documents(
        checkpoint_dataframe(scanned, "separators"), block_tokens
    )


def _merge_blocks_into_documents(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Convert each block's separator offsets (``ends``) into one row per document."""
    join_keys = ["location", "block_start"]
    preceding = (
        Window.partitionBy("location")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        *join_keys,
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    prefix_stats = summaries.select(
        *join_keys,
        F.coalesce(F.sum("n_ends").over(preceding), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("last_end").over(preceding), F.lit(-1)).alias("previous_end"),
    )

    # Pair each separator with the next. A block's last one is unpaired, as its document may end in a later block.
    spans = F.arrays_zip(
        F.concat(F.array("previous_end"), "ends").alias("opening"),
        F.col("ends").alias("closing"),
    )
    documents = blocks.join(prefix_stats, join_keys).select(
        "*", F.posexplode(spans).alias("rank", "span")
    )
    start = F.col("span.opening") + 1
    terminated = F.col("span.closing").isNotNull()
    is_tail = (F.col("block_start") + block_tokens >= F.col("file_tokens")) & (
        start < F.col("file_tokens")
    )
    return documents.filter(terminated | is_tail).select(
        "location",
        (F.col("docs_before") + F.col("rank")).alias("doc_no"),
        start.alias("start"),
        (F.coalesce("span.closing", "file_tokens") - start).alias("n_tokens"),
        terminated.alias("terminated"),
    )
