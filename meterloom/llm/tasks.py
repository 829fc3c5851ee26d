"""Helpers for running vectorised Python on Arrow batches, and for checkpointing and joining intermediate tables."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.operators.relational import broadcast_if_few
from meterloom.sources.scratch import scratch_folder

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 * _SLICE_BYTES
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkerCachedObject:
    """A fixed-size broadcast object that each Python worker deserialises once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        # A plain broadcast would pickle the object's class by reference, and executors could not import it.
        self._holder = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._holder.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache["pickled"])
        return cache["loaded"]


def checkpoint_dataframe(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that it survives executor loss.

    The upstream shuffle files are never read again, so eager shuffle cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialised table if its row count is small, else a sort-merge join."""
    return broadcast_if_few(keys_df, keys_df.count(), only_numbers=True)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless the user has already set a size.

    Spark's default is 64 MB. A task holds several copies of a batch in off-heap memory, which cannot spill,
    even though the operators process only one slice at a time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``slice_bytes`` of text each. A single text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(texts)])
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to small batches, sized by their ``text`` bytes, and return the columns in ``ddl``."""
    configure_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return df.mapInArrow(map_partition, ddl)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key`` and then by ``order``.

    Unlike ``applyInArrow``, this handles thousands of small groups per call. The caller must bound the group size.
    """
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(map_partition, ddl)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending_key != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending = [*pending, batch[last_group_start:]]
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
