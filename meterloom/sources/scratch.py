"""Checkpoint and cache intermediate results so that they are computed once and tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared checkpoint directory. It is deleted when the application exits."""
    folder = (
        Folder(spark, _shared_folder(spark)) / f"meterloom-{label}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.discard_at_exit()
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage and giving Spark size statistics."""
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across multiple writes. Lost blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but disk-only. Unlike a stored table's files, cached partitions are never coalesced on read."""
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
