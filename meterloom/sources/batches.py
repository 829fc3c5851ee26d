"""Parquet tables updated in numbered batches, for incremental loads and streaming.

Each batch is a regular Spark write to a ``batch=<number>`` partition and is visible only once committed.
Rewriting a batch ID overwrites that batch, so writes are idempotent and an interrupted job can be rerun.
Write cost is proportional to the batch size; files from earlier batches are never rewritten.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.operators.meters import PerMeter, apply_per_meter
from meterloom.operators.relational import can_broadcast, broadcast_if_few, join_lookup
from meterloom.schemas import Dataset
from meterloom.sources.folder import Folder
from meterloom.sources.writers import write_parquet

_PREFIX = "batch="
# Changing the bucket count breaks existing tables.
_METER_BUCKETS = 32
# Approximate size of a stored record relative to a decoded line, the unit used for task sizing.
_RECORD_WIDTH = 2


class BatchTable:
    """An append-only table partitioned by batch ID."""

    _FOLDER_COLUMNS = "batch bigint"

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self.folder = Folder(spark, path)
        self.dataset = dataset

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        dir_names = self.folder.complete_names()
        batch_ids = sorted(
            int(name.removeprefix(_PREFIX))
            for name in dir_names
            if name.startswith(_PREFIX)
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=0) + 1

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write one batch and return the written rows."""
        return write_parquet(self._typed(df), self._path(batch))

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches (all committed batches by default), including the ``batch`` column."""
        spark = self.folder.spark
        schema = Dataset(f"{self.dataset.ddl}, {self._FOLDER_COLUMNS}")
        paths = [
            self._path(batch)
            for batch in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            null_columns = [
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in schema.types.items()
            ]
            return spark.range(1).select(*null_columns).filter(F.lit(False))
        return (
            spark.read.schema(schema.ddl)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the table's current rows, or its rows prior to batch ``before``."""
        return self.read(self.batches(before)).select(*self.dataset.columns)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(name).cast(dtype) for name, dtype in self.dataset.types.items()]
        )

    def _path(self, batch: int) -> str:
        return f"{self.folder.path}/{_PREFIX}{batch}"


class MeterHistory(BatchTable):
    """An append-only table hash-partitioned by ``id``, so reads of specific meters can prune partitions."""

    _FOLDER_COLUMNS = "batch bigint, bucket int"

    def write(
        self,
        df: DataFrame,
        batch: int,
        source: DataFrame | None = None,
        weight: str | None = None,
    ) -> DataFrame:
        """Write one batch and return the written rows.

        Each task sorts a bounded number of rows from one bucket, plus its share of any skewed meter's rows. If
        ``df`` was filtered from ``source``, partitions are sized from ``source``, which is cheaper to count. The
        optional ``weight`` gives the number of rows that each counted row represents.
        """
        meter_stats = PerMeter.of_all(df if source is None else source, weight)
        columns = self.dataset.columns
        n_partitions = (
            math.ceil(meter_stats.tasks * _RECORD_WIDTH / _METER_BUCKETS)
            * _METER_BUCKETS
        )
        shuffle_key = F.when(
            F.col("id").isin(meter_stats.flooded), F.xxhash64(*columns)
        ).otherwise(F.xxhash64("id"))
        shuffled_df = self._typed(df).repartitionById(
            n_partitions, F.pmod(shuffle_key, F.lit(n_partitions)).cast("int")
        )
        sorted_df = shuffled_df.withColumn(
            "bucket", bucket_of(F.col("id"))
        ).sortWithinPartitions("bucket", *columns)
        return write_parquet(sorted_df, self._path(batch), folders_by="bucket").drop(
            "bucket"
        )

    def of_meters(self, meters_df: DataFrame, batch_ids: list[int]) -> DataFrame:
        """Read the given batches for the IDs in ``meters_df``, scanning only their buckets."""
        return join_lookup(
            self.read(batch_ids).filter(in_buckets_of(meters_df)),
            meters_df,
            "left_semi",
        )


def bucket_of(meter_id: Column) -> Column:
    return F.pmod(F.xxhash64(meter_id), F.lit(_METER_BUCKETS)).cast("int")


def in_buckets_of(meters_df: DataFrame) -> Column:
    """Return a partition filter that matches the ``bucket`` of any ID in ``meters_df``."""
    return F.col("bucket").isin(
        [
            row[0]
            for row in meters_df.select(bucket_of(F.col("id"))).distinct().collect()
        ]
    )


class KeyedTable:
    """A merge-on-read table in which each batch replaces all earlier rows for the keys it contains.

    A key may identify one row, such as a meter-day, or many, such as a meter's entire series. Reads return each
    key's latest batch. The table is compacted into a new snapshot once at least ``compact_after`` change batches
    total at least a quarter of the last snapshot's row count, which bounds write amplification. Later reads start
    from that snapshot. Directories older than the latest snapshot may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: Dataset,
        key: list[str],
        compact_after: int = 16,
    ):
        storage_schema = Dataset(f"{dataset.ddl}, removed boolean")
        self.changes = BatchTable(spark, f"{path}/changes", storage_schema)
        self.snapshots = BatchTable(spark, f"{path}/snapshots", storage_schema)
        self.columns = dataset.columns
        self.key = key
        self.compact_after = compact_after

    def last_batch(self) -> int | None:
        return max(self.changes.batches() + self.snapshots.batches(), default=None)

    def upsert(
        self, df: DataFrame, batch: int, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with the same keys, and return the written rows.

        Keys in ``replacing`` that have no row in ``df`` are deleted from the table.
        """
        changes_df = df.withColumn("removed", F.lit(False))
        if replacing is not None:
            tombstones_df = replacing.select(*self.key, F.lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        written_df = self.changes.write(changes_df, batch)
        if self._is_worth_compacting():
            self.snapshots.write(
                self.current().withColumn("removed", F.lit(False)), batch
            )
        return written_df.filter(~F.col("removed")).drop("removed")

    def current(self, before: int | None = None) -> DataFrame:
        """Return the table's current state, or its state prior to batch ``before``.

        Rows are checked against the keys of later batches only. If those keys are small enough to
        broadcast, most of the table is read without a shuffle, and filters on any column are pushed down.
        Otherwise, composite keys that include ``id`` are resolved after a single shuffle by meter.
        """
        snapshot_ids, change_ids = self._needed(before)
        df = self.changes.read(change_ids)
        if snapshot_ids:
            df = df.unionByName(self.snapshots.read(snapshot_ids))
        if later_batch_ids := (snapshot_ids + change_ids)[1:]:
            df = self._without_replaced(df, self.changes.read(later_batch_ids))
        return df.filter(~F.col("removed")).select(*self.columns)

    def _without_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        is_current = F.col("batch") == F.coalesce("latest", "batch")
        latest_batch_df = changes_df.groupBy(*self.key).agg(
            F.max("batch").alias("latest")
        )
        # Spark's size estimate is good enough for a list of meter IDs, but not for finer-grained keys.
        if self.key != ["id"]:
            n_changed = changes_df.count()
            if "id" in self.key and not can_broadcast(n_changed):
                return apply_per_meter(df, self._with_latest_batch).filter(is_current)
            latest_batch_df = broadcast_if_few(latest_batch_df, n_changed)
        return df.join(latest_batch_df, self.key, "left").filter(is_current)

    def _with_latest_batch(self, df: DataFrame) -> DataFrame:
        """Add each key's ``latest`` batch ID. Keys containing a null never match, consistent with join semantics."""
        has_null = F.array_contains(F.array(*map(F.isnull, self.key)), True)
        return df.withColumn(
            "latest",
            F.when(~has_null, F.max("batch").over(Window.partitionBy(*self.key))),
        )

    def _is_worth_compacting(self) -> bool:
        snapshot_ids, change_ids = self._needed(before=None)
        if len(change_ids) < self.compact_after:
            return False
        return (
            4 * self.changes.read(change_ids).count()
            >= self.snapshots.read(snapshot_ids).count()
        )

    def _needed(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self.snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch
            for batch in self.changes.batches(before)
            if batch > max(snapshot_ids, default=-1)
        ]
