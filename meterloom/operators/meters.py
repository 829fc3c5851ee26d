"""Validate meters from their input lines and isolate skewed meters that need multiple tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.operators.decode import FATAL_REASONS, decode_lines, extract_meter_id
from meterloom.operators.relational import broadcast_if_few, join_lookup
from meterloom.operators.settle import LINE_ORDER
from meterloom.sources.scratch import cached, materialize

Transform = Callable[[DataFrame], DataFrame]

_LINES_PER_TASK = 1_000_000
# A meter is skewed if its line count exceeds both this fraction of a task and the minimum below.
_SKEW_TASK_FRACTION = 0.25
_MIN_SKEWED_LINES = 20_000


def check_meters(
    checked: DataFrame, order: Sequence[str] = LINE_ORDER, lenient: bool = False
) -> DataFrame:
    """Return each meter's valid and rejected line counts, ``first_fault`` by ``order``, and ``status``.

    The status is ``bad_line`` if there is a fatal error (unless ``lenient``), ``no_entries`` if there are no
    valid lines, and otherwise ``processed``.
    """
    reason = F.col("reason")
    is_fatal = reason.isin(*FATAL_REASONS) & F.lit(not lenient)
    lines = checked.filter(F.col("id").isNotNull())
    counts = lines.groupBy("id").agg(
        F.count_if(reason.isNull()).alias("n_valid"),
        F.count(reason).alias("n_rejected"),
    )
    # A min over strings forces a sort-based aggregation, so restrict it to lines with fatal errors.
    first_errors = (
        lines.filter(is_fatal)
        .groupBy("id")
        .agg(F.min(F.struct(*order, reason)).alias("first_fault"))
    )
    status = (
        F.when(F.col("first_fault").isNotNull(), "bad_line")
        .when(F.col("n_valid") == 0, "no_entries")
        .otherwise("processed")
    )
    return counts.join(first_errors, "id", "left").withColumn("status", status)


def with_grids(meters: DataFrame, grids: DataFrame) -> DataFrame:
    """Join the outputs of ``check_meters`` and ``outline_grids``; ``status`` reports the first failure, if any."""
    grid_status = F.coalesce("grid_status", F.lit("no_readings"))
    joined = meters.join(grids.withColumnRenamed("status", "grid_status"), "id", "left")
    status = F.when(F.col("status") == "processed", grid_status).otherwise(
        F.col("status")
    )
    return joined.withColumn("status", status).drop("grid_status")


class MeterParts(NamedTuple):
    """Rows of non-skewed meters (``ordinary``), partitioned by ``id``, and of any skewed meters (``flooded``)."""

    ordinary: DataFrame
    flooded: DataFrame | None

    def map(
        self, transform: Transform, for_flooded: Transform | None = None
    ) -> "MeterParts":
        """Transform both parts. Pass ``for_flooded`` if ``transform`` would not distribute a meter across tasks."""
        skewed_df = (
            None if self.flooded is None else (for_flooded or transform)(self.flooded)
        )
        return MeterParts(transform(self.ordinary), skewed_df)

    def with_group_values(
        self, groups: dict[tuple[str, ...], dict[str, Column]]
    ) -> "MeterParts":
        """Add the named group aggregates to every row. Grouping keys must include ``id`` and are null-safe.

        Non-skewed meters use windows, which share one sort if each key is a prefix of the previous one. A skewed
        meter's group may be too large for one task, so its aggregates are computed separately and joined back.
        """

        def aggregate_with_windows(df: DataFrame) -> DataFrame:
            for keys, exprs in groups.items():
                df = df.withColumns(
                    {
                        name: expr.over(Window.partitionBy(*keys))
                        for name, expr in exprs.items()
                    }
                )
            return df

        def aggregate_with_joins(df: DataFrame) -> DataFrame:
            joined = df
            for keys, exprs in groups.items():
                # Spark sorts much faster on a leading numeric key than on a struct.
                join_keys = {
                    "_group_hash": F.xxhash64(*keys),
                    "_group": F.struct(*keys),
                }
                aggregates = [expr.alias(name) for name, expr in exprs.items()]
                agg_df = df.withColumns(join_keys).groupBy(*join_keys).agg(*aggregates)
                joined = join_lookup(
                    joined.withColumns(join_keys),
                    agg_df.hint("merge"),
                    on=list(join_keys),
                ).drop(*join_keys)
            return joined

        return self.map(aggregate_with_windows, aggregate_with_joins)

    def union(self) -> DataFrame:
        return (
            self.ordinary
            if self.flooded is None
            else self.ordinary.unionByName(self.flooded)
        )

    @contextmanager
    def cached(self) -> Iterator["MeterParts"]:
        """Cache both parts for reuse. Unlike materializing a table, caching preserves its partitioning."""
        with ExitStack() as stack:
            yield self.map(lambda df: stack.enter_context(cached(df)))


class PerMeter:
    """Applies per-meter transformations to the ``processed`` meters in a materialized ``check_meters`` result.

    Non-skewed meters are repartitioned once, after which aggregations and windows need no further shuffle.
    Skewed (``flooded``) meters bypass that shuffle, including failed ones that will only be dropped. For the
    remaining skewed meters, each aggregation combines duplicates and distributes the rest across all tasks by
    its own grouping keys. Both paths produce the same rows.

    Steps that hold a task's rows in several sorts or hash tables at once should pass that count as ``buffers``,
    which reduces the task size by the same factor.
    """

    def __init__(
        self,
        meters: DataFrame,
        min_flooded_lines: int = _MIN_SKEWED_LINES,
        *,
        buffers: int = 1,
    ):
        spark = meters.sparkSession
        has_failed = F.col("status") != "processed"
        n_lines, n_failed = meters.agg(
            F.coalesce(F.sum("n_valid"), F.lit(0)), F.count_if(has_failed)
        ).first()
        # Size tasks by line count. AQE sizes them by bytes, and meter rows compress too well for that.
        self.tasks = max(
            spark.sparkContext.defaultParallelism, n_lines * buffers // _LINES_PER_TASK
        )

        # Fewer than four meters per task can exceed this threshold, regardless of data size.
        skew_threshold = max(
            n_lines / self.tasks * _SKEW_TASK_FRACTION, min_flooded_lines
        )
        statuses = dict(
            meters.filter(F.col("n_valid") > skew_threshold)
            .select("id", "status")
            .collect()
        )
        self.flooded = list(statuses)
        self._flooded_to_process = [
            meter_id for meter_id, status in statuses.items() if status == "processed"
        ]
        self._failed = broadcast_if_few(
            meters.filter(has_failed).select("id"), n_failed
        )

    @classmethod
    def of_all(cls, df: DataFrame, weight: str | None = None) -> "PerMeter":
        """Build an instance for all meters in ``df``, reading only ``id`` and the optional ``weight`` column.

        ``weight`` holds the number of rows that each input row represents.
        """
        row_count = F.count("id") if weight is None else F.sum(weight)
        counts = materialize(
            df.groupBy("id").agg(row_count.alias("n_valid")), "meter-sizes"
        )
        return cls(counts.withColumn("status", F.lit("processed")))

    def split(self, df: DataFrame, prepare: Transform = lambda df: df) -> MeterParts:
        """Split rows with a non-null id by skew. ``prepare`` runs row by row after the split, before the shuffle."""
        return self.split_all(df.filter(F.col("id").isNotNull()), prepare)

    def split_all(
        self,
        df: DataFrame,
        prepare: Transform = lambda df: df,
        by: Sequence[str] = ("id",),
    ) -> MeterParts:
        """Like ``split``, but keep rows with a null id and treat them as one more non-skewed meter.

        A downstream join avoids a shuffle only if the rows were partitioned ``by`` all its join keys.
        """
        meter_id = F.col("id")
        non_skewed_df = df.filter(
            meter_id.isNull() | ~meter_id.isin(self.flooded)
        ).join(self._failed, "id", "left_anti")
        skewed_df = (
            prepare(df.filter(meter_id.isin(self._flooded_to_process)))
            if self._flooded_to_process
            else None
        )
        return MeterParts(
            prepare(non_skewed_df).repartition(self.tasks, *by), skewed_df
        )

    def apply(self, df: DataFrame, transform: Transform) -> DataFrame:
        return self.split(df).map(transform).union()


def apply_per_meter(data: DataFrame | MeterParts, transform: Transform) -> DataFrame:
    """Transform all rows using ``PerMeter`` partitioning, which bounds the number of rows per task.

    Unless the input is already split, this takes an extra scan of ``id`` to count the rows per meter.
    """
    parts = (
        data if isinstance(data, MeterParts) else PerMeter.of_all(data).split_all(data)
    )
    return parts.map(transform).union()


def decode_and_split_by_skew(lines: DataFrame) -> MeterParts:
    """Decode exchange lines into valid readings, split by ``PerMeter``. Each line is decoded only once."""
    lines_with_id = lines.withColumn("id", extract_meter_id(F.col("line_text")))
    return PerMeter.of_all(lines_with_id).split(lines_with_id, decode_lines)


def decode_per_meter(lines: DataFrame, transform: Transform) -> DataFrame:
    """Decode exchange lines and transform the valid readings using ``PerMeter`` partitioning."""
    return apply_per_meter(decode_and_split_by_skew(lines), transform)
