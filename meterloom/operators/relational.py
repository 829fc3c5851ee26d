"""General-purpose relational helpers that are robust to data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 250_000
# Limit for rows with only a few numeric columns; about 80 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000
MAX_LISTED_VALUES = 20_000


def as_table(
    spark: SparkSession, values: DataFrame | Sequence[str], column: str
) -> DataFrame:
    """Return the distinct non-null strings in a list or a DataFrame's ``column`` as a single-column DataFrame."""
    if not isinstance(values, DataFrame):
        values = spark.createDataFrame(
            pa.table({column: pa.array(values, pa.string())})
        )
    return values.select(column).dropna().distinct()


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot inline
    generator output, so wrapping the columns in a single-row generator ensures each is evaluated once.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, how: str = "inner", on: str | list[str] = "id"
) -> DataFrame:
    """Join a table with many rows per key to a lookup with few rows per key, without assuming the lookup is small.

    Spark broadcasts ``lookup`` if it is below the session's broadcast threshold. Otherwise both sides are
    shuffled and AQE splits the skewed partitions. Partitioning left on ``lookup`` by an upstream aggregation
    would prevent that, so the rebalance hint discards it.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def join_meters(df: DataFrame, meters: DataFrame, how: str) -> DataFrame:
    """Hash join to a materialized table with one row per ``id``. Only that table is held in memory, with no sort."""
    return df.join(
        (
            F.broadcast(meters)
            if can_broadcast(meters.count())
            else meters.hint("shuffle_hash")
        ),
        "id",
        how,
    )


def can_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` rows containing a meter id fit within the broadcast limit."""
    return row_count <= MAX_BROADCAST_ROWS


def build_pruning_filter(values: DataFrame) -> Callable[[Column], Column]:
    """Build a predicate matching every value in a single-column table, so Spark can prune files before opening them.

    It uses an IN list of hashes for small inputs and is always true otherwise, so an exact join must follow.
    """
    hashes = (
        values.select(F.xxhash64(*values.columns))
        .distinct()
        .limit(MAX_LISTED_VALUES + 1)
        .collect()
    )
    if len(hashes) > MAX_LISTED_VALUES:
        return lambda value: F.lit(True)
    return lambda value: F.xxhash64(value).isin([row[0] for row in hashes])


def broadcast_if_few(
    lookup: DataFrame, row_count: int, only_numbers: bool = False
) -> DataFrame:
    """Hint a broadcast join if ``row_count``, an upper bound on ``lookup``'s rows, is small; else a sort-merge join.

    Spark's estimate uses the Parquet size, which for hourly rows is 1/40 of the in-memory size. Counting a
    materialized table reads only its Parquet footers.
    """
    max_rows = MAX_BROADCAST_KEYS if only_numbers else MAX_BROADCAST_ROWS
    return F.broadcast(lookup) if row_count <= max_rows else lookup.hint("merge")


def nulls_last(*names: str) -> list[Column]:
    """Return struct fields that sort by the named columns with nulls last; structs sort nulls first by default."""
    return [
        field
        for name in names
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def with_rows_before(
    df: DataFrame,
    group_keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    weight: Column | int = 1,
) -> DataFrame:
    """Add ``rows_before``, the total weight of the group's preceding rows, without sorting the group in one task.

    ``block`` subdivides each group and must be non-decreasing in ``order``. Running sums are computed within
    each block, and only the block totals go through a window over the whole group.
    """
    weighted_df = df.withColumns({"_block": block, "_weight": F.lit(weight)})
    block_keys = [*group_keys, "_block"]

    def sum_preceding_weights(
        keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window) - F.col("_weight")

    offsets = (
        weighted_df.groupBy(*block_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *block_keys, sum_preceding_weights(group_keys, ["_block"]).alias("_offset")
        )
    )
    return (
        weighted_df.withColumn("_inside", sum_preceding_weights(block_keys, order))
        .join(offsets, block_keys)
        .select(*df.columns, (F.col("_offset") + F.col("_inside")).alias("rows_before"))
    )


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    step: Column,
    **totals: Column,
) -> DataFrame:
    """Merge each key's overlapping and adjacent inclusive ranges into contiguous spans.

    Ranges are adjacent when one starts ``step`` after another ends. Returns the keys, a 1-based ``span_no``,
    ``span_start``, ``span_end`` and the sum of each of ``totals``. Ranges with the same start are
    pre-aggregated, so each window partition has at most one row per calendar step.
    """
    by_start = df.groupBy(*keys, start.alias("span_start")).agg(
        F.max(end).alias("span_end"),
        *[F.sum(column).alias(name) for name, column in totals.items()],
    )
    window = Window.partitionBy(*keys).orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.when(F.col("span_start") <= prev_max_end + step, 0).otherwise(1)
    return (
        by_start.withColumn("_opens", is_new_span)
        .withColumn("span_no", F.sum("_opens").over(window).cast("int"))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *[F.sum(name).alias(name) for name in totals],
        )
    )
