"""Inspect large tables: preview rows, find frequent values, and look up individual meters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import time_in_hour
from meterloom.operators.cohort import filter_to_cohort
from meterloom.operators.relational import with_rows_before

_COPIES_PER_TASK_ROW = 10_000


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last, with row numbers. Each task keeps only ``n``."""
    order = [F.col(name).asc_nulls_last() for name in df.columns]
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Return each column's ``k`` most frequent values in one scan. Ties are ordered by ascending value, nulls first."""
    dtypes = dict(df.dtypes)
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns]).alias(
            "column_name"
        ),
        F.count("*").alias("n_rows"),
    )
    # Spark applies the rank limit within each task first, so only k rows per task and column are shuffled.
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("n_rows"), *columns)
    )
    value_text = F.coalesce(*[_as_text(F.col(name), dtypes[name]) for name in columns])
    ranked = counts.withColumn("place", rank).filter(F.col("place") <= k)
    return ranked.select(
        "column_name", "place", value_text.alias("value_text"), "n_rows"
    )


def sample_meter(series: DataFrame, cohort: DataFrame, seed: int = 0) -> DataFrame:
    """Return the full series of one cohort meter with readings, sampled uniformly using ``seed``."""
    candidates = filter_to_cohort(series.select("id").distinct(), cohort)
    sampled = candidates.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)).limit(
        1
    )
    return series.join(F.broadcast(sampled), "id", "left_semi")


def meter_rows(df: DataFrame, meter_id: str) -> DataFrame:
    """Filter a table to one meter. The predicate is pushed down to the scan."""
    return df.filter(F.col("id") == F.lit(meter_id))


def look_up_meter(
    series: DataFrame, contracts: DataFrame, meter_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return one meter's readings, with chronological row numbers and a contract count, and its contracts.

    Both results are empty for an unknown id.
    """
    meter_contracts = meter_rows(contracts, meter_id)
    # At most one row, as there is only one id.
    contract_count = meter_contracts.groupBy("id").agg(
        F.count("*").alias("n_contracts")
    )
    readings = _number_in_time_order(meter_rows(series, meter_id)).join(
        F.broadcast(contract_count), "id", "left"
    )
    n_contracts = F.coalesce("n_contracts", F.lit(0)).alias("n_contracts")
    return (
        readings.select("row_no", *series.columns, n_contracts).orderBy("row_no"),
        meter_contracts,
    )


def _number_in_time_order(readings: DataFrame) -> DataFrame:
    """Add ``row_no``. Duplicate rows are collapsed for numbering, then exploded again in chunks."""
    order = ["dt", "imp", F.col("kwh").asc_nulls_last(), "fl"]
    distinct = readings.groupBy(*readings.columns).agg(F.count("*").alias("copies"))
    ranked = with_rows_before(
        distinct,
        ["id"],
        F.col("dt") - time_in_hour(F.col("dt")),
        order,
        weight=F.col("copies"),
    )
    last_row_no = F.col("rows_before") + F.col("copies")
    chunk_starts = F.sequence(
        F.col("rows_before") + 1, last_row_no, F.lit(_COPIES_PER_TASK_ROW)
    )
    row_numbers = F.sequence(
        "portion", F.least(F.col("portion") + _COPIES_PER_TASK_ROW - 1, last_row_no)
    )
    return (
        ranked.withColumn("portion", F.explode(chunk_starts))
        .repartition(readings.sparkSession.sparkContext.defaultParallelism, "portion")
        .withColumn("row_no", F.explode(row_numbers))
    )


def _as_text(value: Column, dtype: str) -> Column:
    if dtype == "double":
        return F.when(value.isNotNull(), F.format_string("%.6f", value))
    if dtype == "timestamp_ntz":
        return F.substring_index(value.cast("string"), ".", 1)
    return value.cast("string")
