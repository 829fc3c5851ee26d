"""Compare Spark results with expected tables, ignoring row order, and inspect query plans."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterloom.queries.tables import TABLE_NAMES


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with connect(tables_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-11, atol=1e-12
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the input rows its tasks read from tables and files."""
    context = spark._jsc.sc()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    start_id = get_next_stage_id()
    _ = action()
    end_id = get_next_stage_id()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, range(start_id, end_id)
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def iter_shuffle_ids(node) -> Iterator[int]:
    """Yield the IDs of the shuffles that a physical plan has run, including those inside cached tables."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node.shuffleId()
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type == "InMemoryTableScanExec":
        children = [node.relation().cachedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from iter_shuffle_ids(child)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
