"""Test that task counts scale with row count, regardless of compressed size, without changing the results."""

import time
import uuid

import pyarrow.parquet as pq
import pytest

from meterloom import schemas
from meterloom.operators import contracts, lineage, meters, relational
from meterloom.queries import deliveries, households, learning, metering, streams
from meterloom.queries.tables import Tables
from meterloom.sources.batches import MeterHistory
from tests.builders import make_df, hour
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    rows,
    run_sql,
    count_shuffles,
)
from tests.stated_results import SQL_BY_QUERY

# Well above the session's shuffle partition count, so only partitioning by row count can produce this many tasks.
MANY_TASKS = 20


def run_marker_job(spark):
    """Run a no-op job and return its ID once the status tracker has recorded it and all earlier jobs."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    spark.range(1, numPartitions=1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    while not (job_ids := context.statusTracker().getJobIdsForGroup(group_id)):
        time.sleep(0.01)
    return job_ids[0]


def measure_max_stage_tasks(spark, action):
    """Run `action` and return its result and the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    start_job_id = run_marker_job(spark)
    result = action()
    end_job_id = run_marker_job(spark)
    jobs = filter(None, map(tracker.getJobInfo, range(start_job_id, end_job_id)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return result, max(stage.numTasks for stage in stages)


@pytest.fixture
def assert_sized_by_rows(spark, monkeypatch, awkward_tables):
    """Check a query's result and task count with few rows per task, a zero broadcast limit and some skewed meters."""

    def check_query(query, table_name, target_tasks=24):
        if query in SQL_BY_QUERY:
            expected = run_sql(awkward_tables, SQL_BY_QUERY[query])
        else:
            expected = query(spark, awkward_tables).toArrow()
        n_rows = pq.read_table(f"{awkward_tables}/{table_name}.parquet").num_rows
        monkeypatch.setattr(meters, "_LINES_PER_TASK", n_rows // target_tasks)
        monkeypatch.setattr(meters.PerMeter.__init__, "__defaults__", (n_rows // 32,))
        monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
        result, max_tasks = measure_max_stage_tasks(
            spark, lambda: query(spark, awkward_tables).toArrow()
        )
        assert_same_rows(result, expected)
        assert max_tasks >= MANY_TASKS

    return check_query


def test_lineage_tracing_uses_one_shuffle(spark, sample_tables):
    assert (
        count_shuffles(
            get_executed_plan(
                lineage.trace_lines(Tables(spark, sample_tables).checked_lines())
            )
        )
        == 1
    )


def test_lineage_outcomes_are_consistent_for_skewed_and_non_skewed_meters(
    assert_sized_by_rows,
):
    assert_sized_by_rows(metering.trace_exchange_lines, "exchange_lines")


def test_streaming_deduplication_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(
        streams.stream_distinct_entries, "exchange_lines", target_tasks=32
    )


def test_streaming_conflict_resolution_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(streams.stream_resolve_readings, "exchange_lines")


def test_forecast_feature_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(learning.forecast_day_ahead, "meter_series")


def test_anomaly_detection_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(learning.detect_anomalous_days, "meter_series")


def test_import_export_aggregation_uses_one_shuffle(spark, sample_tables):
    assert (
        count_shuffles(
            get_executed_plan(metering.monthly_import_export(spark, sample_tables))
        )
        == 1
    )


def test_redelivery_grouping_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(deliveries.redelivery_families, "exchange_lines")


def test_source_comparison_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(deliveries.source_disagreement, "exchange_lines")


def test_screening_sensitivity_joins_cohort_to_daily_not_hourly_rows(
    spark, sample_tables
):
    plan = get_executed_plan(households.screening_sensitivity(spark, sample_tables))
    assert "LeftSemi" in plan
    assert "dt#" not in plan[plan.index("LeftSemi") :]


def test_imputation_feature_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(learning.learned_gap_filling, "meter_series")


def test_delivery_lag_tasks_scale_with_row_count(assert_sized_by_rows):
    assert_sized_by_rows(deliveries.delivery_lag, "exchange_lines")


def test_large_bucket_is_sorted_and_written_with_bounded_rows_per_file(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(meters, "_LINES_PER_TASK", 100)
    readings = sorted((f"M{i}", hour(0), 1.0) for i in range(4_000))
    history = MeterHistory(spark, str(tmp_path), schemas.STUDY_READINGS)
    assert (
        rows(history.write(make_df(spark, schemas.STUDY_READINGS, readings), 1))
        == readings
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 100
    )
