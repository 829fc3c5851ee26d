"""Test physical plan structure and operator behaviour under data skew."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.operators import (
    candidates,
    cohort,
    gaps,
    redelivery,
    relational,
    screening,
    settle,
)
from meterloom.operators.components import connected_components
from meterloom.operators.decode import (
    check_lines,
    decode_records,
    decode_lines,
    valid_readings,
)
from meterloom.operators.meters import PerMeter, check_meters
from meterloom.operators.relational import with_rows_before
from meterloom.plans import series
from meterloom.queries import contracts, households, metering, metering_sql
from meterloom.queries.tables import Tables
from meterloom.sources.record_store import RECORD_ORDER, RecordStore
from meterloom.sources.scratch import materialize
from tests.builders import make_exchange_rows, make_df
from tests.compare import (
    assert_same_rows,
    iter_shuffle_ids,
    get_executed_plan,
    rows,
    run_sql,
    count_shuffles,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_decoding_splits_each_line_once_and_does_not_shuffle(spark, sample_tables):
    plan = get_executed_plan(
        decode_lines(Tables(spark, sample_tables).exchange_lines())
    )
    assert (plan.count("split("), count_shuffles(plan)) == (1, 0)


def test_conflict_resolution_uses_partial_aggregation_without_collects_or_windows(
    spark, sample_tables
):
    entries = settle.distinct_entries(
        decode_lines(Tables(spark, sample_tables).exchange_lines())
    )
    plan = get_executed_plan(settle.settle(entries))
    assert not re.search("collect_|Window|Join|Python", plan)
    assert (
        len(re.findall(r"- Exchange .*\n.*Aggregate.*partial_", plan))
        == count_shuffles(plan)
        == 3
    )


def test_imputation_scans_readings_once_without_joins(spark, sample_tables):
    plan = get_executed_plan(
        gaps.impute_series(Tables(spark, sample_tables).readings())
    )
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Python", plan)


def to_series(readings):
    return gaps.impute_series(settle.settle_values(settle.distinct_entries(readings)))


def test_series_job_reuses_one_shuffle_across_outputs_for_non_skewed_meters(
    spark, monkeypatch, sample_tables
):
    shuffle_ids = {}

    def install_spy(name, arg_index):
        original = getattr(series, name)

        def capture_shuffle_ids(*args):
            args[arg_index].toArrow()
            plan = args[arg_index]._jdf.queryExecution().executedPlan().executedPlan()
            shuffle_ids[name] = set(iter_shuffle_ids(plan))
            return original(*args)

        monkeypatch.setattr(series, name, capture_shuffle_ids)

    for name, arg_index in [
        ("write_table", 0),
        ("with_grids", 1),
        ("append_resolution_audit", 0),
    ]:
        install_spy(name, arg_index)
    metering.exchange_to_hourly_series(spark, sample_tables)
    assert len(shuffle_ids) == 3
    assert len(set.union(*shuffle_ids.values())) == 1


def test_exchange_lines_of_non_skewed_meters_are_resolved_in_one_shuffle(
    spark, sample_tables
):
    assert (
        count_shuffles(
            get_executed_plan(metering.resolve_exchange_readings(spark, sample_tables))
        )
        == 1
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_series_match_reference_sql_for_skewed_and_non_skewed_meters(
    spark, set_conf, awkward_tables, settings
):
    set_conf(settings | {"spark.sql.shuffle.partitions": "5"})
    checked = materialize(Tables(spark, awkward_tables).checked_lines(), "test")
    per_meter = PerMeter(
        materialize(check_meters(checked), "test"), min_flooded_lines=0
    )
    expected = run_sql(awkward_tables, metering_sql.EXCHANGE_SERIES)
    expected_ids = set(expected["id"].to_pylist())
    assert expected_ids & set(per_meter.flooded)
    assert expected_ids - set(per_meter.flooded)
    assert_same_rows(per_meter.apply(valid_readings(checked), to_series), expected)


def make_skewed_lines(spark, first_value="0"):
    """Return checked lines where every third, starting at the first, is a conflicting value for one meter and hour."""
    row_id = F.col("id")
    meter = F.when(row_id % 3 == 0, "flood").otherwise((row_id % 1000).cast("string"))
    value = F.when(row_id == 0, first_value).otherwise(row_id.cast("string"))
    line = F.concat_ws(";", meter, F.lit("2021/01/15 10:00;0"), value, F.lit("0;"))
    lines = spark.range(90_000, numPartitions=4).select(F.lit("P5D_a.0"), row_id, line)
    return check_lines(lines.toDF("file_name", "line_no", "line_text"))


def test_skewed_meter_failing_validation_is_dropped_before_shuffle(spark):
    checked = make_skewed_lines(spark, first_value="ERR")
    per_meter = PerMeter(materialize(check_meters(checked), "test"))
    assert per_meter.flooded == ["flood"]
    assert per_meter.apply(valid_readings(checked), lambda df: df).count() == 60_000


def test_hot_key_is_spread_across_partitions_and_fully_aggregated(spark):
    checked = make_skewed_lines(spark)
    per_meter = PerMeter(materialize(check_meters(checked), "test"))
    assert per_meter.flooded == ["flood"]

    is_hot_key = F.col("id") == "flood"
    partition_ids = per_meter.apply(
        checked, lambda df: df.select("id", F.spark_partition_id().alias("task"))
    )
    assert partition_ids.filter(is_hot_key).select("task").distinct().count() > 1
    resolved = per_meter.apply(
        valid_readings(checked), lambda df: settle.settle(settle.distinct_entries(df))
    )
    assert rows(resolved.filter(is_hot_key), "n", "kwh", "rule") == [
        (30_000, 44.9985, "p5d_mean")
    ]


def test_study_period_filter_is_pushed_down_and_columns_are_pruned(
    spark, set_conf, sample_tables
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    tables = Tables(spark, sample_tables)
    plan = get_executed_plan(
        cohort.select_cohort_readings(tables.series(), tables.cohort())
    )
    assert "GreaterThanOrEqual(dt,2021-06-01T00:00)" in plan
    assert "ReadSchema: struct<id:string,dt:timestamp_ntz,kwh:double>" in plan


def test_meter_filter_is_pushed_down_through_cohort_join(
    spark, set_conf, sample_tables
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    households = make_df(spark, "id string", [("abc",)])
    readings = cohort.select_cohort_readings(
        Tables(spark, sample_tables).series(), households
    ).filter("id = 'abc'")
    assert "EqualTo(id,abc)" in readings._jdf.queryExecution().executedPlan().toString()


def test_non_cohort_meters_are_dropped_before_daily_aggregation(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    plan = get_executed_plan(screening.screen_cohort(tables.cohort(), tables.series()))
    assert re.search(
        r"partial_sum.*\n(.*Project.*\n)*.*BroadcastHashJoin .*LeftSemi", plan
    )


def test_uses_skew_join_when_cohort_is_too_large_to_broadcast(spark, set_conf):
    set_conf(NO_BROADCAST_CONF)
    set_conf({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    set_conf(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    set_conf({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    meter = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    readings = spark.range(60_000, numPartitions=8).select(
        meter.alias("id"), F.rand(0).alias("kwh")
    )
    cohort_readings = cohort.filter_to_cohort(
        readings, spark.range(1000).select(F.col("id").cast("string"))
    )
    assert "skew=true" in get_executed_plan(cohort_readings)
    set_conf({"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"})
    assert "skew=true" in get_executed_plan(
        cohort_readings.groupBy("id").agg(F.sum("kwh"))
    )
    assert cohort_readings.count() == 60_000


@pytest.mark.parametrize(
    ("extra_rows", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcast_depends_on_row_count_not_size_on_disk(spark, extra_rows, join):
    lookup = relational.broadcast_if_few(
        spark.range(5), relational.MAX_BROADCAST_ROWS + extra_rows
    )
    assert join in get_executed_plan(spark.range(10).join(lookup, "id"))


def test_profile_changes_use_three_shuffles_and_one_join(spark, sample_tables):
    plan = get_executed_plan(contracts.contract_profile_changes(spark, sample_tables))
    assert (count_shuffles(plan), plan.count("Join ")) == (3, 1)


def test_rows_are_numbered_across_blocks(spark):
    positions = sorted(random.Random(0).sample(range(-500, 500), 300))
    df = make_df(
        spark,
        "file string, place int",
        [("a", position) for position in positions] + [("b", 7)],
    )
    numbered = with_rows_before(df, ["file"], F.floor(F.col("place") / 16), ["place"])
    assert rows(numbered) == [
        *[("a", position, index) for index, position in enumerate(positions)],
        ("b", 7, 0),
    ]


def test_blockwise_candidate_numbering_and_formatting_match_default(
    spark, awkward_tables
):
    records = RecordStore(
        spark, Tables(spark, awkward_tables).job({"record_files": "meter_records"})
    ).read()
    entries = settle.distinct_entries(
        valid_readings(decode_records(records)), RECORD_ORDER
    )
    numbered = candidates.number_candidates(entries)
    assert not numbered.filter(F.col("n") > 2).isEmpty()
    assert_same_rows(
        candidates.number_crowded_candidates(entries, block_size=20), numbered
    )
    lines = candidates.format_candidate_lines(numbered)
    assert_same_rows(candidates.format_candidate_lines(numbered, block_size=2), lines)


def test_multi_block_files_are_duplicates_only_if_line_order_matches(spark):
    lines = [f"M;{i % 100}" for i in range(20_000)]
    swapped = [lines[-1], *lines[1:-1], lines[0]]
    files = {
        "P5D_z.0": lines,
        "P5D_copy.0": lines,
        "P5D_swapped.0": swapped,
        "F5D_other_type.0": lines,
    }
    duplicates = redelivery.find_resent_files(
        make_df(spark, schemas.EXCHANGE_LINES, make_exchange_rows(files))
    )
    assert rows(duplicates) == [("P5D_copy.0", "P5D_z.0", 20_000)]


@pytest.mark.parametrize("nodes_per_task", [3, 1000])
def test_connected_components_of_long_chain_star_and_pair(spark, nodes_per_task):
    chain = random.Random(0).sample(range(200), 200)
    node_pairs = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(300, 400)],
        (600, 601),
    ]
    edges = make_df(
        spark, "high int, low int", [(max(pair), min(pair)) for pair in node_pairs]
    )
    assert rows(connected_components(edges, nodes_per_task)) == [
        *[(node, 0) for node in range(1, 200)],
        *[(node, 300) for node in [*range(301, 400), 500]],
        (601, 600),
    ]
