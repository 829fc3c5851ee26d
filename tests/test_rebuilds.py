"""Test the execution cost of rebuilding series from stored records, using synthetic files."""

import pytest

from meterloom import JobConfig, schemas
from meterloom.operators import decode, meters, settle
from meterloom.plans import series
from meterloom.sources.record_store import RECORD_ORDER
from tests.builders import make_exchange_line, make_df, hour, write_files
from tests.compare import get_executed_plan, rows, count_shuffles


def test_existing_records_are_decoded_once_across_initial_build_and_rebuild(
    spark, monkeypatch, tmp_path
):
    def make_line(time, energy_wh):
        return make_exchange_line("P5D", "m", f"2021/01/15 {time}", 0, energy_wh) + "\n"

    write_files(
        tmp_path / "record_files", {"m.csv": f"P5D_z.0;P5D;{make_line('10:00', 0)}"}
    )
    write_files(
        tmp_path / "exchange",
        {"P5D_a.0": make_line("11:00", 1) + make_line("12:00", 10)},
    )
    original_decode = decode._decode
    decoded_counts = []

    def decode_spy(records, offset):
        decoded_counts.append(records.count())
        return original_decode(records, offset)

    monkeypatch.setattr(decode, "_decode", decode_spy)
    assert rows(series.load_deliveries(spark, JobConfig(str(tmp_path))), "kwh") == [
        (0.0,),
        (0.001,),
        (0.01,),
    ]
    assert sum(decoded_counts) == 3


def load_and_get_settled_times(spark, monkeypatch, base_dir, n_meters):
    """Load one line for each of `n_meters` meters and return the rebuild's `collapse_timestamps` output."""
    write_files(
        base_dir / "exchange",
        {
            "P5D_a.0": "\n".join(
                make_exchange_line("P5D", f"m{n}") for n in range(n_meters)
            )
        },
    )
    original_collapse = series.collapse_timestamps
    captured_dfs = []

    def collapse_spy(*args):
        captured_dfs.append(original_collapse(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(series, "collapse_timestamps", collapse_spy)
    assert series.load_deliveries(spark, JobConfig(str(base_dir))).count() == n_meters
    return captured_dfs[0].select("*")


def test_rebuild_shuffles_and_sorts_non_skewed_meters_once(
    spark, monkeypatch, tmp_path
):
    plan = get_executed_plan(
        load_and_get_settled_times(spark, monkeypatch, tmp_path, n_meters=2)
    )
    assert count_shuffles(plan) == 1
    assert plan.count(" Sort [") == 1


def test_rebuild_doubles_partition_count_to_fit_second_buffer(
    spark, monkeypatch, tmp_path
):
    base_partitions = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(meters, "_LINES_PER_TASK", 10)
    resolved = load_and_get_settled_times(
        spark, monkeypatch, tmp_path, n_meters=10 * base_partitions
    )
    assert resolved.rdd.getNumPartitions() == 2 * base_partitions


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_in_place_deduplication_matches_default_with_nulls_duplicates_or_empty_input(
    spark, copies
):
    entries = [
        ("m", hour(0), 0, "F5D", 1.0, 0.0, 1.0),
        ("m", hour(0), 0, "F5D", 1.0, 0.0, None),
        ("m", hour(0), 0, "F5D", None, None, None),
        (None,) * 7,
    ]
    sort_keys = [(1, "a", 1), (0, "b", 2), (0, None, 3), (0, None, None)]
    records = [
        (*entry, *sort_key)
        for n, entry in enumerate(entries, start=1)
        for sort_key in sort_keys[:n]
    ]
    ddl = f"{schemas.ENTRIES.ddl}, batch bigint, original_file string, line_no bigint"
    readings = make_df(spark, ddl, records * copies)
    in_place = settle.distinct_entries(
        readings.repartition("id"), RECORD_ORDER, in_place=True
    )
    assert rows(in_place) == rows(settle.distinct_entries(readings, RECORD_ORDER))
