"""What a load reads, and what it learns from counting its lines. All lines are made up for the tests."""

import pytest

from meterloom import JobConfig, schemas
from meterloom.operators import decode, deliveries
from meterloom.plans import series, stages
from meterloom.sources.batches import MeterHistory
from meterloom.sources.record_store import RecordStore
from tests.builders import (
    make_exchange_line,
    make_exchange_rows,
    make_df,
    write_files,
    write_rows,
)
from tests.compare import rows, count_rows_read
from tests.interruptions import stopped_at


def text_of(*meters):
    return "".join(make_exchange_line("P5D", meter) + "\n" for meter in meters)


def test_load_scans_new_lines_once_to_count_and_once_to_store(spark, tmp_path):
    lines = make_exchange_rows(
        {"P5D_a.0": [make_exchange_line("P5D", f"m{n % 2}") for n in range(1000)]}
    )
    table_path = write_rows(tmp_path / "lines.parquet", schemas.EXCHANGE_LINES, lines)
    config = JobConfig(str(tmp_path), {"exchange_files": table_path})

    def run_load():
        stages.split_files(spark, config)
        assert rows(RecordStore(spark, config).meters_changed_by([1])) == [
            ("m0",),
            ("m1",),
        ]

    assert count_rows_read(spark, run_load) // len(lines) == 2


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_line_counts_handle_null_empty_and_duplicate_lines(spark, copies):
    files = {
        "P5D_a.0": ["m;1", "m", " m;1", ";1", "", None],
        "P5D_b.0": ["m;2"],
        "P5D_empty.0": ["", ""],
        "P5D_null.0": [None],
        "notes": ["m;3", "other;1"],
        None: ["m;4"],
    }
    lines_df = make_df(
        spark, schemas.EXCHANGE_LINES, make_exchange_rows(files) * copies
    )
    counts = deliveries.count_lines(lines_df)
    records_df = decode.split_records(lines_df)
    statuses = ["processed", "processed", "failed", "processed", "ignored", "ignored"]
    expected_log = {
        (name, status, len(files[name]) * copies)
        for name, status in zip(files, statuses, strict=True)
        if copies
    }
    assert (
        set(rows(deliveries.summarize_files(counts)))
        == set(rows(deliveries.summarize_files(lines_df)))
        == expected_log
    )
    assert rows(counts.meters, "id", "n_records") == rows(
        records_df.groupBy("id").count()
    )
    files_with_records_df = counts.files.filter("n_records > 0")
    assert rows(files_with_records_df, "file_name", "n_records") == rows(
        records_df.groupBy("original_file").count()
    )


def test_already_loaded_and_withdrawn_lines_do_not_mark_meters_as_changed(
    spark, tmp_path
):
    config = JobConfig(str(tmp_path))
    store = RecordStore(spark, config)

    def load_and_get_changed_meters(files):
        write_files(tmp_path / "exchange", files)
        stages.split_files(spark, config)
        return rows(store.meters_changed_by(store.loads()[-1:]))

    assert load_and_get_changed_meters(
        {"P5D_a.0": text_of("a"), "notes": text_of("ignored")}
    ) == [("a",)]
    assert load_and_get_changed_meters({"P5D_a.0": text_of("a", "b")}) == [("b",)]
    store.withdraw(make_df(spark, "file_name string", [("P5D_faulty.0",)]))
    assert load_and_get_changed_meters(
        {"P5D_faulty.0": text_of("c"), "P5D_d.0": text_of("d")}
    ) == [("d",)]


def test_retry_builds_series_when_load_fails_before_recording_changed_meters(
    spark, tmp_path
):
    write_files(tmp_path / "exchange", {"P5D_a.0": text_of("a", "b")})
    with stopped_at(MeterHistory, "write", after=True):
        series.load_deliveries(spark, JobConfig(str(tmp_path)))
    assert rows(series.load_deliveries(spark, JobConfig(str(tmp_path))), "id") == [
        ("a",),
        ("b",),
    ]
