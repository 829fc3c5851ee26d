"""Record store tests for incremental loads, corrupt files and withdrawals, using synthetic files on disk."""

import pytest
from pyspark.sql import functions as F

from meterloom import JobConfig
from meterloom.operators import decode, relational
from meterloom.plans import reports, series, stages
from meterloom.sources.batches import KeyedTable, MeterHistory, bucket_of
from meterloom.sources.record_store import RecordStore
from meterloom.streaming.jobs import follow_entries, follow_records
from tests.builders import (
    make_exchange_line,
    hour,
    write_corrupt_checksums,
    write_files,
)
from tests.compare import rows
from tests.interruptions import stopped_at


def lines(*readings):
    """Return P5D file contents with one line per (meter, hour, value) reading."""
    return "".join(
        make_exchange_line("P5D", m, f"{hour(n + 1):%Y/%m/%d %H:%M}", 1, wh) + "\n"
        for m, n, wh in readings
    )


def read_report(spark, config, name):
    return spark.read.parquet(reports.report_path(config, name))


@pytest.fixture
def config(tmp_path):
    return JobConfig(str(tmp_path))


@pytest.fixture
def deliver(tmp_path):
    return lambda files: write_files(tmp_path / "exchange", files)


def test_incremental_load_stores_lines_once_regardless_of_split_size(
    spark, set_conf, config, deliver
):
    long_file = lines(*[("m", n, 100) for n in range(300)])
    deliver({"P5D_long.0": long_file})
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    stages.split_files(spark, config)
    deliver(
        {"P5D_long.0": long_file, "P5D_new.0": lines(("m", 300, 100)), "P5D_void.0": ""}
    )
    set_conf({"spark.sql.files.maxPartitionBytes": "2345"})
    stored_rows = rows(
        stages.split_files(spark, config, files_per_load=2), "original_file", "line_no"
    )
    assert stored_rows == [
        *[("P5D_long.0", line_no) for line_no in range(1, 301)],
        ("P5D_new.0", 1),
    ]
    assert ("P5D_void.0", "failed") in rows(
        read_report(spark, config, "file_log"), "file_name", "status"
    )


def test_retry_after_failure_before_manifest_creates_no_duplicates(
    spark, config, deliver
):
    deliver({"P5D_a.0": lines(("m", 0, 100))})
    with stopped_at(MeterHistory, "write", after=True):
        stages.split_files(spark, config)
    assert stages.split_files(spark, config).count() == 1


def test_incremental_load_reads_only_new_file_and_affected_bucket(
    spark, config, deliver, tmp_path
):
    deliver({"P5D_a.0": lines(*[(meter, 0, 100) for meter in "abcdef"])})
    series.load_deliveries(spark, config)

    write_corrupt_checksums(tmp_path / "exchange/P5D_a.0")
    affected_bucket = (
        f"bucket={spark.range(1).select(bucket_of(F.lit('a'))).first()[0]}"
    )
    other_parts = [
        part
        for part in tmp_path.glob("records/batch=*/*/part-*")
        if affected_bucket not in part.parts
    ]
    for part in other_parts:
        part.write_bytes(b"must not be opened")
    deliver({"P5D_b.0": lines(("a", 1, 200))})
    assert other_parts
    assert rows(series.load_deliveries(spark, config), "id", "kwh")[:3] == [
        ("a", 0.1),
        ("a", 0.2),
        ("b", 0.1),
    ]
    assert (
        rows(read_report(spark, config, "file_log"), "status") == [("processed",)] * 2
    )


def test_batch_and_streaming_loads_share_record_store(spark, config, deliver):
    deliver({"P5D_a.0": lines(("m", 0, 100))})
    stages.split_files(spark, config)
    deliver({"P5D_b.0": lines(("m", 1, 200)) + "m;torn\n"})
    follow_records(spark, config)
    assert RecordStore(spark, config).read().count() == 3
    deliver({"P5D_c.0": lines(("m", 2, 300))})
    stored_rows = rows(stages.split_files(spark, config), "original_file", "line_no")
    assert stored_rows == [
        ("P5D_a.0", 1),
        ("P5D_b.0", 1),
        ("P5D_b.0", 2),
        ("P5D_c.0", 1),
    ]
    assert follow_entries(spark, config).count() == 3
    assert rows(
        spark.read.parquet(f"{config.path('streams')}/entries/quarantine"), "line_no"
    ) == [(2,)]


def test_corrupt_file_is_fully_skipped_reported_and_retried(
    spark, config, deliver, tmp_path
):
    content = lines(*[("other", n, 100) for n in range(9000)])
    deliver({"P5D_a.0": lines(("m", 0, 100)), "P5D_broken.0": content})
    write_corrupt_checksums(
        tmp_path / "exchange/P5D_broken.0", at_byte=len(content) - 10
    )

    assert rows(stages.split_files(spark, config), "id") == [("m",)]
    assert rows(series.build_series(spark, config), "id") == [("m",)]
    for name in ("file_log", "files"):
        processed_row, failed_row = rows(
            read_report(spark, config, name), "file_name", "status", "reason"
        )
        assert processed_row == ("P5D_a.0", "processed", None)
        assert (
            failed_row[:2] == ("P5D_broken.0", "failed") and "Checksum" in failed_row[2]
        )
    assert rows(RecordStore(spark, config).sources.rows(), "source") == [("P5D_a.0",)]


def test_withdrawal_cascades_to_redeliveries_and_persists_after_restart(
    spark, config, deliver
):
    invalid_content = lines(("mended", 1, "ERR"), ("lost", 0, 100))
    valid_content = lines(("mended", 0, 300), ("quiet", 0, 400))
    deliver(
        {
            "P5D_faulty.0": invalid_content,
            "P5D_echo.0": lines(("lost", 0, 100), ("lost", 1, 200)),
            "P5D_sound.0": valid_content,
        }
    )
    assert rows(series.load_deliveries(spark, config), "id") == [
        ("lost",),
        ("lost",),
        ("quiet",),
    ]

    with stopped_at(KeyedTable, "upsert"):
        series.withdraw_files(spark, config, ["P5D_faulty.0", "P5D_later.0"])
    remaining_df = series.withdraw_files(spark, config, ["P5D_faulty.0", "P5D_later.0"])
    assert rows(remaining_df, "id", "kwh", "rebuilt") == [
        ("mended", 0.3, True),
        ("quiet", 0.4, False),
    ]
    assert ("lost", "no_records") in rows(
        read_report(spark, config, "failed_meters"), "id", "status"
    )

    deliver(
        {
            "P5D_faulty.0": invalid_content + lines(("lost", 2, 1)),
            "P5D_later.0": lines(("new", 0, 500)),
        }
    )
    assert rows(stages.split_files(spark, config), "id") == [
        ("mended",),
        ("new",),
        ("quiet",),
    ]


@pytest.mark.parametrize("few_meters", [0, relational.MAX_BROADCAST_ROWS])
def test_withdrawal_skips_decoding_and_rebuilds_only_affected_meters(
    spark, monkeypatch, config, deliver, few_meters
):
    deliver(
        {
            "P5D_faulty.0": lines(("mended", 1, "ERR")),
            "P5D_sound.0": lines(("mended", 0, 300), ("quiet", 0, 400)),
        }
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", few_meters)
    series.load_deliveries(spark, config)

    monkeypatch.setattr(
        decode, "_decode", lambda *_, **__: pytest.fail("records were decoded again")
    )
    remaining_df = series.withdraw_files(spark, config, ["P5D_faulty.0"])
    assert rows(remaining_df, "id", "kwh", "rebuilt") == [
        ("mended", 0.3, True),
        ("quiet", 0.4, False),
    ]
    changes = rows(
        series.series_store(spark, config).changes.read(), "batch", "id", "removed"
    )
    assert changes == [(1, "mended", True), (1, "quiet", False), (2, "mended", False)]


def test_trace_assigns_first_matching_outcome_to_each_line(spark, config, deliver):
    def make_line(time, flag=0, energy_in=250, dcm=1, meter="m"):
        return make_exchange_line(
            "F5D", meter, f"2021/01/15 {time}", flag, energy_in, 0, dcm
        )

    cases = [
        (make_line("10:00"), "outranked"),
        (make_line("11:00", dcm=2), "outranked"),
        (make_line("11:00", energy_in=300), "used"),
        (make_line("11:00", energy_in=300), "repeat"),
        (make_line("12:00", energy_in=""), "no_value"),
        (make_line("13:00"), "conflict"),
        (make_line("14:00", flag=1, energy_in=1), "conflict"),
        (make_line("15:15"), "off_grid"),
        (make_line("10:00", meter="bad"), "meter_failed"),
        (make_line("24:00", meter="bad"), "invalid"),
    ]
    deliver(
        {
            "F5D_a.0": "\n".join(text for text, _ in cases),
            "P5D_a.0": make_exchange_line("P5D", "m"),
            "notes": "x",
        }
    )
    traced_rows = rows(
        series.trace_deliveries(spark, config), "file_name", "line_no", "fate"
    )
    assert [outcome for *_, outcome in traced_rows] == [
        *(outcome for _, outcome in cases),
        "used",
        "ignored",
    ]
