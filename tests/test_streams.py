"""Test streaming jobs on the edge-case tables, with out-of-order rows and a simulated crash."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from meterloom import JobConfig, schemas
from meterloom.plans.households import build_cohort
from meterloom.queries import consumption_sql, metering_sql, streams_sql
from meterloom.sources.batches import BatchTable
from meterloom.streaming import jobs
from tests.builders import (
    make_exchange_line,
    make_exchange_rows,
    hour,
    write_files,
    write_rows,
)
from tests.compare import assert_same_rows, rows, run_sql
from tests.interruptions import stopped_at

STREAMS = {
    jobs.follow_records: ("exchange_lines", metering_sql.RECORDS),
    jobs.follow_entries: ("exchange_lines", streams_sql.DISTINCT_ENTRIES),
    jobs.follow_settled_readings: ("exchange_lines", metering_sql.SETTLED_READINGS),
    jobs.follow_series: ("meter_readings", metering_sql.IMPUTED_SERIES),
    jobs.follow_reporting_gaps: ("meter_readings", streams_sql.REPORTING_GAPS),
    jobs.follow_daily_totals: ("meter_series", consumption_sql.DAILY_TOTALS),
    jobs.follow_zero_run_alerts: ("meter_series", streams_sql.ZERO_RUN_ALERTS),
    jobs.follow_cohort_readings: ("meter_series", streams_sql.UNSCREENED_FEATURES),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox.parquet").mkdir()
    return tmp_path / "inbox.parquet"


@pytest.fixture
def config(tmp_path, inbox, awkward_tables):
    inputs = dict.fromkeys(["exchange_files", "readings", "series"], str(inbox))
    return JobConfig(
        str(tmp_path),
        inputs | {"metadata": f"{awkward_tables}/supply_contracts.parquet"},
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crash_after_write_and_matches_batch_result(
    spark, config, inbox, awkward_tables, job
):
    table_name, sql = STREAMS[job]
    table = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
    if job is jobs.follow_cohort_readings:
        build_cohort(spark, config)

    def write_input_file(part):
        pq.write_table(
            table.take(list(range(part, table.num_rows, 3))), inbox / f"{part}.parquet"
        )

    write_input_file(0)
    job(spark, config)
    write_input_file(1)
    with stopped_at(BatchTable, "write", after=True):
        job(spark, config)
    write_input_file(2)
    assert_same_rows(job(spark, config), run_sql(awkward_tables, sql))


def test_late_reading_retracts_alert(spark, config, inbox):
    write_rows(
        inbox / "1.parquet",
        schemas.SERIES,
        [("m", hour(24 * day), 1, 0.0, 0) for day in range(3)],
    )
    assert rows(jobs.follow_zero_run_alerts(spark, config)) == [
        ("m", 1, 3, date(2021, 6, 7), date(2021, 6, 9))
    ]
    write_rows(inbox / "2.parquet", schemas.SERIES, [("m", hour(25), 1, 0.5, 0)])
    assert rows(jobs.follow_zero_run_alerts(spark, config)) == []


def test_series_is_deleted_when_meter_fails_and_restored_on_recovery(
    spark, config, inbox
):
    batches = [[(0, 1.0), (1, 2.0)], [(0, None)], [(0, 3.0)]]
    expected_per_batch = [[(hour(0), 1.0), (hour(1), 2.0)], [], [(hour(1), 2.0)]]
    for batch_id, (readings, expected) in enumerate(zip(batches, expected_per_batch)):
        write_rows(
            inbox / f"{batch_id}.parquet",
            schemas.READINGS,
            [("m", hour(n), 1, kwh) for n, kwh in readings],
        )
        assert rows(jobs.follow_series(spark, config), "dt", "kwh") == expected


def test_entry_is_emitted_exactly_once_when_first_batch_is_replayed(
    spark, config, inbox
):
    def write_input_file(part, *energies):
        lines = {
            f"P5D_{part}.0": [
                make_exchange_line("P5D", used=energy) for energy in energies
            ]
        }
        write_rows(
            inbox / f"{part}.parquet", schemas.EXCHANGE_LINES, make_exchange_rows(lines)
        )

    write_input_file(1, "250", "250.0")
    with stopped_at(BatchTable, "write", after=True):
        jobs.follow_entries(spark, config)
    write_input_file(2, "250", "300")
    write_input_file(3, "300", "250")
    entries = jobs.follow_entries(spark, replace(config, files_per_batch=1))
    assert rows(entries, "energy_in") == [(250.0,), (300.0,)]


def test_text_file_stream_breaks_ties_by_source_position_not_arrival_order(
    spark, tmp_path
):
    config = JobConfig(str(tmp_path), files_per_batch=1)
    write_files(
        tmp_path / "exchange",
        {"F5D_b.0": make_exchange_line("F5D", used=100), "stray.gz": "made up"},
    )
    assert rows(jobs.follow_settled_readings(spark, config), "n", "kwh", "rule") == [
        (1, 0.1, "unique")
    ]
    write_files(
        tmp_path / "exchange",
        {"F5D_a.0": "\n".join(make_exchange_line("F5D", used=wh) for wh in (300, 200))},
    )
    assert rows(jobs.follow_settled_readings(spark, config), "n", "kwh", "rule") == [
        (3, 0.3, "f5d_min")
    ]
    with pytest.raises(ValueError, match="parquet"):
        jobs.follow_series(spark, config)


def test_ignored_files_are_logged_and_all_invalid_lines_are_quarantined(
    spark, config, inbox
):
    files = {
        "P5D_a.0": [make_exchange_line("P5D"), "M1;torn", "M1;torn"],
        "notes.txt": ["made up for the test"],
    }
    write_rows(inbox / "1.parquet", schemas.EXCHANGE_LINES, make_exchange_rows(files))
    assert jobs.follow_records(spark, config).count() == 3
    assert jobs.follow_entries(spark, config).count() == 1
    streams_dir = config.path("streams")
    assert rows(
        spark.read.parquet(f"{streams_dir}/records/ignored_files"), "file_name"
    ) == [("notes.txt",)]
    assert rows(spark.read.parquet(f"{streams_dir}/entries/quarantine"), "line_no") == [
        (2,),
        (3,),
    ]
