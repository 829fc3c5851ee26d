"""End-to-end tests for job outputs, reports, reruns and restarts, using synthetic files on disk."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from meterloom import JobConfig, cli, schemas
from meterloom.plans import households, reports, series, stages
from meterloom.sources.batches import KeyedTable
from meterloom.sources.record_store import RecordStore
from tests.builders import (
    make_contract,
    make_exchange_line,
    hour,
    write_files,
    write_rows,
)
from tests.compare import rows
from tests.interruptions import stopped_at

SERIES = [
    ("good", hour(0), 1, 0.3, 0),
    ("good", hour(1), 1, 0.4, 1),
    ("good", hour(2), 1, 0.5, 0),
    ("shop", hour(0), 1, 2.0, 0),
]


def make_hourly_line(file_type, meter, hour_offset, energy_in):
    return (
        make_exchange_line(
            file_type, meter, f"{hour(hour_offset + 1):%Y/%m/%d %H:%M}", 1, energy_in
        )
        + "\n"
    )


def make_series_csv(*hour_offsets):
    return "index,fl,kWh,imp\n" + "".join(
        f"{hour(offset)},1,0.5,0\n" for offset in hour_offsets
    )


def read_report_rows(spark, config, name, *columns):
    return rows(spark.read.parquet(reports.report_path(config, name)), *columns)


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.fixture
def config(tmp_path):
    deliveries = {
        "F5D_a.0": make_hourly_line("F5D", "good", 0, 250)
        + make_hourly_line("F5D", "good", 2, 500)
        + "good;torn\n",
        "P5D_a.0": make_hourly_line("P5D", "good", 0, 300)
        + make_hourly_line("P5D", "faulty", 0, 100)
        + make_hourly_line("P5D", "faulty", 1, "ERR"),
        "P1D_a.0": make_hourly_line("P1D", "shop", 0, 2),
        "A5D_blank.0": "\n",
        "notes.txt": make_hourly_line("P5D", "good", 1, 999),
    }
    write_files(tmp_path / "exchange", deliveries)
    metadata = [
        schemas.METADATA.columns,
        make_contract("good"),
        make_contract("faulty"),
        make_contract("shop", cnae="4711"),
    ]
    write_files(
        tmp_path, {"metadata.csv": "".join(",".join(row) + "\n" for row in metadata)}
    )
    return JobConfig(str(tmp_path))


def test_cli_runs_pipeline_stages_end_to_end(spark, config, tmp_path, caplog):
    (tmp_path / "config.json").write_text(
        json.dumps({"data_dir": config.data_dir, "study": {"min_days": 400}})
    )
    jobs = "split-files build-candidates resolve-candidates impute-readings merge-series-files"
    jobs += " build-cohort gather-cohort build-features"
    with caplog.at_level(logging.INFO, "meterloom"):
        cli.main(["run", *jobs.split(), "--config", f"{tmp_path}/config.json"])

    assert rows(spark.read.parquet(config.path("series"))) == SERIES
    features_df = spark.read.csv(config.path("features"), header=True)
    assert (
        features_df.columns
        == "id timestamp kWh start_date end_date cnae postal_code p1_kw tarriff".split()
    )
    assert rows(features_df, "id", "kWh", "postal_code") == [
        ("good", kwh, "01001") for kwh in ("0.3", "0.4", "0.5")
    ]
    assert dict(read_report_rows(spark, config, "file_log", "file_name", "status")) == {
        **dict.fromkeys(["F5D_a.0", "P1D_a.0", "P5D_a.0"], "processed"),
        "A5D_blank.0": "failed",
        "notes.txt": "ignored",
    }
    meter_log = read_report_rows(
        spark, config, "meter_log", "id", "status", "first_fault.reason"
    )
    assert ("faulty", "bad_line", "bad_number") in meter_log
    assert "the cohort has 2 households" in caplog.messages


def test_cli_runs_query(spark, sample_tables, tmp_path):
    cli.main(
        [
            "query",
            "preview_active_contracts",
            "--tables",
            sample_tables,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


@pytest.mark.parametrize(
    "settings",
    [{"locations": {"serie": "x"}}, {"on_error": "ignore"}, {"contracts": "first"}],
)
def test_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        JobConfig("/data", **settings)


def test_split_files_rerun_appends_only_new_and_changed_lines(spark, config, tmp_path):
    initial_rows = rows(stages.split_files(spark, config))
    assert rows(stages.split_files(spark, config)) == initial_rows
    write_files(
        tmp_path / "exchange",
        {
            "P1D_a.0": make_hourly_line("P1D", "shop", 0, 2)
            + make_hourly_line("P1D", "shop", 1, 3)
        },
    )
    write_files(
        tmp_path / "exchange", {"P5D_b.0": make_hourly_line("P5D", "new", 0, 1)}
    )
    assert stages.split_files(spark, config).count() == len(initial_rows) + 2
    assert rows(RecordStore(spark, config).read_meter("shop"), "line_no") == [
        (1,),
        (2,),
    ]


def test_jobs_return_empty_results_when_no_file_is_accepted(spark, tmp_path):
    write_files(tmp_path / "exchange", {"notes.txt": "nothing to load"})
    assert stages.split_files(spark, JobConfig(str(tmp_path))).isEmpty()
    assert series.build_series(spark, JobConfig(str(tmp_path))).isEmpty()


def test_rerun_overwrites_series_and_preserves_audit_history(spark, config):
    assert rows(series.build_series(spark, config)) == SERIES
    assert read_report_rows(
        spark, config, "quarantine", "file_name", "line_no", "reason"
    ) == [
        ("A5D_blank.0", 1, "blank_id"),
        ("F5D_a.0", 3, "short_line"),
        ("P5D_a.0", 3, "bad_number"),
    ]
    assert ("faulty", "bad_line", 1, 1, "P5D_a.0", 3) in read_report_rows(
        spark, config, "meters"
    )

    lenient_df = series.build_series(spark, replace(config, on_error="drop_row"))
    assert rows(lenient_df) == [("faulty", hour(0), 1, 0.1, 0), *SERIES]
    for audit_table in (
        reports.resolution_audits(spark, config),
        reports.imputation_audits(spark, config),
    ):
        audited_meters = [row[1] for row in rows(audit_table.rows(), "run_at", "id")]
        assert audited_meters == ["good", "shop", "faulty", "good", "shop"]


def test_failed_meter_is_audited_with_null_run_timestamp(spark, tmp_path):
    readings = [
        ("clash", hour(0), 1, 1.0),
        ("clash", hour(0), 0, None),
        ("fine", hour(0), 1, 1.0),
    ]
    config = JobConfig(
        str(tmp_path),
        {"readings": write_rows(tmp_path / "in.parquet", schemas.READINGS, readings)},
    )
    assert rows(stages.impute_readings(spark, config), "id") == [("fine",)]
    assert read_report_rows(spark, config, "unfilled_meters") == [
        ("clash", "blank_and_value")
    ]
    stages.audit_readings(spark, config)
    audits_df = (
        reports.imputation_audits(spark, config)
        .rows()
        .selectExpr("fname", "rep", "run_at IS NULL")
    )
    assert (
        rows(audits_df) == [("clash.csv", -1, True)] * 2 + [("fine.csv", 0, False)] * 2
    )


def test_malformed_reading_fails_meter_unless_lenient(spark, tmp_path):
    valid_csv = "dt,fl,kWh\n2021/06/07 00:00,1,0.3\n"
    files = {
        "fine.csv": valid_csv,
        "time.csv": f"{valid_csv}2021/06/07 24:00,1,1\n",
        "value.csv": f"{valid_csv}{hour(1)},1,ERR\n",
    }
    write_files(tmp_path / "readings", files)
    config = JobConfig(str(tmp_path))
    assert rows(stages.impute_readings(spark, config), "id") == [("fine",)]
    assert read_report_rows(spark, config, "unfilled_meters") == [
        ("time", "bad_line"),
        ("value", "bad_line"),
    ]
    lenient_df = stages.impute_readings(spark, replace(config, on_error="drop_row"))
    assert rows(lenient_df, "id", "kwh") == [
        ("fine", 0.3),
        ("time", 0.3),
        ("value", 0.3),
    ]


def test_restart_reuses_completed_stages_and_audits_run_once(spark, config):
    with stopped_at(households, "household_features"):
        households.features_from_exchange(spark, config)
    initial_mtimes = get_data_file_mtimes(config.data_dir)

    features_df = households.features_from_exchange(spark, config)
    assert rows(features_df, "id", "dt", "kwh") == [
        (meter, dt, kwh) for meter, dt, _, kwh, _ in SERIES[:3]
    ]
    assert initial_mtimes.items() < get_data_file_mtimes(config.data_dir).items()
    assert len(reports.imputation_audits(spark, config).batches()) == 1


def test_restart_recomputes_after_new_delivery(spark, config, tmp_path):
    with stopped_at(series, "report_files"):
        series.build_series(spark, config)
    write_files(
        tmp_path / "exchange", {"P1D_b.0": make_hourly_line("P1D", "shop", 1, 3)}
    )
    assert rows(series.build_series(spark, config)) == [
        *SERIES,
        ("shop", hour(1), 1, 3.0, 0),
    ]


def test_restart_detects_modified_file_of_same_size(spark, config, tmp_path):
    with stopped_at(series, "report_meters"):
        series.build_series(spark, config)
    write_files(
        tmp_path / "exchange", {"P1D_a.0": make_hourly_line("P1D", "shop", 0, 9)}
    )
    assert rows(series.build_series(spark, config))[-1] == ("shop", hour(0), 1, 9.0, 0)


def test_late_deliveries_upsert_and_delete_series_after_restart(
    spark, config, tmp_path
):
    existing_records = {
        "good": make_hourly_line("F5D", "good", 2, 700),
        "quiet": make_hourly_line("F5D", "quiet", 0, 1),
        "faulty": make_hourly_line("F5D", "x", 0, 1),
    }
    write_files(
        tmp_path / "record_files",
        {
            f"{meter}.csv": f"F5D_z.0;F5D;{text}"
            for meter, text in existing_records.items()
        },
    )
    with stopped_at(KeyedTable, "upsert", call=2):
        series.load_deliveries(spark, config)
    assert rows(series.series_store(spark, config).current(), "id") == [
        ("faulty",),
        ("good",),
        ("quiet",),
    ]
    initial_mtimes = get_data_file_mtimes(config.path("series_store"))

    # The stored 700 Wh reading wins the tie because it arrived before the newly delivered 500 Wh reading.
    expected = [
        ("good", hour(0), 1, 0.3, 0),
        ("good", hour(1), 1, 0.5, 1),
        ("good", hour(2), 1, 0.7, 0),
        ("quiet", hour(0), 1, 0.001, 0),
        ("shop", hour(0), 1, 2.0, 0),
    ]
    for _ in range(2):
        assert rows(series.load_deliveries(spark, config)) == expected
    assert rows(series.export_series(spark, config)) == expected
    assert read_report_rows(spark, config, "failed_meters", "id", "fault") == [
        ("faulty", "bad_number")
    ]
    assert (
        initial_mtimes.items()
        < get_data_file_mtimes(config.path("series_store")).items()
    )


def test_corrections_are_restartable_and_idempotent(spark, tmp_path):
    readings = [
        ("good", hour(0), 0.3),
        ("good", hour(1), 0.4),
        ("good", hour(3), 0.6),
        ("good", hour(3.5), 9.0),
    ]
    readings += [("shop", hour(0), 7.0), ("shop", hour(0), 8.0)]
    write_rows(tmp_path / "series.parquet", schemas.SERIES, SERIES)
    write_rows(
        tmp_path / "new.parquet",
        schemas.READINGS,
        [(meter, dt, 1, kwh) for meter, dt, kwh in readings],
    )
    config = JobConfig(str(tmp_path), {"readings": "new.parquet"})
    with stopped_at(KeyedTable, "upsert", call=2):
        series.apply_corrections(spark, config)

    merged_rows = rows(series.apply_corrections(spark, config))
    assert [row[2:] for row in merged_rows] == [
        (0.3, 0, "unchanged"),
        (0.4, 0, "updated"),
        (0.5, 0, "unchanged"),
        (0.6, 0, "inserted"),
        (2.0, 0, "unchanged"),
    ]
    assert read_report_rows(spark, config, "set_aside_readings", "id", "problem") == [
        ("good", "off_hour"),
        ("shop", "conflict"),
    ]
    assert rows(series.apply_corrections(spark, config)) == [
        (*row[:-1], "unchanged") for row in merged_rows
    ]
