"""Test report queries against small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from meterloom import schemas
from meterloom.queries import contracts, deliveries, households, metering
from tests.builders import (
    make_contract,
    make_exchange_line,
    make_exchange_rows,
    hour,
    write_rows,
)
from tests.compare import rows

JUNE = date(2021, 6, 1)
NAN = float("nan")
HOURS_PER_WEEK = 168
DATASETS = {
    "exchange_lines": schemas.EXCHANGE_LINES,
    "candidate_lines": schemas.METER_LINES,
    "meter_readings": schemas.READINGS,
    "meter_series": schemas.SERIES,
    "supply_contracts": schemas.METADATA,
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that writes input tables and returns sorted query results, rounding doubles to nine places."""

    def run_query(query, **tables):
        for table_name, table_rows in tables.items():
            write_rows(
                tmp_path / f"{table_name}.parquet", DATASETS[table_name], table_rows
            )
        result = rows(query(spark, str(tmp_path)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_query


def make_series_rows(meter_id, *readings, imp=0):
    """Build series rows from (hour offset, kWh) pairs, with offsets relative to Monday 2021-06-07."""
    return [(meter_id, hour(offset), 1, kwh, imp) for offset, kwh in readings]


def test_source_disagreement_uses_max_pairwise_difference_once_per_interval(run):
    later_time = "2021/01/15 11:00"
    files = {
        "F5D_a.0": [make_exchange_line("F5D", used=wh) for wh in (100, 100, 900)]
        + [make_exchange_line("F5D", time=later_time)],
        "P1_a.0": [
            make_exchange_line("P1", used=0.4),
            make_exchange_line("P1", time=later_time, used=0.25),
        ],
        "P5D_a.0": [make_exchange_line("P5D", used="")],
    }
    assert run(
        deliveries.source_disagreement, exchange_lines=make_exchange_rows(files)
    ) == [("F5D", "P1", 2, 1, 0.25, 0.5)]


def test_delivery_lag_uses_first_delivery_of_each_reading(run):
    first_delivery = [
        make_exchange_line("P5D", time=f"2021/06/{day:02} 12:00", flag=1)
        for day in (1, 5, 6, 8)
    ]
    lines = make_exchange_rows(
        {"P5D_on_the_7th.0": first_delivery, "P5D_again.0": first_delivery[:1]}
    )
    assert run(deliveries.delivery_lag, exchange_lines=lines) == [
        ("P5D", JUNE, 4, 2.0, 1, 6, 6)
    ]


def test_both_summer_flags_are_valid_in_ambiguous_dst_hour(run):
    times_and_flags = [
        ("2021/10/31 02:00", 1),
        ("2021/10/31 02:00", 0),
        ("2021/10/31 03:00", 1),
        ("2021/10/31 01:00", 2),
    ]
    lines = make_exchange_rows(
        {
            "P5D_a.0": [
                make_exchange_line("P5D", time=time, flag=flag)
                for time, flag in times_and_flags
            ]
        }
    )
    assert run(deliveries.summer_flag_mismatches, exchange_lines=lines) == [
        ("P5D_a.0", 3, "M1", datetime(2021, 10, 31, 2), 1, 0),
        ("P5D_a.0", 4, "M1", datetime(2021, 10, 31, 1), 2, 1),
    ]


def test_import_and_export_conflicts_are_resolved_independently(run):
    files = {
        "P5D_a.0": [
            make_exchange_line("P5D", used=100, fed_back=10),
            make_exchange_line("P5D", used=300, fed_back=30),
        ],
        "P1_a.0": [
            make_exchange_line("P1", time="2021/01/16 10:00", used=kwh, fed_back=5)
            for kwh in (1, 2)
        ],
    }
    totals = run(
        metering.monthly_import_export, exchange_lines=make_exchange_rows(files)
    )
    assert totals == [("M1", date(2021, 1, 1), 2, 0.2, 5.02)]


def test_resolution_audit_includes_errors_and_malformed_lines_only_in_row_count(run):
    entries = [
        "1;P5D;;;",
        "3;P5D;1;;;F5D;2;;1;F5D;3;;1",
        "2;F5D;1;;;F5D;2;;",
        "2;P1;1;;;P1;2;;",
        "9;P5D;1;;",
    ]
    lines = [
        ("m", line_number, f"2021/01/15 10:00;0;{entry}")
        for line_number, entry in enumerate(entries)
    ] + [("torn", 1, "x")]
    assert run(metering.resolution_audit, candidate_lines=lines) == [
        ("m", "m.csv", 3, 5, 1, 1, *[0] * 10, 1),
        ("torn", "torn.csv", 0, 1, *[0] * 13),
    ]


def test_duplicate_timestamps_are_classified_into_three_categories(run):
    values_by_hour = [(1.0, 2.0, None), (1.0, NAN), (None, NAN), (3.0, 3.0), (4.0,)]
    readings = [
        ("m", hour(offset), 1, kwh)
        for offset, values in enumerate(values_by_hour)
        for kwh in values
    ]
    assert run(metering.repeated_timestamps, meter_readings=readings) == [
        ("m", hour(0), 3, 2, 1.0, 2.0, "conflict"),
        ("m", hour(1), 2, 1, 1.0, 1.0, "blank_and_value"),
        ("m", hour(2), 2, 0, None, None, "equal"),
        ("m", hour(3), 2, 1, 3.0, 3.0, "equal"),
    ]


def test_all_period_contracts_are_deduplicated_by_standardized_values(run):
    contract_with_p2 = (*make_contract("m")[:6], "4.6", *make_contract("m")[7:])
    raw_contracts = [
        make_contract("m"),
        make_contract("m", start="15/3/2019", postal="1001", power="3.450"),
        contract_with_p2,
    ]
    common_fields = ("m", date(2019, 3, 15), date(2023, 6, 1), "9820", "01001", 3.45)
    assert run(
        contracts.standardize_contracts_all_periods, supply_contracts=raw_contracts
    ) == [
        (*common_fields, p2_kw, None, None, None, None, "2.0TD")
        for p2_kw in (None, 4.6)
    ]


def test_profile_changes_compare_against_previous_contract(run):
    raw_contracts = [
        make_contract("m"),
        make_contract("m", start="2020-01-01"),
        make_contract("m", start="2021-06-01", cnae="NA", power="4.6"),
    ]
    changes = run(
        contracts.contract_profile_changes,
        supply_contracts=[*raw_contracts, make_contract("m", start="NA", tariff="3.0")],
    )
    assert changes == [("m", 3, JUNE, "cnae,p1_kw", 3.45, 4.6, "2.0TD", "2.0TD")]


def test_coverage_survival_counts_contracts_or_households(run):
    raw_contracts = [
        make_contract("a", end="2021-06-11"),
        make_contract("a", start="2021-06-08", end="2021-06-06"),
    ]
    raw_contracts += [
        make_contract(None, start="NA", end="2021-06-11"),
        make_contract("b", end="2021-06-01"),
        make_contract("open", end="NA"),
    ]
    assert run(contracts.coverage_survival, supply_contracts=raw_contracts) == [
        (-2, 1, 4),
        (0, 1, 3),
        (10, 2, 2),
    ]
    assert run(contracts.household_coverage_survival) == [(0, 1, 2), (10, 1, 1)]


def test_household_contracts_are_returned_once_per_duplicate_group(run):
    raw_contracts = [
        make_contract(meter_id, power=kw, tariff=tariff)
        for meter_id in ("m", None)
        for kw in "12"
        for tariff in ("A", "NA")
    ]
    raw_contracts += [make_contract("m", tariff="B"), make_contract("single")]
    assert run(contracts.duplicate_contract_groups, supply_contracts=raw_contracts) == [
        (meter_id, "9820", tariff, 2)
        for meter_id in (None, "m")
        for tariff in (None, "A")
    ]
    actual = [(row[0], *row[5:7]) for row in run(contracts.duplicate_contract_rows)]
    profiles = [(1.0, None), (1.0, "A"), (2.0, None), (2.0, "A"), (3.45, "B")]
    assert actual == [("m", *profile) for profile in profiles for _ in range(2)]


def test_cohort_funnel_drops_expected_rows_at_each_stage(run):
    raw_contracts = [
        make_contract("fine"),
        make_contract("fine"),
        make_contract("fine", end="2024-01-01"),
        make_contract("open", end="NA"),
    ]
    raw_contracts += [
        make_contract("shop", cnae="4711"),
        make_contract("short", end="2022-05-31"),
        make_contract(""),
        make_contract("vacant"),
    ]
    series = make_series_rows("fine", (0, 1.0)) + make_series_rows(
        "vacant", (0, 0.0), (24, None)
    )
    assert run(
        households.cohort_funnel, supply_contracts=raw_contracts, meter_series=series
    ) == [
        (1, "raw", 8, 5),
        (2, "cleaned", 7, 5),
        (3, "active", 6, 4),
        (4, "residential", 5, 3),
        (5, "covered", 4, 2),
        (6, "cohort", 3, 2),
        (7, "with_readings", 2, 2),
        (8, "screened", 1, 1),
    ]


def test_screening_removes_more_households_with_higher_threshold_and_fewer_consecutive_days(
    run,
):
    series = make_series_rows(
        "a", (0, 0.005), (24, 0.005), (48, 0.01)
    ) + make_series_rows("b", (0, 0.0), (48, 0.0))
    actual = run(
        households.screening_sensitivity,
        supply_contracts=[make_contract("a"), make_contract("b")],
        meter_series=series,
    )
    removed_by_threshold = {
        0.001: (1, 0, 0, 0),
        0.01: (2, 1, 0, 0),
        0.1: (2, 1, 1, 0),
        1.0: (2, 1, 1, 0),
    }
    assert actual == [
        (threshold, days, 2, count)
        for threshold, counts in removed_by_threshold.items()
        for days, count in zip((1, 2, 3, 7), counts)
    ]


def test_completeness_counts_overlapping_contracts_and_duplicate_hours_once(run):
    raw_contracts = [
        make_contract("m", "2021-06-08", "2022-06-08"),
        make_contract("m", "2021-07-01", "2022-10-21", power="1"),
    ]
    series = make_series_rows(
        "m",
        (23, 1.0),
        (24, 1.0),
        (24, 1.0),
        (25, 1.0),
        (26, 1.0),
        (28, None),
        (24 * 501, 1.0),
    )
    series += make_series_rows("m", (26, 1.0), (27, 1.0), imp=1)
    actual = run(
        households.cohort_data_completeness,
        supply_contracts=[*raw_contracts, make_contract("silent")],
        meter_series=series,
    )
    assert actual == [("m", 500, 3, 1, 0.00025), ("silent", 730, 0, 0, 0.0)]


def test_near_zero_readings_are_strictly_below_one_watt_hour(run):
    series = make_series_rows(
        "m", (-999, 0.0), (0, 0.001), (1, 0.0009), (1, 0.0009), (2, -1.0), (3, None)
    )
    tables = {
        "supply_contracts": [make_contract("m")],
        "meter_series": series + make_series_rows("other", (0, 0.0)),
    }
    assert run(households.near_zero_reading_counts, **tables) == [("m", 5, 3)]


def test_top_column_values_breaks_ties_in_ascending_order_with_nulls_first(run):
    series = make_series_rows(
        "m", *[(0, kwh) for kwh in (11.0, 11.0, 10.0, 9.0, 2.0, -1.0, NAN)]
    )
    raw_contracts = [make_contract("m"), make_contract("m", power="1")]
    assert run(
        households.top_column_values,
        supply_contracts=raw_contracts,
        meter_series=series,
    ) == [
        ("dt", 1, "2021-06-07 00:00:00", 7),
        ("id", 1, "m", 7),
        ("imp", 1, "0", 7),
        ("kwh", 1, "11.000000", 2),
        ("kwh", 2, None, 1),
        ("kwh", 3, "-1.000000", 1),
        ("kwh", 4, "2.000000", 1),
        ("kwh", 5, "9.000000", 1),
    ]
