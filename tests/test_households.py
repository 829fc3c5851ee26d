"""Tests for contracts, cohort selection and screening, with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from meterloom import Study, schemas
from meterloom.operators import cohort, contracts, inspection, screening
from tests.builders import make_contract, make_df, hour
from tests.compare import rows

METADATA = [
    make_contract("a", "15/03/2019", "2022-06-01"),
    make_contract("a", "2019-03-15", "01/06/2022"),
    make_contract("day-short", end="2022-05-31"),
    make_contract("open-ended", end="NA"),
    make_contract("d", start="NA", cnae="9810", power="NA"),
    make_contract("not-a-home", cnae="9900"),
    make_contract("f", cnae="97"),
    make_contract("g", "2021-07-01", "2022-08-05"),
    make_contract("g", "2021-06-01", "2023-06-01", power="4.6"),
    make_contract("g", "2021-06-01", "2022-06-02", power="4.6"),
]


def make_standardized_contracts(spark, metadata):
    return contracts.standardize_metadata(make_df(spark, schemas.METADATA, metadata))


def make_series_df(spark, readings):
    return make_df(
        spark, schemas.SERIES, [(meter, dt, 1, kwh, 0) for meter, dt, kwh in readings]
    )


@pytest.fixture(scope="module")
def households(spark):
    return cohort.select_cohort(make_standardized_contracts(spark, METADATA))


def test_cohort_keeps_longest_contract_per_profile(households):
    assert rows(households, "id", "start_date", "p1_kw", cohort.COVERAGE) == [
        ("a", date(2021, 6, 1), 3.45, 365),
        ("d", None, None, 730),
        ("f", date(2021, 6, 1), 3.45, 730),
        ("g", date(2021, 6, 1), 4.6, 730),
        ("g", date(2021, 7, 1), 3.45, 400),
    ]


def test_study_criteria_are_configurable(spark):
    study = Study(start="2021-01-01", min_days=800, household_codes=("9899", "9999"))
    cohort_df = cohort.select_cohort(
        make_standardized_contracts(spark, METADATA), study
    )
    assert rows(cohort_df, "id", "start_date") == [("not-a-home", date(2021, 1, 1))]


@pytest.mark.parametrize(
    ("choice", "powers"),
    [("all", [3.45, 4.6]), ("shortest", [3.45]), ("longest", [4.6])],
)
def test_features_include_selected_contracts(spark, households, choice, powers):
    features_df = screening.household_features(
        make_series_df(spark, [("g", hour(0), 1.0)]), households, contracts=choice
    )
    assert rows(features_df, "p1_kw") == [(power,) for power in powers]


def test_screening_excludes_only_meters_with_consecutive_zero_days_in_study_period(
    spark,
):
    days_by_meter = {
        "two-running": {0: [0.0], 1: [0.009], 2: [5.0]},
        "blank-day": {0: [None], 1: [0.0], 2: [5.0]},
        "negative": {0: [1.0, -2.0], 1: [0.0]},
        "kept-apart": {0: [0.0], 1: [5.0], 2: [0.0]},
        "kept-no-rows-between": {0: [0.0], 2: [0.0]},
        "kept-at-the-limit": {0: [0.001, 0.009], 1: [0.001, 0.009]},
        "kept-before-the-study": {-1: [0.0], 0: [0.0]},
    }
    readings = [
        (meter, hour(24 * day + offset, datetime(2021, 6, 1)), kwh)
        for meter, days in days_by_meter.items()
        for day, values in days.items()
        for offset, kwh in enumerate(values)
    ]
    cohort_df = cohort.select_cohort(
        make_standardized_contracts(
            spark, [make_contract(meter) for meter in days_by_meter]
        )
    )
    clean_df = screening.clean_readings(make_series_df(spark, readings), cohort_df)
    assert rows(clean_df) == sorted(
        row for row in readings if row[0].startswith("kept") and row[1].month == 6
    )


def test_older_contract_applies_again_after_newer_contract_ends(spark):
    metadata = [
        make_contract("m", "2021-06-08", "NA", tariff="long"),
        make_contract("m", "2021-06-09", "2021-06-09", tariff="brief"),
        make_contract("m", "2021-06-11", "2021-06-10", tariff="reversed"),
    ]
    readings_df = make_series_df(
        spark, [("m", hour(24 * day + 23), 1.0) for day in range(5)]
    )
    joined_df = contracts.attach_contract_in_force(
        readings_df, make_standardized_contracts(spark, metadata)
    )
    assert [row[1:] for row in rows(joined_df, "dt", "n_in_force", "tarriff")] == [
        (0, None),
        (1, "long"),
        (2, "brief"),
        (1, "long"),
        (1, "long"),
    ]


def test_coverage_spans_merge_adjacent_and_nested_contracts(spark):
    periods = [
        ("2020-1-1", "2020-1-31"),
        ("2020-1-5", "2020-1-6"),
        ("2020-2-1", "2020-2-9"),
        ("2020-2-11", "NA"),
    ]
    spans_df = contracts.merge_coverage_spans(
        make_standardized_contracts(
            spark, [make_contract("m", *period) for period in periods]
        )
    )
    assert rows(spans_df) == [
        ("m", 1, date(2020, 1, 1), date(2020, 2, 9), 40, 3),
        ("m", 2, date(2020, 2, 11), None, None, 1),
    ]


def test_sample_returns_all_rows_of_one_cohort_meter_and_is_deterministic_per_seed(
    spark, households
):
    readings = [
        (meter, hour(offset), None)
        for meter in ("a", "g", "stranger")
        for offset in (-999, 0, 0)
    ]
    sampled_meters = set()
    for seed in range(5):
        sample = rows(
            inspection.sample_meter(make_series_df(spark, readings), households, seed),
            "id",
            "dt",
            "kwh",
        )
        assert sample == [row for row in readings if row[0] == sample[0][0]]
        sampled_meters.add(sample[0][0])
    assert sampled_meters == {"a", "g"}
    reordered_df = inspection.sample_meter(
        make_series_df(spark, readings[::-1]), households, seed
    )
    assert rows(reordered_df, "id", "dt", "kwh") == sample


def test_meter_lookup_assigns_unique_row_numbers_to_duplicates(spark):
    series_df = make_series_df(
        spark,
        [("g", hour(1), None), ("a", hour(0), 1.0), *[("g", hour(1), 2.0)] * 25_000],
    )
    readings_df, contracts_df = inspection.look_up_meter(
        series_df, make_standardized_contracts(spark, METADATA), "g"
    )
    assert rows(readings_df, "row_no", "kwh", "n_contracts") == [
        *[(row_no, 2.0, 3) for row_no in range(1, 25_001)],
        (25_001, None, 3),
    ]
    assert contracts_df.count() == 3
    assert all(
        df.isEmpty()
        for df in inspection.look_up_meter(
            series_df, make_standardized_contracts(spark, METADATA), "unknown"
        )
    )
