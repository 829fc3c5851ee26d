"""Decoding, conflict resolution and imputation tests with hand-calculated results. Invalid lines are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.operators import candidates, decode, gaps, settle
from tests.builders import make_exchange_line, make_exchange_rows, make_df, hour
from tests.compare import rows

# Maps entries (type:in:dcm, in arrival order) to the expected kWh and resolution rule.
CONFLICT_CASES = {
    "B5D:250:1": (0.25, "unique"),
    "F1:2:1": (2.0, "unique"),
    "F5D::": (None, "unique"),
    "F5D:250:1 P5D:300:": (0.3, "p5d_wins"),
    "F5D:250:1 P5D::": (None, "p5d_wins"),
    "P5D:250: P5D:750:": (0.5, "p5d_mean"),
    "P5D:100: P5D:200:": (0.15, "p5d_mean"),
    "P5D:250: P5D::": (None, "p5d_mean"),
    "P1D:9:1 F5D:250:6": (0.25, "f5d_wins"),
    "P1D:9:1 F5D:250:": (0.25, "f5d_wins"),
    "F5D:250:3 F5D:750:1": (0.75, "f5d_min"),
    "F5D:250:10 F5D:750:9": (0.75, "f5d_min"),
    "F5D:750:1 F5D:250:1": (0.75, "f5d_min"),
    "F5D:750: F5D:250:4": (0.25, "f5d_min"),
    "F5D:250:1 F5D:250:2 F5D:750:1": (0.25, "f5d_mean"),
    "A5D:250:1 P1D:2:1": (2.0, "p1d_wins"),
    "P1D:2:2 P1D:3:1": (3.0, "p1d_min"),
    "P1D:2:1 P1D:2:2": (2.0, "p1d_mean"),
    "RF5D:750:1 A5D:250:1": (0.25, "a5d_wins"),
    "A5D:250:1 A5D:750:2": (0.5, "a5d_mean"),
    "A5D:250:1 A5D:250:2 A5D:1000:1": (0.5, "a5d_mean"),
    "B5D:2000:1 F1:2:1": (2.0, "equal_in"),
    "B5D:250:1 RF5D:750:1": (None, "skipped"),
    "B5D::1 RF5D::1": (None, "skipped"),
    "F5D:250: F5D:750: A5D:500:1": (None, "error"),
    "F5D::1 F5D:750:2": (None, "error"),
}


def checked(spark, files):
    return decode.check_lines(
        make_df(spark, schemas.EXCHANGE_LINES, make_exchange_rows(files))
    )


def make_conflicting_entries(spark, num_deliveries=1):
    files = {}
    for case in CONFLICT_CASES:
        for file_type, energy_in, dcm in (entry.split(":") for entry in case.split()):
            for delivery in range(num_deliveries):
                line = make_exchange_line(
                    file_type, meter=case, used=energy_in, dcm=dcm
                )
                files.setdefault(f"{file_type}_a.{delivery}", []).append(line)
    return settle.distinct_entries(decode.valid_readings(checked(spark, files)))


def build_series_and_audit(spark, readings, lenient=False):
    """Return one meter's imputed series as {hour offset: (kwh, imp)} and its audit row as (rep, samples, imp)."""
    df = make_df(
        spark,
        schemas.READINGS,
        [("M", hour(offset), 0, kwh) for offset, kwh in readings],
    )
    series = rows(gaps.impute_series(df, lenient), "dt", "kwh", "imp")
    audit_df = gaps.audit_imputation(
        gaps.outline_grids(gaps.collapse_timestamps(df, lenient))
    )
    series_by_hour = {
        (dt - hour(0)).total_seconds() / 3600: (kwh, imp) for dt, kwh, imp in series
    }
    assert len(series_by_hour) == len(series)
    return series_by_hour, rows(audit_df, "rep", "samples", "imp")[0]


def test_decodes_each_layout_to_standard_time_and_kwh(spark):
    files = {
        "F1_a.0": ["M2;x;2021/01/15 10:00:00;0;2;5;;;;;;;1;"],
        "F5D_a.0": ["M1;2021/06/01 01:00;1;250;7;;;;;2;"],
        "P1D_a.12": ["M2;x;2021/01/15 11:00:30;0;1.5;x;4;;;;;;;;;;;;;;3;"],
        "P5D_a.1": ["M1;2021/03/28 03:00;1;300;0;;;;;9;"],
        "RF5D_a.0": ["M1;2021/06/01 01:00;2;;7  "],
    }
    assert rows(
        decode.valid_readings(checked(spark, files)),
        "file_type",
        "dt",
        "kwh",
        "energy_out",
        "dcm",
    ) == [
        ("F1", datetime(2021, 1, 15, 10), 2.0, 5.0, 1.0),
        ("F5D", datetime(2021, 6, 1, 0), 0.25, 7.0, 2.0),
        ("P1D", datetime(2021, 1, 15, 11), 1.5, 4.0, 3.0),
        ("P5D", datetime(2021, 3, 28, 2), 0.3, 0.0, None),
        ("RF5D", datetime(2021, 6, 1, 1), None, 7.0, None),
    ]


def test_invalid_line_gets_first_matching_rejection_reason(spark):
    reasons = {
        "": "blank_id",
        ";2021/06/01 01:00;x;1;1": "blank_id",
        "M1;2021/06/01 01:00;x;300": "short_line",
        "M1;2021/06/01 24:00;;ERR;0": "bad_flag",
        "M1;2021/06/01 24:00;1;ERR;0": "bad_time",
        "M1;2021/06/01 01:00:00;1;1;0": "bad_time",
        "M1;2021/06/01 01:00;1;1;0,5": "bad_number",
    }
    rejected_df = decode.rejected_lines(
        checked(spark, {"P5D_a.0": list(reasons), "P5D_a.tmp": list(reasons)})
    )
    assert rows(rejected_df, "line_text", "reason") == sorted(reasons.items())


def test_conflicts_resolve_by_priority_regardless_of_redelivery(spark):
    expected = sorted(
        (case, len(case.split()), *outcome) for case, outcome in CONFLICT_CASES.items()
    )
    for num_deliveries in (1, 3):
        assert (
            rows(
                settle.settle(make_conflicting_entries(spark, num_deliveries)),
                "id",
                "n",
                "kwh",
                "rule",
            )
            == expected
        )
    assert {rule for _, rule in CONFLICT_CASES.values()} == {
        *settle.AUDITED_RULES,
        "error",
    }


def test_resolution_without_rule_names_returns_same_values(spark):
    expected = sorted(
        (case, kwh)
        for case, (kwh, rule) in CONFLICT_CASES.items()
        if rule not in ("skipped", "error")
    )
    assert (
        rows(settle.settle_values(make_conflicting_entries(spark)), "id", "kwh")
        == expected
    )


def test_ties_resolve_to_lowest_file_name_regardless_of_arrival_order(spark):
    files = {
        "F5D_b.0": [make_exchange_line("F5D", used=100)],
        "F5D_a.0": [make_exchange_line("F5D", used=900)],
    }
    readings_df = decode.valid_readings(checked(spark, files))
    assert rows(settle.settle(settle.distinct_entries(readings_df)), "kwh") == [(0.9,)]
    assert rows(
        settle.find_restatements(readings_df),
        "first_kwh",
        "first_rule",
        "final_kwh",
        "final_rule",
    ) == [(0.1, "unique", 0.9, "f5d_min")]


def test_candidate_line_round_trip_preserves_resolution(spark):
    lines_df = candidates.format_candidate_lines(
        candidates.number_candidates(make_conflicting_entries(spark))
    )
    resolved_df = candidates.resolve_candidate_lines(
        lines_df.withColumn("line_no", F.lit(1))
    )
    assert rows(resolved_df, "id", "kwh", "rule") == sorted(
        (case, *outcome) for case, outcome in CONFLICT_CASES.items()
    )


def test_candidate_lines_are_padded_but_never_truncated(spark):
    files = {
        "F5D_a.0": [
            make_exchange_line(
                "F5D", "few", used="123456789.0", fed_back="0.00001", dcm=2
            )
        ],
        "P5D_a.0": [
            make_exchange_line("P5D", "few"),
            *[make_exchange_line("P5D", "many", used=wh) for wh in range(20)],
        ],
    }
    entries_df = settle.distinct_entries(decode.valid_readings(checked(spark, files)))
    lines_by_meter = dict(
        rows(
            candidates.format_candidate_lines(candidates.number_candidates(entries_df)),
            "id",
            "line_text",
        )
    )
    assert (
        lines_by_meter["few"]
        == "2021/01/15 10:00;0;2;F5D;123456789;0.00001;2;P5D;250;0;" + ";" * 39
    )
    assert len(lines_by_meter["many"].split(";")) == 3 + 4 * 20


def test_imputes_gaps_from_nearest_observed_weeks_with_meter_mean_fallback(spark):
    observed = {0: 1.0, 1: 0.1234, 504: 2.0, 506: 4.0}
    series, audit = build_series_and_audit(spark, observed.items())
    assert series == (
        dict.fromkeys(range(507), (1.781, 1))
        | dict.fromkeys([168, 336], (1.5, 1))
        | dict.fromkeys([169, 337, 505], (0.1234, 1))
        | dict.fromkeys([2, 170, 338], (4.0, 1))
        | {offset: (kwh, 0) for offset, kwh in observed.items()}
    )
    assert audit == (0, 507, 503)


def test_deduplicates_identical_readings_and_imputes_conflicting_ones(spark):
    series, audit = build_series_and_audit(
        spark, [(0, 1.0), (0, 1.0), (1, 2.0), (1, 5.0), (1, None), (2, 3.0)]
    )
    assert series == {0: (1.0, 0), 1: (2.0, 1), 2: (3.0, 0)}
    assert audit == (5, 3, 1)


def test_grid_starts_at_first_reading_and_off_grid_readings_only_extend_it(spark):
    series, audit = build_series_and_audit(
        spark, [(0, 7.0), (0, 8.0), (0.25, 1.0), (1, 5.0), (2.5, 9.0)]
    )
    assert series == {0.25: (1.0, 0), 1.25: (1.0, 1), 2.25: (1.0, 1)}
    assert audit == (2, 3, 2)


def test_meter_with_only_null_values_keeps_null_series(spark):
    assert build_series_and_audit(spark, [(0, None), (1, None)]) == (
        {0: (None, 1), 1: (None, 1)},
        (0, 2, 2),
    )


def test_null_and_value_at_same_timestamp_fail_meter_unless_lenient(spark):
    readings = [(0, 1.0), (0, None), (1, 2.0)]
    assert build_series_and_audit(spark, readings) == ({}, (-1, 0, 0))
    assert build_series_and_audit(spark, readings, lenient=True) == (
        {0: (1.0, 0), 1: (2.0, 0)},
        (2, 2, 0),
    )
