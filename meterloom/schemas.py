"""Explicit schemas for all stored datasets. The library never uses schema inference.

All timestamps are timezone-naive and in standard time (UTC+1 all year).
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A table schema, with optional overrides for CSV column order and header names."""

    ddl: str
    csv_names: dict[str, str] | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def csv_header(self) -> dict[str, str]:
        return self.csv_names or {column: column for column in self.columns}


_TERMS = "start_date date, end_date date, cnae string, postal_code string, p1_kw double, tarriff string"

# Raw landing tables, with one row per line or per file.
EXCHANGE_LINES = Dataset(
    "file_name string, line_no bigint, received_at timestamp_ntz, line_text string"
)
METER_LINES = Dataset("id string, line_no bigint, line_text string")
SERIES_FILES = Dataset("file_name string, csv_text string")
SERIES_ARCHIVES = Dataset("archive_name string, payload binary")
METADATA = Dataset(
    "cups string, fecha_alta string, fecha_baja string, cnae string, codigo_postal string, p1_kw string,"
    " p2_kw string, p3_kw string, p4_kw string, p5_kw string, p6_kw string, tarifa_atr string"
)

# Metering pipeline: exchange files to hourly series.
RECORDS = Dataset(
    "id string, original_file string, line_no bigint, file_type string, record string"
)
ENTRIES = Dataset(
    "id string, dt timestamp_ntz, fl int, file_type string, energy_in double, energy_out double, dcm double"
)
CANDIDATES = Dataset(
    "id string, dt timestamp_ntz, fl int, n int, entry_no int,"
    " file_type string, energy_in double, energy_out double, dcm double"
)
SETTLED = Dataset("id string, dt timestamp_ntz, fl int, n int, kwh double, rule string")
READINGS = Dataset("id string, dt timestamp_ntz, fl int, kwh double")
SERIES = Dataset(
    "id string, dt timestamp_ntz, fl int, kwh double, imp int",
    {"dt": "index", "fl": "fl", "kwh": "kWh", "imp": "imp", "id": "id"},
)

# Feature pipeline: series and contracts to household features.
COHORT = Dataset(f"id string, {_TERMS}, days_from_ref_to_end bigint")
COHORT_READINGS = Dataset(
    "id string, dt timestamp_ntz, kwh double, imp int",
    {"id": "id", "dt": "timestamp", "kwh": "kWh", "imp": "imp"},
)
STUDY_READINGS = Dataset(
    "id string, dt timestamp_ntz, kwh double",
    {"id": "id", "dt": "timestamp", "kwh": "kWh"},
)
FEATURES = Dataset(
    f"{STUDY_READINGS.ddl}, {_TERMS}",
    STUDY_READINGS.csv_header | Dataset(_TERMS).csv_header,
)

# Audit tables, retained for every run. ``run_at`` is UTC.
RESOLUTION_AUDIT = Dataset(
    "id string, fname string, max_entries bigint, n_rows bigint, n_unique bigint, p5d_wins bigint,"
    " p5d_mean bigint, f5d_wins bigint, f5d_min bigint, f5d_mean bigint, p1d_wins bigint, p1d_min bigint,"
    " p1d_mean bigint, a5d_wins bigint, a5d_mean bigint, equal_in bigint, skipped bigint, run_at timestamp_ntz"
)
IMPUTATION_AUDIT = Dataset(
    "id string, fname string, rep bigint, samples bigint, imp bigint, run_at timestamp_ntz"
)
