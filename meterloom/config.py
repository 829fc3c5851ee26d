"""Job configuration: dataset locations and cohort selection criteria."""

import json
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import urlparse

# Default dataset paths, relative to the data directory and overridable in the config. Paths ending in
# .parquet are Parquet tables; all others are text or CSV.
DEFAULT_LOCATIONS = {
    "exchange_files": "exchange",
    "record_files": "record_files",
    "record_store": "records",
    "exported_records": "exported_records",
    "candidates": "candidates",
    "readings": "readings",
    "series_files": "series_files",
    "series": "series.parquet",
    "series_store": "series_store",
    "corrected_series": "corrected_series",
    "valid_series": "valid_series.parquet",
    "quarantined_series": "quarantined_series.parquet",
    "extracted_series": "extracted_series.parquet",
    "release": "release",
    "archives": "archives",
    "archive_store": "archive_store",
    "metadata": "metadata.csv",
    "cohort": "cohort.csv",
    "cohort_readings": "cohort_readings.parquet",
    "study_readings": "study_readings.parquet",
    "clean_readings": "clean_readings.csv",
    "features": "features.csv",
    "reports": "reports",
    "runs": "runs",
    "streams": "streams",
}

BYTES_PER_BATCH = 4 << 30
ERROR_POLICIES = ("drop_meter", "drop_row")
CONTRACT_CHOICES = ("all", "shortest", "longest")


@dataclass(frozen=True)
class Study:
    """Selection criteria for the contracts and readings in a household study. Dates are ISO strings.

    Attributes:
        start: first day of the study; coverage is counted from this date.
        last_contract_end: contracts ending after this date are treated as placeholders and excluded.
        last_reading: cutoff date; readings are kept up to 00:00 on this day.
        min_days: minimum days of coverage per contract.
        household_codes: exclusive lower and upper bounds for household activity codes, compared as strings.
        zero_day_kwh: daily total below which a day counts as zero consumption.
        zero_run_days: number of consecutive zero-consumption days that disqualifies a meter.
    """

    start: str = "2021-06-01"
    last_contract_end: str = "3020-03-01"
    last_reading: str = "3023-01-01"
    min_days: int = 365
    household_codes: tuple[str, str] = ("9699", "9900")
    zero_day_kwh: float = 0.01
    zero_run_days: int = 2


DEFAULT_STUDY = Study()


@dataclass(frozen=True)
class JobConfig:
    """Configuration shared by all jobs, so each stage can locate the previous stage's output.

    Attributes:
        data_dir: base directory on shared storage for all datasets without an absolute location.
        locations: overrides for ``DEFAULT_LOCATIONS``, absolute or relative to ``data_dir``.
        on_error: on an invalid line, drop all data for its meter (``drop_meter``) or only that line (``drop_row``).
        contracts: which of a household's contracts to include in the feature table: ``all``, or only the one
            with the ``shortest`` or ``longest`` coverage.
        study: cohort selection criteria.
        bytes_per_batch: input size limit for each streaming micro-batch.
        files_per_batch: if set, limits micro-batches by file count instead of size.
    """

    data_dir: str
    locations: dict[str, str] = field(default_factory=dict)
    on_error: str = "drop_meter"
    contracts: str = "all"
    study: Study = DEFAULT_STUDY
    files_per_batch: int | None = None
    bytes_per_batch: int = BYTES_PER_BATCH

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.locations) - set(DEFAULT_LOCATIONS)):
            raise ValueError(
                f"unknown datasets {unknown}; choose from {sorted(DEFAULT_LOCATIONS)}"
            )
        if self.on_error not in ERROR_POLICIES:
            raise ValueError(
                f"on_error must be one of {ERROR_POLICIES}, not {self.on_error!r}"
            )
        if self.contracts not in CONTRACT_CHOICES:
            raise ValueError(
                f"contracts must be one of {CONTRACT_CHOICES}, not {self.contracts!r}"
            )

    @classmethod
    def from_json(cls, path: str) -> "JobConfig":
        """Load the config from a JSON file whose keys match this class's attributes."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(**{**settings, "study": Study(**settings.get("study", {}))})

    @property
    def lenient(self) -> bool:
        return self.on_error == "drop_row"

    def path(self, dataset: str) -> str:
        """Resolve the full path of a dataset listed in ``DEFAULT_LOCATIONS``."""
        location = self.locations.get(dataset, DEFAULT_LOCATIONS[dataset])
        if location.startswith("/") or urlparse(location).scheme:
            return location
        return f"{self.data_dir.rstrip('/')}/{location}"
