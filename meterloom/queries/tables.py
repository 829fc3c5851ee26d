"""Access to the landing tables, each stored as ``<name>.parquet`` in a common directory."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.config import JobConfig
from meterloom.operators.cohort import select_cohort
from meterloom.operators.contracts import clean_metadata, standardize_metadata
from meterloom.operators.decode import check_lines, decode_lines
from meterloom.sources import readers
from meterloom.sources.folder import Folder
from meterloom.sources.scratch import scratch_folder

TABLE_NAMES = (
    "exchange_lines",
    "meter_records",
    "candidate_lines",
    "meter_readings",
    "meter_series",
    "series_files",
    "series_archives",
    "supply_contracts",
)


class Tables:
    """Reader for the tables in a directory and the derived views shared by many queries."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = Folder(spark, str(tables_dir)).absolute_path()

    def path(self, table: str) -> str:
        return f"{self.tables_dir}/{table}.parquet"

    def job(
        self,
        inputs: dict[str, str],
        outputs: dict[str, str] | None = None,
        **settings: str,
    ) -> JobConfig:
        """Build a job config that reads each dataset in ``inputs`` from the named table and writes to scratch."""
        input_paths = {dataset: self.path(table) for dataset, table in inputs.items()}
        return JobConfig(
            scratch_folder(self.spark, "job"), input_paths | (outputs or {}), **settings
        )

    def exchange_lines(self) -> DataFrame:
        return readers.read_exchange_lines(self.spark, self.path("exchange_lines"))

    def checked_lines(self) -> DataFrame:
        return check_lines(self.exchange_lines())

    def decoded_lines(self) -> DataFrame:
        return decode_lines(self.exchange_lines())

    def readings(self) -> DataFrame:
        return readers.read_readings(self.spark, self.path("meter_readings"))

    def series(self) -> DataFrame:
        return readers.read_series(self.spark, self.path("meter_series"))

    def metadata(self) -> DataFrame:
        return readers.read_metadata(self.spark, self.path("supply_contracts"))

    def contracts(self) -> DataFrame:
        return standardize_metadata(self.metadata())

    def cohort(self) -> DataFrame:
        return select_cohort(clean_metadata(self.metadata()))
