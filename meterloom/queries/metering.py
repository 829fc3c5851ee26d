"""Queries that convert exchange files to hourly series: individual stages, the end-to-end job and audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.operators import gaps, settle
from meterloom.operators.decode import FATAL_REASONS
from meterloom.operators.meters import decode_per_meter
from meterloom.plans import series, stages
from meterloom.queries.tables import Tables
from meterloom.schemas import SETTLED


def split_exchange_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the accepted exchange files into a record store, each line tagged with its meter, file and type."""
    return stages.split_files(
        spark, Tables(spark, tables_dir).job({"exchange_files": "exchange_lines"})
    )


def build_reading_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each meter's stored records and group the distinct candidate readings by hour."""
    return stages.build_candidates(
        spark, Tables(spark, tables_dir).job({"record_files": "meter_records"})
    )


def resolve_candidate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each candidate line to a single consumption value by source priority."""
    return stages.resolve_candidates(
        spark, Tables(spark, tables_dir).job({"candidates": "candidate_lines"})
    )


def resolution_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the number of candidate lines resolved by each rule, per meter."""
    config = Tables(spark, tables_dir).job({"candidates": "candidate_lines"})
    return stages.audit_candidates(spark, config).drop("run_at")


def impute_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a complete hourly series from each meter's resolved readings, imputing gaps from neighbouring weeks."""
    return stages.impute_readings(
        spark, Tables(spark, tables_dir).job({"readings": "meter_readings"})
    )


def imputation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record each meter's duplicate reading count, series length and imputed hour count, or its failure status."""
    config = Tables(spark, tables_dir).job({"readings": "meter_readings"})
    return stages.audit_readings(spark, config).drop("run_at")


def imputation_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each imputed hour with its imputation method and the distance in weeks to its donor readings."""
    imputed = gaps.explain_series(Tables(spark, tables_dir).readings()).filter(
        F.col("imp") == 1
    )
    return imputed.drop("fl", "imp")


def repeated_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each meter's duplicate timestamps and whether their values match."""
    return gaps.list_repeated_timestamps(Tables(spark, tables_dir).readings())


def decode_exchange_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the valid lines of all eight layouts into one typed table, in standard time and kWh."""
    decoded = Tables(spark, tables_dir).decoded_lines()
    return decoded.select(
        "file_name",
        "line_no",
        "id",
        "file_type",
        "dt",
        "fl",
        "energy_in",
        "energy_out",
        "dcm",
        "kwh",
    )


def quarantine_exchange_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine undecodable lines from accepted files, with their source location and rejection reason."""
    return series.quarantine_lines(
        spark, Tables(spark, tables_dir).job({"exchange_files": "exchange_lines"})
    )


def resolve_exchange_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve candidate readings directly from the exchange files and report the rule applied to each."""
    lines = Tables(spark, tables_dir).exchange_lines()
    return decode_per_meter(
        lines, lambda readings: settle.settle(settle.distinct_entries(readings))
    )[SETTLED.columns]


def monthly_import_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the resolved energy imports and exports by meter and month."""
    lines = Tables(spark, tables_dir).exchange_lines()
    return decode_per_meter(
        lines,
        lambda readings: settle.total_import_export(settle.distinct_entries(readings)),
    )


def exchange_to_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all metering stages as one job, dropping any meter that has a line with an invalid flag, time or number."""
    return series.build_series(
        spark, Tables(spark, tables_dir).job({"exchange_files": "exchange_lines"})
    )


def exchange_series_dropping_bad_rows(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Run all metering stages as one job in lenient mode, dropping invalid lines instead of the whole meter."""
    config = Tables(spark, tables_dir).job(
        {"exchange_files": "exchange_lines"}, on_error="drop_row"
    )
    return series.build_series(spark, config)


def rebuild_series_after_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the exchange files to the existing records and rebuild the series of the affected meters."""
    config = Tables(spark, tables_dir).job(
        {"record_files": "meter_records", "exchange_files": "exchange_lines"}
    )
    return series.load_deliveries(spark, config)


def trace_exchange_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each delivered line's lineage: whether its value reached the hourly series, or where it was dropped."""
    return series.trace_deliveries(
        spark, Tables(spark, tables_dir).job({"exchange_files": "exchange_lines"})
    )


def withdraw_exchange_files(
    spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Load all files, then withdraw ``files`` and their redeliveries.

    By default, withdraw the files that contain an invalid flag, time or number.
    """
    tables = Tables(spark, tables_dir)
    config = tables.job({"exchange_files": "exchange_lines"})
    series.load_deliveries(spark, config)
    to_withdraw = (
        tables.checked_lines().filter(F.col("reason").isin(*FATAL_REASONS))
        if files is None
        else files
    )
    return series.withdraw_files(spark, config, to_withdraw)
