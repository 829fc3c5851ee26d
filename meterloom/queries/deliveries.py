"""Data quality checks for exchange files delivered by distributors."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.operators import deliveries, redelivery, settle, sketches
from meterloom.operators.decode import split_records
from meterloom.operators.meters import decode_and_split_by_skew, decode_per_meter
from meterloom.queries.tables import Tables


def exchange_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each delivered file's load status and its line, meter and rejected line counts."""
    return deliveries.report_files(Tables(spark, tables_dir).checked_lines())


def meter_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether a series can be built for each meter and, if not, the failure reason."""
    return deliveries.diagnose_meters(Tables(spark, tables_dir).checked_lines())


def summer_flag_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find readings whose summer time (DST) flag does not match the calendar, which causes duplicate hours."""
    return deliveries.find_flag_mismatches(Tables(spark, tables_dir).decoded_lines())


def source_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often and by how much each pair of file types differs for the same meter and hour."""
    return deliveries.compare_sources(
        decode_and_split_by_skew(Tables(spark, tables_dir).exchange_lines())
    )


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the lag from reading time to first delivery, to decide when a month is safe to publish."""
    return deliveries.measure_lag(
        decode_and_split_by_skew(Tables(spark, tables_dir).exchange_lines())
    )


def restated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the resolved readings changed by later deliveries, with their initial and final values."""
    return decode_per_meter(
        Tables(spark, tables_dir).exchange_lines(), settle.find_restatements
    )


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that are exact duplicates of an earlier delivery under a different name."""
    return redelivery.find_resent_files(Tables(spark, tables_dir).exchange_lines())


def redelivery_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group files that share duplicate readings, so a faulty file can be withdrawn with its redeliveries."""
    return redelivery.find_file_groups(Tables(spark, tables_dir).decoded_lines())


def approx_reporting_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct reporting meters per day and over a trailing 30-day window, to detect missing deliveries."""
    return sketches.reporting_meters(Tables(spark, tables_dir).decoded_lines())


def approx_heavy_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy-hitter meter IDs, which suggest misconfigured devices, without decoding the exchange lines."""
    return sketches.heavy_hitter_meters(
        split_records(Tables(spark, tables_dir).exchange_lines())
    )
