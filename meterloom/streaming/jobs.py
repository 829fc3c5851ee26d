"""Streaming job entry points. Each processes the files that have arrived since its last run, then stops."""

from pyspark.sql import DataFrame, SparkSession

from meterloom import schemas
from meterloom.config import JobConfig
from meterloom.sources.readers import read_table
from meterloom.sources.record_store import RecordStore
from meterloom.streaming import exchange, readings
from meterloom.streaming.feed import read_file_stream


def follow_records(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Append new exchange lines to the record store shared with the batch jobs."""
    return exchange.maintain_records(
        _stream_lines(spark, config),
        RecordStore(spark, config),
        _folder(config, "records"),
    )


def follow_entries(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Append previously unseen entries from new exchange lines."""
    return exchange.maintain_entries(
        _stream_lines(spark, config), _folder(config, "entries")
    )


def follow_settled_readings(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Upsert the settled readings affected by new exchange lines."""
    return exchange.maintain_settled_readings(
        _stream_lines(spark, config), _folder(config, "settled_readings")
    )


def follow_series(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Rebuild the series of the meters that have new readings."""
    return readings.maintain_series(
        _stream_readings(spark, config), _folder(config, "series"), config.lenient
    )


def follow_reporting_gaps(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Update the reporting gaps of the meters that have new readings."""
    return readings.maintain_reporting_gaps(
        _stream_readings(spark, config), _folder(config, "reporting_gaps")
    )


def follow_daily_totals(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Add newly published hourly readings to the daily totals."""
    return readings.maintain_daily_totals(
        _stream_series(spark, config), _folder(config, "daily_totals"), config.study
    )


def follow_zero_run_alerts(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Update the zero-run alerts of the meters that have newly published hourly readings."""
    return readings.maintain_zero_run_alerts(
        _stream_series(spark, config), _folder(config, "alerts"), config.study
    )


def follow_cohort_readings(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Append the stored cohort's newly published hourly readings, enriched with contract terms."""
    cohort = read_table(spark, config.path("cohort"), schemas.COHORT)
    folder = _folder(config, "cohort_readings")
    return readings.maintain_cohort_readings(
        _stream_series(spark, config), cohort, folder, config.study
    )


def _folder(config: JobConfig, name: str) -> str:
    return f"{config.path('streams')}/{name}"


def _stream_lines(spark: SparkSession, config: JobConfig) -> DataFrame:
    return _read_input_stream(spark, config, "exchange_files", schemas.EXCHANGE_LINES)


def _stream_readings(spark: SparkSession, config: JobConfig) -> DataFrame:
    return _read_input_stream(spark, config, "readings", schemas.READINGS)


def _stream_series(spark: SparkSession, config: JobConfig) -> DataFrame:
    return _read_input_stream(spark, config, "series", schemas.SERIES)


def _read_input_stream(
    spark: SparkSession, config: JobConfig, name: str, dataset: schemas.Dataset
) -> DataFrame:
    return read_file_stream(
        spark,
        config.path(name),
        dataset,
        config.bytes_per_batch,
        config.files_per_batch,
    )
