"""Streaming jobs backfilled from the landing tables. Each returns its output table once the stream terminates."""

from pyspark.sql import DataFrame, SparkSession

from meterloom import schemas
from meterloom.config import JobConfig
from meterloom.queries.tables import Tables
from meterloom.sources.record_store import RecordStore
from meterloom.sources.scratch import materialize, scratch_folder
from meterloom.streaming import exchange, readings
from meterloom.streaming.feed import replay


def stream_split_exchange_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the record store up to date as exchange files arrive."""
    work_dir = scratch_folder(spark, "stream")
    return exchange.maintain_records(
        _replay_lines(spark, tables_dir),
        RecordStore(spark, JobConfig(work_dir)),
        work_dir,
    )


def stream_distinct_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate reported readings, emitting each exactly once no matter how late its duplicates arrive."""
    return exchange.maintain_entries(
        _replay_lines(spark, tables_dir), scratch_folder(spark, "stream")
    )


def stream_resolve_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update settled readings when higher-priority or corrected source data arrives."""
    return exchange.maintain_settled_readings(
        _replay_lines(spark, tables_dir), scratch_folder(spark, "stream")
    )


def stream_impute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain imputed series, re-imputing gaps when late readings provide closer donors."""
    return readings.maintain_series(
        _replay_readings(spark, tables_dir), scratch_folder(spark, "stream")
    )


def stream_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each meter's reporting gaps, shrinking or closing them as late readings arrive."""
    return readings.maintain_reporting_gaps(
        _replay_readings(spark, tables_dir), scratch_folder(spark, "stream")
    )


def stream_daily_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update each meter's daily total and zero-consumption flag as hourly readings arrive."""
    return readings.maintain_daily_totals(
        _replay_series(spark, tables_dir), scratch_folder(spark, "stream")
    )


def stream_zero_run_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track meters with consecutive zero-consumption days, retracting alerts invalidated by late readings."""
    return readings.maintain_zero_run_alerts(
        _replay_series(spark, tables_dir), scratch_folder(spark, "stream")
    )


def stream_cohort_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich incoming readings of cohort households with contract terms and append them to the output table."""
    cohort_df = materialize(Tables(spark, tables_dir).cohort(), "cohort")
    return readings.maintain_cohort_readings(
        _replay_series(spark, tables_dir), cohort_df, scratch_folder(spark, "stream")
    )


def _replay_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(
        spark, Tables(spark, tables_dir).path("exchange_lines"), schemas.EXCHANGE_LINES
    )


def _replay_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(
        spark, Tables(spark, tables_dir).path("meter_readings"), schemas.READINGS
    )


def _replay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(spark, Tables(spark, tables_dir).path("meter_series"), schemas.SERIES)
