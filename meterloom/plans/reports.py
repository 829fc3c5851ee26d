"""Logs and audits. They have one row per file, meter or line, so they are Parquet tables rather than log messages."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.config import JobConfig
from meterloom.operators.gaps import audit_imputation
from meterloom.schemas import IMPUTATION_AUDIT, RESOLUTION_AUDIT
from meterloom.sources.batches import BatchTable
from meterloom.sources.writers import write_parquet

log = logging.getLogger(__name__)


def report_path(config: JobConfig, name: str) -> str:
    return f"{config.path('reports')}/{name}"


def write_report(df: DataFrame, config: JobConfig, name: str) -> DataFrame:
    """Write a report for the latest run, overwriting the previous one."""
    report = write_parquet(df, report_path(config, name))
    log.info("wrote %s", report_path(config, name))
    return report


def resolution_audits(spark: SparkSession, config: JobConfig) -> BatchTable:
    """Return the audit table of how each meter's conflicting readings were resolved, with one batch per run."""
    return BatchTable(spark, report_path(config, "resolution_audit"), RESOLUTION_AUDIT)


def imputation_audits(spark: SparkSession, config: JobConfig) -> BatchTable:
    """Return the audit table of how much of each meter's series was imputed, with one batch per run."""
    return BatchTable(spark, report_path(config, "imputation_audit"), IMPUTATION_AUDIT)


def append_resolution_audit(
    audit: DataFrame, config: JobConfig, run_number: int
) -> DataFrame:
    """Append a run's ``audit_resolution`` rows to the audit table, and return them as stored."""
    rows = audit.withColumn("run_at", _utc_time(run_number))
    return resolution_audits(audit.sparkSession, config).write(rows, run_number)


def append_imputation_audit(
    grids: DataFrame, config: JobConfig, run_number: int
) -> DataFrame:
    """Append the audit of a run's hourly grids to the audit table. ``run_at`` is null for failed meters."""
    rows = audit_imputation(grids).withColumn(
        "run_at", F.when(F.col("rep") >= 0, _utc_time(run_number))
    )
    return imputation_audits(grids.sparkSession, config).write(rows, run_number)


def _utc_time(run_number: int) -> Column:
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL 1 MICROSECOND") * run_number
    )
