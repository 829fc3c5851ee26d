"""Build the household cohort and its feature table from contract metadata and hourly series."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterloom.config import JobConfig
from meterloom.operators.cohort import (
    household_ids,
    filter_to_study_period,
    filter_to_cohort,
    select_cohort,
)
from meterloom.operators.contracts import clean_metadata
from meterloom.operators.screening import clean_readings, household_features
from meterloom.plans.published import load_archives
from meterloom.plans.runs import Run, run_concurrently
from meterloom.plans.series import run_series_stages
from meterloom.schemas import COHORT, COHORT_READINGS, FEATURES, STUDY_READINGS
from meterloom.sources.readers import read_metadata, read_series, read_table
from meterloom.sources.writers import write_table

log = logging.getLogger(__name__)


def build_cohort(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Select the cohort from the contract metadata, write it, and log its household count."""
    contracts = clean_metadata(read_metadata(spark, config.path("metadata")))
    cohort = write_table(
        select_cohort(contracts, config.study), config.path("cohort"), COHORT
    )
    log.info("the cohort has %d households", household_ids(cohort).count())
    return cohort


def gather_cohort(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Filter the series table to the stored cohort, and write its readings for all dates and for the study period."""
    series = read_series(spark, config.path("series"))
    return _store_readings(
        series, read_table(spark, config.path("cohort"), COHORT), config
    )


def screen_households(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the study readings, excluding households with consecutive days of zero consumption."""
    screened = clean_readings(*_read_readings_and_cohort(spark, config), config.study)
    return write_table(screened, config.path("clean_readings"), STUDY_READINGS)


def build_features(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the feature table: the screened study readings joined with each household's contract terms."""
    return _store_features(*_read_readings_and_cohort(spark, config), config)


def prepare_from_archives(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Load the archives, select the cohort and write its readings. Returns the readings in the study period."""
    series, cohort = run_concurrently(
        spark, lambda: load_archives(spark, config), lambda: build_cohort(spark, config)
    )
    return _store_readings(series, cohort, config)


def features_from_exchange(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Build the series, the cohort and the feature table from raw exchange files and raw metadata."""
    run = Run(
        spark, config, "features_from_exchange", inputs=["exchange_files", "metadata"]
    )
    series = run_series_stages(run, config)
    run.steps(cohort=lambda: build_cohort(spark, config))
    features = _store_features(
        series, read_table(spark, config.path("cohort"), COHORT), config
    )
    run.finish()
    return features


def _read_readings_and_cohort(
    spark: SparkSession, config: JobConfig
) -> tuple[DataFrame, DataFrame]:
    readings = read_table(spark, config.path("study_readings"), STUDY_READINGS)
    return readings, read_table(spark, config.path("cohort"), COHORT)


def _store_readings(
    series: DataFrame, cohort: DataFrame, config: JobConfig
) -> DataFrame:
    cohort_readings = write_table(
        filter_to_cohort(series, cohort),
        config.path("cohort_readings"),
        COHORT_READINGS,
    )
    return write_table(
        filter_to_study_period(cohort_readings, config.study),
        config.path("study_readings"),
        STUDY_READINGS,
    )


def _store_features(
    readings: DataFrame, cohort: DataFrame, config: JobConfig
) -> DataFrame:
    features = household_features(readings, cohort, config.study, config.contracts)
    return write_table(features, config.path("features"), FEATURES)
