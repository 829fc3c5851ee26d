"""Queries for cohort readings, zero-consumption screening and the household feature table."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.config import JobConfig
from meterloom.operators import cohort, cohort_review, inspection, screening
from meterloom.plans import households
from meterloom.queries.tables import Tables
from meterloom.schemas import COHORT_READINGS
from meterloom.sources.scratch import materialize


def gather_cohort_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cohort's hourly readings within the study period."""
    return households.gather_cohort(
        spark, _with_stored_cohort(spark, tables_dir, readings_as="series")
    )


def archives_to_cohort_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cohort and its study-period readings from published archives and raw metadata."""
    config = Tables(spark, tables_dir).job(
        {"archives": "series_archives", "metadata": "supply_contracts"}
    )
    return households.prepare_from_archives(spark, config)


def clean_household_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cohort's readings, excluding households with two consecutive zero-consumption days."""
    return households.screen_households(spark, _with_stored_cohort(spark, tables_dir))


def build_household_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table, with one row per screened reading and household contract profile."""
    return households.build_features(spark, _with_stored_cohort(spark, tables_dir))


def household_features_single_contract(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Build the feature table with one contract per household to avoid double-counting readings."""
    config = _with_stored_cohort(
        spark,
        tables_dir,
        outputs={"features": "features.parquet"},
        contracts="shortest",
    )
    return households.build_features(spark, config)


def exchange_to_household_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw exchange files and contract metadata to the feature table."""
    inputs = {"exchange_files": "exchange_lines", "metadata": "supply_contracts"}
    config = Tables(spark, tables_dir).job(
        inputs, outputs={"features": "features.parquet"}
    )
    return households.features_from_exchange(spark, config)


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the contracts and households left after each selection step."""
    tables = Tables(spark, tables_dir)
    return cohort_review.selection_funnel(tables.metadata(), tables.series())


def screening_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the households that zero-consumption screening would exclude at different thresholds."""
    tables = Tables(spark, tables_dir)
    # Materialize the daily totals, or Spark may push the cohort join below the aggregation and sort every hourly row.
    daily_totals = materialize(
        screening.daily_totals(cohort.filter_to_study_period(tables.series())),
        "daily-totals",
    )
    return cohort_review.count_screening_exclusions(
        cohort.filter_to_cohort(daily_totals, tables.cohort())
    )


def cohort_data_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each cohort household's data completeness over its contract coverage."""
    tables = Tables(spark, tables_dir)
    return cohort_review.data_completeness(tables.cohort(), tables.series())


def near_zero_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each household's near-zero readings within the study period."""
    tables = Tables(spark, tables_dir)
    return cohort.filter_to_cohort(
        screening.count_near_zero(cohort.filter_to_study_period(tables.series())),
        tables.cohort(),
    )


def top_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent values in each column of the cohort's readings."""
    tables = Tables(spark, tables_dir)
    return inspection.top_values(
        cohort.filter_to_cohort(tables.series(), tables.cohort()),
        COHORT_READINGS.columns,
    )


def sample_cohort_meter(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Sample one household at random and return its full series for a spot check."""
    tables = Tables(spark, tables_dir)
    return inspection.sample_meter(tables.series(), tables.cohort(), seed)


def _with_stored_cohort(
    spark: SparkSession,
    tables_dir: str,
    readings_as: str = "study_readings",
    **settings
) -> JobConfig:
    """Write the cohort and return a job config that maps the ``readings_as`` input to the series table.

    Downstream jobs filter by cohort and study period, so the series does not need to be pre-filtered.
    """
    config = Tables(spark, tables_dir).job(
        {"metadata": "supply_contracts", readings_as: "meter_series"}, **settings
    )
    households.build_cohort(spark, config)
    return config
