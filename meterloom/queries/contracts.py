"""Queries for supply contracts and household cohort selection."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.operators import cohort, cohort_review, contracts, inspection
from meterloom.plans import households
from meterloom.queries.tables import Tables


def standardize_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize the raw metadata into typed, deduplicated contracts."""
    return Tables(spark, tables_dir).contracts()


def standardize_contracts_all_periods(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Standardize the metadata, keeping contracted power for all six tariff periods and zero-padding postal codes."""
    return contracts.standardize_metadata(
        Tables(spark, tables_dir).metadata(), all_periods=True, pad_postal_codes=True
    )


def preview_active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five contracts that end within the study period."""
    return inspection.preview(
        Tables(spark, tables_dir).contracts().filter(cohort.is_active())
    )


def contract_coverage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each meter's overlapping or adjacent contracts into continuous coverage spans."""
    return contracts.merge_coverage_spans(Tables(spark, tables_dir).contracts())


def contract_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every change of tariff, power, activity or postal code between a meter's successive contracts."""
    return contracts.find_profile_changes(Tables(spark, tables_dir).contracts())


def select_household_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select residential contracts covering at least a year of the study period, one per meter and profile."""
    return households.build_cohort(
        spark, Tables(spark, tables_dir).job({"metadata": "supply_contracts"})
    )


def one_contract_per_meter(
    spark: SparkSession, tables_dir: str, keep: str = "shortest"
) -> DataFrame:
    """Deduplicate the cohort by meter, keeping the contract with the ``shortest`` or ``longest`` coverage."""
    return cohort.deduplicate_by_meter(Tables(spark, tables_dir).cohort(), keep)


def coverage_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the residential contracts that meet each minimum coverage threshold."""
    return cohort_review.survival_curve(
        cohort_review.coverage_histogram(Tables(spark, tables_dir).contracts())
    )


def household_coverage_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct households that meet each minimum coverage threshold."""
    histogram = cohort_review.household_histogram(Tables(spark, tables_dir).contracts())
    return cohort_review.survival_curve(histogram, "n_households")


def duplicate_contract_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find households with multiple cohort rows for the same activity code and tariff."""
    return cohort_review.find_duplicate_groups(Tables(spark, tables_dir).cohort())


def duplicate_contract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all cohort rows for households with duplicate contracts."""
    return cohort_review.find_duplicate_rows(Tables(spark, tables_dir).cohort())
