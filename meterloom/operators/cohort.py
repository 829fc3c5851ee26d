"""Select a study's household cohort from contracts, and filter readings to that cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.config import DEFAULT_STUDY, Study
from meterloom.functions.clock import start_of_day
from meterloom.operators.contracts import PROFILE, TERMS
from meterloom.operators.relational import MAX_BROADCAST_KEYS, join_lookup
from meterloom.schemas import COHORT, STUDY_READINGS

COVERAGE = "days_from_ref_to_end"


def is_active(study: Study = DEFAULT_STUDY) -> Column:
    """Check whether a contract ends within the study period. Open-ended contracts do not qualify."""
    return F.col("end_date").between(
        study_start(study), F.lit(study.last_contract_end).cast("date")
    )


def is_residential(study: Study = DEFAULT_STUDY) -> Column:
    """Check whether the activity code denotes a household. Codes are compared as strings, so ``97`` also matches."""
    lower_bound, upper_bound = study.household_codes
    return (F.col("cnae") > lower_bound) & (F.col("cnae") < upper_bound)


def study_start(study: Study = DEFAULT_STUDY) -> Column:
    return F.lit(study.start).cast("date")


def coverage_days(study: Study = DEFAULT_STUDY) -> Column:
    """Count the days from the contract start or study start, whichever is later, to the contract end."""
    return F.datediff("end_date", F.greatest("start_date", study_start(study))).cast(
        "bigint"
    )


def clamped_start(study: Study = DEFAULT_STUDY) -> Column:
    """Clamp the contract start date to be no earlier than the study start, preserving nulls."""
    return F.when(
        F.col("start_date") < study_start(study), study_start(study)
    ).otherwise(F.col("start_date"))


def select_cohort(contracts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Select active residential contracts with enough coverage, keeping the longest per meter and profile.

    A meter with multiple profiles has multiple rows. Duplicate contracts do not affect the result.
    """
    days = coverage_days(study)
    sort_key = F.struct(
        (-days).alias("longer"),
        clamped_start(study).alias("start_date"),
        "end_date",
        days.alias(COVERAGE),
    )
    return (
        contracts.filter(
            is_active(study) & is_residential(study) & (days >= study.min_days)
        )
        .groupBy("id", *PROFILE)
        .agg(F.min(sort_key).alias("best"))
        .select("id", *PROFILE, "best.*")
        .select(*COHORT.columns)
    )


def deduplicate_by_meter(cohort: DataFrame, keep: str = "shortest") -> DataFrame:
    """Keep each meter's row with the ``shortest`` or ``longest`` coverage, breaking ties by ascending ``TERMS``."""
    if keep not in ("shortest", "longest"):
        raise ValueError(f"keep must be 'shortest' or 'longest', not {keep!r}")
    rank = F.col(COVERAGE) if keep == "shortest" else -F.col(COVERAGE)
    deduplicated = cohort.groupBy("id").agg(
        F.min(F.struct(rank.alias("rank"), *TERMS, COVERAGE)).alias("best")
    )
    return deduplicated.select("id", "best.*").select(*COHORT.columns)


def household_ids(cohort: DataFrame) -> DataFrame:
    """Return the distinct non-null meter ids in the cohort."""
    return cohort.select("id").filter(F.col("id").isNotNull()).distinct()


def filter_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep rows whose meter is in the cohort. The semi join avoids duplicates for meters with multiple profiles."""
    return join_lookup(df, household_ids(cohort), "left_semi")


def prefilter_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Drop non-cohort rows before an aggregation, if the cohort's id hashes are few enough to broadcast.

    A larger cohort would require a full shuffle, which costs more than the aggregation itself. This filter is only
    an optimisation and must be followed by an exact join.
    """
    id_hashes = cohort.select(F.xxhash64("id").alias("id_hash"))
    if id_hashes.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(
        F.broadcast(id_hashes), F.xxhash64("id") == F.col("id_hash"), "left_semi"
    )


def filter_to_study_period(
    readings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return ``id``, ``dt`` and ``kwh`` for readings within the study period, regardless of contract dates."""
    in_period = F.col("dt").between(
        start_of_day(F.lit(study.start)), start_of_day(F.lit(study.last_reading))
    )
    return readings.filter(in_period).select(*STUDY_READINGS.columns)


def select_cohort_readings(
    series: DataFrame, cohort: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the cohort's readings within the study period."""
    return filter_to_cohort(filter_to_study_period(series, study), cohort)


def attach_terms(readings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Join readings to the cohort's contract terms. A meter with multiple profiles yields each reading per profile."""
    return join_lookup(readings, cohort.select("id", *TERMS))
