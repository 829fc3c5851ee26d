"""Filter out meters with consecutive days of near-zero consumption, and build the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.config import DEFAULT_STUDY, Study
from meterloom.functions.energy import exact_sum
from meterloom.operators.cohort import (
    attach_terms,
    filter_to_study_period,
    filter_to_cohort,
    prefilter_to_cohort,
    deduplicate_by_meter,
)
from meterloom.operators.relational import join_lookup, merge_spans

NEAR_ZERO_KWH = 0.001


def daily_totals(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute exact totals per meter and date with readings. Nulls count as 0, so an all-null day is a zero day."""
    total = exact_sum(F.col("kwh"))
    return readings.groupBy("id", F.col("dt").cast("date").alias("reading_date")).agg(
        F.count("*").alias("n_readings"),
        total.alias("kwh_day"),
        (total < study.zero_day_kwh).alias("zero_day"),
    )


def zero_runs(daily_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Find all runs of consecutive zero days in the output of ``daily_totals``. A missing date ends a run."""
    day = F.col("reading_date")
    spans = merge_spans(daily_df.filter("zero_day"), ["id"], day, day, step=F.lit(1))
    run_len = F.datediff("span_end", "span_start") + 1
    return spans.select(
        "id",
        F.col("span_no").alias("run_id"),
        F.col("span_start").alias("first_date"),
        F.col("span_end").alias("last_date"),
        run_len.alias("run_len"),
        (run_len >= study.zero_run_days).alias("disqualifies"),
    )


def zero_run_alerts(daily_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Summarize disqualifying zero runs, returning one row per affected meter."""
    runs = zero_runs(daily_df, study).filter("disqualifies")
    return runs.groupBy("id").agg(
        F.count("*").cast("int").alias("n_runs"),
        F.max("run_len").alias("longest_run"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def screen_cohort(
    cohort: DataFrame, readings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Filter the cohort to meters with no disqualifying run in the study period.

    Filtering the cohort rather than the readings means the large table is joined only once.
    """
    alerts = zero_run_alerts(
        daily_totals(
            prefilter_to_cohort(filter_to_study_period(readings, study), cohort), study
        ),
        study,
    )
    return join_lookup(cohort, alerts.select("id"), "left_anti")


def clean_readings(
    readings: DataFrame, cohort: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return study-period readings for households that pass screening. Each meter is kept or dropped in full."""
    return filter_to_cohort(
        filter_to_study_period(readings, study), screen_cohort(cohort, readings, study)
    )


def household_features(
    readings: DataFrame,
    cohort: DataFrame,
    study: Study = DEFAULT_STUDY,
    contracts: str = "all",
) -> DataFrame:
    """Join the clean readings to their household's contract terms.

    With ``all`` contracts, a reading is duplicated for each profile of its meter, so sums will overcount.
    With ``shortest`` or ``longest``, each reading appears exactly once.
    """
    selected_cohort = (
        cohort if contracts == "all" else deduplicate_by_meter(cohort, keep=contracts)
    )
    return attach_terms(
        filter_to_study_period(readings, study),
        screen_cohort(selected_cohort, readings, study),
    )


def count_near_zero(
    readings: DataFrame, threshold_kwh: float = NEAR_ZERO_KWH
) -> DataFrame:
    """Count each meter's total readings and those below ``threshold_kwh``.

    The published column name ``n_lt_0_01`` does not reflect the actual threshold.
    """
    return readings.groupBy("id").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("kwh") < threshold_kwh).alias("n_lt_0_01"),
    )
