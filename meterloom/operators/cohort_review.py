"""Reports on cohort selection and household data coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.config import DEFAULT_STUDY, Study
from meterloom.functions.clock import HOURS_PER_DAY, start_of_day
from meterloom.operators.cohort import (
    COVERAGE,
    coverage_days,
    filter_to_study_period,
    is_active,
    is_residential,
    prefilter_to_cohort,
    study_start,
)
from meterloom.operators.contracts import PROFILE, TERMS, clean_metadata
from meterloom.operators.relational import join_lookup, merge_spans
from meterloom.operators.screening import daily_totals, zero_run_alerts

DUPLICATE_KEY = ("id", "cnae", "tarriff")
FUNNEL_STEPS = (
    "raw",
    "cleaned",
    "active",
    "residential",
    "covered",
    "cohort",
    "with_readings",
    "screened",
)
SWEEP_LIMITS_KWH = (0.001, 0.01, 0.1, 1.0)
SWEEP_RUN_DAYS = (1, 2, 3, 7)


def coverage_histogram(contracts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count active residential contracts by coverage length, before applying the minimum coverage filter."""
    eligible = contracts.filter(is_active(study) & is_residential(study))
    return eligible.groupBy(coverage_days(study).alias(COVERAGE)).agg(
        F.count("*").alias("n_contracts")
    )


def household_histogram(
    contracts: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count meters by the coverage length of their longest active residential contract."""
    eligible = contracts.filter(
        is_active(study) & is_residential(study) & F.col("id").isNotNull()
    )
    max_coverage = eligible.groupBy("id").agg(
        F.max(coverage_days(study)).alias(COVERAGE)
    )
    return max_coverage.groupBy(COVERAGE).agg(F.count("*").alias("n_households"))


def survival_curve(histogram: DataFrame, count_col: str = "n_contracts") -> DataFrame:
    """Add the cumulative sum of ``count_col`` in descending order of coverage length.

    The window is unpartitioned, but its input has only one row per coverage length.
    """
    cumulative_count = F.sum(count_col).over(Window.orderBy(F.desc(COVERAGE)))
    return histogram.withColumn("count_at_least_this_many_days", cumulative_count)


def count_screening_exclusions(
    daily: DataFrame,
    thresholds_kwh: Sequence[float] = SWEEP_LIMITS_KWH,
    run_lengths: Sequence[int] = SWEEP_RUN_DAYS,
) -> DataFrame:
    """Count the meters in ``daily_totals`` that screening would exclude for each threshold and run length.

    Each meter's longest run is computed for all thresholds in a single pass. The run ending on a given date
    starts after the most recent date that was either missing or not below the threshold.
    """
    day = F.unix_date("reading_date")
    meter_window = Window.partitionBy("id").orderBy("reading_date")

    def compute_run_length(threshold: float) -> Column:
        reset_day = F.when(F.col("kwh_day") >= threshold, day).when(
            F.col("after_gap"), day - 1
        )
        return day - F.max(reset_day).over(meter_window)

    thresholds_by_col = {
        f"run_{index}": threshold for index, threshold in enumerate(thresholds_kwh)
    }
    longest_runs = (
        daily.withColumn(
            "after_gap", ~F.lag(day).over(meter_window).eqNullSafe(day - 1)
        )
        .withColumns(
            {
                run_col: compute_run_length(threshold)
                for run_col, threshold in thresholds_by_col.items()
            }
        )
        .groupBy("id")
        .agg(*[F.max(run_col).alias(run_col) for run_col in thresholds_by_col])
    )
    rules = [
        F.struct(
            F.lit(float(threshold)).alias("zero_day_kwh"),
            F.lit(length).alias("zero_run_days"),
            F.count("*").alias("n_households"),
            F.count_if(F.col(run_col) >= length).alias("n_removed"),
        )
        for run_col, threshold in thresholds_by_col.items()
        for length in run_lengths
    ]
    return longest_runs.agg(F.array(*rules).alias("rules")).select(F.inline("rules"))


def find_duplicate_groups(
    cohort: DataFrame, key_cols: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Return the duplicated values of ``key_cols`` with their row counts, largest group first."""
    groups = (
        cohort.groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    return groups.orderBy(F.desc("n_rows"), *key_cols)


def find_duplicate_rows(
    cohort: DataFrame, key_cols: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Return all cohort rows of the meters in ``find_duplicate_groups``, for review.

    Each row appears once for every duplicate group its meter has.
    """
    group_counts = (
        find_duplicate_groups(cohort, key_cols)
        .groupBy("id")
        .agg(F.count("*").alias("n_groups"))
    )
    exploded = join_lookup(cohort, group_counts).withColumn(
        "group_no", F.explode(F.sequence(F.lit(1), "n_groups"))
    )
    return exploded.select(*cohort.columns).orderBy("id", "start_date")


def selection_funnel(
    raw_metadata: DataFrame, series: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the contracts and meters remaining after each of the ``FUNNEL_STEPS``.

    Each step is a subset of the previous one, so all steps are counted together while aggregating the
    metadata from contracts to profiles to meters.
    """
    active = is_active(study)
    residential = active & is_residential(study)
    covered = residential & (coverage_days(study) >= study.min_days)
    profiles = (
        clean_metadata(raw_metadata)
        .groupBy("id", *TERMS)
        .agg(F.count("*").alias("copies"))
        .groupBy("id", *PROFILE)
        .agg(
            F.sum("copies").alias("raw"),
            F.count("*").alias("cleaned"),
            F.count_if(active).alias("active"),
            F.count_if(residential).alias("residential"),
            F.count_if(covered).alias("covered"),
            (F.count_if(covered) > 0).cast("bigint").alias("cohort"),
        )
    )
    daily = daily_totals(filter_to_study_period(series, study), study)
    meters = (
        profiles.groupBy("id")
        .agg(*[F.sum(step).alias(step) for step in FUNNEL_STEPS[:-2]])
        .join(
            daily.groupBy("id").agg(F.count("zero_day").alias("n_days")), "id", "left"
        )
        .join(zero_run_alerts(daily, study).select("id", "n_runs"), "id", "left")
        .withColumn("with_readings", F.when(F.col("n_days") > 0, F.col("cohort")))
        .withColumn(
            "screened", F.when(F.col("n_runs").isNull(), F.col("with_readings"))
        )
    )
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.coalesce(F.sum(step), F.lit(0)).alias("n_contracts"),
            F.count_if(F.col("id").isNotNull() & (F.col(step) > 0)).alias("n_meters"),
        )
        for step_no, step in enumerate(FUNNEL_STEPS, start=1)
    ]
    return meters.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def data_completeness(
    cohort: DataFrame, series: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the days covered by each household's cohort rows, and the measured and estimated hours on those days."""
    first_day = F.coalesce("start_date", study_start(study))
    last_day = F.date_sub("end_date", 1)
    spans = merge_spans(
        cohort.filter(F.col("id").isNotNull()),
        ["id"],
        first_day,
        last_day,
        step=F.lit(1),
    )
    daily_counts = (
        prefilter_to_cohort(series, cohort)
        .filter(
            F.col("kwh").isNotNull() & (F.col("dt") >= start_of_day(study_start(study)))
        )
        .groupBy("id", "dt")
        .agg(F.bool_or(F.col("imp") == 0).alias("is_measured"))
        .groupBy(F.col("id").alias("meter"), F.col("dt").cast("date").alias("day"))
        .agg(
            F.count_if("is_measured").alias("measured"),
            F.count_if(~F.col("is_measured")).alias("estimated"),
        )
    )
    # A meter's spans are disjoint and meet the study's minimum length, so the range join checks few spans per day.
    join_condition = (F.col("id") == F.col("meter")) & F.col("day").between(
        F.col("span_start"), F.col("span_end")
    )
    households = (
        spans.join(daily_counts, join_condition, "left")
        .groupBy("id", "span_start", "span_end")
        .agg(F.sum("measured").alias("measured"), F.sum("estimated").alias("estimated"))
        .groupBy("id")
        .agg(
            F.sum(F.datediff("span_end", "span_start") + 1).alias("contract_days"),
            F.coalesce(F.sum("measured"), F.lit(0)).alias("measured_hours"),
            F.coalesce(F.sum("estimated"), F.lit(0)).alias("estimated_hours"),
        )
    )
    measured_share = F.try_divide(
        "measured_hours", F.col("contract_days") * HOURS_PER_DAY
    )
    return households.withColumn("measured_share", measured_share)
