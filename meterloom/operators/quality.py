"""Data quality checks and corrections for published series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import hours, hours_between, is_on_the_hour, time_in_hour
from meterloom.functions.energy import mean_ignoring_nulls, sole_value
from meterloom.operators.hours import observed_hours, same_hour_of_week
from meterloom.operators.meters import apply_per_meter
from meterloom.operators.relational import can_broadcast, merge_spans

# Readings within this absolute tolerance are considered equal.
TOLERANCE_KWH = 1e-6


def unmeasured_runs(series: DataFrame) -> DataFrame:
    """Find runs of consecutive hours that have rows but no measured value, and count their all-null hours."""
    dt = F.col("dt")
    has_value = F.col("kwh").isNotNull()
    unmeasured = (
        series.groupBy("id", "dt")
        .agg(
            F.bool_or(has_value & (F.col("imp") == 0)).alias("measured"),
            F.bool_and(~has_value).alias("blank"),
        )
        .filter(~F.col("measured"))
        .withColumn("offset", time_in_hour(dt))
    )
    runs = merge_spans(
        unmeasured,
        ["id", "offset"],
        dt,
        dt,
        hours(1),
        n_hours=F.lit(1),
        n_blank=F.col("blank").cast("int"),
    )
    return runs.select(
        "id",
        F.col("span_start").alias("first_dt"),
        F.col("span_end").alias("last_dt"),
        "n_hours",
        "n_blank",
    )


def backtest_weekly_filling(series: DataFrame) -> DataFrame:
    """Compute each meter's leave-one-out error when imputing observed hours from neighbouring weeks."""
    window = same_hour_of_week().orderBy("dt")
    neighbours = observed_hours(series).select(
        "id",
        "kwh",
        F.lag("kwh").over(window).alias("earlier"),
        F.lead("kwh").over(window).alias("later"),
    )
    error = mean_ignoring_nulls(F.col("earlier"), F.col("later")) - F.col("kwh")
    return neighbours.groupBy("id").agg(
        F.count("*").alias("n_observed"),
        F.count(error).alias("n_tested"),
        F.avg(F.abs(error)).alias("mae_kwh"),
        F.sqrt(F.avg(error * error)).alias("rmse_kwh"),
    )


def reconcile(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Count the hours per meter where settled readings and measured series rows match, differ or are unmatched.

    Both inputs are unioned and aligned in a single aggregation, which avoids a join.
    """
    combined = readings.select("id", "dt", F.col("kwh").alias("settled")).unionByName(
        series.filter(F.col("imp") == 0).select(
            "id", "dt", F.col("kwh").alias("published")
        ),
        allowMissingColumns=True,
    )
    return apply_per_meter(combined, _align_settled_and_published)


def _align_settled_and_published(sides: DataFrame) -> DataFrame:
    settled = F.col("settled")
    published = F.col("published")
    difference = F.abs(settled - published)
    return (
        sides.groupBy("id", "dt")
        .agg(
            sole_value(settled).alias("settled"),
            sole_value(published).alias("published"),
        )
        .filter(settled.isNotNull() | published.isNotNull())
        .groupBy("id")
        .agg(
            F.count_if(difference <= TOLERANCE_KWH).alias("n_equal"),
            F.count_if(difference > TOLERANCE_KWH).alias("n_different"),
            F.count_if(published.isNull()).alias("n_only_readings"),
            F.count_if(settled.isNull()).alias("n_only_series"),
            F.max(difference).alias("max_diff_kwh"),
        )
    )


def best_row_per_hour(series: DataFrame) -> DataFrame:
    """Deduplicate by meter and hour, preferring the lowest ``imp``, then the highest value, nulls last."""
    rank_key = F.struct(
        "imp",
        F.col("kwh").isNull().alias("blank"),
        (-F.col("kwh")).alias("higher"),
        "kwh",
    )
    deduplicated = apply_per_meter(
        series, lambda df: df.groupBy("id", "dt").agg(F.min(rank_key).alias("best"))
    )
    return deduplicated.select("id", "dt", "best.kwh", "best.imp")


def check_corrections(readings: DataFrame) -> DataFrame:
    """Validate corrections, returning one row per meter and timestamp with a value.

    ``problem`` is ``unreadable`` (null timestamp, kept even without a value), ``off_hour``, ``conflict`` or null.
    """
    dt = F.col("dt")
    problem = (
        F.when(dt.isNull(), "unreadable")
        .when(~is_on_the_hour(dt), "off_hour")
        .when(F.min("kwh") != F.max("kwh"), "conflict")
    )
    aggregates = (
        F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"),
        problem.alias("problem"),
    )
    candidates = readings.filter(F.col("kwh").isNotNull() | dt.isNull())
    return apply_per_meter(
        candidates, lambda df: df.groupBy("id", "dt").agg(*aggregates)
    )


def changed_hours(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``target`` from the materialized ``corrections``, each with its ``action``.

    Both inputs have one row per meter and timestamp. Small correction sets are broadcast to avoid shuffling the
    target. Large ones are compared per meter, which keeps each meter's rows colocated so they compress well.
    """
    valid_df = corrections.filter(F.col("problem").isNull()).select(
        "id", "dt", F.col("min_kwh").alias("new_kwh")
    )

    def align_with_target(df: DataFrame) -> DataFrame:
        aligned = df.groupBy("id", "dt").agg(
            *[F.max(name).alias(name) for name in ("new_kwh", "kwh", "imp")]
        )
        return aligned.filter(F.col("new_kwh").isNotNull())

    if can_broadcast(corrections.count()):
        matched = target.join(F.broadcast(valid_df), ["dt", "id"], "left_semi")
        compared = valid_df.join(F.broadcast(matched), ["dt", "id"], "left")
    else:
        existing = target.filter(F.col("id").isNotNull()).select(
            "id", "dt", "kwh", "imp"
        )
        compared = apply_per_meter(
            valid_df.unionByName(existing, allowMissingColumns=True), align_with_target
        )
    is_unchanged = F.col("kwh").eqNullSafe(F.col("new_kwh")) & F.col("imp").eqNullSafe(
        0
    )
    action = F.when(F.col("imp").isNull(), "inserted").otherwise("updated")
    return compared.filter(~is_unchanged).select(
        "id",
        "dt",
        F.col("new_kwh").alias("kwh"),
        F.lit(0).alias("imp"),
        action.alias("action"),
    )


def reported_spans(
    readings: DataFrame, existing_spans: DataFrame | None = None
) -> DataFrame:
    """Return each meter's contiguous spans of non-null, on-the-hour readings, merged with ``existing_spans``."""
    dt = F.col("dt")
    reported = readings.filter(F.col("kwh").isNotNull() & is_on_the_hour(dt))
    ranges = reported.select("id", dt.alias("first_dt"), dt.alias("last_dt"))
    if existing_spans is not None:
        ranges = ranges.unionByName(existing_spans)
    spans = merge_spans(ranges, ["id"], F.col("first_dt"), F.col("last_dt"), hours(1))
    return spans.select(
        "id", F.col("span_start").alias("first_dt"), F.col("span_end").alias("last_dt")
    )


def gaps_between(spans: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between each meter's consecutive ``reported_spans``."""
    next_start = F.lead("first_dt").over(Window.partitionBy("id").orderBy("first_dt"))
    spans_with_next = spans.withColumn("resumes", next_start).filter(
        F.col("resumes").isNotNull()
    )
    return spans_with_next.select(
        "id",
        (F.col("last_dt") + hours(1)).alias("first_missing"),
        (F.col("resumes") - hours(1)).alias("last_missing"),
        (hours_between(F.col("last_dt"), F.col("resumes")) - 1).alias("n_hours"),
    )
