"""Build gap-free hourly series from reconciled readings, imputing missing hours from neighbouring weeks.

A meter's hourly grid runs from its first reading to its last. Grid hours at the same time of week form a
*weekly chain* (the ``strand`` column); a meter has at most 168 chains, each with one hour per week. Missing
hours are imputed from the nearest observations in the same chain. Chains are therefore processed independently,
without collecting a meter's full grid or history in one place or joining either back to the readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import (
    HOURS_PER_WEEK,
    hours,
    hours_between,
    summer_flag,
    time_in_hour,
    time_in_week,
    weeks,
)
from meterloom.functions.energy import exact_sum, round_to_wh
from meterloom.schemas import SERIES


def collapse_timestamps(readings: DataFrame, lenient: bool = False) -> DataFrame:
    """Deduplicate to one row per meter and ``dt``, with ``n_rows``, ``kind`` and ``kwh`` (null if unresolved).

    ``kind`` is ``unreadable`` for a null ``dt``, ``conflict`` for multiple distinct values, ``blank_and_value``
    for one value mixed with nulls, and ``equal`` otherwise. With ``lenient``, rows with a null ``dt`` are dropped
    and nulls that share a timestamp with a value are ignored.
    """
    kind = F.when(F.col("dt").isNull(), "unreadable").when(
        F.min("kwh") != F.max("kwh"), "conflict"
    )
    if lenient:
        readings = readings.filter(F.col("dt").isNotNull())
    else:
        kind = kind.when(F.count("kwh").between(1, F.count("*") - 1), "blank_and_value")
    return readings.groupBy("id", "dt").agg(
        F.count("*").alias("n_rows"),
        kind.otherwise("equal").alias("kind"),
        F.when(kind.isNull(), F.min("kwh")).alias("kwh"),
    )


def outline_grids(timestamps: DataFrame) -> DataFrame:
    """Summarize each meter's hourly grid from ``collapse_timestamps`` output, excluding conflicting timestamps.

    ``status`` is either ``processed`` or the reason no series can be built: ``bad_line``, ``no_readings`` or
    ``blank_and_value``. The grid starts at ``first_dt`` and has ``samples`` hours, of which ``n_observed`` have
    a value; their rounded mean is ``mean_kwh``. ``rep`` counts the readings with a duplicate timestamp.
    """
    valid_dt = F.when(F.col("kind") != "conflict", F.col("dt"))
    # The first reading determines grid alignment. Aggregating by offset within the hour and then selecting
    # the offset with the earliest reading avoids a second pass.
    offset_stats = timestamps.groupBy("id", time_in_hour(F.col("dt"))).agg(
        F.min(valid_dt).alias("first_dt"),
        F.max(valid_dt).alias("last_dt"),
        F.count("kwh").alias("n_observed"),
        exact_sum(F.col("kwh")).alias("total_kwh"),
        F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows")).otherwise(0)).alias("rep"),
        F.bool_or(F.col("kind") == "blank_and_value").alias("ambiguous"),
        F.bool_or(F.col("kind") == "unreadable").alias("unreadable"),
    )
    status = (
        F.when(F.bool_or("unreadable"), "bad_line")
        .when(F.min("first_dt").isNull(), "no_readings")
        .when(F.bool_or("ambiguous"), "blank_and_value")
        .otherwise("processed")
    )
    return offset_stats.groupBy("id").agg(
        status.alias("status"),
        F.min("first_dt").alias("first_dt"),
        (hours_between(F.min("first_dt"), F.max("last_dt")) + 1).alias("samples"),
        F.min_by("n_observed", "first_dt").alias("n_observed"),
        round_to_wh(
            F.min_by(F.try_divide("total_kwh", "n_observed"), "first_dt")
        ).alias("mean_kwh"),
        F.sum("rep").alias("rep"),
    )


def fill_grids(timestamps: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row per hour of every ``processed`` grid, imputing missing values and recording the method.

    A missing hour gets the rounded mean of the previous and next observations in its weekly chain. If only one
    exists it is copied, and if neither does the meter's mean is used. Imputed hours have ``imp`` set to 1, a
    ``method``, and the distance to each observation in ``weeks_before`` and ``weeks_after``.
    """
    observed = timestamps.filter(F.col("kwh").isNotNull()).select("id", "dt", "kwh")
    points = observed.unionByName(_chain_start_points(grids), allowMissingColumns=True)

    # Each point, including a chain's start sentinel, is exploded into one row per week up to the next point.
    # Off-grid readings and readings from failed meters belong to chains with no sentinel and are filtered out.
    # The hash only speeds up the sort. Its high bits depend only on the meter id, keeping a meter's rows clustered.
    chain_hash = F.xxhash64("id").bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64("strand"), 40)
    )
    chain_window = Window.partitionBy("strand_hash", "strand", "id").orderBy("dt")
    intervals = (
        points.withColumn("strand", time_in_week(F.col("dt")))
        .withColumn("strand_hash", chain_hash)
        .withColumns(
            {
                "strand_end": F.first("strand_end").over(
                    chain_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "next_dt": F.lead("dt").over(chain_window),
                "next_kwh": F.lead("kwh").over(chain_window),
            }
        )
        .filter(F.col("strand_end").isNotNull())
    )
    n_weeks = (
        hours_between(F.col("dt"), F.coalesce("next_dt", "strand_end")) / HOURS_PER_WEEK
    )
    week = F.col("week")
    prev_kwh = F.col("kwh")
    next_kwh = F.col("next_kwh")
    grid_hours = (
        intervals.withColumn("n_weeks", n_weeks.cast("int"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.col("n_weeks") - 1)))
        .filter((week > 0) | prev_kwh.isNotNull())
        .withColumn("dt", F.col("dt") + weeks(week))
    )

    is_imputed = week > 0
    imputed_kwh = F.coalesce(
        round_to_wh((prev_kwh + next_kwh) / 2), prev_kwh, next_kwh, "mean_kwh"
    )
    method = (
        F.when(prev_kwh.isNotNull() & next_kwh.isNotNull(), "both")
        .when(prev_kwh.isNotNull(), "earlier")
        .when(next_kwh.isNotNull(), "later")
        .when(F.col("mean_kwh").isNotNull(), "meter_mean")
        .otherwise("none")
    )
    return grid_hours.select(
        "id",
        "dt",
        summer_flag(F.col("dt")).alias("fl"),
        F.when(is_imputed, imputed_kwh).otherwise(prev_kwh).alias("kwh"),
        is_imputed.cast("int").alias("imp"),
        F.when(is_imputed, method).alias("method"),
        F.when(is_imputed & prev_kwh.isNotNull(), week).alias("weeks_before"),
        F.when(is_imputed & next_kwh.isNotNull(), F.col("n_weeks") - week).alias(
            "weeks_after"
        ),
    )


def fill_timestamps(timestamps: DataFrame) -> DataFrame:
    """Build hourly series from ``collapse_timestamps`` output, sorted within partitions for writing."""
    return (
        fill_grids(timestamps, outline_grids(timestamps))
        .select(*SERIES.columns)
        .sortWithinPartitions("id", "dt")
    )


def explain_series(readings: DataFrame, lenient: bool = False) -> DataFrame:
    """Compute ``fill_grids`` directly from readings, scanning and shuffling them only once."""
    timestamps = collapse_timestamps(readings, lenient)
    return fill_grids(timestamps, outline_grids(timestamps))


def impute_series(readings: DataFrame, lenient: bool = False) -> DataFrame:
    """Return a gap-free hourly series for every meter that passes validation."""
    return explain_series(readings, lenient).select(*SERIES.columns)


def audit_imputation(grids: DataFrame) -> DataFrame:
    """Report duplicate reading, grid hour and imputed hour counts per meter. Failed meters report -1, 0 and 0."""
    is_processed = F.col("status") == "processed"
    return grids.select(
        "id",
        F.concat("id", F.lit(".csv")).alias("fname"),
        F.when(is_processed, F.col("rep")).otherwise(-1).alias("rep"),
        F.when(is_processed, F.col("samples")).otherwise(0).alias("samples"),
        F.when(is_processed, F.col("samples") - F.col("n_observed"))
        .otherwise(0)
        .alias("imp"),
    )


def list_repeated_timestamps(readings: DataFrame) -> DataFrame:
    """Return each meter's duplicate timestamps with their distinct value count, value range and ``kind``."""
    value_counts = readings.groupBy("id", "dt", "kwh").agg(F.count("*").alias("copies"))
    kind = (
        F.when(F.count("kwh") > 1, "conflict")
        .when(F.count("*") > 1, "blank_and_value")
        .otherwise("equal")
    )
    timestamps = value_counts.groupBy("id", "dt").agg(
        F.sum("copies").alias("n_rows"),
        F.count("kwh").alias("n_values"),
        F.min("kwh").alias("min_kwh"),
        F.max("kwh").alias("max_kwh"),
        kind.alias("kind"),
    )
    return timestamps.filter(F.col("n_rows") > 1)


def _chain_start_points(grids: DataFrame) -> DataFrame:
    """Create a sentinel row with no ``kwh`` value one week before the start of each weekly chain.

    ``strand_end`` is one week after the chain's last hour.
    """
    first_week_hours = F.sequence(
        F.lit(0), F.least(F.col("samples"), F.lit(HOURS_PER_WEEK)) - 1
    )
    chains = grids.filter(F.col("status") == "processed").withColumn(
        "hour", F.explode(first_week_hours)
    )
    start = F.col("first_dt") + hours(F.col("hour"))
    n_weeks = F.ceil((F.col("samples") - F.col("hour")) / HOURS_PER_WEEK)
    return chains.select(
        "id",
        (start - weeks(1)).alias("dt"),
        (start + weeks(n_weeks)).alias("strand_end"),
        "mean_kwh",
    )
