"""Validate published series against the guarantees of gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import hours_between, summer_flag, time_in_hour
from meterloom.operators.gaps import impute_series
from meterloom.operators.meters import apply_per_meter
from meterloom.operators.quality import TOLERANCE_KWH


def check_series(series: DataFrame) -> DataFrame:
    """Return each meter's row counts and whether it ``passed``, with no duplicate, missing or invalid rows.

    A row is invalid if it is off the meter's hourly grid, has no finite value, or has a wrong ``imp`` or DST flag.
    """
    return apply_per_meter(series, _check_meters)


def count_unexplained(valid_series: DataFrame) -> DataFrame:
    """For each valid meter with imputed values, count those that rerunning the imputation does not reproduce."""
    return apply_per_meter(valid_series, _count_unexplained)


def _check_meters(series: DataFrame) -> DataFrame:
    dt, n_rows = F.col("dt"), F.col("n_rows")
    is_valid = (
        (F.abs("kwh") < float("inf"))
        & F.col("imp").isin(0, 1)
        & (F.col("fl") == summer_flag(dt))
    )
    timestamp_counts = series.groupBy("id", "dt").agg(
        F.count("*").alias("n_rows"), F.count_if(is_valid).alias("n_sound")
    )
    # The hourly grid is aligned to the sub-hour offset of the meter's earliest timestamp.
    offset_stats = timestamp_counts.groupBy("id", time_in_hour(dt)).agg(
        F.min(dt).alias("first_dt"),
        F.max(dt).alias("last_dt"),
        F.count("*").alias("n_hours"),
        F.sum(n_rows).alias("n_all"),
        F.sum("n_sound").alias("n_sound"),
        F.sum(F.when(n_rows > 1, n_rows).otherwise(0)).alias("n_repeated"),
    )
    expected_hours = hours_between(F.min("first_dt"), F.max("last_dt")) + 1
    meter_stats = offset_stats.groupBy("id").agg(
        F.sum("n_all").alias("n_rows"),
        F.sum("n_repeated").alias("n_repeated"),
        (expected_hours - F.min_by("n_hours", "first_dt")).alias("n_missing"),
        (F.sum("n_all") - F.min_by("n_sound", "first_dt")).alias("n_invalid"),
    )
    return meter_stats.withColumn(
        "passed", F.col("n_repeated") + F.col("n_missing") + F.col("n_invalid") == 0
    )


def _count_unexplained(rows: DataFrame) -> DataFrame:
    recomputed = impute_series(
        rows.withColumn("kwh", F.when(F.col("imp") == 0, F.col("kwh")))
    )
    published = rows.filter(F.col("imp") == 1).select(
        "id", "dt", F.col("kwh").alias("published")
    )
    estimates = published.join(
        recomputed.filter(F.col("imp") == 1).hint("merge"), ["id", "dt"]
    )
    is_match = F.abs(F.col("kwh") - F.col("published")) <= TOLERANCE_KWH
    return estimates.groupBy("id").agg(
        (F.count("*") - F.count_if(is_match)).alias("n_unexplained")
    )
