"""Deduplicate published series to one value per meter and hour."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from meterloom.functions.clock import HOURS_PER_DAY, hours, time_in_week
from meterloom.functions.energy import sole_value


def observed_hours(series: DataFrame) -> DataFrame:
    """Return hours with exactly one distinct measured value, used as ground truth for profiles and models."""
    return _aggregate_hourly(series.filter(F.col("imp") == 0), sole_value)


def hourly_maxima(readings: DataFrame) -> DataFrame:
    """Return the maximum non-null value per meter and hour, including imputed values. Used for totals and peaks."""
    return _aggregate_hourly(readings, F.max)


def same_hour_of_week() -> WindowSpec:
    """Return a window partitioned by time of week and meter. Deduplicated input has one row per week in each."""
    return Window.partitionBy(time_in_week(F.col("dt")), "id")


def _aggregate_hourly(
    readings: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate ``kwh`` by meter and ``dt`` with ``agg_func``, dropping hours with a null result.

    Each day's 24 hours are pivoted into one row. Because series are stored in time order, this shuffles 1/24 of
    the rows. It also keeps each day in one partition, allowing partial aggregation before the next shuffle.
    Timestamps not aligned to the hour keep their minutes in ``day_start``, so they are grouped separately.
    """
    dt, kwh = F.col("dt"), F.col("kwh")
    hourly_aggs = [
        agg_func(F.when(F.col("hour") == hour, kwh)) for hour in range(HOURS_PER_DAY)
    ]
    return (
        readings.filter(kwh.isNotNull())
        .withColumn("hour", F.hour(dt))
        .groupBy("id", (dt - hours(F.col("hour"))).alias("day_start"))
        .agg(F.array(*hourly_aggs).alias("values"))
        .select("id", "day_start", F.posexplode("values").alias("hour", "kwh"))
        .filter(kwh.isNotNull())
        .select("id", (F.col("day_start") + hours(F.col("hour"))).alias("dt"), "kwh")
    )
