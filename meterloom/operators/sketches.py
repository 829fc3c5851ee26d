"""Single-pass approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import month_start

PERCENTILES = (5, 50, 95, 99)

# Per-task sketches are merged into this many groups before the final merge, so no single task merges them all.
_MERGE_GROUPS = 256


def consumption_bands(series: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate ``PERCENTILES`` of measured consumption by month and hour of day, within ``rank_error`` in rank."""
    measured = series.filter((F.col("imp") == 0) & F.col("kwh").isNotNull())
    quantiles = F.percentile_approx(
        "kwh", [percent / 100 for percent in PERCENTILES], int(1 / rank_error)
    )
    group_keys = month_start(F.col("dt")).alias("month_start"), F.hour("dt").alias(
        "hour_of_day"
    )
    return measured.groupBy(*group_keys).agg(
        F.count("*").alias("n_readings"),
        *[
            quantiles[index].alias(f"p{percent:02}_kwh")
            for index, percent in enumerate(PERCENTILES)
        ],
    )


def reporting_meters(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily and rolling 30-day distinct meter counts per file type, with about 1% error.

    The rolling count merges the daily HyperLogLog sketches instead of reading each line 30 times.
    """
    daily_sketches = readings.groupBy(
        "file_type", F.col("dt").cast("date").alias("reading_date")
    ).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg(F.xxhash64("id"), precision_bits).alias("meters"),
    )
    last_30_days = (
        Window.partitionBy("file_type")
        .orderBy(F.unix_date("reading_date"))
        .rangeBetween(-29, 0)
    )
    return daily_sketches.select(
        "file_type",
        "reading_date",
        "n_lines",
        F.hll_sketch_estimate("meters").alias("meters_day"),
        F.hll_sketch_estimate(F.hll_union_agg("meters").over(last_30_days)).alias(
            "meters_30d"
        ),
    )


def heavy_hitter_meters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every meter with at least ``min_share`` of all records, and none with less than half that share.

    A frequent-items sketch with ``40 / min_share`` counters has an error below a tenth of ``min_share``, so a
    threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    n_counters = int(40 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = records.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(id, {n_counters})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total_lines"),
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines"
        )
        .toDF("id", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= threshold * F.col("total_lines"))
    )
