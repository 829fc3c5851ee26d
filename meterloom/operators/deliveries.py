"""Reports on distributor deliveries: file and meter load status, arrival lag and cross-source consistency."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import month_start, summer_flag
from meterloom.functions.file_types import type_from_file_name
from meterloom.layouts import LAYOUTS
from meterloom.operators.decode import extract_meter_id, valid_readings
from meterloom.operators.gaps import collapse_timestamps, outline_grids
from meterloom.operators.meters import (
    MeterParts,
    PerMeter,
    apply_per_meter,
    check_meters,
    with_grids,
)
from meterloom.operators.quality import TOLERANCE_KWH
from meterloom.operators.settle import SLOT, distinct_entries, settle_values
from meterloom.sources.scratch import materialize


class LineCounts(NamedTuple):
    """Line counts (``n_lines``) and record counts (``n_records``) per file and per meter."""

    files: DataFrame
    meters: DataFrame


def count_lines(lines: DataFrame) -> LineCounts:
    """Count lines and records per file and per meter in one pass, and materialize the result.

    Records are the lines that ``split_records`` retains.
    """
    is_accepted = type_from_file_name(F.col("file_name")).isNotNull()
    tagged = lines.select(
        "file_name",
        F.when(is_accepted, extract_meter_id(F.col("line_text"))).alias("id"),
        _is_empty(),
    )
    counts = tagged.groupingSets([["file_name"], ["id"]], "file_name", "id").agg(
        (F.grouping("file_name") == 0).alias("is_file"),
        F.count("*").alias("n_lines"),
        F.count("id").alias("n_records"),
        F.bool_and("is_empty").alias("is_empty"),
    )
    counts = materialize(counts, "line-counts")
    return LineCounts(
        files=counts.filter("is_file").select(
            "file_name", "n_lines", "n_records", "is_empty"
        ),
        meters=counts.filter(F.col("id").isNotNull()).select(
            "id", "n_lines", "n_records"
        ),
    )


def summarize_files(lines: DataFrame | LineCounts) -> DataFrame:
    """Return each file's status and line count without decoding. Passing ``LineCounts`` avoids a rescan."""
    if isinstance(lines, LineCounts):
        counts = lines.files
    else:
        counts = lines.select("file_name", F.lit(1).alias("n_lines"), _is_empty())
    status = _file_status(F.col("is_empty"))
    return counts.groupBy("file_name").agg(
        status.alias("status"), F.sum("n_lines").alias("n_lines")
    )


def report_files(decoded: DataFrame) -> DataFrame:
    """Return each file's status, arrival time and counts of lines, records, meters and rejected lines."""
    is_accepted = F.col("file_type").isNotNull()
    # An invalid line still counts as a record if it has an id, which is extracted without trimming trailing spaces.
    meter_id = F.when(F.col("reason").isNull(), F.col("id")).otherwise(
        extract_meter_id(F.col("line_text"))
    )
    return decoded.groupBy("file_name").agg(
        _file_status(_is_empty()).alias("status"),
        type_from_file_name(F.col("file_name")).alias("file_type"),
        F.min("received_at").alias("received_at"),
        F.count("*").alias("n_lines"),
        F.count(meter_id).alias("n_records"),
        F.count_distinct(meter_id).alias("n_meters"),
        F.count_if(is_accepted & F.col("reason").isNotNull()).alias("n_rejected"),
    )


def with_unreadable_files(report: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Append unreadable files to a file report, with their ``reason`` and null counts."""
    status = F.when(
        type_from_file_name(F.col("file_name")).isNull(), "ignored"
    ).otherwise("failed")
    return report.unionByName(
        unreadable.withColumn("status", status), allowMissingColumns=True
    )


def report_meters(meters: DataFrame) -> DataFrame:
    """Select each meter's status, line counts and first error location from ``with_grids`` output."""
    return meters.select(
        "id",
        "status",
        "n_valid",
        "n_rejected",
        F.col("first_fault.file_name").alias("bad_file"),
        F.col("first_fault.line_no").alias("bad_line_no"),
    )


def diagnose_meters(decoded: DataFrame) -> DataFrame:
    """Compute ``report_meters`` directly from ``check_lines`` output, without building any series."""
    decoded = materialize(decoded.drop("received_at", "line_text"), "checked-lines")
    meters = materialize(check_meters(decoded), "checked-meters")

    def summarize_grids(readings: DataFrame) -> DataFrame:
        return outline_grids(
            collapse_timestamps(settle_values(distinct_entries(readings)))
        )

    return report_meters(
        with_grids(
            meters, PerMeter(meters).apply(valid_readings(decoded), summarize_grids)
        )
    )


def find_flag_mismatches(readings: DataFrame) -> DataFrame:
    """Return decoded readings whose daylight saving time flag does not match their timestamp."""
    expected_flag = summer_flag(F.col("dt"))
    mismatches = readings.filter(F.col("fl") != expected_flag)
    return mismatches.select(
        "file_name", "line_no", "id", "dt", "fl", expected_flag.alias("expected_fl")
    )


def compare_sources(readings: DataFrame | MeterParts) -> DataFrame:
    """Report the shared slot count and the number and size of value differences for each pair of file types.

    The maximum difference between two sets depends only on their minimums and maximums. Each slot is therefore
    aggregated to a min and max per file type, which avoids a self-join.
    """
    file_types = sorted(LAYOUTS)
    kwh_by_type = {
        name: F.when(F.col("file_type") == name, F.col("kwh")) for name in file_types
    }
    min_exprs = [F.min(kwh).alias(f"low_{name}") for name, kwh in kwh_by_type.items()]
    max_exprs = [F.max(kwh).alias(f"high_{name}") for name, kwh in kwh_by_type.items()]
    slot_bounds = apply_per_meter(
        readings,
        lambda df: df.filter(F.col("kwh").isNotNull())
        .groupBy(*SLOT)
        .agg(*min_exprs, *max_exprs),
    )
    type_pairs = list(combinations(file_types, 2))
    differences = [
        F.expr(f"greatest(high_{a} - low_{b}, high_{b} - low_{a})")
        for a, b in type_pairs
    ]
    first_types, second_types = (F.lit(list(names)) for names in zip(*type_pairs))
    return (
        slot_bounds.select(
            F.posexplode(F.array(*differences)).alias("pair", "difference")
        )
        .filter(F.col("difference").isNotNull())
        .groupBy("pair")
        .agg(
            F.get(first_types, "pair").alias("type_a"),
            F.get(second_types, "pair").alias("type_b"),
            F.count("*").alias("n_slots"),
            F.count_if(F.col("difference") > TOLERANCE_KWH).alias("n_differing"),
            F.avg("difference").alias("mean_diff_kwh"),
            F.max("difference").alias("max_diff_kwh"),
        )
        .drop("pair")
    )


def measure_lag(readings: DataFrame | MeterParts) -> DataFrame:
    """Summarize the lag in days between each reading and its first arrival, by file type and month.

    Percentiles are exact and computed from a histogram.
    """
    lag_days = F.datediff(
        F.min("received_at").cast("date"), F.col("dt").cast("date")
    ).alias("days")
    lags = apply_per_meter(
        readings,
        lambda df: df.filter(F.col("kwh").isNotNull())
        .groupBy("file_type", "id", "dt")
        .agg(lag_days),
    )
    month = month_start(F.col("dt")).alias("month_start")
    histogram = lags.groupBy("file_type", month, "days").agg(F.count("*").alias("n"))
    window = Window.partitionBy("file_type", "month_start")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("days")),
            "total": F.sum("n").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return cumulative.groupBy("file_type", "month_start").agg(
        F.sum("n").alias("n_readings"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        percentile(50).alias("p50_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
    )


def _is_empty() -> Column:
    return F.col("line_text").eqNullSafe("").alias("is_empty")


def _file_status(is_empty: Column) -> Column:
    """Build the per-file status aggregate: ``ignored`` for unknown file types, ``failed`` if all lines are empty."""
    return (
        F.when(type_from_file_name(F.col("file_name")).isNull(), "ignored")
        .when(F.bool_and(is_empty), "failed")
        .otherwise("processed")
    )
