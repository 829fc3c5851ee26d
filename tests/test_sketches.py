"""Compare sketch-based estimates with exact counts."""

from pyspark.sql import functions as F

from meterloom.operators.sketches import heavy_hitter_meters
from meterloom.queries import deliveries, metering_sql
from tests.compare import run_sql


def test_approx_reporting_meters_is_within_tolerance_of_distinct_counts(
    spark, sample_tables
):
    sql = f"""
    WITH seen AS (SELECT file_type, dt::DATE AS day, id, count(*) AS n FROM ({metering_sql.VALID_LINES}) GROUP BY ALL)
    SELECT days.file_type, days.day, n_lines, meters, count(DISTINCT id)
    FROM (SELECT file_type, day, sum(n)::BIGINT AS n_lines, count(*) AS meters FROM seen GROUP BY ALL) days
    JOIN seen ON seen.file_type = days.file_type AND days.day - seen.day BETWEEN 0 AND 29 GROUP BY ALL"""
    exact = sorted(
        tuple(row.values()) for row in run_sql(sample_tables, sql).to_pylist()
    )
    estimated = sorted(
        deliveries.approx_reporting_meters(spark, sample_tables).collect()
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimates, counts in zip(estimated, exact):
        assert all(
            abs(estimate - count) <= max(1, 0.03 * count)
            for estimate, count in zip(estimates[3:], counts[3:])
        )


def test_finds_heavy_hitters_in_sample_data(spark, sample_tables):
    exact_counts = (
        run_sql(sample_tables, f"SELECT id FROM ({metering_sql.RECORDS})")
        .to_pandas()["id"]
        .value_counts()
    )
    assert_heavy_meters(
        deliveries.approx_heavy_meters(spark, sample_tables), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    meter = (
        F.when(bucket < 333, "third")
        .when(bucket < 343, "one percent")
        .when(bucket < 347, "too few")
    )
    records = spark.range(400_000, numPartitions=8).select(
        meter.otherwise(F.col("id").cast("string")).alias("id")
    )
    assert_heavy_meters(
        heavy_hitter_meters(records), records.toArrow().to_pandas()["id"].value_counts()
    )


def assert_heavy_meters(result, exact_counts):
    heavy_hitters = result.collect()
    total = exact_counts.sum()
    assert set(exact_counts[exact_counts >= 0.01 * total].index) <= {
        row.id for row in heavy_hitters
    }
    for meter, approx_lines, total_lines in heavy_hitters:
        assert total_lines == total
        assert exact_counts[meter] >= 0.005 * total
        assert abs(approx_lines - exact_counts[meter]) <= 0.0025 * total
