"""Machine learning queries on the published series."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.models import anomalies, peers, segments, trend
from meterloom.plans import learning
from meterloom.queries.tables import Tables


def panel_adjusted_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the daily consumption trend, adjusted for meters entering and leaving the panel."""
    return trend.fit_panel_trend(Tables(spark, tables_dir).series())


def cluster_load_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster meters into six segments by their normalized average daily load profile."""
    return learning.segment_meters(
        spark, Tables(spark, tables_dir).job({"series": "meter_series"})
    )


def match_peer_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each meter's ten nearest neighbours by average daily load shape, and compare its consumption with theirs."""
    return peers.find_nearest_peers(Tables(spark, tables_dir).series())


def forecast_day_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a day-ahead forecasting model for hourly consumption and backtest it on each meter's last week."""
    return learning.backtest_forecast(
        spark, Tables(spark, tables_dir).job({"series": "meter_series"})
    )


def learned_gap_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train an imputation model and compare it with the neighbouring-weeks baseline on held-out days."""
    return learning.learn_gap_filling(
        spark, Tables(spark, tables_dir).job({"series": "meter_series"})
    )


def classify_household_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on consumption data to identify households among meters with no activity code."""
    tables = Tables(spark, tables_dir)
    return segments.classify_households(tables.series(), tables.contracts())


def detect_anomalous_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag days that suggest faults, tampering or vacancy but are not caught by zero-consumption screening."""
    return anomalies.anomalous_days(Tables(spark, tables_dir).series())
