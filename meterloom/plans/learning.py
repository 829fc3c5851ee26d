"""Fit the models on the series table and write their evaluation reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterloom.config import JobConfig
from meterloom.models.hourly import fill_gaps, forecast_last_week, score_estimates
from meterloom.models.segments import cluster_shapes
from meterloom.plans.reports import write_report
from meterloom.sources.readers import read_series

log = logging.getLogger(__name__)


def segment_meters(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Cluster the meters by load shape. The ``load_clusters`` report has each cluster's size and mean shape."""
    meters, clusters = cluster_shapes(read_series(spark, config.path("series")))
    write_report(clusters, config, "load_clusters")
    return meters


def backtest_forecast(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Forecast each meter's last week. The ``forecast_errors`` report compares it with a weekly naive baseline."""
    forecasts = forecast_last_week(read_series(spark, config.path("series")))
    _report_errors(
        score_estimates(forecasts, ["forecast_kwh", "naive_kwh"]),
        config,
        "forecast_errors",
    )
    return forecasts


def learn_gap_filling(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Impute all gaps. The ``filling_errors`` report compares the model with the weekly rule on held-out days."""
    estimates = fill_gaps(read_series(spark, config.path("series")))
    _report_errors(
        score_estimates(estimates, ["filled_kwh", "weekly_kwh"]),
        config,
        "filling_errors",
    )
    return estimates


def _report_errors(scores: DataFrame, config: JobConfig, report_name: str) -> None:
    for score in write_report(scores, config, report_name).collect():
        log.info(
            "%s: mean absolute error %s kWh over %d hours",
            score.estimate,
            score.mae_kwh,
            score.n_hours,
        )
