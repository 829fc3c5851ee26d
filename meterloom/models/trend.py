"""Estimate a daily consumption trend, using fixed effects to control for meters entering and leaving the panel."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.clock import HOURS_PER_DAY
from meterloom.operators.hours import hourly_maxima
from meterloom.sources.scratch import cached, materialize


def get_complete_day_totals(series: DataFrame) -> DataFrame:
    """Return the ``total`` for each meter and date that has readings at exactly 24 timestamps."""
    return (
        hourly_maxima(series)
        .groupBy("id", F.col("dt").cast("date").alias("reading_date"))
        .agg(F.count("*").alias("n_hours"), F.sum("kwh").alias("total"))
        .where(F.col("n_hours") == HOURS_PER_DAY)
        .drop("n_hours")
    )


def fit_panel_trend(series: DataFrame, tolerance_kwh: float = 0.004) -> DataFrame:
    """Fit total = date effect + meter effect by least squares, and return each date effect as ``adjusted_kwh``.

    Eliminating the meter effects leaves one equation per date: its mean residual must be zero. The conjugate
    gradient method solves this system to ``tolerance_kwh`` with one aggregation per iteration. Only per-date
    aggregates are collected to the driver. Meters with the same dates share a single row of date indices.
    """
    meters = (
        get_complete_day_totals(series)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("reading_date", "total"))).alias(
                "days"
            ),
            F.avg("total").alias("meter_mean"),
        )
    )
    meters = materialize(meters, "meter-days")
    daily = (
        meters.select("meter_mean", F.inline("days"))
        .groupBy("reading_date")
        .agg(
            F.count("*").alias("n_meters"),
            F.avg("total").alias("mean_kwh"),
            F.sum(F.col("total") - F.col("meter_mean")).alias("excess"),
        )
    )
    daily_pdf = daily.toPandas()
    if daily_pdf.empty:
        return daily.withColumnRenamed("excess", "adjusted_kwh")

    first_date = daily_pdf["reading_date"].min()
    date_indices = np.array(
        [(date - first_date).days for date in daily_pdf["reading_date"]]
    )
    n_meters = daily_pdf["n_meters"].to_numpy()

    def to_date_index(date: Column) -> Column:
        return F.datediff(date, F.lit(first_date.isoformat()))

    def build_lookup(effects: np.ndarray) -> Column:
        return F.from_json(
            F.lit(json.dumps(np.bincount(date_indices, effects).tolist())),
            "array<double>",
        )

    panels = meters.groupBy(
        F.transform("days.reading_date", to_date_index).alias("places")
    ).count()
    with cached(materialize(panels, "panels")) as panels:

        def predict_excess(effects: np.ndarray) -> np.ndarray:
            """Return each date's summed deviation from the meter means, using the date ``effects`` as totals."""
            effect_lookup = build_lookup(effects)
            meter_total = F.aggregate(
                "places", F.lit(0.0), lambda acc, idx: acc + effect_lookup[idx]
            )
            means = panels.select(
                "places",
                (meter_total / F.size("places") * F.col("count")).alias("mean"),
            )
            sums = dict(
                means.select(F.explode("places"), "mean")
                .groupBy("col")
                .sum("mean")
                .collect()
            )
            return n_meters * effects - np.array([sums[idx] for idx in date_indices])

        effects = _solve_conjugate_gradient(
            predict_excess, daily_pdf["excess"].to_numpy(), n_meters, tolerance_kwh
        )

    effects += np.average(daily_pdf["mean_kwh"] - effects, weights=n_meters)
    return daily.drop("excess").withColumn(
        "adjusted_kwh", build_lookup(effects)[to_date_index(F.col("reading_date"))]
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient, with ``scale`` as a diagonal preconditioner.

    Iterates until every residual, divided by its ``scale``, is within ``tolerance``.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / scale
    while np.abs(residual / scale).max() > tolerance:
        product = matvec(direction)
        sq_norm = residual @ (residual / scale)
        step = sq_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / scale + residual @ (residual / scale) / sq_norm * direction
        )
    if not np.isfinite(residual).all():
        raise ArithmeticError(
            "the trend cannot be fitted, because the daily totals are not all finite"
        )
    return solution
