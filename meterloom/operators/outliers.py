"""Remove outliers from each meter's readings with iterative sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.hours import observed_hours

_RESULT_SCHEMA = (
    "n_observed bigint, n_removed bigint, n_rounds int, mean_kwh double, max_kwh double"
)


def clip_outliers(
    series: DataFrame, n_sigma: float = 4.0, margin_kwh: float = 1e-6
) -> DataFrame:
    """Sigma-clip each meter's observed hours until convergence and return summary statistics.

    An outlier is more than ``n_sigma`` standard deviations plus ``margin_kwh`` from the mean. The number of
    iterations varies by meter, so clipping runs on each meter's value histogram to avoid repeated shuffles.
    A histogram has at most one bin per calendar hour, regardless of the meter's row count.
    """

    def sigma_clip(values: np.ndarray, counts: np.ndarray) -> dict:
        n_observed, n_iterations = counts.sum(), 0
        while True:
            mean = np.average(values, weights=counts)
            deviation = np.abs(values - mean)
            is_outlier = (
                deviation
                > n_sigma * np.sqrt(np.average(deviation**2, weights=counts))
                + margin_kwh
            )
            if not is_outlier.any() or is_outlier.all():
                break
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            n_iterations = n_iterations + 1
        return {
            "n_observed": n_observed,
            "n_removed": n_observed - counts.sum(),
            "n_rounds": n_iterations,
            "mean_kwh": mean,
            "max_kwh": values.max(),
        }

    @F.pandas_udf(_RESULT_SCHEMA)
    def clip_histograms(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, values, counts))

    histograms = (
        observed_hours(series)
        .groupBy("id", "kwh")
        .count()
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("kwh", "count"))).alias("bars"))
    )
    return histograms.select(
        "id", clip_histograms("bars.kwh", "bars.count").alias("kept")
    ).select("id", "kept.*")
