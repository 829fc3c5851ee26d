"""Day-ahead forecasting and gap imputation for hourly meter readings.

Each task fits one regression across all meters. The features are the meter's baseline for that hour, its
consumption at the same hour in neighbouring weeks, and the adjacent days' deviation from their baseline.
A square-root transform dampens spikes and brings the fitted mean close to the median, which minimises
absolute error.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from meterloom.functions.clock import is_weekend, weeks
from meterloom.functions.energy import mean_ignoring_nulls, sole_value
from meterloom.operators.hours import observed_hours, same_hour_of_week
from meterloom.operators.meters import apply_per_meter
from meterloom.sources.scratch import materialize

TEST_DAYS = 7
HOLDOUT_DAYS_OF_MONTH = (10, 20, 30)

_CONTEXT_DAYS = 21
_EARLIER, _LATER = -1, 1


def forecast_last_week(series: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast each meter's last ``test_days`` one day ahead, training only on the hours before them.

    Returns the test hours that have a reading one week earlier, which is the seasonal naive forecast ``naive_kwh``.
    """
    weekly_window = same_hour_of_week().orderBy("dt")
    has_previous_week = F.lag("dt").over(weekly_window) == F.col("dt") - weeks(1)

    def build_features(df: DataFrame) -> DataFrame:
        hours = (
            observed_hours(df)
            .withColumn(
                "is_test",
                _epoch_day()
                > F.max(_epoch_day()).over(Window.partitionBy("id")) - test_days,
            )
            .withColumn(
                "weekly_kwh",
                F.when(has_previous_week, F.lag("kwh").over(weekly_window)),
            )
        )
        return _with_context_features(hours, sides=[_EARLIER]).filter(
            F.col("weekly_kwh").isNotNull()
        )

    examples = materialize(apply_per_meter(series, build_features), "forecast-examples")
    forecast = _fit_residual_model(examples.filter(~F.col("is_test")))
    return examples.filter("is_test").select(
        "id",
        "dt",
        F.col("kwh").alias("actual_kwh"),
        F.col("weekly_kwh").alias("naive_kwh"),
        forecast.alias("forecast_kwh"),
    )


def fill_gaps(
    series: DataFrame, holdout_days: Sequence[int] = HOLDOUT_DAYS_OF_MONTH
) -> DataFrame:
    """Impute every hour without an observed value, returning both the model and neighbouring-weeks estimates.

    Observed hours on the ``holdout_days`` of each month are also treated as gaps. Their ``actual_kwh`` is withheld
    from the model, so it can be used to evaluate both estimates.
    """
    actual = sole_value(F.when(F.col("imp") == 0, F.col("kwh")))
    is_holdout = F.dayofmonth(F.col("dt").cast("date")).isin(list(holdout_days))
    prev_kwh, next_kwh = (
        F.expr(f"{window_func}(kwh) IGNORE NULLS").over(
            same_hour_of_week().orderBy("dt")
        )
        for window_func in ("lag", "lead")
    )

    def build_features(df: DataFrame) -> DataFrame:
        hours = (
            df.groupBy("id", "dt")
            .agg(actual.alias("actual_kwh"), F.when(~is_holdout, actual).alias("kwh"))
            .withColumn("meter_mean", F.avg("kwh").over(Window.partitionBy("id")))
            .filter(F.col("meter_mean").isNotNull())
            .withColumns({"earlier": prev_kwh, "later": next_kwh})
            .withColumn(
                "weekly_kwh",
                F.coalesce(
                    mean_ignoring_nulls(F.col("earlier"), F.col("later")), "meter_mean"
                ),
            )
            .drop("earlier", "later", "meter_mean")
        )
        return _with_context_features(hours, sides=[_EARLIER, _LATER])

    examples = materialize(apply_per_meter(series, build_features), "filling-examples")
    estimate = _fit_residual_model(examples.filter(F.col("kwh").isNotNull()))
    gaps = examples.filter(F.col("kwh").isNull())
    return gaps.select(
        "id", "dt", "actual_kwh", "weekly_kwh", estimate.alias("filled_kwh")
    )


def score_estimates(estimates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per estimate in ``columns``, with its MAE and RMSE over the hours that have ``actual_kwh``."""
    scores = []
    for name in columns:
        error = F.col(name) - F.col("actual_kwh")
        scores.append(
            F.struct(
                F.lit(name).alias("estimate"),
                F.count(error).alias("n_hours"),
                F.avg(F.abs(error)).alias("mae_kwh"),
                F.sqrt(F.avg(error * error)).alias("rmse_kwh"),
            )
        )
    return estimates.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def _epoch_day() -> Column:
    return F.unix_date(F.col("dt").cast("date"))


def _clamped_sqrt(kwh: Column) -> Column:
    return F.when(kwh < 0, 0.0).otherwise(F.sqrt(kwh))


def _with_context_features(hours: DataFrame, sides: Sequence[int]) -> DataFrame:
    """Add rolling features of ``sqrt(kwh)`` from earlier and/or later dates, as selected by ``sides``.

    ``usual`` is the mean for the same clock hour and day type (weekday or weekend), and ``any_day`` is the mean for
    that hour across both day types. ``drift`` is the adjacent dates' mean deviation from their own ``usual``.
    """

    def rolling_mean(value: Column, window: WindowSpec, days: int) -> Column:
        # Subtract running totals: Spark updates them incrementally, but recomputes a sliding frame for every row.
        def running_total(agg: Column, offset: int) -> Column:
            return F.coalesce(
                agg.over(window.rangeBetween(Window.unboundedPreceding, offset)),
                F.lit(0),
            )

        def rolling_total(agg: Column) -> Column:
            frames = [sorted((side, side * days)) for side in sides]
            return sum(
                running_total(agg, end) - running_total(agg, start - 1)
                for start, end in frames
            )

        return F.try_divide(rolling_total(F.sum(value)), rolling_total(F.count(value)))

    sqrt_kwh = F.col("root")
    weekend = F.col("weekend")
    hour_window = Window.partitionBy("hour", "id").orderBy("day")
    day_type_mean = F.when(
        weekend, rolling_mean(F.when(weekend, sqrt_kwh), hour_window, _CONTEXT_DAYS)
    ).otherwise(rolling_mean(F.when(~weekend, sqrt_kwh), hour_window, _CONTEXT_DAYS))
    drift = rolling_mean(
        sqrt_kwh - F.col("usual"), Window.partitionBy("id").orderBy("day"), days=1
    )
    return (
        hours.withColumns(
            {
                "root": _clamped_sqrt(F.col("kwh")),
                "day": _epoch_day(),
                "hour": F.hour("dt"),
                "weekend": is_weekend(F.col("dt")),
            }
        )
        .withColumns(
            {
                "usual": day_type_mean,
                "any_day": rolling_mean(sqrt_kwh, hour_window, _CONTEXT_DAYS),
            }
        )
        .withColumn(
            "any_day", F.coalesce("any_day", _clamped_sqrt(F.col("weekly_kwh")))
        )
        .withColumn("usual", F.coalesce("usual", "any_day"))
        .select(
            *hours.columns,
            "usual",
            "any_day",
            F.coalesce(drift, F.lit(0.0)).alias("drift"),
        )
    )


def _fit_residual_model(training: DataFrame) -> Column:
    """Fit a linear regression to the residuals from ``usual`` and return a prediction expression in kWh."""
    baseline, drift = F.col("usual"), F.col("drift")
    features = [
        baseline,
        F.col("any_day") - baseline,
        _clamped_sqrt(F.col("weekly_kwh")) - baseline,
        drift,
        drift * baseline,
    ]
    estimate = baseline
    if not training.isEmpty():
        examples = training.select(
            array_to_vector(F.array(*features)).alias("features"),
            (_clamped_sqrt(F.col("kwh")) - baseline).alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
        estimate += model.intercept + sum(
            float(weight) * x for weight, x in zip(model.coefficients, features)
        )
    return F.pow(F.greatest(estimate, F.lit(0.0)), 2)
