"""Detect days on which a meter's consumption deviates from its own baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.config import DEFAULT_STUDY, Study
from meterloom.functions.clock import HOURS_PER_DAY, is_weekend
from meterloom.functions.energy import MILLIONTHS, exact_sum, to_millionths
from meterloom.operators.hours import observed_hours
from meterloom.operators.load import NIGHT_HOURS
from meterloom.operators.meters import apply_per_meter

MIN_STUCK_HOURS = 20
MIN_DAYS_PER_DAY_TYPE = 3

# Lower bound on each feature's day-to-day spread, so that a few similar days do not cause false positives.
# Level and peak are on a log scale; night is a fraction.
_MIN_SPREAD = {"level": 0.25, "peak": 0.5, "night": 0.06}
# Converts a median absolute deviation to a standard deviation, assuming normally distributed values.
_MAD_TO_STDDEV = 1.4826
_SMALLEST_KWH = 0.001
_BASELINES = ("like_days", "all_days", "all_hours")


def anomalous_days(
    series: DataFrame, threshold: float = 4.0, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per anomalous day with its ``kind``, ``score``, ``n_hours``, and actual and expected totals.

    Every day, including partial days, is compared with the baseline for the same clock hours. ``norm`` names the
    readings used for the baseline median: the meter's ``like_days`` (weekdays or weekends), falling back to
    ``all_days`` and then ``all_hours`` when there are too few. ``score`` is the day's largest absolute robust
    z-score, scaled down for partial days and fallback baselines. Zero days are handled by the zero-day rule and
    excluded from the baseline. ``kind`` is the first of the following that matches:

    - ``negative``: a reading is negative, which suggests tampering or incorrect wiring;
    - ``stuck``: every hour has the same value, although the meter normally varies;
    - ``low_use``: the whole day is far below the baseline, as with a vacancy or a bypass;
    - ``high_use``: the whole day is far above the baseline;
    - ``spike``: an otherwise normal day contains an extreme hour;
    - ``shifted``: consumption moved into or out of the night, as with an incorrect clock.
    """
    return apply_per_meter(series, lambda df: _flag_days(df, threshold, study))


def _flag_days(series: DataFrame, threshold: float, study: Study) -> DataFrame:
    days = _compute_daily_deviations(_compute_hourly_baselines(series, study))

    # Each window partition holds only one row per day for a single meter.
    meter_window = Window.partitionBy("id")
    has_history = F.count("*").over(meter_window) >= MIN_DAYS_PER_DAY_TYPE

    def median_or_zero(value: Column) -> Column:
        return F.when(has_history, F.median(value).over(meter_window)).otherwise(0.0)

    def compute_z_score(feature: str) -> Column:
        spread = F.greatest(
            median_or_zero(F.abs(feature)) * _MAD_TO_STDDEV, F.lit(_MIN_SPREAD[feature])
        )
        uncertainty = F.sqrt(
            F.greatest(HOURS_PER_DAY / F.col("n_hours"), F.lit(1.0))
        ) * (1 + F.col("norm_no"))
        return F.col(feature) / spread / uncertainty

    deviations = days.withColumn(
        "usual_range", F.median("range_kwh").over(meter_window)
    )
    deviations = deviations.withColumns(
        {name: F.col(name) - median_or_zero(F.col(name)) for name in _MIN_SPREAD}
    )
    is_flat = (F.col("range_kwh") == 0) & (F.col("n_hours") >= MIN_STUCK_HOURS)
    kind = (
        F.when(F.col("lowest_kwh") < 0, "negative")
        .when(is_flat & (F.col("usual_range") > 0), "stuck")
        .when(F.col("level") < -threshold, "low_use")
        .when(F.col("level") > threshold, "high_use")
        .when(F.col("peak") > threshold, "spike")
        .when(F.abs("night") > threshold, "shifted")
    )
    score = F.greatest(*[F.abs(name) for name in _MIN_SPREAD])
    scored = deviations.withColumns(
        {name: compute_z_score(name) for name in _MIN_SPREAD}
    )
    baseline_name = F.get(F.lit(list(_BASELINES)), "norm_no").alias("norm")
    flagged = scored.withColumns({"kind": kind, "score": score}).filter(
        F.col("kind").isNotNull()
    )
    return flagged.select(
        "id",
        "reading_date",
        "kind",
        "score",
        "kwh_day",
        "expected_kwh",
        "n_hours",
        baseline_name,
    )


def _compute_hourly_baselines(series: DataFrame, study: Study) -> DataFrame:
    """Return observed hours outside zero days, with ``usual_kwh`` from the first usable entry in ``_BASELINES``.

    Readings are deduplicated before windowing, so each meter's window partitions are bounded by its date range.
    """
    hours = observed_hours(series).withColumn("reading_date", F.col("dt").cast("date"))
    day_window = Window.partitionBy("id", "reading_date")
    kwh_day = F.sum(to_millionths(F.col("kwh"))).over(day_window) / MILLIONTHS
    in_use = (kwh_day >= study.zero_day_kwh) | (F.min("kwh").over(day_window) < 0)
    day_type_window = Window.partitionBy("id", F.hour("dt"), is_weekend(F.col("dt")))
    windows = (
        day_type_window,
        Window.partitionBy("id", F.hour("dt")),
        Window.partitionBy("id"),
    )
    tier = sum(
        (F.count("*").over(window) < MIN_DAYS_PER_DAY_TYPE).cast("int")
        for window in windows[:-1]
    )
    baseline = F.get(
        F.array(*[F.median("kwh").over(window) for window in windows]), tier
    )
    return (
        hours.withColumn("in_use", in_use)
        .filter("in_use")
        .withColumns({"norm_no": tier, "usual_kwh": baseline})
    )


def _compute_daily_deviations(hours: DataFrame) -> DataFrame:
    """Compute each day's feature deviations from the baseline. Level and night are robust to a single spike."""
    is_night = F.hour("dt").between(*NIGHT_HOURS)
    night_fraction = (NIGHT_HOURS[1] - NIGHT_HOURS[0] + 1) / HOURS_PER_DAY

    def build_features(column: str) -> dict[str, Column]:
        magnitude = F.abs(column) + _SMALLEST_KWH
        night_share = (
            F.avg(F.when(is_night, F.sqrt(magnitude)))
            / F.avg(F.sqrt(magnitude))
            * night_fraction
        )
        return {
            "level": F.avg(F.log(magnitude)),
            "peak": F.log(F.max(magnitude)),
            "night": night_share,
        }

    actual = build_features("kwh")
    baseline = build_features("usual_kwh")
    return hours.groupBy("id", "reading_date").agg(
        F.count("*").alias("n_hours"),
        F.max("norm_no").alias("norm_no"),
        exact_sum(F.col("kwh")).alias("kwh_day"),
        exact_sum(F.col("usual_kwh")).alias("expected_kwh"),
        F.min("kwh").alias("lowest_kwh"),
        (F.max("kwh") - F.min("kwh")).alias("range_kwh"),
        *[(actual[name] - baseline[name]).alias(name) for name in _MIN_SPREAD],
    )
