"""Cluster and classify meters by their time-of-use patterns."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.config import DEFAULT_STUDY, Study
from meterloom.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, is_weekend
from meterloom.operators.cohort import is_residential
from meterloom.operators.hours import observed_hours
from meterloom.sources.scratch import materialize

MIN_DAILY_KWH = 0.1
# Labelled meters with one of these id suffixes (a quarter of them) are held out for testing.
TEST_ID_ENDINGS = ("0", "1", "2", "3")

_HOURS_PER_BAND = 3
_CLUSTERING_ATTEMPTS = 5


def compute_load_shapes(series: DataFrame) -> DataFrame:
    """Compute each meter's average daily load shape as 24 hourly fractions of its daily total.

    Only includes meters that were observed at every clock hour and consume more than ``MIN_DAILY_KWH``.
    """
    hourly_means = [
        F.avg(F.when(F.col("hour") == hour, F.col("kwh")))
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        observed_hours(series)
        .withColumn("hour", F.hour("dt"))
        .groupBy("id")
        .agg(F.count("*").alias("n_hours"), F.array(*hourly_means).alias("means"))
        .withColumn(
            "daily_kwh", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x)
        )
        .filter(F.col("daily_kwh") > MIN_DAILY_KWH)
        .withColumn(
            "shape", F.transform("means", lambda mean: mean / F.col("daily_kwh"))
        )
        .drop("means")
    )


def cluster_shapes(
    series: DataFrame, k: int = 6, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of ``compute_load_shapes`` with k-means.

    Returns two DataFrames: one row per meter with its ``cluster`` and ``distance`` from the centroid, and one row
    per cluster with its centroid (``mean_shape``) and ``n_meters``.
    """
    shapes = materialize(compute_load_shapes(series), "load-shapes").withColumn(
        "features", array_to_vector("shape")
    )
    if shapes.isEmpty():
        assignments = shapes.withColumn("cluster", F.lit(0))
    else:
        assignments = _fit_k_means(shapes, k, seed).transform(shapes)
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_meters"),
        F.array(*[F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY)]).alias(
            "mean_shape"
        ),
    )
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # There are at most k clusters to broadcast.
    with_centroids = assignments.join(F.broadcast(clusters), "cluster")
    return (
        with_centroids.select("id", "n_hours", "cluster", distance.alias("distance")),
        clusters,
    )


def classify_households(
    series: DataFrame, contracts: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict the probability of being a household for each meter with at least a week of observed hours.

    Fits a logistic regression on the ``train`` meters, labelled by activity code. Features come from readings only:
    the meter's overall consumption level, and its use in each weekday and weekend time band relative to that level.
    """
    labels = contracts.groupBy("id").agg(
        F.bool_or(is_residential(study)).alias("is_household")
    )
    subset = (
        F.when(F.col("is_household").isNull(), "unlabelled")
        .when(F.right("id", F.lit(1)).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    meters = materialize(
        _build_usage_features(series)
        .join(labels, "id", "left")
        .withColumn("subset", subset),
        "patterns",
    )
    meters = meters.withColumns(
        {
            "features": array_to_vector("pattern"),
            "label": F.col("is_household").cast("double"),
        }
    )

    training = meters.filter(F.col("subset") == "train")
    n_meters, n_households = training.agg(
        F.count("*"), F.count_if("is_household")
    ).first()
    if 0 < n_households < n_meters:
        meters = (
            LogisticRegression(regParam=0.05, tol=1e-4).fit(training).transform(meters)
        )
        score = vector_to_array("probability")[1]
    else:
        score = F.lit((n_households + 1) / (n_meters + 2))
    return meters.select("id", "is_household", "subset", score.alias("score"))


def _fit_k_means(shapes: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed + attempt, maxIter=100, tol=5e-4, predictionCol="cluster"
        ).fit(shapes)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    return model


def _build_usage_features(series: DataFrame) -> DataFrame:
    bands_per_day = HOURS_PER_DAY // _HOURS_PER_BAND
    band = (
        F.floor(F.hour("dt") / _HOURS_PER_BAND)
        + is_weekend(F.col("dt")).cast("int") * bands_per_day
    )
    level = F.avg("root")
    relative_use = [
        F.coalesce(
            F.try_divide(
                F.avg(F.when(F.col("band") == band_idx, F.col("root"))), level
            ),
            F.lit(1.0),
        )
        for band_idx in range(2 * bands_per_day)
    ]
    return (
        observed_hours(series)
        .withColumns({"band": band, "root": F.sqrt(F.greatest("kwh", F.lit(0.0)))})
        .groupBy("id")
        .agg(
            F.count("*").alias("n_hours"),
            F.array(F.log1p(level), *relative_use).alias("pattern"),
        )
        .filter(F.col("n_hours") >= HOURS_PER_WEEK)
    )
