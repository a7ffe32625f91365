"""Clustering of locations into profiles by pollutant mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.models import fitting
from hazeline.models.fitting import MAIN_POLLUTANTS
from hazeline.session import checkpoint, run_concurrently

PROFILES = 5

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def assign_profiles(
    readings: DataFrame,
    pollutants: DataFrame,
    locations: DataFrame,
    num_profiles: int = PROFILES,
) -> DataFrame:
    """Return the mean levels and ``profile_no`` of each location with all six main pollutants.

    Locations are clustered on standardised log means, so every pollutant has the same weight
    regardless of its unit.
    """
    means = fitting.pivot_mean_levels(
        fitting.filter_plausible_readings(readings, pollutants), ["location_id"]
    )
    complete_means = checkpoint(
        means.dropna().join(locations.select("location_id"), "location_id")
    )
    log_means = [F.log1p(name) for name in MAIN_POLLUTANTS]
    stats = complete_means.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_means]
    ).first()
    scaled_features = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(log_means, stats)
    ]
    num_clusters = min(
        num_profiles, complete_means.select(scaled_features).distinct().count()
    )
    if num_clusters < 2:
        return complete_means.withColumn("profile_no", F.lit(0))
    training_data = complete_means.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="profile_no") for seed in SEEDS
    ]
    models = run_concurrently(
        training_data.sparkSession,
        lambda estimator: estimator.fit(training_data),
        estimators,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def describe_profiles(assigned: DataFrame) -> DataFrame:
    """Return each profile's location count and its centroid in the original units."""
    centroid = [F.expm1(F.avg(F.log1p(name))).alias(name) for name in MAIN_POLLUTANTS]
    return assigned.groupBy("profile_no").agg(
        F.count("*").alias("locations"), *centroid
    )
