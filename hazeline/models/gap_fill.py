"""Impute PM2.5 from other pollutants so that missing values are not mistaken for clean air."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import timestamp_literal
from hazeline.models import fitting
from hazeline.operators.joins import join_summary
from hazeline.session import checkpoint

PREDICTORS = ("pm10", "no2", "co", "o3", "so2")

# Shrinkage prior: a location's correction gets half weight at this many observations.
LOCATION_PRIOR_ROWS = 3

# Fallback PM2.5/PM10 ratio, used when there is not enough training data to fit a model.
TYPICAL_FINE_SHARE = 0.5


def estimate_pm25(
    readings: DataFrame, pollutants: DataFrame, test_from: datetime
) -> DataFrame:
    """Return estimated and actual PM2.5 for every location and timestamp with a PM10 reading.

    Levels are roughly proportional, so the model is linear in log space, with a per-location
    intercept for the local mix of sources. It is fitted only on the 'train' split: observations
    with PM2.5 before ``test_from``. Later ones are 'test', and those without PM2.5 are 'missing'.
    """
    plausible = fitting.filter_plausible_readings(
        readings.dropna(subset="reading_time"), pollutants
    )
    split = (
        F.when(F.isnull("pm25"), "missing")
        .when(F.col("reading_time") < timestamp_literal(test_from), "train")
        .otherwise("test")
    )
    levels = fitting.pivot_mean_levels(plausible, ["location_id", "reading_time"])
    observations = checkpoint(levels.dropna(subset="pm10").withColumn("split", split))
    training = observations.where(F.col("split") == "train")

    # A level of exactly zero indicates a stuck sensor and is treated as missing.
    features = [F.log1p(F.zeroifnull(name)) for name in PREDICTORS]
    features += [(F.zeroifnull(name) == 0).cast("double") for name in PREDICTORS]
    global_prediction = fitting.fit_linear(training, features, F.log1p("pm25"))
    if global_prediction is None:
        global_prediction = F.log1p(F.col("pm10") * TYPICAL_FINE_SHARE)
    correction = F.sum(F.log1p("pm25") - global_prediction) / (
        F.count("*") + LOCATION_PRIOR_ROWS
    )
    location_corrections = training.groupBy("location_id").agg(
        correction.alias("correction")
    )
    return join_summary(
        observations, location_corrections, "location_id", "left"
    ).select(
        "location_id",
        "reading_time",
        "split",
        F.col("pm25").alias("actual_pm25"),
        fitting.level_from_log(global_prediction + F.zeroifnull("correction")).alias(
            "estimated_pm25"
        ),
    )


def quality(estimates: DataFrame) -> DataFrame:
    """Report test-split mean absolute error for the model and a training-median baseline."""
    training = estimates.where(F.col("split") == "train")
    median = training.agg(
        F.percentile_approx("actual_pm25", 0.5, accuracy=1000)
    ).scalar()
    test_df = estimates.where(F.col("split") == "test").withColumn("median", median)
    predictions = {
        "model_error": F.col("estimated_pm25"),
        "baseline_error": F.col("median"),
    }
    return fitting.build_error_report(test_df, "actual_pm25", predictions)
