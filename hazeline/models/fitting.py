"""Shared model utilities: input filtering and linear models whose predictions run in the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.air import PM25, is_pollutant

# The six pollutants that every station should measure, keyed by level column name.
MAIN_POLLUTANTS = {
    "pm25": PM25,
    "pm10": "PM10",
    "no2": "NO2",
    "co": "CO",
    "o3": "O3",
    "so2": "SO2",
}

# Values outside this range are sensor errors and are excluded from training.
LOWEST_LEVEL, HIGHEST_LEVEL = 0, 1000

# A minimal ridge penalty keeps the fit well-defined when features are collinear or constant.
_RIDGE_PENALTY = 1e-4


def filter_plausible_readings(
    readings: DataFrame,
    pollutants: DataFrame,
    substances: Sequence[str] = tuple(MAIN_POLLUTANTS),
) -> DataFrame:
    """Return in-range readings of the given main pollutants that have a location.

    Adds ``substance``, ``level`` and ``safe_threshold`` columns.
    """
    substance = F.coalesce(
        *[F.when(is_pollutant(MAIN_POLLUTANTS[key]), key) for key in substances]
    )
    lookup = pollutants.select(
        "pollutant_id", "safe_threshold", substance.alias("substance")
    )
    return (
        readings.dropna(subset="location_id")
        .where(F.col("reading_value").between(LOWEST_LEVEL, HIGHEST_LEVEL))
        .join(lookup.dropna(subset="substance"), "pollutant_id")
        .withColumn("level", F.col("reading_value").cast("double"))
    )


def pivot_mean_levels(readings: DataFrame, group_keys: list[str]) -> DataFrame:
    """Pivot to one row per group, with a mean level column for each main pollutant."""
    # Sum integer hundredths so that the mean does not depend on row order.
    hundredths = (F.col("reading_value") * 100).cast("long")
    means = [
        (F.avg(F.when(F.col("substance") == name, hundredths)) / 100).alias(name)
        for name in MAIN_POLLUTANTS
    ]
    return readings.groupBy(group_keys).agg(*means)


def fit_linear(
    examples: DataFrame,
    features: Sequence[Column],
    target: Column,
    family: str = "gaussian",
) -> Column | None:
    """Fit a generalised linear model and return its linear predictor as a column expression.

    Returns None if the target has fewer than two distinct values, since there is nothing to fit.
    """
    training = examples.select(
        F.array(*features).alias("x"), target.cast("double").alias("label")
    )
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(training.withColumn("features", array_to_vector(F.col("x"))))
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def level_from_log(log_level: Column) -> Column:
    """Invert ``log1p`` and clamp the result to the plausible range."""
    return F.least(
        F.greatest(F.expm1(log_level), F.lit(LOWEST_LEVEL)), F.lit(HIGHEST_LEVEL)
    )


def build_error_report(
    df: DataFrame, actual: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the count of ``actual`` and each prediction's mean absolute error."""
    errors = [
        F.avg(F.abs(pred - F.col(actual))).alias(name)
        for name, pred in predictions.items()
    ]
    return df.agg(F.count(actual).alias("test_rows"), *errors)
