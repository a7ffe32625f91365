"""Next-day PM2.5 forecasts per location: daily mean and breach probability."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.air import is_breach
from hazeline.models import fitting
from hazeline.session import checkpoint

# A reading's weight in the evening level decays by a factor of e per this many hours to midnight.
EVENING_DECAY_HOURS = 4

# Risks are rounded to this many decimal places when computing ROC AUC.
RISK_PLACES = 4


def build_daily_features(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Build end-of-day features and ``next_day`` labels per location and day with PM2.5 data.

    Pollution drifts but reverts to the location's usual level, so the features are the daily
    mean, the evening level and the location's running mean, all on a log scale. Readings are
    aggregated by day before any window is applied, so each window has one row per calendar day.
    """
    pm25 = fitting.filter_plausible_readings(
        readings.dropna(subset="reading_time"), pollutants, ["pm25"]
    )
    hour = F.hour("reading_time") + F.minute("reading_time") / 60
    recency_weight = F.exp(hour / EVENING_DECAY_HOURS)
    daily_stats = pm25.groupBy(
        "location_id", F.col("reading_time").cast("date").alias("day")
    ).agg(
        F.avg("level").alias("mean"),
        (F.sum(F.log1p("level") * recency_weight) / F.sum(recency_weight)).alias(
            "log_evening"
        ),
        F.min("safe_threshold").cast("double").alias("limit"),
        F.bool_or(is_breach()).alias("breached"),
    )
    window = Window.partitionBy("location_id").orderBy("day")
    next_day = F.date_add("day", 1)

    def get_next_day_value(column: str) -> Column:
        return F.when(
            F.lead("day").over(window) == next_day, F.lead(column).over(window)
        )

    features = {
        "log_mean": F.log1p("mean"),
        "log_usual": F.avg(F.log1p("mean")).over(window),
    }
    labels = {
        "next_mean": get_next_day_value("mean"),
        "next_breached": get_next_day_value("breached"),
    }
    return checkpoint(
        daily_stats.withColumns({**features, "next_day": next_day, **labels})
    )


def forecast_means(
    daily_features: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast daily means from ``start_date`` to ``end_date``, training on earlier days."""
    training_data = daily_features.where(F.col("next_day") < F.lit(start_date)).dropna(
        subset="next_mean"
    )
    log_forecast = fitting.fit_linear(training_data, _features(), F.log1p("next_mean"))
    if log_forecast is None:
        log_forecast = F.col("log_mean")
    return daily_features.where(F.col("next_day").between(start_date, end_date)).select(
        "location_id",
        F.col("next_day").alias("forecast_date"),
        F.col("mean").alias("previous_mean"),
        F.col("next_mean").alias("actual_mean"),
        fitting.level_from_log(log_forecast).alias("forecast_mean"),
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compare the forecast error with a persistence baseline (the previous day's mean)."""
    predictions = {
        "model_error": F.col("forecast_mean"),
        "baseline_error": F.col("previous_mean"),
    }
    return fitting.build_error_report(forecasts, "actual_mean", predictions)


def breach_risks(
    daily_features: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict the breach probability for each day in the range that follows a breach-free day.

    A logistic regression is trained on the days before ``start_date``, with features relative to
    the limit. A location without a limit has zero risk.
    """
    clean_days = daily_features.where("not breached")
    log_limit = F.log1p(F.greatest("limit", F.lit(0.0)))
    margins = [feature - log_limit for feature in _features()]
    history = clean_days.where(F.col("next_day") < F.lit(start_date))
    training_data = history.dropna(subset=["next_breached", "limit"])
    log_odds = fitting.fit_linear(
        training_data, margins, F.col("next_breached"), family="binomial"
    )
    if log_odds is None:
        log_odds = sum(margins)
    return clean_days.where(F.col("next_day").between(start_date, end_date)).select(
        "location_id",
        F.col("next_day").alias("warning_date"),
        F.col("next_breached").alias("did_breach"),
        F.when(F.isnull("limit"), 0.0)
        .otherwise(1 / (1 + F.exp(-log_odds)))
        .alias("risk"),
    )


def ranking_quality(risks: DataFrame) -> DataFrame:
    """Compute ROC AUC: the fraction of (breach, no breach) pairs where the breach ranks higher.

    Pairs are counted from a histogram of the risks, which has a bounded number of bins.
    """
    histogram = risks.groupBy(F.round("risk", RISK_PLACES).alias("risk")).agg(
        F.count_if("did_breach").alias("breaches"),
        F.count_if(~F.col("did_breach")).alias("clean"),
    )

    def accumulate_bin(acc: Column, risk_bin: Column) -> Column:
        concordant_pairs = risk_bin["breaches"] * (acc["clean"] + risk_bin["clean"] / 2)
        return F.struct(
            (acc["clean"] + risk_bin["clean"]).alias("clean"),
            (acc["won"] + concordant_pairs).alias("won"),
        )

    initial = F.struct(F.lit(0.0).alias("clean"), F.lit(0.0).alias("won"))
    totals = F.aggregate(
        F.sort_array(F.collect_list(F.struct(*histogram.columns))),
        initial,
        accumulate_bin,
    )
    return histogram.agg(
        F.coalesce(F.sum("breaches"), F.lit(0)).alias("breach_days"),
        F.coalesce(F.sum("clean"), F.lit(0)).alias("clean_days"),
        F.try_divide(totals["won"], totals["clean"] * F.sum("breaches")).alias(
            "area_under_roc"
        ),
    )


def _features() -> list[Column]:
    return [F.col(name) for name in ("log_mean", "log_evening", "log_usual")]
