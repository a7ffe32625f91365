"""Detect sensor faults and distinguish them from real pollution events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.air import DANGER_LEVEL, INDEX_ID, is_breach
from hazeline.functions.times import hour_start
from hazeline.models.fitting import HIGHEST_LEVEL
from hazeline.operators.joins import broadcast_if_small, join_summary
from hazeline.operators.readings import with_safe_threshold
from hazeline.session import checkpoint
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY

# Robust z-score above which a reading is a spike.
SPIKE_SCORE_THRESHOLD = 6.0

# Lower bound on the spread: weather alone causes about this much variation, even in stable series.
MIN_SPREAD = 0.25

# A sensor is stuck if its value is constant for this many consecutive reporting hours.
STUCK_HOURS = 6

_IQR_IN_SIGMAS = 1.349


def find_faults(
    readings: DataFrame, pollutants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return readings classified as 'negative', 'stuck' or 'spike', with their alerting impact.

    ``score`` is the robust z-score relative to the series' ``typical_level``. ``raises_alert`` and
    ``marks_danger`` flag values above the safe threshold and the danger level, respectively. The
    air quality index is excluded because it is derived rather than measured.

    Series are aggregated by hour, so a window holds at most one row per hour regardless of the
    sampling rate. Only readings in suspect hours are then classified individually.
    """
    measured_pollutants = pollutants.where(F.col("pollutant_id") != INDEX_ID)
    # Wrap the hour in a struct to make the join null-safe for readings without a timestamp.
    hour = F.struct(hour_start(F.col("reading_time")).alias("start"))
    measured = with_safe_threshold(
        readings.dropna(subset="location_id"), measured_pollutants
    ).withColumn("hour", hour)
    value = F.col("reading_value")
    hourly = measured.groupBy(*SERIES_KEY, "hour").agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )
    suspect_hours = checkpoint(
        _with_stuck_flag(_with_baseline_stats(hourly))
        .where(
            F.coalesce(
                _classify_fault(F.col("lowest")), _classify_fault(F.col("highest"))
            ).isNotNull()
        )
        .select(*SERIES_KEY, "hour", "centre", "spread", "is_stuck")
    )
    candidates = checkpoint(
        measured.join(broadcast_if_small(suspect_hours), [*SERIES_KEY, "hour"])
        .select(
            "reading_id",
            *NATURAL_KEY,
            "reading_value",
            _classify_fault(value).alias("fault"),
            F.expm1("centre").alias("typical_level"),
            _robust_z_score(value).alias("score"),
            is_breach().alias("raises_alert"),
            (value > F.lit(DANGER_LEVEL)).alias("marks_danger"),
        )
        .dropna(subset="fault")
    )
    faults = _exclude_shared_spikes(candidates).join(locations, "location_id", "left")
    return faults.select(*candidates.columns, "city_name")


def _with_baseline_stats(hourly: DataFrame) -> DataFrame:
    """Add the ``centre`` (median) and ``spread`` (scaled IQR) of each series' log levels.

    Both use the quartiles of the plausible hours, which makes them robust to faulty readings.
    """
    is_plausible = (F.col("lowest") > 0) & (F.col("highest") <= HIGHEST_LEVEL)
    log_level = F.when(is_plausible, (F.log1p("lowest") + F.log1p("highest")) / 2)
    quartiles = F.percentile_approx(log_level, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(SERIES_KEY)
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    spread = F.greatest((q3 - q1) / _IQR_IN_SIGMAS, F.lit(MIN_SPREAD))
    with_quartiles = hourly.withColumn("quartiles", quartiles)
    return with_quartiles.withColumns({"centre": median, "spread": spread}).drop(
        "quartiles"
    )


def _with_stuck_flag(hourly: DataFrame) -> DataFrame:
    """Flag hours in a constant-value run of at least ``STUCK_HOURS`` reporting hours."""
    window = Window.partitionBy(SERIES_KEY).orderBy("hour.start")
    offset = STUCK_HOURS - 1
    trailing = window.rowsBetween(-offset, 0)
    leading = window.rowsBetween(0, offset)
    is_constant = F.min("lowest").over(trailing) == F.max("highest").over(trailing)
    ends_run = is_constant & (F.count("hour.start").over(trailing) == STUCK_HOURS)
    flagged = hourly.withColumn("ends_run", ends_run)
    return flagged.withColumn("is_stuck", F.bool_or("ends_run").over(leading))


def _robust_z_score(value: Column) -> Column:
    return F.when(value >= 0, (F.log1p(value) - F.col("centre")) / F.col("spread"))


def _classify_fault(value: Column) -> Column:
    is_spike = F.coalesce(
        _robust_z_score(value) > SPIKE_SCORE_THRESHOLD, value > HIGHEST_LEVEL
    )
    return (
        F.when(value < 0, "negative")
        .when(F.col("is_stuck"), "stuck")
        .when(is_spike, "spike")
    )


def _exclude_shared_spikes(candidates: DataFrame) -> DataFrame:
    """Exclude plausible spikes reported by multiple sensors at the same location and time.

    These indicate a real event, such as a fire, rather than a sensor fault.
    """
    join_keys = ["location_id", "reading_time"]
    is_plausible_spike = (F.col("fault") == "spike") & (
        F.col("reading_value") <= HIGHEST_LEVEL
    )
    sensor_count = F.count_distinct("pollutant_id").alias("sensors")
    shared = (
        candidates.where(is_plausible_spike)
        .groupBy(join_keys)
        .agg(sensor_count)
        .where("sensors > 1")
    )
    joined = join_summary(candidates, shared, join_keys, "left")
    return joined.where(F.isnull("sensors") | ~is_plausible_spike)
