"""Air-quality index (AQI), health bands and pollutant name normalization."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import LEVEL_TYPE
from hazeline.functions.text import replace_first

PM25 = "PM2.5"

# The AQI is stored as a pollutant with this id, name, unit and alert threshold.
INDEX_ID = "pol-aqi"
INDEX_NAME = "AQI"
INDEX_UNIT = "Index"
INDEX_LIMIT = Decimal(100)
INDEX_PER_PM25 = Decimal("2.5")

# A reading above this level marks its city as a danger zone, regardless of pollutant.
DANGER_LEVEL = Decimal(100)

# The dashboard's health bands, from best to worst.
OPTIMAL = "Optimal"
MODERATE = "Moderate"
FAIR = "Fair"

# Inclusive upper bounds of the Optimal and Moderate bands, by dashboard key.
BAND_THRESHOLDS = {
    "aqi": ("50", "100"),
    "pm25": ("12", "35"),
    "pm10": ("54", "154"),
    "no2": ("53", "100"),
    "so2": ("35", "75"),
    "co": ("4.4", "9.4"),
    "o3": ("54", "70"),
}

# Maps the full gas names used in older records to dashboard keys.
GAS_ABBREVIATIONS = {
    "carbon monoxide": "co",
    "nitrogen dioxide": "no2",
    "sulfur dioxide": "so2",
    "ozone": "o3",
}

# User-facing text: a summary per band, and advice as (label, text) pairs.
BAND_SUMMARIES = {
    OPTIMAL: "Air quality is satisfactory.",
    MODERATE: "Air quality is acceptable.",
    FAIR: "Health alert: Risk is increased.",
}
CLEAN_AIR_ADVICE = (
    ("Outdoor Activities", "Perfect for all outdoor exercise."),
    ("General Advice", "No special health precautions required."),
)
POLLUTED_AIR_ADVICE = (
    ("Health Alert", "Stay indoors if sensitive."),
    ("Advice", "Avoid exertion outdoors."),
)


def air_quality_index(pm25: Column) -> Column:
    """Compute the integer AQI from a decimal PM2.5 level, rounding half up. Null maps to 0."""
    aqi = F.floor(pm25 * F.lit(INDEX_PER_PM25) + F.lit(Decimal("0.5")))
    return F.coalesce(aqi.cast("long"), F.lit(0))


def is_pollutant(name: str) -> Column:
    """Check whether ``pollutant_name`` equals ``name``, ignoring case."""
    return F.lower("pollutant_name") == name.lower()


def is_breach() -> Column:
    """Check whether ``reading_value`` exceeds ``safe_threshold``. False if either is null."""
    return F.coalesce(F.col("reading_value") > F.col("safe_threshold"), F.lit(False))


def normalize_pollutant_name(name: Column | str) -> Column:
    """Normalize a pollutant name to the provider's abbreviation, e.g. "PM2.5" to "pm25"."""
    return replace_first(F.lower(name), ".")


def dashboard_key(name: Column | str) -> Column:
    """Map any spelling of a pollutant name to its canonical dashboard key."""
    key = replace_first(normalize_pollutant_name(name), "₂", "2")
    return F.coalesce(_map_values(key, GAS_ABBREVIATIONS), key)


def get_band_thresholds(key: str) -> Column:
    """Return the two band thresholds for a dashboard key as an array literal."""
    return F.lit(list(BAND_THRESHOLDS[key])).cast(f"array<{LEVEL_TYPE}>")


def lookup_band_thresholds(key: Column) -> Column:
    """Look up the band thresholds for each row's dashboard key. Unknown keys map to null."""
    return _map_values(
        key, {name: get_band_thresholds(name) for name in BAND_THRESHOLDS}
    )


def health_band(level: Column, bounds: Column) -> Column:
    """Return a level's health band. Upper bounds are inclusive; null bounds yield Optimal."""
    return (
        F.when(level > bounds[1], FAIR)
        .when(level > bounds[0], MODERATE)
        .otherwise(OPTIMAL)
    )


def index_band(aqi: Column) -> Column:
    """Return the health band for an AQI value."""
    return health_band(aqi, get_band_thresholds("aqi"))


def band_summary(band: Column) -> Column:
    """Return the one-line summary for a health band."""
    return _map_values(band, BAND_SUMMARIES)


def band_advice(band: Column) -> Column:
    """Return a health band's advice as an array of (advice_no, advice_label, advice) structs."""

    def to_struct_array(advice: tuple[tuple[str, str], ...]) -> Column:
        structs = [
            F.struct(
                F.lit(number).alias("advice_no"),
                F.lit(label).alias("advice_label"),
                F.lit(text).alias("advice"),
            )
            for number, (label, text) in enumerate(advice, start=1)
        ]
        return F.array(*structs)

    clean = to_struct_array(CLEAN_AIR_ADVICE)
    polluted = to_struct_array(POLLUTED_AIR_ADVICE)
    return F.when(band == OPTIMAL, clean).otherwise(polluted)


def _map_values(key: Column, mapping: dict) -> Column:
    return F.coalesce(*[F.when(key == name, value) for name, value in mapping.items()])
