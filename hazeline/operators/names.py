"""Canonical spellings and display labels for city and pollutant names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import loose
from hazeline.operators.joins import join_summary


def normalize_spellings(df: DataFrame, column: str) -> DataFrame:
    """Replace names that differ only in case or accents with the variant that sorts first."""
    keyed = df.withColumn("_name", loose(column))
    canonical_names = keyed.groupBy("_name").agg(F.min(column).alias(column))
    return join_summary(keyed.drop(column), canonical_names, "_name").drop("_name")


def get_canonical_city_names(locations: DataFrame) -> DataFrame:
    """Return (location_id, city_name), treating locations with the same name as one city."""
    return normalize_spellings(
        locations.select("location_id", "city_name"), "city_name"
    )


def get_canonical_pollutant_names(pollutants: DataFrame) -> DataFrame:
    """Return (pollutant_id, pollutant_name), with one name for a pollutant's old and new ids."""
    return normalize_spellings(
        pollutants.select("pollutant_id", "pollutant_name"), "pollutant_name"
    )


def with_display_label(locations: DataFrame) -> DataFrame:
    """Add ``display_label`` as "City, State", or just the city if the state is null or empty."""
    label = F.concat_ws(", ", "city_name", F.nullif("state_name", F.lit("")))
    return locations.withColumn("display_label", label)
