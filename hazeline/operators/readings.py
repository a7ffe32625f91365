"""Deduplication, filtering and upserts for the readings table."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.air import is_pollutant
from hazeline.functions.times import DAY, is_recent
from hazeline.operators.joins import (
    split_by_bloom_filter,
    split_candidate_duplicates,
    sparse_join,
)
from hazeline.operators.ranking import get_first_per_key, prefilter_top_n
from hazeline.session import checkpoint
from hazeline.sources.schemas import NATURAL_KEY, get_column_names

# Columns that describe the measurement itself, excluding the ingestion timestamp.
MEASUREMENT_COLUMNS = [
    "reading_id",
    "reading_time",
    "reading_value",
    "location_id",
    "pollutant_id",
]


def filter_by_pollutant(
    readings: DataFrame, pollutants: DataFrame, name: str
) -> DataFrame:
    """Return readings whose pollutant name matches ``name``, case-insensitively."""
    return readings.join(
        pollutants.where(is_pollutant(name)), "pollutant_id", "left_semi"
    )


def with_safe_threshold(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Add the current ``safe_threshold`` to each reading, dropping unknown pollutants."""
    return readings.join(
        pollutants.select("pollutant_id", "safe_threshold"), "pollutant_id"
    )


def join_dimensions(
    readings: DataFrame, locations: DataFrame, pollutants: DataFrame
) -> DataFrame:
    """Inner join readings to locations and pollutants to add names, unit and safe threshold."""
    location_names = locations.select("location_id", "city_name", "state_name")
    return (
        readings.join(pollutants, "pollutant_id")
        .join(location_names, "location_id")
        .select(
            *MEASUREMENT_COLUMNS,
            "city_name",
            "state_name",
            "pollutant_name",
            "unit",
            "safe_threshold",
        )
    )


def recent(readings: DataFrame, now: datetime, period: timedelta = DAY) -> DataFrame:
    """Return readings measured within ``period`` before ``now``, plus any future-dated ones."""
    return readings.where(is_recent(F.col("reading_time"), now, period))


def filter_above_level(
    readings: DataFrame, level: Decimal, pollutant_id: str | None = None
) -> DataFrame:
    """Return readings strictly above ``level``, regardless of unit."""
    if pollutant_id is not None:
        readings = readings.where(F.col("pollutant_id") == pollutant_id)
    return readings.where(F.col("reading_value") > F.lit(level))


def has_complete_key() -> Column:
    """Check that a reading's location, pollutant and time are non-null, as merging requires."""
    return F.expr(" and ".join(f"{name} is not null" for name in NATURAL_KEY))


def get_first_versions(readings: DataFrame) -> DataFrame:
    """Return the first received version of each reading. Only this version can raise an alert."""
    return get_first_per_key(readings, _version_key(), ["received_at", "reading_id"])


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the most recently received version of each reading."""
    return get_first_per_key(
        readings, _version_key(), [F.desc("received_at"), F.desc("reading_id")]
    )


def split_duplicate_candidates(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into those that may have multiple versions and the majority known to be unique."""
    return split_candidate_duplicates(readings, _version_key())


def get_latest_per_key(
    readings: DataFrame, key: list[str], *tiebreakers: str
) -> DataFrame:
    """Return the latest version of the most recently measured reading per key.

    Ties on reading time are broken by the ``tiebreakers`` columns, in descending order. Only
    candidates for the latest reading are materialised and sorted.
    """
    order = [
        F.desc(name)
        for name in ("reading_time", *tiebreakers, "received_at", "reading_id")
    ]
    candidates = prefilter_top_n(
        readings.dropna(subset="reading_time"), key, "reading_time", 1
    )
    return get_first_per_key(checkpoint(candidates), key, order)


def compute_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to write when upserting ``incoming`` into ``existing`` by natural key.

    ``incoming`` must have one row per key. Every matching existing row is 'updated': it takes the
    new value and keeps its ``reading_id`` and ``received_at``. Unmatched incoming rows, including
    any with a null in the key, are 'inserted'. Extra columns of ``incoming`` are passed through.

    ``existing`` is read once and checkpointed, so prefilter it to the rows that may match.
    ``incoming`` is read once for updates and once for inserts each time the result is computed, so
    materialise it. Materialise the result as well if it is used more than once.
    """
    preserved_columns = ["reading_id", "received_at"]
    existing_rows = checkpoint(existing.select(*NATURAL_KEY, *preserved_columns))
    existing_keys = checkpoint(existing_rows.select(NATURAL_KEY).distinct())
    update_candidates, _ = split_by_bloom_filter(
        incoming.drop(*preserved_columns), existing_keys
    )
    # An inner join, unlike an outer join, can be split when an existing key is heavily skewed.
    updated = existing_rows.join(update_candidates, NATURAL_KEY).withColumn(
        "action", F.lit("updated")
    )
    inserted = sparse_join(incoming, existing_keys, NATURAL_KEY, "left_anti")
    return updated.unionByName(inserted.withColumn("action", F.lit("inserted")))


def merge_with_actions(
    existing: DataFrame, upserts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the full table after the merge, with each row marked 'kept', 'updated' or 'inserted'.

    ``upserts`` is the output of ``compute_upserts``. Its ``extra_columns`` are included in the
    result and are null for 'kept' rows.
    """
    join_key = ["reading_id", *NATURAL_KEY]
    updated_keys = upserts.where(F.col("action") == "updated").select(join_key)
    unchanged = sparse_join(existing, updated_keys, join_key, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    changed = upserts.select(*get_column_names("readings"), "action", *extra_columns)
    return changed.unionByName(unchanged, allowMissingColumns=True)


def _version_key() -> list[Column | str]:
    """Return the key shared by all versions of a reading. Readings with a null time are unique."""
    return [*NATURAL_KEY, F.when(F.col("reading_time").isNull(), F.col("reading_id"))]
