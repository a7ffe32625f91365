"""Constants and helpers shared by the batch jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import fits_broadcast, split_by_bloom_filter
from hazeline.sources.parts import collect_distinct_days
from hazeline.sources.schemas import NATURAL_KEY, WORKING_TABLES
from hazeline.sources.store import Store

# UTC cutoff of the service's exported history. Jobs use it as the default ``now`` so that
# reports on the exports are reproducible. The CLI passes the current time.
EXPORTED_AT = datetime(2025, 4, 1)


def only(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters whose value is None."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(F.col(column) == value)
    return df


def read_matching_history(
    store: Store, incoming_df: DataFrame, *table_names: str
) -> list[DataFrame]:
    """Read from each table a superset of the rows whose natural key is in ``incoming_df``.

    ``incoming_df`` should be materialised. Only the days it covers are scanned, so batch loads do
    not slow down as history grows. If its keys are small enough to broadcast, non-matching rows
    are dropped on read without a shuffle. Otherwise, two Bloom filters drop most of them.
    The first uses only location and time: a location reports its pollutants together, so this
    filter stays selective when a large batch saturates the full-key filter.
    """
    in_use_flags = [
        name not in WORKING_TABLES or name in store.written_tables()
        for name in table_names
    ]
    if not any(in_use_flags):
        return [store[name] for name in table_names]
    keys_df = incoming_df.select(NATURAL_KEY)
    days = collect_distinct_days(incoming_df, "reading_time")
    history_dfs = [store.read(name, days) for name in table_names]

    def apply_bloom_filters(df: DataFrame) -> DataFrame:
        candidates_df, _ = split_by_bloom_filter(df, keys_df.drop("pollutant_id"))
        return split_by_bloom_filter(candidates_df, keys_df)[0]

    if not fits_broadcast(keys_df):
        return [
            apply_bloom_filters(df) if in_use else df
            for df, in_use in zip(history_dfs, in_use_flags)
        ]
    return [
        df.join(F.broadcast(keys_df), NATURAL_KEY, "left_semi") for df in history_dfs
    ]
