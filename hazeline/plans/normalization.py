"""Normalise the legacy flat export, with pre- and post-normalisation checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import normalization
from hazeline.operators.joins import union_by_name
from hazeline.sources.schemas import get_column_names
from hazeline.sources.store import TableWrite, open_store, open_tables

# The decomposition to test for each table: (join key, left columns, right columns).
CANDIDATE_SPLITS = {
    "subscriptions": ("user_id", ["location_id"], ["subscribed_at"]),
    "alerts": ("alert_id", ["user_id", "location_id"], ["pollutant_id", "rec_id"]),
}


def normalize_flat(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split the flat export into the tables ``flat_users``, ``flat_locations`` and so on.

    Returns the union of the five written tables, each row with the variant count for its id.
    """
    store = open_store(spark, data_dir, store_dir)
    entities = normalization.split_entities(store["flat_records"])
    store.publish(*[TableWrite(f"flat_{name}s", df) for name, df in entities.items()])
    stored_entities = {name: store[f"flat_{name}s"] for name in entities}
    combined_df = normalization.union_with_variant_counts(stored_entities)
    return combined_df.select("entity", *get_column_names("flat_records"), "variants")


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find update anomalies in the flat export: ids with more than one set of dependent values."""
    flat_df = open_tables(spark, data_dir)["flat_records"]
    return union_by_name(
        normalization.dependency_violations(flat_df, determinant, dependents)
        for determinant, dependents in normalization.FUNCTIONAL_DEPENDENCIES.items()
    )


def redundancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each entity repeats in the flat export, and which determinants are keys."""
    flat_df = open_tables(spark, data_dir)["flat_records"]
    determinants = [
        *[[name] for name in normalization.FUNCTIONAL_DEPENDENCIES],
        normalization.FLAT_KEY,
    ]
    return union_by_name(
        normalization.measure_redundancy(flat_df, columns) for columns in determinants
    )


def dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies for every column pair in the flat export."""
    return normalization.discover_dependencies(
        open_tables(spark, data_dir)["flat_records"]
    )


def lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether joining the five entity tables reproduces the flat export exactly."""
    return normalization.lossless_join_check(
        open_tables(spark, data_dir)["flat_records"]
    )


def join_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether subscriptions or alerts can be decomposed and rejoined without spurious rows."""
    tables = open_tables(spark, data_dir)
    results = {
        name: normalization.check_join_dependency(tables[name], *split)
        for name, split in CANDIDATE_SPLITS.items()
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
