"""Database constraints implemented as whole-table checks that return the violating rows."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import air
from hazeline.functions.text import get_matching_labels, loose
from hazeline.operators.accounts import UNIQUE_COLUMNS
from hazeline.operators.joins import (
    split_candidate_duplicates,
    sparse_join,
    union_by_name,
)
from hazeline.session import checkpoint
from hazeline.sources.exports import TIMESTAMP_FORMAT_OPTIONS
from hazeline.sources.schemas import (
    CORE_TABLES,
    NATURAL_KEY,
    PARENT_TABLE,
    TableProvider,
)

# Columns of an unpivoted foreign key reference: the column name and the referenced id.
_REFERENCE_COLUMNS = ["_column", "_id"]


def find_duplicate_keys(
    df: DataFrame, key_cols: list[str], ignore_spelling: bool = False
) -> DataFrame:
    """Return duplicate key values with their ``row_count``, ignoring keys that contain a null.

    With ``ignore_spelling``, the comparison is case- and accent-insensitive, and the
    lexicographically smallest variant is reported.
    """
    non_null_rows = df.dropna(subset=key_cols)
    row_count = F.count("*").alias("row_count")
    if ignore_spelling:
        key_counts = non_null_rows.groupBy(*map(loose, key_cols)).agg(
            row_count, *[F.min(c).alias(c) for c in key_cols]
        )
    else:
        key_counts = (
            split_candidate_duplicates(non_null_rows, key_cols)[0]
            .groupBy(key_cols)
            .agg(row_count)
        )
    return key_counts.where(F.col("row_count") > 1).select(*key_cols, "row_count")


def find_orphans(
    child: DataFrame, parent: DataFrame, foreign_key: str | list[str]
) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in ``parent``."""
    return child.dropna(subset=foreign_key).join(parent, foreign_key, "left_anti")


def find_check_violations(
    df: DataFrame, rule_name: str, condition: Column
) -> DataFrame:
    """Return the rows where ``condition`` is false. Rows where it is null pass the check."""
    return df.where(~condition).withColumn("rule_name", F.lit(rule_name))


def find_unique_violations(
    readings: DataFrame, users: DataFrame, flat_table: DataFrame
) -> DataFrame:
    """Return the duplicate values of all unique keys in a single DataFrame."""
    duplicates_by_rule = {
        "reading_key": find_duplicate_keys(readings, NATURAL_KEY),
        "flat_key": find_duplicate_keys(flat_table, ["user_id", "reading_id"]),
        **{
            column: find_duplicate_keys(users, [column], ignore_spelling=True)
            for column in UNIQUE_COLUMNS
        },
    }
    key_cols = ["key_1", "key_2", "key_time"]
    return union_by_name(
        df.toDF(*key_cols[: len(df.columns) - 1], "row_count").withColumn(
            "rule_name", F.lit(rule)
        )
        for rule, df in duplicates_by_rule.items()
    ).select("rule_name", *key_cols, "row_count")


def foreign_key_violations(tables: TableProvider) -> DataFrame:
    """Return every foreign key value in the core tables that references a missing row."""
    return union_by_name(
        find_orphans(tables[table_name], tables[PARENT_TABLE[column]], column).select(
            F.lit(table_name).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col(next(key_col for key_col in table.key if key_col != column)).alias(
                "child_id"
            ),
            F.col(column).alias("missing_id"),
        )
        for table_name, table in CORE_TABLES.items()
        for column in table.foreign_keys
    )


def with_index_pollutant(pollutants: DataFrame) -> DataFrame:
    """Append the pollutant row for the air quality index, unless its id already exists."""
    values = [air.INDEX_ID, air.INDEX_NAME, air.INDEX_UNIT, air.INDEX_LIMIT]
    literals = [
        F.lit(value).cast(field.dataType)
        for value, field in zip(values, pollutants.schema)
    ]
    match_count = pollutants.agg(
        F.count_if(F.col("pollutant_id") == air.INDEX_ID).alias("rows")
    )
    return pollutants.union(match_count.where("rows = 0").select(literals))


def find_invalid_rows(
    table_name: str, df: DataFrame, parent_tables: TableProvider
) -> DataFrame:
    """Return the core table rows that cannot be loaded, each with the ``rules`` it violates.

    ``parent_tables`` holds the parents as they will be stored, so rejections cascade to child
    rows. Among rows that share a unique key, only the first passes the uniqueness check.
    """
    flagged = candidates = _find_candidate_violations(table_name, df, parent_tables)
    for rule, (key_cols, precedence) in _unique_keys(table_name).items():
        flagged = _flag_duplicates(flagged, candidates, key_cols, precedence, rule)
    rules = {
        rule: F.col(rule)
        for rule in [*_unique_keys(table_name), *_foreign_keys(table_name)]
    }
    return flagged.where(_any_of(rules)).select(
        *df.columns, get_matching_labels(rules).alias("rules")
    )


def format_rejections(table_name: str, invalid_rows: DataFrame) -> DataFrame:
    """Convert ``find_invalid_rows`` output to a common schema: table name, JSON row and rules."""
    row_json = F.to_json(
        F.struct(*CORE_TABLES[table_name].columns), TIMESTAMP_FORMAT_OPTIONS
    )
    return invalid_rows.select(
        F.lit(table_name).alias("table_name"), row_json.alias("row"), "rules"
    )


def _unique_keys(table_name: str) -> dict[str, tuple[list[Column], Column]]:
    """Map each uniqueness rule to its key columns and the sort key that ranks duplicates."""
    if table_name == "app_users":
        return {
            f"repeated_{column}": ([loose(column)], F.col("user_id"))
            for column in UNIQUE_COLUMNS
        }
    if table_name == "readings":
        arrival_order = F.struct("received_at", "reading_id")
        return {
            "repeated_reading_key": (
                [F.col(column) for column in NATURAL_KEY],
                arrival_order,
            )
        }
    return {}


def _foreign_keys(table_name: str) -> dict[str, str]:
    """Map each referential integrity rule to its foreign key column."""
    return {
        f"unknown_{column}": column for column in CORE_TABLES[table_name].foreign_keys
    }


def _any_of(flags: Iterable[str]) -> Column:
    return reduce(operator.or_, map(F.col, flags), F.lit(False))


def _find_candidate_violations(
    table_name: str, df: DataFrame, parent_tables: TableProvider
) -> DataFrame:
    """Return a subset of ``df`` that includes all orphans (flagged) and all duplicate-key rows.

    Only readings have both foreign and unique keys. One pass selects the few rows that may violate
    either constraint, and uniqueness is then checked on a checkpoint of those rows.
    """
    foreign_keys = _foreign_keys(table_name)
    if not foreign_keys:
        return df
    references = df.unpivot([], [*foreign_keys.values()], *_REFERENCE_COLUMNS)
    if table_name != "readings":
        return _flag_orphans(table_name, df, references.distinct(), parent_tables)
    reference_counts = checkpoint(references.groupBy(_REFERENCE_COLUMNS).count())
    row_count = (reference_counts.agg(F.sum("count")).first()[0] or 0) // len(
        foreign_keys
    )
    flagged = _flag_orphans(
        table_name, df, reference_counts.select(_REFERENCE_COLUMNS), parent_tables
    )
    non_null_rows = df.dropna(subset=NATURAL_KEY)
    is_orphan = _any_of(foreign_keys)
    candidates, _ = split_candidate_duplicates(
        flagged, NATURAL_KEY, among=non_null_rows, count=row_count, keep=is_orphan
    )
    return checkpoint(candidates)


def _flag_duplicates(
    df: DataFrame,
    candidates: DataFrame,
    key_cols: list[Column],
    precedence: Column,
    flag_col: str,
) -> DataFrame:
    key_exprs = {f"_key_{i}": column for i, column in enumerate(key_cols)}
    duplicate_keys = checkpoint(
        candidates.withColumns(key_exprs)
        .dropna(subset=[*key_exprs])
        .groupBy(*reversed(key_exprs))
        .agg(F.min(precedence).alias("_first"), F.count("*").alias("_claims"))
        .where("_claims > 1")
    )
    joined = sparse_join(
        df.withColumns(key_exprs), duplicate_keys, [*key_exprs], "left"
    )
    return joined.select(*df.columns, (precedence > F.col("_first")).alias(flag_col))


def _flag_orphans(
    table_name: str, df: DataFrame, references: DataFrame, parent_tables: TableProvider
) -> DataFrame:
    """Flag orphans via distinct references, so a large parent causes no shuffle of ``df``."""
    foreign_keys = _foreign_keys(table_name)
    parent_keys = union_by_name(
        parent_tables[PARENT_TABLE[column]]
        .select(F.lit(column), column)
        .toDF(*_REFERENCE_COLUMNS)
        for column in foreign_keys.values()
    )
    missing_references = checkpoint(
        find_orphans(references, parent_keys, _REFERENCE_COLUMNS)
    )
    for rule, column in foreign_keys.items():
        missing_ids = missing_references.where(F.col("_column") == column).select(
            F.col("_id").alias(column)
        )
        df = sparse_join(
            df, missing_ids.withColumn(rule, F.lit(True)), [column], "left"
        )
    return df
