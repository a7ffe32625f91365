"""Validate submitted changes against table constraints before applying them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_decimal_text, parse_level
from hazeline.functions.text import get_matching_labels
from hazeline.operators.changes import (
    get_committed_changes,
    field_or_default,
    get_submitted_changes,
)
from hazeline.operators.constraints import find_duplicate_keys
from hazeline.operators.joins import (
    flag_matches,
    join_summary,
    filter_by_keys,
    union_by_name,
)
from hazeline.sources.schemas import (
    CORE_TABLES,
    MAX_ID_LENGTH,
    MAX_NAME_LENGTH,
    NATURAL_KEY,
    PARENT_TABLE,
    TableProvider,
    get_column_names,
)

# Maps each change feed struct to the ops that populate it and the fields to validate.
CHECKED_FIELDS = {
    "reading": (
        ("insert_reading", "upsert_reading"),
        ("reading_value", "location_id", "pollutant_id"),
    ),
    "alert": (
        ("insert_alert",),
        ("sensor_id", "pollutant_id", "user_id", "rec_id", "location_id"),
    ),
    "account": (("upsert_user",), ("user_name", "full_name", "email")),
}
REQUIRED_FIELDS = ("row_id", "reading_value", "user_name", "email")

INSERT_TARGETS = {"insert_reading": "readings", "insert_alert": "alerts"}
DELETE_TARGETS = {
    "delete_user": "app_users",
    "delete_location": "locations",
    "delete_pollutant": "pollutants",
    "delete_recommendation": "recommendations",
    "delete_reading": "readings",
}


def column_violations(feed_df: DataFrame) -> DataFrame:
    """Return each submitted field that is missing, too long, non-numeric or out of range."""
    violation_maps = []
    for struct, (ops, field_names) in CHECKED_FIELDS.items():
        fields = {
            "row_id": F.col("row_id"),
            **{name: F.col(struct)[name] for name in field_names},
        }
        rules = F.array(
            *[_check_column_rules(name, value) for name, value in fields.items()]
        )
        violation_maps.append(
            F.when(F.col("op").isin(*ops), F.map_from_arrays(F.lit([*fields]), rules))
        )
    rule_results = F.explode(F.coalesce(*violation_maps)).alias(
        "column_name", "rule_name"
    )
    return (
        feed_df.select("change_seq", "op", rule_results)
        .dropna(subset="rule_name")
        .distinct()
    )


def get_committed_inserts(feed_df: DataFrame) -> DataFrame:
    """Return the committed reading and alert inserts, flattened and deduplicated."""
    is_reading = F.col("op") == "insert_reading"
    changed_at = F.col("changed_at")
    reading_fields = {
        "reading_time": field_or_default("reading", "reading_time", changed_at),
        "raw_value": F.col("reading.reading_value"),
        "reading_value": parse_level(F.col("reading.reading_value")),
        **{name: F.col("reading")[name] for name in ("location_id", "pollutant_id")},
    }
    alert_fields = {
        "created_at": field_or_default("alert", "created_at", changed_at),
        **{name: F.col("alert")[name] for name in ("sensor_id", *PARENT_TABLE)},
    }
    payload_cols = [
        F.when(is_reading, reading_fields.get(name))
        .otherwise(alert_fields.get(name))
        .alias(name)
        for name in reading_fields | alert_fields
    ]
    metadata_cols = ["change_seq", "batch_id", "changed_at", "op", "row_id"]
    return (
        get_committed_changes(feed_df, *INSERT_TARGETS)
        .select(*metadata_cols, *payload_cols)
        .distinct()
    )


def with_rule_violations(inserts_df: DataFrame, tables: TableProvider) -> DataFrame:
    """Add a ``broken_rules`` array, empty for valid rows, to the ``get_committed_inserts`` output.

    A key conflicts if it already exists or if several inserts share it, in which case all of
    them are flagged. ``inserts_df`` is read several times; materialise it first.
    """
    stored_ids_df = union_by_name(
        _get_stored_row_ids(op, name, tables) for op, name in INSERT_TARGETS.items()
    )
    flagged_df = inserts_df
    for flag, key, stored_df in (
        ("id_taken", ["op", "row_id"], stored_ids_df),
        ("reading_key_taken", NATURAL_KEY, tables["readings"]),
    ):
        conflicts_df = union_by_name(
            [
                *filter_by_keys(inserts_df.select(key), stored_df),
                find_duplicate_keys(inserts_df, key),
            ]
        )
        conflict_keys_df = conflicts_df.groupBy(key).agg(F.lit(True).alias(flag))
        flagged_df = join_summary(flagged_df, conflict_keys_df, key, "left")
    for column, parent in PARENT_TABLE.items():
        flagged_df = flag_matches(flagged_df, tables[parent], column, f"has_{column}")

    value = F.col("reading_value")
    rules = {
        "id_missing": F.col("row_id").isNull(),
        "id_too_long": F.length("row_id") > MAX_ID_LENGTH,
        "id_taken": F.col("id_taken"),
        "reading_key_taken": F.col("reading_key_taken"),
        **{
            f"unknown_{c}": F.col(c).isNotNull() & ~F.col(f"has_{c}")
            for c in PARENT_TABLE
        },
        "sensor_id_too_long": F.length("sensor_id") > MAX_NAME_LENGTH,
        "value_unusable": (F.col("op") == "insert_reading") & value.isNull(),
        "value_negative": value < 0,
    }
    return flagged_df.select(
        *inserts_df.columns, get_matching_labels(rules).alias("broken_rules")
    )


def summarize_batch_validation(validated_df: DataFrame) -> DataFrame:
    """Count total and invalid rows per batch. A batch is accepted only if every row is valid."""
    invalid_count = F.count_if(F.size("broken_rules") > 0)
    return validated_df.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        invalid_count.alias("bad_rows"),
        (invalid_count == 0).alias("is_accepted"),
    )


def split_batches(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected batches. One invalid row rejects its whole batch."""
    failed_batches_df = (
        validated_df.where(F.size("broken_rules") > 0).select("batch_id").distinct()
    )
    accepted_df = join_summary(
        validated_df, failed_batches_df, "batch_id", "left_anti"
    ).drop("broken_rules")
    return accepted_df, join_summary(
        validated_df, failed_batches_df, "batch_id", "left_semi"
    )


def to_table_rows(inserts_df: DataFrame, op: str) -> DataFrame:
    """Filter inserts by ``op`` and project them to the target table's schema."""
    table_name = INSERT_TARGETS[op]
    column_mapping = {
        "row_id": CORE_TABLES[table_name].key[0],
        "changed_at": "received_at",
    }
    return (
        inserts_df.where(F.col("op") == op)
        .withColumnsRenamed(column_mapping)
        .select(get_column_names(table_name))
    )


def restricted_deletes(feed_df: DataFrame, tables: TableProvider) -> DataFrame:
    """Report whether each delete's target row exists and how many child rows reference it.

    Each child table is scanned once for all its foreign keys and aggregated before the shuffle.
    """
    join_keys = ["op", "row_id"]
    deletes_df = (
        get_submitted_changes(feed_df, *DELETE_TARGETS)
        .select(join_keys)
        .dropna()
        .distinct()
    )
    stored_ids_df = union_by_name(
        _get_stored_row_ids(op, name, tables) for op, name in DELETE_TARGETS.items()
    )
    delete_op_by_table = {name: op for op, name in DELETE_TARGETS.items()}

    def unpivot_foreign_keys(table_name: str) -> DataFrame:
        foreign_keys = CORE_TABLES[table_name].foreign_keys
        id_cols = [
            F.col(column).alias(delete_op_by_table[PARENT_TABLE[column]])
            for column in foreign_keys
        ]
        return tables[table_name].select(id_cols).unpivot([], None, *join_keys)

    references_df = union_by_name(
        unpivot_foreign_keys(name)
        for name, table in CORE_TABLES.items()
        if table.foreign_keys
    )
    child_counts_df = references_df.groupBy(join_keys).agg(
        F.count("*").alias("child_rows")
    )
    return (
        flag_matches(
            deletes_df,
            stored_ids_df.join(deletes_df, join_keys, "left_semi"),
            join_keys,
            "is_found",
        )
        .join(child_counts_df, join_keys, "left")
        .fillna({"child_rows": 0})
        .withColumn("is_blocked", F.col("is_found") & (F.col("child_rows") > 0))
    )


def _get_stored_row_ids(op: str, table_name: str, tables: TableProvider) -> DataFrame:
    row_id = F.col(CORE_TABLES[table_name].key[0])
    return tables[table_name].select(F.lit(op).alias("op"), row_id.alias("row_id"))


def _check_column_rules(name: str, value: Column) -> Column:
    violation = F.when(value.isNull(), "required" if name in REQUIRED_FIELDS else None)
    if name == "reading_value":
        violation = violation.when(~is_decimal_text(value), "not_numeric")
        return violation.when(parse_level(value).isNull(), "out_of_range")
    max_length = (
        MAX_ID_LENGTH if name == "row_id" or name in PARENT_TABLE else MAX_NAME_LENGTH
    )
    return violation.when(F.length(value) > max_length, "too_long")
