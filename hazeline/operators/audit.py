"""Data quality checks for the core tables: primary keys, required values and string lengths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import get_matching_labels
from hazeline.operators.constraints import find_duplicate_keys
from hazeline.operators.joins import sparse_join
from hazeline.session import checkpoint
from hazeline.sources.schemas import CORE_TABLES, MAX_ID_LENGTH, MAX_NAME_LENGTH

# Non-nullable columns, in addition to the primary key columns.
REQUIRED_COLUMNS = {
    *("pollutant_name", "rec_name", "city_name", "state_name", "latitude", "longitude"),
    *("user_name", "email", "reading_value"),
}

# Maximum lengths for columns other than plain names and ids. Descriptions are measured in bytes.
MAX_LENGTHS = {
    "sensor_id": 100,
    "email": 100,
    "unit": 20,
    "category": 50,
    "description": 65_535,
}


def with_rule_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Add ``is_repeated`` and a ``rules`` array listing each row's violations as 'rule:column'."""
    primary_key = list(CORE_TABLES[table_name].key)
    with_counts = sparse_join(
        df, checkpoint(find_duplicate_keys(df, primary_key)), primary_key, "left"
    )
    flagged = with_counts.withColumn("is_repeated", F.isnotnull("row_count")).drop(
        "row_count"
    )
    rules = {"duplicate_key": F.col("is_repeated")}
    for column in df.columns:
        rules[f"missing:{column}"] = _is_missing(table_name, column)
        rules[f"too_long:{column}"] = _is_too_long(table_name, column)
    return flagged.withColumn("rules", get_matching_labels(rules))


def build_column_report(table_name: str, flagged: DataFrame) -> DataFrame:
    """Aggregate ``with_rule_violations`` output into one row of metrics per column, in one pass."""

    def build_metrics(column: str) -> Column:
        is_key_column = F.lit(column in CORE_TABLES[table_name].key)
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.count_if(is_key_column & F.col("is_repeated")).alias("duplicate_keys"),
            F.count_if(_is_missing(table_name, column)).alias("missing_required"),
            F.max(_length(table_name, column)).alias("max_length"),
            F.count_if(_is_too_long(table_name, column)).alias("too_long"),
        )

    column_metrics = F.array(*map(build_metrics, CORE_TABLES[table_name].columns))
    return flagged.agg(column_metrics.alias("columns")).select(F.inline("columns"))


def _is_missing(table_name: str, column: str) -> Column:
    return F.lit(
        column in {*REQUIRED_COLUMNS, *CORE_TABLES[table_name].key}
    ) & F.isnull(column)


def _is_too_long(table_name: str, column: str) -> Column:
    default_max_length = MAX_NAME_LENGTH if column.endswith("_name") else MAX_ID_LENGTH
    return _length(table_name, column) > MAX_LENGTHS.get(column, default_max_length)


def _length(table_name: str, column: str) -> Column:
    if CORE_TABLES[table_name].columns[column] != "string":
        return F.lit(None).cast("int")
    return F.octet_length(column) if column == "description" else F.length(column)
