"""Helpers for DataFrames with arbitrary schemas and possible duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.ranking import with_global_row_number
from hazeline.session import checkpoint

ROW_STRUCT_COLUMN = "row"


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in the ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    columns = [column.alias(name) for name, column in temp_columns.items()]
    return rows.select(F.struct("*").alias(ROW_STRUCT_COLUMN), *columns)


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``nest_columns``, adding or overwriting ``result_columns``."""
    row_struct = F.col(ROW_STRUCT_COLUMN)
    for name, column in result_columns.items():
        row_struct = row_struct.withField(name, column)
    return rows.select(row_struct.alias(ROW_STRUCT_COLUMN)).select(
        f"{ROW_STRUCT_COLUMN}.*"
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order_by``, breaking ties to avoid partition skew."""
    unique_df = checkpoint(rows.withColumn("_tie", F.monotonically_increasing_id()))
    return with_global_row_number(unique_df, [*order_by, "_tie"], output_col).drop(
        "_tie"
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))
