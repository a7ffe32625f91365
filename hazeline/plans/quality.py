"""Data quality checks. The checked tables are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import audit, constraints, validation
from hazeline.operators.joins import union_by_name
from hazeline.operators.readings import MEASUREMENT_COLUMNS
from hazeline.session import run_concurrently
from hazeline.sources.schemas import CORE_TABLES
from hazeline.sources.store import open_store, open_tables


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values that violate a unique constraint."""
    tables = open_tables(spark, data_dir)
    tables_to_check = tables["readings"], tables["app_users"], tables["flat_records"]
    return constraints.find_unique_violations(*tables_to_check)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that reference a missing row."""
    return constraints.foreign_key_violations(open_tables(spark, data_dir))


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed fields that are missing, too long, non-numeric or out of range."""
    return validation.column_violations(open_tables(spark, data_dir)["change_feed"])


def check_rule(
    spark: SparkSession, data_dir: str, table: str, rule_name: str, condition: str
) -> DataFrame:
    """Return the rows of ``table`` where a SQL condition is false. A null result passes."""
    df = open_tables(spark, data_dir)[table]
    return constraints.find_check_violations(df, rule_name, F.expr(condition))


def negative_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that violate the non-negative value constraint."""
    invalid_df = check_rule(
        spark, data_dir, "readings", "chk_positive_value", "reading_value >= 0"
    )
    return invalid_df.select(*MEASUREMENT_COLUMNS, "rule_name")


def restricted_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested deletes are blocked by foreign key references."""
    tables = open_tables(spark, data_dir)
    return validation.restricted_deletes(tables["change_feed"], tables)


def stored_table_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report nulls, duplicate keys, missing values and overlong strings per core table column.

    Invalid rows are written to ``audit_findings`` along with the rules they violate.
    """
    store = open_store(spark, data_dir, store_dir)

    def audit_table(table: str) -> tuple[DataFrame, DataFrame]:
        audited_df = audit.with_rule_violations(table, store[table])
        invalid_df = constraints.format_rejections(
            table, audited_df.where(F.size("rules") > 0)
        )
        return audit.build_column_report(table, audited_df), invalid_df

    reports, findings = zip(*run_concurrently(spark, audit_table, CORE_TABLES))
    store.save("audit_findings", union_by_name(findings))
    return union_by_name(reports)
