"""Jobs for the initial load from exports, service startup and store maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.air import INDEX_ID
from hazeline.operators import constraints
from hazeline.operators.joins import sparse_join, union_by_name
from hazeline.plans import alerts, status, sync, views
from hazeline.plans.context import EXPORTED_AT
from hazeline.session import checkpoint, run_concurrently
from hazeline.sources.exports import read_export, read_files
from hazeline.sources.schemas import CORE_TABLES, EXPORTED_TABLES
from hazeline.sources.store import TableWrite, open_store

# Tables to validate, in dependency order. Tables in the same stage do not reference each other.
VALIDATION_STAGES = (
    ("app_users", "recommendations", "readings"),
    ("subscriptions", "alerts"),
)


def database_setup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the seven core tables from the exports, enforcing unique keys and foreign keys.

    Rows that violate a constraint go to ``rejected_rows``, and rejection cascades to child rows.
    The index pollutant is added if missing. Loading raises no alerts. All tables are overwritten
    atomically, so the job can be stopped and rerun at any point. All data derived from the
    previous contents is dropped, and every stream restarts from the beginning.

    Returns each table's read, rejected and stored row counts, the last two from the written data.
    """
    store = open_store(spark, data_dir, store_dir)
    exports = {name: read_export(spark, store.exports, name) for name in CORE_TABLES}
    tables = {
        **exports,
        "pollutants": constraints.with_index_pollutant(exports["pollutants"]),
    }
    rejected_by_table = {}

    def validate_table(name: str) -> None:
        key_cols = list(CORE_TABLES[name].key)
        invalid_df = checkpoint(
            constraints.find_invalid_rows(name, tables[name], tables)
        )
        rejected_by_table[name] = constraints.format_rejections(name, invalid_df)
        tables[name] = sparse_join(
            tables[name], invalid_df[key_cols], key_cols, "left_anti"
        )

    for stage in VALIDATION_STAGES:
        run_concurrently(spark, validate_table, stage)
    outputs = {**tables, "rejected_rows": union_by_name(rejected_by_table.values())}
    store.publish(*[TableWrite(name, df) for name, df in outputs.items()], anew=True)

    def tag_rows(name: str, df: DataFrame, metric: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.lit(metric).alias("figure"))

    tagged_dfs = [
        *[tag_rows(name, df, "rows_read") for name, df in exports.items()],
        *[tag_rows(name, store[name], "rows_stored") for name in CORE_TABLES],
        store["rejected_rows"].select(
            "table_name", F.lit("rows_rejected").alias("figure")
        ),
        # Add a placeholder row per table so that empty tables appear in the result.
        spark.tvf.explode(F.lit([*CORE_TABLES])).toDF("table_name"),
    ]
    metrics = ("rows_read", "rows_rejected", "rows_stored")
    count_exprs = [
        F.count_if(F.col("figure") == metric).alias(metric) for metric in metrics
    ]
    return union_by_name(tagged_dfs).groupBy("table_name").agg(*count_exprs)


def startup_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = EXPORTED_AT,
) -> DataFrame:
    """Start the service: initialise the store, sync with alerting, and publish the serving tables.

    The dashboard and feeds are written from the synced store, and the three views are
    registered in the session. Every run starts from the exports, so restarts create no
    duplicates. Returns each location's stored reading count, alert count and latest AQI.
    """
    store = open_store(spark, data_dir, store_dir)
    database_setup(spark, data_dir, store.root)
    sync.sync_alerts(spark, store.root)
    status.dashboard_snapshot(spark, store.root)
    store = store.reopened()
    store.save("alert_feeds", alerts.alert_feed(spark, store.root))
    views.register_views(store, now)

    aqi_time = F.when(F.col("pollutant_id") == INDEX_ID, F.col("reading_time"))
    latest_aqi = F.max_by("reading_value", aqi_time).alias("latest_aqi")
    agg_exprs = F.count("*").alias("total_readings"), latest_aqi
    reading_stats_df = store["readings"].groupBy("location_id").agg(*agg_exprs)
    alert_counts_df = (
        store["alerts"].groupBy("location_id").agg(F.count("*").alias("total_alerts"))
    )
    count_cols = ["total_readings", "total_alerts"]
    return (
        store["locations"]
        .join(reading_stats_df, "location_id", "left")
        .join(alert_counts_df, "location_id", "left")
        .select("location_id", *count_cols, "latest_aqi")
        .fillna(0, count_cols)
    )


def bulk_load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    path: str,
    file_format: str = "csv",
    store_dir: str | None = None,
) -> DataFrame:
    """Overwrite a table with the CSV, JSON or Parquet files at ``path``, and return it.

    The files must match the table's declared schema. Keys are not checked, and no alert is raised.
    """
    source_df = read_files(spark, path, EXPORTED_TABLES[table].ddl, file_format)
    return open_store(spark, data_dir, store_dir).save(table, source_df)


def rewrite_table(
    spark: SparkSession, data_dir: str, table: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the small files left by repeated appends, without changing the table's data."""
    store = open_store(spark, data_dir, store_dir)
    return store.save(table, store[table])
