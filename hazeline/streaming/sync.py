"""Streaming version of the sync job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.joins import union_by_name
from hazeline.plans.sync import plan_alerts, plan_load
from hazeline.sources.landing import LandingZone
from hazeline.sources.schemas import NATURAL_KEY
from hazeline.sources.store import TableWrite, Store, open_store
from hazeline.streaming.runner import BACKFILL_BATCHES, StreamJob


def load_responses(store: Store, responses: DataFrame) -> list[TableWrite]:
    """Plan writes to upsert readings, quarantine invalid records and alert on new breaches."""
    load_plan = plan_load(store, responses)
    return [*load_plan.outputs, *plan_alerts(store, load_plan.breaches)[1]]


SYNC_JOB = StreamJob(
    "sync", "payloads", "15 minutes", load_responses, order="fetch_seq"
)


def follow_sync(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    once: bool = False,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Ingest responses that arrive as Parquet or JSON Lines, every 15 minutes or once."""
    landing = LandingZone(landing_dir, file_format=file_format)
    return SYNC_JOB.start(open_store(spark, data_dir, store_dir), landing, once)


def stream_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the response log and return each written reading with its alert count."""
    store = SYNC_JOB.backfill(open_store(spark, data_dir, store_dir), batches)
    return (
        union_by_name([store["sync_ledger"], store["alerted_breaches"]])
        .groupBy(NATURAL_KEY)
        .agg(
            F.max_by("reading_value", "arrival").alias("reading_value"),
            F.coalesce(F.sum("alert_count"), F.lit(0)).alias("alert_count"),
        )
    )
