"""Run streaming jobs against the store with exactly-once semantics.

Spark may replay a micro-batch after a restart. A single commit marker publishes all of a batch's
table changes along with its batch ID, so a replayed batch is either uncommitted and reprocessed,
or already committed and skipped.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.landing import (
    LandingZone,
    land_unordered_batches,
    land_ordered_batches,
)
from hazeline.sources.store import TableWrite, Store

BACKFILL_BATCHES = 3

# A store allows one writer at a time, so an application's streams share one lock per store.
_LOCKS = defaultdict(Lock)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    Attributes:
        name: Identifies the job's checkpoint and progress in a store.
        source: Name of the source table.
        every: Trigger interval at which a running job polls for new files.
        step: Returns the writes for a micro-batch, given the latest store snapshot.
        aggregate: Optional streaming aggregation. If set, ``step`` receives its updated rows.
        order: Column by which batches must be in ascending order, for order-sensitive jobs.
    """

    name: str
    source: str
    every: str
    step: Callable[[Store, DataFrame], list[TableWrite]]
    aggregate: Callable[[Store, DataFrame], DataFrame] | None = None
    order: str | None = None

    def start(
        self, store: Store, landing: LandingZone, once: bool = False
    ) -> StreamingQuery:
        """Start or resume the job. With ``once``, stop after processing all available data."""
        stream_df = landing.read(store.spark, self.source)
        if self.aggregate:
            stream_df = self.aggregate(store, stream_df)
        snapshot = store

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal snapshot
            with _LOCKS[store.root]:
                snapshot = snapshot.reopened(batch_df.sparkSession)
                if snapshot.generation != store.generation:
                    raise RuntimeError(
                        f"{store.root} was set up anew; start {self.name} again"
                    )
                if not snapshot.has_batch(self.name, batch_id):
                    snapshot.publish(
                        *self.step(snapshot, batch_df), batch=(self.name, batch_id)
                    )
                elif self.aggregate:
                    # The aggregation's state only advances when its output is consumed.
                    batch_df.write.format("noop").mode("append").save()

        trigger = {"availableNow": True} if once else {"processingTime": self.every}
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self._folder(store)}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def backfill(self, store: Store, batches: int = BACKFILL_BATCHES) -> Store:
        """Run the job over the whole source table and return the updated store.

        An interrupted backfill resumes where it stopped; later backfills process only new rows.
        """
        job_dir = self._folder(store)
        if self.order:
            landing_zones = land_ordered_batches(
                store, self.source, self.order, job_dir, batches
            )
        else:
            landing_zones = land_unordered_batches(store, self.source, job_dir, batches)
        for landing in landing_zones:
            self.start(store, landing, once=True).awaitTermination()
        return store.reopened()

    def _folder(self, store: Store) -> str:
        return f"{store.root}/streams/{store.generation}/{self.name}"
