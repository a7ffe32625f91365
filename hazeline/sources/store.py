"""Parquet table store for job output. A commit marker publishes each run's writes atomically::

    <root>/tables/<table>/<run>/part=<day or bucket>/    data files written by Spark
    <root>/published/0000000007/tables.json              all table paths; the latest is current

Calling ``spark.read.parquet`` on a table's listed directories returns exactly its rows. A run that
stops before writing its marker has no visible effect. Tables that no job has written are read from
the exports.

A store supports one writer at a time. If two jobs overlap, the one that finishes last fails and
publishes nothing.
"""

import json
import logging
from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import as_utc, timestamp_literal
from hazeline.operators.joins import union_by_name
from hazeline.session import (
    generate_shared_path,
    run_concurrently,
    setting,
    generate_unique_name,
)
from hazeline.sources.exports import read_export
from hazeline.sources.files import FileSystemClient
from hazeline.sources.parts import (
    NO_DAY,
    USER_BUCKETS,
    WHOLE,
    build_day_filter,
    get_partition_expr,
    parts_of,
)
from hazeline.sources.schemas import (
    EXPORTED_TABLES,
    INPUT_TABLES,
    TABLES,
    conform_to_schema,
)

log = logging.getLogger(__name__)

STORE_DIR_SETTING = "spark.hazeline.store.dir"
USER_BUCKETS_SETTING = "spark.hazeline.store.userBuckets"

# Most stored bytes are hexadecimal IDs, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"

# Lets a task write to several partitions concurrently instead of sorting all its rows first.
MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "40"


class TableWrite(NamedTuple):
    """A write that overwrites a whole table, or only the partitions listed in ``replaces``.

    ``laid_out`` holds additional rows that are already partitioned and need no shuffle.
    """

    table: str
    rows: DataFrame
    replaces: Collection[str] | None = None
    laid_out: DataFrame | None = None


class Store:
    """A snapshot of the tables as of when this instance was opened or last published."""

    def __init__(
        self, spark: SparkSession, root: str, exports: str | None = None, seen: int = -1
    ):
        """Open the latest version. Pass the last ``seen`` version to avoid a directory listing."""
        self.spark = spark
        self.files = FileSystemClient(spark, str(root))
        self.root = self.files.root
        if seen < 0:
            latest_path = (
                self.files.last_matching(f"{self.root}/published/[0-9]*") or "0"
            )
            seen = int(latest_path.rpartition("/")[2])
        while self.files.exists(self._marker_path(seen + 1)):
            seen += 1
        self.version = seen
        self._marker = (
            json.loads(self.files.read_text(self._marker_path(seen))) if seen else {}
        )
        recorded_exports = self._marker.get("exports", self.root)
        self.exports = (
            FileSystemClient(spark, str(exports)).root if exports else recorded_exports
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.read_parts(table, None)

    @property
    def generation(self) -> str:
        """An ID that changes whenever the store is reinitialized. Stream state is scoped to it."""
        return self._marker.get("generation", "first")

    @property
    def user_buckets(self) -> int:
        """The bucket count for tables partitioned by user, fixed by the store's first run."""
        if self.version:
            return self._marker.get("user_buckets", USER_BUCKETS)
        num_buckets = int(self.spark.conf.get(USER_BUCKETS_SETTING, str(USER_BUCKETS)))
        if num_buckets < 1:
            raise ValueError(f"{USER_BUCKETS_SETTING} must be at least 1")
        return num_buckets

    def written_tables(self) -> list[str]:
        """Return the names of the tables that jobs have written."""
        return sorted(self._marker.get("tables", {}))

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a written table's Parquet directories, optionally limited to ``partitions``."""
        paths_by_partition = self._parts(table)
        selected = paths_by_partition if partitions is None else partitions
        return [
            path
            for partition in selected
            for path in paths_by_partition.get(partition, [])
        ]

    def parts_of(self, table: str, rows: DataFrame) -> list[str] | None:
        """Return the table partitions that ``rows`` belong to, or None for the whole table."""
        return parts_of(table, rows, self.user_buckets)

    def lay_out(self, table: str, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by a partitioned table's ``part`` column and apply its sort order.

        Tables without ``sort_by`` skip the sort, as a task can write several partitions at once.
        """
        with_part_df = rows.withColumn(
            "part", get_partition_expr(table, self.user_buckets)
        )
        rebalanced_df = with_part_df.hint("rebalance", "part")
        sort_by = TABLES[table].sort_by
        return (
            rebalanced_df.sortWithinPartitions("part", *sort_by)
            if sort_by
            else rebalanced_df
        )

    def read_parts(self, table: str, partitions: Collection[str] | None) -> DataFrame:
        """Read the given partitions of a table. Exports are unpartitioned and are read in full."""
        if table in self.written_tables():
            schema = self._marker["tables"][table]["schema"]
        elif table in EXPORTED_TABLES:
            return read_export(self.spark, self.exports, table)
        elif table in TABLES:
            schema = TABLES[table].ddl
        else:
            raise KeyError(
                f"no table {table!r} among {sorted({*TABLES, *self.written_tables()})}"
            )
        if paths := self.folders(table, partitions):
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.tvf.inline(F.array().cast(f"array<struct<{schema}>>")).limit(
            0
        )

    def read(self, table: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtering to ``days`` and pruning all other partitions."""
        if days is None:
            return self[table]
        df = self.read_parts(table, [str(day) for day in days])
        return df.where(build_day_filter(F.col(TABLES[table].time_column), days))

    def read_since(self, table: str, cutoff: datetime) -> DataFrame:
        """Read the rows timestamped after ``cutoff``, pruning partitions for earlier days."""
        first_day = str(as_utc(cutoff).date())
        partitions = [
            day for day in self._parts(table) if day != NO_DAY and day >= first_day
        ]
        df = self.read_parts(table, partitions)
        return df.where(F.col(TABLES[table].time_column) > timestamp_literal(cutoff))

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether a stream's micro-batch has already been published."""
        return batch_id <= self._marker.get("batches", {}).get(stream, -1)

    def reopened(self, spark: SparkSession | None = None) -> "Store":
        """Return the latest snapshot of this store, optionally in another session."""
        return Store(spark or self.spark, self.root, self.exports, seen=self.version)

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written table."""
        self.publish(TableWrite(table, rows))
        return self[table]

    def publish(
        self,
        *outputs: TableWrite,
        batch: tuple[str, int] | None = None,
        anew: bool = False,
    ) -> None:
        """Write each output to a new directory and commit one marker, recording any ``batch``.

        ``anew`` starts a new generation that retains only the previous one's input tables.
        """
        if len({output.table for output in outputs}) < len(outputs):
            raise ValueError("a run can write each table only once")
        run_id = "-".join([*map(str, batch or ()), generate_unique_name()])
        with setting(self.spark, *MAX_OPEN_WRITERS_CONF):
            entries = run_concurrently(
                self.spark, lambda output: self._write(output, run_id), outputs
            )
        tables, batches = self._marker.get("tables", {}), self._marker.get(
            "batches", {}
        )
        if anew:
            tables, batches = {
                name: tables[name] for name in tables.keys() & INPUT_TABLES
            }, {}
        self._write_marker(
            {
                "run": run_id,
                "exports": self.exports,
                "generation": run_id if anew else self.generation,
                "user_buckets": self.user_buckets,
                "batches": batches | dict([batch] if batch else []),
                "tables": tables
                | {output.table: entry for output, entry in zip(outputs, entries)},
            }
        )
        log.info(
            "Published %s in %s",
            ", ".join(output.table for output in outputs),
            self.root,
        )

    def _parts(self, table: str) -> dict[str, list[str]]:
        return self._marker.get("tables", {}).get(table, {}).get("parts", {})

    def _marker_path(self, version: int) -> str:
        return f"{self.root}/published/{version:010d}/tables.json"

    def _write_marker(self, marker: dict) -> None:
        try:
            self.files.create_in_new_folder(
                self._marker_path(self.version + 1), json.dumps(marker)
            )
        except FileExistsError:
            raise FileExistsError(
                f"another job has written to {self.root}; run again"
            ) from None
        self.version, self._marker = self.version + 1, marker

    def _write(self, output: TableWrite, run_id: str) -> dict:
        table = output.table
        df = conform_to_schema(output.table, output.rows)
        run_dir = f"{self.root}/tables/{table}/{run_id}"
        prepartitioned = (
            []
            if output.laid_out is None
            else [conform_to_schema(table, output.laid_out)]
        )
        if (partition_expr := get_partition_expr(table, self.user_buckets)) is None:
            union_by_name([df, *prepartitioned]).write.parquet(
                run_dir, compression=COMPRESSION
            )
            new_paths = {WHOLE: run_dir}
        else:
            for write_df in self.lay_out(table, df), *(
                x.withColumn("part", partition_expr) for x in prepartitioned
            ):
                write_df.write.parquet(
                    run_dir, "append", partitionBy="part", compression=COMPRESSION
                )
            partition_dirs = self.files.matching(f"{run_dir}/part=*")
            new_paths = {path.rpartition("=")[2]: path for path in partition_dirs}
        partitions = self._parts(table)
        replaced = set(partitions if output.replaces is None else output.replaces)
        retained = {
            name: paths for name, paths in partitions.items() if name not in replaced
        }
        updated = {
            name: [*retained.get(name, []), path] for name, path in new_paths.items()
        }
        return {"schema": df.schema.toNullable().toDDL(), "parts": retained | updated}


def open_tables(spark: SparkSession, data_dir: str) -> Store:
    """Open an export directory or a store for reading."""
    return Store(spark, data_dir)


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> Store:
    """Open the store that a job reads and writes. Exports are never modified.

    If ``data_dir`` is a store, open it directly. Otherwise treat it as exports and layer a store
    over them at ``store_dir``, falling back to ``spark.hazeline.store.dir``. If neither is set,
    the job is a trial run that writes to a new directory under ``spark.checkpoint.dir``.
    """
    source_store = open_tables(spark, data_dir)
    if not source_store.version:
        root = store_dir or spark.conf.get(STORE_DIR_SETTING, None)
        return Store(
            spark, root or generate_shared_path(spark, "trial"), exports=data_dir
        )
    if store_dir and FileSystemClient(spark, str(store_dir)).root != source_store.root:
        raise ValueError(f"{data_dir} is a store already; leave out store_dir")
    return source_store
