"""Landing zones: directories where new table rows arrive as files."""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import epoch_seconds
from hazeline.operators.slicing import (
    draw_sample,
    compute_quantile_boundaries,
    with_slice_id,
)
from hazeline.session import setting, generate_unique_name
from hazeline.sources.exports import FORMAT_OPTIONS, get_export_path
from hazeline.sources.schemas import TABLES, TIMESTAMP_TYPE
from hazeline.sources.store import COMPRESSION, MAX_OPEN_WRITERS_CONF, Store

# Split copied rows into small files so that each micro-batch runs across several tasks.
_COPIED_FILES_PER_BATCH = 4


class LandingZone(NamedTuple):
    """A streaming source directory. By default, each micro-batch reads all new files."""

    folder: str
    files_per_batch: int | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream files recursively from the directory, using the table's declared schema."""
        reader = spark.readStream.options(recursiveFileLookup=True, mode="FAILFAST")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        options = FORMAT_OPTIONS[self.file_format]
        return reader.load(
            str(self.folder), self.file_format, TABLES[table].ddl, **options
        )


def land_unordered_batches(
    store: Store, table: str, base_dir: str, num_batches: int
) -> Iterator[LandingZone]:
    """Land the rows added to a table since the last call, in about ``num_batches`` batches.

    An export with enough files is streamed in place, and Spark tracks which files are new.
    Otherwise, the new rows are copied to several files under ``base_dir``.
    """
    fs = store.files
    landed_dir = f"{base_dir}/landed"
    marker = f"{base_dir}/in-place/source"
    export_path = get_export_path(store.exports, table)
    is_export = table not in store.written_tables()
    num_files = fs.count_data_files(export_path)
    if (
        is_export
        and num_files >= num_batches
        and not fs.exists(landed_dir)
        and not fs.exists(marker)
    ):
        fs.create_in_new_folder(marker, export_path)
    if fs.exists(marker):
        if not is_export or fs.read_text(marker) != export_path:
            raise RuntimeError(
                f"{table} is no longer the export that was streamed; set up anew"
            )
        yield LandingZone(export_path, _compute_files_per_batch(num_files, num_batches))
        return
    new_df = _get_unlanded_rows(store, table, landed_dir)
    files_per_batch = _COPIED_FILES_PER_BATCH
    if num_rows := new_df.count():
        staging_id = generate_unique_name()
        rows_per_file = num_rows // (num_batches * files_per_batch) + 1
        writer = new_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{base_dir}/{staging_id}", compression=COMPRESSION)
        files_per_batch = _compute_files_per_batch(
            fs.count_data_files(f"{base_dir}/{staging_id}"), num_batches
        )
        fs.move(f"{base_dir}/{staging_id}", f"{landed_dir}/{staging_id}")
    if fs.exists(landed_dir):
        yield LandingZone(landed_dir, files_per_batch)


def land_ordered_batches(
    store: Store, table: str, order_column: str, base_dir: str, num_batches: int
) -> Iterator[LandingZone]:
    """Land the rows added to a table since the last call, in batches ascending by ``order_column``.

    Yields the landing zone whenever it has data to process. Rows are staged once under
    ``base_dir``, then moved into the landing zone in up to ``num_batches`` partitions. Batches
    left pending by an earlier call are processed first.
    """
    fs = store.files
    pending_dir = f"{base_dir}/waiting"
    landed_dir = f"{base_dir}/landed"

    def land_pending_partitions() -> Iterator[LandingZone]:
        partition_dirs = fs.matching(f"{pending_dir}/*/part=*")
        for partition_dir in sorted(
            partition_dirs, key=lambda path: int(path.rpartition("=")[2])
        ):
            fs.move(partition_dir, f"{landed_dir}/{generate_unique_name()}")
            yield LandingZone(landed_dir)

    if fs.exists(landed_dir):
        yield LandingZone(landed_dir)
    yield from land_pending_partitions()
    new_df = _get_unlanded_rows(store, table, landed_dir)
    sort_key = F.col(order_column)
    staging_id = generate_unique_name()
    if TABLES[table].columns[order_column] == TIMESTAMP_TYPE:
        sort_key = epoch_seconds(sort_key)
    boundaries = compute_quantile_boundaries(
        draw_sample(new_df, num_batches), sort_key, num_batches
    )
    sliced_df = with_slice_id(new_df, sort_key, boundaries, "part")
    with setting(store.spark, *MAX_OPEN_WRITERS_CONF):
        sliced_df.write.parquet(
            f"{base_dir}/{staging_id}", partitionBy="part", compression=COMPRESSION
        )
    fs.move(f"{base_dir}/{staging_id}", f"{pending_dir}/{staging_id}")
    yield from land_pending_partitions()


def _get_unlanded_rows(store: Store, table: str, landed_dir: str) -> DataFrame:
    if not store.files.exists(landed_dir):
        return store[table]
    landed_df = store.spark.read.schema(TABLES[table].ddl).parquet(f"{landed_dir}/*")
    return (
        store[table]
        .join(landed_df, list(TABLES[table].key), "left_anti")
        .select(landed_df.columns)
    )


def _compute_files_per_batch(num_files: int, num_batches: int) -> int:
    return max(
        (
            math.ceil(num_files / num_batches)
            if num_files >= num_batches**2
            else num_files // num_batches
        ),
        1,
    )
