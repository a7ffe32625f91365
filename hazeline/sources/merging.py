"""Plan appends, merges and upserts that write only the affected partitions of a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import (
    fits_broadcast,
    split_by_bloom_filter,
    split_candidate_duplicates,
    union_by_name,
)
from hazeline.operators.ranking import get_first_per_key
from hazeline.session import checkpoint
from hazeline.sources.schemas import EXPORTED_TABLES, TABLES, conform_to_schema
from hazeline.sources.store import TableWrite, Store


def plan_append(store: Store, table: str, df: DataFrame) -> TableWrite:
    """Plan an append of ``df``. Only new rows are written, unless the table is still an export."""
    if table in EXPORTED_TABLES and table not in store.written_tables():
        return TableWrite(table, store[table].union(conform_to_schema(table, df)))
    return TableWrite(table, df, replaces=())


def plan_prepartitioned_append(store: Store, table: str, df: DataFrame) -> TableWrite:
    """Like ``plan_append``, for rows already partitioned by ``Store.lay_out``."""
    return plan_append(store, table, df.limit(0))._replace(laid_out=df)


def plan_merge(
    store: Store,
    table: str,
    upserts: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> TableWrite:
    """Plan a merge that applies ``upserts`` and ``deletes`` to the table by key.

    Both inputs contain full rows and are read several times, so materialise them if they are
    expensive to compute. Unchanged rows in a rewritten partition are copied without a shuffle.
    """
    upsert_dfs = [] if upserts is None else [conform_to_schema(table, upserts)]
    changes = union_by_name(
        upsert_dfs
        if deletes is None
        else [*upsert_dfs, conform_to_schema(table, deletes)]
    )
    is_written = table in store.written_tables()
    partitions = store.parts_of(table, changes) if is_written else None
    existing_df = store.read_parts(table, partitions)
    if partitions == [] or not (is_written or table in EXPORTED_TABLES):
        return TableWrite(table, union_by_name([existing_df, *upsert_dfs]), partitions)
    unshuffled_df, *shuffled_dfs = _exclude_keys(
        existing_df, changes.select(_key(table))
    )
    if partitions is None:
        return TableWrite(
            table, union_by_name([unshuffled_df, *shuffled_dfs, *upsert_dfs])
        )
    return TableWrite(
        table,
        union_by_name([existing_df.limit(0), *shuffled_dfs, *upsert_dfs]),
        partitions,
        laid_out=unshuffled_df,
    )


def plan_upsert(store: Store, table: str, upserts: DataFrame) -> TableWrite:
    """Like ``plan_merge``, for rows with an ``action`` of 'updated' or 'inserted'.

    Only partitions with updates are rewritten; inserts into other partitions are appended. A row
    with a null key column is 'inserted' on every run, so it is merged to replace its earlier copy.
    """
    has_complete_key = F.expr(
        " and ".join(f"{name} is not null" for name in _key(table))
    )
    is_new = (F.col("action") == "inserted") & has_complete_key
    merge_write = plan_merge(store, table, upserts.where(~is_new))
    return merge_write._replace(
        rows=union_by_name(
            [merge_write.rows, conform_to_schema(table, upserts.where(is_new))]
        )
    )


def plan_unpartitioned_merge(
    store: Store, table: str, upserts: DataFrame
) -> TableWrite:
    """Like ``plan_merge``, for an unpartitioned table, but reads ``upserts`` exactly once."""
    combined_df = union_by_name(
        [
            conform_to_schema(table, upserts).withColumn("_is_new", F.lit(True)),
            store[table],
        ]
    )
    return TableWrite(
        table, get_first_per_key(combined_df, _key(table), [F.desc("_is_new")])
    )


def filter_new_rows(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Drop rows whose key is already stored, for idempotent reruns. ``df`` must be materialised."""
    key = _key(table)
    existing_df = store.read_parts(table, store.parts_of(table, df))
    all_keys = union_by_name(
        [df.select(key), existing_df.select(*key, F.lit(True).alias("_is_stored"))]
    )
    candidate_duplicates = checkpoint(
        split_candidate_duplicates(all_keys, key)[0].where("_is_stored").select(key)
    )
    return union_by_name(_exclude_keys(df, candidate_duplicates))


def _key(table: str) -> list[str]:
    return list(TABLES[table].match_on or TABLES[table].key)


def _exclude_keys(df: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Anti-join ``df`` with ``keys``. Return the unshuffled rows first, then any shuffled rows."""
    renamed_keys = keys.toDF(*[f"_other_{name}" for name in keys.columns])
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys.columns
    ]
    if fits_broadcast(keys):
        return [df.join(F.broadcast(renamed_keys), join_condition, "left_anti")]
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys)
    return [unmatched_df, candidates_df.join(renamed_keys, join_condition, "left_anti")]
