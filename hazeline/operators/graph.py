"""Connected components for graphs with arbitrary path lengths and node degrees."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.joins import join_summary
from hazeline.session import checkpoint, add_package_to_worker_path

# Each task contracts its partition in batches of about this many links to bound memory usage.
LINKS_PER_BATCH = 200_000


def connected_components(
    links: DataFrame, links_at_once: int = LINKS_PER_BATCH
) -> DataFrame:
    """Find the connected components of an undirected graph.

    ``links`` is an edge list with two id columns of the same type. Returns (node, component) for
    every node that is linked to another. Each component is labelled with one of its node ids.

    In each iteration, every task contracts its links into local components, each represented by
    its node with the lowest hash. A node in several local components links them in the next
    iteration. Hashes are reseeded each time, so the graph shrinks by a constant factor regardless
    of partitioning, and n nodes take about log n iterations of one shuffle each.
    """
    spark = links.sparkSession
    add_package_to_worker_path(spark)
    id_type = links.dtypes[0][1]
    node_groups = (
        links.toDF("left", "right")
        .where("left != right")
        .select(F.array("left", "right"))
    )
    mappings = []
    while not mappings or not node_groups.isEmpty():
        hashes = F.transform(
            "nodes", lambda node: F.xxhash64(F.lit(len(mappings)), node)
        )
        memberships = checkpoint(
            node_groups.toDF("nodes")
            .withColumn("draws", hashes)
            .mapInArrow(
                partial(_contract_links, links_at_once),
                f"node {id_type}, part {id_type}",
            )
            .groupBy("node")
            .agg(F.collect_set("part").alias("parts"))
        )
        mappings.append(
            memberships.select("node", F.array_min("parts").alias("component"))
        )
        node_groups = memberships.where(F.size("parts") > 1).select("parts")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "_label"), "component", "left")
        labels = checkpoint(
            joined.select("node", F.nvl("_label", "component").alias("component"))
        )
    return labels


def label_groups(
    df: DataFrame, id_col: str, links: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` with each row's connected component. Unlinked rows get their own id."""
    components = connected_components(links).toDF(id_col, label_col)
    return df.join(components, id_col, "left").withColumn(
        label_col, F.coalesce(label_col, id_col)
    )


def build_star_links(df: DataFrame, id_col: str, group_key: Column) -> DataFrame:
    """Link each row to the lowest id with the same ``group_key``, avoiding all-pairs links."""
    members = df.select(F.col(id_col).alias("left"), group_key.alias("_shared"))
    hubs = (
        members.groupBy("_shared")
        .agg(F.min("left").alias("right"), F.count("*").alias("_members"))
        .where("_members > 1")
    )
    return (
        join_summary(members, hubs, "_shared")
        .where("left != right")
        .select("left", "right")
    )


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each task-local node, 0 to ``num_nodes`` - 1, to the lowest node in its component."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def _contract_links(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_links = [], 0
    for batch in batches:
        buffer.append(batch)
        num_links += len(batch["nodes"].flatten()) - len(batch)
        if num_links >= links_at_once:
            yield _parts(pa.concat_batches(buffer))
            buffer, num_links = [], 0
    if num_links:
        yield _parts(pa.concat_batches(buffer))


def _parts(batch: pa.RecordBatch) -> pa.RecordBatch:
    encoded_nodes = batch["nodes"].flatten().dictionary_encode()
    codes = encoded_nodes.indices.to_numpy()
    hashes = np.empty(len(encoded_nodes.dictionary), np.int64)
    hashes[codes] = batch["draws"].flatten().to_numpy()
    hash_order = np.argsort(hashes)
    ranks = np.argsort(hash_order)[codes]
    same_row = np.diff(batch["nodes"].value_parent_indices().to_numpy()) == 0
    roots = find_local_components(
        len(hashes), ranks[:-1][same_row], ranks[1:][same_row]
    )
    nodes = encoded_nodes.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "part": nodes.take(roots)})
