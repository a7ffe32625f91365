"""Exact Jaccard similarity join on word shingles using a grouped prefix join (Bouros et al., 2012).

Texts are grouped by prefix and size. Group pairs go through prefix and size filters, and only the
members of the remaining candidates are verified.

Text pairs are never materialised as rows. Texts are partitioned into families around a
representative text (the pivot), and a join on prefix shingles finds the families that may contain a
similar pair. Each family (the build side, ``host``) is then compared with itself and its smaller
candidate families (the probe side, ``guest``) in tiles of bounded size. A tile emits one row per
linked member, regardless of how many links it finds. Members close enough to their pivot are linked
without pairwise comparison, so a large cluster of near-duplicates costs one comparison per text.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged
from hazeline.llm.frames import (
    ROW_STRUCT_COLUMN,
    nest_columns,
    content_hash,
    text_or_empty,
    unnest_columns,
)
from hazeline.llm.shingles import build_shingle_sets
from hazeline.operators.graph import label_groups
from hazeline.operators.joins import (
    broadcast_if_small,
    join_summary,
    union_by_name,
    tiled_join,
)
from hazeline.operators.ranking import get_first_per_key
from hazeline.session import checkpoint, get_shuffle_partitions

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Approximate number of build-side shingles per tile. The probe side holds a few times as many.
TILE_SHINGLES = 2**19
_PROBE_TO_BUILD_RATIO = 2
_MEMBER_OVERHEAD_SHINGLES = 256


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each (integer doc_id, text) row.

    Two documents are linked if their sets of ``shingle_size``-word shingles, compared as 64-bit
    hashes, have a Jaccard similarity of at least ``min_percent``. ``component_id`` is the lowest
    doc_id in the document's connected component, and ``n_links`` counts its directly linked rows.

    Texts that are null or have no words are never linked. Duplicate rows are treated as copies of
    each other and each produces an output row. A null doc_id is only used as ``component_id`` if the
    component has no other id. Empty input gives empty output, and other columns are ignored.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_size, min_percent, tile_shingles, count_links=True
    )
    hashed_docs = docs.select(
        "doc_id", content_hash(text_or_empty("text")).alias("address")
    )
    has_words = F.col("size") > 0
    component_id = F.when(has_words, F.col("leader.first_id")).otherwise(
        F.col("doc_id")
    )
    return join_summary(hashed_docs, clusters, "address").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def keep_one_per_class(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Deduplicate to the row with the lowest doc_id in each ``cluster_near_duplicates`` component.

    Rows are returned unchanged. Exactly one is kept even if several share the lowest id. Texts with
    no words are always kept.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_size, min_percent, tile_shingles, count_links=False
    )
    is_canonical = (F.col("leader.address") == F.col("address")).alias("leads")
    linked_texts = checkpoint(
        clusters.where("size > 0 AND n_links > 0").select("address", is_canonical)
    )
    hashed_docs = nest_columns(docs, address=content_hash(text_or_empty("text")))
    flagged_docs = hashed_docs.join(broadcast_if_small(linked_texts), "address", "left")
    canonical_docs = get_first_per_key(
        flagged_docs.where("leads"),
        ["address"],
        [F.asc_nulls_last(f"{ROW_STRUCT_COLUMN}.doc_id")],
    )
    return unnest_columns(
        union_by_name([flagged_docs.where("leads IS NULL"), canonical_docs])
    )


def _cluster_distinct_texts(
    docs: DataFrame,
    shingle_size: int,
    min_percent: int,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return (address, size, leader, n_links) for each distinct text.

    ``leader`` holds the (first_id, address) of the cluster's canonical text. If ``count_links`` is
    false, n_links only indicates whether the text has any links.
    """
    if shingle_size < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the threshold must be from 1 to 100 percent"
        )
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "address")
    shingle_sets = build_shingle_sets(docs, shingle_size, min_percent).withColumn(
        "itself", sort_key
    )
    members = checkpoint(
        _members(shingle_sets.where("member IS NOT NULL"), min_percent, count_links)
    )
    verified_edges = _verified(members, min_percent, tile_shingles)
    edges = checkpoint(verified_edges.unionByName(_link_via_pivot(members)))
    degrees = edges.groupBy("member").agg(F.sum("linked_docs").alias("linked_docs"))

    # Texts in the same member differ only in unique shingles, so they have the same external links.
    has_internal_links = _meets_jaccard_threshold(
        F.size("shared").cast("bigint"), 2 * F.col("size"), min_percent
    )
    linked_members = (
        members.select(
            "member", "lowest", F.when(has_internal_links, F.col("docs")).alias("alike")
        )
        .join(degrees, "member", "left")
        .where("alike IS NOT NULL OR linked_docs IS NOT NULL")
    )
    components = checkpoint(
        label_groups(linked_members, "member", edges.select("member", "root"), "label")
    )
    canonical_texts = components.groupBy("label").agg(F.min("lowest").alias("leader"))
    clustered_members = join_summary(components, canonical_texts, "label")
    texts = shingle_sets.withColumn("member", F.coalesce("member", "address"))
    return texts.join(clustered_members, "member", "left").select(
        "address",
        "size",
        F.coalesce("leader", "itself").alias("leader"),
        (F.nvl("alike", "copies") - 1 + F.nvl("linked_docs", F.lit(0))).alias(
            "n_links"
        ),
    )


def _meets_jaccard_threshold(overlap, size_sum, min_percent: int):
    """Check whether Jaccard similarity is at least ``min_percent``. Accepts columns or arrays."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _members(shingle_sets: DataFrame, min_percent: int, count_links: bool) -> DataFrame:
    """Return one row per member with its assigned ``family``.

    Members whose links can be inferred from the pivot are flagged ``settled`` and form a separate
    family. For connectivity, it is enough that two members both link to the pivot. To count a direct
    link, they must meet the threshold even if they are missing different shingles of the pivot.
    """
    members = shingle_sets.groupBy("member", "size", "prefix_length").agg(
        F.first("shared").alias("shared"),
        F.min(F.col("anchors")[0]).alias("anchor"),
        F.sum("copies").alias("docs"),
        F.min("itself").alias("lowest"),
    )
    pivots = (
        shingle_sets.select(
            F.struct("typicality", "member").alias("offer"), F.posexplode("anchors")
        )
        .groupBy(F.col("col").alias("anchor"))
        .agg(F.max("offer")["member"].alias("member"), F.min("pos").alias("place"))
        .where("place = 0")
        .join(members.drop("anchor"), "member")
        .select("anchor", F.struct("member", "size", "shared").alias("pivot"))
    )
    size = F.col("size")
    overlap = F.size(F.array_intersect("shared", "pivot.shared")).cast("long")
    if count_links:
        is_near_pivot = _meets_jaccard_threshold(
            2 * overlap - F.size("pivot.shared"), 2 * size, min_percent
        )
    else:
        is_pivot = F.col("member") == F.col("pivot.member")
        is_near_pivot = is_pivot | _meets_jaccard_threshold(
            overlap, size + F.col("pivot.size"), min_percent
        )
    family = F.concat(
        "pivot.member", F.when(F.col("settled"), F.lit(b"+")).otherwise(F.lit(b""))
    )
    flagged_members = join_summary(members, pivots, "anchor").withColumn(
        "settled", is_near_pivot
    )
    return flagged_members.withColumn("family", family).drop("anchor", "pivot")


def _link_via_pivot(members: DataFrame) -> DataFrame:
    """Return the inferred links within ``settled`` families, in the same schema as ``_verified``."""
    near_pivot = members.where("settled").select("member", "family", "docs")
    agg_exprs = F.min("member").alias("root"), F.sum("docs").alias("total")
    with_totals = join_summary(
        near_pivot, near_pivot.groupBy("family").agg(*agg_exprs), "family"
    )
    return with_totals.where("total > docs").selectExpr(
        "member", "root", "total - docs AS linked_docs"
    )


def _verified(members: DataFrame, min_percent: int, tile_shingles: int) -> DataFrame:
    """Verify all tiles and return (member, root, linked_docs), where ``root`` is a connected member."""
    members = members.withColumn("prefix", F.slice("shared", 1, "prefix_length"))
    routes = checkpoint(_build_routing_table(members, min_percent, tile_shingles))
    build_bucket = F.pmod(F.xxhash64("member"), F.col("cells"))
    probe_bucket = F.pmod(F.xxhash64("member", "member"), F.col("lanes"))
    in_build_family = F.col("family") == F.col("host")

    def make_tile_key(build_idx: Column, probe_idx: Column) -> Column:
        return F.struct(build_idx.alias("cell"), probe_idx.alias("lane"))

    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("cells") - 1),
        lambda i: make_tile_key(i, probe_bucket),
    )
    build_tiles = F.transform(
        F.sequence(F.lit(0), F.col("lanes") - 1),
        lambda i: make_tile_key(build_bucket, i),
    )
    self_join_tiles = F.array_union(probe_tiles, build_tiles)
    tiles = (
        F.when(~in_build_family, probe_tiles)
        .when(F.col("visits"), self_join_tiles)
        .otherwise(build_tiles)
    )
    group_key = F.unhex(F.md5(F.struct("size", "prefix").cast("string")))

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, min_percent)

    return (
        members.join(broadcast_if_small(routes), "family")
        .withColumn("group", group_key)
        .select("*", F.inline(tiles))
        .select(
            *[
                "host",
                "cell",
                "lane",
                "member",
                "group",
                "size",
                "docs",
                "shared",
                "prefix_length",
            ],
            in_build_family.alias("at_home"),
            (in_build_family & (F.col("cell") == build_bucket)).alias("is_host"),
            (F.col("visits") & (F.col("lane") == probe_bucket)).alias("is_guest"),
        )
        .repartition(
            get_shuffle_partitions(members.sparkSession), "host", "cell", "lane"
        )
        .groupBy("host", "cell", "lane")
        .applyInArrow(verify, "member binary, root binary, linked_docs bigint")
    )


def _build_routing_table(
    members: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Map each ``family`` to the build-side families (``host``) it must be compared with.

    Each host's work is split into ``cells`` build buckets by ``lanes`` probe buckets. A host also
    maps to itself, and on that row ``visits`` indicates whether it needs a self-join.
    """
    weight = F.sum(F.size("shared") + _MEMBER_OVERHEAD_SHINGLES).alias("weight")
    families = members.groupBy("family", "settled").agg(
        weight, F.count("*").alias("members")
    )
    family_stats = F.struct("weight", "family", "members", "settled").alias("figures")
    families = checkpoint(families.select("family", family_stats))
    self_pairs = families.select(
        F.col("figures").alias("guest"), F.col("figures").alias("host")
    )
    pairs = union_by_name(
        [_find_candidate_family_pairs(members, families, min_percent), self_pairs]
    )
    needs_self_join = ~F.col("host.settled") & (F.col("host.members") > 1)
    pairs = pairs.withColumn(
        "visits", (F.col("guest") != F.col("host")) | needs_self_join
    )
    num_probe_buckets = F.ceil(
        F.sum("guest.weight") / (tile_shingles * _PROBE_TO_BUILD_RATIO)
    ).alias("lanes")
    return join_summary(
        pairs, pairs.where("visits").groupBy("host").agg(num_probe_buckets), "host"
    ).select(
        "guest.family",
        "visits",
        F.col("host.family").alias("host"),
        F.ceil(F.col("host.weight") / tile_shingles).alias("cells"),
        "lanes",
    )


def _find_candidate_family_pairs(
    members: DataFrame, families: DataFrame, min_percent: int
) -> DataFrame:
    """Return (guest, host) family pairs whose groups may pass the prefix filter; host is the larger.

    Applies a positional filter: the overlap of two sets is at most the number of shingles either
    has from their first common shingle onwards.
    """
    groups = members.select(
        "family", "size", "prefix", F.size("shared").alias("shared")
    ).distinct()
    postings = (
        groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        .groupBy("shingle", "family")
        .agg(
            F.min("size").alias("size"),
            F.max(F.col("shared") - F.col("place")).alias("rest"),
        )
    )
    common_shingles = (
        postings.groupBy("shingle").count().where("count > 1").select("shingle")
    )
    common_postings = checkpoint(
        join_summary(postings, common_shingles, "shingle")
        .join(broadcast_if_small(families), "family")
        .select("shingle", "figures", "size", "rest")
    )
    probe_postings = common_postings.toDF(
        "shingle", "guest", "guest_size", "guest_rest"
    )
    build_postings = common_postings.toDF("shingle", "host", "host_size", "host_rest")
    max_overlap = F.least("guest_rest", "host_rest").cast("bigint")
    return (
        tiled_join(probe_postings, build_postings, "shingle", "guest", "host")
        .where(F.col("guest") < F.col("host"))
        .where(
            _meets_jaccard_threshold(
                max_overlap, F.col("guest_size") + F.col("host_size"), min_percent
            )
        )
        .select("guest", "host")
        .distinct()
    )


def _verify_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Filter (probe, build) group pairs by size and prefix, then compute exact member overlaps."""
    tile = tile.sort_by("member")
    size, doc_counts, prefix_length, in_build_family, is_build, is_probe = (
        tile[name].to_numpy()
        for name in ("size", "docs", "prefix_length", "at_home", "is_host", "is_guest")
    )
    shingle_sets = Ragged.from_arrow(tile["shared"].combine_chunks())
    shingles = list(shingle_sets.rows())
    num_shared = shingle_sets.lengths
    group_ids = tile["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(is_probe)
    encoder = _BitSets(shingle_sets.values[np.repeat(is_build, num_shared)])

    def get_prefix(row: int) -> np.ndarray:
        return shingles[row][: prefix_length[row]]

    _, first_idx, build_group_idx = np.unique(
        group_ids[build_rows], return_index=True, return_inverse=True
    )
    representatives = build_rows[first_idx]
    build_prefixes = encoder.matrix([get_prefix(row) for row in representatives])
    build_sets = encoder.matrix([shingles[row] for row in build_rows])

    root = np.arange(len(tile))
    linked_docs = np.zeros(len(tile), np.int64)
    for _, members in groupby(
        sorted(probe_rows, key=group_ids.item), key=group_ids.item
    ):
        members = list(members)
        max_overlap = np.minimum(num_shared[representatives], num_shared[members[0]])
        is_candidate = _meets_jaccard_threshold(
            max_overlap, size[representatives] + size[members[0]], min_percent
        )
        is_candidate &= (build_prefixes & encoder.of(get_prefix(members[0]))).any(
            axis=1
        )
        group_candidates = np.flatnonzero(is_candidate[build_group_idx])
        for probe_row in members if len(group_candidates) else ():
            # Pairs within a family appear twice, with build and probe swapped. Count them once.
            candidates = (
                group_candidates[build_rows[group_candidates] > probe_row]
                if in_build_family[probe_row]
                else group_candidates
            )
            intersection = build_sets[candidates] & encoder.of(shingles[probe_row])
            overlap = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
            candidate_rows = build_rows[candidates]
            matched_rows = candidate_rows[
                _meets_jaccard_threshold(
                    overlap, size[candidate_rows] + size[probe_row], min_percent
                )
            ]
            linked_docs[matched_rows] += doc_counts[probe_row]
            linked_docs[probe_row] += doc_counts[matched_rows].sum()
            roots_to_merge = root[matched_rows][root[matched_rows] != root[probe_row]]
            if len(roots_to_merge):
                root[np.isin(root, roots_to_merge)] = root[probe_row]
    columns = [tile["member"], tile["member"].take(root), linked_docs]
    return pa.table(columns, ["member", "root", "linked_docs"]).filter(linked_docs > 0)


class _BitSets:
    """Encode shingle sets as uint64 bitsets, with one bit per distinct build-side shingle in a tile."""

    def __init__(self, shingles: np.ndarray):
        self._known = np.unique(shingles)
        self._words = len(self._known) // 64 + 1

    def of(self, shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._known, shingles)
        in_bounds = positions < len(self._known)
        present = np.zeros(64 * self._words, bool)
        present[
            positions[in_bounds][
                self._known[positions[in_bounds]] == shingles[in_bounds]
            ]
        ] = True
        return np.packbits(present).view(np.uint64)

    def matrix(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        return np.array(list(map(self.of, shingle_sets)), np.uint64).reshape(
            len(shingle_sets), self._words
        )
