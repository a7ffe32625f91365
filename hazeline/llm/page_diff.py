"""Extract main text by diffing each page against its partner, the page at the nearest URL.

Pages with neighbouring paths on the same host share a template. Their lines are aligned by longest
common subsequence (LCS), and the shared lines are removed. Boilerplate that varies between pages,
such as adverts and comments, cannot be detected that way and is removed based on its markup.

Each page is parsed once. Pages are deduplicated by host and content, partners are found using only
line hashes, and the results are joined back to all pages. The deduplicated pages are sorted by host
and path and range-partitioned into equal slices regardless of host skew. Boundary rows are
replicated to adjacent slices, so results do not depend on the partition boundaries.
"""

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import attrgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.batches import lengths_to_offsets
from hazeline.llm.frames import text_or_empty
from hazeline.llm.html_lines import LineRole, extract_page_lines
from hazeline.llm.page_template import find_repeated_paragraphs
from hazeline.llm.urls import extract_host, extract_path
from hazeline.operators.joins import broadcast_if_small, join_summary, union_by_name
from hazeline.session import (
    checkpoint,
    add_package_to_worker_path,
    get_shuffle_partitions,
)

# Number of pages to search for a partner on each side before falling back to the whole host.
_NEIGHBOUR_WINDOW = 3
_SAMPLES_PER_SLICE = 32
_ROWS_PER_BATCH = 256

_LINES_SCHEMA = "hashes array<bigint>, roles array<tinyint>, sizes array<int>"
_PARTNER_TYPE = "struct<url: string, hashes: array<bigint>>"
_PAIRED_SCHEMA = (
    f"content binary, template array<bigint>, partner {_PARTNER_TYPE}, path string, "
    f"sought array<bigint>, lacked array<bigint>, offer {_PARTNER_TYPE}"
)


class _Page(NamedTuple):
    """A deduplicated page. ``at_home`` is False for its replicas in adjacent slices."""

    slice: int
    at_home: bool
    key: str
    content: bytes
    url: str
    hashes: list[int]
    roles: list[int]
    sizes: list[int]
    template: list[int] | None
    core: int | None

    @property
    def host(self) -> str:
        return self.key.partition("\0")[0]

    @property
    def path(self) -> str:
        return self.key.partition("\0")[2].rpartition("\0")[0]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map each (page_id, url, html) to (page_id, url, text, n_chars, partner_url, n_shared_lines).

    ``text`` contains the retained lines, separated by blank lines. A paragraph in article markup
    may match the partner page by chance, so it is removed only if host-wide counts identify it as
    part of the template.

    Pages of a host that differ only in marked-up boilerplate are duplicates, and all use the
    partner of the first by path. A page has no partner if it has no host (e.g. a null URL), or if
    every other page of its host also contains its text. In that case only its markup and the
    host-wide counts apply. Ties between equally near paths go to the closer in sort order, then
    the earlier. Null HTML produces empty text. Each input row produces one output row, and other
    columns are ignored.
    """
    add_package_to_worker_path(pages.sparkSession)
    url = F.col("url").cast("string")
    inputs = pages.select("page_id", url, extract_host(url), text_or_empty("html"))
    inputs = inputs.toDF("page_id", "url", "host", "html")
    id_schema = f"page_id {inputs.dtypes[0][1]}, url string"
    parsed_schema = f"{id_schema}, content binary, {_LINES_SCHEMA}, packed binary"
    parsed = checkpoint(_map_rows(inputs, _parse_pages, parsed_schema))
    distinct = _deduplicate_by_content(parsed)
    with_template = distinct.join(
        broadcast_if_small(find_repeated_paragraphs(distinct)), "content", "left"
    )
    paired = checkpoint(
        _map_rows(
            _partition_into_slices(with_template, _compute_slice_boundaries(distinct)),
            _pair_pages,
            _PAIRED_SCHEMA,
        )
    )
    joined = (
        parsed.select("content", "page_id", "url", "roles", "packed")
        .join(
            broadcast_if_small(paired["content", "template", "partner"]),
            "content",
            "left",
        )
        .join(broadcast_if_small(_find_distant_candidates(paired)), "content", "left")
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
    )
    output_schema = f"{id_schema}, text string, n_chars bigint, partner_url string, n_shared_lines int"
    return _map_rows(joined.drop("content"), _diff_pages, output_schema)


def longest_common_subsequence(
    lines: Sequence[int], other_lines: Sequence[int]
) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(lines) & set(other_lines)
    indices = [idx for idx, line in enumerate(lines) if line in common]
    aligned = _align(
        [lines[idx] for idx in indices],
        [line for line in other_lines if line in common],
    )
    return [indices[idx] for idx in aligned]


def _align(lines: list[int], other_lines: list[int]) -> list[int]:
    """Return the LCS indices in ``lines`` using Hirschberg's divide-and-conquer algorithm."""
    if lines == other_lines:
        return list(range(len(lines)))
    if len(lines) <= 1 or not other_lines:
        return [0] if lines and lines[0] in other_lines else []
    mid = len(lines) // 2
    forward_lengths = _compute_lcs_lengths(lines[:mid], other_lines)
    backward_lengths = _compute_lcs_lengths(lines[mid:][::-1], other_lines[::-1])
    split_idx = int(np.argmax(forward_lengths + backward_lengths[::-1]))
    right_indices = _align(lines[mid:], other_lines[split_idx:])
    return _align(lines[:mid], other_lines[:split_idx]) + [
        mid + idx for idx in right_indices
    ]


def _compute_lcs_lengths(lines: list[int], other_lines: list[int]) -> np.ndarray:
    """Compute the LCS length of ``lines`` with each prefix of ``other_lines`` (bit-parallel)."""
    indices_by_line = defaultdict(list)
    for idx, line in enumerate(other_lines):
        indices_by_line[line].append(idx)

    @lru_cache(maxsize=256)
    def get_match_mask(line: int) -> int:
        return sum(1 << idx for idx in indices_by_line[line])

    unmatched = full_mask = (1 << len(other_lines)) - 1
    for line in lines:
        matches = unmatched & get_match_mask(line)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    increments = np.frombuffer(
        (full_mask ^ unmatched).to_bytes(len(other_lines) // 8 + 1, "little"), "u1"
    )
    return lengths_to_offsets(
        np.unpackbits(increments, count=len(other_lines), bitorder="little")
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        *id_columns, html_column = batch.columns
        for page_id, url, host, html in zip(
            *(column.to_pylist() for column in id_columns), html_column
        ):
            lines = extract_page_lines(html.as_py())
            texts = [text for text, _ in lines]
            roles = [int(role) for _, role in lines]
            content_lines = (
                f"{role:d}{text}" for text, role in lines if role != LineRole.FURNITURE
            )
            content_hash = xxhash.xxh3_128_digest(
                "/".join([host, "\n".join(content_lines)]).encode()
            )
            sizes = list(map(len, texts))
            compressed = compress("\n".join(texts).encode())
            yield page_id, url, content_hash, _hash_lines(
                host, texts
            ), roles, sizes, compressed


def _deduplicate_by_content(parsed: DataFrame) -> DataFrame:
    """Keep the first page by path for each host and content, and add its sort ``key``."""
    url = F.col("url")
    page = F.struct(extract_path(url).alias("path"), "url", "hashes", "roles", "sizes")
    deduplicated = (
        parsed.where(extract_host(url) != "")
        .groupBy("content")
        .agg(F.min(page).alias("page"))
    )
    return (
        checkpoint(deduplicated.select("content", "page.*"))
        .withColumn("host", extract_host(url))
        .withColumn(
            "key", F.concat_ws("\0", "host", "path", F.hex(F.xxhash64("content")))
        )
    )


def _compute_slice_boundaries(pages: DataFrame) -> list[str]:
    """Return slice start keys that give each inner slice at least ``_NEIGHBOUR_WINDOW`` pages."""
    num_slices = get_shuffle_partitions(pages.sparkSession)
    sample = (
        pages.select("key")
        .orderBy(F.xxhash64("key"))
        .limit(num_slices * _SAMPLES_PER_SLICE)
    )
    sampled_keys = sorted({row.key for row in sample.collect()})
    step = max(-(-len(sampled_keys) // num_slices), _NEIGHBOUR_WINDOW)
    return sampled_keys[step::step]


def _partition_into_slices(pages: DataFrame, cuts: list[str]) -> DataFrame:
    pages = pages.select(*_Page._fields[2:])
    schema = ", ".join(["slice int", "at_home boolean", *map(" ".join, pages.dtypes)])
    return (
        pages.mapInArrow(partial(_replicate_boundary_rows, cuts), schema)
        .repartitionById(len(cuts) + 1, "slice")
        .sortWithinPartitions("slice", "key")
    )


def _replicate_boundary_rows(
    cuts: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sorted_entries = sorted(zip(batch["key"].to_pylist(), range(len(batch))))
        assignments = []
        for slice_id, entries in groupby(
            sorted_entries, lambda entry: bisect_right(cuts, entry[0])
        ):
            indices = [idx for _, idx in entries]
            assignments += [(slice_id, True, idx) for idx in indices]
            for target_slice, boundary_indices in (
                slice_id - 1,
                indices[:_NEIGHBOUR_WINDOW],
            ), (slice_id + 1, indices[-_NEIGHBOUR_WINDOW:]):
                if 0 <= target_slice <= len(cuts):
                    assignments += [
                        (target_slice, False, idx) for idx in boundary_indices
                    ]
        target_slices, is_primary, indices = map(pa.array, zip(*assignments))
        columns = [
            target_slices.cast(pa.int32()),
            is_primary,
            *batch.take(indices).columns,
        ]
        yield pa.record_batch(columns, list(_Page._fields))


def _pair_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each page's partner within the window, plus the inputs for the host-wide search.

    A page missing a line shared by an adjacent run of pages lists that line in ``lacked``, and
    emits itself as a candidate partner in ``offer``.
    """
    pages = (_Page(**row) for row in _rows(batches))
    for _, host_pages in groupby(pages, attrgetter("slice", "host")):
        for page, before, after in _with_neighbours(host_pages):
            neighbours = [
                other for pair in zip(before, after) for other in pair if other
            ]
            partner, search_lines = _find_partner_in_window(page, neighbours)
            common_by_side = [
                _common_lines(side) for side in (before, after) if all(side)
            ]
            missing_lines = list(set().union(*common_by_side).difference(page.hashes))
            candidate = (page.url, page.hashes) if missing_lines else None
            partner_struct = partner and (partner.url, partner.hashes)
            yield page.content, page.template, partner_struct, page.path, search_lines, missing_lines, candidate


def _with_neighbours(pages: Iterable[_Page]) -> Iterator[tuple[_Page, list, list]]:
    """Yield (page, before, after) over sorted pages, each side nearest first and None-padded."""
    window = deque([None] * 2 * _NEIGHBOUR_WINDOW, maxlen=2 * _NEIGHBOUR_WINDOW + 1)
    for next_page in chain(pages, [None] * _NEIGHBOUR_WINDOW):
        window.append(next_page)
        if (page := window[_NEIGHBOUR_WINDOW]) and page.at_home:
            yield page, list(window)[_NEIGHBOUR_WINDOW - 1 :: -1], list(window)[
                _NEIGHBOUR_WINDOW + 1 :
            ]


def _find_partner_in_window(
    page: _Page, neighbours: list[_Page]
) -> tuple[_Page | None, list[int]]:
    """Return the partner in ``neighbours`` and the lines a distant one should lack, best first."""
    lines = zip(page.hashes, page.roles, page.sizes)
    line_sizes = {
        line: size for line, role, size in lines if role != LineRole.FURNITURE
    }
    ranked_lines = (
        sorted(line_sizes, key=line_sizes.get, reverse=True)
        if page.core is None
        else [page.core]
    )
    by_path = sorted(
        neighbours, key=lambda other: -len(commonprefix([page.key, other.key]))
    )
    for candidates in _find_nearest_pages(page, neighbours), by_path:
        # A neighbour containing the page's longest distinctive line is a duplicate, not a partner.
        common_lines = _common_lines([page, *candidates])
        if distinctive_lines := [
            line for line in ranked_lines if line not in common_lines
        ]:
            partner = next(
                other
                for other in candidates
                if distinctive_lines[0] not in other.hashes
            )
            # Lines shared at the same path may be the article itself; checking needs a third page.
            is_ambiguous = partner.path == page.path and _has_majority_overlap(
                line_sizes, common_lines
            )
            return partner, [
                line for line in ranked_lines if is_ambiguous and line in common_lines
            ]
    return None, ranked_lines if neighbours else []


def _find_nearest_pages(page: _Page, candidates: list[_Page]) -> list[_Page]:
    """Return candidates in the deepest folder ``page`` shares with two of them, nearest first."""

    def get_common_prefix(other: _Page) -> str:
        return commonprefix([page.key, other.key])

    ranked = sorted(candidates, key=lambda other: -len(get_common_prefix(other)))
    depths = [get_common_prefix(other).count("/") for other in ranked]
    return [other for other, depth in zip(ranked, depths) if depth >= min(depths[:2])]


def _find_distant_candidates(paired: DataFrame) -> DataFrame:
    """Return (content, distant): the nearest page on each side without the best ``sought`` line.

    Such a page borders the run of pages containing the line, regardless of the run's length or how
    many slices it spans. Only run boundaries and the paths being looked up need to be sorted.
    """
    lookups = paired.select(
        "content", "path", F.posexplode("sought").alias("rank", "line")
    )
    if lookups.isEmpty():
        no_candidates = paired.select(
            "content", F.lit(None).cast(f"array<{_PARTNER_TYPE}>").alias("distant")
        )
        return no_candidates.limit(0)
    candidate = F.col("offer").withField("path", F.col("path")).alias("offer")
    run_boundaries = paired.select(F.explode("lacked").alias("line"), "path", candidate)
    windows = [
        Window.partitionBy("line").orderBy(order("path")) for order in (F.asc, F.desc)
    ]
    nearest_candidates = (
        union_by_name([run_boundaries, lookups.select("line", "path")])
        .groupBy("line", "path")
        .agg(F.min("offer").alias("offer"))
        .withColumn(
            "offers",
            F.array(*(F.last("offer", True).over(window) for window in windows)),
        )
        .select("line", "path", F.array_compact("offers").alias("distant"))
        .where(F.size("distant") > 0)
    )
    matched = join_summary(lookups, nearest_candidates, ["line", "path"])
    return checkpoint(
        matched.groupBy("content").agg(F.min_by("distant", "rank").alias("distant"))
    )


def _diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for page in _rows(batches):
        texts, roles = (
            zstandard.decompress(page["packed"]).decode().split("\n"),
            page["roles"],
        )
        hashes = _hash_lines(page["host"], texts)
        lines = {
            idx: texts[idx]
            for idx, role in enumerate(roles)
            if role != LineRole.FURNITURE
        }
        partner = _select_partner(
            page, {hashes[idx]: len(line) for idx, line in lines.items()}
        )
        shared_indices = set(
            longest_common_subsequence(hashes, partner["hashes"]) if partner else []
        )
        template = set(page["template"] or [])
        text = "\n\n".join(
            line
            for idx, line in lines.items()
            if not (
                hashes[idx] in template
                if roles[idx] == LineRole.PROSE
                else idx in shared_indices
            )
        )
        yield page["page_id"], page["url"], text, len(text), partner and partner[
            "url"
        ], len(shared_indices)


def _select_partner(page: dict, line_sizes: dict[int, int]) -> dict | None:
    """Return the in-window partner, or a distant one if it is missing or a near duplicate.

    The in-window partner is a near duplicate if the distant page contains some of the page's lines
    and the in-window partner contains most of the rest.
    """
    window_partner = page["partner"]
    if not page["distant"]:
        return window_partner
    distant_partner = max(
        page["distant"],
        key=lambda other: len(commonprefix([page["path"], other["path"]])),
    )
    unmatched_sizes = {
        line: line_sizes[line] for line in line_sizes.keys() - distant_partner["hashes"]
    }
    if not window_partner or (
        len(unmatched_sizes) < len(line_sizes)
        and _has_majority_overlap(unmatched_sizes, set(window_partner["hashes"]))
    ):
        return distant_partner
    return window_partner


def _has_majority_overlap(line_sizes: dict[int, int], other_lines: set[int]) -> bool:
    """Check whether ``other_lines`` covers over half of ``line_sizes`` by lines and characters."""
    shared_sizes = [size for line, size in line_sizes.items() if line in other_lines]
    return 2 * len(shared_sizes) > len(line_sizes) and 2 * sum(shared_sizes) > sum(
        line_sizes.values()
    )


def _common_lines(pages: list[_Page]) -> set[int]:
    return set(pages[0].hashes).intersection(*(page.hashes for page in pages[1:]))


def _hash_lines(host: str, texts: list[str]) -> list[int]:
    """Hash each line, seeded by host so identical lines on different hosts hash differently."""
    seed = xxhash.xxh3_64_intdigest(host.encode())
    digests = b"".join(xxhash.xxh3_64_digest(text.encode(), seed) for text in texts)
    return memoryview(digests).cast("q").tolist()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _map_rows(
    df: DataFrame, generate_rows: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``generate_rows`` to each partition's batches, producing rows of ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), schema.types)), schema=schema
            )

    return df.mapInArrow(map_partition, schema_ddl)
