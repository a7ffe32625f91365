"""Distance-based clustering of geographic points without an all-pairs comparison."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.graph import label_groups
from hazeline.operators.joins import union_by_name
from hazeline.operators.ranking import get_top_n_per_key
from hazeline.session import checkpoint

EARTH_RADIUS_KM = 6371.0
SAMPLE_POINTS_PER_CELL = 32

_AXES = ("x", "y", "z")

# Neighbours are at most two cells apart per axis. Using half the offsets avoids mirrored pairs.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_OCTANT_OFFSETS = list(itertools.product(range(2), repeat=3))


def cluster_by_distance(
    locations: DataFrame,
    max_distance_km: float,
    sample_size: int = SAMPLE_POINTS_PER_CELL,
) -> DataFrame:
    """Add a ``cluster`` label shared by locations linked by hops of at most ``max_distance_km``.

    ``latitude`` and ``longitude`` are converted to 3D Cartesian coordinates, so the poles and the
    antimeridian need no special handling. Points are assigned to a grid of cubes whose diagonal
    equals the distance threshold. All points in a cube are therefore neighbours, and only
    connections between nearby cubes need to be checked.
    """
    chord_length = 2 * math.sin(max_distance_km / EARTH_RADIUS_KM / 2)
    cube_size = chord_length / math.sqrt(3)
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = [
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    ]
    points = checkpoint(
        locations.withColumn(
            "point", _vector([coord / cube_size for coord in unit_vector])
        )
    )
    edges = _find_connected_cubes(points.select("point").distinct(), sample_size)
    with_cube_ids = points.withColumn("cube", _cube_id(_cell_coordinates(0), 0))
    return label_groups(with_cube_ids, "cube", edges, "cluster").drop("point", "cube")


def _find_connected_cubes(points: DataFrame, sample_size: int) -> DataFrame:
    """Return the pairs of unit cubes that have points within one cube diagonal of each other.

    Two cells are connected if any of their sampled points are within range. Otherwise, the pair is
    ruled out if the bounding boxes are too far apart or the samples covered all points. Remaining
    pairs are split into octants and re-evaluated until all are resolved, so the result is exact.
    """
    pairs = (
        points.select(_cell_coordinates(0).alias("left"))
        .distinct()
        .withColumn("right", F.col("left"))
    )
    pairs = _expand_cell_pairs(pairs, "right", _NEIGHBOUR_OFFSETS, scale=1)
    edges = []
    for depth in itertools.count():
        cells = _summarize_cells(
            points.withColumn("cell", _cell_coordinates(depth)), sample_size
        )
        evaluated = checkpoint(_evaluate_cell_pairs(pairs, cells, depth))
        edges.append(evaluated.where("touches").select("left_cube", "right_cube"))
        if evaluated.where("not touches").isEmpty():
            return union_by_name(edges)
        unresolved = evaluated.join(edges[-1], ["left_cube", "right_cube"], "left_anti")
        unresolved_cells = unresolved.select(
            F.explode(F.array("left", "right")).alias("cell")
        )
        points = checkpoint(
            points.join(
                unresolved_cells, _cell_coordinates(depth) == F.col("cell"), "left_semi"
            )
        )
        pairs = _expand_cell_pairs(
            unresolved.select("left", "right"), "left", _OCTANT_OFFSETS, scale=2
        )
        pairs = _expand_cell_pairs(pairs, "right", _OCTANT_OFFSETS, scale=2)


def _summarize_cells(points: DataFrame, sample_size: int) -> DataFrame:
    bounding_boxes = points.groupBy("cell").agg(
        _vector([F.min(f"point.{axis}") for axis in _AXES]).alias("low"),
        _vector([F.max(f"point.{axis}") for axis in _AXES]).alias("high"),
        (F.count("*") > sample_size).alias("has_more"),
    )
    sampled_points = get_top_n_per_key(
        points, ["cell"], [F.xxhash64("point"), "point"], sample_size, "rank"
    )
    cell_samples = sampled_points.groupBy("cell").agg(
        F.collect_list("point").alias("witnesses")
    )
    summary = F.struct("low", "high", "has_more", "witnesses")
    return bounding_boxes.join(cell_samples, "cell").select("cell", summary)


def _evaluate_cell_pairs(pairs: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
    """Return the pairs of non-empty cells that are connected or cannot yet be ruled out."""
    left, right = F.col("one"), F.col("other")

    def has_sampled_neighbour(point: Column) -> Column:
        return F.exists(
            right["witnesses"],
            lambda p: _is_within_distance([p[a] - point[a] for a in _AXES]),
        )

    gaps = [
        F.greatest(
            left["low"][a] - right["high"][a],
            right["low"][a] - left["high"][a],
            F.lit(0.0),
        )
        for a in _AXES
    ]
    return (
        pairs.join(cells.toDF("right", "other"), "right")
        .join(cells.toDF("left", "one"), "left")
        .where(_is_within_distance(gaps))
        .withColumn("touches", F.exists(left["witnesses"], has_sampled_neighbour))
        .where(F.col("touches") | left["has_more"] | right["has_more"])
        .withColumns(
            {f"{side}_cube": _cube_id(F.col(side), depth) for side in ("left", "right")}
        )
        .drop("one", "other")
    )


def _vector(components: list[Column]) -> Column:
    return F.struct(
        *[component.alias(axis) for component, axis in zip(components, _AXES)]
    )


def _cell_coordinates(depth: int) -> Column:
    return _vector([F.floor(F.col("point")[axis] * 2**depth) for axis in _AXES])


def _cube_id(cell: Column, depth: int) -> Column:
    return F.concat_ws(":", *[F.shiftright(cell[axis], depth) for axis in _AXES])


def _is_within_distance(offsets: list[Column]) -> Column:
    return sum(offset * offset for offset in offsets) <= len(_AXES)


def _expand_cell_pairs(
    pairs: DataFrame, side: str, offsets: list[tuple[int, ...]], scale: int
) -> DataFrame:
    """Emit one row per pair and offset, replacing the ``side`` cell with ``scale * cell + offset``."""
    offset_array = F.from_json(
        F.lit(str([list(offset) for offset in offsets])), "array<array<int>>"
    )
    shifted = [
        F.col(side)[axis] * scale + F.col("step")[i] for i, axis in enumerate(_AXES)
    ]
    return (
        pairs.withColumn("step", F.explode(offset_array))
        .withColumn(side, _vector(shifted))
        .drop("step")
    )
