"""Spatial proximity queries on lots, using bounding boxes and cell boundaries to avoid all-pairs comparison."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from lotledger.graph.components import connected_components
from lotledger.operators.relational import join_on
from lotledger.workspace import materialize

AXES = ("xcoord", "ycoord")
# Number of subdivisions per axis when a box is split.
BOX_SPLIT_FACTOR = 16


def _cell_size(radius: int) -> int:
    """Return the largest power-of-two cell size for which any two points in a cell are within `radius`."""
    return 2 ** max(math.floor(math.log2(radius / math.sqrt(2))), 0)


def _grid_index(coordinate: Column, size: int) -> Column:
    return floor(coordinate / size)


def _build_bounding_boxes(
    points: DataFrame, by: Sequence[str], size: int, parent_size: int
) -> DataFrame:
    """Compute the bounding `box` and total weight of the points in each cell of `size`, keyed by parent cell."""
    bounds = [
        struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(axis)
        for axis in AXES
    ]
    boxes = points.groupBy(*by, *(_grid_index(col(axis), size) for axis in AXES)).agg(
        struct(*bounds, F.sum("weight").alias("weight")).alias("box")
    )
    parent_keys = (
        _grid_index(col(f"box.{axis}.low"), parent_size).alias(f"square_{axis}")
        for axis in AXES
    )
    return boxes.select(*by, *parent_keys, lit(True).alias("undecided"), "box")


def find_boxes_within_radius(
    points: DataFrame, radius: int, by: Sequence[str] = ()
) -> DataFrame:
    """For each point, return `reached` boxes that together contain exactly its group's points within `radius`.

    `points` must be distinct integer coordinates with a `weight`. Boxes entirely inside the radius are
    kept and those entirely outside are dropped. Only boxes that cross the boundary are subdivided, so
    each point in a dense area produces a bounded number of boxes instead of one row per neighbor.
    """
    points = points.withColumns({axis: col(axis).cast("bigint") for axis in AXES})
    sizes = [_cell_size(radius)]
    while sizes[-1] > 1:
        sizes.append(max(sizes[-1] // BOX_SPLIT_FACTOR, 1))
    root_size = math.ceil(2 * radius / sizes[0]) * sizes[0]

    candidates = points.select(*by, *AXES)
    for axis in AXES:
        cell_range = sequence(
            _grid_index(col(axis) - radius, root_size),
            _grid_index(col(axis) + radius, root_size),
        )
        candidates = candidates.withColumn(f"square_{axis}", explode(cell_range))

    offsets = [
        (col(f"box.{axis}.low") - col(axis), col(axis) - col(f"box.{axis}.high"))
        for axis in AXES
    ]
    min_dist_sq = sum(
        F.pow(greatest(*axis_offsets, lit(0)), 2) for axis_offsets in offsets
    )
    max_dist_sq = sum(F.pow(least(*axis_offsets), 2) for axis_offsets in offsets)
    join_keys = [*by, *(f"square_{axis}" for axis in AXES), "undecided"]
    candidates = candidates.withColumn("reached", lit(None))
    for size, parent_size in zip(sizes, [root_size, *sizes]):
        child_boxes = _build_bounding_boxes(points, by, size, parent_size)
        candidates = join_on(
            candidates.withColumn("undecided", isnull("reached")),
            child_boxes,
            join_keys,
            "left",
        )
        candidates = candidates.filter(
            ~col("undecided") | (isnotnull("box") & (min_dist_sq <= radius**2))
        ).select(
            *by,
            *AXES,
            *(
                _grid_index(coalesce(f"box.{axis}.low", axis), size).alias(
                    f"square_{axis}"
                )
                for axis in AXES
            ),
            coalesce("reached", when(max_dist_sq <= radius**2, col("box"))).alias(
                "reached"
            ),
        )
    return candidates.select(*by, *AXES, "reached")


def find_densest_locations(lots: DataFrame, radius: int) -> DataFrame:
    """For each `manager`, count its `located_lots` and find the lot with the most of them within `radius`, itself included."""
    location_keys = ["manager", *AXES]
    points = materialize(
        lots.dropna(subset=list(AXES))
        .groupBy(*location_keys)
        .agg(count("*").alias("weight"), F.min("bbl").alias("bbl"))
    )
    nearby_counts = (
        find_boxes_within_radius(points, radius, ["manager"])
        .groupBy(*location_keys)
        .agg(F.sum("reached.weight").alias("nearby"))
    )
    return (
        points.join(nearby_counts, location_keys)
        .groupBy("manager")
        .agg(
            F.sum("weight").alias("located_lots"),
            F.max("nearby").alias("most_nearby"),
            min_by("bbl", struct(-col("nearby"), "bbl")).alias("anchor_bbl"),
        )
    )


def _grid_cell(size: int) -> Column:
    return struct(*(_grid_index(col(axis), size).alias(axis) for axis in AXES))


def _find_adjacent_cells(points: DataFrame, radius: int, size: int) -> DataFrame:
    """Return the cell pairs `a`, `b` with at least one pair of points within `radius`.

    The closest points of two cells are each the minimum or maximum of their row or column. Each cell is
    therefore reduced to these boundary points, at most 4 * `size` regardless of density, and the check
    for a pair stops at the first match.
    """
    x, y = AXES
    grid_lines = points.withColumn("cell", _grid_cell(size)).groupingSets(
        [["cell", x], ["cell", y]], "cell", x, y
    )
    extrema = (
        struct(agg_fn(x).alias(x), agg_fn(y).alias(y)) for agg_fn in (F.min, F.max)
    )
    endpoints = grid_lines.agg(array(*extrema).alias("ends")).select(
        "cell", explode("ends").alias("point")
    )
    boundaries = endpoints.groupBy("cell").agg(collect_set("point").alias("outline"))

    def is_within_radius(left: Column, right: Column) -> Column:
        return sum(F.pow(left[axis] - right[axis], 2) for axis in AXES) <= radius**2

    max_offset = math.ceil(radius / size)
    forward_offsets = (
        step
        for step in product(range(-max_offset, max_offset + 1), repeat=2)
        if step > (0, 0)
    )
    steps = explode(
        expr(f"array({', '.join(f'array{step}' for step in forward_offsets)})")
    )
    neighbor = struct(
        *(
            (col("cell")[axis] + col("step")[index]).alias(axis)
            for index, axis in enumerate(AXES)
        )
    )
    pairs = (
        boundaries.withColumn("step", steps)
        .withColumn("b", neighbor)
        .join(boundaries.toDF("b", "facing"), "b")
    )
    is_adjacent = exists(
        "outline",
        lambda left: exists("facing", lambda right: is_within_radius(left, right)),
    )
    return pairs.filter(is_adjacent).select(
        col("cell").cast("string").alias("a"), col("b").cast("string")
    )


def cluster_lots(lots: DataFrame, radius: int) -> DataFrame:
    """Return each lot with the smallest `bbl`, lot count and unit count of its single-linkage cluster at `radius`.

    All lots in a grid cell are within `radius` of each other, so connected components only needs to run on cells.
    """
    lots = materialize(lots.select("bbl", "unitsres", *AXES))
    size = _cell_size(radius)
    has_coordinates = isnotnull(AXES[0]) & isnotnull(AXES[1])
    components = connected_components(
        _find_adjacent_cells(lots.filter(has_coordinates), radius, size)
    )
    node = when(has_coordinates, _grid_cell(size).cast("string")).otherwise(col("bbl"))
    labeled_lots = join_on(lots.withColumn("node", node), components, ["node"], "left")
    labeled_lots = labeled_lots.select(
        "bbl", "unitsres", coalesce("component", "node").alias("component")
    )
    clusters = labeled_lots.groupBy("component").agg(
        F.min("bbl").alias("cluster_bbl"),
        count("*").alias("cluster_lots"),
        F.sum("unitsres").alias("cluster_units"),
    )
    return join_on(labeled_lots, clusters, ["component"]).drop("component", "unitsres")
