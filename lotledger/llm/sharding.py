"""Size-balanced sharding with a k-d tree, where each shard covers one bounding box of the metadata space.

All nodes of a level are split together. Their exact weighted medians are computed without sorting:
each pass builds a byte-weighted histogram per node, and the next pass refines the bin that contains
the median. Only histograms are shuffled and collected, and only the tree is broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from lotledger.llm.frames import (
    expand_struct,
    named,
    materialize,
    get_unused_column_name,
)
from lotledger.operators.relational import join_on, create_literal_df, with_rank

# The tree has one split per shard, so this limit bounds the broadcast size.
MAX_SHARDS = 2**18
# Approximate total bins per pass across all nodes, and the minimum and maximum bins per node.
_BINS_PER_PASS = 2**18
_FEWEST_BINS = 4
_MOST_BINS = 1024
_TIEBREAKER_RANGE = 2**62


class _SplitSearch(NamedTuple):
    """Remaining search range for the split point of a node, which is identified by its first shard.

    `wanted` is the number of bytes within the range that should go to the left child.
    """

    shard: int
    axis: int
    wanted: float
    low: float
    high: float
    low_tie: int = 0
    high_tie: int = _TIEBREAKER_RANGE


_SEARCH_SCHEMA = "shard int, axis int, wanted double, low double, high double, low_tie long, high_tie long"
_SPLIT_SCHEMA = "shard int, axis int, value double, from_tie long, upper_shard int"


def _build_coordinates(rows: DataFrame, dimensions: Sequence[Column]) -> list[Column]:
    """Convert dimensions to doubles. Non-finite numbers become null; non-numeric values are hashed as categories."""
    return [
        (
            when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
            if isinstance(field.dataType, NumericType)
            else xxhash64(value).cast("double")
        )
        for value, field in zip(
            dimensions, rows.select(*dimensions).schema, strict=True
        )
    ]


def _min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale `value` from [low, high] to [0, 1], mapping null to 0. Operands are halved first to avoid overflow."""
    if low == high:
        return lit(0.0)
    return coalesce(try_divide(value / 2 - low / 2, lit(high / 2 - low / 2)), lit(0.0))


def _bounding_box_aggs(num_axes: int) -> list[Column]:
    """Return aggregates for the total size (`bytes`) and per-axis bounds (`lows`, `highs`) of a set of points."""
    lows, highs = (
        array(*(agg(col("point")[axis]) for axis in range(num_axes)))
        for agg in (F.min, F.max)
    )
    return [
        coalesce(F.sum("size"), lit(0)).alias("bytes"),
        lows.alias("lows"),
        highs.alias("highs"),
    ]


def _narrow_searches(
    points: DataFrame, searches: list[_SplitSearch]
) -> list[tuple[_SplitSearch, int]]:
    """Run one histogram pass and return each search narrowed to its median bin, with that bin's size in bytes."""
    num_bins = min(max(_BINS_PER_PASS // len(searches), _FEWEST_BINS), _MOST_BINS)
    value = get("point", "axis")
    tiebreaker = col("tie")
    low, high, low_tie, high_tie = map(col, ("low", "high", "low_tie", "high_tie"))
    fraction = coalesce(
        try_divide(value - low, high - low),
        try_divide(tiebreaker - low_tie, high_tie - low_tie),
    )
    histogram = (
        points.join(
            broadcast(create_literal_df(points.sparkSession, searches, _SEARCH_SCHEMA)),
            "shard",
        )
        .filter(value.between(low, high) & tiebreaker.between(low_tie, high_tie))
        .groupBy("shard", floor(fraction * num_bins))
        .agg(
            F.sum("size"),
            F.min(value),
            F.max(value),
            F.min(tiebreaker),
            F.max(tiebreaker),
        )
    )
    bins_by_node = defaultdict(list)
    for shard, _, size, *bounds in sorted(histogram.collect()):
        bins_by_node[shard].append((size, bounds))

    def find_median_bin(search: _SplitSearch) -> tuple[_SplitSearch, int]:
        remaining_bytes, (*leading_bins, median_bin) = (
            search.wanted,
            bins_by_node[search.shard],
        )
        for size, bounds in leading_bins:
            if remaining_bytes <= size:
                median_bin = size, bounds
                break
            remaining_bytes -= size
        return (
            _SplitSearch(search.shard, search.axis, remaining_bytes, *median_bin[1]),
            median_bin[0],
        )

    return [find_median_bin(search) for search in searches]


def _split_level(
    points: DataFrame, num_axes: int, leaf_counts: dict[int, int]
) -> DataFrame:
    """Split every node that needs more than one leaf, reassigning its upper part to a higher shard number."""
    searches, splits = [], []
    for shard, size, lows, highs in (
        points.groupBy("shard").agg(*_bounding_box_aggs(num_axes)).collect()
    ):
        if (count := leaf_counts[shard]) > 1:
            axis = max(range(num_axes), key=lambda axis: highs[axis] - lows[axis])
            searches.append(
                _SplitSearch(
                    shard, axis, size * (count // 2) / count, lows[axis], highs[axis]
                )
            )
    while searches:
        narrowed = _narrow_searches(points, searches)
        searches = []
        for search, size in narrowed:
            if (search.low, search.low_tie) != (search.high, search.high_tie):
                searches.append(search)
            else:
                stays_left = 2 * search.wanted >= size
                upper_shard = search.shard + leaf_counts[search.shard] // 2
                splits.append(
                    (
                        search.shard,
                        search.axis,
                        search.low,
                        search.low_tie + stays_left,
                        upper_shard,
                    )
                )

    value = get("point", "axis")
    is_upper = (value > col("value")) | (
        (value == col("value")) & (col("tie") >= col("from_tie"))
    )
    joined = points.join(
        broadcast(create_literal_df(points.sparkSession, splits, _SPLIT_SCHEMA)),
        "shard",
        "left",
    )
    reassigned = joined.withColumn(
        "shard", when(is_upper, col("upper_shard")).otherwise(col("shard"))
    )
    return reassigned.select(*points.columns)


def _salt_skewed_ties(points: DataFrame, max_bytes: float) -> DataFrame:
    """Salt tiebreakers that are shared by multiple rows whose total size exceeds `max_bytes`."""
    sizes = points.groupBy("tie").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("repeats")
    )
    skewed = sizes.filter((col("bytes") > max_bytes) & (col("repeats") > 1))
    if skewed.isEmpty():
        return points
    salt = when(
        isnotnull("repeats"),
        pmod(xxhash64(monotonically_increasing_id()), lit(_TIEBREAKER_RANGE)),
    )
    salted = join_on(points, skewed, ["tie"], "left").withColumn(
        "tie", coalesce(salt, "tie")
    )
    return materialize(salted.select(*points.columns))


def assign_shards(
    rows: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Slots are consecutive within a shard and ordered by id.

    Pass either `target_bytes` or the number of `shards`. Each node is split along its widest dimension,
    relative to the whole table's range. A node with an odd number of leaves is split in proportion to its
    children's leaf counts instead of in half. A shard deviates from its even share of the bytes by at most
    the size of the largest row or group.

    Rows with the same `group` stay together unless they exceed half a shard, in which case they are distributed
    by id. Duplicate rows that exceed the same limit are distributed by position. Every row gets its own slot.
    Ties in a dimension are broken by a hash. A null or negative size counts as 0, a null or non-finite number
    as the minimum, and a null id, group or category as an ordinary value. With too few rows, some shards are empty.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or shards"
        )
    row_id = named(id_column)
    num_axes = len(dimensions)
    raw_points = materialize(
        rows.select(
            struct("*").alias("row"),
            row_id.alias("id"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            xxhash64(row_id if group is None else group).alias("group"),
            array(*_build_coordinates(rows, dimensions)).alias("point"),
        )
    )
    total_bytes, lows, highs = raw_points.agg(*_bounding_box_aggs(num_axes)).first()
    shards = max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There can be 1 to {MAX_SHARDS} shards, not {shards}")

    max_group_bytes = total_bytes / shards / 2
    tiebreaker = when(
        col("bytes") > max_group_bytes, xxhash64("group", "id")
    ).otherwise(col("group"))
    min_corner = array(
        *(
            _min_max_scale(col("lows")[axis], lows[axis], highs[axis])
            for axis in range(num_axes)
        )
    )
    grouped = join_on(
        raw_points,
        raw_points.groupBy("group").agg(*_bounding_box_aggs(num_axes)),
        ["group"],
    )
    points = materialize(
        grouped.select(
            "row",
            "id",
            "size",
            pmod(tiebreaker, lit(_TIEBREAKER_RANGE)).alias("tie"),
            min_corner.alias("point"),
        )
    )
    points = _salt_skewed_ties(points, max_group_bytes)

    # All points start in shard 0. A plain literal would turn joins on `shard` into nested loop joins.
    points = points.withColumn("shard", when(col("tie").isNotNull(), 0))
    leaf_counts = {0: shards}
    while len(leaf_counts) < shards:
        points = _split_level(points, num_axes, leaf_counts)
        for first_shard, count in list(leaf_counts.items()):
            if count > 1:
                leaf_counts |= {
                    first_shard: count // 2,
                    first_shard + count // 2: count - count // 2,
                }

    ranked = with_rank(points.drop("point"), ["id", "tie"], by=["shard"], name="slot")
    temp_column = get_unused_column_name(rows)
    assignment = struct("shard", (col("slot") - 1).alias("slot")).alias(temp_column)
    return expand_struct(ranked.select("row.*", assignment), col(temp_column)).drop(
        temp_column
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
