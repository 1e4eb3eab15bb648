"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash projects the unit vector
onto a Gaussian direction, adds a random offset and rounds down; a table's bucket key combines several hashes.
Vectors that share a bucket in any table are candidate pairs. Only bucket keys and node ids are shuffled for all
tables. Full vectors are sent only to the few cells where they have candidates, and edges are counted there
without emitting every pair.

An oversized cell has a core: the vectors within half the threshold angle of its centroid. By the triangle
inequality, all pairs in a core match, so they are counted without comparison and a dense cluster of any size
takes linear work.
"""

import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lotledger.graph.components import connected_components, find_local_components
from lotledger.llm.frames import named, materialize
from lotledger.llm.tiles import compare_tiles, all_blocks, assign_blocks
from lotledger.operators.relational import join_on

BLOCK_ROWS = 512

# Bucket width of each hash, as a multiple of the maximum distance between matching vectors.
_BUCKET_WIDTH_PER_RADIUS = 5
# Target number of collisions with unrelated vectors, per vector and table.
_FALSE_POSITIVE_RATE_PER_TABLE = 0.002
_ROWS_PER_STEP = 1024
# Core members must clear the cosine bound by this margin and have a norm in this range, to rule out rounding errors.
_CORE_MARGIN = 1e-9
_CORE_LENGTHS = (1e-100, 1e100)


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart collide under a single hash."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@dataclass(frozen=True)
class HashTables:
    width: float
    hashes: int
    tables: int
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def for_recall(
        cls, threshold: float, miss_chance: float, num_vectors: int, seed: int = 0
    ) -> "HashTables":
        """Enough hashes to keep so many `vectors` apart, then enough tables to find a pair at the threshold."""
        radius = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = _BUCKET_WIDTH_PER_RADIUS * radius
        p_near = _collision_probability(radius, width)
        p_unrelated = _collision_probability(math.sqrt(2), width)
        num_hashes = math.ceil(
            math.log(_FALSE_POSITIVE_RATE_PER_TABLE / max(num_vectors, 1), p_unrelated)
        )
        return cls(
            width,
            num_hashes,
            math.ceil(math.log(miss_chance) / math.log1p(-(p_near**num_hashes))),
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table.

        Directions and unit vectors are quantized to multiples of a power of two so their dot products are exact.
        This makes the keys deterministic across machines and batches.
        """
        dimension = vectors.shape[1]
        total_hashes = self.tables * self.hashes
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            directions = (
                np.round(rng.normal(size=(dimension, total_hashes)) * 2**10) / 2**10
            )
            multipliers = rng.integers(-(2**63), 2**63, total_hashes) | 1
            self._drawn[dimension] = (
                directions,
                rng.uniform(0, self.width, total_hashes),
                multipliers,
            )
        directions, offsets, multipliers = self._drawn[dimension]
        unit_vectors = (
            np.round(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 2**24)
            / 2**24
        )
        hash_values = np.floor(
            (unit_vectors @ directions + offsets) / self.width
        ).astype(np.int64)
        return (
            ((2 * hash_values + 1) * multipliers)
            .reshape(len(vectors), self.tables, self.hashes)
            .sum(axis=2)
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _compute_lsh_buckets(vector: Column, tables: HashTables) -> Column:
    @arrow_udf("array<long>")
    def stable_buckets(vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        keys = np.empty((len(vectors), tables.tables), np.int64)
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            for batch_indices in np.array_split(
                indices, math.ceil(len(indices) / _ROWS_PER_STEP)
            ):
                keys[batch_indices] = tables.buckets(
                    _to_scaled_matrix(vectors.take(batch_indices))
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * tables.tables, keys.ravel()
        )

    return stable_buckets(vector)


def _find_tile_edges(
    tile: pa.Table, second: int, tables: HashTables, threshold: float
) -> pa.Table:
    """Return each matched `node` in a tile with its match count (`links`) and an edge (`a`, `b`) to its local root.

    A pair can appear in several cells. To avoid double counting, it is counted only in the cell that holds its
    bucket from the first table where it collides. Pairs within the same `core` are skipped.
    """
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    keys = tables.buckets(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    in_cell = np.zeros(keys.shape, bool)
    cell_tables = tile["tables"].combine_chunks()
    in_cell[
        pc.list_parent_indices(cell_tables).to_numpy(), cell_tables.flatten().to_numpy()
    ] = True

    indices = np.arange(len(tile))
    cores = tile["core"].to_numpy()
    first_block = slice(second or None)
    left, right = np.nonzero(
        (indices[first_block, None] < indices[second:])
        & (cores[first_block, None] != cores[second:])
    )
    right = right + second
    candidates = np.zeros((len(tile), len(tile)), bool)
    for table in range(tables.tables):
        if not len(left):
            break
        collides = keys[left, table] == keys[right, table]
        candidates[left[collides], right[collides]] = in_cell[left[collides], table]
        left, right = left[~collides], right[~collides]

    left, right = np.nonzero(candidates)
    cosines = (vectors[first_block] @ vectors[second:].T)[left, right - second] / (
        norms[left] * norms[right]
    )
    left = left[cosines >= threshold]
    right = right[cosines >= threshold]
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    roots = ids[find_local_components(len(tile), left, right)]
    return pa.table(
        {"node": tile["node"], "links": degrees, "a": roots, "b": ids}
    ).filter(degrees > 0)


def _dot_product(one: str, other: str) -> Column:
    products = zip_with(one, other, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _assign_cores(
    members: DataFrame, vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Assign each `node` to the `core` of its largest oversized cell, if it is close enough to the centroid."""
    oversized_cells = members.groupBy("cell").count().filter(col("count") > block_rows)
    largest_cell = max_by("cell", struct("count", "cell")).alias("core")
    assignments = materialize(
        join_on(members, oversized_cells, ["cell"]).groupBy("node").agg(largest_cell)
    )
    if assignments.isEmpty():
        return assignments
    with_norms = join_on(vectors, assignments, ["node"]).withColumn(
        "length", sqrt(_dot_product("vector", "vector"))
    )
    candidates = materialize(with_norms).filter(col("length").between(*_CORE_LENGTHS))

    coordinates = candidates.select(
        "core", "length", posexplode("vector").alias("axis", "value")
    )
    axis_sums = coordinates.groupBy("core", "axis").agg(
        F.sum(col("value") / col("length")).alias("value")
    )
    centroids = axis_sums.groupBy("core").agg(
        sort_array(collect_list(struct("axis", "value")))["value"].alias("centre")
    )
    min_projection = (math.cos(math.acos(threshold) / 2) + _CORE_MARGIN) * sqrt(
        _dot_product("centre", "centre")
    )
    with_centroids = join_on(
        candidates, centroids.withColumn("least", min_projection), ["core"]
    )
    return materialize(
        with_centroids.filter(
            _dot_product("vector", "centre") > col("least") * col("length")
        ).select("node", "core")
    )


def _build_core_edges(cores: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return match counts and edges for all pairs within each core, in the same format as `_find_tile_edges`."""
    core_members = join_on(cores, vectors.drop("vector"), ["node"])
    totals = core_members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("a")
    )
    degree = (col("total") - col("copies")).alias("links")
    return join_on(core_members, totals, ["core"]).select(
        "node", degree, "a", col("id").alias("b")
    )


def _assign_blocks_by_core(
    members: DataFrame, cores: DataFrame, block_rows: int
) -> DataFrame:
    """Assign members to blocks, marking each cell's largest core as settled so its internal pairs are skipped.

    Each vector outside the cores gets its own singleton core.
    """
    with_cores = join_on(members, cores, ["node"], "left")
    core_sizes = (
        with_cores.filter(col("core").isNotNull()).groupBy("cell", "core").count()
    )
    largest_cores = core_sizes.groupBy("cell").agg(
        max_by("core", struct("count", "core")).alias("largest")
    )
    weighted = join_on(with_cores, largest_cores, ["cell"], "left").withColumn(
        "load", lit(1 / block_rows)
    )
    with_blocks = assign_blocks(
        weighted, is_settled=coalesce(col("core") == col("largest"), lit(False))
    )
    return with_blocks.withColumn("core", coalesce("core", -1 - col("node"))).drop(
        "largest"
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame, tables: HashTables, threshold: float, block_rows: int
) -> DataFrame:
    hashed = distinct_vectors.select(
        "node",
        "scope",
        posexplode(_compute_lsh_buckets(col("vector"), tables)).alias("table", "key"),
    )
    postings = materialize(hashed.select("node", "scope", "table", "key"))
    bucket_columns = ["scope", "table", "key"]
    buckets = postings.groupBy(*bucket_columns).agg(
        F.min("node").alias("cell"), count("*").alias("fill")
    )
    collisions = join_on(postings, buckets.filter(col("fill") > 1), bucket_columns)
    members = materialize(
        collisions.groupBy("cell", "node").agg(collect_list("table").alias("tables"))
    )

    vectors = distinct_vectors.select("node", "id", "copies", "vector")
    cores = _assign_cores(members, vectors, threshold, block_rows)
    with_blocks = _assign_blocks_by_core(members, cores, block_rows).filter(
        col("open_blocks") > 0
    )
    find_edges = partial(_find_tile_edges, tables=tables, threshold=threshold)
    schema = "node long, links long, a long, b long"
    tile_edges = compare_tiles(
        join_on(with_blocks, vectors, ["node"]), all_blocks(), find_edges, schema
    )
    return tile_edges.union(materialize(_build_core_edges(cores, vectors)))


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    miss_chance: float = 1e-4,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return the id, `n_links`, `component_id` and `kept` flag of each input row.

    Two vectors match if their cosine similarity is at least `threshold` and they have the same value in the
    `within` column. Pairs below the threshold never match. A pair at the threshold is missed with probability
    `miss_chance` regardless of input size, and more similar pairs are missed less often.
    `component_id` is the smallest id in the connected component, and the row with that id is kept.

    A row has no matches if its id or `within` value is null, or if its vector is null, zero, empty or contains a
    null or non-finite value. Rows with a null id are kept and have no component. Vectors of different dimensions
    never match. Identical vectors always match, including duplicate rows. Rows that share an id share a component.
    """
    if not (0.5 <= threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError("Needs a threshold from 0.5 to 1 and a chance between 0 and 1")
    row_id = named(id_column).cast("long")
    vector = named(vector_column)
    group_key = lit(0) if within is None else named(within)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        row_id.isNotNull()
        & group_key.isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    digest = struct(*(xxhash64(lit(salt), group_key, vector) for salt in (1, 2)))
    scope = xxhash64(group_key, size(vector)).alias("scope")
    keyed = rows.select(
        row_id.alias("id"),
        when(is_valid, digest).alias("digest"),
        scope,
        vector.alias("vector"),
    )

    vector_groups = keyed.filter(col("digest").isNotNull()).groupBy(
        "digest", "scope", "vector"
    )
    deduplicated = vector_groups.agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    distinct_vectors = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )
    max_scope_size = (
        distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    similarity_edges = _find_similarity_edges(
        distinct_vectors,
        HashTables.for_recall(threshold, miss_chance, max_scope_size, seed),
        threshold,
        block_rows,
    )

    with_degrees = join_on(
        distinct_vectors,
        similarity_edges.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
        "left",
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    per_vector = with_degrees.select("digest", col("id").alias("first_copy"), n_links)
    per_row = materialize(
        join_on(keyed.select("id", "digest"), per_vector, ["digest"], "left").drop(
            "digest"
        )
    )
    edges = (
        similarity_edges.select("a", "b")
        .union(per_row.select("first_copy", "id"))
        .filter(col("a") != col("b"))
    )
    with_components = join_on(
        per_row, connected_components(edges).toDF("id", "component"), ["id"], "left"
    )
    component = coalesce("component", "id")
    return with_components.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )
