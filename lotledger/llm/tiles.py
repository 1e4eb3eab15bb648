"""Tiled pairwise comparison of candidate bucket members in bounded-size tasks, without materializing the pairs.

Buckets with the same smallest member form one `cell`, so a cluster of near-duplicates that shares hundreds of
buckets is compared once instead of once per bucket. Each cell is split into blocks. A tile is either one block,
compared with itself, or two blocks, compared with each other.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lotledger.llm.frames import materialize
from lotledger.operators.relational import join_on, spread


def assign_blocks(members: DataFrame, is_settled: Column | None = None) -> DataFrame:
    """Assign each `node` in a `cell` to a `block`, where `load` is the fraction of a block that the node occupies.

    Settled members need not be compared with each other. The first `open_blocks` of a cell's `blocks` hold
    the unsettled members.
    """
    flagged = members.withColumn(
        "is_settled", lit(False) if is_settled is None else is_settled
    )

    def count_blocks(condition: Column) -> Column:
        load = when(condition, least("load", lit(1.0))).otherwise(0.0)
        # Sum decimals instead of doubles so that the result is deterministic on recomputation.
        return ceil(F.sum(load.cast("decimal(10, 9)"))).cast("int")

    open_blocks = count_blocks(~col("is_settled"))
    settled_blocks = count_blocks(col("is_settled"))
    cells = flagged.groupBy("cell").agg(
        open_blocks.alias("open_blocks"), (open_blocks + settled_blocks).alias("blocks")
    )
    node_hash = xxhash64("node")
    first_settled = col("open_blocks")
    block = when(
        col("is_settled"),
        first_settled + pmod(node_hash, col("blocks") - first_settled),
    )
    block = block.otherwise(pmod(node_hash, first_settled)).cast("int")
    return (
        join_on(flagged, cells, ["cell"])
        .withColumn("block", block)
        .drop("load", "is_settled")
    )


def all_blocks() -> Column:
    """Return every block that a member must be compared with so that no pair is missed."""
    last_block = (
        when(col("block") < col("open_blocks"), col("blocks")).otherwise(
            col("open_blocks")
        )
        - 1
    )
    return when(last_block >= 0, sequence(lit(0), last_block))


def adjacent_blocks() -> Column:
    """Return a member's block and its two neighbours, which is enough to connect a dense cluster in linear time."""
    return sequence(
        greatest(col("block") - 1, lit(0)), least(col("block") + 1, col("blocks") - 1)
    )


def compare_tiles(
    members: DataFrame,
    partners: Column,
    compare: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `compare` on every tile that pairs a member's block with one of its `partners`, and materialize the results.

    `compare` receives the tile's rows sorted by block, and the offset of the second block (0 for a single-block
    tile). In both cases, the row pairs to compare are (i, j) with i < j and j >= offset.
    """
    exploded = members.withColumn("partner", explode(partners)).drop(
        "open_blocks", "blocks"
    )
    tile_keys = {
        "first": least("block", "partner"),
        "second": greatest("block", "partner"),
    }

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        return compare(
            tile, int((tile["block"].to_numpy() < tile["second"].to_numpy()).sum())
        )

    tiles = spread(
        exploded.withColumns(tile_keys).drop("partner"), "cell", *tile_keys
    ).groupBy("cell", *tile_keys)
    return materialize(tiles.applyInArrow(compare_tile, schema))
