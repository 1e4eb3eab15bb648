"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

At a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability 0.4.
Independent sampling would miss the target through variance. Instead, documents are paired and expected
size is randomly transferred between them until one is decided (Deville and Tillé, 1998). This preserves
both each document's inclusion probability and the total. Each node of a reduction tree processes a bounded
group and passes its one undecided document to its parent, so a large source is spread across many tasks.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lotledger.llm.frames import named, materialize
from lotledger.llm.words import word_count
from lotledger.operators.relational import join_on, union_all, with_rank

# Approximate number of documents per node of the reduction tree.
FAN_IN = 1024


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources sorted ascending and nulls last."""
    sources = docs.select(named(source_column).alias("source")).distinct()
    ranked = with_rank(sources, [asc_nulls_last("source")])
    cycle_index = ((col("rank_no") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _allocate_budget(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < weight * budget_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * budget_per_weight))
        budget_per_weight = (share * total_size - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _pivotal_sample(group: pa.Table) -> pa.Table:
    """Round the `mass` of all but one unit in a node to 0 or the unit's full size, preserving the total mass."""
    # Sort by descending size so that similar-sized units are paired and the undecided one tends to be small.
    group = group.sort_by([("size", "descending"), ("unit", "ascending")])
    sizes, masses, draws = (
        group[name].to_pylist() for name in ("size", "mass", "draw")
    )
    pivot = 0
    for i in range(1, len(group)):
        pair_mass = masses[pivot] + masses[i]
        min_mass = max(pair_mass - sizes[i], 0)
        max_mass = min(pair_mass, sizes[pivot])
        # This selection probability preserves the expected mass of both units.
        winner, loser = (
            (pivot, i)
            if draws[i] * (max_mass - min_mass) < masses[pivot] - min_mass
            else (i, pivot)
        )
        masses[winner] = min(pair_mass, sizes[winner])
        masses[loser] = pair_mass - masses[winner]
        pivot = loser if pair_mass >= sizes[winner] else winner
    rounded = group.drop_columns(["mass", "draw"]).append_column(
        "mass", pa.array(masses, pa.float64())
    )
    return rounded.append_column(
        "is_held", pa.array([row == pivot for row in range(len(group))])
    )


def _select_extra_copies(units: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    """Select the units that get an extra copy. `max_nodes` is the largest leaf node count of any source."""
    levels: list[DataFrame] = []
    while True:
        draw = shiftrightunsigned(xxhash64("unit", lit(len(levels))), 11) / 2**53
        with_draws = units.select(
            "source", "node", "unit", "size", "mass", draw.alias("draw")
        )
        schema = (
            with_draws.drop("draw").withColumn("is_held", lit(True)).schema.toNullable()
        )
        sampled = materialize(
            with_draws.groupBy("source", "node").applyInArrow(_pivotal_sample, schema)
        )
        if max_nodes <= 1:
            return (
                union_all([*levels, sampled])
                .filter(2 * col("mass") >= col("size"))
                .select("source", "unit")
            )
        levels.append(sampled.filter(~col("is_held")))
        units = sampled.filter("is_held").withColumn(
            "node", floor(col("node") / fan_in)
        )
        max_nodes = -(-max_nodes // fan_in)


class SourceMixer:
    """Compute per-document copy counts so that sources match `weights`, a table of `source` and `weight`.

    The total budget is `share` times the corpus size. No source is repeated more than `max_repeats` times;
    any excess is redistributed to the others. Sizes are word counts unless `size` is given. The last undecided
    document of each source is rounded to the nearest whole copy, so the source misses its target by at most
    half a document. Sampling depends on `seed`, ids and texts, and not on row order or partitioning.

    Null sources and ids are treated as regular values. Sources without a positive weight are excluded, as are
    documents with a null or non-positive size. Multiple weights for a source are summed. Rows with the same
    source, id and text are rounded as one unit of their combined size, and each gets the same copy count.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_repeats: int = 3,
        size: Column | None = None,
        seed: int = 0,
        fan_in: int = FAN_IN,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        if fan_in < 2 or share < 0:
            raise ValueError("fan_in must be at least 2, and share at least 0")
        doc_id = named(id_column)
        text = named(text_column)
        keys = named(source_column).alias("source"), xxhash64(
            lit(seed), doc_id, text
        ).alias("unit")
        size = greatest(
            (word_count(text) if size is None else size).cast("long"), lit(0)
        )
        self._id_column = id_column
        self._rows = docs.select(*keys, struct("*").alias("row"))
        self._sizes = materialize(
            docs.select(*keys, doc_id.alias("id"), size.alias("size"))
        )

        sources = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias("nodes")
        )
        weighted = join_on(
            sources,
            weights.groupBy("source").agg(F.sum("weight").alias("weight")),
            ["source"],
            "left",
        )
        weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
        targets = _allocate_budget(
            materialize(weighted.withColumn("weight", weight)), share, max_repeats
        )
        self._targets = targets.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )

        units = self._sizes.groupBy("source", "unit").agg(F.sum("size").alias("size"))
        leaf_units = join_on(units, self._targets, ["source"]).withColumns(
            {"mass": col("rate") % 1 * col("size"), "node": pmod("unit", "nodes")}
        )
        max_nodes = targets.agg(F.max("nodes")).first()[0] or 0
        self._rounded_up = _select_extra_copies(
            leaf_units.filter(col("mass") > 0), max_nodes, fan_in
        ).withColumn("extra", lit(1))

    def _copies(self) -> DataFrame:
        rounded = join_on(self._sizes, self._rounded_up, ["source", "unit"], "left")
        copies = when(
            col("size") > 0, floor("rate") + coalesce("extra", lit(0))
        ).otherwise(0)
        return join_on(rounded, self._targets, ["source"]).withColumn(
            "copies", copies.cast("int")
        )

    def plan(self) -> DataFrame:
        """Return one row per input row with its id, `source`, `size`, `source_size`, `target` and `copies`."""
        doc_id = col("id").alias(self._id_column)
        return self._copies().select(
            doc_id, "source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, repeated according to its copy count."""
        copies = (
            self._copies()
            .groupBy("source", "unit")
            .agg(F.max("copies").alias("copies"))
        )
        sampled = join_on(
            self._rows, copies.filter(col("copies") > 0), ["source", "unit"]
        )
        return sampled.select("row", explode(sequence(lit(1), "copies"))).select(
            "row.*"
        )
