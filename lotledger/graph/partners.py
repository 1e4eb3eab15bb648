"""Graph metrics for managers, where two managers are partners if they share a lot.

A lot with n managers implies O(n^2) partner edges, so that graph is never materialized. All algorithms
operate on *memberships*, one row per manager and lot, and propagate sums or minima through the lots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from lotledger.operators.relational import fan_out, join_on, unordered_digest, union_all
from lotledger.workspace import materialize, materialize_as_table

# Lots with up to this many managers are self-joined directly, producing at most this many rows per membership.
MAX_SMALL_LOT_DEGREE = 32
ITERATIONS_PER_CHECKPOINT = 5


def build_memberships(portfolios: DataFrame) -> DataFrame:
    """Return one row per `manager` and `bbl`, with the lot's degree (number of managers) as `crowd`."""
    pairs = portfolios.drop("roles")
    return materialize_as_table(
        join_on(pairs, pairs.groupBy("bbl").agg(count("*").alias("crowd")), ["bbl"])
    )


def compute_strengths(memberships: DataFrame) -> DataFrame:
    """Compute each manager's `shared_lots` and `strength` (weighted degree: shared lots summed over partners)."""
    return memberships.groupBy("manager").agg(
        count_if(col("crowd") > 1).alias("shared_lots"),
        F.sum(col("crowd") - 1).alias("strength"),
    )


def find_frequent_pairs(memberships: DataFrame) -> DataFrame:
    """Return all pairs of managers that share at least two lots.

    Uses prefix filtering: with lots ordered by degree, such a pair must share a lot that is last for
    neither manager. Each manager's highest-degree lot is therefore excluded from the self-join, which
    removes the hottest join key entirely, and is checked afterwards for the candidate pairs. Remaining
    high-degree lots are joined in slices.
    """
    managers = memberships.groupBy("manager").agg(
        count("*").alias("lots"), F.max(struct("crowd", "bbl")).alias("last")
    )
    prefix_lots = join_on(
        memberships.filter(col("crowd") > 1), managers, ["manager"]
    ).filter(col("bbl") != col("last.bbl"))
    prefix = materialize(
        prefix_lots.select(
            "bbl", "is_target", struct("manager", "lots", "last").alias("a")
        )
    )
    joined = fan_out(prefix, prefix.select("bbl", col("a").alias("b")), ["bbl"])
    pairs = (
        joined.filter(col("a.manager") < col("b.manager"))
        .groupBy("a", "b")
        .agg(count("*").alias("lots"), count_if("is_target").alias("target_lots"))
    )

    # Of the two excluded lots, only the one that sorts first can also be shared.
    candidates = pairs.withColumns(
        {
            "bbl": least("a.last", "b.last")["bbl"],
            "manager": when(col("a.last") < col("b.last"), col("b.manager")).otherwise(
                col("a.manager")
            ),
        }
    )
    shared_lots = col("lots") + col("crowd").isNotNull().cast("int")
    return (
        candidates.transform(join_on, memberships, ["manager", "bbl"], "left")
        .filter(shared_lots >= 2)
        .select(
            col("a.manager").alias("manager_a"),
            col("b.manager").alias("manager_b"),
            shared_lots.alias("shared_lots"),
            (col("target_lots") + col("is_target").eqNullSafe(True).cast("int")).alias(
                "shared_target_lots"
            ),
            col("a.lots").alias("lots_a"),
            col("b.lots").alias("lots_b"),
            (shared_lots / (col("a.lots") + col("b.lots") - shared_lots)).alias(
                "overlap"
            ),
        )
    )


def count_partners(
    memberships: DataFrame, small_crowd: int = MAX_SMALL_LOT_DEGREE
) -> DataFrame:
    """Return the exact number of distinct `partners` for each manager that has any.

    Managers with the same set of high-degree lots form a group, keyed by a 128-bit hash of that set
    (`circle`). They all reach the same managers through those lots, so the count is computed once per group:
    the managers on its largest lot, plus those found only on its other lots. Partners from small lots are
    enumerated and added unless the group already counts them.
    """
    degree = col("crowd")
    partner = col("manager").alias("partner")
    small = memberships.filter(degree.between(2, small_crowd))
    large = memberships.filter(degree > small_crowd)
    large_lot_partners = large.select("bbl", partner)
    largest_lot_partners = large_lot_partners.withColumnRenamed("bbl", "largest")

    groups = materialize(
        large.groupBy("manager").agg(
            unordered_digest("bbl").alias("circle"),
            max_by("bbl", struct(degree, "bbl")).alias("largest"),
            (F.max(degree) - 1).alias("partners"),
        )
    )
    representatives = groups.groupBy("circle", "largest").agg(
        F.min("manager").alias("manager")
    )
    other_lots = join_on(large, representatives, ["manager"]).filter(
        col("bbl") != col("largest")
    )
    candidates = (
        fan_out(
            other_lots.select("bbl", "circle", "largest"), large_lot_partners, ["bbl"]
        )
        .drop("bbl")
        .distinct()
    )
    extra_partners = join_on(
        candidates, largest_lot_partners, ["largest", "partner"], "left_anti"
    ).drop("largest")

    pairs = small.join(small.select("bbl", partner), "bbl").filter(
        col("manager") != col("partner")
    )
    small_lot_partners = join_on(
        pairs.select("manager", "partner").distinct(), groups, ["manager"], "left"
    )
    for counted in (largest_lot_partners, extra_partners):
        small_lot_partners = join_on(
            small_lot_partners, counted, counted.columns, "left_anti"
        )

    extra_counts = extra_partners.groupBy("circle").agg(count("*").alias("partners"))
    counts = [
        groups.select("manager", "partners"),
        join_on(groups.select("manager", "circle"), extra_counts, ["circle"]),
        small_lot_partners.select("manager", lit(1).alias("partners")),
    ]
    return union_all(counts).groupBy("manager").agg(F.sum("partners").alias("partners"))


def influence(
    memberships: DataFrame, iterations: int = 10, reset_prob: float = 0.15
) -> DataFrame:
    """Compute each manager's `influence` as PageRank over partners, weighted by shared lots and initialized to 1.

    Each manager sends an equal contribution to each of its lots (`pot`) and receives the lot's total. Its own
    contributions are cancelled by a virtual lot whose weight is minus its number of shared lots. Each iteration
    therefore reads the previous one only once, and several run in one query that shuffles the links once.
    """
    managers = materialize(
        compute_strengths(memberships).withColumn("id", monotonically_increasing_id())
    )
    shared = join_on(memberships.filter(col("crowd") > 1), managers, ["manager"])
    virtual_links = managers.select(
        "id", "strength", concat(lit("#"), "id"), -col("shared_lots")
    )
    links = materialize_as_table(
        shared.select(
            "id", "strength", col("bbl").alias("pot"), lit(1).alias("weight")
        ).union(virtual_links)
    )
    contribution_sum = F.sum(try_divide("influence", "strength")).alias("held")
    incoming = coalesce(F.sum(col("weight") * col("held")), lit(0.0))
    ranks = managers.select("id", lit(1.0).alias("influence"))
    for remaining in reversed(range(iterations)):
        lot_totals = join_on(links, ranks, ["id"]).groupBy("pot").agg(contribution_sum)
        ranks = (
            join_on(links, lot_totals, ["pot"])
            .groupBy("id")
            .agg((reset_prob + (1 - reset_prob) * incoming).alias("influence"))
        )
        if remaining % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return managers.join(ranks, "id").select("manager", "influence")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each manager's nearest source `manager` and its distance in `hops` over shared lots.

    Uses multi-source breadth-first search. A layer's neighbors are in the previous, current or
    next layer, so only the last two layers need to be excluded as already visited.
    """
    managers = memberships.select("manager").distinct()
    links = memberships.filter(col("crowd") > 1).select("manager", "bbl")
    min_source = F.min("nearest_source").alias("nearest_source")
    seeds = managers.join(sources, "manager", "left_semi").withColumn(
        "nearest_source", col("manager")
    )
    layers = [materialize_as_table(seeds)]
    while not layers[-1].isEmpty():
        lots = join_on(links, layers[-1], ["manager"]).groupBy("bbl").agg(min_source)
        visited = (layer.withColumn("known", lit(True)) for layer in layers[-2:])
        candidates = union_all([join_on(links, lots, ["bbl"]), *visited]).groupBy(
            "manager"
        )
        frontier = candidates.agg(min_source, F.max("known").alias("known")).filter(
            isnull("known")
        )
        layers.append(materialize_as_table(frontier.drop("known")))
    distances = union_all(
        [layer.withColumn("hops", lit(hops)) for hops, layer in enumerate(layers)]
    )
    return managers.join(distances, "manager", "left").select(
        "manager", "hops", "nearest_source"
    )
