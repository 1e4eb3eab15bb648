"""Manager shortlists for prioritized outreach and manual review."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    least,
    lit,
    row_number,
    sha2,
    sort_array,
)

from lotledger.operators.relational import join_on, create_literal_df
from lotledger.workspace import materialize

# Bounds the collected manager overlaps to 2 ** SHORTLIST_SIZE rows, regardless of the number of lots.
SHORTLIST_SIZE = 16


class Pick(NamedTuple):
    manager: str
    lots: int
    units: float

    @property
    def order(self) -> tuple[float, str]:
        return -self.units, self.manager


def _select_next_picks(
    uncovered: DataFrame, max_picks: int, shortlist: int
) -> list[Pick]:
    """Return the next greedy cover picks that can be determined from one shortlist of top managers.

    A manager's marginal gain never increases as others are picked. The best candidate is therefore the
    next pick as long as it still beats the initial gain of the best manager outside the shortlist.
    """
    gains = uncovered.groupBy("manager").agg(
        count("*").alias("lots"), F.sum("unitsres").alias("units")
    )
    top_managers = [
        Pick(*row)
        for row in gains.orderBy(desc("units"), "manager").take(shortlist + 1)
    ]
    candidate_names = [pick.manager for pick in top_managers[:shortlist]]
    excluded = top_managers[shortlist:]
    if not candidate_names:
        return []

    managers_per_lot = (
        uncovered.filter(col("manager").isin(candidate_names))
        .groupBy("bbl", "unitsres")
        .agg(sort_array(collect_set("manager")).alias("holders"))
    )
    overlaps = (
        managers_per_lot.groupBy("holders")
        .agg(count("*").alias("lots"), F.sum("unitsres").alias("units"))
        .collect()
    )

    def compute_marginal_gain(name: str) -> Pick:
        manager_groups = [group for group in overlaps if name in group.holders]
        return Pick(
            name,
            sum(group.lots for group in manager_groups),
            sum(group.units for group in manager_groups),
        )

    picks: list[Pick] = []
    while overlaps and len(picks) < max_picks:
        best = min(
            (pick for pick in map(compute_marginal_gain, candidate_names) if pick.lots),
            key=lambda pick: pick.order,
        )
        if picks and excluded and excluded[0].order < best.order:
            break
        picks.append(best)
        overlaps = [group for group in overlaps if best.manager not in group.holders]
    return picks


def greedy_cover(
    portfolios: DataFrame, max_picks: int = 20, shortlist: int = SHORTLIST_SIZE
) -> DataFrame:
    """Select up to `max_picks` managers, at each step taking the one whose lots add the most uncovered units."""
    picks: list[Pick] = []
    uncovered = portfolios.select("manager", "bbl", "unitsres")
    while len(picks) < max_picks:
        uncovered = materialize(uncovered)
        new_picks = _select_next_picks(uncovered, max_picks - len(picks), shortlist)
        if not new_picks:
            break
        picks += new_picks
        covered = uncovered.filter(
            col("manager").isin([pick.manager for pick in new_picks])
        ).select("bbl")
        uncovered = join_on(uncovered, covered, ["bbl"], "left_anti")

    rows = [
        (pick_no, *pick, sum(earlier.units for earlier in picks[:pick_no]))
        for pick_no, pick in enumerate(picks, 1)
    ]
    schema = "pick_no int, manager string, new_lots bigint, new_units double, covered_units double"
    return create_literal_df(portfolios.sparkSession, rows, schema)


def sample_tiers(scored: DataFrame, per_tier: int = 25) -> DataFrame:
    """Return a deterministic sample stratified by tier, selected by name hash, with its sampling `weight`."""
    hashed = scored.select(
        "manager", "tier", "priority_score", sha2("manager", 256).alias("draw")
    )
    # The rank filter lets Spark apply a window group limit, keeping only the lowest hashes per tier before the shuffle.
    rank = row_number().over(Window.partitionBy("tier").orderBy("draw"))
    sample = hashed.withColumn("place", rank).filter(col("place") <= per_tier)
    tier_sizes = scored.groupBy("tier").agg(count("*").alias("tier_managers"))
    weight = col("tier_managers") / least("tier_managers", lit(per_tier))
    return sample.join(tier_sizes, "tier").select(
        *hashed.columns, "tier_managers", weight.alias("weight")
    )
