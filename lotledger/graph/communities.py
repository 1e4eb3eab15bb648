"""Detect communities of managers using modularity-based label propagation.

Labels propagate over the bipartite manager-lot graph, so manager pairs are never enumerated and only
connected managers can share a community. Few managers move after the first steps, so each step evaluates
only those whose best community could have changed, and updates only the state affected by their moves.
"""

from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from lotledger.graph.partners import compute_strengths
from lotledger.operators.relational import join_on, union_all, with_rank
from lotledger.workspace import materialize_as_table, release


class _CommunityState(NamedTuple):
    """Community assignments, member counts per community and lot (`present`), and each community's `volume`.

    In `labels`, `inside` is a lower bound on a manager's intra-community strength. `stirred` is a dirty flag,
    set when a community on one of the manager's lots has gained or lost a member since its last turn.
    """

    labels: DataFrame
    presence: DataFrame
    volumes: DataFrame
    largest_volume: int
    modularity: Fraction


def _measure(
    labels: DataFrame, presence: DataFrame, volumes: DataFrame, total_strength: int
) -> _CommunityState:
    """Build the state and compute its modularity, using integer sums so the result is independent of partitioning."""
    present, volume = (col(name).cast("decimal(18)") for name in ("present", "volume"))
    sums = union_all([presence, volumes]).agg(
        F.sum(present * (present - 1)), F.sum(volume * volume), F.max("volume")
    )
    internal_strength, squared_volume_sum, largest_volume = sums.first()
    modularity = Fraction(
        int(internal_strength) * total_strength - int(squared_volume_sum),
        total_strength**2,
    )
    return _CommunityState(labels, presence, volumes, largest_volume, modularity)


def _find_move_candidates(grouping: _CommunityState, total_strength: int) -> DataFrame:
    """Return the managers that might change community.

    Skip those unaffected by recent moves and those whose gain from staying exceeds their external strength.
    """
    strength = col("strength")
    internal_strength = col("inside")
    min_stay_gain = (
        internal_strength - strength / total_strength * grouping.largest_volume
    )
    return grouping.labels.filter(
        col("stirred") & (min_stay_gain <= strength - internal_strength)
    )


def _choose(
    links: DataFrame,
    managers: DataFrame,
    grouping: _CommunityState,
    total_strength: int,
) -> DataFrame:
    """Pick each manager's community by modularity gain, from its current one and the most frequent on each lot."""
    managers = materialize_as_table(managers.select("manager", "strength", "community"))
    memberships = materialize_as_table(links.join(managers, "manager"))
    presence = grouping.presence.join(memberships, "lot", "left_semi")
    presence = materialize_as_table(presence.join(grouping.volumes, "community"))
    top_by_lot = presence.groupBy("lot").agg(
        F.max(struct("present", "volume", "community")).alias("leader")
    )

    strength = col("strength")
    current = memberships.join(presence, ["lot", "community"]).withColumns(
        {
            "present": col("present") - 1,
            "volume": col("volume") - strength,
            "own": col("community"),
        }
    )
    proposed = join_on(
        memberships.withColumnRenamed("community", "own"),
        top_by_lot.select("lot", "leader.*"),
        ["lot"],
    )
    options = union_all([current, proposed.filter("community != own")]).groupBy(
        "manager", strength, "own", "community"
    )
    gain = F.sum("present") - strength / total_strength * F.max("volume")
    gains = options.agg(gain.alias("gain"), F.sum("present").alias("ties"))
    best = F.max(struct("gain", col("community").alias("chosen"), "ties")).alias("best")
    choices = gains.groupBy("manager", strength, "own").agg(best)
    choices = materialize_as_table(
        choices.select("manager", strength, "own", "best.chosen", "best.ties")
    )
    release(managers, memberships, presence)
    return choices


def _update_communities(
    links: DataFrame, grouping: _CommunityState, total_strength: int, step: int
) -> _CommunityState:
    """Run one propagation step. Deltas are materialized first so that Spark plans joins using their small size."""
    # Synchronous updates could make partners swap labels forever, so two halves alternate after the first step.
    is_active = lit(True) if step == 0 else col("turn") == step % 2
    choices = _choose(
        links,
        _find_move_candidates(grouping, total_strength).filter(is_active),
        grouping,
        total_strength,
    )
    moves = choices.filter("chosen != own")
    moved_links = materialize_as_table(
        links.join(moves, "manager").select("lot", "own", "chosen")
    )

    def apply_moves(totals: DataFrame, moved: DataFrame, amount: Column) -> DataFrame:
        *keys, metric = totals.columns
        deltas = {"own": -amount, "chosen": amount}
        changes = (
            moved.withColumns({"community": col(side), metric: delta})
            for side, delta in deltas.items()
        )
        return (
            union_all([totals, *changes])
            .groupBy(*keys)
            .agg(F.sum(metric).alias(metric))
            .filter(col(metric) > 0)
        )

    affected, unaffected = (
        grouping.presence.join(moved_links, "lot", how)
        for how in ("left_semi", "left_anti")
    )
    presence = materialize_as_table(
        unaffected.unionByName(apply_moves(affected, moved_links, lit(1)))
    )
    volumes = materialize_as_table(
        apply_moves(grouping.volumes, moves, col("strength"))
    )

    changed_communities = moves.select(
        explode(array("own", "chosen")).alias("community")
    ).distinct()
    lot_changes = union_all(
        [presence.join(changed_communities, "community", "left_semi"), moved_links]
    )
    lots = materialize_as_table(
        lot_changes.groupBy("lot").agg(F.count("chosen").alias("movers"))
    )
    dirty = materialize_as_table(
        links.join(lots, "lot").groupBy("manager").agg(F.sum("movers").alias("movers"))
    )
    labels = grouping.labels.join(choices.drop("strength"), "manager", "left").join(
        dirty, "manager", "left"
    )
    labels = labels.withColumns(
        {
            "community": coalesce("chosen", "community"),
            "inside": coalesce("ties", "inside") - coalesce("movers", lit(0)),
            "stirred": isnotnull("movers") | (col("stirred") & ~is_active),
        }
    )
    labels = materialize_as_table(labels.select(*grouping.labels.columns))
    release(choices, moved_links, lots, dirty)
    return _measure(labels, presence, volumes, total_strength)


def _propagate_labels(
    links: DataFrame, labels: DataFrame, total_strength: int, least_gain: float
) -> DataFrame:
    """Iterate until two steps (one per half) together gain at most `least_gain`, and return the best labels.

    Gain is measured in units of strength, where 1 is the minimum for a manager with a partner. Total strength
    grows quadratically with lot degree, so normalizing by it would let one large lot mask all other gains.
    """
    presence = links.select(
        "lot", col("manager").alias("community"), lit(1).alias("present")
    )
    volumes = labels.select("community", col("strength").alias("volume"))
    best = current = _measure(
        *map(materialize_as_table, (labels, presence, volumes)), total_strength
    )
    best_modularities = [best.modularity]
    for step in count():
        previous = current
        stored_labels = {best.labels, current.labels}
        current = _update_communities(links, previous, total_strength, step)
        best = max(best, current, key=lambda grouping: grouping.modularity)
        release(previous.presence, previous.volumes, *(stored_labels - {best.labels}))
        best_modularities.append(best.modularity)
        if (
            step >= 2
            and (best_modularities[-1] - best_modularities[-3]) * total_strength
            <= least_gain
        ):
            return best.labels


def detect_communities(memberships: DataFrame, least_gain: float = 1e-3) -> DataFrame:
    """Deterministically assign each `manager` to a `community`.

    Each community is named after its smallest manager name, and `members` holds its size.
    """
    # Encode managers and lots as integer ids. Manager ids preserve name order, which is used to break ties.
    managers = with_rank(
        compute_strengths(memberships).select("manager", "strength"),
        ["manager"],
        name="number",
    )
    manager_id = col("number")
    turn = pmod(xxhash64("manager"), lit(2)).alias("turn")
    labels = managers.withColumn("community", manager_id)
    if total_strength := memberships.agg(F.sum(col("crowd") - 1)).first()[0]:
        shared = memberships.filter(col("crowd") > 1)
        lots = materialize_as_table(
            shared.select("bbl")
            .distinct()
            .withColumn("lot", monotonically_increasing_id())
        )
        links = join_on(join_on(shared, lots, ["bbl"]), managers, ["manager"])
        links = materialize_as_table(links.select(manager_id.alias("manager"), "lot"))
        initial = labels.filter(col("strength") > 0).select(
            manager_id.alias("manager"), "strength", "community", turn
        )
        initial = initial.withColumns({"inside": lit(0), "stirred": lit(True)})
        assignments = _propagate_labels(
            links, initial, total_strength, least_gain
        ).select("manager", "community")
        release(lots, links)
        labels = managers.join(
            assignments.toDF("number", "community"), "number", "left"
        )
        labels = labels.withColumn("community", coalesce("community", manager_id))
    communities = labels.groupBy("community").agg(
        F.min("manager").alias("name"), F.count("*").alias("members")
    )
    return join_on(labels, communities, ["community"]).select(
        "manager", col("name").alias("community"), "members"
    )
