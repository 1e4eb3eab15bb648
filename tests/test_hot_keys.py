"""Test that joins with a hot key on both sides return all rows and spread the work across tasks."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lotledger.graph import partners
from lotledger.models import identities
from lotledger.operators import periods, portfolios, relational, violations

COUNT = 120


@pytest.fixture
def largest_share(monkeypatch):
    """Force small fan-out join slices and return a function that measures the largest partition's share of rows."""
    joined_dfs = []

    def fanout_join_spy(left, right, keys):
        joined_dfs.append(relational.fan_out(left, right, keys, slice_rows=COUNT // 8))
        return joined_dfs[-1]

    def get_max_partition_share() -> float:
        (joined_df,) = joined_dfs
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    for module in (identities, partners, periods, portfolios, violations):
        monkeypatch.setattr(module, "fan_out", fanout_join_spy)
    return get_max_partition_share


@pytest.fixture
def rows(spark):
    """Return rows with unique names and lots that all share one registration ID."""
    unique_columns = dict.fromkeys(
        ["bbl", "manager", "managing_agent"], col("id").cast("string")
    )
    return spark.range(COUNT).withColumns(
        {**unique_columns, "registrationid": lit("hot"), "contact_type": lit("Agent")}
    )


def test_manager_lots_with_hot_registration(rows, largest_share):
    manager_lots_df = portfolios.manager_lots(
        rows.union(rows), portfolios.registered_lots(rows), rows.select("bbl")
    )
    assert manager_lots_df.count() == COUNT**2 and largest_share() < 0.4


def test_agent_turnover_with_hot_registration(rows, largest_share):
    successor_df = rows.withColumns(
        {"registrationid": lit("next"), "manager": lit("new")}
    )
    combined_df = rows.union(successor_df)
    registered_on = when(col("manager") == "new", date(2021, 1, 1)).otherwise(
        date(2020, 1, 1)
    )
    changes_df = periods.compute_agent_turnover(
        combined_df, combined_df.withColumn("registered_on", registered_on)
    )
    assert (
        changes_df.groupBy(F.size("lost")).count().collect() == [(COUNT, COUNT)]
        and largest_share() < 0.4
    )


def test_frequent_pairs_with_two_hot_lots(rows, largest_share):
    manager_lots_df = rows.select(
        "manager", explode(lit(["a", "b"])).alias("bbl"), lit(True).alias("is_target")
    )
    assert (
        partners.find_frequent_pairs(
            partners.build_memberships(manager_lots_df)
        ).count()
        == COUNT * (COUNT - 1) // 2
    )
    assert largest_share() < 0.4


def test_partner_counts_with_many_groups_sharing_two_hot_lots(rows, largest_share):
    lots = array(lit("a"), lit("b"), floor(col("id") / 2).cast("string"))
    memberships = partners.build_memberships(
        rows.select("manager", explode(lots).alias("bbl"))
    )
    assert partners.count_partners(memberships, small_crowd=1).groupBy(
        "partners"
    ).count().collect() == [(COUNT - 1, COUNT)]
    assert largest_share() < 0.4


def test_hot_blocking_key_generates_all_candidate_pairs(rows, largest_share):
    block_columns = {"block": lit("hot"), "count": lit(1), "profile": struct("mention")}
    pairs_df = identities._pair_within_blocks(
        rows.select(col("manager").alias("mention")).withColumns(block_columns)
    )
    assert pairs_df.count() == pairs_df.distinct().count() == COUNT * (COUNT - 1) // 2
    assert largest_share() < 0.4


def test_range_join_with_violations_and_changes_in_same_lot_and_week(
    rows, largest_share
):
    hot_bbl = lit("hot").alias("bbl")
    changes_df = rows.select(
        col("id").alias("update_id"), hot_bbl, lit(date(2025, 1, 1)).alias("changed_on")
    )
    violations_df = rows.select(
        col("id").alias("violationid"),
        hot_bbl,
        lit(date(2025, 1, 2)).alias("inspected_on"),
    )
    assert (
        violations.join_observations_after(changes_df, violations_df, 30).count()
        == COUNT**2
        and largest_share() < 0.4
    )
