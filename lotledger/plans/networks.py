"""Jobs for name and address matching, manager network analysis and spatial clustering of buildings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from lotledger.functions.rules import is_dense
from lotledger.functions.text import build_address_key
from lotledger.graph import (
    communities,
    networks,
    partners,
    proximity,
    similarity,
    typos,
)
from lotledger.operators import portfolios, scoring
from lotledger.operators.relational import join_on
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.workspace import materialize, run_concurrently

QUARTER_MILE_FEET = 1320


def similar_manager_names(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """Find name pairs with an edit distance of one or two, with the contact row count for each name."""
    spellings_df = portfolios.spellings(HousingDataset(spark, data_dir).named_contacts)
    counts_df = spellings_df.groupBy(col("name_key").alias("key")).agg(
        F.sum("contact_rows").alias("rows")
    )
    keys_df = materialize(counts_df).filter(length("key") >= min_length)
    pairs_df = typos.find_typo_pairs(keys_df)
    for side in "ab":
        pairs_df = join_on(
            pairs_df, keys_df.toDF(f"key_{side}", f"rows_{side}"), [f"key_{side}"]
        )
    return pairs_df


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate mailing addresses."""
    addresses_df = (
        HousingDataset(spark, data_dir).contacts.select("mailing_address").distinct()
    )
    address_keys_df = materialize(
        addresses_df.select(
            build_address_key("mailing_address").alias("text")
        ).distinct()
    )
    return similarity.find_near_duplicate_texts(address_keys_df).toDF(
        "address_a", "address_b", "similarity"
    )


def manager_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group managers into networks by matching names and shared offices."""
    return networks.manager_networks(HousingDataset(spark, data_dir).named_contacts)


def network_scores(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score each network as a single portfolio and include its highest individual member score."""
    dataset = HousingDataset(spark, data_dir, policy)
    network_lookup_df, portfolios_df, counts_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                networks.manager_networks(dataset.named_contacts).drop("members")
            ),
            lambda: materialize(
                dataset.target_portfolios(*scoring.SCORING_LOT_COLUMNS)
            ),
            lambda: materialize(dataset.distinct_violation_counts),
        ],
    )
    network_lots_df = (
        join_on(portfolios_df, network_lookup_df, ["manager"])
        .drop("manager")
        .withColumnRenamed("network", "manager")
        .distinct()
    )
    scoring_tasks = [
        partial(scoring.score_portfolios, df, counts_df, policy)
        for df in (network_lots_df, portfolios_df)
    ]
    network_scores_df, manager_scores_df = run_concurrently(spark, scoring_tasks)
    member_stats_df = (
        manager_scores_df.join(network_lookup_df, "manager")
        .groupBy("network")
        .agg(
            count("*").alias("names"),
            F.max("priority_score").alias("best_member_score"),
        )
    )
    scored_df = network_scores_df.withColumnRenamed("manager", "network").join(
        member_stats_df, "network"
    )
    return scored_df.select(
        "network",
        "names",
        *scoring.MEASURE_COLUMNS,
        *scoring.SCORE_COLUMNS,
        "best_member_score",
    )


def shared_lot_pairs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find pairs of managers that share at least two buildings."""
    return partners.find_frequent_pairs(
        partners.build_memberships(
            HousingDataset(spark, data_dir, policy).portfolios("is_target")
        )
    )


def manager_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's centrality and partner count in the shared-building graph."""
    memberships_df = partners.build_memberships(
        HousingDataset(spark, data_dir).portfolios()
    )
    influence_df, partner_counts_df = run_concurrently(
        spark,
        [
            lambda: partners.influence(memberships_df),
            lambda: materialize(partners.count_partners(memberships_df)),
        ],
    )
    joined_df = influence_df.join(partner_counts_df, "manager", "left")
    return joined_df.select(
        "manager", coalesce("partners", lit(0)).alias("partners"), "influence"
    )


def referral_hops(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find each manager's nearest tier A referral source in the shared-building graph."""
    dataset = HousingDataset(spark, data_dir, policy)
    memberships_df, scored_df = run_concurrently(
        spark,
        [
            lambda: partners.build_memberships(dataset.portfolios()),
            lambda: dataset.scored,
        ],
    )
    return partners.find_nearest_sources(
        memberships_df, scored_df.filter(col("tier") == "A")
    )


def manager_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of owners and agents that mostly work with each other."""
    return communities.detect_communities(
        partners.build_memberships(HousingDataset(spark, data_dir).portfolios())
    )


def walking_density(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    radius_feet: int = QUARTER_MILE_FEET,
) -> DataFrame:
    """Compare walking-distance and same-ZIP density flags for each manager's target buildings."""
    dataset = HousingDataset(spark, data_dir, policy)

    def compute_walking_density() -> DataFrame:
        return materialize(
            proximity.find_densest_locations(
                dataset.target_portfolios(*proximity.AXES), radius_feet
            )
        )

    def compute_zip_density() -> DataFrame:
        return materialize(
            dataset.managers(violation_counts=dataset.no_violation_counts).select(
                "manager", "density_flag"
            )
        )

    locations_df, reported_df = run_concurrently(
        spark, [compute_walking_density, compute_zip_density]
    )
    return locations_df.withColumn(
        "walking_flag", is_dense(col("most_nearby"), policy)
    ).join(reported_df, "manager")


def building_clusters(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    radius_feet: int = 300,
) -> DataFrame:
    """Cluster target buildings into service areas by linking buildings within `radius_feet` of each other."""
    return proximity.cluster_lots(
        HousingDataset(spark, data_dir, policy).current_lots.filter("is_target"),
        radius_feet,
    )
