"""Jobs that rank managers in alternative markets and prepare rankings for sales outreach."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotledger.operators import markets, outreach, rollup, scoring
from lotledger.operators.buildings import with_violation_count
from lotledger.operators.holdings import Holdings, MarketKeys, from_contacts_pooled
from lotledger.operators.relational import join_on, create_literal_df
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.session import shuffle_partitions
from lotledger.sources.reports import replace_partitions
from lotledger.workspace import (
    resolve_job_dir,
    materialize,
    materialize_as_table,
    run_concurrently,
)

UNIT_RANGES = tuple(product((10, 25, 40), (80, 120, 200)))
YEARS = range(2021, 2026)


def target_zip_union(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each ZIP in the neighborhoods table with its neighborhood assignment and matching lot row count."""
    dataset = HousingDataset(spark, data_dir, policy)
    return markets.count_lots_per_listed_zip(
        markets.build_zip_lookup(dataset.raw("neighborhoods")), dataset.lots, policy
    )


def manager_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Write a citywide table with one row per named manager and lot, partitioned by ZIP.

    If `only` is given, overwrite just the partitions for those ZIPs, including malformed ones.
    """
    dataset = HousingDataset(spark, data_dir, policy)
    zip_partition = markets.zip_partition_value(col("zipcode"))
    if only is not None:
        only = [
            value
            for (value,) in create_literal_df(spark, zip(only), "zipcode string")
            .select(zip_partition)
            .collect()
        ]
    df = with_violation_count(
        dataset.portfolios(*scoring.SCORING_LOT_COLUMNS, "is_target"),
        dataset.violation_counts,
    )
    df = df.withColumn("zip_folder", zip_partition)
    job_dir = resolve_job_dir(spark, "portfolios", output_dir)
    # Range partitioning keeps a small ZIP in one file and splits a large one across several write tasks.
    partitioned_df = df.repartitionByRange(
        shuffle_partitions(spark), "zip_folder", "bbl", "manager"
    )
    return replace_partitions(
        partitioned_df, f"{job_dir}/manager_lots", "zip_folder", only
    ).drop("zip_folder")


def manager_scores_deduplicated(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare reported scores with scores that deduplicate lots and violations and exclude unnamed contacts."""
    dataset = HousingDataset(spark, data_dir, policy)
    portfolios_df = dataset.target_portfolios(*scoring.SCORING_LOT_COLUMNS)
    counts_df = dataset.distinct_violation_counts
    deduplicated_df, reported_df = run_concurrently(
        spark,
        [
            lambda: scoring.score_portfolios(portfolios_df, counts_df, policy),
            lambda: dataset.scored,
        ],
    )
    return scoring.with_reported_score(deduplicated_df, reported_df)


def neighborhood_manager_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Write one ranked report for each row of the neighborhoods table, or just for the IDs in `only`."""
    dataset = HousingDataset(spark, data_dir, policy)
    group_cols = ["neighborhood_id", "neighborhood"]
    lookup_df = markets.build_zip_lookup(dataset.raw("neighborhoods"))
    if only is not None:
        lookup_df = lookup_df.filter(col("neighborhood_id").isin(list(only)))
    managers_df = dataset.managers(
        MarketKeys(targets=group_cols),
        targets=markets.get_target_lots_by_neighborhood(
            lookup_df, dataset.lots, policy
        ),
    )
    ranked_df = scoring.rank_markets(managers_df, group_cols, policy).orderBy(
        "neighborhood_id", "rank_no"
    )
    job_dir = resolve_job_dir(spark, "neighborhoods", output_dir)
    return replace_partitions(ranked_df, f"{job_dir}/reports", "neighborhood_id", only)


def manager_scores_by_role(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank managers within each contact role, such as agent or owner."""
    dataset = HousingDataset(spark, data_dir, policy)
    managers_df = dataset.managers(
        MarketKeys(contacts=["role"]), contacts=markets.with_role(dataset.contacts)
    )
    return scoring.rank_markets(managers_df, ["role"], policy)


def manager_scores_by_year(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Rank managers using the active registrations and known violations as of each year end."""
    dataset = HousingDataset(spark, data_dir, policy)
    year_ends = [date(year, 12, 31) for year in years]
    weights_df = markets.compute_weights_as_of(
        year_ends, dataset.registrations, dataset.targets, dataset.violations, policy
    )
    holdings = from_contacts_pooled(
        dataset.contacts,
        materialize_as_table(weights_df),
        MarketKeys(registrations=["as_of"]),
    )
    managers_df = rollup.roll_up(holdings, ["as_of"], policy)
    return markets.with_previous_tier(
        scoring.rank_markets(managers_df, ["as_of"], policy)
    )


def unit_range_sweep(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    ranges: Sequence[tuple[int, int]] = UNIT_RANGES,
) -> DataFrame:
    """Summarize the market size, violation cutoff and tiers for each unit range."""
    dataset = HousingDataset(spark, data_dir, policy)
    group_cols = markets.RANGE_COLUMNS
    weights_df = dataset.weights(
        MarketKeys(targets=group_cols),
        targets=markets.get_target_lots_by_range(dataset.lots, ranges, policy),
    )
    managers_df = rollup.roll_up(
        from_contacts_pooled(
            dataset.contacts, weights_df, MarketKeys(targets=group_cols)
        ),
        group_cols,
        policy,
    )
    scored_df = scoring.score(
        managers_df.select(*group_cols, "building_rows", *scoring.SCORING_INPUTS),
        group_cols,
        policy,
    )
    matched_df = join_on(
        weights_df,
        dataset.contacts.select("registrationid").distinct(),
        ["registrationid"],
        "left_semi",
    )
    return markets.summarize_ranges(matched_df, scored_df, ranges)


def _compute_holdings_and_scores(
    holdings: Holdings, policy: Policy, *details: str
) -> tuple[DataFrame, DataFrame]:
    """Return materialized holdings and their scored managers, keeping only the requested contact `details`."""
    holdings = holdings.with_details(*details)
    holdings_df = materialize(holdings.rows)
    managers_df = rollup.roll_up(
        holdings._replace(rows=holdings_df), policy=policy
    ).select(*details, *scoring.SCORING_INPUTS)
    return holdings_df, scoring.score(managers_df, policy=policy)


def top_managers_per_zip(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a call list of the top ten contactable managers in each target ZIP."""
    holdings = HousingDataset(spark, data_dir, policy).holdings()
    return markets.build_call_lists(
        *_compute_holdings_and_scores(holdings, policy, "mailing_address", "phone")
    )


def tier_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate managers, buildings and units by neighborhood and tier, with subtotals."""
    return markets.summarize_tiers(
        *_compute_holdings_and_scores(
            HousingDataset(spark, data_dir, policy).holdings(), policy
        ),
        policy,
    )


def manager_dossiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export tier A and B managers with their phones and buildings as JSON Lines, partitioned by tier."""
    dataset = HousingDataset(spark, data_dir, policy)
    holdings_df, scored_df = _compute_holdings_and_scores(
        dataset.holdings(MarketKeys(contacts=["phone"])), policy, "mailing_address"
    )
    profiles_df = markets.build_manager_profiles(
        holdings_df, scored_df, dataset.targets, dataset.violation_counts, policy
    )
    return replace_partitions(
        profiles_df,
        f"{resolve_job_dir(spark, 'export', output_dir)}/dossiers",
        "tier",
        file_format="json",
    )


def zip_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration among managing agents in each ZIP."""
    return markets.compute_concentration(
        HousingDataset(spark, data_dir).agent_portfolios("zipcode")
    )


def housing_stock_totals(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate all housing stock by borough, ZIP and size band to help select new markets."""
    dataset = HousingDataset(spark, data_dir, policy)
    return markets.summarize_housing_stock(
        dataset.current_lots, dataset.registrations, dataset.violations, policy
    )


def outreach_cover(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Greedily select twenty managers to call, each adding the most target units not yet covered."""
    return outreach.greedy_cover(
        HousingDataset(spark, data_dir, policy).target_portfolios("unitsres")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Draw a deterministic, weighted sample of managers, stratified by tier, for manual review."""
    return outreach.sample_tiers(HousingDataset(spark, data_dir, policy).scored)
