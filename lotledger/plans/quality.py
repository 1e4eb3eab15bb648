"""Jobs that measure and repair data quality issues in the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotledger import layouts
from lotledger.operators import addresses, audit, conform, portfolios, quality, scoring
from lotledger.operators.buildings import filter_target_lots
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.reports import replace_partitions
from lotledger.workspace import resolve_job_dir, run_concurrently


def _load_keyed_rows(dataset: HousingDataset) -> DataFrame:
    return quality.union_keyed_feeds(dataset.raw_tables(*quality.KEYED_FEEDS))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four feeds' text columns for nulls, placeholders, extra whitespace, cardinality and length."""
    return quality.profile_text_columns(
        HousingDataset(spark, data_dir).raw_tables(
            *(feed.table for feed in layouts.FEEDS)
        )
    )


def current_lots(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the current record for each lot, flagging lots with conflicting records."""
    return HousingDataset(spark, data_dir, policy).current_lots


def violations_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lot's violation rows (used for scoring) and distinct violations."""
    return portfolios.count_violations_per_lot(
        HousingDataset(spark, data_dir).violations
    )


def lot_key_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize lot key cleaning outcomes per feed and write rejected rows to `quarantine`."""
    keyed_df = _load_keyed_rows(HousingDataset(spark, data_dir))
    quarantine_path = f"{resolve_job_dir(spark, 'key-audit', output_dir)}/quarantine"
    replace_partitions(keyed_df.filter(col("bbl").isNull()), quarantine_path, "feed")
    return quality.audit_keys(quality.count_key_usage(keyed_df))


def orphan_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lot keys referenced by registrations or violations but missing from the tax lots."""
    dataset = HousingDataset(spark, data_dir)
    return quality.find_orphan_keys(
        quality.count_key_usage(_load_keyed_rows(dataset)), dataset.lots
    )


def repair_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lot keys for registrations with alphabetic borough codes, extra zeros or missing components."""
    dataset = HousingDataset(spark, data_dir)
    return quality.repair_keys(dataset.raw("registrations"), dataset.lots)


def fill_missing_zips(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Propose a ZIP for each lot with a missing or malformed one."""
    return quality.propose_zips(
        HousingDataset(spark, data_dir, policy).current_lots, policy
    )


def contact_outcomes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each contact row by whether it reached the building table or which stage dropped it."""
    dataset = HousingDataset(spark, data_dir, policy)
    raw_registrations_df = conform.map_canonical_columns(
        dataset.raw("registrations"), layouts.REGISTRATIONS
    )
    return audit.classify_contact_outcomes(
        dataset.contacts,
        raw_registrations_df,
        dataset.registrations,
        dataset.lots,
        policy,
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registration IDs whose join fan-out inflates the report totals."""
    dataset = HousingDataset(spark, data_dir)
    return audit.find_join_fanout(dataset.contacts, dataset.registrations, dataset.lots)


def unmanaged_target_lots(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find target buildings that cannot be attributed to a manager, with the reason for each."""
    dataset = HousingDataset(spark, data_dir, policy)
    return quality.find_unmanaged_target_lots(
        dataset.contacts,
        dataset.registrations,
        dataset.current_lots,
        dataset.violation_counts,
    )


def manager_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a manager's name to its most frequent spelling."""
    return portfolios.find_name_variants(HousingDataset(spark, data_dir).named_contacts)


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each contact's mailing address into house number, street and unit in a standard postal format."""
    return addresses.standardize(HousingDataset(spark, data_dir).contacts)


def manager_scores_repaired(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank with repaired lot keys, ZIPs and names, including reported scores to show the impact of dirty data."""
    dataset = HousingDataset(spark, data_dir, policy)
    lots_df = quality.with_proposed_zips(
        dataset.lots, quality.propose_zips(dataset.current_lots, policy)
    )
    managers_df = dataset.managers(
        contacts=quality.with_preferred_names(
            dataset.contacts, portfolios.find_name_variants(dataset.named_contacts)
        ),
        registrations=quality.with_repaired_keys(dataset.raw("registrations")),
        targets=filter_target_lots(lots_df, policy),
    )
    repaired_df, reported_df = run_concurrently(
        spark,
        [lambda: scoring.rank_markets(managers_df, [], policy), lambda: dataset.scored],
    )
    return scoring.with_reported_score(repaired_df, reported_df)
