"""Jobs for each stage of the ranking pipeline: prepared feeds, buildings, managers, scores and audit.

Each job reads the same directory as the report, with the feeds as 'parquet' tables or 'csv' files. If a
feed has no `row_no`, each row's position in the source files is used instead.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import audit, buildings, rollup, scoring
from lotledger.plans.housing import FeedFolder
from lotledger.policy import DEFAULT_POLICY, Policy


def prepare_lots(
    spark: SparkSession, data_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Return tax lot rows with a valid key, a zero-padded ZIP, and numeric units and year."""
    return FeedFolder(spark, data_dir, input_format).lots.select(
        "row_no", *buildings.LOT_COLUMNS
    )


def prepare_registrations(
    spark: SparkSession, data_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Return registration rows with a valid lot key derived from borough, block and lot."""
    return FeedFolder(spark, data_dir, input_format).registrations.select(
        "row_no", "registrationid", "bbl"
    )


def prepare_contacts(
    spark: SparkSession, data_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Return all contact rows with name, address and phone trimmed."""
    return FeedFolder(spark, data_dir, input_format).contacts


def prepare_violations(
    spark: SparkSession, data_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Return violation rows with a valid lot key, including duplicates."""
    return FeedFolder(spark, data_dir, input_format).violations.drop("row_no")


def building_table(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "parquet",
) -> DataFrame:
    """Join contacts to target buildings, adding the violation count, mixed-use flag and density flag."""
    return FeedFolder(spark, data_dir, input_format, policy).buildings


def manager_rollup(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "parquet",
) -> DataFrame:
    """Return one row per manager of target buildings, ranked by portfolio size."""
    managers_df = FeedFolder(spark, data_dir, input_format, policy).managers()
    return rollup.rank_by_portfolio(managers_df.select(*rollup.MANAGER_COLUMNS))


def manager_scores(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "parquet",
) -> DataFrame:
    """Return one row per manager of target buildings, with a priority score from 0 to 100, a tier and a rank."""
    scored_df = scoring.score(
        FeedFolder(spark, data_dir, input_format, policy).managers(), policy=policy
    )
    return scoring.rank_by_score(
        scored_df.select(*rollup.MANAGER_COLUMNS, *scoring.SCORE_COLUMNS)
    )


def score_breakdown(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "parquet",
) -> DataFrame:
    """Break down scores by rule, including the tier the manager would have without each rule."""
    return scoring.explain_scores(
        FeedFolder(spark, data_dir, input_format, policy).scored, policy
    )


def run_log(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    input_format: str = "parquet",
) -> DataFrame:
    """Return row counts for each input feed and after each ranking stage."""
    dataset = FeedFolder(spark, data_dir, input_format, policy)
    stage_counts_df = audit.stage_counts(
        dataset.contacts, dataset.registrations, dataset.lots, policy
    )
    return audit.input_counts(dataset.raw_tables(*audit.INPUT_METRICS)).unionByName(
        stage_counts_df
    )


def join_guard(
    spark: SparkSession, data_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Check whether any contact joins to a lot, returning sample keys for debugging if none does."""
    dataset = FeedFolder(spark, data_dir, input_format)
    return audit.check_matches(dataset.contacts, dataset.registrations, dataset.lots)
