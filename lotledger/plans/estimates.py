"""Jobs that compute sketch-based estimates with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotledger.functions.rules import in_unit_range
from lotledger.operators import sketches
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.reports import replace_table
from lotledger.workspace import resolve_job_dir


def approx_violation_cutoff(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the median and upper percentiles of manager violation rates without a global sort."""
    return sketches.estimate_rate_percentiles(
        HousingDataset(spark, data_dir, policy).managers()
    )


def approx_market_size(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write `zip_sketches` of mid-size buildings and their managers, then estimate each neighborhood's market size."""
    dataset = HousingDataset(spark, data_dir, policy)
    mid_size = dataset.portfolios("zipcode", "unitsres").filter(
        in_unit_range(col("unitsres"), policy)
    )
    zip_sketches = replace_table(
        sketches.build_zip_sketches(mid_size),
        f"{resolve_job_dir(spark, 'market-size', output_dir)}/zip_sketches",
    )
    return sketches.estimate_market_sizes(dataset.raw("neighborhoods"), zip_sketches)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lot key overlap between each pair of feeds to detect format mismatches early."""
    return sketches.estimate_key_overlap(HousingDataset(spark, data_dir).keyed_feeds)


def frequent_violation_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots that each account for at least 0.1% of all violation rows."""
    return sketches.find_frequent_lots(HousingDataset(spark, data_dir).violations)
