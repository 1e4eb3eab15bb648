"""Jobs that track changes to contacts, violations and registrations over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import closing, periods, portfolios, violations
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.tables import read_table
from lotledger.stores.contacts import ContactStore, HistoryStore
from lotledger.stores.ranking import RankingStore
from lotledger.workspace import resolve_job_dir


def merge_contact_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the contact change feed into the stored contacts, quarantining invalid updates."""
    store = ContactStore(spark, resolve_job_dir(spark, "contacts", output_dir))
    store.load(read_table(spark, data_dir, "contacts"))
    store.merge(read_table(spark, data_dir, "contact_updates"))
    return store.read()


def contact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each contact with its validity period (SCD Type 2)."""
    store = HistoryStore(spark, resolve_job_dir(spark, "contact-history", output_dir))
    store.record(
        read_table(spark, data_dir, "contacts"),
        read_table(spark, data_dir, "contact_updates"),
    )
    return store.read()


def refresh_manager_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply contact updates to the stored ranking and return the managers that entered, left or moved within it.

    If the policy or any file in the four feeds has changed, the ranking is fully rebuilt first.
    """
    dataset = HousingDataset(spark, data_dir, policy)
    store = RankingStore(spark, resolve_job_dir(spark, "refresh", output_dir), policy)
    if not store.is_loaded(version := dataset.feed_version()):
        store.load(dataset.raw("contacts"), dataset.weights(), version)
    return store.refresh(dataset.raw("contacts"), dataset.raw("contact_updates"))


def manager_open_violations(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize each target manager's backlog of open violations by severity."""
    dataset = HousingDataset(spark, data_dir, policy)
    return violations.summarize_open_backlog(
        dataset.target_portfolios("unitsres"), dataset.current_violations
    )


def manager_violation_trend(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count new violations per target manager and quarter, with prior-period counts for comparison."""
    dataset = HousingDataset(spark, data_dir, policy)
    return violations.compute_quarterly_trend(
        dataset.target_portfolios(), dataset.current_violations
    )


def violation_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to close violations per managing agent and severity class."""
    dataset = HousingDataset(spark, data_dir)
    return closing.compute_closing_times(
        dataset.agent_portfolios(), dataset.current_violations
    )


def violations_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each violation to the registration that was active as of its inspection date."""
    dataset = HousingDataset(spark, data_dir)
    inspections = dataset.current_violations.select(
        "violationid", "bbl", "inspected_on"
    ).dropna()
    return periods.join_registration_as_of(
        inspections, "inspected_on", dataset.registrations
    )


def agent_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings whose managing agent changed, with the previous and new agents."""
    dataset = HousingDataset(spark, data_dir)
    return periods.compute_agent_turnover(
        portfolios.agents(dataset.named_contacts), dataset.registrations
    )


def registration_gaps(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Find the periods in which a previously registered building had no active registration."""
    return periods.find_coverage_gaps(
        HousingDataset(spark, data_dir).registrations, as_of
    )
