"""Streaming jobs over the tables in a data directory.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files. It
stops after processing all available data, unless `every` sets a trigger interval to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.tables import stream_table
from lotledger.streaming import intake, managers, violations
from lotledger.workspace import resolve_job_dir


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track whether and when each delivery received its required files, and flag duplicate deliveries."""
    files = stream_table(spark, data_dir, "feed_files")
    return intake.track_deliveries(
        files, resolve_job_dir(spark, "intake", output_dir), every
    )


def current_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest state of each violation. Late-arriving rows never overwrite a newer state."""
    stream = stream_table(spark, data_dir, "violations")
    return violations.upsert_latest_states(
        stream, resolve_job_dir(spark, "current-violations", output_dir), every
    )


def stream_clean_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate violations, normalize their keys and add each lot's ZIP. Rows with invalid keys are quarantined."""
    stream = stream_table(spark, data_dir, "violations")
    lots = HousingDataset(spark, data_dir, policy).current_lots
    return violations.ingest_clean_rows(
        stream, lots, resolve_job_dir(spark, "clean-violations", output_dir), every
    )


def stream_weekly_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count opened, ended and late-reported violations per ZIP and week."""
    stream = stream_table(spark, data_dir, "violations")
    lots = HousingDataset(spark, data_dir).current_lots
    return violations.maintain_weekly_counts(
        stream, lots, resolve_job_dir(spark, "weekly-violations", output_dir), every
    )


def stream_inspection_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each building's inspections into episodes of recurring violations."""
    stream = stream_table(spark, data_dir, "violations")
    return violations.track_episodes(
        stream, resolve_job_dir(spark, "episodes", output_dir), every
    )


def stream_lot_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit an alert when a target building receives three severe violations within 30 days."""
    stream = stream_table(spark, data_dir, "violations")
    lots = HousingDataset(spark, data_dir, policy).current_lots
    return violations.raise_alerts(
        stream, lots, resolve_job_dir(spark, "alerts", output_dir), every
    )


def stream_manager_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update each manager's violation total, score and tier as violations arrive."""
    dataset = HousingDataset(spark, data_dir, policy)
    stream = stream_table(spark, data_dir, "violations")
    weights = dataset.weights(violation_counts=dataset.no_violation_counts)
    state_dir = resolve_job_dir(spark, "scores", output_dir)
    scores = managers.maintain_scores(
        stream, dataset.contacts, weights, state_dir, every, policy
    )
    return scores.select(
        "manager",
        "violation_total",
        "cutoff",
        "violation_score",
        "priority_score",
        "tier",
    )


def stream_portfolio_sizes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update each manager's citywide portfolio as contacts are added, renamed and deleted."""
    dataset = HousingDataset(spark, data_dir, policy)
    updates = stream_table(spark, data_dir, "contact_updates")
    state_dir = resolve_job_dir(spark, "portfolio-sizes", output_dir)
    return managers.maintain_portfolios(
        updates,
        dataset.raw("contacts"),
        dataset.registered_lots,
        dataset.current_lots,
        state_dir,
        every,
    )


def stream_violations_after_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return violations found within 30 days after a change to a building's managing agent record."""
    updates, stream = (
        stream_table(spark, data_dir, table)
        for table in ("contact_updates", "violations")
    )
    registered_lots = HousingDataset(spark, data_dir).registered_lots
    state_dir = resolve_job_dir(spark, "after-change", output_dir)
    return managers.match_violations_to_changes(
        updates, stream, registered_lots, state_dir, every
    )
