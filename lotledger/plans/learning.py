"""Machine learning jobs. Prediction jobs write their holdout metrics to the `quality` table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotledger.functions.text import is_blank
from lotledger.models import descriptions, identities, lots, matching, segments
from lotledger.models.training import TEST, Predictions, filter_split
from lotledger.operators.relational import create_literal_df
from lotledger.operators.violations import get_latest_states
from lotledger.plans.housing import HousingDataset
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.sources.reports import replace_table
from lotledger.stores.tables import KeyedTable
from lotledger.workspace import resolve_job_dir, materialize

log = logging.getLogger(__name__)


def _report(
    predictions: Predictions, model_name: str, output_dir: str | None
) -> DataFrame:
    spark = predictions.rows.sparkSession
    log.info("%s on held-out rows: %s", model_name, predictions.quality)
    metric_rows = [
        (model_name, metric, value) for metric, value in predictions.quality.items()
    ]
    metrics = create_literal_df(
        spark, metric_rows, "model string, metric string, value double"
    ).coalesce(1)
    replace_table(metrics, f"{resolve_job_dir(spark, model_name, output_dir)}/quality")
    return predictions.rows


def estimate_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate each lot's residential units from its other features to recover target lots with missing counts."""
    return _report(
        lots.estimate_units(
            HousingDataset(spark, data_dir, policy).current_lots, policy
        ),
        "units",
        output_dir,
    )


def predict_mixed_use(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the probability of mixed use for every lot, including those with a missing or malformed land-use code."""
    return _report(
        lots.predict_mixed_use(HousingDataset(spark, data_dir, policy).current_lots),
        "mixed-use",
        output_dir,
    )


def violation_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Predict each building's probability of a violation in `year`, using data available at the start of that year."""
    dataset = HousingDataset(spark, data_dir)
    return _report(
        lots.predict_violation_risk(dataset.current_lots, dataset.violations, year),
        "violation-risk",
        output_dir,
    )


def learned_contact_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each reviewed or pending pair of contacts refers to the same manager."""
    dataset = HousingDataset(spark, data_dir)
    return _report(
        matching.score_reviews(dataset.raw("match_reviews"), dataset.contacts),
        "contact-match",
        output_dir,
    )


def classify_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict each violation's severity class from its description, holding out inspections from `test_from` onward."""
    latest_states = get_latest_states(HousingDataset(spark, data_dir).raw("violations"))
    return _report(
        descriptions.classify_severity(latest_states, col("inspected_on") >= test_from),
        "severity",
        output_dir,
    )


def manager_segments(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster named managers into five segments by portfolio size, building size, violations and mixed use."""
    return segments.segment_managers(
        HousingDataset(spark, data_dir, policy).managers().filter(~is_blank("manager"))
    )


def violation_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the citywide violation `topics` and compare each target manager's topic profile against them."""
    dataset = HousingDataset(spark, data_dir, policy)
    job_dir = resolve_job_dir(spark, "topics", output_dir)
    latest_states = materialize(
        get_latest_states(dataset.raw("violations")).select(
            "bbl", "violation_status", "description"
        )
    )
    topics = descriptions.find_topics(latest_states)
    topic_summaries = replace_table(
        descriptions.describe_topics(topics), f"{job_dir}/topics"
    )
    return descriptions.build_topic_profiles(
        dataset.target_portfolios(), latest_states, topics, topic_summaries
    )


def resolve_managers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each contact row to a manager identity. Identities are stable across runs with the same `output_dir`."""
    dataset = HousingDataset(spark, data_dir)
    job_dir = resolve_job_dir(spark, "managers", output_dir)
    labeled_pairs = matching.build_labeled_pairs(
        dataset.raw("match_reviews"), dataset.contacts
    )
    identity_table = KeyedTable(
        spark, f"{job_dir}/identities", identities.IDENTITY_SCHEMA, ["mention"]
    )
    resolved = materialize(
        identities.resolve(
            dataset.contacts, matching.fit_matcher(labeled_pairs), identity_table
        )
    )
    test_reviews = dataset.raw("match_reviews").join(
        filter_split(labeled_pairs, TEST), "review_id", "left_semi"
    )
    return _report(
        Predictions(
            resolved, identities.compute_pairwise_metrics(resolved, test_reviews)
        ),
        "identities",
        job_dir,
    )
