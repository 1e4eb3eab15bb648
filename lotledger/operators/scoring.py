"""Priority scores, tiers and ranks for aggregated managers in one or more markets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, inline, least, lit, struct

from lotledger.functions.rules import build_scoring_rules, tier_of, violation_rate
from lotledger.operators import holdings
from lotledger.operators.buildings import with_violation_count
from lotledger.operators.relational import (
    join_group_summary,
    exact_percentile,
    with_rank,
)
from lotledger.operators.rollup import portfolio_order, roll_up
from lotledger.policy import DEFAULT_POLICY, Policy
from lotledger.workspace import materialize

MEASURE_COLUMNS = ("building_count", "total_units", "avg_units", "violation_total")
SCORE_COLUMNS = (
    "violation_score",
    "revenue_score",
    "density_score",
    "priority_score",
    "tier",
)
# Columns required for scoring. Selecting only these prunes addresses, phones and lists from the rollup.
SCORING_INPUTS = ("manager", *MEASURE_COLUMNS, "mixed_use_count", "zip_buildings")
# Lot columns required by `score_portfolios`.
SCORING_LOT_COLUMNS = ("zipcode", "unitsres", "mixed_use_flag")


def compute_violation_cutoff(
    managers: DataFrame, by: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each market's `cutoff`: the minimum violation rate that earns points, or 0 if undefined."""
    cutoffs = exact_percentile(
        managers, violation_rate(), policy.violation_quantile, "cutoff", by
    )
    return cutoffs.withColumn("cutoff", coalesce("cutoff", lit(0.0)))


def score(
    managers: DataFrame, by: Sequence[str] = (), policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `SCORE_COLUMNS` and the underlying `portfolio_score` and `cutoff`."""
    managers = materialize(managers)
    points = {name: rule.points for name, rule in build_scoring_rules(policy).items()}
    scored = join_group_summary(
        managers, compute_violation_cutoff(managers, by, policy), by
    ).withColumns(
        {
            "portfolio_score": points["buildings"] + points["units"],
            "violation_score": points["violations"],
            "revenue_score": points["size"] + points["mixed_use"],
            "density_score": points["density"],
            "priority_score": least(sum(points.values()), lit(policy.max_score)),
        }
    )
    return scored.withColumn("tier", tier_of(col("priority_score"), policy))


def rank_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `rank_no`, ordering by descending score and breaking ties with `portfolio_order`."""
    return with_rank(scored, [desc("priority_score"), *portfolio_order()], by)


def rank_markets(
    managers: DataFrame,
    by: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each manager's `details` columns, measures, scores and rank, computing cutoffs and ranks per market."""
    scored = score(managers.select(*by, *details, *SCORING_INPUTS), by, policy)
    return rank_by_score(
        scored.select(*by, "manager", *details, *MEASURE_COLUMNS, *SCORE_COLUMNS), by
    )


def score_portfolios(
    portfolios: DataFrame, violation_counts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute measures and scores from one row per manager and lot, which avoids double counting."""
    portfolio_holdings = holdings.from_portfolios(
        with_violation_count(portfolios, violation_counts)
    )
    scored = score(
        roll_up(portfolio_holdings, policy=policy).select(*SCORING_INPUTS),
        policy=policy,
    )
    return scored.select("manager", *MEASURE_COLUMNS, *SCORE_COLUMNS)


def with_reported_score(scored: DataFrame, reported: DataFrame) -> DataFrame:
    """Add each manager's score from `reported` for comparison, or null if the manager has no match."""
    return scored.join(
        reported.select("manager", col("priority_score").alias("reported_score")),
        "manager",
        "left",
    )


def explain_scores(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per manager and rule with its measure, threshold, points and the tier without those points."""
    rule_structs = [
        struct(
            lit(name).alias("rule_name"),
            rule.measure.cast("double").alias("measure"),
            rule.threshold.cast("double").alias("threshold"),
            rule.points.alias("points"),
        )
        for name, rule in build_scoring_rules(policy).items()
    ]
    breakdown = scored.select("manager", "priority_score", inline(array(*rule_structs)))
    score_without_rule = col("priority_score") - col("points")
    return breakdown.withColumn(
        "tier_without", tier_of(score_without_rule, policy)
    ).drop("priority_score")
