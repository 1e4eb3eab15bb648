"""Policy rules as column expressions for selecting target buildings and scoring managers."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lotledger.functions.text import trim
from lotledger.policy import DEFAULT_POLICY, Policy


def in_target_zips(zipcode: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return zipcode.isin(policy.zips)


def in_unit_range(units: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return units.between(policy.unit_min, policy.unit_max)


def is_target(
    zipcode: Column, units: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Check whether a building is in the target market. Return false, not null, if an input is null."""
    return coalesce(
        in_unit_range(units, policy) & in_target_zips(zipcode, policy), lit(False)
    )


def lookup_neighborhood(zipcode: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the first neighborhood that lists the ZIP, or null if none does."""
    return coalesce(
        *(
            when(zipcode.isin(list(area.zips)), area.name)
            for area in policy.neighborhoods
        )
    )


def is_mixed_use(landuse: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    return trim(landuse).eqNullSafe(policy.mixed_use_code)


def is_dense(zip_buildings: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return zip_buildings >= policy.dense_buildings


def violation_rate() -> Column:
    """Compute a manager's violations per building."""
    return coalesce(try_divide("violation_total", "building_count"), lit(0.0))


class ScoringRule(NamedTuple):
    """A rule that awards `full_points` when `measure` is at least `threshold` and `applies` is true."""

    measure: Column
    threshold: Column
    full_points: int
    applies: Column

    @property
    def points(self) -> Column:
        return when(
            (self.measure >= self.threshold) & self.applies, self.full_points
        ).otherwise(0)


def build_scoring_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, ScoringRule]:
    """Build the scoring rules, keyed by name, from manager metrics and the market's violation `cutoff`."""
    always = lit(True)
    cutoff = col("cutoff")
    size = col("avg_units")
    buildings = col("building_count")
    units = col("total_units")
    return {
        "buildings": ScoringRule(
            buildings, lit(policy.portfolio_buildings), policy.buildings_points, always
        ),
        "units": ScoringRule(
            units, lit(policy.portfolio_units), policy.units_points, always
        ),
        "violations": ScoringRule(
            violation_rate(), cutoff, policy.violation_points, cutoff > 0
        ),
        "size": ScoringRule(
            size, lit(policy.size_min), policy.size_points, size <= policy.size_max
        ),
        "mixed_use": ScoringRule(
            col("mixed_use_count"), lit(1), policy.mixed_use_points, always
        ),
        "density": ScoringRule(
            col("zip_buildings"),
            lit(policy.dense_buildings),
            policy.density_points,
            always,
        ),
    }


def tier_of(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return (
        when(score >= policy.tier_a_score, "A")
        .when(score >= policy.tier_b_score, "B")
        .otherwise("C")
    )
