"""Configuration for target building criteria and manager scoring."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self


@dataclass(frozen=True)
class Neighborhood:
    name: str
    zips: tuple[str, ...]


@dataclass(frozen=True)
class Policy:
    """Target market definition and scoring rules. All bounds are inclusive."""

    # Target market. A ZIP that is listed twice belongs to the first neighborhood that lists it.
    neighborhoods: tuple[Neighborhood, ...] = (
        Neighborhood("Upper East Side (Manhattan)", ("10021", "10028", "10075")),
        Neighborhood("Bay Ridge (Brooklyn)", ("11209",)),
        Neighborhood("Forest Hills / Rego Park (Queens)", ("11374", "11375")),
    )
    unit_min: int = 25
    unit_max: int = 120
    mixed_use_code: str = "04"

    # Thresholds a manager must meet for each scoring rule.
    portfolio_buildings: int = 5
    portfolio_units: int = 300
    violation_quantile: float = 0.75
    size_min: int = 40
    size_max: int = 100
    dense_buildings: int = 3

    # Points awarded per rule.
    buildings_points: int = 15
    units_points: int = 15
    violation_points: int = 25
    size_points: int = 15
    mixed_use_points: int = 10
    density_points: int = 20

    max_score: int = 100
    tier_a_score: int = 75
    tier_b_score: int = 50

    def __post_init__(self) -> None:
        if not self.zips:
            raise ValueError("A policy needs at least one target ZIP")
        if self.unit_min > self.unit_max:
            raise ValueError(f"Empty unit range: {self.unit_min} to {self.unit_max}")
        if not 0 <= self.violation_quantile <= 1:
            raise ValueError(
                f"violation_quantile must lie within 0 to 1: {self.violation_quantile}"
            )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """Build a policy with `settings` overriding the defaults. `neighborhoods` maps names to ZIP lists."""
        overrides = dict(settings)
        if "neighborhoods" in overrides:
            zips_by_name = dict(overrides["neighborhoods"])
            overrides["neighborhoods"] = tuple(
                Neighborhood(name, tuple(zips)) for name, zips in zips_by_name.items()
            )
        return cls(**overrides)

    @property
    def zips(self) -> list[str]:
        """Sorted list of distinct target ZIPs."""
        return sorted(
            {
                zipcode
                for neighborhood in self.neighborhoods
                for zipcode in neighborhood.zips
            }
        )


DEFAULT_POLICY = Policy()
